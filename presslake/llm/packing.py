"""Pack documents into training sequences of several allowed lengths to reduce padding.

Uses best-fit decreasing for variable size and cost bin packing (Crainic et al., 2011). Only token
counts are shuffled to build the packing plan. The token ids are joined in afterwards.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presslake.llm.corpus import DOC_ID, deduplicate_by_key, stored_steps
from presslake.operators.staging import stage_with_metrics

# Allowed sequence lengths and their compute cost in token equivalents: a fixed overhead, a linear
# term for the tokens, and a quadratic term for attention.
SEQUENCE_COSTS = {n: 128 + n + n * n / 24_576 for n in (512, 1024, 2048, 4096, 8192)}
POOL_PIECES = 20_000

_ID_BYTES = 4


def pack_sequences(
    docs: DataFrame,
    costs: Mapping[int, float] = SEQUENCE_COSTS,
    pool_pieces: int = POOL_PIECES,
) -> DataFrame:
    """Assign all ``n_tokens`` of each ``doc_id`` to sequences of the lengths listed in ``costs``.

    Returns one row per chunk: sequence_id, sequence_length, sequence_tokens (excluding padding),
    offset in the sequence, doc_id, doc_offset (the chunk's first token) and n_tokens. Only documents
    exceeding the maximum sequence length are split, into full sequences and a remainder.

    Chunks are hash-partitioned into pools of about ``pool_pieces``, and each pool is packed by
    :func:`pack_best_fit`. The result is therefore independent of the cluster and the input row
    order. Equal-sized chunks are packed in id order.

    Rows with a null id, or a null or non-positive count, produce no chunks. Rows are deduplicated
    by id, keeping the largest count. Other columns are not read, and empty input returns no rows.
    """
    if not costs or min(costs) < 1 or min(costs.values()) <= 0 or pool_pieces < 1:
        raise ValueError(
            "need a positive length with a positive cost, and a positive pool size"
        )
    costs, max_length = dict(costs), max(costs)
    counts = docs.groupBy(F.expr(DOC_ID)).agg(F.expr("max(bigint(n_tokens)) AS n"))
    counts = counts.filter("doc_id IS NOT NULL AND n > 0")
    with stored_steps(docs.sparkSession):
        counts, metrics = stage_with_metrics(
            counts, "lengths", pieces=f"sum(ceil(n / {max_length}))"
        )
    num_pools = math.ceil((metrics["pieces"] or 1) / pool_pieces)
    chunks = counts.selectExpr(
        "*", f"explode(sequence(0L, n - 1, {max_length}L)) AS doc_offset"
    )
    chunks = chunks.selectExpr(
        f"pmod(xxhash64(doc_id, doc_offset), {num_pools}) AS pool",
        "doc_id",
        "doc_offset",
        f"least(n - doc_offset, {max_length}) AS n_tokens",
    )

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by([("doc_id", "ascending"), ("doc_offset", "ascending")])
        bins, offsets, loads, lengths = pack_best_fit(
            pool["n_tokens"].to_pylist(), costs
        )
        placement_columns = {
            "sequence_id": np.array(bins) * num_pools + pool["pool"][0].as_py(),
            "sequence_length": np.take(lengths, bins),
            "sequence_tokens": np.take(loads, bins),
            "offset": offsets,
        }
        chunk_columns = {
            name: pool[name] for name in ("doc_id", "doc_offset", "n_tokens")
        }
        return pa.table(placement_columns | chunk_columns)

    schema = """sequence_id BIGINT, sequence_length BIGINT, sequence_tokens BIGINT, offset BIGINT,
        doc_id BIGINT, doc_offset BIGINT, n_tokens BIGINT"""
    return chunks.groupBy("pool").applyInArrow(pack_pool, schema)


def fill_sequences(chunks: DataFrame, tokens: DataFrame, pad_id: int = 0) -> DataFrame:
    """Build the sequences planned by :func:`pack_sequences` from the output of ``read_tokens``.

    Returns one row per sequence: sequence_id, sequence_length, sequence_tokens, ``ids`` padded with
    ``pad_id``, and the chunks' ``doc_ids`` and ``offsets`` for building an attention mask. Long
    documents are split before the next shuffle, so no group is larger than a sequence.

    ``tokens`` is deduplicated by id, keeping the longest row to match the plan. Rows without a chunk
    are dropped, and a chunk with missing tokens raises an error. Other columns are not read, and an
    empty plan returns no sequences.
    """
    padding = pad_id.to_bytes(_ID_BYTES, "little").hex()
    sequence_columns = ("sequence_id", "sequence_length", "sequence_tokens")
    placement = F.struct(*sequence_columns, "offset", "doc_offset", "n_tokens")
    placements = chunks.groupBy("doc_id").agg(F.collect_list(placement).alias("places"))
    token_ids = deduplicate_by_key(
        tokens.selectExpr(DOC_ID, "ids"), "doc_id", F.length("ids").desc(), "ids"
    )
    slice_expr = f"substring(ids, int(p.doc_offset * {_ID_BYTES} + 1), int(p.n_tokens * {_ID_BYTES}))"
    validated_ids_expr = f"""IF(length(ids) = place.n_tokens * {_ID_BYTES}, ids,
        raise_error(concat('tokens are missing for document ', doc_id)))"""
    concat_expr = "aggregate(parts.ids, X'', (head, part) -> concat(head, part))"
    return (
        placements.join(token_ids, "doc_id", "left")
        .selectExpr(
            "doc_id",
            f"inline(transform(places, p -> struct(p AS place, {slice_expr} AS ids)))",
        )
        .selectExpr("place.*", "doc_id", f"{validated_ids_expr} AS ids")
        .groupBy(*sequence_columns)
        .agg(F.expr("sort_array(collect_list(struct(offset, doc_id, ids))) AS parts"))
        .selectExpr(
            *sequence_columns,
            f"rpad({concat_expr}, int(sequence_length * {_ID_BYTES}), X'{padding}') AS ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )


def pack_best_fit(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> tuple[list[int], ...]:
    """Pack chunks into bins, returning each chunk's bin and offset, and each bin's load and length.

    Chunks are assigned, largest first, to the tightest-fitting open bin of any length. If none has
    enough capacity, a new bin is opened using the length with the lowest cost per token that fits
    the chunk. Finally, each bin is shrunk to the cheapest length that fits its load.
    """
    by_unit_cost = sorted(costs, key=lambda length: (costs[length] / length, -length))
    by_cost = sorted(costs, key=lambda length: (costs[length], length))
    bins = [0] * len(sizes)
    offsets = [0] * len(sizes)
    loads = []
    open_bins: list[tuple[int, int]] = []
    for chunk_idx, size in sorted(enumerate(sizes), key=lambda item: -item[1]):
        best_fit_idx = bisect_left(open_bins, (size, 0))
        if best_fit_idx < len(open_bins):
            free_space, bin_id = open_bins.pop(best_fit_idx)
        else:
            free_space = next(n for n in by_unit_cost if n >= size)
            bin_id = len(loads)
            loads.append(0)
        bins[chunk_idx], offsets[chunk_idx] = bin_id, loads[bin_id]
        loads[bin_id] += size
        if free_space > size:
            insort(open_bins, (free_space - size, bin_id))
    return (
        bins,
        offsets,
        loads,
        [next(n for n in by_cost if n >= load) for load in loads],
    )
