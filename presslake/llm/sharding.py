"""Split documents into shards of equal row count, clustered by a Hilbert curve over their metadata.

Rows adjacent on the curve are close in every dimension, so each file has a small bounding box and
a filter on any dimension can skip most files.

``data`` is partitioned by shard. ``files`` holds per-file min/max statistics. ``schema.json`` is
written last and serves as the success marker.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from itertools import accumulate
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from presslake.filesystem import Folder
from presslake.llm.corpus import DOC_ID, TEXT, TEXT_HASH, unwrap_row, wrap_row
from presslake.operators.numbering import number_rows
from presslake.operators.staging import scratch_scope, stage_with_metrics

BITS = 8

_KEY_BITS = 63
_MAX_CURVE_BITS = 40
_MIN_RANGE_ROWS = 1000
_KEYS_PER_RANGE = 200
_ROW_OVERHEAD_BYTES = 64
_SALTS_PER_RANGE = 8
# Number of low bits that monotonically_increasing_id() uses for the row index within a partition.
_ROW_BITS = 33


def write_shards(
    docs: DataFrame, path: str, dimensions: Sequence[str], shards: int, bits: int = BITS
) -> None:
    """Write all rows with their ``shard``, ``slot`` (gapless, 0-based per shard) and ``curve_index``.

    Each of ``dimensions`` is a numeric, string or date column. It is quantised to ``bits`` bits
    using exact quantiles, so the layout depends only on the data. Shard row counts differ by at most
    one: rows within a cell are ordered by a hash of the id, and a skewed cell is split like any
    other range of the curve. Each shard is written by multiple tasks, and the text is shuffled once.
    The input is scanned several times, so it should be materialised. Existing output at ``path``
    raises an error and is left untouched.

    Nulls sort at the low end of their dimension. Every row is written unchanged, including
    duplicates and rows with a null id or text, but columns named like the added ones are
    overwritten. If the input is empty or has fewer rows than shards, some shards are empty.
    """
    if shards < 1 or bits < 1 or not 0 < bits * len(dimensions) <= _MAX_CURVE_BITS:
        raise ValueError(
            f"need a shard, and from 1 to {_MAX_CURVE_BITS} bits in all dimensions"
        )
    spark, total = docs.sparkSession, docs.count()
    shard_expr = f"int(rank * {shards} DIV {max(total, 1)})"
    slot_expr = f"rank - (shard * {total}L + {shards - 1}) DIV {shards}"
    ranked = _rank_by_curve_index(docs, total, dimensions, bits)
    sharded = ranked.selectExpr("*", f"{shard_expr} AS shard").selectExpr(
        "*", f"{slot_expr} AS slot"
    )
    rows = unwrap_row(sharded, "curve_index", "slot", "shard")
    rows.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        f"{path}/data"
    )

    written = spark.read.schema(rows.schema).parquet(f"{path}/data")
    file = F.substring_index(F.input_file_name(), "/", -2).alias("file")
    points = written.select(file, F.struct(*dimensions).alias("point"))
    min_values, max_values = (
        F.struct(*(agg_func(F.col("point")[name]).alias(name) for name in dimensions))
        for agg_func in (F.min, F.max)
    )
    agg_exprs = (
        F.count("*").alias("rows"),
        min_values.alias("low"),
        max_values.alias("high"),
    )
    file_stats = points.groupBy("file").agg(*agg_exprs)
    file_stats.write.parquet(f"{path}/files")
    Folder(spark, path).create_text("schema.json", rows.schema.json())


def read_shards(
    spark: SparkSession, path: str, box: Mapping[str, tuple[Any, Any]] | None = None
) -> DataFrame:
    """Read sharded rows, optionally filtered by ``box``: inclusive (min, max) bounds by dimension.

    Files whose min/max statistics do not overlap ``box`` are skipped.
    """
    schema = StructType.fromJson(
        json.loads(Folder(spark, path).read_text("schema.json"))
    )
    reader = spark.read.schema(schema).option("basePath", f"{path}/data")
    if not box:
        return reader.parquet(f"{path}/data")
    file_stats, predicate = spark.read.parquet(f"{path}/files"), F.lit(True)
    for name, (lower_bound, upper_bound) in box.items():
        file_stats = file_stats.filter(
            (F.col("high")[name] >= lower_bound) & (F.col("low")[name] <= upper_bound)
        )
        predicate &= F.col(name).between(lower_bound, upper_bound)
    paths = [f"{path}/data/{row.file}" for row in file_stats.select("file").collect()]
    if not paths:
        return reader.parquet(f"{path}/data").limit(0)
    return reader.parquet(*paths).filter(predicate)


def hilbert_index(axes: Sequence[np.ndarray], bits: int) -> np.ndarray:
    """Compute the Hilbert index of points given as one coordinate array per axis (Skilling, 2004)."""
    axes = [axis.astype(np.int64) for axis in axes]
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_set = axis >> level & 1
            swap_mask = (axes[0] ^ axis) & low_mask * (1 - is_set)
            axis ^= swap_mask
            axes[0] ^= swap_mask | low_mask * is_set
    index = np.zeros_like(axes[0])
    for level in reversed(range(bits)):
        for axis in axes:
            # The interleaved bits form a Gray code. Decode each by XOR with the previous decoded bit.
            index = index << 1 | (index ^ axis >> level) & 1
    return index


def _rank_by_curve_index(
    docs: DataFrame, total: int, dimensions: Sequence[str], bits: int
) -> DataFrame:
    """Return wrapped rows with ``curve_index`` and global ``rank``, range-partitioned along the curve.

    Partition row counts are computed from the metadata alone. This gives each task its starting
    rank without staging the text again just to count rows.
    """
    num_ranges = max(1, min(_shuffle_partitions(docs), total // _MIN_RANGE_ROWS))
    quantiles = {
        name: _quantiles(docs, F.col(name), total, 1 << bits) for name in dimensions
    }
    range_bounds = _compute_range_bounds(
        docs, _place(quantiles, bits, np.empty(0))["key"], num_ranges
    )
    rows = wrap_row(docs, _place(quantiles, bits, range_bounds).alias("place"))
    rows = rows.select("row", "place.curve_index", "place.run")
    row_counts = dict(rows.groupBy("run").count().collect())
    rank_offsets = list(
        accumulate(
            (row_counts.get(range_id, 0) for range_id in range(num_ranges)), initial=0
        )
    )
    first_rank = F.from_json(F.lit(json.dumps(rank_offsets)), "ARRAY<BIGINT>")[
        F.col("run")
    ]
    sorted_rows = _sort_within_ranges(
        rows.repartitionById(num_ranges, "run"), bits * len(quantiles)
    )
    local_rank = F.monotonically_increasing_id() % (1 << _ROW_BITS)
    return sorted_rows.withColumn("rank", first_rank + local_rank)


def _sort_within_ranges(rows: DataFrame, curve_bits: int) -> DataFrame:
    """Sort wrapped rows within each partition by the :func:`_place` key, then by id and text hash.

    Hashes do not compress, so they are computed here to keep them out of the shuffle.
    """
    hash_bits = _KEY_BITS - curve_bits
    key = F.shiftleft("curve_index", hash_bits).bitwiseOR(_id_hash(hash_bits))
    keyed = rows.select("*", "row.doc_id", "row.text").withColumn("key", key)
    keyed = keyed.selectExpr(*rows.columns, "key", DOC_ID, TEXT_HASH)
    return keyed.sortWithinPartitions("key", "doc_id", "text_hash")


def _compute_range_bounds(docs: DataFrame, key: Column, runs: int) -> np.ndarray:
    """Sample boundary keys for ranges of similar byte size. They do not affect shard or slot values."""
    size = F.expr(f"octet_length({TEXT}) + {_ROW_OVERHEAD_BYTES}L AS size")
    key_sizes = docs.select(key.alias("key"), size)
    with scratch_scope():
        keys, metrics = stage_with_metrics(key_sizes, "keys", size="sum(size)")
        is_sampled = f"pmod(xxhash64(key), {metrics['size'] or 1}) < size * {runs * _KEYS_PER_RANGE}"
        sample = np.sort(
            keys.filter(is_sampled).select("key").toArrow()["key"].to_numpy()
        )
    return sample[np.arange(1, runs) * len(sample) // runs] if len(sample) else sample


def _quantiles(docs: DataFrame, value: Column, total: int, parts: int) -> np.ndarray:
    """Return the sorted non-null boundaries that split ``value`` into ``parts`` equal-frequency bins."""
    # The salt only needs to spread a skewed value across ranges. A full hash would dominate the shuffle.
    salt = F.pmod(
        F.xxhash64("doc_id"), F.lit(_SALTS_PER_RANGE * _shuffle_partitions(docs))
    )
    values = docs.select(value.alias("value"), salt.alias("salt"))
    rank_to_bin = f"* {parts} DIV {max(total, 1)}"
    with scratch_scope():
        ranked = number_rows(values, ["value", "salt"], "rank").filter(
            "value IS NOT NULL"
        )
        boundaries = ranked.filter(
            f"rank > 0 AND rank {rank_to_bin} > (rank - 1) {rank_to_bin}"
        ).toArrow()
    return boundaries.sort_by("rank")["value"].to_numpy()


def _place(
    quantiles: Mapping[str, np.ndarray], bits: int, range_bounds: np.ndarray
) -> Column:
    """Build a struct of ``curve_index``, sort ``key`` (index plus id hash) and ``run`` (range id)."""
    hash_bits = _KEY_BITS - bits * len(quantiles)

    def quantise(values: pa.Array, boundaries: np.ndarray) -> np.ndarray:
        non_null = values.drop_null().to_numpy(zero_copy_only=False)
        # Map a value that spans multiple quantiles to their midpoint.
        doubled_midpoint = boundaries.searchsorted(non_null) + boundaries.searchsorted(
            non_null, side="right"
        )
        axis = np.zeros(len(values), np.int64)
        axis[np.asarray(values.is_valid())] = (doubled_midpoint << bits) // (
            2 * len(boundaries) + 2
        )
        return axis

    @F.arrow_udf("curve_index BIGINT, key BIGINT, run INT")
    def compute_curve_position(point: pa.Array, tiebreaker: pa.Array) -> pa.Array:
        index = hilbert_index(
            list(map(quantise, point.flatten(), quantiles.values())), bits
        )
        key = index << hash_bits | tiebreaker.to_numpy()
        range_id = range_bounds.searchsorted(key, side="right").astype(np.int32)
        return pa.StructArray.from_arrays(
            [index, key, range_id], ["curve_index", "key", "run"]
        )

    return compute_curve_position(F.struct(*quantiles), _id_hash(hash_bits))


def _id_hash(bits: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - bits)


def _shuffle_partitions(docs: DataFrame) -> int:
    return int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
