"""Exact token counts, computed map-side without shuffling pre-tokens.

Pre-token counts use a two-tier lookup: first a small broadcast hash table of frequent pre-tokens,
then a worker-local cache backed by the tokenizer.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presslake.llm.corpus import VALID_TEXT
from presslake.llm.tokenizing import (
    iter_chunks,
    broadcast_tokenizer,
    get_worker_encoder,
)
from presslake.operators.sizing import repartition_small_input

TABLE_ENTRIES = 100_000

# The sample that populates the table is capped at 32 MB. It affects performance, never results.
_SAMPLE_TEXTS = 2048
_MAX_SAMPLED_LENGTH = 16 << 10

# Slot layout: a pre-token of up to 14 bytes, one byte for its length, one for its token count.
_KEY_BYTES = 14
_COUNT_SHIFT = np.uint64(56)
_KEY_MASK = np.array([2**64 - 1, 2**56 - 1], np.uint64)
_HASH_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)


def count_tokens(
    docs: DataFrame, tokenizer: str | None = None, table_entries: int = TABLE_ENTRIES
) -> DataFrame:
    """Add an ``n_tokens`` column with the token count of each row's full text.

    ``tokenizer`` is the path to a ``tokenizers`` JSON file or a SentencePiece ``.model``. No BOS
    or EOS token is added. Special token strings in the text are handled by the library; a JSON
    tokenizer counts each as a single token. Null or empty text has zero tokens.
    Duplicate rows and rows with a null id are processed normally, empty input returns empty
    output, and an existing ``n_tokens`` column is overwritten.
    """
    tokenizer_bc = broadcast_tokenizer(docs.sparkSession, tokenizer)
    frequent = _frequent_pre_tokens(docs, tokenizer_bc, table_entries)
    table = build_hash_table(
        frequent["pre_token"].combine_chunks(), frequent["n_tokens"].to_numpy()
    )
    table_bc = docs.sparkSession.sparkContext.broadcast(table)

    @F.arrow_udf("BIGINT")
    def count_udf(texts: pa.Array) -> pa.Array:
        encoder = get_worker_encoder(tokenizer_bc)
        totals = np.zeros(len(texts), np.int64)
        for chunk in iter_chunks(texts):
            pre_tokens, offsets = encoder.pre_tokens(texts[chunk])
            counts = lookup_counts(table_bc.value, pre_tokens.dictionary)
            is_miss = counts == 0
            counts[is_miss] = encoder.ids(
                pre_tokens.dictionary.filter(is_miss)
            ).value_lengths()
            prefix_sums = np.append(0, np.cumsum(counts[pre_tokens.indices.to_numpy()]))
            totals[chunk] = np.diff(prefix_sums[offsets])
        return pa.array(totals)

    return repartition_small_input(docs).withColumn(
        "n_tokens", count_udf(F.expr(VALID_TEXT))
    )


def build_hash_table(pre_tokens: pa.Array, counts: np.ndarray) -> np.ndarray:
    """Build an open-addressing table of short, distinct pre-tokens (16-byte slots, 50% load)."""
    table = np.zeros((2 * len(pre_tokens) + 1, 2), np.uint64)
    entries = _keys(pre_tokens)
    slots = _initial_slots(entries, len(table))
    entries[:, 1] |= counts.astype(np.uint64) << _COUNT_SHIFT
    while len(entries):
        insertable = np.flatnonzero(table[slots, 1] == 0)
        inserted = insertable[np.unique(slots[insertable], return_index=True)[1]]
        table[slots[inserted]] = entries[inserted]
        entries = np.delete(entries, inserted, 0)
        slots = (np.delete(slots, inserted) + 1) % len(table)
    return table


def lookup_counts(table: np.ndarray, pre_tokens: pa.Array) -> np.ndarray:
    """Return each pre-token's token count, or 0 on a miss. Compares full keys, not just hashes."""
    keys = _keys(pre_tokens)
    counts = np.zeros(len(pre_tokens), np.int64)
    pending = np.arange(len(keys))
    slots = _initial_slots(keys, len(table))
    while len(pending):
        entries = table[slots]
        is_hit = ((entries & _KEY_MASK) == keys[pending]).all(axis=1)
        counts[pending[is_hit]] = entries[is_hit, 1] >> _COUNT_SHIFT
        is_collision = ~is_hit & (entries[:, 1] != 0)
        pending = pending[is_collision]
        slots = (slots[is_collision] + 1) % len(table)
    return counts


def _keys(pre_tokens: pa.Array) -> np.ndarray:
    """Pack each pre-token's bytes and length into two 64-bit words.

    Oversized pre-tokens get a sentinel length that matches no table entry.
    """
    prefixes = pc.binary_slice(pre_tokens.cast(pa.binary()), 0, _KEY_BYTES + 1)
    lengths = pc.binary_length(prefixes).to_numpy()
    keys = np.zeros((len(prefixes), 16), np.uint8)
    content = np.frombuffer(prefixes.buffers()[2] or b"", np.uint8)
    keys[np.arange(16) < lengths[:, None]] = content[: lengths.sum()]
    keys[:, _KEY_BYTES] = lengths
    return keys.view("<u8")


def _initial_slots(keys: np.ndarray, num_slots: int) -> np.ndarray:
    hashes = (keys ^ (keys >> np.uint64(29))) @ _HASH_MULTIPLIERS
    return (hashes >> np.uint64(32)).astype(np.int64) % num_slots


def _frequent_pre_tokens(
    docs: DataFrame, tokenizer_bc: Broadcast, max_entries: int
) -> pa.Table:
    """Return the most frequent short pre-tokens in a bounded sample, with their token counts."""

    def find_most_frequent(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = get_worker_encoder(tokenizer_bc)
        freqs = Counter()
        for texts in (
            batch["text"][chunk]
            for batch in batches
            for chunk in iter_chunks(batch["text"])
        ):
            pre_tokens, _ = encoder.pre_tokens(texts)
            occurrences = np.bincount(pre_tokens.indices).tolist()
            freqs.update(dict(zip(pre_tokens.dictionary.to_pylist(), occurrences)))
        candidates = [
            key for key, _ in freqs.most_common() if len(key.encode()) <= _KEY_BYTES
        ]
        most_frequent = pa.array(candidates[:max_entries], pa.string())
        counts = encoder.ids(most_frequent).value_lengths()
        yield pa.record_batch({"pre_token": most_frequent, "n_tokens": counts})

    sample = docs.sample(min(1.0, _SAMPLE_TEXTS / max(docs.count(), 1)), seed=0)
    texts = sample.selectExpr(f"{VALID_TEXT} AS text")
    texts = texts.filter(f"octet_length(text) <= {_MAX_SAMPLED_LENGTH}")
    limited = texts.limit(_SAMPLE_TEXTS)
    return limited.mapInArrow(
        find_most_frequent, "pre_token STRING, n_tokens BIGINT"
    ).toArrow()
