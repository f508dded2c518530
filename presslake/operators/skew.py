"""Helpers for handling skewed keys and for joining small batches to large tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presslake.operators.sizing import is_broadcastable

HOT_KEY_THRESHOLD = 50_000
MAX_HOT_KEYS = 10_000

# Salt for large partial results, such as sketches and long top-k lists. All rows of a map task get
# the same salt, so map-side aggregation stays fully effective. Merging by salt first prevents a
# single task from receiving the partial results of all map tasks.
SALT_EXPR = "spark_partition_id() % 256 AS lane"


def join_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], count_col: str
) -> DataFrame:
    """Inner join ``df`` to its ``summary``, which has one row per key with that key's row count.

    A small summary is broadcast. For a large one, only the hot keys (highest ``count_col``) are
    broadcast, so their rows avoid the shuffle. The remaining rows are shuffled, and each of their
    keys has either few rows or less than 0.01% of the total.

    Both sides may be read twice, so they should be stored or staged tables.
    """
    keys = list(keys)
    if is_broadcastable(summary):
        return df.join(F.broadcast(summary), keys)
    hot_candidates = summary.filter(F.col(count_col) >= HOT_KEY_THRESHOLD)
    hot_keys = hot_candidates.orderBy(F.desc(count_col), *keys).limit(MAX_HOT_KEYS)
    non_skewed_df = df.join(F.broadcast(hot_keys.select(*keys)), keys, "anti")
    return df.join(F.broadcast(hot_keys), keys).unionByName(
        non_skewed_df.join(summary, keys)
    )


def prefilter_by_batch_keys(table: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Prefilter ``table`` for a join, keeping at least the rows whose key is in ``batch``.

    A left or anti join cannot broadcast its left side, so joining a small batch would shuffle all
    of a large table. Filtering by the batch's keys first means the table is only scanned.
    """
    batch_keys = batch.select(key)
    if is_broadcastable(table) or not is_broadcastable(batch_keys):
        return table
    return table.join(F.broadcast(batch_keys.distinct()), key, "semi")
