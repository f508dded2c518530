"""Update-only MERGE for stored Parquet tables: apply a source's non-key columns to matching rows.

No rows are inserted or deleted, and no-op updates trigger no writes. The source must have one row
per key, and should be staged because it is read more than once. ``only_if_greater`` names a version
column that must increase for an update to apply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from presslake.operators.sizing import broadcast_if_small, is_broadcastable
from presslake.operators.staging import stage, stage_with_metrics
from presslake.sinks.store import Transaction


def update_matched(
    tx: Transaction,
    table: str,
    source: DataFrame,
    key: str,
    only_if_greater: str | None = None,
) -> DataFrame:
    """Merge in bulk by rewriting the partitions that contain changed rows (copy-on-write).

    Returns the keys that have a null in any column set by ``source`` after the merge. A single
    column-pruned join finds both these keys and the affected partitions.
    """
    has_null = " OR ".join(f"{name} IS NULL" for name in source.columns if name != key)
    flagged = _merge_rows(tx.read(table), source, key, only_if_greater).selectExpr(
        key,
        f"{has_null} AS unset",
        f"IF(_changed, {tx.partition_value(table)}, NULL) AS touched",
    )
    observation = Observation()
    observed = flagged.observe(observation, F.expr("collect_set(touched) AS touched"))
    keys_with_nulls = stage(observed.filter("unset").select(key), "unset")

    def apply_updates(target: DataFrame) -> DataFrame:
        return _merge_rows(target, source, key, only_if_greater).drop("_changed")

    if changed_partitions := observation.get["touched"]:
        # If the source is broadcast, the target rows are rewritten without a shuffle.
        tx.rewrite(
            table, changed_partitions, apply_updates, clustered=is_broadcastable(source)
        )
    return keys_with_nulls


def amend_matched(
    tx: Transaction,
    table: str,
    source: DataFrame,
    key: str,
    only_if_greater: str | None = None,
) -> None:
    """Merge a small batch by appending only the changed rows as deltas (merge-on-read)."""
    merged = _merge_rows(tx.read(table), source, key, only_if_greater, how="inner")
    changed, metrics = stage_with_metrics(
        merged.filter("_changed"), "changed", rows="count(*)"
    )
    if metrics["rows"]:
        tx.amend(table, key, changed.drop("_changed"))


def _merge_rows(
    target: DataFrame,
    source: DataFrame,
    key: str,
    only_if_greater: str | None,
    how: str = "left",
) -> DataFrame:
    """Return the merged rows with a ``_changed`` flag marking those that were updated."""
    update_cols = [name for name in source.columns if name != key]
    updates = broadcast_if_small(source).selectExpr(
        key, f"struct({', '.join(update_cols)}) AS _new"
    )
    is_unchanged = " AND ".join(f"_new.{name} <=> {name}" for name in update_cols)
    should_update = f"_new IS NOT NULL AND NOT ({is_unchanged})"
    if only_if_greater:
        should_update += (
            f" AND ({only_if_greater} >= _new.{only_if_greater}) IS NOT TRUE"
        )
    flagged = target.join(updates, key, how).withColumn(
        "_changed", F.expr(should_update)
    )
    assignments = {
        name: F.expr(f"IF(_changed, _new.{name}, {name})") for name in update_cols
    }
    return flagged.withColumns(assignments).drop("_new")
