"""Merge-on-read updates: change a few keys of a large table by appending deltas (amendments)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from presslake.operators.sizing import broadcast_if_small


def delta_schema(schema: StructType, key: str) -> StructType:
    """Return the delta schema: the key, the ``run`` number and all current ``rows`` for the key."""
    return StructType([schema[key]]).add("run", "long").add("rows", ArrayType(schema))


def to_deltas(
    df: DataFrame, key: str, run: int, delete_keys: DataFrame | None
) -> DataFrame:
    """Build one delta per key in ``df``, plus a tombstone for each other key in ``delete_keys``."""
    keyed = df.select(key, F.struct("*").alias("row"))
    if delete_keys is not None:
        keyed = keyed.unionByName(delete_keys.select(key), allowMissingColumns=True)
    return keyed.groupBy(key).agg(
        F.expr(f"{run}L AS run"), F.expr("collect_list(row) AS rows")
    )


def amended(base: DataFrame, deltas: DataFrame, key: str) -> DataFrame:
    """Return ``base`` with the rows of each changed key replaced by those of its latest delta."""
    unchanged = base.join(broadcast_if_small(deltas.select(key)), key, "anti")
    latest_deltas = deltas.groupBy(key).agg(F.expr("max_by(rows, run) AS rows"))
    return latest_deltas.selectExpr("inline(rows)").unionByName(unchanged)
