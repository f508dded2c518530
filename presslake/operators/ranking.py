"""Deduplication and top-k operators that never shuffle a whole group into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from presslake.operators.sizing import tasks_for_small_input
from presslake.operators.skew import SALT_EXPR

# At or above this k, the combined top rows of all map tasks could overload a single task.
_LARGE_K_THRESHOLD = 50


def first_per_key(
    df: DataFrame, key: str, order_by: Sequence[str], *aggs: Column
) -> DataFrame:
    """Return the first row per key by ``order_by``, plus any extra aggregates in ``aggs``.

    This is an aggregation, so every map task emits one row per key regardless of skew.
    """
    payload = ", ".join(f"`{column}`" for column in df.columns if column != key)
    first_row = F.expr(
        f"min_by(struct({payload}), struct({', '.join(order_by)})) AS _first"
    )
    return df.groupBy(key).agg(first_row, *aggs).select("*", "_first.*").drop("_first")


def top_k(
    df: DataFrame,
    k: int,
    order_by: Sequence[Column | str],
    per: Sequence[str] = (),
    name: str = "position",
) -> DataFrame:
    """Return the top ``k`` rows, overall or ``per`` group, with a 1-based rank in column ``name``.

    Map tasks limit each group to ``k`` rows before the shuffle: Spark pushes down a filter on
    ``row_number`` for ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``.
    For large ``k``, results are merged in two phases, so the final task of a group receives a
    bounded number of rows regardless of the number of map tasks.
    """

    def take_top(input_df: DataFrame, *partition_cols: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return input_df.withColumn(name, row_number).filter(f"{name} <= {int(k)}")

    if k >= _LARGE_K_THRESHOLD and (per or not tasks_for_small_input(df)):
        df = take_top(df.selectExpr("*", SALT_EXPR), *per, "lane").drop("lane", name)
    return take_top(df, *per) if per else take_top(df.orderBy(*order_by).limit(k))
