"""Size-aware helpers for broadcasting, collecting and repartitioning DataFrames."""

from __future__ import annotations

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Session config for the maximum on-disk size to broadcast; 0 disables broadcasting.
BROADCAST_SETTING = "spark.presslake.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 16 << 20
_WHOLE_FILES_FACTOR = 4

# Spark's file splits are at least 4 MB, so below 2 MB per core half of the cores are idle.
_FEW_SPLITS_BYTES_PER_CORE = 2 << 20
_MIN_REPARTITION_BYTES = 1 << 20
_MAX_REPARTITION_TASKS = 32
_PACKED_BYTES_PER_TASK = 32 << 20


class TooManyRows(ValueError):
    """Raised when a small, manually maintained table exceeds its row limit."""


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether ``df`` is known to be small enough to broadcast.

    Uses the optimizer's size estimate, which is the file size for a stored or staged table and
    far too high for plans it cannot estimate, such as joins. After column pruning the estimate
    is a heuristic fraction that may be too low, so the total size of the input files must also
    be within four times the threshold.
    """
    threshold = int(
        df.sparkSession.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )
    estimated_bytes = _plan_size_bytes(df._jdf.queryExecution().optimizedPlan())
    return (
        estimated_bytes < threshold
        and _input_bytes(df) < _WHOLE_FILES_FACTOR * threshold
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` :func:`is_broadcastable`, otherwise return it unchanged."""
    return F.broadcast(df) if is_broadcastable(df) else df


def tasks_for_small_input(df: DataFrame) -> int | None:
    """Return a task count if the input is so small that Spark would use too few, else None."""
    num_tasks = min(get_parallelism(df.sparkSession), _MAX_REPARTITION_TASKS)
    return (
        num_tasks if _input_bytes(df) < num_tasks * _FEW_SPLITS_BYTES_PER_CORE else None
    )


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition an input of a few megabytes across the cores before expensive per-row work.

    Large inputs already have enough splits and are returned unchanged, as are inputs too small
    to justify a shuffle.
    """
    if df.isStreaming or _input_bytes(df) < _MIN_REPARTITION_BYTES:
        return df
    num_tasks = tasks_for_small_input(df)
    return df.repartition(num_tasks) if num_tasks else df


def coalesce_small_files(df: DataFrame) -> DataFrame:
    """Coalesce a scan so each task reads many small files. Spark packs at most 32 by default."""
    num_tasks = math.ceil(_input_bytes(df) / _PACKED_BYTES_PER_TASK)
    return df.coalesce(max(num_tasks, get_parallelism(df.sparkSession)))


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks that can run concurrently."""
    return spark.sparkContext.defaultParallelism


def try_collect(df: DataFrame, max_rows: int) -> list[Row] | None:
    """Collect all rows, or return None if they exceed ``max_rows``. Fetches at most one extra."""
    rows = df.limit(max_rows + 1).collect()
    return rows if len(rows) <= max_rows else None


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect all rows, or raise :class:`TooManyRows` if there are more than ``max_rows``."""
    rows = try_collect(df, max_rows)
    if rows is None:
        raise TooManyRows(f"{description} has more than {max_rows} rows")
    return rows


def create_local_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small single-partition DataFrame of known size that needs no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(struct))
    return spark.createDataFrame(arrow_table, struct).coalesce(1)


def _input_bytes(df: DataFrame) -> int:
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(_plan_size_bytes(sources.apply(i)) for i in range(sources.size()))


def _plan_size_bytes(plan) -> int:
    return int(str(plan.stats().sizeInBytes()))
