"""Stage intermediate results in the shared checkpoint folder so they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F

from presslake.filesystem import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "scratch_scope", default=None
)
_staged: WeakKeyDictionary[DataFrame, TemporaryFolder] = WeakKeyDictionary()


def stage(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``df`` to shared storage and return a DataFrame that reads it back.

    This truncates the lineage like ``checkpoint()``, but supports column pruning and gives the
    optimizer an accurate size, which lets it broadcast or split a later join.
    """
    return _materialize(df, _new_folder(df.sparkSession, purpose))


def stage_with_metrics(
    df: DataFrame, purpose: str, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """:func:`stage` ``df`` and also return the named SQL ``aggregates`` observed on write."""
    observation = Observation()
    agg_exprs = (F.expr(f"{sql} AS {name}") for name, sql in aggregates.items())
    return stage(df.observe(observation, *agg_exprs), purpose), observation.get


def stage_final_result(
    spark: SparkSession, build: Callable[[], DataFrame], purpose: str
) -> DataFrame:
    """:func:`stage` the result of ``build`` and delete any intermediate results it staged."""
    folder = _new_folder(spark, purpose)
    with scratch_scope():
        return _materialize(build(), folder)


def drop_staged(*tables: DataFrame) -> None:
    """Delete the files of tables returned by :func:`stage`. Call only after their last read."""
    for table in tables:
        _staged.pop(table).remove()


def writer_without_success_marker(df: DataFrame) -> DataFrameWriter:
    """Return a writer that omits ``_SUCCESS``, for folders that are only published once complete."""
    return df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder under the shared checkpoint folder, deleted on application exit."""
    return _new_folder(spark, purpose).path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders created in the block. Streams need this per batch."""
    folders: list[TemporaryFolder] = []
    token = _scope.set(folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in folders:
            folder.remove()


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as each query finishes instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def _new_folder(spark: SparkSession, purpose: str) -> TemporaryFolder:
    folder = TemporaryFolder(spark, _get_checkpoint_root(spark), f"presslake-{purpose}")
    if (scope := _scope.get()) is not None:
        scope.append(folder)
    return folder


def _materialize(df: DataFrame, folder: TemporaryFolder) -> DataFrame:
    writer_without_success_marker(df).mode("append").parquet(folder.path)
    staged_df = df.sparkSession.read.schema(df.schema).parquet(folder.path)
    _staged[staged_df] = folder
    return staged_df


def _get_checkpoint_root(spark: SparkSession) -> str:
    """Return the configured checkpoint folder. Only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(TemporaryFolder(spark, tempfile.gettempdir(), "presslake").path)
    return sc.getCheckpointDir()
