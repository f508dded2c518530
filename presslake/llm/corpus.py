"""What the operators share: how they see a table of documents, and how they use scratch space.

A table of documents has an integer ``doc_id`` and a ``text``. Its other columns may have any names.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Concatenate, ParamSpec

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from presslake.operators.ranking import top_k
from presslake.operators.staging import stage_final_result
from presslake.sources.dataset import table_path

DOC_ID = "bigint(doc_id) AS doc_id"
TEXT = "coalesce(string(text), '')"
# Tells apart the different texts of rows that share an id.
TEXT_HASH = f"xxhash64({TEXT}) AS text_hash"
# For code that decodes the text: broken UTF-8 becomes the replacement character.
VALID_TEXT = f"make_valid_utf8({TEXT})"

_MATERIALIZED_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}

_Options = ParamSpec("_Options")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A dataset's ``documents``: doc_id, text, lang, source, n_chars and any other columns."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """A dataset's ``embeddings``, as ``id`` and ``vector``."""
    stored = spark.read.parquet(table_path(data_dir, "embeddings"))
    return stored.selectExpr("vec_id AS id", "embedding AS vector")


def wrap_row(docs: DataFrame, *working: Column | str) -> DataFrame:
    """The caller's columns inside one struct, ``row``, where no ``working`` column can clash."""
    columns = (
        F.expr(column) if isinstance(column, str) else column for column in working
    )
    return docs.select(F.struct("*").alias("row"), *columns)


def unwrap_row(rows: DataFrame, *results: str) -> DataFrame:
    """Undo :func:`wrap`. Each of ``results`` replaces the column of its name, or follows them."""
    names = rows.schema["row"].dataType.names
    columns = {name.lower(): F.col("row")[name].alias(name) for name in names}
    return rows.select(*(columns | {name.lower(): name for name in results}).values())


def deduplicate_by_key(rows: DataFrame, key: str, *order_by: Column | str) -> DataFrame:
    """The first row of each non-null key. Map tasks forward one row per key, however hot it is."""
    return top_k(rows.filter(f"{key} IS NOT NULL"), 1, order_by, [key], "_first").drop(
        "_first"
    )


@contextmanager
def stored_steps(spark: SparkSession) -> Iterator[None]:
    """The settings that steps which store their rows rely on, whatever the session's own are.

    A step's shuffle files go as soon as its rows are stored. Spark would keep them until its next
    garbage collection, so that the disks would have to hold the shuffles of all steps together.
    A join's hot key is split among tasks, even where that takes one more shuffle. And texts reach
    Python in small batches, as each batch is held several times outside the executor's heap.
    """
    before = {name: spark.conf.get(name) for name in _MATERIALIZED_STEP_SETTINGS}
    try:
        for name, value in _MATERIALIZED_STEP_SETTINGS.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def stored_result(
    operator: Callable[Concatenate[DataFrame, _Options], DataFrame],
) -> Callable[Concatenate[DataFrame, _Options], DataFrame]:
    """Run an operator as :func:`stored_steps` that leave nothing on disk but its staged result."""

    @functools.wraps(operator)
    def run(
        rows: DataFrame, *args: _Options.args, **kwargs: _Options.kwargs
    ) -> DataFrame:
        spark = rows.sparkSession
        with stored_steps(spark):
            return stage_final_result(
                spark, lambda: operator(rows, *args, **kwargs), operator.__name__
            )

    return run
