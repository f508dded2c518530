"""JSON readers and writers for a scorer's input (article texts) and output (scores).

In the *keyed* layouts each file is a single JSON object that must fit in one task's memory, so
the writers split the rows across enough files to keep each one small. JSON Lines has no such
limit and is the scoring job's output format.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from presslake.functions.fields import score_value

TEXT_FIELDS = ("headline", "abstract", "lead_paragraph", "web_url")
BYTES_PER_FILE = 16 << 20

_TEXT_TYPE = f"STRUCT<{', '.join(f'{name}: STRING' for name in TEXT_FIELDS)}>"
_ENTRY_TYPE = "ARRAY<STRUCT<article_id: STRING, headline: STRING, score: STRING>>"


def write_article_text_files(
    texts: DataFrame, path: str, file_bytes: int = BYTES_PER_FILE
) -> None:
    """Write ``{article_id: {headline, abstract, lead_paragraph, web_url}}`` objects."""
    _write_keyed(texts, F.col("article_id"), F.struct(*TEXT_FIELDS), path, file_bytes)


def read_article_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per JSON key, with ``article_id`` and the :data:`TEXT_FIELDS`."""
    return _read_keyed(spark, path, _TEXT_TYPE).select(
        F.col("key").alias("article_id"), "value.*"
    )


def write_score_files(
    entries: DataFrame, path: str, file_bytes: int = BYTES_PER_FILE
) -> None:
    """Write ``{entry_id: [{article_id, headline, score}]}`` objects, with scores as strings."""
    entry = F.struct(
        "article_id", "headline", F.col("score").cast("string").alias("score")
    )
    _write_keyed(
        entries, F.col("entry_id").cast("string"), F.array(entry), path, file_bytes
    )


def read_score_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per JSON key, with ``entry_id``, ``article_id``, ``headline`` and ``score``.

    ``score`` is the raw string; ``headline_score`` is its numeric value if between 0 and 1.
    """
    return (
        _read_keyed(spark, path, _ENTRY_TYPE)
        .select(
            F.col("key").try_cast("long").alias("entry_id"),
            F.get("value", 0).alias("entry"),
        )
        .select("entry_id", "entry.*")
        .withColumn("headline_score", score_value(F.col("score")).cast("float"))
    )


def write_score_lines(scores_df: DataFrame, path: str) -> None:
    """Write ``article_id``, ``headline`` and ``score`` as JSON Lines."""
    scores_df.select("article_id", "headline", "score").write.json(
        path, ignoreNullFields=False
    )


def read_score_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of :func:`write_score_lines`. A malformed line fails the job."""
    schema = "article_id STRING, headline STRING, score DOUBLE"
    return spark.read.json(str(path), schema, mode="FAILFAST", lineSep="\n")


def read_scores(spark: SparkSession, path: str) -> DataFrame:
    """Read score files, all keyed or all JSON Lines, detecting the format from the first line."""
    has_article_id = "get_json_object(value, '$.article_id') IS NOT NULL"
    first_row = spark.read.text(str(path)).selectExpr(has_article_id).first()
    return (
        read_score_lines if first_row is None or first_row[0] else read_score_files
    )(spark, path)


def _write_keyed(
    df: DataFrame, key: Column, value: Column, path: str, file_bytes: int
) -> None:
    """Serialize rows as ``"key": value`` members and split each Arrow batch into files by size.

    This takes a single pass, since the total size is not needed, and avoids the shuffle of an
    aggregation. A file exceeds ``file_bytes`` by at most one member.
    """

    def split_into_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = None
        for batch in batches:
            members = batch["member"]
            cumulative_bytes = np.cumsum(pc.binary_length(members).to_numpy() + 1)
            _, start_indices = np.unique(
                cumulative_bytes // file_bytes, return_index=True
            )
            chunks = pa.ListArray.from_arrays([*start_indices, len(members)], members)
            yield pa.record_batch(
                {"members": pc.binary_join(chunks, pa.scalar(",", members.type))}
            )
        if members is None:
            # Spark may write a file even for an empty partition, and an empty file is invalid JSON.
            yield pa.record_batch({"members": [""]})

    row_json = F.to_json(F.create_map(key, value), {"ignoreNullFields": "false"}).alias(
        "json"
    )
    members_df = df.select(row_json).selectExpr(
        "substring(json, 2, length(json) - 2) AS member"
    )
    files_df = members_df.mapInArrow(split_into_files, "members STRING")
    files_df.selectExpr("concat('{', members, '}')").write.option(
        "maxRecordsPerFile", 1
    ).text(path)


def _read_keyed(spark: SparkSession, path: str, value_type: str) -> DataFrame:
    """Read key-value rows, failing on a malformed file rather than silently dropping its rows."""
    parsed = F.from_json("value", f"MAP<STRING, {value_type}>", {"mode": "FAILFAST"})
    return spark.read.text(str(path), wholetext=True).select(F.explode(parsed))
