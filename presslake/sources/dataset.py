"""Dataset readers. A dataset has one ``<table>.parquet`` file or folder per input table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

FILES_PER_BATCH = 10_000

HEADLINE_TYPE = "STRUCT<main: STRING, kicker: STRING, print_headline: STRING>"
KEYWORDS_TYPE = (
    "ARRAY<STRUCT<name: STRING, value: STRING, rank: BIGINT, major: STRING>>"
)
BYLINE_TYPE = """STRUCT<original: STRING, organization: STRING, person: ARRAY<STRUCT<
    firstname: STRING, middlename: STRING, lastname: STRING, qualifier: STRING, title: STRING,
    role: STRING, organization: STRING, rank: BIGINT>>>"""

SCHEMAS = {
    "search_pages": """response_id BIGINT, state_name STRING, page_no INT,
        fetched_at TIMESTAMP_NTZ, body STRING""",
    "articles": f"""article_id STRING, web_url STRING, abstract STRING, lead_paragraph STRING,
        source STRING, print_page STRING, print_section STRING, pub_date STRING,
        document_type STRING, news_desk STRING, section_name STRING, subsection_name STRING,
        type_of_material STRING, word_count BIGINT, headline {HEADLINE_TYPE},
        byline {BYLINE_TYPE}, keywords {KEYWORDS_TYPE}""",
    "article_ids": "fact_id BIGINT, article_id STRING",
    "headline_scores": "entry_id BIGINT, article_id STRING, headline STRING, score STRING",
    "raw_headlines": "headline_id BIGINT, publish_date DATE, headline_text STRING",
    "labelled_headlines": "headline_id BIGINT, publish_date DATE, headline_text STRING, label INT",
    "lexicon": "term STRING, value INT",
    "model_weights": "token STRING, weight DOUBLE",
    "article_types": "article_type_id BIGINT, article_type STRING",
    "news_desks": "news_desk_id BIGINT, news_desk STRING",
    "section_names": "section_name_id BIGINT, section_name STRING",
    "states": "state_name STRING, continental BOOLEAN",
    "saved_searches": """search_id BIGINT, name STRING, query STRING, filter_string STRING,
        begin_date DATE, end_date DATE, sort_order STRING, page_no INT""",
}


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table within a dataset."""
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def read_parquet(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read Parquet from ``path`` using the declared schema of ``table``."""
    return spark.read.schema(SCHEMAS[table]).parquet(str(path))


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one table from a dataset."""
    return read_parquet(spark, table_path(data_dir, table), table)


def read_tables(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    """Read several tables from a dataset."""
    return [read_table(spark, data_dir, table) for table in tables]


def file_stream(
    spark: SparkSession, schema: str, files_per_batch: int
) -> DataStreamReader:
    """Return a stream reader that limits files per micro-batch and never skips files by age."""
    reader = spark.readStream.schema(schema)
    return reader.options(maxFilesPerTrigger=files_per_batch, maxFileAge="36500d")


def stream_parquet(
    spark: SparkSession, path: str, table: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream existing and new files; the streaming equivalent of :func:`read_parquet`."""
    # The braces turn the path into a glob, the only form in which the file source accepts a
    # single file as well as a folder.
    parent, sep, basename = str(path).rstrip("/").rpartition("/")
    return file_stream(spark, SCHEMAS[table], files_per_batch).parquet(
        f"{parent}{sep}{{{basename}}}"
    )


def stream_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one table from a dataset as a stream."""
    return stream_parquet(spark, table_path(data_dir, table), table)
