"""Select an input reader by path: Parquet if it ends in ``.parquet``, otherwise a text format."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from presslake.sources import delimited, keyed_json
from presslake.sources.dataset import SCHEMAS, read_parquet, stream_parquet
from presslake.sources.page_folders import read_page_folders, stream_page_folders

_TEXT_READERS = {
    "search_pages": read_page_folders,
    "headline_scores": keyed_json.read_scores,
    "lexicon": delimited.read_lexicon,
}


def open_input(
    spark: SparkSession, path: str, table: str, *, line_breaks: bool = True
) -> DataFrame:
    """Read the input ``table`` from ``path`` with its declared column types.

    The text format depends on the table: per-state folders for pages, keyed JSON or JSON Lines
    for scores, TSV for the lexicon, JSON Lines for articles and CSV with a header for the rest.
    Disabling ``line_breaks`` lets Spark split a CSV file without multiline fields across tasks.
    """
    if _is_parquet(path):
        return read_parquet(spark, path, table)
    if table in _TEXT_READERS:
        return _TEXT_READERS[table](spark, path)
    if table == "articles":
        return spark.read.json(str(path), SCHEMAS[table], mode="FAILFAST")
    if table in ("raw_headlines", "labelled_headlines"):
        return delimited.read_headlines(spark, path, line_breaks=line_breaks)
    return delimited.read_csv(spark, path, SCHEMAS[table], line_breaks=line_breaks)


def open_page_stream(spark: SparkSession, path: str) -> DataFrame:
    """Stream search pages from Parquet files or per-state folders at ``path``."""
    if _is_parquet(path):
        return stream_parquet(spark, path, "search_pages")
    return stream_page_folders(spark, path)


def fingerprint(spark: SparkSession, *paths: str) -> str:
    """Hash the files' paths, sizes and modification times without reading their content."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files_df = reader.load([str(path) for path in paths])
    digest_expr = "bit_xor(xxhash64(path, length, modificationTime))"
    return files_df.selectExpr(f"concat_ws(':', count(*), {digest_expr})").first()[0]


def _is_parquet(path: str) -> bool:
    return str(path).rstrip("/").endswith(".parquet")
