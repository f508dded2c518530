"""CSV and TSV readers and writers for headlines, training sets, the lexicon and lookup tables.

Quoting follows RFC 4180. An empty field is null, a quoted empty field is the empty string, and
whitespace is never trimmed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from presslake.operators.numbering import number_rows
from presslake.sources.dataset import SCHEMAS

# Column types of a headline file. Dates are read as strings because they come in two formats.
HEADLINE_COLUMNS = {
    "headline_id": "BIGINT",
    "publish_date": "STRING",
    "headline_text": "STRING",
    "lexicon_score": "BIGINT",
    "label": "INT",
}

_PUBLISH_DATE = """IF(contains(publish_date, '-'), date(publish_date),
                      to_date(publish_date, 'yyyyMMdd')) AS publish_date"""

_ROWS_PER_FILE = 250_000

# Spark reads a field that equals nullValue as null even if it is quoted. A sentinel that never
# occurs in the data ensures that only unquoted empty fields become null.
_NULL_SENTINEL = "\0null\0"


def write_csv(df: DataFrame, path: str, *, sep: str = ",", header: bool = True) -> None:
    """Write CSV with a cap on rows per file, because multiline CSV files are not splittable."""
    df.write.option("maxRecordsPerFile", _ROWS_PER_FILE).csv(
        path,
        sep=sep,
        header=header,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str,
    *,
    sep: str = ",",
    header: bool = True,
    line_breaks: bool = True,
) -> DataFrame:
    """Read CSV with an explicit schema, failing on a mismatched header or malformed value.

    With ``line_breaks``, fields may span lines and each file is read by one task. Disable it
    for a single large file without multiline fields so that Spark can split it across tasks.
    """
    return spark.read.csv(
        str(path),
        schema,
        sep=sep,
        header=header,
        escape='"',
        multiLine=line_breaks,
        nullValue=_NULL_SENTINEL,
        enforceSchema=not header,
        mode="FAILFAST",
    )


def read_headlines(
    spark: SparkSession, path: str, *, line_breaks: bool = True
) -> DataFrame:
    """Read raw or labelled headlines, selecting the :data:`HEADLINE_COLUMNS` in the header.

    Column order, case and extra columns are ignored. Dates are ``yyyy-MM-dd`` or ``yyyyMMdd``.
    If there is no ``headline_id`` column, ids are assigned by sorting on row content, so that
    seeded sampling is reproducible regardless of how the data is split into files.
    """
    header = [name.lower() for name in spark.read.csv(str(path), header=True).columns]
    if "headline_text" not in header:
        raise ValueError(f"{path} has no column headline_text, only {header}")
    schema = ", ".join(
        f"`{name}` {HEADLINE_COLUMNS.get(name, 'STRING')}" for name in header
    )
    known_cols = [name for name in HEADLINE_COLUMNS if name in header]
    df = read_csv(spark, path, schema, line_breaks=line_breaks).selectExpr(
        *(_PUBLISH_DATE if name == "publish_date" else name for name in known_cols)
    )
    if "headline_id" in known_cols:
        return df
    return number_rows(df, known_cols, "headline_id").select("headline_id", *known_cols)


def write_lexicon(lexicon_df: DataFrame, path: str) -> None:
    """Write ``term`` and ``value`` as TSV without a header."""
    write_csv(lexicon_df.select("term", "value"), path, sep="\t", header=False)


def read_lexicon(spark: SparkSession, path: str) -> DataFrame:
    """Read a sentiment lexicon (``term``, ``value``) from TSV without a header."""
    return read_csv(spark, path, SCHEMAS["lexicon"], sep="\t", header=False)
