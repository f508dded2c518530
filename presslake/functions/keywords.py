"""Helpers for an article's keyword array. A keyword's kind is determined solely by its ``name``.

The array is read field by field (``keywords.name``, ``keywords.value``) and zipped back together.
This lets Spark prune the other nested fields from the Parquet scan, which it cannot do when the
whole array is passed to a function.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PERSONS = "persons"
ORGANIZATIONS = "organizations"
PLACES = "glocations"
TOPICS = "subject"
CREATIVE_WORKS = "creative_works"

# Maps each kind stored in the warehouse to its subject_id.
SUBJECT_IDS = {PERSONS: 1, ORGANIZATIONS: 2, PLACES: 3, TOPICS: 4}

OTHER_KINDS = (ORGANIZATIONS, PLACES, TOPICS)
ALL_KINDS = (*SUBJECT_IDS, CREATIVE_WORKS)

# SQL expressions that split a ``tag`` from :func:`distinct_tags` into kind and subject.
TAG_PARTS = (
    "substring_index(tag, ':', 1) AS kind",
    "substring(tag, instr(tag, ':') + 1) AS subject",
)


def kinds_to_sql_list(*kinds: str) -> str:
    """Format the kinds as a SQL ``IN`` list. Raises ``ValueError`` for an unknown kind."""
    unknown = [kind for kind in kinds if kind not in ALL_KINDS]
    if unknown:
        raise ValueError(
            f"unknown keyword kinds {unknown}; choose from {list(ALL_KINDS)}"
        )
    return "(" + ", ".join(f"'{kind}'" for kind in kinds) + ")"


def explode_keywords(
    df: DataFrame,
    kinds: Sequence[str],
    *keep_cols: Column | str,
    extra: Sequence[str] = (),
) -> DataFrame:
    """Explode articles into one row per non-empty keyword of the given kinds, keeping duplicates.

    Each row has the article's ``keep_cols`` plus the keyword's ``kind``, raw ``value`` and
    ``extra`` fields. This supports whole-stage codegen, so prefer it to the array functions
    below unless an article's keywords are needed together.
    """
    arrays_df = df.select(
        *keep_cols, *(f"keywords.{field}" for field in ("name", "value", *extra))
    )
    fields = ", ".join(("value", *extra))
    exploded_df = arrays_df.selectExpr(
        *arrays_df.columns[: len(keep_cols)],
        f"inline(arrays_zip(name, {fields})) AS (kind, {fields})",
    )
    return exploded_df.filter(f"kind IN {kinds_to_sql_list(*kinds)} AND value != ''")


def filter_keywords(*kinds: str) -> Column:
    """Return non-empty keywords (``name``, ``value``) of the given kinds, keeping duplicates."""
    return F.expr(_non_empty_keywords_sql(*kinds))


def keyword_values(kind: str) -> Column:
    """Return the raw keyword values of one kind, preserving order and duplicates."""
    return F.expr(
        f"{_filter_keywords_sql(f'k.name IN {kinds_to_sql_list(kind)}')}.value"
    )


def distinct_subjects(kind: str) -> Column:
    """Return the distinct non-empty values of one kind, uppercased for subject comparison."""
    return F.expr(
        f"array_distinct(transform({_non_empty_keywords_sql(kind)}, k -> upper(k.value)))"
    )


def distinct_tags(*kinds: str) -> Column:
    """Return the :func:`distinct_subjects` of several kinds as ``<kind>:<subject>`` tags.

    Tags are strings because ``array_distinct`` hashes strings but compares structs pairwise.
    """
    tag_sql = "concat(k.name, ':', upper(k.value))"
    return F.expr(
        f"array_distinct(transform({_non_empty_keywords_sql(*kinds)}, k -> {tag_sql}))"
    )


def _non_empty_keywords_sql(*kinds: str) -> str:
    return _filter_keywords_sql(
        f"k.name IN {kinds_to_sql_list(*kinds)} AND k.value != ''"
    )


def _filter_keywords_sql(condition: str) -> str:
    return f"filter(arrays_zip(keywords.name, keywords.value), k -> {condition})"
