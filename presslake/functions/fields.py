"""Parsers for an article's raw scalar fields. Unparseable values become null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_PAGE = r"(?s)\A *([0-9]+(?:\.[0-9]+)?) *"
_DECIMAL_NUMBER = r"\A\s*[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*\z"


def article_id(uri: Column) -> Column:
    """Extract the last segment of a URI (the whole URI if it has no slash), or null if empty."""
    return F.nullif(F.substring_index(uri, "/", -1), F.lit(""))


def publication_date(pub_date: Column) -> Column:
    """Parse the date prefix of a timestamp string, without time zone conversion."""
    date_str = F.substring(pub_date, 1, 10)
    return F.when(
        date_str.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"),
        date_str.try_cast("date"),
    )


def page_number(raw_page: Column) -> Column:
    """Parse a print page number, ignoring a one-character suffix such as the section in ``25A``."""
    return F.regexp_extract(raw_page, _PAGE + r".?\z", 1).try_cast("float")


def page_outcome(raw_page: Column) -> Column:
    """Classify :func:`page_number` input as ``number``, ``suffix``, ``empty`` or ``unreadable``."""
    return (
        F.when(raw_page.rlike(_PAGE + r"\z"), "number")
        .when(raw_page.rlike(_PAGE + r".\z"), "suffix")
        .when(raw_page == "", "empty")
        .when(raw_page.isNotNull(), "unreadable")
    )


def score_value(score: Column) -> Column:
    """Parse a score in [0, 1]. ``3.e-05`` and ``1.`` are valid; ``nan`` and ``0,5`` become null."""
    number = F.when(score.rlike(_DECIMAL_NUMBER), score).try_cast("double")
    return F.when(number.between(0, 1), F.abs(number))


def unless_blank(name: Column) -> Column:
    """Convert the archive's placeholders for a missing desk, section or type to null."""
    return F.when(~name.isin("", "None"), name)


def list_length(items: Column) -> Column:
    """Return the array size, or 0 for a null array."""
    return F.coalesce(F.array_size(items), F.lit(0))
