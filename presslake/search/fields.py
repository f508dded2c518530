"""Searchable article fields and their predicates.

Each field has a list of values per article, and a predicate is true if any value satisfies it.
Predicates never return null, so they are safe to negate. The match type depends on the field:

* ``news_desk``, ``persons``, ``source``, ...: case-insensitive match on the whole value
* ``document_type``, ``web_url``, ``print_page``, dates and numbers: exact match
* ``text``, ``body``, ``headline``, ``byline``, ``secpg`` and any ``<field>.contains``: word match
* any ``<field>.search``: word prefix match
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from presslake.functions import keywords
from presslake.functions.fields import publication_date
from presslake.functions.keywords import ALL_KINDS
from presslake.functions.text import (
    has_all_words,
    has_phrase,
    tokenize_query,
    words_starting_with,
)

# The field to search when a query does not specify one.
DEFAULT_FIELD = "text"

_WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def published() -> Column:
    """Return the publication date parsed from ``pub_date``."""
    return publication_date(F.col("pub_date"))


def _column_getter(name: str) -> Callable[[], Column]:
    return lambda: F.col(name)


def _concat_getter(field: str) -> Callable[[], Column]:
    return lambda: F.concat_ws(" ", *_COMPOSITE_FIELDS[field])


_COMPOSITE_FIELDS = {
    DEFAULT_FIELD: ("headline.main", "abstract", "lead_paragraph", "byline.original"),
    "body": ("abstract", "lead_paragraph"),
    "secpg": ("print_section", "print_page"),
}
_FULL_TEXT_FIELDS = {
    **{field: _concat_getter(field) for field in _COMPOSITE_FIELDS},
    "headline": _column_getter("headline.main"),
    "byline": _column_getter("byline.original"),
}
_CASE_INSENSITIVE_FIELDS = {
    "kicker": _column_getter("headline.kicker"),
    "news_desk": _column_getter("news_desk"),
    "print_section": _column_getter("print_section"),
    "section_name": _column_getter("section_name"),
    "source": _column_getter("source"),
    "subsection_name": _column_getter("subsection_name"),
    "type_of_material": _column_getter("type_of_material"),
    "day_of_week": lambda: F.get(F.lit(list(_WEEKDAYS)), F.weekday(published())),
}
_EXACT_MATCH_FIELDS = {
    "document_type": _column_getter("document_type"),
    "print_page": _column_getter("print_page"),
    "web_url": _column_getter("web_url"),
}
_RANGE_FIELDS = {
    "pub_date": published,
    "pub_month": lambda: F.month(published()),
    "pub_year": lambda: F.year(published()),
    "word_count": _column_getter("word_count"),
}
_SINGLE_VALUED_FIELDS = (
    _FULL_TEXT_FIELDS | _CASE_INSENSITIVE_FIELDS | _EXACT_MATCH_FIELDS | _RANGE_FIELDS
)


def get_field_value(field: str) -> Column:
    """Return the value of a single-valued (non-keyword) field."""
    if field not in _SINGLE_VALUED_FIELDS:
        valid_fields = sorted([*_SINGLE_VALUED_FIELDS, *ALL_KINDS])
        raise ValueError(f"unknown search field {field!r}; choose from {valid_fields}")
    return _SINGLE_VALUED_FIELDS[field]()


def get_field_values(field: str) -> Column:
    """Return the values of any field as an array, preserving their order."""
    return (
        keywords.keyword_values(field)
        if field in ALL_KINDS
        else F.array(get_field_value(field))
    )


def matches(field: str, *queries: str, phrase: bool = False) -> Column:
    """Check whether the field matches any of ``queries``; ``phrase`` requires consecutive words."""
    name, _, mode = field.partition(".")
    if mode not in ("", "contains", "search"):
        raise ValueError(
            f"unknown search field {field!r}; a name may end in .contains or .search"
        )

    def matches_query(value: Column, query: str) -> Column:
        if mode == "search":
            return _has_prefixes(value, tokenize_query(query))
        if mode == "contains" or name in _FULL_TEXT_FIELDS:
            return (has_phrase if phrase else has_all_words)(
                value, tokenize_query(query)
            )
        if name in _RANGE_FIELDS:
            return value == _parse_range_value(name, query)
        return (
            value == query
            if name in _EXACT_MATCH_FIELDS
            else F.upper(value) == query.upper()
        )

    return _any_value_matches(
        name,
        lambda value: reduce(or_, (matches_query(value, query) for query in queries)),
    )


def exists(field: str) -> Column:
    """Check whether the field, or any part of a composite, is non-null. Empty strings count."""
    if field in _COMPOSITE_FIELDS:
        return F.isnotnull(F.coalesce(*_COMPOSITE_FIELDS[field]))
    return _any_value_matches(field, lambda value: value.isNotNull())


def between(
    field: str, lower: date | int | str | None, upper: date | int | str | None
) -> Column:
    """Check whether a date or number is in an inclusive range; None leaves a side unbounded."""
    if field not in _RANGE_FIELDS:
        raise ValueError(f"{field!r} has no order; choose from {list(_RANGE_FIELDS)}")
    value = get_field_value(field)
    in_range = value.isNotNull()
    if lower is not None:
        in_range &= value >= _parse_range_value(field, lower)
    if upper is not None:
        in_range &= value <= _parse_range_value(field, upper)
    return in_range


def _any_value_matches(field: str, predicate: Callable[[Column], Column]) -> Column:
    if field in ALL_KINDS:
        return F.exists(get_field_values(field), predicate).eqNullSafe(True)
    # Unlike wrapping the predicate in coalesce, this allows pushdown of equality filters.
    value = get_field_value(field)
    return F.isnotnull(value) & predicate(value)


def _parse_range_value(field: str, value: date | int | str) -> date | int:
    if not isinstance(value, str):
        return value
    if field == "pub_date":
        return date.fromisoformat(value)
    if abs(int(value)) >= 2**63:
        raise ValueError(f"{value} is too large for {field}")
    return int(value)


def _has_prefixes(text: Column, prefixes: list[str]) -> Column:
    return reduce(
        and_, (F.size(words_starting_with(text, prefix)) > 0 for prefix in prefixes)
    )
