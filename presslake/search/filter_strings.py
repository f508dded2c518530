"""Parse and apply filter strings written in the article search service's syntax.

::

    news_desk:("Athletics", "Kitchen") AND glocations:("ORVESSA")
    budget AND print_page:1 AND (print_section:("A", "1") OR !_exists_:print_section)
    pub_date:[2012-01-01 TO *] NOT source.contains:wire

Each clause compiles to a predicate from :mod:`presslake.search.fields`. The operators map directly
to SQL, so Spark handles precedence (NOT, then AND, then OR). Adjacent clauses are joined with an
implicit AND, and adjacent list values with an implicit OR. A value is either a quoted string or
letters, digits and internal hyphens. Quoted words match as a phrase, except with ``.contains``,
where they match in any order. Wildcards, boosts and all other special characters are rejected.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from presslake.functions.keywords import ALL_KINDS
from presslake.search import fields

# Fields allowed in a filter string.
_NAME_FIELDS = (
    "source",
    "news_desk",
    "section_name",
    "type_of_material",
    "kicker",
    *ALL_KINDS,
)
_FIELDS = {
    *_NAME_FIELDS,
    *(f"{name}.contains" for name in _NAME_FIELDS),
    *("headline", "headline.search", "body", "body.search"),
    *("document_type", "web_url", "word_count", "pub_date", "pub_year", "day_of_week"),
    *("print_page", "print_section", "secpg"),
}
_EXISTS = "_exists_"

_TOKEN_PATTERN = re.compile(
    r"""(?P<operator>[)!]|(?<!\w)-|(?:AND|OR|NOT)(?![^\s()!"]))
      | (?:(?P<field>[\w.]+):\s*)?
        (?: \[(?P<first>\S+)\s+TO\s+(?P<last>[^\s\]]+)\]
          | (?P<opens>\()
          | "(?P<quoted>(?:[^"\\]|\\.)*)"
          | (?P<bare>\w+(?:-\w+)*) )
      | (?P<stray>[^\s,])""",
    re.VERBOSE,
)


class InvalidFilter(ValueError):
    """Raised when a filter string cannot be parsed."""


def with_filter_columns(articles: DataFrame, filters: Mapping[str, str]) -> DataFrame:
    """Add one boolean column per named filter string."""
    clauses: dict[str, Column] = {}
    filter_exprs = {
        name: F.expr(_compile_filter(text, clauses)) for name, text in filters.items()
    }
    return articles.withColumns(clauses).withColumns(filter_exprs).drop(*clauses)


def validate_filter(text: str) -> None:
    """Raise :class:`InvalidFilter` if the filter string does not compile."""
    _compile_filter(text, {})


def apply_filter(articles: DataFrame, text: str) -> DataFrame:
    """Return the articles that match a filter string."""
    return (
        with_filter_columns(articles, {"_wanted": text})
        .filter("_wanted")
        .drop("_wanted")
    )


def run_saved_filters(articles: DataFrame, filters: Mapping[str, str]) -> DataFrame:
    """Evaluate all filters in a single scan and return one row per filter and matching article."""
    columns = {f"_filter{i}": name for i, name in enumerate(filters)}
    flagged = with_filter_columns(
        articles, {column: filters[name] for column, name in columns.items()}
    )
    matched_names = (F.when(F.col(column), name) for column, name in columns.items())
    return flagged.select(
        F.explode(F.array_compact(F.array(*matched_names))).alias("filter_name"),
        "article_id",
        F.col("headline.main").alias("headline"),
        fields.published().alias("publication_date"),
    )


def _compile_filter(text: str, clauses: dict[str, Column]) -> str:
    """Compile a filter string to SQL over boolean columns, adding those columns to ``clauses``."""
    # The scope stack tracks the default field inside each open parenthesis.
    parts, scopes = ["("], [fields.DEFAULT_FIELD]
    for token in _TOKEN_PATTERN.finditer(f"{text})"):
        if token["stray"] or not scopes:
            raise InvalidFilter(
                f"unexpected {token[0]!r} at {token.start()} in {text!r}"
            )
        if token["field"] not in (None, _EXISTS, *_FIELDS):
            raise InvalidFilter(
                f"unknown field {token['field']!r}; choose from {sorted(_FIELDS)}"
            )
        field = token["field"] or scopes[-1]
        part = token["operator"] or token["opens"] or _clause(token, field, clauses)
        expects_operand = parts[-1] in ("(", "AND", "OR", "NOT")
        needs_left_operand = part in (")", "AND", "OR")
        if expects_operand and needs_left_operand:
            raise InvalidFilter(f"a clause is missing at {token.start()} in {text!r}")
        if not expects_operand and not needs_left_operand:
            parts.append("AND" if scopes[-1] == fields.DEFAULT_FIELD else "OR")
        parts.append("NOT" if part in ("!", "-") else part)
        scopes = (
            [*scopes, field] if part == "(" else scopes[:-1] if part == ")" else scopes
        )
    if scopes:
        raise InvalidFilter(f"a bracket is not closed in {text!r}")
    return " ".join(parts)


def _clause(token: re.Match, field: str, clauses: dict[str, Column]) -> str:
    name = f"_clause{len(clauses)}"
    try:
        clauses[name] = _build_predicate(token, field)
    except ValueError as error:
        raise InvalidFilter(f"{token[0]!r}: {error}") from error
    return name


def _build_predicate(token: re.Match, field: str) -> Column:
    if token["first"]:
        bounds = (
            None if bound == "*" else bound for bound in token.group("first", "last")
        )
        return fields.between(field, *bounds)
    value = token["bare"] or re.sub(r'\\(["\\])', r"\1", token["quoted"])
    if field != _EXISTS:
        is_phrase = not token["bare"] and not field.endswith(".contains")
        return fields.matches(field, value, phrase=is_phrase)
    if value not in _FIELDS:
        raise ValueError(f"unknown field {value!r}")
    return fields.exists(value)
