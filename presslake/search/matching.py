"""Full-text search with match details. Each function runs a batch of searches in one scan."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from presslake.functions.text import (
    count_word,
    has_all_words,
    tokenize_query,
    words_starting_with,
)
from presslake.search import fields


def find_all_words(articles: DataFrame, queries: Sequence[str]) -> DataFrame:
    """For each query, find articles containing all its words across headline, body and byline."""
    text = fields.get_field_value(fields.DEFAULT_FIELD)
    headline = F.expr("coalesce(headline.main, '')")

    def match_query(query: str) -> Column:
        query_words = sorted(set(tokenize_query(query)))
        details = F.struct(
            F.lit(query).alias("query"),
            sum(count_word(text, word) for word in query_words).alias("occurrences"),
            has_all_words(headline, query_words).alias("in_headline"),
        )
        return F.when(has_all_words(text, query_words), details)

    results = _explode_search_results(
        articles, [match_query(query) for query in queries]
    )
    matches = results.filter("query IS NOT NULL")
    return matches.select("query", "article_id", "occurrences", "in_headline")


def find_headline_prefixes(articles: DataFrame, prefixes: Sequence[str]) -> DataFrame:
    """For each prefix, find articles with a headline word that starts with it."""

    def match_prefix(prefix: str) -> Column:
        (normalized_prefix,) = tokenize_query(prefix)
        matches = words_starting_with(F.col("headline.main"), normalized_prefix)
        return F.struct(F.lit(prefix).alias("prefix"), matches.alias("found"))

    results = _explode_search_results(
        articles, [match_prefix(prefix) for prefix in prefixes]
    )
    details = ("size(found) AS matching_words", "found[0] AS first_word")
    return results.filter("size(found) > 0").selectExpr(
        "prefix", "article_id", *details
    )


def find_values_containing(
    articles: DataFrame, filters: Mapping[str, str]
) -> DataFrame:
    """For each field, find articles with a value containing all words in that field's filter."""

    def match_field(field: str, query: str) -> Column:
        query_words = tokenize_query(query)
        matches = F.filter(
            fields.get_field_values(field),
            lambda value: has_all_words(value, query_words),
        )
        return F.struct(F.lit(field).alias("field"), matches.alias("found"))

    results = _explode_search_results(
        articles, [match_field(field, query) for field, query in filters.items()]
    )
    details = ("size(found) AS matching_values", "found[0] AS first_value")
    return results.filter("size(found) > 0").selectExpr("field", "article_id", *details)


def _explode_search_results(
    articles: DataFrame, match_structs: Sequence[Column]
) -> DataFrame:
    """Return one row per article and search, using one projection to reuse the lowercased text."""
    projected = articles.select("article_id", F.array(*match_structs).alias("outcomes"))
    return projected.selectExpr("article_id", "inline_outer(outcomes)")
