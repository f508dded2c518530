"""Facet counts: the most frequent terms of a field, used to refine a search."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from presslake.operators.ranking import top_k
from presslake.search import fields

# Fields of the article search service that support faceting.
FACETS = (
    "day_of_week",
    "document_type",
    "news_desk",
    "pub_month",
    "pub_year",
    "section_name",
    "source",
    "subsection_name",
    "type_of_material",
)
TERMS_PER_FACET = 5


def facet_counts(
    articles: DataFrame, facets: Sequence[str] = FACETS, k: int = TERMS_PER_FACET
) -> DataFrame:
    """Return the top ``k`` terms per facet, with ``missing``, ``total`` and ``other`` counts."""
    grouped = _terms(articles, facets).groupBy("facet", "term")
    return _top_terms(grouped.agg(F.expr("count(*) AS term_count")), ["facet"], k)


def facet_counts_with_and_without_filter(
    articles: DataFrame,
    condition: Column,
    facets: Sequence[str] = FACETS,
    k: int = TERMS_PER_FACET,
) -> DataFrame:
    """Compute :func:`facet_counts` for all rows and for matching rows (``facet_filter`` true)."""
    unpivot_expr = (
        "stack(2, false, everything, true, filtered) AS (facet_filter, term_count)"
    )
    counts = (
        _terms(articles, facets, condition.alias("qualifies"))
        .groupBy("facet", "term")
        .agg(
            F.expr("count(*) AS everything"), F.expr("count_if(qualifies) AS filtered")
        )
        .selectExpr("facet", "term", unpivot_expr)
        .filter("term_count > 0")
    )
    return _top_terms(counts, ["facet_filter", "facet"], k)


def _terms(
    articles: DataFrame, facets: Sequence[str], *extra_cols: Column
) -> DataFrame:
    unknown = [facet for facet in facets if facet not in FACETS]
    if unknown:
        raise ValueError(f"unknown facets {unknown}; choose from {list(FACETS)}")
    wide = articles.select(
        *extra_cols,
        *(fields.get_field_value(f).cast("string").alias(f) for f in facets),
    )
    pairs = ", ".join(f"'{facet}', {facet}" for facet in facets)
    unpivot_expr = f"stack({len(facets)}, {pairs}) AS (facet, term)"
    return wide.selectExpr(*wide.columns[: len(extra_cols)], unpivot_expr)


def _top_terms(counts: DataFrame, group_cols: list[str], k: int) -> DataFrame:
    totals = counts.groupBy(*group_cols).agg(
        F.expr("sum(IF(term IS NULL, term_count, 0)) AS missing"),
        F.expr("sum(IF(term IS NULL, 0, term_count)) AS total"),
    )
    # Rank nulls last and drop them afterwards, so both branches share one scan and shuffle.
    ranked = top_k(
        counts, k, [F.isnull("term"), F.desc("term_count"), "term"], group_cols
    )
    other_expr = "total - shown AS other"
    return (
        ranked.filter("term IS NOT NULL")
        .selectExpr(
            "*", f"sum(term_count) OVER (PARTITION BY {', '.join(group_cols)}) AS shown"
        )
        .join(totals, group_cols)
        .selectExpr(
            *group_cols,
            "position",
            "term",
            "term_count",
            "missing",
            "total",
            other_expr,
        )
    )
