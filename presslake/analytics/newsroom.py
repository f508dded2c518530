"""Sentiment by newsroom dimension: month, desk, section, print placement and author."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presslake.analytics.mentions import (
    AVG_SCORE,
    SCORE_AGG_COLUMNS,
    merge_aggregates_by_desk,
    aggregate_scores,
    merge_agg_exprs,
)
from presslake.functions.fields import publication_date
from presslake.functions.names import author_names
from presslake.operators.standardize import ControlledVocabulary
from presslake.warehouse.scores import with_scores

TRAILING_MONTHS = 12

# Page 1 counts as the front page in these print sections, or when the section is null.
FRONT_SECTIONS = ("A", "1")


def monthly_trend(
    articles: DataFrame, scores: DataFrame, months: int = TRAILING_MONTHS
) -> DataFrame:
    """Compute the monthly mean score and an article-weighted trailing mean over calendar ``months``."""
    month = F.trunc(publication_date(F.col("pub_date")), "month").alias("month")
    monthly_aggs = aggregate_scores(
        with_scores(articles.select("article_id", month).dropna(), scores), "month"
    )
    # Each month contributes to its own window (age 0) and to every later window that includes it.
    exploded = monthly_aggs.selectExpr(
        "*", f"explode(sequence(0, {int(months) - 1})) AS age"
    )
    measures = (
        "max(IF(age = 0, mentions, NULL)) AS articles",
        "max(IF(age = 0, scored, NULL)) AS scored_articles",
        "max(IF(age = 0, try_divide(score_sum, scored), NULL)) AS avg_score",
        "try_divide(sum(score_sum), sum(scored)) AS trailing_avg_score",
    )
    return (
        exploded.groupBy(F.expr("add_months(month, age) AS month_start"))
        .agg(*map(F.expr, measures))
        .filter("articles IS NOT NULL")
    )


def desks(articles: DataFrame, scores: DataFrame, news_desks: DataFrame) -> DataFrame:
    """Aggregate article counts and sentiment by canonical desk.

    Each article counts once, even if it mentions no state. The report instead weights articles
    by their state mentions.
    """
    partial_aggs = aggregate_scores(
        with_scores(articles.select("article_id", "news_desk"), scores), "news_desk"
    )
    count_exprs = ("mentions AS articles", "scored AS scored_articles")
    return merge_aggregates_by_desk(partial_aggs, news_desks).selectExpr(
        "news_desk", *count_exprs, AVG_SCORE
    )


def sections_and_types(
    articles: DataFrame,
    scores: DataFrame,
    section_names: DataFrame,
    article_types: DataFrame,
) -> DataFrame:
    """Roll up counts and sentiment by canonical section and type, by section, and overall."""
    raw_cols = ("section_name", "type_of_material")
    partial_aggs = aggregate_scores(
        with_scores(articles.select("article_id", *raw_cols), scores), *raw_cols
    )
    partial_aggs = ControlledVocabulary(section_names).match(
        partial_aggs, "section_name", "section"
    )
    partial_aggs = ControlledVocabulary(article_types).match(
        partial_aggs, "type_of_material", "type"
    )
    standardized = partial_aggs.selectExpr(
        "coalesce(section.name, '(none)') AS section",
        "coalesce(type.name, '(none)') AS type",
        *SCORE_AGG_COLUMNS,
    )
    # A rollup of empty input returns no rows, so add a zero row to guarantee a grand total.
    zero_row = articles.sparkSession.sql("SELECT 0L AS mentions, 0L AS scored")
    level_expr = (
        "CASE grouping_id() WHEN 0 THEN 'detail' WHEN 1 THEN 'section' ELSE 'total' END"
    )
    return (
        standardized.unionByName(zero_row, allowMissingColumns=True)
        .rollup("section", "type")
        .agg(F.expr(f"{level_expr} AS level"), *merge_agg_exprs())
        .filter("mentions > 0 OR level = 'total'")
        .selectExpr(
            "level",
            "coalesce(section, '(all)') AS section_name",
            "coalesce(type, '(all)') AS article_type",
            "mentions AS articles",
            "scored AS scored_articles",
            AVG_SCORE,
        )
    )


def print_placement(articles: DataFrame, scores: DataFrame) -> DataFrame:
    """Compute the yearly share and sentiment of front-page, inside and online-only articles."""
    page = F.col("print_page")
    section = F.col("print_section")
    is_front_page = (page == "1") & (section.isNull() | section.isin(*FRONT_SECTIONS))
    placements = articles.select(
        "article_id",
        F.year(publication_date(F.col("pub_date"))).alias("publication_year"),
        F.when(page.isNull(), "online")
        .when(is_front_page, "front")
        .otherwise("inside")
        .alias("placement"),
    )
    return aggregate_scores(
        with_scores(placements.dropna(), scores), "publication_year", "placement"
    ).selectExpr(
        "publication_year",
        "placement",
        "mentions AS articles",
        "mentions / sum(mentions) OVER (PARTITION BY publication_year) AS share",
        AVG_SCORE,
    )


def authors(articles: DataFrame, scores: DataFrame) -> DataFrame:
    """Return each author's article count, first and last publication dates, and mean score."""
    day = publication_date(F.col("pub_date")).alias("day")
    article_authors = articles.select(
        "article_id", day, F.explode(author_names()).alias("author")
    )
    measures = (
        "count(*) AS articles",
        "min(day) AS first_date",
        "max(day) AS last_date",
        "avg(score) AS avg_score",
    )
    return (
        with_scores(article_authors, scores)
        .groupBy("author")
        .agg(*map(F.expr, measures))
    )
