"""Audits of saved search pages: failed requests, duplicate hits and revised articles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presslake.functions.fields import article_id
from presslake.operators.cooccurrence import Groups
from presslake.operators.skew import join_summary
from presslake.operators.staging import stage
from presslake.sources.pages import parse_pages, read_hits


def audit_pages(pages: DataFrame) -> DataFrame:
    """Return ``status`` and hit counts per response; set ``refetch`` if its page always failed."""
    page_key = ["state_name", "page_no"]
    summaries = (
        parse_pages(pages.select("response_id", *page_key, "body"))
        .withColumn(
            "idless", F.filter("docs._id", lambda uri: F.isnull(article_id(uri)))
        )
        .selectExpr(
            "response_id",
            *page_key,
            "status",
            "coalesce(array_size(docs), 0) AS docs",
            "coalesce(array_size(idless), 0) AS docs_without_id",
        )
    )
    responses = stage(summaries.distinct(), "audit")
    page_stats = responses.groupBy(*page_key).agg(
        F.expr("count(*) AS calls"),
        F.expr("bool_and(status IN ('unreadable', 'error')) AS refetch"),
    )
    audited = join_summary(responses, stage(page_stats, "slots"), page_key, "calls")
    return audited.select(*summaries.columns, "refetch")


def count_hits_per_state(pages: DataFrame) -> DataFrame:
    """Count responses, hits, distinct articles and first-seen articles per requested state."""
    per_article = (
        read_hits(pages, carried=["state_name"])
        .distinct()
        .groupBy("article_id", "state_name")
        .agg(F.expr("count(*) AS hits"), F.expr("min(response_id) AS first"))
    )
    # Each article now has one row per state, so duplicate hits cannot skew the window.
    hit_counts = (
        per_article.selectExpr(
            "*", "first = min(first) OVER (PARTITION BY article_id) AS earliest"
        )
        .groupBy("state_name")
        .agg(
            F.expr("sum(hits) AS hits"),
            F.expr("count(*) AS articles"),
            F.expr("count_if(earliest) AS first_seen"),
        )
    )
    response_counts = pages.groupBy("state_name").agg(
        F.expr("count(DISTINCT response_id) AS responses")
    )
    return response_counts.join(hit_counts, "state_name", "left").fillna(0)


def compute_state_overlap(pages: DataFrame) -> DataFrame:
    """Compute the shared article count and Jaccard index for pairs of requested states."""
    article_states = read_hits(pages, carried=["state_name"]).select(
        "article_id", "state_name"
    )
    states_per_article = article_states.groupBy("article_id").agg(
        F.expr("collect_set(state_name) AS states")
    )
    groups = Groups(states_per_article, "states")
    article_counts = groups.seats().groupBy("member").sum("weight")
    return (
        groups.shared_pairs(at_least=1)
        .join(article_counts.toDF("member", "size_a"), "member")
        .join(article_counts.toDF("other", "size_b"), "other")
        .selectExpr(
            "member AS state_a",
            "other AS state_b",
            "weight AS shared_articles",
            "weight / (size_a + size_b - weight) AS jaccard",
        )
    )


def revised_articles(pages: DataFrame) -> DataFrame:
    """Return articles whose headline, word count or keyword count changed after the first hit.

    Hits are aggregated per version, which avoids a join back to an article's many duplicates.
    """
    hits = read_hits(pages, ["headline", "word_count", "keywords"]).selectExpr(
        "article_id",
        "headline.main AS headline",
        "word_count",
        "coalesce(array_size(keywords), 0) AS keywords",
        "struct(response_id, position) AS place",
    )
    version_aggs = ("count(*) AS copies", "min(place) AS first", "max(place) AS last")
    article_aggs = (
        "sum(copies) AS hits",
        "sum(copies) - min_by(copies, first) AS changed_hits",
        "min_by(headline, first) AS first_headline",
        "max_by(headline, last) AS last_headline",
    )
    return (
        hits.distinct()
        .groupBy("article_id", "headline", "word_count", "keywords")
        .agg(*map(F.expr, version_aggs))
        .groupBy("article_id")
        .agg(*map(F.expr, article_aggs))
        .filter("changed_hits > 0")
    )
