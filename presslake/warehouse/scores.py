"""Validate score entries and merge them into the fact table.

An entry has an ``entry_id``, an ``article_id`` and a ``score``. It is valid if the score parses as
a number from 0 to 1. An article's score comes from its valid entry with the highest ``entry_id``.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presslake.functions.fields import publication_date, score_value
from presslake.operators.quality import QualityError
from presslake.operators.skew import join_summary, prefilter_by_batch_keys
from presslake.operators.staging import stage_with_metrics
from presslake.sinks.merge import update_matched
from presslake.sinks.store import TableStore
from presslake.warehouse.schema import FACT_RANGES, PARTITIONINGS

SCORE_COLUMN = "headline_sentiment_score"

# Null for invalid entries, so aggregates skip them. A filter would parse every score twice.
_VALID_ID = "IF(value IS NULL, NULL, entry_id)"


class MatchedEntries(NamedTuple):
    """Entries split into scores to merge and rejected records.

    ``scores`` has ``fact_id``, ``entry_id`` and the score column, one row per fact. ``rejects``
    has the rejected entries with a ``reason``: ``unknown_article``, otherwise ``unreadable_score``.
    ``rescored`` is the number of articles with multiple entries.
    """

    scores: DataFrame
    rejects: DataFrame
    rescored: int


def get_latest_scores(entries: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each article's latest valid ``score``, with ``extra_columns`` from the same entry.

    Map-side aggregation emits one row per article per task, so frequent rescoring causes no skew.
    """
    columns_by_alias = {"score": "value"} | {name: name for name in extra_columns}
    agg_exprs = (
        F.expr(f"max_by({column}, {_VALID_ID}) AS {alias}")
        for alias, column in columns_by_alias.items()
    )
    return (
        _with_parsed_scores(entries)
        .groupBy("article_id")
        .agg(*agg_exprs)
        .filter("score IS NOT NULL")
    )


def with_scores(df: DataFrame, entries: DataFrame) -> DataFrame:
    """Left join the latest ``score`` on ``article_id``; null if there is no valid entry."""
    return df.join(get_latest_scores(entries), "article_id", "left")


def match_entries(entries: DataFrame, registry: DataFrame) -> MatchedEntries:
    """Return the latest valid score of each registered article, along with the rejected entries."""
    parsed_df = _with_parsed_scores(entries.select("entry_id", "article_id", "score"))
    agg_exprs = (
        f"max({_VALID_ID}) AS newest_id",
        f"float(max_by(value, {_VALID_ID})) AS {SCORE_COLUMN}",
        "count(*) AS entries",
        "count_if(value IS NULL) AS unreadable",
    )
    article_stats_df = parsed_df.groupBy("article_id").agg(*map(F.expr, agg_exprs))
    registered_df = prefilter_by_batch_keys(registry, entries, "article_id")
    joined_df, metrics = stage_with_metrics(
        article_stats_df.join(registered_df, "article_id", "left"),
        "matched",
        rescored="count_if(entries > 1)",
    )

    valid_df = joined_df.filter("fact_id IS NOT NULL AND newest_id IS NOT NULL")
    flagged_articles_df = joined_df.filter("fact_id IS NULL OR unreadable > 0").drop(
        "newest_id", SCORE_COLUMN
    )
    rejects_df = (
        join_summary(parsed_df, flagged_articles_df, ["article_id"], "entries")
        .filter("fact_id IS NULL OR value IS NULL")
        .selectExpr(
            "entry_id",
            "article_id",
            "string(score) AS score",
            "IF(fact_id IS NULL, 'unknown_article', 'unreadable_score') AS reason",
        )
        .distinct()
    )
    scores_df = valid_df.selectExpr("fact_id", "newest_id AS entry_id", SCORE_COLUMN)
    return MatchedEntries(scores_df, rejects_df, metrics["rescored"])


def merge_scores(
    store: TableStore, entries: DataFrame, *, require_all: bool = False
) -> None:
    """Update the score of every fact that has a valid entry. The merge is idempotent.

    Adds the score column if it is missing. Overwrites ``rejected_scores`` with the entries this
    merge rejected, and ``unscored_facts`` with the facts that still have no score.

    Raises ``QualityError`` and commits nothing if ``require_all`` is set and a fact remains
    unscored, or if an article has multiple entries and no ``entry_id`` column to order them by.
    """
    lacks_entry_id = "entry_id" not in entries.columns
    if lacks_entry_id:
        entries = entries.selectExpr("*", "0L AS entry_id")
    with store.transaction() as tx:
        scores_df, rejects_df, rescored_count = match_entries(
            entries, tx.read("article_ids")
        )
        if lacks_entry_id and rescored_count:
            raise QualityError(
                "keys are not unique", {"scores": f"{rescored_count} articles repeated"}
            )
        tx.add_column("facts", SCORE_COLUMN, "FLOAT")
        unscored_df = update_matched(tx, "facts", scores_df.drop("entry_id"), "fact_id")
        if not require_all:
            tx.replace("unscored_facts", unscored_df)
        elif unscored_count := unscored_df.count():
            raise QualityError(
                "scores are missing", {"facts": f"{unscored_count} without a score"}
            )
        else:
            tx.create("unscored_facts", unscored_df.schema)
        tx.replace("rejected_scores", rejects_df)


def store_unscored_facts(store: TableStore, registry: DataFrame) -> None:
    """Initialize the fact table with only the IDs from an existing article registry."""
    with store.transaction() as tx:
        tx.replace("article_ids", registry)
        tx.replace("facts", registry.select("fact_id"), FACT_RANGES)


def store_registered_facts(
    store: TableStore, registry: DataFrame, articles: DataFrame
) -> None:
    """Initialize an unscored fact table with each registered article's date and word count."""
    details_df = articles.select(
        "article_id",
        publication_date(F.col("pub_date")).alias("publication_date"),
        "word_count",
    )
    with store.transaction() as tx:
        tx.replace("article_ids", registry)
        facts_df = registry.join(details_df, "article_id", "left").drop("article_id")
        tx.replace("facts", facts_df, PARTITIONINGS["facts"])


def reconcile(registry: DataFrame, entries: DataFrame) -> DataFrame:
    """Reconcile entries with the registry, returning each failing article's first ``problem``."""
    distinct_df = (
        _with_parsed_scores(entries)
        .select("article_id", "entry_id", "value")
        .distinct()
    )
    article_stats_df = distinct_df.groupBy("article_id").agg(
        F.expr("count(*) AS entries"),
        F.expr("count(value) AS valid_entries"),
        F.expr("min(value) < max(value) AS conflicting"),
    )
    return (
        registry.join(article_stats_df, "article_id", "full")
        .selectExpr(
            "article_id",
            "fact_id",
            """CASE WHEN fact_id IS NULL THEN 'unknown_article'
                    WHEN entries IS NULL THEN 'no_entry'
                    WHEN valid_entries = 0 THEN 'no_valid_score'
                    WHEN conflicting THEN 'conflict' END AS problem""",
            "coalesce(entries, 0) AS entries",
            "coalesce(valid_entries, 0) AS valid_entries",
        )
        .filter("problem IS NOT NULL")
    )


def _with_parsed_scores(entries: DataFrame) -> DataFrame:
    return entries.withColumn("value", score_value(F.expr("string(score)")))
