"""Jobs that score articles with a saved model. Inputs need ``article_id`` and ``headline``."""

from __future__ import annotations

from pyspark.sql import DataFrame

from presslake.operators.staging import stage_with_metrics
from presslake.sentiment.model import SentimentModel
from presslake.sinks.store import TableStore
from presslake.sources.keyed_json import read_score_lines, write_score_lines
from presslake.warehouse.scores import get_latest_scores

SCORE_FILES = "score_files"
CURRENT_SCORES = "current_scores"

_RUNS_BETWEEN_COMPACTIONS = 30
_CURRENT_SCHEMA = "article_id STRING NOT NULL, headline STRING, score DOUBLE NOT NULL"


def select_headlines(articles: DataFrame) -> DataFrame:
    """Select ``article_id`` and ``headline`` from archive documents."""
    return articles.selectExpr("article_id", "headline.main AS headline")


def score_headlines(headlines: DataFrame, model: SentimentModel) -> DataFrame:
    """Return ``article_id``, ``headline`` and the ``score`` rounded to five decimals."""
    return model.score(
        headlines.select("article_id", "headline"), "headline", rounded=True
    )


def export_scores(
    store: TableStore, headlines: DataFrame, model: SentimentModel
) -> None:
    """Score all headlines and export them as JSON Lines, replacing the previous export."""
    scores = score_headlines(headlines, model)
    with store.transaction() as tx:
        tx.export(SCORE_FILES, lambda path: write_score_lines(scores, path))


def read_exported_scores(store: TableStore) -> DataFrame:
    """Read the latest output of :func:`export_scores`."""
    return read_score_lines(store.spark, store.snapshot().location(SCORE_FILES))


def bootstrap_scores(
    store: TableStore, entries: DataFrame, headlines: DataFrame
) -> None:
    """Initialise the current scores table from historical entries, for existing articles only."""
    if "entry_id" not in entries.columns:
        entries = entries.selectExpr("*", "0L AS entry_id")
    current = get_latest_scores(entries, "headline").join(
        headlines.select("article_id"), "article_id"
    )
    with store.transaction() as tx:
        tx.create(CURRENT_SCORES, _CURRENT_SCHEMA)
        tx.append(CURRENT_SCORES, current)


def rescore_stale(
    store: TableStore, headlines: DataFrame, model: SentimentModel
) -> DataFrame:
    """Score articles that are unscored or whose headline has changed, and upsert the results.

    Only those rows are written. Returns them with an ``action`` of ``inserted`` or ``updated``.
    """
    with store.transaction() as tx:
        tx.ensure(CURRENT_SCORES, _CURRENT_SCHEMA)
        current = tx.read(CURRENT_SCORES).toDF("article_id", "scored_headline", "old")
        stale = (
            headlines.join(current, "article_id", "left")
            .filter("old IS NULL OR NOT headline <=> scored_headline")
            .selectExpr(
                "article_id", "headline", "nvl2(old, 'updated', 'inserted') AS action"
            )
        )
        scored = model.score(stale, "headline", rounded=True)
        rescored, metrics = stage_with_metrics(scored, "rescored", articles="count(*)")
        if not tx.has_files(CURRENT_SCORES):
            tx.append(CURRENT_SCORES, rescored.drop("action"))
        elif metrics["articles"]:
            tx.amend(CURRENT_SCORES, "article_id", rescored.drop("action"))
    store.compact(CURRENT_SCORES, _RUNS_BETWEEN_COMPACTIONS)
    return rescored
