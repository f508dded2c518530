"""Streaming sentiment jobs: score new articles, merge new scores and compute monthly averages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from presslake.analytics.mentions import explode_places_to_states
from presslake.functions.fields import publication_date
from presslake.functions.keywords import PLACES, keyword_values
from presslake.operators.skew import prefilter_by_batch_keys
from presslake.sentiment.model import SentimentModel
from presslake.sentiment.scoring import select_headlines, score_headlines
from presslake.sinks.merge import amend_matched
from presslake.sinks.store import TableStore, Transaction
from presslake.streaming import runner
from presslake.warehouse.scores import SCORE_COLUMN, match_entries

STATE_MONTHS = "state_month_sentiment"
REJECTED = "streamed_rejected_scores"
ENTRY_COLUMN = "score_entry_id"

SCORE_SCHEMA = "article_id STRING, score DOUBLE"
_STATE_MONTH_SCHEMA = (
    "state_name STRING, month_start DATE, mentions BIGINT, avg_score DOUBLE"
)
_REJECTED_SCHEMA = "entry_id BIGINT, article_id STRING, score STRING, reason STRING"


def score_article_stream(
    articles: DataFrame, model: SentimentModel, path: str, every: str | None = None
) -> StreamingQuery:
    """Score streamed articles and append ``article_id`` and ``score`` to ``path`` as Parquet.

    Scoring is stateless, and the file sink's metadata log excludes files from uncommitted batches,
    so Spark readers see each article exactly once.
    """
    scores = score_headlines(select_headlines(articles), model).drop("headline")
    writer = runner.with_trigger(scores.writeStream.format("parquet"), every)
    return writer.start(str(path), checkpointLocation=f"{path}/_progress")


def watch_state_months(
    articles: DataFrame,
    model: SentimentModel,
    states: DataFrame,
    store: TableStore,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the average model score per state and publication month.

    Articles can arrive years late, so there is no watermark. The aggregation state is one sum and
    count per group, which is small enough to rewrite the full result after each micro-batch.
    """
    month = F.trunc(publication_date(F.col("pub_date")), "month").alias("month_start")
    headlines = articles.select(
        month, keyword_values(PLACES).alias("places"), "headline.main"
    )
    monthly = (
        explode_places_to_states(
            model.score(headlines.filter("month_start IS NOT NULL"), "main"), states
        )
        .groupBy("state_name", "month_start")
        .agg(F.expr("count(*) AS mentions"), F.expr("avg(score) AS avg_score"))
    )
    with store.transaction() as tx:
        tx.ensure(STATE_MONTHS, _STATE_MONTH_SCHEMA)

    def write_result(tx: Transaction, result: DataFrame) -> None:
        tx.replace_partitions(STATE_MONTHS, result.hint("rebalance"))

    return runner.start(
        monthly, store, STATE_MONTHS, write_result, every, output_mode="complete"
    )


def merge_score_stream(
    entries: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Merge score entries into the fact table; an older entry never overwrites a newer one."""
    with store.transaction() as tx:
        tx.add_column("facts", SCORE_COLUMN, "FLOAT")
        tx.add_column("facts", ENTRY_COLUMN, "BIGINT")
        tx.ensure(REJECTED, _REJECTED_SCHEMA)
    append_tables = ["facts", REJECTED]
    return runner.start(
        entries, store, "scores", apply_entries, every, appends_to=append_tables
    )


def apply_entries(tx: Transaction, entries: DataFrame) -> None:
    """Merge one micro-batch, quarantining entries with an invalid score or an unknown article."""
    scores, rejects, _ = match_entries(entries, tx.read("article_ids"))
    latest_scores = scores.withColumnRenamed("entry_id", ENTRY_COLUMN)
    amend_matched(tx, "facts", latest_scores, "fact_id", only_if_greater=ENTRY_COLUMN)
    existing = prefilter_by_batch_keys(
        tx.read(REJECTED).select("entry_id"), entries, "entry_id"
    )
    tx.append(REJECTED, rejects.join(existing, "entry_id", "anti"))
