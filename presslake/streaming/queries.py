"""Streaming jobs that process all files in a dataset folder and return the resulting table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from presslake.operators.staging import create_scratch_folder
from presslake.sentiment.model import SentimentModel
from presslake.sinks.store import create_temp_store
from presslake.sources.dataset import read_table, stream_table
from presslake.streaming import articles, collector, sentiment
from presslake.warehouse.scores import SCORE_COLUMN, store_unscored_facts


def stream_load_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per article in the streamed pages, with a stable surrogate key."""
    store = create_temp_store(spark, "stream")
    pages = stream_table(spark, data_dir, "search_pages")
    articles.load_page_stream(pages, store).awaitTermination()
    return store.read(articles.ARTICLES).drop("position")


def stream_collector_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the collector's hourly counts of failures, documents and rate limit violations."""
    store = create_temp_store(spark, "stream")
    pages = stream_table(spark, data_dir, "search_pages")
    collector.watch_health(pages, store).awaitTermination()
    return store.read(collector.HEALTH)


def stream_collection_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's collection runs and whether they fetched all ten pages."""
    store = create_temp_store(spark, "stream")
    pages = stream_table(spark, data_dir, "search_pages")
    collector.watch_runs(pages, store).awaitTermination()
    return store.read(collector.RUNS).drop("page_bits")


def stream_merge_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid score for each registered fact from the streamed entries."""
    store = create_temp_store(spark, "stream")
    store_unscored_facts(store, read_table(spark, data_dir, "article_ids"))
    entries = stream_table(spark, data_dir, "headline_scores")
    sentiment.merge_score_stream(entries, store).awaitTermination()
    entry_id_expr = f"{sentiment.ENTRY_COLUMN} AS entry_id"
    return store.read("facts").selectExpr("fact_id", SCORE_COLUMN, entry_id_expr)


def stream_score_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each streamed article's headline with the saved model."""
    path = create_scratch_folder(spark, "stream")
    stream = stream_table(spark, data_dir, "articles")
    model = SentimentModel(read_table(spark, data_dir, "model_weights"))
    sentiment.score_article_stream(stream, model, path).awaitTermination()
    return spark.read.schema(sentiment.SCORE_SCHEMA).parquet(path)


def stream_state_month_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's monthly sentiment for the streamed articles."""
    store = create_temp_store(spark, "stream")
    stream = stream_table(spark, data_dir, "articles")
    model = SentimentModel(read_table(spark, data_dir, "model_weights"))
    states = read_table(spark, data_dir, "states")
    sentiment.watch_state_months(stream, model, states, store).awaitTermination()
    return store.read(sentiment.STATE_MONTHS)
