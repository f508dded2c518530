"""Analytics queries that read their input tables from a dataset directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from presslake.analytics import missing_desks, newsroom, people, states, subjects
from presslake.sentiment.model import SentimentModel
from presslake.sinks.store import create_temp_store
from presslake.sources.dataset import read_table, read_tables

_SCORE_TABLES = ("articles", "headline_scores")
_REPORT_TABLES = (*_SCORE_TABLES, "states", "news_desks")


def state_year_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year sentiment for each state."""
    return states.sentiment_per_year(
        *read_tables(spark, data_dir, *_SCORE_TABLES, "states")
    )


def state_sentiment_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each state's headline sentiment with that of all other headlines."""
    return states.sentiment_bias(
        *read_tables(spark, data_dir, *_SCORE_TABLES, "states")
    )


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate sentiment score quantiles for each state."""
    return states.score_quantiles(
        *read_tables(spark, data_dir, *_SCORE_TABLES, "states")
    )


def text_field_sentiment_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean model scores for headlines, abstracts and lead paragraphs by state."""
    articles, weights, states_df = read_tables(
        spark, data_dir, "articles", "model_weights", "states"
    )
    return states.sentiment_per_text_field(articles, SentimentModel(weights), states_df)


def monthly_sentiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly sentiment with a trailing twelve-month average."""
    return newsroom.monthly_trend(*read_tables(spark, data_dir, *_SCORE_TABLES))


def desk_sentiment_per_article(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sentiment by desk, counting each article once rather than per state mention."""
    return newsroom.desks(*read_tables(spark, data_dir, *_SCORE_TABLES, "news_desks"))


def section_type_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate article counts and sentiment by section and article type, with subtotals."""
    inputs = read_tables(
        spark, data_dir, *_SCORE_TABLES, "section_names", "article_types"
    )
    return newsroom.sections_and_types(*inputs)


def print_placement_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly sentiment for front-page, inside and online-only headlines."""
    return newsroom.print_placement(*read_tables(spark, data_dir, *_SCORE_TABLES))


def author_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's article count, publication date range and sentiment."""
    return newsroom.authors(*read_tables(spark, data_dir, *_SCORE_TABLES))


def subject_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sentiment for each organization, place and topic."""
    return subjects.subject_sentiment(*read_tables(spark, data_dir, *_SCORE_TABLES))


def top_subjects_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's top five people, organizations and topics by article count."""
    return subjects.top_subjects_per_state(
        *read_tables(spark, data_dir, *_SCORE_TABLES, "states")
    )


def approx_distinct_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct subjects per state and across all states."""
    return subjects.distinct_subjects_per_state(
        *read_tables(spark, data_dir, "articles", "states")
    )


def approx_frequent_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive's most frequent keywords with approximate counts."""
    return subjects.frequent_keywords(read_table(spark, data_dir, "articles"))


def people_co_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of co-mentioned people and the sentiment of their shared articles."""
    return people.co_mentions(*read_tables(spark, data_dir, *_SCORE_TABLES))


def people_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each person's centrality in the co-mention graph."""
    return people.centrality(read_table(spark, data_dir, "articles"))


def person_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a canonical name to each cluster of person names linked by edit distance 1."""
    return people.cluster_names(read_table(spark, data_dir, "articles"))


def predict_missing_desk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the desk for articles without one and for a labelled holdout set."""
    return missing_desks.predict_desks(
        *read_tables(spark, data_dir, "articles", "news_desks")
    )
