"""Shared helpers for extracting state mentions and aggregating scores.

A *state mention* is a place keyword that matches a state name, ignoring case.

A *partial aggregate* holds the components of a mean: ``mentions``, ``scored`` and ``score_sum``.
These are additive, so rows are pre-aggregated by raw value and expensive standardization runs
once per distinct value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from presslake.functions.keywords import PLACES, distinct_subjects, explode_keywords
from presslake.operators.sizing import broadcast_if_small, try_collect
from presslake.operators.standardize import ControlledVocabulary

MAX_INLINE_STATES = 1000

SCORE_AGG_COLUMNS = ("mentions", "scored", "score_sum")

# Mean score of a partial aggregate; null if the group has no scored rows.
AVG_SCORE = "try_divide(score_sum, scored) AS avg_score"


def explode_state_mentions(
    articles: DataFrame, states: DataFrame, *passthrough_cols: Column | str
) -> DataFrame:
    """Return one row per state mention, with the state columns and ``passthrough_cols``."""
    places = explode_keywords(articles, [PLACES], *passthrough_cols).drop("kind")
    return join_states(places.withColumnRenamed("value", "place"), states)


def explode_places_to_states(df: DataFrame, states: DataFrame) -> DataFrame:
    """Like :func:`explode_state_mentions`, but read place keywords from the ``places`` array."""
    # With a plain explode, Spark would infer a filter that evaluates the array a second time.
    places = df.selectExpr("* EXCEPT (places)", "explode_outer(places) AS place")
    return join_states(places, states)


def with_mentioned_states(articles: DataFrame, states: DataFrame) -> DataFrame:
    """Add ``states``, the distinct upper-cased names of the states each article mentions.

    A small state list is inlined in the query plan as literals. A larger one falls back to a join.
    """
    state_rows = try_collect(states.selectExpr("upper(state_name)"), MAX_INLINE_STATES)
    if state_rows is not None:
        state_names = [name for (name,) in state_rows]
        mentioned_states = F.filter(
            distinct_subjects(PLACES), lambda place: place.isin(state_names)
        )
        return articles.withColumn("states", mentioned_states)
    per_article = explode_state_mentions(articles, states, "article_id").groupBy(
        "article_id"
    )
    mentioned_states = per_article.agg(
        F.expr("collect_set(upper(state_name)) AS states")
    )
    return articles.join(mentioned_states, "article_id", "left")


def join_states(df: DataFrame, states: DataFrame, how: str = "inner") -> DataFrame:
    """Join ``place`` to the state name, ignoring case, and drop it. Other places do not match."""
    state_lookup = broadcast_if_small(
        states.selectExpr("*", "upper(state_name) AS state_key")
    )
    return df.join(state_lookup, F.expr("upper(place) = state_key"), how).drop(
        "place", "state_key"
    )


def aggregate_scores(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute partial aggregates of the nullable ``score`` column, grouped by ``keys``."""
    measures = (
        "count(*) AS mentions",
        "count(score) AS scored",
        "sum(score) AS score_sum",
    )
    return df.groupBy(*keys).agg(*map(F.expr, measures))


def merge_aggregates(partial_aggs: DataFrame, *keys: Column | str) -> DataFrame:
    """Merge partial aggregates by ``keys``."""
    return partial_aggs.groupBy(*keys).agg(*merge_agg_exprs())


def merge_aggregates_by_desk(
    partial_aggs: DataFrame, news_desks: DataFrame, *state_cols: str
) -> DataFrame:
    """Merge partial aggregates by canonical desk, dropping unmatched ``news_desk`` values.

    ``state_cols`` are optional extra grouping columns. Each raw value is still matched only once.
    """
    per_state = F.collect_list(F.struct(*state_cols, *SCORE_AGG_COLUMNS)).alias(
        "tallies"
    )
    raw_desks = partial_aggs.groupBy("news_desk").agg(per_state)
    matched = ControlledVocabulary(news_desks).match(raw_desks, "news_desk", "desk")
    # Filtering on the match would push the edit-distance computation down to the scan.
    standardized = matched.selectExpr(
        "desk.name AS news_desk", "inline(IF(desk IS NULL, NULL, tallies))"
    )
    return merge_aggregates(standardized, "news_desk", *state_cols)


def merge_agg_exprs() -> list[Column]:
    """Return the expressions that merge partial aggregates."""
    return [F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in SCORE_AGG_COLUMNS]
