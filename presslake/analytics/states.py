"""State-level sentiment: yearly trends, significance tests and desk-adjusted effects."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from presslake.analytics.coverage import Coverage
from presslake.analytics.mentions import (
    explode_places_to_states,
    join_states,
    explode_state_mentions,
)
from presslake.functions.fields import publication_date
from presslake.functions.keywords import PLACES, distinct_subjects, keyword_values
from presslake.operators.sizing import (
    collect_bounded,
    create_local_df,
    repartition_small_input,
)
from presslake.sentiment.model import SentimentModel
from presslake.warehouse.scores import get_latest_scores, with_scores

RIDGE_PENALTY = 10.0

_MAX_CELLS = 200_000

# A quantile's rank error is at most the number of scores divided by this value.
_QUANTILE_ACCURACY = 2000

# Relative tolerance: a remainder below this fraction of the total sum of squares is rounding error.
_EPSILON = 1e-12


def sentiment_per_year(
    articles: DataFrame, scores: DataFrame, states: DataFrame
) -> DataFrame:
    """Compute each state's yearly mean score alongside the previous calendar year's."""
    year = F.year(publication_date(F.col("pub_date"))).alias("publication_year")
    yearly_aggs = (
        with_scores(
            explode_state_mentions(articles, states, "article_id", year), scores
        )
        .filter("publication_year IS NOT NULL")
        .groupBy("state_name", "publication_year")
        .agg(F.expr("count(*) AS mentions"), F.expr("avg(score) AS avg_score"))
    )
    prev_year_window = (
        Window.partitionBy("state_name")
        .orderBy("publication_year")
        .rangeBetween(-1, -1)
    )
    return yearly_aggs.withColumn(
        "previous_avg_score", F.max("avg_score").over(prev_year_window)
    )


def sentiment_bias(
    articles: DataFrame, scores: DataFrame, states: DataFrame
) -> DataFrame:
    """Compute Welch's t-statistic for each state's scored articles against all other scored ones.

    The complement's count, mean and ``scatter`` (sum of squared deviations) are derived from the
    state and global statistics, so a single pass covers every state.
    """
    # Prepend a null place (slot 0) so every article also contributes to the global total.
    places_with_total = "array_prepend(coalesce(places, array()), NULL)"
    place_scores = (
        articles.select("article_id", distinct_subjects(PLACES).alias("places"))
        .join(get_latest_scores(scores), "article_id")
        .selectExpr("score", f"posexplode({places_with_total}) AS (slot, place)")
    )
    moments_expr = """struct(double(count(*)) AS n, avg(score) AS mean,
        IF(min(score) = max(score), 0, var_pop(score) * count(*)) AS scatter) AS own"""
    state_stats = (
        join_states(place_scores, states, "left")
        .filter("slot = 0 OR state_name IS NOT NULL")
        .groupBy("state_name")
        .agg(F.expr(moments_expr))
        .selectExpr("*", "max(IF(state_name IS NULL, own, NULL)) OVER () AS total")
        .filter("state_name IS NOT NULL")
    )
    comparison_stats = state_stats.selectExpr(
        "*",
        "total.n - own.n AS others",
        "try_divide(total.n * total.mean - own.n * own.mean, others) AS others_avg_score",
        "own.mean - others_avg_score AS gap",
        "total.scatter - own.scatter - gap * gap * own.n * others / total.n AS rest",
        f"IF(rest > {_EPSILON}D * total.scatter, rest, 0) AS others_scatter",
    )
    return comparison_stats.selectExpr(
        "state_name",
        "bigint(own.n) AS articles",
        "own.mean AS avg_score",
        "others_avg_score",
        """try_divide(gap, sqrt(try_divide(own.scatter, own.n * (own.n - 1))
                              + try_divide(others_scatter, others * (others - 1)))) AS t_value""",
    )


def state_and_desk_effects(
    coverage: Coverage, penalty: float = RIDGE_PENALTY
) -> DataFrame:
    """Estimate the mean score of each state and desk, controlling for the other factor.

    Fits a ridge regression of state mention scores on both factors. The aggregates per state and
    canonical desk are sufficient statistics, so Spark reduces all mentions to those cells, whose
    count is bounded by the two lookup tables. The driver solves one equation per factor level.
    """
    state_desk_aggs = coverage.by_desk("state_name").filter("scored > 0")
    cells = collect_bounded(state_desk_aggs, _MAX_CELLS, "the table of states by desks")
    level_pairs = [
        (("state", cell.state_name), ("desk", cell.news_desk)) for cell in cells
    ]
    level_index = {
        level: i
        for i, level in enumerate(sorted({x for pair in level_pairs for x in pair}))
    }
    global_mean = sum(cell.score_sum for cell in cells) / (
        sum(cell.scored for cell in cells) or 1
    )

    gram_matrix = np.zeros((len(level_index), len(level_index)))
    residual_sums = np.zeros(len(level_index))
    for cell, pair in zip(cells, level_pairs):
        indices = [level_index[level] for level in pair]
        gram_matrix[np.ix_(indices, indices)] += cell.scored
        residual_sums[indices] += cell.score_sum - global_mean * cell.scored
    effects = np.linalg.solve(
        gram_matrix + penalty * np.eye(len(level_index)), residual_sums
    )

    rows = [
        (*level, int(gram_matrix[i, i]), global_mean + effects[i])
        for level, i in level_index.items()
    ]
    schema = "factor STRING, name STRING, observations BIGINT, adjusted_score DOUBLE"
    return create_local_df(state_desk_aggs.sparkSession, rows, schema)


def score_quantiles(
    articles: DataFrame, scores: DataFrame, states: DataFrame
) -> DataFrame:
    """Estimate each state's 10th, 50th and 90th score percentiles using mergeable sketches."""
    quantiles_expr = (
        f"percentile_approx(score, array(0.1, 0.5, 0.9), {_QUANTILE_ACCURACY}) AS q"
    )
    return (
        explode_state_mentions(articles, states, "article_id")
        .join(get_latest_scores(scores), "article_id")
        .groupBy("state_name")
        .agg(F.expr("count(*) AS scored_mentions"), F.expr(quantiles_expr))
        .selectExpr(
            "state_name", "scored_mentions", "q[0] AS p10", "q[1] AS p50", "q[2] AS p90"
        )
    )


def sentiment_per_text_field(
    articles: DataFrame, model: SentimentModel, states: DataFrame
) -> DataFrame:
    """Compute each state's mean model score for headlines, abstracts and lead paragraphs.

    Each text is scored once, before it is exploded into one row per state mention.
    """
    articles_with_places = articles.filter(
        f"array_contains(keywords.name, '{PLACES}')"
    ).select(
        keyword_values(PLACES).alias("places"),
        F.expr("headline.main AS headline"),
        "abstract",
        "lead_paragraph",
    )
    texts = (
        repartition_small_input(articles_with_places)
        .unpivot("places", None, "field", "text")
        .filter("text != ''")
    )
    return (
        explode_places_to_states(model.score(texts, "text"), states)
        .groupBy("state_name", "field")
        .agg(F.expr("count(*) AS mentions"), F.expr("avg(score) AS avg_score"))
    )
