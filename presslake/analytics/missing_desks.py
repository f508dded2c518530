"""Impute missing news desks for articles that the desk ranking would otherwise drop."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from presslake.functions.fields import unless_blank
from presslake.functions.keywords import TOPICS, distinct_subjects
from presslake.functions.names import author_names
from presslake.functions.text import words
from presslake.operators.sampling import DEFAULT_SEED, TRAIN, holdout_split
from presslake.operators.sizing import (
    broadcast_if_small,
    collect_bounded,
    repartition_small_input,
)
from presslake.operators.staging import stage

MISSING = "missing"
MAX_DESKS = 500

# Features are hashed. Words use a separate range so they cannot collide with authors or topics.
WORD_BUCKETS = 1 << 15
METADATA_BUCKETS = 1 << 17

# Pseudo-count added to each feature, split across desks by their overall shares. Without
# smoothing, a feature seen in a single article would give an overconfident prediction.
_SMOOTHING = 20

# Weight of section, author and topic features relative to a word feature.
_METADATA_WEIGHT = 8


def predict_desks(
    articles: DataFrame,
    news_desks: DataFrame,
    seed: int = DEFAULT_SEED,
    word_buckets: int = WORD_BUCKETS,
    metadata_buckets: int = METADATA_BUCKETS,
) -> DataFrame:
    """Return ``predicted_desk`` for articles whose desk is missing or an exact canonical name.

    Trains Naive Bayes on 80% of the labelled articles, using all their features. The other 20%
    form the test ``split`` for evaluation. The model is broadcast and takes at most four bytes
    per bucket per desk, or 66 MB for 100 desks.
    """
    candidates = _filter_known_or_missing_desks(articles, news_desks)
    features_df = stage(
        _with_hashed_features(candidates, word_buckets, metadata_buckets), "clues"
    )
    has_label = F.isnotnull("known_desk")
    split_df = holdout_split(features_df, "article_id", has_label, seed).fillna(
        MISSING, "split"
    )
    train_df = split_df.filter(f"split = '{TRAIN}'")
    output_cols = ("article_id", "known_desk", "split")

    totals = train_df.groupBy("known_desk").agg(
        F.count("*"), F.expr("sum(size(clues)) + 1")
    )
    desk_stats = sorted(collect_bounded(totals, MAX_DESKS, "the list of desks"))
    if not desk_stats:
        return split_df.select(*output_cols, F.expr("string(NULL) AS predicted_desk"))
    labels, article_counts, feature_counts = zip(*desk_stats)
    log_odds_df = _compute_feature_log_odds(
        train_df,
        {label: n / sum(feature_counts) for label, n in zip(labels, feature_counts)},
    )
    score_exprs = (
        f"nvl(sum(evidence[{i}]), 0) + {math.log(count)!r}D"
        for i, count in enumerate(article_counts)
    )
    argmax = F.expr("int(array_position(votes, array_max(votes)))")
    return (
        split_df.select(*output_cols, F.explode_outer("clues").alias("clue"))
        .join(F.broadcast(log_odds_df), "clue", "left")
        .groupBy(*output_cols)
        .agg(F.expr(f"array({', '.join(score_exprs)}) AS votes"))
        .select(
            *output_cols,
            F.element_at(F.lit(list(labels)), argmax).alias("predicted_desk"),
        )
    )


def _compute_feature_log_odds(
    train_df: DataFrame, desk_shares: dict[str, float]
) -> DataFrame:
    """Compute each feature's smoothed log-odds contribution to every desk in ``desk_shares``."""
    grouped = train_df.selectExpr("known_desk", "explode(clues) AS clue").groupBy(
        "clue", "known_desk"
    )
    desk_counts = F.expr(
        "map_from_entries(collect_list(struct(known_desk, count))) AS seen"
    )
    weight = F.expr(f"IF(clue < 0, {_METADATA_WEIGHT}, 1)")

    def compute_log_odds(desk: Column, share: Column) -> Column:
        count = F.coalesce(F.try_element_at("seen", desk), F.lit(0))
        return (weight * F.log1p(count / (_SMOOTHING * share))).cast("float")

    log_odds = F.zip_with(
        F.lit(list(desk_shares)), F.lit(list(desk_shares.values())), compute_log_odds
    )
    return (
        grouped.count()
        .groupBy("clue")
        .agg(desk_counts)
        .select("clue", log_odds.alias("evidence"))
    )


def _filter_known_or_missing_desks(
    articles: DataFrame, news_desks: DataFrame
) -> DataFrame:
    """Keep articles whose ``known_desk`` is null or a canonical name, dropping misspellings."""
    desk_lookup = news_desks.selectExpr(
        "news_desk AS known_desk", "true AS controlled"
    ).distinct()
    return (
        articles.withColumn("known_desk", unless_blank(F.col("news_desk")))
        .join(broadcast_if_small(desk_lookup), "known_desk", "left")
        .filter("controlled OR known_desk IS NULL")
    )


def _with_hashed_features(
    articles: DataFrame, word_buckets: int, metadata_buckets: int
) -> DataFrame:
    """Hash features into ``clues``: non-negative buckets for words, negative ones for metadata."""

    def hash_to_buckets(values: Column, offset: int, num_buckets: int) -> Column:
        return F.transform(
            values, lambda value: offset + F.pmod(F.hash(value), F.lit(num_buckets))
        )

    def prefix_values(column: str) -> str:
        return f"transform(coalesce({column}, array()), value -> concat_ws(':', '{column}', value))"

    raw_features = articles.select(
        "article_id",
        "known_desk",
        F.expr("concat_ws(' ', headline.main, abstract, lead_paragraph) AS text"),
        F.expr("array(lower(section_name)) AS section"),
        author_names().alias("author"),
        distinct_subjects(TOPICS).alias("topic"),
    )
    metadata_expr = " || ".join(map(prefix_values, ("section", "author", "topic")))
    features = F.concat(
        hash_to_buckets(words(F.col("text")), 0, word_buckets),
        hash_to_buckets(F.expr(metadata_expr), -metadata_buckets, metadata_buckets),
    )
    return repartition_small_input(raw_features).select(
        "article_id", "known_desk", F.array_distinct(features).alias("clues")
    )
