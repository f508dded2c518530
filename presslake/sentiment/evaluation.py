"""Model evaluation: classification metrics, lexicon agreement and vocabulary coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presslake.functions.fields import publication_date
from presslake.functions.text import tokens
from presslake.operators.sizing import broadcast_if_small
from presslake.sentiment.lexicon import Lexicon
from presslake.sentiment.model import SentimentModel
from presslake.sentiment.vocabulary import SEQUENCE_LENGTH, look_up_positions

# Clip probabilities to [epsilon, 1 - epsilon] to keep the log loss finite.
PROBABILITY_EPSILON = 1e-7

_CLIPPED_SCORE = (
    f"least(greatest(score, {PROBABILITY_EPSILON}D), 1 - {PROBABILITY_EPSILON}D)"
)
LOG_LOSS = f"-ln(IF(label = 1, {_CLIPPED_SCORE}, 1 - {_CLIPPED_SCORE}))"
IS_CORRECT = "int((score > 0.5) = (label = 1))"


def evaluate(scored: DataFrame, *group_cols: str) -> DataFrame:
    """Compute confusion counts, accuracy and mean log loss of ``score`` for ``label`` 0 or 1."""
    metrics = (
        "count(*) AS headlines",
        "count_if(label = 1 AND score > 0.5) AS true_positives",
        "count_if(label = 0 AND score > 0.5) AS false_positives",
        "count_if(label = 0 AND score <= 0.5) AS true_negatives",
        "count_if(label = 1 AND score <= 0.5) AS false_negatives",
        f"avg({IS_CORRECT}) AS accuracy",
        f"avg({LOG_LOSS}) AS loss",
    )
    return (
        scored.filter("label IN (0, 1)").groupBy(*group_cols).agg(*map(F.expr, metrics))
    )


def lexicon_agreement(
    articles: DataFrame, model: SentimentModel, lexicon: Lexicon
) -> DataFrame:
    """Return headline counts and mean model scores by lexicon score sign and predicted class."""
    headlines = articles.selectExpr("article_id", "headline.main AS text").dropna()
    scored = lexicon.score_words(model.score(headlines, "text"), "text", "article_id")
    group_exprs = (
        "int(sign(lexicon_score)) AS lexicon_sign",
        "int(score > 0.5) AS predicted",
    )
    return scored.groupBy(*map(F.expr, group_exprs)).agg(
        F.expr("count(*) AS articles"), F.expr("avg(score) AS avg_score")
    )


def vocabulary_coverage(articles: DataFrame, model: SentimentModel) -> DataFrame:
    """Report out-of-vocabulary and truncation (over ten tokens) counts for headlines by year."""
    year = F.year(publication_date(F.col("pub_date"))).alias("publication_year")
    headlines = articles.select(year, F.expr("headline.main AS text"))
    vocabulary = model.weights.selectExpr("token", "true AS known")
    occurrences = look_up_positions(
        headlines, "text", vocabulary, "seen", False, False
    ).select(
        "publication_year",
        F.expr("array_contains(seen, true) AS sighted"),
        F.posexplode_outer(tokens(F.col("text"))).alias("place", "token"),
    )
    # Count each article once: on its first token's row, or on its only row if it has no tokens.
    metrics = (
        "count_if(coalesce(place, 0) = 0) AS articles",
        "count(token) AS tokens",
        "count(token) - count(known) AS unknown_tokens",
        f"count_if(place = {SEQUENCE_LENGTH}) AS truncated_articles",
        "count_if(coalesce(place, 0) = 0 AND NOT sighted) AS blind_articles",
    )
    return (
        occurrences.join(broadcast_if_small(vocabulary), "token", "left")
        .groupBy("publication_year")
        .agg(*map(F.expr, metrics))
    )
