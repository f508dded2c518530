"""Fit the model's token weights with Spark ML's logistic regression."""

from __future__ import annotations

import logging
import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presslake.functions.text import tokens
from presslake.operators.sampling import DEFAULT_SEED, TEST, TRAIN, stratified_split
from presslake.operators.sizing import create_local_df, repartition_small_input
from presslake.operators.staging import stage, stage_with_metrics
from presslake.sentiment.evaluation import evaluate
from presslake.sentiment.lexicon import CLASSES
from presslake.sentiment.model import MODEL_TABLE, SentimentModel
from presslake.sentiment.vocabulary import SEQUENCE_LENGTH, build_vocabulary, encode
from presslake.sinks.store import TableStore

log = logging.getLogger(__name__)

VOCABULARY_TABLE = "vocabulary"
METRICS_TABLE = "metrics"

# L2 regularisation strengths. The objective is sum(log loss) + penalty * sum(weight ** 2).
DEFAULT_PENALTY = 0.005
TRAINING_PENALTY = 0.0015

_MAX_ITERATIONS = 300
_TOLERANCE = 1e-3


def train_model(
    store: TableStore,
    labelled: DataFrame,
    *,
    seed: int = DEFAULT_SEED,
    penalty: float = TRAINING_PENALTY,
) -> DataFrame:
    """Split the headlines, fit on the train split, then save, reload and evaluate the model.

    Writes the ``model_weights``, ``vocabulary`` and ``metrics`` (size, loss and accuracy per split)
    tables to the store. Returns ``headline_id``, ``label``, ``split`` and ``score``.
    """
    split_df, vocabulary = split_with_vocabulary(labelled, seed)
    weights, _ = fit_weights(
        split_df.filter(f"split = '{TRAIN}'"), "tokens", vocabulary, penalty
    )
    with store.transaction() as tx:
        tx.replace(MODEL_TABLE, weights.select("token", "weight"))
        tx.replace(VOCABULARY_TABLE, vocabulary)

    saved_model = SentimentModel.load(store.spark, store.path)
    scored = stage(saved_model.score(split_df, "tokens").drop("tokens"), "scored")
    with store.transaction() as tx:
        tx.replace(METRICS_TABLE, evaluate(scored, "split"))
    if log.isEnabledFor(logging.INFO):
        metrics = store.read(METRICS_TABLE).select(
            "split", "headlines", "loss", "accuracy"
        )
        for row in metrics.collect():
            log.info("%s: %d headlines, loss %.4f, accuracy %.4f", *row)
    return scored


def fit_and_save(
    store: TableStore, labelled: DataFrame, penalty: float = DEFAULT_PENALTY
) -> DataFrame:
    """Fit on all labelled headlines, save the weights for scoring and record the ``objective``."""
    vocabulary = stage(build_vocabulary(labelled, "headline_text"), "vocabulary")
    valid_df = labelled.filter(f"label IN {CLASSES}")
    weights, objective = fit_weights(valid_df, "headline_text", vocabulary, penalty)
    log.info("objective reached: %.6f", objective)
    with store.transaction() as tx:
        tx.replace(MODEL_TABLE, weights.select("token", "weight"))
        tx.notes["objective"] = objective
    return weights


def split_with_vocabulary(
    labelled: DataFrame, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Return headlines with ``split`` and ``tokens``, and a vocabulary built without test rows."""
    headlines = labelled.select("headline_id", "label", "headline_text")
    split_df = repartition_small_input(
        stratified_split(headlines, "headline_id", "label", CLASSES, seed)
    )
    tokenized = split_df.withColumn("tokens", tokens(F.col("headline_text"))).drop(
        "headline_text"
    )
    split_df = stage(tokenized, "tokens")
    vocabulary = build_vocabulary(split_df.filter(f"split != '{TEST}'"), "tokens")
    return split_df, stage(vocabulary, "vocabulary")


def fit_weights(
    labelled: DataFrame, text_col: str, vocabulary: DataFrame, penalty: float
) -> tuple[DataFrame, float]:
    """Return the fitted weights (``token_id``, ``token``, ``weight``) and the minimised objective.

    The mean weight over ten positions is a dot product with the token counts, so this is a
    logistic regression with no intercept whose coefficients are a tenth of the weights.
    ``labelled`` must contain ``text_col`` and a ``label`` of 0 or 1.
    """
    encoded = encode(
        repartition_small_input(labelled.select("label", text_col)),
        text_col,
        vocabulary,
    )
    # Deduplicate headlines with the same label and token counts into one weighted example.
    deduplicated = encoded.groupBy(
        "label", F.expr("sort_array(token_ids) AS ids")
    ).count()
    # Spark ML ignores zero-variance features. An example with no tokens makes the features vary,
    # and only adds a constant loss of ln 2 regardless of the weights.
    empty_example = labelled.sparkSession.sql(
        "SELECT 0, CAST(array() AS ARRAY<INT>), 1L"
    )
    examples, metrics = stage_with_metrics(
        deduplicated.union(empty_example).hint("rebalance"),
        "examples",
        rows="sum(count)",
    )
    coefficients, objective = [], 0.0
    if metrics["rows"] > 1:
        coefficients, mean_objective = _fit_regression(
            examples, vocabulary, penalty / metrics["rows"]
        )
        objective = mean_objective * metrics["rows"] - math.log(2)
    coef_df = create_local_df(
        labelled.sparkSession, coefficients, "token_id INT, coefficient DOUBLE"
    )
    weights = vocabulary.join(coef_df, "token_id", "left").selectExpr(
        "token_id", "token", f"coalesce(coefficient, 0) * {SEQUENCE_LENGTH} AS weight"
    )
    return weights, objective


def _fit_regression(
    examples: DataFrame, vocabulary: DataFrame, penalty_per_row: float
) -> tuple[list[tuple[int, float]], float]:
    """Fit the regression and return each token id's coefficient and the mean objective per row."""
    all_ids = vocabulary.selectExpr("array(string(token_id)) AS ids")
    vectorizer = CountVectorizer(inputCol="ids", outputCol="features").fit(all_ids)
    with_string_ids = examples.withColumn("ids", F.expr("CAST(ids AS ARRAY<STRING>)"))
    # Spark ML minimises the mean loss plus regParam / 2 times the squared coefficients.
    model = LogisticRegression(
        family="binomial",
        weightCol="count",
        fitIntercept=False,
        standardization=False,
        regParam=2 * penalty_per_row * SEQUENCE_LENGTH**2,
        maxIter=_MAX_ITERATIONS,
        tol=_TOLERANCE,
    ).fit(vectorizer.transform(with_string_ids))
    coefficients = zip(
        map(int, vectorizer.vocabulary), model.coefficients.toArray().tolist()
    )
    return list(coefficients), model.summary.objectiveHistory[-1]
