"""Regression model that predicts a headline's sentiment intensity as well as its polarity."""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presslake.functions.text import words
from presslake.operators.sampling import DEFAULT_SEED, TRAIN, holdout_split
from presslake.operators.staging import stage

HASH_BUCKETS = 1 << 18
TOLERANCE = 1e-3

# L1 regularization strength, relative to half the sum of squared errors.
_L1_PENALTY = 0.3

_MAX_ITERATIONS = 1000


def predict_graded_scores(
    labelled: DataFrame,
    seed: int = DEFAULT_SEED,
    num_features: int = HASH_BUCKETS,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Return ``headline_id``, ``lexicon_score``, ``split`` and ``predicted`` per non-null headline.

    Fits a lasso regression on the training split's word counts: few words carry sentiment, and
    the L1 penalty zeroes the other coefficients. The model has no access to the lexicon itself.
    Every word, however rare, is hashed to one of ``num_features`` features, and training runs
    until it converges within ``tolerance``.
    """
    tokenized = labelled.filter("headline_text IS NOT NULL").select(
        "headline_id", "lexicon_score", words(F.col("headline_text")).alias("words")
    )
    examples = holdout_split(
        stage(tokenized, "words"), "headline_id", F.lit(True), seed
    )
    train = examples.filter(f"split = '{TRAIN}'")
    row_count, mean_score, is_trainable = train.selectExpr(
        "count(*)",
        "avg(lexicon_score)",
        "stddev(lexicon_score) > 0 AND max(size(words)) > 0",
    ).first()
    if not is_trainable:
        return examples.drop("words").withColumn(
            "predicted", F.lit(mean_score).cast("double")
        )
    vectorize = HashingTF(
        inputCol="words", outputCol="counts", numFeatures=num_features
    ).transform
    model = LinearRegression(
        featuresCol="counts",
        labelCol="lexicon_score",
        predictionCol="predicted",
        solver="l-bfgs",
        standardization=False,
        elasticNetParam=1.0,
        regParam=_L1_PENALTY / row_count,
        maxIter=_MAX_ITERATIONS,
        tol=tolerance,
    ).fit(vectorize(train))
    if model.summary.totalIterations >= _MAX_ITERATIONS:
        raise RuntimeError(
            f"the fit is not within {tolerance} after {_MAX_ITERATIONS} iterations"
        )
    return model.transform(vectorize(examples)).drop("words", "counts")
