"""The sentiment model.

An embedding averaged over ten positions and fed to a single sigmoid unit is linear up to the
activation. The model therefore reduces to one weight per vocabulary entry, and a text's score is
the sigmoid of the mean weight across its positions: 0 is negative, 1 is positive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from presslake.sentiment.vocabulary import (
    PADDING,
    SEQUENCE_LENGTH,
    UNKNOWN,
    look_up_positions,
)
from presslake.sinks.store import TableStore
from presslake.sources.inputs import open_input

MODEL_TABLE = "model_weights"
SCORE_DECIMALS = 5


class SentimentModel:
    """A model backed by a ``token`` and ``weight`` table. Missing reserved tokens get weight 0."""

    def __init__(self, weights: DataFrame):
        self.weights = weights.select("token", "weight")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SentimentModel:
        """Load a model from a training output directory or a weights table."""
        snapshot = TableStore(spark, path).snapshot()
        if MODEL_TABLE in snapshot:
            return cls(snapshot.read(MODEL_TABLE))
        return cls(open_input(spark, path, MODEL_TABLE))

    def score(
        self, df: DataFrame, text_col: str, *, rounded: bool = False
    ) -> DataFrame:
        """Add a ``score`` column, rounded half up to five decimals if ``rounded`` is set.

        Null text is treated as all padding.
        """
        reserved = dict(self.weights.filter(f"token IN {PADDING, UNKNOWN}").take(2))
        defaults = (reserved.get(token, 0.0) for token in (PADDING, UNKNOWN))
        with_weights = look_up_positions(
            df, text_col, self.weights, "_weights", *defaults
        )
        sum_expr = " + ".join(f"_weights[{i}]" for i in range(SEQUENCE_LENGTH))
        score_expr = f"1 / (1 + exp(-({sum_expr}) / {SEQUENCE_LENGTH}))"
        if rounded:
            score_expr = f"round({score_expr}, {SCORE_DECIMALS})"
        return with_weights.selectExpr("* EXCEPT (_weights)", f"{score_expr} AS score")
