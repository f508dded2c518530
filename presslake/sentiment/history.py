"""Epoch-by-epoch training that records the loss and accuracy for learning curves.

Spark ML does not report validation metrics during training, so this module runs full-batch
gradient descent: Spark aggregates the gradient over all training rows, and the weights are updated
once per epoch. The sums, and therefore the curves, are independent of partitioning. There is no
regularisation, so that the curves show where overfitting begins.
"""

from __future__ import annotations

import json
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from presslake.operators.sampling import DEFAULT_SEED, TEST, TRAIN
from presslake.operators.sizing import create_local_df
from presslake.operators.staging import stage
from presslake.sentiment.evaluation import IS_CORRECT, LOG_LOSS
from presslake.sentiment.model import MODEL_TABLE
from presslake.sentiment.training import VOCABULARY_TABLE, split_with_vocabulary
from presslake.sentiment.vocabulary import SEQUENCE_LENGTH, VOCABULARY_SIZE, encode
from presslake.sinks.store import TableStore

EPOCHS = 30
HISTORY_TABLE = "history"

_MOMENTUM = 0.9
# Added to each token's curvature, so that frequent tokens are learned before rare ones.
_DAMPING = 2.0

_HISTORY_SCHEMA = """epoch INT, train_loss DOUBLE, train_accuracy DOUBLE,
    validation_loss DOUBLE, validation_accuracy DOUBLE, best BOOLEAN"""
# Sentinel grouping keys, so that per-split metrics are aggregated alongside the token ids.
_TRAIN_SLOT, _VALIDATION_SLOT = -1, -2


class _EpochStats(NamedTuple):
    """Per-split loss and accuracy, plus the per-token derivatives for the next weight update."""

    train: tuple[float | None, float | None]
    validation: tuple[float | None, float | None]
    gradient: np.ndarray
    curvature: np.ndarray


def train_with_history(
    store: TableStore,
    labelled: DataFrame,
    epochs: int = EPOCHS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train a model, then save and return the ``history`` table with one row per epoch.

    ``best`` flags the epoch with the lowest validation loss, whose weights are saved as the model.
    If there are no validation rows, the final epoch's weights are saved instead.
    """
    split_df, vocabulary = split_with_vocabulary(labelled, seed)
    encoded = encode(split_df.filter(f"split != '{TEST}'"), "tokens", vocabulary)
    is_train_expr = f"split = '{TRAIN}' AS learn"
    examples = stage(
        encoded.selectExpr("token_ids", "label", is_train_expr), "examples"
    )

    weights = best_weights = velocity = np.zeros(VOCABULARY_SIZE)
    stats, history, best_epoch, best_loss = (
        _compute_epoch_stats(examples, weights),
        [],
        None,
        np.inf,
    )
    for epoch in range(1, epochs + 1):
        # The ten positions' averaging factors sum to one, so these curvatures bound the Hessian.
        step = -stats.gradient / (stats.curvature + _DAMPING)
        velocity = _MOMENTUM * velocity + step
        weights = weights + _MOMENTUM * velocity + step
        stats = _compute_epoch_stats(examples, weights)
        history.append((epoch, *stats.train, *stats.validation))
        if (loss := stats.validation[0]) is not None and loss < best_loss:
            best_epoch, best_loss, best_weights = epoch, loss, weights

    history_rows = [(*row, row[0] == best_epoch) for row in history]
    weight = _to_array_literal(best_weights if best_epoch else weights)[
        F.col("token_id")
    ]
    with store.transaction() as tx:
        tx.replace(
            HISTORY_TABLE, create_local_df(store.spark, history_rows, _HISTORY_SCHEMA)
        )
        tx.replace(MODEL_TABLE, vocabulary.select("token", weight.alias("weight")))
        tx.replace(VOCABULARY_TABLE, vocabulary)
    return store.read(HISTORY_TABLE)


def _compute_epoch_stats(examples: DataFrame, weights: np.ndarray) -> _EpochStats:
    """Compute the stats in one aggregation. Each map task shuffles one row per vocabulary entry."""
    sum_expr = "aggregate(token_ids, 0D, (total, id) -> total + weights[id])"
    scored = examples.withColumn("weights", _to_array_literal(weights)).selectExpr(
        f"IF(learn, token_ids || array({_TRAIN_SLOT}), array({_VALIDATION_SLOT})) AS slots",
        f"1 / (1 + exp(-{sum_expr} / {SEQUENCE_LENGTH})) AS score",
        "score - label AS error",
        f"{LOG_LOSS} AS loss",
        f"{IS_CORRECT} AS correct",
    )
    aggs = ("avg(loss)", "avg(correct)", "sum(error)", "sum(score * (1 - score))")
    per_slot = (
        scored.withColumn("slot", F.explode("slots"))
        .groupBy("slot")
        .agg(*map(F.expr, aggs))
    )
    metrics = {}
    derivatives = np.zeros((2, VOCABULARY_SIZE))
    for slot, loss, accuracy, gradient, curvature in per_slot.collect():
        if slot < 0:
            metrics[slot] = loss, accuracy
        else:
            derivatives[:, slot] = gradient, curvature
    train, validation = (
        metrics.get(slot, (None, None)) for slot in (_TRAIN_SLOT, _VALIDATION_SLOT)
    )
    return _EpochStats(train, validation, *derivatives)


def _to_array_literal(weights: np.ndarray) -> Column:
    """Return the weights as a single literal, so the generated code is the same for every epoch."""
    return F.from_json(F.lit(json.dumps(weights.tolist())), "ARRAY<DOUBLE>")
