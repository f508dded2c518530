"""Corpus sampling that matches target token shares for several attributes at once.

Iterative proportional fitting, or raking (Deming and Stephan, 1940), runs on a contingency table of
token counts per combination of values. The table remains a DataFrame throughout, so an attribute
may have millions of values. Uses only built-in Spark SQL functions.
"""

from __future__ import annotations

import itertools
import math
import warnings
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from presslake.llm.corpus import DOC_ID, unwrap_row, wrap_row
from presslake.operators.sizing import broadcast_if_small
from presslake.operators.staging import drop_staged, stage_with_metrics

TOLERANCE = 1e-3

# This many consecutive sweeps with no change in probability indicate conflicting targets.
_STALLED_SWEEPS = 3
_ROUNDING_EPSILON = 1e-13

# Change in a cell's rate since the start of the sweep. Rates moving towards 1 use relative change,
# because from above 1 or near 0 it may take many sweeps to noticeably affect the probability.
_RATE_CHANGE_SQL = """CASE
    WHEN start_rate > 1 AND rate < start_rate THEN 1 - rate / start_rate
    WHEN start_rate < 1 AND rate > start_rate THEN 1 - start_rate / rate
    ELSE least(start_rate, 1) - least(rate, 1)
END"""


@dataclass(frozen=True)
class Margin:
    """The target marginal distribution of one attribute, ``by``, a column or column name.

    ``weights`` sets the shares explicitly, keyed by the value as a string, or None for null.
    Unlisted values are not sampled, and the shares of values missing from the corpus are
    redistributed to the others. Without ``weights``, a value's weight is its token count raised to
    ``exponent``: 1 preserves the corpus distribution, and 0 makes it uniform.
    """

    by: Column | str
    weights: Mapping[str | None, float] | None = None
    exponent: float = 1.0

    def __post_init__(self) -> None:
        if not all(0 <= weight < math.inf for weight in (self.weights or {}).values()):
            raise ValueError("weights must be finite and not negative")

    def key(self) -> Column:
        """Return the attribute wrapped in a struct, for use as a null-safe join key."""
        column = F.col(self.by) if isinstance(self.by, str) else self.by
        return F.struct(column.cast("string").alias("value"))

    def weight(self, key: str, tokens: Column) -> Column:
        """Return the weight of the value in column ``key``, given its token count in the corpus."""
        if self.weights is None:
            return F.when(tokens > 0, F.pow(tokens, self.exponent)).otherwise(0.0)
        by_value = {
            value: float(w) for value, w in self.weights.items() if value is not None
        }
        lookup = F.create_map(
            *(F.lit(item) for pair in by_value.items() for item in pair)
        )
        value = F.col(key)["value"]
        explicit_weight = F.when(
            value.isNull(), float(self.weights.get(None, 0))
        ).otherwise(F.try_element_at(lookup.cast("map<string,double>"), value))
        return F.coalesce(F.when(tokens > 0, explicit_weight), F.lit(0.0))


@dataclass(frozen=True)
class Mixture:
    """Calibrated sampling probabilities, stored in ``cells`` per combination of margin values."""

    margins: Sequence[Margin]
    cells: DataFrame
    expected_tokens: float
    error: float

    def draw(self, docs: DataFrame, seed: int = 0) -> DataFrame:
        """Add the sampling ``probability`` and a ``sampled`` flag to every row.

        The random value depends only on the seed and ``doc_id``, so task retries are deterministic.
        Rows with the same id, including null, get the same random value. Existing columns with
        either name are overwritten.
        """
        return unwrap_row(self._drawn(docs, seed), "probability", "sampled")

    def sample(self, docs: DataFrame, seed: int = 0) -> DataFrame:
        """Return the rows that :meth:`draw` marks as sampled, unchanged."""
        return unwrap_row(self._drawn(docs, seed).filter("sampled"))

    def _drawn(self, docs: DataFrame, seed: int) -> DataFrame:
        keys = _keys(self.margins)
        wrapped = wrap_row(
            docs, DOC_ID, *(margin.key().alias(key) for key, margin in keys.items())
        )
        uniform_sql = (
            f"shiftrightunsigned(xxhash64({int(seed)}L, doc_id), 11) / pow(2, 53)"
        )
        return (
            wrapped.join(broadcast_if_small(self.cells), list(keys), "left")
            .withColumn("probability", F.coalesce("probability", F.lit(0.0)))
            .withColumn("sampled", F.expr(f"{uniform_sql} < probability"))
        )


def calibrate(
    docs: DataFrame,
    margins: Sequence[Margin],
    tokens: Column | str,
    keep_share: float,
    tolerance: float = TOLERANCE,
    max_sweeps: int | None = None,
) -> Mixture:
    """Rake sampling probabilities until expected tokens match each margin within ``tolerance``.

    The token budget is ``keep_share`` of the eligible ``tokens``. Probabilities are capped at 1, so
    no document is repeated. A value with too few tokens for its share is included in full, and the
    shortfall is redistributed to the other values. Likewise, a saturated cell's shortfall goes to
    the other cells of the same value.

    Raking stops before reaching the targets only if the probabilities stop changing, as happens
    with conflicting targets, or after ``max_sweeps`` if set. It then emits a warning and reports
    the relative error in the mixture's ``error``.

    Null and negative token counts are treated as 0, and values with no tokens are never sampled.
    Duplicate rows are each counted. Empty input produces a mixture that samples nothing.
    """
    if (
        not margins
        or not 0 < keep_share <= 1
        or (max_sweeps is not None and max_sweeps < 1)
    ):
        raise ValueError(
            "need a margin, a sweep, and a keep_share above 0 and at most 1"
        )
    keys = _keys(margins)
    token_counts = _tokens_per_cell(docs, keys, tokens)
    staged, metrics = stage_with_metrics(token_counts, "cells", tokens="sum(tokens)")
    budget = keep_share * (metrics["tokens"] or 0)
    scales = {
        key: _tokens_per_weight(staged, key, margin, budget)
        for key, margin in keys.items()
    }

    # When the targets are barely feasible, a sweep changes the rates by about the squared error.
    min_change = max((tolerance / 10) ** 2, _ROUNDING_EPSILON)
    cells = staged.withColumn("rate", F.lit(float(keep_share)))
    stalled_sweeps = 0
    for sweep in itertools.count(1):
        cells = cells.withColumn("start_rate", F.col("rate"))
        margin_errors = []
        for key, margin in keys.items():
            raked = _rake(cells, key, margin, scales[key])
            cells, step_metrics = stage_with_metrics(
                raked, "cells", miss="max(miss)", move=f"max({_RATE_CHANGE_SQL})"
            )
            drop_staged(staged)
            staged = cells
            margin_errors.append(step_metrics["miss"] or 0.0)
        error = max(margin_errors)
        stalled_sweeps = (
            stalled_sweeps + 1 if (step_metrics["move"] or 0.0) < min_change else 0
        )
        if (
            error <= tolerance
            or stalled_sweeps == _STALLED_SWEEPS
            or sweep == max_sweeps
        ):
            break
    if error > tolerance:
        warnings.warn(
            f"the target shares are missed by up to {error:.1%}", stacklevel=2
        )
    calibrated = cells.selectExpr(*keys, "least(rate, 1) AS probability")
    return Mixture(tuple(margins), calibrated, budget, error)


def _keys(margins: Sequence[Margin]) -> dict[str, Margin]:
    return {f"key_{index}": margin for index, margin in enumerate(margins)}


def _tokens_per_cell(
    docs: DataFrame, keys: dict[str, Margin], tokens: Column | str
) -> DataFrame:
    token_count = F.greatest(tokens, F.lit(0)).cast("bigint").alias("tokens")
    df = docs.select(
        *(margin.key().alias(key) for key, margin in keys.items()), token_count
    )
    for key, margin in keys.items():
        df = df.filter(margin.weight(key, F.lit(1)) > 0)
    return df.groupBy(*keys).agg(F.sum("tokens").alias("tokens"))


def _tokens_per_weight(
    cells: DataFrame, key: str, margin: Margin, budget: float
) -> float:
    """Find the tokens per unit weight that meet the budget, capping each value at its token count."""
    totals = cells.groupBy(key).agg(F.sum("tokens").alias("tokens"))
    totals = totals.withColumn("weight", margin.weight(key, F.col("tokens")))
    scale, prev_n_capped = 0.0, -1
    while True:
        capped_sql = f"tokens < weight * {scale!r}D"
        aggs = (
            f"count_if({capped_sql})",
            f"sum(IF({capped_sql}, tokens, 0))",
            f"sum(IF({capped_sql}, 0, weight))",
        )
        n_capped, capped_tokens, uncapped_weight = totals.selectExpr(*aggs).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return scale
        scale = (budget - capped_tokens) / uncapped_weight
        prev_n_capped = n_capped


def _rake(
    cells: DataFrame, key: str, margin: Margin, tokens_per_weight: float
) -> DataFrame:
    """Scale each value's cell rates by the ratio of its target to its current expected tokens."""
    totals = cells.groupBy(key).agg(
        (margin.weight(key, F.sum("tokens")) * tokens_per_weight).alias("target"),
        F.expr("sum(tokens) AS supply"),
        F.expr("sum(tokens * least(rate, 1)) AS given"),
    )
    factors = totals.selectExpr(
        key,
        "CASE WHEN target < supply THEN target / given ELSE double('Infinity') END AS factor",
        "abs(try_divide(given, least(target, supply)) - 1) AS miss",
    )
    joined = cells.drop("miss").join(factors, key)
    return joined.withColumn("rate", F.expr("IF(miss IS NULL, 0, rate * factor)")).drop(
        "factor"
    )
