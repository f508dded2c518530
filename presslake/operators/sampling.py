"""Stratified samples and splits with exact class sizes, without sorting or shuffling the rows.

Each row is assigned a 64-bit hash of the seed and its key. The first n rows of a class are those up
to the n-th smallest hash. That cutoff is found using histograms over increasingly long hash
prefixes, after which membership is a row-level predicate. The result depends only on the seed and
the keys, not on the order or partitioning of the input.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from operator import or_
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAIN = "train"
VALIDATION = "validation"
TEST = "test"
TRAIN_SHARE = Fraction(4, 5)
DEFAULT_SEED = 0

_BITS_PER_PASS = 8
_MAX_FETCHED_ROWS = 2048


@dataclass(frozen=True)
class _RankSearch:
    """Search state: the target's 1-based ``rank`` among the ``rows`` rows with hash ``prefix``."""

    stratum: Any
    prefix: int
    rows: int
    rank: int


def _locate_rank(
    stratum: Any, histogram: Iterable[tuple[Any, int]], rank: int
) -> _RankSearch:
    for prefix, row_count in sorted(histogram):
        if rank <= row_count:
            return _RankSearch(stratum, prefix, row_count, rank)
        rank -= row_count
    raise ValueError(
        f"class {stratum!r} has too few rows, or they changed between passes"
    )


class RandomOrder:
    """A seeded random ordering of the rows within each of a small set of classes."""

    def __init__(
        self, df: DataFrame, key: str, stratum: Column, strata: Sequence, seed: int
    ):
        self._stratum = stratum
        self._draw = F.xxhash64(F.lit(seed).cast("long"), key)
        self._key = F.col(key)
        self._rows = df.filter(stratum.isin(*strata)).select(
            stratum.alias("stratum"), self._draw.alias("draw"), self._key.alias("key")
        )
        self._shift = 64 - _BITS_PER_PASS
        self._coarse = self._histograms(self._rows, F.shiftright("draw", self._shift))
        self.sizes = {
            name: sum(n for _, n in self._coarse.get(name, ())) for name in strata
        }

    def leading(self, *counts: Mapping[Any, int]) -> list[Column]:
        """Return one predicate per mapping, matching each class's first ``mapping[class]`` rows."""
        cutoffs = self._find(
            {(name, n) for limits in counts for name, n in limits.items() if n}
        )

        def build_predicate(stratum: Any, rank: int) -> Column:
            cutoff, key = cutoffs[stratum, rank]
            within_cutoff = (self._draw < cutoff) | (
                (self._draw == cutoff) & (self._key <= key)
            )
            return self._stratum.eqNullSafe(stratum) & within_cutoff

        return [
            reduce(
                or_,
                (build_predicate(name, n) for name, n in limits.items() if n),
                F.lit(False),
            )
            for limits in counts
        ]

    def _find(
        self, ranks: set[tuple[Any, int]]
    ) -> dict[tuple[Any, int], tuple[int, Any]]:
        """Return the hash and key of the row at each (class, rank)."""
        if not ranks:
            return {}
        searches = {
            (name, n): _locate_rank(name, self._coarse.get(name, ()), n)
            for name, n in ranks
        }
        shift = self._shift
        while (
            shift
            and max(search.rows for search in searches.values()) > _MAX_FETCHED_ROWS
        ):
            bucket = F.shiftright("draw", shift - _BITS_PER_PASS)
            searches = self._narrow(
                searches, shift, bucket, lambda prefix: prefix >> _BITS_PER_PASS
            )
            shift -= _BITS_PER_PASS
        found = self._narrow(
            searches, shift, F.struct("draw", "key"), lambda row: row[0] >> shift
        )
        return {rank: tuple(search.prefix) for rank, search in found.items()}

    def _narrow(
        self,
        searches: dict[Any, _RankSearch],
        shift: int,
        bucket: Column,
        parent: Callable[[Any], int],
    ) -> dict[Any, _RankSearch]:
        """Refine all searches in one pass, counting the rows under their prefixes by ``bucket``."""
        prefix = F.shiftright("draw", shift)
        matches_prefix = reduce(
            or_,
            (
                (F.col("stratum") == s.stratum) & (prefix == s.prefix)
                for s in searches.values()
            ),
        )
        counts = self._histograms(self._rows.filter(matches_prefix), bucket)
        return {
            rank: _locate_rank(
                s.stratum,
                (bin_ for bin_ in counts[s.stratum] if parent(bin_[0]) == s.prefix),
                s.rank,
            )
            for rank, s in searches.items()
        }

    @staticmethod
    def _histograms(
        rows: DataFrame, bucket: Column
    ) -> dict[Any, list[tuple[Any, int]]]:
        histograms: dict[Any, list[tuple[Any, int]]] = {}
        for stratum, value, count in rows.groupBy("stratum", bucket).count().collect():
            histograms.setdefault(stratum, []).append((value, count))
        return histograms


def balanced_sample(
    df: DataFrame, key: str, label: str, classes: Sequence, per_class: int, seed: int
) -> DataFrame:
    """Flag the same number of random rows in each class as ``sampled``, at most ``per_class``."""
    if per_class < 0:
        raise ValueError("per_class must not be negative")
    order = RandomOrder(df, key, F.col(label), classes, seed)
    sample_size = min(per_class, *order.sizes.values())
    (is_sampled,) = order.leading(dict.fromkeys(classes, sample_size))
    return df.withColumn("sampled", is_sampled)


def stratified_split(
    df: DataFrame,
    key: str,
    label: str,
    classes: Sequence,
    seed: int = DEFAULT_SEED,
    ratio: Fraction = TRAIN_SHARE,
) -> DataFrame:
    """Return the rows in ``classes`` with a ``split`` column of train, validation or test.

    In each class, ``ratio`` of the rows (rounded up) go to train and validation combined, and
    ``ratio`` of those (again rounded up) go to train.
    """
    order = RandomOrder(df, key, F.col(label), classes, seed)
    train_val_sizes = {
        name: math.ceil(ratio * size) for name, size in order.sizes.items()
    }
    in_train, in_train_val = order.leading(
        {n: math.ceil(ratio * k) for n, k in train_val_sizes.items()}, train_val_sizes
    )
    split = F.when(in_train, TRAIN).when(in_train_val, VALIDATION).otherwise(TEST)
    return df.filter(F.col(label).isin(*classes)).withColumn("split", split)


def holdout_split(
    df: DataFrame, key: str, eligible: Column, seed: int, ratio: Fraction = TRAIN_SHARE
) -> DataFrame:
    """Add ``split``: train for ``ratio`` of eligible rows, test for the rest, null if ineligible."""
    order = RandomOrder(df, key, eligible, [True], seed)
    (in_train,) = order.leading({True: math.ceil(ratio * order.sizes[True])})
    return df.withColumn("split", F.when(in_train, TRAIN).when(eligible, TEST))
