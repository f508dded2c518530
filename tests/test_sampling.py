"""Tests that samples and splits are exact in size, random, and determined by the seed and keys."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from presslake.operators import sampling
from presslake.sentiment import queries
from tests.checks import collect_sorted_rows


def labelled(spark, class_sizes: dict[int, int]):
    """Build a DataFrame of ``id`` and ``label`` with the given row count for each label."""
    upper_bounds = [
        sum(list(class_sizes.values())[: i + 1]) for i in range(len(class_sizes))
    ]
    cases = " ".join(
        f"WHEN id < {end} THEN {label}" for label, end in zip(class_sizes, upper_bounds)
    )
    return spark.range(upper_bounds[-1]).selectExpr("id", f"CASE {cases} END AS label")


@pytest.mark.parametrize(
    ("rows", "sizes"),
    [(1, (1, 0, 0)), (5, (4, 0, 1)), (7, (5, 1, 1)), (1003, (643, 160, 200))],
)
def test_split_sizes_are_rounded_up_per_class(spark, rows, sizes):
    df = sampling.stratified_split(
        labelled(spark, {0: rows, 1: 25, -1: 4}), "id", "label", [0, 1]
    )
    counts = Counter(collect_sorted_rows(df, "label", "split"))
    splits = ("train", "validation", "test")
    assert tuple(counts[0, split] for split in splits) == sizes
    assert tuple(counts[1, split] for split in splits) == (16, 4, 5)
    assert counts.total() == rows + 25


def test_split_depends_on_seed_not_partitioning(spark):
    df = labelled(spark, {0: 300, 1: 200})

    def collect_split(input_df, seed):
        return collect_sorted_rows(
            sampling.stratified_split(input_df, "id", "label", [0, 1], seed)
        )

    assert (
        collect_split(df, 1)
        == collect_split(df.orderBy(F.desc("id")).repartition(5), 1)
        != collect_split(df, 2)
    )


def test_split_is_uncorrelated_with_id(spark):
    df = spark.range(30_000).selectExpr("id", "int(id % 2) AS label")
    split_df = sampling.stratified_split(df, "id", "label", [0, 1])
    fractions = split_df.groupBy("split").agg(F.expr("avg(int(id < 15000))")).collect()
    assert [fraction for _, fraction in fractions] == pytest.approx(
        [0.5] * 3, abs=0.025
    )


def test_multi_pass_selection_matches_full_sort(spark, monkeypatch):
    monkeypatch.setattr(sampling, "_MAX_FETCHED_ROWS", 1)
    df = labelled(spark, {0: 60_000, 1: 20_000})
    sample_df = sampling.balanced_sample(
        df, "id", "label", [0, 1], per_class=777, seed=3
    )
    expected_df = df.filter("label = 0").orderBy(F.expr("xxhash64(3L, id)")).limit(777)
    assert collect_sorted_rows(
        sample_df.filter("sampled AND label = 0"), "id"
    ) == collect_sorted_rows(expected_df, "id")


@pytest.mark.parametrize(("positives", "expected"), [(500, 40), (9, 9), (0, 0)])
def test_balanced_sample_is_capped_by_minority_class(spark, positives, expected):
    df = labelled(spark, {0: 300, 1: positives, -1: 50})
    sample_df = sampling.balanced_sample(
        df, "id", "label", [0, 1], per_class=40, seed=0
    )
    counts = Counter(collect_sorted_rows(sample_df, "label", "sampled"))
    assert (counts[0, True], counts[1, True], counts[-1, False]) == (
        expected,
        expected,
        50,
    )


def test_holdout_split_is_null_for_ineligible_rows(spark):
    split_df = sampling.holdout_split(spark.range(20), "id", F.col("id") < 11, seed=0)
    assert Counter(row.split for row in split_df.collect()) == {
        "train": 9,
        "test": 2,
        None: 9,
    }


def test_split_includes_all_labelled_edge_case_headlines(
    spark, awkward_data, awkward_tables
):
    expected = [
        (row[0], row[3]) for row in awkward_tables["labelled_headlines"] if row[3] >= 0
    ]
    split_df = queries.stratified_split(spark, awkward_data)
    assert sorted(collect_sorted_rows(split_df, "headline_id", "label")) == expected
