"""Test row numbering, ranking, skew joins, quality checks, standardization and staging."""

from __future__ import annotations

import random
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from presslake.operators import sizing, staging
from presslake.operators.numbering import number_rows
from presslake.operators.quality import (
    UniqueKey,
    QualityError,
    enforce_schema,
    build_uniqueness_report,
    require_unique_keys,
)
from presslake.operators.ranking import first_per_key, top_k
from presslake.operators.sizing import (
    TooManyRows,
    collect_bounded,
    is_broadcastable,
    create_local_df,
    repartition_small_input,
)
from presslake.operators.skew import join_summary, prefilter_by_batch_keys
from presslake.operators.standardize import ControlledVocabulary, standardize
from tests import brute_force, made_up
from tests.checks import NO_BROADCAST, physical_plan, collect_sorted_rows, settings

MANY_PARTITIONS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.mark.parametrize("partitions", [1, 7])
def test_row_numbers_follow_sort_order_regardless_of_partitioning(spark, partitions):
    df = spark.range(1000).selectExpr("id % 3 AS a", "-id AS b").repartition(partitions)
    with settings(spark, MANY_PARTITIONS):
        numbered_rows = number_rows(df, ["a", "b"], "n", start=1000).collect()
    assert [n for _, _, n in sorted(numbered_rows)] == list(range(1000, 2000))


def test_number_rows_handles_empty_input(spark):
    assert number_rows(spark.range(0), ["id"], "n").collect() == []


def test_first_per_key_keeps_entire_row_including_nulls(spark):
    rows = [("a", 2, "later"), ("a", 1, None), ("b", 9, "only")]
    df = create_local_df(spark, rows, "key STRING, place INT, text STRING")
    assert collect_sorted_rows(first_per_key(df, "key", ["place"])) == [
        ("a", 1, None),
        ("b", 9, "only"),
    ]


@pytest.mark.parametrize("k", [3, 120])
def test_top_k_applies_partial_limit_before_shuffle(spark, k):
    df = spark.range(0, 900, numPartitions=6).selectExpr("id % 2 AS parity", "id")
    top_df = top_k(df, k, [F.desc("id")], per=["parity"])
    expected = [(p, 898 + p - 2 * i, i + 1) for p in (0, 1) for i in range(k)]
    assert sorted(top_df.collect()) == sorted(expected)
    assert f"{k}, Partial" in physical_plan(top_df)


def test_top_k_partitions_large_input_for_large_k(spark):
    top_df = top_k(spark.range(0, 9_000_000, numPartitions=9), 500, [F.desc("id")])
    assert sorted(top_df.collect()) == sorted((9_000_000 - n, n) for n in range(1, 501))
    assert "hashpartitioning(lane" in physical_plan(top_df)


def test_join_summary_spreads_hot_key_across_partitions(spark):
    df = spark.range(0, 150_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "id"
    )
    summary_df = staging.stage(df.groupBy("key").count(), "summary")
    with settings(spark, NO_BROADCAST | MANY_PARTITIONS):
        joined_df = join_summary(df, summary_df, ["key"], "count")
        partition_sizes = [
            row[1]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
        assert joined_df.exceptAll(df.join(summary_df, "key")).isEmpty()
    assert sum(partition_sizes) == 150_000 and max(partition_sizes) < 15_000


def test_prefilter_applies_only_to_small_batches(spark):
    large_df = spark.range(5_000_000)
    small_df = spark.range(3)
    assert collect_sorted_rows(prefilter_by_batch_keys(large_df, small_df, "id")) == [
        (0,),
        (1,),
        (2,),
    ]
    assert prefilter_by_batch_keys(large_df, large_df, "id") is large_df


def test_input_size_determines_broadcast_and_repartition(spark):
    tiny_df = spark.range(10)
    medium_df = spark.range(200_000)
    large_df = spark.range(10**10)
    assert is_broadcastable(medium_df) and not is_broadcastable(large_df)
    assert (
        repartition_small_input(tiny_df) is tiny_df
        and repartition_small_input(large_df) is large_df
        and repartition_small_input(medium_df) is not medium_df
    )


def test_collect_bounded_raises_above_row_limit(spark):
    with pytest.raises(TooManyRows, match="the list has more than 5"):
        collect_bounded(spark.range(6), 5, "the list")


def test_uniqueness_report_counts_nulls_as_one_value_and_passes_empty_table(spark):
    df = create_local_df(spark, [("a",), ("A",), ("a",), (None,), (None,)], "id STRING")
    assert collect_sorted_rows(
        build_uniqueness_report(
            [UniqueKey("full", "id", df), UniqueKey("empty", "id", df.limit(0))]
        )
    ) == [
        ("empty", "id", 0, 0, 0, True, 0),
        ("full", "id", 5, 3, 2, False, 2),
    ]


def test_require_unique_keys_reports_every_failing_table(spark):
    valid_df = spark.range(3)
    duplicated_df = valid_df.union(valid_df)
    null_key_df = valid_df.selectExpr("nullif(id, 1) AS id")
    keys = [
        UniqueKey("fine", "id", valid_df),
        UniqueKey("twice", "id", duplicated_df),
        UniqueKey("holed", "id", null_key_df),
    ]
    with pytest.raises(QualityError) as exc_info:
        require_unique_keys(keys)
    assert exc_info.value.tables == ["holed", "twice"]


def test_enforce_schema_reorders_columns_and_rejects_violations(spark):
    schema = StructType.fromDDL("id BIGINT NOT NULL, name STRING")
    assert enforce_schema(
        spark.sql("SELECT 'a' AS name, 1L AS id"), schema, "t"
    ).first() == (1, "a")
    with pytest.raises(
        QualityError, match="unexpected column x.*id is int.*name is missing"
    ):
        enforce_schema(spark.sql("SELECT 1 AS id, 2 AS x"), schema, "t")
    with pytest.raises(Exception, match="t.id is required"):
        enforce_schema(
            spark.sql("SELECT bigint(NULL) AS id, 'a' AS name"), schema, "t"
        ).collect()


@pytest.mark.parametrize("names_per_block", [100, 2])
@pytest.mark.parametrize("method", ["match", "match_rows"])
def test_nearest_names_match_brute_force(spark, monkeypatch, names_per_block, method):
    monkeypatch.setattr("presslake.operators.standardize.COMMON_SPELLINGS", 5)
    rng = random.Random(2)
    names = [*made_up.LISTS["news_desks"], (1, "Cars")]
    texts = ["".join(rng.choices("CBarsé", k=rng.randrange(6))) for _ in range(200)]
    texts += [*made_up.DESKS, *made_up.BLANKS, "Cars", "s" * 300]
    vocabulary_df = create_local_df(spark, names, "id INT, desk STRING")
    df = create_local_df(spark, [(text,) for text in texts], "text STRING")
    matched_df = getattr(ControlledVocabulary(vocabulary_df, names_per_block), method)(
        df, "text", "match"
    )
    actual = matched_df.collect()
    assert len(actual) == len(texts)
    assert dict(actual) == {text: brute_force.nearest(text, names) for text in texts}


def test_standardize_is_idempotent_and_respects_max_distance(spark):
    vocabulary_df = made_up.name_lists(spark).news_desks
    df = create_local_df(
        spark, [("Jars",), ("Athletics Desk",), ("None",)], "desk STRING"
    )
    standardized_df = standardize(df, "desk", vocabulary_df)
    assert collect_sorted_rows(standardized_df) == [("Athletics",), ("Bars",), (None,)]
    assert collect_sorted_rows(
        standardize(standardized_df, "desk", vocabulary_df)
    ) == collect_sorted_rows(standardized_df)
    thresholded_df = standardize(df, "desk", vocabulary_df, max_distance=2)
    assert collect_sorted_rows(thresholded_df) == [("Bars",), (None,), (None,)]


def test_scratch_scope_uses_checkpoint_dir_and_removes_only_its_own_folders(spark):
    root = (
        spark.conf.get(staging.CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    unscoped_dir = Path(
        staging.create_scratch_folder(spark, "kept").removeprefix("file:")
    )
    with staging.scratch_scope():
        scoped_dir = Path(
            staging.create_scratch_folder(spark, "passing").removeprefix("file:")
        )
        assert scoped_dir.is_dir() and scoped_dir.parent == Path(
            root.removeprefix("file:")
        )
    assert unscoped_dir.is_dir() and not scoped_dir.exists()


def test_cluster_requires_checkpoint_dir():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=staging.CHECKPOINT_SETTING):
        staging.create_scratch_folder(mock_spark, "any")


def test_large_column_selected_from_wide_table_is_not_broadcastable(spark):
    empty_columns = (f"'' AS light{number}" for number in range(40))
    wide_df = staging.stage(
        spark.range(20_000).selectExpr("sha2(string(id), 256) AS a", *empty_columns),
        "t",
    )
    with settings(spark, {sizing.BROADCAST_SETTING: "100000"}):
        assert not is_broadcastable(wide_df.select("a"))
