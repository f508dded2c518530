"""Tests that table store commits are atomic and merges rewrite only the affected partitions."""

from __future__ import annotations

import pytest

from presslake.operators.sizing import create_local_df
from presslake.sinks.catalog import copy_to_catalog, register_views
from presslake.sinks.merge import amend_matched, update_matched
from presslake.sinks.partitioning import Partitioning
from presslake.sinks.store import TableStore
from tests.checks import collect_tables, collect_sorted_rows

ROWS = [(1, "a", 1), (12, "b", 1), (25, None, None), (None, "keyless", 1)]
SCHEMA = "id INT, text STRING, version INT"


@pytest.fixture
def filled(spark, store) -> TableStore:
    with store.transaction() as tx:
        tx.replace(
            "items",
            create_local_df(spark, ROWS, SCHEMA),
            Partitioning("tens", "id div 10"),
        )
    return store


def test_failed_transaction_commits_nothing(spark, filled):
    tables_before = collect_tables(filled)
    with pytest.raises(Exception, match="made-up failure"), filled.transaction() as tx:
        tx.append("items", create_local_df(spark, [(2, "c", 1)], SCHEMA))
        tx.replace(
            "other",
            spark.range(1).selectExpr("nvl(raise_error('made-up failure'), id) x"),
        )
    assert collect_tables(TableStore(spark, filled.path)) == tables_before
    assert len(filled.unused_folders()) == 1


def test_snapshot_is_isolated_from_later_commits(spark, filled):
    old_snapshot = filled.snapshot()
    with filled.transaction() as tx:
        tx.replace("items", spark.range(2))
    assert old_snapshot.read("items").count() == 4
    assert collect_sorted_rows(filled.read("items")) == [(0,), (1,)]


def test_second_concurrent_commit_fails(spark, filled):
    with pytest.raises(FileExistsError), filled.transaction() as slow_tx:
        slow_tx.notes["writer"] = "slow"
        with TableStore(spark, filled.path).transaction() as fast_tx:
            fast_tx.notes["writer"] = "fast"
    assert filled.snapshot().notes == {"writer": "fast"}


def test_add_column_is_idempotent_and_defaults_to_null(filled):
    for _ in range(2):
        with filled.transaction() as tx:
            tx.add_column("items", "score", "FLOAT")
    assert filled.snapshot().version == 2
    assert collect_sorted_rows(filled.read("items"), "score") == [(None,)] * 4


def test_update_skips_unmatched_rows_and_rewrites_only_changed_partitions(
    spark, filled
):
    files_before = set(filled.read("items").inputFiles())
    source_df = create_local_df(
        spark, [(1, "a"), (12, "new"), (99, "unknown")], "id INT, text STRING"
    )
    with filled.transaction() as tx:
        update_matched(tx, "items", source_df, "id")
    assert collect_sorted_rows(filled.read("items")) == [
        ROWS[0],
        (12, "new", 1),
        *ROWS[2:],
    ]
    (rewritten_file,) = set(filled.read("items").inputFiles()) - files_before
    assert "tens=1" in rewritten_file


@pytest.mark.parametrize("merge", [update_matched, amend_matched])
def test_merge_ignores_stale_versions(spark, filled, merge):
    source_df = create_local_df(
        spark, [(1, "older", 0), (12, "newer", 2), (25, "first", 0)], SCHEMA
    )
    with filled.transaction() as tx:
        merge(tx, "items", source_df, "id", only_if_greater="version")
    assert [row[1] for row in collect_sorted_rows(filled.read("items"))] == [
        "a",
        "newer",
        "first",
        "keyless",
    ]


def test_amend_upserts_without_rewriting_files(spark, filled):
    files_before = set(filled.read("items").inputFiles())
    with filled.transaction() as tx:
        tx.amend(
            "items",
            "id",
            create_local_df(spark, [(12, "new", 2), (13, "more", 1)], SCHEMA),
        )
    assert collect_sorted_rows(filled.read("items")) == [
        ROWS[0],
        (12, "new", 2),
        (13, "more", 1),
        *ROWS[2:],
    ]
    assert files_before < set(filled.read("items").inputFiles())


def test_latest_upsert_takes_precedence_and_is_merged_by_compaction(spark, filled):
    unchanged_files = {f for f in filled.read("items").inputFiles() if "tens=2" in f}
    delete_keys_df = create_local_df(spark, [("a",), ("b",)], "text STRING")
    for rows in ([(1, "a", 2), (12, "b", 2)], [(41, "a", 3), (42, "a", 3)]):
        with filled.transaction() as tx:
            tx.amend(
                "items",
                "text",
                create_local_df(spark, rows, SCHEMA),
                emptied=delete_keys_df,
            )
    with filled.transaction() as tx:
        tx.add_column("items", "score", "FLOAT")
    expected = [(*row, None) for row in (ROWS[2], *rows, ROWS[3])]
    assert collect_sorted_rows(filled.read("items")) == expected

    filled.compact("items")
    files = set(filled.read("items").inputFiles())
    assert collect_sorted_rows(filled.read("items")) == expected
    assert unchanged_files < files and all("tens=" in file for file in files)


def test_bulk_merge_applies_on_top_of_earlier_upserts(spark, filled):
    with filled.transaction() as tx:
        tx.amend(
            "items",
            "id",
            create_local_df(spark, [(1, "amended", 2), (12, "amended", 2)], SCHEMA),
        )
    with filled.transaction() as tx:
        source_df = create_local_df(spark, [(12, "merged")], "id INT, text STRING")
        assert update_matched(tx, "items", source_df, "id").collect() == [(25,)]
    assert collect_sorted_rows(filled.read("items")) == [
        (1, "amended", 2),
        (12, "merged", 2),
        *ROWS[2:],
    ]


def test_compaction_preserves_rows_and_reduces_file_count(spark, filled):
    with filled.transaction() as tx:
        tx.append("items", create_local_df(spark, ROWS, SCHEMA))
    tables_before = collect_tables(filled)
    filled.compact("items")
    assert collect_tables(filled) == tables_before
    assert len(filled.read("items").inputFiles()) == 4


def test_compaction_skips_large_folders(spark, store, monkeypatch):
    monkeypatch.setattr("presslake.sinks.store.SMALL_FOLDER_BYTES", 20_000)
    with store.transaction() as tx:
        tx.replace("numbers", spark.range(0, 50_000, numPartitions=1))
    (large_file,) = store.read("numbers").inputFiles()
    for _ in range(3):
        with store.transaction() as tx:
            tx.append("numbers", spark.range(0, 2, numPartitions=1))
        store.compact("numbers", max_folders=2)
    files = store.read("numbers").inputFiles()
    assert large_file in files and len(files) == 2
    assert store.read("numbers").count() == 50_006


def test_tables_are_queryable_as_views_and_catalog_tables(spark, filled):
    assert register_views(filled.snapshot(), "stored_") == ["stored_items"]
    copy_to_catalog(filled.snapshot(), "copied")
    assert collect_sorted_rows(spark.table("stored_items")) == ROWS
    assert collect_sorted_rows(spark.table("copied.items").drop("tens")) == ROWS
    assert spark.sql("SHOW PARTITIONS copied.items").count() == 4


def test_copy_to_catalog_replaces_tables_without_deleting_files(spark, filled):
    copy_to_catalog(filled.snapshot(), "twice")
    files_before = spark.table("twice.items").inputFiles()
    with filled.transaction() as tx:
        tx.append("items", create_local_df(spark, [(0, "c", 1)], SCHEMA))
    for _ in range(2):
        copy_to_catalog(filled.snapshot(), "twice")
        assert collect_sorted_rows(spark.table("twice.items").drop("tens")) == [
            (0, "c", 1),
            *ROWS,
        ]
    assert spark.read.parquet(*files_before).count() == len(ROWS)


def test_copy_to_catalog_does_not_overwrite_managed_table(spark, filled):
    spark.sql("CREATE NAMESPACE taken")
    spark.range(3).write.saveAsTable("taken.items")
    with pytest.raises(FileExistsError, match="taken.items"):
        copy_to_catalog(filled.snapshot(), "taken")
    assert spark.table("taken.items").count() == 3


def test_missing_table_error_includes_table_name(store):
    with pytest.raises(LookupError, match="facts"):
        store.read("facts")
