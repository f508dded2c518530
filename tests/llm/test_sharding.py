"""Tests for Hilbert curve indexing, sharding and file pruning."""

from __future__ import annotations

import re
import zlib
from collections import defaultdict
from datetime import date

import numpy as np
import pytest

from presslake.llm import queries, sharding
from presslake.llm.corpus import read_documents
from presslake.llm.sharding import hilbert_index, read_shards, write_shards
from presslake.operators.numbering import number_rows
from tests.checks import physical_plan, collect_sorted_rows, settings
from tests.llm.made_up import make_document, documents, with_clashing_columns


def assert_balanced_contiguous_shards(rows: list, num_shards: int) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    sizes = [len(slots_by_shard[shard]) for shard in range(num_shards)]
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    curve_indices = [
        row.curve_index for row in sorted(rows, key=lambda row: (row.shard, row.slot))
    ]
    assert curve_indices == sorted(curve_indices)


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 4), (2, 1), (2, 5), (3, 4), (5, 2)]
)
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(dimensions, bits):
    cells = np.indices([1 << bits] * dimensions).reshape(dimensions, -1)
    index = hilbert_index(list(cells), bits)
    assert sorted(index) == list(range(cells.shape[1]))
    assert (np.abs(np.diff(cells[:, np.argsort(index)])).sum(axis=0) == 1).all()


@pytest.mark.parametrize("dataset", ["small_data", "odd_corpus"])
def test_documents_round_trip_through_balanced_shards(request, spark, dataset):
    data_dir = request.getfixturevalue(dataset)
    rows = queries.hilbert_shards(spark, data_dir).collect()
    assert_balanced_contiguous_shards(rows, 24)
    docs = read_documents(spark, data_dir).collect()
    texts = {row.doc_id: (row.text or "").encode() for row in docs}
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "rows")
        for doc_id, text in texts.items()
    ]
    assert sorted(row[:4] for row in rows) == sorted(expected)


def test_filter_on_any_dimension_prunes_files(spark, tmp_path):
    docs = spark.range(12_000).selectExpr(
        "id AS doc_id",
        "'' AS text",
        "IF(id % 50 = 0, NULL, pmod(hash(id), 1000) / 10) AS quality",
        "date_add(DATE '2020-01-01', pmod(hash(id, 1), 1000)) AS day",
        "'https://host' || lpad(pmod(hash(id, 2), 500), 3, '0') AS host",
    )
    write_shards(docs, str(tmp_path), ["quality", "day", "host"], shards=64)
    total_files = len(read_shards(spark, str(tmp_path)).inputFiles())
    ranges = {
        "quality": (30, 40),
        "day": (date(2020, 2, 1), date(2020, 5, 1)),
        "host": ("https://host420", "https://host460"),
    }
    for column, (lower, upper) in ranges.items():
        actual_df = read_shards(spark, str(tmp_path), {column: (lower, upper)})
        expected_df = docs.filter(docs[column].between(lower, upper))
        assert collect_sorted_rows(actual_df, *docs.columns) == collect_sorted_rows(
            expected_df
        )
        assert len(actual_df.inputFiles()) < 0.5 * total_files
    assert (
        len(read_shards(spark, str(tmp_path), ranges).inputFiles()) < 0.1 * total_files
    )
    assert read_shards(spark, str(tmp_path), {"quality": (500, 600)}).isEmpty()


def test_skewed_cell_is_split_and_layout_is_independent_of_partition_count(
    spark, tmp_path
):
    skewed_length_expr = "IF(id % 3 = 0, 5, pmod(hash(id), 90)) AS length"
    docs = spark.range(9001).selectExpr(
        "id AS doc_id", "'copy' AS text", skewed_length_expr
    )
    layouts = []
    for num_partitions in (2, 9):
        with settings(spark, {"spark.sql.shuffle.partitions": str(num_partitions)}):
            write_shards(
                docs.repartition(num_partitions),
                str(tmp_path / str(num_partitions)),
                ["length", "text"],
                7,
            )
        layouts.append(
            sorted(read_shards(spark, str(tmp_path / str(num_partitions))).collect())
        )
    assert_balanced_contiguous_shards(layouts[0], 7)
    assert layouts[0] == layouts[1]


def test_bytes_per_task_are_balanced_when_long_texts_are_clustered(spark, tmp_path):
    length_expr = "IF(id % 8 = 0, 5000, 10) AS length"
    docs = spark.range(8000).selectExpr(
        "id AS doc_id", length_expr, "repeat('x', length) AS text"
    )
    write_shards(docs, str(tmp_path), ["length"], shards=1)
    row_sizes_df = read_shards(spark, str(tmp_path)).selectExpr(
        "input_file_name() f", "length + 64 AS n"
    )
    file_sizes = [size for _, size in row_sizes_df.groupBy("f").sum("n").collect()]
    assert len(file_sizes) == 8 and max(file_sizes) < 1.3 * sum(file_sizes) / 8


def test_handles_duplicates_nulls_and_column_collisions_with_more_shards_than_rows(
    spark, tmp_path
):
    rows = (
        [make_document(1, "twice")] * 2
        + [make_document(None, None, None, None)] * 2
        + [make_document(2, "")]
    )
    docs = with_clashing_columns(documents(spark, rows))
    write_shards(docs, str(tmp_path), ["source", "n_chars", "rank", "file"], shards=8)
    stored_df = read_shards(spark, str(tmp_path))
    assert_balanced_contiguous_shards(stored_df.collect(), 8)
    assert collect_sorted_rows(
        stored_df.drop("shard", "slot", "curve_index")
    ) == collect_sorted_rows(docs.drop("shard"))
    with pytest.raises(Exception, match="already exists"):
        write_shards(docs, str(tmp_path), ["source"], shards=2)


def test_shuffle_includes_only_row_curve_index_and_run_columns(spark):
    docs = spark.range(3000).selectExpr(
        "id AS doc_id", "string(id) AS text", "id % 7 AS length"
    )
    plan = physical_plan(sharding._rank_by_curve_index(docs, 3000, ["length"], bits=4))
    (shuffle_projection,) = re.findall(r"Exchange .*\n.*Project (.*)", plan)
    assert re.findall(r"(\w+)#\d+L?[],]", shuffle_projection) == [
        "row",
        "curve_index",
        "run",
    ]


def test_exact_quantiles_use_few_salts_for_hot_key(spark, monkeypatch):
    lengths = [None] * 300 + [5] * 2000 + list(range(700))
    docs = spark.createDataFrame(list(enumerate(lengths)), "doc_id INT, length INT")
    captured_dfs = []

    def number_rows_spy(df, *args):
        captured_dfs.append(df)
        return number_rows(df, *args)

    monkeypatch.setattr(sharding, "number_rows", number_rows_spy)
    quantiles = sharding._quantiles(docs, docs.length, total=3000, parts=30)
    assert quantiles.tolist() == sorted(lengths[300:])[::100]
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert (
        num_partitions
        < captured_dfs[0].filter("value = 5").distinct().count()
        < 10 * num_partitions
    )


@pytest.mark.parametrize("id_type", ["INT", "BIGINT"])
def test_duplicate_and_null_ids_are_ordered_by_hash_within_cell(
    spark, tmp_path, id_type
):
    docs = spark.range(4000).selectExpr(
        f"CAST(nullif(id % 900, 0) AS {id_type}) AS doc_id",
        "IF(id % 11 = 0, NULL, repeat('x', id % 7)) AS text",
        "nullif(id % 3, 0) AS length",
    )
    write_shards(docs, str(tmp_path), ["length"], shards=5)
    stored_df = read_shards(spark, str(tmp_path))
    assert collect_sorted_rows(stored_df, *docs.columns) == collect_sorted_rows(docs)
    id_hash_expr = "shiftrightunsigned(xxhash64(doc_id), 9)"
    sort_exprs = (
        "curve_index",
        id_hash_expr,
        "nvl(doc_id, -1)",
        "xxhash64(nvl(text, ''))",
    )
    sort_keys = stored_df.orderBy("shard", "slot").selectExpr(*sort_exprs).collect()
    assert sort_keys == sorted(sort_keys)
