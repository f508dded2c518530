"""Tests for line deduplication, using synthetic texts and hand-computed expected results."""

from __future__ import annotations

import pytest

from presslake.llm import line_dedup
from presslake.llm.line_dedup import apply_bitmaps, keep_bitmaps
from tests.checks import physical_plan, collect_sorted_rows, settings
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_document,
    documents,
    with_clashing_columns,
)

NOTICE = "Élan holds all rights here"


def run_line_dedup(spark, rows, **options) -> list[tuple]:
    docs = documents(spark, [make_document(*row) for row in rows])
    return collect_sorted_rows(
        apply_bitmaps(docs, keep_bitmaps(docs, **options)), "doc_id", "text"
    )


def test_bitmaps_run_length_encode_retained_lines(spark):
    texts = [
        f"{NOTICE}\nshort\nshort\n \t{NOTICE.replace('holds', 'HOLDS')}\r\n{NOTICE}\nend",
        f"short\n{NOTICE}\n{NOTICE.lower()}",
        f"{NOTICE}\nshort\n{NOTICE}",
        None,
    ]
    bitmaps_df = keep_bitmaps(
        documents(spark, [make_document(*row) for row in enumerate(texts)])
    )
    assert collect_sorted_rows(bitmaps_df.drop("text_hash")) == [
        (0, 6, 3, [(1, 2), (5, 1)]),
        (1, 3, 1, [(0, 1), (2, 1)]),
        (2, 3, 0, [(0, 3)]),
        (3, 1, 0, [(0, 1)]),
    ]


def test_dedup_requires_twenty_code_points_and_three_documents(spark):
    short_line = "é" * 19
    long_line = "é" * 20
    rare_line = "only two documents hold this"
    rows = [
        (1, f"{short_line}\n{long_line}\n{rare_line}\n{rare_line}"),
        (2, f"{short_line}\n{long_line}\n{rare_line}"),
    ]
    assert run_line_dedup(spark, [*rows, (3, f"{short_line}\n{long_line}")]) == [
        (1, f"{short_line}\n{rare_line}\n{rare_line}"),
        (2, f"{short_line}\n{rare_line}"),
        (3, f"{short_line}\n{long_line}"),
    ]


def test_document_frequency_counts_distinct_non_null_ids(spark):
    rows = [
        (1, NOTICE),
        (1, NOTICE),
        (1, f"{NOTICE}\nmore"),
        (2, NOTICE),
        (None, NOTICE),
    ]
    assert run_line_dedup(spark, rows) == rows
    assert run_line_dedup(spark, rows, min_documents=2) == [
        (1, ""),
        (1, ""),
        (1, "more"),
        *rows[3:],
    ]


def test_preserves_edge_case_texts_and_clashing_columns(spark):
    docs = with_clashing_columns(
        documents(spark, [make_document(*row) for row in enumerate(EDGE_CASE_TEXTS)])
    )
    deduped_df = apply_bitmaps(docs, keep_bitmaps(docs), drop_emptied=True)
    assert deduped_df.columns == docs.columns and collect_sorted_rows(
        deduped_df
    ) == collect_sorted_rows(docs)


def test_removes_alternating_duplicate_lines_from_long_text(spark):
    unique_lines = [f"line {i}" for i in range(30_000)]
    rows = [(1, f"\n{NOTICE}\n".join(unique_lines)), (2, NOTICE), (3, NOTICE)]
    assert run_line_dedup(spark, rows) == [
        (1, "\n".join(unique_lines)),
        (2, ""),
        (3, NOTICE),
    ]


@pytest.mark.parametrize(("largest", "holder"), [(True, 5999), (False, 0)])
def test_line_shared_by_all_documents_is_retained_once(spark, largest, holder):
    docs = spark.range(6000).selectExpr("id AS doc_id", f"'{NOTICE}' AS text")
    bitmaps_df = keep_bitmaps(docs, keep_in_largest_id=largest)
    assert apply_bitmaps(docs, bitmaps_df, drop_emptied=True).collect() == [
        (holder, NOTICE)
    ]


def test_hot_key_spreads_across_range_partitions_without_extra_shuffle(spark):
    skewed_hash_expr = "unhex(md5(string(IF(id % 3 = 0, 0, id)))) AS hash"
    lines_df = spark.range(30_000).selectExpr(
        "id AS doc_id", "0 AS position", skewed_hash_expr
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        annotated_df = line_dedup._with_first_doc_and_count(
            lines_df, 30_000, descending=True
        )
        by_partition = annotated_df.selectExpr(
            "spark_partition_id() AS part", "holders"
        ).groupBy("part")
        assert (
            max(
                row_count
                for _, row_count in by_partition.agg({"holders": "count"}).collect()
            )
            < 6000
        )
    plan_after_shuffle = physical_plan(annotated_df).partition(
        "Exchange rangepartitioning"
    )[0]
    assert "Window" in plan_after_shuffle and "Exchange" not in plan_after_shuffle
