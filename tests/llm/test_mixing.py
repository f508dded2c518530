"""Tests for raking against a NumPy reference and for the resulting sample distribution."""

from __future__ import annotations

from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from presslake.llm import attributes, queries
from presslake.llm.mixing import TOLERANCE, Margin, calibrate
from presslake.operators.sizing import create_local_df
from tests.checks import physical_plan, collect_sorted_rows
from tests.llm.made_up import make_corpus, with_clashing_columns

SCHEMA = "doc_id BIGINT, source STRING, lang STRING, tokens BIGINT"


def expected_tokens(drawn_df, group_col: str, token_col: str = "tokens") -> dict:
    return dict(
        drawn_df.groupBy(group_col)
        .agg(F.expr(f"sum(probability * {token_col})"))
        .collect()
    )


def test_probabilities_match_numpy_raking(spark):
    token_counts = np.array([[900.0, 100], [300, 500], [200, 400]])
    cells = product(range(3), range(2))
    rows = [(2 * i + j, "abc"[i], "xy"[j], int(token_counts[i, j])) for i, j in cells]
    fitted = token_counts.copy()
    for _ in range(100):
        fitted *= (
            480 * np.array([[0.5], [0.25], [0.25]]) / fitted.sum(axis=1, keepdims=True)
        )
        fitted *= 480 * np.array([0.5, 0.5]) / fitted.sum(axis=0)

    docs = create_local_df(spark, rows, SCHEMA)
    margins = Margin("source", {"a": 2, "b": 1, "c": 1, "absent": 9}), Margin(
        "lang", exponent=0
    )
    drawn_df = calibrate(docs, margins, "tokens", keep_share=0.2).draw(docs)
    actual = [row.probability for row in drawn_df.orderBy("doc_id").collect()]
    assert actual == pytest.approx((fitted / token_counts).ravel(), rel=2e-3)
    assert "Python" not in physical_plan(drawn_df)


def test_saturated_cell_shortfall_is_redistributed_within_category(spark):
    rows = [
        (1, "a", "x", 4000),
        (2, "a", "y", 4000),
        (3, "b", "x", 1800),
        (4, "b", "y", 700),
    ]
    docs = create_local_df(spark, rows, SCHEMA)
    margins = Margin("source", exponent=0), Margin("lang", exponent=0)
    drawn_df = calibrate(docs, margins, "tokens", keep_share=0.4).draw(docs)
    assert drawn_df.filter("doc_id = 4").first().probability == 1
    assert expected_tokens(drawn_df, "source") == pytest.approx(
        {"a": 2100, "b": 2100}, rel=3e-3
    )


def test_null_is_a_category_and_rare_categories_are_fully_sampled(spark):
    rows = [(1, "a", None, 900), *[(2, None, None, 50)] * 2, (3, "unlisted", None, 70)]
    rows += [(None, "a", None, None), (5, "a", None, -8), (6, "wordless", None, 0)]
    docs = with_clashing_columns(create_local_df(spark, rows, SCHEMA))
    mixture = calibrate(
        docs, [Margin("source", {"a": 1, None: 1, "wordless": 1})], "tokens", 0.4
    )
    probabilities = dict(mixture.draw(docs).select("source", "probability").collect())
    assert mixture.expected_tokens == pytest.approx(400)
    assert probabilities == pytest.approx(
        {"a": 1 / 3, None: 1, "unlisted": 0, "wordless": 0}
    )
    assert collect_sorted_rows(
        mixture.sample(docs).filter("doc_id = 2")
    ) == collect_sorted_rows(docs.filter("doc_id = 2"))


def test_topic_limited_to_small_sources_converges_despite_initial_error_increase(spark):
    cells = [("a", "general", 9900), ("b", "general", 7500), ("c", "general", 7500)]
    cells += [
        (source, *topic_count)
        for source in "def"
        for topic_count in (("general", 1360), ("law", 340))
    ]
    rows = [
        (i, source, "en", tokens, topic)
        for i, (source, topic, tokens) in enumerate(cells)
    ]
    docs = create_local_df(spark, rows, f"{SCHEMA}, topic STRING")
    mixture = queries.balanced_mixture(docs, F.col("topic"), F.col("tokens"))
    for group_col, exponent in {"source": 0.5, "lang": 0.7, "topic": 0.9}.items():
        token_totals = docs.groupBy(group_col).sum("tokens").collect()
        weights = Counter(
            {category: tokens**exponent for category, tokens in token_totals}
        )
        targets = {
            category: 15_000 * w / weights.total() for category, w in weights.items()
        }
        assert expected_tokens(mixture.draw(docs), group_col) == pytest.approx(
            targets, rel=TOLERANCE
        )
    assert mixture.error <= TOLERANCE


def test_converges_when_targets_need_over_100_iterations(spark):
    docs = create_local_df(
        spark, [(1, "a", "x", 500), (2, "a", "y", 500), (3, "b", "x", 1000)], SCHEMA
    )
    targets = {"source": {"a": 100, "b": 100}, "lang": {"x": 101, "y": 99}}
    margins = [Margin(group_col, weights) for group_col, weights in targets.items()]
    drawn_df = calibrate(docs, margins, "tokens", keep_share=0.1).draw(docs)
    for group_col, target_tokens in targets.items():
        assert expected_tokens(drawn_df, group_col) == pytest.approx(
            target_tokens, rel=TOLERANCE
        )


def test_warns_on_conflicting_targets(spark):
    docs = create_local_df(spark, [(1, "a", "x", 100), (2, "b", "y", 100)], SCHEMA)
    margins = Margin("source", {"a": 3, "b": 1}), Margin("lang", {"x": 1, "y": 3})
    with pytest.warns(UserWarning, match="missed"):
        assert calibrate(docs, margins, "tokens", keep_share=0.1).error > 1


def test_sample_meets_targets_regardless_of_partitioning(spark):
    skewed_source_expr = "IF(id % 3 = 0, 'hot', string(id % 11)) AS source"
    docs = spark.range(60_000).selectExpr(
        "id AS doc_id", skewed_source_expr, "id % 7 AS tokens"
    )
    mixture = calibrate(docs, [Margin("source", exponent=0)], "tokens", keep_share=0.5)
    sampled_totals = collect_sorted_rows(
        mixture.sample(docs).groupBy("source").sum("tokens")
    )
    assert [tokens for _, tokens in sampled_totals] == pytest.approx(
        [90_000 / 12] * 12, rel=0.06
    )
    assert (
        collect_sorted_rows(
            mixture.sample(docs.repartition(5)).groupBy("source").sum("tokens")
        )
        == sampled_totals
    )
    assert (
        collect_sorted_rows(
            mixture.sample(docs, seed=1).groupBy("source").sum("tokens")
        )
        != sampled_totals
    )


@pytest.mark.filterwarnings("ignore:the target shares")
def test_tiny_categories_and_oversized_document_do_not_reduce_sample_size(
    spark, odd_corpus
):
    drawn_df = queries.source_mixture(spark, odd_corpus)
    share_expr = "sum(probability * n_tokens) / sum(n_tokens)"
    row_count, share = drawn_df.selectExpr("count(*)", share_expr).first()
    assert row_count == len(make_corpus()) and share == pytest.approx(0.5, abs=0.02)


def test_source_mixture_meets_all_three_margins(spark, small_data):
    drawn_df = queries.source_mixture(spark, small_data)
    token_budget = drawn_df.selectExpr("sum(n_tokens) / 2").first()[0]
    for group_col, exponent in {"source": 0.5, "lang": 0.7, "topic": 0.9}.items():
        token_totals = dict(drawn_df.groupBy(group_col).sum("n_tokens").collect())
        weights = Counter(
            {category: tokens**exponent for category, tokens in token_totals.items()}
        )
        targets = {
            category: token_budget * w / weights.total()
            for category, w in weights.items()
        }
        assert len(targets) > 1
        assert expected_tokens(drawn_df, group_col, "n_tokens") == pytest.approx(
            targets, rel=3e-3
        )


def test_word_count_and_topic_classification(spark):
    expected = {
        "The court's terms: a PRICE, price, price": (7, "law"),
        "server\tstudy": (2, "computing"),
        "keyboard no break": (2, "general"),
        "": (0, "general"),
        None: (0, "general"),
    }
    texts_df = create_local_df(spark, [(text,) for text in expected], "text STRING")
    text_col = F.col("text")
    actual = texts_df.select(
        text_col, attributes.word_count(text_col), attributes.topic(text_col)
    ).collect()
    assert {row[0]: row[1:] for row in actual} == expected
