"""Tests for MaxScore and the block matrix join against a brute-force top-k search."""

from __future__ import annotations

import random
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pytest

from presslake.llm.maxscore import Segment, search_top_k
from presslake.llm.neighbours import QuantisedVectors, nearest_neighbours
from presslake.operators.sizing import create_local_df
from tests.llm import made_up

TERMS_SCHEMA = "id BIGINT, terms MAP<STRING, BIGINT>"


def brute_force_top_k(
    queries: list, corpus: list, k: int, score_fn: Callable, own: bool = False
) -> list:
    results = []
    for query_id, query in queries:
        ranked = sorted(
            (-score_fn(query, row), id_)
            for id_, row in corpus
            if own or id_ != query_id
        )
        results += [
            (query_id, rank, id_, -neg_score)
            for rank, (neg_score, id_) in enumerate(ranked[:k], 1)
        ]
    return sorted(results)


def sparse_product(a: dict, b: dict) -> int:
    return sum((weight or 0) * (b.get(term) or 0) for term, weight in a.items())


def dense_product(a: list, b: list) -> float:
    total = 0.0
    for x, y in zip(a, b):
        total += x * y
    return total


@pytest.mark.parametrize("tile_values", [1 << 22, 150], ids=["segments", "many tiles"])
def test_maxscore_matches_brute_force_with_sparse_signed_weights_and_ties(
    spark, tile_values
):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(60)]
    frequencies = [1 / (i + 1) for i in range(60)]
    corpus = [
        (
            i,
            {
                w: rng.choice([-2, 0, 1, 1, 3, None])
                for w in rng.choices(words, frequencies, k=i % 7)
            },
        )
        for i in rng.sample(range(-99, 9000), 2500)
    ]
    queries = [*corpus[:80], (-100, {"unknown": 4}), (-101, {"w0": -1, "w1": -1})]
    input_dfs = (
        create_local_df(spark, rows, TERMS_SCHEMA) for rows in (queries, corpus)
    )
    actual_df = search_top_k(*input_dfs, k=4, tile_values=tile_values)
    assert sorted(actual_df.collect()) == brute_force_top_k(
        queries, corpus, 4, sparse_product
    )


def test_maxscore_skips_non_essential_postings_when_no_document_is_competitive(
    monkeypatch,
):
    common_term, rare_term = 1, 2
    terms = [[common_term, rare_term], [common_term], [common_term]]
    weights = [[1, 50], [2], [3]]
    segment = Segment(pa.table({"id": [7, 8, 9], "terms": terms, "vector": weights}))
    postings_calls = []
    original_postings = segment.postings
    monkeypatch.setattr(
        segment, "postings", lambda n: postings_calls.append(n) or original_postings(n)
    )
    query = np.array([common_term, rare_term]), np.array([1, 1])
    assert np.array(segment.above(*query, threshold=10)).tolist() == [[7], [51]]
    assert postings_calls == [1, 0]
    assert len(segment.above(*query, threshold=53)[0]) == 0 and postings_calls == [1, 0]


def test_maxscore_handles_duplicates_and_nulls(spark):
    rows = [
        (1, {"a": 2}),
        (2, {"a": 1}),
        (2, {"a": 1}),
        (2, {"a": 9}),
        (3, {}),
        (4, None),
    ]
    corpus_df = made_up.with_clashing_columns(
        create_local_df(spark, [*rows, (None, {"a": 5})], TERMS_SCHEMA)
    )
    actual_df = search_top_k(
        corpus_df.filter("id = 1"), corpus_df, k=9, skip_own_id=False
    )
    assert sorted(actual_df.collect()) == [(1, 1, 1, 4), (1, 2, 2, 2), (1, 3, 3, 0)]


def test_maxscore_raises_on_64_bit_score_overflow(spark):
    corpus_df = create_local_df(
        spark, [(1, {"a": 2**40}), (2, {"a": 2**40})], TERMS_SCHEMA
    )
    with pytest.raises(Exception, match="64 bits"):
        search_top_k(corpus_df, corpus_df, k=1).collect()


@pytest.mark.parametrize("width", [3, 64, 1500])
def test_quantised_score_bounds_are_tight_and_contain_exact_scores(width):
    rng = np.random.default_rng(4)
    magnitudes = 10.0 ** rng.integers(-20, 20, size=(200, 1))
    block = QuantisedVectors(np.arange(200), rng.normal(size=(200, width)) * magnitudes)
    lower, upper = block.score_bounds(block)
    exact = block.vectors @ block.vectors.T
    assert (
        block.codes.dtype == np.int8
        and (lower <= exact).all()
        and (exact <= upper).all()
    )
    assert ((upper - lower) / np.outer(block.length, block.length)).max() < 0.06


@pytest.mark.parametrize("tile_values", [1 << 22, 400], ids=["blocks", "many tiles"])
def test_nearest_neighbours_has_perfect_recall(spark, tile_values):
    """A third of the vectors are identical; another third differ by less than a quantisation step."""
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(4500, 8)) * rng.uniform(0.5, 1, size=(4500, 1))
    vectors[::3] = 2 * vectors[0]
    vectors[1::3] = 2 * vectors[1] + 1e-4 * vectors[1::3]
    corpus = list(enumerate(vectors.astype(np.float32).tolist()))
    input_dfs = (made_up.embeddings(spark, rows) for rows in (corpus[::50], corpus))
    actual_df = nearest_neighbours(*input_dfs, k=20, tile_values=tile_values)
    assert sorted(actual_df.collect()) == brute_force_top_k(
        corpus[::50], corpus, 20, dense_product
    )


def test_nearest_neighbours_handles_edge_case_vectors(spark):
    valid_rows = [
        (1, [1.0, 2.0]),
        (2, [-3.0]),
        (3, [0.0, 0.0, 4.0]),
        (4, [2.0**100, 2.0**-100]),
    ]
    invalid_rows = [
        *enumerate([None, [], [0.0, -0.0], [1.0, None], [np.nan]], 5),
        (None, [1.0]),
    ]
    embeddings_df = made_up.embeddings(
        spark, [*valid_rows, *invalid_rows, valid_rows[0], (2, [5.0])]
    )
    corpus_df = made_up.with_clashing_columns(embeddings_df)
    actual_df = nearest_neighbours(corpus_df, corpus_df, k=20, skip_own_id=False)
    assert sorted(actual_df.collect()) == brute_force_top_k(
        valid_rows, valid_rows, 20, dense_product, own=True
    )
