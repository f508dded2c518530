"""Tests for near-duplicate grouping against an all-pairs comparison, using synthetic duplicates."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from presslake.llm import near_dedup
from presslake.llm.minhash import MinMaxHasher, shingle_hashes, shingles
from presslake.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    duplicate_groups,
)
from tests import brute_force
from tests.checks import NO_BROADCAST, collect_sorted_rows, settings
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_document,
    documents,
    with_clashing_columns,
)


def numbered(prefix: str, start: int, stop: int) -> str:
    return " ".join(f"{prefix}{number}" for number in range(start, stop))


def get_component_ids(spark, texts: list[str], config: SimilarityConfig) -> list[int]:
    docs = documents(spark, [make_document(*row) for row in enumerate(texts)])
    return [
        row.component_id for row in sorted(duplicate_groups(docs, config).collect())
    ]


def brute_force_component_ids(texts: list[str], shingle_size: int) -> list[int]:
    shingle_sets = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(len(words) - shingle_size + 1)
        }
        for words in map(str.split, texts)
    ]
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [(i, j) for (i, a), (j, b) in pairs if 100 * len(a & b) >= 80 * len(a | b)]
    component_ids = {
        member: min(group)
        for group in brute_force.components(edges)
        for member in group
    }
    return [component_ids.get(doc_id, doc_id) for doc_id in range(len(texts))]


@pytest.mark.parametrize(
    "text", EDGE_CASE_TEXTS[1:] + ["a b a b a b a b", "A b c d É a B c d é"]
)
def test_produces_one_hash_per_shingle(text):
    assert len(shingle_hashes(text.encode(), 4)) == len(shingles(text.encode(), 4))


def test_min_max_hash_is_unbiased_with_lower_variance_than_minhash():
    hasher = MinMaxHasher(bands=32, rows=5)
    estimates = []
    for trial in range(3000):
        pair = (numbered(f"t{trial}w", start, start + 3).encode() for start in (0, 1))
        a, b = (hasher.signature(shingle_hashes(text, 1)) for text in pair)
        estimates.append((a == b).mean())
    assert np.mean(estimates) == pytest.approx(0.5, abs=0.003)
    assert np.var(estimates) < 0.8 * 0.5 * 0.5 / 160


def test_pairs_at_threshold_share_an_lsh_bucket():
    hasher = MinMaxHasher(SimilarityConfig.bands, SimilarityConfig.rows)
    for trial in range(2000):
        pair = (numbered(f"t{trial}w", start, start + 90).encode() for start in (0, 10))
        a, b = (hasher.buckets(shingle_hashes(text, 1)) for text in pair)
        assert (a == b).any()


def test_threshold_is_exact_and_grouping_is_transitive(spark):
    texts = [
        numbered(prefix, 0, word_count)
        for prefix, word_count in zip("aabb", (80, 100, 79, 100))
    ]
    texts += [numbered("c", start, start + 90) for start in range(200, -1, -10)]
    assert (
        get_component_ids(spark, texts, SimilarityConfig(shingle_words=1))
        == [0, 0, 2, 3] + [4] * 21
    )


def test_grouping_with_large_buckets_matches_brute_force(spark):
    """Use clusters near the similarity threshold, where most edges involve no bucket centre."""
    rng = random.Random(10)

    def mutate_text(text: str, num_edits: int) -> str:
        words = text.split()
        for position in rng.sample(range(len(words)), num_edits):
            words[position] = f"x{rng.randrange(3)}"
        return " ".join(words)

    base_texts = [
        mutate_text(numbered("w", 0, 90), rng.randrange(7)) for _ in range(150)
    ]
    texts = base_texts + [
        mutate_text(rng.choice(base_texts), rng.randrange(4)) for _ in range(250)
    ]
    texts += [
        f"{numbered('p', 0, 80)} {numbered(f'u{i}-', 0, 4 + i % 25)}"
        for i in range(100)
    ]
    rng.shuffle(texts)
    with settings(spark, NO_BROADCAST):
        assert get_component_ids(
            spark, texts, SimilarityConfig(shingle_words=4)
        ) == brute_force_component_ids(texts, 4)


def test_large_groups_need_few_comparisons_per_document(spark, monkeypatch):
    pair_counts = []
    original_links = near_dedup._links

    def links_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_links(pairs_df, *args)

    monkeypatch.setattr(near_dedup, "_links", links_spy)
    exact_duplicates = [numbered("c", 0, 60)] * 2000
    near_duplicates = [f"{numbered('n', 0, 60)} end{i}" for i in range(2000)]
    boilerplate = [
        f"{numbered('b', 0, 60)} {numbered(f'own{i}-', 0, 9)}" for i in range(2000)
    ]
    actual = get_component_ids(
        spark, exact_duplicates + near_duplicates + boilerplate, SimilarityConfig()
    )
    assert actual == [0] * 2000 + [2000] * 2000 + list(range(4000, 6000))
    assert sum(pair_counts) < 30_000


def test_keeps_one_unmodified_row_per_group(spark):
    text = numbered("w", 0, 60)
    expected_rows = [
        make_document(*row)
        for row in ((2, text), (4, None), (5, ""), (6, ""), (7, "Hi"))
    ]
    duplicate_rows = [
        make_document(2, text),
        make_document(3, f"{text.upper()}\tmore"),
        make_document(8, " hi\n"),
    ]
    docs = with_clashing_columns(
        documents(
            spark, [*duplicate_rows, *expected_rows, make_document(None, "no id")]
        )
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(deduplicated_df) == collect_sorted_rows(
        with_clashing_columns(documents(spark, expected_rows))
    )


def test_duplicate_ids_are_compared_using_retained_text(spark):
    rows = [
        make_document(1, "one text"),
        make_document(1, "another"),
        make_document(2, "one text"),
    ]
    deduplicated_df = drop_near_duplicates(
        documents(spark, [*rows, make_document(3, "another")])
    )
    assert collect_sorted_rows(deduplicated_df, "text") == [("another",), ("one text",)]
