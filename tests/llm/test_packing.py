"""Tests for sequence packing invariants and for agreement with a naive best-fit reference."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from presslake.llm import queries
from presslake.llm.corpus import read_documents
from presslake.llm.packing import SEQUENCE_COSTS, pack_best_fit, pack_sequences
from presslake.operators.sizing import create_local_df
from tests.checks import collect_sorted_rows
from tests.llm.made_up import with_clashing_columns

# The middle sequence length has the lowest cost per token.
COSTS = {4: 6.0, 10: 10.0, 20: 30.0}


def count_packed_tokens(pieces: list, allowed_lengths) -> Counter:
    """Return the token count per document, asserting that the pieces have no overlaps or gaps."""
    sequences = defaultdict(list)
    token_counts = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.doc_offset):
        assert piece.doc_offset == token_counts[piece.doc_id]
        token_counts[piece.doc_id] += piece.n_tokens
        sequences[
            piece.sequence_id, piece.sequence_length, piece.sequence_tokens
        ].append(piece)
    assert len(sequences) == len({piece.sequence_id for piece in pieces})
    for (_, length, load), sequence_pieces in sequences.items():
        end_offsets = sorted(piece.offset + piece.n_tokens for piece in sequence_pieces)
        assert sorted(piece.offset for piece in sequence_pieces) == [
            0,
            *end_offsets[:-1],
        ]
        assert end_offsets[-1] == load and length == min(
            n for n in allowed_lengths if n >= load
        )
    return token_counts


def test_bins_open_at_cheapest_length_and_shrink_to_fit():
    bins, offsets, loads, lengths = pack_best_fit([3, 12, 9, 7, 1], COSTS)
    assert (bins, offsets) == ([2, 0, 1, 0, 0], [0, 0, 0, 12, 19])
    assert (loads, lengths) == ([20, 9, 3], [20, 10, 4])


@pytest.mark.parametrize("seed", range(5))
def test_best_fit_matches_brute_force(seed):
    sizes = random.Random(seed).choices(range(1, 21), k=300)
    free_space = []
    loads = []
    for size in sorted(sizes, reverse=True):
        if max(free_space, default=0) < size:
            free_space.append(10 if size <= 10 else 20)
            loads.append(0)
        _, best_bin = min(
            (space, i) for i, space in enumerate(free_space) if space >= size
        )
        free_space[best_bin] -= size
        loads[best_bin] += size
    assert pack_best_fit(sizes, COSTS)[2] == loads


def test_handles_edge_case_token_counts_and_duplicate_ids(spark):
    rows = [
        (1, 45),
        (2, 20),
        (3, 3),
        (3, 3),
        (3, 2),
        (4, 0),
        (5, None),
        (6, -1),
        (None, 5),
    ]
    docs = with_clashing_columns(
        create_local_df(spark, rows, "doc_id INT, n_tokens INT")
    )
    pieces = pack_sequences(docs, COSTS).collect()
    assert count_packed_tokens(pieces, COSTS) == {1: 45, 2: 20, 3: 3}
    assert sorted(piece.n_tokens for piece in pieces) == [3, 5, 20, 20, 20]


def test_multi_pool_packing_has_low_overhead_and_is_independent_of_partitioning(spark):
    skewed_length_expr = (
        "IF(id % 3 = 0, 700, 1 + pmod(hash(id), 3000) * pmod(hash(-id), 100) DIV 100)"
    )
    docs = spark.range(12_000).selectExpr(
        "id AS doc_id", f"{skewed_length_expr} AS n_tokens"
    )
    packed_df = pack_sequences(docs, pool_pieces=2000)
    pieces = packed_df.collect()
    assert count_packed_tokens(pieces, SEQUENCE_COSTS) == dict(docs.collect())
    capacity = sum(
        {piece.sequence_id: piece.sequence_length for piece in pieces}.values()
    )
    *_, single_pool_lengths = pack_best_fit(
        [piece.n_tokens for piece in pieces], SEQUENCE_COSTS
    )
    assert capacity < 1.01 * sum(single_pool_lengths)
    assert collect_sorted_rows(
        pack_sequences(docs.repartition(3), pool_pieces=2000)
    ) == collect_sorted_rows(packed_df)


def test_packs_all_tokens_of_every_document(spark, odd_corpus, library_ids):
    pieces = queries.packed_sequences(spark, odd_corpus).collect()
    texts = read_documents(spark, odd_corpus).select("doc_id", "text").collect()
    assert count_packed_tokens(pieces, SEQUENCE_COSTS) == {
        doc_id: len(library_ids(text)) + 1 for doc_id, text in texts
    }
