"""Round-trip tests from text through token files and a packing plan to padded sequences."""

from __future__ import annotations

import random

import numpy as np
import pytest

from presslake.llm.packing import fill_sequences, pack_sequences
from presslake.llm.token_files import END_ID, read_tokens, write_tokens
from presslake.operators.sizing import create_local_df
from presslake.operators.staging import stage
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_document,
    documents,
    generate_text,
    with_clashing_columns,
)

PAD = 70_000
TOKENS_SCHEMA = "doc_id BIGINT, n_tokens BIGINT, ids BINARY"


def make_token_row(doc_id: int | None, *ids: int) -> tuple:
    return doc_id, len(ids), np.array(ids, "<u4").tobytes()


def test_sequence_token_positions_match_packing_plan(spark, tmp_path, library_ids):
    rng = random.Random(12)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, rng.randint(1, 40)) for _ in range(60)),
        generate_text(rng, 3000),
    ]
    write_tokens(
        documents(spark, [make_document(*row) for row in enumerate(texts)]),
        str(tmp_path),
    )
    tokens_df = read_tokens(spark, str(tmp_path))
    pieces_df = stage(
        pack_sequences(tokens_df, {64: 80, 128: 140, 256: 300}, pool_pieces=50), "plan"
    )

    expected = {}
    for piece in pieces_df.orderBy("offset").collect():
        ids, start_offsets = expected.setdefault(
            piece.sequence_id, ([PAD] * piece.sequence_length, [])
        )
        piece_tokens = [*library_ids(texts[piece.doc_id]), END_ID][piece.doc_offset :][
            : piece.n_tokens
        ]
        ids[piece.offset : piece.offset + piece.n_tokens] = piece_tokens
        start_offsets.append((piece.doc_id, piece.offset))
    actual = {
        row.sequence_id: (
            list(np.frombuffer(row.ids, "<u4")),
            list(zip(row.doc_ids, row.offsets)),
        )
        for row in fill_sequences(pieces_df, tokens_df, PAD).collect()
    }
    assert actual == expected


def test_fill_sequences_handles_duplicate_and_missing_rows(spark):
    rows = [
        make_token_row(1, 7),
        make_token_row(1, 5, 6),
        make_token_row(1, 5, 6),
        make_token_row(2, 8),
        make_token_row(None, 4),
        make_token_row(3),
    ]
    tokens_df = with_clashing_columns(
        create_local_df(spark, [*rows, (4, None, None)], TOKENS_SCHEMA)
    )
    pieces_df = with_clashing_columns(pack_sequences(tokens_df, {4: 1}))
    [sequence] = fill_sequences(pieces_df, tokens_df, PAD).collect()
    assert np.frombuffer(sequence.ids, "<u4").tolist() == [5, 6, 8, PAD]
    assert fill_sequences(pieces_df.limit(0), tokens_df).collect() == []
    with pytest.raises(Exception, match="missing for document 2"):
        fill_sequences(pieces_df, tokens_df.filter("doc_id = 1")).collect()
