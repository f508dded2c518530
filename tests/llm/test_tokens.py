"""Tests for token counts and files against the tokenizers library, and for the PFOR block format."""

from __future__ import annotations

import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from presslake.llm import pfor, queries, tokenizing
from presslake.llm.corpus import read_documents
from presslake.llm.token_counts import build_hash_table, count_tokens, lookup_counts
from presslake.llm.token_files import read_tokens, write_tokens
from presslake.operators.sizing import create_local_df
from tests import checks
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_document,
    documents,
    with_clashing_columns,
)

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r'stdm.,|<>1aZé港 \u0085  　\x1c\x00",
    "  ",
    "'ll",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(), min_size=1
)
HYPOTHESIS_SETTINGS = settings(
    max_examples=400, deadline=None, database=None, derandomize=True
)


@pytest.fixture(scope="module")
def encoder(tokenizer_dir) -> tokenizing.Encoder:
    return tokenizing.Encoder(
        (tokenizer_dir / tokenizing.DEFAULT_TOKENIZER).read_text("utf-8")
    )


def encode_texts(encoder: tokenizing.Encoder, texts: list[str]) -> list[list[int]]:
    ids, end_offsets = encoder.encode(pa.array(["sliced away", *texts])[1:])
    return [token_ids.tolist() for token_ids in np.split(ids, end_offsets[:-1])]


@HYPOTHESIS_SETTINGS
@given(texts=TEXTS)
def test_pre_tokenization_preserves_token_ids(encoder, library_ids, texts):
    assert encode_texts(encoder, texts) == list(map(library_ids, texts))


def test_tokenizer_with_different_split_rules_encodes_whole_texts(tokenizer_dir):
    tokenizer_json = (tokenizer_dir / "word_bpe_49k.json").read_text("utf-8")
    expected = Tokenizer.from_str(tokenizer_json).encode_batch(
        EDGE_CASE_TEXTS[1:], add_special_tokens=False
    )
    assert encode_texts(tokenizing.Encoder(tokenizer_json), EDGE_CASE_TEXTS[1:]) == [
        encoding.ids for encoding in expected
    ]


def test_counts_and_stored_ids_match_sentencepiece(spark, tokenizer_dir, tmp_path):
    model_path = str(tokenizer_dir / "piece_bpe_32k.model")
    texts = [*EDGE_CASE_TEXTS, "the", "the", " the", "a <s> b"]
    expected_ids = SentencePieceProcessor(model_file=model_path).encode(
        [text or "" for text in texts]
    )
    docs = create_local_df(spark, list(enumerate(texts)), "doc_id BIGINT, text STRING")
    counts_df = count_tokens(docs, model_path).select("doc_id", "n_tokens")
    assert sorted(counts_df.collect()) == list(enumerate(map(len, expected_ids)))
    write_tokens(docs, str(tmp_path), model_path, end_id=2)
    stored_rows = sorted(read_tokens(spark, str(tmp_path)).collect())
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in stored_rows] == [
        [*token_ids, 2] for token_ids in expected_ids
    ]


def test_worker_cache_size_is_bounded(encoder, library_ids, monkeypatch):
    monkeypatch.setattr(tokenizing, "_CACHE_BYTES", 1500)
    for start in range(0, 400, 20):
        text = " ".join(map(str, range(start, start + 30)))
        assert (
            encode_texts(encoder, [text]) == [library_ids(text)]
            and encoder._cache.nbytes <= 1500
        )


def test_hash_table_returns_counts_only_for_inserted_keys():
    keys = [f" w{number}" for number in range(5000)] + ["a", "a\0", "é" * 7]
    counts = np.arange(len(keys)) % 14 + 1
    table = build_hash_table(pa.array(keys), counts)
    missing_keys = ["a\0\0", "é" * 7 + "x", "é" * 40, " w5000", "\0"]
    assert lookup_counts(table, pa.array(keys + missing_keys)).tolist() == [
        *counts,
        0,
        0,
        0,
        0,
        0,
    ]
    assert table.nbytes <= 33 * len(keys)


@pytest.mark.parametrize("dataset", ["small_data", "odd_corpus"])
def test_counts_and_stored_ids_match_tokenizers_library(
    request, spark, library_ids, dataset
):
    data_dir = request.getfixturevalue(dataset)
    texts = dict(
        sorted(read_documents(spark, data_dir).select("doc_id", "text").collect())
    )
    expected_ids = {doc_id: library_ids(text) for doc_id, text in texts.items()}
    assert sorted(queries.token_counts(spark, data_dir).collect()) == [
        (
            doc_id,
            len((texts[doc_id] or "").encode()),
            len(token_ids),
            len(token_ids) > 512,
        )
        for doc_id, token_ids in expected_ids.items()
    ]
    start_offsets = accumulate(
        (len(token_ids) + 1 for token_ids in expected_ids.values()), initial=0
    )
    with checks.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert sorted(queries.stored_token_ids(spark, data_dir).collect()) == [
            (
                doc_id,
                start,
                len(token_ids) + 1,
                zlib.crc32(np.array([*token_ids, 0], "<u4")),
            )
            for (doc_id, token_ids), start in zip(expected_ids.items(), start_offsets)
        ]


@pytest.mark.parametrize("table_entries", [0, 5])
def test_token_counts_for_duplicate_rows_require_no_shuffle_or_lookup_table(
    spark, library_ids, table_entries
):
    rows = [
        make_document(doc_id, text)
        for doc_id in (1, 1, None)
        for text in EDGE_CASE_TEXTS
    ]
    docs = with_clashing_columns(documents(spark, rows))
    counts_df = count_tokens(docs, table_entries=table_entries)
    assert [row.n_tokens for row in counts_df.collect()] == [
        len(library_ids(row[1])) for row in rows
    ]
    assert counts_df.columns == docs.columns and "Exchange" not in checks.physical_plan(
        counts_df
    )


def test_pfor_block_matches_hand_computed_bytes():
    values = np.tile([1000, 1001], 64)
    values[5] += 0x300
    blocks, block_offsets = pfor.encode(values)
    header = b"\xe8\x03\0\0\x01\x01\x03"
    low_bits = b"\xaa" * 16
    exception = b"\x05\x80\x01"
    assert blocks == header + low_bits + exception and block_offsets.tolist() == [0]


@HYPOTHESIS_SETTINGS
@given(
    seed=st.integers(0, 999),
    count=st.integers(1, 700),
    bits=st.integers(0, 32),
    percentile=st.sampled_from([0.1, 50, 90, 100]),
)
def test_pfor_blocks_round_trip_together_and_individually(
    seed, count, bits, percentile
):
    rng = np.random.default_rng(seed)
    outliers = rng.choice([0, 2**32 - 1, 70_000], count)
    inliers = rng.integers(2**bits, size=count)
    values = np.where(rng.random(count) < seed % 4 / 20, outliers, inliers)
    blocks, block_offsets = pfor.encode(values, percentile)
    assert pfor.decode(blocks, block_offsets)[:count].tolist() == values.tolist()
    last_block = values[(len(block_offsets) - 1) * pfor.BLOCK_VALUES :]
    assert (
        pfor.decode(blocks, block_offsets[-1:])[: len(last_block)].tolist()
        == last_block.tolist()
    )


def test_token_files_preserve_duplicates_and_support_doc_id_range_reads(
    spark, library_ids, tmp_path, monkeypatch
):
    monkeypatch.setattr(tokenizing, "_CHUNK_BYTES", 3000)
    rows = [
        make_document(None, "no id"),
        *(make_document(i // 2, f"text {i // 2} " * 40) for i in range(80)),
    ]
    docs = with_clashing_columns(documents(spark, rows[::-1]))
    path = str(tmp_path / "tokens")
    write_tokens(docs, path, end_id=50256)

    stored_rows = read_tokens(spark, path).orderBy("start").collect()
    assert [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in stored_rows
    ] == [(doc_id, [*library_ids(text), 50256]) for doc_id, text, *_ in rows]
    assert (
        read_tokens(spark, path, between=(1, 17)).orderBy("start").collect()
        == stored_rows[3:37]
    )
    assert read_tokens(spark, path, between=(90, 99)).isEmpty()
    with pytest.raises(Exception, match="already exists"):
        write_tokens(docs, path)
