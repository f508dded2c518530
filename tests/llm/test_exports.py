"""Tests that the training files exported by the CLI contain the full corpus."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from presslake.llm.__main__ import main
from presslake.llm.corpus import read_documents
from presslake.llm.packing import SEQUENCE_COSTS
from presslake.llm.sharding import read_shards
from presslake.llm.token_files import read_tokens

END_ID, PAD_ID = 50_256, 60_000


@pytest.fixture(scope="module")
def corpus_ids(spark, odd_corpus, library_ids) -> dict[int, list[int]]:
    docs = read_documents(spark, odd_corpus).collect()
    return {doc.doc_id: [*library_ids(doc.text), END_ID] for doc in docs}


def unpack_token_ids(row) -> list[int]:
    return np.frombuffer(row.ids, "<u4").tolist()


def test_exported_tokens_are_not_overwritten(spark, odd_corpus, corpus_ids, tmp_path):
    args = ["export_tokens", "--data", odd_corpus, "--out", str(tmp_path)]
    main([*args, f"--end-id={END_ID}"])
    with pytest.raises(AnalysisException, match="already exists"):
        main(args)
    exported_rows = read_tokens(spark, str(tmp_path)).collect()
    assert {row.doc_id: unpack_token_ids(row) for row in exported_rows} == corpus_ids


def test_exported_sequences_contain_every_token_exactly_once(
    spark, odd_corpus, corpus_ids, tmp_path
):
    output_path = str(tmp_path / "sequences")
    special_token_args = f"--end-id={END_ID}", f"--pad-id={PAD_ID}"
    main(
        [
            "export_sequences",
            "--data",
            odd_corpus,
            "--out",
            output_path,
            *special_token_args,
        ]
    )
    chunks = []
    for row in spark.read.parquet(output_path).collect():
        ids, boundaries = unpack_token_ids(row), [*row.offsets, row.sequence_tokens]
        assert ids[row.sequence_tokens :] == [PAD_ID] * (
            row.sequence_length - row.sequence_tokens
        )
        chunks += [
            (doc_id, ids[start:end])
            for doc_id, start, end in zip(row.doc_ids, boundaries, boundaries[1:])
        ]
    max_length = max(SEQUENCE_COSTS)
    assert sorted(chunks) == sorted(
        (doc_id, ids[offset : offset + max_length])
        for doc_id, ids in corpus_ids.items()
        for offset in range(0, len(ids), max_length)
    )


def test_empty_corpus_exports_no_sequences(
    spark, empty_corpus, tokenizer_dir, tmp_path
):
    output_path = str(tmp_path / "sequences")
    main(["export_sequences", "--data", empty_corpus, "--out", output_path])
    assert spark.read.parquet(output_path).isEmpty()


def test_exported_shards_are_balanced(spark, odd_corpus, tmp_path):
    output_path = str(tmp_path)
    main(
        [
            "export_shards",
            "--data",
            odd_corpus,
            "--out",
            output_path,
            "--shards=5",
            "--by",
            "lang",
        ]
    )
    sizes = Counter(
        row.shard for row in read_shards(spark, output_path).select("shard").collect()
    )
    assert (
        sorted(sizes) == [*range(5)] and max(sizes.values()) - min(sizes.values()) <= 1
    )
    assert sizes.total() == read_documents(spark, odd_corpus).count()
