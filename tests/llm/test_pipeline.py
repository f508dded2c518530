"""Tests for each corpus pipeline stage, using synthetic documents with stage-specific cases."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from presslake.llm.packing import SEQUENCE_COSTS
from presslake.operators.staging import stage
from tests.llm.made_up import (
    SYLLABLES,
    make_document,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.llm.test_packing import count_packed_tokens

FOOTER = "Kato miru shino yuka tomi rushi."
CLEAN_DOC_IDS = set(range(200))


@pytest.fixture(scope="module")
def after(spark, tokenizer_dir) -> dict[str, list]:
    """Return the output rows keyed by stage name, with the pipeline's input under ``input``."""
    rng = random.Random(11)
    languages = rng.choices(list(SYLLABLES), k=len(CLEAN_DOC_IDS))
    texts = [generate_text(rng, 120, SYLLABLES[lang]) for lang in languages]
    rows = [
        make_document(
            i, text + f"\n{FOOTER}" * (i < 30), lang, "hot" if i % 4 else f"rare{i % 8}"
        )
        for i, (text, lang) in enumerate(zip(texts, languages))
    ]
    rows += [
        make_document(300, None),
        make_document(301, ""),
        make_document(302, "42 ?!"),
    ]
    rows += [
        make_document(i, "Yuyu nono shishi ruru mimi toto.") for i in (310, 311, 312)
    ]
    near_duplicate = texts[51].replace("\n", " ") + " x"
    rows += [
        make_document(320, texts[50], None),
        make_document(321, near_duplicate, None),
    ]
    rows += [
        rows[60],
        make_document(None, generate_text(rng, 30), source=None),
        make_document(330, generate_text(rng, 9000)),
    ]

    docs = stage(with_clashing_columns(documents(spark, rows)), "input")
    results = {"input": docs.collect()}
    for name, transform in corpus_pipeline.STAGES:
        docs = stage(transform(spark, docs, "unused"), name)
        results[name] = docs.collect()
    return results


def get_dropped_ids(input_rows: list, output_rows: list) -> set:
    return {row.doc_id for row in input_rows} - {row.doc_id for row in output_rows}


def test_stages_before_packing_preserve_columns_and_passthrough_values(after):
    input_row = after["input"][0].asDict()
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert all(
            list(row.asDict().items())[5:] == list(input_row.items())[5:]
            for row in after[name]
        )
        assert list(after[name][0].asDict()) == list(input_row)


def test_language_id_drops_documents_without_detected_language(after):
    assert get_dropped_ids(after["input"], after["language_id"]) == {300, 301, 302}
    assert all(row.lang for row in after["language_id"])


def test_line_dedup_keeps_one_occurrence_and_drops_empty_documents(after):
    assert [row.doc_id for row in after["line_dedup"] if FOOTER in row.text] == [29]
    assert get_dropped_ids(after["language_id"], after["line_dedup"]) == {310, 311}


def test_n_chars_matches_text_length(after):
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert all(row.n_chars == len(row.text) for row in after[name])


def test_near_dedup_keeps_one_document_per_group(after):
    assert sorted(row.doc_id for row in after["near_dedup"]) == [
        *CLEAN_DOC_IDS,
        312,
        330,
    ]


def test_mixing_downsamples_dominant_source(after):
    sampled_ids = {row.doc_id for row in after["mixing"]}
    assert sampled_ids < {row.doc_id for row in after["near_dedup"]}
    rare_ids = set(range(0, 200, 4))
    assert (
        len(sampled_ids & rare_ids) / len(rare_ids)
        > 1.3
        * len(sampled_ids & CLEAN_DOC_IDS - rare_ids)
        / len(CLEAN_DOC_IDS - rare_ids)
        > 0
    )


def test_packing_includes_exactly_the_sampled_documents(after, library_ids):
    expected = {row.doc_id: len(library_ids(row.text)) + 1 for row in after["mixing"]}
    assert count_packed_tokens(after["packing"], SEQUENCE_COSTS) == expected


@pytest.mark.usefixtures("tokenizer_dir")
def test_runs_end_to_end_on_edge_case_and_empty_tables(spark, odd_corpus, empty_corpus):
    assert (
        len(
            count_packed_tokens(
                corpus_pipeline.run(spark, odd_corpus).collect(), SEQUENCE_COSTS
            )
        )
        > 50
    )
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []
