"""Tests for language identification, evaluated by held-out accuracy on synthetic languages."""

from __future__ import annotations

import random
import zlib
from itertools import combinations, product

import numpy as np
import pytest

from presslake.llm import language, queries
from presslake.llm.corpus import read_documents
from presslake.llm.language import (
    LanguageModel,
    build_codewords,
    predict_language,
    filter_by_language,
    train,
)
from tests.checks import physical_plan, collect_sorted_rows
from tests.llm import made_up
from tests.llm.made_up import SYLLABLES, make_document, documents, generate_text


@pytest.fixture(scope="module")
def model(spark, odd_corpus) -> LanguageModel:
    return train(read_documents(spark, odd_corpus))


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


@pytest.mark.parametrize("dataset", ["small_data", "odd_corpus"])
def test_predicts_language_of_held_out_documents(request, spark, dataset):
    data_dir = request.getfixturevalue(dataset)
    docs = read_documents(spark, data_dir)
    rows = queries.identified_languages(spark, data_dir).join(docs, "doc_id").collect()
    assert len(rows) == docs.count()
    for row in rows:
        assert row.held_out == is_held_out(row.doc_id) and 0 <= row.score <= 1
        assert (row.lang_pred == "und") != any(map(str.isalpha, row.text or ""))
    eval_rows = [
        row for row in rows if row.held_out and row.text not in made_up.EDGE_CASE_TEXTS
    ]
    assert np.mean([row.lang_pred == row.lang for row in eval_rows]) >= 0.99


def test_held_out_labels_and_sources_do_not_leak_into_predictions(
    spark, odd_corpus, tmp_path
):
    relabeled_rows = [
        make_document(
            doc_id, text, "leaked" if is_held_out(doc_id) else lang, "elsewhere"
        )
        for doc_id, text, lang, *_ in made_up.make_corpus()
    ]
    predictions_df = queries.identified_languages(
        spark, made_up.write_corpus(tmp_path, relabeled_rows, [])
    )
    assert collect_sorted_rows(predictions_df) == collect_sorted_rows(
        queries.identified_languages(spark, odd_corpus)
    )


def test_learns_twenty_languages_with_shared_syllables_from_bounded_sample(spark):
    rng = random.Random(6)
    syllable_pool = ["".join(pair) for pair in product("bdgklmnrst", "aeiou")]
    syllables_by_lang = {
        f"l{i}": tuple(rng.sample(syllable_pool, 12)) for i in range(20)
    }
    labels = [*syllables_by_lang] * 50 + ["l0"] * 500
    rows = [
        make_document(i, generate_text(rng, 40, syllables_by_lang[lang]), lang)
        for i, lang in enumerate(labels)
    ]
    trained_model = train(documents(spark, rows[200:]), examples_per_language=30)
    predictions = predict_language(
        documents(spark, rows[:200]), trained_model
    ).collect()
    assert (
        np.mean(
            [row.lang_pred == row.lang and not row.ambiguous for row in predictions]
        )
        >= 0.98
    )


@pytest.mark.parametrize("count", [4, 6, 30, 200])
def test_decode_corrects_bit_errors(count):
    codewords = build_codewords(count)
    min_distance = min((a != b).sum() for a, b in combinations(codewords, 2))
    assert min_distance >= codewords.shape[1] / 4
    labels = [str(i) for i in range(count)]
    decoder = LanguageModel(
        labels, codewords, np.empty(0), np.full(codewords.shape, 1 / codewords.shape[1])
    )
    for label, codeword in zip(labels, codewords):
        flip_mask = np.arange(len(codeword)) < (min_distance - 1) // 2
        assert decoder.decode(np.where(flip_mask, -codeword, codeword))[0] == label


def test_decode_downweights_unreliable_bits():
    codewords = build_codewords(4)
    margins = np.where(np.arange(7) < 6, codewords[1], codewords[0])
    uniform = np.full(codewords.shape, 1 / 7)
    weighted = uniform.copy()
    weighted[0] = (margins == codewords[0]) / (margins == codewords[0]).sum()
    models = (
        LanguageModel([*"abcd"], codewords, np.empty(0), reliability)
        for reliability in (uniform, weighted)
    )
    predictions = [model.decode(margins)[0] for model in models]
    assert predictions == ["b", "a"]


def test_flags_mixed_language_text_as_ambiguous(spark, model):
    rng = random.Random(7)
    mixed_texts = [
        generate_text(rng, n) + " " + generate_text(rng, 400 - n, SYLLABLES["ol"])
        for n in range(0, 401, 4)
    ]
    docs = documents(spark, [make_document(*row) for row in enumerate(mixed_texts)])
    predictions = predict_language(docs, model).orderBy("doc_id").collect()
    ambiguous_ids = [row.doc_id for row in predictions if row.ambiguous]
    assert (predictions[0].lang_pred, predictions[-1].lang_pred) == ("ol", "ka")
    assert ambiguous_ids and 35 < min(ambiguous_ids) and max(ambiguous_ids) < 70
    assert filter_by_language(docs, model).count() == len(mixed_texts) - len(
        ambiguous_ids
    )


def test_filter_preserves_rows_and_fills_null_language(spark, model):
    text = generate_text(random.Random(8), 30, SYLLABLES["жи"])
    rows = [make_document(1, text, "жи")] * 2 + [
        make_document(None, text, None),
        make_document(3, "12 ?"),
    ]
    docs = made_up.with_clashing_columns(
        documents(spark, [*rows, make_document(4, None)])
    )
    expected_df = docs.filter("doc_id IS NULL OR doc_id = 1").fillna("жи", "lang")
    assert collect_sorted_rows(filter_by_language(docs, model)) == collect_sorted_rows(
        expected_df
    )
    assert filter_by_language(docs, model, wanted=["ka"]).isEmpty()


@pytest.mark.parametrize(
    ("label", "expected"), [(None, ("und", 0.0)), ("ka", ("ka", 1.0))]
)
def test_model_supports_zero_or_one_language(spark, label, expected):
    docs = documents(
        spark,
        [make_document(1, "Some words", label), make_document(2, "123", "letterless")],
    )
    predictions = collect_sorted_rows(
        predict_language(docs, train(docs)), "doc_id", "lang_pred", "score", "ambiguous"
    )
    assert predictions == [(1, *expected, False), (2, "und", 0.0, False)]


def test_chunking_long_text_preserves_all_ngrams(monkeypatch):
    text = generate_text(random.Random(9), 300, SYLLABLES["ré"])
    (unchunked_buckets,) = language._iter_ngram_buckets(text)
    monkeypatch.setattr(language, "_BYTES_AT_ONCE", 97)
    assert sorted(np.concatenate(list(language._iter_ngram_buckets(text)))) == sorted(
        unchunked_buckets
    )


@pytest.mark.parametrize(
    ("languages", "width"), [(1, 0), (2, 1), (3, 4), (4, 8), (5, 15), (9, 32)]
)
def test_pads_narrow_weights_without_changing_margins(languages, width):
    num_bits = build_codewords(languages).shape[1]
    shape = (1 << language._BUCKET_BITS, num_bits)
    # Use integer-valued weights so that sums are exact in any order.
    weights = np.random.default_rng(1).integers(-9, 9, shape).astype(np.float32)
    padded = language._pad_weights(weights)
    assert padded.shape[1] == width
    for text in ("", "a", generate_text(random.Random(2), 20_000, SYLLABLES["ré"])):
        buckets = np.concatenate(list(language._iter_ngram_buckets(text)))
        total = weights[buckets].sum(axis=0, dtype=float)
        expected = total / (len(buckets) + language._NEUTRAL_NGRAMS)
        assert (
            language._compute_margins(text, padded, num_bits).tolist()
            == expected.tolist()
        )


def test_edge_case_and_duplicate_rows_match_local_predictions(spark, model):
    texts = [*made_up.EDGE_CASE_TEXTS, generate_text(random.Random(3), 50)]
    rows = [make_document(doc_id, text) for text in texts for doc_id in (1, 1, None)]
    predictions = predict_language(documents(spark, rows), model).collect()
    assert len(predictions) == len(rows)
    for row in predictions:
        margins = language._compute_margins(
            row.text or "", model.weights, model.code.shape[1]
        )
        expected = (
            model.decode(margins)
            if any(map(str.isalpha, row.text or ""))
            else ("und", 0)
        )
        assert (row.lang_pred, row.score) == pytest.approx(expected)


def test_letter_regex_runs_only_after_sampling(spark, odd_corpus):
    _, sample_df = language._sample_examples(read_documents(spark, odd_corpus), 5)
    plan_after_sampling, plan_before_sampling = physical_plan(sample_df).split(
        "BroadcastHashJoin"
    )
    assert "RLIKE" in plan_after_sampling and "RLIKE" not in plan_before_sampling


def test_training_ignores_null_empty_and_non_alphabetic_texts(spark):
    rng = random.Random(4)
    rows = [
        make_document(1, generate_text(rng, 30, SYLLABLES[lang]), lang)
        for lang in ["ka", "ol"] * 3
    ]
    noise_rows = [
        make_document(None, text, lang)
        for text in (None, "", "1 € ?")
        for lang in ("ka", "ré")
    ]
    baseline_model, noisy_model = (
        train(documents(spark, train_rows)) for train_rows in (rows, rows + noise_rows)
    )
    assert baseline_model.languages == noisy_model.languages == ["ka", "ol"]
    assert np.array_equal(baseline_model.weights, noisy_model.weights)
    assert np.array_equal(baseline_model.reliability, noisy_model.reliability)
