"""Test labelling, training and scoring using known values, brute force and held-out accuracy."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from presslake.operators.sampling import DEFAULT_SEED
from presslake.operators.sizing import create_local_df
from presslake.sentiment import (
    history,
    queries,
    scoring,
    training,
    training_set,
    vocabulary,
)
from presslake.sentiment.evaluation import evaluate
from presslake.sentiment.graded import predict_graded_scores
from presslake.sentiment.lexicon import Lexicon
from presslake.sentiment.model import SentimentModel
from presslake.sources.dataset import read_table
from tests import brute_force, made_up
from tests.checks import collect_sorted_rows, settings


def texts(spark, *values):
    return create_local_df(spark, list(enumerate(values)), "id INT, text STRING")


def make_model(spark, weights) -> SentimentModel:
    return SentimentModel(made_up.table(spark, "model_weights", weights))


@pytest.mark.parametrize("max_inline", [100, 1], ids=["inline", "joined"])
def test_lexicon_scores_words_and_phrases(spark, max_inline):
    expected_by_text = {
        "Good, GOOD élan": ((8, 3, 1), (8, 3, 1)),
        "not good enough": ((3, 1, 1), (-1, 1, 0)),
        "not... good; good enough": ((6, 2, 1), (-1, 2, 0)),
        "good bad": ((0, 2, 0), (0, 2, 0)),
        "loud goods, or not": ((0, 0, 0), (0, 0, 0)),
        "": ((0, 0, 0), (0, 0, 0)),
        None: ((None, None, -1), (None, None, -1)),
    }
    lexicon = Lexicon(made_up.table(spark, "lexicon", made_up.LEXICON), max_inline)
    df = texts(spark, *expected_by_text)
    for i, score_fn in enumerate((lexicon.score_words, lexicon.score_phrases)):
        actual = {
            row.text: tuple(row[2:]) for row in score_fn(df, "text", "id").collect()
        }
        assert actual == {
            text: expected[i] for text, expected in expected_by_text.items()
        }


def test_empty_lexicon_scores_zero(spark):
    lexicon = Lexicon(made_up.table(spark, "lexicon", []))
    assert lexicon.score_phrases(texts(spark, "good"), "text", "id").first()[2:] == (
        0,
        0,
        0,
    )


@pytest.mark.parametrize("skip_neutral", [False, True])
def test_saved_training_set_matches_balanced_sample(
    spark, store, awkward_data, skip_neutral
):
    headlines_df = read_table(spark, awkward_data, "raw_headlines")
    lexicon = Lexicon(read_table(spark, awkward_data, "lexicon"))
    options = {"per_class": 4, "seed": 9, "skip_neutral": skip_neutral}
    sample_df = training_set.build_training_set(store, headlines_df, lexicon, **options)
    saved_df = training_set.read_training_set(store)
    assert collect_sorted_rows(saved_df) == collect_sorted_rows(
        sample_df.where("sampled").drop("sampled")
    )
    assert saved_df.where("lexicon_score = 0").isEmpty() == skip_neutral
    class_sizes = Counter(row.label for row in sample_df.collect())
    expected = [
        (-1, class_sizes[-1], 0),
        (0, class_sizes[0], 4),
        (1, class_sizes[1], 4),
    ]
    assert collect_sorted_rows(store.read(training_set.LABEL_COUNTS)) == expected


def test_minority_class_is_fully_sampled_on_realistic_data(spark, small_data):
    counts = Counter(
        collect_sorted_rows(
            queries.build_training_set(spark, small_data), "label", "sampled"
        )
    )
    assert counts[0, True] == counts[1, True] > 0
    assert counts[1, False] == counts[-1, True] == 0
    assert counts.total() == read_table(spark, small_data, "raw_headlines").count()


def test_tokens_beyond_vocabulary_size_map_to_unknown(spark):
    df = texts(spark, "b b, a c", "C d " + "e " * 9, None)
    vocab_df = vocabulary.build_vocabulary(df, "text", size=4)
    assert collect_sorted_rows(vocab_df) == [
        (0, "[PAD]", 0),
        (1, "[UNK]", 4),
        (2, "e", 9),
        (3, "b", 2),
    ]
    assert [
        row[2] for row in collect_sorted_rows(vocabulary.encode(df, "text", vocab_df))
    ] == [
        [3, 3, 1, 1, 0, 0, 0, 0, 0, 0],
        [1, 1, 2, 2, 2, 2, 2, 2, 2, 2],
        [0] * 10,
    ]


def test_score_is_sigmoid_of_mean_weight(spark):
    model = make_model(spark, [("good", 20.0), ("[UNK]", -5.0)])
    scored_df = model.score(
        texts(spark, "Good! good news", None, "x " * 10 + "good"), "text"
    )
    expected = [1 / (1 + math.exp(-mean)) for mean in (3.5, 0, -5)]
    assert [row[2] for row in collect_sorted_rows(scored_df)] == pytest.approx(expected)


def test_trained_model_is_accurate_on_held_out_headlines(spark, store, training_data):
    labelled_df = read_table(spark, training_data, "labelled_headlines")
    scored_df = training.train_model(store, labelled_df).join(
        labelled_df.drop("label"), "headline_id"
    )
    rows = scored_df.collect()
    test_rows = [row for row in rows if row.split == "test"]
    accuracy = np.mean([(row.score > 0.5) == row.label for row in test_rows])
    assert accuracy >= 0.8

    metrics = {row.split: row for row in store.read(training.METRICS_TABLE).collect()}
    assert {split: row.headlines for split, row in metrics.items()} == Counter(
        r.split for r in rows
    )
    assert metrics["test"].accuracy == pytest.approx(accuracy)

    seen_tokens = {
        t
        for row in rows
        if row.split != "test"
        for t in brute_force.tokens(row.headline_text)
    }
    model_tokens = {
        row.token for row in SentimentModel.load(spark, store.path).weights.collect()
    }
    assert (
        model_tokens - seen_tokens == {"[PAD]", "[UNK]"}
        and len(model_tokens) <= vocabulary.VOCABULARY_SIZE
    )


@pytest.mark.parametrize("case", ["awkward", "one text", "one label"])
def test_fitted_objective_matches_newtons_method(spark, store, awkward_tables, case):
    rows = {
        "awkward": awkward_tables["labelled_headlines"],
        "one text": [(i, None, "ferry wins", int(i > 0)) for i in range(9)],
        "one label": [(i, None, text, 0) for i, text in enumerate(made_up.TEXTS)],
    }[case]
    labelled_df = made_up.table(spark, "labelled_headlines", rows)
    weight_rows = sorted(training.fit_and_save(store, labelled_df).collect())

    token_ids = {row.token: row.token_id for row in weight_rows}
    examples = [
        (brute_force.tokens(text), label) for _, _, text, label in rows if label >= 0
    ]
    x = np.zeros((len(examples), len(token_ids)))
    y = np.array([label for _, label in examples])
    for features, (tokens, _) in zip(x, examples):
        for token in (tokens + ["[PAD]"] * 10)[:10]:
            features[token_ids.get(token, 1)] += 0.1

    def objective(weights):
        return (
            np.logaddexp(0, (1 - 2 * y) * (x @ weights)).sum()
            + 0.005 * weights @ weights
        )

    newton_weights = np.zeros(len(token_ids))
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ newton_weights))
        hessian = (x.T * p * (1 - p)) @ x + 0.01 * np.eye(len(token_ids))
        newton_weights -= np.linalg.solve(
            hessian, x.T @ (p - y) + 0.01 * newton_weights
        )
    fitted_objective = objective(np.array([row.weight for row in weight_rows]))
    assert fitted_objective == pytest.approx(objective(newton_weights), rel=1e-3)
    assert store.snapshot().notes["objective"] == pytest.approx(fitted_objective)
    assert store.read("model_weights").columns == ["token", "weight"]


def test_learning_curves_show_overfitting(spark, training_data):
    curves = queries.training_history(spark, training_data).collect()
    assert [row.epoch for row in curves] == list(range(1, 31))
    losses = [row.train_loss for row in curves]
    assert losses == sorted(losses, reverse=True)
    (best_epoch,) = (row for row in curves if row.best)
    assert best_epoch.validation_accuracy >= 0.78
    assert best_epoch.validation_loss < curves[-1].validation_loss


def test_learning_curves_are_independent_of_partition_count(
    spark, store, learnable_data
):
    labelled_df = read_table(spark, learnable_data, "labelled_headlines")
    curves = []
    for num_partitions in (1, 4, 16):
        with settings(spark, {"spark.sql.files.minPartitionNum": str(num_partitions)}):
            rows = history.train_with_history(
                store, labelled_df.repartition(num_partitions)
            ).collect()
        curves.append(np.array(rows, float))
    assert curves[0].shape == (30, 6)
    assert curves[1] == pytest.approx(curves[0]) and curves[2] == pytest.approx(
        curves[0]
    )

    (best_epoch,) = (row for row in rows if row.best)
    split_df, _ = training.split_with_vocabulary(labelled_df, DEFAULT_SEED)
    scored_df = SentimentModel.load(spark, store.path).score(split_df, "tokens")
    assert evaluate(
        scored_df.where("split = 'validation'")
    ).first().loss == pytest.approx(best_epoch[3])


def test_graded_model_learns_from_tokens_outside_top_50k(spark):
    filler_texts = [
        " ".join(f"f{i}" for i in range(offset, 52_000, 4)) for offset in range(4)
    ]
    rows = [(text, 0) for text in filler_texts * 24] + [
        (f"rare{i}", i % 9 - 4) for i in range(60)
    ] * 8
    schema = "headline_id BIGINT, headline_text STRING, lexicon_score BIGINT"
    labelled_df = create_local_df(
        spark, [(i, *row) for i, row in enumerate(rows)], schema
    )
    test_df = predict_graded_scores(labelled_df).where("split = 'test'")
    r2_expr = "1 - avg(pow(predicted - lexicon_score, 2)) / var_pop(lexicon_score)"
    assert test_df.selectExpr(r2_expr).first()[0] >= 0.85


def test_large_csv_is_labelled_in_parallel_unless_multiline(spark, tmp_path):
    lines = (f"{i},{'ferry wins' if i % 3 else 'bad vote'}\n" for i in range(3000))
    (tmp_path / "headlines.csv").write_text(
        "headline_id,headline_text\n" + "".join(lines)
    )
    (tmp_path / "lexicon.tsv").write_text("wins\t2\nbad\t-3\n")
    paths = str(tmp_path / "headlines.csv"), str(tmp_path / "lexicon.tsv")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        for multiline in (True, False):
            labelled_df = training_set.label_files(spark, *paths, line_breaks=multiline)
            rows = labelled_df.selectExpr(
                "lexicon_score", "label", "spark_partition_id()"
            ).collect()
            assert Counter(row[:2] for row in rows) == {(2, 1): 2000, (-3, 0): 1000}
            assert (len({row[2] for row in rows}) == 1) == multiline


def test_graded_model_is_accurate_on_held_out_headlines(spark, training_data):
    predictions_pdf = queries.predict_lexicon_score(spark, training_data).toPandas()
    test_pdf = predictions_pdf[predictions_pdf["split"] == "test"]
    assert len(test_pdf) == len(predictions_pdf) // 5
    mse = ((test_pdf["predicted"] - test_pdf["lexicon_score"]) ** 2).mean()
    assert 1 - mse / test_pdf["lexicon_score"].var() >= 0.85


def test_export_scores_overwrites_previous_export(spark, store):
    headlines_df = create_local_df(
        spark, [("a", "good")], "article_id STRING, headline STRING"
    )
    for weight in (10.0, 0.0):
        scoring.export_scores(
            store, headlines_df, make_model(spark, [("good", weight)])
        )
    assert scoring.read_exported_scores(store).collect() == [("a", "good", 0.5)]


def test_rescoring_is_idempotent(spark, store, awkward_data):
    headlines_df = scoring.select_headlines(read_table(spark, awkward_data, "articles"))
    scoring.bootstrap_scores(
        store, read_table(spark, awkward_data, "headline_scores"), headlines_df
    )
    assert not scoring.rescore_stale(
        store, headlines_df, make_model(spark, made_up.WEIGHTS)
    ).isEmpty()
    version = store.snapshot().version
    assert scoring.rescore_stale(store, headlines_df, make_model(spark, [])).isEmpty()
    assert store.snapshot().version == version


def test_rescoring_one_article_writes_one_row(spark, store):
    def rescore(new_headline: str) -> set[str]:
        headline_expr = f"IF(id = 7, '{new_headline}', 'good') AS headline"
        headlines_df = spark.range(50).selectExpr(
            "string(id) AS article_id", headline_expr
        )
        scoring.rescore_stale(store, headlines_df, make_model(spark, made_up.WEIGHTS))
        return set(store.read(scoring.CURRENT_SCORES).inputFiles())

    files_before = rescore("good")
    files_after = rescore("bad")
    assert (
        files_before < files_after
        and spark.read.parquet(*files_after - files_before).count() == 1
    )
    scores_df = store.read(scoring.CURRENT_SCORES)
    assert scores_df.count() == 50 and collect_sorted_rows(
        scores_df.where("score < 0.5"), "article_id"
    ) == [("7",)]
