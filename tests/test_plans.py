"""Test that multi-stage jobs resume after a failure and rerun only stages whose inputs changed."""

from __future__ import annotations

import logging

import numpy as np
import pyarrow.parquet as pq
import pytest

from presslake.plans import end_to_end, queries, retraining
from presslake.sentiment.scoring import read_exported_scores
from presslake.sources.dataset import table_path
from presslake.warehouse.scores import SCORE_COLUMN
from tests import made_up
from tests.checks import SimulatedFailure, collect_sorted_rows, stop
from tests.made_up import body, hit


@pytest.fixture
def started(caplog):
    """Return a function that lists the names of the stages started since its previous call."""
    caplog.set_level(logging.INFO, "presslake.plans")

    def pop_started_stages() -> list[str]:
        names = [
            record.args[0]
            for record in caplog.records
            if record.msg == "stage %s starts"
        ]
        caplog.clear()
        return names

    return pop_started_stages


def test_warehouse_refresh_reruns_only_failed_or_stale_stages(
    spark, store, tmp_path, monkeypatch, started
):
    state_dir = tmp_path / "pages" / "ORVESSA"
    model_path = tmp_path / "model.parquet"
    state_dir.mkdir(parents=True)
    (state_dir / "ORVESSA_page_0.json").write_text(body(hit("a", "good")))
    pq.write_table(made_up.arrow_table("model_weights", []), model_path)

    def refresh() -> list[tuple]:
        name_lists = made_up.name_lists(spark)
        warehouse = end_to_end.refresh_warehouse(
            store, str(state_dir.parent), str(model_path), name_lists
        )
        return collect_sorted_rows(warehouse.read("facts"), "fact_id", SCORE_COLUMN)

    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(end_to_end, "merge_scores", stop)
        refresh()
    assert started() == ["load", "score", "merge"]
    assert (refresh(), started()) == ([(1000, 0.5)], ["merge"])
    assert (refresh(), started()) == ([(1000, 0.5)], [])

    pq.write_table(made_up.arrow_table("model_weights", [("good", 900.0)]), model_path)
    assert (refresh(), started()) == ([(1000, 1.0)], ["score", "merge"])

    (state_dir / "ORVESSA_page_1.json").write_text(
        body(hit("b", "plain"), hit("a", "revised"))
    )
    assert (refresh(), started()) == (
        [(1000, 1.0), (1001, 0.5)],
        ["load", "score", "merge"],
    )


def test_retraining_resumes_after_failure(
    store, awkward_data, awkward_tables, monkeypatch, started
):
    inputs = [
        table_path(awkward_data, name)
        for name in ("raw_headlines", "lexicon", "articles")
    ]
    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(retraining, "export_scores", stop)
        retraining.retrain_and_score(store, *inputs)
    assert started() == ["label", "train", "score"]

    retraining.retrain_and_score(store, *inputs)
    assert started() == ["score"]
    scores = read_exported_scores(store).collect()
    assert len(scores) == len(awkward_tables["articles"])
    assert all(0 <= row.score <= 1 for row in scores)
    assert len({row[1:] for row in scores}) == len({row.headline for row in scores})


def test_retrained_model_agrees_with_lexicon_on_unseen_articles(spark, training_data):
    rows = queries.retrain_and_score_articles(spark, training_data).collect()
    recalls = [
        np.mean(
            [(row.score > 0.5) == label for row in rows if row.lexicon_label == label]
        )
        for label in (0, 1)
    ]
    assert np.mean(recalls) >= 0.8
