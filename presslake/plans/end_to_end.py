"""End-to-end pipeline: create the warehouse, load saved pages, score and merge into the facts."""

from __future__ import annotations

from presslake.plans.stages import run_stage
from presslake.sentiment.model import SentimentModel
from presslake.sentiment.scoring import SCORE_FILES, export_scores, read_exported_scores
from presslake.sinks.store import Snapshot, TableStore
from presslake.sources.inputs import fingerprint, open_input
from presslake.warehouse.load import load_pages
from presslake.warehouse.schema import NameLists, create_warehouse
from presslake.warehouse.scores import merge_scores


def refresh_warehouse(
    store: TableStore, pages_path: str, model_path: str, lists: NameLists
) -> Snapshot:
    """Refresh the warehouse from the pages and the model, and return its latest snapshot.

    A stage runs only if its inputs have changed since it last completed: a restart resumes where
    the job stopped, new pages load incrementally, and a new model rescores without reloading.
    """
    spark = store.spark

    def load() -> None:
        load_pages(store, open_input(spark, pages_path, "search_pages"))

    def score() -> None:
        export_scores(
            store, store.read("article_text"), SentimentModel.load(spark, model_path)
        )

    def merge() -> None:
        merge_scores(store, read_exported_scores(store), require_all=True)

    if "facts" not in store.snapshot():
        create_warehouse(store, lists)
    run_stage(store, load, fingerprint(spark, pages_path))
    text_revision = store.snapshot().revision("article_text")
    run_stage(store, score, text_revision, fingerprint(spark, model_path))
    run_stage(store, merge, store.snapshot().revision(SCORE_FILES))
    return store.snapshot()
