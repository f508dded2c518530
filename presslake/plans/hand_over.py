"""File-based scoring outside the warehouse: export article texts and import their scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presslake.operators.staging import stage
from presslake.sentiment.model import SentimentModel
from presslake.sentiment.scoring import SCORE_FILES, score_headlines
from presslake.sinks.store import TableStore, resolve_export_path
from presslake.sources import keyed_json
from presslake.sources.inputs import open_input
from presslake.warehouse.scores import merge_scores

TEXT_FILES = "text_files"


def export_texts(texts: DataFrame, output_store: TableStore) -> None:
    """Write article texts as keyed JSON files, replacing the previous export."""
    with output_store.transaction() as tx:
        tx.export(
            TEXT_FILES, lambda path: keyed_json.write_article_text_files(texts, path)
        )


def score_text_files(
    texts_path: str, model: SentimentModel, output_store: TableStore
) -> None:
    """Score every headline in the text files or export folder, and write keyed score files."""
    input_path = resolve_export_path(output_store.spark, texts_path, TEXT_FILES)
    scores = score_headlines(
        keyed_json.read_article_text_files(output_store.spark, input_path), model
    )
    entries = stage(
        scores.withColumn("entry_id", F.monotonically_increasing_id()), "entries"
    )
    with output_store.transaction() as tx:
        tx.export(SCORE_FILES, lambda path: keyed_json.write_score_files(entries, path))


def merge_score_files(
    warehouse: TableStore, scores_path: str, *, require_all: bool = False
) -> None:
    """Merge scores into the fact table from files of any layout or a scoring job's output folder."""
    input_path = resolve_export_path(warehouse.spark, scores_path, SCORE_FILES)
    entries = open_input(warehouse.spark, input_path, "headline_scores")
    merge_scores(warehouse, entries, require_all=require_all)
