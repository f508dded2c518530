"""Entry points that run the multi-stage pipelines on a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from presslake.plans import hand_over
from presslake.plans.end_to_end import refresh_warehouse
from presslake.plans.retraining import retrain_and_score
from presslake.plans.revisions import apply_revisions
from presslake.sentiment.lexicon import Lexicon
from presslake.sentiment.model import SentimentModel
from presslake.sentiment.scoring import read_exported_scores
from presslake.sinks.store import Snapshot, create_temp_store
from presslake.sources.dataset import read_table, table_path
from presslake.warehouse.load import article_overview
from presslake.warehouse.schema import NameLists
from presslake.warehouse.scores import SCORE_COLUMN, store_unscored_facts
from presslake.warehouse.tables import article_text


def _refresh_scratch_warehouse(spark: SparkSession, data_dir: str) -> Snapshot:
    return refresh_warehouse(
        create_temp_store(spark, "warehouse"),
        table_path(data_dir, "search_pages"),
        table_path(data_dir, "model_weights"),
        NameLists.from_folder(spark, data_dir),
    )


def _load_model(spark: SparkSession, data_dir: str) -> SentimentModel:
    return SentimentModel(read_table(spark, data_dir, "model_weights"))


def retrain_and_score_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a new model on the raw headlines and return its article scores with lexicon labels."""
    store = create_temp_store(spark, "retraining")
    input_paths = (
        table_path(data_dir, name) for name in ("raw_headlines", "lexicon", "articles")
    )
    retrain_and_score(store, *input_paths)
    lexicon = Lexicon(read_table(spark, data_dir, "lexicon"))
    labelled_df = lexicon.score_words(
        read_exported_scores(store), "headline", "article_id"
    )
    return labelled_df.selectExpr("article_id", "label AS lexicon_label", "score")


def hand_over_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the texts, score the exported files, and merge the scores into the fact table."""
    warehouse, text_store, score_store = (
        create_temp_store(spark, x) for x in ("warehouse", "texts", "scores")
    )
    store_unscored_facts(warehouse, read_table(spark, data_dir, "article_ids"))
    hand_over.export_texts(
        article_text(read_table(spark, data_dir, "articles")), text_store
    )
    hand_over.score_text_files(
        text_store.path, _load_model(spark, data_dir), score_store
    )
    hand_over.merge_score_files(warehouse, score_store.path)
    return warehouse.read("article_ids").join(warehouse.read("facts"), "fact_id")


def apply_article_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and score the first version of each article, then update it to the latest version."""
    store = _refresh_scratch_warehouse(spark, data_dir).store
    pages = read_table(spark, data_dir, "search_pages")
    revised_ids = apply_revisions(store, pages, _load_model(spark, data_dir))
    overview = article_overview(store.snapshot().read, ("word_count", SCORE_COLUMN))
    return (
        overview.join(store.read("article_text"), "article_id")
        .join(revised_ids.selectExpr("fact_id", "true AS revised"), "fact_id", "left")
        .fillna(False, "revised")
        .select("fact_id", "article_id", "revised", "headline", *overview.columns[2:])
    )
