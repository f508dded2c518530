"""CLI subcommand handlers. Each opens its inputs, runs one job and prints a short summary."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from presslake.analytics.coverage import WarehouseCoverage
from presslake.analytics.report import read_report, write_report
from presslake.plans import hand_over
from presslake.plans.end_to_end import refresh_warehouse
from presslake.plans.retraining import retrain_and_score
from presslake.registry import all_queries
from presslake.search.answers import run_search
from presslake.search.collector import PAGE_FILES, collect_state_pages
from presslake.search.request import SearchRequest
from presslake.sentiment.history import train_with_history
from presslake.sentiment.lexicon import Lexicon
from presslake.sentiment.model import SentimentModel
from presslake.sentiment.scoring import (
    CURRENT_SCORES,
    SCORE_FILES,
    bootstrap_scores,
    export_scores,
    select_headlines,
    rescore_stale,
)
from presslake.sentiment.training import METRICS_TABLE, train_model
from presslake.sentiment.training_set import TRAINING_SET, build_training_set
from presslake.sinks.catalog import copy_to_catalog, register_views
from presslake.sinks.store import TableStore, resolve_export_path
from presslake.sources.dataset import stream_parquet
from presslake.sources.inputs import open_input, open_page_stream
from presslake.sources.keyed_json import read_article_text_files
from presslake.sources.page_folders import read_page_tree
from presslake.streaming import sentiment as streams
from presslake.streaming.articles import load_page_stream, load_warehouse_stream
from presslake.streaming.collector import watch_health, watch_runs
from presslake.warehouse.load import import_register, load_archive, load_pages
from presslake.warehouse.schema import NameLists, create_warehouse
from presslake.warehouse.tables import article_text

MAX_DISPLAY_ROWS = 100

PAGE_STREAMS = {
    "warehouse": load_warehouse_stream,
    "articles": load_page_stream,
    "health": watch_health,
    "runs": watch_runs,
}


def collect(
    spark: SparkSession, articles: str, states: str, source: str, since: date, out: str
) -> None:
    """Write each state's latest articles from the archive to page files."""
    store = TableStore(spark, out)
    articles_df = open_input(spark, articles, "articles")
    collect_state_pages(
        store, articles_df, open_input(spark, states, "states"), source, since
    )
    print(f"pages: {store.snapshot().location(PAGE_FILES)}")


def check_pages(spark: SparkSession, folders: str, save: str | None) -> None:
    """List page files that need refetching because they are unreadable or contain an error."""
    _write_or_show(read_page_tree(spark, folders).files_without_docs, save)


def create(spark: SparkSession, warehouse: str, lists: str) -> None:
    """Create or replace the warehouse tables and populate the dimensions."""
    create_warehouse(TableStore(spark, warehouse), NameLists.from_folder(spark, lists))


def adopt(spark: SparkSession, warehouse: str, register: str) -> None:
    """Import fact ids from a legacy system so that later loads continue the sequence."""
    import_register(
        TableStore(spark, warehouse), open_input(spark, register, "article_ids")
    )


def load(
    spark: SparkSession, warehouse: str, pages: str | None, articles: str | None
) -> None:
    """Append new articles from saved pages or the archive to the warehouse."""
    store = TableStore(spark, warehouse)
    if pages:
        pages_df = open_input(
            spark, resolve_export_path(spark, pages, PAGE_FILES), "search_pages"
        )
        loaded_df = load_pages(store, pages_df)
    else:
        loaded_df = load_archive(store, open_input(spark, articles, "articles"))
    print(
        f"{loaded_df.count()} articles loaded, {store.read('quarantine').count()} in quarantine"
    )


def label(
    spark: SparkSession,
    headlines: str,
    one_per_line: bool,
    lexicon: str,
    out: str,
    **sampling,
) -> None:
    """Label headlines with a lexicon and write a balanced training set."""
    store = TableStore(spark, out)
    raw_df = open_input(spark, headlines, "raw_headlines", line_breaks=not one_per_line)
    build_training_set(
        store, raw_df, Lexicon(open_input(spark, lexicon, "lexicon")), **sampling
    )
    print(f"training set: {store.snapshot().location(TRAINING_SET)}")


def train(
    spark: SparkSession, training_set: str, one_per_line: bool, out: str, seed: int
) -> None:
    """Train, evaluate and save a sentiment model."""
    store = TableStore(spark, out)
    train_model(store, _read_training_set(spark, training_set, one_per_line), seed=seed)
    _show(store.read(METRICS_TABLE))


def train_by_passes(
    spark: SparkSession,
    training_set: str,
    one_per_line: bool,
    out: str,
    passes: int,
    seed: int,
) -> None:
    """Print loss and accuracy for each training pass, and save the model from the best pass."""
    labelled_df = _read_training_set(spark, training_set, one_per_line)
    _show(train_with_history(TableStore(spark, out), labelled_df, passes, seed))


def export_texts(
    spark: SparkSession, warehouse: str | None, articles: str | None, out: str
) -> None:
    """Export article texts from a warehouse or the archive as keyed JSON files for scoring."""
    if warehouse:
        texts_df = TableStore(spark, warehouse).read("article_text")
    else:
        texts_df = article_text(open_input(spark, articles, "articles"))
    hand_over.export_texts(texts_df, TableStore(spark, out))
    print(f"texts: {resolve_export_path(spark, out, hand_over.TEXT_FILES)}")


def score_texts(spark: SparkSession, texts: str, model: str, out: str) -> None:
    """Score article text files and write keyed score files. No warehouse is required."""
    hand_over.score_text_files(
        texts, SentimentModel.load(spark, model), TableStore(spark, out)
    )
    print(f"scores: {resolve_export_path(spark, out, SCORE_FILES)}")


def score(spark: SparkSession, warehouse: str, model: str, texts: str | None) -> None:
    """Score headlines from the warehouse or from article text files, and write score files."""
    store = TableStore(spark, warehouse)
    if texts:
        texts_path = resolve_export_path(spark, texts, hand_over.TEXT_FILES)
        headlines_df = read_article_text_files(spark, texts_path)
    else:
        headlines_df = store.read("article_text")
    export_scores(store, headlines_df, SentimentModel.load(spark, model))
    print(f"scores: {store.snapshot().location(SCORE_FILES)}")


def rescore(
    spark: SparkSession, articles: str, model: str, scores: str | None, out: str
) -> None:
    """Score only new or edited articles. The first run can bootstrap from existing scores."""
    store = TableStore(spark, out)
    headlines_df = select_headlines(open_input(spark, articles, "articles"))
    if scores and CURRENT_SCORES not in store.snapshot():
        scores_path = resolve_export_path(spark, scores, SCORE_FILES)
        bootstrap_scores(
            store, open_input(spark, scores_path, "headline_scores"), headlines_df
        )
    rescored_df = rescore_stale(store, headlines_df, SentimentModel.load(spark, model))
    print(f"{rescored_df.count()} articles scored")


def merge(
    spark: SparkSession, warehouse: str, scores: str | None, require_all: bool
) -> None:
    """Merge the warehouse's score files, or external score entries, into the fact table."""
    store = TableStore(spark, warehouse)
    scores_path = scores or store.snapshot().location(SCORE_FILES)
    hand_over.merge_score_files(store, scores_path, require_all=require_all)
    n_rejected, n_unscored = (
        store.read(t).count() for t in ("rejected_scores", "unscored_facts")
    )
    print(f"{n_rejected} entries set aside, {n_unscored} facts without a score")


def report(spark: SparkSession, warehouse: str, states: str) -> None:
    """Write the sentiment report alongside the warehouse tables and print it."""
    store = TableStore(spark, warehouse)
    write_report(
        store, WarehouseCoverage(store.snapshot(), open_input(spark, states, "states"))
    )
    _show(read_report(store.snapshot()).orderBy("section", "name"))


def refresh(
    spark: SparkSession, pages: str, model: str, warehouse: str, lists: str, states: str
) -> None:
    """Create, load, score, merge and report in one run, skipping up-to-date stages."""
    store = TableStore(spark, warehouse)
    name_lists = NameLists.from_folder(spark, lists)
    refresh_warehouse(
        store, resolve_export_path(spark, pages, PAGE_FILES), model, name_lists
    )
    report(spark, warehouse, states)


def retrain(
    spark: SparkSession,
    headlines: str,
    one_per_line: bool,
    lexicon: str,
    articles: str,
    out: str,
    **sampling,
) -> None:
    """Label, train and score the archive in one run, skipping up-to-date stages."""
    store = TableStore(spark, out)
    retrain_and_score(
        store, headlines, lexicon, articles, line_breaks=not one_per_line, **sampling
    )
    _show(store.read(METRICS_TABLE))
    print(f"scores: {store.snapshot().location(SCORE_FILES)}")


def search(
    spark: SparkSession,
    articles: str,
    page: int,
    fields: Sequence[str],
    facets: Sequence[str] | None,
    facet_filter: bool,
    **request,
) -> None:
    """Search the archive and print one page of results, plus any requested facets."""
    df = open_input(spark, articles, "articles")
    search_req = SearchRequest(page_no=page, **request)
    result = run_search(df, search_req, fields)
    print(f"{result.hits} hits, offset {result.offset}")
    _show(result.articles)
    if facets:
        _show(
            search_req.facets(df, facets, filtered=facet_filter).orderBy(
                "facet", "position"
            )
        )


def stream_pages(
    spark: SparkSession, job: str, inbox: str, out: str, every: str | None
) -> None:
    """Stream incoming pages, either to load them or to monitor collector health or runs."""
    pages_df = open_page_stream(spark, inbox)
    PAGE_STREAMS[job](pages_df, TableStore(spark, out), every).awaitTermination()


def stream_score(
    spark: SparkSession, inbox: str, model: str, out: str, every: str | None
) -> None:
    """Score a stream of articles and append the scores to a folder."""
    df = stream_parquet(spark, inbox, "articles")
    loaded_model = SentimentModel.load(spark, model)
    streams.score_article_stream(df, loaded_model, out, every).awaitTermination()


def stream_merge(
    spark: SparkSession, inbox: str, warehouse: str, every: str | None
) -> None:
    """Merge a stream of score entries into the fact table."""
    scores_df = stream_parquet(spark, inbox, "headline_scores")
    streams.merge_score_stream(
        scores_df, TableStore(spark, warehouse), every
    ).awaitTermination()


def stream_months(
    spark: SparkSession,
    inbox: str,
    model: str,
    states: str,
    out: str,
    every: str | None,
) -> None:
    """Update each state's monthly sentiment from a stream of articles."""
    df = stream_parquet(spark, inbox, "articles")
    loaded_model = SentimentModel.load(spark, model)
    states_df = open_input(spark, states, "states")
    store = TableStore(spark, out)
    streams.watch_state_months(
        df, loaded_model, states_df, store, every
    ).awaitTermination()


def query(spark: SparkSession, name: str, data: str, save: str | None) -> None:
    """Run a registered query over a dataset folder."""
    _write_or_show(all_queries()[name](spark, data), save)


def sql(spark: SparkSession, warehouse: str, statement: str, save: str | None) -> None:
    """Run Spark SQL over the tables of a warehouse or any other output folder."""
    register_views(TableStore(spark, warehouse).snapshot())
    _write_or_show(spark.sql(statement), save)


def publish(spark: SparkSession, warehouse: str, namespace: str, provider: str) -> None:
    """Copy the warehouse tables into a Spark catalog, overwriting any existing copies."""
    copy_to_catalog(TableStore(spark, warehouse).snapshot(), namespace, provider)


def compact(spark: SparkSession, warehouse: str, tables: Sequence[str]) -> None:
    """Compact fragmented or updated tables, and list the folders that are no longer used."""
    store = TableStore(spark, warehouse)
    for table in tables:
        store.compact(table)
    for folder in store.unused_folders():
        print(folder)


def _read_training_set(spark: SparkSession, path: str, one_per_line: bool) -> DataFrame:
    resolved_path = resolve_export_path(spark, path, TRAINING_SET)
    return open_input(
        spark, resolved_path, "labelled_headlines", line_breaks=not one_per_line
    )


def _write_or_show(rows: DataFrame, path: str | None) -> None:
    if path:
        rows.write.parquet(path)
    else:
        _show(rows)


def _show(rows: DataFrame) -> None:
    rows.show(MAX_DISPLAY_ROWS, truncate=False)
