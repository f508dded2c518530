"""Test that streaming jobs match their batch results across micro-batches, failures and restarts."""

from __future__ import annotations

import random
from collections.abc import Callable
from datetime import datetime
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from presslake.sentiment.model import SentimentModel
from presslake.sinks.store import Transaction
from presslake.sources.dataset import read_table, stream_parquet
from presslake.sources.inputs import open_page_stream
from presslake.specs import load_specs
from presslake.streaming import articles, collector, runner, sentiment
from presslake.warehouse.schema import create_warehouse
from presslake.warehouse.scores import SCORE_COLUMN, store_unscored_facts
from tests import made_up
from tests.checks import (
    SimulatedFailure,
    assert_matches_sql,
    query_duckdb,
    collect_sorted_rows,
)
from tests.made_up import body, hit, page

SPECS = load_specs()

Job = Callable[[DataFrame], StreamingQuery]


class FileStreamSource:
    """A Parquet input directory for one table. Each run restarts the streaming job."""

    def __init__(self, spark, folder: Path, table_name: str, job: Job):
        folder.mkdir()
        self._spark = spark
        self._folder = folder
        self._table = table_name
        self._job = job

    def add(self, rows: list) -> None:
        file_index = len(list(self._folder.iterdir()))
        pq.write_table(
            made_up.arrow_table(self._table, rows),
            self._folder / f"{file_index}.parquet",
        )

    def run(self) -> None:
        stream_df = stream_parquet(
            self._spark, str(self._folder), self._table, files_per_batch=1
        )
        self._job(stream_df).awaitTermination()


@pytest.fixture
def feed(spark, tmp_path, monkeypatch, awkward_tables):
    """Stream a table to a job in three random micro-batches, failing twice during the second.

    The first failure occurs before the transaction commits. The second occurs between that commit
    and Spark's checkpoint commit, so Spark replays a batch that has already been written.
    """
    original_commit = Transaction._commit
    monkeypatch.setattr(runner, "MAX_FOLDERS_PER_PARTITION", 2)

    def fail_before_commit(tx: Transaction) -> None:
        if tx._writes:
            raise SimulatedFailure

    def fail_after_commit(tx: Transaction) -> None:
        original_commit(tx)
        fail_before_commit(tx)

    def run_batches(
        table_name: str, job: Job, after_first_batch: Callable = lambda: None
    ):
        rows = random.Random(6).sample(
            awkward_tables[table_name], len(awkward_tables[table_name])
        )
        source = FileStreamSource(spark, tmp_path / "inbox", table_name, job)
        source.add(rows[0::3])
        source.run()
        first_batch_result = after_first_batch()
        source.add(rows[1::3])
        for failing_commit in (fail_before_commit, fail_after_commit):
            with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
                patch.setattr(Transaction, "_commit", failing_commit)
                source.run()
        source.add(rows[2::3])
        source.run()
        return first_batch_result

    return run_batches


@pytest.fixture
def model(spark, awkward_data) -> SentimentModel:
    return SentimentModel(read_table(spark, awkward_data, "model_weights"))


def test_article_surrogate_keys_are_stable_across_batches(feed, store, awkward_data):
    def get_fact_ids() -> dict[str, int]:
        return dict(
            store.read(articles.ARTICLES).select("article_id", "fact_id").collect()
        )

    initial_ids = feed(
        "search_pages", lambda df: articles.load_page_stream(df, store), get_fact_ids
    )
    assert initial_ids.items() < get_fact_ids().items()
    assert sorted(get_fact_ids().values()) == list(
        range(1000, 1000 + len(get_fact_ids()))
    )

    articles_sql = f"SELECT * EXCLUDE (fact_id) FROM ({SPECS['stream_load_pages']})"
    loaded_df = store.read(articles.ARTICLES).drop("fact_id", "position")
    assert_matches_sql(loaded_df, articles_sql, awkward_data)
    quarantine_sql = f"FROM ({SPECS['load_quarantine']}) WHERE article_id IS NULL"
    assert_matches_sql(
        store.read(articles.QUARANTINE).drop("payload"), quarantine_sql, awkward_data
    )


def count_rows_written(
    source: FileStreamSource, rows: list, read_target: Callable[[], DataFrame]
) -> int:
    """Run one more batch and count the rows written, asserting that it only appends files."""
    files_before = set(read_target().inputFiles())
    source.add(rows)
    source.run()
    files_after = set(read_target().inputFiles())
    assert files_before < files_after
    return sum(pq.read_metadata(file).num_rows for file in files_after - files_before)


def test_upserting_one_existing_article_writes_one_row(spark, store, tmp_path):
    job = partial(articles.load_page_stream, store=store)
    source = FileStreamSource(spark, tmp_path / "in", "search_pages", job)
    source.add([page(1, body(*(hit(f"a{i}") for i in range(10))))])
    source.run()
    read_articles = partial(store.read, articles.ARTICLES)
    assert count_rows_written(source, [page(2, body(hit("a3")))], read_articles) == 1
    assert collect_sorted_rows(
        read_articles().filter("hits = 2"), "article_id", "fact_id"
    ) == [("a3", 1003)]


def test_merging_one_score_writes_one_row(spark, store, tmp_path):
    article_ids_df = made_up.table(
        spark, "article_ids", [(i, f"a{i}") for i in range(9)]
    )
    store_unscored_facts(store, article_ids_df)
    job = partial(sentiment.merge_score_stream, store=store)
    source = FileStreamSource(spark, tmp_path / "in", "headline_scores", job)
    assert (
        count_rows_written(
            source, [(1, "a3", None, "0.5")], partial(store.read, "facts")
        )
        == 1
    )
    assert collect_sorted_rows(store.read("facts").dropna()) == [(3, 0.5, 1)]


def test_page_files_stream_into_the_warehouse(spark, store, tmp_path):
    create_warehouse(store, made_up.name_lists(spark))
    state_dir = tmp_path / "pages" / "NORTH ESKARY"
    state_dir.mkdir(parents=True)
    for page_no, text in enumerate(
        [body(hit("b")), body(hit("a"), hit("b", "Revised"), {})]
    ):
        (state_dir / f"NORTH ESKARY_page_{page_no}.json").write_text(text)
        stream_df = open_page_stream(spark, str(state_dir.parent))
        articles.load_warehouse_stream(stream_df, store).awaitTermination()
    assert collect_sorted_rows(store.read("article_ids")) == [(1000, "b"), (1001, "a")]
    assert (
        collect_sorted_rows(store.read("article_text"), "headline")
        == [("A headline",)] * 2
    )
    assert collect_sorted_rows(store.read("quarantine"), "reason") == [
        ("hit_without_id",)
    ]


def test_collector_health(feed, store, awkward_data):
    feed("search_pages", lambda df: collector.watch_health(df, store))
    assert_matches_sql(
        store.read(collector.HEALTH), SPECS["stream_collector_health"], awkward_data
    )


def test_collection_runs(feed, store, awkward_data):
    feed("search_pages", lambda df: collector.watch_runs(df, store))
    runs_df = store.read(collector.RUNS).drop("page_bits")
    assert_matches_sql(runs_df, SPECS["stream_collection_runs"], awkward_data)


def test_late_event_merges_two_collection_runs(spark, store, tmp_path):
    source = FileStreamSource(
        spark,
        tmp_path / "in",
        "search_pages",
        lambda df: collector.watch_runs(df, store),
    )
    source.add([page(1, body(), second=0), page(2, body(), page_no=1, second=240)])
    source.run()
    assert store.read(collector.RUNS).count() == 2
    source.add([page(3, None, page_no=2, second=120)])
    source.run()
    assert collect_sorted_rows(
        store.read(collector.RUNS), "responses", "good_pages"
    ) == [(3, 2)]


def test_run_spans_month_boundary_without_rewriting_older_partitions(
    spark, store, tmp_path
):
    seconds_to_may = (datetime(2024, 5, 1) - made_up.START).total_seconds()
    source = FileStreamSource(
        spark,
        tmp_path / "in",
        "search_pages",
        lambda df: collector.watch_runs(df, store),
    )
    source.add([page(1, body(), second=0), page(2, body(), second=seconds_to_may - 30)])
    source.run()
    (march_file,) = (
        file for file in store.read(collector.RUNS).inputFiles() if "2024-03-01" in file
    )
    source.add([page(3, body(), second=seconds_to_may + 30)])
    source.run()
    assert collect_sorted_rows(store.read(collector.RUNS), "responses") == [(1,), (2,)]
    assert march_file in store.read(collector.RUNS).inputFiles()


def test_score_stream_merges_valid_entries_and_rejects_invalid_ones(
    spark, feed, store, awkward_data
):
    store_unscored_facts(store, read_table(spark, awkward_data, "article_ids"))
    feed("headline_scores", lambda df: sentiment.merge_score_stream(df, store))
    facts_df = store.read("facts").toDF("fact_id", SCORE_COLUMN, "entry_id")
    assert_matches_sql(facts_df, SPECS["stream_merge_scores"], awkward_data)
    _, expected_rejects = query_duckdb(
        f"""SELECT DISTINCT entry_id FROM headline_scores LEFT JOIN article_ids USING (article_id)
            WHERE fact_id IS NULL OR (score IN {tuple(made_up.VALID_SCORES)}) IS NOT TRUE""",
        awkward_data,
    )
    assert sorted(
        collect_sorted_rows(store.read(sentiment.REJECTED), "entry_id")
    ) == sorted(expected_rejects)


def test_monthly_state_sentiment(spark, feed, store, awkward_data, model):
    states_df = read_table(spark, awkward_data, "states")
    feed(
        "articles", lambda df: sentiment.watch_state_months(df, model, states_df, store)
    )
    state_months_df = store.read(sentiment.STATE_MONTHS)
    assert_matches_sql(
        state_months_df, SPECS["stream_state_month_sentiment"], awkward_data
    )


def test_articles_are_scored_exactly_once(
    spark, tmp_path, awkward_data, awkward_tables, model
):
    output_dir = tmp_path / "scores"

    def job(df: DataFrame) -> StreamingQuery:
        return sentiment.score_article_stream(df, model, str(output_dir))

    source = FileStreamSource(spark, tmp_path / "inbox", "articles", job)
    source.add(awkward_tables["articles"][:100])
    source.run()
    # Clear the checkpoint commit log to simulate a failure just after the batch was written.
    for commit_file in (output_dir / "_progress" / "commits").iterdir():
        commit_file.unlink()
    source.add(awkward_tables["articles"][100:])
    source.run()
    assert_matches_sql(
        spark.read.parquet(str(output_dir)),
        SPECS["stream_score_headlines"],
        awkward_data,
    )
