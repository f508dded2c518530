"""Test warehouse creation, loads and merges for correctness, idempotency and atomicity."""

from __future__ import annotations

import json
from datetime import date
from decimal import Decimal

import pytest

from presslake.filesystem import Folder
from presslake.operators.quality import QualityError
from presslake.operators.sizing import BROADCAST_SETTING, is_broadcastable
from presslake.plans.revisions import apply_revisions
from presslake.sentiment.model import SentimentModel
from presslake.sinks.store import TableStore
from presslake.sources.dataset import read_table
from presslake.specs import load_specs
from presslake.warehouse import load, schema, tables
from presslake.warehouse.scores import SCORE_COLUMN, merge_scores
from tests import made_up
from tests.checks import (
    SimulatedFailure,
    assert_matches_sql,
    collect_tables,
    collect_sorted_rows,
    settings,
    stop,
)
from tests.made_up import body, hit, keyword, page

# Synthetic test data covering both valid and malformed pages.
FERRY = hit(
    "ferry",
    "Ferry  wins",
    pub_date="2019-05-01T23:58:00-0800",
    word_count=120,
    print_page="25A",
    print_section="A",
    news_desk="Athletics Desk",
    section_name="None",
    byline={
        "person": [{"lastname": "Marn", "rank": 2}, {"lastname": "Éva", "rank": 1}]
    },
    keywords=[
        keyword("glocations", "Orvessa", 2, "Y"),
        keyword("persons", "Orm, Tavi Jr"),
    ],
)
FIRST_PAGES = [
    page(1, body(FERRY, {"_id": ""}, hit("vote"))),
    page(2, "<html>made up</html>"),
]
LATER_PAGES = [
    page(0, body(hit("vote", "Revised"), hit("harbor", pub_date="2020-01-01")))
]


@pytest.fixture
def warehouse(spark, store) -> TableStore:
    schema.create_warehouse(store, made_up.name_lists(spark))
    return store


def load_pages(warehouse: TableStore, pages: list[tuple]) -> None:
    load.load_pages(warehouse, made_up.table(warehouse.spark, "search_pages", pages))


def test_load_populates_all_tables_and_is_idempotent(warehouse):
    load_pages(warehouse, FIRST_PAGES * 2)
    stored = collect_tables(warehouse)
    child_key = Decimal("1000.001")
    publication_date = date(2019, 5, 1)
    assert stored["article_ids"] == [(1000, "ferry"), (1001, "vote")]
    assert stored["facts"][0] == (
        1000,
        publication_date,
        120,
        2,
        2,
        3,
        True,
        25,
        "A",
        None,
        4,
        None,
    )
    assert stored["authors"][0] == (child_key, 1000, None, 1, None, None, "ÉVA", None)
    assert stored["subject_people"] == [
        (child_key, 1000, 1, 1, False, "TAVI", None, "ORM", "JR")
    ]
    assert stored["subject_others"] == [(child_key, 1000, 3, 2, True, "ORVESSA")]
    assert stored["article_text"][0] == ("ferry", "Ferry  wins", None, None, None)
    assert [row[:4] for row in stored["quarantine"]] == [
        (1, 1, None, "hit_without_id"),
        (2, None, None, "unreadable"),
    ]
    assert any(
        "publication_year=2019" in file for file in warehouse.read("facts").inputFiles()
    )
    assert all(
        "subject_id=3" in file for file in warehouse.read("subject_others").inputFiles()
    )

    load_pages(warehouse, FIRST_PAGES)
    assert collect_tables(warehouse) == stored


def test_loaded_tables_match_sql_specs(spark, warehouse, awkward_data):
    load.load_pages(warehouse, read_table(spark, awkward_data, "search_pages"))
    for table in (
        "facts",
        "authors",
        "subject_people",
        "subject_others",
        "article_text",
    ):
        assert_matches_sql(
            warehouse.read(table), load_specs()[f"load_{table}"], awkward_data
        )
    quarantined_row = (
        warehouse.read("quarantine").where("reason = 'too_many_authors'").first()
    )
    assert [author["lastname"] for author in json.loads(quarantined_row.payload)] == [
        "L1",
        "L0",
    ]


def test_failed_load_does_not_commit_rows_or_consume_ids(warehouse, monkeypatch):
    load_pages(warehouse, FIRST_PAGES)
    version_before = warehouse.snapshot().version
    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(Folder, "create_text", stop)
        load_pages(warehouse, LATER_PAGES)
    assert warehouse.snapshot().version == version_before

    load_pages(warehouse, LATER_PAGES)
    assert collect_sorted_rows(warehouse.read("article_ids"))[1:] == [
        (1001, "vote"),
        (1002, "harbor"),
    ]
    assert collect_sorted_rows(warehouse.read("facts"), "fact_id") == [
        (1000,),
        (1001,),
        (1002,),
    ]
    assert warehouse.read("article_text").where("headline = 'Revised'").isEmpty()


def test_load_fails_on_duplicate_keys_in_new_or_existing_rows(
    spark, warehouse, monkeypatch
):
    with warehouse.transaction() as tx:
        conflicting_df = spark.sql("SELECT 1001L AS fact_id")
        tx.append(
            "facts",
            tx.read("facts").unionByName(conflicting_df, allowMissingColumns=True),
        )
    build_authors = tables.authors
    version_before = warehouse.snapshot().version
    monkeypatch.setattr(
        tables, "authors", lambda df: build_authors(df).union(build_authors(df))
    )
    with pytest.raises(QualityError) as exc_info:
        load_pages(warehouse, FIRST_PAGES)
    assert exc_info.value.tables == ["authors", "facts"]
    assert warehouse.snapshot().version == version_before


def test_id_mapping_import_is_idempotent_and_rejects_conflicts(spark, warehouse):
    for _ in range(2):
        load.import_register(
            warehouse, made_up.table(spark, "article_ids", [(4000, "vote")])
        )
    with pytest.raises(QualityError, match="fact_id"):
        load.import_register(
            warehouse, made_up.table(spark, "article_ids", [(4000, "other")])
        )
    assert collect_sorted_rows(warehouse.read("article_ids")) == [(4000, "vote")]
    assert load.next_fact_id(warehouse.snapshot(), "article_ids") == 4001


def test_small_batches_with_id_mapping_above_broadcast_threshold(spark, warehouse):
    existing_ids_df = spark.range(1000, 9000).selectExpr(
        "id AS fact_id", "md5(string(id)) AS article_id"
    )
    load.import_register(
        warehouse, existing_ids_df.union(spark.sql("SELECT 9000L, 'vote'"))
    )
    score_rows = [
        (1, "harbor", None, "0.5"),
        (2, "vote", None, "1."),
        (3, "ghost", None, "0."),
    ]
    with settings(spark, {BROADCAST_SETTING: "100000"}):
        assert not is_broadcastable(warehouse.read("article_ids").select("article_id"))
        load_pages(warehouse, LATER_PAGES)
        merge_scores(warehouse, made_up.table(spark, "headline_scores", score_rows))
    assert collect_sorted_rows(warehouse.read("facts"), "fact_id", SCORE_COLUMN) == [
        (9001, 0.5)
    ]
    assert collect_sorted_rows(warehouse.read("rejected_scores"), "article_id") == [
        ("ghost",)
    ]


def test_recreating_from_csv_lookups_resets_populated_warehouse(
    spark, warehouse, tmp_path
):
    initial_tables = collect_tables(warehouse)
    load.import_register(
        warehouse, made_up.table(spark, "article_ids", [(4000, "vote")])
    )
    for name, lookup_df in made_up.name_lists(spark)._asdict().items():
        lookup_df.toPandas().to_csv(tmp_path / f"{name}.csv", index=False)
    schema.create_warehouse(
        warehouse, schema.NameLists.from_folder(spark, str(tmp_path))
    )
    assert collect_tables(warehouse) == initial_tables
    assert len(schema.TABLES) == 9 and set(schema.TABLES) < set(initial_tables)


def test_merging_scores(spark, warehouse, monkeypatch):
    load_pages(warehouse, FIRST_PAGES)
    scores = [("ferry", "0.25"), ("ferry", "0.5"), ("ferry", "nan"), ("ghost", "1.")]
    score_rows = [
        (i, article_id, None, score) for i, (article_id, score) in enumerate(scores)
    ]
    scores_df = made_up.table(spark, "headline_scores", score_rows * 2)
    unscored_rows = collect_sorted_rows(warehouse.read("facts"))

    with pytest.raises(QualityError, match="1 without a score"):
        merge_scores(warehouse, scores_df, require_all=True)
    with pytest.raises(QualityError, match="2 articles repeated"):
        merge_scores(warehouse, scores_df.drop("entry_id"))
    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(Folder, "create_text", stop)
        merge_scores(warehouse, scores_df)
    assert collect_sorted_rows(warehouse.read("facts")) == unscored_rows

    merge_scores(warehouse, scores_df)
    assert collect_sorted_rows(warehouse.read("facts")) == [
        (*unscored_rows[0], 0.5),
        (*unscored_rows[1], None),
    ]
    assert collect_sorted_rows(warehouse.read("unscored_facts")) == [(1001,)]
    assert collect_sorted_rows(
        warehouse.read("rejected_scores"), "entry_id", "reason"
    ) == [
        (2, "unreadable_score"),
        (3, "unknown_article"),
    ]

    first_merge_revision = warehouse.snapshot().revision("facts")
    merge_scores(warehouse, scores_df)
    assert warehouse.snapshot().revision("facts") == first_merge_revision

    load_pages(warehouse, LATER_PAGES)
    scored_rows = collect_sorted_rows(warehouse.read("facts"), "fact_id", SCORE_COLUMN)
    assert scored_rows == [(1000, 0.5), (1001, None), (1002, None)]


def test_archive_in_print_flag_requires_page_and_section(spark, warehouse):
    placements = [("1", "A"), ("1", None), (None, "A"), ("", "")]
    rows = [
        made_up.article(str(i), print_page=print_page, print_section=section)
        for i, (print_page, section) in enumerate(placements)
    ]
    load.load_archive(warehouse, made_up.table(spark, "articles", rows))
    stored = collect_sorted_rows(
        warehouse.read("facts"), "fact_id", "in_print", "print_page", "print_section"
    )
    online_only = (False, None, None)
    assert [row[1:] for row in stored] == [
        (True, 1, "A"),
        online_only,
        online_only,
        (True, None, ""),
    ]


def test_revisions_replace_rows_only_for_changed_articles(
    spark, warehouse, monkeypatch
):
    revised_ferry_hit = FERRY | {
        "pub_date": "2020-02-02",
        "byline": None,
        "headline": {"main": "Good"},
    }
    desk_hit, revised_desk_hit = (
        hit("desk", news_desk=desk) for desk in ("Cars", "Carz")
    )
    tag_hit, revised_tag_hit = (
        hit("tag", keywords=[keyword("subject", topic)]) for topic in "AB"
    )
    first_body = body(FERRY, hit("vote"), desk_hit, tag_hit)
    latest_body = body(
        hit("vote"), revised_ferry_hit, revised_desk_hit, revised_tag_hit
    )
    bodies = [first_body, body(hit("vote", "For a while")), latest_body]
    pages_df = made_up.table(
        spark, "search_pages", [page(*row) for row in enumerate(bodies)] * 2
    )
    model = SentimentModel(made_up.table(spark, "model_weights", [("good", 10.0)]))
    load.load_pages(warehouse, pages_df)
    version_before = warehouse.snapshot().version
    files_before = set(warehouse.read("facts").inputFiles())

    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(Folder, "create_text", stop)
        apply_revisions(warehouse, pages_df, model)
    assert warehouse.snapshot().version == version_before

    assert collect_sorted_rows(apply_revisions(warehouse, pages_df, model)) == [
        (1000,),
        (1003,),
    ]
    assert collect_sorted_rows(
        warehouse.read("facts"), "fact_id", "publication_date", SCORE_COLUMN
    ) == [
        (1000, date(2020, 2, 2), pytest.approx(0.73106)),
        (1001, None, None),
        (1002, None, None),
        (1003, None, 0.5),
    ]
    assert warehouse.read("authors").isEmpty() and files_before < set(
        warehouse.read("facts").inputFiles()
    )
    assert collect_sorted_rows(warehouse.read("subject_others"), "subject") == [
        ("B",),
        ("ORVESSA",),
    ]
    assert ("ferry", "Good") in collect_sorted_rows(
        warehouse.read("article_text"), "article_id", "headline"
    )

    assert apply_revisions(warehouse, pages_df, model).isEmpty()
    assert warehouse.snapshot().version == version_before + 1
