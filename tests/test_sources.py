"""Round-trip and parsing tests for every file format. All malformed inputs are synthetic."""

from __future__ import annotations

import json
from datetime import date

import pytest

from presslake.filesystem import Folder
from presslake.sources import delimited, keyed_json, page_folders
from presslake.sources.dataset import read_table
from presslake.sources.inputs import fingerprint, open_input
from presslake.sources.pages import HIT_FIELDS, parse_pages, read_hits
from presslake.warehouse.tables import article_text
from tests import made_up
from tests.checks import collect_sorted_rows, settings
from tests.made_up import body, hit, page


def make_search_pages(spark, *bodies):
    return made_up.table(
        spark, "search_pages", [page(i, text) for i, text in enumerate(bodies)]
    )


# Valid JSON with both a duplicate key and values of the wrong type.
DUPLICATE_KEY_BODY = body(
    hit("a", word_count="many", keywords="none", print_page=7)
).replace('"status"', '"status": "first", "status"')


@pytest.mark.parametrize("fields", [[], ["word_count"], list(HIT_FIELDS)], ids=len)
@pytest.mark.parametrize("duplicates_allowed", ["false", "true"])
def test_parse_pages_assigns_status(spark, fields, duplicates_allowed):
    expected = {
        DUPLICATE_KEY_BODY: "ok",
        body(7, [], hit("a")): "ok",
        body(hit("a")) + ",null]} junk": "unreadable",
        body(hit("a")) + ',{"seal":0}]} junk': "unreadable",
        body(7) + ',{"seal":0}]}': "unreadable",
        '{"response": {"docs": "[1]"}}': "error",
        body(hit("a")): "ok",
        body(hit("a", word_count="many")): "ok",
        f" {body()}\n": "empty",
        '{"response": {"docs": null}}': "error",
        '"just text"': "error",
        body(hit("a"))[:-1]: "unreadable",
        body(hit("a")) + "x": "unreadable",
        "<html></html>": "unreadable",
        "": "unreadable",
        None: "unreadable",
    }
    with settings(spark, {"spark.sql.variant.allowDuplicateKeys": duplicates_allowed}):
        parsed_df = parse_pages(make_search_pages(spark, *expected), fields)
        assert dict(parsed_df.select("body", "status").collect()) == expected


def test_read_hits_tolerates_duplicate_keys_and_type_mismatches(spark):
    hits_df = read_hits(make_search_pages(spark, DUPLICATE_KEY_BODY), list(HIT_FIELDS))
    columns = (
        "article_id",
        "headline.main",
        "word_count",
        "keywords",
        "print_page",
        "in_print",
    )
    assert collect_sorted_rows(hits_df, *columns) == [
        ("a", "A headline", None, None, "7", False)
    ]


def test_in_print_distinguishes_null_from_missing_fields(spark):
    response_body = body(
        hit("both", print_page=7, print_section="A"),
        hit("nulls", print_page=None, print_section=None),
        hit("one", print_page="25A"),
    )
    hits_df = read_hits(
        make_search_pages(spark, response_body), ["print_page", "print_section"]
    )
    assert collect_sorted_rows(hits_df, "article_id", "in_print", "print_page") == [
        ("both", True, "7"),
        ("nulls", True, None),
        ("one", False, "25A"),
    ]


def test_type_mismatch_nulls_only_the_affected_field(spark):
    response_body = body(
        hit("a", "kept", word_count=[1]), hit("b", "also kept", word_count=5)
    )
    hits_df = read_hits(
        make_search_pages(spark, response_body), ["headline", "word_count"]
    )
    assert collect_sorted_rows(hits_df, "headline.main", "word_count") == [
        ("also kept", 5),
        ("kept", None),
    ]


def test_unknown_fields_raise(spark):
    with pytest.raises(ValueError, match="title"):
        read_hits(make_search_pages(spark), ["title"])
    with pytest.raises(ValueError, match="snippet"):
        article_text(made_up.table(spark, "articles", []), ["snippet"])


def test_page_folders_round_trip_special_characters(spark, tmp_path):
    states = ["NORTH ESKARY", "PÉRAVEL", "_A/B 100%+.", "..", "x=1", "%20", ""]
    rows = [
        page(i, f"body \n{i} 🌊", state, page_no=i) for i, state in enumerate(states)
    ]
    pages_df = made_up.table(spark, "search_pages", rows)
    root = str(tmp_path / "saved pages")
    page_folders.write_page_folders(pages_df, root)
    page_folders.write_page_folders(pages_df, root)
    columns = ("response_id", "state_name", "page_no", "body")
    assert collect_sorted_rows(
        open_input(spark, root, "search_pages"), *columns
    ) == collect_sorted_rows(pages_df, *columns)


def test_page_tree_without_response_ids_uses_page_order_and_reports_bad_files(
    spark, tmp_path
):
    state_dir = tmp_path / "NEW TARROW"
    state_dir.mkdir()
    bodies = {
        10: body(hit("a")),
        2: body({}, hit("a")),
        3: body(hit("b"))[:-9],
        4: "",
        5: "{}",
    }
    for page_no, text in bodies.items():
        (state_dir / f"NEW TARROW_page_{page_no}.json").write_text(text)
    (tmp_path / "notes.txt").write_text("not a page")
    tree = page_folders.read_page_tree(spark, str(tmp_path))
    assert collect_sorted_rows(
        tree.hits, "state_name", "page_no", "position", "article_id", "first_seen"
    ) == [
        ("NEW TARROW", 10, 0, "a", False),
        ("NEW TARROW", 2, 0, None, False),
        ("NEW TARROW", 2, 1, "a", True),
    ]
    assert collect_sorted_rows(tree.files_without_docs) == [
        ("NEW TARROW/NEW TARROW_page_3.json", "unreadable"),
        ("NEW TARROW/NEW TARROW_page_4.json", "unreadable"),
        ("NEW TARROW/NEW TARROW_page_5.json", "error"),
    ]


def test_read_page_folders_raises_when_jvm_cannot_list_state_folder(
    spark, tmp_path, monkeypatch
):
    (tmp_path / "PÉRAVEL").mkdir()
    monkeypatch.setattr(Folder, "names", lambda _folder: [])
    with pytest.raises(OSError, match="PÉRAVEL.*UTF-8"):
        page_folders.read_page_folders(spark, str(tmp_path))


def test_article_text_round_trips_through_small_json_files(
    spark, awkward_data, tmp_path
):
    texts_df = article_text(read_table(spark, awkward_data, "articles"))
    keyed_json.write_article_text_files(
        texts_df, str(tmp_path / "texts"), file_bytes=5000
    )
    objects = [
        json.loads(file.read_text()) for file in (tmp_path / "texts").glob("part-*")
    ]
    assert len(objects) > 5 and sum(map(len, objects)) == texts_df.count()
    assert collect_sorted_rows(
        keyed_json.read_article_text_files(spark, tmp_path / "texts")
    ) == collect_sorted_rows(texts_df)


def test_score_files_round_trip(spark, awkward_data, tmp_path):
    scores_df = read_table(spark, awkward_data, "headline_scores").distinct()
    keyed_json.write_score_files(scores_df, str(tmp_path / "scores"), file_bytes=9000)
    loaded_df = open_input(spark, str(tmp_path / "scores"), "headline_scores")
    assert collect_sorted_rows(loaded_df, *scores_df.columns) == collect_sorted_rows(
        scores_df
    )


def make_keyed_text_rows(spark, num_rows: int):
    """Build synthetic rows of varying length with the columns of both keyed JSON formats."""
    text_exprs = (f"repeat('é', id % 40) AS {name}" for name in keyed_json.TEXT_FIELDS)
    ids_df = spark.range(num_rows, numPartitions=3)
    return ids_df.selectExpr(
        "id AS entry_id", "string(id) AS article_id", "0.5 AS score", *text_exprs
    )


@pytest.mark.parametrize(
    "write", [keyed_json.write_article_text_files, keyed_json.write_score_files]
)
def test_keyed_json_writers_limit_file_size_in_single_pass(spark, tmp_path, write):
    df = make_keyed_text_rows(spark, 600)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    write(df.mapInArrow(count_rows, df.schema), str(tmp_path / "out"), file_bytes=5000)
    assert rows_read.value == 600
    payloads = [file.read_bytes() for file in (tmp_path / "out").glob("part-*")]
    assert sorted(
        int(key) for payload in payloads for key in json.loads(payload)
    ) == list(range(600))
    assert 4500 < max(map(len, payloads)) < 5500


@pytest.mark.parametrize("kept", [0, 2])
def test_output_is_valid_json_with_empty_partitions(spark, tmp_path, kept):
    df = make_keyed_text_rows(spark, 30).filter(f"entry_id >= {30 - kept}")
    keyed_json.write_score_files(df, str(tmp_path / "scores"))
    objects = [
        json.loads(file.read_bytes()) for file in (tmp_path / "scores").glob("part-*")
    ]
    assert sum(map(len, objects)) == kept
    assert keyed_json.read_scores(spark, tmp_path / "scores").count() == kept


def test_text_files_preserve_duplicate_ids_and_edge_cases_but_reject_null_ids(
    spark, tmp_path
):
    # Synthetic edge cases: text resembling malformed JSON, and a value over the file size limit.
    texts = [None, "", '"},{\\', "two\nlines", "\N{GRINNING FACE}" * 500]
    schema = ", ".join(
        f"{name} STRING" for name in ("article_id", *keyed_json.TEXT_FIELDS)
    )
    rows = [
        (article_id, *[text] * 4) for article_id in ("a", "a", "") for text in texts
    ]
    edge_case_df = spark.createDataFrame(rows, schema)
    keyed_json.write_article_text_files(
        edge_case_df, str(tmp_path / "odd"), file_bytes=300
    )
    assert collect_sorted_rows(
        keyed_json.read_article_text_files(spark, tmp_path / "odd")
    ) == collect_sorted_rows(edge_case_df)
    null_id_df = spark.createDataFrame([(None,) * 5], schema)
    with pytest.raises(Exception, match="NULL_MAP_KEY"):
        keyed_json.write_article_text_files(null_id_df, str(tmp_path / "nameless"))


def test_score_reader_accepts_indented_json_and_rejects_malformed_json(spark, tmp_path):
    file = tmp_path / "scores.json"
    entry = {"article_id": "a", "headline": "Ferry wins", "score": "1."}
    file.write_text(json.dumps({"0": [entry]}, indent=2))
    assert keyed_json.read_score_files(spark, file).collect() == [
        (0, "a", "Ferry wins", "1.", 1)
    ]
    file.write_text('{"0": [')
    with pytest.raises(Exception, match="MALFORMED"):
        keyed_json.read_score_files(spark, file).collect()


@pytest.mark.parametrize(
    "table", ["raw_headlines", "labelled_headlines", "article_types"]
)
def test_csv_round_trips_quotes_newlines_whitespace_and_nulls(
    spark, awkward_data, tmp_path, table
):
    df = read_table(spark, awkward_data, table)
    delimited.write_csv(df, str(tmp_path / "csv"))
    assert collect_sorted_rows(
        open_input(spark, str(tmp_path / "csv"), table)
    ) == collect_sorted_rows(df)


def test_csv_header_mismatch_raises(spark, tmp_path):
    (tmp_path / "desks.csv").write_text("number,title\n1,Cars\n")
    with pytest.raises(Exception, match="header does not conform"):
        open_input(spark, str(tmp_path / "desks.csv"), "news_desks").collect()
    with pytest.raises(ValueError, match="no column headline_text"):
        open_input(spark, str(tmp_path / "desks.csv"), "raw_headlines")


@pytest.mark.parametrize("line_breaks", [True, False])
def test_read_headlines_generates_ids_and_parses_compact_dates(
    spark, tmp_path, line_breaks
):
    file = tmp_path / "headlines.csv"
    file.write_text(
        "Label,note,publish_date,headline_text\n1,x,20040219,ferry wins\n0,y,,vote\n"
    )
    headlines_df = delimited.read_headlines(spark, file, line_breaks=line_breaks)
    assert headlines_df.columns == [
        "headline_id",
        "publish_date",
        "headline_text",
        "label",
    ]
    assert collect_sorted_rows(headlines_df) == [
        (0, None, "vote", 0),
        (1, date(2004, 2, 19), "ferry wins", 1),
    ]


def test_fingerprint_changes_only_when_files_change(spark, tmp_path):
    (tmp_path / "a.json").write_text("{}")
    before = fingerprint(spark, tmp_path)
    assert fingerprint(spark, tmp_path) == before
    (tmp_path / "b.json").write_text("{}")
    assert fingerprint(spark, tmp_path) != before
