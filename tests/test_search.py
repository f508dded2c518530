"""Tests for filter strings, search requests and the page collector, using synthetic articles."""

from __future__ import annotations

import json
import math
from collections import defaultdict
from datetime import date
from pathlib import Path

import pytest

from presslake.search import collector, fields, queries
from presslake.search.answers import run_search, run_saved_searches
from presslake.search.filter_strings import (
    InvalidFilter,
    apply_filter,
    run_saved_filters,
)
from presslake.search.relevance import with_relevance
from presslake.search.request import SearchRequest
from presslake.sources.dataset import read_tables
from tests import made_up
from tests.checks import collect_sorted_rows
from tests.made_up import PAPER, article, keyword

ARTICLES = [
    article(
        "a",
        "Harbor budget-cut passes",
        pub_date="2012-01-01T23:58:00-0800",
        news_desk="Statehouse",
        source=PAPER,
        print_page="1",
        word_count=900,
        keywords=[
            keyword("glocations", "Orvessa"),
            keyword("organizations", "Orm Athletic Club"),
        ],
    ),
    article(
        "b",
        "Budgets and the harbor",
        abstract="A budget for the harbor, the whole harbor",
        pub_date="2015-06-01",
        news_desk='Arts & "Leisure"',
        source="Wire",
        print_page="1",
        print_section="B",
        document_type="article",
    ),
    article(
        "c", None, abstract="harbor", news_desk="ATHLETICS", document_type="Article"
    ),
]

FILTER_MATCHES = {
    "budget": "ab",
    "headline:budget": "a",
    "headline.search:budg": "ab",
    '"harbor budget"': "a",
    "harbor budget": "ab",
    'news_desk:("statehouse", "Athletics")': "ac",
    r'news_desk:"Arts & \"Leisure\""': "b",
    "news_desk.contains:leisure": "b",
    "document_type:article": "b",
    'glocations:("ORVESSA") AND source:("The Velmar Courier")': "a",
    "organizations:club": "",
    "organizations.contains:(club AND athletic)": "a",
    'print_page:1 AND (print_section:("A", "1") OR (!_exists_:print_section))': "a",
    "NOT source:wire": "ac",
    "harbor -budget": "c",
    "source:wire OR harbor AND NOT print_page:1": "bc",
    "pub_date:[2012-01-01 TO 2014-12-31]": "a",
    "word_count:[* TO 900] pub_year:2012 day_of_week:sunday": "a",
    'organizations.contains:"club athletic"': "a",
    'news_desk:(("Statehouse" OR "Athletics") AND NOT "athletics")': "a",
    "source:(wire NOT wire)": "abc",
    "budgets and harbor": "b",
    "secpg:(b AND 1)": "b",
    "headline:budget-cut": "a",
}
EXISTS_MATCHES = {
    "secpg": "ab",
    "body": "bc",
    "headline": "ab",
    "source": "ab",
    "kicker": "",
    "print_section": "b",
    "document_type": "bc",
    "pub_date": "ab",
    "day_of_week": "ab",
    "word_count": "a",
    "glocations": "a",
    "persons": "",
}
for field, holders in EXISTS_MATCHES.items():
    FILTER_MATCHES[f"_exists_:{field}"] = holders
    FILTER_MATCHES[f"!_exists_:{field}"] = "".join(sorted(set("abc") - set(holders)))

INVALID_FILTERS = [
    *(
        "",
        "a AND",
        "(a OR b",
        "a AND OR b",
        'source:"open',
        "colour:red",
        "pub_year:soon",
    ),
    *(
        "headline:harb*",
        "a && b",
        "harbor~2",
        "a) OR (b",
        "(a AND)",
        "(NOT)",
        "source:()",
    ),
    *(
        "source:",
        "source.search:wire",
        "_exists_:colour",
        "word_count:99999999999999999999",
    ),
]


@pytest.fixture(scope="module")
def articles(spark):
    return made_up.table(spark, "articles", ARTICLES)


def test_filter_strings_match_expected_articles(articles):
    matches = defaultdict(str)
    for row in sorted(
        run_saved_filters(articles, {text: text for text in FILTER_MATCHES}).collect()
    ):
        matches[row.filter_name] += row.article_id
    assert {text: matches[text] for text in FILTER_MATCHES} == FILTER_MATCHES


@pytest.mark.parametrize("text", INVALID_FILTERS)
def test_invalid_filter_string_raises(articles, text):
    with pytest.raises(InvalidFilter):
        apply_filter(articles, text)


@pytest.mark.parametrize(
    ("search", "expected"),
    [
        (SearchRequest("harbor"), "bac"),
        (SearchRequest("harbor", sort="oldest"), "abc"),
        (SearchRequest("harbor", begin_date=date(2012, 1, 2)), "b"),
        (SearchRequest(filter="print_page:1", end_date=date(2012, 1, 1)), "a"),
        (SearchRequest("passes budget", sort="relevance", any_word=True), "ab"),
        (SearchRequest("passes budget", sort="relevance"), "a"),
        (SearchRequest("?!", " ", sort="relevance"), "abc"),
        (SearchRequest("absent"), ""),
    ],
)
def test_search_returns_expected_first_page(articles, search, expected):
    rows = run_search(
        articles, search, ["article_id", "headline.main"]
    ).articles.collect()
    assert "".join(row.article_id for row in rows) == expected


def test_pagination_applies_offset_and_validates_page_number(spark):
    articles_df = made_up.table(
        spark, "articles", [article(f"{i:02d}") for i in range(23)]
    )
    hits, offset, page_df = run_search(
        articles_df, SearchRequest(page_no=2), ["article_id"]
    )
    assert (hits, offset, page_df.collect()) == (23, 20, [("20",), ("21",), ("22",)])
    with pytest.raises(ValueError, match="page_no"):
        SearchRequest(page_no=100)


def test_invalid_saved_search_does_not_fail_the_batch(spark, articles, monkeypatch):
    monkeypatch.setattr("presslake.search.answers.SEARCHES_PER_SCAN", 3)
    cases = [
        (
            {"query": "HARBOR harbor", "sort_order": "unheard of"},
            ("OK", 3, 0, [*"bac"]),
        ),
        ({"filter_string": "colour:red"}, ("ERROR", None, None, None)),
        ({"page_no": -1}, ("ERROR", None, None, None)),
        ({"page_no": 99, "filter_string": " "}, ("OK", 3, 990, [])),
        ({"end_date": date(2015, 6, 1), "sort_order": "oldest"}, ("OK", 2, 0, [*"ab"])),
        (
            {"begin_date": date(2015, 1, 1), "end_date": date(2013, 1, 1)},
            ("OK", 0, 0, []),
        ),
    ]
    rows = [
        {"search_id": search_id, **request}
        for search_id, (request, _) in enumerate(cases)
    ]
    result_df = run_saved_searches(
        articles, made_up.table(spark, "saved_searches", rows)
    )
    assert [row[1:] for row in collect_sorted_rows(result_df)] == [
        expected for _, expected in cases
    ]


def test_batched_saved_searches_match_individual_searches(spark, small_data):
    articles_df, searches_df = read_tables(
        spark, small_data, "articles", "saved_searches"
    )
    results = (
        queries.answer_saved_searches(spark, small_data)
        .join(searches_df, "search_id")
        .collect()
    )
    assert (
        len(results) == searches_df.count()
        and 0 < sum(row.status == "ERROR" for row in results) < 10
    )
    for row in (row for row in results if row.status == "OK"):
        search = SearchRequest(
            row.query, row.filter_string, row.begin_date, row.end_date
        )
        pub_dates = dict(
            search.results(articles_df)
            .select("article_id", fields.published())
            .collect()
        )
        sign = 1 if row.sort_order == "oldest" else -1
        sort_keys = {
            article_id: sign * day.toordinal() if day else math.inf
            for article_id, day in pub_dates.items()
        }
        if row.sort_order == "relevance":
            scores = (
                dict(with_relevance(articles_df, row.query).collect())
                if search.words
                else {}
            )
            sort_keys = {
                article_id: -round(scores.get(article_id, 0), 9)
                for article_id in pub_dates
            }
        sorted_ids = sorted(
            pub_dates, key=lambda article_id: (sort_keys[article_id], article_id)
        )
        assert (row.hits, row.page_articles) == (
            len(pub_dates),
            sorted_ids[row.page_offset :][:10],
        )


def test_facets_ignore_filters_by_default(articles):
    search = SearchRequest("harbor", filter="source:wire")
    columns = ("term", "missing", "total")
    assert collect_sorted_rows(search.facets(articles, ["source"]), *columns) == [
        (PAPER, 1, 2),
        ("Wire", 1, 2),
    ]
    assert collect_sorted_rows(
        search.facets(articles, ["source"], filtered=True), *columns
    ) == [("Wire", 0, 1)]


def test_collector_writes_response_format_and_overwrites_on_rerun(spark, store):
    common_fields = {
        "source": PAPER,
        "keywords": [keyword("glocations", "north eskary")] * 2,
    }
    rows = [
        article(f"a{i}", pub_date=f"20{i:02d}-01-01", **common_fields)
        for i in range(12)
    ]
    states_df = made_up.table(spark, "states", made_up.STATES)

    def collect_pages(article_rows: list[dict]) -> dict[str, dict]:
        collector.collect_state_pages(
            store, made_up.table(spark, "articles", article_rows), states_df, PAPER
        )
        root = Path(
            store.snapshot().location(collector.PAGE_FILES).removeprefix("file:")
        )
        return {
            str(f.relative_to(root)): json.loads(f.read_text())
            for f in root.rglob("*.json")
        }

    second_page = collect_pages(rows)["NORTH ESKARY/NORTH ESKARY_page_1.json"][
        "response"
    ]
    assert second_page["meta"] == {"hits": 12, "offset": 10}
    assert [doc["_id"] for doc in second_page["docs"]] == [
        "press://article/a1",
        "press://article/a0",
    ]
    assert list(collect_pages(rows[:3])) == ["NORTH ESKARY/NORTH ESKARY_page_0.json"]
