"""Test queries on a small synthetic dataset against hand-computed results."""

from __future__ import annotations

from datetime import date

import pytest

from presslake.registry import all_queries
from tests import made_up
from tests.checks import assert_same_rows, collect_sorted_rows
from tests.made_up import article, body, hit, keyword, page

PERSON_KEYWORD_PAIR = [keyword("persons", "Orm, Tavi"), keyword("persons", "Pell, Iv")]
FRONT_PAGE_NEWS_FIELDS = {
    "type_of_material": "News",
    "print_page": "1",
    "keywords": PERSON_KEYWORD_PAIR,
}

TABLES = {
    "articles": [
        article(
            "a",
            pub_date="2019-01-31T23:58:00-0800",
            section_name="World",
            **FRONT_PAGE_NEWS_FIELDS,
        ),
        article(
            "b",
            pub_date="2019-01-02",
            section_name="Worl",
            print_section="B",
            **FRONT_PAGE_NEWS_FIELDS,
        ),
        article(
            "c", pub_date="2019-12-01", section_name="World", type_of_material="None"
        ),
        article(
            "d", pub_date="2020-01-15", section_name="", keywords=PERSON_KEYWORD_PAIR
        ),
        article("e", pub_date="undated", type_of_material="Reviews"),
    ],
    "article_ids": [
        (1000, "a"),
        (1001, "b"),
        (1002, "c"),
        (1003, "d"),
        (1004, "withdrawn"),
    ],
    "headline_scores": [
        (1, "a", None, "0.9"),
        (2, "a", None, "0.2"),
        (3, "b", None, "0.4"),
        (3, "b", None, "0.4"),
        (4, "b", None, "4.e-01"),
        (5, "c", None, "0.9"),
        (6, "c", None, "nan"),
        (7, "d", None, "0,5"),
        (8, "e", None, "1."),
    ],
    "search_pages": [
        page(1, body(hit("a", "First"), hit("b", word_count=5), hit("c")), "ORVESSA"),
        page(2, body(hit("a", "Second"), hit("b"), hit("d", keywords=[])), "PÉRAVEL"),
        page(2, body(hit("a", "Second"), hit("b"), hit("d", keywords=[])), "PÉRAVEL"),
        page(3, body(hit("a", "First"), hit("d"), hit("d")), "NORTH ESKARY"),
    ],
}

EXPECTED = {
    "monthly_sentiment_trend": [
        (date(2019, 1, 1), 2, 2, 0.3, 0.3),
        (date(2019, 12, 1), 1, 1, 0.9, 0.5),
        (date(2020, 1, 1), 1, 0, None, 0.9),
    ],
    "section_type_sentiment": [
        ("detail", "World", "News", 2, 2, 0.3),
        ("detail", "World", "(none)", 1, 1, 0.9),
        ("detail", "(none)", "(none)", 1, 0, None),
        ("detail", "(none)", "Review", 1, 1, 1.0),
        ("section", "World", "(all)", 3, 3, 0.5),
        ("section", "(none)", "(all)", 2, 1, 1.0),
        ("total", "(all)", "(all)", 5, 4, 0.625),
    ],
    "print_placement_sentiment": [
        (2019, "front", 1, 1 / 3, 0.2),
        (2019, "inside", 1, 1 / 3, 0.4),
        (2019, "online", 1, 1 / 3, 0.9),
        (2020, "online", 1, 1.0, None),
    ],
    "people_co_mentions": [("ORM, TAVI", "PELL, IV", 3, 0.3)],
    "score_reconciliation": [
        ("a", 1000, "conflict", 2, 2),
        ("d", 1003, "no_valid_score", 1, 0),
        ("e", None, "unknown_article", 1, 1),
        ("withdrawn", 1004, "no_entry", 0, 0),
    ],
    "revised_articles": [
        ("a", 3, 1, "First", "First"),
        ("b", 2, 1, "A headline", "A headline"),
    ],
    "state_overlap": [
        ("NORTH ESKARY", "ORVESSA", 1, 1 / 4),
        ("NORTH ESKARY", "PÉRAVEL", 2, 2 / 3),
        ("ORVESSA", "PÉRAVEL", 2, 2 / 4),
    ],
    "collection_yield": [
        ("ORVESSA", 1, 3, 3, 3),
        ("PÉRAVEL", 1, 3, 3, 1),
        ("NORTH ESKARY", 1, 3, 2, 0),
    ],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    return made_up.write_dataset(tmp_path_factory.mktemp("by_hand"), TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, folder, name):
    assert_same_rows(
        collect_sorted_rows(all_queries()[name](spark, folder)), EXPECTED[name]
    )


def test_article_is_revised_only_if_latest_version_differs(spark, folder):
    result_df = all_queries()["apply_article_revisions"](spark, folder)
    # Each out-of-vocabulary token has weight -1.25 and each padding token -0.5.
    one_word_score = pytest.approx(0.36008)
    two_word_score = pytest.approx(0.34299)
    assert collect_sorted_rows(result_df) == [
        (1000, "a", False, "First", None, one_word_score, 0, 0, 0),
        (1001, "b", True, "A headline", None, two_word_score, 0, 0, 0),
        (1002, "c", False, "A headline", None, two_word_score, 0, 0, 0),
        (1003, "d", False, "A headline", None, two_word_score, 0, 0, 0),
    ]
