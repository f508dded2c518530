"""Test the field parsers on synthetic values against hand-computed results."""

from __future__ import annotations

import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from presslake.functions import fields, keywords, names, text
from presslake.operators.sizing import create_local_df
from tests import brute_force, made_up
from tests.checks import collect_sorted_rows


@pytest.fixture
def outcomes(spark):
    """Apply a column function to a collection of strings and return the results keyed by input."""

    def evaluate(column_fn, values) -> dict:
        df = create_local_df(spark, [(value,) for value in values], "value STRING")
        return dict(df.select("value", column_fn(F.col("value"))).collect())

    return evaluate


EXPECTED = {
    fields.article_id: {
        "a://b/c": "c",
        "plain": "plain",
        "a/": None,
        "": None,
        None: None,
    },
    fields.publication_date: {
        "2019-05-01T23:58:00-0800": date(2019, 5, 1),
        "2020-02-29": date(2020, 2, 29),
        "2019-02-30T10:00:00+0000": None,
        "2019-5-1": None,
        " 2019-05-01": None,
        "2019": None,
        "undated": None,
        None: None,
    },
    fields.page_number: {
        "07": 7,
        " 8 ": 8,
        "2.5": 2.5,
        "25A": 25,
        "A25": None,
        "NaN": None,
    },
    fields.page_outcome: {
        " 8": "number",
        "25A": "suffix",
        "1e3": "unreadable",
        "-1": "unreadable",
        "": "empty",
        None: None,
    },
    fields.score_value: {
        "3.e-05": 3e-05,
        "1.": 1,
        "nan": None,
        "0,5": None,
        "2": None,
        "1d": None,
    },
    fields.unless_blank: {"": None, "None": None, "none": "none", " ": " ", None: None},
    text.words: {
        "Budget-cut at Café 9": ["budget", "cut", "at", "café", "9"],
        "?": [],
        None: None,
    },
    text.tokens: {
        " Budget-cut\t’so’ !": ["budgetcut", "’so’"],
        "a\xa0b": ["a\xa0b"],
        None: [],
    },
    text.space_separated_pieces: {"": 1, "a  b": 3, "a\tb": 1, None: None},
}


@pytest.mark.parametrize("function", EXPECTED, ids=lambda function: function.__name__)
def test_field_parser_returns_expected_values(outcomes, function):
    assert outcomes(function, EXPECTED[function]) == EXPECTED[function]


def test_leading_tokens_match_prefix_of_full_tokenization(outcomes):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("aÉ-!  \t\n\xa0", k=rng.randrange(30))) for _ in range(500)
    ]
    actual = outcomes(lambda column: text.leading_tokens(column, 3), [*texts, None])
    assert actual == {value: brute_force.tokens(value)[:3] for value in [*texts, None]}


def test_text_search_is_consistent_with_word_splitting(outcomes):
    rng = random.Random(1)
    fragments = ["harb", "HARB", "or", "é", "7", "𝐚", "🌊", "_", " ", "-"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(1500)]

    def build_search_struct(column):
        return F.struct(
            text.words(column),
            text.count_word(column, "harb"),
            text.words_starting_with(column, "harb"),
            text.has_phrase(column, ["harb", "𝐚"]),
        )

    for words, count, prefix_matches, has_phrase in outcomes(
        build_search_struct, texts
    ).values():
        assert count == words.count("harb")
        assert prefix_matches == [word for word in words if word.startswith("harb")]
        assert has_phrase == (("harb", "𝐚") in zip(words, words[1:]))


def test_parses_person_keywords_into_name_parts(outcomes):
    expected = {
        "Orm, Tavi": ("TAVI", None, "ORM", None),
        "Orm, Tavi Q. R. Jr": ("TAVI", "R", "ORM", "JR"),
        "Orm, Tavi, Jr.": (None, None, "ORM", "JR"),
        "Örm-Quell , Ana-Lía (1946- )": ("ANALA", None, "ÖRM-QUELL ", None),
        "Solo": ("SOLO", None, "SOLO", None),
        "Pell, Viv": ("VIV", None, "PELL", None),
        "": (None, None, "", None),
        None: (None, None, None, None),
    }
    actual = outcomes(
        lambda column: F.struct(*names.parse_person_name(column).values()), expected
    )
    assert actual == expected


def test_keep_accents_preserves_accents_in_first_name(outcomes):
    def parse_first_name(column):
        return names.parse_person_name(column, keep_accents=True)["first_name"]

    assert outcomes(parse_first_name, ["Quell, Lía"]) == {"Quell, Lía": "LÍA"}


def test_keyword_kind_depends_only_on_name_field(spark):
    article_keywords = [
        made_up.keyword("persons", "Orm, Tavi"),
        made_up.keyword("persons", "orm, tavi"),
        made_up.keyword("persons", ""),
        made_up.keyword("subject", "persons"),
        made_up.keyword("Persons", "Pell, Iv"),
        None,
    ]
    articles_df = made_up.table(
        spark, "articles", [made_up.article("a", keywords=article_keywords)]
    )
    people_df = keywords.explode_keywords(articles_df, ["persons"])
    assert collect_sorted_rows(people_df, "value") == [("Orm, Tavi",), ("orm, tavi",)]
    assert articles_df.select(keywords.distinct_subjects("persons")).first()[0] == [
        "ORM, TAVI"
    ]


def test_rejects_unknown_keyword_kind():
    with pytest.raises(ValueError, match="places"):
        keywords.kinds_to_sql_list("persons", "places")
