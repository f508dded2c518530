"""Physical plan checks that ensure the queries scale to large tables."""

from __future__ import annotations

import re

import pytest

from presslake.registry import all_queries
from tests.checks import physical_plan

QUERIES = all_queries()


def get_scanned_fields(plan: str) -> set[str]:
    """Return the names of all columns and nested fields read by the plan's scans."""
    return set(re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: (\S+)", plan))))


@pytest.fixture
def plan_of(spark, small_data):
    def get_executed_plan(name: str) -> str:
        result_df = QUERIES[name](spark, small_data)
        result_df.collect()
        return physical_plan(result_df)

    return get_executed_plan


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("subject_sentiment", "article_id keywords name value major entry_id score"),
        ("split_person_names", "keywords name value"),
        ("approx_distinct_subjects", "keywords name value state_name"),
        ("search_headline_prefix", "article_id headline main"),
        ("search_field_contains", "article_id news_desk keywords name value"),
    ],
)
def test_scans_prune_unused_fields(plan_of, name, expected):
    assert get_scanned_fields(plan_of(name)) == set(expected.split())


@pytest.mark.parametrize(
    "name",
    [
        "lexicon_phrase_score",
        "encode_headlines",
        "search_filter_strings",
        "schema_violations",
    ],
)
def test_row_level_queries_do_not_shuffle(plan_of, name):
    assert not re.search(r"\bExchange ", plan_of(name))


@pytest.mark.parametrize(
    "name",
    [
        "facet_counts",
        "facet_counts_filtered",
        "build_vocabulary",
        "search_filtered_pages",
    ],
)
def test_query_branches_share_one_scan(plan_of, name):
    assert plan_of(name).count("FileScan") == 1


@pytest.mark.parametrize("name", ["collection_yield", "revised_articles"])
def test_response_bodies_are_parsed_once(plan_of, name):
    """Any other parser calls are fallbacks for bodies that do not match the declared schema."""
    assert plan_of(name).count("from_json(StructField(frame,ArrayType(StructType(") == 1


def test_spelling_counts_for_all_three_dimensions_share_one_scan(plan_of):
    assert plan_of("load_facts").count("Generate stack(") == 1


def test_model_broadcast_is_reused_across_token_positions(plan_of):
    plan = plan_of("evaluate_saved_model")
    assert (plan.count("BroadcastHashJoin"), plan.count("ReusedExchange")) == (10, 9)


def test_equality_filters_are_pushed_down(plan_of):
    assert "EqualTo(print_page,1)" in plan_of("front_page_search")
    assert "EqualTo(document_type,article)" in plan_of("search_filtered_pages")
