"""Tests that every query with a SQL spec returns the same result as its reference SQL."""

from __future__ import annotations

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from presslake.registry import all_queries
from presslake.sentiment.history import EPOCHS
from presslake.specs import load_specs
from tests.checks import NO_BROADCAST, assert_matches_sql, physical_plan, settings

SPECS = load_specs()
QUERIES = all_queries()

# Different partitioning, no broadcasts, and a time zone with a DST transition during the
# synthetic API calls.
ADVERSE_SPARK_CONF = NO_BROADCAST | {
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.session.timeZone": "America/Los_Angeles",
}

SLOW_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


def submit_selected_comparisons(request, spark, data_dir: str) -> dict[str, Future]:
    """Run the selected tests' SQL comparisons concurrently, since small jobs are mostly idle."""

    def check_query(name: str) -> None:
        result_df = QUERIES[name](spark, data_dir)
        assert_matches_sql(result_df, SPECS[name], data_dir)
        assert [
            operator
            for operator in SLOW_OPERATORS
            if operator in physical_plan(result_df)
        ] == []

    selected_tests = (
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    )
    query_names = [test.callspec.params["name"] for test in selected_tests]
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(check_query, name) for name in query_names}


@pytest.fixture(scope="module")
def on_realistic_tables(request, spark, small_data) -> dict[str, Future]:
    return submit_selected_comparisons(request, spark, small_data)


@pytest.fixture(scope="module")
def on_awkward_tables(request, spark, awkward_data) -> dict[str, Future]:
    with settings(spark, ADVERSE_SPARK_CONF):
        return submit_selected_comparisons(request, spark, awkward_data)


@pytest.mark.parametrize("name", sorted(set(QUERIES) - set(SPECS)))
def test_query_without_sql_spec_handles_empty_tables(spark, empty_data, name):
    """Empty input yields only the per-epoch history rows and the two reserved vocabulary tokens."""
    expected = {"training_history": EPOCHS, "fit_token_weights": 2}.get(name, 0)
    assert len(QUERIES[name](spark, empty_data).collect()) == expected
