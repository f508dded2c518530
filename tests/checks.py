"""Test helpers for comparing results and running the SQL specifications in DuckDB."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from presslake.operators.sizing import BROADCAST_SETTING
from presslake.sinks.store import TableStore
from presslake.sources.dataset import SCHEMAS, table_path

# Fails every broadcast size check, so that small tables exercise the large-table code paths.
NO_BROADCAST = {BROADCAST_SETTING: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"}


class SimulatedFailure(Exception):
    """Raised by tests to simulate a job failure."""


def stop(*_args, **_kwargs) -> None:
    """Raise ``SimulatedFailure``. Patch this over a job step to inject a failure there."""
    raise SimulatedFailure


def query_duckdb(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run SQL against a dataset's tables and return the column names and rows."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = table_path(data_dir, table)
            file_pattern = f"{path}/*.parquet" if Path(path).is_dir() else path
            connection.execute(
                f"CREATE VIEW {table} AS FROM read_parquet('{file_pattern}')"
            )
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order."""
    return _sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def collect_tables(store: TableStore) -> dict[str, list[tuple]]:
    """Collect the sorted rows of every table in a store, keyed by table name."""
    return {
        name: collect_sorted_rows(store.read(name))
        for name in store.snapshot().table_names()
    }


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, tolerating float differences from summation order."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same columns and rows as the DuckDB query result."""
    expected_columns, expected_rows = query_duckdb(sql, data_dir)
    assert df.columns == expected_columns
    assert_same_rows(collect_sorted_rows(df), expected_rows)


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final plan if the DataFrame has been collected."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override session config values, restoring them on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    return sorted(rows, key=sort_key)


def _values_equal(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return type(got) is type(wanted) and got == wanted
