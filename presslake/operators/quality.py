"""Data quality checks that run before rows are written to a table."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from presslake.operators.sizing import create_local_df


class QualityError(ValueError):
    """Raised when a data quality check fails. ``tables`` lists every failing table."""

    def __init__(self, message: str, details: Mapping[str, str]):
        self.tables = sorted(details)
        summary = "; ".join(f"{table} ({details[table]})" for table in self.tables)
        super().__init__(f"{message}: {summary}")


class UniqueKey(NamedTuple):
    """A uniqueness constraint on one column of a table."""

    table: str
    column: str
    rows: DataFrame


def build_uniqueness_report(keys: Iterable[UniqueKey]) -> DataFrame:
    """Report ``total_rows``, ``distinct_keys``, ``repeated_keys`` and ``passed`` per key column.

    Nulls are treated as a single value and counted in ``null_keys``. All checks share one shuffle,
    with value counts pre-aggregated on the map side.
    """
    keys = list(keys)

    def select_values(key: UniqueKey) -> DataFrame:
        string_value = F.expr(f"string({key.column})")
        tagged_df = key.rows.select(F.lit(key.table), F.lit(key.column), string_value)
        return tagged_df.toDF("table_name", "key_column", "value")

    grouped = reduce(DataFrame.union, map(select_values, keys)).groupBy(
        "table_name", "key_column", "value"
    )
    # Add a zero count per key so that empty tables still appear in the report.
    zero_counts = create_local_df(
        keys[0].rows.sparkSession,
        [(key.table, key.column, None, 0) for key in keys],
        "table_name STRING, key_column STRING, value STRING, count BIGINT",
    )
    agg_exprs = (
        "sum(count) AS total_rows",
        "count_if(count > 0) AS distinct_keys",
        "count_if(count > 1) AS repeated_keys",
        "max(count) <= 1 AS passed",
        "sum(IF(value IS NULL, count, 0)) AS null_keys",
    )
    per_key = grouped.count().union(zero_counts).groupBy("table_name", "key_column")
    return per_key.agg(*map(F.expr, agg_exprs))


def require_unique_keys(keys: Iterable[UniqueKey]) -> None:
    """Run all checks together and raise :class:`QualityError` naming every table that fails."""
    failures: dict[str, list[str]] = {}
    for row in (
        build_uniqueness_report(keys).filter("NOT passed OR null_keys > 0").collect()
    ):
        error = f"{row.key_column}: {row.repeated_keys} repeated, {row.null_keys} null"
        failures.setdefault(row.table_name, []).append(error)
    if failures:
        details = {
            table: ", ".join(sorted(errors)) for table, errors in failures.items()
        }
        raise QualityError("keys are not unique", details)


def enforce_schema(df: DataFrame, schema: StructType, table: str) -> DataFrame:
    """Validate column names and types against ``schema`` and select the columns in schema order.

    A null in a non-nullable column fails the job at execution time, so it is never published.
    """
    actual = {field.name: field.dataType.simpleString() for field in df.schema}
    errors = [
        f"unexpected column {name}" for name in actual if name not in schema.names
    ]
    for field in schema:
        expected = field.dataType.simpleString()
        if actual.get(field.name) != expected:
            errors.append(
                f"{field.name} is {actual.get(field.name, 'missing')}, not {expected}"
            )
    if errors:
        raise QualityError("rows do not fit their table", {table: ", ".join(errors)})

    def enforce_nullability(field: StructField) -> str:
        if field.nullable:
            return f"`{field.name}`"
        error_sql = f"raise_error('{table}.{field.name} is required')"
        return f"coalesce(`{field.name}`, {error_sql}) AS `{field.name}`"

    return df.selectExpr(*map(enforce_nullability, schema))
