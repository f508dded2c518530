"""Streaming jobs that monitor the page collector: hourly health metrics and runs per state.

Both jobs pre-aggregate each micro-batch by minute, so the data they merge and store scales with
elapsed time rather than with the number of API calls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from presslake.search.collector import PAGES_PER_STATE
from presslake.sinks.partitioning import Partitioning
from presslake.sinks.store import TableStore, Transaction
from presslake.sources.pages import parse_pages
from presslake.streaming import runner
from presslake.streaming.responses import register_new_responses

CALLS_PER_MINUTE = 5
RUN_GAP_SECONDS = 120
_GAP = f"INTERVAL {RUN_GAP_SECONDS} SECONDS"

HEALTH = "collector_health"
RUNS = "collection_runs"
_MINUTES = "collector_minutes"
_HEALTH_LOG = "watched_responses"
_RUNS_LOG = "grouped_responses"

_COUNTS = ("responses", "failed_responses", "docs")
_COUNT_COLUMNS = ", ".join(f"{name} BIGINT" for name in _COUNTS)
_MINUTE_SCHEMA = f"minute_start TIMESTAMP_NTZ, {_COUNT_COLUMNS}"
_HOUR_SCHEMA = f"hour_start TIMESTAMP_NTZ, {_COUNT_COLUMNS}, minutes_over_limit INT"
_RUN_SCHEMA = """state_name STRING, run_start TIMESTAMP_NTZ, run_end TIMESTAMP_NTZ,
    responses BIGINT, page_bits INT, good_pages INT, complete BOOLEAN"""

# Truncate by subtraction, because date_trunc would convert through the session time zone.
_MINUTE = "fetched_at - make_dt_interval(0, 0, 0, extract(SECOND FROM fetched_at))"
_HOUR = "minute_start - make_dt_interval(0, 0, minute(minute_start))"


def watch_health(
    pages: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Maintain hourly counts of responses, failures, documents and minutes over the rate limit."""
    with store.transaction() as tx:
        tx.ensure(_MINUTES, _MINUTE_SCHEMA, _monthly_partitioning("minute_start"))
        tx.ensure(HEALTH, _HOUR_SCHEMA, _monthly_partitioning("hour_start"))
    return runner.start(
        pages, store, HEALTH, apply_to_health, every, appends_to=[_HEALTH_LOG]
    )


def apply_to_health(tx: Transaction, pages: DataFrame) -> None:
    """Merge a micro-batch into the minute counts and rebuild the affected months' hourly rollup."""
    new_responses = register_new_responses(tx, _HEALTH_LOG, _summarize_responses(pages))
    if new_responses is None:
        return
    incoming = new_responses.selectExpr(
        f"{_MINUTE} AS minute_start",
        "1L AS responses",
        "bigint(docs IS NULL) AS failed_responses",
        "bigint(coalesce(docs, 0)) AS docs",
    )
    months = tx.partitions_of(_MINUTES, incoming)
    sums = [F.expr(f"sum({name}) AS {name}") for name in _COUNTS]
    per_minute = (
        incoming.union(tx.read(_MINUTES, months)).groupBy("minute_start").agg(*sums)
    )
    over_limit = F.expr(
        f"int(count_if(responses > {CALLS_PER_MINUTE})) AS minutes_over_limit"
    )
    per_hour = per_minute.groupBy(F.expr(f"{_HOUR} AS hour_start")).agg(
        *sums, over_limit
    )
    tx.replace_partitions(_MINUTES, per_minute, months)
    tx.replace_partitions(HEALTH, per_hour, months)


def watch_runs(
    pages: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Sessionize each state's API calls into runs, split on gaps longer than two minutes."""
    with store.transaction() as tx:
        tx.ensure(RUNS, _RUN_SCHEMA, _monthly_partitioning("run_end"))
    return runner.start(
        pages, store, RUNS, apply_to_runs, every, appends_to=[_RUNS_LOG]
    )


def apply_to_runs(tx: Transaction, pages: DataFrame) -> None:
    """Merge one micro-batch into the stored runs; a late-arriving call may combine two runs.

    A run is an interval with a response count and a bitmask of successful pages, so runs can be
    merged without the underlying calls. Monthly partitions before the batch's earliest call minus
    the session gap are neither read nor rewritten.
    """
    new_responses = register_new_responses(tx, _RUNS_LOG, _summarize_responses(pages))
    if new_responses is None:
        return
    is_valid_page = f"docs IS NOT NULL AND page_no BETWEEN 0 AND {PAGES_PER_STATE - 1}"
    new_spans = new_responses.selectExpr(
        "state_name",
        "fetched_at AS run_start",
        "fetched_at AS run_end",
        "1L AS responses",
        f"IF({is_valid_page}, shiftleft(1, page_no), 0) AS page_bits",
        f"{_MINUTE} AS part",
    )
    first_month_expr = _monthly_partitioning(f"min(fetched_at) - {_GAP}").expression
    first_month = new_responses.selectExpr(f"string({first_month_expr})").first()[0]
    months = {month for month in tx.partitions(RUNS) if month >= first_month}
    spans = _merge_spans(new_spans).unionByName(
        tx.read(RUNS, months).drop("good_pages", "complete")
    )

    window = Window.partitionBy("state_name").orderBy("run_start", "run_end")
    max_previous_end = F.max("run_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_new_run = F.expr(f"run_start - {_GAP}") > max_previous_end
    sessionized = spans.withColumn("after_pause", starts_new_run).withColumn(
        "part", F.count_if("after_pause").over(window)
    )
    runs = _merge_spans(sessionized).selectExpr(
        "*",
        "bit_count(page_bits) AS good_pages",
        f"good_pages = {PAGES_PER_STATE} AS complete",
    )
    tx.replace_partitions(RUNS, runs, months)


def _monthly_partitioning(timestamp_expr: str) -> Partitioning:
    return Partitioning("month", f"trunc({timestamp_expr}, 'month')")


def _summarize_responses(pages: DataFrame) -> DataFrame:
    """Return the responses without bodies; ``docs`` is the hit count, or null for a failure."""
    return parse_pages(pages).selectExpr(
        "response_id", "state_name", "page_no", "fetched_at", "array_size(docs) AS docs"
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    aggs = (
        "min(run_start) AS run_start",
        "max(run_end) AS run_end",
        "sum(responses) AS responses",
        "bit_or(page_bits) AS page_bits",
    )
    return spans.groupBy("state_name", "part").agg(*map(F.expr, aggs)).drop("part")
