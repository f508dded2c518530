"""Deduplication of saved responses across micro-batches, however late they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame

from presslake.operators.skew import prefilter_by_batch_keys
from presslake.operators.staging import stage_with_metrics
from presslake.sinks.partitioning import Partitioning
from presslake.sinks.store import Transaction

_SCHEMA = "response_id BIGINT NOT NULL, fetched_at TIMESTAMP_NTZ NOT NULL"
_DAILY_PARTITIONING = Partitioning("fetched_on", "date(fetched_at)")


def register_new_responses(
    tx: Transaction, log_table: str, responses: DataFrame
) -> DataFrame | None:
    """Record and return the responses not yet in ``log_table``; return None if there are none.

    Without a watermark, Spark's streaming deduplication would keep every id in state forever.
    Duplicates share their ``fetched_at``, so only the log partitions for the batch's days are read.
    The log is committed with the results, which also makes batch replays idempotent.
    """
    tx.ensure(log_table, _SCHEMA, _DAILY_PARTITIONING)
    days = f"collect_set(string({_DAILY_PARTITIONING.expression}))"
    new_df, metrics = stage_with_metrics(
        responses.dropDuplicates(["response_id"]), "arrived", days=days
    )
    if tx.has_files(log_table):
        logged = prefilter_by_batch_keys(
            tx.read(log_table, set(metrics["days"])), new_df, "response_id"
        )
        new_df, metrics = stage_with_metrics(
            new_df.join(logged, "response_id", "anti"), "new", days=days
        )
    if not metrics["days"]:
        return None
    tx.append(log_table, new_df.select("response_id", "fetched_at"))
    return new_df
