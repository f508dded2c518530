"""Helpers for starting streaming queries that commit each micro-batch to a table store."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from presslake.operators.staging import scratch_scope
from presslake.sinks.store import TableStore, Transaction

MAX_FOLDERS_PER_PARTITION = 30


def with_trigger(writer: DataStreamWriter, every: str | None) -> DataStreamWriter:
    """Set a processing-time trigger such as ``"1 minute"``, or ``availableNow`` for None."""
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )


def start(
    stream: DataFrame,
    store: TableStore,
    name: str,
    process_batch: Callable[[Transaction, DataFrame], object],
    every: str | None,
    *,
    output_mode: str = "append",
    appends_to: Sequence[str] = (),
) -> StreamingQuery:
    """Run ``process_batch`` on each micro-batch in a transaction, checkpointing inside the store.

    On restart, Spark replays the interrupted batch even if its transaction was committed, so
    ``process_batch`` must be idempotent. The tables in ``appends_to`` gain a folder with every
    batch and are compacted periodically.
    """

    def commit_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with scratch_scope(), store.transaction() as tx:
            process_batch(tx, batch_df)
        for table in appends_to:
            store.compact(table, MAX_FOLDERS_PER_PARTITION)

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(commit_batch)
    return with_trigger(writer, every).start(
        checkpointLocation=f"{store.path}/_streams/{name}"
    )
