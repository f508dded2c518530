"""Partition specs for stored tables, and distribution of rows across write tasks."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presslake.operators.sizing import tasks_for_small_input


class Partitioning(NamedTuple):
    """A spec for the integer or date partition column ``name``, derived by the SQL ``expression``.

    Rows within each file are sorted by ``sort_by`` to enable data skipping on that column. Set
    ``few`` for tables with few partitions to skip the shuffle; every task then writes to them all.
    """

    name: str
    expression: str
    sort_by: str | None = None
    few: bool = False

    def arrange(self, df: DataFrame, *, clustered: bool = False) -> DataFrame:
        """Add the partition column and distribute rows to limit the number of files per partition.

        Set ``clustered`` to skip the shuffle if each task already covers only a few partitions.
        """
        partitioned = df.withColumn(self.name, F.expr(self.expression))
        if not (self.few or clustered):
            # Rebalancing splits partitions that are too large for one task, but would also coalesce
            # a small table into a single task that writes all files sequentially.
            if num_tasks := tasks_for_small_input(df):
                partitioned = partitioned.repartition(num_tasks, self.name)
            else:
                partitioned = partitioned.hint("rebalance", self.name)
        return (
            partitioned.sortWithinPartitions(self.name, self.sort_by)
            if self.sort_by
            else partitioned
        )
