"""Consecutive global row numbers without a single-partition window."""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presslake.operators.staging import stage

# monotonically_increasing_id() stores the row index in these low bits and the partition id above.
_ROW_BITS = 33


def number_rows(
    df: DataFrame, order_by: Sequence[str], output_col: str, start: int = 0
) -> DataFrame:
    """Add row numbers as ``output_col``, ordered by ``order_by`` and starting at ``start``.

    Ties are ordered arbitrarily. Rows are range-partitioned, numbered within each partition and
    staged; per-partition counts then give the offsets. Counts and rows are read from the same
    staged files, so the numbering is stable across task retries and repeated reads.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    staged = stage(
        sorted_df.withColumn("_place", F.monotonically_increasing_id()), "numbered"
    )
    partition_id = f"int(_place >> {_ROW_BITS})"
    row_index = f"(_place & {(1 << _ROW_BITS) - 1})"
    counts = dict(staged.groupBy(F.expr(partition_id)).count().collect())
    offsets = accumulate(
        (counts.get(i, 0) for i in range(max(counts, default=0))), initial=start
    )
    offsets_expr = f"from_json('{json.dumps(list(offsets))}', 'ARRAY<BIGINT>')"
    return staged.selectExpr(
        "* EXCEPT (_place)",
        f"{offsets_expr}[{partition_id}] + {row_index} AS {output_col}",
    )
