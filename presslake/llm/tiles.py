"""Tiled top-k search: each query block is searched against each corpus shard exactly once.

Blocks and shards are bounded in size and shuffled to their tasks, so neither side has to fit on
one machine. Each tile emits only the top candidates per query. Blocks run sequentially, so only
one block's shuffle data is on disk at a time, and completed blocks survive an executor loss.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.pandas.types import from_arrow_schema

from presslake.llm.corpus import deduplicate_by_key, stored_steps
from presslake.operators.sizing import get_parallelism
from presslake.operators.staging import (
    create_scratch_folder,
    scratch_scope,
    stage_with_metrics,
    writer_without_success_marker,
)

# Vector components per shard or block: 65,000 64-dimensional vectors, or 32 MB as doubles.
TILE_VALUES = 1 << 22

FINITE_VECTOR = "forall(vector, x -> x IS NOT NULL AND abs(x) < double('Infinity'))"

_MIN_SHARD_ROWS = 4096
_QUERIES_PER_BATCH = 1024

# Takes queries, a shard sorted by id, and k. Returns the top-k ids and scores for each query.
TileSearch = Callable[[pa.Table, pa.Table, int], Iterable[tuple[Iterable, Iterable]]]


def search_in_tiles(
    queries: DataFrame,
    corpus: DataFrame,
    search_fn: TileSearch,
    score_type: pa.DataType,
    k: int,
    exclude_self: bool,
    tile_values: int,
) -> DataFrame:
    """Return the top ``k`` matches for each query as (query_id, rank, id, score).

    Matches are ranked by descending score, with ties broken by ascending id. Both inputs need an
    ``id``, a ``vector`` array and any other columns that ``search_fn`` reads.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    hits_schema = pa.schema(
        {
            "query_id": pa.int64(),
            "ids": pa.list_(pa.int64()),
            "scores": pa.list_(score_type),
        }
    )

    def search_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
        if not block.num_rows or not shard.num_rows:
            return hits_schema.empty_table()
        ids, scores = zip(*search_fn(block, shard.sort_by("id"), k + exclude_self))
        return pa.table([block["id"], ids, scores], schema=hits_schema)

    def merge_top_k(query_id: int, rows: Iterable[dict]) -> dict:
        hits = (
            (-score, id_)
            for row in rows
            for id_, score in zip(row["ids"], row["scores"])
        )
        top = heapq.nsmallest(
            k, (hit for hit in hits if not exclude_self or hit[1] != query_id)
        )
        return {
            "query_id": query_id,
            "ids": [i for _, i in top],
            "scores": [-s for s, _ in top],
        }

    def merge_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        merged = (
            merge_top_k(*group) for group in groupby(rows, itemgetter("query_id"))
        )
        while batch_rows := list(islice(merged, _QUERIES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch_rows, hits_schema)

    spark = corpus.sparkSession
    path = create_scratch_folder(spark, "matches")
    with stored_steps(spark), scratch_scope():
        for block, shards in _partition_into_tiles(queries, corpus, tile_values):
            matches = (
                block.cogroup(shards)
                .applyInArrow(search_tile, from_arrow_schema(hits_schema))
                .repartition("query_id")
                .sortWithinPartitions("query_id")
                .mapInArrow(merge_shards, from_arrow_schema(hits_schema))
                .selectExpr(
                    "query_id", "posexplode(arrays_zip(ids, scores)) AS (place, hit)"
                )
                .selectExpr(
                    "query_id",
                    "place + 1 AS rank",
                    "hit.ids AS id",
                    "hit.scores AS score",
                )
            )
            writer_without_success_marker(matches).mode("append").parquet(path)
    return spark.read.schema(matches.schema).parquet(path)


def _partition_into_tiles(
    queries: DataFrame, corpus: DataFrame, tile_values: int
) -> Iterator[tuple[GroupedData, GroupedData]]:
    """Yield one or more (query block, corpus) pairs, grouped into one task per shard.

    Rows are hash-partitioned by id, so duplicate vectors do not cause skew.
    """

    def stage_vectors(df: DataFrame) -> tuple[DataFrame, int, int]:
        deduped = deduplicate_by_key(df, "id", *df.columns)
        staged, metrics = stage_with_metrics(
            deduped, "vectors", n="count(*)", size="sum(size(vector))"
        )
        return (
            staged,
            metrics["n"],
            1 + (metrics["n"] + (metrics["size"] or 0)) // tile_values,
        )

    queries, _, num_blocks = stage_vectors(queries)
    corpus, num_rows, num_shards = stage_vectors(corpus)
    num_shards = max(
        num_shards,
        min(
            get_parallelism(corpus.sparkSession), math.ceil(num_rows / _MIN_SHARD_ROWS)
        ),
    )

    def group_by_shard(df: DataFrame, shard_expr: str) -> GroupedData:
        sharded = df.selectExpr("*", f"{shard_expr} AS shard").repartitionById(
            num_shards, "shard"
        )
        return sharded.groupBy("shard")

    for block_id in range(num_blocks):
        query_block = queries.where(f"pmod(xxhash64(id), {num_blocks}) = {block_id}")
        yield (
            group_by_shard(query_block, f"explode(sequence(0, {num_shards - 1}))"),
            group_by_shard(corpus, f"int(pmod(xxhash64(id), {num_shards}))"),
        )
