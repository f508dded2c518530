"""Store a corpus as a single stream of token ids in patched frame-of-reference (PFOR) blocks.

``pages`` holds the stream. Each page contains consecutive whole documents: their ids and end
offsets, the :mod:`presslake.llm.pfor` blocks, and a block offset index for random access to a
single document. ``parts`` holds each file's start offset in the stream; it is written last, so it
also serves as a completion marker. Parquet is used only as an uncompressed container, to get
Spark's commit protocol on any file system.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from presslake.llm import pfor
from presslake.llm.corpus import DOC_ID, TEXT_HASH, VALID_TEXT, stored_steps
from presslake.llm.tokenizing import (
    iter_chunks,
    broadcast_tokenizer,
    get_worker_encoder,
)
from presslake.operators.sizing import create_local_df

END_ID = 0

_PAGE_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        "start_in_part": pa.int64(),
        "n_tokens": pa.int64(),
        "min_doc_id": pa.int64(),
        "max_doc_id": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "doc_ends": pa.list_(pa.int64()),
        "block_starts": pa.list_(pa.int64()),
        "blocks": pa.binary(),
    }
)
_PARTS_SCHEMA = "part INT, part_start BIGINT"
_DOCUMENT_SCHEMA = "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY"

# Rows are megabytes in size, so the writer must check its buffers every row instead of every 100.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.column.statistics.enabled#blocks": "false",
}


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer: str | None = None,
    end_id: int = END_ID,
    percentile: float = pfor.PERCENTILE,
) -> None:
    """Tokenize each full text, append ``end_id``, and write the ids in ascending ``doc_id`` order.

    ``tokenizer`` is the path to a ``tokenizers`` JSON file or a SentencePiece ``.model``. Texts
    are range-partitioned by id in a single shuffle; each task then encodes and writes its
    partition page by page. Existing output at ``path`` raises an error and is left unchanged.

    Null or empty text produces only ``end_id``. All rows are written, including duplicates: null
    ids sort first, and rows with the same id are ordered by text hash. Other columns are not read,
    and empty input produces files that read back as empty.
    """
    if not 0 < percentile <= 100 or not 0 <= end_id < 2**32:
        raise ValueError(
            "need a percentile above 0 and at most 100, and an end id of 32 bits"
        )
    spark = docs.sparkSession
    tokenizer_bc = broadcast_tokenizer(spark, tokenizer)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        start = 0
        for rows in (
            batch[chunk] for batch in batches for chunk in iter_chunks(batch["text"])
        ):
            ids, ends = get_worker_encoder(tokenizer_bc).encode(rows["text"])
            ids = np.insert(ids, ends, end_id)
            ends = ends + np.arange(1, len(ends) + 1)
            blocks, block_starts = pfor.encode(ids, percentile)
            min_doc_id, max_doc_id = pc.min_max(rows["doc_id"]).as_py().values()
            doc_ids = rows["doc_id"].to_pylist()
            page = (
                partition_id,
                start,
                len(ids),
                min_doc_id,
                max_doc_id,
                doc_ids,
                ends,
                block_starts,
                blocks,
            )
            yield pa.record_batch([[value] for value in page], schema=_PAGE_SCHEMA)
            start += len(ids)

    sorted_docs = (
        docs.selectExpr(DOC_ID, TEXT_HASH, "text")
        .repartitionByRange("doc_id", "text_hash")
        .sortWithinPartitions("doc_id", "text_hash")
        .selectExpr("doc_id", f"{VALID_TEXT} AS text")
    )
    pages = sorted_docs.mapInArrow(encode_partition, from_arrow_schema(_PAGE_SCHEMA))
    with stored_steps(spark):
        pages.write.options(**_PARQUET_OPTIONS).parquet(f"{path}/pages")
    # Safe to collect: one row per non-empty partition.
    sizes = sorted(_read_pages(spark, path).groupBy("part").sum("n_tokens").collect())
    starts = accumulate((size for _, size in sizes), initial=0)
    parts = [(partition_id, start) for (partition_id, _), start in zip(sizes, starts)]
    create_local_df(spark, parts, _PARTS_SCHEMA).write.parquet(f"{path}/parts")


def read_tokens(
    spark: SparkSession, path: str, between: tuple[int, int] | None = None
) -> DataFrame:
    """Read tokenized documents as (doc_id, start, n_tokens, ids), including the end token.

    ``start`` is the document's offset in the stream. ``ids`` holds little-endian uint32 values,
    readable with ``numpy.frombuffer``. If ``between`` specifies an inclusive ``doc_id`` range, only
    the blocks containing those documents are decoded.
    """

    def decode_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for page in (page for batch in batches for page in batch.to_struct_array()):
            doc_ids = page["doc_ids"].values
            start, end = 0, len(doc_ids)
            if between:
                non_null_ids = doc_ids.drop_null().to_numpy()
                start = doc_ids.null_count + int(non_null_ids.searchsorted(between[0]))
                end = doc_ids.null_count + int(
                    non_null_ids.searchsorted(between[1], side="right")
                )
            if start < end:
                yield _decode_documents(page, start, end)

    pages = _read_pages(spark, path)
    if between:
        pages = pages.where(
            f"max_doc_id >= {int(between[0])} AND min_doc_id <= {int(between[1])}"
        )
    # Safe to broadcast: one row per file.
    parts = F.broadcast(spark.read.schema(_PARTS_SCHEMA).parquet(f"{path}/parts"))
    return pages.join(parts, "part").mapInArrow(decode_pages, _DOCUMENT_SCHEMA)


def _read_pages(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(_PAGE_SCHEMA)).parquet(f"{path}/pages")


def _decode_documents(page: pa.StructScalar, start: int, end: int) -> pa.RecordBatch:
    """Decode the documents at indices ``[start, end)`` of a page."""
    doc_offsets = np.append(0, page["doc_ends"].values)[start : end + 1]
    start_block = doc_offsets[0] // pfor.BLOCK_VALUES
    end_block = -(-doc_offsets[-1] // pfor.BLOCK_VALUES)
    ids = pfor.decode(
        page["blocks"].as_buffer(),
        page["block_starts"].values.to_numpy()[start_block:end_block],
    )
    byte_offsets = pa.array(
        (doc_offsets - start_block * pfor.BLOCK_VALUES) * ids.itemsize
    ).cast(pa.int32())
    buffers = [None, byte_offsets.buffers()[1], pa.py_buffer(ids)]
    return pa.record_batch(
        {
            "doc_id": page["doc_ids"].values[start:end],
            "start": page["part_start"].as_py()
            + page["start_in_part"].as_py()
            + doc_offsets[:-1],
            "n_tokens": np.diff(doc_offsets),
            "ids": pa.Array.from_buffers(pa.binary(), end - start, buffers),
        }
    )
