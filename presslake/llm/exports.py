"""Jobs that export a dataset's documents in formats used for model training."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession

from presslake.llm.corpus import read_documents, stored_steps
from presslake.llm.packing import fill_sequences, pack_sequences
from presslake.llm.sharding import write_shards
from presslake.llm.token_files import END_ID, read_tokens, write_tokens
from presslake.operators.staging import create_scratch_folder, scratch_scope


def export_tokens(
    spark: SparkSession,
    data: str,
    out: str,
    tokenizer: str | None = None,
    end_id: int = END_ID,
) -> None:
    """Write all documents as a single stream of token ids, readable with ``read_tokens``."""
    write_tokens(read_documents(spark, data), out, tokenizer, end_id)


def export_sequences(
    spark: SparkSession,
    data: str,
    out: str,
    tokenizer: str | None = None,
    end_id: int = END_ID,
    pad_id: int = 0,
) -> None:
    """Write all documents to Parquet as packed and padded training sequences."""
    with scratch_scope(), stored_steps(spark):
        tokens_path = create_scratch_folder(spark, "tokens")
        export_tokens(spark, data, tokens_path, tokenizer, end_id)
        tokens_df = read_tokens(spark, tokens_path)
        fill_sequences(pack_sequences(tokens_df), tokens_df, pad_id).write.parquet(out)


def export_shards(
    spark: SparkSession, data: str, out: str, by: Sequence[str], shards: int
) -> None:
    """Write all documents as shards along a Hilbert curve, readable with ``read_shards``."""
    write_shards(read_documents(spark, data), out, by, shards)
