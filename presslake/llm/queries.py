"""Queries that run each operator over a full dataset table with its production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from presslake.llm import attributes, language
from presslake.llm.corpus import DOC_ID, TEXT, read_documents, read_embeddings
from presslake.llm.line_dedup import apply_bitmaps, keep_bitmaps
from presslake.llm.maxscore import search_top_k, vectors_to_terms
from presslake.llm.mixing import Margin, Mixture, calibrate
from presslake.llm.near_dedup import SimilarityConfig, duplicate_groups
from presslake.llm.neighbours import nearest_neighbours
from presslake.llm.packing import pack_sequences
from presslake.llm.sharding import read_shards, write_shards
from presslake.llm.token_counts import count_tokens
from presslake.llm.token_files import read_tokens, write_tokens
from presslake.operators.sizing import repartition_small_input
from presslake.operators.staging import create_scratch_folder, stage

SHARDS = 24
TOKEN_LIMIT = 512

_HOLDOUT_PREDICATE = "crc32(string(doc_id)) % 4 <=> 2"


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines across documents, returning line counts and a hash of each cleaned text."""
    docs = read_documents(spark, data_dir).selectExpr(DOC_ID, "text")
    cleaned = apply_bitmaps(docs, keep_bitmaps(docs), also=("n_lines", "n_dropped"))
    return cleaned.selectExpr(
        "doc_id", "n_lines", "n_dropped", f"sha2({TEXT}, 256) AS kept_sha256"
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling probability and outcome under :func:`balanced_mixture`."""
    text = F.expr(TEXT)
    profiles = repartition_small_input(read_documents(spark, data_dir)).select(
        F.expr(DOC_ID),
        F.col("source").cast("string"),
        F.col("lang").cast("string"),
        attributes.topic(text).alias("topic"),
        attributes.word_count(text).alias("n_tokens"),
    )
    profiles = stage(profiles, "profiles")
    return balanced_mixture(profiles, F.col("topic"), F.col("n_tokens")).draw(profiles)


def exact_top_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 corpus matches by integer inner product for every 50th embedding."""
    corpus = vectors_to_terms(read_embeddings(spark, data_dir), scale=256)
    return search_top_k(corpus.filter("id % 50 = 0"), corpus, k=5).withColumnRenamed(
        "id", "vec_id"
    )


def identified_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model trained on all but a 25% holdout set."""
    docs = read_documents(spark, data_dir).selectExpr(DOC_ID, "text", "lang")
    model = language.train(docs.filter(f"NOT ({_HOLDOUT_PREDICATE})"))
    return language.predict_language(docs.drop("lang"), model).selectExpr(
        "doc_id", f"{_HOLDOUT_PREDICATE} AS held_out", "lang_pred", "score", "ambiguous"
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token ids, then read back their offsets, token counts and checksums."""
    path = create_scratch_folder(spark, "tokens")
    write_tokens(read_documents(spark, data_dir), path)
    tokens = read_tokens(spark, path)
    return tokens.selectExpr("doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 corpus neighbours by inner product for every 20th embedding."""
    corpus = read_embeddings(spark, data_dir)
    neighbours = nearest_neighbours(corpus.filter("id % 20 = 0"), corpus, k=20)
    return neighbours.withColumnRenamed("id", "vec_id")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents over the token limit."""
    docs = read_documents(spark, data_dir).selectExpr(DOC_ID, "text")
    return count_tokens(docs).selectExpr(
        "doc_id",
        f"bigint(octet_length({TEXT})) AS n_bytes",
        "n_tokens",
        f"n_tokens > {TOKEN_LIMIT} AS over_limit",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the packing plan that assigns each document's tokens to training sequences."""
    return pack_texts(read_documents(spark, data_dir))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster using four-word shingles."""
    return duplicate_groups(
        read_documents(spark, data_dir), SimilarityConfig(shingle_words=4)
    )


def hilbert_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard all documents by source, language and length, then read back their shard assignments."""
    path = create_scratch_folder(spark, "shards")
    write_shards(
        read_documents(spark, data_dir), path, ("source", "lang", "n_chars"), SHARDS
    )
    return read_shards(spark, path).selectExpr(
        DOC_ID,
        f"octet_length({TEXT}) + 8L AS size",
        f"crc32({TEXT}) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "curve_index",
    )


def balanced_mixture(docs: DataFrame, topic: Column, token_count: Column) -> Mixture:
    """Calibrate a 50% token sample that downweights large topics, languages and especially sources."""
    exponents = (topic, 0.9), ("lang", 0.7), ("source", 0.5)
    margins = [Margin(column, exponent=exponent) for column, exponent in exponents]
    return calibrate(docs, margins, token_count, keep_share=0.5)


def pack_texts(docs: DataFrame) -> DataFrame:
    """Pack documents by exact token count, reserving one EOS token after each."""
    counts = count_tokens(docs.select("doc_id", "text"))
    return pack_sequences(counts.selectExpr("doc_id", "n_tokens + 1 AS n_tokens"))
