"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the dataset directory.
Every stage except the last preserves its input columns, regardless of their names. Empty input
produces empty output at every stage.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presslake.llm import attributes, language
from presslake.llm.corpus import TEXT, read_documents
from presslake.llm.line_dedup import apply_bitmaps, keep_bitmaps
from presslake.llm.near_dedup import drop_near_duplicates
from presslake.llm.queries import balanced_mixture, pack_texts
from presslake.operators.staging import drop_staged, stage_final_result


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or has an ambiguous language.

    The model is trained on the labelled input documents. A null ``lang`` is imputed, falling back
    to ``und`` if no document has a label.
    """
    return language.filter_by_language(docs, language.train(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate long lines found in at least three documents, keeping the last document's copy.

    Documents left empty are dropped. Rows without an id are unchanged. If the ``n_chars`` column
    exists, it is recomputed for shortened texts.
    """
    length_column = "n_chars" if "n_chars" in docs.columns else None
    return apply_bitmaps(
        docs, keep_bitmaps(docs), drop_emptied=True, length_column=length_column
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each cluster linked by 80% five-word shingle similarity.

    Rows are also deduplicated by id, and rows without an id are dropped.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Temperature-sample half the word count by source, language and topic; null is a stratum."""
    text = F.expr(TEXT)
    return balanced_mixture(
        docs, attributes.topic(text), attributes.word_count(text)
    ).sample(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each document's tokens and an EOS token into sequences, with one row per segment."""
    return pack_texts(docs)


STAGES = [
    ("language_id", identify_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a dataset's documents.

    Each stage's output is written as Parquet to the shared checkpoint directory and read back, so
    completed stages survive executor loss. Each checkpoint is deleted once the next is written.
    """
    source_df = docs = read_documents(spark, sf_dir)
    for name, stage_fn in STAGES:
        input_df = docs
        docs = stage_final_result(spark, partial(stage_fn, spark, docs, sf_dir), name)
        if input_df is not source_df:
            drop_staged(input_df)
    return docs
