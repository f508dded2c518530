"""Build a class-balanced training set from unlabelled headlines."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presslake.operators.sampling import DEFAULT_SEED, balanced_sample
from presslake.operators.sizing import repartition_small_input
from presslake.operators.staging import stage
from presslake.sentiment.lexicon import CLASSES, Lexicon
from presslake.sinks.store import TableStore
from presslake.sources import delimited

log = logging.getLogger(__name__)

ROWS_PER_CLASS = 100_000

TRAINING_SET = "training_set"
LABEL_COUNTS = "label_counts"


def label_headlines(headlines: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add ``lexicon_score``, ``matched_terms`` and ``label`` using single-word matches."""
    return lexicon.score_words(
        repartition_small_input(headlines), "headline_text", "headline_id"
    )


def label_files(
    spark: SparkSession,
    headlines_path: str,
    lexicon_path: str,
    *,
    line_breaks: bool = True,
) -> DataFrame:
    """Read headlines from CSV files, then score and label them with a tab-separated lexicon.

    If no headline spans multiple lines, set ``line_breaks=False`` to make the files splittable.
    """
    lexicon = Lexicon(delimited.read_lexicon(spark, lexicon_path))
    headlines = delimited.read_headlines(spark, headlines_path, line_breaks=line_breaks)
    return label_headlines(headlines, lexicon).drop("matched_terms")


def build_training_set(
    store: TableStore,
    headlines: DataFrame,
    lexicon: Lexicon,
    *,
    per_class: int = ROWS_PER_CLASS,
    seed: int = DEFAULT_SEED,
    skip_neutral: bool = False,
) -> DataFrame:
    """Label all headlines and export a balanced random sample as CSV.

    The ``label_counts`` table records the count per label before and after sampling.
    ``skip_neutral`` excludes headlines that score 0 from the sample, so class 0 contains only
    negative headlines. Returns all labelled headlines with a ``sampled`` flag.
    """
    labelled = stage(
        label_headlines(headlines, lexicon).drop("matched_terms"), "labelled"
    )
    is_eligible = "lexicon_score != 0" if skip_neutral else "true"
    with_class = labelled.selectExpr("*", f"IF({is_eligible}, label, NULL) AS class")
    flagged = balanced_sample(
        with_class, "headline_id", "class", CLASSES, per_class, seed
    )
    flagged = flagged.drop("class")
    sample = flagged.filter("sampled").drop("sampled")
    counts = flagged.groupBy("label").agg(
        F.expr("count(*) AS headlines"), F.expr("count_if(sampled) AS sampled")
    )
    with store.transaction() as tx:
        # Rebalance to avoid small files: on a large input, each task has only a few sampled rows.
        tx.export(
            TRAINING_SET,
            lambda path: delimited.write_csv(sample.hint("rebalance"), path),
        )
        tx.replace(LABEL_COUNTS, counts)
    if log.isEnabledFor(logging.INFO):
        for row in sorted(store.read(LABEL_COUNTS).collect()):
            log.info("label %d: %d headlines, %d sampled", *row)
    return flagged


def read_training_set(store: TableStore) -> DataFrame:
    """Read the latest sample exported by :func:`build_training_set`."""
    return delimited.read_headlines(
        store.spark, store.snapshot().location(TRAINING_SET)
    )
