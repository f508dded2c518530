"""Language identification by error-correcting output codes (Dietterich and Bakiri, 1995).

Each language has a codeword, and each bit has a binary classifier over hashed byte n-grams that
separates the languages coded +1 from those coded -1. A text is assigned the language whose codeword
is nearest to the predicted bits, which tolerates a few bit errors. Decoding is loss-weighted
(Escalera, Pujol and Radeva, 2010): for each language, a bit is weighted by its accuracy on that
language's training examples.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from itertools import groupby, product
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from presslake.llm.corpus import VALID_TEXT, unwrap_row, wrap_row
from presslake.operators.sizing import (
    collect_bounded,
    create_local_df,
    repartition_small_input,
)
from presslake.operators.staging import drop_staged, stage_with_metrics

UNDETERMINED = "und"
EXAMPLES_PER_LANGUAGE = 5_000
MAX_LANGUAGES = 256
AMBIGUITY_THRESHOLD = 0.1

_BUCKET_BITS = 17
_MAX_NGRAM_LENGTH = 5
_BYTES_AT_ONCE = 1 << 16
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Translation table that maps every non-letter ASCII byte to a space.
_LETTERS_ONLY = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))
# Weight of the uniform distribution added to the n-gram frequencies to handle unseen n-grams.
_SMOOTHING = 0.1
# Pseudo-count of zero-weight n-grams added to each text, which lowers confidence on short texts.
_NEUTRAL_NGRAMS = 20
_MAX_EXHAUSTIVE_LANGUAGES = 6
_CODE_DRAWS = 200
# NumPy gathers rows of these widths with a fixed-size copy, much faster than intermediate widths.
_FAST_WIDTHS = (0, 1, 2, 4, 8)

_PREDICTION_TYPE = pa.struct(
    {
        "lang_pred": pa.string(),
        "score": pa.float64(),
        "ambiguous": pa.bool_(),
        "blank": pa.bool_(),
    }
)


@dataclass(frozen=True)
class LanguageModel:
    """A trained language identification model.

    ``code`` and ``reliability`` have one row per language, and ``weights`` one per n-gram bucket.
    All three have one column per bit. There are at most 80 bits, which keeps a model under 42 MB.
    """

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    def decode(self, margins: np.ndarray) -> tuple[str, float]:
        """Return the nearest codeword's language and its relative distance gap to the runner-up."""
        if len(self.languages) < 2:
            return (self.languages[0], 1.0) if self.languages else (UNDETERMINED, 0.0)
        distances = (self.reliability * np.exp(-self.code * margins)).sum(axis=1)
        nearest, runner_up = np.argsort(distances, kind="stable")[:2]
        return self.languages[nearest], float(
            1 - distances[nearest] / distances[runner_up]
        )


def train(
    docs: DataFrame, examples_per_language: int = EXAMPLES_PER_LANGUAGE
) -> LanguageModel:
    """Train a model on ``text`` and ``lang``, ignoring rows with no label or no letters.

    Languages with more than ``examples_per_language`` rows are downsampled by row hash to about
    that many. N-grams are counted in Spark, and only the aggregates are collected. Each bit uses a
    naive Bayes classifier that weights all languages within a class equally. With no examples, the
    model has no languages. Raises an error if there are more than :data:`MAX_LANGUAGES` labels.
    """
    languages, sample = _sample_examples(docs, examples_per_language)
    usable_labels_sql = "collect_set(IF(has_letter, label, NULL))"
    staged, metrics = stage_with_metrics(sample, "examples", learned=usable_labels_sql)
    examples = staged.where("has_letter").drop("has_letter")
    learned = sorted(metrics["learned"])
    code = build_codewords(len(learned))
    weights = _compute_bit_weights(_count_ngrams(examples, learned), code)
    bit_accuracy = _compute_positive_rates(examples, weights, learned)
    bit_accuracy = np.where(code > 0, bit_accuracy, 1 - bit_accuracy)
    drop_staged(staged)
    reliability = bit_accuracy / bit_accuracy.sum(axis=1, keepdims=True)
    return LanguageModel(
        [languages[label] for label in learned], code, weights, reliability
    )


def predict_language(
    docs: DataFrame, model: LanguageModel, ambiguous_below: float = AMBIGUITY_THRESHOLD
) -> DataFrame:
    """Add ``lang_pred``, a ``score`` from 0 to 1, and an ``ambiguous`` flag to every row.

    Predictions use the full text and no other column. If two codewords tie, the score is 0 and the
    language that sorts first is chosen. A text that is null or has no letters is labelled ``und``
    with score 0 and is not ambiguous; the same applies to every text if the model has no languages.
    Duplicate rows and rows with a null id are processed normally. Existing columns with the same
    names as the output columns are overwritten.
    """
    predictions = _with_predictions(docs, model, ambiguous_below)
    return unwrap_row(predictions, "lang_pred", "score", "ambiguous")


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    wanted: Collection[str] | None = None,
    ambiguous_below: float = AMBIGUITY_THRESHOLD,
) -> DataFrame:
    """Keep unambiguous rows that contain a letter, restricted to the ``wanted`` languages if given.

    A null ``lang`` is filled with the prediction; all other values are unchanged.
    """
    filtered = _with_predictions(docs, model, ambiguous_below).where(
        "NOT blank AND NOT ambiguous"
    )
    if wanted is not None:
        filtered = filtered.where(F.col("lang_pred").isin(list(wanted)))
    return unwrap_row(
        filtered.selectExpr("row", "coalesce(string(row.lang), lang_pred) AS lang"),
        "lang",
    )


def build_codewords(n_languages: int) -> np.ndarray:
    """Build the code matrix, with one row of +1 and -1 per language.

    Uses an exhaustive code for a few languages, and a well-separated balanced random code otherwise.
    """
    if n_languages < 2:
        return np.ones((n_languages, 0))
    if n_languages <= _MAX_EXHAUSTIVE_LANGUAGES:
        splits = [(1, *signs) for signs in product((1, -1), repeat=n_languages - 1)]
        return np.array(splits[1:], float).T
    n_bits = math.ceil(10 * math.log2(n_languages))
    balanced_code = np.tile(np.resize([1.0, -1.0], (n_languages, 1)), n_bits)
    rng = np.random.default_rng(0)
    candidates = (rng.permuted(balanced_code, axis=0) for _ in range(_CODE_DRAWS))
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(n_languages, 1)].max(),
    )


def _sample_examples(
    docs: DataFrame, examples_per_language: int
) -> tuple[list[str], DataFrame]:
    """Return the sorted languages and a stratified sample of texts labelled by language index.

    The caller is responsible for filtering on ``has_letter``: filtering here would decode every
    text, not just the sampled ones.
    """
    labelled = docs.where("lang IS NOT NULL").selectExpr(
        "doc_id", "text", "string(lang) AS lang"
    )
    counts = sorted(
        collect_bounded(labelled.groupBy("lang").count(), MAX_LANGUAGES, "languages")
    )
    rates = [
        (lang, label, examples_per_language / n)
        for label, (lang, n) in enumerate(counts)
    ]
    rates_df = create_local_df(
        docs.sparkSession, rates, "lang STRING, label INT, rate DOUBLE"
    )
    sample = (
        repartition_small_input(labelled)
        .join(F.broadcast(rates_df), "lang")
        .where("shiftrightunsigned(xxhash64(doc_id, text), 11) < rate * pow(2, 53)")
        .selectExpr("label", f"{VALID_TEXT} AS text")
    )
    has_letter = F.col("text").rlike(r"\p{L}")
    return [lang for lang, _ in counts], sample.withColumn("has_letter", has_letter)


def _count_ngrams(examples: DataFrame, learned: list[int]) -> np.ndarray:
    """Count n-grams per label in ``learned`` and hash bucket, one label at a time in each task."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["label"].to_pylist(), batch["text"])
        )
        for label, group in groupby(rows, itemgetter(0)):
            counts = np.zeros(1 << _BUCKET_BITS, np.int64)
            for _, text in group:
                for buckets in _iter_ngram_buckets(text.as_py()):
                    np.add.at(counts, buckets, 1)
            nonzero = np.flatnonzero(counts).astype(np.int32)
            labels = np.full_like(nonzero, label)
            yield pa.record_batch(
                {"label": labels, "bucket": nonzero, "n": counts[nonzero]}
            )

    sorted_examples = examples.sortWithinPartitions("label")
    partial_counts = sorted_examples.mapInArrow(
        count_partition, "label INT, bucket INT, n BIGINT"
    )
    return _collect_matrix(
        partial_counts.groupBy("label", "bucket").sum("n"), learned, 1 << _BUCKET_BITS
    )


def _compute_bit_weights(counts: np.ndarray, code: np.ndarray) -> np.ndarray:
    """Compute the log odds of the positive versus the negative class for each bucket and bit."""
    frequencies = (
        counts / counts.sum(axis=1, keepdims=True) + _SMOOTHING / counts.shape[1]
    )
    positive, negative = (
        frequencies.T @ (mask / mask.sum(axis=0)) for mask in (code > 0, code < 0)
    )
    return np.log(positive / negative).astype(np.float32)


def _compute_positive_rates(
    examples: DataFrame, weights: np.ndarray, learned: list[int]
) -> np.ndarray:
    """Compute each bit's positive prediction rate per label, smoothed to avoid exactly 0 or 1."""
    weights_bc = examples.sparkSession.sparkContext.broadcast(_pad_weights(weights))
    n_bits = weights.shape[1]

    @F.arrow_udf("ARRAY<BOOLEAN>")
    def predict_bits(texts: pa.Array) -> pa.Array:
        signs = [
            (_compute_margins(text.as_py(), weights_bc.value, n_bits) > 0).tolist()
            for text in texts
        ]
        return pa.array(signs, pa.list_(pa.bool_()))

    exploded = examples.select(
        "label", F.posexplode(predict_bits("text")).alias("bit", "plus")
    )
    rates = exploded.groupBy("label", "bit").agg(
        F.expr("(count_if(plus) + 0.5) / (count(*) + 1D)")
    )
    return _collect_matrix(rates, learned, n_bits)


def _collect_matrix(
    entries: DataFrame, learned: list[int], n_columns: int
) -> np.ndarray:
    """Collect (label, column, value) rows into a dense matrix, one row per label in ``learned``."""
    labels, columns, values = (
        column.to_numpy() for column in entries.toArrow().columns
    )
    matrix = np.zeros((len(learned), n_columns))
    matrix[np.searchsorted(learned, labels), columns] = values
    return matrix


def _with_predictions(
    docs: DataFrame, model: LanguageModel, ambiguous_below: float
) -> DataFrame:
    prediction = _prediction_column(docs.sparkSession, model, ambiguous_below).alias(
        "verdict"
    )
    return wrap_row(repartition_small_input(docs), prediction).select(
        "row", "verdict.*"
    )


def _prediction_column(
    spark: SparkSession, model: LanguageModel, ambiguous_below: float
) -> Column:
    model_bc = spark.sparkContext.broadcast(
        vars(model) | {"weights": _pad_weights(model.weights)}
    )

    @F.arrow_udf(from_arrow_type(_PREDICTION_TYPE))
    def predict_batch(texts: pa.Array) -> pa.Array:
        local_model = LanguageModel(**model_bc.value)

        def predict_text(text: str) -> tuple:
            if not any(map(str.isalpha, text)):
                return UNDETERMINED, 0.0, False, True
            language, score = local_model.decode(
                _compute_margins(text, local_model.weights, local_model.code.shape[1])
            )
            return (
                language,
                score,
                len(local_model.languages) > 1 and score < ambiguous_below,
                False,
            )

        return pa.array(
            [predict_text(text.as_py()) for text in texts], _PREDICTION_TYPE
        )

    # Mark the UDF nondeterministic so Spark does not evaluate it again for a filter on its result.
    return predict_batch.asNondeterministic()(F.expr(VALID_TEXT))


def _pad_weights(weights: np.ndarray) -> np.ndarray:
    """Pad the weights with zero columns up to the next width in ``_FAST_WIDTHS``, if any."""
    n_bits = weights.shape[1]
    padding = next((width - n_bits for width in _FAST_WIDTHS if width >= n_bits), 0)
    return np.pad(weights, ((0, 0), (0, padding))) if padding else weights


def _compute_margins(text: str, weights: np.ndarray, bits: int) -> np.ndarray:
    """Compute each bit classifier's margin: the mean log odds of the text's n-grams.

    Only the first ``bits`` columns are used, so the weights may be padded by :func:`_pad_weights`.
    """
    total, n_ngrams = np.zeros(bits), _NEUTRAL_NGRAMS
    for buckets in _iter_ngram_buckets(text):
        total += _column_sums(weights.take(buckets, axis=0)[:, :bits])
        n_ngrams += len(buckets)
    return total / n_ngrams


def _column_sums(rows: np.ndarray) -> np.ndarray:
    return np.ones(len(rows), np.float32) @ rows


def _iter_ngram_buckets(text: str) -> Iterator[np.ndarray]:
    """Yield, in chunks, the hash buckets of the normalized text's n-grams of two or more bytes."""
    normalized = text.lower().encode().translate(_LETTERS_ONLY)
    while b"  " in normalized:
        normalized = normalized.replace(b"  ", b" ")
    data = np.frombuffer(b" " + normalized.strip() + b" ", np.uint8)
    for start in range(0, len(data), _BYTES_AT_ONCE):
        window = data[start : start + _BYTES_AT_ONCE + _MAX_NGRAM_LENGTH].astype(
            np.uint32
        )
        hashes, buckets = window * _HASH_MULTIPLIER, []
        for offset in range(1, _MAX_NGRAM_LENGTH):
            hashes = (hashes[:-1] ^ window[offset:]) * _HASH_MULTIPLIER
            buckets.append(hashes[:_BYTES_AT_ONCE])
        # Rebinding the name frees the intermediate arrays before the caller gathers the weights.
        buckets = np.concatenate(buckets) >> (32 - _BUCKET_BITS)
        yield buckets
