"""Labelling, training and scoring queries over a dataset directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from presslake.operators import sampling
from presslake.operators.sizing import repartition_small_input
from presslake.operators.staging import stage
from presslake.sentiment import (
    evaluation,
    graded,
    history,
    scoring,
    training,
    training_set,
    vocabulary,
)
from presslake.sentiment.lexicon import CLASSES, Lexicon, count_labels_per_year
from presslake.sentiment.model import SentimentModel
from presslake.sinks.store import create_temp_store
from presslake.sources.dataset import read_table


def build_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the raw headlines, write a balanced sample and flag the sampled rows."""
    headlines = read_table(spark, data_dir, "raw_headlines")
    lexicon = _read_lexicon(spark, data_dir)
    flagged = training_set.build_training_set(
        create_temp_store(spark, "training"), headlines, lexicon
    )
    return flagged.select("headline_id", "lexicon_score", "label", "sampled")


def lexicon_phrase_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the raw headlines, giving phrases precedence over individual words."""
    headlines = repartition_small_input(read_table(spark, data_dir, "raw_headlines"))
    scored = _read_lexicon(spark, data_dir).score_phrases(
        headlines, "headline_text", "headline_id"
    )
    return scored.select("headline_id", "lexicon_score", "matched_terms", "label")


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count headlines per year and lexicon label, including how many match no term."""
    return count_labels_per_year(_label_raw_headlines(spark, data_dir))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split headlines into train, validation and test sets with exact per-class sizes."""
    labelled = _read_labelled_headlines(spark, data_dir).select("headline_id", "label")
    return sampling.stratified_split(labelled, "headline_id", "label", CLASSES)


def build_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model's vocabulary from the labelled headlines."""
    return vocabulary.build_vocabulary(
        _read_labelled_headlines(spark, data_dir), "headline_text"
    )


def encode_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each article's headline as ten token ids, using the labelled headlines' vocabulary."""
    vocab_df = stage(build_vocabulary(spark, data_dir), "vocabulary")
    return vocabulary.encode(
        _read_headlines(spark, data_dir), "headline", vocab_df
    ).drop("headline")


def train_sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload a model, then score the headlines in all three splits."""
    return training.train_model(
        create_temp_store(spark, "model"), _read_labelled_headlines(spark, data_dir)
    )


def fit_token_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit token weights on all labelled headlines."""
    return training.fit_and_save(
        create_temp_store(spark, "model"), _read_labelled_headlines(spark, data_dir)
    )


def training_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training and validation loss and accuracy for each of 30 epochs."""
    return history.train_with_history(
        create_temp_store(spark, "model"), _read_labelled_headlines(spark, data_dir)
    )


def predict_lexicon_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual and predicted graded lexicon score for each raw headline."""
    return graded.predict_graded_scores(_label_raw_headlines(spark, data_dir))


def evaluate_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved model's confusion matrix, accuracy and loss on the labelled headlines."""
    labelled = repartition_small_input(_read_labelled_headlines(spark, data_dir))
    return evaluation.evaluate(
        _read_model(spark, data_dir).score(labelled, "headline_text")
    )


def model_lexicon_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between the saved model and the lexicon on the archive's headlines."""
    articles = read_table(spark, data_dir, "articles")
    model = _read_model(spark, data_dir)
    lexicon = _read_lexicon(spark, data_dir)
    return evaluation.lexicon_agreement(articles, model, lexicon)


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the saved model's vocabulary coverage of each year's headlines."""
    articles = read_table(spark, data_dir, "articles")
    return evaluation.vocabulary_coverage(articles, _read_model(spark, data_dir))


def score_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every article's headline, export the scores and read them back."""
    store = create_temp_store(spark, "scores")
    scoring.export_scores(
        store, _read_headlines(spark, data_dir), _read_model(spark, data_dir)
    )
    return scoring.read_exported_scores(store)


def rescore_stale_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh missing or stale scores and return each article's score and the action taken."""
    store = create_temp_store(spark, "scores")
    headlines = _read_headlines(spark, data_dir)
    scoring.bootstrap_scores(
        store, read_table(spark, data_dir, "headline_scores"), headlines
    )
    rescored = scoring.rescore_stale(store, headlines, _read_model(spark, data_dir))
    return (
        store.read(scoring.CURRENT_SCORES)
        .join(rescored.select("article_id", "action"), "article_id", "left")
        .selectExpr("article_id", "coalesce(action, 'kept') AS action", "score")
    )


def _read_lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    return Lexicon(read_table(spark, data_dir, "lexicon"))


def _read_model(spark: SparkSession, data_dir: str) -> SentimentModel:
    return SentimentModel(read_table(spark, data_dir, "model_weights"))


def _label_raw_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    headlines = read_table(spark, data_dir, "raw_headlines")
    return training_set.label_headlines(headlines, _read_lexicon(spark, data_dir))


def _read_labelled_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labelled_headlines")


def _read_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.select_headlines(read_table(spark, data_dir, "articles"))
