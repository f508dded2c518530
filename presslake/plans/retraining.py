"""Retraining pipeline: label and balance headlines, train and save a model, and score articles."""

from __future__ import annotations

from presslake.operators.sampling import DEFAULT_SEED
from presslake.operators.staging import stage
from presslake.plans.stages import run_stage
from presslake.sentiment import training_set
from presslake.sentiment.lexicon import Lexicon
from presslake.sentiment.model import MODEL_TABLE, SentimentModel
from presslake.sentiment.scoring import export_scores, select_headlines
from presslake.sentiment.training import train_model
from presslake.sinks.store import TableStore
from presslake.sources.inputs import fingerprint, open_input


def retrain_and_score(
    store: TableStore,
    headlines_path: str,
    lexicon_path: str,
    articles_path: str,
    *,
    per_class: int = training_set.ROWS_PER_CLASS,
    seed: int = DEFAULT_SEED,
    line_breaks: bool = True,
) -> None:
    """Write the training set, the model with its metrics, and the score files to the store.

    Articles are never used for training. A stage runs only if its inputs have changed since it
    last completed, so new articles are scored without retraining.
    """
    spark = store.spark

    def label() -> None:
        headlines = open_input(
            spark, headlines_path, "raw_headlines", line_breaks=line_breaks
        )
        lexicon = Lexicon(open_input(spark, lexicon_path, "lexicon"))
        training_set.build_training_set(
            store, headlines, lexicon, per_class=per_class, seed=seed
        )

    def train() -> None:
        # Training reads its input several times, which is cheaper from Parquet than from CSV.
        train_model(
            store,
            stage(training_set.read_training_set(store), "training-set"),
            seed=seed,
        )

    def score() -> None:
        headlines = select_headlines(open_input(spark, articles_path, "articles"))
        export_scores(store, headlines, SentimentModel.load(spark, store.path))

    run_stage(
        store, label, fingerprint(spark, headlines_path, lexicon_path), per_class, seed
    )
    run_stage(store, train, store.snapshot().revision(training_set.TRAINING_SET))
    model_revision = store.snapshot().revision(MODEL_TABLE)
    run_stage(store, score, model_revision, fingerprint(spark, articles_path))
