"""Update loaded articles to their latest versions while preserving their existing keys."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presslake.operators.quality import UniqueKey, require_unique_keys
from presslake.operators.ranking import first_per_key
from presslake.operators.sizing import broadcast_if_small
from presslake.operators.staging import stage, stage_with_metrics
from presslake.sentiment.model import SentimentModel
from presslake.sinks.store import Snapshot, TableStore
from presslake.sources.pages import HIT_ORDER, read_hits
from presslake.warehouse import tables
from presslake.warehouse.load import PRIMARY_KEYS, with_missing_columns
from presslake.warehouse.schema import NameLists
from presslake.warehouse.scores import SCORE_COLUMN


def apply_revisions(
    store: TableStore, pages: DataFrame, model: SentimentModel
) -> DataFrame:
    """Replace the rows of each existing article whose latest search hit yields different rows.

    Its headline is rescored and its stale child rows are deleted. Only the rows of revised
    articles are written. The update is atomic across all five tables, and a rerun is a no-op.
    Returns the ``fact_id`` of the revised articles.
    """
    reverse_order = [f"~{column}" for column in HIT_ORDER]
    latest_hits = first_per_key(
        read_hits(pages, tables.ALL_SOURCE_FIELDS), "article_id", reverse_order
    )
    with store.transaction() as tx:
        lists = NameLists.from_warehouse(tx)
        latest_df = stage(
            latest_hits.join(tx.read("article_ids"), "article_id"), "latest"
        )
        revised_ids, metrics = stage_with_metrics(
            _find_changed_articles(tx, latest_df, lists), "revised", n="count(*)"
        )
        if not metrics["n"]:
            return revised_ids

        revised_df = latest_df.join(revised_ids, "fact_id", "semi").withColumn(
            "main", F.col("headline.main")
        )
        documents = stage(model.score(revised_df, "main", rounded=True), "documents")
        updates = tables.build_article_rows(documents, lists)
        require_unique_keys(
            UniqueKey(t, PRIMARY_KEYS[t], updates[t])
            for t in updates
            if t in PRIMARY_KEYS
        )
        tx.add_column("facts", SCORE_COLUMN, "FLOAT")
        scores = documents.selectExpr("fact_id", f"float(score) AS {SCORE_COLUMN}")
        updates["facts"] = with_missing_columns(
            tx, updates["facts"].join(scores, "fact_id")
        )
        for table, new_rows in updates.items():
            tx.amend(table, _article_key(new_rows), new_rows, emptied=documents)
    return revised_ids


def _find_changed_articles(
    warehouse: Snapshot, documents: DataFrame, lists: NameLists
) -> DataFrame:
    """Find articles whose new and stored rows differ, shuffling all tables' row hashes together."""
    ids = broadcast_if_small(documents.select("fact_id", "article_id"))
    digests = []
    for table, new_rows in tables.build_article_rows(documents, lists).items():
        row_json = F.to_json(F.struct(F.lit(table).alias("table"), *new_rows.columns))
        for df in (new_rows, warehouse.read(table)):
            batch_df = df.join(ids, _article_key(new_rows))
            digest = F.unhex(F.sha2(row_json, 256)).alias("digest")
            digests.append(batch_df.select("fact_id", digest))
    digest_counts = (
        reduce(DataFrame.union, digests).groupBy("fact_id", "digest").count()
    )
    return digest_counts.filter("count = 1").select("fact_id").distinct()


def _article_key(df: DataFrame) -> str:
    return "fact_id" if "fact_id" in df.columns else "article_id"
