"""Streaming ingestion of pages into a single table or the warehouse, with stable surrogate keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from presslake.operators.numbering import number_rows
from presslake.operators.ranking import first_per_key
from presslake.operators.sizing import broadcast_if_small
from presslake.operators.staging import stage
from presslake.sinks.store import TableStore, Transaction
from presslake.sources.pages import HIT_ORDER, parse_pages
from presslake.streaming import runner
from presslake.streaming.responses import register_new_responses
from presslake.warehouse.load import (
    PRIMARY_KEYS,
    append_pages,
    classify_hits,
    next_fact_id,
)
from presslake.warehouse.schema import FACT_RANGES, SIDE_TABLES

ARTICLES = "streamed_articles"
QUARANTINE = "streamed_quarantine"
_RESPONSE_LOG = "loaded_responses"

_SCHEMA = """article_id STRING NOT NULL, fact_id BIGINT NOT NULL, response_id BIGINT NOT NULL,
    position INT NOT NULL, headline STRING, word_count BIGINT, hits BIGINT NOT NULL"""
_FIELDS = ("headline", "word_count")


def load_warehouse_stream(
    pages: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Load each micro-batch into the warehouse, keeping the first copy of an article to arrive."""
    append_tables = [*PRIMARY_KEYS, *SIDE_TABLES]
    return runner.start(
        pages, store, "pages", append_pages, every, appends_to=append_tables
    )


def load_page_stream(
    pages: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Start a stream that maintains each article's first hit and hit count.

    A late-arriving hit that sorts before the stored one replaces it, but keeps its ``fact_id``.
    """
    with store.transaction() as tx:
        tx.ensure(ARTICLES, _SCHEMA, FACT_RANGES)
        tx.ensure(QUARANTINE, SIDE_TABLES["quarantine"])
    append_tables = [ARTICLES, _RESPONSE_LOG, QUARANTINE]
    return runner.start(
        pages, store, ARTICLES, apply_pages, every, appends_to=append_tables
    )


def apply_pages(tx: Transaction, pages: DataFrame) -> None:
    """Upsert one micro-batch of pages: insert new articles and update existing ones."""
    parsed = parse_pages(pages.select("response_id", "fetched_at", "body"), _FIELDS)
    responses = parsed.withColumn("body", F.expr("IF(docs IS NULL, body, NULL)"))
    new_responses = register_new_responses(tx, _RESPONSE_LOG, responses)
    if new_responses is None:
        return
    rows = classify_hits(new_responses, _FIELDS)
    tx.append(
        QUARANTINE,
        rows.filter("reason IS NOT NULL").select(*tx.schema(QUARANTINE).names),
    )

    hits = rows.filter("reason IS NULL").selectExpr(
        "article_id",
        "bigint(NULL) AS fact_id",
        *HIT_ORDER,
        "headline.main AS headline",
        "word_count",
        "1L AS hits",
    )
    articles = _deduplicate_articles(hits)
    if has_existing := tx.has_files(ARTICLES):
        incoming = stage(articles, "articles")
        incoming_ids = broadcast_if_small(incoming.select("article_id"))
        existing = tx.read(ARTICLES).join(incoming_ids, "article_id", "semi")
        articles = _deduplicate_articles(incoming.unionByName(existing))

    # New articles sort first, so they get the next ids without gaps.
    flagged = articles.selectExpr("*", "fact_id IS NOT NULL AS known")
    numbered = number_rows(
        flagged, ("known", *HIT_ORDER), "next_id", next_fact_id(tx, ARTICLES)
    )
    keyed = numbered.withColumn("fact_id", F.coalesce("fact_id", "next_id"))
    tx.append(ARTICLES, keyed.filter("NOT known").drop("known", "next_id"))
    if has_existing:
        tx.amend(ARTICLES, "fact_id", keyed.filter("known").drop("known", "next_id"))


def _deduplicate_articles(df: DataFrame) -> DataFrame:
    """Return the first row per article, with the total hit count and any existing ``fact_id``."""
    aggs = (F.expr("sum(hits) AS all_hits"), F.expr("max(fact_id) AS given_id"))
    return first_per_key(df, "article_id", HIT_ORDER, *aggs).selectExpr(
        "* EXCEPT (hits, fact_id, all_hits, given_id)",
        "all_hits AS hits",
        "given_id AS fact_id",
    )
