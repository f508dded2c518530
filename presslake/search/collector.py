"""Export each state's latest articles from the archive as page files for ingestion."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presslake.analytics.mentions import join_states
from presslake.functions.fields import publication_date
from presslake.functions.keywords import PLACES, distinct_subjects
from presslake.operators.sizing import broadcast_if_small
from presslake.operators.staging import stage
from presslake.search import fields
from presslake.search.paging import PAGE_SIZE, paginate
from presslake.sinks.store import TableStore
from presslake.sources.page_folders import read_page_folders, write_page_folders

PAGES_PER_STATE = 10
BEGIN_DATE = date(2000, 1, 1)

PAGE_FILES = "pages"
URI_PREFIX = "press://article/"

_PAGE_SCHEMA = """response STRUCT<
    docs: ARRAY<STRUCT<_id: STRING, pub_date: STRING>>, meta: STRUCT<hits: BIGINT>>"""


def collect_state_pages(
    store: TableStore,
    articles: DataFrame,
    states: DataFrame,
    source: str,
    begin_date: date = BEGIN_DATE,
    max_pages: int = PAGES_PER_STATE,
) -> None:
    """Overwrite the store's page files with the latest ``max_pages`` from ``source`` per state.

    Ranking uses only IDs and dates. Full documents are then joined in for the selected IDs.
    """
    predicate = fields.matches("source", source) & fields.between(
        "pub_date", begin_date, None
    )
    places = articles.filter(predicate).select(
        "article_id",
        fields.published().alias("day"),
        F.explode(distinct_subjects(PLACES)).alias("state_name"),
    )
    state_names = broadcast_if_small(
        states.selectExpr("upper(state_name) AS state_name")
    )
    mentions = places.join(state_names, "state_name", "semi")
    paginated = stage(
        paginate(mentions, "state_name", [F.desc("day"), "article_id"], max_pages),
        "kept",
    )

    uri = f"concat('{URI_PREFIX}', article_id)"
    document = f"struct({uri} AS _id, {uri} AS uri, * EXCEPT (article_id)) AS document"
    response = f"struct(docs, struct(hits, page_no * {PAGE_SIZE} AS offset) AS meta) AS response"
    page_bodies = (
        articles.filter(predicate)
        .selectExpr("article_id", document)
        .join(broadcast_if_small(paginated), "article_id")
        .groupBy("state_name", "page_no", "hits")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(position, document))).document AS docs"
            )
        )
        .selectExpr(
            "state_name",
            "page_no",
            f"to_json(struct('OK' AS status, {response})) AS body",
        )
    )
    with store.transaction() as tx:
        tx.export(PAGE_FILES, lambda path: write_page_folders(page_bodies, path))


def read_collected_articles(store: TableStore, states: DataFrame) -> DataFrame:
    """Read each state's articles from the store's page files, with page, position and date."""
    files = read_page_folders(store.spark, store.snapshot().location(PAGE_FILES))
    hits = files.withColumn("page", F.from_json("body", _PAGE_SCHEMA)).selectExpr(
        "state_name AS place",
        "page_no",
        "page.response.meta.hits",
        "posexplode_outer(page.response.docs) AS (position, doc)",
    )
    return join_states(hits, states).select(
        "state_name",
        "page_no",
        "position",
        F.expr(f"substring(doc._id, {len(URI_PREFIX) + 1}) AS article_id"),
        publication_date(F.col("doc.pub_date")).alias("publication_date"),
        "hits",
    )
