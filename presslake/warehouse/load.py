"""Incremental loads of saved search pages and archive documents into the warehouse."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presslake.operators.numbering import number_rows
from presslake.operators.quality import UniqueKey, require_unique_keys
from presslake.operators.ranking import first_per_key
from presslake.operators.skew import prefilter_by_batch_keys
from presslake.operators.staging import stage
from presslake.sinks.store import Snapshot, TableStore, Transaction
from presslake.sources.pages import HIT_ORDER, explode_hits, parse_pages, read_hits
from presslake.warehouse import tables
from presslake.warehouse.schema import FIRST_FACT_ID, NameLists

# The primary key column of each of the five keyed tables.
PRIMARY_KEYS = {
    "article_ids": "article_id",
    "facts": "fact_id",
    "authors": "table_id",
    "subject_people": "table_id",
    "subject_others": "table_id",
}


def load_pages(store: TableStore, pages: DataFrame) -> DataFrame:
    """Atomically append new articles to all warehouse tables.

    New articles get sequential ids in first-hit order, continuing from the id register. Existing
    articles are skipped, so the load is idempotent, and ids are only allocated when their rows
    are committed. Invalid records go to ``quarantine``. Returns the loaded documents without
    their long text fields.
    """
    with store.transaction() as tx:
        return append_pages(tx, pages)


def append_pages(tx: Transaction, pages: DataFrame) -> DataFrame:
    """Load pages like :func:`load_pages`, but within an existing transaction."""
    parsed = parse_pages(pages.select("response_id", "body"), tables.ALL_SOURCE_FIELDS)
    # Process rejects and articles in a single pass over the bodies. Each reject gets its own
    # deduplication key, which contains a slash so it cannot collide with an article id.
    incoming = classify_hits(parsed, tables.ALL_SOURCE_FIELDS).selectExpr(
        "*", "coalesce(article_id, concat_ws('/', '', response_id, position)) AS item"
    )
    registered_ids = tx.read("article_ids").selectExpr("article_id AS item")
    existing = prefilter_by_batch_keys(registered_ids, incoming, "item")
    new_rows = first_per_key(incoming, "item", HIT_ORDER).join(existing, "item", "anti")
    staged = stage(new_rows.drop("item"), "unseen")
    _append_rejects(tx, staged.filter("reason IS NOT NULL"))
    documents = staged.filter("reason IS NULL").drop("reason", "payload")
    return _append_documents(tx, documents, HIT_ORDER)


def load_archive(store: TableStore, articles: DataFrame) -> DataFrame:
    """Load archive rows like :func:`load_pages`, assigning keys by date and then article id.

    Rows do not distinguish a missing field from a null, so ``in_print`` requires both page and
    section to be non-null. A print page without a section is dropped, as it is for a hit that
    lacks that field.
    """
    documents = articles.selectExpr(
        "article_id",
        *tables.ALL_SOURCE_FIELDS,
        "print_page IS NOT NULL AND print_section IS NOT NULL AS in_print",
        "bigint(NULL) AS response_id",
        "int(NULL) AS position",
    )
    with store.transaction() as tx:
        existing = prefilter_by_batch_keys(
            tx.read("article_ids"), articles, "article_id"
        )
        new_docs = documents.join(existing, "article_id", "anti")
        return _append_documents(tx, new_docs, ("pub_date", "article_id"))


def import_register(store: TableStore, article_ids: DataFrame) -> None:
    """Import the ids assigned by a legacy system, so that later loads continue the sequence.

    Existing rows are skipped, and conflicting rows raise an error.
    """
    with store.transaction() as tx:
        existing = tx.read("article_ids")
        new_ids = article_ids.join(existing, existing.columns, "anti")
        all_ids = existing.unionByName(new_ids)
        require_unique_keys(
            UniqueKey("article_ids", column, all_ids) for column in all_ids.columns
        )
        tx.append("article_ids", new_ids)


def next_fact_id(snapshot: Snapshot, table: str) -> int:
    """Return the table's maximum ``fact_id`` plus one, or ``FIRST_FACT_ID`` if it is empty."""
    if not snapshot.has_files(table):
        return FIRST_FACT_ID
    next_id_expr = f"coalesce(max(fact_id) + 1, {FIRST_FACT_ID})"
    return snapshot.read(table).selectExpr(next_id_expr).first()[0]


def deduplicate_hits(pages: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return the first hit for each article, dropping later hits even if they were revised."""
    return first_per_key(read_hits(pages, fields), "article_id", HIT_ORDER)


def build_keyed_documents(pages: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Apply :func:`deduplicate_hits` and add the ``fact_id`` that an initial load would assign."""
    return number_rows(
        deduplicate_hits(pages, fields), HIT_ORDER, "fact_id", FIRST_FACT_ID
    )


def build_article_register(pages: DataFrame) -> DataFrame:
    """Return each article's ``fact_id``, first-hit response and position, and hit count."""
    distinct_hits = read_hits(pages).distinct()
    first_hits = first_per_key(
        distinct_hits, "article_id", HIT_ORDER, F.expr("count(*) AS hits")
    )
    numbered = number_rows(first_hits, HIT_ORDER, "fact_id", FIRST_FACT_ID)
    return numbered.select("fact_id", "article_id", *HIT_ORDER, "hits")


def classify_hits(parsed: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Explode parsed pages into hits, tagging invalid records with a ``reason`` and ``payload``.

    The payload is the raw body for a page without docs, or ``fields`` as JSON for a hit with no id.
    """
    hits = explode_hits(
        parsed, fields, "status", "IF(docs IS NULL, body, NULL) AS failed_body"
    )
    fields_json = f"to_json(struct({', '.join(fields)}))"
    # The position check prevents predicate pushdown, which would parse the bodies a second time.
    return hits.filter("position IS NOT NULL OR status != 'empty'").selectExpr(
        "* EXCEPT (status, failed_body)",
        """CASE WHEN position IS NULL THEN status
                WHEN article_id IS NULL THEN 'hit_without_id' END AS reason""",
        f"""CASE WHEN position IS NULL THEN failed_body
                 WHEN article_id IS NULL THEN {fields_json} END AS payload""",
    )


def article_overview(
    read_table: Callable[[str], DataFrame],
    fact_columns: Sequence[str] = ("publication_date",),
) -> DataFrame:
    """Return each article with its ``fact_columns`` and its row counts in the three child tables.

    ``read_table`` returns a warehouse table by name.
    """
    child_tables = {
        "author_rows": "authors",
        "people_rows": "subject_people",
        "other_rows": "subject_others",
    }
    child_dfs = (
        read_table(table).selectExpr("fact_id", f"'{name}' AS counts_as")
        for name, table in child_tables.items()
    )
    counts = (
        F.expr(f"int(count_if(counts_as = '{name}')) AS {name}")
        for name in child_tables
    )
    return (
        read_table("article_ids")
        .join(read_table("facts").select("fact_id", *fact_columns), "fact_id")
        .join(
            reduce(DataFrame.union, child_dfs).groupBy("fact_id").agg(*counts),
            "fact_id",
            "left",
        )
        .fillna(0, list(child_tables))
    )


def with_missing_columns(snapshot: Snapshot, facts: DataFrame) -> DataFrame:
    """Align new fact rows with the table's current schema by adding missing columns as nulls."""
    missing = (
        field for field in snapshot.schema("facts") if field.name not in facts.columns
    )
    return facts.withColumns(
        {field.name: F.lit(None).cast(field.dataType) for field in missing}
    )


def _append_documents(
    tx: Transaction, new_docs: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Assign fact ids, validate primary key uniqueness and queue the appends to all tables.

    The text table needs no ``fact_id``, so long text fields are dropped before the shuffle that
    assigns ids.
    """
    first_id = next_fact_id(tx, "article_ids")
    documents = number_rows(
        new_docs.drop(*tables.TEXT_ONLY_SOURCE_FIELDS), order_by, "fact_id", first_id
    )
    if documents.select("fact_id").isEmpty():
        return documents
    table_dfs = tables.build_fact_and_child_rows(
        documents, NameLists.from_warehouse(tx)
    ) | {
        "article_ids": documents.select("fact_id", "article_id"),
        "article_text": tables.article_text(new_docs),
        "quarantine": tables.find_overflow_children(documents),
    }
    table_dfs["facts"] = with_missing_columns(tx, table_dfs["facts"])
    require_unique_keys(
        _get_keys_to_validate(tx, table, table_dfs[table], first_id)
        for table in PRIMARY_KEYS
    )
    for table, new_rows in table_dfs.items():
        tx.append(table, new_rows)
    return documents


def _append_rejects(tx: Transaction, rejects: DataFrame) -> None:
    """Quarantine rejected records, skipping those already quarantined by an earlier load."""
    dedup_key = "concat_ws('/', response_id, position, reason) AS identity"
    existing = prefilter_by_batch_keys(
        tx.read("quarantine"), rejects, "response_id"
    ).selectExpr(dedup_key)
    incoming = rejects.selectExpr(dedup_key, *tx.schema("quarantine").names)
    tx.append(
        "quarantine", incoming.join(existing, "identity", "anti").drop("identity")
    )


def _get_keys_to_validate(
    tx: Transaction, table: str, new_rows: DataFrame, first_id: int
) -> UniqueKey:
    """Return the new keys together with the existing keys they could collide with.

    New numeric keys start at ``first_id``, so Parquet statistics prune nearly all existing files.
    """
    key_column = PRIMARY_KEYS[table]
    new_keys = new_rows.select(key_column)
    if not tx.has_files(table):
        return UniqueKey(table, key_column, new_keys)
    existing_keys = tx.read(table).select(key_column)
    if key_column == "article_id":
        existing_keys = prefilter_by_batch_keys(existing_keys, new_keys, key_column)
    else:
        existing_keys = existing_keys.filter(f"{key_column} >= {first_id}")
    return UniqueKey(table, key_column, new_keys.union(existing_keys))
