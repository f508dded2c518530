"""Warehouse jobs and audits over a dataset folder.

Jobs that write tables use a temporary warehouse in the shared scratch folder and return the rows
read back from it. The CLI runs the same jobs against a persistent warehouse.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from presslake.operators.quality import UniqueKey, build_uniqueness_report
from presslake.sinks.catalog import copy_to_catalog
from presslake.sinks.store import TableStore, create_temp_store
from presslake.sources.dataset import read_table, read_tables
from presslake.sources.keyed_json import TEXT_FIELDS
from presslake.warehouse import collection, load, profiling, schema, scores, tables
from presslake.warehouse.schema import NameLists

# Columns that look like keys but are not necessarily unique.
CANDIDATE_KEYS = {
    "articles": ("article_id", "web_url"),
    "article_ids": ("fact_id", "article_id"),
    "headline_scores": ("entry_id", "article_id"),
    "search_pages": ("response_id",),
}

_FIRST_LOAD_FILTER = "fetched_at < TIMESTAMP_NTZ '2024-03-08 00:00'"


def create_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the warehouse and list the rows of its four dimension tables."""
    return schema.list_dimension_rows(
        _create_temp_warehouse(spark, data_dir).snapshot()
    )


def load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all pages into an empty warehouse and count each article's stored child rows."""
    store = _create_temp_warehouse(spark, data_dir)
    load.load_pages(store, _read_pages(spark, data_dir))
    return load.article_overview(store.snapshot().read)


def load_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the whole archive into an empty warehouse and count each article's child rows."""
    store = _create_temp_warehouse(spark, data_dir)
    load.load_archive(store, read_table(spark, data_dir, "articles"))
    return load.article_overview(store.snapshot().read)


def load_new_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the existing id register, load the pages incrementally and flag the new rows."""
    store = _create_temp_warehouse(spark, data_dir)
    load.import_register(store, read_table(spark, data_dir, "article_ids"))
    loaded = load.load_pages(store, _read_pages(spark, data_dir)).select(
        "fact_id", "response_id"
    )
    return (
        store.read("article_ids")
        .join(loaded, "fact_id", "left")
        .selectExpr(
            "fact_id", "article_id", "response_id IS NOT NULL AS is_new", "response_id"
        )
    )


def publish_warehouse(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Load the pages in two batches, publish after each, and list the articles from the catalog."""
    store = _create_temp_warehouse(spark, data_dir)
    pages = _read_pages(spark, data_dir)
    if namespace is None:
        namespace = f"press_{uuid.uuid4().hex}"
        spark.sql(
            f"CREATE NAMESPACE {namespace} LOCATION :at",
            {"at": f"{store.path}/{namespace}"},
        )
    for batch in (
        pages.filter(_FIRST_LOAD_FILTER),
        pages.filter(f"({_FIRST_LOAD_FILTER}) IS NOT TRUE"),
    ):
        load.load_pages(store, batch)
        copy_to_catalog(store.snapshot(), namespace, tables=schema.TABLES)

    def read_catalog_table(table: str) -> DataFrame:
        return spark.table(f"{namespace}.{table}")

    overview = load.article_overview(
        read_catalog_table, ("publication_date", "news_desk_id")
    )
    joined = overview.join(read_catalog_table("dim_news_desks"), "news_desk_id", "left")
    return joined.select(
        *(name.replace("news_desk_id", "news_desk") for name in overview.columns)
    )


def load_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all pages and return the quarantined records with their rejection reasons."""
    store = _create_temp_warehouse(spark, data_dir)
    load.load_pages(store, _read_pages(spark, data_dir))
    return store.read("quarantine").drop("payload")


def load_article_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a dense, stable surrogate key to each distinct article in the pages."""
    return load.build_article_register(_read_pages(spark, data_dir))


def load_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table from the pages: counts, date, print placement and dimension ids."""
    documents = load.build_keyed_documents(
        _read_pages(spark, data_dir), tables.FACT_SOURCE_FIELDS
    )
    return tables.facts(documents, NameLists.from_folder(spark, data_dir))


def load_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the authors table from the pages, with one row per byline entry."""
    return tables.authors(
        load.build_keyed_documents(_read_pages(spark, data_dir), ["byline"])
    )


def load_subject_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table of person keywords from the pages, with names split into parts."""
    return tables.subject_people(
        load.build_keyed_documents(_read_pages(spark, data_dir), ["keywords"])
    )


def load_subject_others(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the table of organizations, places and topics partitioned by kind, and read it back."""
    documents = load.build_keyed_documents(_read_pages(spark, data_dir), ["keywords"])
    return _round_trip_table(spark, "subject_others", tables.subject_others(documents))


def load_article_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the article text table used for scoring, and read it back."""
    documents = load.deduplicate_hits(_read_pages(spark, data_dir), TEXT_FIELDS)
    return _round_trip_table(spark, "article_text", tables.article_text(documents))


def merge_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the registered facts, merge the score entries into them and read them back."""
    store = create_temp_store(spark, "warehouse")
    scores.store_registered_facts(
        store, *read_tables(spark, data_dir, "article_ids", "articles")
    )
    scores.merge_scores(store, read_table(spark, data_dir, "headline_scores"))
    return store.read("facts")


def score_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unscored facts, unknown articles and conflicting scores."""
    return scores.reconcile(
        *read_tables(spark, data_dir, "article_ids", "headline_scores")
    )


def duplicate_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each candidate key column for duplicates."""
    dfs = {table: read_table(spark, data_dir, table) for table in CANDIDATE_KEYS}
    keys = (
        UniqueKey(t, column, dfs[t])
        for t, columns in CANDIDATE_KEYS.items()
        for column in columns
    )
    return build_uniqueness_report(keys).drop("null_keys")


def schema_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the articles that violate the declared type and length constraints."""
    return profiling.schema_violations(read_table(spark, data_dir, "articles"))


def standardize_vocabularies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each distinct desk, section and type to the closest controlled vocabulary term."""
    articles = read_table(spark, data_dir, "articles")
    return profiling.profile_vocabulary_matches(
        articles, NameLists.from_folder(spark, data_dir)
    )


def clean_print_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct print page value into a page number."""
    return profiling.profile_print_pages(read_table(spark, data_dir, "articles"))


def split_person_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each person keyword into first name, middle name, last name and qualifier."""
    return profiling.profile_person_names(read_table(spark, data_dir, "articles"))


def page_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which saved responses are usable and which pages must be refetched."""
    return collection.audit_pages(_read_pages(spark, data_dir))


def collection_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hits and new articles returned for each requested state."""
    return collection.count_hits_per_state(_read_pages(spark, data_dir))


def state_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the articles shared between pairs of requested states."""
    return collection.compute_state_overlap(_read_pages(spark, data_dir))


def revised_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the articles whose later hits differ from the first hit, which a load keeps."""
    return collection.revised_articles(_read_pages(spark, data_dir))


def _read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "search_pages")


def _create_temp_warehouse(spark: SparkSession, data_dir: str) -> TableStore:
    store = create_temp_store(spark, "warehouse")
    schema.create_warehouse(store, NameLists.from_folder(spark, data_dir))
    return store


def _round_trip_table(spark: SparkSession, table: str, df: DataFrame) -> DataFrame:
    """Write one table with its declared schema and partitioning, and read it back."""
    store = create_temp_store(spark, table)
    with store.transaction() as tx:
        schema.create_empty_table(tx, table)
        tx.append(table, df)
    return store.read(table)
