"""Warehouse table schemas and the job that creates the tables."""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from presslake.filesystem import Folder
from presslake.functions.keywords import SUBJECT_IDS
from presslake.operators.sizing import create_local_df
from presslake.sinks.partitioning import Partitioning
from presslake.sinks.store import Snapshot, TableStore, Transaction
from presslake.sources.inputs import open_input

FIRST_FACT_ID = 1000

# A child row's key is fact_id + ordinal / 1000, which allows 999 rows per article in each table.
MAX_CHILDREN = 999

_CHILD_KEY = "table_id DECIMAL(18,3) NOT NULL, fact_id BIGINT NOT NULL"
_SUBJECT = "subject_id INT, subject_rank INT, major_subject BOOLEAN"
_NAME = "first_name STRING, middle STRING, last_name STRING, qualifier STRING"

TABLES = {
    "article_ids": "fact_id BIGINT NOT NULL, article_id STRING NOT NULL",
    "facts": """fact_id BIGINT NOT NULL, publication_date DATE, word_count BIGINT,
        total_keywords INT, total_authors INT, words_in_headline INT, in_print BOOLEAN,
        print_page FLOAT, print_section STRING,
        article_type_id BIGINT, news_desk_id BIGINT, section_name_id BIGINT""",
    "authors": f"{_CHILD_KEY}, author_role STRING, role_rank INT, {_NAME}",
    "subject_people": f"{_CHILD_KEY}, {_SUBJECT}, {_NAME}",
    "subject_others": f"{_CHILD_KEY}, {_SUBJECT}, subject STRING",
    "dim_article_types": "article_type_id BIGINT NOT NULL, article_type STRING NOT NULL",
    "dim_news_desks": "news_desk_id BIGINT NOT NULL, news_desk STRING NOT NULL",
    "dim_section_names": "section_name_id BIGINT NOT NULL, section_name STRING NOT NULL",
    "dim_subject_ids": "subject_id INT NOT NULL, subject_name STRING NOT NULL",
}

# Tables outside the snowflake schema: the scorer's input and the records rejected during a load.
SIDE_TABLES = {
    "article_text": """article_id STRING NOT NULL, headline STRING, abstract STRING,
        lead_paragraph STRING, web_url STRING""",
    "quarantine": """response_id BIGINT, position INT, article_id STRING,
        reason STRING NOT NULL, payload STRING""",
}

DIMENSIONS = tuple(name for name in TABLES if name.startswith("dim_"))

# Daily partitions would create 10,000 directories. Yearly ones sorted by date prune just as well.
PARTITIONINGS = {
    "facts": Partitioning(
        "publication_year", "year(publication_date)", "publication_date"
    ),
    "subject_others": Partitioning("subject_id", "subject_id", few=True),
}

# For tables that are updated by fact_id: recent facts, which change most, share a partition.
FACT_RANGES = Partitioning("fact_range", "fact_id div 10000000")


class NameLists(NamedTuple):
    """The three controlled vocabularies, each with an ID column and a name column."""

    article_types: DataFrame
    news_desks: DataFrame
    section_names: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, path: str) -> NameLists:
        """Read each list from ``<list>.csv`` (with header), falling back to ``<list>.parquet``."""
        folder = Folder(spark, path)

        def read_vocabulary(name: str) -> DataFrame:
            filename = (
                f"{name}.csv" if folder.exists(f"{name}.csv") else f"{name}.parquet"
            )
            return open_input(spark, f"{folder.path}/{filename}", name)

        return cls(*map(read_vocabulary, cls._fields))

    @classmethod
    def from_warehouse(cls, warehouse: Snapshot) -> NameLists:
        """Read the vocabularies from the dimension tables."""
        return cls(*(warehouse.read(f"dim_{name}") for name in cls._fields))


def create_empty_table(tx: Transaction, table: str) -> None:
    """Create an empty warehouse table, replacing it if it exists."""
    tx.create(table, (TABLES | SIDE_TABLES)[table], PARTITIONINGS.get(table))


def create_warehouse(store: TableStore, lists: NameLists) -> None:
    """Create or replace all tables, populating the dimensions and leaving the rest empty.

    Also clears the metadata that jobs recorded about the previous table contents.
    """
    subject_rows = [(subject_id, kind) for kind, subject_id in SUBJECT_IDS.items()]
    with store.transaction() as tx:
        tx.notes.clear()
        for table in TABLES | SIDE_TABLES:
            create_empty_table(tx, table)
        for name, vocabulary_df in lists._asdict().items():
            tx.append(f"dim_{name}", vocabulary_df)
        tx.append(
            "dim_subject_ids",
            create_local_df(store.spark, subject_rows, TABLES["dim_subject_ids"]),
        )


def list_dimension_rows(warehouse: Snapshot) -> DataFrame:
    """Union all four dimensions into one DataFrame of ``table_name``, ``id`` and ``name``."""
    dimension_dfs = (
        warehouse.read(table)
        .toDF("id", "name")
        .selectExpr(f"'{table}' AS table_name", "bigint(id) AS id", "name")
        for table in DIMENSIONS
    )
    return reduce(DataFrame.union, dimension_dfs)
