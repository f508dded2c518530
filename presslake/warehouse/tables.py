"""Build the rows of each warehouse table from documents that already have a ``fact_id``.

Child records are nested in arrays, so they are sorted and keyed within the document's row. None of
these functions shuffles the documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presslake.functions import fields
from presslake.functions.keywords import (
    OTHER_KINDS,
    PERSONS,
    SUBJECT_IDS,
    kinds_to_sql_list,
)
from presslake.functions.names import parse_person_name
from presslake.functions.text import space_separated_pieces
from presslake.operators.standardize import ControlledVocabulary, common_spellings
from presslake.sources.keyed_json import TEXT_FIELDS
from presslake.warehouse.schema import MAX_CHILDREN, NameLists

# Free-text fields standardized against the controlled vocabularies, in NameLists field order.
CONTROLLED_FIELDS = ("type_of_material", "news_desk", "section_name")

# The source fields required by the fact table, followed by those required to build all tables.
FACT_SOURCE_FIELDS = (
    "pub_date",
    "word_count",
    "keywords",
    "byline",
    "headline",
    "print_page",
    "print_section",
    *CONTROLLED_FIELDS,
)
ALL_SOURCE_FIELDS = tuple(dict.fromkeys(FACT_SOURCE_FIELDS + TEXT_FIELDS))
TEXT_ONLY_SOURCE_FIELDS = ALL_SOURCE_FIELDS[len(FACT_SOURCE_FIELDS) :]

# The SQL expression for each child table's source array.
CHILD_LISTS = {
    "authors": "byline.person",
    "subject_people": f"filter(keywords, k -> k.name IN {kinds_to_sql_list(PERSONS)})",
    "subject_others": f"filter(keywords, k -> k.name IN {kinds_to_sql_list(*OTHER_KINDS)})",
}


def build_article_rows(documents: DataFrame, lists: NameLists) -> dict[str, DataFrame]:
    """Build rows for the fact table, the three child tables and the text table, keyed by table."""
    return build_fact_and_child_rows(documents, lists) | {
        "article_text": article_text(documents)
    }


def build_fact_and_child_rows(
    documents: DataFrame, lists: NameLists
) -> dict[str, DataFrame]:
    """Build rows for the fact and child tables, which do not need the long text fields."""
    return {
        "facts": facts(documents, lists),
        "authors": authors(documents),
        "subject_people": subject_people(documents),
        "subject_others": subject_others(documents),
    }


def facts(documents: DataFrame, lists: NameLists) -> DataFrame:
    """Build fact rows with counts, publication date and print placement.

    Article type, news desk and section are fuzzy-matched to their dimension IDs.
    """
    facts_df = documents.select(
        "fact_id",
        fields.publication_date(F.col("pub_date")).alias("publication_date"),
        "word_count",
        fields.list_length(F.col("keywords.rank")).alias("total_keywords"),
        fields.list_length(F.col("byline.person.rank")).alias("total_authors"),
        space_separated_pieces(F.col("headline.main")).alias("words_in_headline"),
        "in_print",
        fields.page_number(F.expr("IF(in_print, print_page, NULL)")).alias(
            "print_page"
        ),
        F.expr("IF(in_print, print_section, NULL) AS print_section"),
        *CONTROLLED_FIELDS,
    )
    frequent_spellings = common_spellings(documents, CONTROLLED_FIELDS)
    for field, vocabulary_df in zip(CONTROLLED_FIELDS, lists):
        matched_df = ControlledVocabulary(vocabulary_df).match_rows(
            facts_df, field, "match", frequent_spellings
        )
        facts_df = matched_df.selectExpr(
            f"* EXCEPT ({field}, match)", f"match.id AS {vocabulary_df.columns[0]}"
        )
    return facts_df


def authors(documents: DataFrame) -> DataFrame:
    """Return one row per byline entry, with names in upper case."""
    return _explode_children(documents, "authors").selectExpr(
        "table_id",
        "fact_id",
        "child.role AS author_role",
        "try_cast(child.rank AS INT) AS role_rank",
        "upper(child.firstname) AS first_name",
        "upper(child.middlename) AS middle",
        "upper(child.lastname) AS last_name",
        "child.qualifier AS qualifier",
    )


def subject_people(documents: DataFrame) -> DataFrame:
    """Return one row per person keyword, with the name parsed into its parts."""
    people_df = _build_subject_rows(documents, "subject_people")
    return people_df.withColumns(parse_person_name(F.col("subject"))).drop("subject")


def subject_others(documents: DataFrame) -> DataFrame:
    """Return one row per organization, location or topic keyword."""
    return _build_subject_rows(documents, "subject_others").withColumn(
        "subject", F.upper("subject")
    )


def article_text(
    documents: DataFrame, text_fields: Sequence[str] = TEXT_FIELDS
) -> DataFrame:
    """Select the requested text fields of each article, unmodified."""
    unknown_fields = [name for name in text_fields if name not in TEXT_FIELDS]
    if unknown_fields:
        raise ValueError(
            f"unknown text fields {unknown_fields}; choose from {list(TEXT_FIELDS)}"
        )
    text_exprs = (
        "headline.main AS headline" if name == "headline" else name
        for name in text_fields
    )
    return documents.selectExpr("article_id", *text_exprs)


def find_overflow_children(documents: DataFrame) -> DataFrame:
    """Return the child records beyond ``MAX_CHILDREN``, in the quarantine table's schema."""
    overflow_structs = ", ".join(
        f"""struct('too_many_{table}' AS reason, to_json(
            slice({_sort_by_rank(array_expr)}.child, {MAX_CHILDREN + 1}, longest)) AS payload)"""
        for table, array_expr in CHILD_LISTS.items()
    )
    return (
        documents.withColumn(
            "longest", F.expr("greatest(size(byline.person), size(keywords))")
        )
        .filter(f"longest > {MAX_CHILDREN}")
        .selectExpr(
            "response_id",
            "position",
            "article_id",
            f"inline(array({overflow_structs}))",
        )
        .filter("payload != '[]'")
    )


def _sort_by_rank(array_expr: str) -> str:
    """Return SQL that sorts an array by rank (nulls first), then by original position."""
    return (
        f"sort_array(transform({array_expr}, (c, i) -> struct(c.rank, i, c AS child)))"
    )


def _explode_children(documents: DataFrame, table: str) -> DataFrame:
    truncated_array = (
        f"slice({_sort_by_rank(CHILD_LISTS[table])}.child, 1, {MAX_CHILDREN})"
    )
    return documents.selectExpr(
        "fact_id", f"posexplode({truncated_array}) AS (place, child)"
    ).selectExpr(
        "CAST(fact_id + (place + 1) * 0.001BD AS DECIMAL(18,3)) AS table_id",
        "fact_id",
        "child",
    )


def _build_subject_rows(documents: DataFrame, table: str) -> DataFrame:
    when_clauses = " ".join(
        f"WHEN '{kind}' THEN {subject_id}" for kind, subject_id in SUBJECT_IDS.items()
    )
    return _explode_children(documents, table).selectExpr(
        "table_id",
        "fact_id",
        f"CASE child.name {when_clauses} END AS subject_id",
        "try_cast(child.rank AS INT) AS subject_rank",
        "child.major <=> 'Y' AS major_subject",
        "child.value AS subject",
    )
