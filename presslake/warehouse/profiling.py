"""Data profiling to preview how the cleaning rules would affect the archive before loading it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presslake.functions import fields
from presslake.functions.keywords import (
    OTHER_KINDS,
    PERSONS,
    explode_keywords,
    kinds_to_sql_list,
)
from presslake.functions.names import NAME_PARTS, full_name, parse_person_name
from presslake.operators.standardize import ControlledVocabulary
from presslake.warehouse.schema import MAX_CHILDREN, NameLists
from presslake.warehouse.tables import CONTROLLED_FIELDS

# Column length limits declared by the SQL databases downstream of the warehouse.
MAX_TEXT_LENGTH = 255
MAX_PRINT_SECTION_LENGTH = 5

_AUTHOR_TEXT_FIELDS = ("firstname", "middlename", "lastname", "qualifier", "role")


def profile_vocabulary_matches(
    articles: DataFrame, vocabularies: NameLists
) -> DataFrame:
    """Return each distinct desk, section and type value with its controlled vocabulary match.

    ``tied_names`` above 1 means a tie was broken by id, so the match should be reviewed.
    """

    def profile_field(field: str, names: DataFrame) -> DataFrame:
        nonblank = articles.filter(F.isnotnull(fields.unless_blank(F.col(field))))
        matched = ControlledVocabulary(names).match(
            nonblank.groupBy(field).count(), field, "match"
        )
        return matched.selectExpr(
            f"'{field}' AS field",
            f"{field} AS raw_value",
            "match.id AS matched_id",
            "match.name AS matched_name",
            "match.distance",
            "match.tied AS tied_names",
            "count AS articles",
        )

    return reduce(DataFrame.union, map(profile_field, CONTROLLED_FIELDS, vocabularies))


def profile_print_pages(articles: DataFrame) -> DataFrame:
    """Return each distinct print page value with its parsed number and parse outcome."""
    value_counts = (
        articles.filter("print_page IS NOT NULL").groupBy("print_page").count()
    )
    raw_page = F.col("raw_page")
    return value_counts.toDF("raw_page", "articles").select(
        raw_page,
        fields.page_number(raw_page).alias("print_page"),
        fields.page_outcome(raw_page).alias("outcome"),
        "articles",
    )


def profile_person_names(articles: DataFrame) -> DataFrame:
    """Return each distinct person keyword with its parsed name parts and full name."""
    value_counts = explode_keywords(articles, [PERSONS]).groupBy("value").count()
    return (
        value_counts.toDF("raw_name", "mentions")
        .withColumns(parse_person_name(F.col("raw_name")))
        .select("raw_name", *NAME_PARTS, full_name().alias("full_name"), "mentions")
    )


def schema_violations(articles: DataFrame) -> DataFrame:
    """Return one row per article and violated type or length constraint."""

    def any_too_long(array_expr: str) -> str:
        return f"exists({array_expr}, text -> length(text) > {MAX_TEXT_LENGTH})"

    def too_many_keywords(*kinds: str) -> str:
        matching = f"filter(keywords.name, kind -> kind IN {kinds_to_sql_list(*kinds)})"
        return f"size(keywords.name) > {MAX_CHILDREN} AND size({matching}) > {MAX_CHILDREN}"

    rules = {
        "bad_date": "pub_date IS NOT NULL AND publication_date IS NULL",
        "word_count_range": f"word_count NOT BETWEEN {-(2**31)} AND {2**31 - 1}",
        "long_print_section": f"length(print_section) > {MAX_PRINT_SECTION_LENGTH}",
        "long_keyword": any_too_long("keywords.value"),
        "long_author": " OR ".join(
            any_too_long(f"byline.person.{f}") for f in _AUTHOR_TEXT_FIELDS
        ),
        "too_many_children": f"""size(byline.person.role) > {MAX_CHILDREN}
            OR {too_many_keywords(PERSONS)} OR {too_many_keywords(*OTHER_KINDS)}""",
    }
    violations = ", ".join(
        f"IF({condition}, '{rule}', NULL)" for rule, condition in rules.items()
    )
    return (
        articles.withColumn(
            "publication_date", fields.publication_date(F.col("pub_date"))
        )
        .selectExpr("article_id", f"array({violations}) AS rules")
        .selectExpr("article_id", "explode_outer(rules) AS rule")
        .filter("rule IS NOT NULL")
    )
