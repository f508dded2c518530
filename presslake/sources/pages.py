"""Parse saved responses from the article search service into pages and hits.

A page is a row with ``response_id``, ``state_name``, ``page_no``, ``fetched_at`` and the JSON
``body``. A hit is an element of the body's ``response.docs``. Hits are ordered by ``response_id``
and then by their ``position`` on the page. Callers specify the fields they need, and the parser
skips the rest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, LongType, StructType, VariantType

from presslake.functions.fields import article_id
from presslake.operators.sizing import repartition_small_input
from presslake.sources.dataset import KEYWORDS_TYPE

HIT_ORDER = ("response_id", "position")

# The print fields use VARIANT, the only type that distinguishes a JSON null from a missing key.
HIT_FIELDS = {
    "web_url": "STRING",
    "abstract": "STRING",
    "lead_paragraph": "STRING",
    "source": "STRING",
    "print_page": "VARIANT",
    "print_section": "VARIANT",
    "pub_date": "STRING",
    "document_type": "STRING",
    "news_desk": "STRING",
    "section_name": "STRING",
    "subsection_name": "STRING",
    "type_of_material": "STRING",
    "word_count": "BIGINT",
    "headline": "STRUCT<main: STRING>",
    "byline": """STRUCT<person: ARRAY<STRUCT<firstname: STRING, middlename: STRING,
        lastname: STRING, qualifier: STRING, role: STRING, rank: BIGINT>>>""",
    "keywords": KEYWORDS_TYPE,
}

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "mismatch",
}


def parse_pages(pages_df: DataFrame, fields: Sequence[str] = ()) -> DataFrame:
    """Parse each page body, adding ``docs`` (the array of hits, or null) and ``status``.

    The status is ``unreadable`` if the body is invalid JSON, ``error`` if there is no array at
    ``response.docs``, ``empty`` if that array is empty, and ``ok`` otherwise.

    Bodies are parsed once with the declared schema. On a schema mismatch, the body is reparsed as
    nested strings, so a value of the wrong type becomes null without invalidating the page.
    The status is therefore independent of the requested fields and of any configuration.
    """
    unknown_fields = [name for name in fields if name not in HIT_FIELDS]
    if unknown_fields:
        raise ValueError(
            f"unknown fields {unknown_fields}; choose from {list(HIT_FIELDS)}"
        )
    fields_ddl = "".join(f", {name}: {HIT_FIELDS[name]}" for name in fields)
    docs_type = f"ARRAY<STRUCT<_id: STRING{fields_ddl}>>"
    # Spark's parsers stop after the first value. To detect trailing content, wrap the body in an
    # envelope ending in a sentinel. The sentinel is the body's own hash, so no body can forge it.
    sentinel = "string(xxhash64(body))"
    envelope = F.expr(
        f"""concat('{{"frame":[', body, ',{{"seal":', {sentinel}, '}}]}}')"""
    )
    envelope_type = f"ARRAY<STRUCT<response: STRUCT<docs: {docs_type}>, seal: STRING>>"
    parsed_envelope = F.from_json(
        envelope, f"frame {envelope_type}, mismatch STRING", _STRICT_JSON
    )
    raw_docs_expr = (
        "from_json(body, 'response STRUCT<docs: ARRAY<STRING>>').response.docs"
    )
    fallback_expr = _build_json_parse_expr(
        "doc", DataType.fromDDL(docs_type).elementType
    )
    input_cols = pages_df.columns
    return (
        (repartition_small_input(pages_df) if fields else pages_df)
        .withColumn("_typed", parsed_envelope)
        .withColumn(
            "_loose",
            F.from_json("_typed.mismatch", "frame ARRAY<STRING>", _STRICT_JSON),
        )
        .selectExpr(
            *input_cols,
            f"""IF(_typed.mismatch IS NULL, slice(_typed.frame.seal, 2, 2) <=> array({sentinel}),
                slice(_loose.frame, 2, 2) <=> array('{{"seal":' || {sentinel} || '}}')) AS _valid""",
            f"""IF(_typed.mismatch IS NULL, get(_typed.frame, 0).response.docs,
                transform({raw_docs_expr}, doc -> {fallback_expr})) AS _docs""",
        )
        .selectExpr(
            *input_cols,
            "IF(_valid, _docs, NULL) AS docs",
            """CASE WHEN NOT _valid THEN 'unreadable' WHEN _docs IS NULL THEN 'error'
                    WHEN size(_docs) = 0 THEN 'empty' ELSE 'ok' END AS status""",
        )
    )


def explode_hits(
    parsed_df: DataFrame, fields: Sequence[str], *page_cols: str
) -> DataFrame:
    """Explode pages into one row per hit; a page without hits gets one row with null ``position``.

    ``article_id`` is null for hits without a valid id. If both print fields are requested, an
    ``in_print`` column indicates whether the hit has both keys, even if their values are null.
    """
    select_exprs = [
        (
            f"try_cast(hit.{name} AS STRING) AS {name}"
            if HIT_FIELDS[name] == "VARIANT"
            else f"hit.{name}"
        )
        for name in fields
    ]
    if {"print_page", "print_section"} <= set(fields):
        select_exprs.append(
            "hit.print_page IS NOT NULL AND hit.print_section IS NOT NULL AS in_print"
        )
    return (
        parsed_df.selectExpr(
            "response_id", *page_cols, "posexplode_outer(docs) AS (position, hit)"
        )
        .withColumn("article_id", article_id(F.expr("hit._id")))
        .selectExpr("* EXCEPT (hit)", *select_exprs)
    )


def read_hits(
    pages_df: DataFrame, fields: Sequence[str] = (), carried: Sequence[str] = ()
) -> DataFrame:
    """Return the hits that have an article id. Duplicate pages produce duplicate hits."""
    parsed_df = parse_pages(pages_df.select("response_id", *carried, "body"), fields)
    return explode_hits(parsed_df, fields, *carried).filter("article_id IS NOT NULL")


def _build_json_parse_expr(json_expr: str, data_type: DataType) -> str:
    """Build SQL that parses ``json_expr`` one level at a time, with null for type mismatches."""
    if isinstance(data_type, ArrayType):
        element_expr = _build_json_parse_expr("item", data_type.elementType)
        return f"transform(from_json({json_expr}, 'ARRAY<STRING>'), item -> {element_expr})"
    if isinstance(data_type, StructType):
        struct_args = []
        for field in data_type:
            value = _build_json_parse_expr(f"parts.{field.name}", field.dataType)
            if isinstance(field.dataType, VariantType):
                has_key = (
                    f"array_contains(json_object_keys({json_expr}), '{field.name}')"
                )
                value = f"IF({has_key}, nvl(CAST({value} AS VARIANT), parse_json('null')), NULL)"
            struct_args.append(f"'{field.name}', {value}")
        string_schema = ", ".join(f"{name} STRING" for name in data_type.names)
        raw_fields = f"from_json({json_expr}, '{string_schema}')"
        struct_expr = f"transform(array({raw_fields}), parts -> named_struct({', '.join(struct_args)}))[0]"
        return f"IF(startswith({json_expr}, '{{'), {struct_expr}, NULL)"
    if isinstance(data_type, LongType):
        return f"try_cast(try_cast({json_expr} AS DECIMAL(38, 9)) AS BIGINT)"
    return json_expr
