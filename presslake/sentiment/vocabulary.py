"""Build a fixed vocabulary and encode the first ten tokens of each text as model input.

Any text column may contain either raw strings or arrays of tokens.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from presslake.functions.text import leading_tokens, tokens
from presslake.operators.ranking import top_k
from presslake.operators.sizing import broadcast_if_small, repartition_small_input

VOCABULARY_SIZE = 5000
SEQUENCE_LENGTH = 10

# Reserved entries for padding and out-of-vocabulary tokens.
PADDING, UNKNOWN = "[PAD]", "[UNK]"
PADDING_ID, UNKNOWN_ID = 0, 1


def build_vocabulary(
    df: DataFrame, text_col: str, size: int = VOCABULARY_SIZE
) -> DataFrame:
    """Return ``token_id``, ``token`` and ``occurrences`` for the reserved and most frequent tokens.

    Tokens are counted over the untruncated text, and ties are broken by token. ``[UNK]`` counts all
    out-of-vocabulary occurrences.
    """
    counts = (
        repartition_small_input(df.select(text_col))
        .select(F.explode(_tokens(df, text_col)).alias("token"))
        .groupBy("token")
        .agg(F.expr("count(*) AS occurrences"))
    )
    top_tokens = top_k(counts, size - 2, [F.desc("occurrences"), "token"])
    signed_counts = counts.select("occurrences").union(
        top_tokens.selectExpr("-occurrences")
    )
    reserved = signed_counts.selectExpr(
        "coalesce(sum(occurrences), 0) AS rest"
    ).selectExpr(
        f"""stack(2, {PADDING_ID}, '{PADDING}', 0L, {UNKNOWN_ID}, '{UNKNOWN}', rest)
            AS (token_id, token, occurrences)"""
    )
    return reserved.union(
        top_tokens.selectExpr(f"position + {UNKNOWN_ID}", "token", "occurrences")
    )


def encode(df: DataFrame, text_col: str, vocabulary: DataFrame) -> DataFrame:
    """Add a ``token_ids`` array of length ten. Stage the vocabulary first so its size is known."""
    id_lookup = vocabulary.select("token", "token_id")
    return look_up_positions(
        df, text_col, id_lookup, "token_ids", PADDING_ID, UNKNOWN_ID
    )


def look_up_positions(
    df: DataFrame,
    text_col: str,
    lookup: DataFrame,
    output_col: str,
    padding: object,
    unknown: object,
) -> DataFrame:
    """Add ``output_col``, an array with the lookup value for each of the ten token positions.

    ``lookup`` has two columns: a token and its value. Each position is joined against the same
    broadcast table. Unlike exploding and regrouping the tokens, this needs no shuffle or state, so
    it works for both streaming and batch input.
    """
    positions = range(SEQUENCE_LENGTH)
    lookup = broadcast_if_small(lookup)
    joined = df.withColumn("_tokens", _tokens(df, text_col, SEQUENCE_LENGTH))
    for i in positions:
        join_condition = F.expr(f"get(_tokens, {i}) = _token{i}")
        joined = joined.join(
            lookup.toDF(f"_token{i}", f"_value{i}"), join_condition, "left"
        )
    values = (
        f"IF(size(_tokens) > {i}, nvl(_value{i}, _unknown), _padding)"
        for i in positions
    )
    with_defaults = joined.withColumns(
        {"_padding": F.lit(padding), "_unknown": F.lit(unknown)}
    )
    return with_defaults.select(
        *df.columns, F.expr(f"array({', '.join(values)}) AS {output_col}")
    )


def _tokens(df: DataFrame, text_col: str, min_tokens: int | None = None) -> Column:
    """Return all tokens of a column, or at least the first ``min_tokens`` if given."""
    if isinstance(df.schema[text_col].dataType, ArrayType):
        return F.col(text_col)
    return (
        tokens(F.col(text_col))
        if min_tokens is None
        else leading_tokens(F.col(text_col), min_tokens)
    )
