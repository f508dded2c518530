"""Fuzzy matching of free text to the nearest name in a controlled vocabulary."""

from __future__ import annotations

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from presslake.functions.fields import unless_blank
from presslake.operators.sizing import try_collect
from presslake.operators.skew import join_summary
from presslake.operators.staging import stage

NAMES_PER_BLOCK = 5000

# Together these bound the size of the broadcast lookup table of precomputed matches.
COMMON_SPELLINGS = 20_000
_MAX_COMMON_LENGTH = 255


class ControlledVocabulary:
    """A curated list of names, such as news desks. ``names`` has id and name columns, in that order.

    The nearest name has the smallest case-sensitive Levenshtein distance, with no cutoff, and ties
    are broken by lowest id. A match is a struct of that ``distance``, the ``id``, the ``name``
    and ``tied``, the number of names at that distance. Null, ``''`` and ``'None'`` never match.

    A typical vocabulary is embedded in the query plan as a literal, so matching needs no shuffle
    and frequent spellings cause no skew. Larger vocabularies are matched block by block.
    """

    def __init__(self, names: DataFrame, names_per_block: int = NAMES_PER_BLOCK):
        self._names = names.toDF("id", "name").filter(
            "id IS NOT NULL AND name IS NOT NULL"
        )
        self._names_per_block = names_per_block
        rows = try_collect(self._names, names_per_block)
        self._constant = None
        if rows is not None:
            names_json = json.dumps([row.asDict() for row in rows])
            self._constant = F.from_json(
                F.lit(names_json), "ARRAY<STRUCT<id: BIGINT, name: STRING>>"
            )

    def match(self, spellings: DataFrame, column: str, output_col: str) -> DataFrame:
        """Add the match for ``column`` as ``output_col``. Expects one row per distinct spelling."""
        if self._constant is None:
            return self._match_by_blocks(spellings, column, output_col)
        return spellings.withColumn(output_col, _nearest_match(self._constant, column))

    def match_rows(
        self,
        df: DataFrame,
        column: str,
        output_col: str,
        common: DataFrame | None = None,
    ) -> DataFrame:
        """Like :meth:`match`, but for a large table with repeated spellings.

        The most frequent spellings are matched once and broadcast. Edit distances are computed per
        row only for rarer ones, and no row is shuffled. Frequencies are counted from ``df`` unless
        ``common`` provides a :func:`common_spellings` result that includes this column.
        """
        if self._constant is None:
            return self._match_by_blocks(df, column, output_col)
        nearest = _nearest_match(self._constant, column)
        common = common_spellings(df, [column]) if common is None else common
        lookup_df = common.filter(F.col("column") == column).select(
            F.col("spelling").alias(column)
        )
        joined_df = df.join(
            F.broadcast(lookup_df.withColumn(output_col, nearest)), column, "left"
        )
        return joined_df.select(
            *df.columns, F.coalesce(output_col, nearest).alias(output_col)
        )

    def _match_by_blocks(
        self, df: DataFrame, column: str, output_col: str
    ) -> DataFrame:
        """Find each distinct spelling's nearest name per block, then the nearest across blocks."""
        num_blocks = math.ceil(self._names.count() / self._names_per_block)
        blocks = self._names.groupBy(
            F.expr(f"pmod(hash(id, name), {num_blocks}) AS block")
        ).agg(F.expr("collect_list(struct(bigint(id) AS id, name)) AS names"))
        keyed_df = df.withColumn("_spelling", F.coalesce(column, F.lit("")))
        candidates = (
            keyed_df.groupBy("_spelling")
            .agg(F.expr("count(*) AS _rows"))
            .withColumn("block", F.expr(f"explode(sequence(0, {num_blocks - 1}))"))
            .join(blocks, "block")
            .groupBy("_spelling", "_rows")
            .agg(
                F.collect_list(_nearest_match(F.col("names"), "_spelling")).alias(
                    "candidates"
                )
            )
        )
        matches = candidates.withColumn(
            output_col, _best_candidate(F.col("candidates"))
        ).drop("candidates")
        matched_df = join_summary(
            keyed_df, stage(matches, "matches"), ["_spelling"], "_rows"
        )
        return matched_df.select(*df.columns, output_col)


def common_spellings(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return a bounded set of the most frequent (``column``, ``spelling``) pairs in one pass."""
    pairs = ", ".join(f"'{column}', {column}" for column in columns)
    unpivoted_df = df.selectExpr(
        f"stack({len(columns)}, {pairs}) AS (column, spelling)"
    )
    counts = unpivoted_df.groupBy("column", "spelling").count()
    recurring = counts.filter(f"count > 1 AND length(spelling) <= {_MAX_COMMON_LENGTH}")
    return recurring.orderBy(F.desc("count")).limit(COMMON_SPELLINGS * len(columns))


def standardize(
    df: DataFrame, column: str, names: DataFrame, max_distance: int | None = None
) -> DataFrame:
    """Replace ``column`` with its nearest name, or null if the distance exceeds ``max_distance``.

    This is idempotent, because every vocabulary name matches itself.
    """
    in_range = (
        "true" if max_distance is None else f"_match.distance <= {int(max_distance)}"
    )
    matched_df = ControlledVocabulary(names).match_rows(df, column, "_match")
    return matched_df.withColumn(
        column, F.expr(f"IF({in_range}, _match.name, NULL)")
    ).drop("_match")


def _nearest_match(names: Column, column: str) -> Column:
    """Return the nearest match for ``column`` in ``names``. Exact matches skip all other names."""
    exact_matches = F.call_function(
        "filter", names, F.expr(f"entry -> entry.name = {column}")
    )
    candidate_names = F.when(F.size(exact_matches) > 0, exact_matches).otherwise(names)
    to_candidate = F.expr(
        f"""entry -> struct(levenshtein({column}, entry.name) AS distance,
                            entry.id AS id, entry.name AS name, 1 AS tied)"""
    )
    best_match = _best_candidate(
        F.call_function("transform", candidate_names, to_candidate)
    )
    return F.when(F.isnotnull(unless_blank(F.col(column))), best_match)


def _best_candidate(candidates: Column) -> Column:
    """Return the nearest candidate with ``tied`` summed across ties, or null if there are none."""
    merge_candidates = F.expr("""(best, c) -> CASE
            WHEN c.distance > best.distance THEN best
            WHEN c.distance = best.distance THEN struct(
                c.distance AS distance, least(c.id, best.id) AS id,
                IF(c.id < best.id, c.name, best.name) AS name, c.tied + best.tied AS tied)
            ELSE c END""")
    null_match = F.expr(
        "CAST(NULL AS STRUCT<distance: INT, id: BIGINT, name: STRING, tied: INT>)"
    )
    return F.call_function("aggregate", candidates, null_match, merge_candidates)
