"""Lexicon-based sentiment scoring and labelling."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presslake.functions.text import WORD_PATTERN, words
from presslake.operators.sizing import broadcast_if_small, try_collect

POSITIVE, NOT_POSITIVE, NO_SCORE = 1, 0, -1
CLASSES = (NOT_POSITIVE, POSITIVE)

MAX_INLINE_TERMS = 20_000

# A score of zero, e.g. for a text with no matching terms, is labelled not positive.
_LABEL_EXPR = f"""CASE WHEN lexicon_score > 0 THEN {POSITIVE}
                  WHEN lexicon_score IS NULL THEN {NO_SCORE} ELSE {NOT_POSITIVE} END AS label"""

# Sums the matches from left to right, skipping any that overlap one already counted.
_SCORE_MATCHES_EXPR = """aggregate(_matches, struct(0 AS next, 0L AS score, 0 AS terms), (seen, m) ->
    IF(m.start < seen.next, seen, struct(
        m.start + m.length AS next, seen.score + m.value AS score, seen.terms + 1 AS terms)))"""


class Lexicon:
    """A lexicon that maps each lower-case ``term`` (a word or phrase) to an integer ``value``.

    A typical lexicon is inlined into the query plan as hash sets, so scoring is a projection with
    no shuffle. A larger one is joined, and the matches are regrouped by the row key. Both scoring
    methods add ``lexicon_score``, ``matched_terms`` and ``label``; null text gets a null score.
    """

    def __init__(self, terms: DataFrame, max_inline: int = MAX_INLINE_TERMS):
        # Only word sequences can match. The filter also makes terms safe to use in SQL literals.
        is_valid = rf"term RLIKE r'\A{WORD_PATTERN}(?: {WORD_PATTERN})*\z' AND value IS NOT NULL"
        self._terms = terms.filter(is_valid).selectExpr(
            "term", "value", "size(split(term, ' ')) AS length"
        )
        self._inline = try_collect(self._terms, max_inline)

    def score_words(self, df: DataFrame, text_col: str, key: str) -> DataFrame:
        """Score each text by summing the values of its words. Phrases are not matched."""
        return self._score(df, text_col, key, longest=1)

    def score_phrases(self, df: DataFrame, text_col: str, key: str) -> DataFrame:
        """Score each text using a greedy, left-to-right longest match.

        Matches never overlap, so ``not good`` counts as the phrase and not also as ``good``.
        """
        if self._inline is None:
            longest = self._terms.selectExpr("max(length)").first()[0]
        else:
            longest = max((term.length for term in self._inline), default=1)
        return self._score(df, text_col, key, longest)

    def _score(self, df: DataFrame, text_col: str, key: str, longest: int) -> DataFrame:
        """Find and score ``_matches`` (``start``, ``length``, ``value``), inline or with a join."""
        tokenized = df.withColumn("_words", words(F.col(text_col)))
        if self._inline is None:
            matched = self._join_matches(tokenized, key, longest)
        else:
            matched = tokenized.selectExpr(
                "*", f"{self._inline_matches(longest)} AS _matches"
            )
        return (
            matched.selectExpr("*", f"{_SCORE_MATCHES_EXPR} AS _read")
            .select(*df.columns, "_read")
            .selectExpr(
                "*",
                "_read.score AS lexicon_score",
                "_read.terms AS matched_terms",
                _LABEL_EXPR,
            )
            .drop("_read")
        )

    def _inline_matches(self, longest: int) -> str:
        """Build the SQL expression that finds matches against the inlined lexicon.

        Most words do not start a term, so a single lookup rules them out first.
        """
        by_length: dict[int, dict[str, int]] = defaultdict(dict)
        for term, value, length in self._inline:
            if length <= longest:
                by_length[length][term] = value
        first_words = {
            term.split()[0] for terms in by_length.values() for term in terms
        }
        cases = [f"WHEN word NOT IN {_sql_list(first_words)} THEN NULL"]
        for length in sorted(by_length.keys() - {1}, reverse=True):
            phrases, ngram = (
                by_length[length],
                f"array_join(slice(_words, i + 1, {length}), ' ')",
            )
            cases.append(
                f"""WHEN word IN {_sql_list(term.split()[0] for term in phrases)}
                    AND {ngram} IN {_sql_list(phrases)} THEN {_match(ngram, length, phrases)}"""
            )
        match_expr = (
            f"CASE {' '.join(cases)} ELSE {_match('word', 1, by_length[1])} END"
        )
        return f"filter(transform(_words, (word, i) -> {match_expr}), m -> m.value IS NOT NULL)"

    def _join_matches(self, tokenized: DataFrame, key: str, longest: int) -> DataFrame:
        ngrams = (
            tokenized.selectExpr(key, "_words", "posexplode(_words) AS (start, word)")
            .selectExpr("*", f"explode(sequence(1, {longest})) AS length")
            .selectExpr(
                "*", "array_join(slice(_words, start + 1, length), ' ') AS term"
            )
        )
        collect_expr = (
            "sort_array(collect_list(struct(start, -length AS longest, length, value)))"
        )
        matches_by_key = (
            ngrams.join(broadcast_if_small(self._terms), ["term", "length"])
            .groupBy(key)
            .agg(F.expr(f"{collect_expr} AS _found"))
        )
        matches_expr = "IF(_words IS NULL, NULL, coalesce(_found, array())) AS _matches"
        return tokenized.join(matches_by_key, key, "left").selectExpr("*", matches_expr)


def count_labels_per_year(labelled: DataFrame) -> DataFrame:
    """Count headlines per year and label, including how many match no lexicon term."""
    counts = labelled.groupBy(
        F.expr("year(publish_date) AS publish_year"), "label"
    ).agg(
        F.expr("count(*) AS headlines"),
        F.expr("count_if(coalesce(matched_terms, 0) = 0) AS without_terms"),
    )
    year_total = "sum(headlines) OVER (PARTITION BY publish_year)"
    return counts.selectExpr("*", f"headlines / {year_total} AS share")


def _match(ngram: str, length: int, term_values: Mapping[str, int]) -> str:
    """Build the SQL match struct for the ``ngram`` expression at word index ``i``.

    Uses IN lists because Spark hashes those, but not map keys.
    """
    by_value = defaultdict(list)
    for term, value in term_values.items():
        by_value[value].append(term)
    cases = [
        f"WHEN {ngram} IN {_sql_list(terms)} THEN {value}"
        for value, terms in by_value.items()
    ]
    value = f"CASE {' '.join(cases)} END" if cases else "int(NULL)"
    return f"struct(i AS start, {length} AS length, {value} AS value)"


def _sql_list(terms: Iterable[str]) -> str:
    return "('" + "', '".join(sorted(set(terms))) + "')"
