"""BM25 relevance scoring for full-text search (Robertson and Zaragoza, 2009)."""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from presslake.functions.text import count_word, tokenize_query
from presslake.operators.staging import stage
from presslake.search import fields

# Standard BM25 parameters: term frequency saturation (k1) and length normalization (b).
BM25_K1 = 1.2
BM25_B = 0.75

# Headline boost: one occurrence in the headline counts as this many in the text.
HEADLINE_WEIGHT = 3


class CorpusStatistics:
    """Corpus statistics for BM25, collected in the same scan that finds the matches.

    Tracks the article count, mean length in characters, and each word's document frequency.
    """

    def __init__(self, words: Iterable[str]):
        self._numbers = {word: index for index, word in enumerate(dict.fromkeys(words))}
        self._corpus = Observation()

    def watch(self, articles: DataFrame, *extra_cols: Column | str) -> DataFrame:
        """Select ``extra_cols``, ``_length`` and ``_frequencies``, and observe corpus metrics.

        The metrics are collected when the returned DataFrame is materialized.
        """
        text = fields.get_field_value(fields.DEFAULT_FIELD)
        headline = F.expr("nvl(headline.main, '')")
        term_freqs = (
            count_word(text, word) + (HEADLINE_WEIGHT - 1) * count_word(headline, word)
            for word in self._numbers
        )
        term_freqs_col = F.array(*term_freqs).cast("array<int>").alias("_frequencies")
        doc_freq_exprs = (
            f"count_if(_frequencies[{i}] > 0)" for i in self._numbers.values()
        )
        return articles.select(
            *extra_cols, F.length(text).alias("_length"), term_freqs_col
        ).observe(
            self._corpus,
            F.expr("count(*) AS articles"),
            F.expr("avg(_length) AS length"),
            *(F.expr(f"{expr} AS holders{i}") for i, expr in enumerate(doc_freq_exprs)),
        )

    def frequency(self, word: str) -> Column:
        """Return the word's headline-boosted term frequency from the output of :meth:`watch`."""
        return F.expr(f"_frequencies[{self._numbers[word]}]")

    def terms(self, words: Iterable[str]) -> Column:
        """Return (index, term frequency) pairs for ``words``, to stage for :meth:`relevance`."""
        pairs = (
            f"({i}, _frequencies[{i}])"
            for i in map(self._numbers.get, dict.fromkeys(words))
        )
        return F.expr(f"array({', '.join(pairs)})").cast(
            "ARRAY<STRUCT<word: INT, frequency: INT>>"
        )

    def relevance(self, terms: Column) -> Column:
        """Compute BM25 from :meth:`terms` and ``_length``. The observed scan must run first."""
        metrics = self._corpus.get
        doc_freqs = (metrics[f"holders{i}"] for i in self._numbers.values())
        idfs = [
            math.log(1 + (metrics["articles"] - n + 0.5) / (n + 0.5)) for n in doc_freqs
        ]
        relative_length = F.col("_length") / (metrics["length"] or 1.0)
        length_norm = BM25_K1 * (1 - BM25_B + BM25_B * relative_length)

        def add_term_score(acc: Column, term: Column) -> Column:
            idf = F.lit(idfs).cast("array<double>")[term.word]
            term_freq = term.frequency
            return acc + idf * (BM25_K1 + 1) * term_freq / (term_freq + length_norm)

        return F.aggregate(terms, F.lit(0.0), add_term_score)


def with_relevance(
    articles: DataFrame, query: str, *extra_cols: Column | str
) -> DataFrame:
    """Return ``article_id``, ``extra_cols`` and ``relevance`` for articles with any query word."""
    words = tokenize_query(query)
    statistics = CorpusStatistics(words)
    matches = statistics.watch(articles, "article_id", *extra_cols).filter(
        "array_max(_frequencies) > 0"
    )
    staged = stage(matches, "matches")
    relevance = statistics.relevance(statistics.terms(words))
    return staged.withColumn("relevance", relevance).drop("_length", "_frequencies")
