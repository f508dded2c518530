"""Derive length and a coarse topic in plain Spark SQL, for mixing documents that lack both."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

GENERAL = "general"

# Lowercase keywords for each topic.
TOPIC_WORDS = {
    "commerce": (
        "price",
        "order",
        "shipping",
        "invoice",
        "card",
        "subscribe",
        "discount",
    ),
    "computing": ("software", "server", "password", "token", "api", "key", "function"),
    "law": ("license", "licensed", "copyright", "rights", "terms", "court", "warranty"),
    "science": ("study", "experiment", "theorem", "species", "hypothesis", "measured"),
}


def word_count(text: Column) -> Column:
    """Count words delimited by ASCII whitespace. Null counts as 0."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("bigint")


def topic(
    text: Column, topic_words: Mapping[str, Sequence[str]] = TOPIC_WORDS
) -> Column:
    """Return the topic with the most distinct keyword matches. Ties go to the first listed.

    Text that is null or has no matches is classified as ``general``.
    """

    def select_topic(matches: Column) -> Column:
        counts = [
            F.size(F.array_intersect(matches, F.lit(list(w))))
            for w in topic_words.values()
        ]
        scores = F.array(F.lit(0), *counts)
        best_index = F.array_position(scores, F.array_max(scores)).cast("int")
        return F.element_at(F.lit([GENERAL, *topic_words]), best_index)

    keywords = sorted({word for words in topic_words.values() for word in words})
    words = F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(r"\p{L}+"), 0
    )
    # Bind the matches to a lambda argument so they are evaluated once, not once per topic.
    return F.transform(
        F.array(F.array_intersect(words, F.lit(keywords))), select_topic
    )[0]
