"""Two tokenization schemes, plus regex word matching that avoids tokenizing the text.

*Words*, used by the lexicon and search, are runs of letters and digits: ``budget-cut`` is two.
*Tokens*, used by the sentiment model, have punctuation stripped: ``budget-cut`` is one.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

_INSIDE = r"[\p{L}\p{N}]"
_OUTSIDE = r"[^\p{L}\p{N}]"
WORD_PATTERN = f"{_INSIDE}+"

# Java lookbehind steps by code point only if the pattern itself contains a non-BMP character.
_WORD_CHAR_LOOKBEHIND = "[\\p{L}\\p{N}\N{MATHEMATICAL BOLD SMALL A}]"


def words(text: Column) -> Column:
    """Extract maximal runs of Unicode letters and digits from lowercased text; null stays null."""
    return _find_all(text, WORD_PATTERN)


def tokenize_query(query: str, *, required: bool = True) -> list[str]:
    """Split a search query into terms using the same rules as :func:`words`."""
    terms = re.findall(r"[^\W_]+", query.lower())
    if required and not terms:
        raise ValueError(f"there is no word to search for in {query!r}")
    return terms


def has_phrase(text: Column, wanted: Sequence[str]) -> Column:
    """Check whether the terms from :func:`tokenize_query` occur as consecutive words."""
    return F.rlike(F.lower(text), F.lit(_phrase_pattern(*wanted)))


def has_all_words(text: Column, wanted: Sequence[str]) -> Column:
    """Check whether every term from :func:`tokenize_query` occurs as a whole word."""
    return reduce(and_, (has_phrase(text, [word]) for word in wanted))


def count_word(text: Column, word: str) -> Column:
    """Count whole-word occurrences of a term from :func:`tokenize_query`."""
    return F.array_size(_find_all(text, _phrase_pattern(word)))


def words_starting_with(text: Column, prefix: str) -> Column:
    """Return the words starting with ``prefix`` (a :func:`tokenize_query` term), in text order."""
    return _find_all(text, f"{_word_start_pattern(prefix)}{_INSIDE}*")


def tokens(text: Column) -> Column:
    """Lowercase the text, strip ASCII punctuation and split on ASCII whitespace.

    Null yields an empty array. Curly quotes and non-breaking spaces remain part of their token.
    """
    return F.regexp_extract_all(_strip_punctuation(text), F.lit(r"\S+"), 0)


def leading_tokens(text: Column, count: int) -> Column:
    """Return the first ``count`` :func:`tokens` without tokenizing the rest of the text."""
    # Allow two extra parts: the empty string before leading whitespace, and the unsplit remainder.
    parts = F.split(_strip_punctuation(text), r"\s+", count + 2)
    return F.slice(F.array_remove(parts, ""), 1, count)


def space_separated_pieces(text: Column) -> Column:
    """Return the number of spaces plus one, the fact table's definition of headline length."""
    return F.array_size(F.split(text, " "))


def _find_all(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(pattern), 0)


def _word_start_pattern(prefix: str) -> str:
    """Build a word-start regex. The literal comes first so Java can skip to the next match."""
    return f"{prefix}(?<!{_WORD_CHAR_LOOKBEHIND}{prefix})"


def _phrase_pattern(first: str, *rest: str) -> str:
    return f"{_OUTSIDE}+".join([_word_start_pattern(first), *rest]) + f"(?!{_INSIDE})"


def _strip_punctuation(text: Column) -> Column:
    return F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"\p{Punct}+", "")
