"""Exact top-k search over weighted terms using MaxScore (Turtle and Flood, 1995).

Each task indexes its shard of the corpus in segments of increasing size. The top scores from
earlier segments set the threshold that documents in the next segment must exceed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from presslake.llm.tiles import FINITE_VECTOR, TILE_VALUES, search_in_tiles

_FIRST_SEGMENT_ROWS = 1024
_SEGMENT_GROWTH = 16
_NO_THRESHOLD = np.iinfo(np.int64).min


def search_top_k(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    skip_own_id: bool = True,
    tile_values: int = TILE_VALUES,
) -> DataFrame:
    """Return the top ``k`` documents for each query: query_id, rank (one-based), id and score.

    Both inputs have an integer ``id`` and ``terms``, a map from words or numbers to signed integer
    weights. The score is the dot product over shared terms, or 0 if there are none. Ties are broken
    by the smaller id, and all documents are returned if there are fewer than ``k``.

    Rows with a null id or map are ignored, and null weights count as 0. Rows are deduplicated by
    id, keeping the map that sorts first. Other columns are not read, and the result is empty if
    either input is. Raises an error if the weights could overflow a 64-bit score.
    """
    inputs = (_terms_to_arrays(df) for df in (queries, corpus))
    return search_in_tiles(
        *inputs, _search_tile, pa.int64(), k, skip_own_id, tile_values
    )


def vectors_to_terms(vectors: DataFrame, scale: int) -> DataFrame:
    """Quantize ``vector`` into a map from index to floor(scale * x), returning ``id`` and ``terms``.

    Vectors that are null, or contain a null or non-finite component, are dropped.
    """
    entries_sql = (
        f"transform(vector, (x, i) -> struct(i, floor({int(scale)} * double(x))))"
    )
    return vectors.filter(FINITE_VECTOR).selectExpr(
        "id", f"map_from_entries({entries_sql}) AS terms"
    )


class Segment:
    """An inverted index over a batch of documents, with each posting list's max and min weight."""

    def __init__(self, documents: pa.Table):
        self.ids = documents["id"].to_numpy()
        doc_terms = documents["terms"].combine_chunks()
        terms = doc_terms.flatten().to_numpy()
        term_order = np.argsort(terms, kind="stable")
        self._rows = np.repeat(np.arange(len(doc_terms)), doc_terms.value_lengths())[
            term_order
        ]
        self._weights = (
            documents["vector"].combine_chunks().flatten().to_numpy()[term_order]
        )
        self._terms, starts = np.unique(terms[term_order], return_index=True)
        self._starts = [*starts.tolist(), len(terms)]
        self._highest = np.maximum.reduceat(self._weights, starts)
        self._lowest = np.minimum.reduceat(self._weights, starts)

    def above(
        self, terms: np.ndarray, weights: np.ndarray, threshold: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the documents that score above ``threshold`` for a query.

        The posting lists with the lowest upper bounds are non-essential as long as those bounds sum
        to at most the threshold. Only the essential lists are traversed. The rest are then probed
        in descending order of bound, and only for documents that could still exceed the threshold.
        """
        term_ids, weights, upper_bounds = self._by_bound(terms, weights)
        cumulative_bounds = np.cumsum(upper_bounds)
        first_essential = int(
            np.searchsorted(cumulative_bounds, threshold, side="right")
        )
        rows = np.arange(len(self.ids))
        scores = np.zeros(len(self.ids), np.int64)
        for term_id, weight in zip(
            term_ids[first_essential:], weights[first_essential:]
        ):
            posting_rows, impacts = self.postings(term_id)
            np.add.at(scores, posting_rows, weight * impacts)
        for i in reversed(range(first_essential)):
            competitive = np.flatnonzero(scores > threshold - cumulative_bounds[i])
            rows = rows[competitive]
            scores = scores[competitive]
            if not len(rows):
                break
            posting_rows, impacts = self.postings(term_ids[i])
            positions = posting_rows[:-1].searchsorted(rows)
            scores += (
                weights[i] * impacts[positions] * (posting_rows[positions] == rows)
            )
        above_threshold = scores > threshold
        return self.ids[rows[above_threshold]], scores[above_threshold]

    def postings(self, term_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a term's posting list: the row indices in ascending order, and their weights."""
        span = slice(self._starts[term_id], self._starts[term_id + 1])
        return self._rows[span], self._weights[span]

    def _by_bound(
        self, terms: np.ndarray, weights: np.ndarray
    ) -> tuple[list, list, np.ndarray]:
        """Return the matching term ids, query weights and score upper bounds, by ascending bound."""
        term_ids = self._terms.searchsorted(terms)
        is_indexed = self._terms.searchsorted(terms, side="right") > term_ids
        term_ids = term_ids[is_indexed]
        weights = weights[is_indexed]
        extremes = np.stack([self._highest[term_ids], self._lowest[term_ids]])
        if np.abs(extremes * weights.astype(float)).max(axis=0).sum() >= 2.0**63:
            raise OverflowError(
                "the weights are so large that a score may not fit into 64 bits"
            )
        upper_bounds = (extremes * weights).max(axis=0, initial=0)
        order = np.argsort(upper_bounds)
        return term_ids[order].tolist(), weights[order].tolist(), upper_bounds[order]


def _terms_to_arrays(df: DataFrame) -> DataFrame:
    entries_sql = (
        "array_sort(filter(map_entries(terms), entry -> entry.value != 0)) AS entries"
    )
    return (
        df.filter("terms IS NOT NULL")
        .selectExpr("bigint(id) AS id", entries_sql)
        .selectExpr(
            "id",
            "transform(entries.key, term -> xxhash64(string(term))) AS terms",
            "CAST(entries.value AS ARRAY<BIGINT>) AS vector",
        )
    )


def _search_tile(queries: pa.Table, shard: pa.Table, k: int) -> Iterator[tuple]:
    segments, start, size = [], 0, _FIRST_SEGMENT_ROWS
    while start < shard.num_rows:
        segments.append(Segment(shard.slice(start, size)))
        start, size = start + size, size * _SEGMENT_GROWTH
    for terms, weights in zip(queries["terms"], queries["vector"]):
        query = terms.values.to_numpy(), weights.values.to_numpy()
        ids = scores = np.empty(0, np.int64)
        for segment in segments:
            # Later segments have larger ids, so an equal score would lose the tie-break.
            threshold = scores[-1] if len(scores) == k else _NO_THRESHOLD
            ids, scores = np.hstack([(ids, scores), segment.above(*query, threshold)])
            top_k = np.argsort(-scores, kind="stable")[:k]
            ids, scores = ids[top_k], scores[top_k]
        yield ids, scores
