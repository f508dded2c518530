"""Exact nearest neighbour search by inner product, using a block matrix join on 8-bit codes.

Multiplying two quantised blocks estimates all pairwise scores, and the quantisation errors bound
the error of each estimate. Only pairs that could still be in the top k are rescored from the
original vectors. The bounds are guaranteed, so no true neighbour is pruned.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from presslake.llm.tiles import FINITE_VECTOR, TILE_VALUES, search_in_tiles

_QUERY_ROWS = 128
_CORPUS_ROWS = 2048
_RECOMPUTED_VALUES = 1 << 20
_MAX_QUANTISED_CODE = 127
# Tolerance added to each quantisation error, relative to the vector's norm, for floating-point error.
_SLACK = 2.0**-30


def nearest_neighbours(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    skip_own_id: bool = True,
    tile_values: int = TILE_VALUES,
) -> DataFrame:
    """Return the top ``k`` inner products per query as query_id, rank (1-based), id and score.

    Both inputs need an integer ``id`` and a ``vector``. Scores are summed in double precision in
    component order. Ties go to the smaller id, and all candidates are returned if there are fewer
    than ``k``. Shorter vectors are zero-padded.

    Rows with a null id are dropped, as are vectors that are null, empty, all zero, or contain a null
    or non-finite component. Rows are deduplicated by id, keeping the vector that sorts first. Other
    columns are not read, and the result is empty if either input is.
    """
    is_valid = f"{FINITE_VECTOR} AND exists(vector, x -> x != 0)"
    valid_dfs = (
        df.filter(is_valid).selectExpr("bigint(id) AS id", "vector")
        for df in (queries, corpus)
    )
    return search_in_tiles(
        *valid_dfs, _search_tile, pa.float64(), k, skip_own_id, tile_values
    )


class QuantisedVectors:
    """Vectors approximated as ``scale * codes``, with the L2 norm of each vector and its residual."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.scale = np.abs(vectors).max(axis=1, keepdims=True) / _MAX_QUANTISED_CODE
        self.codes = np.rint(vectors / self.scale).astype(np.int8)
        self.length = np.linalg.norm(vectors, axis=1)
        residuals = vectors - self.scale * self.codes
        self.error = np.linalg.norm(residuals, axis=1) + _SLACK * self.length

    def score_bounds(self, other: QuantisedVectors) -> tuple[np.ndarray, np.ndarray]:
        """Compute lower and upper bounds on each pair's inner product from the quantised codes."""
        # BLAS has no integer matrix multiplication, but floats represent these sums exactly.
        dtype = (
            np.float32
            if self.codes.shape[1] * _MAX_QUANTISED_CODE**2 < 2**24
            else np.float64
        )
        estimate = (self.codes.astype(dtype) @ other.codes.astype(dtype).T) * self.scale
        estimate *= other.scale.T
        # With a = a' + e and b = b' + f, the error ab - a'b' = af + eb' is bounded by Cauchy-Schwarz.
        norms = np.column_stack([self.length, self.error])
        margin = norms @ np.stack([other.error, other.length + other.error])
        return estimate - margin, estimate + margin


def _search_tile(queries: pa.Table, shard: pa.Table, k: int) -> Iterator[tuple]:
    dim = max(
        pc.max(pc.list_value_length(table["vector"])).as_py()
        for table in (queries, shard)
    )
    corpus_blocks = list(_iter_quantised_blocks(shard, _CORPUS_ROWS, dim))
    for query_block in _iter_quantised_blocks(queries, _QUERY_ROWS, dim):
        heaps: list[list[tuple[float, int]]] = [[] for _ in query_block.ids]
        for corpus_block in corpus_blocks:
            _update_top_k_heaps(heaps, query_block, corpus_block, k)
        for heap in heaps:
            yield [-negated_id for _, negated_id in heap], [score for score, _ in heap]


def _iter_quantised_blocks(
    table: pa.Table, batch_size: int, dim: int
) -> Iterator[QuantisedVectors]:
    for batch in table.combine_chunks().to_batches(batch_size):
        vectors = np.zeros((batch.num_rows, dim))
        lengths = batch["vector"].value_lengths().to_numpy()
        vectors[np.arange(dim) < lengths[:, None]] = (
            batch["vector"].flatten().to_numpy()
        )
        yield QuantisedVectors(batch["id"].to_numpy(), vectors)


def _update_top_k_heaps(
    heaps: list[list], queries: QuantisedVectors, block: QuantisedVectors, k: int
) -> None:
    """Update each query's top-``k`` heap of (score, -id) with the candidates in one corpus block."""
    lower_bounds, upper_bounds = queries.score_bounds(block)
    thresholds = kth_scores = np.array(
        [heap[0][0] if len(heap) == k else -np.inf for heap in heaps]
    )
    if len(block.ids) >= k:
        thresholds = np.maximum(
            kth_scores, np.partition(lower_bounds, -k, axis=1)[:, -k]
        )
    candidate_pairs = np.argwhere(upper_bounds >= thresholds[:, None])
    num_batches = 1 + len(candidate_pairs) * block.codes.shape[1] // _RECOMPUTED_VALUES
    for pairs in np.array_split(candidate_pairs, num_batches):
        query_idx, corpus_idx = pairs.T
        # cumsum fixes the summation order, so equal vectors get equal scores in every tile.
        scores = np.cumsum(
            queries.vectors[query_idx] * block.vectors[corpus_idx], axis=1
        )[:, -1]
        is_better = scores > kth_scores[query_idx]
        entries = zip(
            scores[is_better].tolist(), block.ids[corpus_idx[is_better]].tolist()
        )
        for heap_idx, (score, id_) in zip(query_idx[is_better].tolist(), entries):
            push = heapq.heappush if len(heaps[heap_idx]) < k else heapq.heappushpop
            push(heaps[heap_idx], (score, -id_))
