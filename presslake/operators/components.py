"""Connected components, and edge generation for strings at edit distance 1."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presslake.operators.sizing import broadcast_if_small
from presslake.operators.staging import drop_staged, stage, stage_with_metrics

EDGES_PER_TASK = 1_000_000


def build_single_edit_edges(df: DataFrame, column: str) -> DataFrame:
    """Build edges ``(a, b)`` with the same connectivity as the strings' edit-distance-1 graph.

    Each distinct string is keyed by itself and by each single-character deletion variant
    (``stem``). If a stem is itself an input string, all other strings with that key are one
    insertion away from it. Otherwise, strings with the same deletion position differ by one
    substitution. In both cases one edge per string and key is enough, which avoids pairwise
    comparison. A stem has at most one string per position and character, regardless of input size.
    """
    positions = df.selectExpr(
        f"{column} AS a", f"explode(sequence(0, length({column}))) AS gap"
    )
    stems = positions.selectExpr(
        "a", "gap", "IF(gap = 0, a, overlay(a, '', gap, 1)) AS stem"
    )
    exact_match = "max(IF(gap = 0, a, NULL)) OVER (PARTITION BY stem)"
    substitution_match = "min(a) OVER (PARTITION BY stem, gap)"
    matched = stems.selectExpr("*", f"{exact_match} AS whole")
    return matched.selectExpr(
        "a", f"coalesce(whole, {substitution_match}) AS b"
    ).filter("a != b")


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return a ``component`` label for each ``node`` of the undirected edges ``(a, b)``.

    Uses randomised contraction (Boegeholz, Brand and Todor, 2020): each node gets a random rank
    and is mapped to the lowest-ranked node it is known to reach, then the edges are relabeled.
    The graph shrinks by a constant factor per iteration, so even a long chain converges in a
    logarithmic number of steps. All join inputs are staged, which lets Spark split the skewed
    partitions caused by high-degree nodes.
    """
    mappings: list[DataFrame] = []
    edges, num_edges = _stage_distinct_edges(edges)
    while num_edges:
        iteration = len(mappings)
        num_tasks = math.ceil(num_edges / edges_per_task)
        local_roots = _find_local_roots(edges.coalesce(num_tasks), iteration)
        if num_tasks == 1:
            # A single task has fully contracted the remaining graph.
            mappings.append(stage(local_roots.toDF("node", "component"), "renaming"))
            break
        min_root = F.expr(f"min_by(root, xxhash64({iteration}, root)) AS component")
        mappings.append(
            mapping := stage(local_roots.groupBy("node").agg(min_root), "renaming")
        )
        contracted, num_edges = _stage_distinct_edges(
            relabel(relabel(edges, "a", mapping), "b", mapping)
        )
        drop_staged(edges)
        edges = contracted
    if not mappings:
        return edges.toDF("node", "component")
    drop_staged(edges)
    labels = mappings.pop()
    for earlier_mapping in reversed(mappings):
        old_labels = labels
        labels = stage(relabel(earlier_mapping, "component", labels), "labels")
        drop_staged(earlier_mapping, old_labels)
    return labels


def relabel(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace nodes in ``column`` with their labels from ``mapping``, keeping unmapped values."""
    joined = df.join(
        broadcast_if_small(mapping.toDF(column, "new_name")), column, "left"
    )
    return joined.withColumn(column, F.coalesce("new_name", column)).select(*df.columns)


def _stage_distinct_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    """Drop self-loops, deduplicate and stage the edges, counting them in the same pass."""
    deduped = (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
    staged, metrics = stage_with_metrics(deduped, "edges", edges="count(*)")
    return staged, metrics["edges"]


def _find_local_roots(edges: DataFrame, iteration: int) -> DataFrame:
    """Find the lowest-ranked ``root`` reachable from each node within each partition.

    The root ranks no higher than any of the node's neighbors, which is all contraction requires.
    """

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        # Low endpoints come first, sorted by rank, so the smallest index has the lowest rank.
        endpoints = pa.concat_arrays(
            [batch[col] for col in ("low", "high") for batch in batches]
        )
        nodes = endpoints.dictionary_encode()
        low, high = np.split(nodes.indices.to_numpy(), 2)
        root = np.arange(len(nodes.dictionary))
        while (root[low] != root[high]).any():
            min_roots, max_roots = np.sort([root[low], root[high]], axis=0)
            np.minimum.at(root, max_roots, min_roots)
            while (root[root] != root).any():
                root = root[root]
        yield pa.record_batch(
            {"node": nodes.dictionary, "root": nodes.dictionary.take(root)}
        )

    a, b = (
        f"struct(xxhash64({iteration}, {col}) AS draw, {col} AS name)" for col in "ab"
    )
    node_type = edges.schema["a"].dataType.simpleString()
    return (
        edges.selectExpr(f"least({a}, {b}) AS low", f"greatest({a}, {b}).name AS high")
        .sortWithinPartitions("low.draw")
        .selectExpr("low.name AS low", "high")
        .mapInArrow(label_partition, f"node {node_type}, root {node_type}")
    )
