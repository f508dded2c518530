"""Brute-force reference implementations in plain Python, used to verify the Spark jobs."""

from __future__ import annotations

import re
import string
from collections import Counter
from collections.abc import Iterable
from itertools import permutations

import numpy as np


def tokens(text: str | None) -> list[str]:
    normalized = (
        (text or "").lower().translate(str.maketrans("", "", string.punctuation))
    )
    return [token for token in re.split(f"[{string.whitespace}]", normalized) if token]


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


def nearest(text: str | None, vocabulary: list[tuple[int, str]]) -> tuple | None:
    """Return the best match's edit distance, ID and name, and the match count at that distance."""
    if text in (None, "", "None") or not vocabulary:
        return None
    ranked = sorted(
        (edit_distance(text, name), name_id, name) for name_id, name in vocabulary
    )
    return (*ranked[0], sum(distance == ranked[0][0] for distance, _, _ in ranked))


def latest_scores(entries: Iterable[tuple]) -> dict[str, float]:
    scores = {}
    for _, article_id, _, raw_score in sorted(entries, key=lambda entry: entry[0]):
        try:
            value = float(raw_score)
        except (TypeError, ValueError):
            continue
        if 0 <= value <= 1:
            scores[article_id] = value
    return scores


def subjects(article: dict, kind: str) -> list[str]:
    """Return the non-empty keyword values of one kind in upper case, including duplicates."""
    keywords = filter(None, article.get("keywords") or [])
    return [k["value"].upper() for k in keywords if k["name"] == kind and k["value"]]


def mentioned_states(article: dict, states: list[tuple[str, bool]]) -> list[str]:
    locations = subjects(article, "glocations")
    return [
        name for location in locations for name, _ in states if name.upper() == location
    ]


def link_weights(groups: Iterable[Iterable[str]]) -> Counter:
    """Count the groups in which each ordered pair of distinct members co-occurs."""
    return Counter(pair for group in groups for pair in permutations(set(group), 2))


def pagerank(weights: Counter, damping: float = 0.85) -> dict[str, float]:
    index = {node: i for i, node in enumerate({src for src, _ in weights})}
    adjacency = np.zeros((len(index), len(index)))
    for (src, dst), weight in weights.items():
        adjacency[index[src], index[dst]] = weight
    coefficients = np.eye(len(index)) - damping * adjacency / adjacency.sum(axis=0)
    ranks = np.linalg.solve(
        coefficients, np.full(len(index), (1 - damping) / len(index))
    )
    return dict(zip(index, ranks))


def components(edges: Iterable[tuple]) -> set[frozenset]:
    component_by_node: dict[object, frozenset] = {}
    for a, b in edges:
        merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
            b, frozenset([b])
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return {component for component in component_by_node.values() if len(component) > 1}
