"""A navigable graph over vectors, for searches by largest inner product.

The graph is built by inserting vectors in random order: a greedy beam search
proposes neighbours, and robust pruning keeps an edge only if no kept neighbour is
clearly closer to the candidate, so that edges point in diverse directions.
Vectors get one extra component that gives all the same length; their order by
distance then equals the order by inner product.  All steps handle many vectors at
once.
"""

from __future__ import annotations

import numpy as np

DEGREE = 32
BUILD_BEAM = 96
# Of squared distances.
RELAXATION = 1.5
ENTRIES = 16
_BATCH = 512
_EXPANDED_PER_STEP = 4


def equal_length(vectors: np.ndarray) -> np.ndarray:
    """Append the component that lifts every vector to the largest length."""
    squares = np.einsum("ij,ij->i", vectors, vectors)
    return np.column_stack([vectors, np.sqrt(np.maximum(squares.max() - squares, 0))]).astype(np.float32)


def beam_search(points: np.ndarray, graph: np.ndarray, entries: np.ndarray, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """For each query the ``beam`` best points met, best first, and their inner products.

    ``graph`` holds each point's neighbours (-1: none); unused places of a beam are -1.
    ``beam`` must be larger than ``_EXPANDED_PER_STEP``.
    """
    count = len(queries)
    rows = np.arange(count)[:, None]
    seen = np.zeros((count, len(points) + 1), bool)
    seen[:, -1] = True
    found = np.full((count, beam), -1)
    scores = np.full((count, beam), -np.inf, np.float32)
    expanded = np.ones((count, beam), bool)
    start = entries[:beam]
    found[:, : len(start)], scores[:, : len(start)], expanded[:, : len(start)] = start, queries @ points[start].T, False
    seen[:, start] = True
    while True:
        open_scores = np.where(expanded, -np.inf, scores)
        active = np.flatnonzero(np.isfinite(open_scores).any(axis=1))
        if not len(active):
            break
        at = np.arange(len(active))[:, None]
        chosen = np.argpartition(-open_scores[active], _EXPANDED_PER_STEP, axis=1)[:, :_EXPANDED_PER_STEP]
        usable = np.isfinite(open_scores[active][at, chosen])
        expanded[active[:, None], chosen] = True
        near = np.where(usable[:, :, None], graph[found[active][at, chosen]], -1).reshape(len(active), -1)
        near = np.sort(near, axis=1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
        near[seen[active[:, None], near]] = -1
        seen[active[:, None], near] = True
        new_scores = np.einsum("ijk,ik->ij", points[near], queries[active])
        new_scores[near < 0] = -np.inf
        all_found = np.concatenate([found[active], near], axis=1)
        all_scores = np.concatenate([scores[active], new_scores], axis=1)
        all_expanded = np.concatenate([expanded[active], near < 0], axis=1)
        best = np.argpartition(-all_scores, beam - 1, axis=1)[:, :beam]
        found[active], scores[active], expanded[active] = all_found[at, best], all_scores[at, best], all_expanded[at, best]
    order = np.argsort(-scores, axis=1)
    return found[rows, order], scores[rows, order]


def robust_prune(points: np.ndarray, owners: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """At most ``DEGREE`` diverse neighbours for each owner out of its candidates (-1: none)."""
    candidates = np.sort(candidates, axis=1)
    candidates[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = -1
    candidates[candidates == owners[:, None]] = -1
    vectors = points[candidates]
    square = float(points[0] @ points[0])
    distance = np.maximum(square - np.einsum("ijk,ik->ij", vectors, points[owners]), 0)
    distance[candidates < 0] = np.inf
    kept = np.full((len(owners), DEGREE), -1)
    rows = np.arange(len(owners))
    for place in range(DEGREE):
        nearest = distance.argmin(axis=1)
        usable = np.isfinite(distance[rows, nearest])
        if not usable.any():
            break
        kept[usable, place] = candidates[rows, nearest][usable]
        between = np.maximum(square - np.einsum("ijk,ik->ij", vectors, vectors[rows, nearest]), 0)
        distance[RELAXATION * between <= distance] = np.inf
        distance[rows, nearest] = np.inf
    return kept


def _add_reverse_edges(points: np.ndarray, graph: np.ndarray, sources: np.ndarray) -> None:
    targets = graph[sources].ravel()
    origins = np.repeat(sources, DEGREE)[targets >= 0]
    targets = targets[targets >= 0]
    order = np.argsort(targets, kind="stable")
    targets, origins = targets[order], origins[order]
    owners, first, counts = np.unique(targets, return_index=True, return_counts=True)
    incoming = np.full((len(owners), int(counts.max(initial=0))), -1)
    incoming[np.repeat(np.arange(len(owners)), counts), np.arange(len(targets)) - np.repeat(first, counts)] = origins
    for low in range(0, len(owners), _BATCH):
        some = slice(low, low + _BATCH)
        graph[owners[some]] = robust_prune(points, owners[some], np.concatenate([graph[owners[some]], incoming[some]], axis=1))


def build_graph(points: np.ndarray, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """``(graph, entries)`` for points from ``equal_length``.

    Searches start from the entries: some points at random, and some of the originally
    longest vectors, which have the largest inner products with many queries.
    """
    random = np.random.default_rng(seed)
    order = random.permutation(len(points))
    graph = np.full((len(points) + 1, DEGREE), -1, np.int64)
    longest = np.argsort(points[:, -1], kind="stable")[:ENTRIES]
    entries = np.unique(np.concatenate([order[:ENTRIES], longest]))
    done = 0
    while done < len(order):
        batch = order[done: done + min(_BATCH, max(16, done))]
        if done:
            found, _ = beam_search(points, graph, entries, points[batch], BUILD_BEAM)
        else:
            found = np.tile(batch, (len(batch), 1))
        graph[batch] = robust_prune(points, batch, np.concatenate([found, graph[batch]], axis=1))
        _add_reverse_edges(points, graph, batch)
        done += len(batch)
    return graph, entries
