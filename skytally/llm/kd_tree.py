"""A KD-tree for exact maximum inner product search over a batch of queries."""

import heapq
from dataclasses import dataclass
from itertools import count

import numpy as np

# Sentinel score and id for an empty top-k slot.
NO_SCORE = -(1 << 63)
NO_ID = (1 << 63) - 1


@dataclass(frozen=True)
class Node:
    """A node with a tight bounding box, ``low`` to ``high``. Leaves store points sorted by id."""

    low: np.ndarray
    high: np.ndarray
    children: tuple["Node", ...] = ()
    ids: np.ndarray | None = None
    points: np.ndarray | None = None

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """Return each query's upper bound on the inner product with any point in the box."""
        return np.maximum(queries, 0) @ self.high + np.minimum(queries, 0) @ self.low


def build_tree(ids: np.ndarray, points: np.ndarray, leaf_size: int) -> Node:
    """Split at the median of the widest dimension until leaves have at most ``leaf_size`` points."""
    low, high = points.min(axis=0), points.max(axis=0)
    if len(ids) <= leaf_size:
        order = np.argsort(ids)
        return Node(low, high, ids=ids[order], points=points[order])
    middle = len(ids) // 2
    halves = np.split(
        np.argpartition(points[:, np.argmax(high - low)], middle), [middle]
    )
    return Node(
        low,
        high,
        tuple(build_tree(ids[half], points[half], leaf_size) for half in halves),
    )


def search(
    root: Node,
    query_ids: np.ndarray,
    queries: np.ndarray,
    scores: np.ndarray,
    ids: np.ndarray,
) -> int:
    """Update the top-k ``scores`` and ``ids`` in place and return the number of products computed.

    Both arrays have one row per query, sorted best first, so the last column is the pruning
    threshold. A query skips any node whose upper bound is below its threshold. Nodes are visited
    highest bound first, for all of their active queries at once. A query never matches its own
    id, and ties are broken by the smaller id.

    Scores may be arbitrary-precision Python integers, in which case empty slots hold ``-inf``.
    """
    empty_score = -np.inf if scores.dtype == object else NO_SCORE
    tiebreaker, num_products = count(), 0
    frontier = [
        (0, next(tiebreaker), root, np.arange(len(queries)), root.bounds(queries))
    ]
    while frontier:
        _, _, node, active, bounds = heapq.heappop(frontier)
        active = active[bounds >= scores[active, -1]]
        if not len(active):
            continue
        vectors = queries[active]
        for child in node.children:
            bounds = child.bounds(vectors)
            heapq.heappush(
                frontier, (-bounds.max(), next(tiebreaker), child, active, bounds)
            )
        if node.children:
            continue

        leaf_scores = vectors @ node.points.T
        num_products += leaf_scores.size
        can_improve = leaf_scores.max(axis=1) >= scores[active, -1]
        active = active[can_improve]
        leaf_scores = leaf_scores[can_improve].astype(scores.dtype)
        leaf_scores[query_ids[active, None] == node.ids] = empty_score
        _update_top_k(scores, ids, active, leaf_scores, node.ids)
    return num_products


def _update_top_k(
    scores: np.ndarray,
    ids: np.ndarray,
    active: np.ndarray,
    leaf_scores: np.ndarray,
    leaf_ids: np.ndarray,
) -> None:
    kth_score = scores[active, -1:]
    kth_id = ids[active, -1:]
    k = scores.shape[1]
    row, column = np.nonzero(
        (leaf_scores > kth_score) | ((leaf_scores == kth_score) & (leaf_ids < kth_id))
    )
    rows = np.concatenate((np.repeat(np.arange(len(active)), k), row))
    all_scores = np.concatenate((scores[active].ravel(), leaf_scores[row, column]))
    all_ids = np.concatenate((ids[active].ravel(), leaf_ids[column]))
    order = np.lexsort((all_ids, -1 - all_scores, rows))
    top_k = order[
        np.searchsorted(rows[order], np.arange(len(active)))[:, None] + np.arange(k)
    ]
    scores[active], ids[active] = all_scores[top_k], all_ids[top_k]
