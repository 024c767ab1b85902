"""Batched branch-and-bound maximum inner product search over one shard of vectors.

Ram and Gray, "Maximum Inner-Product Search Using Cone Trees" (2012). No vector in a ball with
centre c and radius r has a greater inner product with q than q.c + |q| r.

Bounds are doubles with a tolerance for rounding error. Scores have the same dtype as the vectors,
so scores of integer vectors are exact.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np

LEAF_SIZE = 128

# Integer scores saturate at this magnitude instead of overflowing a long.
MAX_SCORE = 2**63 - 1

NO_ID = np.iinfo(np.int64).max

# Radii are padded by this fraction of the ball's extent, so rounding never prunes a valid result.
_BOUND_TOLERANCE = 1e-9


def sentinel_score(dtype: np.dtype) -> float:
    """Return a score lower than any real score of the given dtype."""
    return -MAX_SCORE - 1 if dtype.kind == "i" else -np.inf


@dataclass(eq=False)
class BallTreeNode:
    """A ball tree node. Leaves hold ``ids`` and ``vectors``; internal nodes have two children."""

    centre: np.ndarray
    radius: float
    least_id: int
    halves: tuple[BallTreeNode, ...] = ()
    ids: np.ndarray | None = None
    vectors: np.ndarray | None = None

    @classmethod
    def around(cls, ids: np.ndarray, vectors: np.ndarray) -> BallTreeNode:
        """Build a tree by recursive median splits along the line between two distant vectors."""
        centre = vectors.mean(axis=0)
        distances = np.linalg.norm(vectors - centre, axis=1)
        radius = distances.max() + _BOUND_TOLERANCE * (
            distances.max() + np.linalg.norm(centre)
        )
        if len(ids) <= LEAF_SIZE:
            return cls(centre, radius, ids.min(), ids=ids, vectors=vectors)
        pivot_a = vectors[distances.argmax()].astype(float)
        pivot_b = vectors[np.linalg.norm(vectors - pivot_a, axis=1).argmax()]
        order = np.lexsort((ids, vectors @ (pivot_b - pivot_a)))
        children = (
            cls.around(ids[indices], vectors[indices])
            for indices in np.array_split(order, 2)
        )
        return cls(centre, radius, ids.min(), tuple(children))

    def to_bytes(self) -> list[bytes]:
        """Serialise leaf ids and vectors, and each node's leaf size, centre and radius, in preorder."""
        nodes = list(self._top_down())
        leaves = [node for node in nodes if not node.halves]
        arrays = (
            np.concatenate([leaf.ids for leaf in leaves], dtype="<i8"),
            np.concatenate([leaf.vectors for leaf in leaves]),
            np.array([0 if node.halves else len(node.ids) for node in nodes], "<i8"),
            np.array([node.centre for node in nodes], "<f8"),
            np.array([node.radius for node in nodes], "<f8"),
        )
        return [array.tobytes() for array in arrays]

    @classmethod
    def from_bytes(cls, buffers: Sequence[bytes], dtype: np.dtype) -> BallTreeNode:
        """Deserialise the output of ``to_bytes`` without copying the buffers."""
        dtypes = ("<i8", dtype, "<i8", "<f8", "<f8")
        ids, vectors, sizes, centres, radii = map(np.frombuffer, buffers, dtypes)
        vectors = vectors.reshape(len(ids), -1)
        node_records = zip(
            sizes, sizes.cumsum(), centres.reshape(len(sizes), -1), radii
        )

        def read_node() -> BallTreeNode:
            size, stop, centre, radius = next(node_records)
            if size:
                rows = slice(stop - size, stop)
                return cls(
                    centre,
                    radius,
                    ids[rows].min(),
                    ids=ids[rows],
                    vectors=vectors[rows],
                )
            children = read_node(), read_node()
            return cls(
                centre, radius, min(child.least_id for child in children), children
            )

        return read_node()

    def _top_down(self) -> Iterator[BallTreeNode]:
        yield self
        for child in self.halves:
            yield from child._top_down()


class TopKSearch:
    """Tracks the top ``k`` results for a block of queries, by score descending, then id ascending.

    Each query starts from a *threshold*, the kth result found in other shards. Only vectors that
    outrank the threshold are kept, and nodes that cannot improve the current kth result are pruned.
    """

    def __init__(
        self,
        queries: np.ndarray,
        query_ids: np.ndarray | None,
        threshold_scores: np.ndarray,
        threshold_ids: np.ndarray,
        k: int,
    ) -> None:
        self._queries = queries
        self._rounded = queries.astype(float)
        self._own_ids = query_ids
        self._norms = np.linalg.norm(queries, axis=1)
        self._bar = threshold_scores[:, None], threshold_ids[:, None]
        self._scores, self._ids = (np.repeat(values, k, axis=1) for values in self._bar)
        self.n_products = 0

    def run(self, root: BallTreeNode) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Search a tree and return the query index, vector id and score of each hit."""
        all_queries = np.arange(len(self._queries))
        # Scan each query's most promising leaf first to get an initial kth score for pruning.
        seed_queries_by_leaf = dict(self._descend(root, all_queries))
        for leaf, seed_queries in seed_queries_by_leaf.items():
            self._scan(leaf, seed_queries)

        tie_breaker = count()
        heap = [
            (0.0, next(tie_breaker), root, all_queries, self._bounds(root, all_queries))
        ]
        while heap:
            _, _, node, active, bounds = heapq.heappop(heap)
            kth_best = self._scores[active, -1], self._ids[active, -1]
            active = active[_ranks_higher(bounds, node.least_id, *kth_best)]
            if node in seed_queries_by_leaf:
                active = np.setdiff1d(
                    active, seed_queries_by_leaf[node], assume_unique=True
                )
            if not len(active):
                continue
            if not node.halves:
                self._scan(node, active)
            for child in node.halves:
                bounds = self._bounds(child, active)
                heapq.heappush(
                    heap, (-bounds.max(), next(tie_breaker), child, active, bounds)
                )

        is_hit = _ranks_higher(self._scores, self._ids, *self._bar)
        return np.nonzero(is_hit)[0], self._ids[is_hit], self._scores[is_hit]

    def _bounds(self, node: BallTreeNode, active: np.ndarray) -> np.ndarray:
        return self._rounded[active] @ node.centre + self._norms[active] * node.radius

    def _descend(
        self, node: BallTreeNode, active: np.ndarray
    ) -> Iterator[tuple[BallTreeNode, np.ndarray]]:
        if not node.halves:
            yield node, active
        elif len(active):
            left, right = node.halves
            goes_left = self._bounds(left, active) >= self._bounds(right, active)
            yield from self._descend(left, active[goes_left])
            yield from self._descend(right, active[~goes_left])

    def _products(self, leaf: BallTreeNode, active: np.ndarray) -> np.ndarray:
        """Compute inner products in the fastest dtype that keeps every integer partial sum exact."""
        dtype = self._queries.dtype
        max_magnitude = self._norms[active].max(initial=0) * (
            np.linalg.norm(leaf.centre) + leaf.radius
        )
        if dtype.kind == "f" or max_magnitude < 2**52:
            return (self._rounded[active] @ leaf.vectors.T).astype(dtype, copy=False)
        if max_magnitude < 2**62:
            return self._queries[active] @ leaf.vectors.T
        exact_products = self._queries[active].astype(object) @ leaf.vectors.T.astype(
            object
        )
        return exact_products.clip(-MAX_SCORE, MAX_SCORE).astype(dtype)

    def _scan(self, leaf: BallTreeNode, active: np.ndarray) -> None:
        scores = self._products(leaf, active)
        self.n_products += scores.size
        is_better = _ranks_higher(
            scores, leaf.ids, self._scores[active, -1:], self._ids[active, -1:]
        )
        if self._own_ids is not None:
            is_better &= leaf.ids != self._own_ids[active, None]
        improves = is_better.any(axis=1)
        active = active[improves]
        is_better = is_better[improves]
        scores = np.where(is_better, scores[improves], sentinel_score(scores.dtype))
        scores = np.hstack([self._scores[active], scores])
        ids = np.hstack([self._ids[active], np.where(is_better, leaf.ids, NO_ID)])
        top_k = np.lexsort((~ids, scores))[:, ::-1][:, : self._scores.shape[1]]
        self._scores[active] = np.take_along_axis(scores, top_k, axis=1)
        self._ids[active] = np.take_along_axis(ids, top_k, axis=1)


def _ranks_higher(scores, ids, other_scores, other_ids) -> np.ndarray:
    return (scores > other_scores) | ((scores == other_scores) & (ids < other_ids))
