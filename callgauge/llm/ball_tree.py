"""A ball tree over one shard of integer vectors, for exact maximum inner-product search.

For a query ``q``, ``<q, centre> + |q| * radius`` is an upper bound on the scores in a node (Ram and
Gray, 2012). Each query visits the child with the higher bound first, and prunes nodes whose bound
is below its current kth score. Queries that follow the same branch are batched into one matrix.
"""

from dataclasses import dataclass

import numpy as np

# Sentinel for an empty top-k slot; lower than any valid score.
NO_SCORE = -(2**63) + 1

# Relative padding on each radius, so that rounding error never pushes a bound below a score.
_TOLERANCE = 1e-9


@dataclass
class TopKResults:
    """Running top-k ``scores`` and ``ids`` per query, with pruning thresholds in ``floors``."""

    scores: np.ndarray
    ids: np.ndarray
    floors: np.ndarray

    def offer(
        self, query_indices: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> None:
        meets_threshold = scores.max(axis=1) >= self.floors[query_indices]
        query_indices = query_indices[meets_threshold]
        scores = scores[meets_threshold]
        ids = np.hstack([self.ids[query_indices], np.broadcast_to(ids, scores.shape)])
        scores = np.hstack([self.scores[query_indices], scores])
        top_k = np.lexsort((ids, -scores))[:, : self.ids.shape[1]]
        self.ids[query_indices] = np.take_along_axis(ids, top_k, axis=1)
        self.scores[query_indices] = np.take_along_axis(scores, top_k, axis=1)
        self.floors[query_indices] = np.maximum(
            self.floors[query_indices], self.scores[query_indices, -1]
        )


class BallTree:
    """A node bounding ``vectors``, split recursively along its widest direction to ``leaf_size``."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf_size: int):
        self.centre = vectors.mean(axis=0)
        offsets = vectors - self.centre
        distances = np.linalg.norm(offsets, axis=1)
        self.reach = distances.max() + np.linalg.norm(self.centre)
        self.radius = distances.max() + _TOLERANCE * self.reach
        self.children: list[BallTree] = []
        if len(ids) <= leaf_size:
            self.ids, self.vectors = ids, vectors
            return
        pivot_a = offsets[distances.argmax()]
        pivot_b = offsets[np.linalg.norm(offsets - pivot_a, axis=1).argmax()]
        for indices in np.array_split(np.argsort(offsets @ (pivot_a - pivot_b)), 2):
            self.children.append(BallTree(ids[indices], vectors[indices], leaf_size))

    def search(
        self, ids: np.ndarray, queries: np.ndarray, thresholds: np.ndarray, k: int
    ) -> TopKResults:
        """Return each query's top ``k``, excluding self-matches.

        Results that score below the query's threshold may be omitted.
        """
        shape = len(ids), k
        results = TopKResults(
            np.full(shape, NO_SCORE), np.zeros(shape, np.int64), thresholds.copy()
        )
        float_queries = queries.astype(np.float64)
        norms = np.linalg.norm(float_queries, axis=1)

        def score_leaf(leaf: BallTree, active: np.ndarray) -> np.ndarray:
            # Floating-point products are much faster, and exact as long as they stay below 2^53.
            query_matrix = (
                float_queries if norms[active].max() * leaf.reach < 2**52 else queries
            )
            scores = (query_matrix[active] @ leaf.vectors.T).astype(np.int64)
            return np.where(ids[active, None] == leaf.ids, NO_SCORE, scores)

        def visit(node: BallTree, active: np.ndarray, bounds: np.ndarray) -> None:
            active = active[bounds >= results.floors[active]]
            if not len(active):
                return
            if not node.children:
                results.offer(active, score_leaf(node, active), node.ids)
                return
            left, right = node.children
            left_bounds, right_bounds = (
                float_queries[active] @ child.centre + norms[active] * child.radius
                for child in node.children
            )
            left_first = left_bounds >= right_bounds
            visit(left, active[left_first], left_bounds[left_first])
            visit(right, active, right_bounds)
            visit(left, active[~left_first], left_bounds[~left_first])

        visit(self, np.arange(len(ids)), np.full(len(ids), np.inf))
        return results
