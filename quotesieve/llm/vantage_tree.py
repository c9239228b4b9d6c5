"""Per-shard vantage-point tree (Yianilos, 1993) for maximum inner product search.

The inner product is not a metric, so the tree is built on transformed vectors. They are scaled to at most unit norm
and augmented with one coordinate that makes the norm exactly one (Bachrach et al., 2014). Queries use zero for that
coordinate. A smaller distance to the query then means a larger inner product, and the triangle inequality holds.
"""

from typing import NamedTuple, Self

import numpy as np

from quotesieve.llm.arrays import may_overflow

_LEAF_SIZE = 64
# Distances lie between 0 and 2 and are square roots of rounded sums, so they are accurate to within this tolerance.
_ROUNDING_TOLERANCE = 1e-6
_PAIR_BATCH_SIZE = 4096


@may_overflow
def _norms(vectors: np.ndarray) -> np.ndarray:
    max_abs = np.abs(vectors).max(axis=1)
    return np.minimum(
        max_abs * np.linalg.norm(vectors / max_abs[:, None], axis=1),
        np.finfo(float).max,
    )


def _cosine_to_distance(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


class VantageTree(NamedTuple):
    """A balanced tree over ``vectors``, which are stored in leaf order.

    Node ``n`` has children ``2n + 1`` and ``2n + 2``, holding the halves of its points nearer to and farther from
    ``vantages[n]``. ``shells`` holds each node's minimum and maximum distance from its parent's vantage point.
    """

    ids: np.ndarray
    vectors: np.ndarray
    vantages: np.ndarray
    shells: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray) -> Self:
        norms = _norms(vectors)
        points = np.column_stack(
            (vectors / norms.max(), np.sqrt(1 - (norms / norms.max()) ** 2))
        )
        n_internal = (1 << ((len(ids) - 1) // _LEAF_SIZE).bit_length()) - 1
        order = np.argsort(ids)
        node_ranges = [(0, len(ids))]
        vantages = np.empty((n_internal, points.shape[1]))
        shells = np.zeros((2 * n_internal + 1, 2))
        for node in range(n_internal):
            start, end = node_ranges[node]
            members = order[start:end]
            half = (end - start) // 2
            # The last point is the farthest from the parent's vantage point. Boundary points give the best splits.
            vantages[node] = points[members[-1]]
            distances = _cosine_to_distance(points[members] @ vantages[node])
            by_distance = np.argsort(distances, kind="stable")
            order[start:end] = members[by_distance]
            shells[2 * node + 1 : 2 * node + 3] = distances[
                by_distance[[0, half - 1, half, -1]]
            ].reshape(2, 2)
            node_ranges += [(start, start + half), (start + half, end)]
        return cls(ids[order], vectors[order], vantages, shells)

    @may_overflow
    def may_reach(self, queries: np.ndarray, min_scores: np.ndarray) -> np.ndarray:
        """Return whether any vector could reach each query's minimum score, based on the vectors' bounding ball."""
        scale = _norms(self.vectors).max()
        query_norms = _norms(queries)
        centroid = (self.vectors / scale).mean(axis=0)
        radius = np.linalg.norm(self.vectors / scale - centroid, axis=1).max()
        upper_bounds = np.minimum(queries / query_norms[:, None] @ centroid + radius, 1)
        return upper_bounds + _ROUNDING_TOLERANCE >= min_scores / query_norms / scale

    @may_overflow
    def search(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        factor: float,
        min_scores: np.ndarray | float = -np.inf,
    ) -> "Search":
        """Find the top ``k`` points for a batch of queries, excluding the point with each query's own id.

        A node is pruned for a query if the triangle inequality puts all its points farther away than ``1 / factor``
        times the current k-th best distance. A factor of 1 gives an exact search. Points that score below the
        query's entry in ``min_scores`` may be omitted.
        """
        search = Search(self, query_ids, queries, k, min_scores)
        all_rows = np.arange(len(queries))
        initial_leaves = np.empty(len(queries), np.int64)

        def get_children(node: int, start: int, end: int, rows: np.ndarray) -> zip:
            distances = _cosine_to_distance(
                search.directions[rows] @ self.vantages[node, :-1]
            )
            nodes = (2 * node + 1, 2 * node + 2)
            middle = start + (end - start) // 2
            bounds = [
                np.maximum(min_dist - distances, distances - max_dist)
                for min_dist, max_dist in self.shells[[*nodes]]
            ]
            return zip(nodes, (start, middle), (middle, end), bounds, strict=True)

        def scan_initial_leaves(
            node: int, start: int, end: int, rows: np.ndarray
        ) -> None:
            if node >= len(self.vantages):
                initial_leaves[rows] = node
                return search.scan(start, end, rows)
            (*inner, inner_bounds), (*outer, outer_bounds) = get_children(
                node, start, end, rows
            )
            scan_initial_leaves(*inner, rows[inner_bounds <= outer_bounds])
            scan_initial_leaves(*outer, rows[inner_bounds > outer_bounds])

        def visit(
            node: int, start: int, end: int, rows: np.ndarray, lower_bounds: np.ndarray
        ) -> None:
            within_radius = (
                factor * lower_bounds <= search.radii[rows] + _ROUNDING_TOLERANCE
            )
            rows = rows[within_radius]
            lower_bounds = lower_bounds[within_radius]
            if node >= len(self.vantages):
                return search.scan(start, end, rows[initial_leaves[rows] != node])
            for *child, child_bounds in (
                get_children(node, start, end, rows) if len(rows) else ()
            ):
                visit(*child, rows, np.maximum(lower_bounds, child_bounds))

        # Descend greedily to one leaf per query to get an initial pruning radius.
        scan_initial_leaves(0, 0, len(self.ids), all_rows)
        visit(0, 0, len(self.ids), all_rows, np.zeros(len(queries)))
        return search


class Search:
    """The running top-k ``ids`` and ``scores`` for each query, best first. Unfilled slots have a score of ``-inf``."""

    def __init__(
        self,
        tree: VantageTree,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        min_scores: np.ndarray,
    ):
        self._tree = tree
        self._query_ids = query_ids
        self._queries = queries
        self._query_norms = _norms(queries)
        self._scale = _norms(tree.vectors).max()
        self.directions = queries / self._query_norms[:, None]
        self.ids = np.zeros((len(queries), k), np.int64)
        self.scores = np.full((len(queries), k), -np.inf)
        self.radii = _cosine_to_distance(min_scores / self._query_norms / self._scale)
        self.n_compared = 0

    def scan(self, start: int, end: int, rows: np.ndarray) -> None:
        """Score one leaf's points against the queries indexed by ``rows`` and update their top-k results."""
        ids = self._tree.ids[start:end]
        vectors = self._tree.vectors[start:end]
        min_cosines = 1 - (self.radii[rows, None] + _ROUNDING_TOLERANCE) ** 2 / 2
        is_candidate = self.directions[rows] @ (vectors.T / self._scale) >= min_cosines
        is_candidate &= ids != self._query_ids[rows, None]
        self.n_compared += is_candidate.size
        has_candidates = is_candidate.any(axis=1)
        rows = rows[has_candidates]
        pairs = np.argwhere(is_candidate[has_candidates])

        # Sum left to right so equal vectors get equal scores at any position. A matrix product does not guarantee this.
        scores = np.full((len(rows), len(ids)), -np.inf)
        for offset in range(0, len(pairs), _PAIR_BATCH_SIZE):
            row, point = pairs[offset : offset + _PAIR_BATCH_SIZE].T
            scores[row, point] = np.cumsum(
                self._queries[rows[row]] * vectors[point], axis=1
            )[:, -1]
        scores[~np.isfinite(scores)] = -np.inf

        ids = np.hstack((self.ids[rows], np.broadcast_to(ids, scores.shape)))
        scores = np.hstack((self.scores[rows], scores))
        top_k = np.lexsort((ids, -scores))[:, : self.ids.shape[1]]
        self.ids[rows], self.scores[rows] = np.take_along_axis(
            ids, top_k, 1
        ), np.take_along_axis(scores, top_k, 1)
        kth_distances = _cosine_to_distance(
            self.scores[rows, -1] / self._query_norms[rows] / self._scale
        )
        self.radii[rows] = np.minimum(self.radii[rows], kth_distances)
