"""Exact maximum inner product search by dual-tree traversal of cover trees.

Cover trees (Beygelzimer et al., 2006) are built over a block of queries and a block of data, and traversed together.
For centres ``q`` and ``r`` with covering radii ``a`` and ``b``, the score of any pair of descendant points is at most
``<q, r> + a|r| + b|q| + ab`` (Curtin and Ram, 2014). A pair of nodes is pruned if this bound is below the lowest k-th
best score among the node's queries. ``vector_search`` decides which blocks are paired.
"""

from functools import cached_property

import numpy as np

# The covering radius shrinks by this factor at each level.
_EXPANSION_BASE = 1.3
# Bounds are padded by this fraction of the maximum possible score to allow for floating-point rounding.
ROUNDING_TOLERANCE = 1e-6
# Scores that overflow a long are clamped to plus or minus this limit.
SCORE_LIMIT = 2**63 - 1
NO_SCORE = -(2**63)


def to_float_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast vectors to a floating-point type wide enough to square them without overflow."""
    points = vectors.astype(np.float64)
    return (
        points
        if np.abs(points).max(initial=0) < 1e100
        else points.astype(np.longdouble)
    )


class CoverTree:
    """A cover tree over integer vectors. Node 0 is the root, and a node's children are numbered consecutively.

    A node holds the rows from ``start`` to ``stop``, all within ``radius`` of the first row, its centre. The first
    child shares its parent's centre, and sibling centres are further apart than their radii.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf_size: int = 1):
        points = to_float_vectors(vectors)
        order = np.arange(len(points))
        ranges = [(0, len(points))]
        radii = []
        children = []
        for start, stop in ranges:
            offsets = points[order[start:stop]] - points[order[start]]
            sq_dists = np.einsum("ij,ij->i", offsets, offsets)
            radii.append(np.sqrt(sq_dists.max()))
            balls = (
                self._cover(offsets, sq_dists)
                if stop - start > leaf_size and radii[-1]
                else []
            )
            children.append(range(len(ranges), len(ranges) + len(balls)))
            if balls:
                order[start:stop] = order[start:stop][np.concatenate(balls)]
                boundaries = np.cumsum([start, *map(len, balls)]).tolist()
                ranges += zip(boundaries, boundaries[1:])
        self.ids = ids[order]
        self.vectors = vectors[order]
        self.points = points[order]
        self.norms = np.linalg.norm(self.points, axis=1)
        self.start, self.stop = np.array(ranges).T
        self.radius = np.array(radii)
        self.children = children
        self.is_leaf = np.array([not child_nodes for child_nodes in children])

    @staticmethod
    def _cover(offsets: np.ndarray, sq_dists: np.ndarray) -> list[np.ndarray]:
        """Greedily partition the points into balls, centring each on the first uncovered point."""
        sq_radius = sq_dists.max() / _EXPANSION_BASE**2
        uncovered = np.ones(len(offsets), bool)
        balls = []
        for centre in range(len(offsets)):
            if uncovered[centre]:
                sq_dists_to_centre = (
                    sq_dists - 2 * (offsets @ offsets[centre]) + sq_dists[centre]
                )
                ball = np.flatnonzero(uncovered & (sq_dists_to_centre <= sq_radius))
                uncovered[ball] = False
                balls.append(ball)
        return balls

    @cached_property
    def integers(self) -> np.ndarray:
        """The vectors as Python integers, whose products never overflow."""
        return np.frompyfunc(int, 1, 1)(self.vectors)

    def rows(self, nodes: np.ndarray) -> np.ndarray:
        """Return the concatenated row indices of the given nodes."""
        sizes = self.stop[nodes] - self.start[nodes]
        return np.repeat(self.stop[nodes] - np.cumsum(sizes), sizes) + np.arange(
            sizes.sum()
        )

    def descend(self, nodes: np.ndarray, radius_threshold: float = 0) -> np.ndarray:
        """Replace each internal node whose radius exceeds ``radius_threshold`` with its children."""
        should_expand = ~self.is_leaf[nodes] & (self.radius[nodes] > radius_threshold)
        return np.concatenate(
            [
                nodes[~should_expand],
                *(self.children[node] for node in nodes[should_expand]),
            ]
        )


class DualTreeSearch:
    """Track each query's running top ``k`` data rows as ``scores`` and ``found`` ids, breaking ties by smaller id.

    Only scores above a query's threshold are considered; ``thresholds`` must be in the query tree's row order.
    """

    def __init__(
        self,
        queries: CoverTree,
        k: int,
        skip_own_id: bool,
        thresholds: np.ndarray | int = NO_SCORE,
    ):
        self.queries = queries
        self.k = k
        self.skip_own_id = skip_own_id
        self.bars = np.full(len(queries.ids), thresholds)[:, None]
        self.scores = self.bars.repeat(k, axis=1)
        self.found = np.zeros_like(self.scores)
        self.n_scored = 0

    def search(self, data: CoverTree) -> None:
        """Search another data tree, using the scores from earlier trees to prune from the start."""
        self.data, self.largest = data, self.queries.norms.max() * data.norms.max()
        root = np.zeros(1, int)
        self._visit(root, root)

    def winners(self) -> np.ndarray:
        """Return an array of three rows (query ids, data ids, scores), with each query's best match first."""
        is_match = self.scores > self.bars
        return np.array(
            [
                np.repeat(self.queries.ids, is_match.sum(axis=1)),
                self.found[is_match],
                self.scores[is_match],
            ]
        )

    def _worst(self, query_nodes: np.ndarray) -> np.ndarray:
        boundaries = np.column_stack(
            [self.queries.start[query_nodes], self.queries.stop[query_nodes]]
        ).ravel()
        return np.minimum.reduceat(np.append(self.scores[:, -1], 0), boundaries)[::2]

    def _visit(self, query_nodes: np.ndarray, data_nodes: np.ndarray) -> None:
        """Search every pair in the cross product of ``query_nodes`` and ``data_nodes``."""
        queries, data = self.queries, self.data
        q = queries.start[query_nodes]
        r = data.start[data_nodes]
        a = queries.radius[query_nodes, None]
        b = data.radius[data_nodes]
        centre_scores = queries.points[q] @ data.points[r].T
        bounds = (
            centre_scores
            + a * data.norms[r]
            + (queries.norms[q, None] + a) * b
            + ROUNDING_TOLERANCE * self.largest
        )
        bounds = np.maximum(bounds, NO_SCORE)
        leaves = np.flatnonzero(data.is_leaf[data_nodes])
        internal = np.flatnonzero(~data.is_leaf[data_nodes])

        def visit_children(column: int, query_mask: np.ndarray) -> None:
            active = query_mask & (bounds[:, column] >= self._worst(query_nodes))
            if active.any():
                self._visit(
                    queries.descend(query_nodes[active], b[column] / _EXPANSION_BASE),
                    data.descend(data_nodes[[column]]),
                )

        # Query nodes with no k-th score yet visit their most promising data node first, to get a bound for pruning.
        best_column = np.where(
            self._worst(query_nodes) == NO_SCORE, centre_scores.argmax(axis=1), -1
        )
        for column in np.intersect1d(best_column, internal):
            visit_children(column, best_column == column)
        for column in internal[np.argsort(-centre_scores[:, internal].max(axis=0))]:
            visit_children(column, best_column != column)

        unpruned = bounds[:, leaves] >= self._worst(query_nodes)[:, None]
        active_query_nodes = query_nodes[unpruned.any(axis=1)]
        candidate_leaves = data_nodes[leaves[unpruned.any(axis=0)]]
        if not queries.is_leaf[active_query_nodes].all():
            self._visit(queries.descend(active_query_nodes), candidate_leaves)
        elif len(active_query_nodes):
            self._score(queries.rows(active_query_nodes), data.rows(candidate_leaves))

    def _products(self, query_rows: np.ndarray, data_rows: np.ndarray) -> np.ndarray:
        """Compute inner products. Doubles are fast and exact below 2**53; larger sums are recomputed as integers."""
        products = self.queries.points[query_rows] @ self.data.points[data_rows].T
        if self.largest < 2.0**52:
            return products.astype(np.int64)
        is_large = (
            np.outer(self.queries.norms[query_rows], self.data.norms[data_rows])
            >= 2.0**52
        )
        scores = np.where(is_large, 0, products).astype(np.int64)
        for row in np.flatnonzero(is_large.any(axis=1)):
            exact = (
                self.data.integers[data_rows[is_large[row]]]
                @ self.queries.integers[query_rows[row]]
            )
            scores[row, is_large[row]] = exact.clip(-SCORE_LIMIT, SCORE_LIMIT)
        return scores

    def _score(self, query_rows: np.ndarray, data_rows: np.ndarray) -> None:
        """Base case: score all pairs of query and data rows, and update each query's top k."""
        scores = self._products(query_rows, data_rows)
        self.n_scored += scores.size
        ids = self.data.ids[data_rows]
        thresholds = self.scores[query_rows, -1]
        if self.skip_own_id:
            scores[self.queries.ids[query_rows, None] == ids] = NO_SCORE
        if len(data_rows) > self.k and np.count_nonzero(
            scores >= thresholds[:, None]
        ) > self.k * len(query_rows):
            thresholds = np.maximum(
                thresholds, np.partition(scores, -self.k, axis=1)[:, -self.k]
            )
        rows, columns = np.nonzero(scores >= thresholds[:, None])

        updated_rows = np.unique(query_rows[rows])
        all_query_rows = np.concatenate(
            [np.repeat(updated_rows, self.k), query_rows[rows]]
        )
        all_scores = np.concatenate(
            [self.scores[updated_rows].ravel(), scores[rows, columns]]
        )
        all_ids = np.concatenate([self.found[updated_rows].ravel(), ids[columns]])
        order = np.lexsort((all_ids, ~all_scores, all_query_rows))
        top_k = order[
            all_query_rows[order].searchsorted(updated_rows)[:, None]
            + np.arange(self.k)
        ]
        self.scores[updated_rows], self.found[updated_rows] = (
            all_scores[top_k],
            all_ids[top_k],
        )
