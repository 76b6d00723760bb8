"""Cover trees and dual-tree maximum inner product search within a single task.

Uses the bounds from Curtin and Ram, "Dual-tree fast exact max-kernel search" (2014).
"""

from collections import deque

import numpy as np

LEAF_ROWS = 256

# Widens every bound by enough to absorb floating-point rounding error.
TOLERANCE = 1e-9

_MAX_EXACT_DOUBLE_INT = 2**53
_BASE = 1.3
_MAX_CHILDREN = 64
_ROWS_PER_PRODUCT = 1024


class CoverTree:
    """A hierarchy of bounding balls over the points. Nodes are numbered from the root, node 0.

    A node's centre is one of its points, and also the centre of its first child. The children's
    centres form an epsilon-net, where epsilon is the node's radius divided by the base: they are
    more than epsilon apart and cover the node's points within epsilon. In high dimensions such a
    net can contain nearly every point, so it is truncated and completed at deeper levels.
    """

    def __init__(self, ids: np.ndarray, points: np.ndarray, leaf_rows: int = LEAF_ROWS):
        self.ids, self.points = ids, points
        self.rows: list[np.ndarray] = []
        self.children: list[np.ndarray] = []
        centres, radii = [], []
        queue = deque(
            [(0, np.arange(len(points)), euclidean_distances(points, points[0]))]
        )
        while queue:
            centre, rows, distances = queue.popleft()
            is_leaf = len(rows) <= leaf_rows or not distances.any()
            children = [] if is_leaf else self._net(centre, rows, distances)
            first_child = len(centres) + len(queue) + 1
            centres.append(centre)
            radii.append(distances.max())
            self.rows.append(rows)
            self.children.append(first_child + np.arange(len(children)))
            queue.extend(children)

        self.centres = points[centres]
        self.radii = np.array(radii)
        self.norms = np.linalg.norm(self.centres, axis=1)
        self.sizes = np.array([len(rows) for rows in self.rows])
        self.is_leaf = np.array([not len(children) for children in self.children])

    def opened(self, nodes: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """Return ``nodes`` with those selected by ``mask`` replaced by their children."""
        return np.concatenate(
            [nodes[~mask], *(self.children[node] for node in nodes[mask])]
        )

    def _net(self, centre: int, rows: np.ndarray, distances: np.ndarray) -> list[tuple]:
        """Select centres farthest-first and return each with its assigned rows and distances."""
        points = self.points[rows]
        epsilon = distances.max() / _BASE
        centres = [centre]
        nearest = np.zeros(len(rows), int)
        while distances.max() > epsilon and len(centres) < _MAX_CHILDREN:
            farthest = distances.argmax()
            new_distances = euclidean_distances(points, points[farthest])
            nearest[new_distances < distances] = len(centres)
            distances = np.minimum(distances, new_distances)
            centres.append(rows[farthest])
        return [
            (c, rows[nearest == i], distances[nearest == i])
            for i, c in enumerate(centres)
        ]


def euclidean_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Compute each point's Euclidean distance to a shared centre or to its corresponding centre."""
    differences = points - centres
    return np.sqrt(np.einsum("ij,ij->i", differences, differences))


class DualTreeSearch:
    """Finds each query's top ``k`` inner products, excluding its own id. Smaller ids win ties.

    ``lower_bounds`` holds a lower bound on each query's k-th best score, or negative infinity if
    none is known. Lower scores are discarded. Set ``is_integral`` for integer-valued points to get
    integer scores.
    """

    def __init__(
        self,
        queries: CoverTree,
        data: CoverTree,
        k: int,
        lower_bounds: np.ndarray,
        is_integral: bool = False,
    ):
        self._queries = queries
        self._data = data
        self._k = k
        self._whole = is_integral
        self._kth = np.array(lower_bounds, float)
        self._best: dict[int, tuple[np.ndarray, ...]] = {}
        self.scored_pairs = 0

    def run(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Traverse both trees together and return query ids, data ids and scores."""
        queries, data = self._queries, self._data
        stack = [(0, np.array([0]))]
        while stack:
            query_node, nodes = stack.pop()
            nodes = self._promising(query_node, nodes)
            if not len(nodes):
                continue
            should_expand = ~data.is_leaf[nodes] & (
                data.radii[nodes] >= queries.radii[query_node]
            )
            if queries.is_leaf[query_node]:
                # Visit the best candidates first, since their scores may prune the rest.
                in_batch = (
                    np.cumsum(data.sizes[nodes]) - data.sizes[nodes] < _ROWS_PER_PRODUCT
                )
                self._score(query_node, nodes[in_batch & data.is_leaf[nodes]])
                stack.append((query_node, data.opened(nodes, in_batch)))
            elif should_expand.any():
                stack.append((query_node, data.opened(nodes, should_expand)))
            else:
                stack.extend((child, nodes) for child in queries.children[query_node])

        empty = (
            np.empty(0, int),
            np.empty(0, int),
            np.empty(0, int if self._whole else float),
        )
        rows, ids, scores = map(np.concatenate, zip(empty, *self._best.values()))
        return queries.ids[rows], ids, scores

    def _promising(self, query_node: int, nodes: np.ndarray) -> np.ndarray:
        """Return the data nodes that can reach the query node's lowest k-th score, best first."""
        queries = self._queries
        data = self._data
        rows = self._queries.rows[query_node]
        centre_scores = data.centres[nodes] @ queries.centres[query_node]
        norm_bound = (queries.norms[query_node] + queries.radii[query_node]) * (
            data.norms + data.radii
        )[nodes]
        margin = (
            norm_bound * (1 + TOLERANCE) - queries.norms[query_node] * data.norms[nodes]
        )

        # If a set of nodes holds more than k points, its smallest lower bound is also a lower bound
        # on the k-th best score.
        by_lower_bound = np.argsort(margin - centre_scores)
        bound_indices = by_lower_bound[
            np.cumsum(data.sizes[nodes[by_lower_bound]]) > self._k
        ]
        if len(bound_indices):
            self._kth[rows] = np.maximum(
                self._kth[rows], (centre_scores - margin)[bound_indices[0]]
            )

        by_score = np.argsort(-centre_scores, kind="stable")
        return nodes[
            by_score[(centre_scores + margin)[by_score] >= self._kth[rows].min()]
        ]

    def _score(self, query_node: int, leaves: np.ndarray) -> None:
        if not len(leaves):
            return
        queries = self._queries
        data = self._data
        k = self._k
        query_rows = queries.rows[query_node]
        data_rows = np.concatenate([data.rows[leaf] for leaf in leaves])
        products, exact_scores = self._products(
            queries.points[query_rows], data.points[data_rows]
        )
        self.scored_pairs += products.size
        is_self_match = queries.ids[query_rows, None] == data.ids[data_rows]
        products[is_self_match] = -np.inf
        thresholds = self._kth[query_rows]
        if len(data_rows) > k:
            thresholds = np.maximum(
                thresholds, np.partition(products, -k, axis=1)[:, -k]
            )
        row, column = np.nonzero((products >= thresholds[:, None]) & ~is_self_match)

        candidates = (
            query_rows[row],
            data.ids[data_rows[column]],
            exact_scores[row, column],
        )
        if query_node in self._best:
            candidates = map(np.concatenate, zip(self._best[query_node], candidates))
        rows, ids, scores = candidates
        order = np.lexsort((ids, -scores, rows))
        rank = np.arange(len(order)) - np.searchsorted(rows[order], rows[order])
        top_k, kth = order[rank < k], order[rank == k - 1]
        self._best[query_node] = rows[top_k], ids[top_k], scores[top_k]
        self._kth[rows[kth]] = np.maximum(self._kth[rows[kth]], scores[kth])

    def _products(
        self, queries: np.ndarray, data: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all pairwise inner products, both as doubles for bound checks and as scores."""
        products = queries @ data.T
        if not self._whole:
            return products, products
        if (
            np.abs(queries).max() * np.abs(data).max() * data.shape[1]
            < _MAX_EXACT_DOUBLE_INT
        ):
            return products, products.astype(np.int64)
        to_python_ints = np.frompyfunc(int, 1, 1)
        exact = to_python_ints(queries) @ to_python_ints(data).T
        limits = np.iinfo(np.int64)
        return exact.astype(float), exact.clip(-limits.max, limits.max).astype(np.int64)
