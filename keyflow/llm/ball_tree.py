"""Exact search for the largest inner products over a ball tree of sparse vectors.

A node knows the centroid of its vectors and the radius around it that holds
them all.  By Cauchy-Schwarz no vector of the node has an inner product with a
query above ``query · centroid + |query| · radius``.  A search opens the most
promising node first and stops when no bound reaches the score it has to beat.
"""

from __future__ import annotations

from heapq import heappop, heappush

import numpy as np

LEAF_ROWS = 24
#: Share by which radii and bounds are widened.  It is far above the rounding errors of their sums.
MARGIN = 1e-4


class BallTree:
    """Vectors of non-negative integers below 2**24, given by row, column and value."""

    def __init__(self, rows: np.ndarray, columns: np.ndarray, values: np.ndarray, n_rows: int, n_columns: int):
        self.points = np.zeros((n_rows, n_columns), np.float32)  # holds such integers exactly
        self.points[rows, columns] = values
        self.centroids: list[np.ndarray] = []
        self.radii: list[float] = []
        self.children: list[tuple[int, int] | None] = []
        self.members: list[np.ndarray] = []
        self._grow(np.arange(n_rows))

    def _distances(self, members: np.ndarray, point: np.ndarray) -> np.ndarray:
        apart = self.points[members] - point
        return np.sqrt(np.einsum("ij,ij->i", apart, apart))

    def _grow(self, members: np.ndarray) -> int:
        node, centroid = len(self.radii), self.points[members].mean(axis=0)
        around = self._distances(members, centroid)
        self.centroids.append(centroid)
        self.radii.append(float(around.max()) * (1 + MARGIN))
        self.members.append(members)
        self.children.append(None)
        if len(members) > LEAF_ROWS and around.max() > 0:
            one = self._distances(members, self.points[members[around.argmax()]])
            other = self._distances(members, self.points[members[one.argmax()]])
            near = one < other
            if near.any() and not near.all():
                self.children[node] = (self._grow(members[near]), self._grow(members[~near]))
        return node

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """The largest inner product that any vector of a node can have: a row per node, a column per query."""
        reach = np.outer(self.radii, np.sqrt(np.square(queries).sum(axis=1)))
        return (np.stack(self.centroids) @ queries.T + reach) * (1 + MARGIN) + 1

    def search(self, bounds: np.ndarray, columns: np.ndarray, weights: np.ndarray, best) -> None:
        """Offer ``best`` all rows that may count: those with a score of at least ``best.least``.

        ``bounds`` is the query's column of ``bounds``; ``columns`` and
        ``weights`` are its non-zero entries.  Scores are exact integers.
        """
        nodes = [(-bounds[0], 0)]
        while nodes and -nodes[0][0] >= best.least:
            node = heappop(nodes)[1]
            if self.children[node]:
                for child in self.children[node]:
                    heappush(nodes, (-bounds[child], child))
            else:
                members = self.members[node]
                scores = self.points[members[:, None], columns].astype(np.int64) @ weights
                good = scores >= best.least
                if good.any():
                    best.offer(scores[good], members[good])
