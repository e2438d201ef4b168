"""BK-trees over 64-bit fingerprints, many trees side by side in arrays.

A child hangs below its parent on an edge keyed by their Hamming distance.
By the triangle inequality, all fingerprints within ``radius`` of a query at
distance d from a node lie below edges d - radius to d + radius.
"""

from __future__ import annotations

import numpy as np

_DISTANCES = 65


class Forest:
    """One BK-tree for each distinct ``tree`` value, over the fingerprints that carry it."""

    def __init__(self, tree: np.ndarray, fingerprints: np.ndarray):
        self.fingerprints = fingerprints
        _, root, member = np.unique(tree, return_index=True, return_inverse=True)
        self.root = root[member]
        edges, children = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        waiting = np.setdiff1d(np.arange(len(tree)), root)
        parent = self.root[waiting]
        while len(waiting):  # each turn hangs one child on every edge that is still free and passes the rest down
            edge = parent * _DISTANCES + self.distance(parent, waiting)
            taken, first, place = np.unique(edge, return_index=True, return_inverse=True)
            edges.append(taken)
            children.append(waiting[first])
            parent = waiting[first][place]
            rest = parent != waiting
            waiting, parent = waiting[rest], parent[rest]
        self.edges, self.children = np.concatenate(edges), np.concatenate(children)
        order = np.argsort(self.edges)
        self.edges, self.children = self.edges[order], self.children[order]

    def distance(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.bitwise_count(self.fingerprints[a] ^ self.fingerprints[b]).astype(np.int64)

    def near(self, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, member) at most ``radius`` apart within the query's own tree."""
        query, node, found = queries, self.root[queries], []
        while len(query):
            d = self.distance(query, node)
            hit = d <= radius
            found.append((query[hit], node[hit]))
            low = np.searchsorted(self.edges, node * _DISTANCES + np.maximum(d - radius, 0))
            high = np.searchsorted(self.edges, node * _DISTANCES + np.minimum(d + radius, _DISTANCES - 1), "right")
            n = high - low
            query = np.repeat(query, n)
            node = self.children[np.arange(n.sum()) + np.repeat(low - np.cumsum(n) + n, n)]
        return tuple(map(np.concatenate, zip(*found))) if found else (queries[:0], queries[:0])


def smallest_linked(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after joining the groups that the links a-b connect; a label is its group's smallest member."""
    while len(a):
        x, y = labels[a], labels[b]
        differ = x != y
        a, b, x, y = a[differ], b[differ], x[differ], y[differ]
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(shorter := labels[labels], labels):
            labels = shorter
    return labels
