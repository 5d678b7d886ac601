"""BK-trees over 64-bit fingerprints, built and searched in batches within a task.

Each edge is labeled with the Hamming distance from the parent to every node in the child's subtree. By the triangle
inequality, a query at distance d from a node can only match in subtrees labeled d - radius through d + radius.
"""

from typing import NamedTuple

import numpy as np

from jetsieve.llm.arrays import concat_ranges

_MAX_DISTANCE = 64


def _hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


def _edge_key(parent: np.ndarray, distance: np.ndarray) -> np.ndarray:
    return parent * (_MAX_DISTANCE + 1) + distance.clip(0, _MAX_DISTANCE)


class Forest(NamedTuple):
    """Node i holds ``fingerprints[i]``. ``edges`` is sorted by parent and distance; edge j points to ``children[j]``."""

    fingerprints: np.ndarray
    edges: np.ndarray
    children: np.ndarray

    @classmethod
    def build(cls, fingerprints: np.ndarray, roots: np.ndarray) -> "Forest":
        """Insert all fingerprints under their roots, level by level. The first node on each edge becomes the child."""
        pending = np.flatnonzero(roots != np.arange(len(roots)))
        parents = roots[pending]
        edges = [pending[:0]]
        children = [pending[:0]]
        while len(pending):
            edge_keys = _edge_key(
                parents,
                _hamming_distances(fingerprints[pending], fingerprints[parents]),
            )
            unique_keys, first_idx, inverse = np.unique(
                edge_keys, return_index=True, return_inverse=True
            )
            edges.append(unique_keys)
            children.append(pending[first_idx])
            parents = pending[first_idx][inverse]
            pending, parents = pending[parents != pending], parents[parents != pending]
        order = np.argsort(np.concatenate(edges))
        return cls(
            fingerprints, np.concatenate(edges)[order], np.concatenate(children)[order]
        )

    def search(
        self, queries: np.ndarray, roots: np.ndarray, radius: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and node indices of all matches within ``radius``, searching from each query's own root."""
        query_idx = np.arange(len(queries))
        node_idx = roots
        matches = [np.empty((2, 0), np.int64)]
        while len(query_idx):
            distance = _hamming_distances(
                queries[query_idx], self.fingerprints[node_idx]
            )
            matches.append(
                np.stack([query_idx[distance <= radius], node_idx[distance <= radius]])
            )
            starts = np.searchsorted(self.edges, _edge_key(node_idx, distance - radius))
            counts = (
                np.searchsorted(
                    self.edges, _edge_key(node_idx, distance + radius), side="right"
                )
                - starts
            )
            query_idx = query_idx.repeat(counts)
            node_idx = self.children[concat_ranges(starts, counts)]
        return tuple(np.hstack(matches))
