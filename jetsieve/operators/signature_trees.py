"""Branch-and-bound top-k search for the sets with the largest overlap with a query set. Runs within one tile.

Candidate sets are encoded as bitmasks and sorted so that similar masks are adjacent. Each tree node stores the union
of its descendants' masks and their minimum ID, which together give an upper bound on their scores. A query expands
nodes best-first and prunes a node once k candidates score above its bound.
"""

import numpy as np
import pyarrow as pa

_FAN_OUT = 4
_MAX_BITS = 256
# Initial nodes expanded per requested result, and the growth factor per step, which limits steps if bounds are loose.
_FIRST_WIDTH, _WIDENING = 0.25, 1.15


def _entries(sets: pa.Array, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the set index and vocabulary index of each item found in the sorted ``vocabulary``."""
    items = sets.flatten().to_numpy()
    set_idx = np.arange(len(sets)).repeat(sets.value_lengths().to_numpy())
    is_known = np.isin(items, vocabulary)
    return set_idx[is_known], np.searchsorted(vocabulary, items[is_known])


def _gray_rank(words: np.ndarray) -> np.ndarray:
    """Return each word's rank in Gray code order, where consecutive words differ by one bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        words = words ^ words >> np.uint64(shift)
    return words


class SignatureTree:
    """Search index over candidate sets with IDs 0 to n - 1, restricted to ``query_items``. Lower IDs win ties.

    A candidate's *score* is ``overlap * n - id``, so a single integer orders by both overlap and ID. ``n_visited``
    counts the nodes and candidates visited across all searches.
    """

    def __init__(self, sets: pa.Array, query_items: np.ndarray):
        self.n, self.n_visited = len(sets), 0
        self._items = np.intersect1d(sets.flatten().to_numpy(), query_items)
        set_idx, item_idx = _entries(sets, self._items)
        self._held = np.sort(set_idx * len(self._items) + item_idx)
        # The most frequent items get the leading bits. Beyond _MAX_BITS items, rare ones share the mask's second half.
        freq_rank = np.argsort(
            np.argsort(
                -np.bincount(item_idx, minlength=len(self._items)), kind="stable"
            )
        )
        half = _MAX_BITS // 2
        self._bits = np.minimum(freq_rank, half + freq_rank % half)

        masks = self._masks(set_idx, item_idx, self.n)
        order = np.lexsort((*masks.T[:0:-1], _gray_rank(masks[:, 0])))
        n_leaves = _FAN_OUT
        while n_leaves < self.n:
            n_leaves *= _FAN_OUT
        padding = (0, n_leaves - self.n)
        unions = [np.pad(masks[order], (padding, (0, 0)))]
        min_ids = [np.pad(order, padding, constant_values=self.n)]
        while len(min_ids[0]) > 1:
            unions.insert(
                0,
                np.bitwise_or.reduce(
                    unions[0].reshape(-1, _FAN_OUT, masks.shape[1]), axis=1
                ),
            )
            min_ids.insert(0, min_ids[0].reshape(-1, _FAN_OUT).min(axis=1))
        self._unions = np.concatenate(unions)
        self._lowest = np.concatenate(min_ids)
        self._first_leaf = len(self._lowest) - n_leaves

    def _masks(
        self, set_idx: np.ndarray, item_idx: np.ndarray, n_sets: int
    ) -> np.ndarray:
        word, bit = np.divmod(self._bits[item_idx], 64)
        masks = np.zeros((n_sets, self._bits.max(initial=0) // 64 + 1), np.uint64)
        np.bitwise_or.at(
            masks, (set_idx, word), np.uint64(1) << (63 - bit).astype(np.uint64)
        )
        return masks

    def _true_overlaps(self, sets: pa.Array, candidates: np.ndarray) -> np.ndarray:
        pair_idx, item_idx = _entries(sets, self._items)
        probe_keys = candidates[pair_idx] * len(self._items) + item_idx
        is_match = (
            self._held[np.searchsorted(self._held, probe_keys, side="right") - 1]
            == probe_keys
        )
        return np.bincount(pair_idx[is_match], minlength=len(sets))

    def search(
        self, sets: pa.Array, top_k: np.ndarray, thresholds: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return query index, candidate ID and overlap for each query's ``top_k`` scores above its threshold."""
        set_idx, item_idx = _entries(sets, self._items)
        masks = self._masks(set_idx, item_idx, len(sets))
        # Query items that collide on a bit could all match, so add the number of collisions to the upper bound.
        slack = np.bincount(set_idx, minlength=len(sets)) - np.bitwise_count(masks).sum(
            axis=1, dtype=np.int64
        )

        def expand(query: np.ndarray, node: np.ndarray) -> np.ndarray:
            query = query.repeat(_FAN_OUT)
            node = (node[:, None] * _FAN_OUT + np.arange(1, _FAN_OUT + 1)).ravel()
            min_ids, self.n_visited = self._lowest[node], self.n_visited + len(node)
            overlap = (
                np.bitwise_count(masks[query] & self._unions[node]).sum(
                    axis=1, dtype=np.int64
                )
                + slack[query]
            )
            overlap[min_ids == self.n] = 0
            if len(self._items) > _MAX_BITS:
                needs_check = (node >= self._first_leaf) & (
                    overlap * self.n - min_ids > thresholds[query]
                )
                overlap[needs_check] = self._true_overlaps(
                    sets.take(query[needs_check]), min_ids[needs_check]
                )
            score = overlap * self.n - min_ids
            return np.compress(score > thresholds[query], [query, node, score], axis=1)

        frontier = expand(np.arange(len(sets)), np.zeros(len(sets), np.int64))
        width = _FIRST_WIDTH
        while True:
            best_first = np.argsort(
                frontier[0] * (len(self._items) + 1) * self.n - frontier[2]
            )
            query, node, score = frontier = frontier.take(best_first, axis=1)
            start = np.searchsorted(query, np.arange(len(sets)))[query]
            is_leaf = node >= self._first_leaf
            leaves_ahead = np.cumsum(is_leaf) - is_leaf
            leaves_ahead -= leaves_ahead[start]
            is_viable = leaves_ahead < top_k[query]
            to_expand = (
                is_viable
                & ~is_leaf
                & (np.arange(len(query)) - start - leaves_ahead < width * top_k[query])
            )
            if not to_expand.any():
                return (
                    query[is_viable],
                    self._lowest[node[is_viable]],
                    -(-score[is_viable] // self.n),
                )
            frontier = np.hstack(
                [
                    frontier.compress(is_viable & ~to_expand, axis=1),
                    expand(query[to_expand], node[to_expand]),
                ]
            )
            width *= _WIDENING
