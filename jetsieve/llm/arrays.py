"""NumPy and Arrow helpers for the work inside tasks."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@contextmanager
def releasing_memory() -> Iterator[None]:
    """Hand what the block has freed back to the system. Workers are reused, and would keep their peak for good."""
    try:
        yield
    finally:
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where each of some consecutive segments starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """``counts[i]`` consecutive integers from each ``starts[i]``, end to end."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def segment_ids(counts: np.ndarray) -> np.ndarray:
    """For each item of some consecutive segments, the number of its segment."""
    return np.repeat(np.arange(len(counts)), counts)


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys starts, followed by where the last one ends."""
    is_edge = np.ones(len(keys[0]) + 1, bool)
    is_edge[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_edge)


def merge_counts(
    keys: np.ndarray, counts: np.ndarray, more_keys: np.ndarray, more_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Two tallies of sorted, distinct keys as one."""
    if not len(keys):
        return more_keys, more_counts
    keys = np.concatenate([keys, more_keys])
    counts = np.concatenate([counts, more_counts])
    order = np.argsort(keys, kind="stable")
    firsts = run_offsets(keys[order])[:-1]
    return keys[order[firsts]], np.add.reduceat(counts[order], firsts)


def extend_hashes(hashes: np.ndarray, items: np.ndarray) -> np.ndarray:
    """The 64-bit hashes of sequences once each has been extended by an item. The order of items matters."""
    extended = hashes >> np.uint64(29)
    extended ^= hashes
    extended *= _HASH_MULTIPLIER
    extended += items
    return extended


def list_sizes(lists: pa.Array) -> np.ndarray:
    """The length of each list; 0 for null."""
    return lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)


def to_padded_matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Lists of at most ``width`` numbers as the rows of a matrix, filled up with zeros."""
    values = lists.flatten().to_numpy()
    matrix = np.zeros((len(lists), width), values.dtype)
    matrix[np.arange(width) < list_sizes(lists)[:, None]] = values
    return matrix


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Recut batches that are sorted by integer keys so that none ends inside a group, and give the groups' offsets.

    This serves very many small groups, for which a call of ``applyInArrow`` each would cost more than the work.
    """
    unfinished = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*unfinished, batch])
        offsets = run_offsets(*(rows[key].to_numpy() for key in keys))[:-1]
        unfinished = [rows.slice(offsets[-1])]
        if offsets[-1]:
            yield rows.slice(0, offsets[-1]), offsets
    for rows in unfinished:
        yield rows, np.array([0, len(rows)])
