"""Word-level sparse suffix trees truncated at a fixed depth, and compact serialization of suffixes for the shuffle.

A tree is stored as its sorted leaves plus the depth at which each leaf branches from the previous one, that is, the
longest common prefix (LCP) of the two suffixes in words. An internal node is then a contiguous range of leaves, and its
depth is the minimum LCP within that range.

Because the tree is sparse, a duplicate may start a few words before the node that detects it. The match at a deep node
is therefore extended to the left, as in Khan et al., "A practical algorithm for finding maximal exact matches in large
sequence datasets using sparse suffix arrays". Each suffix carries the context words needed for this, so words are
compared exactly and hash collisions cannot cause false matches.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard

from jetsieve.llm.arrays import list_sizes, counts_to_offsets
from jetsieve.llm.texts import split_bytes, split_words, flatten_text_bytes

# A suffix starts ``n_before`` words into its ``context``, which starts at word index ``start`` of its text. ``seed`` is
# a hash of its first words, and ``group`` identifies the task that builds its subtree.
NUMERIC_COLUMNS = ("group", "seed", "doc_id", "variant", "start", "n_before")

_NO_WORD = -1


class SuffixTree(NamedTuple):
    """A sparse suffix tree. ``leaves`` holds the suffixes' row indices in tree order; the first has branch depth 0.

    In the same order, ``after`` holds each suffix's dictionary-encoded words, and ``before`` holds its left context,
    nearest word first.
    """

    leaves: np.ndarray
    branch_depths: np.ndarray
    after: np.ndarray
    before: np.ndarray
    doc_id: np.ndarray

    @classmethod
    def build(cls, suffixes: pa.RecordBatch, depth: int) -> "SuffixTree":
        words = split_words(suffixes["context"].view(pa.large_string()))
        word_ids = words.flatten().dictionary_encode().indices.to_numpy()
        offsets = counts_to_offsets(list_sizes(words))
        n_before = suffixes["n_before"].to_numpy()

        def gather_word_ids(shifts: range) -> np.ndarray:
            matrix = np.empty((len(shifts), len(suffixes)), word_ids.dtype)
            for level, shift in enumerate(shifts):
                positions = offsets[:-1] + n_before + shift
                in_context = (positions >= offsets[:-1]) & (positions < offsets[1:])
                matrix[level] = np.where(
                    in_context, word_ids.take(positions, mode="clip"), _NO_WORD
                )
            return matrix

        after = gather_word_ids(range(depth))
        leaves = np.lexsort(after[::-1])
        after = after[:, leaves]
        before = gather_word_ids(range(-1, -1 - n_before.max(initial=0), -1))[:, leaves]
        branch_depths = np.zeros(len(leaves), np.int64)
        matches_previous = (after[:, 1:] == after[:, :-1]) & (after[:, 1:] != _NO_WORD)
        branch_depths[1:] = np.logical_and.accumulate(matches_previous).sum(axis=0)
        return cls(
            leaves, branch_depths, after, before, suffixes["doc_id"].to_numpy()[leaves]
        )

    def _repeats(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each left extension length, the leaves that span a full window at that length, and a duplicate mask.

        A leaf is a duplicate if an earlier document has a leaf under the same node with the same left context.
        """
        left_context_id = np.zeros(len(self.leaves), np.int64)
        for n_left in range(len(self.before) + 1):
            node_depth = len(self.after) - n_left
            has_full_window = self.after[node_depth - 1] != _NO_WORD
            if n_left:
                has_full_window &= self.before[n_left - 1] != _NO_WORD
                left_context_id = np.unique(
                    left_context_id << 32 | self.before[n_left - 1] + 1,
                    return_inverse=True,
                )[1]
            node_id = np.cumsum(self.branch_depths < node_depth)
            doc_id = self.doc_id[has_full_window]
            window_keys, window_id = np.unique(
                (node_id << 32 | left_context_id)[has_full_window], return_inverse=True
            )
            min_doc_id = np.full(len(window_keys), np.iinfo(np.int64).max)
            np.minimum.at(min_doc_id, window_id, doc_id)
            yield n_left, self.leaves[has_full_window], doc_id > min_doc_id[window_id]

    def first_and_later(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Separate first occurrences from duplicate windows.

        Returns a mask of the rows with a window that occurs in no earlier document in this tree, the row index of each
        duplicate window, and the number of words by which each duplicate window starts before its suffix.
        """
        has_first_occurrence = np.zeros(len(self.leaves), bool)
        duplicate_rows = []
        shifts = []
        for n_left, leaves, is_duplicate in self._repeats():
            has_first_occurrence[leaves[~is_duplicate]] = True
            duplicate_rows.append(leaves[is_duplicate])
            shifts.append(np.full(is_duplicate.sum(), n_left))
        return (
            has_first_occurrence,
            np.concatenate(duplicate_rows),
            np.concatenate(shifts),
        )


def pack_suffixes(
    suffixes: pa.RecordBatch, block_offsets: np.ndarray
) -> Iterator[tuple[bytes, bytes]]:
    """Yield the compressed numeric columns and contexts of each block of rows.

    Numeric values are split into byte planes, which compress well because most high-order bytes are identical.
    """
    data, offsets = flatten_text_bytes(suffixes["context"])
    numeric_cols = np.array(
        [*(suffixes[name].to_numpy() for name in NUMERIC_COLUMNS), np.diff(offsets)],
        "<i8",
    )
    planes = numeric_cols[..., None].view(np.uint8).transpose(0, 2, 1)
    compress = zstandard.ZstdCompressor(1).compress
    for start, stop in zip(block_offsets, block_offsets[1:]):
        yield compress(planes[..., start:stop].tobytes()), compress(
            data[offsets[start] : offsets[stop]]
        )


def unpack_suffixes(
    packed_numbers: pa.ChunkedArray, packed_contexts: pa.ChunkedArray
) -> pa.RecordBatch:
    """Decompress any number of blocks from ``pack_suffixes`` and concatenate them into one batch."""
    decompress = zstandard.ZstdDecompressor().decompress
    data = bytearray()
    planes = [np.empty((len(NUMERIC_COLUMNS) + 1, 8, 0), np.uint8)]
    for numbers, contexts in zip(packed_numbers, packed_contexts):
        planes.append(
            np.frombuffer(decompress(numbers.as_buffer()), np.uint8).reshape(
                len(planes[0]), 8, -1
            )
        )
        data += decompress(contexts.as_buffer())
    *numbers, sizes = (
        np.concatenate(planes, axis=2).transpose(0, 2, 1).copy().view("<i8")[..., 0]
    )
    contexts = split_bytes(np.frombuffer(data, np.uint8), counts_to_offsets(sizes))
    return pa.record_batch([*numbers, contexts], [*NUMERIC_COLUMNS, "context"])
