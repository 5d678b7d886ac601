"""Select the suffixes of a sparse suffix tree and partition them by prefix into groups that fit in memory.

A *window* is a run of words as long as the shortest duplicate to detect. Its *seed* is its minimizer, the short word
n-gram with the lowest hash, and its *anchor* is the seed's position (Roberts et al., "Reducing storage requirements for
biological sequence comparison"). Equal windows have the same anchor offset and adjacent windows usually share an
anchor, so the suffixes that start at anchors, about a fifth of all suffixes, are enough to detect every duplicate.

A suffix is partitioned by its shortest prefix that is not *frequent*: a single word if that word is rare, or many words
in boilerplate. A window that ends before that prefix does becomes a separate suffix, with the full window as its
prefix. The assignment depends only on the window's words, so equal windows always land in the same group.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jetsieve.core.bounded import collect_if_small
from jetsieve.core.scratch import materialize
from jetsieve.functions.columns import sum_or_zero
from jetsieve.llm.arrays import (
    extend_hashes,
    counts_to_offsets,
    concat_ranges,
    run_offsets,
)
from jetsieve.llm.suffix_trees import NUMERIC_COLUMNS
from jetsieve.llm.texts import (
    split_bytes,
    hash_words,
    slices_by_size,
    flatten_text_bytes,
    find_word_starts,
)

_SLICE_BYTES = 3 << 20
_WINDOWS_AT_ONCE = 600_000
_PREFIXES_PER_GROUP = 4
_SAMPLES_PER_PREFIX = 16
_LOW_32_BITS_MASK = np.uint64(2**32 - 1)


class _WordChunk(NamedTuple):
    """A chunk of consecutive words from ``docs``, with their hashes, their bytes and each text's start offset."""

    docs: pa.RecordBatch
    text_starts: np.ndarray
    hashes: np.ndarray
    words: pa.Array

    def extended(self, prefixes: np.ndarray, positions: np.ndarray) -> np.ndarray:
        return extend_hashes(prefixes, self.hashes.take(positions, mode="clip"))

    def prefixes(self, positions: np.ndarray, depth: int) -> Iterator[np.ndarray]:
        """Yield the hashes of the prefixes that start at ``positions``, for each length from 1 to ``depth`` words."""
        prefixes = np.zeros(len(positions), np.uint64)
        for level in range(depth):
            yield (prefixes := self.extended(prefixes, positions + level))

    def anchored_windows(self, depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start position, anchor and seed hash of each window that lies within a single text."""
        seed_length = -(-depth // 3)
        n_windows = len(self.hashes) - depth + 1
        seeds = self.hashes
        for level in range(1, seed_length):
            seeds = extend_hashes(seeds[:-1], self.hashes[level:])
        indexed_seeds = seeds & ~_LOW_32_BITS_MASK | np.arange(
            len(seeds), dtype=np.uint64
        )
        minimizers = indexed_seeds[:n_windows].copy()
        for shift in range(1, depth - seed_length + 1):
            np.minimum(
                minimizers, indexed_seeds[shift : shift + n_windows], out=minimizers
            )
        starts = self.text_starts[:-1].clip(0)
        windows = concat_ranges(
            starts,
            (self.text_starts[1:].clip(0, len(self.hashes)) - depth + 1 - starts).clip(
                0
            ),
        )
        return (
            windows,
            (minimizers[windows] & _LOW_32_BITS_MASK).view(np.int64),
            minimizers[windows] >> 32,
        )


def _iter_word_chunks(
    batches: Iterator[pa.RecordBatch], depth: int
) -> Iterator[_WordChunk]:
    """Yield all words in chunks of bounded size, overlapping so that each window falls in exactly one chunk."""
    for batch in batches:
        for part in slices_by_size(batch["text"], _SLICE_BYTES):
            (hashes, n_words), (data, offsets) = hash_words(
                batch["text"][part]
            ), flatten_text_bytes(batch["text"][part])
            words = split_bytes(
                data, np.append(find_word_starts(data, offsets), len(data))
            )
            for start in range(0, len(hashes) - depth + 1, _WINDOWS_AT_ONCE):
                word_slice = slice(start, start + _WINDOWS_AT_ONCE + depth - 1)
                yield _WordChunk(
                    batch[part],
                    counts_to_offsets(n_words) - start,
                    hashes[word_slice],
                    words[word_slice],
                )


def _sample_prefixes(
    depth: int, stride: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the prefix hashes, at every length, of every ``stride``-th suffix. Null represents the empty prefix."""
    for chunk in _iter_word_chunks(batches, depth):
        _, anchors, _ = chunk.anchored_windows(depth)
        sampled = anchors[run_offsets(anchors)[:-1:stride]]
        yield pa.record_batch(
            {
                "prefix": np.concatenate(list(chunk.prefixes(sampled, depth))).view(
                    np.int64
                )
            }
        )
        yield pa.record_batch({"prefix": pa.nulls(len(sampled), pa.int64())})


class PrefixGroups(NamedTuple):
    """Hash-partitions suffixes into ``n_groups`` by prefix. ``frequent`` holds sorted hashes of frequent prefixes."""

    depth: int
    frequent: np.ndarray
    n_groups: int

    @classmethod
    def measure(cls, docs: DataFrame, depth: int, group_size: int) -> "PrefixGroups":
        """Estimate the frequent prefixes and the number of groups from a sample of ``docs``.

        A prefix is frequent if it would fill a large fraction of a group of ``group_size`` suffixes. If there are too
        many such prefixes to send to the tasks, only the most frequent are kept.

        Counts come from evenly spaced suffixes across all documents. They only affect partitioning, never whether a
        suffix is detected as a duplicate.
        """
        stride = max(group_size // (_PREFIXES_PER_GROUP * _SAMPLES_PER_PREFIX), 1)
        counts = (
            docs.mapInArrow(partial(_sample_prefixes, depth, stride), "prefix bigint")
            .groupBy("prefix")
            .count()
        )
        is_empty = F.col("prefix").isNull()
        threshold = max(group_size // (_PREFIXES_PER_GROUP * stride), 1)
        counts = materialize(
            counts.where(is_empty | (F.col("count") > threshold)), "prefix-counts"
        )
        while (
            frequent := collect_if_small(
                counts.where(~is_empty & (F.col("count") > threshold))
            )
        ) is None:
            threshold *= 2
        n_suffixes = (
            counts.where(is_empty).agg(sum_or_zero("count")).first()[0] * stride
        )
        return cls(
            depth,
            np.sort(frequent["prefix"].to_numpy().view(np.uint64)),
            n_suffixes // group_size + 1,
        )

    def _shortest_rare_prefixes(
        self, chunk: _WordChunk, anchors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and length of the shortest infrequent prefix at each anchor.

        The length exceeds ``depth`` when an entire window is frequent.
        """
        prefixes = chunk.hashes[anchors]
        lengths = np.ones(len(anchors), np.int64)
        active = np.arange(len(anchors))
        for level in range(1, self.depth + 1) if len(self.frequent) else ():
            nearest = self.frequent.take(
                np.searchsorted(self.frequent, prefixes[active]), mode="clip"
            )
            active = active[nearest == prefixes[active]]
            prefixes[active] = chunk.extended(prefixes[active], anchors[active] + level)
            lengths[active] = level + 1
        return prefixes, lengths

    def _suffixes(self, chunk: _WordChunk) -> pa.RecordBatch:
        windows, anchors, seeds = chunk.anchored_windows(self.depth)
        runs = run_offsets(anchors)
        prefixes, lengths = (
            v.repeat(np.diff(runs))
            for v in self._shortest_rare_prefixes(chunk, anchors[runs[:-1]])
        )
        too_short = np.flatnonzero(anchors + lengths > windows + self.depth)
        *_, window_hashes = chunk.prefixes(windows[too_short], self.depth)
        anchors[too_short], prefixes[too_short], seeds[too_short] = (
            windows[too_short],
            window_hashes,
            window_hashes >> 32,
        )

        runs = run_offsets(anchors, prefixes)
        groups = (prefixes[runs[:-1]] % np.uint64(self.n_groups)).view(np.int64)
        order = np.argsort(groups, kind="stable")
        run_starts = runs[order]
        n_words = np.diff(runs)[order] + self.depth - 1
        start = windows[run_starts]
        doc_keys = chunk.docs.drop_columns("text")
        row = np.searchsorted(chunk.text_starts, start, side="right") - 1
        data, offsets = flatten_text_bytes(
            chunk.words.take(concat_ranges(start, n_words))
        )
        key_cols = doc_keys.take(row).columns
        numeric_cols = [
            groups[order],
            seeds[run_starts].view(np.int64),
            *key_cols,
            start - chunk.text_starts[row],
        ]
        context = split_bytes(data, offsets[counts_to_offsets(n_words)])
        return pa.record_batch(
            [*numeric_cols, anchors[run_starts] - start, context],
            [*NUMERIC_COLUMNS, "context"],
        )

    def suffixes(self, docs: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Extract suffixes from (``doc_id``, ``variant``, ``text``) rows, in bounded batches each sorted by group."""
        return map(self._suffixes, _iter_word_chunks(docs, self.depth))
