"""Remove substrings that duplicate an earlier document, using prefix-partitioned suffix trees.

The suffix tree of a corpus does not fit on one machine, but the subtree under a prefix can be built independently, as
in Mansour et al., "ERA: efficient serial and parallel suffix tree construction for very long strings".
``suffix_groups`` extends prefixes until their subtrees fit in memory and partitions them into groups, and one task
builds each group's tree with ``suffix_trees``. A deep internal node represents a duplicate, so all its leaves are
marked except those of the earliest document. Overlapping marks in a document are merged into maximal duplicate spans.

Each task deduplicates locally before the shuffle: it builds a tree of its own suffixes and emits a duplicated suffix
only for the earliest document. It emits at most ``FAN_OUT`` blocks at a time; with more groups than that, suffixes are
routed over several shuffle steps. This keeps blocks large and limits skew, since a very common passage (say, one in a
third of all documents) is partially deduplicated at every step.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from jetsieve.core.grouping import split_unique_and_duplicates
from jetsieve.core.scratch import materialize, releasing_shuffles
from jetsieve.functions.columns import unique_column_name
from jetsieve.llm.arrays import (
    list_sizes,
    counts_to_offsets,
    segment_ids,
    releasing_memory,
    run_offsets,
)
from jetsieve.llm.rows import get_shuffle_partitions, with_struct_fields
from jetsieve.llm.suffix_groups import PrefixGroups
from jetsieve.llm.suffix_trees import SuffixTree, pack_suffixes, unpack_suffixes
from jetsieve.llm.texts import slices_by_size, flatten_text_bytes, find_word_starts

FAN_OUT = 1024

_SLICE_BYTES = 1 << 20
# Each row holds either a block of packed suffixes or the word spans that one tree marked as duplicates.
_BLOCK_FIELDS = {"numbers": pa.binary(), "contexts": pa.binary()}
_MARK_TYPE = pa.struct(dict.fromkeys(["doc_id", "variant", "start", "end"], pa.int64()))
_SCHEMA = pa.schema(
    {"target": pa.int32(), **_BLOCK_FIELDS, "marks": pa.list_(_MARK_TYPE)}
)
_SPAN_REMOVAL_SCHEMA = "text string, n_words bigint, n_removed bigint, removed_spans array<struct<start:bigint,end:bigint>>"


def _to_record_batch(**columns) -> pa.RecordBatch:
    return pa.record_batch(
        [columns.get(name, pa.nulls(len(columns["target"]))) for name in _SCHEMA.names],
        _SCHEMA,
    )


def _merge_spans(
    text_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort each text's spans and merge overlapping or adjacent ones. Assumes fewer than 2 ** 32 words per text."""
    starts = np.sort(text_ids << 32 | starts)
    ends = np.sort(text_ids << 32 | ends)
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    starts = np.append(starts[:1], starts[gaps + 1])
    ends = np.append(ends[gaps], ends[-1:])
    return starts >> 32, starts % 2**32, ends % 2**32


class _RoutingStep(NamedTuple):
    """One step of the multi-stage shuffle that routes suffixes to their groups.

    Each suffix is sent to some group in the range of ``reach`` groups that contains its own, so a reach of 1 sends it
    to its final group. With a reach of 0, routing is complete and only marks are emitted.
    """

    groups: PrefixGroups
    reach: int

    def _marks(
        self, suffixes: pa.RecordBatch, rows: np.ndarray, n_left: np.ndarray
    ) -> pa.ListArray:
        """Return one list of merged spans for the windows that start ``n_left`` words before each row's suffix."""
        text_keys, text_ids = np.unique(
            [suffixes["doc_id"], suffixes["variant"]], axis=1, return_inverse=True
        )
        starts = (suffixes["start"].to_numpy() + suffixes["n_before"].to_numpy())[
            rows
        ] - n_left
        text_ids, starts, ends = _merge_spans(
            text_ids[rows], starts, starts + self.groups.depth
        )
        marks = pa.StructArray.from_arrays(
            [*text_keys[:, text_ids], starts, ends], fields=list(_MARK_TYPE)
        )
        return pa.ListArray.from_arrays([0, len(marks)], marks)

    def _mark_and_send(self, suffixes: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        # A suffix with a unique seed cannot be under a deep node, so skip it when building the tree.
        _, seed_ids, seed_counts = np.unique(
            suffixes["seed"].to_numpy(), return_inverse=True, return_counts=True
        )
        keep_mask = seed_counts[seed_ids] == 1
        candidates = suffixes.filter(~keep_mask)
        keep_mask[~keep_mask], rows, n_left = SuffixTree.build(
            candidates, self.groups.depth
        ).first_and_later()

        salt = suffixes["seed"].to_numpy().sum()
        yield _to_record_batch(
            target=[salt % self.groups.n_groups],
            marks=self._marks(candidates, rows, n_left),
        )

        if self.reach and keep_mask.any():
            outgoing = suffixes.filter(keep_mask)
            targets = (
                outgoing["group"].to_numpy() // self.reach * self.reach
                + salt % self.reach
            )
            block_offsets = run_offsets(targets)
            numbers, contexts = zip(*pack_suffixes(outgoing, block_offsets))
            yield _to_record_batch(
                target=targets[block_offsets[:-1]], numbers=numbers, contexts=contexts
            )

    def from_texts(self, docs: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for suffixes in self.groups.suffixes(docs):
            with releasing_memory():
                yield from self._mark_and_send(suffixes)

    def _receive(self, group: pa.Table) -> Iterator[pa.RecordBatch]:
        yield from group.filter(group["marks"].is_valid()).cast(_SCHEMA).to_batches()
        suffixes = unpack_suffixes(*(group[name].drop_null() for name in _BLOCK_FIELDS))
        yield from self._mark_and_send(
            suffixes.sort_by("group") if self.reach else suffixes
        )

    def from_blocks(self, df: DataFrame) -> DataFrame:
        def process_group(group: pa.Table) -> pa.Table:
            with releasing_memory():
                return pa.Table.from_batches(self._receive(group), _SCHEMA)

        n_partitions = min(
            self.groups.n_groups, get_shuffle_partitions(df.sparkSession)
        )
        return (
            df.repartitionById(n_partitions, "target")
            .groupBy("target")
            .applyInArrow(process_group, df.schema)
        )


def _find_duplicate_spans(
    texts_df: DataFrame, depth: int, group_size: int
) -> DataFrame:
    """Return the possibly overlapping duplicate spans (``marks``) of each text that has any.

    The input texts must be distinct and keyed by ``doc_id`` and ``variant``.
    """
    groups = PrefixGroups.measure(texts_df, depth, group_size)
    reach = 1
    while reach * FAN_OUT < groups.n_groups:
        reach *= FAN_OUT
    routed_df = texts_df.mapInArrow(
        _RoutingStep(groups, reach).from_texts, from_arrow_schema(_SCHEMA)
    )
    while reach:
        reach //= FAN_OUT
        routed_df = _RoutingStep(groups, reach).from_blocks(routed_df)
    by_text = routed_df.select(F.inline("marks")).groupBy("doc_id", "variant")
    marks_df = by_text.agg(F.collect_list(F.struct("start", "end")).alias("marks"))
    with releasing_shuffles(texts_df.sparkSession):
        return materialize(marks_df, "repeated-spans")


def _remove_spans(texts: pa.Array, marks: pa.Array) -> pa.StructArray:
    """Remove the marked spans and return a ``_SPAN_REMOVAL_SCHEMA`` struct per text; ``text`` is null if unchanged."""
    data, offsets = flatten_text_bytes(texts)
    word_starts = np.append(find_word_starts(data, offsets), len(data))
    first_words = np.searchsorted(word_starts, offsets)
    starts, ends = (field.to_numpy() for field in marks.flatten().flatten())
    row, start, end = _merge_spans(segment_ids(list_sizes(marks)), starts, ends)
    byte_start = word_starts[first_words[row] + start]
    byte_end = np.minimum(word_starts[first_words[row] + end], offsets[row + 1])
    span_offsets = np.searchsorted(row, np.arange(len(texts) + 1))
    cleaned = [None] * len(texts)
    for i in np.unique(row):
        row_spans = slice(span_offsets[i], span_offsets[i + 1])
        parts = [
            data[a:b]
            for a, b in zip(
                [offsets[i], *byte_end[row_spans]],
                [*byte_start[row_spans], offsets[i + 1]],
            )
        ]
        cleaned[i] = b"".join(parts) if len(parts[-1]) else b"".join(parts).rstrip()
    spans = pa.ListArray.from_arrays(
        span_offsets, pa.StructArray.from_arrays([start, end], ["start", "end"])
    )
    n_removed = np.diff(counts_to_offsets(end - start)[span_offsets])
    columns = [
        pa.array(cleaned, pa.binary()).view(pa.string()),
        np.diff(first_words),
        n_removed,
        spans,
    ]
    return pa.StructArray.from_arrays(
        columns, ["text", "n_words", "n_removed", "removed_spans"]
    )


def remove_duplicate_substrings(
    docs: DataFrame, min_words: int = 13, group_size: int = 150_000
) -> DataFrame:
    """Remove from ``text`` every run of ``min_words`` words that also occurs in a document with a smaller ``doc_id``.

    Words are matched exactly and always against the original input, so a passage is preserved in the earliest document
    that contains it, however often it repeats there. Words are removed with their trailing whitespace, or with their
    leading whitespace at the end of a text; all other formatting is preserved. ``group_size`` is the approximate number
    of suffixes a task holds in memory, each with the words of about five windows, and does not affect the result. Very
    long texts are processed in chunks.

    Adds ``n_words`` (before removal), ``n_removed`` and ``removed_spans``, the maximal runs of removed words from
    ``start`` (0-based) to ``end`` (exclusive). Existing columns with these names are replaced; others pass through.

    A null text stays null and has zero words. Rows that share an id, identical or not, are not deduplicated against
    each other, and each gets its own result. Rows with a null id are left unchanged and do not affect other rows. Empty
    input produces empty output.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    variant_col, join_key, marks_col, original_col = (
        unique_column_name(docs.columns, name)
        for name in ("_variant", "_key", "_marks", "_whole")
    )
    unique_df, duplicates_df = split_unique_and_duplicates(docs, "doc_id")
    unique_df = unique_df.withColumn(variant_col, F.lit(0).cast("bigint"))
    duplicates_df = duplicates_df.withColumn(variant_col, F.xxhash64("text"))
    key_cols = [
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.col(variant_col).alias("variant"),
    ]
    texts_df = unique_df.select(*key_cols, "text").union(
        duplicates_df.select(*key_cols, "text").distinct()
    )
    spans_df = _find_duplicate_spans(
        texts_df.where(F.col("doc_id").isNotNull()), min_words, group_size
    )
    spans_df = spans_df.select(
        F.struct("doc_id", "variant").alias(join_key), F.col("marks").alias(marks_col)
    )

    @F.arrow_udf(_SPAN_REMOVAL_SCHEMA)
    def remove_spans_udf(texts: pa.Array, marks: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _remove_spans(texts[part], marks[part])
                for part in slices_by_size(texts, _SLICE_BYTES)
            ]
        )

    joined_df = (
        unique_df.union(duplicates_df)
        .withColumn(join_key, F.struct(*key_cols))
        .join(spans_df, join_key, "left")
    )
    # Mark the UDF nondeterministic so that Catalyst does not evaluate it a second time for a filter on the counts.
    result_df = with_struct_fields(
        joined_df.withColumn(original_col, F.col("text")),
        remove_spans_udf.asNondeterministic()("text", marks_col),
    )
    return result_df.withColumn("text", F.coalesce("text", original_col)).drop(
        variant_col, join_key, marks_col, original_col
    )
