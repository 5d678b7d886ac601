"""Align two tokenizations of a corpus, e.g. to distill a model or transfer its embeddings to another vocabulary.

Token boundaries shared by tokenizers A and B split a text into *groups*, and the two tokens that end at a shared
boundary form a *link*. Most groups are one-to-one: a single token on each side, with identical bytes. These are
detected with an A-to-B id lookup array and counted per task in a dense, vocabulary-sized vector. Only the links of the
remaining *irregular* groups are shuffled as id pairs, pre-aggregated within each task.

One token of a link is always a suffix of the other, so the size of the count table is bounded by the vocabularies
regardless of corpus size.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jetsieve.core.arrays import to_lists
from jetsieve.core.scratch import materialize
from jetsieve.llm.arrays import merge_counts, counts_to_offsets, releasing_memory
from jetsieve.llm.byte_bpe import ByteBpe
from jetsieve.llm.piece_bpe import PieceBpe
from jetsieve.llm.texts import split_bytes, slices_by_size, flatten_text_bytes

Tokenizer = ByteBpe | PieceBpe

_TEXT_SLICE_BYTES = 8 << 20
_ID_SLICE_BYTES = 1 << 19
# Number of token ids per processing window. A window may end in the middle of a text.
_WINDOW_IDS = 1 << 18
# Count vectors are split into stripes of this many ids to distribute their aggregation across tasks.
_STRIPE_WIDTH = 64
_COUNT_SCHEMA = pa.schema(
    {
        "a_id": pa.int32(),
        "b_id": pa.int32(),
        "count": pa.int64(),
        "stripe": pa.list_(pa.int64()),
    }
)
_STAT_COLUMNS = ("n_a", "n_b", "n_groups", "n_best", "count_sum")
_DOCUMENT_SCHEMA = ", ".join(
    ["doc_id bigint", *(f"{name} bigint" for name in _STAT_COLUMNS), "groups string"]
)


class _Vocabulary(NamedTuple):
    """The bytes and byte length of each token, and the smallest dtype that can hold a token id."""

    tokens: pa.Array
    sizes: np.ndarray
    id_type: np.dtype

    @classmethod
    def of(cls, tokenizer: Tokenizer) -> "_Vocabulary":
        tokens = pa.array(tokenizer.token_bytes(), pa.large_binary())
        return cls(
            tokens,
            pc.binary_length(tokens).to_numpy(),
            np.min_scalar_type(len(tokens) - 1).newbyteorder("<"),
        )

    def spell(self, packed_ids: pa.Array) -> pa.Array:
        """Decode each row of packed token ids to bytes."""
        ids, offsets = self.read(packed_ids)
        writer = _RowWriter(len(packed_ids))
        for start in range(0, len(ids), _WINDOW_IDS):
            window = ids[start : start + _WINDOW_IDS]
            writer.add(self.tokens.take(window), (offsets - start).clip(0, len(window)))
        return writer.rows()

    def read(self, packed_ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = flatten_text_bytes(packed_ids)
        return data.view(self.id_type), offsets // self.id_type.itemsize


class _RowWriter:
    """Concatenates short values into binary rows, one window at a time."""

    def __init__(self, n_rows: int):
        self._data = bytearray()
        self._sizes = np.zeros(n_rows, np.int64)

    def add(self, values: pa.Array, row_offsets: np.ndarray) -> None:
        data, offsets = flatten_text_bytes(values)
        self._data += data.data
        self._sizes += np.diff(offsets[row_offsets])

    def rows(self) -> pa.Array:
        return split_bytes(
            np.frombuffer(self._data, np.uint8), counts_to_offsets(self._sizes)
        )


class _TokenWindow(NamedTuple):
    """One tokenizer's ids for a window of complete groups, with the index of each group's last token.

    ``text_edges`` holds the text boundaries relative to the start of the window; they may fall outside it.
    """

    ids: np.ndarray
    text_edges: np.ndarray
    group_ends: np.ndarray

    @property
    def offsets(self) -> np.ndarray:
        """The text offsets, clipped to the window."""
        return self.text_edges.clip(0, len(self.ids))

    @property
    def text_ends(self) -> np.ndarray:
        """The index of the last token of each text that ends in the window."""
        return (
            np.unique(
                self.text_edges[
                    (self.text_edges > 0) & (self.text_edges <= len(self.ids))
                ]
            )
            - 1
        )


def _slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        with releasing_memory():
            yield from (
                batch[row_slice]
                for row_slice in slices_by_size(batch["a_ids"], _ID_SLICE_BYTES)
            )


class _Aligner:
    """Aligns packed token ids. ``same_bytes`` maps each A id to the B id with identical bytes, or -1 if none."""

    def __init__(self, a: _Vocabulary, b: _Vocabulary):
        self.a, self.b = a, b
        # If a byte-fallback token and a regular piece have the same bytes, the piece has the higher id and is the one used.
        token_to_b_id = {token: b_id for b_id, token in enumerate(b.tokens.to_pylist())}
        self.same_bytes = np.array(
            [token_to_b_id.get(token, -1) for token in a.tokens.to_pylist()], np.int32
        )

    def windows(
        self, rows: pa.RecordBatch
    ) -> Iterator[tuple[_TokenWindow, _TokenWindow]]:
        """Yield aligned A and B windows. Each is trimmed to its last group boundary, or widened if it has none."""
        (all_a, a_edges), (all_b, b_edges) = self.a.read(rows["a_ids"]), self.b.read(
            rows["b_ids"]
        )
        width = _WINDOW_IDS
        while len(all_a):
            a_ids = all_a[:width].astype(np.int64)
            b_ids = all_b[:width].astype(np.int64)
            a_ends = np.cumsum(self.a.sizes[a_ids])
            b_ends = np.cumsum(self.b.sizes[b_ids])
            end_counts = np.zeros(max(a_ends[-1], b_ends[-1]) + 1, np.uint8)
            end_counts[a_ends] = 1
            end_counts[b_ends] += 1
            a_groups = np.flatnonzero(end_counts[a_ends] == 2)
            b_groups = np.flatnonzero(end_counts[b_ends] == 2)
            if not len(a_groups):
                width *= 2
                continue
            n_a = a_groups[-1] + 1
            n_b = b_groups[-1] + 1
            width = _WINDOW_IDS
            yield _TokenWindow(a_ids[:n_a], a_edges, a_groups), _TokenWindow(
                b_ids[:n_b], b_edges, b_groups
            )
            all_a = all_a[n_a:]
            a_edges = a_edges - n_a
            all_b = all_b[n_b:]
            b_edges = b_edges - n_b

    def pair_keys(
        self, a_id: np.ndarray, b_id: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the irregular links and an integer key encoding the id pair of each."""
        is_irregular = self.same_bytes[a_id] != b_id
        return (
            is_irregular,
            a_id[is_irregular].astype(np.int64) * len(self.b.sizes)
            + b_id[is_irregular],
        )

    def count(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield a partition's irregular pair counts, then its one-to-one counts as ``stripe`` rows starting at ``a_id``."""
        dense_counts = np.zeros(
            -(-len(self.same_bytes) // _STRIPE_WIDTH) * _STRIPE_WIDTH, np.int64
        )
        pairs = counts = np.empty(0, np.int64)
        for a, b in chain.from_iterable(map(self.windows, _slice_batches(batches))):
            a_id = a.ids[a.group_ends]
            is_irregular, keys = self.pair_keys(a_id, b.ids[b.group_ends])
            dense_counts += np.bincount(
                a_id[~is_irregular], minlength=len(dense_counts)
            )
            pairs, counts = merge_counts(
                pairs, counts, *np.unique(keys, return_counts=True)
            )
        yield pa.record_batch(
            [*np.divmod(pairs, len(self.b.sizes)), counts, pa.nulls(len(pairs))],
            _COUNT_SCHEMA,
        )
        stripes = dense_counts.reshape(-1, _STRIPE_WIDTH)
        nonzero = np.flatnonzero(stripes.any(axis=1))
        yield pa.record_batch(
            [
                nonzero * _STRIPE_WIDTH,
                *[pa.nulls(len(nonzero))] * 2,
                to_lists(stripes[nonzero]),
            ],
            _COUNT_SCHEMA,
        )

    def describe(
        self, pairs: pa.Table, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield per-document statistics. ``pairs`` holds the corpus-wide counts, sorted by ``a_id`` and ``b_id``."""
        a_id, b_id, count, is_best = (
            pairs[name].to_numpy() for name in ("a_id", "b_id", "count", "is_best")
        )
        is_irregular, known_keys = self.pair_keys(a_id, b_id)
        row_by_key = np.flatnonzero(is_irregular)
        row_by_id = np.zeros(len(self.same_bytes), np.int64)
        row_by_id[a_id[~is_irregular]] = np.flatnonzero(~is_irregular)
        labels = _build_labels(max(len(self.a.sizes), len(self.b.sizes)))
        for rows in _slice_batches(batches):
            cum_stats = np.zeros((len(_STAT_COLUMNS), len(rows) + 1), np.int64)
            writer = _RowWriter(len(rows))
            for a, b in self.windows(rows):
                is_irregular, keys = self.pair_keys(
                    a.ids[a.group_ends], b.ids[b.group_ends]
                )
                pair_idx = row_by_id[a.ids[a.group_ends]]
                pair_idx[is_irregular] = row_by_key[np.searchsorted(known_keys, keys)]
                groups = np.searchsorted(a.group_ends, a.offsets)
                cum_stats += [
                    a.offsets,
                    b.offsets,
                    groups,
                    *(
                        counts_to_offsets(stat[pair_idx])[groups]
                        for stat in (is_best, count)
                    ),
                ]
                writer.add(labels.take(_label_indices(a, b)), a.offsets + b.offsets)
            text = writer.rows().view(pa.large_string()).cast(pa.string())
            yield pa.record_batch(
                [rows["doc_id"], *np.diff(cum_stats), text],
                ["doc_id", *_STAT_COLUMNS, "groups"],
            )


# Separators that can follow a token id in the serialized groups.
_SEPARATORS = (",", "|", ";", "")


def _build_labels(n_ids: int) -> pa.Array:
    """Build a lookup table of labels for every combination of token id and trailing separator."""
    ids = pa.array(np.arange(n_ids).repeat(len(_SEPARATORS))).cast(pa.string())
    return pc.binary_join_element_wise(ids, pa.array(_SEPARATORS * n_ids), "").cast(
        pa.large_binary()
    )


def _label_indices(a: _TokenWindow, b: _TokenWindow) -> np.ndarray:
    """Return the indices into the ``_build_labels`` table for a window's token ids, in serialization order."""
    a_labels = a.ids * len(_SEPARATORS)
    b_labels = b.ids * len(_SEPARATORS)
    a_labels[a.group_ends] += _SEPARATORS.index("|")
    b_labels[b.group_ends] += _SEPARATORS.index(";")
    b_labels[b.text_ends] += _SEPARATORS.index("") - _SEPARATORS.index(";")
    run_lengths = np.column_stack(
        [np.diff(a.group_ends, prepend=-1), np.diff(b.group_ends, prepend=-1)]
    )
    is_a = np.tile([True, False], len(run_lengths)).repeat(run_lengths.ravel())
    merged = np.empty(len(is_a), np.int64)
    merged[np.flatnonzero(is_a)], merged[np.flatnonzero(~is_a)] = a_labels, b_labels
    return merged


def _encode_batches(
    sides: dict[str, tuple[Tokenizer, _Vocabulary]], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield both tokenizers' ids packed as bytes, or nulls unless both round-trip the text exactly."""
    for batch in batches:
        for row_slice in slices_by_size(batch["text"], _TEXT_SLICE_BYTES):
            rows = batch[row_slice]
            for name, (tokenizer, vocabulary) in sides.items():
                ids, offsets = tokenizer.encode(rows["text"])
                rows = rows.append_column(
                    name,
                    split_bytes(ids.astype(vocabulary.id_type), offsets).cast(
                        pa.binary()
                    ),
                )
            for chunk in _slice_batches([rows]):
                texts = chunk["text"].cast(pa.large_binary())
                is_lossless = pc.and_(
                    *(
                        pc.equal(vocabulary.spell(chunk[n]), texts)
                        for n, (_, vocabulary) in sides.items()
                    )
                )
                valid_idx = pc.if_else(is_lossless, np.arange(len(chunk)), None)
                yield pa.record_batch(
                    {"doc_id": chunk["doc_id"]}
                    | {name: chunk[name].take(valid_idx) for name in sides}
                )


def _count_links(encoded: DataFrame, aligner: _Aligner) -> DataFrame:
    partial_counts = encoded.drop("doc_id").mapInArrow(
        aligner.count, "a_id int, b_id int, count bigint, stripe array<bigint>"
    )
    partial_counts = materialize(partial_counts, "link-counts")
    irregular = (
        partial_counts.where(F.col("stripe").isNull())
        .groupBy("a_id", "b_id")
        .agg(F.sum("count").alias("count"))
    )
    stripe_sum = F.array(*(F.sum(F.col("stripe")[i]) for i in range(_STRIPE_WIDTH)))
    id_mapping = pa.table(
        {
            "a_id": np.arange(len(aligner.same_bytes), dtype=np.int32),
            "b_id": aligner.same_bytes,
        }
    )
    one_to_one = (
        partial_counts.where(F.col("stripe").isNotNull())
        .groupBy("a_id")
        .agg(stripe_sum.alias("stripe"))
        .select("a_id", F.posexplode("stripe").alias("place", "count"))
        .where(F.col("count") > 0)
        .select((F.col("a_id") + F.col("place")).alias("a_id"), "count")
        .join(F.broadcast(encoded.sparkSession.createDataFrame(id_mapping)), "a_id")
    )
    is_best = F.expr("count = max(count) OVER (PARTITION BY b_id)")
    return irregular.unionByName(one_to_one).withColumn("is_best", is_best)


class Alignment(NamedTuple):
    """``pairs`` has one row per linked ``a_id`` and ``b_id``, with the corpus-wide link ``count`` and ``is_best``,
    which marks the most frequent pair for each B id, including ties.

    ``documents`` has one row per input row: ``doc_id``, the token counts ``n_a`` and ``n_b``, ``n_groups`` (equal to
    the number of links), ``n_best`` (the number of links whose pair is best), ``count_sum`` (the sum of the links'
    corpus-wide counts) and ``groups`` (the token ids serialized as ``a1,a2|b1;a3|b2,b3``).
    """

    pairs: DataFrame
    documents: DataFrame


def align_tokenizers(docs: DataFrame, a: Tokenizer, b: Tokenizer) -> Alignment:
    """Encode each full ``text``, prefixed with a space, with both tokenizers, then align the tokens and count links.

    Texts are encoded once, map-side, and their ids are materialized to scratch storage. Neither is shuffled.

    A text that is null or empty, or that either tokenizer fails to round-trip byte for byte, has no tokens: its
    statistics are 0 and ``groups`` is empty. Every row is counted and returned, even with a null or duplicate
    ``doc_id``. Very long texts are aligned without truncation, using about 12 bytes of memory per input byte. Other
    columns are ignored, and empty input produces empty output.
    """
    aligner = _Aligner(_Vocabulary.of(a), _Vocabulary.of(b))
    prefixed_text = F.when(
        F.is_valid_utf8("text") & (F.col("text") != ""), F.concat(F.lit(" "), "text")
    )
    encode = partial(
        _encode_batches, {"a_ids": (a, aligner.a), "b_ids": (b, aligner.b)}
    )
    texts = docs.select(
        F.col("doc_id").cast("bigint"), prefixed_text.otherwise("").alias("text")
    )
    encoded = materialize(
        texts.mapInArrow(encode, "doc_id bigint, a_ids binary, b_ids binary"),
        "token-ids",
    )
    pairs = materialize(_count_links(encoded, aligner), "token-pairs")
    describe = partial(
        aligner.describe,
        pairs.toArrow().sort_by([("a_id", "ascending"), ("b_id", "ascending")]),
    )
    return Alignment(pairs, encoded.mapInArrow(describe, _DOCUMENT_SCHEMA))
