"""Pack tokenized documents into training sequences with first-fit decreasing bin packing.

Documents are partitioned by a seeded hash into groups of bounded size, which is the only shuffle of the corpus. Each
group is then tokenized and packed independently. A document is split only if it exceeds the sequence length.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jetsieve.core.grouping import split_unique_and_duplicates
from jetsieve.functions.columns import sum_or_zero
from jetsieve.llm.arrays import (
    counts_to_offsets,
    segment_ids,
    concat_ranges,
    releasing_memory,
)
from jetsieve.llm.byte_bpe import TOKEN_TYPE, ByteBpe
from jetsieve.llm.rows import (
    deduplicate_with_counts,
    sanitized_text,
    replicate_rows,
    get_shuffle_partitions,
)
from jetsieve.llm.texts import split_bytes

_PIECE_SCHEMA = (
    "doc_id bigint, copy_no bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, "
    "offset bigint, ids binary"
)
# Per-row overhead added to each text's size, so that groups of empty texts are also bounded.
_ROW_BYTES = 64
_SEQUENCE_BITS = 32


def first_fit(sizes: Sequence[int], capacity: int) -> tuple[list[int], list[int]]:
    """Place each item, in order, in the first bin with enough space, and return the bin indices and offsets.

    Bins are the leaves of a tournament tree whose internal nodes store the maximum free space in their subtree, so
    finding and updating a bin takes O(log n) time.
    """
    n_leaves = 1 << len(sizes).bit_length()
    free_space = [capacity] * (2 * n_leaves)
    bins, offsets = [], []
    for size in sizes:
        node = 1
        while node < n_leaves:
            node = 2 * node if free_space[2 * node] >= size else 2 * node + 1
        bins.append(node - n_leaves)
        offsets.append(capacity - free_space[node])
        free_space[node] -= size
        while node := node // 2:
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
    return bins, offsets


def _pack_group(
    docs: pa.Table, tokenizer: ByteBpe, capacity: int, end_id: int
) -> pa.Table:
    docs = docs.sort_by(
        [(name, "ascending") for name in ("draw", "doc_id", "copy_no", "text")]
    )
    with releasing_memory():
        token_ids, doc_offsets = tokenizer.encode(
            docs.combine_chunks()["text"].chunk(0)
        )
        docs = docs.drop_columns("text")
    token_ids = np.insert(token_ids, doc_offsets[1:], end_id)
    doc_tokens = np.diff(doc_offsets) + 1
    n_pieces = -(-doc_tokens // capacity)
    doc_idx = segment_ids(n_pieces)
    start = concat_ranges(0, n_pieces) * capacity
    length = np.minimum(doc_tokens[doc_idx] - start, capacity)

    longest_first = np.argsort(-length, kind="stable")
    sequence_idx = np.empty_like(length)
    offset = np.empty_like(length)
    sequence_idx[longest_first], offset[longest_first] = first_fit(
        length[longest_first].tolist(), capacity
    )
    return pa.table(
        {
            "doc_id": docs["doc_id"].take(doc_idx),
            "copy_no": docs["copy_no"].take(doc_idx),
            "start": start,
            "length": length,
            "doc_tokens": doc_tokens[doc_idx],
            "sequence_id": (docs["group"][0].as_py() << _SEQUENCE_BITS) + sequence_idx,
            "offset": offset,
            "ids": split_bytes(token_ids, counts_to_offsets(length)).cast(pa.binary()),
        }
    )


def pack_documents(
    docs: DataFrame,
    tokenizer: ByteBpe,
    capacity: int = 1024,
    end_id: int = 0,
    group_bytes: int = 16 << 20,
    seed: int = 0,
) -> DataFrame:
    """Tokenize and pack documents into sequences of at most ``capacity`` tokens, returning one row per document piece.

    Each document is encoded as the token ids of its full ``text`` followed by ``end_id``, for a total of ``doc_tokens``
    tokens. A piece holds ``length`` tokens beginning at ``start``, stored in ``ids`` as little-endian 32-bit integers.
    It is placed at ``offset`` in sequence ``sequence_id``, whose pieces are contiguous. Groups contain ``group_bytes``
    of text on average.

    Null and empty texts are encoded as just ``end_id``. Every row is packed, even if its ``doc_id`` is null or
    duplicated. Identical rows are distinguished by a zero-based ``copy_no`` and assigned to groups independently. Ties
    in length are broken by the seeded hash, so the result does not depend on partitioning. Other columns are ignored.
    Empty input returns an empty DataFrame.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), "text")
    n_bytes = docs.agg(
        sum_or_zero(F.zeroifnull(F.octet_length("text")) + _ROW_BYTES)
    ).first()[0]
    n_groups = n_bytes // group_bytes + 1

    unique_docs, duplicate_docs = split_unique_and_duplicates(
        docs.withColumn("text", sanitized_text()), "doc_id"
    )
    copies = replicate_rows(
        deduplicate_with_counts(duplicate_docs, "copies"),
        "copies",
        "copy_no",
        spread_by=F.xxhash64("doc_id", "text"),
    )
    partitioned = (
        unique_docs.withColumn("copy_no", F.lit(0))
        .unionByName(copies)
        .withColumn("draw", F.xxhash64(F.lit(seed), "doc_id", "copy_no", "text"))
        .withColumn("group", F.pmod("draw", F.lit(n_groups)).cast("int"))
        # Groups are few and large, so hash partitioning would skew some tasks to several times the average load.
        .repartitionById(
            min(n_groups, get_shuffle_partitions(docs.sparkSession)), "group"
        )
    )
    return partitioned.groupBy("group").applyInArrow(
        lambda group: _pack_group(group, tokenizer, capacity, end_id), _PIECE_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate the pieces from ``pack_documents`` into one row per sequence.

    Returns ``sequence_id``, ``n_tokens``, the piece ``offsets`` and ``ids``. ``ids`` is padded to ``capacity`` unless
    the token count is a power of two, which forms its own batch shape.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
    )
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece)
    )
    padded_ids = F.rpad(
        token_ids,
        capacity * TOKEN_TYPE.itemsize,
        F.lit(np.array(pad_id, TOKEN_TYPE).tobytes()),
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.offset").alias("offsets"),
        F.when(F.bit_count("n_tokens") == 1, token_ids)
        .otherwise(padded_ids)
        .alias("ids"),
    )
