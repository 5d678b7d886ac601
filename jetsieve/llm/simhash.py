"""Near-duplicate detection with SimHash fingerprints and BK-trees.

A single tree over all fingerprints would not fit in memory, and each search would visit a constant fraction of it.
Instead, the bits are split into blocks, and fingerprints that match on a subset of the blocks form a shard. Two
fingerprints within the Hamming radius differ in at most ``radius`` blocks, so they share a shard, and searching each
shard's tree finds every edge.

A small shard is searched in the task that builds its tree. A skewed shard is split into several trees, which are
broadcast to all of its parts, or shuffled if they are too large to broadcast. Fingerprints are deduplicated before the
trees are built, and a task emits one edge per fingerprint regardless of how many matches it finds.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jetsieve.core.bounded import broadcast_if_small
from jetsieve.core.grouping import split_unique_and_duplicates
from jetsieve.core.joins import salted_join
from jetsieve.core.scratch import materialize
from jetsieve.functions.columns import named, unique_column_name
from jetsieve.llm.arrays import (
    counts_to_offsets,
    releasing_memory,
    run_offsets,
    rebatch_by_group,
)
from jetsieve.llm.bk_trees import Forest
from jetsieve.llm.components import connected_components, merge_roots
from jetsieve.llm.rows import deduplicate_with_counts, get_shuffle_partitions
from jetsieve.llm.texts import map_words, slices_by_size, flatten_text_bytes

FINGERPRINT_BITS = 64
HASH_SEED = 42

_SLICE_BYTES = 1 << 20
_SHINGLES_AT_ONCE = 1 << 15
_MEAN_SHARD_SIZE = 64
_MAX_SHARED_BLOCKS = 4
_QUERY_BATCH_SIZE = 2048
_LINK_SCHEMA = "a bigint, b bigint"
_TREE_SCHEMA = "shard bigint, part bigint, fingerprints array<bigint>, edges array<bigint>, children array<bigint>"


def _join_with_spaces(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_text_bytes(
        pc.binary_replace_slice(pc.ascii_lower(words), 0, 0, " ")
    )
    return data, np.diff(offsets).astype(np.int32)


def _fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    data, word_sizes, n_words = map_words(texts, _join_with_spaces)
    data, byte_offsets, hash_fn = (
        data.tobytes(),
        counts_to_offsets(word_sizes),
        xxhash.xxh64_intdigest,
    )
    widths = np.minimum(n_words, shingle_words)
    n_shingles = n_words - widths + (n_words > 0)
    word_offsets = counts_to_offsets(n_words)
    shingle_offsets = counts_to_offsets(n_shingles)

    bit_counts = np.zeros((len(texts), FINGERPRINT_BITS), np.int64)
    for chunk_start in range(0, shingle_offsets[-1], _SHINGLES_AT_ONCE):
        shingle_idx = np.arange(
            chunk_start, min(chunk_start + _SHINGLES_AT_ONCE, shingle_offsets[-1])
        )
        text_idx = np.searchsorted(shingle_offsets, shingle_idx, side="right") - 1
        word_idx = shingle_idx + (word_offsets - shingle_offsets)[text_idx]
        bounds = zip(
            memoryview(byte_offsets[word_idx] + 1),
            memoryview(byte_offsets[word_idx + widths[text_idx]]),
        )
        hashes = np.fromiter(
            (hash_fn(data[start:end], HASH_SEED) for start, end in bounds),
            "<u8",
            len(word_idx),
        )
        bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, FINGERPRINT_BITS)
        run_starts = run_offsets(text_idx)[:-1]
        bit_counts[text_idx[run_starts]] += np.add.reduceat(
            bits, run_starts, dtype=np.uint16
        )
    return np.packbits(2 * bit_counts > n_shingles[:, None]).view("<i8")


def fingerprint_documents(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return ``doc_id`` and a 64-bit SimHash ``fingerprint`` for each row.

    ASCII letters are lower-cased. A shingle is ``shingle_words`` consecutive words joined by spaces, or all words of a
    shorter text. A bit is set if it is set in the XXH64 of more than half the shingles, counting duplicates. Null texts
    and texts without words have fingerprint 0. Long texts are not truncated and need about seven times their size in
    memory.
    """

    @F.arrow_udf("bigint")
    def fingerprint(texts: pa.Array) -> pa.Array:
        chunks = slices_by_size(texts, _SLICE_BYTES)
        with releasing_memory():
            return pa.array(
                np.concatenate(
                    [_fingerprints(texts[chunk], shingle_words) for chunk in chunks]
                )
            )

    return docs.select("doc_id", fingerprint("text").alias("fingerprint"))


def shard_masks(n_fingerprints: int, radius: int) -> list[int]:
    """Return bitmasks such that any two fingerprints within the radius match on at least one mask.

    Larger inputs get more and wider masks to keep the shards small. This does not affect which matches are found.
    """
    if not 0 <= radius < FINGERPRINT_BITS // 4:
        raise ValueError(f"the radius must be from 0 to {FINGERPRINT_BITS // 4 - 1}")
    for n_shared in range(1, _MAX_SHARED_BLOCKS + 1):
        n_blocks = radius + n_shared
        if n_fingerprints <= _MEAN_SHARD_SIZE * 2 ** (
            FINGERPRINT_BITS * n_shared / n_blocks
        ):
            break
    blocks = [
        sum(1 << bit for bit in range(block, FINGERPRINT_BITS, n_blocks))
        for block in range(n_blocks)
    ]
    return (
        np.array([sum(subset) for subset in combinations(blocks, n_shared)], np.uint64)
        .view(np.int64)
        .tolist()
    )


def _spanning_links(
    forest: Forest, queries: np.ndarray, tree_roots: np.ndarray, radius: int
) -> pa.RecordBatch:
    """Search the forest and link each matched fingerprint to the minimum fingerprint in its connected component."""
    fingerprints, inverse = np.unique(
        np.concatenate([queries, forest.fingerprints]), return_inverse=True
    )
    roots = indices = np.arange(len(fingerprints))
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = slice(start, start + _QUERY_BATCH_SIZE)
        query_idx, node_idx = forest.search(queries[batch], tree_roots[batch], radius)
        roots = merge_roots(
            roots, inverse[start + query_idx], inverse[len(queries) + node_idx]
        )
    return pa.record_batch(
        {
            "a": fingerprints[roots != indices],
            "b": fingerprints[roots[roots != indices]],
        }
    )


def _search_local_trees(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for members, shard_offsets in rebatch_by_group(batches, ["shard"]):
        fingerprints = members["fingerprint"].to_numpy()
        roots = shard_offsets[:-1].repeat(np.diff(shard_offsets))
        yield _spanning_links(
            Forest.build(fingerprints, roots), fingerprints, roots, radius
        )


def _build_tree(members: pa.Table) -> pa.Table:
    tree = Forest.build(
        members["fingerprint"].to_numpy(), np.zeros(len(members), np.int64)
    )
    arrays = {
        name: pa.ListArray.from_arrays([0, len(array)], array)
        for name, array in tree._asdict().items()
    }
    return pa.table(
        {"shard": members["shard"][:1], "part": members["part"][:1], **arrays}
    )


def _search_serialized_trees(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in zip(*batch.select(["queries", *Forest._fields]).columns):
            queries, *tree_arrays = (array.values.to_numpy() for array in row)
            yield _spanning_links(
                Forest(*tree_arrays), queries, np.zeros_like(queries), radius
            )


def link_fingerprints(
    fingerprints: DataFrame, radius: int, tree_size: int
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connected components as all ``fingerprint`` pairs within the radius."""
    distinct = materialize(
        fingerprints.select("fingerprint").distinct(), "distinct-fingerprints"
    )
    masks = shard_masks(distinct.count(), radius)
    shard_keys = F.array(
        *(
            F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(mask))
            for mask in masks
        )
    )
    members = distinct.select(F.explode(shard_keys).alias("shard"), "fingerprint")
    part_counts = members.groupBy("shard").agg(
        F.ceil(F.count("*") / tree_size).alias("n_parts")
    )
    skewed_shards = broadcast_if_small(
        materialize(part_counts.where(F.col("n_parts") > 1), "crowded-shards")
    )
    n_partitions = get_shuffle_partitions(fingerprints.sparkSession)

    small_shards = (
        members.join(skewed_shards, "shard", "left_anti")
        .repartition(n_partitions, "shard")
        .sortWithinPartitions("shard")
    )
    edges = small_shards.mapInArrow(partial(_search_local_trees, radius), _LINK_SCHEMA)
    if skewed_shards.isEmpty():
        return edges

    parts = members.join(skewed_shards, "shard").withColumn(
        "part", F.pmod(F.xxhash64("fingerprint"), "n_parts")
    )
    trees = materialize(
        parts.groupBy("shard", "part").applyInArrow(_build_tree, _TREE_SCHEMA),
        "shard-trees",
    )
    queries = trees.select(
        "shard",
        F.col("part").alias("query_part"),
        F.col("fingerprints").alias("queries"),
    )
    part_pairs = queries.repartition(n_partitions, "shard", "query_part").join(
        broadcast_if_small(trees), "shard"
    )
    unique_pairs = part_pairs.where(F.col("part") <= F.col("query_part"))
    return edges.union(
        unique_pairs.mapInArrow(partial(_search_serialized_trees, radius), _LINK_SCHEMA)
    )


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4, tree_size: int = 512
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row.

    Rows are linked when their fingerprints differ in at most ``radius`` bits. ``component_id`` is the minimum
    ``doc_id`` in the row's connected component, including its own. ``tree_size`` does not affect the result.

    Null and empty texts have fingerprint 0 and are linked like any other. Each row is fingerprinted by its own text,
    even if its id is duplicated or null; ``component_id`` is null only if all ids in the component are null. Other
    columns are ignored. Empty input produces empty output.
    """
    fingerprints = materialize(
        fingerprint_documents(docs, shingle_words), "fingerprints"
    )
    roots = connected_components(
        link_fingerprints(fingerprints, radius, tree_size)
    ).toDF("fingerprint", "root")
    with_roots = salted_join(fingerprints, roots, "fingerprint").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    with_roots = materialize(with_roots, "components")
    component_ids = with_roots.groupBy("root").agg(
        F.min("doc_id").alias("component_id")
    )
    return salted_join(with_roots, component_ids, "root").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Keep the document with the minimum id in each ``group_near_duplicates`` component, with all of its columns.

    Exact duplicate rows are kept once. Distinct rows that share an id are all kept if that id is the minimum in any of
    their components. Rows with a null id are always kept.
    """
    by_id = group_near_duplicates(docs, shingle_words, radius).groupBy("doc_id")
    ids_to_drop = (
        by_id.agg(F.max("component_id").alias("first"))
        .where(F.col("first") < F.col("doc_id"))
        .select("doc_id")
    )
    unique, duplicates = split_unique_and_duplicates(docs, "doc_id")
    count_col = unique_column_name(docs.columns, "n_copies")
    distinct = unique.union(
        deduplicate_with_counts(duplicates, count_col).drop(count_col)
    )
    deduplicated = distinct.join(
        broadcast_if_small(materialize(ids_to_drop, "dropped")), "doc_id", "left_anti"
    )
    return deduplicated.select(*map(named, docs.columns))
