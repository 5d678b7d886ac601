"""MinHash fingerprinting and near-duplicate document clustering.

A fingerprint stores the minimum hash of a text's word shingles under each of many universal hash functions. The
fraction of positions at which two fingerprints match estimates the Jaccard similarity of their shingle sets.

Near duplicates are found with locality-sensitive hashing (LSH): fingerprints are split into bands, and texts with an
identical band share a *bucket*. Exact similarity is then computed in two passes, neither of which emits a row per pair:

1. Every bucket member is compared with one representative, the *pivot*. This connects a cluster of near duplicates of
   any size with linear work.
2. Members still not connected to their pivot are compared with the rest of the bucket, tile by tile. A pair in a
   bucket is therefore skipped only if it is already connected or has already been compared.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jetsieve.core.bounded import broadcast_if_small, is_small
from jetsieve.core.grouping import top_k_per_group
from jetsieve.core.joins import MAX_LOOKUP_ROWS, LookupTable, salted_join
from jetsieve.core.scratch import materialize, releasing_shuffles
from jetsieve.functions.columns import named, unique_column_name
from jetsieve.llm.arrays import (
    extend_hashes,
    counts_to_offsets,
    segment_ids,
    concat_ranges,
    releasing_memory,
    run_offsets,
    rebatch_by_group,
)
from jetsieve.llm.components import connected_components, merge_roots
from jetsieve.llm.rows import sanitized_text, get_shuffle_partitions
from jetsieve.llm.texts import split_bytes, hash_words, flatten_text_bytes

_MINHASH_DTYPE = np.dtype(">u4")
_SLICE_BYTES = 1 << 20
_SHINGLES_AT_ONCE = 1024
_CELLS_PER_BATCH = 1 << 22
# Per-row overhead added to each text's size, which also bounds the number of texts in a tile.
_ROW_BYTES = 4096
# Buckets with at least this many members are treated as hot keys and are not collected in a single task.
_CROWDED_FROM = 256


class MinHasher(NamedTuple):
    """MinHash with LSH banding.

    A pair with similarity s shares no band with probability ``(1 - s ** band_size) ** n_bands``. With the defaults,
    this false-negative rate is 1 in 20,000 at 0.8, and below 1 in a billion at 0.9 or above.
    """

    shingle_words: int = 5
    n_bands: int = 25
    band_size: int = 5
    seed: int = 0

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each shingle's 64-bit hash and text index. Short or empty texts are padded to one shingle."""
        words, n_words = hash_words(texts)
        n_padding = np.maximum(self.shingle_words - n_words, 0)
        words = np.insert(words, np.cumsum(n_words).repeat(n_padding), 0)
        n_words = n_words + n_padding
        hashes = words
        for offset in range(1, self.shingle_words):
            hashes = extend_hashes(hashes[:-1], words[offset:])
        n_shingles = n_words - self.shingle_words + 1
        return hashes[
            concat_ranges(counts_to_offsets(n_words)[:-1], n_shingles)
        ], segment_ids(n_shingles)

    def fingerprints(self, texts: pa.Array) -> pa.Array:
        """Return each text's minimum hashes as bytes.

        Each hash function takes the upper 32 bits of the 64-bit ``a * x + b``, a strongly universal family for 32-bit
        x (Dietzfelbinger's multiply-add-shift).
        """
        n_hashes = self.n_bands * self.band_size
        a, b = np.random.PCG64(self.seed).random_raw((2, n_hashes, 1))
        shingles, text_idx = self.shingles(texts)
        min_hashes = np.full((n_hashes, len(texts)), np.iinfo(np.uint64).max, np.uint64)
        for start in range(0, len(shingles), _SHINGLES_AT_ONCE):
            chunk = slice(start, start + _SHINGLES_AT_ONCE)
            hashes = a * (shingles[chunk] >> 32)
            hashes += b
            text_starts = run_offsets(text_idx[chunk])[:-1]
            running_min = min_hashes[
                :, text_idx[start] : text_idx[start] + len(text_starts)
            ]
            np.minimum(
                running_min,
                np.minimum.reduceat(hashes, text_starts, axis=1),
                out=running_min,
            )
        flat_hashes = (min_hashes.T >> 32).astype(_MINHASH_DTYPE).ravel()
        return split_bytes(flat_hashes, np.arange(len(texts) + 1) * n_hashes).cast(
            pa.binary()
        )

    def buckets(self, fingerprint_col: str) -> Column:
        """Return an array column with one LSH bucket key per band of the fingerprint."""
        band_bytes = self.band_size * _MINHASH_DTYPE.itemsize
        bands = (
            F.substring(fingerprint_col, i * band_bytes + 1, band_bytes)
            for i in range(self.n_bands)
        )
        return F.array(*(F.xxhash64(F.lit(i), band) for i, band in enumerate(bands)))


def _fingerprint_rows(hasher: MinHasher, texts: Sequence[pa.Array]) -> pa.Array:
    """Return a list of fingerprints per row, one for each text column. Rows are sliced by their combined text size."""
    chunks = []
    byte_offsets = sum(flatten_text_bytes(column)[1][:-1] for column in texts)
    for start, end in pairwise(
        run_offsets(byte_offsets // (_SLICE_BYTES * len(texts))).tolist()
    ):
        encoded = (
            pa.concat_arrays([column[start:end] for column in texts])
            .fill_null("")
            .dictionary_encode()
        )
        row_major_indices = encoded.indices.to_numpy().reshape(len(texts), -1).T.ravel()
        chunks.append(hasher.fingerprints(encoded.dictionary).take(row_major_indices))
    return pa.ListArray.from_arrays(
        np.arange(len(texts[0]) + 1) * len(texts), pa.concat_arrays(chunks)
    )


def add_fingerprints(
    rows: DataFrame,
    columns: Mapping[str, str] | None = None,
    hasher: MinHasher = MinHasher(),
) -> DataFrame:
    """Add a binary fingerprint column for each text column, without a shuffle.

    ``columns`` maps input to output column names and defaults to ``{"text": "fingerprint"}``. A text repeated in nearby
    rows or across columns is hashed only once.

    Words are not normalized, and texts with the same words have the same fingerprint. Null is treated as an empty
    string. Long texts are hashed in full, using about 40 bytes of memory per word. Every row is fingerprinted,
    including duplicates. Existing columns with the output names are replaced; other columns pass through. Empty input
    returns an empty DataFrame.
    """
    columns = columns or {"text": "fingerprint"}

    @F.arrow_udf("array<binary>")
    def compute_fingerprints(*texts: pa.Array) -> pa.Array:
        with releasing_memory():
            return _fingerprint_rows(hasher, texts)

    temp_col = unique_column_name([*rows.columns, *columns.values()], "_fingerprints")
    rows = rows.withColumn(temp_col, compute_fingerprints(*map(named, columns)))
    return rows.withColumns(
        {
            output_col: F.col(temp_col)[i]
            for i, output_col in enumerate(columns.values())
        }
    ).drop(temp_col)


def estimate_jaccard(left_col: str, right_col: str) -> Column:
    """Return the fraction of matching positions in two fingerprints, an unbiased estimate of Jaccard similarity."""
    hash_bytes = _MINHASH_DTYPE.itemsize
    positions = F.sequence(F.lit(1), F.octet_length(left_col), F.lit(hash_bytes))
    matches = F.filter(
        positions,
        lambda pos: F.substring(left_col, pos, hash_bytes)
        == F.substring(right_col, pos, hash_bytes),
    )
    return F.array_size(matches) * hash_bytes / F.octet_length(left_col)


def jaccard_matrix(texts: pa.Array, hasher: MinHasher) -> np.ndarray:
    """Compute exact pairwise Jaccard similarity from an indicator matrix of the shingles found in multiple texts."""
    shingles, text_idx = hasher.shingles(texts)
    order = np.argsort(shingles, kind="stable")
    distinct_idx = order[run_offsets(shingles[order], text_idx[order])[:-1]]
    text_idx = text_idx[distinct_idx]
    doc_freq = np.diff(run_offsets(shingles[distinct_idx]))
    set_sizes = np.bincount(text_idx, minlength=len(texts))
    text_idx = text_idx[(doc_freq > 1).repeat(doc_freq)]
    shingle_idx = segment_ids(doc_freq[doc_freq > 1])
    intersections = np.zeros((len(texts), len(texts)))
    batch_width = max(_CELLS_PER_BATCH // len(texts), 1)
    for entries in np.split(
        np.arange(len(text_idx)), run_offsets(shingle_idx // batch_width)[1:-1]
    ):
        indicators = np.zeros(
            (len(texts), (shingle_idx[entries] % batch_width).max(initial=0) + 1),
            np.float32,
        )
        indicators[text_idx[entries], shingle_idx[entries] % batch_width] = 1
        intersections += indicators @ indicators.T
    np.fill_diagonal(intersections, set_sizes)
    return intersections / (set_sizes[:, None] + set_sizes - intersections)


def _link_tiles(
    hasher: MinHasher, min_jaccard: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Link each text to its component root within the tile, preserving connectivity without emitting every pair."""
    for rows, offsets in rebatch_by_group(batches, ["tile"]):
        root_indices = []
        with releasing_memory():
            for start, size in zip(offsets, np.diff(offsets)):
                is_similar = (
                    jaccard_matrix(rows["text"].slice(start, size), hasher)
                    >= min_jaccard
                )
                root_indices.append(
                    start + merge_roots(np.arange(size), *np.nonzero(is_similar))
                )
        yield pa.record_batch(
            {"a": rows["node"], "b": rows["node"].take(np.concatenate(root_indices))}
        )


def _node_id() -> Column:
    """Return a content hash of the text, so that exact duplicates count as a single bucket member."""
    return F.substring(F.unhex(F.sha2(sanitized_text(), 256)), 1, 16).alias("node")


def _non_pivot_members(members: DataFrame) -> DataFrame:
    return (
        members.where(F.col("node") != F.col("pivot"))
        .select("pivot", "node", "weight")
        .distinct()
    )


class _LinkSearch(NamedTuple):
    docs: DataFrame
    hasher: MinHasher
    min_jaccard: float
    part_bytes: int

    def _n_parts(self, condition: Column) -> Column:
        return F.ceil(F.sum(F.when(condition, F.col("weight"))) / self.part_bytes)

    def _verify(self, tiles: DataFrame) -> DataFrame:
        """Compare the texts within each tile, given (``bundle``, ``tile``, ``node``) rows, and return the links.

        All tiles in a bundle go to the same task, so a text shared by several of them is sent there only once.
        """
        tiles = materialize(
            tiles.groupBy("bundle", "node").agg(F.collect_set("tile").alias("tiles")),
            "tiles",
        )
        if tiles.isEmpty():
            return tiles.select(F.col("node").alias("a"), F.col("node").alias("b"))
        texts = self.docs.select(_node_id(), "text")
        required_nodes = tiles.select("node").distinct()
        if is_small(required_nodes):
            texts = texts.join(F.broadcast(required_nodes), "node", "left_semi")
        tile_texts = salted_join(
            tiles, texts.dropDuplicates(["node"]), "node", "inner", is_grouped=True
        )
        tile_texts = tile_texts.repartition(
            get_shuffle_partitions(tiles.sparkSession), "bundle"
        )
        tile_texts = tile_texts.select(
            F.explode("tiles").alias("tile"), "node", "text"
        ).sortWithinPartitions("tile")
        links = tile_texts.mapInArrow(
            partial(_link_tiles, self.hasher, self.min_jaccard), "a binary, b binary"
        )
        with releasing_shuffles(tiles.sparkSession):
            return materialize(links.where(F.col("a") != F.col("b")), "verified-links")

    def split_pivots(self, members: DataFrame) -> LookupTable:
        """Return a lookup of ``n_parts`` for the pivots whose members do not fit in one tile."""
        part_counts = (
            _non_pivot_members(members)
            .groupBy("pivot")
            .agg(self._n_parts(F.lit(True)).alias("n_parts"))
        )
        return LookupTable(part_counts.where(F.col("n_parts") > 1), "pivot")

    def links_to_pivots(
        self, members: DataFrame, pivot_splits: LookupTable
    ) -> DataFrame:
        non_pivots = pivot_splits.join(_non_pivot_members(members))
        tile = F.xxhash64("pivot", F.pmod(F.xxhash64("node"), "n_parts"))
        tiles = non_pivots.select(
            tile.alias("tile"), F.explode(F.array("pivot", "node")).alias("node")
        )
        return self._verify(tiles.withColumn("bundle", F.col("tile")))

    def remaining_links(
        self, members: DataFrame, roots: DataFrame, pivot_splits: LookupTable
    ) -> DataFrame:
        """Find links for the members that are not yet connected to their pivot.

        Unconnected members are assigned to a bucket's first ``n_loose`` parts, and connected members to the remaining
        ``n_settled``. Each unconnected part is compared with every other part.

        Buckets with the same pivot contain mostly the same texts, so the small ones (``is_light``) share a bundle. A
        pivot has at most one bucket per band, and the size limit ensures that this many fit in one full tile. A larger
        bucket needs its own copy of its texts, so it is skipped if they were all compared in the pivot's single tile.
        """
        candidates = members.where(F.col("n_members") > 2)
        with_roots = _with_root(
            _with_root(candidates, roots, "node", "root"), roots, "pivot", "pivot_root"
        )
        is_unconnected = F.col("root") != F.col("pivot_root")
        n_unconnected = self._n_parts(is_unconnected).alias("n_loose")
        n_connected = self._n_parts(~is_unconnected).alias("n_settled")
        is_small_bucket = (
            F.sum("weight") * self.hasher.n_bands <= 2 * self.part_bytes
        ).alias("is_light")
        pending_buckets = (
            with_roots.groupBy("bucket", "pivot")
            .agg(n_unconnected, n_connected, is_small_bucket)
            .where(F.col("n_loose") > 0)
        )
        pending_buckets = (
            pivot_splits.join(pending_buckets)
            .where(F.col("is_light") | F.isnotnull("n_parts"))
            .drop("pivot", "n_parts")
        )
        node_hash = F.xxhash64("node")
        part = F.when(is_unconnected, F.pmod(node_hash, "n_loose")).otherwise(
            F.col("n_loose") + F.pmod(node_hash, "n_settled")
        )
        n_parts_to_compare = F.col("n_loose") + F.when(
            is_unconnected, F.col("n_settled")
        ).otherwise(0)
        tile = F.xxhash64("bucket", F.least("part", "met"), F.greatest("part", "met"))
        bundle = F.when(F.col("is_light"), F.xxhash64("pivot")).otherwise(tile)
        return self._verify(
            salted_join(with_roots, pending_buckets, "bucket", "inner")
            .withColumn("part", part)
            .withColumn("met", F.explode(F.sequence(F.lit(0), n_parts_to_compare - 1)))
            .where(F.col("part") != F.col("met"))
            .select(bundle.alias("bundle"), tile.alias("tile"), "node")
        )


def _with_root(
    rows: DataFrame, roots: DataFrame, node_col: str, root_col: str
) -> DataFrame:
    return materialize(
        salted_join(rows, roots.toDF(node_col, root_col), node_col).withColumn(
            root_col, F.coalesce(root_col, node_col)
        ),
        root_col,
    )


def _find_candidate_buckets(banded: DataFrame) -> DataFrame:
    """Return the distinct members of every bucket that has more than one, with ``pivot`` and ``n_members``.

    Most buckets are singletons, so only the compact ``row_no`` is shuffled to them. ``node`` and ``weight`` are joined
    back for the remaining members, with at most one row per band for each join key.

    A single shuffle both counts and lists the members. Each task sends at most ``_CROWDED_FROM`` members per bucket, so
    hot buckets are detected but not fully listed. Their members are then read from ``banded`` with a semi join.
    """
    bucket = F.explode("buckets").alias("bucket")
    nodes = banded.select("row_no", "node", "weight").hint("merge")
    texts = banded.groupBy("node").agg(
        F.min("row_no").alias("row_no"), F.first("buckets").alias("buckets")
    )
    ranked = top_k_per_group(
        texts.select(bucket, "row_no"), ["bucket"], ["row_no"], _CROWDED_FROM
    )
    ranked = ranked.withColumn(
        "n_listed", F.max("rank_no").over(Window.partitionBy("bucket"))
    )
    with releasing_shuffles(banded.sparkSession):
        collisions = materialize(ranked.where(F.col("n_listed") > 1), "shared-buckets")
    members = (
        collisions.where(F.col("n_listed") < _CROWDED_FROM)
        .select("bucket", "row_no")
        .join(nodes, "row_no")
    )
    members = members.withColumn("is_crowded", F.lit(False))
    hot_buckets = collisions.where(F.col("rank_no") == _CROWDED_FROM).select("bucket")
    if not hot_buckets.isEmpty():
        hot_members = banded.select(bucket, "row_no").join(
            broadcast_if_small(hot_buckets, MAX_LOOKUP_ROWS), "bucket", "semi"
        )
        hot_members = hot_members.join(nodes, "row_no").dropDuplicates(
            ["bucket", "node"]
        )
        members = members.unionByName(hot_members.withColumn("is_crowded", F.lit(True)))
    with releasing_shuffles(banded.sparkSession):
        members = materialize(members.drop("row_no"), "bucket-members")
    hot_counts = members.where("is_crowded").groupBy("bucket").count()
    pivots = members.groupBy("bucket").agg(
        F.min("node").alias("pivot"), F.count("*").alias("n_members")
    )
    members = salted_join(
        members.drop("is_crowded"), pivots, "bucket", counts=hot_counts, is_grouped=True
    )
    return materialize(members, "bucket-pivots")


def group_similar_documents(
    docs: DataFrame,
    min_jaccard: float = 0.8,
    hasher: MinHasher = MinHasher(),
    part_bytes: int = 2 << 20,
) -> DataFrame:
    """Cluster near-duplicate documents, returning ``doc_id`` and ``component_id`` for each row.

    ``component_id`` is the smallest id in the row's connected component. Two rows are linked if their fingerprints
    share a band and the Jaccard similarity of their shingle sets is at least ``min_jaccard``. Bucket sizes are not
    capped. A task compares two parts of a bucket at a time, each about ``part_bytes`` in size.

    Texts that are null, empty or have no words are treated as duplicates of each other. Every row is compared on its
    full text, even if its id is duplicated or null; ``component_id`` is null only if every id in the component is null.
    Other columns are ignored. Empty input returns an empty DataFrame.
    """
    docs = docs.select("doc_id", "text")
    weight = (F.zeroifnull(F.octet_length("text")) + _ROW_BYTES).alias("weight")
    buckets = hasher.buckets("fingerprint").alias("buckets")
    banded = add_fingerprints(docs, hasher=hasher).select(
        "doc_id", _node_id(), weight, buckets
    )
    banded = materialize(
        banded.withColumn("row_no", F.monotonically_increasing_id()), "bands"
    )
    members = _find_candidate_buckets(banded)
    search = _LinkSearch(docs, hasher, min_jaccard, part_bytes)
    pivot_splits = search.split_pivots(members)
    roots = connected_components(search.links_to_pivots(members, pivot_splits))
    roots = connected_components(
        roots.toDF("a", "b").union(search.remaining_links(members, roots, pivot_splits))
    )
    with_roots = _with_root(banded.select("doc_id", "node"), roots, "node", "root")
    component_ids = with_roots.groupBy("root").agg(
        F.min("doc_id").alias("component_id")
    )
    return salted_join(with_roots.drop("node"), component_ids, "root").select(
        "doc_id", "component_id"
    )
