"""Find near-duplicate embeddings by joining on spherical-cap filters and verifying the candidates.

Identical vectors are deduplicated before the search. Vectors with the same label that pass the same filter form a
*bucket*. The filter design depends on the label's vector count, which keeps buckets small and similar in size. Only
ids and sign sketches are shuffled to the buckets.

Each vector is also assigned to one *block*, a bounded subset of its lowest bucket, so near duplicates usually share a
block. Each bucket emits the block pairs that contain vectors with similar sketches. Every block pair is then verified
once with exact cosine similarity, yielding a link count per vector and one link that preserves the connected component.
Vector pairs are never materialized.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jetsieve.core.arrays import to_lists, to_matrix
from jetsieve.core.grouping import split_unique_and_duplicates
from jetsieve.core.joins import LookupTable, salted_join, tiled_join
from jetsieve.core.scratch import materialize, releasing_shuffles
from jetsieve.llm.arrays import (
    list_sizes,
    to_padded_matrix,
    run_offsets,
    rebatch_by_group,
)
from jetsieve.llm.cap_filters import (
    MAX_DIMENSIONS,
    CapFilters,
    SignSketch,
    count_sketch,
    normalize_rows,
)
from jetsieve.llm.components import connected_components, merge_roots
from jetsieve.llm.rows import is_finite_vector, get_shuffle_partitions

FilterFactory = Callable[[int, float, int], CapFilters]

_VECTOR_BATCH_SIZE = 256
_MIN_DESIGN_SIZE = 4096
_DESIGN_KEY = ["n_dimensions", "n_vectors"]
_BUCKET_TILE = ["bucket", "low_part", "high_part"]
_BLOCK_PAIR = ["low_block", "high_block"]


def _to_scaled_doubles(vectors: pa.Array) -> np.ndarray:
    """Scale each vector by a power of two so that squares do not overflow or underflow. Cosines are unaffected."""
    matrix = to_padded_matrix(vectors, list_sizes(vectors).max()).astype(float)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _round_up_to_power(value: Column, base: int) -> Column:
    return F.pow(base, F.ceil(F.log(float(base), value - 0.5))).cast("bigint")


def _decode_batches(
    designs: dict[tuple, CapFilters], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        batch = batch.append_column("length", batch["embedding"].value_lengths())
        batch = batch.sort_by([("length", "ascending"), ("n_vectors", "ascending")])
        for run_start, run_end in pairwise(
            run_offsets(batch["length"].to_numpy(), batch["n_vectors"].to_numpy())
        ):
            design_key = n_dimensions, _ = tuple(
                batch[name][run_start].as_py() for name in _DESIGN_KEY
            )
            sketch = SignSketch.design(n_dimensions)
            for start in range(run_start, run_end, _VECTOR_BATCH_SIZE):
                rows = batch[start : min(start + _VECTOR_BATCH_SIZE, run_end)]
                vectors = normalize_rows(
                    count_sketch(_to_scaled_doubles(rows["embedding"]), n_dimensions)
                )
                row_indices, filter_ids = designs[design_key].decode(vectors)
                filters = pa.ListArray.from_arrays(
                    np.searchsorted(row_indices, np.arange(len(rows) + 1)), filter_ids
                )
                columns = [
                    rows["vec_id"],
                    rows["space"],
                    filters,
                    to_lists(sketch.of(vectors)),
                ]
                yield pa.record_batch(columns, ["vec_id", "space", "filters", "sketch"])


def _assign_buckets(
    vectors: DataFrame, min_cosine: float, filter_factory: FilterFactory
) -> DataFrame:
    """Return ``vec_id``, ``buckets`` and ``sketch`` for each vector.

    Dimensions are rounded up to powers of 2 and vector counts to powers of 4 to limit the number of filter designs.
    """
    n_dimensions = _round_up_to_power(
        F.least(
            F.greatest(F.max(F.size("embedding")), F.lit(2)), F.lit(MAX_DIMENSIONS)
        ),
        2,
    )
    n_vectors = _round_up_to_power(F.greatest(F.count("*"), F.lit(_MIN_DESIGN_SIZE)), 4)
    spaces = LookupTable(
        vectors.groupBy("space")
        .agg(n_dimensions, n_vectors)
        .toDF("space", *_DESIGN_KEY),
        "space",
    )
    design_keys = map(tuple, spaces.table.select(*_DESIGN_KEY).distinct().collect())
    decode = partial(
        _decode_batches,
        {
            (dim, size): filter_factory(dim, min_cosine, size)
            for dim, size in design_keys
        },
    )
    schema = "vec_id bigint, space bigint, filters array<bigint>, sketch array<bigint>"
    decoded = spaces.join(vectors).mapInArrow(decode, schema)
    buckets = F.transform(
        "filters", lambda filter_id: F.xxhash64("space", filter_id)
    ).alias("buckets")
    return materialize(decoded.select("vec_id", buckets, "sketch"), "decoded-vectors")


def _compare_sketches(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Find sketches within Hamming distance ``max_distance`` of each other in each tile.

    Yield one row per matching block pair and one row per matching ``vec_id``, with nulls in the unused columns.
    """
    for members, tile_offsets in rebatch_by_group(batches, _BUCKET_TILE):
        sketches = to_matrix(members["sketch"], len(members["sketch"][0])).view(
            np.uint64
        )
        blocks, block_idx = np.unique(members["block"].to_numpy(), return_inverse=True)
        has_match = np.zeros(len(members), bool)
        pairs = [np.empty(0, np.int64)]
        for start, end in pairwise(tile_offsets):
            is_close = (
                sum(
                    np.bitwise_count(word[:, None] ^ word)
                    for word in sketches[start:end].T
                )
                <= max_distance
            )
            np.fill_diagonal(is_close, False)
            has_match[start:end] = is_close.any(axis=1)
            block_starts = run_offsets(block_idx[start:end])[:-1]
            low, high = np.nonzero(
                np.triu(
                    np.logical_or.reduceat(
                        np.logical_or.reduceat(is_close, block_starts, 1), block_starts
                    )
                )
            )
            pairs.append(
                block_idx[start + block_starts[low]] * len(blocks)
                + block_idx[start + block_starts[high]]
            )
        low, high = np.divmod(np.unique(np.concatenate(pairs)), len(blocks))
        ids = members["vec_id"].filter(has_match).unique()
        column_names = ["vec_id", *_BLOCK_PAIR]
        yield pa.record_batch(
            [pa.nulls(len(low), pa.int64()), blocks[low], blocks[high]], column_names
        )
        yield pa.record_batch(
            [ids, *[pa.nulls(len(ids), pa.int64())] * 2], column_names
        )


def _partition_by_tile(df: DataFrame, tile_cols: list[str], sort_col: str) -> DataFrame:
    return df.repartition(
        get_shuffle_partitions(df.sparkSession), *tile_cols
    ).sortWithinPartitions(*tile_cols, sort_col)


def _join_on_filters(
    decoded: DataFrame, min_cosine: float, tile_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return the candidate vectors (``vec_id``, ``block``) and the candidate block pairs to verify.

    Buckets larger than ``tile_size`` are split into parts, and each pair of parts is compared in one tile.
    """
    bucket_sizes = (
        decoded.select(F.explode("buckets").alias("bucket")).groupBy("bucket").count()
    )
    hot_buckets = LookupTable(bucket_sizes.where(F.col("count") > tile_size), "bucket")
    n_parts = F.coalesce(F.ceil(F.col("count") / tile_size), F.lit(1))
    part = F.pmod(F.xxhash64("vec_id"), n_parts)
    with_min_bucket = hot_buckets.join(
        decoded.withColumn("bucket", F.array_min("buckets"))
    )
    with_block = with_min_bucket.select(
        "vec_id", "buckets", "sketch", F.xxhash64("bucket", part).alias("block")
    )
    members = (
        hot_buckets.join(
            with_block.withColumn("bucket", F.explode("buckets")).drop("buckets")
        )
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_parts - 1)))
        .where((F.col("other") != part) | (n_parts == 1))
        .withColumns(
            {"low_part": F.least(part, "other"), "high_part": F.greatest(part, "other")}
        )
        .select(*_BUCKET_TILE, "vec_id", "block", "sketch")
    )
    compare = partial(_compare_sketches, SignSketch.max_distance(min_cosine))
    tiles = _partition_by_tile(members, _BUCKET_TILE, "block")
    matches = tiles.mapInArrow(
        compare, "vec_id bigint, low_block bigint, high_block bigint"
    )
    with releasing_shuffles(decoded.sparkSession):
        matches = materialize(matches.distinct(), "close-sketches")
    is_pair = F.col("vec_id").isNull()
    return with_block.select("vec_id", "block").join(
        matches.where(~is_pair), "vec_id", "left_semi"
    ), matches.where(is_pair)


def _verify_blocks(
    min_cosine: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Verify each block pair with exact cosine similarity, yielding one link and a link count per matched vector.

    Any two vectors belong to exactly one block pair, so the counts can be summed without double counting.
    """
    for members, tile_offsets in rebatch_by_group(batches, _BLOCK_PAIR):
        vec_id, space, copies, block = (
            members[name].to_numpy() for name in ("vec_id", "space", "copies", "block")
        )
        n_links = np.zeros_like(vec_id)
        linked_to = vec_id.copy()
        for start, end in pairwise(tile_offsets):
            tile = slice(start, end)
            vectors = _to_scaled_doubles(members["embedding"][tile])
            side = block[tile] if np.ptp(block[tile]) else vec_id[tile]
            norms = np.linalg.norm(vectors, axis=1)
            adjacency = vectors @ vectors.T / np.outer(norms, norms) >= min_cosine
            adjacency &= (side[:, None] != side) & (space[tile, None] == space[tile])
            if adjacency.any():
                n_links[tile] = adjacency @ copies[tile]
                linked_to[tile] = vec_id[tile][
                    merge_roots(np.arange(end - start), *np.nonzero(adjacency))
                ]
        yield pa.record_batch({"a": vec_id, "b": linked_to, "n_links": n_links}).filter(
            n_links > 0
        )


def _find_links(
    vectors: DataFrame, min_cosine: float, filter_factory: FilterFactory, tile_size: int
) -> DataFrame:
    """Return links (``a``, ``b``) that span the connected components of the distinct vectors.

    Sum ``n_links`` by ``a`` to get a vector's total link count.
    """
    candidates, pairs = _join_on_filters(
        _assign_buckets(vectors, min_cosine, filter_factory), min_cosine, tile_size
    )
    pair_blocks = pairs.select(
        *_BLOCK_PAIR, F.explode(F.array_distinct(F.array(*_BLOCK_PAIR))).alias("block")
    )
    with releasing_shuffles(vectors.sparkSession):
        candidates = materialize(
            candidates.join(vectors, "vec_id"), "candidate-vectors"
        )
    tiles = _partition_by_tile(
        tiled_join(pair_blocks, candidates, "block"), _BLOCK_PAIR, "vec_id"
    )
    links = tiles.mapInArrow(
        partial(_verify_blocks, min_cosine), "a bigint, b bigint, n_links bigint"
    )
    return materialize(links, "links")


def _deduplicate_by_id(embeddings: DataFrame) -> DataFrame:
    rows = embeddings.where(F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("bigint"), "label", "embedding"
    )
    unique_rows, duplicate_rows = split_unique_and_duplicates(rows, "vec_id")
    deduplicated = duplicate_rows.groupBy("vec_id").agg(
        F.max(F.struct("label", "embedding")).alias("row")
    )
    return unique_rows.union(deduplicated.select("vec_id", "row.*"))


def group_similar_embeddings(
    embeddings: DataFrame,
    min_cosine: float = 0.93,
    filter_factory: FilterFactory = CapFilters.design,
    tile_size: int = 512,
) -> DataFrame:
    """Cluster near-duplicate embeddings, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept`` per vector.

    Two rows are linked if they have the same ``label`` and ``embedding`` length, the filters select them as candidates,
    and their double-precision cosine similarity is at least ``min_cosine``. Identical vectors are always linked.
    ``filter_factory`` takes the dimension count, cosine threshold and vector count, and determines recall. Rows with
    other labels or lengths do not affect a row's links. ``n_links`` is the number of direct links, ``component_id`` is
    the smallest id in the connected component, and ``kept`` is true for the vector with that id.

    Rows with a null label are never linked, nor are vectors that are null, empty, all zero or contain null or
    non-finite values. Rows with a null id are dropped, and duplicate ids resolve to the row with the greatest label
    and vector. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    is_valid = (
        F.col("label").isNotNull()
        & is_finite_vector("embedding")
        & F.exists("embedding", lambda x: x != 0)
    )
    content_hash = F.when(
        is_valid, F.unhex(F.sha2(F.to_json(F.struct("label", "embedding")), 256))
    )
    vectors = _deduplicate_by_id(embeddings)
    digests = materialize(
        vectors.select("vec_id", content_hash.alias("content")), "vector-digests"
    )
    exact_groups = digests.where(F.col("content").isNotNull()).groupBy("content")
    exact_groups = materialize(
        exact_groups.agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")),
        "equal-vectors",
    )
    space = F.xxhash64("label", F.size("embedding")).alias("space")
    with releasing_shuffles(embeddings.sparkSession):
        distinct_vectors = exact_groups.drop("content").join(
            vectors.select("vec_id", "embedding", space), "vec_id"
        )
        distinct_vectors = materialize(distinct_vectors, "distinct-vectors")
    links = _find_links(distinct_vectors, min_cosine, filter_factory, tile_size)

    assignments = (
        exact_groups.join(
            links.groupBy(F.col("a").alias("vec_id")).agg(
                F.sum("n_links").alias("n_links")
            ),
            "vec_id",
            "left",
        )
        .join(connected_components(links).toDF("vec_id", "root"), "vec_id", "left")
        .select(
            "content",
            (F.zeroifnull("n_links") + F.col("copies") - 1).alias("n_links"),
            F.coalesce("root", "vec_id").alias("component_id"),
        )
    )
    component_id = F.coalesce("component_id", "vec_id")
    return salted_join(digests, assignments, "content").select(
        "vec_id",
        F.zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        (component_id == F.col("vec_id")).alias("kept"),
    )
