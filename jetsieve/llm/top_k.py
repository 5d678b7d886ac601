"""Exact top-k search by integer inner product, with block-max pruning.

Follows Mallia, Suel and Tonellotto, "Faster learned sparse retrieval with block-max pruning", treating vector
dimensions as terms. Vectors are split into blocks of consecutive ids. Each block stores its vectors (the forward index)
and the maximum and minimum weight of each term. Summing these over a query's terms gives an upper bound on every score
in the block, so a query scans blocks in descending bound order and stops once the bound is below its kth best score.

Both the index and the query set can be large: each shard of blocks is cogrouped with each batch of queries into a tile
of bounded size, which returns k rows per query.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jetsieve.core.arrays import to_lists, to_matrix
from jetsieve.core.grouping import split_unique_and_duplicates, top_k_per_group
from jetsieve.core.scratch import materialize
from jetsieve.llm.arrays import to_padded_matrix
from jetsieve.llm.rows import is_finite_vector

_BLOCK_SCHEMA = "shard int, size bigint, ids array<bigint>, forward array<bigint>, maxima array<bigint>, minima array<bigint>"
_HIT_SCHEMA = "query_id bigint, vec_id bigint, score bigint"
_NO_SCORE, _MAX_SCORE = -(2**63), 2**63 - 1
_QUERY_BATCH_SIZE = 256


def quantize(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Return ``vec_id`` and integer ``weights``, the floor of ``scale`` times each component of ``embedding``.

    Drops rows with a null id, a null vector, or null or non-finite components. The remaining rows are deduplicated by
    id, keeping the lexicographically greatest vector. Other columns are ignored.
    """
    weights = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    keyed_df = embeddings.select(F.col("vec_id").cast("bigint"), "embedding").where(
        F.col("vec_id").isNotNull()
    )
    unique_df, duplicates_df = (
        df.where(is_finite_vector("embedding")).select(
            "vec_id", weights.alias("weights")
        )
        for df in split_unique_and_duplicates(keyed_df, "vec_id")
    )
    return unique_df.union(duplicates_df.groupBy("vec_id").agg(F.max("weights")))


class Blocks(NamedTuple):
    """Fixed-capacity blocks of vectors. A partial block is padded beyond its ``size`` by repeating its last vector."""

    size: np.ndarray
    ids: np.ndarray
    forward: np.ndarray
    maxima: np.ndarray
    minima: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, weights: np.ndarray, block_size: int) -> "Blocks":
        starts = np.arange(0, len(ids), block_size)
        indices = np.minimum(starts[:, None] + np.arange(block_size), len(ids) - 1)
        forward = weights[indices]
        return cls(
            np.minimum(len(ids) - starts, block_size),
            ids[indices],
            forward,
            forward.max(1),
            forward.min(1),
        )

    @classmethod
    def from_arrow(cls, table: pa.Table, block_size: int, n_terms: int) -> "Blocks":
        ids = to_matrix(table["ids"].combine_chunks(), block_size)
        forward, maxima, minima = (
            to_matrix(table[name].combine_chunks(), n_terms) for name in cls._fields[2:]
        )
        return cls(
            table["size"].to_numpy(),
            ids,
            forward.reshape(-1, block_size, n_terms),
            maxima,
            minima,
        )

    def to_arrow(self) -> dict[str, pa.Array]:
        list_cols = {
            name: to_lists(getattr(self, name).reshape(len(self.size), -1))
            for name in self._fields[1:]
        }
        return {"size": pa.array(self.size), **list_cols}

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return each query's top-k ids and scores (padded with ``_NO_SCORE``) and the number of blocks scored."""
        max_abs_weight = max(float(self.maxima.max()), -float(self.minima.min()))
        if (
            max_abs_weight * np.abs(queries.astype(float)).sum(1).max()
            >= _MAX_SCORE / 2
        ):
            queries = queries.astype(object)
        upper_bounds = _clip_scores(
            np.maximum(queries, 0) @ self.maxima.T
            + np.minimum(queries, 0) @ self.minima.T
        )
        top_ids = np.zeros((len(queries), k), np.int64)
        top_scores = np.full((len(queries), k), _NO_SCORE)
        active, n_scored = np.arange(len(queries)), 0
        for next_block in np.argsort(-upper_bounds, axis=1).T:
            # Do not prune a block whose bound equals the kth score: it may contain a tie with a smaller id.
            active = active[
                upper_bounds[active, next_block[active]] >= top_scores[active, -1]
            ]
            if not len(active):
                break
            block = next_block[active]
            n_scored += len(block)
            ids = self.ids[block]
            scores = _clip_scores(
                (self.forward[block] @ queries[active, :, None])[..., 0]
            )
            is_padding = np.arange(ids.shape[1]) >= self.size[block, None]
            scores[is_padding | (ids == query_ids[active, None])] = _NO_SCORE
            can_improve = scores.max(1) >= top_scores[active, -1]
            rows = active[can_improve]
            ids = np.hstack([top_ids[rows], ids[can_improve]])
            scores = np.hstack([top_scores[rows], scores[can_improve]])
            order = np.lexsort((ids, ~scores))[:, :k]
            top_ids[rows], top_scores[rows] = np.take_along_axis(
                ids, order, 1
            ), np.take_along_axis(scores, order, 1)
        return top_ids, top_scores, n_scored


def _clip_scores(scores: np.ndarray) -> np.ndarray:
    return np.clip(scores, -_MAX_SCORE, _MAX_SCORE).astype(np.int64)


class BlockIndex(NamedTuple):
    """A materialized table of blocks, range-partitioned by id into shards."""

    blocks: DataFrame
    n_shards: int
    block_size: int
    n_terms: int


def build_index(
    vectors: DataFrame, block_size: int = 32, shard_bytes: int = 8 << 20
) -> BlockIndex:
    """Build a block index over all rows of ``vectors``, the output of ``quantize``. Shorter vectors are zero-padded."""
    n_vectors, n_terms = vectors.agg(
        F.count("*"), F.greatest(F.max(F.size("weights")), F.lit(1))
    ).first()

    def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = Blocks.build(
                batch["vec_id"].to_numpy(),
                to_padded_matrix(batch["weights"], n_terms),
                block_size,
            )
            yield pa.record_batch(
                {
                    "shard": pa.repeat(batch["shard"][0], len(blocks.size)),
                    **blocks.to_arrow(),
                }
            )

    partitioned_df = vectors.repartitionByRange(
        n_vectors * n_terms * 8 // shard_bytes + 1, "vec_id"
    )
    sorted_df = partitioned_df.sortWithinPartitions("vec_id").withColumn(
        "shard", F.spark_partition_id()
    )
    blocks = materialize(sorted_df.mapInArrow(to_blocks, _BLOCK_SCHEMA), "block-index")
    return BlockIndex(
        blocks,
        blocks.agg(F.zeroifnull(F.max("shard")) + 1).first()[0],
        block_size,
        n_terms,
    )


def search(
    index: BlockIndex, queries: DataFrame, k: int = 10, queries_per_tile: int = 16_384
) -> DataFrame:
    """Return ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score`` for each query's top k inner products.

    ``queries`` must be in the output format of ``quantize``. A query never matches the vector with its own id, ties go
    to the smaller id, and all candidates are returned if there are fewer than k. Scores are exact, except that those
    that overflow 64 bits are clipped to +/-(2 ** 63 - 1). An empty index or query set produces empty output.
    """
    blocks, n_shards, block_size, n_terms = index
    n_batches = queries.count() // queries_per_tile + 1

    def search_tile(block_rows: pa.Table, query_rows: pa.Table) -> pa.Table:
        query_ids = query_rows["vec_id"].to_numpy()
        ids = np.zeros((len(query_ids), k), np.int64)
        scores = np.full((len(query_ids), k), _NO_SCORE)
        if len(block_rows) and len(query_rows):
            shard = Blocks.from_arrow(block_rows, block_size, n_terms)
            weights = to_padded_matrix(query_rows["weights"].combine_chunks(), n_terms)
            for start in range(0, len(query_ids), _QUERY_BATCH_SIZE):
                query_slice = slice(start, start + _QUERY_BATCH_SIZE)
                ids[query_slice], scores[query_slice], _ = shard.search(
                    query_ids[query_slice], weights[query_slice], k
                )
        is_hit = scores > _NO_SCORE
        return pa.table(
            {
                "query_id": query_ids.repeat(is_hit.sum(1)),
                "vec_id": ids[is_hit],
                "score": scores[is_hit],
            }
        )

    def explode_range(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    batch_id = F.pmod(F.hash("vec_id"), F.lit(n_batches))
    queries = queries.select(
        "vec_id",
        F.slice("weights", 1, n_terms).alias("weights"),
        batch_id.alias("batch"),
    )
    block_tiles = blocks.withColumn("batch", explode_range(n_batches)).groupBy(
        "shard", "batch"
    )
    query_tiles = queries.withColumn("shard", explode_range(n_shards)).groupBy(
        "shard", "batch"
    )
    hits_df = block_tiles.cogroup(query_tiles).applyInArrow(search_tile, _HIT_SCHEMA)
    ranked_df = top_k_per_group(
        hits_df, ["query_id"], [F.col("score").desc(), "vec_id"], k, "rank"
    )
    return ranked_df.select("query_id", "rank", "vec_id", "score")
