"""Exact top-k search for the candidates that share the most hubs with each query set, without an all-pairs join.

This is a top-k set join with prefix filtering, following Xiao et al., "Top-k set similarity joins". All sets list their
hubs in the same order, rarest first. A pair is attributed to its first shared hub, so any other shared hubs come later.

Each hub's members are sorted by their remaining hubs and partitioned into *blocks* of bounded size. The hubs in a block
and its minimum id give an upper bound on how well any member can rank for a query. A query probes the blocks of all its
hubs in descending bound order: one in the first iteration, and exponentially more after that. Its current k-th result
is its pruning *threshold* (``bar``, ``bar_id``), and it stops at the first block whose bound falls below it.

Within a block, a ``SignatureTree`` continues the branch-and-bound search and returns at most k rows per query.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jetsieve.core.bounded import is_small
from jetsieve.core.grouping import MAX_WINDOW_GROUP_LIMIT, top_k_per_group
from jetsieve.core.joins import cogroup_in_tiles, tiled_join
from jetsieve.core.ordering import write_sorted
from jetsieve.core.scratch import materialize
from jetsieve.operators.signature_trees import SignatureTree

# Tile dimensions per task, in hub entries. Larger trees prune better, while the queries dominate the runtime.
QUERY_SIDE = 50_000
BLOCK_SIDE = 1 << 22
# This many requested results have the same weight as one hub entry, which bounds the output size of a tile.
_RESULTS_PER_HUB = 32
# Sets up to this size are sorted together. Larger sets go into separate blocks with fewer members.
_TYPICAL_SET_SIZE = 32
# With more distinct hubs than this, a block's upper bound is too loose to be useful.
_MAX_BOUNDING_HUBS = 256
# Queries are batched so that the search frontier stays within this size even if nothing is pruned.
_MAX_FRONTIER_SIZE = 4_000_000
_GROWTH_FACTOR = 16
_MAX_ID = 2**63 - 1
_TOP_MATCHES_TYPE = "array<struct<rank_no:int, candidate_id:bigint, overlap:bigint>>"


def _search_tile(queries: pa.Table, candidates: pa.Table) -> pa.Table:
    results = [np.empty((3, 0), np.int64)]
    if len(queries) and len(candidates):
        candidates = candidates.sort_by("candidate_id")
        queries = queries.combine_chunks()
        ids = candidates["candidate_id"].to_numpy()
        tree = SignatureTree(
            candidates["hubs"].combine_chunks(),
            queries["hubs"].chunk(0).flatten().to_numpy(),
        )
        for batch in queries.to_batches(max(_MAX_FRONTIER_SIZE // tree.n, 1)):
            thresholds = batch["bar"].to_numpy() * tree.n - np.searchsorted(
                ids, batch["bar_id"].to_numpy(), side="right"
            )
            query_idx, candidate_idx, overlap = tree.search(
                batch["hubs"], batch["length"].to_numpy(), thresholds
            )
            results.append(
                [batch["query_id"].to_numpy()[query_idx], ids[candidate_idx], overlap]
            )
    return pa.table(list(np.hstack(results)), ["query_id", "candidate_id", "overlap"])


def _explode_by_hub(df: DataFrame) -> DataFrame:
    """Explode each set into one row per ``hub``, trimming ``hubs`` to the suffix that starts at that hub."""
    exploded_df = df.select("*", F.posexplode("hubs").alias("place", "hub"))
    return exploded_df.withColumn(
        "hubs", F.slice("hubs", F.col("place") + 1, F.size("hubs"))
    ).drop("place")


class _HubIndex(NamedTuple):
    """Inverted index of block ``members``, with each block's ``hub``, ``lowest_id`` and distinct hubs (``occur``)."""

    members: DataFrame
    blocks: DataFrame
    has_few_blocks: bool

    @classmethod
    def build(cls, candidates: DataFrame) -> "_HubIndex":
        width = F.pow(
            2,
            F.ceil(F.log2(F.greatest(F.size("hubs"), F.lit(_TYPICAL_SET_SIZE)) - 0.5)),
        ).cast("bigint")
        members = write_sorted(
            _explode_by_hub(candidates).withColumn("width", width),
            ["hub", "width", "hubs", "candidate_id"],
        )
        part = F.floor(F.col("slice_row") * F.col("width") / BLOCK_SIDE).alias("part")
        members = members.select(
            F.struct("hub", "width", "slice_no", part).alias("block"),
            "candidate_id",
            "hubs",
        )
        hubs_by_block = members.withColumn("listed", F.explode("hubs")).groupBy("block")
        blocks = hubs_by_block.agg(
            F.collect_set("listed").alias("occur"),
            F.min("candidate_id").alias("lowest_id"),
        )
        bounding_hubs = F.when(F.size("occur") <= _MAX_BOUNDING_HUBS, F.col("occur"))
        blocks = materialize(
            blocks.withColumns({"hub": F.col("block.hub"), "occur": bounding_hubs}),
            "hub-blocks",
        )
        return cls(members, blocks, is_small(blocks))

    def with_bounds(self, probes: DataFrame) -> DataFrame:
        """Join each probe to every ``block`` of its hub, adding the ``overlap`` upper bound and the ``lowest_id``."""
        if self.has_few_blocks:
            joined_df = probes.join(F.broadcast(self.blocks), "hub")
        else:
            joined_df = tiled_join(probes, self.blocks, "hub")
        matchable_hubs = F.coalesce(F.array_intersect("hubs", "occur"), "hubs")
        return joined_df.withColumn("overlap", F.size(matchable_hubs)).drop("occur")

    def search(self, probes: DataFrame) -> DataFrame:
        """Return ``(query_id, candidate_id, overlap)`` for each probe's top block members that meet its threshold."""
        weight = F.size("hubs") + F.floor(F.col("length") / _RESULTS_PER_HUB)
        probes = probes.select(
            "block",
            "query_id",
            "hubs",
            "length",
            "bar",
            "bar_id",
            weight.alias("weight"),
        )
        members = self.members.withColumn("weight", F.size("hubs"))
        tiles = cogroup_in_tiles(
            probes, members, "block", F.col("weight"), QUERY_SIDE, BLOCK_SIDE
        )
        return tiles.applyInArrow(
            _search_tile, "query_id bigint, candidate_id bigint, overlap bigint"
        )


def _prune_by_upper_bound(probes: DataFrame) -> DataFrame:
    may_win_tie = (F.col("overlap") == F.col("bar")) & (
        F.col("lowest_id") <= F.col("bar_id")
    )
    return probes.where((F.col("overlap") > F.col("bar")) | may_win_tie)


def _merge_top_matches(
    state_df: DataFrame, new_matches: DataFrame, max_length: int
) -> DataFrame:
    """Merge new matches into ``best``, keeping each pair's maximum overlap because later hubs see only part of it."""
    existing_matches = state_df.select("query_id", F.inline("best")).drop("rank_no")
    merged = (
        existing_matches.union(new_matches)
        .groupBy("query_id", "candidate_id")
        .agg(F.max("overlap").alias("overlap"))
    )
    ranked = top_k_per_group(
        merged, ["query_id"], [F.desc("overlap"), "candidate_id"], max_length
    )
    top_matches = F.sort_array(
        F.collect_list(F.struct("rank_no", "candidate_id", "overlap"))
    ).alias("best")
    updated_df = state_df.drop("best").join(
        ranked.groupBy("query_id").agg(top_matches), "query_id"
    )
    return updated_df.withColumn("best", F.slice("best", 1, F.col("length")))


def find_top_overlaps(queries: DataFrame, candidates: DataFrame) -> DataFrame:
    """Add ``best`` to ``queries`` (``hubs``, ``length``): the top ``length`` ``candidates`` (``candidate_id``,
    ``hubs``) as ``(rank_no, candidate_id, overlap)``, ordered by overlap descending and then by id.

    Queries that share no hub with any candidate are dropped.
    """
    queries_with_id = materialize(
        queries.withColumn("query_id", F.monotonically_increasing_id()),
        "overlap-queries",
    )
    max_length = queries_with_id.agg(F.max("length")).first()[0] or 1
    if max_length <= MAX_WINDOW_GROUP_LIMIT:
        # Candidates with identical sets tie for every query, so only those with the lowest ids can reach the top k.
        candidates = top_k_per_group(
            candidates, ["hubs"], ["candidate_id"], max_length
        ).drop("rank_no")
    index = _HubIndex.build(candidates)

    kth_match = F.get("best", F.col("length") - 1)
    threshold_cols = {
        "bar": F.coalesce(kth_match["overlap"], F.lit(1)),
        "bar_id": F.coalesce(kth_match["candidate_id"], F.lit(_MAX_ID)),
    }
    state_df = queries_with_id.withColumns(
        {"best": F.array().cast(_TOP_MATCHES_TYPE), "n_searched": F.lit(0)}
    )
    n_blocks = 0
    while True:
        active_queries = (
            state_df.where(F.col("n_searched") == n_blocks)
            .withColumns(threshold_cols)
            .drop("best")
        )
        eligible_probes = _prune_by_upper_bound(
            index.with_bounds(_explode_by_hub(active_queries))
        )
        n_blocks = max(n_blocks * _GROWTH_FACTOR, 1)
        ranked = top_k_per_group(
            eligible_probes,
            ["query_id"],
            [F.desc("overlap"), "lowest_id", "block"],
            n_blocks,
        )
        probes = materialize(
            ranked.where(F.col("rank_no") > F.col("n_searched")), "probes"
        )
        if probes.isEmpty():
            return state_df.where(F.size("best") > 0).select(*queries.columns, "best")
        progress = probes.groupBy("query_id").agg(F.max("rank_no").alias("n_searched"))
        state_df = _merge_top_matches(state_df, index.search(probes), max_length).drop(
            "n_searched"
        )
        state_df = materialize(
            state_df.join(progress, "query_id", "left"), "overlap-standings"
        )
