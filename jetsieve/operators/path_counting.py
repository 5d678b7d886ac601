"""Count two-hop paths (user -> via -> candidate) without shuffling one row per path.

The candidates of each via (intermediate node) are joined as a single array to every user that reaches it. A user's
arrays are merged into a sorted *pool*, where each run of equal ids is one candidate's paths, and only the k longest
runs are emitted.

Array sizes stay bounded as the data grows. Skewed vias are split into tiles first. *Skewed* users, whose paths would
not fit in a pool, fall back to a regular aggregation whose map-side counting is spread across all tasks.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jetsieve.core.grouping import union_by_name
from jetsieve.core.joins import TILE_SIDE, LookupTable, Tiling
from jetsieve.functions.columns import with_optimizer_barrier

POOL_SIZE = 500_000


class TwoHopPaths(NamedTuple):
    """Distinct ``(via, user_id)`` and ``(via, candidate_id)`` edges, and ``(user_id, candidate_id)`` exclusions."""

    first: DataFrame
    second: DataFrame
    excluded: DataFrame


def count_top_candidate_paths(
    paths: TwoHopPaths, tiling: Tiling, k: int, head_start: Column
) -> DataFrame:
    """Return exact ``(user_id, candidate_id, paths)`` counts, covering at least each user's top ``k`` by paths and id.

    ``tiling`` describes the join of the two hops. ``head_start`` is an offset added to each pair's count. It may
    reference additional columns of the three tables, but must be constant across all rows of a pair.
    """
    skewed_users = LookupTable(_find_skewed_users(paths, tiling), "user_id")
    first_hop, second_hop, tile_key = tiling.cut(
        skewed_users.join(paths.first), paths.second
    )
    extra_cols = [
        name for name in second_hop.columns if name not in (*tile_key, "candidate_id")
    ]
    candidate_arrays = second_hop.groupBy(*tile_key, *extra_cols).agg(
        F.collect_list("candidate_id").alias("ids")
    )
    exclusions = skewed_users.join(paths.excluded).withColumns(
        {"ids": F.array("candidate_id"), "is_excluded": F.lit(True)}
    )

    def build_path_rows(user_filter: Column, candidates: DataFrame) -> DataFrame:
        joined_df = (
            first_hop.where(user_filter)
            .join(candidates, tile_key)
            .withColumn("is_excluded", F.lit(False))
        )
        return union_by_name([joined_df, exclusions.where(user_filter)]).withColumn(
            "head_start", head_start
        )

    is_skewed = F.col("n_ids").isNotNull()
    pools = _prune_singletons(
        _fill_pools(build_path_rows(~is_skewed, candidate_arrays)), k
    )
    return _top_k_by_frequency(pools, k).unionByName(
        _count_paths_by_pair(build_path_rows(is_skewed, second_hop))
    )


def _find_skewed_users(paths: TwoHopPaths, tiling: Tiling) -> DataFrame:
    """Return ``(user_id, n_ids)`` where a pool may exceed ``POOL_SIZE``. Non-skewed vias count as a full tile."""
    fanouts = tiling.heavy.join(paths.first).select(
        "user_id", F.coalesce("right_rows", F.lit(TILE_SIDE)).alias("n_ids")
    )
    return (
        fanouts.union(paths.excluded.select("user_id", F.lit(1)))
        .groupBy("user_id")
        .agg(F.sum("n_ids").alias("n_ids"))
        .where(F.col("n_ids") > POOL_SIZE)
    )


def _count_paths_by_pair(rows: DataFrame) -> DataFrame:
    """Count paths per pair. Exclusions are applied in the aggregation, as an anti-join would shuffle every path."""
    # Use null-safe equality: a plain != would push a null filter below the candidate shuffle shared with the pools.
    return (
        rows.where(~F.equal_null("user_id", "candidate_id"))
        .groupBy("user_id", "candidate_id")
        .agg(
            (F.max("head_start") + F.count("*")).alias("paths"),
            F.bool_or("is_excluded").alias("is_excluded"),
        )
        .where(~F.col("is_excluded"))
        .drop("is_excluded")
    )


def _fill_pools(arrays: DataFrame) -> DataFrame:
    """Collect the sorted candidate ids (``pool``) and the ids to skip (``excluded``) per user and ``head_start``."""

    def collect_ids(condition: Column) -> Column:
        return F.flatten(F.collect_list(F.when(condition, F.col("ids"))))

    # Repartition first, because map-side aggregation would not make the arrays any smaller.
    return (
        arrays.repartition("user_id")
        .groupBy("user_id", "head_start")
        .agg(
            F.sort_array(collect_ids(~F.col("is_excluded"))).alias("pool"),
            F.array_append(collect_ids(F.col("is_excluded")), F.col("user_id")).alias(
                "excluded"
            ),
        )
    )


def _prune_singletons(pools: DataFrame, k: int) -> DataFrame:
    """Drop ids that occur once (most do) unless they are among the k lowest, since every lower id outranks them."""
    duplicates = F.filter("pool", lambda id_, i: id_ == F.get("pool", i - 1))
    retained_ids = F.array_union(
        F.slice(F.array_except("pool", "excluded"), 1, k), "repeats"
    )
    return pools.withColumn("repeats", duplicates).withColumn(
        "pool", F.sort_array(F.concat(retained_ids, "repeats"))
    )


def _top_k_by_frequency(pools: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` most frequent non-excluded ids in each pool, breaking ties by lowest id."""
    pool, bounds = F.col("pool"), F.col("bounds")

    def is_boundary(i: Column) -> Column:
        return ~F.equal_null(F.get(pool, i - 1), F.get(pool, i))

    def encode_run(end: Column, i: Column) -> Column:
        return F.struct(
            (bounds[i] - end).alias("minus_length"), pool[end - 1].alias("candidate_id")
        )

    runs = F.sort_array(F.transform(F.slice(bounds, 2, F.size(bounds)), encode_run))
    top_ids = F.slice(F.array_except("leaders.candidate_id", "excluded"), 1, k)
    top_runs = F.filter(
        "leaders", lambda run: F.array_contains("winners", run["candidate_id"])
    )
    return (
        pools.withColumn(
            "bounds", F.filter(F.sequence(F.lit(0), F.size(pool)), is_boundary)
        )
        .withColumn(
            "leaders", with_optimizer_barrier(F.slice(runs, 1, k + F.size("excluded")))
        )
        .withColumn("winners", with_optimizer_barrier(top_ids))
        .select("user_id", "head_start", F.inline(top_runs))
        .select(
            "user_id",
            "candidate_id",
            (F.col("head_start") - F.col("minus_length")).cast("bigint").alias("paths"),
        )
    )
