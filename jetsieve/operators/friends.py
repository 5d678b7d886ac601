"""Friend graph operators: edges, mutual friends and suggestions.

``edges`` always means distinct, directed ``(user_id, friend_id)`` rows without self-loops. The
operators scan their edges several times, so pass a materialised table.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jetsieve.core.grouping import union_by_name
from jetsieve.core.joins import (
    MATCHES_PER_TASK,
    MAX_HOT_KEYS,
    MAX_TASKS,
    TILE_SIDE,
    LookupTable,
    salted_join,
    tiled_join,
)
from jetsieve.core.scratch import materialize
from jetsieve.functions.columns import sum_or_zero
from jetsieve.operators.path_counting import TwoHopPaths
from jetsieve.operators.path_ranking import rank_by_paths

SUGGESTIONS_PER_USER = 10

# 2^11 buckets give a standard error near 2%; sets of up to a few hundred ids are counted almost exactly.
_HLL_PRECISION = 11

# A task that aggregates pairs holds them in a hash table, so it gets far fewer than one that only generates them.
_COUNTED_PAIRS_PER_TASK = 500_000
# Hot key threshold: a user on more friend lists than this could fill an aggregation task alone.
_CROWDED_FROM = _COUNTED_PAIRS_PER_TASK // TILE_SIDE


def edges_from_lists(friend_lists: DataFrame) -> DataFrame:
    """Explode ``(user_id, friends)`` rows into distinct edges. Multiple lists for the same user are merged."""
    edges = friend_lists.select("user_id", F.explode("friends").alias("friend_id"))
    return edges.where(F.col("user_id") != F.col("friend_id")).distinct()


def filter_lists_for_users(friend_lists: DataFrame, users: Sequence[int]) -> DataFrame:
    """Keep the lists needed to suggest friends for a few ``users``: their own and those of anyone who lists them."""
    has_target_user = F.exists(
        F.array_append("friends", F.col("user_id")), lambda id_: id_.isin(*users)
    )
    return LookupTable(
        friend_lists.where(has_target_user).select("user_id").distinct(), "user_id"
    ).join(friend_lists, "inner")


def _to_canonical_pairs(edges: DataFrame) -> DataFrame:
    """Convert each edge to a canonical pair with ``user_id < other_id``, encoding its direction in two flags."""
    is_ascending = F.col("user_id") < F.col("friend_id")
    return edges.select(
        F.least("user_id", "friend_id").alias("user_id"),
        F.greatest("user_id", "friend_id").alias("other_id"),
        is_ascending.alias("lists_other"),
        (~is_ascending).alias("listed_by_other"),
    )


def _direction_flag_aggregates() -> list[Column]:
    return [F.bool_or(flag).alias(flag) for flag in ("lists_other", "listed_by_other")]


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Expand each canonical pair into two rows, one per direction."""
    pair_cols = ["user_id", "other_id", "lists_other", "listed_by_other"]
    swapped_cols = ["other_id", "user_id", "listed_by_other", "lists_other"]
    reversed_pair = F.struct(
        *(F.col(source).alias(name) for source, name in zip(swapped_cols, pair_cols))
    )
    passthrough_cols = [name for name in pairs.columns if name not in pair_cols]
    return pairs.select(
        F.inline(F.array(F.struct(*pair_cols), reversed_pair)), *passthrough_cols
    )


def mark_reciprocal_edges(edges: DataFrame) -> DataFrame:
    """Add ``is_returned``, which is true if the reverse edge exists. Uses one aggregation instead of a self-join."""
    pairs = (
        _to_canonical_pairs(edges)
        .groupBy("user_id", "other_id")
        .agg(*_direction_flag_aggregates())
    )
    return (
        _symmetrize_pairs(pairs)
        .where("lists_other")
        .select(
            "user_id",
            F.col("other_id").alias("friend_id"),
            F.col("listed_by_other").alias("is_returned"),
        )
    )


def _list_members(edges: DataFrame, member_col: str) -> DataFrame:
    return edges.select(
        F.col("user_id").alias("via"), F.col("friend_id").alias(member_col)
    )


def _existing_friend_pairs(edges: DataFrame) -> DataFrame:
    return edges.select("user_id", F.col("friend_id").alias("candidate_id"))


def _estimate_num_partitions(
    rows: DataFrame, n_pairs: float, pairs_per_task: int
) -> int:
    """Size partitions by pair count. AQE would use input size, which is a poor predictor of the exploded output."""
    min_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(min_partitions, min(int(n_pairs // pairs_per_task), MAX_TASKS))


def _collect_sorted_ids() -> Column:
    return F.sort_array(F.collect_list("user_id")).alias("ids")


def _with_list_chunks(long_list_members: DataFrame) -> DataFrame:
    """Join each member of a long list to every chunk of that list, as an ``ids`` array of about ``TILE_SIDE`` ids."""
    chunk_id = F.pmod(F.xxhash64("user_id"), F.ceil(F.col("length") / TILE_SIDE))
    return tiled_join(
        long_list_members,
        long_list_members.groupBy("via", chunk_id)
        .agg(_collect_sorted_ids())
        .select("via", "ids"),
        "via",
    )


def _count_pairs(pair_arrays: DataFrame) -> DataFrame:
    return (
        pair_arrays.withColumn("other_id", F.explode("ids"))
        .groupBy("user_id", "other_id")
        .agg(F.sum("mutual").alias("mutual"), *_direction_flag_aggregates())
        .where(F.col("mutual") > 0)
    )


def count_mutual_friends(edges: DataFrame) -> DataFrame:
    """Count the friend lists shared by each pair ``user_id < other_id`` that has at least one. Return the count
    as ``mutual``, along with the ``lists_other`` and ``listed_by_other`` flags.

    Pairs are shuffled by the lower user id as arrays and exploded only in the task that aggregates them. For *hot*
    users, who are on too many lists for one task, pairs are aggregated map-side and shuffled by pair instead. Each
    hot user accounts for more than a fixed fraction of the edges, which bounds the number of hot users.

    The output grows quadratically with list length, so long lists are tiled across many tasks. If only each
    user's top candidates are needed, ``suggest_by_mutual_friends`` avoids that growth.
    """
    members = _list_members(edges, "user_id").dropna()
    user_id = F.col("user_id")
    length = F.col("length")
    lengths = materialize(
        members.groupBy("via").agg(F.count("*").alias("length")), "list-lengths"
    )
    n_edges, n_pairs = lengths.agg(
        sum_or_zero(length), sum_or_zero(length / 2 * (length - 1))
    ).first()
    in_degrees = members.groupBy("user_id").agg(F.count("*").alias("n_lists"))
    hot_users = LookupTable(
        in_degrees.where(F.col("n_lists") > max(_CROWDED_FROM, n_edges / MAX_HOT_KEYS)),
        "user_id",
    )

    members = hot_users.join(
        LookupTable(lengths.where(length > TILE_SIDE), "via").join(members)
    )
    short_list_members = members.where(length.isNull()).repartition(
        _estimate_num_partitions(edges, n_pairs, MATCHES_PER_TASK), "via"
    )
    long_list_chunks = _with_list_chunks(
        materialize(members.where(length.isNotNull()), "long-lists")
    )
    direct_pairs = hot_users.join(_to_canonical_pairs(edges)).withColumns(
        {"ids": F.array("other_id"), "mutual": F.lit(0)}
    )

    def build_pair_arrays(user_filter: Column) -> DataFrame:
        short_lists = short_list_members.groupBy("via").agg(
            F.collect_list(F.when(user_filter, user_id)).alias("users"),
            _collect_sorted_ids(),
        )
        mutual_pairs = (
            short_lists.select(F.explode("users").alias("user_id"), "ids")
            .unionByName(long_list_chunks.where(user_filter).select("user_id", "ids"))
            .where(user_id < F.element_at("ids", -1))
            .withColumn("ids", F.filter("ids", lambda id_: id_ > user_id))
            .withColumns(
                {
                    "lists_other": F.lit(False),
                    "listed_by_other": F.lit(False),
                    "mutual": F.lit(1),
                }
            )
        )
        return mutual_pairs.unionByName(
            direct_pairs.where(user_filter).select(*mutual_pairs.columns)
        )

    is_hot = F.col("n_lists").isNotNull()
    num_partitions = _estimate_num_partitions(
        edges, n_pairs + n_edges, _COUNTED_PAIRS_PER_TASK
    )
    counts = _count_pairs(
        build_pair_arrays(~is_hot).repartition(num_partitions, "user_id")
    )
    return (
        counts
        if hot_users.table.isEmpty()
        else counts.unionByName(_count_pairs(build_pair_arrays(is_hot)))
    )


def generate_candidates(edges: DataFrame) -> DataFrame:
    """Return ``(user_id, candidate_id, mutual)`` for users who share a list, excluding the user's existing friends."""
    return (
        _symmetrize_pairs(count_mutual_friends(edges))
        .where(~F.col("lists_other"))
        .select("user_id", F.col("other_id").alias("candidate_id"), "mutual")
    )


def suggest_by_mutual_friends(
    edges: DataFrame,
    k: int = SUGGESTIONS_PER_USER,
    users: DataFrame | None = None,
    exclude_friends: bool = True,
) -> DataFrame:
    """Return each user's top ``k`` candidates by shared friend lists, as ``(user_id, rank_no, candidate_id, mutual)``.

    If given, ``users`` must hold distinct ``user_id`` values, and only lists containing those users are processed.
    """
    first_hops = _list_members(edges, "user_id")
    excluded = _existing_friend_pairs(
        edges if exclude_friends else edges.where(F.lit(False))
    )
    if users is not None:
        user_lookup = LookupTable(users, "user_id")
        first_hops = user_lookup.join(first_hops, "inner")
        excluded = user_lookup.join(excluded, "inner")
    paths = TwoHopPaths(first_hops, _list_members(edges, "candidate_id"), excluded)
    return rank_by_paths(paths, k).withColumnRenamed("paths", "mutual")


def suggest_by_two_hops(edges: DataFrame, k: int = SUGGESTIONS_PER_USER) -> DataFrame:
    """Return each user's top ``k`` friends of friends by path count, as ``(user_id, rank_no, candidate_id, paths)``."""
    first_hops = edges.select(F.col("friend_id").alias("via"), "user_id")
    return rank_by_paths(
        TwoHopPaths(
            first_hops,
            _list_members(edges, "candidate_id"),
            _existing_friend_pairs(edges),
        ),
        k,
    )


def suggest_approximately(
    edges: DataFrame, k: int = SUGGESTIONS_PER_USER, long_list: int = 1000
) -> DataFrame:
    """Approximate ``suggest_by_mutual_friends``, treating lists with at least ``long_list`` members as hubs.

    Pairs are not generated within a hub. All of its members remain eligible, so ``mutual_found`` is the exact count.
    """
    paths = TwoHopPaths(
        _list_members(edges, "user_id"),
        _list_members(edges, "candidate_id"),
        _existing_friend_pairs(edges),
    )
    return rank_by_paths(paths, k, hub_paths=long_list**2).withColumnRenamed(
        "paths", "mutual_found"
    )


def collect_suggestions(suggestions: DataFrame) -> DataFrame:
    """Return one row per user, with up to k suggestions collected into the ``ranked`` array in rank order."""
    detail_cols = [
        name for name in suggestions.columns if name not in ("user_id", "rank_no")
    ]
    ranked = F.sort_array(F.collect_list(F.struct("rank_no", *detail_cols)))
    return suggestions.groupBy("user_id").agg(ranked.alias("ranked"))


def evaluate_suggestions(
    suggestions: DataFrame, new_edges: DataFrame, k: int = SUGGESTIONS_PER_USER
) -> DataFrame:
    """Compute hits, precision and recall against ``new_edges`` at each cut-off ``top_k`` from 1 to ``k``."""
    ground_truth = _existing_friend_pairs(new_edges).withColumn("is_hit", F.lit(True))
    per_user = (
        suggestions.join(ground_truth, ["user_id", "candidate_id"], "left")
        .groupBy("user_id")
        .agg(
            F.count("*").alias("n"),
            F.collect_list(F.when(F.col("is_hit"), F.col("rank_no"))).alias(
                "hit_ranks"
            ),
        )
    )
    # A global aggregate returns one row even for empty input, so every cut-off appears in the result.
    new_edge_totals = new_edges.agg(
        F.count("*").alias("new_listings"), F.lit(0).alias("n")
    )
    hits = F.array_size(F.filter("hit_ranks", lambda rank: rank <= F.col("top_k")))
    return (
        union_by_name([per_user, new_edge_totals])
        .withColumn("top_k", F.explode(F.sequence(F.lit(1), F.lit(k))))
        .groupBy("top_k")
        .agg(
            F.sum(F.least("n", "top_k")).alias("suggestions"),
            sum_or_zero(hits).alias("hits"),
            F.count_if(hits > 0).alias("users_hit"),
            F.sum("new_listings").alias("new_listings"),
        )
        .withColumns(
            {
                "precision": F.try_divide("hits", "suggestions"),
                "recall": F.try_divide("hits", "new_listings"),
            }
        )
    )


def count_friends(edges: DataFrame, extra_users: DataFrame) -> DataFrame:
    """Return ``(user_id, n_friends)`` for every user that appears in ``edges`` or ``extra_users``."""
    endpoints = edges.select(
        F.posexplode(F.array("user_id", "friend_id")).alias("end", "user_id")
    )
    return (
        endpoints.unionByName(extra_users.select("user_id"), allowMissingColumns=True)
        .groupBy("user_id")
        .agg(F.count_if(F.col("end") == 0).alias("n_friends"))
    )


def estimate_reach(edges: DataFrame) -> DataFrame:
    """Estimate the number of users within two hops, including the user, as ``(user_id, n_friends, reach)``.

    Each friend list is summarised as a HyperLogLog sketch of bounded size, and the sketches are joined to the
    edges instead of the full lists.
    """
    sketches = (
        edges.select(
            "user_id", F.explode(F.array("user_id", "friend_id")).alias("member")
        )
        .groupBy(F.col("user_id").alias("friend_id"))
        .agg(F.hll_sketch_agg("member", _HLL_PRECISION).alias("circle"))
    )
    own_sketches = sketches.withColumn("user_id", F.col("friend_id"))
    return (
        salted_join(edges, sketches, "friend_id")
        .unionByName(own_sketches)
        .groupBy("user_id")
        .agg(
            F.count_if(F.col("friend_id") != F.col("user_id")).alias("n_friends"),
            F.hll_sketch_estimate(F.hll_union_agg("circle", True)).alias("reach"),
        )
    )
