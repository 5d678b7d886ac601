"""Rank each user's exact top k candidates by the number of two-hop paths (user -> via -> candidate).

Non-hub vias are handled by ``path_counting``. Paths through *hubs*, vias with millions of paths, are never enumerated:

* Every user and candidate gets a *signature*: their adjacent hubs, smallest first. The number of hub paths between
  two people is the overlap of their signatures, so pairs found through non-hub vias get exact totals.
* A candidate reachable only through hubs matters only if few others outrank it by hub paths and id. That ranking is
  the same for all users with a given signature, so ``overlap_search`` computes its top entries once, as a *shortlist*.
  It is just long enough to leave each user k candidates after exclusions, all of which outrank those not listed.
* In a dense community, users exclude nearly all of a default shortlist. They retry with one long enough to cover all
  their exclusions, at a cost that scales with the number of exclusions rather than the size of their hubs.
* Only users who exhaust even ``LONG_SHORTLIST_LENGTH`` entries fall back to a tiled join with all their hubs' members.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jetsieve.core.grouping import top_k_per_group, union_by_name
from jetsieve.core.joins import LookupTable, Tiling, tiled_join
from jetsieve.core.scratch import materialize
from jetsieve.operators.overlap_search import find_top_overlaps
from jetsieve.operators.path_counting import TwoHopPaths, count_top_candidate_paths

HUB_PATH_THRESHOLD = 16_000_000
SHORTLIST_LENGTH = 1000
# Each shortlist is stored in a single row, which is about 10 MB at this length.
LONG_SHORTLIST_LENGTH = 250_000
_MAX_BROADCAST_SHORTLISTS = 1000
_PAIR_KEY = ["user_id", "candidate_id"]


def rank_by_paths(
    paths: TwoHopPaths,
    k: int,
    hub_paths: int = HUB_PATH_THRESHOLD,
    shortlist_length: int = SHORTLIST_LENGTH,
) -> DataFrame:
    """Return ``(user_id, rank_no, candidate_id, paths)``, ranked by path count descending and then by candidate id.

    Self-pairs are excluded. ``hub_paths`` and ``shortlist_length`` only tune performance and never affect the result.
    """
    tiling = Tiling.measure(paths.first, paths.second, "via")
    if tiling.keys_above(hub_paths).isEmpty():
        path_counts = count_top_candidate_paths(paths, tiling, k, head_start=F.lit(0))
    else:
        hubs = LookupTable(tiling.keys_above(hub_paths), "via")
        path_counts = _count_paths_with_hubs(
            paths, hubs, tiling.up_to(hub_paths), k, shortlist_length
        )
    top_k_df = top_k_per_group(
        path_counts, ["user_id"], [F.desc("paths"), "candidate_id"], k
    )
    return top_k_df.select("user_id", "rank_no", "candidate_id", "paths")


def _count_paths_with_hubs(
    paths: TwoHopPaths,
    hubs: LookupTable,
    non_hub_tiling: Tiling,
    k: int,
    shortlist_length: int,
) -> DataFrame:
    """Return ``(user_id, candidate_id, paths)``. Only pairs outside the top k can be undercounted."""
    users = LookupTable(
        _build_hub_signatures(paths.first, "user_id", hubs, "user_hubs"), "user_id"
    )
    candidates = LookupTable(
        _build_hub_signatures(paths.second, "candidate_id", hubs, "candidate_hubs"),
        "candidate_id",
    )
    non_hub_paths = TwoHopPaths(
        materialize(users.join(hubs.join(paths.first, "left_anti")), "first-steps"),
        materialize(
            candidates.join(hubs.join(paths.second, "left_anti")), "second-steps"
        ),
        materialize(users.join(candidates.join(paths.excluded)), "excluded"),
    )
    path_counts = count_top_candidate_paths(
        non_hub_paths, non_hub_tiling, k, head_start=F.zeroifnull(_shared_hub_count())
    )
    hub_counts = (
        _find_hub_candidates(
            users.table,
            candidates.table,
            non_hub_paths.excluded,
            k,
            max(shortlist_length, k + 1),
        )
        .where(F.col("user_id") != F.col("candidate_id"))
        .join(paths.excluded, _PAIR_KEY, "left_anti")
        .withColumnRenamed("overlap", "paths")
    )
    return (
        path_counts.unionByName(hub_counts)
        .groupBy(*_PAIR_KEY)
        .agg(F.max("paths").alias("paths"))
    )


def _build_hub_signatures(
    edges: DataFrame, id_col: str, hubs: LookupTable, output_col: str
) -> DataFrame:
    hubs_by_size = F.sort_array(F.collect_list(F.struct("right_rows", "via")))["via"]
    return hubs.join(edges, "inner").groupBy(id_col).agg(hubs_by_size.alias(output_col))


def _shared_hub_count() -> Column:
    return F.array_size(F.array_intersect("user_hubs", "candidate_hubs"))


def _match_on_hubs(users: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return ``(user_id, candidate_id, overlap)`` for pairs that share a hub, emitted only at the first shared hub."""

    def explode_signature(df: DataFrame, signature_col: str) -> DataFrame:
        exploded_df = df.select("*", F.posexplode(signature_col).alias("place", "hub"))
        return exploded_df.withColumn(
            f"lower_{signature_col}", F.slice(signature_col, 1, F.col("place"))
        ).drop("place")

    return (
        tiled_join(
            explode_signature(users, "user_hubs"),
            explode_signature(candidates, "candidate_hubs"),
            "hub",
        )
        .where(~F.arrays_overlap("lower_user_hubs", "lower_candidate_hubs"))
        .select(*_PAIR_KEY, _shared_hub_count().alias("overlap"))
    )


def _join_shortlists(
    requests: DataFrame, candidates: DataFrame, max_length: int
) -> DataFrame:
    """Join each user to the first ``needed`` entries of their signature's shortlist, capped at ``max_length``."""
    length = F.least("needed", F.lit(max_length)).cast("int")
    queries = requests.groupBy(F.col("user_hubs").alias("hubs")).agg(
        F.max(length).alias("length")
    )
    matches = find_top_overlaps(
        queries, candidates.withColumnRenamed("candidate_hubs", "hubs")
    )
    shortlists = LookupTable(
        matches.select(F.col("hubs").alias("user_hubs"), "best"),
        "user_hubs",
        _MAX_BROADCAST_SHORTLISTS,
    )
    return shortlists.join(requests, "inner").select(
        "user_id", "needed", F.inline(F.slice("best", 1, length))
    )


def _find_hub_candidates(
    users: DataFrame,
    candidates: DataFrame,
    excluded: DataFrame,
    k: int,
    initial_length: int,
) -> DataFrame:
    """Return ``(user_id, candidate_id, overlap)``, including every pair that can reach the top k on hub paths alone.

    ``excluded`` must include both the user and candidate signatures. The result may contain duplicate pairs.
    """
    hub_exclusions = excluded.where(
        F.arrays_overlap("user_hubs", "candidate_hubs")
    ).select(*_PAIR_KEY)
    # Allow one extra entry beyond the exclusions, because users can appear on their own shortlist.
    required_length = F.zeroifnull("count") + k + 1
    requests = users.join(hub_exclusions.groupBy("user_id").count(), "user_id", "left")
    requests = materialize(
        requests.select(*users.columns, required_length.alias("needed")), "demand"
    )
    results = []
    for max_length in (initial_length, max(initial_length, LONG_SHORTLIST_LENGTH)):
        shortlisted = _join_shortlists(requests, candidates, max_length)
        results.append(shortlisted.select(*_PAIR_KEY, "overlap"))
        is_truncated = F.col("needed") > max_length
        if requests.where(is_truncated).isEmpty():
            break
        exclusion_counts = (
            shortlisted.where(is_truncated)
            .join(hub_exclusions, _PAIR_KEY, "left_semi")
            .groupBy("user_id")
            .count()
        )
        requests = materialize(
            requests.join(
                exclusion_counts.where(required_length > max_length),
                "user_id",
                "left_semi",
            ),
            "starved-users",
        )
        if requests.isEmpty():
            break
    else:
        results.append(_match_on_hubs(requests.drop("needed"), candidates))
    return union_by_name(results)
