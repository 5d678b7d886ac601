"""Tests for friend suggestions: hub (skew) handling, output files, the suggestion store and reach estimates."""

import random
from collections import defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from jetsieve.core.bounded import create_local_df
from jetsieve.operators import overlap_search, path_counting, path_ranking
from jetsieve.operators.friends import (
    estimate_reach,
    suggest_approximately,
    suggest_by_mutual_friends,
)
from jetsieve.operators.path_counting import TwoHopPaths
from jetsieve.operators.path_ranking import rank_by_paths
from jetsieve.operators.suggestion_store import SuggestionStore
from jetsieve.plans import friends, friends_sql
from jetsieve.sources.versions import (
    committed_versions,
    latest_version,
    read_published_table,
)
from tests import brute_force
from tests.support import (
    as_tuples,
    assert_rows,
    capture_results,
    run_sql,
    write_tables,
)

EDGE_SCHEMA = "user_id bigint, friend_id bigint"


def read_friend_sets(data_dir):
    friend_sets = defaultdict(set)
    for user, friend, _ in as_tuples(run_sql(data_dir, friends_sql.FRIEND_EDGES_SQL)):
        friend_sets[user].add(friend)
    return dict(friend_sets)


def read_suggestion_lines(spark, output_dir):
    return sorted(
        row.value
        for row in spark.read.text(
            f"{latest_version(spark, output_dir)}/suggestion_lines"
        ).collect()
    )


def test_small_file_matches_hand_computed_suggestions(spark, tmp_path, output_dir):
    path = tmp_path / "friends.txt"
    path.write_text("1\t2,3\n2\t1,3,4\n3\t1,2,4\n4\t2,3,5,\n5\t4\n6\t\n7\n8\tx\n")
    suggestions = friends.recommend_from_files(spark, str(path), output_dir)
    assert_rows(
        suggestions.drop("rank_no"),
        [(1, 4, 2), (2, 5, 1), (3, 5, 1), (4, 1, 2), (5, 2, 1), (5, 3, 1)],
    )
    assert read_suggestion_lines(spark, output_dir) == [
        "1\t4",
        "2\t5",
        "3\t5",
        "4\t1",
        "5\t2,3",
    ]
    assert_rows(
        read_published_table(spark, output_dir, "quarantine").select("line"),
        [("8\tx",)],
    )


def test_isolated_users_get_empty_suggestion_list(spark, tmp_path, output_dir):
    lines = [
        (n, line, date(2024, 1, 1))
        for n, line in enumerate(["1\t2,3", "4\t", "5", "6\tx"])
    ]
    friends.recommend_with_isolated_users(
        spark, write_tables(tmp_path, friend_lines=lines), output_dir
    )
    assert read_suggestion_lines(spark, output_dir) == [
        "1\t",
        "2\t3",
        "3\t2",
        "4\t",
        "5\t",
    ]


@pytest.mark.parametrize(
    ("seed", "hub_paths", "shortlist_length", "long_length"),
    [(1, 150, 1000, 1000), (2, 150, 6, 1000), (3, 0, 5, 20), (4, 10**9, 1000, 1000)],
)
def test_hub_handling_preserves_ranking(
    spark, monkeypatch, seed, hub_paths, shortlist_length, long_length
):
    """Low thresholds let a small graph cover every code path: skewed users, dozens of hubs, exhausted shortlists."""
    monkeypatch.setattr(path_ranking, "LONG_SHORTLIST_LENGTH", long_length)
    monkeypatch.setattr("jetsieve.operators.path_counting.POOL_SIZE", 100)
    monkeypatch.setattr("jetsieve.core.joins.TILE_SIDE", 3)
    rng = random.Random(seed)
    user_ids = range(-10, 140)
    sizes = [120, 90, 60, 30, *(rng.randint(3, 6) for _ in range(80))]
    first_hop, second_hop = (
        [
            (via, user)
            for via, size in enumerate(sizes)
            for user in rng.sample(user_ids, size)
        ]
        for _ in range(2)
    )
    excluded = {
        (user, friend)
        for user in user_ids
        for friend in rng.sample(user_ids, rng.choice([0, 3, 30, 140]))
    }
    paths = TwoHopPaths(
        create_local_df(spark, first_hop, "via bigint, user_id bigint"),
        create_local_df(spark, second_hop, "via bigint, candidate_id bigint"),
        create_local_df(spark, sorted(excluded), "user_id bigint, candidate_id bigint"),
    )
    ranked = rank_by_paths(paths, 3, hub_paths, shortlist_length)
    assert_rows(ranked, brute_force.top_candidates(first_hop, second_hop, excluded, 3))


def test_two_large_hubs_avoid_pair_explosion(spark):
    """A self-join of these friend lists would produce twelve billion rows."""
    members = spark.range(100_000).toDF("friend_id")
    edges = members.withColumn("user_id", F.lit(-1)).union(
        members.where("friend_id % 2 = 0").withColumn("user_id", F.lit(-2))
    )
    suggestions = suggest_by_mutual_friends(
        edges.select(F.col("user_id").cast("bigint"), "friend_id"), k=2
    ).toArrow()
    assert suggestions.num_rows == 200_000
    expected = [
        (0, 1, 2, 2),
        (0, 2, 4, 2),
        (1, 1, 0, 1),
        (1, 2, 2, 1),
        (998, 1, 0, 2),
        (998, 2, 2, 2),
    ]
    assert_rows(
        [row for row in as_tuples(suggestions) if row[0] in (0, 1, 998)], expected
    )


@pytest.fixture
def count_hub_pairs(monkeypatch):
    """Return a function that counts the pairs generated from hub members."""
    match_results = capture_results(monkeypatch, path_ranking, "_match_on_hubs")
    search_results = capture_results(monkeypatch, overlap_search._HubIndex, "search")
    return lambda: sum(pairs.count() for pairs in match_results + search_results)


def test_randomly_overlapping_hubs_avoid_pair_explosion(spark, count_hub_pairs):
    """Each of 16 lists holds a random half of 2,000 users, so nearly all four million pairs have a mutual friend."""
    rng, n_users = np.random.default_rng(0), 2000
    is_member = rng.random((n_users, 16)) < 0.5
    mutual_counts = is_member.astype(int) @ is_member.T
    np.fill_diagonal(mutual_counts, 0)
    # Make each user's top candidate an existing friend, so it must be excluded.
    existing_friends = mutual_counts.argmax(axis=1)
    mutual_counts[range(n_users), existing_friends] = 0
    edges = [(-1 - hub, user) for user, hub in np.argwhere(is_member).tolist()] + list(
        enumerate(existing_friends.tolist())
    )
    top_ids = np.argsort(-mutual_counts, axis=1, kind="stable")[:, :10].tolist()
    expected = [
        (u, rank, c, int(mutual_counts[u, c]))
        for u in range(n_users)
        for rank, c in enumerate(top_ids[u], 1)
    ]
    assert_rows(
        suggest_approximately(
            create_local_df(spark, edges, EDGE_SCHEMA), long_list=500
        ),
        expected,
    )
    assert 0 < count_hub_pairs() < 30 * n_users


def test_exhausted_shortlists_avoid_joining_entire_hub(spark, count_hub_pairs):
    """In a hub of 20,000, the first 100 users exclude the first 1,100, which exhausts a default-length shortlist."""
    members = spark.range(20_000).selectExpr("0L AS via", "id AS user_id")
    excluded = spark.range(100 * 1100).selectExpr(
        "id % 100 AS user_id", "id div 100 AS candidate_id"
    )
    ranked = rank_by_paths(
        TwoHopPaths(members, members.toDF("via", "candidate_id"), excluded), 1
    )
    assert_rows(ranked, [(n, 1, 1100 if n < 100 else 0, 1) for n in range(20_000)])
    assert 0 < count_hub_pairs() < 5_000


def test_many_overlapping_hubs_avoid_pair_explosion(spark, count_hub_pairs):
    """Each list shares half of its 400 members with the next one. A self-join would produce 16 million rows."""
    members = spark.range(40_000).selectExpr(
        "id div 400 AS via", "id div 400 * 200 + id % 400 AS user_id"
    )
    no_exclusions = create_local_df(spark, [], "user_id bigint, candidate_id bigint")
    ranked = rank_by_paths(
        TwoHopPaths(members, members.toDF("via", "candidate_id"), no_exclusions),
        1,
        100_000,
        5,
    )
    expected = [
        (n, 1, n // 200 * 200 + (n % 200 == 0), 1 + (200 <= n < 20_000))
        for n in range(20_000)
    ]
    assert_rows(
        ranked, [*expected, *((n, 1, 19_800, 1) for n in range(20_000, 20_200))]
    )
    assert 0 < count_hub_pairs() < 2_000


def test_skewed_users_are_excluded_from_candidate_pools(spark, monkeypatch):
    pools = []
    original_fill_pools = path_counting._fill_pools

    def spy_fill_pools(arrays):
        pools.append(original_fill_pools(arrays))
        return pools[-1]

    monkeypatch.setattr(path_counting, "_fill_pools", spy_fill_pools)
    edges = spark.range(1_000_000).selectExpr(
        "id AS user_id", "explode(array(-1L, -2L)) AS friend_id"
    )
    assert_rows(
        suggest_by_mutual_friends(edges),
        [(-1, 1, -2, 1_000_000), (-2, 1, -1, 1_000_000)],
    )
    assert pools[0].where("user_id < 0").isEmpty()


def test_merge_is_idempotent_and_writes_only_changed_users(spark, output_dir):
    store = SuggestionStore(spark, output_dir)
    store.merge(
        create_local_df(spark, [(1, 2), (1, 3), (7, 8), (7, 9)], EDGE_SCHEMA), "first"
    )
    for _ in range(2):
        store.merge(create_local_df(spark, [(2, 3), (7, 8)], EDGE_SCHEMA), "second")
    latest_path, _ = committed_versions(spark, f"{output_dir}/suggestions")
    assert_rows(spark.read.parquet(latest_path).select("user_id", "ranked"), [(2, [])])
    assert_rows(
        store.read("second"), [(3, 1, 2, 1, 1), (8, 1, 9, 1, 1), (9, 1, 8, 1, 1)]
    )


def test_incremental_refresh_from_files_matches_full_recompute(
    spark, tmp_path, output_dir
):
    rng, edges, previous_ranks = random.Random(5), set(), {}
    for name, n_lists in [("large", 150), ("small", 3), ("tiny", 1)]:
        friend_lists = {
            user: rng.sample(range(300), 4) for user in rng.sample(range(300), n_lists)
        }
        (tmp_path / name).write_text(
            "".join(
                f"{user}\t{','.join(map(str, ids))}\n"
                for user, ids in friend_lists.items()
            )
        )
        edges |= {
            (user, friend)
            for user, ids in friend_lists.items()
            for friend in ids
            if friend != user
        }
        expected = brute_force.top_candidates(edges, edges, edges, 10)
        refreshed = friends.refresh_from_files(
            spark, str(tmp_path / name), output_dir, name
        )
        assert_rows(
            refreshed,
            [(*row, previous_ranks.get((row[0], row[2]))) for row in expected],
        )
        previous_ranks = {
            (user, candidate): rank for user, rank, candidate, _ in expected
        }


@pytest.mark.parametrize("long_list", [50, 1000])
def test_suggests_high_id_users_sharing_long_lists(spark, long_list):
    rng = random.Random(0)
    edges = [
        (-via, friend)
        for via in range(1, 7)
        for friend in [*rng.sample(range(400), 80), *range(900, 920)]
    ]
    suggestions = suggest_approximately(
        create_local_df(spark, edges, EDGE_SCHEMA), long_list=long_list
    )
    assert_rows(suggestions, brute_force.top_candidates(edges, edges, set(edges), 10))


def test_line_with_byte_order_mark_is_invalid_in_tables_and_exported_files(
    spark, tmp_path
):
    lines = [(1, "\ufeff1\t2,3", date(2024, 1, 1)), (2, "4\t5,6", date(2024, 1, 1))]
    data_dir = write_tables(tmp_path, friend_lines=lines)
    assert_rows(friends.read_friend_lists(spark, data_dir), [(2, 4, [5, 6])])
    assert_rows(
        friends.recommend_friends(spark, data_dir), [(5, 1, 6, 1), (6, 1, 5, 1)]
    )


def test_two_hop_recommendations_follow_directed_edges(spark, tmp_path):
    lines = [
        (n, line, date(2024, 1, 1))
        for n, line in enumerate(["1\t2,3", "2\t1,3,4,5", "3\t5"])
    ]
    data_dir = write_tables(tmp_path, friend_lines=lines)
    assert_rows(
        friends.recommend_two_hop(spark, data_dir), [(1, 1, 5, 2), (1, 2, 4, 1)]
    )
    one_way_edges = [
        (1, 3, False),
        (2, 3, False),
        (2, 4, False),
        (2, 5, False),
        (3, 5, False),
    ]
    assert_rows(
        friends.friend_edges(spark, data_dir),
        [(1, 2, True), (2, 1, True), *one_way_edges],
    )


def test_estimates_reach_through_large_hub(spark):
    edges = (
        spark.range(1, 200_000)
        .selectExpr("0L AS user_id", "id AS friend_id")
        .union(create_local_df(spark, [(5, 0)], EDGE_SCHEMA))
    )
    expected_reach = pytest.approx(200_000, rel=0.1)
    assert sorted(map(tuple, estimate_reach(edges).collect())) == [
        (0, 199_999, expected_reach),
        (5, 1, expected_reach),
    ]
