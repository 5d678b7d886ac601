"""Tests for mutual friend counts: results against a Python reference, and shuffle behavior. Graphs are synthetic."""

from collections import Counter, defaultdict
from itertools import product

import pytest
from pyspark.sql import functions as F

from jetsieve.core.bounded import create_local_df
from jetsieve.operators import friends
from tests.support import assert_rows, get_shuffle_columns

EDGE_SCHEMA = "user_id bigint, friend_id bigint"
LOW_DEGREE_EDGES = [
    (user, (user + step) % 40) for user in range(40) for step in (1, 2, 3, 5, 39)
]
HIGH_DEGREE_EDGES = [
    (-degree, friend) for degree in (256, 257, 600) for friend in range(degree)
]
EDGE_CASE_EDGES = [
    (None, 1),
    (None, 2),
    (1, None),
    (None, None),
    (1, 2),
    (1, 2),
    (3, 3),
    (3, -(2**63)),
    (3, 2**63 - 1),
]


def expected_mutual_counts(edges):
    friend_lists = defaultdict(list)
    edge_set = set(edges)
    for user, friend in edges:
        if user is not None and friend is not None:
            friend_lists[user].append(friend)
    pair_counts = Counter(
        (a, b) for ids in friend_lists.values() for a, b in product(ids, ids) if a < b
    )
    return [
        (a, b, count, (a, b) in edge_set, (b, a) in edge_set)
        for (a, b), count in pair_counts.items()
    ]


def test_exploded_pairs_are_not_shuffled(spark):
    edges = [*LOW_DEGREE_EDGES, *HIGH_DEGREE_EDGES, (-600, 7), (-600, None)]
    counts = friends.count_mutual_friends(create_local_df(spark, edges, EDGE_SCHEMA))
    assert not any(
        {"user_id", "other_id"} <= columns for columns in get_shuffle_columns(counts)
    )
    assert_rows(counts, expected_mutual_counts(edges))


@pytest.mark.parametrize(
    "edges",
    [[], [(1, 2)], LOW_DEGREE_EDGES + EDGE_CASE_EDGES],
    ids=["none", "one", "odd"],
)
def test_handles_null_duplicate_and_missing_edges(spark, edges):
    assert_rows(
        friends.count_mutual_friends(create_local_df(spark, edges, EDGE_SCHEMA)),
        expected_mutual_counts(edges),
    )


def test_pairs_of_skewed_users_are_spread_across_partitions(spark, many_partitions):
    edges = [
        (user, friend) for user in range(2, 3000) for friend in (0, 1, user + 1)
    ] + [(0, 1), (0, 5), *EDGE_CASE_EDGES]
    counts = friends.count_mutual_friends(create_local_df(spark, edges, EDGE_SCHEMA))
    assert_rows(counts, expected_mutual_counts(edges))
    partition_sizes = Counter(counts.select(F.spark_partition_id()).collect())
    assert max(partition_sizes.values()) < 0.25 * partition_sizes.total()


def test_long_lists_and_skewed_users_exceeding_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr("jetsieve.core.joins.MAX_LOOKUP_ROWS", 1)
    monkeypatch.setattr(friends, "_CROWDED_FROM", 5)
    edges = LOW_DEGREE_EDGES + HIGH_DEGREE_EDGES + EDGE_CASE_EDGES
    assert_rows(
        friends.count_mutual_friends(create_local_df(spark, edges, EDGE_SCHEMA)),
        expected_mutual_counts(edges),
    )


def test_partition_count_scales_with_pair_count(spark, monkeypatch):
    monkeypatch.setattr(friends, "_COUNTED_PAIRS_PER_TASK", 30)
    assert (
        friends.count_mutual_friends(
            create_local_df(spark, LOW_DEGREE_EDGES, EDGE_SCHEMA)
        ).rdd.getNumPartitions()
        == 20
    )
