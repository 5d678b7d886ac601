"""Tests for top-k set overlap search: results against brute force, and pruning effectiveness."""

import random

import numpy as np
import pyarrow as pa
import pytest

from jetsieve.core.bounded import create_local_df
from jetsieve.operators import overlap_search, signature_trees
from jetsieve.operators.signature_trees import SignatureTree
from tests.support import assert_rows, capture_results


def generate_random_sets(
    seed: int, n_sets: int, n_items: int, max_size: int
) -> list[list[int]]:
    rng = random.Random(seed)
    return [
        sorted(rng.sample(range(n_items), rng.randint(1, max_size)))
        for _ in range(n_sets)
    ]


def most_overlapping(query, candidates, length: int) -> list[tuple[int, int]]:
    overlaps = [
        (index, len(set(query) & set(items))) for index, items in enumerate(candidates)
    ]
    return sorted(
        (entry for entry in overlaps if entry[1]), key=lambda entry: -entry[1]
    )[:length]


@pytest.mark.parametrize(
    ("n_candidates", "n_items", "largest"),
    [(1, 3, 2), (300, 4, 4), (700, 100, 30), (500, 900, 60)],
)
@pytest.mark.parametrize("max_bits", [8, 256])
def test_tree_search_is_exact_despite_bit_collisions(
    monkeypatch, n_candidates, n_items, largest, max_bits
):
    monkeypatch.setattr(signature_trees, "_MAX_BITS", max_bits)
    queries = generate_random_sets(1, 60, n_items, largest)
    candidates = generate_random_sets(2, n_candidates, n_items, largest)
    lengths = np.arange(60) % 20 + 1
    actual = SignatureTree(pa.array(candidates), np.arange(n_items)).search(
        pa.array(queries), lengths, 0 * lengths
    )
    top_matches = map(most_overlapping, queries, [candidates] * len(queries), lengths)
    expected = [
        (query_index, *entry)
        for query_index, entries in enumerate(top_matches)
        for entry in entries
    ]
    assert list(zip(*actual)) == expected


def test_tree_visits_grow_sublinearly_with_tree_size():
    def measure_visits_per_query(n_candidates: int) -> float:
        sets = [
            np.flatnonzero(row)
            for row in np.random.default_rng(0).random((n_candidates + 200, 16)) < 0.5
        ]
        tree = SignatureTree(pa.array(sets[200:]), np.arange(16))
        tree.search(pa.array(sets[:200]), np.full(200, 11), np.zeros(200, int))
        return tree.n_visited / 200

    small_tree_visits = measure_visits_per_query(2_000)
    large_tree_visits = measure_visits_per_query(64_000)
    assert small_tree_visits < 2_000 / 4 and large_tree_visits < 4 * small_tree_visits


def assert_finds_max_overlap(spark, queries, candidates):
    actual = overlap_search.find_top_overlaps(
        create_local_df(spark, queries, "hubs array<bigint>, length int"),
        create_local_df(
            spark,
            list(enumerate(candidates)),
            "candidate_id bigint, hubs array<bigint>",
        ),
    )
    top_matches = [
        (items, most_overlapping(items, candidates, length))
        for items, length in queries
    ]
    expected = [
        (items, *map(list, zip(*entries))) for items, entries in top_matches if entries
    ]
    assert_rows(actual.select("hubs", "best.candidate_id", "best.overlap"), expected)


def test_search_is_exact_when_small_blocks_exceed_broadcast_limit(spark, monkeypatch):
    for name, value in {
        "QUERY_SIDE": 100,
        "BLOCK_SIDE": 256,
        "_MAX_BOUNDING_HUBS": 11,
    }.items():
        monkeypatch.setattr(overlap_search, name, value)
    monkeypatch.setattr(overlap_search, "is_small", lambda blocks: False)
    queries = [
        (items, 1 + n % 9)
        for n, items in enumerate([*generate_random_sets(3, 150, 14, 8), [-1], [-1, 5]])
    ]
    assert_finds_max_overlap(
        spark, queries, [*generate_random_sets(4, 300, 12, 7), list(range(3, 70))]
    )


def test_early_termination_skips_most_blocks(spark, monkeypatch):
    monkeypatch.setattr(overlap_search, "BLOCK_SIDE", 32 * 100)
    query_block_dfs = capture_results(
        monkeypatch, overlap_search._HubIndex, "with_bounds"
    )
    materialized_dfs = capture_results(monkeypatch, overlap_search, "materialize")
    sets = [
        np.flatnonzero(row).tolist()
        for row in np.random.default_rng(0).random((4100, 14)) < 0.5
    ]
    assert_finds_max_overlap(spark, [(items, 5) for items in sets[:100]], sets[100:])
    assert (
        sum(df.count() for df in materialized_dfs if "bar" in df.columns)
        < query_block_dfs[0].count() / 10
    )
