"""Test SimHash near-duplicate groups against a brute-force pairwise comparison of fingerprints."""

import random

import numpy as np
import pytest

from jetsieve.core.bounded import create_local_df
from jetsieve.llm import queries, simhash
from jetsieve.llm.bk_trees import Forest
from jetsieve.llm.components import connected_components
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    make_document,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows


def generate_similar_fingerprints(count: int) -> list[int]:
    """Generate signed 64-bit fingerprints, deriving each new one by flipping a few bits of an earlier one."""
    rng = random.Random(0)
    fingerprints = [0, 2**64 - 1]
    while len(fingerprints) < count:
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        )
    return np.array(fingerprints, np.uint64).view(np.int64).tolist()


def test_bk_tree_radius_search_matches_brute_force():
    fingerprints = generate_similar_fingerprints(300)
    roots = np.zeros(len(fingerprints), np.int64)
    matches = Forest.build(np.array(fingerprints), roots).search(
        np.array(fingerprints), roots, 4
    )
    expected = [
        (i, j)
        for i, a in enumerate(fingerprints)
        for j, b in enumerate(fingerprints)
        if ((a ^ b) % 2**64).bit_count() <= 4
    ]
    assert sorted(zip(*matches)) == expected


@pytest.mark.parametrize("n_fingerprints", [10, 10**7, 10**9, 10**12])
def test_similar_fingerprints_share_a_shard_at_any_corpus_size(n_fingerprints):
    rng = random.Random(0)
    masks = simhash.shard_masks(n_fingerprints, 4)
    for _ in range(500):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(mask & flipped_bits == 0 for mask in masks)


@pytest.mark.parametrize("tree_size", [16, 512])
def test_oversized_shards_preserve_connectivity(spark, tree_size):
    fingerprints = generate_similar_fingerprints(300)
    edges_df = simhash.link_fingerprints(
        create_local_df(spark, [(v,) for v in fingerprints], "fingerprint bigint"),
        4,
        tree_size,
    )
    assert brute_force.lowest_reachable(
        fingerprints, edges_df.collect()
    ) == brute_force.hamming_components(fingerprints, 4)


def test_connected_components_of_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(40), 40)
    edges = [*zip(chain, chain[1:]), *((150, leaf) for leaf in range(100, 200))]
    root_by_node = brute_force.lowest_reachable(
        {node for edge in edges for node in edge}, edges
    )
    expected = [(node, root) for node, root in root_by_node.items() if node != root]
    assert_rows(
        connected_components(create_local_df(spark, edges, "a bigint, b bigint")),
        expected,
    )


def test_edge_case_documents_match_brute_force(spark, odd_corpus):
    assert_rows(
        queries.find_near_duplicates(spark, odd_corpus),
        brute_force.simhash_components(EDGE_CASE_DOCUMENTS),
    )


def test_deduplication_keeps_one_document_per_group_and_preserves_conflicting_columns(
    spark,
):
    text = generate_text(0, 2000)
    rows = [
        make_document(1, text),
        make_document(1, text),
        make_document(2, f"{text} more"),
        make_document(3, generate_text(1, 50)),
    ]
    docs = with_conflicting_columns(table(spark, "documents", rows))
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows(
        deduplicated_df.select("doc_id", "fingerprint"), [(1, "extra"), (3, "extra")]
    )
