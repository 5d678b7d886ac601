"""Test the conversation trie against a brute-force dictionary of all prefixes. All chat turns are synthetic."""

import random

import pytest

from jetsieve.llm import prefix_trie
from jetsieve.llm.prefix_trie import build_prefix_trie, with_ending_digests
from tests.llm import brute_force
from tests.llm.corpora import table, with_conflicting_columns
from tests.support import assert_rows


def make_turn_rows(conversations):
    return [
        (conv_id, n, *turn)
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]


def test_small_trie_matches_hand_computed_result(spark):
    hi = ("user", "hi")
    hello = ("assistant", "héllo")
    bye = ("assistant", "bye")
    rows = make_turn_rows({5: [hi], 3: [hi, hello], 9: [hi, hello], 4: [hi, bye]})
    trie = build_prefix_trie(table(spark, "conversations", rows))
    expected_nodes = [
        (3, 0, None, 4, 1, 2, 12),
        (3, 1, 3, 4, 2, 2, 12),
        (3, 2, 3, 2, 0, 1, 6),
        (4, 2, 3, 1, 0, 1, 0),
    ]
    assert_rows(trie.nodes, expected_nodes)
    assert_rows(trie.endings, [(3, 1, [5]), (3, 2, [3, 9]), (4, 2, [4])])


@pytest.mark.parametrize(
    ("shard_turns", "matrix_cells"), [(25, 10), (200, 50), (10**6, 1 << 20)]
)
def test_trie_is_independent_of_shard_and_matrix_size(
    spark, monkeypatch, shard_turns, matrix_cells
):
    monkeypatch.setattr(prefix_trie, "_MATRIX_CELLS", matrix_cells)
    rng = random.Random(shard_turns)
    turns = [("user", "a"), ("user", "bb"), ("assistant", "a")]
    conversations = {
        n: rng.choices(turns, [6, 1, 1], k=rng.randint(0, 7))
        for n in rng.sample(range(-500, 500), 200)
    }
    conversations |= {1000 + n: turns * 100 + [turns[n]] for n in range(2)}
    conv_ids_df = spark.createDataFrame(
        [(conv_id,) for conv_id in conversations], "conv_id bigint"
    )
    trie = build_prefix_trie(
        table(spark, "conversations", make_turn_rows(conversations)),
        conv_ids_df,
        shard_turns,
    )
    assert_rows(with_ending_digests(trie), brute_force.trie_nodes(conversations))


def test_heavily_duplicated_conversation_is_distributed_across_shards(spark):
    conversations = {
        n: [("user", "hi"), ("assistant", "hello" if n % 3 else str(n))]
        for n in range(3000)
    }
    trie = build_prefix_trie(
        table(spark, "conversations", make_turn_rows(conversations)), shard_turns=900
    )
    assert_rows(with_ending_digests(trie), brute_force.trie_nodes(conversations))
    assert max(len(row.ending) for row in trie.endings.collect()) < 600


def test_handles_edge_case_turns_with_conflicting_columns(spark):
    long_text = "long " * 200_000
    rows = [
        *[
            (1, 5, "user", "hi"),
            (1, None, None, None),
            (2, 0, "", ""),
            (2, 2**62, "user", "hi"),
        ],
        *[(3, 0, "use", "rhi"), (3, 0, "use", "rhi"), (None, 0, "user", "nobody's")],
        *[(-(2**63), 0, "user", long_text), (2**63 - 1, -1, "user", long_text)],
    ]
    expected = dict.fromkeys([1, 2], [("", ""), ("user", "hi")]) | {
        3: [("use", "rhi")] * 2
    }
    expected |= dict.fromkeys([-(2**63), 2**63 - 1], [("user", long_text)])
    trie = build_prefix_trie(
        with_conflicting_columns(table(spark, "conversations", rows))
    )
    assert_rows(with_ending_digests(trie), brute_force.trie_nodes(expected))


def test_tied_turn_numbers_are_ordered_consistently_across_conversations(spark):
    rows = [
        (conv_id, 0, "user", text)
        for conv_id in range(6)
        for text in random.Random(conv_id).sample("abc", 3)
    ]
    nodes = build_prefix_trie(table(spark, "conversations", rows)).nodes
    assert_rows(nodes.select("depth", "n_convs"), [(depth, 6) for depth in range(4)])


@pytest.mark.parametrize("rows", [[], [(None, None, None, None)]])
def test_empty_or_all_null_input_returns_no_nodes(spark, rows):
    assert (
        with_ending_digests(
            build_prefix_trie(table(spark, "conversations", rows))
        ).collect()
        == []
    )
