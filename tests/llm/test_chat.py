"""Tests for conversation deduplication and ChatML formatting. All chat turns are synthetic."""

import random

from jetsieve.llm import chat, queries
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TURNS, table, with_conflicting_columns
from tests.support import assert_rows, physical_plan


def test_formats_edge_case_conversations_without_python_udfs(spark, odd_corpus):
    formatted_df = queries.format_conversations(spark, odd_corpus)
    assert_rows(
        formatted_df.select("conv_id", "n_copies", "text"),
        brute_force.maximal_conversations(EDGE_CASE_TURNS),
    )
    assert not any(
        keyword in physical_plan(formatted_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )


def test_deduplicates_prefixes_across_blocks_with_conflicting_columns(
    spark, monkeypatch
):
    monkeypatch.setattr(chat, "_TURNS_PER_BLOCK", 3)
    rng = random.Random(0)
    turns = [
        (conv_id, turn, ["user", "assistant"][index % 2], rng.choice(["yes", "no"]))
        for conv_id in range(120)
        for index, turn in enumerate(
            sorted(rng.sample(range(-5, 12), rng.randint(1, 6)))
        )
    ]
    formatted_df = chat.format_chats(
        with_conflicting_columns(table(spark, "conversations", turns))
    )
    assert_rows(
        formatted_df.select("conv_id", "n_copies", "text"),
        brute_force.maximal_conversations(turns),
    )


def test_breaks_ties_on_turn_number_and_role_deterministically(spark):
    turns = [
        (conv_id, 0, "user", text)
        for conv_id in range(6)
        for text in random.Random(conv_id).sample("abcde", 4)
    ]
    formatted_df = chat.format_chats(table(spark, "conversations", turns))
    assert_rows(
        formatted_df.select("conv_id", "n_copies", "text"),
        brute_force.maximal_conversations(turns),
    )


def test_splits_long_conversation_into_parts_with_assistant_spans(spark):
    turns = [
        (1, turn, ["user", "assistant"][turn % 2], f"é🙂{turn}") for turn in range(10)
    ]
    parts = sorted(
        chat.format_chats(
            table(spark, "conversations", turns), turns_per_row=4
        ).collect()
    )
    assert [(part.part_no, part.n_turns) for part in parts] == [(0, 4), (1, 4), (2, 2)]
    assert (
        "".join(part.text for part in parts)
        == brute_force.maximal_conversations(turns)[0][2]
    )
    span_texts = [
        part.text[start:end] for part in parts for start, end in part.trained_spans
    ]
    assert span_texts == [f"é🙂{turn}<|im_end|>" for turn in range(1, 10, 2)]
