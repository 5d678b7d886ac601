"""Render logged conversations for training, dropping those that are prefixes of longer conversations.

Chat services often log the full history with every request. Each turn is therefore assigned a rolling hash of its
conversation prefix, and an anti-join keeps the conversations whose final hash no other conversation extends.
Only hashes are shuffled during deduplication, and all logic uses built-in Spark expressions.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jetsieve.core.bounded import broadcast_if_small
from jetsieve.core.scratch import materialize

UNKNOWN_ROLE = "unknown"

_TURNS_PER_BLOCK = 4096
_MAX_TURN = 2**63 - 1
_TURN_KEY = ["conv_id", "turn", "role", "digest"]
_HASH_COLUMNS = ["hash_high", "hash_low"]


class ChatTemplate(NamedTuple):
    """The delimiters around each turn (ChatML by default) and the role whose messages the model is trained on."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    end_of_turn: str = "<|im_end|>"
    after_turn: str = "\n"
    trained_role: str = "assistant"


def _add_running_aggregates(
    turns: DataFrame, names: list[str], aggregate: Callable, combine: Callable
) -> DataFrame:
    """Replace the named columns with their running aggregates within each conversation.

    Turns are partitioned into blocks, and only one summary row per block enters the conversation-level window, so a
    conversation can span any number of tasks.
    """
    block_key = ["conv_id", "block"]
    running_window = (
        Window.partitionBy(*block_key)
        .orderBy(*_TURN_KEY)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    preceding_blocks = (
        Window.partitionBy("conv_id")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry = F.struct(
        *(
            F.zeroifnull(aggregate(name).over(preceding_blocks)).alias(name)
            for name in names
        )
    )
    summaries = turns.groupBy(*block_key).agg(
        *(aggregate(name).alias(name) for name in names)
    )
    totals = {
        name: combine(F.col("carry")[name], aggregate(name).over(running_window))
        for name in names
    }
    return (
        turns.join(summaries.select(*block_key, carry.alias("carry")), block_key)
        .withColumns(totals)
        .drop("carry")
    )


def _compute_prefix_hashes(turns: DataFrame) -> DataFrame:
    """Return each distinct turn's 1-based ``position`` and the 128-bit prefix hashes ``before`` and ``after`` it.

    A prefix hash is the XOR of one term per turn, derived from the turn's content and position.
    """
    block = F.expr(f"turn div {_TURNS_PER_BLOCK}")
    distinct = materialize(turns.select(*_TURN_KEY).distinct(), "turn-digests")
    numbered = _add_running_aggregates(
        distinct.withColumns({"block": block, "position": F.lit(1)}),
        ["position"],
        F.sum,
        F.try_add,
    )
    terms = {
        name: F.xxhash64(F.lit(name), "position", "digest") for name in _HASH_COLUMNS
    }
    hashed = _add_running_aggregates(
        numbered.withColumns(terms),
        _HASH_COLUMNS,
        F.bit_xor,
        lambda a, b: a.bitwiseXOR(b),
    )
    before = F.struct(
        *(F.col(name).bitwiseXOR(term).alias(name) for name, term in terms.items())
    )
    return hashed.select(
        *_TURN_KEY,
        "position",
        before.alias("before"),
        F.struct(*_HASH_COLUMNS).alias("after"),
    )


def _find_maximal_conversations(prefixes: DataFrame) -> DataFrame:
    """Return the lowest ``conv_id`` and ``n_copies`` for each distinct conversation that no other one extends."""
    final_hashes = prefixes.groupBy("conv_id").agg(
        F.max_by("after", "position").alias("hash")
    )
    deduplicated = final_hashes.groupBy("hash").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies")
    )
    extended_hashes = prefixes.select(F.col("before").alias("hash")).distinct()
    return deduplicated.join(extended_hashes, "hash", "left_anti").drop("hash")


def _render_turn(template: ChatTemplate) -> Column:
    """Build a struct of a turn's sort key, its rendered ``text`` and the start offset of its trainable span, if any."""
    header = F.concat(F.lit(template.before_role), "role", F.lit(template.after_role))
    text = F.concat(header, "text", F.lit(template.end_of_turn + template.after_turn))
    trained_from = F.when(F.col("role") == template.trained_role, F.length(header))
    return F.struct(
        "turn", "role", "digest", text.alias("text"), trained_from.alias("trained_from")
    )


def _collect_conversation_parts(
    turns: DataFrame, prefixes: DataFrame, template: ChatTemplate, turns_per_row: int
) -> DataFrame:
    """Collect the rendered ``turns`` for each part of the maximal conversations.

    A conversation that fits in one row needs only one shuffle of its text. The turns of longer conversations are
    first joined with their positions, so that no aggregation group exceeds one part.
    """
    maximal = _find_maximal_conversations(prefixes)
    sorted_turns = F.sort_array(F.collect_set(_render_turn(template))).alias("turns")
    long_ids = materialize(
        prefixes.where(F.col("position") == turns_per_row + 1).select("conv_id"),
        "long-conversations",
    )
    long_ids = broadcast_if_small(long_ids)
    single_part = (
        turns.join(long_ids, "conv_id", "left_anti")
        .groupBy("conv_id")
        .agg(sorted_turns)
        .join(maximal, "conv_id")
    )
    single_part = single_part.withColumn("part_no", F.lit(0).cast("bigint"))
    if long_ids.isEmpty():
        return single_part
    long_turns = (
        prefixes.join(long_ids, "conv_id")
        .join(maximal, "conv_id")
        .join(turns.join(long_ids, "conv_id"), _TURN_KEY)
    )
    part_no = F.floor((F.col("position") - 1) / turns_per_row).alias("part_no")
    return single_part.unionByName(
        long_turns.groupBy("conv_id", part_no, "n_copies").agg(sorted_turns)
    )


def _trainable_spans(turns: Column, template: ChatTemplate) -> Column:
    def add_turn(acc: Column, turn: Column) -> Column:
        length = acc["length"] + F.length(turn["text"])
        start = acc["length"] + turn["trained_from"]
        span = F.struct(
            start.alias("start"), (length - len(template.after_turn)).alias("end")
        )
        spans = F.when(start.isNull(), acc["spans"]).otherwise(
            F.array_append(acc["spans"], span)
        )
        return F.struct(length.alias("length"), spans.alias("spans"))

    initial = F.struct(
        F.lit(0).alias("length"),
        F.array().cast("array<struct<start:int,end:int>>").alias("spans"),
    )
    return F.aggregate(turns, initial, add_turn)["spans"]


def format_chats(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), turns_per_row: int = 4096
) -> DataFrame:
    """Render each conversation that is not a prefix of a longer one.

    ``turns`` has ``conv_id``, an integer ``turn``, ``role`` and ``text``; other columns are ignored. Conversations
    are compared by their roles and full texts in turn order, regardless of the actual turn numbers. Duplicates are
    collapsed to the lowest ``conv_id`` and counted in ``n_copies``.

    The result has ``conv_id``, ``part_no``, ``n_copies``, ``n_turns``, ``text`` and ``trained_spans``: 0-based character
    ranges from ``start`` to ``end`` (exclusive) covering each message of the trained role and its end-of-turn marker.
    A conversation is split into parts of up to ``turns_per_row`` turns, one row each, numbered from 0.

    Rows with a null ``conv_id`` are dropped. A null role becomes ``UNKNOWN_ROLE``, a null text becomes empty, and
    null turn numbers sort last. Duplicate rows count once; distinct turns with the same number are ordered by
    role, then by the SHA-256 of role and text. Empty input produces empty output.
    """
    turns = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id",
        F.coalesce(F.col("turn").cast("bigint"), F.lit(_MAX_TURN)).alias("turn"),
        F.coalesce("role", F.lit(UNKNOWN_ROLE)).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    turns = turns.withColumn(
        "digest",
        F.unhex(F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256)),
    )
    prefixes = materialize(_compute_prefix_hashes(turns), "prefix-hashes")
    return _collect_conversation_parts(turns, prefixes, template, turns_per_row).select(
        "conv_id",
        "part_no",
        "n_copies",
        F.size("turns").alias("n_turns"),
        F.array_join("turns.text", "").alias("text"),
        _trainable_spans(F.col("turns"), template).alias("trained_spans"),
    )
