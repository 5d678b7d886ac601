"""A prefix trie over conversation turns, to find shared prefixes and the savings from training on each only once.

Each conversation is encoded as a *path* of turn ids. Paths are range-partitioned into shards, so the members of any
node are contiguous. Each task builds a padded matrix of its paths and sorts the rows. A row starts a new node at every
depth from the first column where it differs from the previous row, and ``reduceat`` aggregates all depths at once.

Only nodes on the common prefix of two adjacent shards can span shards. Given the length of that prefix, each shard
computes additive partial aggregates for its *fragment* of such a node. This handles skew: a first turn or a whole
conversation shared by most of the corpus is distributed over as many shards as it needs.
"""

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jetsieve.core.grouping import union_by_name
from jetsieve.core.joins import LookupTable
from jetsieve.core.scratch import materialize
from jetsieve.functions.columns import sum_or_zero
from jetsieve.llm.arrays import list_sizes, counts_to_offsets

# A turn id is two integers: a 64-bit hash, and 31 more hash bits packed above the byte length of the text.
_ID_WIDTH = 2
_SIZE_BITS = 32
_PADDING = np.iinfo(np.int64).min
_MATRIX_CELLS = 1 << 20
_MAX_MATRIX_WIDTH = 256
_DIGESTS_PER_BATCH = 10_000

_ADDITIVE_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_bytes")
_FRAGMENT_SCHEMA = (
    "conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
    "saved_bytes bigint, ending array<bigint>, span bigint, parent_span bigint"
)


class _ShardNodes(NamedTuple):
    """The trie nodes of one shard. A node's members are the ``n_convs`` sorted rows starting at ``first_row``."""

    first_row: np.ndarray
    depth: np.ndarray
    n_convs: np.ndarray
    conv_id: np.ndarray
    n_bytes: np.ndarray


def _find_nodes(
    conv_ids: np.ndarray, paths: pa.Array
) -> tuple[_ShardNodes, np.ndarray]:
    """Return the nodes in preorder and the indices that sort the rows by path and id.

    The matrix is built in chunks of columns, using only the rows long enough to reach each chunk, so one long path
    does not force padding on all the others.
    """
    turn_ids = paths.flatten().to_numpy().reshape(-1, _ID_WIDTH)
    lengths = list_sizes(paths) // _ID_WIDTH
    turn_offsets = counts_to_offsets(lengths)
    order = np.lexsort((conv_ids, lengths))
    node_chunks = [np.array([[0], [0], [len(order)], [conv_ids.min()], [0]])]
    depth, active = 0, np.flatnonzero(lengths[order])
    prefix_ids = np.zeros_like(active)
    while len(active):
        rows = order[active]
        width = min(
            max(_MATRIX_CELLS // len(rows), 1),
            _MAX_MATRIX_WIDTH,
            int(lengths[rows].mean()) - depth,
        )
        columns = np.arange(depth, depth + width)
        is_turn = columns < lengths[rows, None]
        matrix = np.full((len(rows), width, _ID_WIDTH), _PADDING)
        matrix[is_turn] = turn_ids[(turn_offsets[rows, None] + columns)[is_turn]]
        path_order = np.lexsort((*matrix.reshape(len(rows), -1).T[::-1], prefix_ids))
        rows = rows[path_order]
        matrix = matrix[path_order]
        is_turn = is_turn[path_order]
        order[active] = rows

        differs_from_prev = np.ones((len(rows), width), bool)
        differs_from_prev[1:] = (matrix[1:] != matrix[:-1]).any(axis=2)
        differs_from_prev[1:, 0] |= prefix_ids[1:] != prefix_ids[:-1]
        starts_node = np.logical_or.accumulate(differs_from_prev, axis=1)
        node_starts = np.flatnonzero(starts_node.T)
        column, row = np.divmod(node_starts, len(rows))
        n_convs = np.add.reduceat(is_turn.T.ravel(), node_starts, dtype=np.int64)
        conv_id = np.minimum.reduceat(np.tile(conv_ids[rows], width), node_starts)
        n_bytes = matrix[row, column, -1] & (1 << _SIZE_BITS) - 1
        node_chunks.append(
            np.array([active[row], depth + column + 1, n_convs, conv_id, n_bytes])[
                :, n_convs > 0
            ]
        )

        depth += width
        has_more_turns = lengths[rows] > depth
        active = active[has_more_turns]
        prefix_ids = np.cumsum(starts_node[:, -1])[has_more_turns]
    nodes = np.hstack(node_chunks)
    return _ShardNodes(*nodes[:, np.lexsort((nodes[1], nodes[0]))]), order


def _build_shard_nodes(prefix_lengths: np.ndarray, shard: pa.Table) -> pa.Table:
    """Build a shard's nodes and fragments. Fragments of one node share a ``span``, which is null for complete nodes."""
    shard_id = shard["shard"][0].as_py()
    conv_ids = shard["conv_id"].to_numpy()
    paths = shard["path"].combine_chunks()
    (first_row, depth, n_convs, conv_id, n_bytes), order = _find_nodes(conv_ids, paths)
    spans_prev = (first_row == 0) & (depth <= prefix_lengths[2 * shard_id])
    spans_next = (first_row + n_convs == len(shard)) & (
        depth <= prefix_lengths[2 * shard_id + 2]
    )

    level_order = np.lexsort((first_row, depth))
    node_keys = (depth * len(shard) + first_row)[level_order]

    def lookup_nodes(rows: np.ndarray, depths: np.ndarray) -> np.ndarray:
        return level_order[
            np.searchsorted(node_keys, depths * len(shard) + rows, side="right") - 1
        ]

    def sum_subtrees(values: np.ndarray) -> np.ndarray:
        prefix_sums = counts_to_offsets(values)
        return (
            prefix_sums[np.searchsorted(first_row, first_row + n_convs)]
            - prefix_sums[:-1]
        )

    parent = lookup_nodes(first_row, depth - 1)
    is_root = depth == 0
    is_leaf = (np.bincount(parent[~is_root], minlength=len(depth)) == 0) & ~spans_next
    end_nodes = lookup_nodes(
        np.arange(len(shard)), list_sizes(paths)[order] // _ID_WIDTH
    )
    # A node that spans shards is keyed by its depth and its first shard.
    lookback = np.searchsorted(
        -np.minimum.accumulate(prefix_lengths[2 * shard_id :: -1]), -depth, side="right"
    )
    span = (shard_id - (lookback + 1) // 2 * spans_prev) << _SIZE_BITS | depth
    is_complete = ~(spans_prev | spans_next)
    return pa.table(
        {
            "conv_id": conv_id,
            "depth": depth,
            "parent_conv_id": pa.array(conv_id[parent], mask=is_root),
            "n_convs": n_convs,
            "n_children": np.bincount(
                parent[~is_root & ~spans_prev], minlength=len(depth)
            ),
            "n_leaves": sum_subtrees(is_leaf),
            "saved_bytes": sum_subtrees((n_convs - 1 + spans_prev) * n_bytes),
            "ending": pa.ListArray.from_arrays(
                np.searchsorted(end_nodes, np.arange(len(depth) + 1)), conv_ids[order]
            ),
            "span": pa.array(span, mask=is_complete),
            "parent_span": pa.array(span[parent], mask=is_complete[parent] | is_root),
        }
    )


def _build_paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Return ``conv_id`` and ``path`` per conversation. Texts are hashed map-side, so only ids are shuffled."""
    role = F.coalesce("role", F.lit(""))
    text = F.coalesce("text", F.lit(""))
    extra_hash = F.shiftleft(
        F.shiftrightunsigned(F.xxhash64(F.lit(1), text, role), _SIZE_BITS + 1),
        _SIZE_BITS,
    )
    turn_id = F.array(F.xxhash64(role, text), extra_hash + F.octet_length(text))
    steps = turns.select("conv_id", F.struct("turn", turn_id.alias("id")).alias("step"))
    if conversations is not None:
        steps = union_by_name([steps, conversations.select("conv_id")])
    path = F.flatten(F.sort_array(F.collect_list("step"))["id"])
    valid_steps = steps.where(F.col("conv_id").isNotNull())
    return valid_steps.groupBy(F.col("conv_id").cast("bigint").alias("conv_id")).agg(
        path.alias("path")
    )


def _common_prefix_length(left_col: str, right_col: str) -> Column:
    matches = F.zip_with(
        left_col, right_col, lambda x, y: F.coalesce(x == y, F.lit(False))
    )
    return F.floor(
        (F.array_position(F.array_append(matches, False), False) - 1) / _ID_WIDTH
    )


def _boundary_prefix_lengths(shards: DataFrame) -> np.ndarray:
    """Return the common prefix length, in turns, of each boundary path and the previous one.

    The boundary paths are the first and last path of every shard, in order. The result has a -1 sentinel at both ends.
    Every range partition contains its bounding row, so shard ids have no gaps.
    """
    bounds = shards.groupBy("shard").agg(
        F.min("path").alias("first"), F.max("path").alias("last")
    )
    predecessors = bounds.select(
        (F.col("shard") + 1).alias("shard"), F.col("last").alias("before")
    )
    bounds = bounds.join(predecessors, "shard", "left")
    depths = F.array(
        F.coalesce(_common_prefix_length("before", "first"), F.lit(-1)),
        _common_prefix_length("first", "last"),
    )
    by_shard = bounds.select("shard", depths.alias("depths")).toArrow().sort_by("shard")
    return np.append(by_shard["depths"].combine_chunks().flatten().to_numpy(), -1)


class PrefixTrie(NamedTuple):
    """A trie with one node per distinct prefix of turns, keyed by ``depth`` and ``conv_id``, its minimum member id.

    ``nodes`` also has ``parent_conv_id`` (null for the root), the member count ``n_convs``, ``n_children``, and two
    sums over the node's subtree, including the node itself: ``n_leaves`` and ``saved_bytes``. Each node contributes
    the UTF-8 size of its last text times ``n_convs - 1`` to ``saved_bytes``.

    ``endings`` lists the conversations that end at a node in the sorted array ``ending``. A node has one row per shard
    that contains such conversations, and the id ranges of these rows do not overlap.
    """

    nodes: DataFrame
    endings: DataFrame


def build_prefix_trie(
    turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = 250_000
) -> PrefixTrie:
    """Build the trie from (``conv_id``, ``turn``, ``role``, ``text``) rows. Turns are compared by role and text.

    ``conversations`` may supply additional ``conv_id`` values; those without turns belong only to the root.
    ``shard_turns`` is the average number of turns per shard and does not affect the result.

    A null role or text is treated as empty, and a null ``turn`` sorts first. Ties on ``turn`` are broken by turn id, so
    the order is consistent across conversations, and a duplicate row counts as an additional turn. Rows with a null
    ``conv_id`` and extra columns are ignored. Each text takes 16 bytes of its conversation's path regardless of length,
    and is identified by its size and a 95-bit hash. Empty input produces no nodes, not even a root.
    """
    paths = materialize(_build_paths(turns, conversations), "turn-paths")
    n_shards = (
        int(paths.agg(sum_or_zero(F.size("path") / _ID_WIDTH + 1)).first()[0])
        // shard_turns
        + 1
    )
    partitioned = paths.repartitionByRange(n_shards, "path", "conv_id").withColumn(
        "shard", F.spark_partition_id()
    )
    shards = materialize(partitioned, "path-shards")
    prefix_lengths = _boundary_prefix_lengths(shards)
    by_shard = shards.repartitionById(n_shards, "shard").groupBy("shard")
    fragments = by_shard.applyInArrow(
        lambda shard: _build_shard_nodes(prefix_lengths, shard), _FRAGMENT_SCHEMA
    )
    fragments = materialize(fragments, "trie-fragments")

    min_aggs = (F.min(name).alias(name) for name in ("conv_id", "depth", "parent_span"))
    spanning = fragments.where(F.col("span").isNotNull()).groupBy("span")
    spanning = spanning.agg(
        *min_aggs, *(F.sum(name).alias(name) for name in _ADDITIVE_COLUMNS)
    )
    min_id_lookup = LookupTable(
        spanning.select("span", F.col("conv_id").alias("smallest")), "span"
    )
    nodes = union_by_name(
        [fragments.where(F.col("span").isNull()).drop("ending"), spanning]
    )
    nodes = min_id_lookup.join(nodes.withColumn("span", F.col("parent_span")))
    endings = min_id_lookup.join(
        fragments.where(F.size("ending") > 0).select(
            "span", "conv_id", "depth", "ending"
        )
    )
    return PrefixTrie(
        nodes.select(
            "conv_id",
            "depth",
            F.coalesce("smallest", "parent_conv_id").alias("parent_conv_id"),
            *_ADDITIVE_COLUMNS,
        ),
        endings.select(
            F.coalesce("smallest", "conv_id").alias("conv_id"), "depth", "ending"
        ),
    )


def _hash_in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_digests() -> Iterator[tuple[int, int, str]]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for node_key, node_rows in groupby(rows, itemgetter(0, 1)):
            digest = hashlib.sha256()
            for i, (_, _, ids) in enumerate(node_rows):
                digest.update(b"," + ids if i else ids)
            yield *node_key, digest.hexdigest()

    digests = iter_digests()
    while chunk := list(islice(digests, _DIGESTS_PER_BATCH)):
        yield pa.record_batch(
            list(map(list, zip(*chunk))), ["conv_id", "depth", "ends_sha256"]
        )


def with_ending_digests(trie: PrefixTrie) -> DataFrame:
    """Return the nodes with ``ends_sha256``, the SHA-256 of the sorted, comma-separated ids that end at each node.

    SHA-256 cannot be partially aggregated, so a node's ids are streamed through a single task, one shard at a time.
    """
    node_key = ["conv_id", "depth"]
    sorted_endings = trie.endings.repartition(*node_key).sortWithinPartitions(
        *node_key, F.col("ending")[0]
    )
    encoded = sorted_endings.select(
        *node_key,
        F.array_join(F.col("ending").cast("array<string>"), ",").cast("binary"),
    )
    digests = encoded.mapInArrow(
        _hash_in_order, "conv_id bigint, depth bigint, ends_sha256 string"
    )
    return trie.nodes.join(digests, node_key, "left").fillna(
        {"ends_sha256": hashlib.sha256().hexdigest()}
    )
