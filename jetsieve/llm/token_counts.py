"""Count tokens under a unigram model, using a trie to share Viterbi computation between pre-tokens.

The best segmentation of a pre-token's prefix does not depend on the characters that follow. Each task therefore inserts
the distinct pre-tokens of its texts into a trie, runs one Viterbi step per new node, and reads each pre-token's count
from its terminal node. No shuffle is needed.
"""

import math
from collections.abc import Mapping
from functools import cached_property
from itertools import groupby
from os.path import commonprefix
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jetsieve.llm.arrays import (
    list_sizes,
    counts_to_offsets,
    segment_ids,
    concat_ranges,
    run_offsets,
)
from jetsieve.llm.rows import sanitized_text, with_struct_fields
from jetsieve.llm.texts import slices_by_size, flatten_text_bytes

WORD_START = "▁"
UNKNOWN_PENALTY = 10.0

_SLICE_BYTES = 12 << 20
_CHARACTER_BITS = 21
_MIN_LEVELS, _FEW_NODES = 4, 64
# The smallest code points that take one, two, three and four bytes in UTF-8.
_UTF8_STEPS = (0, 0x80, 0x800, 0x10000)

# A partially matched piece: the matcher state, plus the cost and token count up to the start of the piece.
_OpenPiece = tuple[int, float, float]


class UnigramModel(NamedTuple):
    """A unigram tokenizer model that maps each piece to its log-probability.

    An out-of-vocabulary character scores ``UNKNOWN_PENALTY`` below the rarest piece. It counts as one token per UTF-8
    byte with ``byte_fallback``, and as a single token otherwise.
    """

    scores: Mapping[str, float]
    byte_fallback: bool = True

    @classmethod
    def from_sentencepiece(cls, path: str) -> "UnigramModel":
        """Load the non-special pieces from a SentencePiece model file. Its normalisation rules are not applied.

        BPE models store merge ranks instead of log-probabilities. Their pieces are assigned Zipf probabilities in rank
        order, so the resulting counts only approximate the true BPE counts.
        """
        processor = sentencepiece.SentencePieceProcessor(model_file=path)
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        piece_ids = [
            i
            for i in range(len(processor))
            if not any(check(i) for check in special_checks)
        ]
        scores = np.array(processor.get_score(piece_ids))
        if np.array_equal(scores, scores.round()):
            zipf_weights = 1 / np.arange(1, len(piece_ids) + 1)
            scores = np.log(zipf_weights / zipf_weights.sum())
        return cls(
            dict(zip(processor.id_to_piece(piece_ids), scores.tolist())),
            any(map(processor.is_byte, range(len(processor)))),
        )


class PieceMatcher:
    """An automaton that matches a model's pieces. Each state is a prefix of some piece; state 0 is the empty prefix.

    Costs are complex numbers, with the negative log-probability as the real part and the token count as the imaginary
    part. NumPy compares real parts first, so ties between equally likely segmentations go to the shorter one.
    """

    def __init__(self, model: UnigramModel):
        prefixes = {
            piece[:end] for piece in model.scores for end in range(1, len(piece) + 1)
        }
        states = ["", *sorted(prefixes, key=lambda text: (len(text), text))]
        state_ids = {text: i for i, text in enumerate(states)}
        self._edges = np.array(
            [
                -1,
                *(
                    state_ids[text[:-1]] << _CHARACTER_BITS | ord(text[-1])
                    for text in states[1:]
                ),
            ]
        )
        self._costs = np.array(
            [complex(-model.scores.get(text, -math.inf), 1) for text in states]
        )
        self._unknown_cost = UNKNOWN_PENALTY - min(model.scores.values(), default=0.0)
        self._byte_fallback = model.byte_fallback

    @cached_property
    def _moves(self) -> dict[int, tuple[int, float]]:
        return dict(zip(self._edges.tolist(), enumerate(self._costs.real.tolist())))

    def step(
        self, states: np.ndarray, characters: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the next state for each character (0 if there is no transition) and the cost of ending a piece there."""
        edges = states << _CHARACTER_BITS | characters
        next_states = np.searchsorted(self._edges, edges, side="right") - 1
        next_states[self._edges[next_states] != edges] = 0
        costs = self._costs[next_states]
        is_unknown = (states == 0) & np.isinf(costs)
        n_bytes = np.searchsorted(_UTF8_STEPS, characters[is_unknown], side="right")
        costs[is_unknown] = self._unknown_cost + 1j * (
            n_bytes if self._byte_fallback else 1
        )
        return next_states, costs

    def walk(self, open_pieces: list[_OpenPiece], characters: str) -> list[_OpenPiece]:
        """Advance the open pieces through ``characters``. The first piece is empty and holds the forward cost."""
        transitions = self._moves
        for character in characters:
            code_point, (_, cost, n_tokens) = ord(character), open_pieces[0]
            best, next_pieces = (math.inf, 0), []
            if transitions.get(code_point, (0, math.inf))[1] == math.inf:
                best = cost + self._unknown_cost, n_tokens + (
                    len(character.encode()) if self._byte_fallback else 1
                )
            for state, cost, n_tokens in open_pieces:
                if transition := transitions.get(state << _CHARACTER_BITS | code_point):
                    next_pieces.append((transition[0], cost, n_tokens))
                    best = min(best, (cost + transition[1], n_tokens + 1))
            open_pieces = [(0, *best), *next_pieces]
        return open_pieces


def _count_branch_tokens(
    suffixes: list[tuple[int, str]],
    open_pieces: list[_OpenPiece],
    matcher: PieceMatcher,
    counts: np.ndarray,
) -> int:
    """Fill in ``counts`` for the pre-tokens under one trie node and return the number of nodes created.

    ``suffixes`` holds (pre-token index, remaining characters) pairs, sorted by the remaining characters.
    """
    n_nodes, stack = 0, [(suffixes, open_pieces)]
    while stack:
        suffixes, open_pieces = stack.pop()
        prefix = commonprefix([suffixes[0][1], suffixes[-1][1]])
        open_pieces, n_nodes = matcher.walk(open_pieces, prefix), n_nodes + len(prefix)
        counts[[i for i, _ in suffixes]] = open_pieces[0][2]
        remaining = [
            (i, suffix[len(prefix) :]) for i, suffix in suffixes if suffix != prefix
        ]
        stack += [
            (list(group), open_pieces)
            for _, group in groupby(remaining, lambda entry: entry[1][0])
        ]
    return n_nodes


def count_tokens_per_pretoken(
    pretokens: pa.Array, matcher: PieceMatcher
) -> tuple[np.ndarray, int]:
    """Return the token count of each of the sorted ``pretokens`` and the number of nodes in their trie.

    The trie is built breadth-first. Each node holds the pieces still open at its prefix, each as a matcher state and
    the forward cost at the start of the piece; its children extend these by one character. The few very deep branches,
    such as in text without spaces, are finished individually because a vectorized pass per level would cost more.
    """
    characters = np.frombuffer(
        flatten_text_bytes(pretokens)[0].tobytes().decode().encode("utf-32-le"),
        np.uint32,
    )
    char_offsets = counts_to_offsets(pc.utf8_length(pretokens).to_numpy())
    counts, n_nodes, depth = np.zeros(len(pretokens), np.int32), 0, 0
    active = np.flatnonzero(np.diff(char_offsets))
    position, node = char_offsets[active], np.zeros_like(active)
    open_offsets = np.array([0, 1])
    open_states = np.array([0])
    open_costs = np.array([0j])
    while len(active) and (depth < _MIN_LEVELS or len(open_offsets) > _FEW_NODES):
        child_offsets = run_offsets(node, characters[position])
        parent = node[child_offsets[:-1]]
        character = characters[position[child_offsets[:-1]]]
        n_open = open_offsets[parent + 1] - open_offsets[parent]
        inherited = concat_ranges(open_offsets[parent], n_open)
        piece_offsets = counts_to_offsets(n_open)
        states, piece_costs = matcher.step(
            open_states[inherited], character.repeat(n_open)
        )
        forward_costs = np.minimum.reduceat(
            open_costs[inherited] + piece_costs, piece_offsets[:-1]
        )

        still_open = np.flatnonzero(states)
        insert_positions = np.searchsorted(still_open, piece_offsets)
        open_states = np.insert(states[still_open], insert_positions[:-1], 0)
        open_costs = np.insert(
            open_costs[inherited[still_open]], insert_positions[:-1], forward_costs
        )
        open_offsets = insert_positions + np.arange(len(insert_positions))

        node, position, n_nodes = (
            segment_ids(np.diff(child_offsets)),
            position + 1,
            n_nodes + len(parent),
        )
        is_finished = position == char_offsets[active + 1]
        counts[active[is_finished]] = forward_costs[node[is_finished]].imag
        active, position, node = (
            active[~is_finished],
            position[~is_finished],
            node[~is_finished],
        )
        depth += 1

    open_pieces = list(
        zip(open_states.tolist(), open_costs.real.tolist(), open_costs.imag.tolist())
    )
    for branch in np.unique(node):
        suffixes = [(i, pretokens[i].as_py()[depth:]) for i in active[node == branch]]
        n_nodes += _count_branch_tokens(
            suffixes,
            open_pieces[open_offsets[branch] : open_offsets[branch + 1]],
            matcher,
            counts,
        )
    return counts, n_nodes


def _count_batch_tokens(texts: pa.Array, matcher: PieceMatcher) -> pa.StructArray:
    # Zero the counts of empty texts afterwards, because masking a sliced string array with if_else corrupts it in
    # PyArrow 23.
    pretokens = pc.split_pattern(texts, " ")
    has_text = pc.binary_length(texts).to_numpy() > 0
    encoded = pretokens.flatten().dictionary_encode()
    n_pretokens = list_sizes(pretokens)
    order = pc.sort_indices(encoded.dictionary).to_numpy()
    counts = np.empty(len(order), np.int32)
    counts[order], _ = count_tokens_per_pretoken(
        pc.utf8_replace_slice(encoded.dictionary.take(order), 0, 0, WORD_START), matcher
    )
    n_tokens = np.diff(
        counts_to_offsets(counts[encoded.indices.to_numpy()])[
            counts_to_offsets(n_pretokens)
        ]
    )
    return pa.StructArray.from_arrays(
        [n_pretokens * has_text, n_tokens * has_text], ["n_pretokens", "n_tokens"]
    )


def count_tokens(docs: DataFrame, model: UnigramModel) -> DataFrame:
    """Add ``n_pretokens`` and ``n_tokens``, the length of the most likely segmentation of each full ``text``.

    Texts are split on every space, and each part, even an empty one, becomes a pre-token prefixed with ``WORD_START``.
    Null and empty texts get counts of 0. Every row is counted independently, including duplicates. Existing columns
    with these two names are replaced; others pass through unchanged, nulls included. Empty input produces empty output.
    """
    matcher = PieceMatcher(model)

    @F.arrow_udf("n_pretokens bigint, n_tokens bigint")
    def count_tokens_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _count_batch_tokens(texts[part], matcher)
                for part in slices_by_size(texts, _SLICE_BYTES)
            ]
        )

    return with_struct_fields(docs, count_tokens_udf(sanitized_text()))
