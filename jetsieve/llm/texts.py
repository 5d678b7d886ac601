"""Split and hash Arrow text columns inside tasks. Words are delimited by ASCII whitespace."""

import re
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from jetsieve.llm.arrays import list_sizes, counts_to_offsets, run_offsets

_PIECE_BYTES = 1 << 20
_WHITESPACE = re.compile(rb"[ \t-\r]")


def flatten_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit them. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``data`` at ``offsets`` into a zero-copy Arrow binary array."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def slices_by_size(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield evenly sized slices of whole texts to bound task memory. Each exceeds ``max_bytes`` by at most one text."""
    _, offsets = flatten_text_bytes(texts)
    n_slices = offsets[-1] // max_bytes + 1
    for start, end in pairwise(
        run_offsets(offsets[:-1] * n_slices // (offsets[-1] + 1)).tolist()
    ):
        yield slice(start, end)


def split_words(texts: pa.Array) -> pa.ListArray:
    """Split each text into words, returning null for a text with no words."""
    trimmed = pc.ascii_trim_whitespace(texts)
    return pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the 64-bit hash of each string, hashing each distinct value only once."""
    encoded = strings.cast(pa.large_binary()).dictionary_encode()
    distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh64_intdigest, distinct), np.uint64, len(distinct))[
        encoded.indices.to_numpy()
    ]


def split_at_word_boundaries(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at word boundaries into chunks of up to about 1 MB; return them and each text's chunk offsets."""
    data, offsets = flatten_text_bytes(texts)
    split_points = [0]
    while match := _WHITESPACE.search(data.data, split_points[-1] + _PIECE_BYTES):
        split_points.append(match.start())
    chunk_offsets = np.union1d(offsets, split_points)
    return split_bytes(data, chunk_offsets).view(pa.large_string()), np.searchsorted(
        chunk_offsets, offsets
    )


def map_words(
    texts: pa.Array, func: Callable[[pa.Array], tuple[np.ndarray, ...]]
) -> tuple[np.ndarray, ...]:
    """Apply ``func`` to the flattened words and return its output arrays, followed by each text's word count.

    Texts are split one chunk at a time, so a very long text needs little more memory than the results.
    """
    chunks, text_offsets = split_at_word_boundaries(texts)
    results = []
    n_words = np.zeros(len(chunks), np.int64)
    for part in list(slices_by_size(chunks, _PIECE_BYTES)) or [slice(0)]:
        words = split_words(chunks[part])
        results.append(func(words.flatten()))
        n_words[part] = list_sizes(words)
    return *map(np.concatenate, zip(*results)), np.diff(
        counts_to_offsets(n_words)[text_offsets]
    )


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of all word hashes and each text's word count."""
    return map_words(texts, lambda words: (hash_strings(words),))


def find_word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offset of each word in the output of ``flatten_text_bytes``."""
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    follows_boundary = np.append(True, ~in_word)
    follows_boundary[offsets] = True
    return np.flatnonzero(in_word & follows_boundary[:-1])
