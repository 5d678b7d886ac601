"""Batch encoding with a byte-level BPE tokenizer. Words are deduplicated so that each is tokenized only once."""

import json
from collections.abc import Callable
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from jetsieve.llm.arrays import counts_to_offsets
from jetsieve.llm.texts import split_bytes, slices_by_size, flatten_text_bytes

TOKEN_TYPE = np.dtype("<u4")

_SLICE_BYTES = 1 << 20
_WORDS_PER_CALL = 128


def _word_start_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 byte offsets where a space or line feed follows a known non-whitespace character.

    The byte-level pre-tokenizer always splits there, so the two sides can be encoded independently. Non-ASCII
    whitespace has the lead byte C2, E1, E2 or E3, so offsets after any character with such a lead byte are excluded.
    """
    starts = np.zeros(len(data) + 1, bool)
    starts[1:-1] = ((data[1:] == 0x20) | (data[1:] == 0x0A)) & (data[:-1] > 0x20)
    starts[2:-1] &= data[:-2] != 0xC2
    starts[3:-1] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    return starts


def _build_byte_decoder() -> dict[str, int]:
    """Map vocabulary characters to bytes. Printable bytes represent themselves; the rest are numbered from U+0100."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    remapped = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {
        chr(256 + i): byte for i, byte in enumerate(remapped)
    }


def encode_by_words(
    texts: pa.Array,
    word_start_fn: Callable[[np.ndarray], np.ndarray],
    encode_words: Callable[[pa.Array], pa.Array],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of all texts and their offsets, encoding each distinct word only once."""
    chunks, first_word_indices = [], []
    for row_slice in slices_by_size(texts, _SLICE_BYTES):
        data, text_offsets = flatten_text_bytes(texts[row_slice])
        is_boundary = word_start_fn(data)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks.append(split_bytes(data, boundaries).cast(pa.binary()))
        first_word_indices.append(np.searchsorted(boundaries, text_offsets))
    words = pa.chunked_array(chunks, pa.binary()).dictionary_encode().combine_chunks()
    encoded = encode_words(words.dictionary)
    remaining = words.indices
    ids = [np.empty(0, np.uint8)]
    sizes = [np.empty(0, np.int64)]
    for first_word_idx in first_word_indices:
        id_bytes, word_offsets = flatten_text_bytes(
            encoded.take(remaining[: first_word_idx[-1]])
        )
        remaining = remaining[first_word_idx[-1] :]
        ids.append(id_bytes)
        sizes.append(np.diff(word_offsets[first_word_idx]))
    return (
        np.concatenate(ids).view(TOKEN_TYPE),
        counts_to_offsets(np.concatenate(sizes)) // TOKEN_TYPE.itemsize,
    )


class ByteBpe:
    """Wraps a ``tokenizers`` file that uses the GPT-2 split pattern. It is read on construction and shipped with tasks.

    If ``plain_specials`` is set, special token strings in a text are encoded as ordinary text.
    """

    def __init__(self, path: str, plain_specials: bool = False):
        self._plain_specials = plain_specials
        self._definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
            "use_regex", True
        )
        consumes_whitespace = any(
            token["lstrip"] or token["rstrip"] or " " in token["content"]
            for token in added_tokens
        )
        if (
            not is_byte_level
            or pre_tokenizer["add_prefix_space"]
            or config["normalizer"]
            or consumes_whitespace
        ):
            raise ValueError(
                f"{path} is not a byte-level tokenizer that encodes texts unchanged"
            )
        sizes = {
            token_id: len(token) for token, token_id in config["model"]["vocab"].items()
        }
        sizes |= {token["id"]: len(token["content"].encode()) for token in added_tokens}
        self._token_sizes = np.zeros(max(sizes) + 1, np.int32)
        self._token_sizes[list(sizes)] = list(sizes.values())

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = self._plain_specials
        return tokenizer

    def token_bytes(self) -> list[bytes]:
        """Return the bytes of each token, indexed by token id."""
        config = json.loads(self._definition)
        byte_decoder = _build_byte_decoder()
        id_to_token = {
            token_id: token for token, token_id in config["model"]["vocab"].items()
        }
        added_tokens = {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        return [
            added_tokens.get(i) or bytes(map(byte_decoder.get, id_to_token.get(i, "")))
            for i in range(len(self._token_sizes))
        ]

    def _encode_distinct(self, words: pa.Array) -> pa.Array:
        """Return each word's ids packed as bytes. Words are concatenated where safe, then split again by byte length."""
        data, offsets = flatten_text_bytes(words)
        is_break = ~_word_start_mask(data)[offsets]
        is_break[::_WORDS_PER_CALL] = True
        runs = split_bytes(data, offsets[is_break]).cast(pa.large_string()).to_pylist()
        encodings = (
            self._tokenizer.encode_batch_fast([run], add_special_tokens=False)[0]
            for run in runs
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), TOKEN_TYPE
        )
        return split_bytes(
            ids, np.searchsorted(counts_to_offsets(self._token_sizes[ids]), offsets)
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and their offsets. No special tokens are added."""
        return encode_by_words(texts, _word_start_mask, self._encode_distinct)
