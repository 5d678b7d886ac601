"""Batch text encoding with a SentencePiece tokenizer, encoding each distinct word only once."""

from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from jetsieve.llm.arrays import counts_to_offsets
from jetsieve.llm.byte_bpe import TOKEN_TYPE, encode_by_words
from jetsieve.llm.texts import split_bytes

_SPACE_MARKER = "▁"
_WORDS_PER_CALL = 512


def _word_start_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 byte offsets where a run of spaces starts. No piece crosses these boundaries."""
    is_start = np.zeros(len(data) + 1, bool)
    is_start[1:-1] = (data[1:] == 0x20) & (data[:-1] != 0x20)
    return is_start


class PieceBpe:
    """A SentencePiece model whose pieces never span words. The file is read on construction and serialized with tasks.

    The model prepends a space to every text. An existing leading space is treated as that prefix.
    """

    def __init__(self, path: str):
        self._definition = Path(path).read_bytes()
        if any(b" " in token.lstrip(b" ") for token in self.token_bytes()):
            raise ValueError(f"{path} has pieces that span several words")

    def token_bytes(self) -> list[bytes]:
        """Return the bytes of each token, indexed by token id."""
        model = SentencePieceProcessor(model_proto=self._definition)
        return [
            (
                bytes.fromhex(piece[3:-1])
                if model.is_byte(token_id)
                else piece.replace(_SPACE_MARKER, " ").encode()
            )
            for token_id, piece in enumerate(model.id_to_piece(list(range(len(model)))))
        ]

    @cached_property
    def _model(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._definition)

    def _encode_distinct(self, words: pa.Array) -> pa.Array:
        ids = [np.empty(0, TOKEN_TYPE)]
        lengths = []
        space_ids = [self._model.piece_to_id(_SPACE_MARKER)]
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = [
                word.removeprefix(b" ")
                for word in words.slice(start, _WORDS_PER_CALL).to_numpy(False)
            ]
            encoded = [
                word_ids or space_ids
                for word_ids in self._model.encode(batch, num_threads=1)
            ]
            ids.append(np.fromiter(chain.from_iterable(encoded), TOKEN_TYPE))
            lengths.extend(map(len, encoded))
        return split_bytes(np.concatenate(ids), counts_to_offsets(lengths))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets. No special tokens are added."""
        return encode_by_words(texts, _word_start_mask, self._encode_distinct)
