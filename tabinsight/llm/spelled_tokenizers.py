"""A common interface for byte-level and SentencePiece tokenizers that also maps each token id to its bytes."""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import partial
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from tabinsight.functions.matrices import to_list_array
from tabinsight.llm.batches import (
    MemoizedFunction,
    byte_class,
    byte_class_mask,
    from_utf8_buffers,
    to_utf8_buffers,
)
from tabinsight.llm.subwords import BYTE_CHARACTERS, SubwordEncoder

# SentencePiece represents a space with this character.
_SPACE_MARK = "▁"
# The last UTF-8 byte of a space or of the space marker.
_SPACE_END = byte_class(rb"[\x20\x81]")
# Covers whitespace, case, ligatures, accents and control characters, so every normaliser changes some of it.
_PROBE_TEXT = " A  ﬁé\t\n\x01  "


class ByteMappedTokenizer(NamedTuple):
    """A tokenizer with a mapping from token ids to bytes.

    ``encode`` returns the token ids and per-text offsets for texts that start with a space. ``spellings`` holds the
    bytes of each token id.
    """

    encode: Callable[[pa.StringArray], tuple[np.ndarray, np.ndarray]]
    spellings: pa.BinaryArray


def tokenizer_builder(path: str) -> Callable[[], ByteMappedTokenizer]:
    """Read a byte-level ``.json`` file or SentencePiece model and return a factory that tasks can call without the file."""
    return partial(
        byte_level if path.endswith(".json") else sentence_pieces,
        Path(path).read_bytes(),
    )


def byte_level(content: bytes) -> ByteMappedTokenizer:
    """Build a byte-level tokenizer that treats special token strings as ordinary text."""
    definition = json.loads(content)
    if (definition["decoder"] or {}).get("type") != "ByteLevel":
        raise ValueError(
            "Only a byte-level tokenizer file tells the bytes of its tokens."
        )
    added_tokens = [
        token for token in definition["added_tokens"] if not token["special"]
    ]
    char_to_byte = {
        character: byte for byte, character in enumerate(BYTE_CHARACTERS.tolist())
    }
    vocabulary = definition["model"]["vocab"]
    bytes_by_id = {
        token_id: token.translate(char_to_byte).encode("latin-1", "replace")
        for token, token_id in vocabulary.items()
    }
    bytes_by_id.update(
        {token["id"]: token["content"].encode() for token in added_tokens}
    )
    token_bytes = pa.array(
        [bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 1)],
        pa.binary(),
    )
    return ByteMappedTokenizer(
        SubwordEncoder(content.decode(), special_as_text=True).encode, token_bytes
    )


def sentence_pieces(content: bytes) -> ByteMappedTokenizer:
    """Build a tokenizer from a SentencePiece model that adds its own leading space.

    If the model does not normalise text and no piece crosses a word boundary, each distinct word is tokenised only
    once. In either case, the ids match those from tokenising the whole text.
    """
    model = SentencePieceProcessor(model_proto=content)
    pieces = model.id_to_piece(list(range(model.get_piece_size())))
    token_bytes = [
        (
            bytes([int(piece[1:-1], 16)])
            if model.is_byte(token_id)
            else piece.replace(_SPACE_MARK, " ").encode()
        )
        for token_id, piece in enumerate(pieces)
    ]

    def tokenise(texts: pa.StringArray) -> pa.ListArray:
        ids = model.encode(
            [text[1:] for text in texts.to_numpy(zero_copy_only=False)], num_threads=1
        )
        return to_list_array(
            np.fromiter(chain.from_iterable(ids), np.int32),
            np.fromiter(map(len, ids), np.int64),
        )

    def encode_full_texts(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        ids = tokenise(texts)
        return ids.values.to_numpy(), ids.offsets.to_numpy()

    preserves_text = model.normalize(_PROBE_TEXT) == f" {_PROBE_TEXT}".replace(
        " ", _SPACE_MARK
    )
    can_encode_by_word = preserves_text and not any(
        _SPACE_MARK in piece.lstrip(_SPACE_MARK) for piece in pieces
    )
    encode = (
        partial(_encode_words, MemoizedFunction(tokenise, pa.list_(pa.int32())))
        if can_encode_by_word
        else encode_full_texts
    )
    return ByteMappedTokenizer(encode, pa.array(token_bytes, pa.binary()))


def _encode_words(
    memo: MemoizedFunction, texts: pa.StringArray
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = to_utf8_buffers(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (data[1:] == ord(" ")) & ~byte_class_mask(data[:-1], _SPACE_END)
    # Keep a single trailing space with its word, since the model returns no pieces for an empty text.
    is_boundary[offsets - 1] = False
    is_boundary[offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    ids = memo(from_utf8_buffers(data, word_offsets))
    return (
        ids.values.to_numpy(),
        ids.offsets.to_numpy()[np.searchsorted(word_offsets, offsets)],
    )
