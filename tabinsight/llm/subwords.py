"""Subword encoding with a ``tokenizers`` file, cached so that each distinct word is tokenised only once."""

from __future__ import annotations

import os
import re
from functools import partial
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from tabinsight.functions.matrices import to_list_array
from tabinsight.llm.batches import (
    MEGABYTE,
    MemoizedFunction,
    WorkerSingleton,
    lengths_to_offsets,
    byte_class,
    byte_class_mask,
    from_utf8_buffers,
    to_utf8_buffers,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
CHUNK_BYTES = 6 * MEGABYTE

_LETTER = byte_class(rb"[A-Za-z]")
_WORD_END = byte_class(rb"[.,;:!?\n]")
# Bytes that cannot start a whitespace character. Non-ASCII whitespace starts with C2, E1, E2 or E3.
_VISIBLE = byte_class(rb"[\x21-\x7E\xC3-\xE0\xE4-\xF4]")
_PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ɏ]+$"
# Byte-level tokenizers map printable bytes to their Latin-1 characters and the rest to code points from U+0100.
_PRINTABLE = byte_class(rb"[\x21-\x7E\xA1-\xAC\xAE-\xFF]")
BYTE_CHARACTERS = np.where(
    _PRINTABLE, np.arange(256), 255 + np.cumsum(~_PRINTABLE)
).astype("<u2")


def read_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer file, defaulting to the byte-level tokenizer in the ``TOKENIZER_DIR`` directory."""
    return Path(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    ).read_text(encoding="utf-8")


class SubwordEncoder:
    """A caching encoder that returns exactly the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    A byte-level tokenizer never merges across the space before a word, from a letter into punctuation, or from a
    single line break into the next line. Texts are split at these boundaries and the fragments looked up in a cache.
    Other tokenizers receive the full texts. With ``special_as_text``, special token strings are treated as plain text.
    """

    def __init__(self, definition: str, special_as_text: bool = False):
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = special_as_text
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        can_cache_fragments = _splits_at_words(self._tokenizer)
        self._memo = (
            MemoizedFunction(self._tokenise_fragments, pa.list_(pa.int32()))
            if can_cache_fragments
            else None
        )
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.bincount(
            list(vocabulary.values()), list(map(len, vocabulary))
        ).astype(np.int64)

    @classmethod
    def per_worker(
        cls, spark: SparkSession, definition: str
    ) -> WorkerSingleton[SubwordEncoder]:
        """Return a per-worker encoder that tasks can use without access to the tokenizer file."""
        return WorkerSingleton(spark, partial(cls, definition))

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids for all texts and the offsets of each text within it."""
        if self._memo is None:
            ids = self._tokenise(texts)
            return ids.values.to_numpy(), ids.offsets.to_numpy()
        data, offsets = to_utf8_buffers(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_visible = byte_class_mask(data, _VISIBLE)
        is_boundary[:-2] = (data[:-1] == ord(" ")) & is_visible[1:]
        is_boundary[1:-1] |= byte_class_mask(data[:-1], _LETTER) & byte_class_mask(
            data[1:], _WORD_END
        )
        is_boundary[2:-1] |= (
            (data[:-2] == ord(".")) & (data[1:-1] == ord("\n")) & is_visible[2:]
        )
        is_boundary[offsets] = True
        fragment_offsets = np.flatnonzero(is_boundary)
        ids = self._memo(from_utf8_buffers(data, fragment_offsets))
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(fragment_offsets, offsets)],
        )

    def _tokenise(self, texts: pa.StringArray) -> pa.ListArray:
        text_list = texts.to_numpy(zero_copy_only=False).tolist()
        ids = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                text_list, add_special_tokens=False
            )
        ]
        return to_list_array(
            np.fromiter(chain.from_iterable(ids), np.int32),
            np.fromiter(map(len, ids), np.int64),
        )

    def _tokenise_fragments(self, fragments: pa.StringArray) -> pa.ListArray:
        """Tokenise fragments. Plain words skip pre-tokenisation and go straight to the model, in a third of the time."""
        is_plain = pc.match_substring_regex(fragments, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        data, offsets = to_utf8_buffers(fragments.filter(is_plain))
        byte_level_text = BYTE_CHARACTERS.take(data).tobytes().decode("utf-16-le")
        words = (
            byte_level_text[start:stop] for start, stop in pairwise(offsets.tolist())
        )
        ids = np.array(
            [
                token.id
                for tokens in map(self._tokenizer.model.tokenize, words)
                for token in tokens
            ],
            np.int32,
        )
        token_counts = np.diff(
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )
        id_arrays = [
            to_list_array(ids, token_counts),
            self._tokenise(fragments.filter(~is_plain)),
        ]
        return pa.concat_arrays(id_arrays).take(
            np.argsort(np.argsort(~is_plain, kind="stable"))
        )


def _splits_at_words(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
        and all(re.fullmatch(r"<[\w|/]+>", token.content) for token in added_tokens)
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
    )
