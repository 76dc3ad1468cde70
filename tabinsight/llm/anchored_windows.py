"""Align two tokenisations of the same texts inside a task, one window at a time.

An anchor is a byte offset where both tokenizers start a token with a space, so it is a shared token boundary. Anchors
split a text into windows of about one word. A window's alignment depends only on its token ids, so it is computed
once per distinct pair of id tuples and cached.

An alignment is a sequence of steps, one per pair of overlapping tokens, in text order. Each step records which of its
two tokens end there. A step where both end closes a group of tokens that decode to the same bytes.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tabinsight.llm.batches import (
    MemoizedFunction,
    to_binary_array,
    lengths_to_offsets,
    to_utf8_buffers,
)
from tabinsight.llm.spelled_tokenizers import ByteMappedTokenizer

A_ENDS, B_ENDS, BOTH_END = 1, 2, 3

# Flags the second tokenizer's ids in a window's cache key.
_B_FLAG = np.uint32(2**31)
_WINDOW_CACHE_SIZE = 400_000


class RaggedArray(NamedTuple):
    """Values for several texts in one flat array. Text ``i`` maps to ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    def as_integers(self, count: int) -> RaggedArray:
        """Reinterpret the bytes as ``count`` fixed-width little-endian integers."""
        width = len(self.values) // count if count else 1
        return RaggedArray(self.values.view(f"<u{width}"), self.bounds // width)

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds).astype(np.int64)

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum ``weights`` per text, given one weight for each element of ``values``."""
        return np.diff(lengths_to_offsets(weights)[self.bounds])


class Alignments(NamedTuple):
    """Token ids from both tokenizers for a batch of texts, with their alignment steps."""

    a_ids: RaggedArray
    b_ids: RaggedArray
    steps: RaggedArray

    @classmethod
    def of(cls, rows: pa.RecordBatch) -> Alignments:
        """Deserialise alignments from a record batch with one binary column per field."""
        a, b, steps = (
            RaggedArray(*to_utf8_buffers(rows[name].cast(pa.binary())))
            for name in cls._fields
        )
        a_count, b_count = (
            np.count_nonzero(steps.values != other_flag)
            for other_flag in (B_ENDS, A_ENDS)
        )
        return cls(a.as_integers(a_count), b.as_integers(b_count), steps)

    def linked_ids(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each tokenizer's token id at every alignment step."""
        a_ends, b_ends = self._ends()
        return tuple(
            ids.values[np.cumsum(ends, dtype=np.int32) - ends]
            for ids, ends in ((self.a_ids, a_ends), (self.b_ids, b_ends))
        )

    def group_bounds(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the group start offsets into ``a_ids`` and ``b_ids``, each followed by the last group's end."""
        is_group_end = self.steps.values == BOTH_END
        return tuple(
            np.append(0, np.flatnonzero(is_group_end[ends]) + 1)
            for ends in self._ends()
        )

    def _ends(self) -> tuple[np.ndarray, np.ndarray]:
        return self.steps.values != B_ENDS, self.steps.values != A_ENDS


class WindowAligner:
    """Tokenises texts with two tokenizers and aligns the results, caching the alignment of each window."""

    def __init__(self, a: ByteMappedTokenizer, b: ByteMappedTokenizer):
        self._tokenizers = a, b
        self._sizes = [
            pc.binary_length(tokenizer.spellings).to_numpy() for tokenizer in (a, b)
        ]
        self._spaced = [
            pc.starts_with(tokenizer.spellings, " ").to_numpy(zero_copy_only=False)
            for tokenizer in (a, b)
        ]
        self._known = MemoizedFunction(
            self._align_windows, pa.binary(), _WINDOW_CACHE_SIZE, pa.binary()
        )

    def align(self, texts: pa.StringArray) -> Alignments:
        """Prepend a space to each text and align its two tokenisations.

        A text yields no tokens if it is empty or does not round-trip through both tokenizers.
        """
        a, b = self._tokenise(texts)
        a_anchors, b_anchors = self._anchors(a, b)
        keys = interleave_segments(
            a.values.astype(np.uint32), a_anchors, b.values | _B_FLAG, b_anchors
        )
        steps, bounds = to_utf8_buffers(
            self._known(to_binary_array(keys, a_anchors + b_anchors))
        )
        return Alignments(
            a, b, RaggedArray(steps, bounds[np.searchsorted(a_anchors, a.bounds)])
        )

    def _tokenise(self, texts: pa.StringArray) -> list[RaggedArray]:
        prefixed_texts = pc.binary_join_element_wise("", texts, " ")
        is_valid = pc.binary_length(texts).to_numpy() > 0
        encodings = [
            RaggedArray(*tokenizer.encode(prefixed_texts))
            for tokenizer in self._tokenizers
        ]
        for tokenizer, (ids, bounds) in zip(self._tokenizers, encodings):
            data, starts = to_utf8_buffers(tokenizer.spellings.take(ids))
            round_trips = pc.equal(
                to_binary_array(data, starts[bounds]), prefixed_texts.cast(pa.binary())
            )
            is_valid &= round_trips.to_numpy(zero_copy_only=False)
        dtypes = [
            "<u2" if len(token_sizes) <= 2**16 else "<u4" for token_sizes in self._sizes
        ]
        return [
            RaggedArray(
                encoding.values[np.repeat(is_valid, encoding.lengths)].astype(dtype),
                lengths_to_offsets(encoding.lengths * is_valid),
            )
            for encoding, dtype in zip(encodings, dtypes)
        ]

    def _anchors(self, *encodings: RaggedArray) -> list[np.ndarray]:
        """For each encoding, return the indices of the tokens that start a window, followed by the token count."""
        candidates = []
        for encoding, token_sizes, starts_with_space in zip(
            encodings, self._sizes, self._spaced
        ):
            token_indices = np.append(
                np.flatnonzero(starts_with_space.take(encoding.values)),
                len(encoding.values),
            )
            candidates.append(
                (
                    token_indices,
                    lengths_to_offsets(token_sizes.take(encoding.values))[
                        token_indices
                    ],
                )
            )
        boundary_counts = np.zeros(candidates[0][1][-1] + 1, np.uint8)
        for _, offsets in candidates:
            boundary_counts[offsets] += 1
        return [
            token_indices[boundary_counts[offsets] == len(encodings)]
            for token_indices, offsets in candidates
        ]

    def _align_windows(self, keys: pa.BinaryArray) -> pa.BinaryArray:
        data, starts = to_utf8_buffers(keys)
        ids = data.view(np.uint32)
        bounds = starts // _B_FLAG.itemsize
        is_a = ids < _B_FLAG
        a_ends = lengths_to_offsets(self._sizes[0][ids[is_a]])
        b_ends = lengths_to_offsets(self._sizes[1][ids[~is_a] ^ _B_FLAG])
        end_flags = np.zeros(a_ends[-1] + 1, np.uint8)
        end_flags[a_ends[1:]] = A_ENDS
        end_flags[b_ends[1:]] |= B_ENDS
        offsets = np.flatnonzero(end_flags)
        return to_binary_array(
            end_flags[offsets],
            np.searchsorted(offsets, a_ends[lengths_to_offsets(is_a)[bounds]], "right"),
        )


def interleave_segments(
    a: np.ndarray, a_bounds: np.ndarray, b: np.ndarray, b_bounds: np.ndarray
) -> np.ndarray:
    """Interleave the segments of ``a`` and ``b``, starting with the first segment of ``a``."""
    lengths = np.column_stack([np.diff(a_bounds), np.diff(b_bounds)]).ravel()
    is_a = np.repeat(np.tile([True, False], len(a_bounds) - 1), lengths)
    merged = np.empty(len(is_a), a.dtype)
    merged[np.flatnonzero(is_a)], merged[np.flatnonzero(~is_a)] = a, b
    return merged
