"""A prefilter for the benchmark shards a text may overlap. Uses 12 bytes per window and has no false negatives."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash

from tabinsight.functions.matrices import to_list_array
from tabinsight.llm.batches import Words, segment_positions

# Must be odd so that multiplication is invertible modulo 2**64 and loses no hash bits.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class WindowHashes:
    """A sorted index from window hashes to benchmark shards, grouped by window length.

    A window is ``window`` consecutive words of an item, or the whole item if it is shorter. Each chunk contains a
    batch of items and their shard IDs.
    """

    def __init__(self, chunks: Iterable[tuple[Words, np.ndarray]], window: int):
        pairs_by_length = defaultdict(list)
        for items, shards in chunks:
            word_counts = np.diff(items.bounds)
            item_lengths = np.repeat(word_counts, word_counts)
            word_shards = np.repeat(shards, word_counts)
            window_lengths = np.minimum(item_lengths, window)
            window_lengths[
                segment_positions(word_counts) + window_lengths > item_lengths
            ] = 0
            for length, hashes in _rolling_hashes(items, window):
                if (starts := np.flatnonzero(window_lengths == length)).size:
                    pairs_by_length[length].append(
                        (hashes[starts], word_shards[starts])
                    )
        self._by_length = {
            length: _distinct_pairs(pairs) for length, pairs in pairs_by_length.items()
        }

    def shards_in(self, texts: Words) -> pa.ListArray:
        """Return candidate shards for each text: all that share a window with it, plus possible false positives."""
        text_indices = texts.owners
        matches = [(text_indices[:0], np.zeros(0, np.int32))]
        for length, hashes in _rolling_hashes(texts, max(self._by_length, default=0)):
            if length in self._by_length:
                known_hashes, shards = self._by_length[length]
                # Search in sorted order for better CPU cache locality on the large array.
                order = np.argsort(hashes)
                starts = order[
                    known_hashes.take(
                        np.searchsorted(known_hashes, hashes[order]), mode="clip"
                    )
                    == hashes[order]
                ]
                starts = starts[
                    text_indices[starts] == text_indices[starts + length - 1]
                ]
                left, right = (
                    np.searchsorted(known_hashes, hashes[starts], side)
                    for side in ("left", "right")
                )
                match_indices = np.repeat(left, right - left) + segment_positions(
                    right - left
                )
                matches.append(
                    (
                        np.repeat(text_indices[starts], right - left),
                        shards[match_indices],
                    )
                )
        candidate_texts, shards = _distinct_pairs(matches)
        return to_list_array(
            shards, np.bincount(candidate_texts, minlength=len(texts.bounds) - 1)
        )


def _distinct_pairs(
    chunks: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    keys, values = map(np.concatenate, zip(*chunks))
    order = np.lexsort((values, keys))
    keys = keys[order]
    values = values[order]
    is_first = np.ones(len(order), bool)
    is_first[1:] = (keys[1:] != keys[:-1]) | (values[1:] != values[:-1])
    return keys[is_first], values[is_first]


def _rolling_hashes(words: Words, max_length: int) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each length from 1 to ``max_length`` with the window hash at every offset. Windows may span texts."""
    encoded = words.values.cast(pa.binary()).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = word_hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, vocabulary), np.uint64
    )[encoded.indices.to_numpy()]
    for length in range(1, max_length + 1):
        yield length, hashes
        hashes = hashes[:-1] * _MULTIPLIER + word_hashes[length:]
