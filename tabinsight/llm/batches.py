"""Executor-side text utilities: size-bounded chunking, vectorised word splitting and caching across tasks."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import Generic, NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import SparkSession

T = TypeVar("T")

MEGABYTE = 2**20


def byte_class(pattern: bytes) -> np.ndarray:
    """Return a boolean lookup table marking which of the 256 byte values match the pattern."""
    return np.array(
        [re.fullmatch(pattern, bytes([byte])) is not None for byte in range(256)]
    )


def byte_class_mask(data: np.ndarray, lookup: np.ndarray) -> np.ndarray:
    """Compute ``lookup[data]`` without NumPy converting each byte to an eight-byte index."""
    return np.frombuffer(data.tobytes().translate(lookup.tobytes()), bool)


NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")


class Words(NamedTuple):
    """A flat array of words from several texts. The words of text ``i`` are ``values[bounds[i]:bounds[i + 1]]``."""

    values: pa.StringArray
    bounds: np.ndarray

    @property
    def owners(self) -> np.ndarray:
        """The index of each word's source text."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_positions(lengths: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each element within its segment."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch],
    chunk_bytes: int,
    column: str = "text",
    kind: pa.DataType = pa.string(),
) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Yield (other columns, texts) chunks with about ``chunk_bytes`` of text each. Null texts become empty."""
    for batch in batches:
        texts = pc.fill_null(batch[column].cast(kind), "")
        byte_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
        chunk_starts = np.flatnonzero(np.diff(byte_offsets // chunk_bytes, prepend=-1))
        for start, stop in pairwise([*chunk_starts, len(texts)]):
            yield batch.drop_columns([column])[start:stop], texts[start:stop]


def with_columns(
    record_batch: pa.RecordBatch, **columns: pa.Array | np.ndarray
) -> pa.RecordBatch:
    """Return the batch with the given columns appended."""
    return pa.record_batch(
        {**dict(zip(record_batch.schema.names, record_batch.columns)), **columns}
    )


def to_utf8_buffers(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the UTF-8 bytes and the offsets of each text within it."""
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32, len(texts) + 1, 4 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_buffers(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.StringArray:
    """Build a string array from UTF-8 bytes and offsets. Inverse of ``to_utf8_buffers``."""
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Encode segments of a numeric array as raw bytes, which Spark transfers much faster than arrays."""
    offsets_buffer = pa.py_buffer((offsets * values.itemsize).astype(np.int32))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(values)]
    )


def split_lowercase_words(
    texts: pa.StringArray, word_bytes: np.ndarray = NOT_SPACE
) -> Words:
    """Split each text into maximal runs of ``word_bytes``, lowercasing ASCII letters only."""
    data, offsets = to_utf8_buffers(texts)
    in_word = byte_class_mask(data, word_bytes)
    continues_word = np.concatenate([[False], in_word[:-1] & in_word[1:], [False]])[
        : len(data) + 1
    ]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:])
    word_data = data.tobytes().translate(
        bytes(range(256)).lower(), delete=bytes(np.flatnonzero(~word_bytes).tolist())
    )
    return Words(
        from_utf8_buffers(word_data, lengths_to_offsets(ends - starts + 1)),
        np.searchsorted(starts, offsets),
    )


class MemoizedFunction:
    """Cache the results of an expensive string function for each distinct input.

    When the cache exceeds ``capacity``, only the oldest ``capacity // 2`` entries are retained, because frequent
    strings tend to appear early.
    """

    _STEP = 4096

    def __init__(
        self,
        compute: Callable[[pa.Array], pa.Array],
        kind: pa.DataType,
        capacity: int = 800_000,
        key_type: pa.DataType = pa.string(),
    ):
        self._compute, self._capacity = compute, capacity
        self._keys = pa.array([], key_type)
        self._values = pa.array([], kind)

    def __call__(self, keys: pa.Array) -> pa.Array:
        encoded = keys.dictionary_encode()
        # Build the hash table on the input keys and probe it with the cached keys, as the input side is much smaller.
        input_indices = (
            pc.index_in(self._keys, encoded.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(encoded.dictionary), -1, np.int32)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        new_keys = encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._keys) + np.arange(len(new_keys))
        new_values = [
            self._compute(new_keys[i : i + self._STEP])
            for i in range(0, len(new_keys), self._STEP)
        ]
        all_keys = pa.concat_arrays([self._keys, new_keys])
        all_values = pa.concat_arrays([self._values, *new_values])
        cache_size = (
            len(all_keys) if len(all_keys) <= self._capacity else self._capacity // 2
        )
        self._keys, self._values = all_keys[:cache_size], all_values[:cache_size]
        return all_values.take(cache_indices).take(encoded.indices)


class WorkerSingleton(Generic[T]):
    """A value initialised lazily once per Python worker and reused by later tasks of the same job.

    The factory is broadcast together with its code, so executors do not need this package installed.
    """

    def __init__(self, spark: SparkSession, build: Callable[[], T]):
        self._slot = spark.sparkContext.broadcast({"build": cloudpickle.dumps(build)})

    def get(self) -> T:
        """Return this worker's instance, building it on first use."""
        cache = self._slot.value
        if "value" not in cache:
            cache["value"] = cloudpickle.loads(cache["build"])()
        return cache["value"]
