"""Test subword IDs against the reference tokenizer, and packing plans against naive best-fit decreasing."""

import zlib
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tabinsight.llm import packing, queries
from tabinsight.llm.batches import MemoizedFunction
from tabinsight.llm.subwords import SubwordEncoder, read_tokenizer
from tests.llm.support import (
    documents,
    prose,
    with_colliding_columns,
    with_edge_case_rows,
)
from tests.support.compare import assert_rows
from tests.support.tables import read_rows

FRAGMENTS = [
    *" \n\t.,!'aZé1\x85\xa0 　\x1c中\U0001f600",
    "'s",
    "'ll",
    "  ",
    ".\n",
    "Øþĭ",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_str(read_tokenizer())


@pytest.fixture(scope="module")
def encoder():
    return SubwordEncoder(read_tokenizer())


def expected_pieces(tokenizer, rows, capacity):
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, (start, end) in enumerate(
            pairwise([0, *sorted(range(len(ids), 0, -capacity))])
        ):
            yield doc_id, piece_index, start, end - start, ids[start:end].tobytes()


def best_fit(lengths, capacity):
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        candidates = [load for load in bin_loads if load + length <= capacity]
        if candidates:
            bin_loads[bin_loads.index(max(candidates))] += length
        else:
            bin_loads.append(length)
    return sorted(bin_loads)


def assert_best_fit(placements, capacity):
    """Assert that ``(sequence, offset, length)`` placements pack as tightly as best-fit decreasing.

    Sequence IDs must be consecutive from 0, with no gaps within a sequence.
    """
    bin_loads = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == bin_loads[sequence_id]
        bin_loads[sequence_id] += length
    assert list(bin_loads) == list(range(len(bin_loads)))
    assert sorted(bin_loads.values()) == best_fit(
        [length for *_, length in placements], capacity
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_fragment_encoding_matches_full_text_tokenisation(tokenizer, encoder, texts):
    ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids[start:stop].tolist() for start, stop in pairwise(offsets)] == expected


def test_memoized_function_returns_correct_values_with_bounded_cache():
    cache_misses = []

    def compute_lengths(keys):
        cache_misses.extend(keys.to_pylist())
        return pa.array([len(key) for key in keys.to_pylist()])

    memoized = MemoizedFunction(compute_lengths, pa.int64(), capacity=4)
    for keys in (["a", "bb", "a"], ["ccc", "dddd", "eeeee", "a"], ["eeeee", "bb"]):
        assert memoized(pa.array(keys)).to_pylist() == list(map(len, keys))
    assert cache_misses == ["a", "bb", "ccc", "dddd", "eeeee", "eeeee"]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20), max_size=120))
def test_histogram_plan_matches_best_fit_decreasing(lengths):
    placements = [
        (
            run.first_sequence + i // run.per_sequence,
            run.first_offset + i % run.per_sequence * run.length,
            run.length,
        )
        for run in packing.plan_slots(Counter(lengths), 20)
        for i in range(run.pieces)
    ]
    assert sorted(length for *_, length in placements) == sorted(lengths)
    assert_best_fit(placements, 20)


def test_plan_size_is_bounded_for_large_corpus():
    histogram = {length: 10**13 // length + length**2 for length in range(1, 2_049)}
    plan = packing.plan_slots(histogram, 2_048)
    assert len(plan) < 20_000 and sum(run.pieces for run in plan) == sum(
        histogram.values()
    )
    with pytest.raises(ValueError, match="1 to 8 tokens"):
        packing.plan_slots({9: 1}, 8)


def test_round_trip_with_edge_case_rows_and_skewed_lengths(
    spark, tokenizer, many_partitions
):
    rows = with_edge_case_rows(
        [prose(seed, seed) for seed in range(60)] + ["Same length"] * 200
    )
    pieces = packing.tokenise_into_pieces(documents(spark, rows), capacity=128)
    extra_cols = (
        with_colliding_columns(spark.range(1)).drop("length", "ids").first().asDict()
    )
    packed = packing.pack(
        pieces.selectExpr(
            "*", *[f"'mine' AS `{name}`" for name in [*extra_cols, "_rank", "offset"]]
        ),
        128,
    )
    assert_rows(packed.select(pieces.columns), expected_pieces(tokenizer, rows, 128))
    placements = sorted(
        packed.select("sequence_id", "offset", "length", "ids").collect()
    )
    assert_best_fit([row[:3] for row in placements], 128)
    sequences = sorted(packing.assemble_sequences(packed).collect())
    assert b"".join(row.ids for row in sequences) == b"".join(
        row.ids for row in placements
    )
    assert all(4 * sum(row.lengths) == len(row.ids) for row in sequences)
    assert sorted(packing.pack_sequences(pieces, 128).collect()) == sequences


def test_stored_documents_match_reference(spark, tokenizer, small_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(small_dir, "documents")]
    actual = queries.packed_pieces(spark, small_dir)
    expected = [
        (*piece[:4], zlib.crc32(piece[4]))
        for piece in expected_pieces(tokenizer, rows, 2_048)
    ]
    assert_rows(actual.drop("sequence_id", "offset"), expected)
    assert_best_fit(actual.select("sequence_id", "offset", "length").collect(), 2_048)
