"""Test Karmarkar-Karp differencing against a reference implementation, and packing round trips on synthetic text."""

import math
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tabinsight.llm.balanced_packing import pack_balanced, plan_windows
from tabinsight.llm.differencing import partition_balanced
from tabinsight.llm.packing import assemble_sequences
from tabinsight.llm.queries import balanced_windows
from tabinsight.llm.subwords import read_tokenizer
from tests.llm.support import documents, prose, with_edge_case_rows
from tests.support.compare import get_physical_plan, collect_sorted_rows


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_str(read_tokenizer())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def reference_partition_totals(numbers, count):
    partitions = [[0] * (count - 1) + [number] for number in numbers]
    while len(partitions) > 1:
        *partitions, second, first = sorted(
            partitions, key=lambda totals: totals[-1] - totals[0]
        )
        partitions.append(sorted(a + b for a, b in zip(first, reversed(second))))
    return partitions[0]


def sum_window_lengths(windows):
    return [sum(segment.length for segment in window) for window in windows]


@pytest.mark.parametrize("count", [1, 2, 3, 7, 25, 60])
def test_differencing_matches_reference_implementation(count):
    numbers = random.Random(count).sample(range(1, 10**12), 60)
    subsets = partition_balanced(numbers, count)
    assert sorted(total for total, _ in subsets) == reference_partition_totals(
        numbers, count
    )
    assert sorted(index for _, members in subsets for index in members) == list(
        range(60)
    )
    assert all(
        total == sum(numbers[index] for index in members) for total, members in subsets
    )


def test_differencing_outperforms_greedy_partitioning():
    assert sorted(total for total, _ in partition_balanced([8, 7, 6, 5, 4], 2)) == [
        14,
        16,
    ]


def test_window_count_increases_when_capacity_is_exceeded():
    assert sorted(
        sum_window_lengths(plan_windows([8, 7, 6, 5, 4], 16, max_padding=1))
    ) == [14, 16]
    assert sorted(
        sum_window_lengths(plan_windows([8, 7, 6, 5, 4], 15, max_padding=1))
    ) == [8, 11, 11]
    assert sum_window_lengths(plan_windows([8, 7, 6, 5, 4], 15, max_padding=0)) == [
        15,
        15,
    ]


@settings(max_examples=500, deadline=None, derandomize=True)
@given(
    st.lists(st.integers(1, 90), max_size=60),
    st.integers(1, 40),
    st.sampled_from([0, 0.01, 0.2, 1]),
)
def test_plan_assigns_each_token_once_within_padding_limit(
    lengths, capacity, max_padding
):
    windows = plan_windows(lengths, capacity, max_padding)
    segments = [segment for window in windows for segment in window]
    tokens = sorted(
        (doc_index, start + i)
        for doc_index, start, length in segments
        for i in range(length)
    )
    assert tokens == [
        (doc_index, i)
        for doc_index, length in enumerate(lengths)
        for i in range(length)
    ]
    assert all(0 < size <= capacity for size in sum_window_lengths(windows)) and all(
        segment.length for segment in segments
    )
    min_windows = math.ceil(sum(lengths) / capacity)
    assert (
        len(windows) == min_windows
        or 1 - sum(lengths) / (len(windows) * capacity) <= max_padding + 1e-12
    )
    extra_splits = len(segments) - sum(
        math.ceil(length / capacity) for length in lengths
    )
    assert extra_splits <= (0 if max_padding == 1 else len(windows))


def test_varied_lengths_need_no_splits_and_equal_lengths_need_little_padding():
    rng = random.Random(0)
    varied_lengths = [
        min(int(rng.lognormvariate(5.5, 1.2)) + 1, 2047) for _ in range(4_000)
    ]
    windows = plan_windows(varied_lengths, 2048)
    assert (
        sum(map(len, windows)) == len(varied_lengths)
        and min(sum_window_lengths(windows)) > 2000
    )
    assert len(plan_windows([1100] * 2_000, 2048)) * 2048 <= 1100 * 2_000 / 0.99


def window_sizes(segments):
    """Return the token count of each window, asserting that its segments are contiguous."""
    windows = defaultdict(list)
    for segment in segments:
        windows[segment.sequence_id].append((segment.offset, segment.length))
    for spans in windows.values():
        offsets, lengths = zip(*sorted(spans))
        assert list(offsets) == list(accumulate(lengths, initial=0))[:-1]
    return [sum(length for _, length in spans) for spans in windows.values()]


def test_edge_case_rows_round_trip_through_packing(spark, ids_of):
    rows = with_edge_case_rows(
        [
            *(prose(i, 5 + i) for i in range(90)),
            *[prose("copy")] * 40,
            "a <|endoftext|> b",
        ]
    )
    packed_df = pack_balanced(
        documents(spark, rows).repartition(3), capacity=256, block_windows=20
    )
    segments = packed_df.collect()
    actual = Counter(
        (segment.doc_id, segment.doc_tokens, segment.start + i, token_id)
        for segment in segments
        for i, token_id in enumerate(np.frombuffer(segment.ids, "<u4").tolist())
    )
    tokenised = [(doc_id, ids_of(text)) for doc_id, text in rows]
    assert actual == Counter(
        (doc_id, len(ids), i, token_id)
        for doc_id, ids in tokenised
        for i, token_id in enumerate(ids)
    )
    sizes = window_sizes(segments)
    assert (
        max(sizes) <= 256
        and len({segment.sequence_id >> 32 for segment in segments}) == 3
    )
    assert sorted(
        len(row.ids) // 4 for row in assemble_sequences(packed_df).collect()
    ) == sorted(sizes)


def test_packing_is_independent_of_row_order_within_partition(spark):
    rows = with_edge_case_rows([prose(i, 30) for i in range(50)]) + [
        (None, None),
        (None, ""),
    ]
    packed_dfs = [
        pack_balanced(documents(spark, ordered_rows).coalesce(1), capacity=128)
        for ordered_rows in (rows, rows[::-1])
    ]
    assert collect_sorted_rows(packed_dfs[0]) == collect_sorted_rows(packed_dfs[1])
    assert "Exchange" not in get_physical_plan(packed_dfs[0])


def test_empty_input_returns_no_windows_and_invalid_capacity_raises(spark):
    assert pack_balanced(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="capacity"):
        pack_balanced(documents(spark, []), capacity=0)


def test_query_packs_each_token_once_with_little_padding(spark, medium_dir, ids_of):
    packed_df = balanced_windows(spark, medium_dir)
    assert {dtype for _, dtype in packed_df.dtypes} == {"bigint"}
    segments = packed_df.collect()
    ids_by_doc = {
        row["doc_id"]: ids_of(row["text"])
        for row in pq.read_table(f"{medium_dir}/documents.parquet").to_pylist()
    }
    next_offsets = defaultdict(int)
    for segment in sorted(segments):
        expected_ids = np.array(
            ids_by_doc[segment.doc_id][segment.start : segment.start + segment.length],
            "<u4",
        )
        assert (segment.start, segment.doc_tokens) == (
            next_offsets[segment.doc_id],
            len(ids_by_doc[segment.doc_id]),
        )
        assert segment.ids_crc32 == zlib.crc32(expected_ids)
        next_offsets[segment.doc_id] += segment.length
    assert next_offsets == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
    sizes = window_sizes(segments)
    assert max(sizes) <= 2048 and sum(sizes) >= 0.99 * 2048 * len(sizes)
