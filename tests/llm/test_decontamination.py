"""Test the suffix automaton against brute-force n-gram matching. Benchmark items are synthetic."""

import hashlib
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabinsight.llm import decontamination, queries
from tabinsight.llm.batches import split_lowercase_words
from tabinsight.llm.decontamination import SHARD_BYTES, benchmark_overlap, decontaminate
from tabinsight.llm.suffix_automaton import SuffixAutomaton
from tabinsight.llm.window_hashes import WindowHashes
from tabinsight.sources.tables import create_literal_df
from tests.llm.support import (
    documents,
    lower,
    prose,
    collect_texts,
    with_edge_case_rows,
)
from tests.support.compare import assert_rows
from tests.support.tables import read_rows

QUESTION = (
    "Which of the following is the largest moon of the sixth planet from our sun?"
)
ITEMS = [
    (2, QUESTION),
    (10, f"{QUESTION} Titan or Rhea"),
    (3, "Zwölf Äpfel"),
    (4, "?"),
    (5, None),
    (None, "one"),
]


def normalise_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def find_ngram_matches(words, items, window):
    """Return the matched word positions and the IDs of the matching benchmark items."""
    ngram_index = {}
    for item_id, item in items:
        for start in range(max(len(item) - window + 1, bool(item))):
            ngram_index.setdefault(tuple(item[start : start + window]), set()).add(
                item_id
            )
    positions, matched_ids = set(), set()
    for size in set(map(len, ngram_index)):
        for start in range(len(words) - size + 1):
            if item_ids := ngram_index.get(tuple(words[start : start + size])):
                positions.update(range(start, start + size))
                matched_ids |= item_ids
    return positions, matched_ids


def expected_overlap(rows, items):
    items = [(item_id, normalise_words(text)) for item_id, text in items]
    for doc_id, text in rows:
        words = normalise_words(text)
        positions, matched_ids = find_ngram_matches(words, items, 13)
        contaminated = len(positions) > 0 and 20 * len(positions) >= len(words)
        yield doc_id, len(words), len(positions), sorted(
            map(str, matched_ids - {None})
        ), contaminated


def benchmark(spark, items):
    return create_literal_df(spark, items, "item_id bigint, text string")


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(st.text("abc", max_size=9), max_size=5),
    st.text("abcd", max_size=30),
    st.integers(1, 5),
)
def test_automaton_finds_all_ngrams_and_longest_match(items, text, window):
    actual = SuffixAutomaton(items, window).overlap(text)
    positions, item_ids = find_ngram_matches(text, enumerate(items), window)
    assert [i for start, end in actual.spans for i in range(start, end)] == sorted(
        positions
    ) and actual.items == item_ids
    substrings = [
        text[start:end] for end in range(len(text) + 1) for start in range(end)
    ]
    assert actual.longest == max(
        (len(part) for part in substrings if any(part in item for item in items)),
        default=0,
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.text("abc", max_size=9), max_size=5),
    st.lists(st.text("abcd", max_size=12)),
    st.integers(1, 5),
)
def test_window_hashes_find_matching_shards_per_text(items, texts, window):
    def to_words(sequences):
        return split_lowercase_words(
            pa.array([" ".join(letters) for letters in sequences], pa.string())
        )

    shards = np.arange(len(items), dtype=np.int32) % 3
    hashes = WindowHashes(
        [(to_words(items[:2]), shards[:2]), (to_words(items[2:]), shards[2:])], window
    )
    expected = [
        sorted(find_ngram_matches(text, zip(shards, items), window)[1])
        for text in texts
    ]
    assert hashes.shards_in(to_words(texts)).to_pylist() == expected


@pytest.mark.parametrize(
    ("items", "shard_bytes"),
    [(ITEMS * 2, SHARD_BYTES), (ITEMS, 100), ([], SHARD_BYTES)],
    ids=["one", "shards", "none"],
)
def test_overlap_handles_edge_case_rows_and_items(spark, items, shard_bytes):
    threshold_text = f"{QUESTION} {prose(1, 285)}"
    multi_match_text = f"{QUESTION.upper()}\ntitan, or RHEA; zwölf Äpfel"
    rows = with_edge_case_rows(
        [multi_match_text, threshold_text, f"{threshold_text} more", "ZWÖLF Äpfel"]
    )
    actual = benchmark_overlap(
        documents(spark, rows), benchmark(spark, items), shard_bytes=shard_bytes
    )
    assert_rows(
        actual.select("doc_id", "n_words", "n_hit", "item_ids", "contaminated"),
        expected_overlap(rows, items),
    )


@pytest.mark.parametrize(
    "shard_bytes", [SHARD_BYTES, 100], ids=["one automaton", "screened"]
)
def test_drops_contaminated_documents_and_removes_long_matching_spans(
    spark, monkeypatch, shard_bytes
):
    monkeypatch.setattr(decontamination, "SCREEN_BYTES", 150)
    prefix = f"﻿\U0001f600 {prose(1, 200)} "
    suffix = f" {prose(2, 200)} zwölf Äpfel"
    rows = with_edge_case_rows([prefix + QUESTION + suffix, f"Quiz: {QUESTION}"])
    df = documents(spark, rows)
    expected = [
        (0, f"{prefix}?{suffix}") if row == rows[0] else row
        for row in rows
        if row[1] not in (rows[1][1], "One")
    ]
    clean_df = decontaminate(df, benchmark(spark, ITEMS), shard_bytes=shard_bytes)
    assert collect_texts(clean_df, df) == sorted(expected, key=repr)


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, prose(2))]], ids=["no documents", "clean documents"]
)
def test_rows_are_unchanged_when_prefilter_finds_no_candidates(spark, rows):
    df = documents(spark, rows)
    assert (
        collect_texts(decontaminate(df, benchmark(spark, ITEMS), shard_bytes=150), df)
        == rows
    )


def test_sharded_overlap_scans_once_and_matches_unsharded(
    spark, medium_dir, monkeypatch
):
    monkeypatch.setattr(decontamination, "LOT_BYTES", 5_000)
    docs, items = (
        spark.read.parquet(f"{medium_dir}/{name}.parquet")
        for name in ("documents", "benchmark")
    )
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    actual = benchmark_overlap(
        docs.mapInArrow(count_rows, docs.schema), items, shard_bytes=2_000
    ).orderBy("doc_id")
    assert (
        actual.collect() == benchmark_overlap(docs, items).orderBy("doc_id").collect()
    )
    assert rows_read.value == docs.count()


def test_stored_documents_match_reference(spark, medium_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(medium_dir, "documents")]
    items = [
        (row["item_id"], row["text"]) for row in read_rows(medium_dir, "benchmark")
    ]
    expected = [
        (
            *counts,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            contaminated,
        )
        for *counts, item_ids, contaminated in expected_overlap(rows, items)
    ]
    assert any(row[-1] for row in expected)
    assert_rows(
        queries.benchmark_contamination(spark, medium_dir).drop("spans"), expected
    )
