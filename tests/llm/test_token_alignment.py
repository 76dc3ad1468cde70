"""Tests for token alignment against a reference that tokenises full texts and compares byte ranges (synthetic data)."""

import hashlib
import os
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tabinsight.llm import token_alignment
from tabinsight.llm.anchored_windows import WindowAligner
from tabinsight.llm.queries import tokenizer_alignment, vocabulary_mapping
from tabinsight.llm.spelled_tokenizers import tokenizer_builder
from tabinsight.llm.token_alignment import (
    align_tokens,
    link_counts,
    score_links,
    token_groups,
)
from tabinsight.runtime import stored
from tests.llm.support import documents, prose, with_edge_case_rows
from tests.support.compare import assert_rows, get_physical_plan

A_FILE = "byte_bpe_50k.json"
B_FILE = "piece_bpe_32k.model"
COLUMNS = [
    "doc_id",
    "n_a",
    "n_b",
    "n_groups",
    "n_links",
    "n_best",
    "count_sum",
    "groups_sha256",
]
EDGE_CASE_TEXTS = [
    " ",
    "  two  spaces   ",
    "end ",
    "a▁b",
    "<|endoftext|> <s></s><unk> <0x41>",
    "x;\r\n y",
    "日本語 🙂🙂",
]
FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\r",
    "\t",
    ".",
    "'s",
    "the",
    "ing",
    "É",
    "7",
    "▁",
    " ",
    "ā",
    "語",
    "🙂",
    "<s>",
    "\0",
]


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def plain_tokenizers():
    a = Tokenizer.from_file(tokenizer_path(A_FILE))
    a.encode_special_tokens = True
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    remapped = {
        chr(256 + i): byte
        for i, byte in enumerate(sorted(set(range(256)) - set(printable)))
    }
    return (
        a,
        {**{chr(byte): byte for byte in printable}, **remapped},
        SentencePieceProcessor(model_file=tokenizer_path(B_FILE)),
    )


def brute_force_alignment(text):
    """Return the aligned token groups and linked token ID pairs for one text."""
    a, char_to_byte, b = plain_tokenizers()
    if not text:
        return [], []
    a_ids = a.encode(f" {text}", add_special_tokens=False).ids
    b_ids = b.encode(text)
    a_bytes = [
        bytes(char_to_byte[char] for char in a.id_to_token(token_id))
        for token_id in a_ids
    ]
    b_bytes = [
        (
            bytes.fromhex(piece[3:5])
            if b.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )
        for token_id, piece in zip(b_ids, b.id_to_piece(b_ids))
    ]
    if not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
        return [], []
    byte_to_token = [
        [i for i, token in enumerate(side) for _ in token]
        for side in (a_bytes, b_bytes)
    ]
    a_ends, b_ends = (
        {end: i for i, end in enumerate(accumulate(map(len, side)), 1)}
        for side in (a_bytes, b_bytes)
    )
    boundaries = [
        (0, 0),
        *[(a_ends[end], b_ends[end]) for end in a_ends if end in b_ends],
    ]
    groups = [
        (a_ids[i:j], b_ids[k:m]) for (i, k), (j, m) in zip(boundaries, boundaries[1:])
    ]
    return groups, [(a_ids[i], b_ids[k]) for i, k in dict.fromkeys(zip(*byte_to_token))]


def brute_force_report(rows):
    """Return the expected report rows and the most frequent pairs for each B token, with their counts."""
    aligned = [(doc_id, *brute_force_alignment(text)) for doc_id, text in rows]
    counts = Counter(link for _, _, links in aligned for link in links)
    max_counts = defaultdict(int)
    for (_, b), count in counts.items():
        max_counts[b] = max(max_counts[b], count)
    report = []
    for doc_id, groups, links in aligned:
        serialised = ";".join(
            "|".join(",".join(map(str, side)) for side in group) for group in groups
        )
        sizes = [sum(len(group[side]) for group in groups) for side in (0, 1)]
        scores = sum(counts[link] == max_counts[link[1]] for link in links), sum(
            counts[link] for link in links
        )
        digest = hashlib.sha256(serialised.encode()).hexdigest() if groups else ""
        report.append((doc_id, *sizes, len(groups), len(links), *scores, digest))
    return report, [
        (b, a, count) for (a, b), count in counts.items() if count == max_counts[b]
    ]


@cache
def aligner():
    return WindowAligner(
        *(tokenizer_builder(tokenizer_path(name))() for name in (A_FILE, B_FILE))
    )


@settings(max_examples=400, deadline=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join) | st.text(),
        min_size=1,
        max_size=4,
    )
)
def test_windowed_alignment_matches_full_text_alignment(texts):
    actual = aligner().align(pa.array(texts))
    expected = [brute_force_alignment(text)[1] for text in texts]
    assert list(zip(*actual.linked_ids())) == [
        link for links in expected for link in links
    ]
    assert actual.steps.lengths.tolist() == [len(links) for links in expected]


def test_each_distinct_window_is_aligned_once():
    batch_sizes = []

    class CountingAligner(WindowAligner):
        def _align_windows(self, keys):
            batch_sizes.append(len(keys))
            return super()._align_windows(keys)

    counting_aligner = CountingAligner(
        *(tokenizer_builder(tokenizer_path(name))() for name in (A_FILE, B_FILE))
    )
    counting_aligner.align(
        pa.array(["unbelievable tokenisers unbelievable", "tokenisers"])
    )
    counting_aligner.align(pa.array(["tokenisers disagree"]))
    assert batch_sizes == [2, 1]


@pytest.fixture(params=["broadcast", "shuffle"])
def either_scoring(request, monkeypatch):
    if request.param == "shuffle":
        request.getfixturevalue("without_broadcasts")
        monkeypatch.setattr(token_alignment, "BROADCAST_PAIRS", -1)


def build_report(df, reference_df=None):
    aligned_df = stored(align_tokens(df), "aligned")
    counts = link_counts(
        aligned_df if reference_df is None else align_tokens(reference_df)
    )
    return score_links(aligned_df, counts).select(*COLUMNS)


def test_edge_case_rows_match_brute_force(spark, either_scoring, monkeypatch):
    for name in ("_TEXT_BYTES", "_LINKS_AT_ONCE", "_HELD_PAIRS"):
        monkeypatch.setattr(token_alignment, name, 700)
    rows = with_edge_case_rows(
        [*map(prose, range(20)), *EDGE_CASE_TEXTS, *[prose("copy")] * 15]
    )
    assert_rows(
        build_report(documents(spark, rows).repartition(3)), brute_force_report(rows)[0]
    )
    assert_rows(build_report(documents(spark, [])), [])


def test_pairs_missing_from_reference_corpus_score_zero(spark, either_scoring):
    report_df = build_report(
        documents(spark, [(1, "the cat the dog"), (2, "fish")]),
        documents(spark, [(1, "the the the dog")]),
    )
    assert_rows(
        report_df.select("doc_id", "n_links", "n_best", "count_sum"),
        [(1, 4, 3, 7), (2, 1, 0, 0)],
    )


def test_token_groups_cover_same_bytes_in_either_tokenizer_order(spark):
    rows = list(enumerate([prose(1), None, *EDGE_CASE_TEXTS]))
    expected = [
        (doc_id, i, *group)
        for doc_id, text in rows
        for i, group in enumerate(brute_force_alignment(text)[0])
    ]
    df = documents(spark, rows).coalesce(2)
    assert_rows(token_groups(align_tokens(df)), expected)
    swapped_df = token_groups(
        align_tokens(df, tokenizer_path(B_FILE), tokenizer_path(A_FILE))
    )
    assert_rows(swapped_df.select("doc_id", "group_no", "b_ids", "a_ids"), expected)


def test_invalid_utf8_produces_no_tokens(spark):
    df = spark.range(1).select(
        F.col("id").alias("doc_id"), F.lit(b"caf\xe9").cast("string").alias("text")
    )
    assert_rows(build_report(df), [(0, 0, 0, 0, 0, 0, 0, "")])


def test_queries_match_brute_force_without_shuffling_token_ids(spark, small_dir):
    table = pq.read_table(f"{small_dir}/documents.parquet")
    expected, best_pairs = brute_force_report(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist())
    )
    df = tokenizer_alignment(spark, small_dir)
    assert df.dtypes == [
        *[(name, "bigint") for name in COLUMNS[:-1]],
        ("groups_sha256", "string"),
    ]
    assert "Exchange" not in get_physical_plan(df)
    assert_rows(df, expected)
    assert_rows(vocabulary_mapping(spark, small_dir), best_pairs)
