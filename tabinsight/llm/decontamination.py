"""Detect and remove benchmark passages in training text to prevent test-set leakage.

Each worker builds a suffix automaton from the normalised items and streams document words through it, so no text
is shuffled. A benchmark too large for one automaton is sharded. In that case the scan only compares window hashes,
and routes each of the few candidate documents to the tasks that build the automata for its matching shards.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterable, Iterator
from fractions import Fraction
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import StructType

from tabinsight.llm.batches import (
    MEGABYTE,
    WorkerSingleton,
    byte_class,
    split_lowercase_words,
    iter_text_chunks,
    with_columns,
)
from tabinsight.llm.corpus import document_key, apply_text_edits
from tabinsight.llm.expressions import let, replace_spans, text_or_empty
from tabinsight.llm.sieve import attach_sparse
from tabinsight.llm.suffix_automaton import SuffixAutomaton
from tabinsight.llm.window_hashes import WindowHashes
from tabinsight.operators.lookup import LookupTable
from tabinsight.runtime import checkpoint, repartition_small_input, stored

WINDOW_WORDS = 13
MAX_COVERAGE = Fraction(1, 20)
# Benchmark bytes a worker indexes in one automaton and in one set of window hashes, respectively.
SHARD_BYTES = 2 * MEGABYTE
SCREEN_BYTES = 64 * MEGABYTE
# A shard's candidate documents are split into buckets of this much text, each searched by a separate task.
LOT_BYTES = 32 * MEGABYTE

# Word characters are ASCII letters, digits and all non-ASCII characters.
_WORD_CHARACTER = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
_WORD = re.compile(_WORD_CHARACTER + "+")
_WORD_BYTES = byte_class(_WORD_CHARACTER.encode())

_CHUNK_BYTES = 2 * MEGABYTE
_FINDINGS = (
    "n_words bigint, item_ids array<string>, "
    "spans array<struct<first_word: bigint, end_word: bigint, start: bigint, end: bigint>>"
)


def benchmark_overlap(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    max_coverage: Fraction = MAX_COVERAGE,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Compute each document's overlap with ``benchmark(item_id, text)``, ignoring ASCII case and punctuation.

    A word matches if it is part of ``window`` consecutive words shared with an item, or of a full match of a shorter
    item. Each row has ``key``, ``doc_id``, ``n_words``, ``n_hit``, the sorted matching ``item_ids``, the matched
    ``spans`` as word and code point offsets, and ``contaminated``, which is true if coverage reaches ``max_coverage``.

    Null and empty texts have no words or matches, and long texts are searched in full. Items with a null id can match
    but are not listed. Duplicate documents each get a row; duplicate items count once. Other columns are ignored.
    An empty corpus returns no rows, and an empty benchmark produces no matches.
    """
    texts = repartition_small_input(
        documents.select(document_key().alias("key"), "text")
    )
    schema = StructType([texts.schema["key"], *StructType.fromDDL(_FINDINGS)])
    items = checkpoint(
        benchmark.select(
            F.col("item_id").cast("string"), text_or_empty().alias("text")
        ).distinct()
    )
    num_shards = math.ceil(_count_items_and_bytes(items)[1] / shard_bytes)
    build = partial(
        _ItemIndex, window=window, span_type=to_arrow_type(schema["spans"].dataType)
    )
    if num_shards > 1:
        sharded_items = items.withColumn(
            "shard", F.pmod(F.hash("item_id", "text"), F.lit(num_shards))
        )
        matches_df = _search_shards(
            _prefilter_documents(texts, sharded_items, window),
            sharded_items,
            build,
            schema,
        )
    else:
        index = WorkerSingleton(documents.sparkSession, partial(build, items.toArrow()))
        matches_df = texts.mapInArrow(lambda batches: index.get().scan(batches), schema)
    n_hit = F.aggregate(
        "spans",
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span.end_word - span.first_word,
    )
    meets_threshold = (
        F.col("n_hit") * max_coverage.denominator
        >= F.col("n_words") * max_coverage.numerator
    )
    overlap_df = matches_df.withColumns({"doc_id": F.col("key.doc_id"), "n_hit": n_hit})
    return overlap_df.withColumn("contaminated", (F.col("n_hit") > 0) & meets_threshold)


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    max_coverage: Fraction = MAX_COVERAGE,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Drop documents flagged by ``benchmark_overlap`` and remove matches of at least ``window`` words from the rest.

    Other rows pass through unchanged, including null texts and duplicates. All columns are preserved, and ``n_chars``
    is updated to match the text.
    """

    def remove_spans(edit: Column) -> Column:
        return replace_spans(F.col("text"), edit.cuts, lambda _: F.lit(""))

    matches_df = benchmark_overlap(
        documents, benchmark, window, max_coverage, shard_bytes
    ).where("n_hit > 0")
    spans_to_remove = F.filter(
        "spans", lambda span: span.end_word - span.first_word >= window
    ).alias("cuts")
    edits = matches_df.select(
        "key", F.struct("contaminated", spans_to_remove)
    ).distinct()
    return apply_text_edits(
        documents,
        document_key(),
        edits,
        remove_spans,
        stays=lambda edit: ~edit.contaminated,
    )


class _ItemIndex:
    """A suffix automaton over the dictionary-encoded words of one benchmark shard."""

    def __init__(self, items: pa.Table, window: int, span_type: pa.DataType):
        words = split_lowercase_words(
            items["text"].combine_chunks().cast(pa.string()), _WORD_BYTES
        )
        encoded = words.values.dictionary_encode()
        word_ids = encoded.indices.to_numpy().tolist()
        self._item_ids = items["item_id"].to_pylist()
        self._vocabulary = encoded.dictionary
        self._span_type = span_type
        self._automaton = SuffixAutomaton(
            [word_ids[start:stop] for start, stop in pairwise(words.bounds)], window
        )

    def scan(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace each row's ``text`` with its word count, matching item ids and matched spans."""
        for rows, texts in iter_text_chunks(batches, _CHUNK_BYTES):
            words = split_lowercase_words(texts, _WORD_BYTES)
            word_ids = (
                pc.index_in(words.values, self._vocabulary).fill_null(-1).to_numpy()
            )
            overlaps = [
                self._automaton.overlap(word_ids[start:stop].tolist())
                for start, stop in pairwise(words.bounds)
            ]
            item_ids = [
                sorted({self._item_ids[item] for item in overlap.items} - {None})
                for overlap in overlaps
            ]
            spans = [
                _add_char_offsets(overlap.spans, text.as_py()) if overlap.spans else []
                for overlap, text in zip(overlaps, texts)
            ]
            yield with_columns(
                rows,
                n_words=np.diff(words.bounds),
                item_ids=pa.array(item_ids, pa.list_(pa.string())),
                spans=pa.array(spans, self._span_type),
            )


def _prefilter_documents(texts: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """Materialise one row per document and ``scan`` with ``n_words``, plus ``shards`` and ``text`` for candidates."""

    def hash_windows(part: pa.Table) -> WindowHashes:
        chunks = iter_text_chunks(part.to_batches(), _CHUNK_BYTES)
        return WindowHashes(
            (
                (
                    split_lowercase_words(item_texts, _WORD_BYTES),
                    rows["shard"].to_numpy(),
                )
                for rows, item_texts in chunks
            ),
            window,
        )

    def find_candidates(
        hashes: WorkerSingleton[WindowHashes], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for rows, doc_texts in iter_text_chunks(batches, _CHUNK_BYTES):
            words = split_lowercase_words(doc_texts, _WORD_BYTES)
            shards = hashes.get().shards_in(words)
            candidate_texts = pc.if_else(
                pc.greater(pc.list_value_length(shards), 0), doc_texts, None
            )
            yield with_columns(
                rows, text=candidate_texts, n_words=np.diff(words.bounds), shards=shards
            )

    schema = StructType(
        [*texts.schema, *StructType.fromDDL("n_words bigint, shards array<int>")]
    )
    scans = []
    for scan_id, part in enumerate(_iter_item_shards(items, SCREEN_BYTES)):
        hashes = WorkerSingleton(texts.sparkSession, partial(hash_windows, part))
        scans.append(
            texts.mapInArrow(partial(find_candidates, hashes), schema).withColumn(
                "scan", F.lit(scan_id)
            )
        )
    return stored(reduce(DataFrame.union, scans), "screened")


def _search_shards(
    prefiltered_df: DataFrame,
    items: DataFrame,
    build: Callable[[pa.Table], _ItemIndex],
    schema: StructType,
) -> DataFrame:
    """The findings of all shards as if one automaton had made them."""
    arrow_schema = to_arrow_schema(schema)

    def search_shard(candidates: pa.Table, shard: pa.Table) -> pa.Table:
        batches = (
            list(build(shard).scan(candidates.select(["key", "text"]).to_batches()))
            if len(candidates)
            else []
        )
        return (
            pa.Table.from_batches(batches).cast(arrow_schema)
            if batches
            else arrow_schema.empty_table()
        )

    candidates_df = prefiltered_df.select(
        "key", "text", F.explode("shards").alias("shard")
    )
    num_buckets = F.ceil(F.sum(F.octet_length("text")) / LOT_BYTES).alias("lots")
    bucket_counts = LookupTable(
        candidates_df.groupBy("shard").agg(num_buckets), ["shard"]
    )
    salted_df = (
        bucket_counts.attach(candidates_df)
        .withColumn("lot", F.pmod(F.xxhash64("key"), "lots"))
        .dropDuplicates(["key", "shard"])
    )
    replicated_items = bucket_counts.attach(items).selectExpr(
        "item_id", "text", "shard AS own", "explode(sequence(0, lots - 1)) AS copy"
    )
    shard_matches = (
        salted_df.groupBy("shard", "lot")
        .cogroup(replicated_items.groupBy("own", "copy"))
        .applyInArrow(search_shard, schema)
    )
    merged_matches = shard_matches.groupBy("key").agg(
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("item_ids")))).alias(
            "item_ids"
        ),
        let(F.flatten(F.collect_list("spans")), _merge_spans).alias("spans"),
    )
    word_counts = prefiltered_df.where("scan = 0").select("key", "n_words")
    joined_df = attach_sparse(
        LookupTable(merged_matches, ["key"]), word_counts, "left", hot_keys=True
    )
    return joined_df.withColumns(
        {name: F.coalesce(name, F.array()) for name in ("item_ids", "spans")}
    )


def _count_items_and_bytes(items: DataFrame) -> tuple[int, int]:
    """Return the number of items and their total size in bytes."""
    num_items, total_bytes = items.agg(
        F.count("*"), F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))
    ).first()
    return num_items, total_bytes or 0


def _iter_item_shards(items: DataFrame, part_bytes: int) -> Iterator[pa.Table]:
    """Yield hash partitions of the items, checking each one's size before collecting it to the driver.

    Only a single-item partition may exceed ``part_bytes``.
    """
    pending = [(0, 1)]
    while pending:
        remainder, modulus = pending.pop()
        part_df = items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(modulus)) == remainder
        )
        num_items, total_bytes = _count_items_and_bytes(part_df)
        if num_items > 1 and total_bytes > part_bytes:
            num_splits = total_bytes // part_bytes + 1
            pending += [
                (remainder + i * modulus, num_splits * modulus)
                for i in range(num_splits)
            ]
        elif num_items or modulus == 1:
            yield part_df.toArrow()


def _add_char_offsets(
    spans: list[tuple[int, int]], text: str
) -> list[tuple[int, int, int, int]]:
    char_spans = [word.span() for word in _WORD.finditer(text)]
    return [
        (start, end, char_spans[start][0], char_spans[end - 1][1])
        for start, end in spans
    ]


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans.

    Starts and ends are sorted independently, and a new span begins wherever a start exceeds the previous end.
    """

    def merge_intervals(starts: Column, ends: Column) -> Column:
        merged_starts = F.filter(
            starts,
            lambda span, i: F.coalesce(
                span.first_word > F.get(ends, i - 1).end_word, F.lit(True)
            ),
        )
        merged_ends = F.filter(
            ends,
            lambda span, i: F.coalesce(
                span.end_word < F.get(starts, i + 1).first_word, F.lit(True)
            ),
        )
        return F.zip_with(
            merged_starts,
            merged_ends,
            lambda a, b: a.withField("end_word", b.end_word).withField("end", b.end),
        )

    ends = F.sort_array(
        F.transform(spans, lambda span: span.dropFields("first_word", "start"))
    )
    return let(
        F.sort_array(spans), lambda starts: let(ends, partial(merge_intervals, starts))
    )
