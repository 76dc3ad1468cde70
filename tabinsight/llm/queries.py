"""Queries that run each text operator on a full corpus table with default parameters."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabinsight.functions.matrices import to_matrix
from tabinsight.functions.numeric import literal_doubles
from tabinsight.llm import (
    boilerplate,
    decontamination,
    packing,
    quality,
    simhash,
    token_alignment,
)
from tabinsight.llm.balanced_packing import pack_balanced
from tabinsight.llm.corpus import read_corpus_table
from tabinsight.llm.derivatives import parse_response_column
from tabinsight.llm.identifiers import KINDS
from tabinsight.llm.language_model import score_documents
from tabinsight.llm.sanitisation import sanitise
from tabinsight.llm.toxicity import ToxicityModel
from tabinsight.llm.unigrams import unigram_scores
from tabinsight.llm.whitening import WhiteningModel, is_finite_vector
from tabinsight.runtime import stored

# Scale (steps per unit) and zero point used to quantise embeddings to integers.
GRID_STEPS, GRID_ORIGIN = 64, 1_000_000


def quality_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the base rules and the outlier test."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assessed = quality.assess_quality(_read_documents(spark, data_dir))
    return assessed.select("doc_id", *count_cols, "base_failed", "kept", "distance")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under the attention and unigram models, with a 10% holdout."""
    documents = _read_documents(spark, data_dir)
    is_training = _fold_index(10) != 0
    scores = score_documents(documents, is_training).join(
        unigram_scores(documents, is_training), "key"
    )
    base_cols = ["n_tokens", "n_known", "train_tokens", "base_score"]
    return scores.select(
        "key.doc_id",
        (~F.col("is_training")).alias("held_out"),
        *base_cols,
        "score",
        "n_subwords",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a model trained with a third of the labels held out."""
    documents = _read_documents(spark, data_dir)
    held_out = _fold_index(3) == 1
    model = ToxicityModel.train(
        documents, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    return model.score(documents).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "cue"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans of personal identifiers and sensitive terms in each document, and its sanitised text."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    return sanitise(_read_documents(spark, data_dir)).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in KINDS
        ],
        F.sha2(format_spans(filter_spans(*KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        F.col("text").alias("sanitised_text"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document overlaps the benchmark, and which items it matches."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    overlaps = decontamination.benchmark_overlap(
        _read_documents(spark, data_dir), benchmark
    )
    return overlaps.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        F.array_join(
            F.transform("spans", lambda span: F.concat_ws(":", span.start, span.end)),
            ",",
        ).alias("spans"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the 2,048-token sequences, with a checksum of its token ids."""
    pieces = packing.tokenise_into_pieces(_read_documents(spark, data_dir))
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each packed sequence's token ids, plus the documents and lengths needed for its attention mask."""
    return packing.pack_sequences(
        packing.tokenise_into_pieces(_read_documents(spark, data_dir))
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = simhash.near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines repeated across a source from its documents, and count the lines dropped from each."""
    line_count = F.coalesce(
        F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D][^\n]*")), F.lit(0)
    ).cast("bigint")
    documents = _read_documents(spark, data_dir).select(
        "doc_id", "source", "text", line_count.alias("n_lines")
    )
    return boilerplate.drop_boilerplate(documents, "source").withColumn(
        "n_dropped", F.col("n_lines") - line_count
    )


def page_text_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's visible text, dropping menus, adverts and footers repeated across its host."""
    text = parse_response_column(F.col("html").cast("binary"))["text"].alias("text")
    host = boilerplate.extract_host("url").alias("host")
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", host, text)
    return boilerplate.drop_boilerplate(stored(pages, "page-texts"), "host")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each finite embedding's top 16 whitened components, fitted on the distinct quantised vectors.

    ``deviation`` is the exact squared distance from the mean times ``n`` squared, or null on 64-bit overflow.
    Vectors that are too large to quantise, or whose length differs from the most common one, are dropped.
    """
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    distinct_vectors = stored(
        _quantise_embeddings(embeddings).select("x").distinct(), "distinct-vectors"
    )
    model = WhiteningModel.fit(distinct_vectors, "x")
    valid = _quantise_embeddings(
        embeddings.filter(F.array_size("embedding") == len(model.mean))
    )
    whitened = model.transform(valid, "x").withColumn(
        "deviation", _quantised_deviation(distinct_vectors, model)
    )
    exploded = whitened.select(
        "vec_id", "deviation", F.posexplode_outer("whitened").alias("place", "whitened")
    )
    return exploded.filter(F.isnotnull("place")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.rows).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        F.get(literal_doubles([*model.explained, 0]), F.col("place")).alias(
            "explained"
        ),
        F.lit(model.identity_error(distinct_vectors, "x")).alias("identity_error"),
    )


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and score the links by corpus frequency."""
    aligned = stored(
        token_alignment.align_tokens(_read_documents(spark, data_dir)), "aligned"
    )
    scored = token_alignment.score_links(aligned, token_alignment.link_counts(aligned))
    return scored.select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def vocabulary_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each SentencePiece id in the documents to the byte-level ids it overlaps most often."""
    counts = token_alignment.link_counts(
        token_alignment.align_tokens(_read_documents(spark, data_dir))
    )
    return counts.filter("is_best").select("b_id", "a_id", "links")


def balanced_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's checksum and position in near-equal windows of at most 2,048 tokens."""
    pieces = pack_balanced(_read_documents(spark, data_dir))
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def _quantise_embeddings(embeddings: DataFrame) -> DataFrame:
    """Return ``vec_id`` and the integer vector ``x``, keeping only vectors that doubles can represent exactly."""
    max_abs = F.greatest(F.array_max("embedding"), -F.array_min("embedding"))
    x = F.transform(
        "embedding",
        lambda value: F.floor(value.cast("double") * GRID_STEPS) + GRID_ORIGIN,
    )
    return embeddings.filter(
        is_finite_vector("embedding") & (max_abs < 2**52 / GRID_STEPS)
    ).select("vec_id", x.alias("x"))


def _quantised_deviation(distinct_vectors: DataFrame, model: WhiteningModel) -> Column:
    """Sum ``(n * x - S) ** 2`` over all dimensions, where ``S`` is the sum of the ``n`` distinct vectors."""
    mean, n = model.mean, model.rows
    entries = distinct_vectors.filter(F.array_size("x") == len(mean)).select(
        F.posexplode("x").alias("place", "entry")
    )
    totals = (
        entries.groupBy("place")
        .agg(F.sum(F.col("entry").cast("decimal(18, 0)")))
        .collect()
    )
    sums = np.array(
        [int(total) % 2**64 for _, total in sorted(totals)], np.uint64
    ).view(np.int64)

    @F.arrow_udf("bigint")
    def deviation(vectors: pa.Array) -> pa.Array:
        # Integer wraparound is harmless if the final result fits in int64. A float estimate detects when it does not.
        x = to_matrix(vectors)
        exact = ((n * x - sums) ** 2).sum(axis=1)
        approx = ((n * (x - mean)) ** 2).sum(axis=1)
        return pa.array(exact, mask=(exact < 0) | (approx > 1.5 * 2**63))

    return deviation("x")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _fold_index(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds
