"""Quality filtering: apply fixed thresholds, then reject texts that are outliers for their language and source.

Fixed thresholds only suit one language and type of site at a time, so outliers are detected against a multivariate
baseline fitted to each group's typical texts. Everything runs as Spark SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabinsight.llm.corpus import document_key, filter_by_keys
from tabinsight.llm.expressions import WORD, let, text_or_empty
from tabinsight.llm.robust_covariance import RobustCovariance
from tabinsight.operators.lookup import LookupTable
from tabinsight.runtime import checkpoint, repartition_small_input, stored

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WORDS = 3
CONFIDENCE_LEVEL = 0.9999

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_upper",
    "n_non_letters",
)

# Each statistic's formula and inverse sampling variance. The log and arcsine square root transforms make that
# variance independent of the ratio itself. The sampling unit is the word for digits and the line for repeated text.
STATISTICS = {
    "word_length": ("ln(word_chars / n_words)", "word_chars"),
    "symbols": ("asin(sqrt(n_symbols / word_chars))", "4 * word_chars"),
    "capitals": ("asin(sqrt(n_upper / word_chars))", "4 * word_chars"),
    "non_letters": ("asin(sqrt(n_non_letters / word_chars))", "4 * n_words"),
    "repeated_lines": ("asin(sqrt(n_dup_lines / n_lines))", "4 * n_lines"),
    "repeated_words": ("asin(sqrt(n_repeat_words / n_words))", "4 * n_lines"),
}


def text_counts(text: Column) -> Column:
    """Return a struct of ``COUNT_COLUMNS`` for a non-null text. Lines without words are ignored."""

    def build_counts(words: Column, lines: Column) -> Column:
        values = [
            F.size(words),
            F.length(F.array_join(words, "")),
            F.regexp_count(text, F.lit("[#*$%&|<>]")),
            F.size(lines) - F.size(F.array_distinct(lines)),
            _count_repeated_words(words),
            F.size(lines),
            F.regexp_count(text, F.lit(r"\p{Lu}")),
            F.regexp_count(text, F.lit(r"[^\p{L}\s\p{M}]")),
        ]
        return F.struct(
            *[
                value.cast("bigint").alias(name)
                for name, value in zip(COUNT_COLUMNS, values, strict=True)
            ]
        )

    nonblank_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return let(
        F.regexp_extract_all(text, F.lit(WORD), 0),
        lambda words: let(nonblank_lines, lambda lines: build_counts(words, lines)),
    )


def assess_quality(
    documents: DataFrame, confidence_level: float = CONFIDENCE_LEVEL
) -> DataFrame:
    """Return each row's ``key``, ``doc_id``, ``COUNT_COLUMNS``, ``base_failed``, ``distance`` and ``kept``.

    A text fails the base rules if it has fewer than 50 words (including null and empty texts) or if more than half
    of its words are in repeated trigrams. Other texts are kept unless their robust Mahalanobis ``distance`` strictly
    exceeds the ``confidence_level`` quantile for normally distributed data. Each language and source estimate is
    shrunk towards the language estimate, and that towards the corpus estimate. Larger groups get less shrinkage.

    A null language or source is treated as an ordinary value. Texts with identical statistics are deduplicated
    within their group for fitting, so copies cannot skew the baseline, but each still gets an output row. Long texts
    are never truncated. Other columns are ignored, and empty input returns no rows.
    """
    counts_df = repartition_small_input(
        documents.select("doc_id", "text", "lang", "source")
    ).select(
        _key().alias("key"),
        F.array(_stratum(), _stratum("lang"), _stratum("lang", "source")).alias(
            "strata"
        ),
        F.inline_outer(F.array(text_counts(text_or_empty()))),
    )
    failed_expr = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words AS base_failed"
    stat_exprs = [
        f"IF(base_failed, NULL, {formula}) AS {name}"
        for name, (formula, _) in STATISTICS.items()
    ]
    stats_df = (
        stored(counts_df, "text-counts")
        .selectExpr("*", failed_expr)
        .selectExpr("*", *stat_exprs)
    )

    passed_df = stats_df.filter("NOT base_failed")
    estimator = RobustCovariance(_estimate_standard_errors(passed_df))
    estimates = LookupTable(
        estimator.fit(checkpoint(passed_df.select("strata", *STATISTICS).distinct())),
        ["stratum"],
    )

    joined_df = estimates.attach(
        stats_df.withColumn("stratum", F.element_at("strata", -1)), "left"
    )
    is_kept = ~F.col("base_failed") & F.coalesce(
        F.col("squared") <= estimator.cutoff(confidence_level), F.lit(True)
    )
    result_columns = [
        "base_failed",
        F.sqrt("squared").alias("distance"),
        is_kept.alias("kept"),
    ]
    return joined_df.withColumn("squared", estimator.squared_distance()).select(
        "key", "key.doc_id", *COUNT_COLUMNS, *result_columns
    )


def drop_low_quality(
    documents: DataFrame, confidence_level: float = CONFIDENCE_LEVEL
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, with all columns unchanged."""
    rejected_keys = (
        assess_quality(documents, confidence_level)
        .filter("NOT kept")
        .select("key")
        .distinct()
    )
    return filter_by_keys(documents, _key(), rejected_keys, "anti")


def _stratum(*columns: str) -> Column:
    return F.to_json(F.array(*columns).cast("array<string>"))


def _key() -> Column:
    return document_key(_stratum("lang", "source"))


def _estimate_standard_errors(passed_df: DataFrame) -> dict[str, float]:
    """Estimate the standard error of each statistic for a text of the corpus's median size."""
    # The exact median's memory use is bounded: distinct sizes cannot outnumber the characters in the longest text.
    medians = passed_df.agg(
        *[
            F.median(F.expr(inverse_variance))
            for _, inverse_variance in STATISTICS.values()
        ]
    ).first()
    return {name: (median or 1) ** -0.5 for name, median in zip(STATISTICS, medians)}


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams. Sorting the n-grams by hash makes duplicates adjacent."""

    def count_covered_words(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            return ngram.digest.isin(
                F.get(ngrams, index - 1).digest, F.get(ngrams, index + 1).digest
            )

        positions = F.transform(
            F.filter(ngrams, is_duplicate),
            lambda ngram: F.array(*[ngram.at + i for i in range(REPEAT_WORDS)]),
        )
        return F.size(F.array_distinct(F.flatten(positions)))

    def hash_ngram(start: Column) -> Column:
        digest = F.xxhash64(
            *[F.get(words, start + offset) for offset in range(REPEAT_WORDS)]
        )
        return F.struct(digest.alias("digest"), start.alias("at"))

    ngrams = F.sort_array(
        F.transform(F.sequence(F.lit(0), F.size(words) - REPEAT_WORDS), hash_ngram)
    )
    return F.when(
        F.size(words) > REPEAT_WORDS, let(ngrams, count_covered_words)
    ).otherwise(0)
