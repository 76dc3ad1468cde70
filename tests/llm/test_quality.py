"""Test text statistics against a Python reference, and robust covariance against known distributions and labels."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest

from tabinsight.llm.quality import assess_quality
from tabinsight.llm.robust_covariance import (
    RobustCovariance,
    chi_square_quantile,
    chi_square_cdf,
)
from tabinsight.sources.tables import create_literal_df
from tests.llm.support import (
    assert_runs_no_python,
    documents,
    prose,
    with_edge_case_rows,
    split_words,
)
from tests.support.compare import as_pandas, assert_rows

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def base_counts(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 2 * n_repeated > len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def table_row(seed):
    return " | ".join(prose(seed).split(" "))


def compute_quality_features(counts):
    ratios = [
        counts[name] / counts.word_chars
        for name in ("n_symbols", "n_upper", "n_non_letters")
    ]
    ratios += [
        counts.n_dup_lines / counts.n_lines,
        counts.n_repeat_words / counts.n_words,
    ]
    return np.column_stack(
        [np.log(counts.word_chars / counts.n_words), *np.arcsin(np.sqrt(ratios))]
    )


def reference_robust_distances(passed_df):
    """Compute robust Mahalanobis distances one group at a time.

    Each fit uses concentration steps, reweighting and shrinkage towards the parent group.
    """
    features = compute_quality_features(passed_df)
    distances = np.zeros(len(passed_df))
    n_chars, n_words, n_lines = passed_df[["word_chars", "n_words", "n_lines"]].median()
    noise = np.diag(
        1
        / np.array(
            [n_chars, 4 * n_chars, 4 * n_chars, 4 * n_words, 4 * n_lines, 4 * n_lines]
        )
    )
    cutoffs = {fraction: chi_square_quantile(fraction, 6) for fraction in (0.5, 0.975)}
    corrections = {
        1: 1,
        **{
            fraction: fraction / chi_square_cdf(cutoff, 8)
            for fraction, cutoff in cutoffs.items()
        },
    }

    def estimate(rows, fraction, weights):
        covariance = np.cov(rows.T, bias=True, aweights=weights)
        return (
            weights.sum(),
            np.average(rows, 0, weights),
            corrections[fraction] * covariance + noise,
        )

    def mahalanobis_sq(rows, fitted):
        return np.einsum(
            "ij,jk,ik->i", rows - fitted[1], np.linalg.inv(fitted[2]), rows - fitted[1]
        )

    def fit_closest_half(rows, scores):
        below = scores < np.median(scores)
        tied = scores == np.median(scores)
        return estimate(
            rows,
            0.5,
            below + tied * (np.ceil(len(rows) / 2) - below.sum()) / max(tied.sum(), 1),
        )

    def run_c_steps(rows, fitted, prev_log_det=np.inf):
        fitted = fit_closest_half(
            rows, np.floor(16 * np.log(mahalanobis_sq(rows, fitted) + 0.01))
        )
        log_det = np.linalg.slogdet(fitted[2])[1]
        return [
            (log_det.round(9), fitted),
            *(
                run_c_steps(rows, fitted, log_det)
                if prev_log_det - log_det > 0.01
                else []
            ),
        ]

    def shrink(child, parent):
        if not child or not parent:
            return child or parent
        n, centre, covariance = child
        return (
            n,
            (n * centre + parent[1]) / (n + 1),
            (n * covariance + 7 * parent[2]) / (n + 7),
        )

    def fit(group, levels, raw_parent=None, parent=None):
        rows = (
            pd.DataFrame(features)
            .join(passed_df[["lang", "source"]])
            .loc[group.index]
            .drop_duplicates()
        )
        rows = rows.iloc[:, :6].to_numpy()
        initial_fits = (
            0,
            np.median(np.rint(rows * 100), axis=0) / 100,
            noise,
        ), estimate(rows, 1, np.ones(len(rows)))
        candidates = [
            step
            for initial_fit in initial_fits
            for step in run_c_steps(rows, initial_fit)
        ]
        _, best_fit = min(candidates, key=lambda step: step[0])
        raw = shrink(
            fit_closest_half(
                rows, mahalanobis_sq(rows, best_fit).astype(np.float32).astype(float)
            ),
            raw_parent,
        )
        is_inlier = mahalanobis_sq(rows, raw) <= cutoffs[0.975]
        reweighted = shrink(
            is_inlier.any() and estimate(rows, 0.975, 1.0 * is_inlier), parent
        )
        distances[group.index] = np.sqrt(
            mahalanobis_sq(features[group.index], reweighted)
        )
        for _, subgroup in group.groupby(levels[0]) if levels else []:
            fit(subgroup, levels[1:], raw, reweighted)

    fit(passed_df, ["lang", "source"])
    return distances


def test_chi_square_quantiles_match_published_values():
    actual = [chi_square_quantile(*args) for args in ((0.95, 1), (0.5, 6), (0.999, 10))]
    assert actual == pytest.approx([3.841, 5.348, 29.588], abs=1e-3)


def test_estimate_is_robust_to_one_third_identical_outliers(spark):
    covariance = np.array([[1.0, 0.9], [0.9, 1.0]])
    inliers = np.random.default_rng(4).multivariate_normal([1, 2], covariance, 2_000)
    # The outliers are multivariate: each coordinate is in the typical range, but the combination is not.
    points = [
        (["mixed"], *point) for point in [*inliers.tolist(), *[[3.0, 0.0]] * 1_000]
    ] + [(["flat"], 5.0, 5.0)] * 9
    estimator = RobustCovariance({"x": 0.1, "y": 0.1})
    df = create_literal_df(spark, points, "strata array<string>, x double, y double")
    fitted = {row.stratum: row for row in estimator.fit(df).collect()}
    fitted_covariance = np.linalg.inv(np.reshape(fitted["mixed"].precision, (2, 2)))
    np.testing.assert_allclose(fitted["mixed"].centre, [1, 2], atol=0.06)
    np.testing.assert_allclose(fitted_covariance, covariance, atol=0.08)
    assert fitted["mixed"].log_det == pytest.approx(
        np.linalg.slogdet(fitted_covariance)[1]
    )
    assert fitted["flat"].precision == pytest.approx([100, 0, 0, 100])


def test_quality_is_assessed_per_language_and_source(spark):
    repeated_span = " ".join(f"w{i}" for i in range(15))
    threshold_text = f"{repeated_span} {prose('between', 30)} {repeated_span}"
    base_rows = with_edge_case_rows(
        [
            *map(prose, range(40)),
            table_row("stray"),
            prose(0).upper(),
            threshold_text,
            "a a a a\n\n \nb\n \nb",
        ]
    )
    tabular_rows = [(100 + i, table_row(i), "en", None) for i in range(35)]
    minority_rows = [
        (200, prose("rare"), "en", "tiny"),
        (201, prose("alone"), None, None),
        (202, prose("prose"), "en", None),
    ]
    rows = [*base_rows, *tabular_rows, *minority_rows]
    quality_df = assess_quality(documents(spark, rows))
    assert_runs_no_python(quality_df)
    assert_rows(
        quality_df.select(BASE_COLUMNS), [base_counts(*row[:2]) for row in rows]
    )
    actual = {row.doc_id: row for row in quality_df.collect()}
    assert not actual[42].base_failed and not any(
        row.kept for row in actual.values() if row.base_failed
    )
    assert {
        doc_id for doc_id, row in actual.items() if not (row.kept or row.base_failed)
    } - {42} == {40, 41, 202}


def test_single_valid_document_has_zero_distance(spark):
    quality_df = assess_quality(documents(spark, [(1, table_row(1)), (2, "short")]))
    assert_rows(
        quality_df.select("doc_id", "kept", "distance"),
        [(1, True, 0.0), (2, False, None)],
    )


def test_rejects_multivariate_outlier_with_in_range_features(spark):
    def make_text(seed, n_tags, n_capitals):
        words = enumerate(prose(seed, 200).lower().split())
        return " ".join(
            "#" * (i < n_tags) + (word.title() if i < n_capitals else word)
            for i, word in words
        )

    texts = [make_text(i, 1 + i % 90, 1 + i % 90) for i in range(180)] + [
        make_text("odd", 75, 4)
    ]
    actual = as_pandas(assess_quality(documents(spark, enumerate(texts))), "doc_id")
    features = compute_quality_features(actual)
    assert (
        (features[:-1].min(axis=0) <= features[-1])
        & (features[-1] <= features[:-1].max(axis=0))
    ).all()
    assert list(actual.kept) == [True] * 180 + [False]


def test_stored_documents_match_in_memory_fit_and_labels(spark, medium_dir):
    docs = pd.read_parquet(f"{medium_dir}/documents.parquet").sort_values("doc_id")
    actual = as_pandas(
        assess_quality(spark.read.parquet(f"{medium_dir}/documents.parquet")), "doc_id"
    )
    assert list(actual[BASE_COLUMNS].itertuples(index=False)) == list(
        map(base_counts, docs.doc_id, docs.text)
    )

    passed_df = actual[~actual.base_failed].merge(docs)
    np.testing.assert_allclose(
        passed_df.distance, reference_robust_distances(passed_df), rtol=1e-6
    )
    labelled_df = passed_df.merge(pd.read_parquet(f"{medium_dir}/labels.parquet"))
    low_quality_pass_rate, high_quality_pass_rate = labelled_df.groupby(
        "quality"
    ).kept.mean()
    assert low_quality_pass_rate < 0.05 and high_quality_pass_rate > 0.99
