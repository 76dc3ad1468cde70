"""Tests for the string kernel against its definition and for the toxicity classifier on held-out rows.

The toxic sentences are synthetic test data.
"""

import random
import re
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabinsight.llm import queries
from tabinsight.llm.string_kernel import DECAY, DEGREE, MAX_GAP, LandmarkKernel, fit_svm
from tabinsight.llm.toxicity import Sentences, ToxicityModel
from tabinsight.sources.tables import create_literal_df
from tests.llm.support import documents, prose, with_edge_case_rows
from tests.support import brute_force
from tests.support.compare import as_pandas

INSULTS = ["blockhead", "nitwitted", "scoundrel"]
OBFUSCATED_INSULTS = [
    "blockhxead",
    "nitwittted",
    "scoun*drel",
    "b.l.o.c.k.h.e.a.d",
    "s c o u n d r e l",
    "NITWITTED!!!",
    "scoundrl",
    "block head",
    "sco und rel",
    "nitxwitqted",
]


def subsequence_kernel(first, second):
    def extract_features(word):
        features, padded = Counter(), f"^{word}$"
        for indices in combinations(range(len(padded)), 3):
            if (gap := indices[-1] - indices[0] - 2) <= MAX_GAP:
                features[tuple(padded[i] for i in indices)] += DECAY**gap
        return features

    def dot(a, b):
        return sum(weight * b[feature] for feature, weight in a.items())

    a = extract_features(first)
    b = extract_features(second)
    return (dot(a, b) / np.sqrt(dot(a, a) * dot(b, b))) ** DEGREE if a and b else 0.0


def make_sentence_with(seed, word):
    words = prose(seed, 9).replace(".", "").split()
    words.insert(random.Random(seed).randrange(9), word)
    return " ".join(words) + "."


def labels(spark, rows):
    return create_literal_df(spark, rows, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    sentences = [
        (i, make_sentence_with(i, INSULTS[i % 3] if i < 90 else "friend"))
        for i in range(300)
    ]
    label_rows = [
        *[(i, int(i < 90)) for i in range(300)],
        (0, 0),
        (299, None),
        (None, 1),
        (999, 1),
    ]
    return ToxicityModel.train(
        documents(spark, [*sentences, (298, None)]),
        labels(spark, label_rows),
        texts_per_class=150,
    )


@settings(deadline=None, database=None)
@given(*[st.lists(st.text("abé", max_size=9), min_size=1, max_size=4)] * 2)
def test_kernel_matches_sum_over_subsequences(words, landmarks):
    expected = [
        [subsequence_kernel(word, landmark) for landmark in landmarks] for word in words
    ]
    np.testing.assert_allclose(
        LandmarkKernel(pa.array(landmarks)).similarities(pa.array(words)),
        expected,
        atol=1e-6,
    )


def test_landmark_features_reproduce_kernel_values_at_landmarks():
    kernel = LandmarkKernel(pa.array([*INSULTS, "block", "block"]))
    word_sims, gram = (
        kernel.similarities(words)
        for words in (pa.array(OBFUSCATED_INSULTS), kernel.landmarks)
    )
    np.testing.assert_allclose(
        word_sims @ kernel.whitening() @ (gram @ kernel.whitening()).T,
        word_sims,
        atol=1e-5,
    )


def test_svm_converges_to_optimum():
    rng = np.random.default_rng(5)
    points = rng.normal(size=(300, 4))
    signs = np.where(points[:, 0] + rng.normal(size=300) > 0.5, 1, -1)
    weights, intercept = fit_svm(points, signs, 2.0)
    dual_coefs = 4.0 * signs * np.maximum(1 - signs * (points @ weights + intercept), 0)
    np.testing.assert_allclose(
        [*weights, intercept], [*dual_coefs @ points, dual_coefs.sum()], atol=1e-6
    )


def test_sentence_splitting_caps_length_without_dropping_words():
    long_sentence = " ".join(f"w{i}" for i in range(30))
    split = Sentences.of(
        pa.array(["Hi there, hi. You f o o l!", "", "x" * 100, long_sentence])
    )
    words = [
        set(split.vocabulary.take(split.members[a:b]).to_pylist())
        for a, b in pairwise(split.member_bounds)
    ]
    assert list(split.text_bounds) == [0, 2, 2, 3, 6] and list(map(len, words[3:])) == [
        12,
        12,
        6,
    ]
    assert words[:3] == [{"hi", "there"}, {"you", "fool"}, {"x" * 48, "xxxx"}]


def test_detects_obfuscated_insults_in_long_text(spark, model):
    texts = [
        f"{prose(word, 3_000)}. {make_sentence_with(word, word)}"
        for word in [*INSULTS, *OBFUSCATED_INSULTS, "blackboard", "scout"]
    ]
    actual = as_pandas(model.score(documents(spark, enumerate(texts))), "doc_id")
    assert (
        list(actual.predicted) == [1] * (len(texts) - 2) + [0, 0]
        and list(actual.cue[:3]) == INSULTS
    )


def test_scores_match_per_word_kernel_reference(spark, model):
    svm = model.machine
    landmarks = svm.kernel.landmarks.to_pylist()

    def matches_cue(token):
        candidates = (
            cue for cue in svm.cues if (cue[:2], cue[-2:]) == (token[:2], token[-2:])
        )
        return any(
            len(token) - len(cue) <= MAX_GAP and re.fullmatch(".?".join(cue), token)
            for cue in candidates
        )

    def compute_margin(words):
        spans = [
            words[start:end] for start, end in combinations(range(len(words) + 1), 2)
        ]
        terms = {
            " ".join(span)
            for span in spans
            if len(span) == 1 or matches_cue("".join(span))
        }
        kernel_sums = [
            sum(subsequence_kernel(term, landmark) for term in terms)
            for landmark in landmarks
        ]
        return np.dot(kernel_sums, svm.weights) + svm.intercept

    texts = [
        "my friend my friend. you block head",
        "the scoun. drel here",
        "nit wit ted. a scout",
        "baceki lomu",
    ]
    max_margins = np.array(
        [
            max(compute_margin(sentence.split()) for sentence in text.split("."))
            for text in texts
        ]
    )
    actual = as_pandas(model.score(documents(spark, enumerate(texts))), "doc_id")
    np.testing.assert_allclose(
        actual.score,
        1 / (1 + np.exp(-model.slope * max_margins - model.shift)),
        rtol=1e-3,
    )


def test_scores_are_independent_of_batching(spark, model):
    texts = ["ba\v" * 15 + "blockhead", "x" * 100, "scoun", "drel"]
    batch_scores = model.score(documents(spark, enumerate(texts)).coalesce(1)).collect()
    assert batch_scores == [
        model.score(documents(spark, [row])).first() for row in enumerate(texts)
    ]


def test_edge_case_rows_score_as_non_toxic(spark, model):
    rows = with_edge_case_rows(map(prose, range(3)))
    actual = as_pandas(model.score(documents(spark, rows)))
    assert (
        len(actual) == len(rows)
        and actual.score.between(0, 0.5).all()
        and actual.cue.isna().sum() == 3
    )


def test_single_class_training_predicts_smoothed_prior(spark):
    df = documents(spark, [(1, "a"), (2, "b")])
    scores = (
        ToxicityModel.train(df, labels(spark, [(1, 0), (2, 0)])).score(df).collect()
    )
    assert [row.score for row in scores] == pytest.approx([0.25, 0.25])


def test_auc_and_accuracy_on_held_out_documents(spark, medium_dir):
    actual = as_pandas(queries.toxicity_scores(spark, medium_dir))
    holdout = actual[actual.held_out].merge(
        pd.read_parquet(f"{medium_dir}/labels.parquet")
    )
    assert list(actual.predicted) == list(actual.score >= 0.7)
    assert (
        brute_force.roc_auc(holdout.toxic, holdout.score) > 0.9
        and (holdout.predicted == holdout.toxic).mean() > 0.9
    )
