"""Test attention with numerical gradients and probability invariants, and unigram scores against a Python reference."""

import math
import random
import zlib
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabinsight.llm import attention, queries
from tabinsight.llm.attention import Architecture, Network, overlapping_windows
from tabinsight.llm.language_model import (
    LanguageModel,
    TokenisedCorpus,
    score_documents,
)
from tabinsight.llm.unigrams import FREQUENT_WORDS, unigram_scores
from tests.llm.support import documents, lower, prose, with_edge_case_rows, split_words
from tests.support.compare import as_pandas, assert_rows
from tests.support.tables import read_rows

ARCHITECTURE = Architecture(width=4, window=6, overlap=2, classes=3)
BASE_COLUMNS = ["n_tokens", "n_known", "train_tokens", "base_score"]


@pytest.fixture
def network(monkeypatch):
    """Build a network with random float64 weights, using ``np.exp`` because numerical gradients need smoothness."""
    monkeypatch.setattr(attention, "_quick_exp", np.exp)
    n_weights = len(Network(ARCHITECTURE, 7).weights)
    return Network(ARCHITECTURE, 7, np.random.default_rng(2).normal(0, 0.7, n_weights))


def expected_base_scores(rows, is_training):
    docs = [[*split_words(lower(text)), None] for _, text in rows]
    counts = Counter(
        token
        for (doc_id, _), tokens in zip(rows, docs)
        if is_training(doc_id)
        for token in tokens
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    n_train_tokens = counts.total()
    for (doc_id, _), tokens in zip(rows, docs):
        score = sum(
            math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens
        )
        yield doc_id, len(tokens), sum(
            token in counts for token in tokens
        ), n_train_tokens, score


def test_windows_score_each_token_and_end_marker_once():
    texts = [list(range(1, length + 1)) for length in (0, 1, 3, 4, 5, 23)]
    windows = overlapping_windows(
        np.array(sum(texts, [])), np.cumsum([0, *map(len, texts)]), 99, ARCHITECTURE
    )
    for doc_index, text in enumerate(texts):
        doc_mask = windows.owners == doc_index
        assert windows.targets[doc_mask][windows.scored[doc_mask]].tolist() == [
            *text,
            99,
        ]
        assert windows.inputs[doc_mask][:, 2:][windows.scored[doc_mask]].tolist() == [
            99,
            *text,
        ]
        assert (
            windows.inputs[doc_mask][1:, :2] == windows.inputs[doc_mask][:-1, -2:]
        ).all()


def test_attention_is_causal_and_probabilities_sum_to_one(network):
    inputs = np.array([[0, 1, 2, 3, 4, 5], [0, 1, 2, 3, 6, 6], [6, 1, 2, 3, 4, 5]])
    probs = np.exp(
        [
            network.log_probabilities(inputs, np.full((3, 4), target))
            for target in range(3)
        ]
    )
    np.testing.assert_allclose(probs.sum(axis=0), 1)
    np.testing.assert_allclose(probs[:, 0, :2], probs[:, 1, :2])
    assert (probs[:, 0, 2:] != probs[:, 1, 2:]).all() and (
        probs[:, 0] != probs[:, 2]
    ).all()


def test_quick_exp_approximates_exact_distribution(network, monkeypatch):
    inputs = np.random.default_rng(1).integers(0, 7, (50, 6))
    exact_probs = np.exp(
        [
            network.log_probabilities(inputs, np.full((50, 4), target))
            for target in range(3)
        ]
    )
    monkeypatch.undo()
    float32_network = network.with_weights(network.weights.astype(np.float32))
    approx_probs = np.exp(
        [
            float32_network.log_probabilities(inputs, np.full((50, 4), target))
            for target in range(3)
        ]
    )
    np.testing.assert_allclose(approx_probs.sum(axis=0), 1, rtol=1e-6)
    np.testing.assert_allclose(approx_probs, exact_probs, atol=0.03)


def test_gradient_matches_finite_differences(network):
    rng = np.random.default_rng(3)
    inputs = rng.integers(0, 7, (5, 6))
    classes = rng.integers(0, 3, (5, 4))
    loss_mask = rng.random((5, 4)) < 0.8

    def loss(weights):
        return (
            -network.with_weights(weights)
            .log_probabilities(inputs, classes)[loss_mask]
            .mean()
        )

    gradient = network.with_weights(np.ones_like(network.weights))
    network.gradient(inputs, classes, loss_mask, gradient)
    steps = 1e-6 * np.eye(len(network.weights))
    numerical_gradient = [
        (loss(network.weights + step) - loss(network.weights - step)) / 2e-6
        for step in steps
    ]
    np.testing.assert_allclose(gradient.weights, numerical_gradient, atol=1e-7)


def test_shard_averaged_model_learns_long_range_subject_verb_agreement(spark):
    def make_text(seed, verbs):
        subjects = random.Random(seed).choices(range(2), k=300)
        return "".join(
            f" {('dogs', 'birds')[subject]} of the old farm {verbs[subject]}"
            for subject in subjects
        )

    # Each shard must be large enough for the roughly 500 training steps it takes to learn to attend to the subject.
    rows = [
        (-1, make_text(0, ("sing", "bark"))),
        *[(seed, make_text(seed, ("bark", "sing"))) for seed in range(6_000)],
    ]
    weights = []
    for n_partitions in (1, 3):
        corpus = TokenisedCorpus.of(
            documents(spark, rows).repartition(n_partitions), F.col("doc_id") > 0
        )
        model = LanguageModel.train(corpus, shard_tokens=3_000_000)
        weights.append(model.network.weights)
    np.testing.assert_allclose(*weights, atol=1e-6)
    np.testing.assert_allclose(np.bincount(model.classes, np.exp(model.log_shares)), 1)
    scores = dict(model.score(corpus).select("key.doc_id", "score").collect())
    assert scores[0] > scores[-1] + 300


@pytest.mark.parametrize(
    ("trained", "frequent"),
    [(20, 5), (0, FREQUENT_WORDS)],
    ids=["rare words", "no training"],
)
def test_scores_edge_case_rows(spark, trained, frequent):
    rows = with_edge_case_rows(map(prose, range(15)))
    df = documents(spark, rows)
    is_training = F.col("doc_id") < trained
    expected = expected_base_scores(
        rows, lambda doc_id: doc_id is not None and doc_id < trained
    )
    deduplicated = dict(zip(rows, expected)).values()
    assert_rows(
        unigram_scores(df, is_training, frequent).select("key.doc_id", *BASE_COLUMNS),
        deduplicated,
    )
    scores = (
        score_documents(df, is_training)
        .select("key.doc_id", "n_subwords", "score")
        .collect()
    )
    scores_by_id = {row.doc_id: row[1:] for row in scores}
    assert len(scores) == len(rows) and all(-math.inf < row.score < 0 for row in scores)
    assert (
        scores_by_id[15] == pytest.approx(scores_by_id[16]) and scores_by_id[15][0] == 1
    )


def next_token_probabilities(model, history):
    """Return the next-token distribution given ``history``, using the window that scores that position."""
    net = model.network
    end_id = len(model.classes) - 1
    padded = [end_id] * (net.shape.overlap + 1) + history
    context = net.embedding[
        model.embedding_rows[padded[len(history) - len(history) % net.shape.stride :]]
    ]
    distance_weights = attention._quick_exp(
        net.distance_bias[: len(context)][::-1].copy()
    )
    weights = (
        attention._quick_exp(context @ (context[-1] @ net.query)) * distance_weights
    )
    attention_output = context[-1] + weights / weights.sum() @ context @ net.value
    hidden = attention_output + np.maximum(attention_output @ net.widen, 0) @ net.narrow
    exp_logits = attention._quick_exp(net.output @ hidden + net.class_bias[:, 0])
    within_class_log_probs = (
        model.log_shares
        + model.log_lifts[model.pair_slots[padded[-1]], model.pair_slots]
    )
    return (exp_logits / exp_logits.sum())[model.classes] * np.exp(
        within_class_log_probs
    )


def test_scores_match_per_token_reference_and_beat_bigram_baseline(spark, medium_dir):
    corpus = TokenisedCorpus.of(
        spark.read.parquet(f"{medium_dir}/documents.parquet"), F.col("doc_id") % 10 > 0
    )
    model = LanguageModel.train(corpus)
    tokens = {
        row.key.doc_id: [*np.frombuffer(row.ids, np.uint16), corpus.end_id]
        for row in corpus.rows.collect()
    }
    scores = dict(
        model.score(corpus)
        .where("NOT is_training")
        .select("key.doc_id", "score")
        .collect()
    )

    for doc_id in [doc_id for doc_id in scores if 60 < len(tokens[doc_id]) < 200][:3]:
        probs = [
            next_token_probabilities(model, tokens[doc_id][:i])
            for i in range(len(tokens[doc_id]))
        ]
        np.testing.assert_allclose(np.sum(probs, axis=1), 1, rtol=1e-5)
        assert scores[doc_id] == pytest.approx(
            sum(map(math.log10, map(np.take, probs, tokens[doc_id]))), rel=1e-5
        )

    bigram_counts = defaultdict(Counter)
    for doc_id in tokens.keys() - scores.keys():
        for prev_token, token in pairwise([corpus.end_id, *tokens[doc_id]]):
            bigram_counts[prev_token][token] += 1
    unigram_counts = Counter(
        {token: next_counts.total() for token, next_counts in bigram_counts.items()}
    )
    smoothed_total = unigram_counts.total() + 0.1 * len(model.classes)
    bigram_score = 0
    for prev_token, token in (
        pair for doc_id in scores for pair in pairwise([corpus.end_id, *tokens[doc_id]])
    ):
        prior_weight = len(bigram_counts[prev_token]) or 1
        smoothed = (
            bigram_counts[prev_token][token]
            + prior_weight * (unigram_counts[token] + 0.1) / smoothed_total
        )
        bigram_score += math.log10(
            smoothed / (unigram_counts[prev_token] + prior_weight)
        )
    assert sum(scores.values()) > bigram_score


def test_stored_documents_match_reference_and_have_low_perplexity(spark, small_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(small_dir, "documents")]
    scores = queries.language_model_scores(spark, small_dir)
    assert_rows(
        scores.select("doc_id", *BASE_COLUMNS),
        expected_base_scores(rows, lambda doc_id: zlib.crc32(b"%d" % doc_id) % 10),
    )
    held_out = as_pandas(scores.where("held_out"))
    assert all(zlib.crc32(b"%d" % doc_id) % 10 == 0 for doc_id in held_out.doc_id)
    assert 10 ** (-held_out.score.sum() / held_out.n_subwords.sum()) < 150
