"""The gap-weighted subsequence kernel (Lodhi et al. 2002) between words, and a linear support vector machine.

Word similarity is based on shared three-character subsequences, which need not be contiguous; each skipped
character multiplies the weight by ``decay``. For example, ``idxiot`` is close to ``idiot`` although they share few
substrings. Subsequences that skip more than ``MAX_GAP`` characters have little weight and are pruned (Seewald and
Kleedorfer 2007), which makes the cost linear in word length.
"""

from __future__ import annotations

from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tabinsight.llm.batches import lengths_to_offsets, segment_positions

DECAY = 0.8
MAX_GAP = 3
# Square the cosine similarity so that many weak matches in a sentence do not add up to a strong one.
DEGREE = 2

_SUBSEQUENCE_OFFSETS = list(combinations(range(1, 3 + MAX_GAP), 2))
_WORD_BITS, _FEATURE_BITS, _GAP_BITS = 11, 51, 2
_BLOCK_WORDS = 2**_WORD_BITS
# Fibonacci hashing: multiplying by 2^64 / golden ratio spreads three code points evenly over the high bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_NEWTON_STEPS = 200


class _SubsequenceVectors(NamedTuple):
    """Sparse unit vectors in coordinate format: a word index, subsequence hash and weight per entry."""

    words: np.ndarray
    features: np.ndarray
    weights: np.ndarray


class LandmarkKernel:
    """Evaluates the kernel between input words and fixed landmark words using an inverted index of subsequences."""

    def __init__(self, landmarks: pa.StringArray, decay: float = DECAY):
        if len(landmarks) > _BLOCK_WORDS:
            raise ValueError(f"At most {_BLOCK_WORDS} landmarks are supported.")
        self.landmarks, self._decay = landmarks, decay
        entries = _vectorise_subsequences(landmarks, decay)
        order = np.argsort(entries.features, kind="stable")
        self._entries = _SubsequenceVectors(*(column[order] for column in entries))
        self._features, self._counts = np.unique(
            self._entries.features, return_counts=True
        )
        self._first = lengths_to_offsets(self._counts)

    def similarities(self, words: pa.StringArray) -> np.ndarray:
        """Return a matrix of similarities in [0, 1], with one row per word and one column per landmark."""
        cosines = np.zeros((len(words), len(self.landmarks)), np.float32)
        for start in range(0, len(words), _BLOCK_WORDS):
            block = cosines[start : start + _BLOCK_WORDS]
            entries = _vectorise_subsequences(
                words[start : start + _BLOCK_WORDS], self._decay
            )
            feature_indices = (
                pc.index_in(entries.features, pa.array(self._features))
                .fill_null(-1)
                .to_numpy()
            )
            matches = np.flatnonzero(feature_indices >= 0)
            counts = self._counts[feature_indices[matches]]
            query_entries = np.repeat(matches, counts)
            landmark_entries = np.repeat(
                self._first[feature_indices[matches]], counts
            ) + segment_positions(counts)
            flat_indices = (
                entries.words[query_entries] * len(self.landmarks)
                + self._entries.words[landmark_entries]
            )
            block.flat = np.bincount(
                flat_indices,
                entries.weights[query_entries]
                * self._entries.weights[landmark_entries],
                block.size,
            )
        return cosines**DEGREE

    def whitening(self) -> np.ndarray:
        """Return the Nystroem matrix, which projects similarities to features whose dot products approximate the kernel."""
        eigenvalues, eigenvectors = np.linalg.eigh(
            self.similarities(self.landmarks).astype(float)
        )
        above_tolerance = eigenvalues > 1e-4
        return eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])


def fit_svm(
    features: np.ndarray, labels: np.ndarray, cost: float
) -> tuple[np.ndarray, float]:
    """Return the weights and intercept that minimise half their squared norm plus ``cost`` times the squared hinge loss.

    ``labels`` are +1 or -1. Uses the finite Newton method (Keerthi and DeCoste 2005), which converges when the set
    of support vectors stops changing.
    """
    signed_features = np.column_stack(
        [features, np.ones(len(features), features.dtype)]
    ) * labels[:, None].astype(features.dtype)

    def objective(weights: np.ndarray, margins: np.ndarray) -> float:
        return weights @ weights / 2 + cost * (np.maximum(1 - margins, 0) ** 2).sum()

    # Only one block of rows at a time is upcast to double precision.
    blocks = np.array_split(
        np.arange(len(signed_features)), len(signed_features) // _BLOCK_WORDS + 1
    )
    weights, margins = np.zeros(signed_features.shape[1]), np.zeros(
        len(signed_features)
    )
    for _ in range(_NEWTON_STEPS):
        hessian = np.eye(len(weights)) / (2 * cost)
        rhs = np.zeros(len(weights))
        for block in blocks:
            support_vectors = signed_features[block[margins[block] < 1]].astype(float)
            hessian += support_vectors.T @ support_vectors
            rhs += support_vectors.sum(axis=0)
        step, previous_loss = np.linalg.solve(hessian, rhs) - weights, objective(
            weights, margins
        )
        margin_step = np.concatenate(
            [signed_features[block] @ step for block in blocks]
        )
        line_search_points = (
            (weights + step / 2**halvings, margins + margin_step / 2**halvings)
            for halvings in range(12)
        )
        weights, margins = min(line_search_points, key=lambda point: objective(*point))
        if previous_loss - objective(weights, margins) <= 1e-9 * previous_loss:
            return weights[:-1], float(weights[-1])
    raise RuntimeError("The support vector machine did not converge.")


def _vectorise_subsequences(words: pa.StringArray, decay: float) -> _SubsequenceVectors:
    """Build a sparse unit vector of gap-weighted subsequences for each word.

    Words are lowercased, stripped of everything but letters, digits and spaces, and padded with start and end markers.
    """
    normalised_words = pc.replace_substring_regex(
        pc.utf8_lower(words), r"[^\pL\pN ]+", ""
    ).to_numpy(zero_copy_only=False)
    code_points = np.frombuffer(
        "".join(f"^{word}$" for word in normalised_words).encode("utf-32-le"), "<u4"
    ).astype(np.uint64)
    word_ids = np.repeat(
        np.arange(len(normalised_words), dtype=np.uint64),
        [len(word) + 2 for word in normalised_words],
    )
    # Pack word id, subsequence hash and gap into one integer, so a single sort groups each word's equal subsequences.
    packed = []
    for middle, last in _SUBSEQUENCE_OFFSETS:
        starts = np.flatnonzero(word_ids[:-last] == word_ids[last:])
        hashes = (
            code_points[starts] << 42
            | code_points[starts + middle] << 21
            | code_points[starts + last]
        ) * _HASH_MULTIPLIER >> 64 - _FEATURE_BITS
        packed.append(
            (word_ids[starts] << _FEATURE_BITS | hashes) << _GAP_BITS | last - 2
        )
    sorted_packed = np.sort(np.concatenate(packed))
    keys = sorted_packed >> _GAP_BITS
    gaps = (sorted_packed & 2**_GAP_BITS - 1).astype(np.intp)
    is_new_key = np.diff(keys, prepend=~np.uint64(0)) != 0
    weights = np.bincount(
        np.cumsum(is_new_key) - 1, (decay ** np.arange(MAX_GAP + 1))[gaps]
    )
    entry_word_ids = (keys[is_new_key] >> _FEATURE_BITS).astype(np.intp)
    norms = np.sqrt(np.bincount(entry_word_ids, weights**2))
    return _SubsequenceVectors(
        entry_word_ids,
        keys[is_new_key] & 2**_FEATURE_BITS - 1,
        weights / norms[entry_word_ids],
    )
