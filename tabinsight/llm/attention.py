"""A small causal self-attention network in NumPy, with manual backpropagation.

A single head attends over a window's embeddings with a relative position bias, and its output is added to the
current token's embedding. With one head, the key and query projections can be fused into one matrix, as can the
value and output projections. A residual feed-forward layer follows. The network predicts the *class* of the next
token; see ``language_model`` for the rationale.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tabinsight.functions.draws import SEED
from tabinsight.llm.batches import lengths_to_offsets, segment_positions

# Logits are clipped to this range, so a float32 softmax is stable without subtracting the maximum.
_LOGIT_RANGE = 30.0
# A float32 stores 23 fraction bits below its exponent, which has a bias of 127.
_FRACTION_BITS, _EXPONENT_BIAS = 23, 127


@dataclass(frozen=True)
class Architecture:
    """Network dimensions. Consecutive windows share ``overlap`` tokens, which the later one uses only as context."""

    width: int = 16
    window: int = 32
    overlap: int = 8
    classes: int = 32
    inner: int = 16

    def __post_init__(self) -> None:
        if self.width % 2 or not 0 <= self.overlap < self.window:
            raise ValueError(
                "The width must be even, and the overlap shorter than the window."
            )

    @property
    def stride(self) -> int:
        """The number of tokens scored per window."""
        return self.window - self.overlap


class Windows(NamedTuple):
    """Input tokens, target tokens, loss mask (``scored``) and source text index (``owners``) for each window."""

    inputs: np.ndarray
    targets: np.ndarray
    scored: np.ndarray
    owners: np.ndarray


def overlapping_windows(
    ids: np.ndarray, bounds: np.ndarray, eos_id: int, architecture: Architecture
) -> Windows:
    """Build sliding windows that score each text's tokens and EOS exactly once. Texts are left-padded with EOS."""
    lengths = np.diff(bounds)
    window_counts = lengths // architecture.stride + 1
    padded_offsets = lengths_to_offsets(
        architecture.overlap + 1 + window_counts * architecture.stride
    )
    padded = np.full(padded_offsets[-1], eos_id, ids.dtype)
    for offset, start, stop in zip(
        padded_offsets + architecture.overlap + 1, bounds, bounds[1:]
    ):
        padded[offset : offset + stop - start] = ids[start:stop]
    text_indices = np.repeat(np.arange(len(lengths)), window_counts)
    window_starts = segment_positions(window_counts) * architecture.stride
    tokens = np.lib.stride_tricks.sliding_window_view(padded, architecture.window + 1)[
        padded_offsets[text_indices] + window_starts
    ]
    loss_mask = (
        np.arange(architecture.stride)
        <= (lengths[text_indices] - window_starts)[:, None]
    )
    return Windows(
        tokens[:, :-1], tokens[:, architecture.overlap + 1 :], loss_mask, text_indices
    )


class _ForwardPass(NamedTuple):
    embedded: np.ndarray
    own: np.ndarray
    queries: np.ndarray
    attention: np.ndarray
    mixed: np.ndarray
    attended: np.ndarray
    inner: np.ndarray
    hidden: np.ndarray
    odds: np.ndarray


class Network:
    """Model weights, stored as named views of one flat vector that is easy to update, average and serialise."""

    def __init__(
        self,
        architecture: Architecture,
        vocab_size: int,
        weights: np.ndarray | None = None,
    ):
        projection_shape = (architecture.width, architecture.width)
        head_shapes = [
            (architecture.classes, architecture.width),
            (architecture.classes, 1),
        ]
        ffn_shapes = [
            (architecture.width, architecture.inner),
            (architecture.inner, architecture.width),
        ]
        param_shapes = [
            (vocab_size, architecture.width),
            projection_shape,
            projection_shape,
            (architecture.window,),
            *ffn_shapes,
            *head_shapes,
        ]
        bounds = lengths_to_offsets([math.prod(shape) for shape in param_shapes])
        self.shape, self.tokens = architecture, vocab_size
        self.weights = np.zeros(bounds[-1], np.float32) if weights is None else weights
        views = [
            self.weights[start:stop].reshape(shape)
            for shape, start, stop in zip(param_shapes, bounds, bounds[1:])
        ]
        self.embedding, self.query, self.value, self.distance_bias = views[:4]
        self.widen, self.narrow, self.output, self.class_bias = views[4:]
        distances = np.arange(architecture.overlap, architecture.window)[
            :, None
        ] - np.arange(architecture.window)
        self._visible = distances >= 0
        self._distances = np.maximum(distances, 0)

    def __reduce__(self):
        return Network, (self.shape, self.tokens, self.weights)

    @classmethod
    def untrained(
        cls, architecture: Architecture, vocab_size: int, class_priors: np.ndarray
    ) -> Network:
        """Initialise small seeded random weights, with biases that predict the class priors and favour near tokens."""
        network = cls(architecture, vocab_size)
        network.weights[:] = np.random.default_rng(SEED).normal(
            0, 0.1, len(network.weights)
        )
        network.class_bias[:, 0] = np.log(class_priors)
        network.distance_bias[:] = -np.log1p(np.arange(architecture.window))
        return network

    def with_weights(self, weights: np.ndarray) -> Network:
        """Return a network with the same architecture and the given weights."""
        return Network(self.shape, self.tokens, weights)

    def log_probabilities(self, inputs: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each target class for a batch of windows."""
        exp_logits = self._forward(inputs).odds
        return np.log(
            exp_logits.take(_flat_indices(classes)) / exp_logits.sum(axis=0)
        ).reshape(classes.shape)

    def gradient(
        self,
        inputs: np.ndarray,
        classes: np.ndarray,
        loss_mask: np.ndarray,
        grads: Network,
    ) -> None:
        """Overwrite ``grads`` with the gradient of the mean log loss over the positions selected by ``loss_mask``."""
        (
            embedded,
            query_inputs,
            queries,
            attention,
            context,
            attended,
            ffn_hidden,
            hidden,
            d_logits,
        ) = self._forward(inputs)
        loss_weights = (loss_mask.ravel() / loss_mask.sum()).astype(hidden.dtype)
        d_logits *= loss_weights / d_logits.sum(axis=0)
        d_logits.ravel()[_flat_indices(classes)] -= loss_weights
        grads.output[:], grads.class_bias[:, 0] = d_logits @ hidden, _row_sums(d_logits)

        d_hidden = d_logits.T @ self.output
        grads.narrow[:] = ffn_hidden.T @ d_hidden
        d_ffn_hidden = d_hidden @ self.narrow.T
        d_ffn_hidden *= ffn_hidden > 0
        grads.widen[:] = attended.T @ d_ffn_hidden
        d_hidden += d_ffn_hidden @ self.widen.T

        grads.value[:] = context.T @ d_hidden
        d_context = (d_hidden @ self.value.T).reshape(queries.shape)
        d_scores = d_context @ embedded.mT
        d_scores -= np.einsum("wqk,wqk->wq", d_scores, attention)[..., None]
        d_scores *= attention
        grads.distance_bias[:] = np.bincount(
            self._distances.ravel(), d_scores.sum(axis=0).ravel()
        )

        d_queries = (d_scores @ embedded).reshape(query_inputs.shape)
        grads.query[:] = query_inputs.T @ d_queries
        d_hidden += d_queries @ self.query.T
        d_embedded = attention.mT @ d_context
        d_embedded += d_scores.mT @ queries
        d_embedded[:, self.shape.overlap :] += d_hidden.reshape(queries.shape)
        grads.embedding[:] = 0
        _scatter_add_rows(
            grads.embedding, inputs.ravel(), d_embedded.reshape(-1, self.shape.width)
        )

    def _forward(self, inputs: np.ndarray) -> _ForwardPass:
        embedded = self.embedding.take(inputs, axis=0)
        query_inputs = embedded[:, self.shape.overlap :].reshape(-1, self.shape.width)
        queries = (query_inputs @ self.query).reshape(len(inputs), -1, self.shape.width)
        attention = _quick_exp(queries @ embedded.mT)
        attention *= _quick_exp(self.distance_bias[self._distances]) * self._visible
        attention *= (1 / _row_sums(attention))[..., None]
        context = (attention @ embedded).reshape(query_inputs.shape)
        attended = query_inputs + context @ self.value
        ffn_hidden = np.maximum(attended @ self.widen, 0)
        hidden = attended + ffn_hidden @ self.narrow
        logits = self.output @ hidden.T
        logits += self.class_bias
        return _ForwardPass(
            embedded,
            query_inputs,
            queries,
            attention,
            context,
            attended,
            ffn_hidden,
            hidden,
            _quick_exp(logits),
        )


class Trainer:
    """Trains a copy of a network with RMSProp."""

    _MEMORY = 0.99

    def __init__(self, network: Network, learning_rate: float):
        self.network = network.with_weights(network.weights.copy())
        self._rate = learning_rate
        self._steps = 0
        self._slope = Network(network.shape, network.tokens)
        self._squares = np.zeros_like(network.weights)

    def step(
        self, inputs: np.ndarray, classes: np.ndarray, loss_mask: np.ndarray
    ) -> None:
        """Run one optimisation step on a batch of windows."""
        self.network.gradient(inputs, classes, loss_mask, self._slope)
        grad, self._steps = self._slope.weights, self._steps + 1
        scratch = np.square(grad)
        # The epsilon damps updates for rare tokens and keeps their moving averages from decaying into denormals.
        scratch += 1e-9
        self._squares *= self._MEMORY
        self._squares += scratch
        grad /= np.sqrt(self._squares, out=scratch)
        grad *= self._rate * math.sqrt(
            (1 - self._MEMORY**self._steps) / (1 - self._MEMORY)
        )
        self.network.weights -= grad


def _quick_exp(logits: np.ndarray) -> np.ndarray:
    """Approximate ``exp`` by linear interpolation between powers of two (Schraudolph 1999). Overwrites ``logits``.

    It overestimates by at most 6.2% and is twice as fast. Training and scoring both use it, and softmax normalises
    by the sum of the same values, so the probabilities are exact for the network as it was trained.
    """
    logits.clip(-_LOGIT_RANGE, _LOGIT_RANGE, out=logits)
    logits *= 2**_FRACTION_BITS / math.log(2)
    bits = logits.astype(np.int32)
    bits += _EXPONENT_BIAS << _FRACTION_BITS
    return bits.view(np.float32)


def _row_sums(values: np.ndarray) -> np.ndarray:
    """Sum over the last axis using a matrix product, which is several times faster on short rows."""
    return (
        values.reshape(-1, values.shape[-1]) @ np.ones(values.shape[-1], values.dtype)
    ).reshape(values.shape[:-1])


def _flat_indices(classes: np.ndarray) -> np.ndarray:
    """Return the flat indices of the given classes in a matrix with one column per position."""
    return classes.ravel().astype(np.intp) * classes.size + np.arange(classes.size)


def _scatter_add_rows(
    totals: np.ndarray, rows: np.ndarray, updates: np.ndarray
) -> None:
    """Apply ``totals[rows] += updates``, accumulating over duplicate indices.

    ``np.add.at`` is fast on single columns, so each pair of columns is viewed as one complex column.
    """
    complex_dtype = np.result_type(totals, np.complex64)
    rows = rows.astype(np.intp)
    for total_col, update_col in zip(
        totals.view(complex_dtype).T, updates.view(complex_dtype).T
    ):
        np.add.at(total_col, rows, update_col)
