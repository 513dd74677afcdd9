"""A small convolutional network over windows of bytes: embedding, filters of several widths, max pooling, softmax."""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

WINDOW_BYTES = 128
FILTER_WIDTHS = (2, 3, 5)
# Windows overlap enough that every span covered by the widest filter falls entirely within one window.
WINDOW_STRIDE = WINDOW_BYTES - max(FILTER_WIDTHS) + 1

_FILTERS_PER_WIDTH = 16
_EMBEDDING_SIZE = 8
_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
# Sized so that a batch's activations fit in the CPU cache.
_WINDOWS_PER_BATCH = 32
_TRAINING_BATCH_SIZE = 64
_LEARNING_RATE = 0.02


def extract_windows(
    content: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Extract a fixed-size window at each start offset, zero-padded from the corresponding end offset."""
    windows = sliding_window_view(np.pad(content, (0, WINDOW_BYTES)), WINDOW_BYTES)[
        starts
    ]
    return windows * (np.arange(WINDOW_BYTES) < (ends - starts)[:, None])


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class ByteNetwork:
    """Network weights. Filters are zero-padded to the maximum width so that one matrix multiply applies them all."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def train(
        cls,
        content: np.ndarray,
        offsets: np.ndarray,
        labels: np.ndarray,
        steps: int,
        seed: int,
    ) -> "ByteNetwork":
        """Train with Adam on random windows of texts given as a flat byte buffer. Labels are zero-based class indices."""
        rng = np.random.default_rng(seed)
        widths = np.repeat(FILTER_WIDTHS, _FILTERS_PER_WIDTH)
        filter_mask = (
            np.arange(_MAX_FILTER_WIDTH * _EMBEDDING_SIZE)[:, None]
            < widths * _EMBEDDING_SIZE
        )
        initial_weights = [
            rng.normal(0, 0.5, (256, _EMBEDDING_SIZE)),
            rng.normal(0, 0.2, filter_mask.shape) * filter_mask,
            np.zeros(len(widths)),
            rng.normal(0, 0.1, (len(widths), labels.max() + 1)),
            np.zeros(labels.max() + 1),
        ]
        weights = [param.astype(np.float32) for param in initial_weights]
        network = cls(*weights)
        first_moments, second_moments = (
            [np.zeros_like(param) for param in weights] for _ in range(2)
        )
        for step in range(1, steps + 1):
            text_indices = rng.integers(len(labels), size=_TRAINING_BATCH_SIZE)
            windows = _sample_windows(
                content, offsets[text_indices], offsets[text_indices + 1], rng
            )
            gradients = network.gradients(windows, labels[text_indices])
            gradients[1] *= filter_mask
            lr = _LEARNING_RATE * (1 - (step - 1) / steps)
            for param, gradient, first_moment, second_moment in zip(
                weights, gradients, first_moments, second_moments
            ):
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.001 * (gradient**2 - second_moment)
                param -= (
                    lr
                    * first_moment
                    / (1 - 0.9**step)
                    / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8)
                )
        return network

    def scores(self, windows: np.ndarray) -> np.ndarray:
        """Return the label logits (unnormalized log-probabilities) for each window."""
        pooled = np.empty((len(windows), len(self.filter_bias)), self.filters.dtype)
        for start in range(0, len(windows), _WINDOWS_PER_BATCH):
            batch = slice(start, start + _WINDOWS_PER_BATCH)
            self._activations(self._patches(windows[batch])).max(
                axis=0, out=pooled[batch]
            )
        return np.maximum(pooled + self.filter_bias, 0) @ self.output + self.output_bias

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradient of the mean cross-entropy loss for each weight array, in field order."""
        patches = self._patches(windows)
        activations = self._activations(patches)
        max_positions = activations.argmax(axis=0)
        rows = np.arange(len(windows))[:, None]
        hidden = np.maximum(activations.max(axis=0) + self.filter_bias, 0)

        logit_grad = softmax(hidden @ self.output + self.output_bias)
        logit_grad[np.arange(len(labels)), labels] -= 1
        logit_grad /= len(labels)
        hidden_grad = logit_grad @ self.output.T * (hidden > 0)

        # Max pooling backpropagates each filter's gradient only to its argmax position.
        filter_grad = np.einsum("wfk,wf->kf", patches[max_positions, rows], hidden_grad)
        argmax_bytes = sliding_window_view(windows, _MAX_FILTER_WIDTH, axis=1)[
            rows, max_positions
        ].ravel()
        byte_grad = (hidden_grad[:, :, None] * self.filters.T).reshape(
            -1, _EMBEDDING_SIZE
        )
        embedding_grad = np.stack(
            [np.bincount(argmax_bytes, column, 256) for column in byte_grad.T], axis=1
        )
        return [
            embedding_grad,
            filter_grad,
            hidden_grad.sum(axis=0),
            hidden.T @ logit_grad,
            logit_grad.sum(axis=0),
        ]

    def _patches(self, windows: np.ndarray) -> np.ndarray:
        """Return patches of embedded bytes at the maximum filter width, indexed by position and window."""
        embedded = self.embedding.take(windows, axis=0).reshape(len(windows), -1)
        patches = sliding_window_view(embedded, len(self.filters), axis=1)[
            :, ::_EMBEDDING_SIZE
        ]
        return np.ascontiguousarray(patches.transpose(1, 0, 2))

    def _activations(self, patches: np.ndarray) -> np.ndarray:
        return (patches.reshape(-1, len(self.filters)) @ self.filters).reshape(
            *patches.shape[:2], -1
        )


def _sample_windows(
    content: np.ndarray, starts: np.ndarray, ends: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Sample one window per text. About half are truncated to mimic short texts and trailing windows."""
    lengths = np.minimum(
        rng.integers(_MAX_FILTER_WIDTH, 2 * WINDOW_BYTES, len(starts)),
        np.minimum(ends - starts, WINDOW_BYTES),
    )
    positions = rng.integers(starts, ends - lengths + 1)[:, None] + np.arange(
        WINDOW_BYTES
    )
    return content.take(positions, mode="clip") * (
        np.arange(WINDOW_BYTES) < lengths[:, None]
    )
