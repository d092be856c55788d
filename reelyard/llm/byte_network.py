"""A byte-level CNN text classifier (based on Kim, EMNLP 2014), small enough to run over an entire corpus.

The model applies a byte embedding, convolution filters of several widths, max pooling over each window, and a
softmax output layer that produces class probabilities.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from reelyard.llm.batches import lengths_to_offsets, expand_ranges

WINDOW_BYTES = 128
FILTER_WIDTHS = (2, 3, 4)
FILTERS_PER_WIDTH = 16
EMBEDDING_SIZE = 8

_PADDING = 256
_WIDEST = max(FILTER_WIDTHS)
# Windows overlap so that every byte n-gram a filter can match is fully contained in at least one window.
_STRIDE = WINDOW_BYTES - _WIDEST + 1
# Keep batches small enough for their activations to fit in the CPU cache.
_WINDOWS_PER_BATCH = 32
# All filters share one weight matrix sized for the widest. This mask zeroes the unused weights of narrower filters.
_FILTER_MASK = np.arange(_WIDEST).repeat(EMBEDDING_SIZE)[:, None] < np.repeat(
    FILTER_WIDTHS, FILTERS_PER_WIDTH
)


class ByteNetwork(NamedTuple):
    """The weights of a network, or their gradients."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def classify(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return each text's class probabilities, averaged over all its windows and weighted by window length."""
        data, starts, lengths = _pack_texts(texts)
        counts = -(-lengths // _STRIDE)
        pos = expand_ranges(np.zeros_like(counts), counts) * _STRIDE
        starts = np.repeat(starts, counts) + pos
        lengths = np.minimum(np.repeat(lengths, counts) - pos, WINDOW_BYTES)

        pooled = np.empty((len(starts), self.filters.shape[1]), np.float32)
        for batch_start in range(0, len(starts), _WINDOWS_PER_BATCH):
            batch = slice(batch_start, batch_start + _WINDOWS_PER_BATCH)
            pooled[batch] = self._convolve(
                _extract_windows(data, starts[batch], lengths[batch])
            )[1].max(axis=0)
        weighted_sums = np.add.reduceat(
            self._decide(pooled)[1] * lengths[:, None], lengths_to_offsets(counts)[:-1]
        )
        return weighted_sums / weighted_sums.sum(axis=1, keepdims=True)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> "ByteNetwork":
        """Compute the gradients of the mean cross-entropy loss for windows of shape (byte, window)."""
        patches, activations = self._convolve(windows)
        max_indices = activations.argmax(axis=0)[None]
        features, grad_logits = self._decide(
            np.take_along_axis(activations, max_indices, axis=0)[0]
        )
        grad_logits[np.arange(len(labels)), labels] -= 1
        grad_logits /= len(labels)

        grad_pooled = (grad_logits @ self.output.T) * (features > 0)
        grad_activations = np.zeros_like(activations)
        np.put_along_axis(grad_activations, max_indices, grad_pooled[None], axis=0)
        grad_activations = grad_activations.reshape(len(patches), -1)
        grad_embedded = (grad_activations @ self.filters.T).reshape(-1, EMBEDDING_SIZE)
        byte_ids = sliding_window_view(windows, _WIDEST, axis=0).ravel()
        return ByteNetwork(
            embedding=np.stack(
                [
                    np.bincount(byte_ids, column, _PADDING + 1)
                    for column in grad_embedded.T
                ],
                axis=1,
            ),
            filters=(patches.T @ grad_activations) * _FILTER_MASK,
            filter_bias=grad_pooled.sum(axis=0),
            output=features.T @ grad_logits,
            output_bias=grad_logits.sum(axis=0),
        )

    def _convolve(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedded byte n-grams and the activations, the latter with shape (position, window, filter)."""
        ngrams = sliding_window_view(windows, _WIDEST, axis=0)
        patches = self.embedding.take(ngrams, axis=0).reshape(
            -1, _WIDEST * EMBEDDING_SIZE
        )
        return patches, (patches @ self.filters).reshape(*ngrams.shape[:2], -1)

    def _decide(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the ReLU features and the softmax class probabilities."""
        features = np.maximum(pooled + self.filter_bias, 0)
        logits = features @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return features, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def train_network(
    texts: Sequence[bytes],
    labels: np.ndarray,
    steps: int,
    seed: int,
    batch_size: int = 96,
    learning_rate: float = 0.02,
) -> ByteNetwork:
    """Train with Adam on randomly sampled windows. About half of the windows are truncated to simulate short texts."""
    rng = np.random.default_rng(seed)
    num_filters = _FILTER_MASK.shape[1]
    num_classes = labels.max() + 1
    network = ByteNetwork(
        embedding=rng.normal(0, 0.5, (_PADDING + 1, EMBEDDING_SIZE)).astype(np.float32),
        filters=rng.normal(0, 0.2, _FILTER_MASK.shape).astype(np.float32)
        * _FILTER_MASK,
        filter_bias=np.zeros(num_filters, np.float32),
        output=rng.normal(0, 0.1, (num_filters, num_classes)).astype(np.float32),
        output_bias=np.zeros(num_classes, np.float32),
    )
    moments1, moments2 = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    data, starts, lengths = _pack_texts(texts)
    for step in range(1, steps + 1):
        batch = rng.integers(len(texts), size=batch_size)
        sizes = np.minimum(
            lengths[batch],
            rng.integers(_WIDEST, 2 * WINDOW_BYTES, batch_size).clip(0, WINDOW_BYTES),
        )
        windows = _extract_windows(
            data, starts[batch] + rng.integers(lengths[batch] - sizes + 1), sizes
        )
        step_size = (
            learning_rate
            * (1 - (step - 1) / steps)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weights, grad, m, v in zip(
            network, network.gradients(windows, labels[batch]), moments1, moments2
        ):
            m += 0.1 * (grad - m)
            v += 0.001 * (grad**2 - v)
            weights -= step_size * m / (np.sqrt(v) + 1e-8)
    return network


def _pack_texts(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated bytes and each text's offset and length. Texts are space-padded as word boundaries."""
    lengths = np.array([len(text) + 2 for text in texts])
    return (
        np.frombuffer(b" " + b"  ".join(texts) + b" ", np.uint8),
        lengths_to_offsets(lengths)[:-1],
        lengths,
    )


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    positions = np.arange(WINDOW_BYTES)[:, None]
    return np.where(
        positions < lengths,
        data.take(starts + positions, mode="clip").astype(np.intp),
        _PADDING,
    )
