"""A small convolutional network for classifying byte windows, and its training loop.

The network consists of a byte embedding, convolution filters of several widths, global max
pooling and a softmax output layer (Kim, "Convolutional Neural Networks for Sentence
Classification", 2014).
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from quayside.operators.tasks import register_pickle_by_value

WINDOW_BYTES = 64
PADDING = b" "

_FILTER_WIDTHS = np.repeat([2, 3, 4], [16, 24, 24])
_MAX_FILTER_WIDTH = int(_FILTER_WIDTHS.max())
_EMBEDDING_SIZE = 8
# All filters share one matrix; weights beyond a filter's width are masked to zero.
_FILTER_MASK = (
    np.repeat(np.arange(_MAX_FILTER_WIDTH), _EMBEDDING_SIZE)[:, None] < _FILTER_WIDTHS
)

_BATCH_WINDOWS = 64
_MIN_CROP_BYTES = 6
_LEARNING_RATE = 0.02


class ByteNetwork(NamedTuple):
    """The network weights, with the forward and backward passes."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def initial(cls, num_classes: int, rng: np.random.Generator) -> ByteNetwork:
        """Create a randomly initialized network."""
        weights = (
            rng.normal(0, 0.5, (256, _EMBEDDING_SIZE)),
            rng.normal(0, 0.2, _FILTER_MASK.shape) * _FILTER_MASK,
            np.zeros(len(_FILTER_WIDTHS)),
            rng.normal(0, 0.1, (len(_FILTER_WIDTHS), num_classes)),
            np.zeros(num_classes),
        )
        return cls(*(values.astype(np.float32) for values in weights))

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each row of a byte matrix."""
        ngrams = _extract_ngrams(windows)
        pooled = np.empty((len(windows), len(_FILTER_WIDTHS)), self.filters.dtype)
        for start in range(0, len(windows), _BATCH_WINDOWS):
            batch = slice(start, start + _BATCH_WINDOWS)
            self._responses(ngrams[:, batch]).max(axis=0, out=pooled[batch])
        return self._classify(pooled)[1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> ByteNetwork:
        """Compute the gradient of the mean cross-entropy loss with respect to each weight."""
        ngrams = _extract_ngrams(windows)
        rows = np.arange(len(windows))
        responses = self._responses(ngrams)
        features, logit_grad = self._classify(responses.max(axis=0))
        logit_grad[rows, labels] -= 1
        logit_grad /= len(windows)
        feature_grad = logit_grad @ self.output.T * (features > 0)

        # Max pooling propagates the gradient only to the n-gram with the highest activation.
        top_ngrams = ngrams[responses.argmax(axis=0), rows[:, None]]
        patches = self.embedding[top_ngrams].reshape(*features.shape, -1)
        patch_grad = (feature_grad[:, :, None] * self.filters.T).reshape(
            -1, _EMBEDDING_SIZE
        )
        embedding_grads = [
            np.bincount(top_ngrams.ravel(), grad, 256) for grad in patch_grad.T
        ]
        return ByteNetwork(
            embedding=np.stack(embedding_grads, axis=1),
            filters=np.einsum("nfp,nf->pf", patches, feature_grad) * _FILTER_MASK,
            filter_bias=feature_grad.sum(axis=0),
            output=features.T @ logit_grad,
            output_bias=logit_grad.sum(axis=0),
        )

    def _responses(self, ngrams: np.ndarray) -> np.ndarray:
        patches = self.embedding.take(ngrams, axis=0).reshape(-1, len(self.filters))
        return (patches @ self.filters).reshape(*ngrams.shape[:2], -1)

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.filter_bias, 0)
        logits = features @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return features, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def train(
    texts_by_class: Sequence[Sequence[bytes]], steps: int, seed: int
) -> ByteNetwork:
    """Train a network with Adam on random crops, sampling classes uniformly."""
    rng = np.random.default_rng(seed)
    network = ByteNetwork.initial(len(texts_by_class), rng)
    first_moments = [np.zeros_like(weights) for weights in network]
    second_moments = [np.zeros_like(weights) for weights in network]
    for step in range(1, steps + 1):
        labels = rng.integers(len(texts_by_class), size=_BATCH_WINDOWS)
        windows = _sample_crops([texts_by_class[label] for label in labels], rng)
        learning_rate = _LEARNING_RATE * (1 - step / (steps + 1))
        learning_rate *= (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        for weights, gradient, first_moment, second_moment in zip(
            network, network.gradients(windows, labels), first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            weights -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network


def split_into_windows(texts: Sequence[bytes]) -> tuple[np.ndarray, list[int]]:
    """Split texts into padded windows. Return the windows and the count per text (at least 1)."""
    counts = [max(1, -(-len(text) // WINDOW_BYTES)) for text in texts]
    data = b"".join(
        text.ljust(n * WINDOW_BYTES, PADDING) for text, n in zip(texts, counts)
    )
    return np.frombuffer(data, np.uint8).reshape(-1, WINDOW_BYTES), counts


def _sample_crops(
    pools: Sequence[Sequence[bytes]], rng: np.random.Generator
) -> np.ndarray:
    """Sample one window from each pool of texts. About half are shortened to mimic short inputs."""
    lengths = rng.integers(_MIN_CROP_BYTES, 2 * WINDOW_BYTES, len(pools)).clip(
        max=WINDOW_BYTES
    )
    crops = []
    for pool, length, (text_frac, start_frac) in zip(
        pools, lengths, rng.random((len(pools), 2))
    ):
        text = pool[int(text_frac * len(pool))]
        start = int(start_frac * max(0, len(text) - length + 1))
        crops.append(text[start : start + length])
    return split_into_windows(crops)[0]


def _extract_ngrams(windows: np.ndarray) -> np.ndarray:
    """Return byte n-grams of the maximum filter width, indexed by position and window."""
    padded = np.pad(
        windows, ((0, 0), (1, _MAX_FILTER_WIDTH - 1)), constant_values=ord(PADDING)
    )
    return sliding_window_view(padded, _MAX_FILTER_WIDTH, axis=1).transpose(1, 0, 2)


register_pickle_by_value(__name__)
