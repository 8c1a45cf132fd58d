"""A convolutional text classifier in numpy (Kim, "Convolutional neural networks for sentence classification", 2014).

A word's embedding is the sum of three rows of a hashed embedding table: one for the word and two for its prefixes, so
that inflected forms get similar embeddings and no single hash collision dominates. Filters of several widths slide
over the whole text and are max-pooled, and the pooled activations feed a logistic output unit.

Max pooling cannot distinguish one isolated word from sustained abuse. For each width, some filters therefore keep
their largest activation and others their second or third largest (k-max pooling; Kalchbrenner et al., "A convolutional
neural network for modelling sentences", 2014).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from string import punctuation

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from areastat.llm.training import Adam
from areastat.llm.words import Words, sizes_to_offsets, mix64, concat_ranges

NUM_BUCKETS = 1 << 19
EMBEDDING_DIM = 8
KERNEL_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 6
POOLING_TOP_K = 3

_WORD_PARTS = (None, 6, 4)
_MAX_KERNEL_WIDTH = max(KERNEL_WIDTHS)
_PADDING_INDEX = NUM_BUCKETS
_BATCH_SIZE = 32
_PUNCTUATION_TO_SPACE = bytes.maketrans(punctuation.encode(), b" " * len(punctuation))
# All filters are padded to the maximum kernel width; this mask selects the weights in use.
_KERNEL_MASK = (
    np.arange(_MAX_KERNEL_WIDTH * EMBEDDING_DIM) // EMBEDDING_DIM
    < np.repeat(KERNEL_WIDTHS, FILTERS_PER_WIDTH)[:, None]
)


def to_embedding_indices(texts: Sequence[bytes]) -> list[np.ndarray]:
    """Return the right-padded embedding indices of each text's words, after lowercasing and removing punctuation."""
    words = Words(
        [
            text.decode(errors="replace")
            .lower()
            .encode()
            .translate(_PUNCTUATION_TO_SPACE)
            for text in texts
        ]
    )
    offsets = sizes_to_offsets(words.counts + _MAX_KERNEL_WIDTH + POOLING_TOP_K - 1)
    indices = np.full((len(_WORD_PARTS), offsets[-1]), _PADDING_INDEX, np.int32)
    positions = concat_ranges(offsets[:-1], words.counts)
    for part, max_bytes in enumerate(_WORD_PARTS):
        indices[part, positions] = mix64(words.hashes(max_bytes) + part) & (
            NUM_BUCKETS - 1
        )
    return [indices[:, start:stop] for start, stop in pairwise(offsets)]


@dataclass(frozen=True)
class TextCnn:
    """The network weights. The model size is independent of the corpus."""

    embeddings: np.ndarray
    filters: np.ndarray
    filter_biases: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def scores(self, texts: Sequence[np.ndarray]) -> np.ndarray:
        """Return the positive-class probability of each text encoded by :func:`to_embedding_indices`."""
        return np.array(
            [
                self._probability(self._pooled(self._strongest(indices)[0]))
                for indices in texts
            ],
            np.float64,
        )

    def gradients(
        self, texts: Sequence[np.ndarray], labels: np.ndarray
    ) -> tuple[list, np.ndarray, np.ndarray]:
        """Compute the gradients of the mean log loss.

        Returns the gradients of the four dense parameter arrays, the embedding indices used, and their gradients.
        """
        activations, positions = map(np.stack, zip(*map(self._strongest, texts)))
        pooled = self._pooled(activations)
        grad_logits = (self._probability(pooled) - labels) / len(texts)
        grad_activations = grad_logits[:, None] * self.output * (pooled > 0)
        # Axes: word part, text, filter, position in the window.
        indices = np.stack(
            [
                text[:, starts[:, None] + np.arange(_MAX_KERNEL_WIDTH)]
                for text, starts in zip(texts, positions)
            ],
            axis=1,
        )
        windows = self.embeddings[indices].sum(axis=0).reshape(*activations.shape, -1)
        grad_filters = (grad_activations[:, :, None] * windows).sum(
            axis=0
        ) * _KERNEL_MASK
        grad_embeddings = (grad_activations[:, :, None] * self.filters).reshape(
            *indices.shape[1:], EMBEDDING_DIM
        )
        grad_dense = [
            grad_filters,
            grad_activations.sum(axis=0),
            grad_logits @ pooled,
            grad_logits.sum(),
        ]
        return (
            grad_dense,
            indices,
            np.broadcast_to(grad_embeddings, (*indices.shape, EMBEDDING_DIM)),
        )

    def _strongest(
        self, indices: np.ndarray, chunk_size: int = 1 << 14
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each filter's k-max pooled activation and its position, processing long texts in chunks."""
        filter_ids = np.arange(len(self.filters))
        top_activations = []
        positions = []
        for start in range(0, indices.shape[1] - _MAX_KERNEL_WIDTH + 1, chunk_size):
            vectors = self.embeddings.take(
                indices[:, start : start + chunk_size + _MAX_KERNEL_WIDTH - 1], axis=0
            ).sum(axis=0)
            windows = sliding_window_view(
                vectors.ravel(), _MAX_KERNEL_WIDTH * EMBEDDING_DIM
            )[::EMBEDDING_DIM]
            activations = self.filters @ np.ascontiguousarray(windows).T
            for _ in range(POOLING_TOP_K):
                max_positions = activations.argmax(axis=1)
                top_activations.append(activations[filter_ids, max_positions])
                positions.append(start + max_positions)
                activations[filter_ids, max_positions] = -np.inf
        selected = np.argsort(np.negative(top_activations), axis=0, kind="stable")[
            filter_ids % POOLING_TOP_K, filter_ids
        ]
        return (
            np.array(top_activations)[selected, filter_ids],
            np.array(positions)[selected, filter_ids],
        )

    def _pooled(self, activations: np.ndarray) -> np.ndarray:
        return np.maximum(activations + self.filter_biases, 0)

    def _probability(self, pooled: np.ndarray) -> np.ndarray:
        return np.exp(-np.logaddexp(0, -(pooled @ self.output + self.output_bias)))


def fit_text_cnn(
    texts: Sequence[np.ndarray], labels: np.ndarray, steps: int = 300, seed: int = 0
) -> TextCnn:
    """Train on class-balanced batches. If either class is missing, the model predicts the smoothed class prior."""
    rng = np.random.default_rng(seed)
    network = _init_network(texts, labels, rng)
    class_indices = [np.flatnonzero(labels), np.flatnonzero(~labels)]
    if not all(map(len, class_indices)):
        network.output[...] = 0
        network.output_bias[...] = np.log(
            (len(class_indices[0]) + 0.5) / (len(class_indices[1]) + 1)
        )
        return network
    optimiser = Adam(
        [network.filters, network.filter_biases, network.output, network.output_bias],
        rate=0.02,
    )
    for _ in range(steps):
        batch = np.concatenate(
            [rng.choice(members, _BATCH_SIZE // 2) for members in class_indices]
        )
        grad_dense, indices, grad_embeddings = network.gradients(
            [texts[i] for i in batch], labels[batch]
        )
        optimiser.step(grad_dense)
        np.subtract.at(
            network.embeddings, indices, (0.1 * grad_embeddings).astype(np.float32)
        )
        network.embeddings[_PADDING_INDEX] = 0
    return network


def _init_network(
    texts: Sequence[np.ndarray], labels: np.ndarray, rng: np.random.Generator
) -> TextCnn:
    """Initialise the network from per-class document frequencies.

    Max pooling backpropagates only through the top window, which in a long text would rarely contain the predictive
    word. The first embedding dimension therefore starts as each bucket's log-count ratio in favour of the positive
    class, and the filters start with extra weight on it (after Li et al., "Initializing convolutional filters with
    semantic features", 2017).
    """
    doc_freqs = np.zeros((2, NUM_BUCKETS + 1), np.float32)
    for indices, label in zip(texts, labels):
        doc_freqs[int(label), indices.ravel()] += 1
    prior = (labels.sum() + 1) / (len(labels) + 2)
    # Discount one positive text, since a word seen only once does not generalise to other texts.
    ratio = (np.maximum(doc_freqs[1] - 1, 0) + 1) / (
        doc_freqs[0] * prior / (1 - prior) + 1
    )
    embeddings = np.zeros((NUM_BUCKETS + 1, EMBEDDING_DIM), np.float32)
    embeddings[:NUM_BUCKETS, 0] = np.log(np.maximum(ratio, 1))[:NUM_BUCKETS] / len(
        _WORD_PARTS
    )
    filters = rng.normal(0, 0.1, _KERNEL_MASK.shape)
    filters[:, 0] += 0.5
    n_filters = len(filters)
    weights = (filters * _KERNEL_MASK).astype(np.float32)
    return TextCnn(
        embeddings,
        weights,
        np.zeros(n_filters),
        np.full(n_filters, 0.2),
        np.array(-2.0),
    )
