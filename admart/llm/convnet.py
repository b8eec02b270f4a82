"""A convolutional text classifier in numpy.

The architecture follows Kim, "Convolutional neural networks for sentence classification" (2014):
filters of several widths are convolved over word embeddings, then max-pooled and fed to a logistic
output unit. Each filter keeps its top two activations (k-max pooling) to distinguish one suspicious
word from several. Feature hashing replaces a vocabulary: a word's embedding is the sum of the
hashed embeddings of the word and its prefixes of several lengths. This limits the impact of a
single hash collision and lets inflected forms share weights.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from admart.llm.adam import Adam
from admart.llm.words import WHITE_SPACE, Words, mix64, split_batches

SEPARATORS = WHITE_SPACE + string.punctuation.encode()
# Non-ASCII spaces, quotes, dashes and other punctuation that also delimit words.
UNICODE_SEPARATORS = r"[\x{A0}¡«»¿\x{2000}-\x{206F}\x{3000}-\x{3003}]"
STEM_BYTES = (4, 5, 6, 7, 8)
TABLE_BITS = 20
EMBEDDING_DIM = 8
FILTER_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 8
POOLING_TOP_K = 2
WORDS_AT_ONCE = 16_384

BATCH_SIZE = 32
DENSE_LEARNING_RATE = 0.01
EMBEDDING_LEARNING_RATE = 0.03
# Prior probability that a hashed feature is a marker of class 1, and a marker's assumed purity.
MARKER_PRIOR = 1e-3
MARKER_PURITY = 0.9

_TAPS = np.arange(max(FILTER_WIDTHS))
_TAP_MASK = (_TAPS < np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH)[:, None])[:, :, None]


@dataclass(frozen=True)
class ConvNet:
    """A text CNN and its weights. Row 0 of `embeddings` is the zero vector used for end padding."""

    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def fit(
        cls, texts: pa.Array, labels: np.ndarray, steps: int = 400, seed: int = 0
    ) -> "ConvNet":
        """Train on binary (0/1) labels. With no positive examples, all scores stay near 0."""
        rng = np.random.default_rng(seed)
        model = cls._seeded(texts, labels, rng)
        if labels.any():
            dense_params = (
                model.filters,
                model.filter_bias,
                model.output,
                model.output_bias,
            )
            optimiser = Adam(dense_params, DENSE_LEARNING_RATE)
            for batch_indices in rng.integers(len(labels), size=(steps, BATCH_SIZE)):
                model._learn(
                    texts.take(batch_indices), labels[batch_indices], optimiser
                )
        return model

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the positive-class probability of each text, without truncating it."""
        pooled = np.array(
            [self._strongest(rows)[0] for rows in _iter_embedding_indices(texts)]
        )
        return self._probabilities(pooled)

    @classmethod
    def _seeded(
        cls, texts: pa.Array, labels: np.ndarray, rng: np.random.Generator
    ) -> "ConvNet":
        """Initialise random weights, with one embedding dimension set to the marker probability.

        Max pooling backpropagates only to each filter's top windows, so purely random
        initialisation takes many steps to find a single discriminative word in a long text.
        """
        doc_freq = np.zeros((2, 1 << TABLE_BITS), np.int32)
        for batch in split_batches(
            [pa.record_batch({"text": texts, "label": labels})], "text"
        ):
            for rows, label in zip(
                _iter_embedding_indices(batch["text"]), batch["label"].to_pylist()
            ):
                doc_freq[label, rows] += 1
        base_rate = (doc_freq[1].sum() + 1) / (doc_freq.sum() + 2)
        purity = base_rate + MARKER_PURITY * (1 - base_rate)
        log_bayes_factor = (
            np.log([(1 - purity) / (1 - base_rate), purity / base_rate]) @ doc_freq
        )

        embeddings = rng.standard_normal((1 << TABLE_BITS, EMBEDDING_DIM), np.float32)
        embeddings *= np.float32(0.02) * doc_freq.any(axis=0)[:, None]
        embeddings[:, 0] = _sigmoid(log_bayes_factor + np.log(MARKER_PRIOR))
        embeddings[0] = 0
        filters = (
            0.2 * rng.standard_normal((*_TAP_MASK.shape[:2], EMBEDDING_DIM)) * _TAP_MASK
        )
        filters[::2, 0, 0] = 0.5
        n_filters = len(filters)
        n_positives = labels.sum()
        base_odds = (n_positives + MARKER_PRIOR) / (len(labels) - n_positives + 1)
        bias = np.full(n_filters, 0.1)
        output = np.full((POOLING_TOP_K, n_filters), 0.1 / POOLING_TOP_K)
        return cls(
            embeddings, filters.astype(np.float32), bias, output, np.log([base_odds])
        )

    def _strongest(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each filter's top-k ReLU activations in one text, and their start positions."""
        filter_ids = np.arange(len(self.filters))
        overlap = _TAPS[-1]
        activations = [np.zeros(len(filter_ids))] * POOLING_TOP_K
        positions = [np.zeros_like(filter_ids)] * POOLING_TOP_K
        for start in range(0, rows.shape[1] - overlap, WORDS_AT_ONCE):
            chunk = rows[:, start : start + WORDS_AT_ONCE + overlap]
            vectors = self.embeddings.take(chunk, axis=0).sum(axis=0)
            n_windows = len(vectors) - overlap
            conv_out = sum(
                self.filters[:, tap] @ vectors[tap : tap + n_windows].T for tap in _TAPS
            )
            for _ in range(POOLING_TOP_K):
                max_indices = conv_out.argmax(axis=1)
                activations.append(conv_out[filter_ids, max_indices] + self.filter_bias)
                positions.append(start + max_indices)
                conv_out[filter_ids, max_indices] = -np.inf
        activations = np.array(activations)
        positions = np.array(positions)
        top_k = np.argsort(-activations, axis=0, kind="stable")[:POOLING_TOP_K]
        return activations[top_k, filter_ids], positions[top_k, filter_ids]

    def _probabilities(self, pooled: np.ndarray) -> np.ndarray:
        return _sigmoid((pooled * self.output).sum(axis=(1, 2)) + self.output_bias)

    def _learn(self, texts: pa.Array, labels: np.ndarray, optimiser: Adam) -> None:
        """Run one gradient descent step on the cross-entropy loss.

        Axis order: text, hashed feature, top-k rank, filter, tap, embedding dimension.
        """
        pooled, top_rows = [], []
        for rows in _iter_embedding_indices(texts):
            activations, positions = self._strongest(rows)
            pooled.append(activations)
            top_rows.append(
                rows.take(positions[..., None] + _TAPS, axis=1, mode="clip")
            )
        pooled = np.array(pooled)
        top_rows = np.array(top_rows)

        grad_logits = (self._probabilities(pooled) - labels)[:, None, None]
        grad_conv = grad_logits * self.output * (pooled > 0)
        grad_per_window = grad_conv[..., None, None].astype(np.float32)
        windows = self.embeddings.take(top_rows, axis=0).sum(axis=1)
        word_updates = EMBEDDING_LEARNING_RATE * grad_per_window * self.filters
        flat_indices = top_rows[..., None] * EMBEDDING_DIM + np.arange(EMBEDDING_DIM)
        embedding_updates = np.broadcast_to(word_updates[:, None], flat_indices.shape)
        np.subtract.at(
            self.embeddings.reshape(-1), flat_indices.ravel(), embedding_updates.ravel()
        )
        self.embeddings[0] = 0

        grad_filters = (grad_per_window * windows).sum(axis=(0, 1)) * _TAP_MASK
        grad_output = (grad_logits * pooled).sum(axis=0)
        optimiser.step(
            [grad_filters, grad_conv.sum(axis=(0, 1)), grad_output, grad_logits.sum()]
        )


def _iter_embedding_indices(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield each text's embedding indices, one column per word, padded for the widest filter."""
    words = Words(
        pc.replace_substring_regex(texts, UNICODE_SEPARATORS, " "), SEPARATORS
    )
    hashes = np.array([words.hashes(), *map(words.beginnings, STEM_BYTES)])
    hashes *= mix64(np.arange(1, len(hashes) + 1, dtype=np.uint64))[:, None] | 1
    rows = np.maximum(hashes >> np.uint64(64 - TABLE_BITS), 1).view(np.int64)
    padding = np.zeros((len(rows), _TAPS[-1]), np.int64)
    return (np.hstack([text_rows, padding]) for text_rows in words.by_text(rows))


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
