"""A convolutional text classifier (Kim, 2014) over hashed word embeddings, in numpy.

A word's embedding concatenates one short vector from each of several hash tables, so two words rarely collide in
all of them. Filters of several widths are convolved over the embeddings and max-pooled over the whole text, and
the pooled features feed a logistic output layer.
"""

import io
from itertools import pairwise

import numpy as np

from playshelf.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    mix_hash64,
)

TABLES, TABLE_BITS, TABLE_WIDTH = 4, 18, 4
FILTER_WIDTHS, FILTERS_PER_WIDTH = (1, 2, 3), 16

# Maximum number of training epochs, to avoid overfitting a small sample.
MAX_PASSES = 20

# To limit overfitting, an embedding row is trained only if at least this many texts use it. Other rows stay frozen.
MIN_TEXTS = 5

_EMBEDDING_DIM = TABLES * TABLE_WIDTH
_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
_PADDING_ROW = TABLES << TABLE_BITS
_CHUNK_WORDS = 4096
_PARAMETER_NAMES = ("embeddings", "filters", "filter_biases", "weights", "bias")


class TextCNN:
    """A binary text classifier. Before fitting, it gives every text the same score, below 0.5."""

    def __init__(self, seed: int = 0):
        self.random = np.random.default_rng(seed)
        widths = np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH)
        self.in_filter = (np.arange(_MAX_FILTER_WIDTH)[:, None] < widths)[:, :, None]
        self.embeddings = np.zeros((_PADDING_ROW + 1, TABLE_WIDTH), np.float32)
        self.filters = (
            self.random.normal(
                0, 0.1, (_MAX_FILTER_WIDTH, len(widths), _EMBEDDING_DIM)
            ).astype(np.float32)
            * self.in_filter
        )
        self.filter_biases = np.zeros(len(widths), np.float32)
        self.weights = np.full(len(widths), 0.1, np.float32)
        self.bias = np.full(1, -2, np.float32)

    def to_bytes(self) -> bytes:
        """Serialize the weights as a compressed numpy archive."""
        archive = io.BytesIO()
        np.savez_compressed(
            archive, **{name: getattr(self, name) for name in _PARAMETER_NAMES}
        )
        return archive.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> "TextCNN":
        model = cls()
        with np.load(io.BytesIO(data)) as archive:
            vars(model).update({name: archive[name] for name in _PARAMETER_NAMES})
        return model

    def scores(self, words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each text, given as hashed words. Long texts are processed in chunks."""
        rows, offsets = _pad_embedding_rows(words, offsets)
        max_activations = np.full(
            (len(offsets) - 1, len(self.weights)), -np.inf, self.filters.dtype
        )
        for start in range(0, offsets[-1], _CHUNK_WORDS):
            stop = min(start + _CHUNK_WORDS, offsets[-1])
            text_slice = slice(
                np.searchsorted(offsets, start, "right") - 1,
                np.searchsorted(offsets, stop),
            )
            activations = self._convolve(
                self._embed(rows[start : stop + _MAX_FILTER_WIDTH - 1])
            )
            pooled = np.maximum.reduceat(
                activations, np.maximum(offsets[text_slice] - start, 0), axis=1
            )
            max_activations[text_slice] = np.maximum(
                max_activations[text_slice], pooled.T
            )
        return self._output(
            np.maximum(max_activations + self.filter_biases, 0).astype(np.float64)
        )

    def fit(
        self,
        texts: list[np.ndarray],
        labels: np.ndarray,
        steps: int,
        batch_size: int = 32,
    ) -> None:
        """Minimize the logistic loss, using Adam for the dense parameters and plain SGD for the embeddings."""
        counts = _count_texts_per_row(texts, labels)
        trainable = counts.sum(axis=0) >= MIN_TEXTS
        leave_one_out_deltas = self._seed_embeddings(counts, labels, trainable)
        parameters = (self.filters, self.filter_biases, self.weights, self.bias)
        moments = [
            (np.zeros_like(parameter), np.zeros_like(parameter))
            for parameter in parameters
        ]
        steps = min(steps, -(-MAX_PASSES * len(texts) // batch_size))
        epochs = -(-steps * batch_size // len(texts))
        order = np.concatenate(
            [self.random.permutation(len(texts)) for _ in range(epochs)]
        )
        for step, batch in enumerate(order[: steps * batch_size].reshape(steps, -1), 1):
            lr_scale = 1 - (step - 1) / steps
            gradients, rows, row_gradients = self.gradients(
                [texts[i] for i in batch], labels[batch], leave_one_out_deltas
            )
            np.subtract.at(
                self.embeddings,
                rows,
                0.05 * lr_scale * row_gradients * trainable[rows, None],
            )
            for parameter, gradient, (first_moment, second_moment) in zip(
                parameters, gradients, moments
            ):
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.01 * (gradient**2 - second_moment)
                parameter -= (
                    0.01
                    * lr_scale
                    * first_moment
                    / (1 - 0.9**step)
                    / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-4)
                )

    def gradients(
        self,
        texts: list[np.ndarray],
        labels: np.ndarray,
        leave_one_out_deltas: np.ndarray | None = None,
    ) -> tuple[tuple, np.ndarray, np.ndarray]:
        """Backpropagate the mean loss, returning dense parameter gradients, embedding row indices and row gradients.

        ``leave_one_out_deltas`` holds a single text's contribution to the initial embedding, per label and row. It is
        subtracted in the forward pass.
        """
        rows, offsets = _pad_embedding_rows(
            np.concatenate(texts), lengths_to_offsets([len(text) for text in texts])
        )
        embedded = self._embed(rows)
        if leave_one_out_deltas is not None:
            word_labels = np.repeat(labels, np.diff(offsets))
            embedded[: offsets[-1], ::TABLE_WIDTH] -= leave_one_out_deltas[
                word_labels[:, None], rows[: offsets[-1]]
            ]
        activations = self._convolve(embedded)
        max_positions = np.stack(
            [
                start + activations[:, start:stop].argmax(axis=1)
                for start, stop in pairwise(offsets)
            ]
        )
        features = np.maximum(
            activations[np.arange(len(activations)), max_positions]
            + self.filter_biases,
            0,
        )

        logit_grads = ((self._output(features) - labels) / len(labels)).astype(
            np.float32
        )
        feature_grads = logit_grads[:, None] * self.weights * (features > 0)
        windows = max_positions + np.arange(_MAX_FILTER_WIDTH)[:, None, None]
        filter_grads = (
            np.einsum("tf,ptfd->pfd", feature_grads, embedded[windows]) * self.in_filter
        )
        dense_grads = (
            filter_grads,
            feature_grads.sum(axis=0),
            logit_grads @ features,
            logit_grads.sum(keepdims=True),
        )
        kernel_pos, text_idx, feature_idx = np.nonzero(
            (feature_grads != 0) & self.in_filter[:, None, :, 0]
        )
        word_grads = (
            feature_grads[text_idx, feature_idx, None]
            * self.filters[kernel_pos, feature_idx]
        )
        return (
            dense_grads,
            rows[windows[kernel_pos, text_idx, feature_idx]].ravel(),
            word_grads.reshape(-1, TABLE_WIDTH),
        )

    def _seed_embeddings(
        self, counts: np.ndarray, labels: np.ndarray, trainable: np.ndarray
    ) -> np.ndarray:
        """Initialize the first dimension of each embedding row to the row's Wilson lift for label 1.

        Max pooling passes gradients to only one window per filter, so with random initialization a rare word would
        almost never be updated. The other dimensions are randomly initialized in the ``trainable`` rows.

        Returns the leave-one-out deltas: how much one text of each label contributes to that initial value. If not
        subtracted, this would leak labels and overfit to words that a few positive texts share by chance.
        """
        self.embeddings[:, 0] = lift = _wilson_lift(counts, labels)
        self.filters[0, :, ::TABLE_WIDTH] += 0.5
        self.embeddings[trainable, 1:] = self.random.normal(
            0, 0.02, (trainable.sum(), TABLE_WIDTH - 1)
        )
        leave_one_out_counts = (
            np.maximum(counts - one_hot[:, None], 0)
            for one_hot in np.eye(2, dtype=np.float32)
        )
        return np.stack(
            [
                lift - _wilson_lift(remaining_counts, labels)
                for remaining_counts in leave_one_out_counts
            ]
        )

    def _embed(self, rows: np.ndarray) -> np.ndarray:
        return self.embeddings.take(rows, axis=0).reshape(-1, _EMBEDDING_DIM)

    def _convolve(self, embedded: np.ndarray) -> np.ndarray:
        """Compute each filter's activation, excluding its bias, at every position where the widest filter fits."""
        num_positions = len(embedded) - _MAX_FILTER_WIDTH + 1
        activations = self.filters[0] @ embedded[:num_positions].T
        for kernel_pos in range(1, _MAX_FILTER_WIDTH):
            active_filters = slice(
                FILTERS_PER_WIDTH * sum(width <= kernel_pos for width in FILTER_WIDTHS),
                None,
            )
            activations[active_filters] += (
                self.filters[kernel_pos, active_filters]
                @ embedded[kernel_pos : kernel_pos + num_positions].T
            )
        return activations

    def _output(self, features: np.ndarray) -> np.ndarray:
        return 0.5 + 0.5 * np.tanh(
            ((features * self.weights).sum(axis=1) + self.bias) / 2
        )


def _count_texts_per_row(texts: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Count the texts that use each embedding row (its document frequency), per label."""
    counts = np.zeros((2, _PADDING_ROW + 1), np.float32)
    for text, label in zip(texts, labels):
        rows = np.sort(_hash_to_embedding_rows(text), axis=None)
        counts[label, rows[run_offsets(rows)[:-1]]] += 1
    return counts


def _wilson_lift(counts: np.ndarray, labels: np.ndarray, z: int = 3) -> np.ndarray:
    """Return how far the Wilson lower bound on each row's positive rate exceeds the base rate, clipped at 0."""
    totals = counts.sum(axis=0)
    margin = z * np.sqrt(counts[0] * counts[1] / np.maximum(totals, 1) + z * z / 4)
    return np.maximum(
        (counts[1] + z * z / 2 - margin) / (totals + z * z) - float(labels.mean()), 0
    )


def _hash_to_embedding_rows(words: np.ndarray) -> np.ndarray:
    """Map each word to one row per embedding table, using the low 32 bits of its hash."""
    rows = np.empty((len(words), TABLES), np.int32)
    words = mix_hash64(words.astype(np.uint32).astype(np.uint64))
    for table, multiplier in enumerate(
        mix_hash64(np.arange(1, TABLES + 1, dtype=np.uint64)) | np.uint64(1)
    ):
        rows[:, table] = (words * multiplier >> (64 - TABLE_BITS)) + (
            table << TABLE_BITS
        )
    return rows


def _pad_embedding_rows(
    words: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return embedding row indices and updated offsets, padding each text so that no window spans two texts."""
    lengths = np.diff(offsets)
    padded_offsets = lengths_to_offsets(lengths + _MAX_FILTER_WIDTH - 1)
    padded_words = np.zeros(padded_offsets[-1] + _MAX_FILTER_WIDTH - 1, np.uint64)
    is_padding = np.ones(padded_offsets[-1] + _MAX_FILTER_WIDTH - 1, bool)
    word_positions = concat_ranges(padded_offsets[:-1] + _MAX_FILTER_WIDTH - 1, lengths)
    padded_words[word_positions], is_padding[word_positions] = words, False
    rows = _hash_to_embedding_rows(padded_words)
    rows[np.flatnonzero(is_padding)] = _PADDING_ROW
    return rows, padded_offsets
