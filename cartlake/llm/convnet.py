"""A small CNN text classifier, based on Kim, "Convolutional Neural Networks for Sentence Classification".

A word's embedding is the sum of the hashed embeddings of the word and its prefixes, so the model generalizes to
inflected and unseen forms. Most hashes share an embedding row; discriminative ones get a dedicated row, since long
clean texts would otherwise trigger them through hash collisions. Filters of several widths are convolved over the
whole text. K-max pooling keeps each filter's top activations, which distinguishes a single occurrence of a word from
repeated ones regardless of text length. A logistic output layer converts the pooled activations to a probability.
"""

from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cartlake.llm.arrays import (
    iter_chunk_bounds,
    mix64,
    split_normalized_words,
    concat_ranges,
    hash_ngrams,
    get_text_buffers,
)

# Bytes of text to process per chunk. Memory usage is roughly 50 times this size.
CHUNK_BYTES = 2**18

_WORD_PREFIX_LENGTHS = (4, 6, 7, 8)
# Z-score range over which a word-label association goes from chance (allowing for multiple testing) to certain.
_CONFIDENCE_RANGE = (3.3, 4.8)


@dataclass(frozen=True)
class ConvNetConfig:
    """Architecture and training hyperparameters. Each embedding row has ``dimensions`` floats."""

    shared_rows: int = 2**16
    own_rows: int = 2**14
    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 4
    pooled_maxima: int = 3
    steps: int = 400
    batch_size: int = 16
    learning_rate: float = 0.02
    embedding_rate: float = 0.05
    seed: int = 0


def _hash_words(texts: pa.Array, blanks: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the word and prefix hashes at each position, and the offsets of the texts.

    Each text is right-padded with ``blanks`` positions (hash 0) so that no filter overlaps the next text.
    """
    words = split_normalized_words(texts)
    offsets = words.first + blanks * np.arange(len(words.first))
    positions = concat_ranges(offsets[:-1], np.diff(words.first))
    hashes = np.zeros((1 + len(_WORD_PREFIX_LENGTHS), offsets[-1]), np.uint32)
    for row, prefix_length in zip(hashes, (None, *_WORD_PREFIX_LENGTHS)):
        row[positions] = mix64(
            words.hashes(prefix_length) + np.uint64((prefix_length or 0) << 32)
        )
    return hashes, offsets


def _select_discriminative_hashes(
    texts: pa.Array, labels: np.ndarray, top_k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``top_k`` hashes that predict label 1, with 0-1 scores combining significance and class purity.

    Near-duplicates would make all their words look discriminative, so texts are deduplicated by 4-gram MinHash.
    """
    by_label = {}, {}
    for start, end in iter_chunk_bounds(get_text_buffers(texts)[1], CHUNK_BYTES):
        hashes, offsets = _hash_words(texts[start:end], blanks=3)
        for doc_hashes, label in zip(
            np.split(hashes, offsets[1:-1], axis=1), labels[start:end]
        ):
            minhash = hash_ngrams(doc_hashes[0].astype(np.uint64), 4).min(
                initial=2**64 - 1
            )
            by_label[label][minhash] = pc.unique(doc_hashes.ravel())
    candidates, positive_counts = pc.value_counts(
        pa.chunked_array(by_label[1].values())
    ).flatten()
    negative_idx = pc.index_in(pa.chunked_array(by_label[0].values()), candidates)
    doc_freq = np.stack(
        [
            np.bincount(negative_idx.drop_null(), minlength=len(candidates)),
            positive_counts,
        ]
    )

    totals = np.array([[len(negative_idx)], [doc_freq[1].sum()]])
    observed = doc_freq / doc_freq.sum(0)
    expected = totals / totals.sum()
    z_scores = np.sqrt(
        np.abs(2 * (doc_freq * np.log(np.maximum(observed, 1e-9) / expected)).sum(0))
    )
    feature_scores = (
        np.interp(z_scores, _CONFIDENCE_RANGE, (0, 1))
        * (observed[1] - expected[1])
        / expected[0]
    )
    top_idx = np.argsort(-feature_scores, kind="stable")[
        : min(top_k, np.count_nonzero(feature_scores > 0))
    ]
    return candidates.to_numpy()[top_idx], feature_scores[top_idx]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values.astype(np.float64)))


class ConvNet:
    """Binary text classifier. An unfitted model scores every text 0.5."""

    def __init__(self, settings: ConvNetConfig = ConvNetConfig()):
        self.settings = settings
        widths = np.repeat(settings.widths, settings.filters_per_width)
        # All filters share one matrix; narrower filters are zero-padded to the maximum width.
        self._reach = (
            np.arange(max(widths) * settings.dimensions)
            < widths[:, None] * settings.dimensions
        )
        self.telling = np.zeros(0, np.uint32)
        self.embeddings = np.zeros(
            (settings.shared_rows + settings.own_rows, settings.dimensions), np.float32
        )
        self.filters = np.zeros(self._reach.shape, np.float32)
        self.filter_bias = np.zeros((len(widths), 1), np.float32)
        self.weights = np.zeros((settings.pooled_maxima, len(widths)), np.float32)
        self.bias = np.zeros(1, np.float32)

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        rows, offsets = self._embedding_rows(texts)
        pooled, _ = self._pool(self._windows(rows), offsets)
        return _sigmoid(self._logits(pooled))

    def _embedding_rows(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        hashes, offsets = _hash_words(texts, blanks=max(self.settings.widths))
        indices = (
            pc.index_in(hashes.ravel(), pa.array(self.telling))
            .fill_null(-1)
            .to_numpy()
            .reshape(hashes.shape)
        )
        return (
            np.where(
                indices < 0,
                hashes % self.settings.shared_rows,
                self.settings.shared_rows + indices,
            ),
            offsets,
        )

    def _windows(self, rows: np.ndarray) -> np.ndarray:
        """Concatenate the word embeddings in a sliding window at each position, sized for the widest filter."""
        width = max(self.settings.widths)
        n_positions = rows.shape[1]
        embedded = np.zeros((n_positions + width, self.settings.dimensions), np.float32)
        for row in rows:
            embedded[:n_positions] += self.embeddings.take(row, axis=0)
        return np.hstack(
            [embedded[shift : shift + n_positions] for shift in range(width)]
        )

    def _pool(
        self, windows: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the top-k ReLU activations, shaped (rank, filter, text), and the flat indices of the positive ones."""
        activations = self.filters @ windows.T + self.filter_bias
        segment_starts = (
            len(windows) * np.arange(len(activations))[:, None] + offsets[:-1]
        ).ravel()
        activations, segment_sizes = activations.ravel(), np.tile(
            np.diff(offsets), len(activations)
        )
        pooled, argmax_indices = [], []
        for _ in range(self.settings.pooled_maxima):
            maxima = np.maximum(np.maximum.reduceat(activations, segment_starts), 0)
            tied_idx = np.flatnonzero(
                activations
                == np.repeat(np.where(maxima > 0, maxima, np.inf), segment_sizes)
            )
            argmax_indices.append(
                tied_idx[np.searchsorted(tied_idx, segment_starts[maxima > 0])]
            )
            activations[argmax_indices[-1]] = 0
            pooled.append(maxima.reshape(len(self.filters), -1))
        return np.stack(pooled), argmax_indices

    def _logits(self, pooled: np.ndarray) -> np.ndarray:
        return (
            np.einsum("rf,rft->t", self.weights.astype(np.float64), pooled) + self.bias
        )

    def fit(
        self, texts: pa.Array, labels: np.ndarray, positive_rate: float
    ) -> "ConvNet":
        """Train on binary labels, calibrating to a population in which the prior of label 1 is ``positive_rate``.

        If either class is missing from the training data, every text scores ``positive_rate``.
        """
        prior_logit = np.log(positive_rate / (1 - positive_rate))
        self.bias[:] = prior_logit
        if len(set(labels)) < 2:
            return self
        settings = self.settings
        rng = np.random.default_rng(self.settings.seed)
        sampling_shift = np.log(labels.mean() / (1 - labels.mean())) - prior_logit

        # Max pooling only backpropagates to the top-activating words, so warm-start embeddings from word counts.
        self.telling, feature_scores = _select_discriminative_hashes(
            texts, labels, settings.own_rows
        )
        self.embeddings[settings.shared_rows :][
            : len(feature_scores), 0
        ] = feature_scores
        self.filters[:] = rng.normal(0, 0.1, self.filters.shape)
        self.filters[:, :: settings.dimensions] += 1
        self.filters *= self._reach
        self.filter_bias[:] = rng.uniform(-1, 0, self.filter_bias.shape)
        self.weights[:] = 1 / self.weights.size

        dense_params = (self.filters, self.filter_bias, self.weights, self.bias)
        moments = [
            (np.zeros_like(param), np.zeros_like(param)) for param in dense_params
        ]
        batches = np.resize(
            rng.permutation(len(labels)), (settings.steps, settings.batch_size)
        )
        for step, batch in zip(count(1), batches):
            rows, offsets = self._embedding_rows(texts.take(batch))
            dense_grads, (active_rows, embedding_grads) = self._gradients(
                rows, offsets, labels[batch], sampling_shift
            )
            decay = 1 - step / (settings.steps + 1)
            for param, grad, (first_moment, second_moment) in zip(
                dense_params, dense_grads, moments
            ):
                first_moment += 0.1 * (grad - first_moment)
                second_moment += 0.01 * (grad**2 - second_moment)
                adam_update = (
                    first_moment
                    / (1 - 0.9**step)
                    / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-4)
                )
                param -= decay * settings.learning_rate * adam_update
            for row in active_rows:
                np.subtract.at(
                    self.embeddings,
                    row,
                    decay * settings.embedding_rate * embedding_grads,
                )
            self.embeddings[0] = 0
        return self

    def _gradients(
        self,
        rows: np.ndarray,
        offsets: np.ndarray,
        labels: np.ndarray,
        logit_shift: float = 0.0,
    ) -> tuple:
        """Compute mean log loss gradients for the filters, filter bias, weights, bias and active embedding rows."""
        windows = self._windows(rows)
        pooled, argmax_indices = self._pool(windows, offsets)
        logit_grads = (_sigmoid(self._logits(pooled) + logit_shift) - labels) / len(
            labels
        )

        rank = np.repeat(
            np.arange(len(argmax_indices)), [len(indices) for indices in argmax_indices]
        )
        filter_idx, position = np.divmod(np.concatenate(argmax_indices), len(windows))
        activation_grads = np.zeros((len(self.filters), len(position)), np.float32)
        text_idx = np.searchsorted(offsets, position, side="right") - 1
        activation_grads[filter_idx, np.arange(len(position))] = (
            logit_grads[text_idx] * self.weights[rank, filter_idx]
        )

        dense_grads = (
            (activation_grads @ windows[position]) * self._reach,
            activation_grads.sum(1, keepdims=True),
            pooled @ logit_grads,
            logit_grads.sum(keepdims=True),
        )
        window_positions = np.minimum(
            position[:, None] + np.arange(max(self.settings.widths)), len(windows) - 1
        )
        embedding_grads = (activation_grads.T @ self.filters).reshape(
            -1, self.settings.dimensions
        )
        return dense_grads, (rows[:, window_positions.ravel()], embedding_grads)
