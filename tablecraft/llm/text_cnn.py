"""A small convolutional text classifier in NumPy, based on Kim (2014).

Each word is hashed in full and by two prefixes, so inflected forms share parameters. A word vector
has a trainable part, the sum of the three hashed embeddings, and a static part, each hash's
log-odds gain for the positive class in the training data. The static features steer max pooling
toward discriminative words from the first step; without them the model would overfit to rare words.
Filters of several widths are convolved over the full text and max-pooled into a logistic output.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tablecraft.llm.arrays import RaggedArray, mix64, ranges
from tablecraft.llm.words import split_alphanumeric, slice_by_bytes

PREFIX_BYTES = (4, 6)
HASHES_PER_WORD = 1 + len(PREFIX_BYTES)

# Bucket reserved for padding between texts. Its vector is always zero.
PADDING_BUCKET = 0

# Pseudocount, in texts, for smoothing each hash's positive rate toward the base rate.
PRIOR_TEXTS = 6


@dataclass(frozen=True)
class CnnSettings:
    """Hyperparameters for the network architecture and Adagrad training.

    A ``word_dropout`` fraction of steps uses only prefix log-odds, to simulate unseen words.
    """

    buckets: int = 2**20
    dimensions: int = 4
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 6
    steps: int = 500
    batch_size: int = 24
    learning_rate: float = 0.1
    embedding_rate: float = 0.002
    word_dropout: float = 0.25
    seed: int = 0


class TextCnn:
    """A binary CNN text classifier. Until trained, it predicts a probability near 0 for any text."""

    def __init__(self, settings: CnnSettings = CnnSettings()) -> None:
        self._settings = settings
        self._reach = max(settings.widths)
        rng = np.random.default_rng(settings.seed)
        widths = np.repeat(settings.widths, settings.filters_per_width)
        channels = HASHES_PER_WORD + settings.dimensions

        # All filters share one array padded to the maximum width; unused taps are masked to zero.
        self._taps = (np.arange(self._reach)[:, None] < widths)[:, :, None]
        kernels = rng.normal(0, 0.1, (self._reach, len(widths), channels))
        kernels[0, :, :HASHES_PER_WORD] += rng.dirichlet(
            [0.5] * HASHES_PER_WORD, len(widths)
        )
        self.evidence = np.zeros(settings.buckets, np.float32)
        self.embeddings = np.zeros((settings.buckets, settings.dimensions), np.float32)
        self.weights = {
            "kernels": (kernels * self._taps).astype(np.float32),
            "biases": np.full(len(widths), -0.5, np.float32),
            "output": np.full(len(widths), 1 / len(widths), np.float32),
            "intercept": np.full(1, -4, np.float32),
        }

    def hashed(self, texts: pa.Array) -> RaggedArray:
        """Return each word's hash buckets, padding every text so that no filter spans two texts."""
        words = split_alphanumeric(texts)
        prefix_hashes = [
            mix64(words.heads >> 8 * (8 - size), size) for size in PREFIX_BYTES
        ]
        hashes = np.stack([words.hashes, *prefix_hashes], axis=1)
        n_words = np.diff(words.bounds)
        sizes = n_words + self._reach
        rows = RaggedArray.of_sizes(
            np.full((sizes.sum(), HASHES_PER_WORD), PADDING_BUCKET, np.int32), sizes
        )
        buckets = ((hashes >> 32) * (self._settings.buckets - 1) >> 32) + 1
        rows.values[ranges(rows.bounds[:-1], n_words)] = buckets
        return rows

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Predict the positive-class probability of each full text. Nulls are treated as empty."""
        result = np.zeros(len(texts))
        for span in slice_by_bytes(texts):
            rows = self.hashed(texts[span])
            feature_maps = self._convolve(
                self._vectors(rows, self.evidence.take(rows.values))
            )
            windows = np.stack(
                [rows.bounds[:-1], rows.bounds[1:] - self._reach + 1], axis=1
            )
            pooled = np.maximum.reduceat(feature_maps, windows.ravel()[:-1], axis=1)[
                :, ::2
            ]
            result[span] = self._decide(pooled.T)[1]
        return result

    def fit(self, texts: pa.Array, labels: np.ndarray) -> None:
        """Train on full texts and boolean labels. This is a no-op unless both classes are present."""
        if labels.all() or not labels.any():
            return
        settings = self._settings
        rows = RaggedArray.stacked(
            [self.hashed(texts[span]) for span in slice_by_bytes(texts)]
        )
        doc_counts, positive_counts = self._holders(rows, labels)
        base_rate = labels.mean()
        self.evidence = _log_odds_gain(positive_counts, doc_counts, base_rate)
        # Train on leave-one-out log-odds to avoid target leakage and match inference on new texts.
        loo_log_odds = np.stack(
            [
                _log_odds_gain(positive_counts - label, doc_counts - 1, base_rate)
                for label in (0, 1)
            ]
        )

        rng = np.random.default_rng(settings.seed)
        class_indices = [np.flatnonzero(labels), np.flatnonzero(~labels)]
        sample_sizes = [
            settings.batch_size // 3,
            settings.batch_size - settings.batch_size // 3,
        ]
        sq_grad_sums = {
            name: np.full_like(value, 1e-3) for name, value in self.weights.items()
        }
        embedding_sq_grad_sums = np.full((settings.buckets, 1), 1e-4, np.float32)
        for _ in range(settings.steps):
            batch_indices = np.concatenate(
                [rng.choice(*args) for args in zip(class_indices, sample_sizes)]
            )
            batch = rows.take(batch_indices)
            targets = labels[batch_indices].astype(np.intp)
            log_odds = loo_log_odds[targets[batch.owners(), None], batch.values]
            log_odds[:, 0] *= rng.random() >= settings.word_dropout
            weight_grads, buckets, embedding_grads = self.gradients(
                batch, log_odds, targets
            )
            for name, grad in weight_grads.items():
                sq_grad_sums[name] += grad**2
                self.weights[name] -= (
                    settings.learning_rate * grad / np.sqrt(sq_grad_sums[name])
                )
            embedding_sq_grad_sums[buckets] += (embedding_grads**2).mean(
                axis=1, keepdims=True
            )
            updates = embedding_grads / np.sqrt(embedding_sq_grad_sums[buckets])
            self.embeddings[buckets] -= settings.embedding_rate * updates
            self.embeddings[PADDING_BUCKET] = 0

    def gradients(
        self, batch: RaggedArray, log_odds: np.ndarray, targets: np.ndarray
    ) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]:
        """Compute mean log loss gradients for the weights and the buckets selected by max pooling."""
        vectors = self._vectors(batch, log_odds)
        feature_maps = self._convolve(vectors)
        windows = zip(batch.bounds[:-1], batch.bounds[1:] - self._reach + 1)
        max_indices = np.stack(
            [
                start + feature_maps[:, start:end].argmax(axis=1)
                for start, end in windows
            ]
        )
        hidden, predictions = self._decide(
            feature_maps[np.arange(len(feature_maps)), max_indices]
        )

        logit_grads = (predictions - targets) / len(targets)
        pooled_grads = logit_grads[:, None] * self.weights["output"] * (hidden > 0)
        word_indices = max_indices + np.arange(self._reach)[:, None, None]
        weight_grads = {
            "kernels": np.einsum("tf,otfc->ofc", pooled_grads, vectors[word_indices])
            * self._taps,
            "biases": pooled_grads.sum(axis=0),
            "output": logit_grads @ hidden,
            "intercept": logit_grads.sum(keepdims=True),
        }
        embedding_kernels = self.weights["kernels"][:, :, HASHES_PER_WORD:]
        word_grads = np.einsum("tf,ofc->otfc", pooled_grads, embedding_kernels)
        buckets, inverse = np.unique(batch.values[word_indices], return_inverse=True)
        embedding_grads = np.zeros((len(buckets), self._settings.dimensions))
        np.add.at(embedding_grads, inverse, word_grads[:, :, :, None, :])
        return weight_grads, buckets, embedding_grads

    def _holders(
        self, rows: RaggedArray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each bucket's document frequency, overall and in the positive class."""
        counts = np.zeros((2, self._settings.buckets), np.int32)
        for index, label in enumerate(labels):
            counts[int(label), rows.row(index)] += 1
        return counts.sum(axis=0), counts[1]

    def _vectors(self, rows: RaggedArray, log_odds: np.ndarray) -> np.ndarray:
        word_embeddings = sum(
            self.embeddings.take(buckets, axis=0) for buckets in rows.values.T
        )
        return np.concatenate([log_odds, word_embeddings], axis=1)

    def _convolve(self, vectors: np.ndarray) -> np.ndarray:
        """Return the feature maps, with one row per filter and one column per window position."""
        n_windows = len(vectors) - self._reach + 1
        first_taps, *remaining_taps = self.weights["kernels"]
        feature_maps = first_taps @ vectors[:n_windows].T
        for offset, taps in enumerate(remaining_taps, 1):
            feature_maps += taps @ vectors[offset : offset + n_windows].T
        return feature_maps

    def _decide(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled.astype(np.float64) + self.weights["biases"], 0)
        logits = hidden @ self.weights["output"] + self.weights["intercept"]
        return hidden, np.exp(-np.logaddexp(0, -logits))


def _log_odds_gain(
    positive_counts: np.ndarray, doc_counts: np.ndarray, base_rate: float
) -> np.ndarray:
    """Return each bucket's smoothed log-odds gain for the positive class, floored at zero."""
    positive_weight = np.maximum(positive_counts, 0) / base_rate + PRIOR_TEXTS
    negative_weight = (
        np.maximum(doc_counts - positive_counts, 0) / (1 - base_rate) + PRIOR_TEXTS
    )
    log_odds = np.maximum(np.log(positive_weight / negative_weight), 0).astype(
        np.float32
    )
    log_odds[PADDING_BUCKET] = 0
    return log_odds
