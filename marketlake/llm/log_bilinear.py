"""A log-bilinear language model over integer token ids, local to a single task.

The context token embeddings are projected linearly to a predicted vector. A token's score is its
log frequency plus the dot product of its output embedding with that vector (Mnih and Hinton, 2007).
The softmax is class-factored: tokens are arranged in a square grid, and the model predicts a row
and then a column, so exact normalisation takes two small matrix products. Training avoids
normalisation by fitting both factors with noise-contrastive estimation (NCE) (Mnih and Teh, 2012;
Baltescu and Blunsom, 2015).
"""

from __future__ import annotations

import math
from collections.abc import Iterable

import numpy as np

from marketlake.llm.arrays import run_start_mask
from marketlake.llm.logistic import sigmoid

_NOISE_SAMPLES = 2
_NOISE_QUANTILES = 1 << 13
_STEP_TOKENS = 2048
_PRODUCT_TOKENS = 1024
_INITIAL_SCALE = 0.1
_MAX_EXPONENT = 80


class LogBilinear:
    """A model initialised from token counts. Weights are views of the flat `parameters` array."""

    def __init__(
        self, counts: np.ndarray, context: int, dimensions: int, seed: int = 0
    ):
        if dimensions % 2:
            raise ValueError("The number of dimensions must be even.")
        self.context = context
        self._dimensions = dimensions
        self._side = side = math.isqrt(len(counts) - 1) + 1
        grid = np.pad(counts.astype(float), (0, side * side - len(counts))).reshape(
            side, side
        )
        # One softmax factor over the columns of each row, plus a final one over the rows.
        factor_counts = np.vstack([grid, grid.sum(axis=1)])
        self._frequencies = factor_counts / np.maximum(
            factor_counts.sum(axis=1, keepdims=True), 1e-9
        )

        num_rows = side * side + context * dimensions + (side + 1) * side
        self.parameters = np.zeros(num_rows * dimensions, np.float32)
        inputs, projection, _ = self._weights()
        inputs[:] = np.random.default_rng(seed).normal(0, _INITIAL_SCALE, inputs.shape)
        projection[:] = np.tile(np.eye(dimensions), (context, 1))

    def train(
        self, examples: Iterable[tuple[np.ndarray, np.ndarray]], rate: float, seed: int
    ) -> int:
        """Run one AdaGrad epoch over (contexts, targets) arrays and return the example count."""
        self.parameters = self.parameters.copy()
        rng = np.random.default_rng(seed)
        quantiles = (np.arange(_NOISE_QUANTILES) + 0.5) / _NOISE_QUANTILES
        noise_table = [
            np.searchsorted(np.cumsum(row)[:-1], quantiles) for row in self._frequencies
        ]
        noise_table = np.array(noise_table, np.min_scalar_type(self._side))
        accumulators = [
            np.ones(len(weights), np.float32) for weights in self._weights()
        ]
        num_examples = 0
        for contexts, targets in examples:
            num_examples += len(targets)
            order = rng.permutation(len(targets))
            for batch in np.array_split(order, math.ceil(len(order) / _STEP_TOKENS)):
                candidates = self._rivals(targets.take(batch), noise_table, rng)
                gradients = self._gradients(contexts.take(batch, axis=0), candidates)
                for weights, acc, (rows, gradient) in zip(
                    self._weights(), accumulators, gradients
                ):
                    acc[rows] += (
                        np.einsum("ij,ij->i", gradient, gradient) / self._dimensions
                    )
                    gradient *= (rate / np.sqrt(acc.take(rows)))[:, None]
                    _as_row_view(weights).put(
                        rows, _as_row_view(weights.take(rows, 0) - gradient)
                    )
        return num_examples

    def log_probabilities(
        self, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each target token given its context."""
        rows, columns = np.divmod(targets, self._side)
        order = np.argsort(rows.astype(np.uint16), kind="stable")
        batch_starts = run_start_mask(rows[order]) | (
            np.arange(len(order)) % _PRODUCT_TOKENS == 0
        )
        outputs = self._weights()[2].reshape(-1, self._side, self._dimensions)
        frequencies = self._frequencies.astype(np.float32)
        log_probs = np.log(
            frequencies[self._side, rows] * frequencies.take(targets), dtype=float
        )
        for batch in np.split(order, np.flatnonzero(batch_starts))[1:]:
            _, predictions = self._predict(contexts.take(batch, axis=0))
            row = rows[batch[0]]
            offsets = np.arange(len(batch)) * self._side
            ratios = 1.0
            for factor, labels in ((self._side, row), (row, columns[batch])):
                scores = predictions @ outputs[factor].T
                if scores.max() > _MAX_EXPONENT:
                    scores -= np.maximum(
                        scores.max(axis=1, keepdims=True) - _MAX_EXPONENT, 0
                    )
                true_weights = np.exp(scores.take(offsets + labels), dtype=float)
                ratios = (
                    ratios
                    * true_weights
                    / (np.exp(scores, out=scores) @ frequencies[factor])
                )
            log_probs[batch] += np.log(ratios)
        return log_probs

    def _weights(self) -> list[np.ndarray]:
        """Return views of the input embeddings, per-position projections and output embeddings."""
        vectors = self.parameters.reshape(-1, self._dimensions)
        vocab_size = self._side * self._side
        output_start = vocab_size + self.context * self._dimensions
        return [
            vectors[:vocab_size],
            vectors[vocab_size:output_start],
            vectors[output_start:],
        ]

    def _predict(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated input embeddings and predictions, with component 0 = 1 for a bias."""
        inputs, projection, _ = self._weights()
        context_vectors = inputs.take(contexts, axis=0).reshape(len(contexts), -1)
        predictions = context_vectors @ projection
        predictions[:, 0] = 1
        return context_vectors, predictions

    def _rivals(
        self, targets: np.ndarray, noise_table: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Return output embedding indices: the true row and column, then noise samples for both."""
        rows, columns = np.divmod(targets, self._side)
        factors = np.stack([np.full_like(rows, self._side), rows])
        draws = rng.integers(_NOISE_QUANTILES, size=(_NOISE_SAMPLES, *factors.shape))
        labels = np.concatenate(
            [[(rows, columns)], noise_table.take(factors * _NOISE_QUANTILES + draws)]
        )
        return (factors * self._side + labels).reshape(-1, len(targets))

    def _gradients(
        self, contexts: np.ndarray, candidates: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the sparse NCE loss gradient as (row indices, values) for each of `_weights`.

        Noise is sampled from the unigram frequencies, so their logs cancel in the NCE logits.
        """
        _, projection, outputs = self._weights()
        context_vectors, predictions = self._predict(contexts)
        vectors = outputs.take(candidates, axis=0)
        errors = sigmoid(
            np.einsum("rtd,td->rt", vectors, predictions) - math.log(_NOISE_SAMPLES)
        )
        errors[:2] -= 1
        prediction_grad = np.einsum("rt,rtd->td", errors, vectors)
        prediction_grad[:, 0] = 0
        return [
            _sum_by_row(contexts.ravel(), prediction_grad @ projection.T),
            (np.arange(len(projection)), context_vectors.T @ prediction_grad),
            _sum_by_row(
                candidates.ravel(), np.einsum("rt,td->rtd", errors, predictions)
            ),
        ]


def _sum_by_row(
    rows: np.ndarray, gradients: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sum gradients by row. `np.add.at` costs per element, so float pairs are added as complex."""
    pairs = gradients.reshape(len(rows), -1).view(np.complex64)
    slots = np.bincount(rows)
    unique_rows = np.flatnonzero(slots > 0)
    slots[unique_rows] = np.arange(len(unique_rows))
    sums = np.zeros((len(unique_rows), pairs.shape[1]), np.complex64)
    flat_indices = (
        np.arange(sums.size).reshape(sums.shape).take(slots.take(rows), axis=0)
    )
    np.add.at(sums.reshape(-1), flat_indices.reshape(-1), pairs.reshape(-1))
    return unique_rows, sums.view(np.float32)


def _as_row_view(matrix: np.ndarray) -> np.ndarray:
    """View each row as a single element so that it is copied in one operation."""
    return matrix.view(f"V{matrix.shape[1] * matrix.itemsize}")
