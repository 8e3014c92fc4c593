"""Logistic regression on a small dense sample."""

from __future__ import annotations

import numpy as np

_MAX_STEPS = 50
_TOLERANCE = 1e-6


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    ridge: float,
    prior: np.ndarray | None = None,
) -> np.ndarray:
    """Fit weights that minimise log loss plus the L2 penalty `ridge / 2 * ||weights - prior||^2`.

    Uses Newton's method with step halving. Returns the prior if there are no rows.
    """
    prior = np.zeros(features.shape[1]) if prior is None else np.asarray(prior, float)

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        penalty = ridge / 2 * np.square(weights - prior).sum()
        return np.logaddexp(0, logits).sum() - logits @ labels + penalty

    weights = prior
    for _ in range(_MAX_STEPS):
        probabilities = sigmoid(features @ weights)
        gradient = features.T @ (probabilities - labels) + ridge * (weights - prior)
        hessian = (features.T * (probabilities * (1 - probabilities))) @ features
        step = np.linalg.solve(hessian + ridge * np.eye(len(prior)), gradient)
        while np.abs(step).max() > _TOLERANCE and loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
        if np.abs(step).max() <= _TOLERANCE:
            break
    return weights
