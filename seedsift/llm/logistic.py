"""Logistic regression on a bounded sample that fits in the memory of a single process."""

import numpy as np

_MAX_STEPS = 50
_TOLERANCE = 1e-8


def probability(log_odds: np.ndarray) -> np.ndarray:
    """Compute the logistic (sigmoid) function without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    ridge: float,
    prior: np.ndarray | None = None,
) -> np.ndarray:
    """Fit L2-regularised logistic regression with damped Newton steps and return the weights.

    Minimises the summed log loss plus ``ridge / 2`` times the squared distance from ``prior``.
    To fit an intercept, include a column of ones in ``features``.
    """
    prior = np.zeros(features.shape[1]) if prior is None else prior

    def compute_loss(weights: np.ndarray) -> float:
        log_odds = features @ weights
        log_loss = np.logaddexp(0, log_odds) - targets * log_odds
        return log_loss.sum() + ridge / 2 * np.square(weights - prior).sum()

    weights = prior
    for _ in range(_MAX_STEPS):
        probs = probability(features @ weights)
        gradient = (probs - targets) @ features + ridge * (weights - prior)
        scaled = features * np.sqrt(probs * (1 - probs))[:, None]
        step = np.linalg.solve(scaled.T @ scaled + ridge * np.eye(len(prior)), gradient)
        if step @ gradient < _TOLERANCE:
            break
        while compute_loss(weights - step) > compute_loss(weights):
            step /= 2
        weights = weights - step
    return weights
