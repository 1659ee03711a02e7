"""Calibrate raw scores into probabilities with logistic regression on a histogram of labelled outcomes."""

import numpy as np

_MAX_ITERATIONS = 100
_CONVERGENCE_TOLERANCE = 1e-9


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, counts: np.ndarray, ridge: float = 0.1
) -> tuple[np.ndarray, float]:
    """Fit an L2-regularised logistic regression and return its weights and loss. ``counts`` are sample weights."""

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            counts @ (np.logaddexp(0, logits) - labels * logits)
            + ridge / 2 * weights @ weights
        )

    weights = np.zeros(features.shape[1])
    for _ in range(_MAX_ITERATIONS):
        probs = sigmoid(features @ weights)
        gradient = features.T @ (counts * (probs - labels)) + ridge * weights
        hessian = (
            features.T * counts * probs * (1 - probs)
        ) @ features + ridge * np.eye(len(weights))
        newton_step = np.linalg.solve(hessian, gradient)
        # Use a line search, since a full Newton step can overshoot when the classes are almost separable.
        next_weights = min(
            (weights - newton_step / 2**halvings for halvings in range(6)), key=loss
        )
        if loss(weights) - loss(next_weights) < _CONVERGENCE_TOLERANCE:
            break
        weights = next_weights
    return weights, loss(weights)
