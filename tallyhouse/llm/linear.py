"""Fit a linear model to a bounded sample using Newton's method."""

from collections.abc import Callable

import numpy as np

# Maps margins to the loss and its first and second derivatives.
Loss = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -values))


def logistic_loss(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the logistic loss and its first and second derivatives."""
    error_probs = sigmoid(-margins)
    return np.logaddexp(0, -margins), -error_probs, error_probs * (1 - error_probs)


def squared_hinge_loss(
    margins: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the squared hinge (SVM) loss and its first and second derivatives, all zero beyond the margin."""
    slack = np.maximum(1 - margins, 0)
    return slack**2, -2 * slack, 2.0 * (slack > 0)


def minimise_margin_loss(
    examples: np.ndarray, loss: Loss, penalty: float | np.ndarray
) -> np.ndarray:
    """Return the weights that minimise ``sum(loss(examples @ weights)) + sum(penalty * weights**2) / 2``."""
    weights = np.zeros(examples.shape[1])

    def objective(candidate: np.ndarray) -> float:
        return loss(examples @ candidate)[0].sum() + (penalty * candidate**2).sum() / 2

    for _ in range(100):
        _, first_derivatives, second_derivatives = loss(examples @ weights)
        gradient = first_derivatives @ examples + penalty * weights
        scaled = examples * np.sqrt(second_derivatives)[:, None]
        step = np.linalg.solve(
            scaled.T @ scaled + penalty * np.eye(len(weights)), gradient
        )
        if gradient @ step < 1e-9:
            break
        current_objective = objective(weights)
        while objective(weights - step) > current_objective:
            step /= 2
        weights -= step
    return weights


def fit_classifier(
    features: np.ndarray, labels: np.ndarray, loss: Loss, penalty: float
) -> tuple[np.ndarray, float]:
    """Fit weights and a weakly regularised intercept. Positive scores predict label 1 and negative scores label 0."""
    signed_features = np.column_stack([features, np.ones(len(features))])
    signed_features[labels == 0] *= -1
    solution = minimise_margin_loss(
        signed_features,
        loss,
        np.append(np.full(features.shape[1], penalty), penalty / 100),
    )
    return solution[:-1], float(solution[-1])
