"""Logistic regression on a small dense matrix."""

from typing import NamedTuple

import numpy as np

MAX_STEPS = 30
# Process rows in chunks of this size to avoid copying the full matrix.
CHUNK_ROWS = 1024
# Stop fitting when a step would reduce the total loss by less than this.
TOLERANCE = 1e-2


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


class LinearModel(NamedTuple):
    """Predicts the log odds of the positive class for each row of a feature matrix."""

    weights: np.ndarray
    intercept: float

    def __call__(self, features: np.ndarray) -> np.ndarray:
        return features @ self.weights + self.intercept


def _compute_gradient_and_hessian(
    model: LinearModel, features: np.ndarray, labels: np.ndarray
) -> list[np.ndarray]:
    """Return the gradient and Hessian of the total log loss."""
    design = np.column_stack([features, np.ones(len(features), features.dtype)])
    probs = sigmoid(model(features))
    scaled = design * np.sqrt(probs * (1 - probs)).astype(design.dtype)[:, None]
    return [(probs - labels) @ design, scaled.T @ scaled]


def fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    penalty: float | np.ndarray,
    prior: LinearModel | None = None,
) -> LinearModel:
    """Minimise log loss by damped Newton's method, with an L2 ``penalty`` centred on ``prior``.

    The prior defaults to all zeros and is returned if the input is empty.
    """
    prior_weights = np.append(*prior) if prior else np.zeros(features.shape[1] + 1)
    split_indices = range(CHUNK_ROWS, len(labels), CHUNK_ROWS)
    chunks = list(
        zip(np.split(features, split_indices), np.split(labels, split_indices))
    )

    def to_model(weights: np.ndarray) -> LinearModel:
        return LinearModel(weights[:-1], float(weights[-1]))

    def compute_loss(weights: np.ndarray) -> float:
        logits = np.concatenate([to_model(weights)(rows) for rows, _ in chunks])
        log_loss = np.logaddexp(0, logits).sum() - logits @ labels
        return log_loss + (penalty * np.square(weights - prior_weights)).sum() / 2

    weights = prior_weights
    for _ in range(MAX_STEPS):
        gradient = penalty * (weights - prior_weights)
        hessian = penalty * np.eye(len(weights))
        for chunk in chunks:
            chunk_gradient, chunk_hessian = _compute_gradient_and_hessian(
                to_model(weights), *chunk
            )
            gradient = gradient + chunk_gradient
            hessian = hessian + chunk_hessian
        step = np.linalg.solve(hessian, gradient)
        current_loss = compute_loss(weights)
        while (
            gradient @ step >= TOLERANCE and compute_loss(weights - step) > current_loss
        ):
            step /= 2
        weights = weights - step
        if gradient @ step < TOLERANCE:
            break
    return to_model(weights)
