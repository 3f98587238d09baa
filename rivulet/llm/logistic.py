"""Logistic regression on a bounded training table, fitted with numpy on the driver."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -500, 500)))


def fit_logistic(features: np.ndarray, targets: np.ndarray, penalty: float, steps: int = 400) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise the mean log loss plus ``penalty`` / 2 times the squared weights.

    ``targets`` may be probabilities. Accelerated gradient descent; the bias carries no penalty. Without rows
    all weights are 0.
    """
    count, size = features.shape
    if not count:
        return np.zeros(size), 0.0
    rows = np.hstack([features, np.ones((count, 1))]).astype(np.float64)
    return _minimise(lambda w: rows @ w, lambda r: rows.T @ r, targets, size, penalty, steps)


def fit_sparse_logistic(
    row: np.ndarray, column: np.ndarray, size: int, targets: np.ndarray, penalty: float, steps: int
) -> tuple[np.ndarray, float]:
    """The same for a table of ``size`` columns that is 1 at each (row, column) and 0 elsewhere."""
    count = len(targets)
    return _minimise(
        lambda w: np.bincount(row, w[column], count) + w[-1],
        lambda r: np.append(np.bincount(column, r[row], size), r.sum()),
        targets,
        size,
        penalty,
        steps,
    )


def _minimise(
    times: Callable[[np.ndarray], np.ndarray],
    transposed: Callable[[np.ndarray], np.ndarray],
    targets: np.ndarray,
    size: int,
    penalty: float,
    steps: int,
) -> tuple[np.ndarray, float]:
    """Fit to a table given by its products with weights and with residuals; the last weight is the bias."""
    count = len(targets)
    decay = np.append(np.full(size, penalty), 0.0)
    # A few power steps bound the curvature and with it the step length.
    direction = np.ones(size + 1)
    for _ in range(12):
        direction = transposed(times(direction))
        top = np.linalg.norm(direction)
        direction /= top
    rate = 1 / (0.3 * top / count + penalty)
    now = ahead = np.zeros(size + 1)
    for step in range(steps):
        slope = transposed(sigmoid(times(ahead)) - targets) / count + decay * ahead
        following = ahead - rate * slope
        ahead = following + step / (step + 3) * (following - now)
        now = following
    return now[:-1], float(now[-1])
