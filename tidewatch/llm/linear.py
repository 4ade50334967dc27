"""Linear classifiers fitted on a small in-memory sample by accelerated gradient descent."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np


class Loss(NamedTuple):
    """Derivative of a loss by the margin, and the most its derivative can change per unit of margin."""

    slope: Callable[[np.ndarray], np.ndarray]
    curvature: float


#: The squared hinge loss of a support vector machine.
HINGE = Loss(lambda margins: -2 * np.maximum(0, 1 - margins), 2.0)
#: The logistic loss, whose margins are log-odds.
LOGISTIC = Loss(lambda margins: -1 / (1 + np.exp(np.clip(margins, -30, 30))), 0.25)


def fit_linear(rows: np.ndarray, positive: np.ndarray, loss: Loss, penalty: float = 1e-4,
               steps: int = 400) -> tuple[np.ndarray, float]:
    """Weights and intercept that separate `positive` rows from the rest.

    The step size comes from the sample's largest singular value, so features
    of any scale converge.  A sample of one class gives an intercept alone.
    """
    if positive.all() or not positive.any():
        return np.zeros(rows.shape[1]), 4.0 if len(positive) and positive.all() else -4.0
    sign = np.where(positive, 1.0, -1.0)
    rows = np.hstack([rows, np.ones((len(rows), 1), rows.dtype)])
    direction = np.ones(rows.shape[1], rows.dtype)
    for _ in range(30):
        direction = (rows @ direction) @ rows
        direction /= np.linalg.norm(direction)
    rate = 1 / (1.1 * loss.curvature * np.linalg.norm(rows @ direction) ** 2 / len(rows) + penalty)
    shrunk = np.append(np.full(rows.shape[1] - 1, penalty), 0.0)
    weights, ahead = np.zeros(rows.shape[1]), np.zeros(rows.shape[1])
    for step in range(steps):
        pull = sign * loss.slope(sign * (rows @ ahead.astype(rows.dtype))) / len(rows)
        before, weights = weights, ahead - rate * (pull.astype(rows.dtype) @ rows + shrunk * ahead)
        ahead = weights + step / (step + 3) * (weights - before)
    return weights[:-1], float(weights[-1])
