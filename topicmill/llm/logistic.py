"""Logistic regression on a bounded sample, with sparse binary and dense numeric features."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from topicmill.llm.words import segment_sums

_LBFGS_HISTORY_SIZE = 12
_CONVERGENCE_TOLERANCE = 1e-5


class DesignMatrix(NamedTuple):
    """A feature matrix. Each row has sparse feature ``ids`` below ``n_ids`` and dense ``numbers``."""

    ids: np.ndarray
    lengths: np.ndarray
    n_ids: int
    numbers: np.ndarray

    @classmethod
    def of_numbers(cls, *columns: np.ndarray) -> DesignMatrix:
        dense_features = np.column_stack(columns)
        return cls(
            np.zeros(0, np.int64),
            np.zeros(len(dense_features), np.int64),
            0,
            dense_features,
        )

    def scores(self, weights: np.ndarray) -> np.ndarray:
        return (
            segment_sums(weights[self.ids], self.lengths)
            + self.numbers @ weights[self.n_ids :]
        )

    def totals(self, row_weights: np.ndarray) -> np.ndarray:
        """Return each feature's weighted sum over all rows, i.e. ``X.T @ row_weights``."""
        sparse_totals = np.bincount(
            self.ids, np.repeat(row_weights, self.lengths), self.n_ids
        )
        return np.concatenate([sparse_totals, row_weights @ self.numbers])


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def fit_logistic(
    design: DesignMatrix,
    labels: np.ndarray,
    ridge: float,
    offset: np.ndarray | float = 0.0,
) -> np.ndarray:
    """Fit L2-regularized weights whose scores plus ``offset`` predict the log odds of ``labels``."""
    # Rescale features by frequency; otherwise rare features converge very slowly.
    squared_norms = design._replace(numbers=design.numbers**2).totals(
        np.ones(len(labels))
    )
    scale = (1 + squared_norms) ** -0.25

    def loss_and_gradient(scaled_weights: np.ndarray) -> tuple[float, np.ndarray]:
        weights = scaled_weights * scale
        log_odds = design.scores(weights) + offset
        loss = (
            np.logaddexp(0, log_odds).sum()
            - labels @ log_odds
            + ridge * weights @ weights / 2
        )
        return (
            loss,
            (design.totals(sigmoid(log_odds) - labels) + ridge * weights) * scale,
        )

    return _minimize(loss_and_gradient, np.zeros(len(scale))) * scale


def _minimize(objective: Callable, params: np.ndarray) -> np.ndarray:
    """Run L-BFGS on a strictly convex objective that returns its value and gradient."""
    loss, gradient = objective(params)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    while True:
        step = -_apply_inverse_hessian(gradient, history)
        while (trial := objective(params + step))[0] > loss + 1e-4 * (gradient @ step):
            step /= 2
        if loss - trial[0] <= _CONVERGENCE_TOLERANCE * (1 + loss):
            return params + step
        history.append((step, trial[1] - gradient))
        params, (loss, gradient) = params + step, trial


def _apply_inverse_hessian(vector: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return vector / (1 + np.linalg.norm(vector))
    alphas = []
    for step, gradient_delta in reversed(history):
        alphas.append(step @ vector / (step @ gradient_delta))
        vector = vector - alphas[-1] * gradient_delta
    step, gradient_delta = history[-1]
    vector = vector * (step @ gradient_delta) / (gradient_delta @ gradient_delta)
    for step, gradient_delta in history:
        vector = (
            vector
            + (alphas.pop() - gradient_delta @ vector / (step @ gradient_delta)) * step
        )
    return vector
