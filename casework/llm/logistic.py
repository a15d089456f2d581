"""In-memory logistic regression on a bounded, sparse sample, for models needing many small fits.

Running each iteration as a Spark job would cost far more in scheduling than in computation.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

NEWTON_STEPS = 30
CONJUGATE_GRADIENT_STEPS = 50
TOLERANCE = 1e-4


@dataclass(frozen=True)
class DesignMatrix:
    """A feature matrix of `n_terms` sparse binary columns followed by the `dense` columns.

    The sparse part is stored in coordinate (COO) format, with ones at (`rows`, `terms`).
    """

    rows: np.ndarray
    terms: np.ndarray
    n_terms: int
    dense: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product `X @ weights`."""
        sparse = np.bincount(self.rows, weights[self.terms], len(self.dense))
        return sparse + self.dense @ weights[self.n_terms :]

    def transposed_times(self, values: np.ndarray) -> np.ndarray:
        """Return the product `X.T @ values`, where `values` has one entry per row."""
        sparse = np.bincount(self.terms, values[self.rows], self.n_terms)
        return np.concatenate([sparse, values @ self.dense])


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic(
    design: DesignMatrix, labels: np.ndarray, train_mask: np.ndarray, l2_penalty: float
) -> np.ndarray:
    """Fit L2-regularised logistic regression by Newton's method and return the weights.

    Minimises the log loss over the rows in `train_mask` plus `l2_penalty / 2 * ||weights||^2`.
    """

    def compute_loss(weights: np.ndarray) -> float:
        logits = design.times(weights)
        row_losses = np.logaddexp(0, logits) - labels * logits
        return train_mask @ row_losses + l2_penalty / 2 * (weights @ weights)

    def compute_newton_step(weights: np.ndarray) -> np.ndarray:
        probabilities = sigmoid(design.times(weights))
        curvature = train_mask * probabilities * (1 - probabilities)
        return _solve_conjugate_gradient(
            lambda v: design.transposed_times(curvature * design.times(v))
            + l2_penalty * v,
            design.transposed_times(train_mask * (probabilities - labels))
            + l2_penalty * weights,
        )

    weights = np.zeros(design.n_terms + design.dense.shape[1])
    for _ in range(NEWTON_STEPS):
        step = compute_newton_step(weights)
        current_loss = compute_loss(weights)
        while compute_loss(weights - step) > current_loss:
            step /= 2
        weights = weights - step
        if np.abs(step).max() < TOLERANCE:
            break
    return weights


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Solve `A @ x = rhs` for a positive definite `A`, where `matvec(v)` returns `A @ v`."""
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs
    for _ in range(CONJUGATE_GRADIENT_STEPS):
        residual_norm_sq = residual @ residual
        if residual_norm_sq < TOLERANCE**3:
            break
        product = matvec(direction)
        step_size = residual_norm_sq / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = residual + (residual @ residual) / residual_norm_sq * direction
    return solution
