"""Sparse logistic regression for a sample that fits in memory."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

L1_PENALTY = 0.3
L2_PENALTY = 0.1
# Label smoothing: negative examples are fitted to this probability instead of 0. This keeps the intercept finite on
# separable data, so a feature that only co-occurred with others in training still has an effect on its own.
NEGATIVE_TARGET = 0.05
MAX_ITERATIONS = 150


@dataclass(frozen=True)
class SparseBinaryMatrix:
    """A binary document-feature matrix in COO format, with row indices in ``docs`` and column indices in ``cues``."""

    docs: np.ndarray
    cues: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product: the sum of feature weights for each document."""
        return np.bincount(self.docs, weights[self.cues], self.shape[0])

    def restricted(
        self, row_mask: np.ndarray, column_mask: np.ndarray
    ) -> SparseBinaryMatrix:
        """Select the rows in ``row_mask`` and zero out the columns not in ``column_mask``."""
        mask = row_mask[self.docs] & column_mask[self.cues]
        return SparseBinaryMatrix(
            np.cumsum(row_mask)[self.docs[mask]] - 1,
            self.cues[mask],
            (int(row_mask.sum()), self.shape[1]),
        )


@dataclass(frozen=True)
class LinearModel:
    """A logistic regression model over sparse binary features (cues) and dense numeric inputs."""

    cue_weights: np.ndarray
    input_weights: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls, features: SparseBinaryMatrix, inputs: np.ndarray, labels: np.ndarray
    ) -> LinearModel:
        """Minimize the log loss with an L1 penalty and a non-negativity constraint on the sparse feature weights.

        The constraint prevents benign text from offsetting a positive feature. Each weight is parameterized as a
        square, which makes both the constraint and the penalty smooth. With no positive examples, the model never
        predicts the positive class.
        """
        n_features = features.shape[1]
        targets = np.where(labels, 1.0, NEGATIVE_TARGET)
        base_logit = np.log(NEGATIVE_TARGET / (1 - NEGATIVE_TARGET))
        if not labels.any():
            return cls(np.zeros(n_features), np.zeros(inputs.shape[1]), base_logit)
        dense = np.column_stack([inputs, np.ones(len(labels))])
        # Diagonal preconditioning: parameters that affect many examples take smaller steps.
        support = np.bincount(features.cues, minlength=n_features)
        scale = 1 / np.sqrt(1 + np.concatenate([support, (dense**2).sum(axis=0)]))

        def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
            roots, weights = np.split(params * scale, [n_features])
            logits = features.times(roots**2) + dense @ weights + base_logit
            loss = np.logaddexp(0, logits).sum() - targets @ logits
            residuals = _sigmoid(logits) - targets
            root_gradient = (
                2
                * roots
                * (
                    np.bincount(features.cues, residuals[features.docs], n_features)
                    + L1_PENALTY
                )
            )
            gradient = np.concatenate(
                [root_gradient, residuals @ dense + 2 * L2_PENALTY * weights]
            )
            return (
                loss + L1_PENALTY * roots @ roots + L2_PENALTY * weights @ weights,
                gradient * scale,
            )

        initial_params = np.concatenate([0.3 * (support > 0), np.zeros(dense.shape[1])])
        roots, weights = np.split(
            _minimize_lbfgs(loss_and_gradient, initial_params / scale) * scale,
            [n_features],
        )
        return cls(roots**2, weights[:-1], weights[-1] + base_logit)

    def probabilities(
        self, features: SparseBinaryMatrix, inputs: np.ndarray
    ) -> np.ndarray:
        """Predict the probability of the positive class for each document."""
        return _sigmoid(
            features.times(self.cue_weights)
            + inputs @ self.input_weights
            + self.intercept
        )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimize ``objective`` using limited-memory BFGS with a backtracking line search."""
    loss, gradient = objective(params)
    history = deque(maxlen=10)
    for _ in range(MAX_ITERATIONS):
        direction, alphas = -gradient, []
        for param_delta, grad_delta in reversed(history):
            alphas.append(param_delta @ direction / (param_delta @ grad_delta))
            direction = direction - alphas[-1] * grad_delta
        if history:
            param_delta, grad_delta = history[-1]
            direction = (
                direction * (param_delta @ grad_delta) / (grad_delta @ grad_delta)
            )
        for param_delta, grad_delta in history:
            direction = direction + param_delta * (
                alphas.pop() - grad_delta @ direction / (param_delta @ grad_delta)
            )

        for step in 0.5 ** np.arange(40):
            new_loss, new_gradient = objective(params + step * direction)
            if new_loss <= loss + 1e-4 * step * gradient @ direction:
                break
        if not loss - new_loss > 1e-8 * loss:
            break
        if direction @ (new_gradient - gradient) > 0:
            history.append((step * direction, new_gradient - gradient))
        params = params + step * direction
        loss = new_loss
        gradient = new_gradient
    return params
