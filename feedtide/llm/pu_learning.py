"""Train a linear classifier with positive-unlabelled (PU) learning.

Follows Kiryo et al., "Positive-unlabeled learning with non-negative risk estimator" (2017). The
negative risk cannot be observed directly, so it is estimated as the loss of classifying all unlabelled
examples as negative, minus the same loss on the positives weighted by the class prior. Overfitting
drives this estimate below zero, so it is clipped at zero.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix with ``count`` rows, stored in coordinate (COO) format."""

    count: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with ``weights``."""
        return np.bincount(self.rows, self.values * weights[self.columns], self.count)

    def weighted_sum(self, row_weights: np.ndarray, num_columns: int) -> np.ndarray:
        """Return the sum of the rows, weighted by ``row_weights``."""
        return np.bincount(
            self.columns, self.values * row_weights[self.rows], num_columns
        )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


def risk_gradients(
    positive: np.ndarray, unlabelled: np.ndarray, prior: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradient of the non-negative risk (sigmoid loss) with respect to each example's margin.

    If the estimated negative risk is below zero, return gradients that push it back towards zero instead.
    """
    positive_probs = sigmoid(positive)
    unlabelled_probs = sigmoid(unlabelled)
    positive_grads = prior * positive_probs * (1 - positive_probs) / len(positive)
    unlabelled_grads = unlabelled_probs * (1 - unlabelled_probs) / len(unlabelled)
    if unlabelled_probs.mean() < prior * positive_probs.mean():
        return positive_grads, -unlabelled_grads
    return -2 * positive_grads, unlabelled_grads


def fit_linear(
    positive: SparseMatrix,
    unlabelled: SparseMatrix,
    prior: float,
    initial_params: np.ndarray,
    num_steps: int = 300,
    learning_rate: float = 0.03,
    l2_penalty: float = 1e-4,
) -> np.ndarray:
    """Minimise the risk with Adam, starting from ``initial_params`` (the weights followed by the bias).

    Weights are constrained to be non-negative so that harmless words cannot offset harmful ones, and
    are regularised towards their initial values with strength ``l2_penalty``.
    """
    params, num_features = initial_params.astype(float), len(initial_params) - 1
    moment1 = np.zeros_like(params)
    moment2 = np.zeros_like(params)
    for step in range(1, num_steps + 1):
        margins = (
            features.times(params) + params[-1] for features in (positive, unlabelled)
        )
        gradient = np.append(l2_penalty * (params - initial_params)[:-1], 0.0)
        for features, margin_grads in zip(
            (positive, unlabelled), risk_gradients(*margins, prior)
        ):
            gradient += np.append(
                features.weighted_sum(margin_grads, num_features), margin_grads.sum()
            )
        moment1 += 0.1 * (gradient - moment1)
        moment2 += 0.001 * (gradient**2 - moment2)
        params -= (
            learning_rate
            * moment1
            / (1 - 0.9**step)
            / (np.sqrt(moment2 / (1 - 0.999**step)) + 1e-8)
        )
        np.maximum(params[:-1], 0, out=params[:-1])
    return params
