"""Cumulative-link ordinal regression on sparse binary features (McCullagh, 1980).

All grades share one weight per feature and differ only in their ordered thresholds:
``P(grade > k) = sigmoid(score - threshold[k])``, where the score sums a row's feature weights.
"""

from typing import NamedTuple

import numpy as np

from ridetally.llm.training import sigmoid

_TOLERANCE = 1e-8


class SparseExamples(NamedTuple):
    """Training examples in sparse COO format: example ``row[i]`` has feature ``column[i]``.

    ``rank`` holds the ordinal labels and must include every value from 0 to its maximum.
    """

    row: np.ndarray
    column: np.ndarray
    rank: np.ndarray


def exceedance_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return ``P(grade > k)`` for each score and each threshold ``k``."""
    return sigmoid(scores[:, None] - thresholds)


def fit_cumulative_link(
    examples: SparseExamples, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds by maximum likelihood with an elastic-net ``penalty``.

    Weights are constrained to be non-negative. Accelerated projected gradient descent runs until
    the convex loss stops decreasing.
    """
    feature_counts = np.bincount(examples.column)
    class_counts = np.bincount(examples.rank)
    n_features = len(feature_counts)
    n_below = np.cumsum(class_counts)[:-1]
    if len(class_counts) < 2:
        return np.zeros(n_features), np.zeros(0)
    curvature = np.concatenate([feature_counts, class_counts[:-1] + class_counts[1:]])
    lower_bounds = np.concatenate(
        [np.zeros(n_features), np.full(len(n_below), -np.inf)]
    )
    best = np.concatenate(
        [np.zeros(n_features), np.log(n_below / (class_counts.sum() - n_below))]
    )
    lookahead = best
    best_loss = np.inf
    step_size = 1.0
    n_steps = 0
    while True:
        loss, gradient = _loss_and_gradient(
            examples, penalty, *np.split(lookahead, [n_features])
        )
        step_size *= 1.2
        while np.isfinite(new_loss := loss):
            trial = np.maximum(
                lookahead - step_size * gradient / curvature, lower_bounds
            )
            new_loss, _ = _loss_and_gradient(
                examples, penalty, *np.split(trial, [n_features])
            )
            delta = trial - lookahead
            if new_loss <= loss + gradient @ delta + curvature @ delta**2 / (
                2 * step_size
            ):
                break
            step_size /= 2
        if new_loss < best_loss * (1 - _TOLERANCE):
            lookahead = np.maximum(
                trial + n_steps / (n_steps + 3) * (trial - best), lower_bounds
            )
            best = trial
            best_loss = new_loss
            n_steps = n_steps + 1
        elif n_steps:
            lookahead, n_steps = best, 0
        else:
            return best[:n_features], best[n_features:]


def _loss_and_gradient(
    examples: SparseExamples,
    penalty: float,
    weights: np.ndarray,
    thresholds: np.ndarray,
) -> tuple[float, np.ndarray | None]:
    """Return the loss and gradient, or ``(inf, None)`` if thresholds do not strictly increase."""
    if (np.diff(thresholds) <= 0).any():
        return np.inf, None
    row, column, rank = examples
    scores = np.bincount(row, weights[column], len(rank))
    bounds = np.concatenate([[-np.inf], thresholds, [np.inf]])
    lower = bounds[rank] - scores
    upper = bounds[rank + 1] - scores
    gap = -np.expm1(-np.diff(bounds))
    # Factor sigmoid(upper) - sigmoid(lower) into a product to avoid catastrophic cancellation.
    log_below = -np.logaddexp(0, -upper)
    log_above = -np.logaddexp(0, lower)
    log_likelihood = np.sum(log_below + log_above + np.log(gap)[rank])
    loss = penalty * np.sum(weights + weights**2 / 2) - log_likelihood
    grad_log_gap = (1 / gap - 1)[rank]
    grad_upper = np.expm1(log_below) - grad_log_gap
    grad_lower = grad_log_gap - np.expm1(log_above)
    grad_scores = -(grad_upper + grad_lower)
    grad_weights = penalty * (1 + weights) + np.bincount(
        column, grad_scores[row], len(weights)
    )
    grad_thresholds = (
        np.bincount(rank, grad_upper)[:-1] + np.bincount(rank, grad_lower)[1:]
    )
    return loss, np.concatenate([grad_weights, grad_thresholds])
