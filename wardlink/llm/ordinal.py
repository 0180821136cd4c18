"""Ordinal (cumulative-logit) regression on an in-memory sparse matrix."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

MAX_STEPS = 20_000

# The fit converges when the relative change in penalised loss over ten steps falls below this.
_TOLERANCE = 1e-5

# Weak L2 regularisation keeps thresholds finite when the classes are perfectly separable.
_RIDGE = 1e-3

_MIN_GAP = 1e-3


class SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray


def fit_ordinal(
    features: SparseMatrix, n_features: int, labels: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an ordinal regression and return its weights and increasing thresholds.

    The model is P(label > k) = sigmoid(features @ weights - thresholds[k]). `labels` has one class
    per row, with classes numbered 0, 1, ... and none missing. All thresholds share the same
    `n_features` weights, which are non-negative and have an L1 `penalty`, so most end up exactly 0.
    Uses accelerated projected gradient descent over the weights, the first threshold and the gaps
    between consecutive thresholds.
    """
    rows, columns, values = features
    cdf = np.cumsum(np.bincount(labels))[:-1] / max(len(labels), 1)
    gaps = np.diff(np.log(cdf / (1 - cdf)), prepend=0)
    if not len(gaps):
        return np.zeros(n_features), gaps
    lower_bounds = np.r_[
        np.zeros(n_features), -np.inf, np.full(len(gaps) - 1, _MIN_GAP)
    ]
    scale = (
        np.r_[
            np.bincount(columns, values**2, n_features), np.full(len(gaps), len(labels))
        ]
        + _RIDGE
    )

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:n_features]
        thresholds = np.r_[-np.inf, np.cumsum(params[n_features:]), np.inf]
        score = np.bincount(rows, values * weights[columns], len(labels))
        upper = thresholds[labels + 1] - score
        lower = thresholds[labels] - score
        # Factor sigmoid(upper) - sigmoid(lower) into three terms whose logarithms cannot overflow.
        upper_loss = np.logaddexp(0, -upper)
        lower_loss = np.logaddexp(0, lower)
        gap_factor = -np.expm1(lower - upper)
        loss = (
            np.sum(upper_loss + lower_loss - np.log(gap_factor))
            + penalty * weights.sum()
        )
        grad_upper = np.expm1(-upper_loss) - (1 - gap_factor) / gap_factor
        grad_lower = (1 - gap_factor) / gap_factor - np.expm1(-lower_loss)
        grad_thresholds = (
            np.bincount(labels, grad_upper)[:-1] + np.bincount(labels, grad_lower)[1:]
        )
        grad_weights = penalty - np.bincount(
            columns, values * (grad_upper + grad_lower)[rows], n_features
        )
        gradient = np.r_[grad_weights, np.cumsum(grad_thresholds[::-1])[::-1]]
        return loss + _RIDGE / 2 * np.sum(params**2), gradient + _RIDGE * params

    params = lookahead = np.maximum(np.r_[np.zeros(n_features), gaps], lower_bounds)
    losses = [loss_and_gradient(params)[0]]
    step_size = 1.0
    momentum_steps = 0
    for _ in range(MAX_STEPS):
        loss, gradient = loss_and_gradient(lookahead)
        trial = np.maximum(lookahead - step_size * gradient / scale, lower_bounds)
        delta = trial - lookahead
        trial_loss = loss_and_gradient(trial)[0]
        if (
            trial_loss
            > loss + np.sum(delta * (gradient + scale * delta / (2 * step_size))) + 1e-9
        ):
            step_size /= 2
            continue
        momentum_steps = momentum_steps + 1 if trial_loss <= losses[-1] else 0
        params, lookahead = trial, np.maximum(
            trial + momentum_steps / (momentum_steps + 3) * (trial - params),
            lower_bounds,
        )
        losses.append(trial_loss)
        step_size *= 1.1
        if len(losses) > 10 and np.ptp(losses[-11:]) <= _TOLERANCE * trial_loss:
            return params[:n_features], np.cumsum(params[n_features:])
    raise ArithmeticError(
        f"The ordinal regression did not settle in {MAX_STEPS} steps."
    )
