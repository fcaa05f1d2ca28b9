"""Cumulative-link ordinal regression with a single weight vector and ordered thresholds.

``P(grade >= k) = logistic(score - threshold[k - 1])`` with ``score = weights . features``
(McCullagh, "Regression models for ordinal data", 1980).
"""

import logging

import numpy as np

from hazeline.llm.text_features import Features
from hazeline.llm.words import sizes_to_offsets

log = logging.getLogger(__name__)

_MAX_SWEEPS = 1000
# The fit has converged once a sweep changes the objective by less than this many nats.
_TOLERANCE = 0.1
# Maximum Newton step size, needed because the loss has almost no curvature for badly predicted rows.
_MAX_STEP = 1.0


def tail_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return ``P(grade >= k)`` per score, for ``k`` from 0 (always 1) to one past the top grade."""
    return _logistic(scores[:, None] - _pad_thresholds(thresholds))


def fit_cumulative_link(
    features: Features, grades: np.ndarray, n_columns: int, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the weights and thresholds. Every grade from 0 to the maximum must occur in ``grades``.

    Minimises the negative log-likelihood plus a lasso ``penalty`` by coordinate descent. Each
    feature's penalty grows with its standard deviation, which determines how well it can fit noise.
    Each sweep updates the active set (non-zero weights) and the most promising inactive features.
    """
    n_rows = len(grades)
    column_order = np.argsort(features.columns, kind="stable")
    rows = features.rows[column_order]
    values = features.values[column_order].astype(float)
    offsets = sizes_to_offsets(np.bincount(features.columns, minlength=n_columns))
    sums, sum_squares = (
        np.add.reduceat(values**power, offsets[:-1]) for power in (1, 2)
    )
    l1_penalties = penalty * (
        1 + np.sqrt(np.maximum(sum_squares - sums**2 / n_rows, 0))
    )

    grade_cdf = np.cumsum(np.bincount(grades))[:-1] / n_rows
    thresholds = np.log(grade_cdf / (1 - grade_cdf))
    weights = np.zeros(n_columns)
    scores = np.zeros(n_rows)
    objective = np.inf
    for _ in range(_MAX_SWEEPS):
        cutpoints = _pad_thresholds(thresholds)[[grades, grades + 1]]
        tail_probs = _logistic(scores - cutpoints)
        likelihoods = np.maximum(tail_probs[0] - tail_probs[1], np.finfo(float).tiny)
        prev_objective = objective
        objective = l1_penalties @ np.abs(weights) - np.log(likelihoods).sum()
        if abs(prev_objective - objective) < _TOLERANCE:
            return weights, thresholds

        gradient = np.add.reduceat(
            (tail_probs.sum(axis=0) - 1)[rows] * values, offsets[:-1]
        )
        kkt_ratio = np.abs(gradient) / l1_penalties
        active = np.flatnonzero(weights)
        candidates = np.flatnonzero((kkt_ratio > 1) & (weights == 0))
        for column in [
            *active,
            *candidates[np.argsort(-kkt_ratio[candidates])[: 8 + len(active)]],
        ]:
            col_rows, col_values = (
                entries[offsets[column] : offsets[column + 1]]
                for entries in (rows, values)
            )
            tail_probs = _logistic(scores[col_rows] - cutpoints[:, col_rows])
            curvature = (tail_probs * (1 - tail_probs)).sum(
                axis=0
            ) @ col_values**2 + 1e-9
            unpenalised = (
                weights[column] * curvature - (tail_probs.sum(axis=0) - 1) @ col_values
            )
            target_weight = (
                np.sign(unpenalised)
                * max(abs(unpenalised) - l1_penalties[column], 0)
                / curvature
            )
            step = min(max(target_weight - weights[column], -_MAX_STEP), _MAX_STEP)
            weights[column] += step
            np.add.at(scores, col_rows, step * col_values)
        thresholds = _update_thresholds(thresholds, scores, grades)
    log.warning("the fit has not settled within %d sweeps", _MAX_SWEEPS)
    return weights, thresholds


def _update_thresholds(
    thresholds: np.ndarray, scores: np.ndarray, grades: np.ndarray
) -> np.ndarray:
    """Take one Newton step, damped to keep the thresholds strictly increasing."""
    p_at_least, p_above = _logistic(
        scores - _pad_thresholds(thresholds)[[grades, grades + 1]]
    )

    def sum_by_threshold(from_above: np.ndarray, from_below: np.ndarray) -> np.ndarray:
        return (
            np.bincount(grades, from_above)[1:] + np.bincount(grades, from_below)[:-1]
        )

    # Rows with an intermediate grade add a barrier term that keeps their two thresholds apart.
    diff_matrix = np.diff(np.eye(len(thresholds)), axis=0)
    inner_counts = np.bincount(grades)[1:-1]
    barrier_grad = 1 / np.expm1(diff_matrix @ thresholds)
    gradient = (
        sum_by_threshold(1 - p_at_least, -p_above)
        - (inner_counts * barrier_grad) @ diff_matrix
    )
    curvature = np.diag(
        sum_by_threshold(p_at_least * (1 - p_at_least), p_above * (1 - p_above)) + 1e-9
    )
    step = np.linalg.solve(
        curvature
        + diff_matrix.T
        * inner_counts
        * barrier_grad
        * (1 + barrier_grad)
        @ diff_matrix,
        -gradient,
    )
    while np.abs(step).max() > _MAX_STEP or (np.diff(thresholds + step) <= 0).any():
        step /= 2
    return thresholds + step


def _pad_thresholds(thresholds: np.ndarray) -> np.ndarray:
    return np.concatenate([[-np.inf], thresholds, [np.inf]])


def _logistic(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
