"""Elastic-net logistic regression by coordinate descent, for a bounded sample with sparse features."""

from collections.abc import Sequence

import numpy as np

_LASSO, _RIDGE = 0.5, 0.02
# The intercept is fitted as the weight of a constant feature, scaled up so that it is barely penalised.
_INTERCEPT_SCALING = 10.0
# Maximum change in a margin per step, and the convergence tolerance as a fraction of that maximum.
_LONGEST_STEP, _TOLERANCE = 2.0, 0.005
_MAX_ITERATIONS = 200

# A feature's non-zero row indices and its values in those rows, as an array or a scalar.
SparseColumn = tuple[np.ndarray, np.ndarray | float]


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def fit_logistic(
    columns: Sequence[SparseColumn],
    targets: np.ndarray,
    labelled_rows: np.ndarray,
    prior: float,
) -> tuple[np.ndarray, float]:
    """Fit on ``labelled_rows`` and return the weights and intercept. The intercept is regularised towards ``prior``."""
    columns = [*columns, (labelled_rows, _INTERCEPT_SCALING)]
    weights = np.zeros(len(columns))
    margins = np.full(len(targets), prior)
    step_limits = np.array(
        [_LONGEST_STEP / np.max(values, initial=1e-9) for _, values in columns]
    )

    def update_weights(indices: Sequence[int]) -> float:
        """Apply a clipped Newton step to each given weight and return the largest step relative to its limit."""
        previous_weights = weights.copy()
        for i in indices:
            rows, values = columns[i]
            probabilities = sigmoid(margins[rows])
            curvature = (probabilities * (1 - probabilities) * values * values).sum()
            linear_term = (
                curvature * weights[i]
                - ((probabilities - targets[rows]) * values).sum()
            )
            proposed_weight = (
                np.sign(linear_term)
                * max(abs(linear_term) - _LASSO, 0)
                / (curvature + _RIDGE)
            )
            step = min(
                max(proposed_weight - weights[i], -step_limits[i]), step_limits[i]
            )
            weights[i] += step
            margins[rows] += step * values
        return (np.abs(weights - previous_weights) / step_limits).max()

    # Most weights stay zero, so run a full sweep only once the active (non-zero) set has converged.
    converged = True
    for _ in range(_MAX_ITERATIONS):
        full_sweep = converged
        converged = (
            update_weights(
                range(len(columns)) if full_sweep else np.flatnonzero(weights)
            )
            < _TOLERANCE
        )
        if converged and full_sweep:
            break
    return weights[:-1], prior + weights[-1] * _INTERCEPT_SCALING
