"""Robust regression and change point detection for a single subject's daily series, run on executors."""

from __future__ import annotations

import numpy as np

from pulselake.session import register_pickle_by_value

register_pickle_by_value(__name__)

_TOLERANCE = 1e-9
_MAX_ITERATIONS = 500


def fit_robust_line(days: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Fit a line with pseudo-Huber loss and return its values on the first and last day.

    The loss, the sum of ``sqrt(1 + residual**2)``, is convex. Each Newton step backtracks until the loss is
    still decreasing at the new point. This is checked with the gradient, which remains accurate even when
    an extreme outlier exhausts the floating-point precision of the loss itself.
    """
    scaled_days = (days - days[0]) / (days[-1] - days[0])
    basis = np.column_stack([1 - scaled_days, scaled_days])

    def negative_gradient(endpoints: np.ndarray) -> np.ndarray:
        residuals = values - basis @ endpoints
        return basis.T @ (residuals / np.hypot(1, residuals))

    endpoints = np.full(2, np.quantile(values, 0.5, method="lower"))
    for _ in range(_MAX_ITERATIONS):
        curvature = np.hypot(1, values - basis @ endpoints) ** -3
        step = np.linalg.solve(
            basis.T @ (basis * curvature[:, None]) + 1e-12 * np.eye(2),
            negative_gradient(endpoints),
        )
        while (
            np.abs(step).max() > _TOLERANCE
            and negative_gradient(endpoints + step) @ step < 0
        ):
            step *= 0.8
        endpoints = endpoints + step
        if np.abs(step).max() <= _TOLERANCE:
            return endpoints
    raise RuntimeError(f"the line did not settle within {_MAX_ITERATIONS} steps")


def segment_series(values: np.ndarray, min_length: int, penalty: float) -> np.ndarray:
    """Return each value's zero-based segment label, minimizing squared error plus ``penalty`` per segment.

    Each segment has at least ``min_length`` values. Dynamic programming finds the optimal segmentation of
    each suffix, working backward, so ties are broken by fewest segments and then by earliest change point.
    """
    size = len(values)
    centered = values - values.mean()
    cum_sums, cum_squares = (
        np.concatenate([[0.0], np.cumsum(terms)]) for terms in (centered, centered**2)
    )
    cost = np.append(np.full(size, np.inf), 0.0)
    num_segments = np.zeros(size + 1, dtype=int)
    next_split = np.full(size + 1, size)
    for start in range(size - min_length, -1, -1):
        splits = np.arange(start + min_length, size + 1)
        sse = (
            cum_squares[splits]
            - cum_squares[start]
            - (cum_sums[splits] - cum_sums[start]) ** 2 / (splits - start)
        )
        total_costs = penalty + sse + cost[splits]
        best_splits = splits[total_costs <= total_costs.min() + _TOLERANCE]
        next_split[start] = best_splits[np.argmin(num_segments[best_splits])]
        cost[start], num_segments[start] = (
            total_costs.min(),
            num_segments[next_split[start]] + 1,
        )

    labels, split = np.zeros(size, dtype=np.int32), 0
    while (split := next_split[split]) < size:
        labels[split:] += 1
    return labels
