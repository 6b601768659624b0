"""Least-squares helpers for a single corridor's time series."""

from collections.abc import Sequence

import numpy as np

# Singular values below this fraction of the largest are treated as floating-point noise.
RANK_TOLERANCE = 1e-11


def solve_least_squares(features: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return the least-squares coefficients, using the minimum-norm solution if they are not unique."""
    return np.linalg.lstsq(features, target, rcond=RANK_TOLERANCE)[0]


def centre_columns(features: np.ndarray) -> np.ndarray:
    """Subtract each column's mean. Constant columns become exactly zero."""
    return (features - features.mean(axis=0)) * (np.ptp(features, axis=0) > 0)


def build_lag_matrix(
    values: np.ndarray, lags: Sequence[int], start_index: int
) -> np.ndarray:
    """Return lagged values with one row per position from ``start_index`` onwards and one column per lag."""
    return values[
        np.arange(start_index, len(values))[:, None] - np.array(lags, dtype=int)
    ]
