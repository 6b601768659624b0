"""Augmented Dickey-Fuller (ADF) test to determine whether a series needs differencing."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtide.features.days import filter_observed_days
from railtide.models.least_squares import RANK_TOLERANCE, build_lag_matrix
from railtide.operators.series import map_series

MIN_ROWS = 100

# Asymptotic critical values for the test with a constant, keyed by confidence level in percent.
CRITICAL_VALUES = {95: -2.86, 99: -3.43}


def _regression_qr_factor(values: np.ndarray, n_lags: int) -> np.ndarray | None:
    """Return R from the QR decomposition of [constant, lagged level, lagged differences, difference].

    Return None if the columns are linearly dependent, meaning the fit is either non-unique or perfect.
    """
    diffs = np.diff(values)
    lagged_levels = values[n_lags:-1] - values.mean()
    lagged_diffs = build_lag_matrix(diffs, range(1, n_lags + 1), n_lags)
    augmented_matrix = np.column_stack(
        [np.ones(len(lagged_levels)), lagged_levels, lagged_diffs, diffs[n_lags:]]
    )
    r_factor = np.linalg.qr(augmented_matrix, mode="r")
    is_independent = np.abs(r_factor.diagonal()) > RANK_TOLERANCE * np.linalg.norm(
        augmented_matrix, axis=0
    )
    return r_factor if is_independent.all() else None


def _dickey_fuller(values: np.ndarray) -> dict:
    """Select the lag order with the lowest AIC and compute the t-statistic of the lagged level."""
    max_lags = math.ceil(12 * (len(values) / 100) ** 0.25)
    r_factor = _regression_qr_factor(values, max_lags)
    if r_factor is None:
        return {}
    # The trailing entries of R's last column hold the variation unexplained by the leading regressors,
    # so one QR decomposition gives the SSE for every lag order.
    sse_by_order = np.cumsum(r_factor[::-1, -1] ** 2)[::-1][2:]
    n_common_obs = len(values) - 1 - max_lags
    n_lags = int(
        np.argmin(
            n_common_obs * np.log(sse_by_order / n_common_obs)
            + 2 * np.arange(max_lags + 1)
        )
    )

    r_factor = _regression_qr_factor(values, n_lags)
    if r_factor is None:
        return {}
    n_obs = len(values) - 1 - n_lags
    level_row = np.linalg.inv(r_factor[:-1, :-1])[1]
    residual_std = abs(r_factor[-1, -1]) / math.sqrt(n_obs - n_lags - 2)
    statistic = (
        level_row @ r_factor[:-1, -1] / (residual_std * np.linalg.norm(level_row))
    )
    return {"used_lags": n_lags, "observations": n_obs, "adf_statistic": statistic}


def run_unit_root_tests(daily_demand: DataFrame) -> DataFrame:
    """Test each corridor's passenger counts and their first differences; results are null for degenerate series."""

    def run_adf_tests(series: pd.DataFrame) -> pd.DataFrame:
        levels = series["passengers"].to_numpy(float)
        results = [_dickey_fuller(levels), _dickey_fuller(np.diff(levels))]
        table = pd.DataFrame(
            results, columns=["used_lags", "observations", "adf_statistic"]
        )
        return table.assign(series_kind=["level", "difference"])

    schema = (
        "series_kind string, used_lags int, observations bigint, adf_statistic double"
    )
    results_df = map_series(
        filter_observed_days(daily_demand, MIN_ROWS),
        ["passengers"],
        run_adf_tests,
        schema,
    )
    return results_df.withColumns(
        {
            f"stationary_{confidence}": F.col("adf_statistic") < critical_value
            for confidence, critical_value in CRITICAL_VALUES.items()
        }
    )
