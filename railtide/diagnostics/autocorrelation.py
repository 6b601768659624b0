"""Autocorrelation and power spectrum analysis of demand.

Computing hundreds of lags with window columns or a self-join would multiply the data by the number
of lags. An FFT of each corridor's series computes all lags at once.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from railtide.features.days import filter_observed_days
from railtide.operators.series import lag_column, map_series

LEVEL_LAGS, DIFFERENCE_LAGS = 365, 60


def _is_constant(values: np.ndarray) -> bool:
    return len(values) == 0 or np.ptp(values) == 0


def _autocorrelations(values: np.ndarray, max_lag: int) -> np.ndarray:
    """Return the autocorrelations at lags 1 to ``max_lag``."""
    spectrum = np.fft.rfft(values - values.mean(), 2 * len(values))
    lag_product_sums = np.fft.irfft(np.abs(spectrum) ** 2)
    return lag_product_sums[1 : max_lag + 1] / lag_product_sums[0]


def compute_acf(daily_df: DataFrame, column: str, max_lag: int) -> DataFrame:
    """Compute a column's autocorrelation and cumulative Ljung-Box statistic per corridor and lag."""

    def compute_series_acf(series: pd.DataFrame) -> pd.DataFrame:
        values = series[column].to_numpy(float)
        if _is_constant(values):
            return pd.DataFrame()
        n = len(values)
        lags = np.arange(1, min(max_lag, n - 1) + 1)
        correlations = _autocorrelations(values, len(lags))
        return pd.DataFrame(
            {
                "lag_rows": lags,
                "observations": n,
                "autocorrelation": correlations,
                "ljung_box": n * (n + 2) * np.cumsum(correlations**2 / (n - lags)),
            }
        )

    schema = (
        "lag_rows int, observations bigint, autocorrelation double, ljung_box double"
    )
    return map_series(
        daily_df.where(f"{column} IS NOT NULL"), [column], compute_series_acf, schema
    )


def compute_differenced_acf(daily_demand: DataFrame, max_lag: int = 360) -> DataFrame:
    """Compute the autocorrelation of first-differenced passenger counts."""
    daily_df = filter_observed_days(daily_demand)
    differenced_df = daily_df.withColumn(
        "change", daily_df["passengers"] - lag_column("passengers", 1)
    )
    return compute_acf(differenced_df, "change", max_lag)


def _partial_autocorrelations(values: np.ndarray, max_lag: int) -> list[float]:
    """Solve the Yule-Walker equations with the Durbin-Levinson recursion."""
    if _is_constant(values):
        return []
    correlations = _autocorrelations(values, min(max_lag, (len(values) - 1) // 2))
    ar_coefficients = np.zeros(0)
    error_variance = 1.0
    pacf = []
    for order, correlation in enumerate(correlations):
        partial_corr = (
            correlation - ar_coefficients[::-1] @ correlations[:order]
        ) / error_variance
        ar_coefficients = np.append(
            ar_coefficients - partial_corr * ar_coefficients[::-1], partial_corr
        )
        error_variance *= 1 - partial_corr**2
        pacf.append(partial_corr)
    return pacf


def compute_pacf(daily_demand: DataFrame) -> DataFrame:
    """Compute the PACF of passenger counts and their first differences, for lags below half the series length."""

    def compute_series_pacf(series: pd.DataFrame) -> pd.DataFrame:
        levels = series["passengers"].to_numpy(float)
        pacf_by_kind = {
            "level": _partial_autocorrelations(levels, LEVEL_LAGS),
            "difference": _partial_autocorrelations(np.diff(levels), DIFFERENCE_LAGS),
        }
        rows = [
            (kind, *lag_and_value)
            for kind, values in pacf_by_kind.items()
            for lag_and_value in enumerate(values, 1)
        ]
        return pd.DataFrame(
            rows, columns=["series_kind", "lag_rows", "partial_autocorrelation"]
        )

    schema = "series_kind string, lag_rows int, partial_autocorrelation double"
    return map_series(
        filter_observed_days(daily_demand), ["passengers"], compute_series_pacf, schema
    )


def compute_periodogram(daily_demand: DataFrame) -> DataFrame:
    """Compute the one-sided power spectrum of each corridor's passenger counts, without tapering or padding."""

    def compute_series_periodogram(series: pd.DataFrame) -> pd.DataFrame:
        values = series["passengers"].to_numpy(float)
        if _is_constant(values):
            return pd.DataFrame()
        n = len(values)
        harmonics = np.arange(1, n // 2 + 1)
        one_sided_scale = np.where(2 * harmonics == n, 1, 2)
        return pd.DataFrame(
            {
                "harmonic": harmonics,
                "frequency": harmonics / n,
                "period_rows": n / harmonics,
                "spectral_power": one_sided_scale
                * np.abs(np.fft.rfft(values - values.mean())[1:]) ** 2
                / n,
            }
        )

    schema = "harmonic int, frequency double, period_rows double, spectral_power double"
    return map_series(
        filter_observed_days(daily_demand),
        ["passengers"],
        compute_series_periodogram,
        schema,
    )
