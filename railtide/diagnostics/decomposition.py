"""Moving-average, STL and harmonic decomposition of demand into trend, seasonal and residual components."""

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railtide.features.days import filter_observed_days
from railtide.features.regressors import WEEK, elapsed_days
from railtide.models.least_squares import solve_least_squares
from railtide.operators.series import (
    DAY_KEY,
    ordered_corridor_window,
    map_series,
    corridor_window,
)
from railtide.sources.schemas import CORRIDOR, TRAIN_DATE

DAYS_PER_YEAR = 365
MEAN_DAYS_PER_YEAR = 365.25
MIN_ROWS = 2 * DAYS_PER_YEAR
WEEKLY_HARMONICS, YEARLY_HARMONICS = 3, 10

SEASONAL_SPAN = 7
TREND_SPAN = 697
LOW_PASS_SPAN = 367
LOESS_PASSES = 5

_DAY_SCHEMA = f"{TRAIN_DATE} date, passengers bigint"


def moving_average_decomposition(daily_demand: DataFrame) -> DataFrame:
    """Estimate trend as a centred yearly moving average and seasonality as the detrended mean per month and day."""
    daily_df = filter_observed_days(
        daily_demand.where(f"month({TRAIN_DATE}) <> 2 OR day({TRAIN_DATE}) <> 29"),
        MIN_ROWS,
    )
    window = ordered_corridor_window()
    half_width = DAYS_PER_YEAR // 2
    # Subtract two running totals to avoid summing a 365-row sliding frame for every row.
    year_total = F.lead("total", half_width).over(window) - F.lag(
        F.expr("total - passengers"), half_width
    ).over(window)
    month_day_window = Window.partitionBy(CORRIDOR, "month_day")
    # Weight each month_day equally in the seasonal mean, regardless of how many years it appears in.
    weighted_sum = F.sum(F.expr("deviation / years")).over(corridor_window())
    total_weight = F.sum(F.expr("IF(deviation IS NULL, NULL, 1 / years)")).over(
        corridor_window()
    )
    return (
        daily_df.withColumn("total", F.sum("passengers").over(window))
        .withColumn("trend", year_total / DAYS_PER_YEAR)
        .withColumn("month_day", F.month(TRAIN_DATE) * 100 + F.day(TRAIN_DATE))
        .withColumns(
            {
                "deviation": F.avg(F.expr("passengers - trend")).over(month_day_window),
                "years": F.count("*").over(month_day_window),
            }
        )
        .withColumn("seasonal", F.col("deviation") - weighted_sum / total_weight)
        .selectExpr(
            *DAY_KEY,
            "passengers",
            "trend",
            "seasonal",
            "passengers - trend - seasonal AS remainder",
        )
    )


def _loess_weights(n_points: int, span: int, positions: np.ndarray) -> np.ndarray:
    """Return local linear regression weights over all points at each position, using a tricube kernel."""
    offsets = np.arange(n_points) - positions[:, None]
    bandwidth = np.abs(offsets).max(axis=1, keepdims=True) + (span - n_points) // 2
    weights = (1 - (np.abs(offsets) / bandwidth) ** 3) ** 3
    weights /= weights.sum(axis=1, keepdims=True)
    mean_offset = (weights * offsets).sum(axis=1, keepdims=True)
    variance = (weights * (offsets - mean_offset) ** 2).sum(axis=1, keepdims=True)
    return weights * (1 - mean_offset * (offsets - mean_offset) / variance)


def _smooth(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Apply LOESS smoothing. The last row of ``weights`` is the centred kernel; the others handle the edges."""
    edge_weights = weights[:-1]
    span = weights.shape[1]
    interior = np.convolve(values, weights[-1], "valid")
    return np.concatenate(
        [
            edge_weights @ values[:span],
            interior,
            (edge_weights @ values[::-1][:span])[::-1],
        ]
    )


def _cycle_subseries_matrix(n_years: int) -> np.ndarray:
    """Build the matrix that smooths a cycle-subseries (one day across years) and extrapolates a year at each end."""
    matrix = np.zeros((n_years + 2, n_years))
    n_points = min(n_years, SEASONAL_SPAN)
    for year in range(-1, n_years + 1):
        start = min(max(year - SEASONAL_SPAN // 2, 0), n_years - n_points)
        positions = np.array([year - start])
        matrix[year + 1, start : start + n_points] = _loess_weights(
            n_points, SEASONAL_SPAN, positions
        )
    return matrix


def loess_decomposition(daily_demand: DataFrame) -> DataFrame:
    """Run seasonal-trend decomposition using LOESS (STL; Cleveland et al., 1990), without robustness weights."""
    spans = (TREND_SPAN, LOW_PASS_SPAN)
    broadcast_weights = daily_demand.sparkSession.sparkContext.broadcast(
        [_loess_weights(span, span, np.arange(span // 2 + 1)) for span in spans]
    )

    def decompose(series: pd.DataFrame) -> pd.DataFrame:
        trend_weights, low_pass_weights = broadcast_weights.value
        values = series["passengers"].to_numpy(float)
        n_years, extra_days = divmod(len(values), DAYS_PER_YEAR)
        long_smoother = _cycle_subseries_matrix(n_years + 1)
        short_smoother = _cycle_subseries_matrix(n_years)
        trend = np.zeros(len(values))
        for _ in range(LOESS_PASSES):
            detrended_by_year = np.pad(
                values - trend, (0, DAYS_PER_YEAR - extra_days)
            ).reshape(-1, DAYS_PER_YEAR)
            cycles = np.zeros((n_years + 3, DAYS_PER_YEAR))
            cycles[:, :extra_days] = long_smoother @ detrended_by_year[:, :extra_days]
            cycles[:-1, extra_days:] = (
                short_smoother @ detrended_by_year[:-1, extra_days:]
            )
            low_pass = cycles = cycles.ravel()[: len(values) + 2 * DAYS_PER_YEAR]
            for width in (DAYS_PER_YEAR, DAYS_PER_YEAR, 3):
                low_pass = sliding_window_view(low_pass, width).mean(axis=1)
            seasonal = cycles[DAYS_PER_YEAR:-DAYS_PER_YEAR] - _smooth(
                low_pass, low_pass_weights
            )
            trend = _smooth(values - seasonal, trend_weights)
        return series.assign(trend=trend, seasonal=seasonal)

    schema = f"{_DAY_SCHEMA}, trend double, seasonal double"
    components_df = map_series(
        filter_observed_days(daily_demand, MIN_ROWS), ["passengers"], decompose, schema
    )
    return components_df.withColumn(
        "remainder", F.expr("passengers - trend - seasonal")
    )


def _fourier_basis(days: np.ndarray, period: float, n_harmonics: int) -> np.ndarray:
    angles = 2 * np.pi * np.outer(days % period, np.arange(1, n_harmonics + 1)) / period
    return np.hstack([np.sin(angles), np.cos(angles)])


def harmonic_decomposition(daily_demand: DataFrame) -> DataFrame:
    """Jointly fit a linear trend and weekly and yearly Fourier terms by least squares."""

    def decompose(series: pd.DataFrame) -> pd.DataFrame:
        elapsed = series.pop("elapsed").to_numpy(float)
        terms = {
            "trend": np.column_stack([np.ones(len(elapsed)), elapsed]),
            "weekly": _fourier_basis(elapsed, WEEK, WEEKLY_HARMONICS),
            "yearly": _fourier_basis(elapsed, MEAN_DAYS_PER_YEAR, YEARLY_HARMONICS),
        }
        design_matrix = np.hstack(list(terms.values()))
        effects = design_matrix * solve_least_squares(
            design_matrix, series["passengers"].to_numpy(float)
        )
        component_labels = np.repeat(
            list(terms), [block.shape[1] for block in terms.values()]
        )
        return series.assign(
            **{name: effects[:, component_labels == name].sum(axis=1) for name in terms}
        )

    daily_df = filter_observed_days(daily_demand, MIN_ROWS).withColumn(
        "elapsed", elapsed_days()
    )
    schema = f"{_DAY_SCHEMA}, trend double, weekly double, yearly double"
    components_df = map_series(daily_df, ["passengers", "elapsed"], decompose, schema)
    return components_df.withColumn(
        "residual", F.expr("passengers - trend - weekly - yearly")
    )
