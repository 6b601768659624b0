"""Quantile forecasts for all days from a cut-off date onwards, using one model pooled across corridors.

A pooled regression predicts log demand from covariates known in advance. Its prediction is scaled by
a per-corridor slope and shifted by the corridor's trailing mean residual. The quantiles come from
this method's errors at the same horizon, using every earlier training day as a forecast origin.
Errors are normalised by each corridor's residual standard deviation (``spread``) before pooling.
"""

import logging
import math
from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railtide.features.days import filter_complete_days
from railtide.features.layout import (
    PEAK_DAYS,
    WEEKDAYS,
    WEEKS,
    FeatureLayout,
    build_category_indicators,
)
from railtide.features.sequences import CUT_OFF, category_or_fallback
from railtide.functions.hijri import with_hijri_date
from railtide.models.saved import log_corridor_warning
from railtide.operators import series
from railtide.operators.series import DAY_KEY, IS_TEST, IS_TRAIN
from railtide.sources.schemas import CORRIDOR, TRAIN_DATE
from railtide.sources.workspace import materialize

log = logging.getLogger(__name__)

PERCENTILES = (2, 10, 25, 50, 75, 90, 98)
MIN_TRAIN_ROWS = 500
HISTORY_ROWS = 90
# Errors are measured at this horizon, each doubling of it and the maximum; horizons in between round up.
FIRST_HORIZON = 7
RIDGE_PENALTY = 1e-4
SPREAD_EPSILON = 1e-9

# These are log-transformed and centred on the corridor's training mean.
_FUTURE_COVARIATES = ("number_of_services", "price_ratio", "price_mix_ratio")
_NORMALISED_COLUMNS = ("passengers", *_FUTURE_COVARIATES)


def forecast_quantiles(daily_demand: DataFrame, cut_off: date = CUT_OFF) -> DataFrame:
    """Forecast passenger percentiles for each complete day on or after the cut-off, with no horizon limit."""
    last_train_day = cut_off - timedelta(1)
    days = materialize(
        _prepare_normalised_data(daily_demand, last_train_day), "quantile-days"
    )
    layout = FeatureLayout(
        [f"relative_{column}" for column in _FUTURE_COVARIATES],
        [WEEKDAYS, WEEKS, PEAK_DAYS, build_category_indicators(days)],
    )
    fitted_df = materialize(
        _with_corridor_fit(_with_pooled_regression(days, layout)), "quantile-fits"
    )
    zero_spread_df = (
        fitted_df.filter(f"{IS_TEST} AND spread < {SPREAD_EPSILON}")
        .select(CORRIDOR)
        .distinct()
    )
    log_corridor_warning(
        zero_spread_df, "have no training error, so that their quantiles coincide"
    )
    horizon = F.datediff(TRAIN_DATE, F.lit(last_train_day))
    max_horizon = max(days.agg(F.max(horizon)).first()[0] or 0, 1)
    return (
        fitted_df.withColumn(
            "level",
            F.last("level", ignorenulls=True).over(series.ordered_corridor_window()),
        )
        .filter(IS_TEST)
        .withColumns(
            {
                "horizon_days": horizon,
                "errors": _error_percentiles_at_horizon(
                    horizon, fitted_df, max_horizon
                ),
            }
        )
        .selectExpr(
            *DAY_KEY,
            "horizon_days",
            "passengers",
            *(
                f"round(exp(mean_passengers + expected + level + spread * errors[{index}]), 3)"
                f" AS p{percentile:02d}"
                for index, percentile in enumerate(PERCENTILES)
            ),
        )
    )


def _prepare_normalised_data(
    daily_demand: DataFrame, last_train_day: date
) -> DataFrame:
    days = series.split_at_date(filter_complete_days(daily_demand), last_train_day)
    return (
        series.filter_by_series_length(days, MIN_TRAIN_ROWS, IS_TRAIN)
        .withColumns(
            {
                f"mean_{column}": series.training_mean(F.log(column))
                for column in _NORMALISED_COLUMNS
            }
        )
        .withColumn("day_category", category_or_fallback())
        .transform(with_hijri_date, TRAIN_DATE)
        .selectExpr(
            *DAY_KEY,
            "split_name",
            "train_week_num",
            "day_category",
            "hijri_day_tag",
            "passengers",
            "mean_passengers",
            *(
                f"ln({column}) - mean_{column} AS relative_{column}"
                for column in _NORMALISED_COLUMNS
            ),
        )
    )


def _with_pooled_regression(days: DataFrame, layout: FeatureLayout) -> DataFrame:
    if days.isEmpty():
        return days.withColumn("pooled", F.lit(0.0))
    train_df = days.filter(IS_TRAIN).withColumn(
        "features", array_to_vector(layout.encode())
    )
    # Fits least squares in one pass; LinearRegression would make a second pass for its training summary.
    model = GeneralizedLinearRegression(
        labelCol="relative_passengers", regParam=RIDGE_PENALTY
    ).fit(train_df)
    return days.withColumn(
        "pooled", model.intercept + layout.dot(F.lit(model.coefficients.toArray()))
    )


def _with_corridor_fit(days: DataFrame) -> DataFrame:
    """Add ``expected`` demand, plus ``residual``, ``level`` and ``spread`` computed from training days only."""
    window = series.corridor_window()
    train_target = F.expr(f"IF({IS_TRAIN}, relative_passengers, NULL)")
    slope = F.coalesce(
        F.regr_slope(train_target, F.col("pooled")).over(window), F.lit(1)
    )
    return (
        days.withColumn("expected", slope * F.col("pooled"))
        .withColumn("residual", train_target - F.col("expected"))
        .withColumn("level", series.trailing_mean("residual", HISTORY_ROWS))
        .withColumn("spread", F.stddev_pop("residual").over(window))
    )


def _error_percentiles_at_horizon(
    horizon: Column, fitted_df: DataFrame, max_horizon: int
) -> Column:
    """Return an array column of the error percentiles for each row's horizon.

    If no training series is long enough for a horizon, log a warning and extrapolate: widen the longest
    measured horizon's percentiles around their median using random-walk (square-root-of-time) scaling.
    """
    doubling_horizons = (
        FIRST_HORIZON << exponent for exponent in range(max_horizon.bit_length())
    )
    horizons = [
        *(steps for steps in doubling_horizons if steps < max_horizon),
        max_horizon,
    ]
    bands = dict(_compute_error_percentiles(fitted_df, horizons).dropna().collect())
    if not bands:
        # Only corridors with zero training error remain, and a warning has already been logged for them.
        return F.lit([0.0] * len(PERCENTILES))
    if (max_measured := max(bands)) < max_horizon:
        log.warning(
            "Errors could be measured %d days ahead; the bands up to day %d are extrapolated",
            max_measured,
            max_horizon,
        )
    median = bands[max_measured][PERCENTILES.index(50)]
    for steps in horizons:
        bands.setdefault(
            steps,
            [
                median + (error - median) * math.sqrt(steps / max_measured)
                for error in bands[max_measured]
            ],
        )
    return F.coalesce(
        *(F.when(horizon <= steps, F.lit(bands[steps])) for steps in horizons)
    )


def _compute_error_percentiles(fitted_df: DataFrame, horizons: list[int]) -> DataFrame:
    """Return one row of percentiles per horizon. Normalised errors are binned to 0.01 to bound each group's size."""
    lead_residuals = F.create_map(
        *(
            part
            for steps in horizons
            for part in (
                F.lit(steps),
                F.lead("residual", steps).over(series.ordered_corridor_window()),
            )
        )
    )
    errors_df = (
        fitted_df.withColumn("later", lead_residuals)
        .select("level", "spread", F.explode("later").alias("rows_ahead", "residual"))
        .selectExpr(
            "rows_ahead",
            "rint(try_divide(residual - level, spread) * 100) / 100 AS error",
        )
    )
    histogram_df = errors_df.groupBy("rows_ahead", "error").count()
    quantiles = [percentile / 100 for percentile in PERCENTILES]
    return histogram_df.groupBy("rows_ahead").agg(
        F.percentile("error", quantiles, F.col("count")).alias("errors")
    )
