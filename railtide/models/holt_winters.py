"""Holt-Winters exponential smoothing with a damped trend and yearly seasonality."""

from itertools import product
from typing import NamedTuple, Self

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtide.features.box_cox import box_cox, inverse_box_cox, fit_box_cox_powers
from railtide.features.days import filter_complete_days
from railtide.functions.prices import LINEAR_ELASTICITY, demand_at_standard_prices
from railtide.models.saved import CorridorModels
from railtide.operators.aggregates import aggregate, union_with_label
from railtide.operators.scoring import score_columns
from railtide.operators.series import (
    DAY_KEY,
    IS_TEST,
    IS_TRAIN,
    filter_by_series_length,
    map_series,
    split_by_percent,
    repartition_by_corridor,
)
from railtide.sources.schemas import CORRIDOR, TRAIN_DATE
from railtide.sources.workspace import materialize

# 51 weeks: the whole number of weeks that falls between the lengths of a lunar and a solar year.
SEASON_LENGTH = 357
MIN_TRAIN_ROWS = 2 * SEASON_LENGTH
MAX_HORIZON_DAYS = 200


class SmoothingParams(NamedTuple):
    """Smoothing factors for level (alpha), trend (beta) and seasonality (gamma), and trend damping (phi)."""

    alpha: float | np.ndarray
    beta: float | np.ndarray
    gamma: float | np.ndarray
    phi: float | np.ndarray


PRICE_ADJUSTED_SMOOTHING = SmoothingParams(alpha=0.36, beta=0.0001, gamma=0.0, phi=0.99)

# Grid axes: alpha, beta, gamma and phi. Gamma is a fraction of 1 - alpha, so each axis has independent bounds.
_COARSE_GRID = (
    (0, 0.1, 0.3, 0.5, 0.7, 0.9, 1),
    (0, 0.05, 0.3, 1),
    (0, 0.3, 1),
    (0.8, 0.9, 0.995),
)
_INITIAL_STEP_SIZES = (0.1, 0.1, 0.25, 0.05)
_REFINEMENT_ROUNDS = 7


def prepare_smoothing_data(daily_demand: DataFrame) -> DataFrame:
    """Split complete days into train and test sets, keeping corridors with at least two training seasons."""
    return filter_by_series_length(
        split_by_percent(filter_complete_days(daily_demand)), MIN_TRAIN_ROWS, IS_TRAIN
    )


def _smooth(
    values: np.ndarray, params: SmoothingParams, multiplicative: bool
) -> tuple[np.ndarray, dict]:
    """Return one-step-ahead predictions and the final state. Vectorised over array-valued parameters."""
    alpha, beta, gamma, phi = params
    level = values[:SEASON_LENGTH].mean()
    trend = (values[SEASON_LENGTH : 2 * SEASON_LENGTH].mean() - level) / SEASON_LENGTH
    season = list(
        values[:SEASON_LENGTH] / level
        if multiplicative
        else values[:SEASON_LENGTH] - level
    )
    fitted = []
    for t, value in enumerate(values):
        trend = phi * trend
        expected, seasonal = level + trend, season[t]
        fitted.append(expected * seasonal if multiplicative else expected + seasonal)
        error = value - fitted[-1]
        level_update = alpha * (error / seasonal if multiplicative else error)
        level = expected + level_update
        trend = trend + beta * level_update
        season.append(
            seasonal + gamma * (error / expected if multiplicative else error)
        )
    return np.array(fitted), {
        "level": level,
        "trend": trend,
        "season": season[-SEASON_LENGTH:],
    }


def _search_smoothing_params(
    values: np.ndarray, multiplicative: bool
) -> SmoothingParams:
    """Run a coarse-to-fine grid search for the parameters with the lowest sum of squared errors (SSE)."""

    def to_smoothing_params(points: np.ndarray) -> SmoothingParams:
        alpha, beta, gamma_fraction, phi = points.T
        return SmoothingParams(alpha, beta, gamma_fraction * (1 - alpha), phi)

    def select_best_point(points: np.ndarray) -> np.ndarray:
        with np.errstate(all="ignore"):
            fitted, _ = _smooth(values, to_smoothing_params(points), multiplicative)
            sse = ((values[:, None] - fitted) ** 2).sum(axis=0)
        return points[np.argmin(np.nan_to_num(sse, nan=np.inf))]

    best_point = select_best_point(np.array(list(product(*_COARSE_GRID))))
    offsets = (
        np.array(list(product((0, -1, 1), repeat=len(_COARSE_GRID))))
        * _INITIAL_STEP_SIZES
    )
    lower_bounds = list(map(min, _COARSE_GRID))
    upper_bounds = list(map(max, _COARSE_GRID))
    for refinement in range(_REFINEMENT_ROUNDS):
        best_point = select_best_point(
            np.clip(best_point + offsets / 2**refinement, lower_bounds, upper_bounds)
        )
    return to_smoothing_params(best_point)


class HoltWintersModels(CorridorModels):
    """Per-corridor smoothing parameters and model state after the last training day."""

    @classmethod
    def fit(
        cls,
        days: DataFrame,
        multiplicative: bool = False,
        target: str = "passengers",
        smoothing: SmoothingParams | None = None,
    ) -> Self:
        """Fit each corridor with ``smoothing``, or search for the parameters that minimise training SSE."""

        def fit_corridor(series: pd.DataFrame) -> pd.DataFrame:
            values = series[target].to_numpy(float)
            params = smoothing or _search_smoothing_params(values, multiplicative)
            fitted, state = _smooth(values, params, multiplicative)
            metadata = {
                "training_days": len(series),
                "last_actual_date": series[TRAIN_DATE].iloc[-1],
            }
            return pd.DataFrame(
                [
                    params._asdict()
                    | state
                    | metadata
                    | {"sse": np.sum((values - fitted) ** 2)}
                ]
            )

        double_fields = ", ".join(
            f"{name} double"
            for name in (*SmoothingParams._fields, "sse", "level", "trend")
        )
        schema = f"{double_fields}, season array<double>, training_days bigint, last_actual_date date"
        params_df = map_series(days.where(IS_TRAIN), [target], fit_corridor, schema)
        return cls(params_df, {"multiplicative": multiplicative, "target": target})

    def predict(self, days: DataFrame) -> DataFrame:
        """Return the test days with a ``prediction`` and their corridor's smoothing parameters and SSE."""
        test_df = days.where(IS_TEST).join(self.parameters, CORRIDOR)
        return test_df.selectExpr("* EXCEPT (level, trend, season)", self._prediction())

    def coming_days(self, horizon_days: int) -> DataFrame:
        """Forecast ``horizon_days`` calendar days past each corridor's last training day from model state alone."""
        return self.parameters.withColumn(
            "horizon", F.explode(F.sequence(F.lit(1), F.lit(horizon_days)))
        ).selectExpr(
            CORRIDOR,
            "last_actual_date + horizon AS forecast_date",
            "horizon",
            "last_actual_date",
            "training_days",
            *SmoothingParams._fields,
            "sse",
            self._prediction(),
        )

    def _prediction(self) -> str:
        damped_trend_sql = "level + trend * IF(phi = 1, horizon, phi * (1 - pow(phi, horizon)) / (1 - phi))"
        seasonal_op = "*" if self.settings["multiplicative"] else "+"
        return f"({damped_trend_sql}) {seasonal_op} season[(horizon - 1) % {SEASON_LENGTH}] AS prediction"


def validate_horizon(horizon_days: int) -> None:
    """Raise ``ValueError`` if the forecast horizon is outside the supported range."""
    if not 1 <= horizon_days <= MAX_HORIZON_DAYS:
        raise ValueError(f"The horizon must be 1 to {MAX_HORIZON_DAYS} days")


def forecast_with_price_correction(
    days: DataFrame,
    elasticity: float = LINEAR_ELASTICITY,
    smoothing: SmoothingParams = PRICE_ADJUSTED_SMOOTHING,
) -> DataFrame:
    """Forecast demand at standard prices, then correct for each day's actual prices.

    Holt-Winters does not support exogenous regressors, so the correction is a second model: a linear
    regression of log(actual / fitted demand) on the price ratio.
    """
    days = days.withColumn("adjusted", demand_at_standard_prices(elasticity))

    def predict_one_step_ahead(series: pd.DataFrame) -> pd.DataFrame:
        fitted, _ = _smooth(
            series["adjusted"].to_numpy(), smoothing, multiplicative=False
        )
        return series[["passengers", "price_ratio"]].assign(fitted=fitted)

    fitted_df = map_series(
        days.where(IS_TRAIN),
        ["passengers", "price_ratio", "adjusted"],
        predict_one_step_ahead,
        "passengers bigint, price_ratio double, fitted double",
    )
    price_regression_df = aggregate(
        fitted_df.where("fitted > 0").withColumn(
            "miss", F.expr("ln(passengers / fitted)")
        ),
        [CORRIDOR],
        {
            "slope": "IF(min(price_ratio) < max(price_ratio), regr_slope(miss, price_ratio), 0)",
            "mean_miss": "avg(miss)",
            "mean_ratio": "avg(price_ratio)",
        },
    )
    return (
        HoltWintersModels.fit(days, target="adjusted", smoothing=smoothing)
        .predict(days)
        .withColumnRenamed("prediction", "base_prediction")
        .join(price_regression_df, CORRIDOR, "left")
        .withColumn(
            "correction", F.expr("exp(mean_miss + slope * (price_ratio - mean_ratio))")
        )
        .selectExpr(
            *DAY_KEY,
            "passengers",
            "base_prediction",
            "correction",
            "base_prediction * correction AS prediction",
        )
    )


def forecast_with_box_cox(days: DataFrame) -> DataFrame:
    """Forecast Box-Cox-transformed demand, with the power fitted on training days, and invert the transform.

    The prediction is null where the smoothed value is outside the range of the transform.
    """
    forecast_df = _smooth_with_box_cox(
        days.join(fit_box_cox_powers(days.where(IS_TRAIN)), CORRIDOR), "passengers"
    )
    return forecast_df.select(
        *DAY_KEY, "horizon", "passengers", "box_cox_power", "prediction"
    )


def compute_price_adjusted_scores(
    days: DataFrame, elasticity: float = LINEAR_ELASTICITY
) -> DataFrame:
    """Tune and evaluate a multiplicative and an additive Box-Cox model of demand at standard prices.

    Constant training series use a power of 1. Scores are null if any forecast cannot be inverse-transformed.
    """
    days = days.select(
        *DAY_KEY,
        "split_name",
        "horizon",
        demand_at_standard_prices(elasticity).alias("adjusted"),
    )
    powers_df = fit_box_cox_powers(days.where(IS_TRAIN), "adjusted")
    days = materialize(
        days.join(powers_df, CORRIDOR, "left").fillna({"box_cox_power": 1.0}),
        "adjusted-days",
    )
    days = repartition_by_corridor(days)
    no_box_cox_df = days.withColumn("box_cox_power", F.lit(None).cast("double"))
    forecasts = {
        "multiplicative": HoltWintersModels.fit(
            days, multiplicative=True, target="adjusted"
        ).predict(no_box_cox_df),
        "additive_box_cox": _smooth_with_box_cox(days, "adjusted"),
    }
    scores = score_columns(F.col("adjusted"), F.col("prediction"))
    all_non_null = F.count("prediction") == F.count("*")
    return (
        union_with_label(forecasts, "model")
        .groupBy(CORRIDOR, "model", "box_cox_power", *SmoothingParams._fields, "sse")
        .agg(
            F.count("*").alias("test_days"),
            *(
                F.when(all_non_null, scores[name]).alias(name)
                for name in ("mae", "mse", "r2")
            ),
        )
    )


def _smooth_with_box_cox(days: DataFrame, target: str) -> DataFrame:
    """Fit the target transformed by each corridor's ``box_cox_power``; predict test days on the original scale."""
    power = F.col("box_cox_power")
    models = HoltWintersModels.fit(
        days.withColumn("transformed", box_cox(F.col(target), power)),
        target="transformed",
    )
    return models.predict(days).withColumn(
        "prediction", inverse_box_cox(F.col("prediction"), power)
    )
