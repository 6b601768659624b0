"""Forecast and evaluation pages. Models are trained once; the pages only load them and run inference."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railtide.dashboard.history import LAST_FINISHED_DAY
from railtide.features.days import filter_complete_days
from railtide.features.layout import build_category_indicators
from railtide.features.regressors import with_recent_demand, with_yearly_lags
from railtide.models.arima import ArimaModels
from railtide.models.boosting import BoostedModels, build_production_layout
from railtide.models.holt_winters import (
    MIN_TRAIN_ROWS,
    HoltWintersModels,
    validate_horizon,
)
from railtide.models.linear import LinearModels
from railtide.operators.aggregates import union_with_label
from railtide.operators.dates import filter_date_range
from railtide.operators.scoring import SCORES, in_long_form, score_columns
from railtide.operators.series import (
    DAY_KEY,
    IS_TEST,
    IS_TRAIN,
    filter_by_series_length,
    split_at_date,
)
from railtide.session import map_concurrently
from railtide.sources.schemas import CORRIDOR, TRAIN_DATE
from railtide.sources.workspace import materialize

log = logging.getLogger(__name__)

ACTUALS = "Original Data"
LINEAR = "Linear Regression"
HOLT_WINTERS = "Holt Winters"
ARIMA = "Arima"
BOOSTING = "Gradient Boosting"
MODELS = {
    LINEAR: LinearModels,
    HOLT_WINTERS: HoltWintersModels,
    ARIMA: ArimaModels,
    BOOSTING: BoostedModels,
}

_MODEL_ROW_FILTERS = {ARIMA: "lag_364 IS NOT NULL", BOOSTING: "rolling6 IS NOT NULL"}
_SCORE_DECIMALS = {"mae": 2, "mse": 2, "rmse": 2, "r2": 3}


@dataclass(frozen=True)
class PageFilters:
    """User-selected filters. ``show_past`` adds in-sample predictions for the linear and boosted models."""

    models: Sequence[str] = (ACTUALS, *MODELS)
    horizon_days: int = 14
    date_from: date | None = None
    date_to: date | None = None
    show_past: bool = False

    def __post_init__(self):
        validate_horizon(self.horizon_days)
        if unknown := set(self.models) - {ACTUALS, *MODELS}:
            raise ValueError(f"Unknown models: {', '.join(sorted(unknown))}")


class ForecastPages:
    """Forecast and evaluation pages for corridors with at least two seasons of complete days up to ``last_actual_day``."""

    def __init__(
        self,
        daily_demand: DataFrame,
        model_folder: str,
        last_actual_day: date = LAST_FINISHED_DAY,
    ):
        self.spark = daily_demand.sparkSession
        self.daily_demand = daily_demand
        self.model_folder = f"{model_folder}/trained_to={last_actual_day}"
        self.last_actual_day = last_actual_day
        daily_df = filter_by_series_length(
            split_at_date(filter_complete_days(daily_demand), last_actual_day),
            MIN_TRAIN_ROWS,
            IS_TRAIN,
        )
        self.days = materialize(
            with_recent_demand(with_yearly_lags(daily_df)), "page-days"
        )

    def train(self, models: Sequence[str] = tuple(MODELS)) -> None:
        """Fit and save models for corridors that have no saved model or whose training data has changed."""

        def refresh_model(name: str) -> None:
            options = (
                {
                    "layout": build_production_layout(
                        build_category_indicators(self.daily_demand)
                    )
                }
                if name == BOOSTING
                else {}
            )
            MODELS[name].keep_current(self._path(name), self._days_for(name), **options)

        map_concurrently(
            self.spark, refresh_model, [name for name in MODELS if name in models]
        )

    def forecast(self, filters: PageFilters = PageFilters()) -> DataFrame:
        """Return actual demand and the selected models' predictions in long format."""
        return self._lines(filters).selectExpr(
            CORRIDOR, "model", TRAIN_DATE, "prediction AS value"
        )

    def evaluation(self, filters: PageFilters = PageFilters()) -> DataFrame:
        """Return predictions with their residuals and rounded metrics per corridor and model."""
        predictions_df = self._lines(
            replace(
                filters, models=[name for name in filters.models if name != ACTUALS]
            )
        )
        scores = score_columns(
            F.col("passengers"),
            F.col("prediction"),
            Window.partitionBy(CORRIDOR, "model"),
        )
        return predictions_df.select(
            CORRIDOR,
            "model",
            TRAIN_DATE,
            "passengers",
            "prediction",
            F.expr("prediction - passengers AS residual"),
            *(
                F.bround(scores[name], decimals).alias(name)
                for name, decimals in _SCORE_DECIMALS.items()
            ),
        )

    def _lines(self, filters: PageFilters) -> DataFrame:
        end_date = self.last_actual_day + timedelta(filters.horizon_days)
        series_by_model = {
            name: self._line(name, end_date, filters.show_past)
            for name in (ACTUALS, *filters.models)
        }
        selected_df = union_with_label(series_by_model, "model").filter(
            F.col("model").isin(*filters.models)
        )
        page_df = materialize(
            filter_date_range(
                selected_df, TRAIN_DATE, filters.date_from, filters.date_to
            ),
            "page",
        )
        models_with_rows = {
            row.model for row in page_df.select("model").distinct().collect()
        }
        for name in filters.models:
            if name not in models_with_rows:
                log.warning("The filters leave no rows for %s", name)
        return page_df

    def _line(self, name: str, end_date: date, show_past: bool) -> DataFrame:
        daily_df = filter_date_range(self._days_for(name), TRAIN_DATE, date_to=end_date)
        if name == ACTUALS:
            series_df = daily_df.filter(IS_TRAIN).withColumn(
                "prediction", F.col("passengers").cast("double")
            )
        elif name in (HOLT_WINTERS, ARIMA):
            series_df = (
                MODELS[name]
                .load(self.spark, self._path(name))
                .predict(daily_df)
                .filter(IS_TEST)
            )
        else:
            input_df = filter_date_range(
                daily_df, TRAIN_DATE, None if show_past else self.last_actual_day
            )
            series_df = (
                MODELS[name].load(self.spark, self._path(name)).predict(input_df)
            )
        return series_df.select(*DAY_KEY, "passengers", "prediction")

    def _days_for(self, name: str) -> DataFrame:
        return self.days.filter(_MODEL_ROW_FILTERS.get(name, "true"))

    def _path(self, name: str) -> str:
        return f"{self.model_folder}/{name.lower().replace(' ', '_')}"


def unpivot_scores(evaluation_df: DataFrame) -> DataFrame:
    """Unpivot the evaluation page's scores to one row per corridor, model and metric."""
    return in_long_form(evaluation_df.select(CORRIDOR, "model", *SCORES).distinct())
