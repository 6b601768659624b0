"""Baseline model: linear regression of passengers on services, prices, and Gregorian and Hijri calendar features."""

from dataclasses import replace
from typing import Self

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railtide.features.days import filter_complete_days
from railtide.features.layout import PEAK_DAYS, WEEKDAYS, WEEKS, FeatureLayout
from railtide.functions.constants import constant_array
from railtide.functions.hijri import with_hijri_date
from railtide.functions.prices import LINEAR_ELASTICITY, demand_at_standard_prices
from railtide.models.least_squares import centre_columns, solve_least_squares
from railtide.models.saved import CorridorModels
from railtide.operators.aggregates import aggregate
from railtide.operators.scoring import compute_adjusted_accuracy
from railtide.operators.series import (
    DAY_KEY,
    IS_TEST,
    IS_TRAIN,
    map_series,
    split_by_percent,
    corridor_window,
)
from railtide.sources.schemas import CORRIDOR, TRAIN_DATE

MIN_ROWS = 500
LAYOUT = FeatureLayout(
    ["train_year", "number_of_services_std", "price_ratio"],
    [WEEKS, WEEKDAYS, PEAK_DAYS],
)

_SCALING_COLUMNS = ["services_mean", "services_deviation"]


def prepare_linear_data(daily_demand: DataFrame) -> DataFrame:
    """Split complete days into train and test sets, keeping corridors with at least ``MIN_ROWS`` of them."""
    return split_by_percent(filter_complete_days(daily_demand, MIN_ROWS))


def _with_features(days: DataFrame) -> DataFrame:
    z_score_sql = "coalesce(try_divide(number_of_services - services_mean, services_deviation), 0)"
    return with_hijri_date(days, TRAIN_DATE).withColumn(
        "number_of_services_std", F.expr(z_score_sql)
    )


class LinearModels(CorridorModels):
    """One ordinary least squares regression per corridor. Only the solver runs in Python."""

    @classmethod
    def fit(
        cls, days: DataFrame, layout: FeatureLayout = LAYOUT, target: str = "passengers"
    ) -> Self:
        """Fit minimum-norm coefficients, so constant features get a coefficient of 0."""

        def fit_corridor(series: pd.DataFrame) -> pd.DataFrame:
            features = np.stack(series["features"])
            actual = series[target].to_numpy(float)
            centred = centre_columns(features)
            non_constant_mask = centred.any(axis=0)
            slopes = np.zeros(len(non_constant_mask))
            slopes[non_constant_mask] = solve_least_squares(
                centred[:, non_constant_mask], actual - actual.mean()
            )
            means = features.mean(axis=0)
            intercept = actual.mean() - means @ slopes
            return series.loc[:0, _SCALING_COLUMNS].assign(
                intercept=intercept, feature_means=[means], slopes=[slopes]
            )

        with_stats_df = days.withColumns(
            {
                "services_mean": F.avg("number_of_services").over(corridor_window()),
                "services_deviation": F.stddev_pop("number_of_services").over(
                    corridor_window()
                ),
            }
        )
        params_df = map_series(
            _with_features(with_stats_df.where(IS_TRAIN)).withColumn(
                "features", layout.encode()
            ),
            [target, "features", *_SCALING_COLUMNS],
            fit_corridor,
            "services_mean double, services_deviation double, intercept double,"
            " feature_means array<double>, slopes array<double>",
        )
        return cls(params_df, {"layout": layout.to_json(), "target": target})

    def inputs(self, days: DataFrame) -> DataFrame:
        """Join each day to its corridor's parameters and add the feature columns the layout requires."""
        return _with_features(days.join(self.parameters, CORRIDOR))

    def predict(self, days: DataFrame) -> DataFrame:
        """Add a ``prediction`` column, without rounding or clipping."""
        prediction = F.col("intercept") + self.layout.dot(F.col("slopes"))
        return self.inputs(days).select(*days.columns, prediction.alias("prediction"))

    def score(self, daily_demand: DataFrame) -> DataFrame:
        """Return a prediction for each complete row of raw daily demand."""
        return self.predict(filter_complete_days(daily_demand)).select(
            *DAY_KEY, "prediction"
        )


def rank_coefficients(models: LinearModels, days: DataFrame) -> DataFrame:
    """Rank each corridor's coefficients by magnitude, with their mean absolute contribution to test predictions."""
    feature_values_df = models.inputs(days.where(IS_TEST)).select(
        CORRIDOR,
        "slopes",
        "feature_means",
        F.posexplode(models.layout.encode()).alias("slot", "value"),
    )
    effects_df = aggregate(
        feature_values_df,
        [CORRIDOR, "slot"],
        {
            "coefficient": "first(slopes[slot])",
            "mean_abs_contribution": "avg(abs(slopes[slot] * (value - feature_means[slot])))",
        },
    ).withColumn("feature", F.get(constant_array(models.layout.features), "slot"))
    rank = F.row_number().over(
        Window.partitionBy(CORRIDOR).orderBy(F.abs("coefficient").desc(), "feature")
    )
    return effects_df.select(
        CORRIDOR,
        "feature",
        "coefficient",
        rank.alias("coefficient_rank"),
        "mean_abs_contribution",
    )


def find_outlier_days(
    models: LinearModels, days: DataFrame, top_n: int = 30
) -> DataFrame:
    """Return each corridor's ``top_n`` test days by absolute residual."""
    residual_window = Window.partitionBy(CORRIDOR).orderBy(
        F.desc("abs_residual"), TRAIN_DATE
    )
    return (
        models.predict(days.where(IS_TEST))
        .withColumn("abs_residual", F.expr("abs(prediction - passengers)"))
        .withColumn("outlier_rank", F.row_number().over(residual_window))
        .where(F.col("outlier_rank") <= top_n)
        .select(
            *DAY_KEY,
            "outlier_rank",
            "passengers",
            "number_of_services",
            "day_category",
            "prediction",
            "abs_residual",
        )
    )


def price_adjusted_scores(
    days: DataFrame, elasticity: float = LINEAR_ELASTICITY
) -> DataFrame:
    """Fit demand at standard prices and evaluate on both the adjusted and the actual passenger scale."""
    days = days.withColumn("adjusted", demand_at_standard_prices(elasticity))
    layout_without_prices = replace(
        LAYOUT, numeric=["train_year", "number_of_services_std"]
    )
    predictions_df = LinearModels.fit(days, layout_without_prices, "adjusted").predict(
        days.where(IS_TEST)
    )
    return compute_adjusted_accuracy(predictions_df, [CORRIDOR], "adjusted")
