"""Lags, differences, Fourier terms and calendar indicators for the regression and tree models."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railtide.features.layout import (
    MONTHS,
    PEAK_DAYS,
    WEEKDAYS,
    WEEKS,
    FeatureLayout,
    Indicators,
)
from railtide.functions.hijri import with_hijri_date
from railtide.functions.prices import (
    AUTOREGRESSIVE_ELASTICITY,
    demand_at_standard_prices,
    price_ratio,
)
from railtide.operators.series import (
    DAY_KEY,
    lag_column,
    ordered_corridor_window,
    trailing_mean,
    corridor_window,
)
from railtide.sources.schemas import CORRIDOR, TRAIN_DATE

WEEK = 7
LUNAR_YEAR = 354
# Exactly 52 weeks, so that the lag falls on the same weekday.
SOLAR_YEAR = 364
TRAILING_DAYS = 6
DEMAND_LAGS = (WEEK, 2 * WEEK, LUNAR_YEAR, SOLAR_YEAR)


def elapsed_days() -> Column:
    """Return the number of days since the corridor's first date."""
    return F.datediff(TRAIN_DATE, F.min(TRAIN_DATE).over(corridor_window()))


def elapsed_years() -> Column:
    """Return the number of years since the corridor's first operating year."""
    return F.col("train_year") - F.min("train_year").over(corridor_window())


def standardise(column: str) -> Column:
    """Return a column's z-score per corridor (population standard deviation), or 0 if it is constant."""
    window = corridor_window()
    has_variance = F.min(column).over(window) < F.max(column).over(window)
    z_score = F.try_divide(
        F.col(column) - F.avg(column).over(window), F.stddev_pop(column).over(window)
    )
    return F.when(has_variance, z_score).when(F.col(column).isNotNull(), 0.0)


def with_yearly_lags(daily_df: DataFrame) -> DataFrame:
    """Add demand at standard prices and its solar-year and lunar-year lags.

    Adjusting for promotions stops last year's discounts from carrying over into the forecast.
    """
    return (
        daily_df.withColumns(
            {"ratio_prices": price_ratio(), "num_services": F.col("number_of_services")}
        )
        .withColumn(
            "adjusted_passengers", demand_at_standard_prices(AUTOREGRESSIVE_ELASTICITY)
        )
        .withColumns(
            {
                f"lag_{lag}": lag_column("adjusted_passengers", lag)
                for lag in (SOLAR_YEAR, LUNAR_YEAR)
            }
        )
    )


def with_recent_demand(daily_df: DataFrame) -> DataFrame:
    """Add unadjusted passenger lags and ``rolling6``, a trailing mean that includes the current day."""
    lag_columns = {f"lag{lag}": lag_column("passengers", lag) for lag in DEMAND_LAGS}
    return daily_df.withColumns(
        lag_columns | {"rolling6": trailing_mean("passengers", TRAILING_DAYS)}
    )


def build_autoregressive_features(daily_demand: DataFrame) -> DataFrame:
    """Build the autoregressive model's candidate regressors for every row."""
    return with_yearly_lags(daily_demand).select(
        *DAY_KEY,
        "passengers",
        "ratio_prices",
        "adjusted_passengers",
        "lag_364",
        "lag_354",
        "num_services",
        F.year(TRAIN_DATE).alias("calendar_year"),
        F.floor(elapsed_days() / WEEK).cast("int").alias("elapsed_weeks"),
    )


def build_linear_features(daily_demand: DataFrame) -> DataFrame:
    """Build the linear model's candidate features for every row."""
    daily_df = with_hijri_date(daily_demand, TRAIN_DATE).withColumn(
        "yield_per_km",
        F.expr("try_divide(double(revenue * 1000), double(passengers_km * 1000))"),
    )
    return daily_df.withColumns(
        {
            "train_year": elapsed_years(),
            "yield_std": standardise("yield_per_km"),
            "number_of_services_std": standardise("number_of_services"),
        }
    ).select(
        *DAY_KEY,
        "passengers",
        "train_year",
        "yield_per_km",
        "yield_std",
        "number_of_services_std",
        price_ratio().alias("price_ratio"),
        *(
            group.encode(F.lit(1)).alias(f"{group.name}_indicators")
            for group in (WEEKS, WEEKDAYS, PEAK_DAYS)
        ),
    )


def build_tree_feature_layout(categories: Indicators) -> FeatureLayout:
    """Build the layout of all candidate features for the tree models."""
    lag_columns = [f"lag{lag}" for lag in DEMAND_LAGS]
    return FeatureLayout(
        ["train_year", "price_ratio", "price_mix_ratio", *lag_columns, "rolling6"],
        [WEEKDAYS, MONTHS, WEEKS, PEAK_DAYS, categories],
        weight="number_of_services",
    )


def build_tree_features(daily_demand: DataFrame, layout: FeatureLayout) -> DataFrame:
    """Build the layout's features for every row, with one array column per indicator group."""
    daily_df = with_recent_demand(daily_demand).withColumns(
        {"train_year": elapsed_years(), "price_ratio": price_ratio()}
    )
    weight = F.expr(layout.weight)
    indicator_arrays = (
        F.when(weight.isNotNull(), group.encode(weight)).alias(f"{group.name}_services")
        for group in layout.indicators
    )
    return with_hijri_date(daily_df, TRAIN_DATE).select(
        *DAY_KEY, "passengers", *layout.numeric, *indicator_arrays
    )


def build_fourier_terms(daily_demand: DataFrame, harmonics: int = 5) -> DataFrame:
    """Build a linear trend and yearly Fourier terms for use as smooth seasonal regressors."""
    year_length = F.dayofyear(F.make_date(F.year(TRAIN_DATE), F.lit(12), F.lit(31)))
    daily_df = daily_demand.select(
        *DAY_KEY,
        F.row_number().over(ordered_corridor_window()).alias("trend"),
        (2 * math.pi * (F.dayofyear(TRAIN_DATE) - 1) / year_length).alias("angle"),
    )
    # Round to nine decimals with floor(), because round() converts every value to a Java BigDecimal.
    fourier_exprs = (
        f"floor({trig_func}({k} * angle) * 1e9 + 0.5) / 1e9 AS {trig_func}_{k}"
        for k in range(1, harmonics + 1)
        for trig_func in ("sin", "cos")
    )
    return daily_df.selectExpr(*DAY_KEY, "trend", *fourier_exprs)


def differences(daily_demand: DataFrame) -> DataFrame:
    """Difference passenger counts to remove the trend, the weekly seasonality, and both."""
    passengers = F.col("passengers")
    return daily_demand.select(
        *DAY_KEY,
        passengers,
        (passengers - lag_column("passengers", 1)).alias("first_difference"),
        (passengers - lag_column("passengers", WEEK)).alias("seasonal_difference"),
    ).withColumn(
        "double_difference",
        F.col("first_difference") - lag_column("first_difference", WEEK),
    )


def filter_complete_weeks(daily_demand: DataFrame) -> DataFrame:
    """Keep rows from operating weeks with all seven days, and add each week's total services."""
    week_window = Window.partitionBy(CORRIDOR, "train_year", "train_week_num")
    return (
        daily_demand.select(
            *DAY_KEY,
            "train_year",
            "train_week_num",
            "number_of_services",
            F.coalesce(F.sum("number_of_services").over(week_window), F.lit(0)).alias(
                "weekly_services"
            ),
            F.count("*").over(week_window).alias("week_days"),
        )
        .filter(F.col("week_days") == WEEK)
        .drop("week_days")
    )
