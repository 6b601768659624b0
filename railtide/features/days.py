"""Filters that select the daily demand rows used as input to analyses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtide.functions.prices import price_ratio
from railtide.operators.series import filter_by_series_length, repartition_by_corridor

_REQUIRED_COLUMNS = (
    "passengers",
    "number_of_services",
    "revenue",
    "revenue_without_promotion",
    "price_mix_ratio",
)


def filter_observed_days(daily_demand: DataFrame, min_rows: int = 0) -> DataFrame:
    """Keep days with a non-null passenger count, in corridors with at least ``min_rows`` such days."""
    return _drop_short_series(daily_demand.filter("passengers IS NOT NULL"), min_rows)


def filter_complete_days(daily_demand: DataFrame, min_rows: int = 0) -> DataFrame:
    """Keep days whose demand, services and prices are all finite and positive.

    Drops corridors with fewer than ``min_rows`` such days and adds a ``price_ratio`` column.
    """
    positive_df = daily_demand.filter(
        " AND ".join(f"{column} > 0" for column in _REQUIRED_COLUMNS)
    )
    # Spark sorts NaN above infinity, so this drops both.
    finite_df = positive_df.filter(F.col("price_mix_ratio") < float("inf"))
    return _drop_short_series(
        finite_df.withColumn("price_ratio", price_ratio()), min_rows
    )


def _drop_short_series(daily_df: DataFrame, min_rows: int) -> DataFrame:
    daily_df = repartition_by_corridor(daily_df)
    return filter_by_series_length(daily_df, min_rows) if min_rows else daily_df
