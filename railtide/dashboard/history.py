"""Tables for the historical demand charts."""

import logging
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railtide.operators.aggregates import aggregate
from railtide.operators.dates import filter_date_range
from railtide.sources.schemas import CORRIDOR, NATIONALITIES, TRAIN_DATE

log = logging.getLogger(__name__)

# Tickets for later dates are still on sale, so their figures are not final.
LAST_FINISHED_DAY = date(2024, 8, 6)
WHISKER_IQR_MULTIPLIER = 1.5

_BOXPLOT_KEYS = [CORRIDOR, "week_day"]


def filter_finished_days(
    daily_demand: DataFrame,
    date_from: date | None = None,
    date_to: date | None = None,
    last_finished_day: date = LAST_FINISHED_DAY,
) -> DataFrame:
    """Filter to finished days within an optional inclusive date range, logging a warning if none match."""
    end_date = min(date_to or last_finished_day, last_finished_day)
    daily_df = filter_date_range(daily_demand, TRAIN_DATE, date_from, end_date)
    if daily_df.isEmpty():
        log.warning(
            "No finished day lies between %s and %s", date_from or "the start", end_date
        )
    return daily_df.withColumn("week_day", F.date_format(TRAIN_DATE, "EEEE"))


def compute_daily_load_factor(daily_df: DataFrame) -> DataFrame:
    """Return daily passengers and load factor (passenger-km / seat-km, rounded half to even)."""
    load_factor = F.bround(F.try_divide("passengers_km", "seats_km"), 2).cast(
        "decimal(38,2)"
    )
    return daily_df.select(
        CORRIDOR, TRAIN_DATE, "week_day", "passengers", load_factor.alias("load_factor")
    )


def _with_fences(daily_df: DataFrame) -> DataFrame:
    quartiles = F.percentile("passengers", [0.25, 0.5, 0.75]).over(
        Window.partitionBy(*_BOXPLOT_KEYS)
    )
    fence_offset = f"{WHISKER_IQR_MULTIPLIER} * (quartiles[2] - quartiles[0])"
    return (
        daily_df.filter("passengers IS NOT NULL")
        .withColumn("quartiles", quartiles)
        .selectExpr(
            "*",
            f"quartiles[0] - {fence_offset} AS lower_fence",
            f"quartiles[2] + {fence_offset} AS upper_fence",
        )
        .withColumn("inside", F.expr("passengers BETWEEN lower_fence AND upper_fence"))
    )


def find_weekday_outliers(daily_df: DataFrame) -> DataFrame:
    """Return the box plot's outlier days with their lower and upper IQR fences."""
    outliers_df = _with_fences(daily_df).filter("NOT inside")
    return outliers_df.select(
        CORRIDOR, TRAIN_DATE, "week_day", "passengers", "lower_fence", "upper_fence"
    )


def compute_weekday_boxplot(daily_df: DataFrame) -> DataFrame:
    """Compute exact passenger quartiles, whiskers and outlier counts per corridor and weekday."""
    return aggregate(
        _with_fences(daily_df),
        _BOXPLOT_KEYS,
        {
            "day_count": "count(*)",
            "q1": "first(quartiles[0])",
            "median_passengers": "first(quartiles[1])",
            "q3": "first(quartiles[2])",
            "lower_whisker": "min(IF(inside, passengers, NULL))",
            "upper_whisker": "max(IF(inside, passengers, NULL))",
            "outliers": "count_if(NOT inside)",
        },
    )


def aggregate_monthly_nationalities(daily_df: DataFrame) -> DataFrame:
    """Sum passengers by corridor, month and nationality, grouping unlisted ones as ``other_nationalities``."""
    other_expr = " - ".join(
        ["passengers", *(f"coalesce({name}, 0)" for name in NATIONALITIES)]
    )
    passenger_exprs = {name: name for name in NATIONALITIES} | {
        "other_nationalities": other_expr
    }
    monthly_df = aggregate(
        daily_df,
        [CORRIDOR, F.trunc(TRAIN_DATE, "month").alias("month_start")],
        {name: f"coalesce(sum({expr}), 0)" for name, expr in passenger_exprs.items()},
    )
    return monthly_df.unpivot(
        [CORRIDOR, "month_start"], list(passenger_exprs), "nationality", "passengers"
    )
