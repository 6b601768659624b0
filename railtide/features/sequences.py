"""Training data for sequence models, which forecast multiple days from a lookback window."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railtide.features.regressors import elapsed_days, elapsed_years, with_recent_demand
from railtide.functions.hijri import with_hijri_date
from railtide.functions.prices import price_ratio
from railtide.operators.series import DAY_KEY, IS_TRAIN
from railtide.sources.schemas import CORRIDOR, TRAIN_DATE

# Sequence models must only be trained on data before this date.
CUT_OFF = date(2024, 8, 1)
FALLBACK_CATEGORY = "Autumn"


def category_or_fallback() -> Column:
    """Return the day category, or ``FALLBACK_CATEGORY`` if it is absent from the corridor's training data."""
    seen_in_training = F.bool_or(F.expr(IS_TRAIN)).over(
        Window.partitionBy(CORRIDOR, "day_category")
    )
    return F.when(seen_in_training, F.col("day_category")).otherwise(FALLBACK_CATEGORY)


def build_sequence_features(
    daily_demand: DataFrame, cut_off: date = CUT_OFF
) -> DataFrame:
    """Build time index, calendar and price features, dropping rows that contain nulls."""
    daily_df = with_recent_demand(daily_demand).withColumns(
        {
            "time_idx": elapsed_days(),
            "train_year": elapsed_years(),
            "price_ratio": price_ratio(),
        }
    )
    required_columns = [*daily_demand.columns, "hijri_day", "price_ratio", "rolling6"]
    return (
        with_hijri_date(daily_df, TRAIN_DATE)
        .filter(" AND ".join(f"{column} IS NOT NULL" for column in required_columns))
        .withColumn(
            "split_name", F.when(F.col(TRAIN_DATE) < cut_off, "train").otherwise("test")
        )
        .select(
            *DAY_KEY,
            "split_name",
            "time_idx",
            "train_year",
            "train_week_num",
            F.date_format(TRAIN_DATE, "EEEE").alias("week_day"),
            F.least(F.dayofyear(TRAIN_DATE), F.lit(365)).alias("day_of_year"),
            "hijri_day",
            category_or_fallback().alias("day_category"),
            "number_of_services",
            "price_ratio",
            "price_mix_ratio",
            "rolling6",
            "passengers",
        )
    )


def build_training_windows(
    daily_demand: DataFrame, lookback: int = 90, cut_off: date = CUT_OFF
) -> DataFrame:
    """Build all sliding windows of ``lookback`` rows plus a full target horizon that end before the cut-off.

    A corridor's horizon is the number of days from the cut-off to its last day. Each series is
    shuffled once, as an array, and the much larger set of windows is sliced from it afterwards.
    """
    training_record = F.when(
        F.col(TRAIN_DATE) < cut_off,
        F.struct(F.col(TRAIN_DATE).alias("day"), "passengers", "number_of_services"),
    )
    series_df = (
        daily_demand.filter("passengers IS NOT NULL")
        .groupBy(CORRIDOR)
        .agg(
            F.datediff(F.max(TRAIN_DATE), F.lit(cut_off)).alias("horizon"),
            F.sort_array(F.collect_list(training_record)).alias("past"),
        )
        .filter(f"horizon >= 1 AND size(past) >= {lookback} + horizon")
        .select(
            CORRIDOR,
            "horizon",
            "past.day",
            "past.passengers",
            "past.number_of_services",
        )
    )
    forecast_origins = F.explode(
        F.sequence(F.lit(lookback), F.size("day") - F.col("horizon"))
    )
    return series_df.withColumn("origin", forecast_origins).selectExpr(
        CORRIDOR,
        "element_at(day, origin) AS origin_date",
        f"element_at(day, origin - {lookback - 1}) AS history_start",
        "horizon",
        f"slice(passengers, origin - {lookback - 1}, {lookback}) AS history_passengers",
        "slice(passengers, origin + 1, horizon) AS target_passengers",
        "slice(number_of_services, origin + 1, horizon) AS target_services",
    )
