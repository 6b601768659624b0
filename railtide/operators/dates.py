"""Helpers for date ranges and streaks of consecutive days."""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def filter_date_range(
    rows: DataFrame,
    date_col: str,
    date_from: date | None = None,
    date_to: date | None = None,
) -> DataFrame:
    """Filter rows to an inclusive date range. A missing bound leaves that end unbounded."""
    if date_from:
        rows = rows.filter(F.col(date_col) >= date_from)
    if date_to:
        rows = rows.filter(F.col(date_col) <= date_to)
    return rows


def is_in_days(date_expr: str, dates: Collection[date]) -> Column:
    """Test whether a SQL expression is in ``dates``. Unlike ``isin``, this avoids a JVM call per date."""
    date_literals = ", ".join(f"DATE '{day}'" for day in sorted(dates))
    return F.expr(f"{date_expr} IN ({date_literals})") if dates else F.lit(False)


def add_days_clamped(start_date: date, num_days: int) -> date:
    """Add days to a date, clamping the result to ``date.max``."""
    return date.fromordinal(
        min(start_date.toordinal() + num_days, date.max.toordinal())
    )


def find_date_streaks(daily_counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group consecutive days into streaks (gaps and islands), and flag keys with more than one.

    ``daily_counts_df`` has one row per key and ``day``, with a ``row_count``, so each window
    partition is bounded by the number of calendar days.
    """
    key_window = Window.partitionBy(*keys)
    streak_id = F.date_sub("day", F.row_number().over(key_window.orderBy("day")))
    return (
        daily_counts_df.withColumn("streak", streak_id)
        .groupBy(*keys, "streak")
        .agg(
            F.min("day").alias("date_from"),
            F.max("day").alias("date_to"),
            F.count("*").cast("int").alias("day_count"),
            F.sum("row_count").alias("row_count"),
        )
        .withColumn("has_gaps", F.count("*").over(key_window) > 1)
        .drop("streak")
    )
