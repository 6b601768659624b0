"""Date conversion to the Hijri (Umm al-Qura) calendar. Demand peaks in its ninth and twelfth months."""

from datetime import date
from functools import lru_cache
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railtide.functions.constants import constant_array

FIRST_YEAR, LAST_YEAR = 1343, 1500
MEAN_MONTH_DAYS = 29.530588

# A known Hijri new year's day, used to align the month lengths with Gregorian dates.
ANCHOR_YEAR, ANCHOR_DATE = 1446, date(2024, 7, 7)

PEAK_MONTHS = {9: "ramadan", 12: "dul_hijja"}
PEAK_DAY_TAGS = tuple(
    f"{name}_{day}" for name in PEAK_MONTHS.values() for day in range(1, 31)
)


@lru_cache(maxsize=1)
def _month_starts(spark: SparkSession) -> list[int]:
    """Return the start of every Hijri month, plus the day after the last month ends, as epoch days.

    Month lengths come from a published table rather than a formula. The JVM ships that table, so a
    month has 30 days if ``HijrahDate`` accepts day 30, and 29 otherwise.
    """
    day_30_expr = (
        "try_reflect('java.time.chrono.HijrahDate', 'of', "
        f"int({FIRST_YEAR} + id DIV 12), int(id % 12 + 1), 30)"
    )
    months_df = spark.range(0, (LAST_YEAR - FIRST_YEAR + 1) * 12, numPartitions=1)
    month_lengths = months_df.selectExpr(
        f"IF({day_30_expr} IS NULL, 29, 30) AS days"
    ).collect()
    month_offsets = list(accumulate((row.days for row in month_lengths), initial=0))
    first_epoch_day = (ANCHOR_DATE - date(1970, 1, 1)).days - month_offsets[
        (ANCHOR_YEAR - FIRST_YEAR) * 12
    ]
    return [first_epoch_day + offset for offset in month_offsets]


def with_hijri_date(rows: DataFrame, column: str) -> DataFrame:
    """Add the Hijri year, month, day, day of year and peak-day tag for a date column.

    Every month starts within a few days of the date estimated from the mean month length, so one
    lookup in a constant array finds the month without a join. Out-of-range dates get null date parts.
    """
    month_starts = _month_starts(rows.sparkSession)
    starts_array = constant_array(month_starts)
    epoch_day = F.unix_date(column)
    nearest_index = F.floor((epoch_day - month_starts[0]) / MEAN_MONTH_DAYS + 0.5).cast(
        "int"
    )
    month_index = nearest_index - (epoch_day < F.get(starts_array, nearest_index)).cast(
        "int"
    )
    months_elapsed = F.col("months_elapsed")
    return (
        rows.withColumn(
            "months_elapsed",
            F.when(
                epoch_day.between(month_starts[0], month_starts[-1] - 1), month_index
            ),
        )
        .withColumns(
            {
                "hijri_year": F.floor(months_elapsed / 12).cast("int") + FIRST_YEAR,
                "hijri_month": months_elapsed % 12 + 1,
                "hijri_day": epoch_day - F.get(starts_array, months_elapsed) + 1,
                "hijri_day_of_year": epoch_day
                - F.get(starts_array, months_elapsed - months_elapsed % 12)
                + 1,
            }
        )
        .withColumn("hijri_day_tag", _peak_day_tag())
        .drop("months_elapsed")
    )


def _peak_day_tag() -> Column:
    tags = (
        F.when(
            F.col("hijri_month") == month, F.concat_ws("_", F.lit(name), "hijri_day")
        )
        for month, name in PEAK_MONTHS.items()
    )
    return F.coalesce(*tags, F.lit("None"))
