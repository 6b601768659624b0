"""Operators that treat the daily DataFrame as one time series per corridor.

A corridor has at most one row per date, so its series length is bounded (36,525 rows per century)
regardless of table size. All operators partition by corridor only, so chained windows, splits and
fits need a single shuffle. Positions are row-based; missing days are not filled.
"""

from collections.abc import Callable, Collection
from datetime import date

import pandas as pd
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from railtide.sources.schemas import CORRIDOR, TRAIN_DATE

DAY_KEY = [CORRIDOR, TRAIN_DATE]
TRAIN_PERCENT = 80
NEAR_TEST_DAYS = 140
IS_TRAIN = "split_name = 'train'"
IS_TEST = "split_name = 'test'"


def corridor_window() -> WindowSpec:
    """Return a window partitioned by corridor."""
    return Window.partitionBy(CORRIDOR)


def ordered_corridor_window() -> WindowSpec:
    """Return a window partitioned by corridor and ordered by ascending date."""
    return corridor_window().orderBy(TRAIN_DATE)


def lag_column(column: str, rows: int) -> Column:
    """Lag a column by the given number of rows within each corridor."""
    return F.lag(column, rows).over(ordered_corridor_window())


def trailing_mean(column: str, rows: int) -> Column:
    """Return the rolling mean ending at the current row, or null unless the window has ``rows`` non-null values."""
    trailing_window = ordered_corridor_window().rowsBetween(1 - rows, Window.currentRow)
    return F.when(
        F.count(column).over(trailing_window) == rows,
        F.avg(column).over(trailing_window),
    )


def training_mean(value: Column) -> Column:
    """Return the mean over a corridor's training rows, repeated on every row of that corridor."""
    return F.avg(F.when(F.expr(IS_TRAIN), value)).over(corridor_window())


def repartition_by_corridor(df: DataFrame) -> DataFrame:
    """Repartition by corridor with at least one partition per core.

    Fitting is compute-heavy relative to the data size, so adaptive query execution (AQE) must not
    coalesce these partitions. The explicit count follows AQE's initial partition count, so fit
    parallelism also scales in a session configured for a large table.
    """
    spark = df.sparkSession
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    num_partitions = int(
        aqe_partitions or spark.conf.get("spark.sql.shuffle.partitions")
    )
    return df.repartition(
        max(num_partitions, spark.sparkContext.defaultParallelism), CORRIDOR
    )


def filter_by_series_length(
    df: DataFrame, min_rows: int, condition: str = "true"
) -> DataFrame:
    """Keep corridors that have at least ``min_rows`` rows matching ``condition``."""
    with_counts_df = df.withColumn(
        "counted", F.count_if(F.expr(condition)).over(corridor_window())
    )
    return with_counts_df.where(F.col("counted") >= min_rows).drop("counted")


def split_by_percent(df: DataFrame, train_percent: int = TRAIN_PERCENT) -> DataFrame:
    """Label the earliest ``train_percent`` of each corridor's rows (rounded down) as train and the rest as test."""
    series_length = F.count("*").over(corridor_window())
    return _with_split_columns(df, F.floor(series_length * train_percent / 100))


def split_at_date(df: DataFrame, last_train_day: date) -> DataFrame:
    """Label rows up to and including ``last_train_day`` as train and the rest as test."""
    return _with_split_columns(
        df, F.count_if(F.col(TRAIN_DATE) <= last_train_day).over(corridor_window())
    )


def _with_split_columns(df: DataFrame, train_size: Column) -> DataFrame:
    """Add ``row_position``, ``split_name`` and, on test rows, ``horizon``. Position and horizon are 1-based."""
    position = F.row_number().over(ordered_corridor_window())
    return df.withColumns(
        {"row_position": position, "train_rows": train_size}
    ).selectExpr(
        "* EXCEPT (train_rows)",
        "IF(row_position <= train_rows, 'train', 'test') AS split_name",
        "IF(row_position > train_rows, int(row_position - train_rows), NULL) AS horizon",
    )


def map_series(
    df: DataFrame,
    columns: Collection[str],
    func: Callable[[pd.DataFrame], pd.DataFrame],
    schema: str,
) -> DataFrame:
    """Apply a pandas function to each corridor's date column and ``columns``, sorted by date.

    Intended for recurrences and small matrix problems that SQL cannot express. The output has the
    corridor column plus those in ``schema``. A corridor is omitted if ``func`` returns no rows.
    """

    def apply_to_group(series: pd.DataFrame) -> pd.DataFrame:
        return _apply_in_date_order(func, series)

    grouped = df.select(*DAY_KEY, *columns).groupBy(CORRIDOR)
    return grouped.applyInPandas(apply_to_group, f"{CORRIDOR} string, {schema}")


def apply_models(
    df: DataFrame,
    columns: Collection[str],
    params_df: DataFrame,
    func: Callable[[pd.DataFrame, dict], pd.DataFrame],
    schema: str,
) -> DataFrame:
    """Like ``map_series``, but call ``func`` once for each of the corridor's rows in ``params_df``.

    Unlike a join, cogrouping does not copy the model onto every row. Corridors without a model are omitted.
    """

    def apply_to_cogroup(series: pd.DataFrame, models: pd.DataFrame) -> pd.DataFrame:
        if series.empty or models.empty:
            return pd.DataFrame()
        return pd.concat(
            _apply_in_date_order(func, series, dict(model))
            for _, model in models.iterrows()
        )

    cogrouped = (
        df.select(*DAY_KEY, *columns)
        .groupBy(CORRIDOR)
        .cogroup(params_df.groupBy(CORRIDOR))
    )
    return cogrouped.applyInPandas(apply_to_cogroup, f"{CORRIDOR} string, {schema}")


def _apply_in_date_order(
    func: Callable[..., pd.DataFrame], series: pd.DataFrame, *args
) -> pd.DataFrame:
    result = func(
        series.drop(columns=CORRIDOR).sort_values(TRAIN_DATE, ignore_index=True), *args
    )
    return (
        result.assign(**{CORRIDOR: series[CORRIDOR].iloc[0]})
        if len(result)
        else pd.DataFrame()
    )
