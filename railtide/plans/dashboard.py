"""Jobs that build the dashboard tables.

Date bounds are optional and inclusive. Days after ``last_day`` are still on sale, so they are
excluded from the history and forecast by the models.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from railtide.dashboard import history
from railtide.dashboard.forecasts import ForecastPages, PageFilters, unpivot_scores
from railtide.dashboard.history import LAST_FINISHED_DAY, filter_finished_days
from railtide.sources.snapshots import write_snapshot
from railtide.sources.tables import read_demand
from railtide.sources.workspace import new_temp_path


def dashboard_daily_load_factor(
    spark: SparkSession,
    data_dir: str,
    *,
    date_from: date | None = None,
    date_to: date | None = None,
    last_day: date = LAST_FINISHED_DAY,
) -> DataFrame:
    """Compute daily passengers and load factor per corridor for finished days."""
    return history.compute_daily_load_factor(
        filter_finished_days(read_demand(spark, data_dir), date_from, date_to, last_day)
    )


def dashboard_weekday_boxplot(
    spark: SparkSession,
    data_dir: str,
    *,
    date_from: date | None = None,
    date_to: date | None = None,
    last_day: date = LAST_FINISHED_DAY,
) -> DataFrame:
    """Compute box plot statistics of daily passengers per corridor and weekday."""
    return history.compute_weekday_boxplot(
        filter_finished_days(read_demand(spark, data_dir), date_from, date_to, last_day)
    )


def dashboard_weekday_outliers(
    spark: SparkSession,
    data_dir: str,
    *,
    date_from: date | None = None,
    date_to: date | None = None,
    last_day: date = LAST_FINISHED_DAY,
) -> DataFrame:
    """List the dates of the weekday box plot outliers for investigation."""
    return history.find_weekday_outliers(
        filter_finished_days(read_demand(spark, data_dir), date_from, date_to, last_day)
    )


def dashboard_monthly_nationalities(
    spark: SparkSession,
    data_dir: str,
    *,
    date_from: date | None = None,
    date_to: date | None = None,
    last_day: date = LAST_FINISHED_DAY,
) -> DataFrame:
    """Aggregate monthly passengers per corridor and nationality, in long format."""
    return history.aggregate_monthly_nationalities(
        filter_finished_days(read_demand(spark, data_dir), date_from, date_to, last_day)
    )


def forecast_page(
    spark: SparkSession,
    data_dir: str,
    *,
    models: Sequence[str] = PageFilters.models,
    horizon_days: int = PageFilters.horizon_days,
    date_from: date | None = None,
    date_to: date | None = None,
    show_past: bool = False,
    last_day: date = LAST_FINISHED_DAY,
    work_dir: str | None = None,
) -> DataFrame:
    """Return actual demand and the saved models' forecasts in one long-format table.

    Models are trained first for any corridor whose model for ``last_day`` in ``work_dir`` is missing or stale.
    """
    filters = PageFilters(models, horizon_days, date_from, date_to, show_past)
    return _build_forecast_pages(
        read_demand(spark, data_dir), models, last_day, work_dir
    ).forecast(filters)


def evaluation_page(
    spark: SparkSession,
    data_dir: str,
    *,
    models: Sequence[str] = PageFilters.models,
    horizon_days: int = PageFilters.horizon_days,
    date_from: date | None = None,
    date_to: date | None = None,
    show_past: bool = False,
    last_day: date = LAST_FINISHED_DAY,
    work_dir: str | None = None,
) -> DataFrame:
    """Return the saved models' residuals and accuracy metrics over the forecast horizon.

    The scores are also written to the model directory in long format, one row per model and metric.
    """
    filters = PageFilters(models, horizon_days, date_from, date_to, show_past)
    pages = _build_forecast_pages(
        read_demand(spark, data_dir), models, last_day, work_dir
    )
    evaluation_df = pages.evaluation(filters)
    write_snapshot(unpivot_scores(evaluation_df), f"{pages.model_folder}/scores")
    return evaluation_df


def _build_forecast_pages(
    daily_demand: DataFrame, models: Sequence[str], last_day: date, work_dir: str | None
) -> ForecastPages:
    base_dir = work_dir or new_temp_path(daily_demand.sparkSession, "models")
    pages = ForecastPages(daily_demand, f"{base_dir}/dashboard", last_day)
    pages.train(models)
    return pages
