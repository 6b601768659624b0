"""Jobs for exploratory analysis of each corridor's demand, ahead of model selection."""

from pyspark.sql import DataFrame, SparkSession

from railtide.diagnostics import (
    autocorrelation,
    decomposition,
    descriptive,
    order_selection,
    stationarity,
)
from railtide.sources.tables import read_demand, read_tables


def demand_summary_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics and null counts for each corridor's model inputs."""
    return descriptive.compute_summary_statistics(read_demand(spark, data_dir))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations among demand and the ARIMA regressors to identify redundant features."""
    return descriptive.compute_regressor_correlations(read_demand(spark, data_dir))


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price elasticity: the percentage change in demand for a 1% change in price."""
    return descriptive.estimate_price_elasticity(read_demand(spark, data_dir))


def baseline_forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score weekly, lunar-year and solar-year naive forecasts as baselines for fitted models."""
    return descriptive.score_naive_forecasts(read_demand(spark, data_dir))


def comparable_day_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year demand and revenue growth against the calendar's comparable day."""
    return descriptive.comparable_day_growth(
        **read_tables(spark, data_dir, "daily_demand", "calendar_days")
    )


def hijri_day_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate network demand by lunar calendar day and tag the days in the two peak months."""
    return descriptive.aggregate_lunar_calendar_demand(read_demand(spark, data_dir))


def demand_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the autocorrelation of first-differenced demand up to lag 360, with a white-noise test."""
    return autocorrelation.compute_differenced_acf(read_demand(spark, data_dir))


def demand_partial_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute partial autocorrelations of raw and differenced demand for autoregressive lag selection."""
    return autocorrelation.compute_pacf(read_demand(spark, data_dir))


def demand_periodogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the power spectrum of demand to identify seasonal periods."""
    return autocorrelation.compute_periodogram(read_demand(spark, data_dir))


def stationarity_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the augmented Dickey-Fuller unit root test on raw and differenced demand."""
    return stationarity.run_unit_root_tests(read_demand(spark, data_dir))


def ar_order_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare autoregressive orders 0 to 8 for first-differenced demand by BIC."""
    return order_selection.score_ar_orders(read_demand(spark, data_dir))


def arma_order_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ARMA orders up to (8, 3) for first-differenced demand by likelihood-based BIC."""
    return order_selection.score_arma_orders(read_demand(spark, data_dir))


def ar_lag_set_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare sparse sets of autoregressive lags by BIC to check whether lags 22 and 49 improve the model."""
    return order_selection.score_lag_sets(read_demand(spark, data_dir))


def seasonal_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose demand into a moving-average trend, fixed yearly seasonality and a residual."""
    return decomposition.moving_average_decomposition(read_demand(spark, data_dir))


def loess_seasonal_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose demand into a LOESS trend, time-varying yearly seasonality and a residual, endpoints included."""
    return decomposition.loess_decomposition(read_demand(spark, data_dir))


def trend_weekly_yearly_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jointly fit trend, weekly and yearly components to demand."""
    return decomposition.harmonic_decomposition(read_demand(spark, data_dir))
