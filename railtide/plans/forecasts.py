"""Jobs that fit a model to the first 80% of each corridor's days and forecast the rest.

Jobs with a ``work_dir`` save their models there, predict from the saved copy, and write the
forecast and its test metrics (R-squared, MAE, MSE and RMSE per corridor) alongside it.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railtide.diagnostics import arima_checks
from railtide.diagnostics.autocorrelation import compute_acf
from railtide.features.days import filter_complete_days, filter_observed_days
from railtide.features.layout import build_category_indicators
from railtide.features.sequences import CUT_OFF
from railtide.models import arima, boosting, holt_winters, linear, quantiles
from railtide.models.saved import ModelFolder, log_corridor_warning
from railtide.models.scenarios import predict_price_scenarios
from railtide.operators.series import DAY_KEY, IS_TEST, IS_TRAIN, split_by_percent
from railtide.session import run_concurrently
from railtide.sources.schemas import CORRIDOR
from railtide.sources.snapshots import write_snapshot
from railtide.sources.tables import read_demand
from railtide.sources.workspace import new_temp_path

_PREDICTION_COLUMNS = [*DAY_KEY, "split_name", "passengers", "prediction"]


def linear_demand_forecast(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Train, save and apply the baseline linear model of daily passengers."""
    daily_df = linear.prepare_linear_data(read_demand(spark, data_dir))
    folder = ModelFolder(spark, "linear", work_dir)
    models = folder.saved_copy(linear.LinearModels.fit(daily_df))
    return folder.publish(models.predict(daily_df).select(_PREDICTION_COLUMNS))


def linear_price_adjusted_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model demand at standard prices and evaluate against both price-adjusted and actual passengers."""
    return linear.price_adjusted_scores(
        linear.prepare_linear_data(read_demand(spark, data_dir))
    )


def linear_coefficient_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the linear model's coefficients and report each one's contribution to the test predictions."""
    daily_df = linear.prepare_linear_data(read_demand(spark, data_dir))
    return linear.rank_coefficients(linear.LinearModels.fit(daily_df), daily_df)


def linear_outlier_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each corridor's 30 test days with the largest errors, to find incidents and missing features."""
    daily_df = linear.prepare_linear_data(read_demand(spark, data_dir))
    return linear.find_outlier_days(linear.LinearModels.fit(daily_df), daily_df)


def holt_winters_forecast(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Fit, save and apply a damped Holt-Winters model with additive 357-day seasonality."""
    folder = ModelFolder(spark, "holt_winters", work_dir)
    return _run_holt_winters(read_demand(spark, data_dir), folder, multiplicative=False)


def holt_winters_multiplicative_forecast(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Fit, save and apply a damped Holt-Winters model with multiplicative seasonality."""
    folder = ModelFolder(spark, "holt_winters_multiplicative", work_dir)
    return _run_holt_winters(read_demand(spark, data_dir), folder, multiplicative=True)


def holt_winters_price_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit Holt-Winters to demand at standard prices, then correct the forecast for each day's actual prices."""
    return holt_winters.forecast_with_price_correction(
        holt_winters.prepare_smoothing_data(read_demand(spark, data_dir))
    )


def holt_winters_box_cox_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit Holt-Winters to Box-Cox transformed demand and back-transform the forecast to passenger counts."""
    return holt_winters.forecast_with_box_cox(
        holt_winters.prepare_smoothing_data(read_demand(spark, data_dir))
    )


def holt_winters_price_adjusted_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the test accuracy of multiplicative and Box-Cox additive Holt-Winters on price-adjusted demand."""
    return holt_winters.compute_price_adjusted_scores(
        holt_winters.prepare_smoothing_data(read_demand(spark, data_dir))
    )


def future_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    horizon_days: int = 14,
    work_dir: str | None = None,
) -> DataFrame:
    """Forecast beyond each corridor's last row with a Holt-Winters model fitted to its full history.

    A rerun fits only new or changed corridors. Corridors with fewer than two seasonal cycles are
    skipped, logged and written to ``unforecast`` alongside the models.
    """
    holt_winters.validate_horizon(horizon_days)
    demand_df = read_demand(spark, data_dir)
    folder = ModelFolder(spark, "future_demand", work_dir)
    train_df = filter_complete_days(demand_df, holt_winters.MIN_TRAIN_ROWS).selectExpr(
        *DAY_KEY, "passengers", "'train' AS split_name"
    )
    models = holt_winters.HoltWintersModels.keep_current(folder.model_path, train_df)
    skipped_df = (
        demand_df.select(CORRIDOR)
        .distinct()
        .join(models.parameters, CORRIDOR, "left_anti")
    )
    log_corridor_warning(
        write_snapshot(skipped_df, f"{folder.path}/unforecast"),
        "are too short for a forecast",
    )
    return write_snapshot(models.coming_days(horizon_days), f"{folder.path}/forecast")


def saved_model_scoring(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Score every daily row with the saved linear and boosted models, at actual and standard prices.

    ``model_dir`` is the ``work_dir`` used by the two models' training jobs. If omitted, both
    models are first trained on the input data and saved.
    """
    demand_df = read_demand(spark, data_dir)
    base_dir = model_dir or new_temp_path(spark, "models")
    model_classes = {"linear": linear.LinearModels, "boosted": boosting.BoostedModels}
    paths = {
        name: ModelFolder(spark, name, base_dir).model_path for name in model_classes
    }
    if model_dir is None:
        layout = boosting.build_production_layout(build_category_indicators(demand_df))
        run_concurrently(
            spark,
            lambda: linear.LinearModels.fit(linear.prepare_linear_data(demand_df)).save(
                paths["linear"]
            ),
            lambda: boosting.BoostedModels.fit(
                boosting.prepare_tree_data(demand_df), layout
            ).save(paths["boosted"]),
        )
    return predict_price_scenarios(
        {
            name: model_cls.load(spark, paths[name])
            for name, model_cls in model_classes.items()
        },
        demand_df,
    )


def arima_exog_forecast(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Fit, save and apply ARIMA(7,0,1) with yearly lags, services and prices as exogenous regressors."""
    daily_df = arima.prepare_yearly_data(read_demand(spark, data_dir))
    folder = ModelFolder(spark, "arima", work_dir)
    models = folder.saved_copy(arima.ArimaModels.fit(daily_df))
    return folder.publish(models.predict(daily_df).select(_PREDICTION_COLUMNS))


def arima_coefficient_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ARIMA coefficients with standard errors, to show which regressors and lags are significant."""
    daily_df = arima.prepare_yearly_data(read_demand(spark, data_dir))
    return arima_checks.build_coefficient_table(
        arima.ArimaModels.fit(daily_df), daily_df
    )


def arima_residual_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the ARIMA residuals for normality, heteroskedasticity and autocorrelation."""
    daily_df = arima.prepare_yearly_data(read_demand(spark, data_dir))
    return arima_checks.run_residual_diagnostics(
        arima.ArimaModels.fit(daily_df).predict(daily_df)
    )


def arima_regressor_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much price-adjusted lags, prices and services each contribute to ARIMA accuracy."""
    return arima.compare_regressors(
        arima.prepare_yearly_data(read_demand(spark, data_dir))
    )


def seasonal_arima_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and apply a weekly seasonal ARIMA model, best for short horizons as it has no yearly seasonality."""
    daily_df = split_by_percent(
        filter_observed_days(read_demand(spark, data_dir), arima.WEEKLY_MIN_ROWS)
    )
    models = arima.ArimaModels.fit(daily_df, arima.WEEKLY_ORDER, regressors=())
    return models.predict(daily_df).select(_PREDICTION_COLUMNS)


def sparse_lag_ar_forecast(
    spark: SparkSession, data_dir: str, *, lags: Sequence[int] = arima.SPARSE_LAGS
) -> DataFrame:
    """Forecast the test period with an autoregression on the given lags of first-differenced demand."""
    forecast_df = arima.predict_sparse_lag_ar(
        read_demand(spark, data_dir), lags
    ).filter(IS_TEST)
    return forecast_df.select(*DAY_KEY, "horizon", "passengers", "prediction")


def sparse_lag_residual_autocorrelation(
    spark: SparkSession, data_dir: str, *, lags: Sequence[int] = arima.SPARSE_LAGS
) -> DataFrame:
    """Compute the autocorrelation of the sparse autoregression's training residuals up to lag 60."""
    fitted_df = arima.predict_sparse_lag_ar(read_demand(spark, data_dir), lags).filter(
        IS_TRAIN
    )
    return compute_acf(
        fitted_df.withColumn("residual", F.expr("passengers - prediction")),
        "residual",
        60,
    )


def quantile_demand_forecast(
    spark: SparkSession, data_dir: str, *, cut_off: date = CUT_OFF
) -> DataFrame:
    """Forecast seven demand quantiles for each day from the cut-off onwards, using a single global model."""
    return quantiles.forecast_quantiles(read_demand(spark, data_dir), cut_off)


def _run_holt_winters(
    daily_demand: DataFrame, folder: ModelFolder, multiplicative: bool
) -> DataFrame:
    daily_df = holt_winters.prepare_smoothing_data(daily_demand)
    models = folder.saved_copy(
        holt_winters.HoltWintersModels.fit(daily_df, multiplicative)
    )
    columns = [
        *DAY_KEY,
        "horizon",
        "passengers",
        *holt_winters.SmoothingParams._fields,
        "sse",
        "prediction",
    ]
    return folder.publish(models.predict(daily_df).select(columns))
