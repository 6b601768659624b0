"""Jobs that build model features from ``daily_demand``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from railtide.features import box_cox, regressors, sequences
from railtide.features.days import filter_observed_days
from railtide.features.layout import FeatureLayout, build_category_indicators
from railtide.operators.series import DAY_KEY, NEAR_TEST_DAYS, split_by_percent
from railtide.sources.tables import read_demand
from railtide.sources.versions import VersionStore
from railtide.sources.workspace import new_temp_path


def linear_model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build standardised services and yield features, plus week, weekday and lunar indicators."""
    return regressors.build_linear_features(read_demand(spark, data_dir))


def ar_exog_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build price-adjusted demand and its solar and lunar year lags for the ARIMA model."""
    return regressors.build_autoregressive_features(read_demand(spark, data_dir))


def tree_model_features(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Build lags, a trailing mean and service-weighted calendar indicators for the tree models.

    The first run saves the feature list, and later runs with the same ``work_dir`` reuse it.
    """
    demand_df = read_demand(spark, data_dir)
    layout_store = VersionStore(
        spark, f"{work_dir or new_temp_path(spark, 'features')}/tree_feature_list"
    )
    if not layout_store.exist():
        with layout_store.create() as version:
            version.note.update(
                regressors.build_tree_feature_layout(
                    build_category_indicators(demand_df)
                ).to_json()
            )
    return regressors.build_tree_features(
        demand_df, FeatureLayout.from_json(layout_store.current().note)
    )


def sequence_model_features(
    spark: SparkSession, data_dir: str, *, cut_off: date = sequences.CUT_OFF
) -> DataFrame:
    """Build a time index and calendar features for a sequence model, using only categories seen in training."""
    return sequences.build_sequence_features(read_demand(spark, data_dir), cut_off)


def sequence_training_windows(
    spark: SparkSession,
    data_dir: str,
    *,
    history: int = 90,
    cut_off: date = sequences.CUT_OFF,
) -> DataFrame:
    """Build sliding windows per corridor, each with a lookback period and a full horizon of targets."""
    return sequences.build_training_windows(
        read_demand(spark, data_dir), history, cut_off
    )


def calendar_fourier_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a linear trend and five yearly harmonics for each corridor and day."""
    return regressors.build_fourier_terms(read_demand(spark, data_dir))


def complete_week_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to complete operating weeks and add the weekly service total to each day."""
    return regressors.filter_complete_weeks(read_demand(spark, data_dir))


def differenced_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove trend and weekly seasonality from demand by first-order and seasonal differencing."""
    return regressors.differences(read_demand(spark, data_dir))


def box_cox_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each corridor's Box-Cox lambda and transform its demand to stabilise the variance."""
    return box_cox.transform_demand(read_demand(spark, data_dir))


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each corridor's days chronologically into 80% training and 20% test data."""
    return split_by_percent(
        filter_observed_days(read_demand(spark, data_dir))
    ).selectExpr(
        *DAY_KEY,
        "passengers",
        "row_position",
        "split_name",
        "horizon",
        f"coalesce(horizon <= {NEAR_TEST_DAYS}, false) AS near_test",
    )
