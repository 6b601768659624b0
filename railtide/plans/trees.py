"""Jobs that train and evaluate tree-based models.

The first 80 percent of each corridor's days form the training set. Jobs with a ``work_dir`` write
their forecast and its test metrics (R-squared, MAE, MSE and RMSE per corridor) there.
"""

from pyspark.sql import DataFrame, SparkSession

from railtide.features.layout import FeatureLayout, build_category_indicators
from railtide.models import attribution, forest, hierarchy, tree_studies
from railtide.models.boosting import (
    BoostedModels,
    build_production_layout,
    prepare_tree_data,
)
from railtide.models.saved import ModelFolder
from railtide.operators.aggregates import union_with_label
from railtide.operators.series import DAY_KEY, IS_TEST
from railtide.sources.tables import read_demand


def boosted_demand_forecast(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Train, save and apply the production gradient-boosted model of daily passengers."""
    features_df, layout = _prepare_production_inputs(spark, data_dir)
    model_folder = ModelFolder(spark, "boosted", work_dir)
    forecast = model_folder.saved_copy(BoostedModels.fit(features_df, layout)).predict(
        features_df, keep=["passengers", "rolling6"]
    )
    return model_folder.publish(
        forecast.select(*DAY_KEY, "split_name", "passengers", "rolling6", "prediction")
    )


def random_forest_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    min_leaf_rows: int = forest.MIN_LEAF_ROWS,
    pool_corridors: int = forest.POOL_CORRIDORS,
    work_dir: str | None = None,
) -> DataFrame:
    """Train and apply a random forest as a challenger to the boosted model.

    About ``pool_corridors`` corridors share a forest. For a given value, the forecast is reproducible on any cluster.
    """
    features_df, layout = _prepare_production_inputs(spark, data_dir)
    forecast = forest.forecast_random_forest(
        features_df, layout, min_leaf_rows=min_leaf_rows, pool_corridors=pool_corridors
    )
    return ModelFolder(spark, "forest", work_dir).publish(forecast)


def tree_feature_set_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare lag, calendar and service-weighted feature sets on the same test days."""
    demand = read_demand(spark, data_dir)
    features_df = prepare_tree_data(
        demand, tree_studies.COMPARISON_MIN_ROWS, needed="lag364"
    )
    return tree_studies.compare_feature_sets(
        features_df, tree_studies.build_feature_sets(build_category_indicators(demand))
    )


def boosted_price_adjusted_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate whether adjusting demand for promotions improves tree models trained on yearly lags."""
    features_df = prepare_tree_data(
        read_demand(spark, data_dir), tree_studies.COMPARISON_MIN_ROWS, needed="lag364"
    )
    return tree_studies.compute_price_adjusted_scores(features_df)


def boosted_parameter_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the boosted model's hyperparameters on the test set and report how much each candidate overfits."""
    return tree_studies.search_hyperparameters(
        *_prepare_production_inputs(spark, data_dir)
    )


def boosted_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the boosted model's features by their share of the total gain."""
    return tree_studies.compute_feature_importance(
        BoostedModels.fit(*_prepare_production_inputs(spark, data_dir))
    )


def boosted_prediction_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Shapley values for the boosted model's test predictions, with and without the trailing mean."""
    demand = read_demand(spark, data_dir)
    features_df = prepare_tree_data(demand)
    explanations = {
        name: attribution.explain_predictions(
            BoostedModels.fit(features_df, layout), features_df.filter(IS_TEST)
        )
        for name, layout in attribution.build_attribution_layouts(
            build_category_indicators(demand)
        ).items()
    }
    return union_with_label(explanations, "feature_set")


def nationality_hierarchy_forecast(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Forecast passengers with one model per nationality and sum the forecasts into a bottom-up total."""
    forecast = hierarchy.forecast_bottom_up(
        *_prepare_production_inputs(spark, data_dir), hierarchy.NATIONALITY_SEGMENTS
    )
    model_folder = ModelFolder(spark, "nationalities", work_dir)
    return model_folder.publish(
        forecast.drop("horizon"), per=["segment"], actual="actual"
    )


def residency_hierarchy_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast residents and non-residents separately, sum the forecasts, and evaluate each level."""
    forecast = hierarchy.forecast_bottom_up(
        *_prepare_production_inputs(spark, data_dir), hierarchy.RESIDENCY_SEGMENTS
    )
    return hierarchy.with_segment_scores(forecast)


def _prepare_production_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, FeatureLayout]:
    demand = read_demand(spark, data_dir)
    return prepare_tree_data(demand), build_production_layout(
        build_category_indicators(demand)
    )
