"""Boosted model experiments: feature set comparison, hyperparameter search and feature importance."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railtide.features.layout import WEEKDAYS, WEEKS, FeatureLayout, Indicators
from railtide.functions.constants import constant_array
from railtide.functions.prices import (
    AUTOREGRESSIVE_ELASTICITY,
    demand_at_standard_prices,
)
from railtide.models.boosting import (
    BoostedModels,
    BoostingParams,
    build_production_layout,
    run_trials,
)
from railtide.operators.scoring import compute_adjusted_accuracy, score_columns
from railtide.operators.series import IS_TEST
from railtide.sources.schemas import CORRIDOR, TRAIN_DATE
from railtide.sources.workspace import materialize

COMPARISON_MIN_ROWS = 714

_BASE_FEATURES = ["train_year", "price_ratio", "number_of_services"]
LAG_LAYOUT = FeatureLayout([*_BASE_FEATURES, "lag354", "lag364"])

CANDIDATE_PARAMS = {
    "shallow": BoostingParams(),
    "medium": BoostingParams(max_depth=3),
    "deep": BoostingParams(trees=500, learning_rate=0.05, max_depth=5, min_leaf_rows=5),
}


def build_feature_sets(categories: Indicators) -> dict[str, FeatureLayout]:
    """Return the feature sets to compare, from the yearly-lag baseline to the production layout."""
    calendar_indicators = [WEEKDAYS, categories, WEEKS]
    return {
        "lags": LAG_LAYOUT,
        "calendar": FeatureLayout(_BASE_FEATURES, calendar_indicators),
        "weighted": FeatureLayout(
            _BASE_FEATURES, calendar_indicators, weight="number_of_services"
        ),
        "final": build_production_layout(categories),
    }


def compare_feature_sets(
    days: DataFrame, layouts: Mapping[str, FeatureLayout]
) -> DataFrame:
    """Return each feature set's predictions on the same test days, with its MAE per corridor."""
    trials_df = run_trials(
        days,
        {name: (layout, BoostingParams()) for name, layout in layouts.items()},
        "feature_set",
    )
    scores = score_columns(
        F.col("passengers"),
        F.col("prediction"),
        Window.partitionBy(CORRIDOR, "feature_set"),
    )
    return trials_df.filter(IS_TEST).select(
        CORRIDOR,
        "feature_set",
        TRAIN_DATE,
        "passengers",
        "prediction",
        scores["mae"].alias("mae"),
    )


def search_hyperparameters(
    days: DataFrame,
    layout: FeatureLayout,
    candidates: Mapping[str, BoostingParams] = CANDIDATE_PARAMS,
) -> DataFrame:
    """Return train and test scores per corridor and candidate, flagging the lowest total squared test error."""
    trials_df = run_trials(
        days,
        {name: (layout, params) for name, params in candidates.items()},
        "candidate",
    )
    split_actuals = {
        split: F.when(F.col("split_name") == split, F.col("passengers"))
        for split in ("train", "test")
    }
    split_scores = {
        split: score_columns(actual, F.col("prediction"))
        for split, actual in split_actuals.items()
    }
    scores_df = materialize(
        trials_df.groupBy(CORRIDOR, "candidate").agg(
            *(
                F.count(actual).alias(f"{split}_days")
                for split, actual in split_actuals.items()
            ),
            *(
                split_scores[split][name].alias(f"{split}_{name}")
                for name in ("rmse", "r2")
                for split in split_scores
            ),
        ),
        "candidate-scores",
    )
    total_errors_df = scores_df.groupBy("candidate").agg(
        F.expr("sum(test_days * test_rmse * test_rmse) AS error")
    )
    candidate_position = F.array_position(F.lit(list(candidates)), F.col("candidate"))
    best = total_errors_df.select(
        F.min_by("candidate", F.struct("error", candidate_position))
    ).scalar()
    return scores_df.withColumns(
        {"r2_gap": F.expr("train_r2 - test_r2"), "is_best": F.col("candidate") == best}
    )


def compute_feature_importance(models: BoostedModels) -> DataFrame:
    """Rank features by their share of split gain (squared error reduction), weighting corridors equally."""
    importance_df = (
        models.parameters.withColumn(
            "total", F.expr("aggregate(feature_gains, 0D, (sum, gain) -> sum + gain)")
        )
        .select("total", F.posexplode("feature_gains").alias("slot", "gain"))
        .groupBy(F.get(constant_array(models.layout.features), "slot").alias("feature"))
        .agg(F.expr("coalesce(avg(try_divide(gain, total)), 0) AS importance"))
    )
    ranked_df = importance_df.agg(
        F.expr(
            "sort_array(collect_list(struct(-importance, feature, importance))) AS ranked"
        )
    )
    return ranked_df.select(F.posexplode("ranked")).selectExpr(
        "col.feature", "col.importance", "pos + 1 AS importance_rank"
    )


def compute_price_adjusted_scores(
    days: DataFrame, elasticity: float = AUTOREGRESSIVE_ELASTICITY
) -> DataFrame:
    """Fit boosted trees with yearly lags to demand at standard prices; evaluate on the adjusted and actual scales."""
    days = days.withColumn("adjusted", demand_at_standard_prices(elasticity))
    predictions_df = BoostedModels.fit(days, LAG_LAYOUT, targets=["adjusted"]).predict(
        days.filter(IS_TEST)
    )
    return compute_adjusted_accuracy(predictions_df, [CORRIDOR], "actual")
