"""Test tree models against a brute-force reference on small inputs and for accuracy on held-out days."""

import tracemalloc
from decimal import Decimal
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F

from railtide.features.layout import FeatureLayout
from railtide.models.attribution import explain_predictions
from railtide.models.boosting import (
    BoostedModels,
    BoostingParams,
    _fit_boosted_trees,
    prepare_tree_data,
    predict_ensemble,
)
from railtide.models.forest import Forest, forecast_random_forest
from railtide.operators.series import split_by_percent
from railtide.plans import trees
from railtide.sources.schemas import CORRIDOR, NATIONALITIES, TRAIN_DATE
from railtide.sources.snapshots import read_snapshot
from railtide.sources.tables import read_demand
from tests.awkward import make_demand_rows, write_tables
from tests.support import (
    assert_close,
    assert_same_rows,
    group_by_corridor,
    load_complete_series,
    r2,
    get_train_size,
)

KEY = [CORRIDOR, TRAIN_DATE]


def build_tree(inputs: np.ndarray, residuals: np.ndarray, depth: int, min_leaf: int):
    """Build a reference regression tree by exhaustive split search.

    Return a leaf value or (feature, threshold, left row fraction, left subtree, right subtree).
    """
    candidate_splits = []
    for feature, column in enumerate(inputs.T):
        for threshold in np.unique(column):
            left = column <= threshold
            if depth and min_leaf <= left.sum() <= len(left) - min_leaf:
                error = sum(
                    residuals[mask].var() * mask.sum() for mask in (left, ~left)
                )
                candidate_splits.append((error, feature, threshold))
    if not candidate_splits:
        return residuals.mean()
    _, feature, threshold = min(candidate_splits)
    left = inputs[:, feature] <= threshold
    subtrees = (
        build_tree(inputs[mask], residuals[mask], depth - 1, min_leaf)
        for mask in (left, ~left)
    )
    return feature, threshold, left.mean(), *subtrees


def expected_value(tree, row: np.ndarray, known_features) -> float:
    if not isinstance(tree, tuple):
        return tree
    feature, threshold, left_weight, left, right = tree
    left_weight = (
        row[feature] <= threshold if feature in known_features else left_weight
    )
    return left_weight * expected_value(left, row, known_features) + (
        1 - left_weight
    ) * expected_value(right, row, known_features)


@pytest.mark.parametrize(("depth", "jitter"), [(2, 0), (4, 0), (2, 1)])
def test_boosting_and_shapley_values_match_brute_force_reference(spark, depth, jitter):
    rng = np.random.default_rng(depth)
    feature_names = ["a", "b", "c", "unused"]
    inputs = rng.integers(-4, 5, (150, 4)) * [1.0, 1, 1, 0]
    if jitter:
        # Make training values unique. Test rows reuse them so no test value falls between two training values.
        inputs[:, :3] += rng.random((150, 3))
        inputs[120:] = inputs[:30]
    actual = inputs[:, 0] * inputs[:, 1] + inputs[:, 2] ** 2 + rng.normal(size=150)
    daily_df = pd.DataFrame(inputs, columns=feature_names).assign(
        passengers=actual,
        **{CORRIDOR: "x", TRAIN_DATE: pd.date_range("2024-01-01", periods=150).date},
    )
    daily_df = split_by_percent(spark.createDataFrame(daily_df))
    models = BoostedModels.fit(
        daily_df,
        FeatureLayout(feature_names),
        BoostingParams(6, 0.3, depth, min_leaf_rows=12),
    )

    reference_trees = []

    def predict(known_features) -> np.ndarray:
        sums = [
            sum(expected_value(tree, row, known_features) for tree in reference_trees)
            for row in inputs
        ]
        return actual[:120].mean() + 0.3 * np.array(sums)

    for _ in range(6):
        reference_trees.append(
            build_tree(inputs[:120], (actual - predict(range(4)))[:120], depth, 12)
        )
    assert_close(
        group_by_corridor(models.predict(daily_df))["x"]["prediction"],
        predict(range(4)),
    )

    attributions = group_by_corridor(explain_predictions(models, daily_df))["x"]
    for feature, name in enumerate(feature_names):
        coalitions = (
            subset
            for size in range(4)
            for subset in combinations({0, 1, 2, 3} - {feature}, size)
        )
        shapley = sum(
            (predict((*subset, feature)) - predict(subset)) / (4 * comb(3, len(subset)))
            for subset in coalitions
        )
        assert_close(
            attributions["contribution"][attributions["feature"] == name], shapley
        )


def test_deep_trees_do_not_allocate_dense_histograms():
    rng = np.random.default_rng(0)
    inputs = rng.random((1000, 3))
    actual = rng.normal(size=1000)
    tracemalloc.start()
    try:
        model = _fit_boosted_trees(
            inputs, actual, BoostingParams(trees=2, max_depth=10, min_leaf_rows=5)
        )
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert np.isfinite(model["thresholds"].reshape(2, -1)[:, -(2**9) :]).any()
    assert peak_bytes < 2**9 * inputs.nbytes


def test_trees_with_shared_initial_splits_fit_their_own_residuals():
    rng = np.random.default_rng(1)
    inputs = rng.integers(-4, 5, (100, 3)).astype(float)
    actual = inputs[:, 0] * inputs[:, 1] + inputs[:, 2] ** 2 + rng.normal(size=100)
    expected = np.full(100, actual.mean())
    for _ in range(30):
        tree = build_tree(inputs, actual - expected, 5, 5)
        expected += 0.05 * np.array(
            [expected_value(tree, row, range(3)) for row in inputs]
        )
    assert_close(
        predict_ensemble(
            _fit_boosted_trees(inputs, actual, BoostingParams(30, 0.05, 5, 5)),
            5,
            inputs,
        ),
        expected,
    )


def load_train_test_split(
    folder, min_rows: int = 500, warmup_rows: int = 5
) -> pd.DataFrame:
    corridor_dfs = []
    for daily_df in load_complete_series(folder, min_rows).values():
        daily_df = daily_df.assign(rolling6=daily_df["passengers"].rolling(6).mean())[
            warmup_rows:
        ]
        train_size = get_train_size(daily_df)
        corridor_dfs.append(
            daily_df.assign(
                test=np.arange(len(daily_df)) >= train_size,
                mean=daily_df["passengers"][:train_size].mean(),
            )
        )
    return pd.concat(corridor_dfs, ignore_index=True)


def to_sorted_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas().sort_values(KEY, ignore_index=True)


def total_absolute_error(predicted, actual) -> float:
    return np.abs(np.asarray(predicted, float) - np.asarray(actual, float)).sum()


def test_boosting_outperforms_rolling_mean_and_saves_scores(spark, any_dir, tmp_path):
    daily_df = load_train_test_split(any_dir)
    result_df = to_sorted_pandas(
        trees.boosted_demand_forecast(spark, any_dir, work_dir=str(tmp_path))
    )
    assert list(result_df["split_name"] == "test") == list(daily_df["test"])
    assert_close(result_df["rolling6"], daily_df["rolling6"])
    test_df = result_df[daily_df["test"]]
    assert total_absolute_error(
        test_df["prediction"], test_df["passengers"]
    ) < total_absolute_error(test_df["rolling6"], test_df["passengers"])
    scores = (
        read_snapshot(spark, f"{tmp_path}/boosted/scores")[0]
        .orderBy(CORRIDOR)
        .collect()
    )
    assert_close(
        [row.r2 for row in scores],
        [r2(g["passengers"], g["prediction"]) for _, g in test_df.groupby(CORRIDOR)],
    )


@pytest.mark.parametrize("sample", ["small_dir", "data_dir"])
def test_forest_outperforms_rolling_mean(spark, request, sample):
    data_dir = request.getfixturevalue(sample)
    test_df = load_train_test_split(data_dir).query("test")
    result_df = to_sorted_pandas(trees.random_forest_forecast(spark, data_dir))
    assert_close(result_df["rolling6"], test_df["rolling6"])
    assert total_absolute_error(
        result_df["prediction"], test_df["passengers"]
    ) < total_absolute_error(test_df["rolling6"], test_df["passengers"])


def test_forest_is_independent_of_default_parallelism(spark, data_dir, monkeypatch):
    def forecast(parallelism: int):
        monkeypatch.setattr(SparkContext, "defaultParallelism", parallelism)
        return forecast_random_forest(
            prepare_tree_data(read_demand(spark, data_dir)),
            FeatureLayout(["rolling6", "price_ratio"]),
            5,
            4,
        )

    assert_same_rows(forecast(1), forecast(16))


def test_forest_partition_count_scales_with_corridor_count(spark):
    def count_corridors_per_partition(num_corridors: int) -> list[int]:
        daily_df = spark.range(num_corridors * 20).selectExpr(
            f"string(id DIV 20) AS {CORRIDOR}",
            f"DATE '2024-01-01' + int(id % 20) AS {TRAIN_DATE}",
            "1 + id % 2 AS number_of_services",
            "(1 + id % 2) * (10 + id DIV 20) AS passengers",
            "1D AS rolling6",
        )
        forecast_df = forecast_random_forest(
            split_by_percent(daily_df), FeatureLayout(["number_of_services"]), 3, 2
        )
        result_df = to_sorted_pandas(
            forecast_df.withColumn("task", F.spark_partition_id())
        )
        assert len(result_df) == num_corridors * 4
        assert_close(result_df["prediction"], result_df["passengers"])
        return list(result_df.groupby("task")[CORRIDOR].nunique())

    small_counts = count_corridors_per_partition(128)
    large_counts = count_corridors_per_partition(1280)
    assert (len(small_counts), len(large_counts)) == (2, 20) and max(large_counts) < 100


def test_forest_tree_matches_brute_force_reference_on_bootstrap_sample():
    rng = np.random.default_rng(0)
    inputs = rng.integers(-4, 5, (300, 4)) * [1.0, 1, 1, 0]
    sample_counts = rng.poisson(size=300)
    actual = inputs[:, 0] * inputs[:, 1] + inputs[:, 2] ** 2 + rng.normal(size=300)
    reference_tree = build_tree(
        inputs.repeat(sample_counts, axis=0), actual.repeat(sample_counts), 5, 10
    )
    predicted = Forest(
        inputs, actual, max_depth=5, min_leaf_rows=10, quantiles=32
    ).tree(sample_counts, features_per_node=4)
    assert_close(
        predicted[sample_counts > 0],
        [
            expected_value(reference_tree, row, range(4))
            for row in inputs[sample_counts > 0]
        ],
    )


@pytest.mark.parametrize(
    "job", [trees.boosted_demand_forecast, trees.random_forest_forecast]
)
def test_predictions_ignore_row_order_and_future_demand(
    spark, small_dir, tmp_path, job
):
    before_cutoff = f"{TRAIN_DATE} < DATE '2025-01-01'"
    modified_df = read_demand(spark, small_dir).withColumn(
        "passengers", F.expr(f"passengers * IF({before_cutoff}, 1, 3)")
    )
    modified_df.repartition(3).write.parquet(f"{tmp_path}/daily_demand.parquet")
    assert_same_rows(
        job(spark, str(tmp_path)).where(before_cutoff),
        job(spark, small_dir).where(before_cutoff),
    )


def test_every_feature_set_outperforms_training_mean(spark, data_dir):
    test_df = load_train_test_split(data_dir, 714, 364).query("test")
    by_feature_set = to_sorted_pandas(
        trees.tree_feature_set_comparison(spark, data_dir)
    ).groupby("feature_set")
    assert set(by_feature_set.groups) == {"lags", "calendar", "weighted", "final"}
    for _, group_df in by_feature_set:
        assert total_absolute_error(
            group_df["prediction"], test_df["passengers"]
        ) < total_absolute_error(test_df["mean"], test_df["passengers"])
        abs_errors = (group_df["prediction"] - group_df["passengers"]).abs()
        assert_close(
            group_df["mae"], abs_errors.groupby(group_df[CORRIDOR]).transform("mean")
        )


def test_price_adjustment_is_noop_at_standard_prices(spark, tmp_path):
    standard_rows = make_demand_rows(
        "standard", 800, revenue=Decimal(5), revenue_without_promotion=Decimal(5)
    )
    folder = write_tables(
        tmp_path, {"daily_demand": standard_rows + make_demand_rows("promoted", 800)}
    )
    promo_scores, standard_scores = (
        trees.boosted_price_adjusted_scores(spark, folder).orderBy(CORRIDOR).collect()
    )
    unadjusted = group_by_corridor(
        trees.tree_feature_set_comparison(spark, folder).where("feature_set = 'lags'")
    )["standard"]
    assert_close(
        [standard_scores.r2_adjusted, standard_scores.r2_real],
        r2(unadjusted["passengers"], unadjusted["prediction"]),
    )
    assert promo_scores.r2_real > promo_scores.r2_adjusted > 0.5


def test_parameter_search_selects_lowest_test_error(spark, data_dir):
    result_df = trees.boosted_parameter_search(spark, data_dir).toPandas()
    test_df = load_train_test_split(data_dir).query("test")
    train_error, test_error = (
        (result_df[f"{split}_days"] * result_df[f"{split}_rmse"] ** 2)
        .groupby(result_df["candidate"])
        .sum()
        for split in ("train", "test")
    )
    assert train_error["deep"] < train_error["medium"] < train_error["shallow"]
    assert result_df["is_best"].equals(result_df["candidate"] == test_error.idxmin())
    assert test_error.min() < ((test_df["rolling6"] - test_df["passengers"]) ** 2).sum()
    assert result_df["test_days"].sum() == 3 * len(test_df)
    assert_close(result_df["r2_gap"], result_df["train_r2"] - result_df["test_r2"])


def test_importances_sum_to_one_and_skip_features_unseen_in_training(
    spark, awkward_dir
):
    rows = (
        trees.boosted_feature_importance(spark, awkward_dir)
        .orderBy("importance_rank")
        .collect()
    )
    importances = {row.feature: row.importance for row in rows}
    assert len(importances) == 13 and sum(importances.values()) == pytest.approx(1)
    assert (
        importances["category_Élan"] == 0 and "category_National Day" not in importances
    )
    assert list(importances) == sorted(
        importances, key=lambda feature: (-importances[feature], feature)
    )


def test_constant_demand_has_zero_feature_importance(spark, tmp_path):
    folder = write_tables(
        tmp_path, {"daily_demand": make_demand_rows("flat", 600, lambda day_index: 7)}
    )
    assert {
        row.importance
        for row in trees.boosted_feature_importance(spark, folder).collect()
    } == {0}


def test_contributions_and_base_value_sum_to_prediction(spark, small_dir):
    attribution_df = to_sorted_pandas(
        trees.boosted_prediction_attribution(spark, small_dir)
    )
    daily_groups = attribution_df.groupby(["feature_set", *KEY])
    predictions = daily_groups["prediction"].first()
    assert_close(
        daily_groups["contribution"].sum() + daily_groups["base_value"].first(),
        predictions,
    )
    forecast_df = to_sorted_pandas(
        trees.boosted_demand_forecast(spark, small_dir)
    ).query("split_name == 'test'")
    assert_close(predictions["with_rolling6"], forecast_df["prediction"])
    assert set(
        attribution_df["feature_set"][attribution_df["feature"] == "rolling6"]
    ) == {"with_rolling6"}


@pytest.mark.parametrize(
    ("job", "counted", "rest"),
    [
        (
            trees.nationality_hierarchy_forecast,
            list(NATIONALITIES),
            "tickets_other_nationalities",
        ),
        (trees.residency_hierarchy_forecast, ["non_residents"], "residents"),
    ],
)
def test_segments_sum_to_total_that_outperforms_rolling_mean(
    spark, data_dir, job, counted, rest
):
    daily_df = load_train_test_split(data_dir).fillna(dict.fromkeys(counted, 0))
    daily_df[rest] = daily_df["passengers"] - daily_df[counted].sum(axis=1)
    segments = [*counted, rest]
    test_df = daily_df.query("test")
    result_df = to_sorted_pandas(job(spark, data_dir))
    actual, predicted = (
        result_df.pivot(index=KEY, columns="segment", values=name)
        for name in ("actual", "prediction")
    )
    assert_close(actual[[*segments, "total"]], test_df[[*segments, "passengers"]])
    assert_close(predicted["total"], predicted[segments].sum(axis=1))
    assert total_absolute_error(
        predicted["total"], actual["total"]
    ) < total_absolute_error(test_df["rolling6"], actual["total"])
    training_means = (
        daily_df.query("not test")
        .groupby(CORRIDOR)[segments]
        .mean()
        .loc[test_df[CORRIDOR]]
    )
    assert total_absolute_error(
        predicted[segments], actual[segments]
    ) < total_absolute_error(training_means, actual[segments])


def test_residency_scores_match_recomputed_metrics(spark, small_dir):
    for _, segment_df in to_sorted_pandas(
        trees.residency_hierarchy_forecast(spark, small_dir)
    ).groupby("segment"):
        near_term_df = segment_df.query("horizon <= 140")
        errors = segment_df["prediction"] - segment_df["actual"]
        assert list(segment_df["horizon"]) == list(range(1, len(segment_df) + 1))
        assert_close(segment_df["mae"], errors.abs().mean())
        assert_close(segment_df["mse"], (errors**2).mean())
        assert_close(
            segment_df["r2"], r2(segment_df["actual"], segment_df["prediction"])
        )
        assert_close(
            segment_df["near_r2"],
            r2(near_term_df["actual"], near_term_df["prediction"]),
        )
