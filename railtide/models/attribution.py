"""Exact per-feature SHAP values for each prediction of the boosted models.

A feature outside the coalition follows both branches of a split, weighted by their training row counts,
as in path-dependent Tree SHAP (Lundberg et al., 2020). A leaf's weight is then a product with one factor
per feature on its path, and the Shapley value of a product is an integral over [0, 1] (Owen, 1972)
that Gauss-Legendre quadrature evaluates exactly with a few points.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtide.features.layout import WEEKDAYS, WEEKS, FeatureLayout, Indicators
from railtide.functions.constants import constant_array
from railtide.models.boosting import (
    BoostedModels,
    build_production_layout,
    predict_ensemble,
)
from railtide.operators.series import DAY_KEY, apply_models
from railtide.sources.schemas import TRAIN_DATE


def build_attribution_layouts(categories: Indicators) -> dict[str, FeatureLayout]:
    """Return the production layout and one without the rolling mean, which dominates the other features."""
    numeric_columns = [
        "train_year",
        "price_ratio",
        "number_of_services",
        "price_mix_ratio",
    ]
    return {
        "with_rolling6": build_production_layout(categories),
        "without_rolling6": FeatureLayout(
            numeric_columns, [WEEKDAYS, categories, WEEKS], "number_of_services"
        ),
    }


def _path(
    model: dict, max_depth: int, leaf: int, inputs: np.ndarray
) -> tuple[list, np.ndarray, np.ndarray]:
    """Return the features on a leaf's decision path, with each one's row mask and training cover fraction."""
    tree, leaf_offset = divmod(leaf, 2**max_depth)
    leaf_counts = model["leaf_rows"].reshape(-1, 2**max_depth)[tree]
    masks, fractions = {}, {}
    for depth in range(max_depth):
        node, branch = divmod(leaf_offset >> (max_depth - depth - 1), 2)
        split_idx = tree * (2**max_depth - 1) + 2**depth - 1 + node
        feature = model["split_features"][split_idx]
        branch_counts = leaf_counts.reshape(2**depth, 2, -1)[node]
        masks[feature] = masks.get(feature, True) & (
            (inputs[:, feature] > model["thresholds"][split_idx]) == branch
        )
        fractions[feature] = (
            fractions.get(feature, 1)
            * branch_counts[branch].sum()
            / branch_counts.sum()
        )
    return (
        list(masks),
        np.column_stack(list(masks.values())),
        np.array(list(fractions.values())),
    )


def _compute_shapley_values(
    model: dict, max_depth: int, inputs: np.ndarray
) -> np.ndarray:
    points, weights = np.polynomial.legendre.leggauss((max_depth + 1) // 2)
    shap_values = np.zeros_like(inputs)
    for leaf in np.flatnonzero(model["leaf_rows"]):
        features, masks, fractions = _path(model, max_depth, leaf, inputs)
        for point, weight in zip((points + 1) / 2, weights / 2):
            factors = fractions + point * (masks - fractions)
            leave_one_out = factors.prod(axis=1, keepdims=True) / factors
            shap_values[:, features] += (
                weight
                * model["leaf_values"][leaf]
                * (masks - fractions)
                * leave_one_out
            )
    return shap_values


def explain_predictions(models: BoostedModels, days: DataFrame) -> DataFrame:
    """Return each feature's value and SHAP contribution per day. Supports single-target models only.

    A day's contributions and its ``base_value`` (the training mean) sum to its ``prediction``.
    """
    max_depth, (target,) = models.settings["max_depth"], models.settings["targets"]

    def explain_corridor(series: pd.DataFrame, model: dict) -> pd.DataFrame:
        inputs = np.stack(series["features"])
        return series.assign(
            contributions=list(_compute_shapley_values(model, max_depth, inputs)),
            base_value=model["base_value"],
            prediction=predict_ensemble(model, max_depth, inputs),
        )

    encoded_df = models.inputs(days)
    passthrough_ddl = encoded_df.select(TRAIN_DATE, target, "features").schema.toDDL()
    schema = f"{passthrough_ddl}, contributions array<double>, base_value double, prediction double"
    explained_df = apply_models(
        encoded_df, [target, "features"], models.parameters, explain_corridor, schema
    )
    exploded_features = F.posexplode(constant_array(models.layout.features)).alias(
        "slot", "feature"
    )
    return explained_df.select("*", exploded_features).selectExpr(
        *DAY_KEY,
        "feature",
        "features[slot] AS feature_value",
        "contributions[slot] AS contribution",
        "base_value",
        "prediction",
        target,
    )
