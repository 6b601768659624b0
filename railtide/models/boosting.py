"""Gradient-boosted trees, one model per corridor.

MLlib cannot fit a model per group, and its booster starts a Spark job for every level of every tree.
Each corridor's series is small, so this module trains all corridors in parallel after a single shuffle.
"""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import lru_cache
from itertools import pairwise
from typing import Self

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from railtide.features.days import filter_complete_days
from railtide.features.layout import WEEKDAYS, FeatureLayout, Indicators
from railtide.features.regressors import with_recent_demand
from railtide.models.saved import CorridorModels
from railtide.operators.series import (
    DAY_KEY,
    IS_TRAIN,
    apply_models,
    map_series,
    split_by_percent,
    repartition_by_corridor,
)
from railtide.sources.schemas import TRAIN_DATE

MIN_ROWS = 500

_REMEMBERED_LEVELS, _REMEMBERED_DEPTH = 64, 2
# Rows scored against all trees per batch; small enough to keep the arrays in the CPU cache.
_PREDICTION_BATCH_ROWS = 32

# Perfect binary trees: node i has children 2i + 1 and 2i + 2, and an infinite threshold means no split.
_MODEL_SCHEMA = (
    "target string, base_value double, split_features array<int>, thresholds array<double>,"
    " leaf_values array<double>, leaf_rows array<int>, feature_gains array<double>"
)


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for boosting with squared error loss. Defaults are the production values."""

    trees: int = 100
    learning_rate: float = 0.1
    max_depth: int = 2
    min_leaf_rows: int = 10


def build_production_layout(categories: Indicators) -> FeatureLayout:
    """Return the production feature layout, with indicators weighted by the number of services."""
    numeric_columns = ["train_year", "price_ratio", "price_mix_ratio", "rolling6"]
    return FeatureLayout(
        numeric_columns, [WEEKDAYS, categories], weight="number_of_services"
    )


def prepare_tree_data(
    daily_demand: DataFrame, min_rows: int = MIN_ROWS, needed: str = "rolling6"
) -> DataFrame:
    """Return complete days where the ``needed`` lag column is not null, with a train/test split."""
    days = with_recent_demand(filter_complete_days(daily_demand, min_rows))
    return split_by_percent(days.where(f"{needed} IS NOT NULL"))


class _SplitSearch:
    """Candidate split thresholds for one corridor, flattened in feature order and indexed by slot."""

    def __init__(self, inputs: np.ndarray, min_leaf_rows: int):
        thresholds = [
            np.append((values[:-1] + values[1:]) / 2, np.inf)
            for values in map(np.unique, inputs.T)
        ]
        num_bins = np.array(
            [len(feature_thresholds) for feature_thresholds in thresholds]
        )
        bin_indices = np.column_stack(list(map(np.searchsorted, thresholds, inputs.T)))
        self.min_leaf_rows = max(min_leaf_rows, 1)
        self.features = np.repeat(np.arange(len(thresholds)), num_bins)
        self.thresholds = np.concatenate(thresholds)
        self.first_slots = num_bins.cumsum() - num_bins
        self.no_split = int(num_bins[0] - 1)
        self.inputs = inputs.ravel()
        self.row_starts = np.arange(len(inputs)) * len(thresholds)
        # Sparse storage: index each value by the highest threshold it exceeds, so zero indicators need no entry.
        self.rows, columns = map(np.ascontiguousarray, np.nonzero(bin_indices))
        self.slots = self.first_slots[columns] + bin_indices[self.rows, columns] - 1

    def descend(self, node: np.ndarray, splits: Sequence[int]) -> np.ndarray:
        """Return each row's child node, given the split slot of each node on the current level."""
        slots = np.array(splits)
        return (
            node
            + node
            + (
                self.inputs[self.row_starts + self.features[slots][node]]
                > self.thresholds[slots][node]
            )
        )


class _Level:
    """Candidate splits for one tree level, with all residual-independent statistics precomputed.

    Each node has one histogram bin per occupied slot and one per run of empty slots, since all slots in
    such a run produce the same split. Cost therefore scales with rows rather than nodes times thresholds.
    """

    def __init__(self, search: _SplitSearch, node: np.ndarray, num_nodes: int):
        node_sizes = np.bincount(node, None, num_nodes)
        num_slots = len(search.thresholds)
        min_rows = search.min_leaf_rows
        self.search = search
        self.node = node
        self.nodes = num_nodes
        self.open = (node_sizes >= 2 * min_rows).nonzero()[0]
        # Nodes that are too small to split share one block of slots after those of the splittable nodes.
        end = len(self.open) * num_slots
        offsets = np.full(num_nodes, end)
        starts = np.arange(0, end + 1, num_slots)
        offsets[self.open] = starts[:-1]
        entries = offsets[node][search.rows]
        entries += search.slots
        boundaries = (starts[:, None] + search.first_slots).ravel()[
            : len(self.open) * len(search.first_slots) + 1
        ]

        is_occupied = np.zeros(end + num_slots + 1, bool)
        is_occupied[1:][entries] = True
        has_bin = is_occupied[1:] | is_occupied[:-1]
        has_bin[boundaries] = True
        self.slots = has_bin.nonzero()[0]
        slot_to_bin = np.empty(len(has_bin), int)
        slot_to_bin[self.slots] = np.arange(len(self.slots))
        self.entry_cells, boundaries = slot_to_bin[entries], slot_to_bin[boundaries]
        self.feature_ends = boundaries[1:] - 1
        self.feature_cells = boundaries[1:] - boundaries[:-1]
        boundaries = boundaries[:: len(search.first_slots)]
        self.cells = boundaries.item(-1)
        self.node_cells = boundaries[1:] - boundaries[:-1]
        self.spans = [slice(*span) for span in pairwise(boundaries.tolist())]

        counts = self._histogram(None)
        self.rows = node_sizes[self.open].astype(float).repeat(self.node_cells)
        self.right_rows = self._above(counts, np.add.accumulate(counts)).astype(float)
        left_rows = self.rows - self.right_rows
        self.divisors = self.rows * left_rows * self.right_rows
        self.divisors[np.minimum(left_rows, self.right_rows) < min_rows] = np.inf

    def best(
        self, residuals: np.ndarray, entry_residuals: np.ndarray
    ) -> tuple[tuple[int, ...], list[float]]:
        """Return the slot of each node's best split and its gain (reduction in squared error)."""
        histogram = self._histogram(entry_residuals)
        cumulative = np.empty(self.cells)
        for span in self.spans:
            np.add.accumulate(histogram[span], out=cumulative[span])
        gains = self._above(histogram, cumulative)
        gains *= self.rows
        gains -= (
            np.bincount(self.node, residuals)[self.open].repeat(self.node_cells)
            * self.right_rows
        )
        gains *= gains
        gains /= self.divisors
        splits = [self.search.no_split] * self.nodes
        split_gains = [0.0] * self.nodes
        for node, span in zip(self.open.tolist(), self.spans):
            best_bin = span.start + int(gains[span].argmax())
            if (gain := gains.item(best_bin)) > 0:
                splits[node], split_gains[node] = (
                    self.slots.item(best_bin) % len(self.search.thresholds),
                    gain,
                )
        return tuple(splits), split_gains

    def below(self, splits: tuple[int, ...]) -> "_Level":
        """Apply the splits and return the next tree level."""
        return _Level(
            self.search, self.search.descend(self.node, splits), 2 * self.nodes
        )

    def _histogram(self, weights: np.ndarray | None) -> np.ndarray:
        return np.bincount(self.entry_cells, weights, self.cells)[: self.cells]

    def _above(self, histogram: np.ndarray, cumulative: np.ndarray) -> np.ndarray:
        suffix_sums = cumulative[self.feature_ends].repeat(self.feature_cells)
        suffix_sums -= cumulative
        suffix_sums += histogram
        return suffix_sums


def _fit_boosted_trees(
    inputs: np.ndarray, actual: np.ndarray, params: BoostingParams
) -> dict:
    search = _SplitSearch(inputs, params.min_leaf_rows)
    # Cache the top levels: residuals change slowly, so a tree often starts with the same splits as a recent one.
    root = _Level(search, np.zeros(len(actual), int), 1)
    cached_next_level = lru_cache(_REMEMBERED_LEVELS)(_Level.below)
    residuals, slots, gains, leaves = actual - actual.mean(), [], [], []
    for _ in range(params.trees):
        level = root
        entry_residuals = residuals[search.rows]
        for depth in range(1, params.max_depth + 1):
            splits, split_gains = level.best(residuals, entry_residuals)
            slots += splits
            gains += split_gains
            if depth < params.max_depth:
                level = (
                    cached_next_level(level, splits)
                    if depth <= _REMEMBERED_DEPTH
                    else level.below(splits)
                )
        node = search.descend(level.node, splits)
        counts, residual_sums = (
            np.bincount(node, weights, 2**params.max_depth)
            for weights in (None, residuals)
        )
        values = params.learning_rate * residual_sums / np.maximum(counts, 1)
        leaves.append((values, counts))
        residuals -= values[node]
    features, (leaf_values, leaf_rows) = search.features[slots], map(
        np.concatenate, zip(*leaves)
    )
    return {
        "base_value": actual.mean(),
        "split_features": features,
        "thresholds": search.thresholds[slots],
        "leaf_values": leaf_values,
        "leaf_rows": leaf_rows,
        "feature_gains": np.bincount(features, gains, inputs.shape[1]),
    }


def predict_ensemble(model: dict, max_depth: int, inputs: np.ndarray) -> np.ndarray:
    """Predict one corridor's rows as the base value plus the sum of their leaf values across all trees."""
    num_splits = 2**max_depth - 1
    leaf_sums = np.empty(len(inputs))
    tree, node = np.divmod(np.arange(len(model["thresholds"])), num_splits)
    # Left child of each internal node: an index into the split arrays, or the leaf arrays on the last level.
    left = (
        np.where(
            2 * node + 1 < num_splits,
            tree * num_splits,
            tree * (num_splits + 1) - num_splits,
        )
        + 2 * node
        + 1
    )
    roots = np.flatnonzero(node == 0)
    features = model["split_features"].astype(int)
    for start in range(0, len(inputs), _PREDICTION_BATCH_ROWS):
        batch = inputs[start : start + _PREDICTION_BATCH_ROWS]
        node_idx = roots
        values = batch.ravel()
        row_starts = np.arange(len(batch))[:, None] * batch.shape[1]
        for _ in range(max_depth):
            node_idx = left[node_idx] + (
                values[row_starts + features[node_idx]] > model["thresholds"][node_idx]
            )
        leaf_sums[start : start + len(batch)] = model["leaf_values"][node_idx].sum(
            axis=1
        )
    return model["base_value"] + leaf_sums


class BoostedModels(CorridorModels):
    """Per-corridor boosted tree ensembles and the feature layout used to encode their input."""

    @classmethod
    def fit(
        cls,
        days: DataFrame,
        layout: FeatureLayout,
        params: BoostingParams = BoostingParams(),
        targets: Sequence[str] = ("passengers",),
    ) -> Self:
        """Fit an independent ensemble for each corridor and target. Training is deterministic."""

        def fit_corridor(series: pd.DataFrame) -> pd.DataFrame:
            inputs = np.stack(series["features"])
            models = [
                _fit_boosted_trees(inputs, series[target].to_numpy(float), params)
                for target in targets
            ]
            return pd.DataFrame(models).assign(target=targets)

        train_df = repartition_by_corridor(days.where(IS_TRAIN)).withColumn(
            "features", layout.encode()
        )
        model_table = map_series(
            train_df, [*targets, "features"], fit_corridor, _MODEL_SCHEMA
        )
        return cls(
            model_table,
            {"layout": layout.to_json(), "targets": list(targets)} | asdict(params),
        )

    def inputs(self, days: DataFrame) -> DataFrame:
        """Repartition by corridor and add the encoded ``features`` column."""
        return repartition_by_corridor(days).withColumn(
            "features", self.layout.encode()
        )

    def predict(
        self, days: DataFrame, keep: Sequence[str] = ("passengers",)
    ) -> DataFrame:
        """Return one row per day and ``target``, with its ``actual`` value and ``prediction``."""
        max_depth = self.settings["max_depth"]
        targets = self.settings["targets"]
        passthrough = ["split_name", "horizon", *keep]

        def predict_corridor(series: pd.DataFrame, model: dict) -> pd.DataFrame:
            return series[[TRAIN_DATE, *passthrough]].assign(
                actual=series[model["target"]],
                target=model["target"],
                prediction=predict_ensemble(
                    model, max_depth, np.stack(series["features"])
                ),
            )

        passthrough_ddl = days.selectExpr(
            TRAIN_DATE, *passthrough, f"{targets[0]} AS actual"
        ).schema.toDDL()
        schema = f"{passthrough_ddl}, target string, prediction double"
        return apply_models(
            self.inputs(days),
            {*passthrough, *targets, "features"},
            self.parameters,
            predict_corridor,
            schema,
        )

    def score(self, daily_demand: DataFrame) -> DataFrame:
        """Predict from raw daily demand, for each complete day with the five preceding rows ``rolling6`` needs."""
        return self.predict(prepare_tree_data(daily_demand, min_rows=0)).select(
            *DAY_KEY, "prediction"
        )


def run_trials(
    days: DataFrame,
    trials: Mapping[str, tuple[FeatureLayout, BoostingParams]],
    trial_col: str,
) -> DataFrame:
    """Fit all trials in one pass and return their daily predictions, with the trial name in ``trial_col``."""
    layouts = list({repr(layout): layout for layout, _ in trials.values()}.values())
    features = {f"features_{i}": layout.encode() for i, layout in enumerate(layouts)}
    configs = {
        name: (list(features)[layouts.index(layout)], params)
        for name, (layout, params) in trials.items()
    }
    passthrough_schema = days.select(TRAIN_DATE, "split_name", "passengers").schema

    def fit_and_predict(series: pd.DataFrame) -> pd.DataFrame:
        is_train = (series["split_name"] == "train").to_numpy()
        forecasts = []
        for name, (features_col, params) in configs.items():
            inputs = np.stack(series[features_col])
            model = _fit_boosted_trees(
                inputs[is_train], series["passengers"].to_numpy(float)[is_train], params
            )
            predictions = predict_ensemble(model, params.max_depth, inputs)
            forecasts.append(
                series[passthrough_schema.names].assign(
                    prediction=predictions, **{trial_col: name}
                )
            )
        return pd.concat(forecasts)

    schema = f"{passthrough_schema.toDDL()}, prediction double, {trial_col} string"
    return map_series(
        days.withColumns(features),
        [*passthrough_schema.names[1:], *features],
        fit_and_predict,
        schema,
    )
