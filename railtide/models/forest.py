"""Random forests, each shared by a pool of corridors.

A single corridor has too few days of a rare category to fill a leaf, so corridors are trained together.
They differ in size by orders of magnitude, so demand and services are normalised by each corridor's
training mean, and predictions are converted back to the original scale.

MLlib can only fit one forest over the whole table, tracking every row's node in every tree and
shuffling a histogram per node. Here the number of pools grows with the table while pool size stays
constant, and their forests are trained in parallel after a single shuffle.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtide.features.layout import FeatureLayout
from railtide.operators.series import DAY_KEY, IS_TRAIN, training_mean
from railtide.sources.schemas import CORRIDOR
from railtide.sources.workspace import materialize

SEED = 42
MIN_LEAF_ROWS = 10
POOL_CORRIDORS = 64


def forecast_random_forest(
    days: DataFrame,
    layout: FeatureLayout,
    num_trees: int = 200,
    max_depth: int = 10,
    min_leaf_rows: int = MIN_LEAF_ROWS,
    *,
    pool_corridors: int = POOL_CORRIDORS,
    quantiles: int = 32,
) -> DataFrame:
    """Fit random forests on the training days and predict passengers for the test days.

    As in MLlib, each tree is fitted on a bootstrap sample and each node considers a random third of the
    features. Features are binned into ``quantiles``, or by distinct value if they have no more than that.
    Corridors are hash-partitioned by name into pools of about ``pool_corridors``. Like the seed, the pool
    size is a model parameter: the same value produces the same forests on any cluster.
    """
    scale = training_mean(F.col("passengers"))
    scaled_df = days.withColumns(
        {
            "day": F.struct(*DAY_KEY, "passengers", "rolling6"),
            "scale": scale,
            "rolling6": F.col("rolling6") / scale,
            "number_of_services": F.col("number_of_services")
            / training_mean(F.col("number_of_services")),
        }
    )
    input_df = scaled_df.select(
        "day.*",
        F.expr(IS_TRAIN).alias("is_train"),
        "scale",
        layout.encode().alias("features"),
    )
    encoded_df = materialize(input_df, "forest-days")
    passthrough_schema = scaled_df.select("day.*").schema

    def fit_and_predict(pool: pd.DataFrame) -> pd.DataFrame:
        pool = pool.sort_values(DAY_KEY, ignore_index=True)
        train = pool[pool["is_train"]]
        test = pool[~pool["is_train"]]
        if train.empty or test.empty:
            return pd.DataFrame()
        actual = train["passengers"].to_numpy(float) / train["scale"].to_numpy(float)
        forest = Forest(
            np.stack([*train["features"], *test["features"]]),
            actual,
            max_depth,
            min_leaf_rows,
            quantiles,
        )
        return test[passthrough_schema.names].assign(
            prediction=forest.predict(num_trees)[len(train) :]
            * test["scale"].to_numpy(float)
        )

    num_pools = max(
        math.ceil(encoded_df.select(CORRIDOR).distinct().count() / pool_corridors), 1
    )
    pooled_df = encoded_df.withColumn(
        "pool", F.pmod(F.xxhash64(CORRIDOR), F.lit(num_pools)).cast("int")
    )
    # Fitting is CPU-intensive relative to the data size, so give each pool its own partition.
    grouped = pooled_df.repartitionById(num_pools, "pool").groupBy("pool")
    return grouped.applyInPandas(
        fit_and_predict, f"{passthrough_schema.toDDL()}, prediction double"
    )


class Forest:
    """Random forest for one pool. The first ``len(actual)`` rows of ``inputs`` are the training rows."""

    def __init__(
        self,
        inputs: np.ndarray,
        actual: np.ndarray,
        max_depth: int,
        min_leaf_rows: int,
        quantiles: int,
    ):
        thresholds = [
            _compute_split_thresholds(column, quantiles)
            for column in inputs[: len(actual)].T
        ]
        num_bins = np.array(
            [len(feature_thresholds) for feature_thresholds in thresholds]
        )
        bin_indices = np.stack(list(map(np.searchsorted, thresholds, inputs.T)))
        self.actual = actual
        self.max_depth = max_depth
        self.min_leaf_rows = min_leaf_rows
        self.random = np.random.default_rng(SEED)
        # Slots index the thresholds in feature order. Each feature's last threshold is infinite (no split).
        self.features = np.repeat(np.arange(len(thresholds)), num_bins)
        self.last_of_feature = num_bins.cumsum()[self.features] - 1
        self.next_slots = (
            (num_bins.cumsum() - num_bins)[:, None] + bin_indices
        ).astype(np.min_scalar_type(num_bins.sum()))
        # Sparse storage: index each value by the highest threshold it exceeds, so zero indicators need no entry.
        self.rows, columns = np.nonzero(bin_indices[:, : len(actual)].T)
        self.slots = self.next_slots[columns, self.rows] - 1

    def predict(self, num_trees: int) -> np.ndarray:
        """Fit ``num_trees`` trees on bootstrap samples and return the mean prediction for every row."""
        num_rows = len(self.actual)
        features_per_node = math.ceil(len(self.next_slots) / 3)
        samples = (
            np.bincount(
                self.random.integers(num_rows, size=num_rows), minlength=num_rows
            )
            for _ in range(num_trees)
        )
        return (
            sum(
                self.tree(sample_counts, features_per_node) for sample_counts in samples
            )
            / num_trees
        )

    def tree(self, sample_counts: np.ndarray, features_per_node: int) -> np.ndarray:
        """Fit one tree, weighting each training row by its bootstrap count, and predict every row."""
        weights = (sample_counts.astype(float), sample_counts * self.actual)
        entries = np.flatnonzero((sample_counts > 0)[self.rows])
        entry_rows = self.rows[entries]
        entry_slots = self.slots[entries]
        entry_weights = [values[entry_rows] for values in weights]
        (num_features, num_rows), num_slots = self.next_slots.shape, len(self.features)
        row_idx, node, is_active = (
            np.arange(num_rows),
            np.zeros(num_rows, int),
            np.array([True]),
        )
        for depth in range(self.max_depth + 1):
            counts, sums = (
                np.bincount(node[: len(sample_counts)], values) for values in weights
            )
            is_active &= counts >= 2 * self.min_leaf_rows
            num_nodes = is_active.sum()
            if depth == self.max_depth or not num_nodes:
                break
            # Rows in finished leaves share one histogram, placed after those of the active nodes.
            bins = (np.where(is_active, is_active.cumsum() - 1, num_nodes) * num_slots)[
                node[: len(sample_counts)]
            ][entry_rows]
            bins += entry_slots
            gains = self._gains(
                counts[is_active],
                sums[is_active],
                *(self._above(bins, num_nodes, w) for w in entry_weights),
            )
            feature_mask = self.random.permuted(
                np.tile(np.arange(num_features) < features_per_node, (num_nodes, 1)),
                axis=1,
            )
            gains *= feature_mask[:, self.features]
            split = np.full(len(counts), num_slots - 1)
            split[is_active] = np.where(
                gains.max(axis=1) > 0, gains.argmax(axis=1), num_slots - 1
            )
            is_split = split < num_slots - 1
            goes_right = (
                self.next_slots.ravel()[
                    (self.features[split] * num_rows)[node] + row_idx
                ]
                > split[node]
            )
            node = (np.arange(len(counts)) + is_split.cumsum() - is_split)[
                node
            ] + goes_right
            is_active = is_split.repeat(1 + is_split)
        return (sums / counts)[node]

    def _above(
        self, cells: np.ndarray, num_nodes: int, weights: np.ndarray
    ) -> np.ndarray:
        histogram = np.bincount(
            cells, weights, (num_nodes + 1) * len(self.features)
        ).reshape(num_nodes + 1, -1)[:-1]
        cumulative = histogram.cumsum(axis=1)
        return cumulative.take(self.last_of_feature, axis=1) - cumulative + histogram

    def _gains(
        self,
        rows: np.ndarray,
        sums: np.ndarray,
        right_rows: np.ndarray,
        right_sums: np.ndarray,
    ) -> np.ndarray:
        rows, sums = rows[:, None], sums[:, None]
        left_rows = rows - right_rows
        gains = (right_sums * rows - sums * right_rows) ** 2 / np.maximum(
            rows * left_rows * right_rows, 1
        )
        return gains * (np.minimum(left_rows, right_rows) >= max(self.min_leaf_rows, 1))


def _compute_split_thresholds(column: np.ndarray, quantiles: int) -> np.ndarray:
    values, counts = np.unique(column, return_counts=True)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(values) > quantiles:
        quantile_indices = np.searchsorted(
            counts.cumsum()[:-2], np.arange(1, quantiles) * len(column) / quantiles
        )
        midpoints = midpoints[np.unique(quantile_indices)]
    return np.append(midpoints, np.inf)
