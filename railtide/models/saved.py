"""Persistence for models, forecasts and scores."""

import json
import logging
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self, TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railtide.features.layout import FeatureLayout
from railtide.operators.scoring import compute_accuracy
from railtide.operators.series import IS_TEST, IS_TRAIN, repartition_by_corridor
from railtide.sources.schemas import CORRIDOR
from railtide.sources.snapshots import read_snapshot, write_snapshot
from railtide.sources.versions import VersionStore
from railtide.sources.workspace import materialize, new_temp_path

log = logging.getLogger(__name__)

MAX_LOGGED_CORRIDORS = 20

Model = TypeVar("Model", bound="CorridorModels")


@dataclass(frozen=True)
class CorridorModels:
    """Per-corridor model parameters, with the settings and feature list shared by all corridors.

    Subclasses ``fit`` on the rows whose ``split_name`` is 'train', and ``predict`` for the corridors
    that have parameters.
    """

    parameters: DataFrame
    settings: dict

    @property
    def layout(self) -> FeatureLayout:
        """The feature layout, for model types that define one."""
        return FeatureLayout.from_json(self.settings["layout"])

    def save(self, path: str) -> None:
        """Write the models as a new version under ``path``."""
        write_snapshot(self.parameters, path, **self.settings)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the latest version of the models under ``path``."""
        return cls(*read_snapshot(spark, path))

    @classmethod
    def keep_current(cls, path: str, days: DataFrame, **fit_kwargs) -> Self:
        """Incrementally refit the models under ``path`` on the current training data, then load them.

        Only new corridors and those whose training data changed are fitted; a settings change refits all.
        Models for corridors that no longer qualify are dropped. Nothing is written if nothing changed.
        """
        spark = days.sparkSession
        history_hash = F.bit_xor(F.xxhash64(F.to_json(F.struct(*days.columns)))).alias(
            "history_hash"
        )
        hashes_df = days.filter(IS_TRAIN).groupBy(CORRIDOR).agg(history_hash)
        new_models = cls.fit(repartition_by_corridor(days), **fit_kwargs)
        params_df = new_models.parameters.join(hashes_df, CORRIDOR)
        saved_models = (
            cls.load(spark, path) if VersionStore(spark, path).exist() else None
        )
        expected_signature = json.loads(json.dumps(new_models.settings)), set(
            params_df.columns
        )
        if (
            saved_models
            and (saved_models.settings, set(saved_models.parameters.columns))
            == expected_signature
        ):
            hashes_df = materialize(hashes_df, "histories")
            unchanged_df = saved_models.parameters.join(
                hashes_df, hashes_df.columns, "left_semi"
            )
            if (
                unchanged_df.count()
                == hashes_df.count()
                == saved_models.parameters.count()
            ):
                return saved_models
            stale_df = hashes_df.join(unchanged_df, CORRIDOR, "left_anti")
            refitted_models = cls.fit(
                repartition_by_corridor(days.join(stale_df, CORRIDOR, "left_semi")),
                **fit_kwargs,
            )
            params_df = refitted_models.parameters.join(stale_df, CORRIDOR).unionByName(
                unchanged_df
            )
        cls(params_df, new_models.settings).save(path)
        return cls.load(spark, path)


def log_corridor_warning(corridors_df: DataFrame, message: str) -> None:
    """Log a warning with the count and a sample of the affected corridors, if there are any."""
    if sample := corridors_df.select(CORRIDOR).take(MAX_LOGGED_CORRIDORS):
        log.warning(
            "%d corridors %s, among them %s",
            corridors_df.count(),
            message,
            ", ".join(name for (name,) in sample),
        )


class ModelFolder:
    """Output directory for a forecasting job's ``model``, ``forecast`` and ``scores``."""

    def __init__(self, spark: SparkSession, name: str, work_dir: str | None = None):
        self.spark = spark
        self.path = f"{work_dir or new_temp_path(spark, 'models')}/{name}"
        self.model_path = f"{self.path}/model"

    def saved_copy(self, model: Model) -> Model:
        """Save and reload a model so that forecasts use exactly the persisted version."""
        model.save(self.model_path)
        return model.load(self.spark, self.model_path)

    def publish(
        self,
        forecast_df: DataFrame,
        per: Sequence[str] = (),
        actual: str = "passengers",
    ) -> DataFrame:
        """Write a forecast and its per-corridor test scores, and return the persisted forecast."""
        snapshot_df = write_snapshot(forecast_df, f"{self.path}/forecast")
        test_df = (
            snapshot_df.filter(IS_TEST)
            if "split_name" in snapshot_df.columns
            else snapshot_df
        )
        write_snapshot(
            compute_accuracy(test_df, [CORRIDOR, *per], actual), f"{self.path}/scores"
        )
        return snapshot_df
