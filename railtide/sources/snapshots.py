"""Snapshots of results that are written in full on every run: fitted models, forecasts and scores."""

import logging
from collections.abc import Callable
from datetime import date

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from railtide.sources.versions import VersionStore
from railtide.sources.workspace import materialize, write_and_read

log = logging.getLogger(__name__)

# Spark error conditions that indicate a missing or corrupt source.
_READ_ERRORS = (
    "PATH_NOT_FOUND",
    "TABLE_OR_VIEW_NOT_FOUND",
    "FAILED_READ_FILE",
    "FAILED_JDBC",
)


def write_snapshot(df: DataFrame, path: str, **settings) -> DataFrame:
    """Write a DataFrame and its JSON-serializable settings as a new snapshot, and return the saved copy."""
    snapshots = VersionStore(df.sparkSession, path)
    with snapshots.create(schema=df.schema.jsonValue(), settings=settings) as version:
        log.info("Writing %s", version.folder)
        return write_and_read(df, version.folder)


def read_snapshot(spark: SparkSession, path: str) -> tuple[DataFrame, dict]:
    """Return the latest snapshot and its settings."""
    version = VersionStore(spark, path).current()
    schema = StructType.fromJson(version.note["schema"])
    return spark.read.schema(schema).parquet(version.folder), version.note["settings"]


def compute_with_snapshot_fallback(
    spark: SparkSession, path: str, compute: Callable[[], DataFrame], last_day: date
) -> DataFrame:
    """Give what ``compute`` gives up to a day; if its source cannot be read, warn and give the last snapshot.

    Any other failure is raised. A fresh result becomes the snapshot unless that one reaches further.
    """
    snapshots = VersionStore(spark, path)
    snapshot_df, settings = (
        read_snapshot(spark, path) if snapshots.exist() else (None, {})
    )
    snapshot_last_day = date.fromisoformat(
        settings.get("last_day", date.min.isoformat())
    )
    try:
        if last_day < snapshot_last_day:
            return materialize(compute(), "fresh")
        return write_snapshot(compute(), path, last_day=last_day.isoformat())
    except (PySparkException, Py4JJavaError, FileNotFoundError) as error:
        if snapshot_df is None or not _is_read_error(error):
            raise
        log.warning(
            "The source cannot be read; using the last snapshot in %s",
            path,
            exc_info=True,
        )
        if snapshot_last_day < last_day:
            log.warning(
                "The snapshot lacks the days after %s, up to %s",
                snapshot_last_day,
                last_day,
            )
        return snapshot_df


def _is_read_error(error: Exception) -> bool:
    return isinstance(error, FileNotFoundError) or any(
        f"[{condition}" in str(error) for condition in _READ_ERRORS
    )
