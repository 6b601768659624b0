"""Checkpoint and temporary directories on the cluster's shared storage."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from railtide.sources.folders import resolve_hadoop_path

_TEMP_FOLDERS: ContextVar[list[str]] = ContextVar("temporary_folders")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, ready for use by ``checkpoint()`` too.

    Only a local session may do without the setting: it gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="railtide-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def write_and_read(frame: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame to a new Parquet directory and read it back."""
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def materialize(frame: DataFrame, prefix: str) -> DataFrame:
    """Materialize a DataFrame to Parquet so it can be reused without recomputation.

    Unlike a cache, the written copy survives executor loss, supports column pruning and has a known
    size that Spark can use to choose join strategies.
    """
    temp_path = new_temp_path(frame.sparkSession, prefix)
    _TEMP_FOLDERS.get([]).append(temp_path)
    return write_and_read(frame, temp_path)


@contextmanager
def temporary_results(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the directories that ``materialize`` created inside the block.

    DataFrames that depend on them must be written or collected before the block exits.
    """
    temp_paths: list[str] = []
    token = _TEMP_FOLDERS.set(temp_paths)
    try:
        yield
    finally:
        _TEMP_FOLDERS.reset(token)
        for temp_path in temp_paths:
            fs, hadoop_path = resolve_hadoop_path(spark, temp_path)
            fs.delete(hadoop_path, True)


@contextmanager
def scratch_copy(frame: DataFrame) -> Iterator[DataFrame]:
    """Materialize a DataFrame to a temporary directory that is deleted when the block exits."""
    temp_path = new_temp_path(frame.sparkSession, "scratch")
    try:
        yield write_and_read(frame, temp_path)
    finally:
        fs, hadoop_path = resolve_hadoop_path(frame.sparkSession, temp_path)
        fs.delete(hadoop_path, True)
