"""Joins that tolerate skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_summary(
    rows: DataFrame, summary_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to an aggregate with one row per key, using null-safe key equality.

    A plain join would reuse the aggregate's partitioning, which prevents Spark from splitting
    skewed partitions. Using a single struct as the join key gives the summary its own shuffle:
    a small summary is still broadcast, and with a large one a hot key is split across tasks.
    """
    keyed_summary_df = summary_df.withColumn("summary_key", F.struct(*keys)).drop(*keys)
    return rows.join(
        keyed_summary_df, F.struct(*keys) == F.col("summary_key"), how
    ).drop("summary_key")
