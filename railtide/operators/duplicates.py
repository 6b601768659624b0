"""Deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railtide.operators.joins import join_summary


def deduplicate_keep_last(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the last row per key when sorted by ``order_by``, with nulls first.

    Spark also applies the top-1 filter before the shuffle, so even a heavily duplicated key
    shuffles only one row per task.
    """
    recency_window = Window.partitionBy(*keys).orderBy(*map(F.desc, order_by))
    ranked_df = rows.withColumn("recency", F.row_number().over(recency_window))
    return ranked_df.filter("recency = 1").drop("recency")


def with_dedup_winner(
    rows: DataFrame,
    candidates_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Add a ``winner`` struct holding the ``order_by`` columns of each key's last candidate row.

    It is null for keys with fewer than two candidates, which limits the joined side to one row
    per duplicated key.
    """
    duplicate_keys_df = (
        candidates_df.groupBy(*keys)
        .agg(
            F.max(F.struct(*order_by)).alias("winner"), F.count("*").alias("contenders")
        )
        .filter("contenders > 1")
        .drop("contenders")
    )
    return join_summary(rows, duplicate_keys_df, keys, "left")
