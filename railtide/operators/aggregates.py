"""Helpers for named aggregations and labelled unions."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def aggregate(
    rows: DataFrame, keys: Sequence[str | Column], measures: Mapping[str, str]
) -> DataFrame:
    """Group by ``keys`` and compute all measures in one pass."""
    return rows.groupBy(*keys).agg(
        *(F.expr(f"{sql} AS `{name}`") for name, sql in measures.items())
    )


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames by column name, recording each one's mapping key in ``label_col``."""
    labelled_dfs = (df.withColumn(label_col, F.lit(name)) for name, df in dfs.items())
    return reduce(DataFrame.unionByName, labelled_dfs)
