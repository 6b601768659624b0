"""Shared helpers for embedding operators: matrix conversion, sampling and cogrouping cells in bounded tiles."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F


def is_finite(vector_col: str) -> Column:
    """Return whether a vector is non-null and has no null, infinite or NaN components."""
    return F.coalesce(
        F.forall(vector_col, lambda component: F.abs(component) < float("inf")),
        F.lit(False),
    )


def as_matrix(
    vectors: pa.Array | pa.ChunkedArray, dim: int, dtype: type = np.float64
) -> np.ndarray:
    """Build a matrix with one row per vector, zero-padding shorter vectors to ``dim``."""
    matrix = np.zeros((len(vectors), dim), dtype)
    matrix[np.arange(dim) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix


def squared_norms(matrix: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each row."""
    return np.einsum("ij,ij->i", matrix, matrix)


def sample_vectors(rows: DataFrame, sample_size: int) -> pa.ChunkedArray:
    """Sample up to ``sample_size`` ``vector`` values by hash, so the result is independent of partitioning."""
    return (
        rows.orderBy(F.xxhash64("vec_id", "vector"))
        .limit(sample_size)
        .select("vector")
        .toArrow()["vector"]
    )


def cogroup_tiles(
    items: DataFrame, queries: DataFrame, items_per_tile: int, queries_per_tile: int
) -> PandasCogroupedOps:
    """Cogroup two DataFrames so that each item-query pair within a ``cell`` appears in exactly one group.

    Both sides of a cell are hash-partitioned by ``vec_id`` and ``vector`` into parts of roughly the given
    row counts, and each group (tile) pairs one part from each side. A skewed cell therefore produces more
    groups rather than larger ones. The caller must limit the number of cells, as their sizes are broadcast.
    """

    def count_parts(rows: DataFrame, side: str, rows_per_part: int) -> DataFrame:
        return rows.groupBy("cell").agg(
            F.ceil(F.count("*") / rows_per_part).alias(f"{side}_parts")
        )

    part_counts = count_parts(items, "resident", items_per_tile).join(
        count_parts(queries, "visitor", queries_per_tile), "cell"
    )

    def group_by_tile(rows: DataFrame, side: str, other_side: str):
        replicated = rows.join(F.broadcast(part_counts), "cell").selectExpr(
            *rows.columns,
            f"pmod(xxhash64(vec_id, vector), {side}_parts) AS {side}_part",
            f"explode(sequence(0, {other_side}_parts - 1)) AS {other_side}_part",
        )
        return replicated.toDF(*replicated.columns).groupBy(
            "cell", "resident_part", "visitor_part"
        )

    return group_by_tile(items, "resident", "visitor").cogroup(
        group_by_tile(queries, "visitor", "resident")
    )
