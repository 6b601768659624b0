"""Distributed connected components, computed without collecting edges to the driver."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtide.operators.joins import join_summary
from railtide.sources.workspace import materialize

EDGE_SCHEMA = "node long, neighbour long"
EDGES_PER_TASK = 500_000


def union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Run vectorised union-find, updating ``roots`` in place to the smallest member of each node's set.

    ``roots`` starts as ``arange(nodes)`` and may be passed again with further pairs.
    """
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` that has an edge with its ``component_id``, the smallest reachable node.

    Edges are undirected pairs of ``node`` and ``neighbour``; self-loops and edges with a null endpoint
    are ignored. The graph is contracted until at most ``edges_per_task`` edges remain, then union-find
    runs in a single task. Each round maps every node to its minimum-hash neighbour, which removes a
    constant fraction of the nodes in both long chains and stars.
    """
    mappings = []
    edges = _deduplicate_edges(edges)
    while edges.count() > edges_per_task:
        mapping = materialize(_min_hash_neighbours(edges, seed=len(mappings)), "moves")
        for _ in range(2):
            edges = edges.join(mapping, "node").selectExpr(
                "neighbour AS node", "target AS neighbour"
            )
        edges = _deduplicate_edges(edges)
        mappings.append(mapping)

    roots = materialize(
        edges.coalesce(1).mapInArrow(_union_find, "node long, root long"), "roots"
    )
    if not mappings:
        return roots.withColumnRenamed("root", "component_id")
    for mapping in reversed(mappings):
        joined = mapping.join(
            roots.withColumnRenamed("node", "target"), "target", "left"
        )
        roots = materialize(
            joined.selectExpr("node", "coalesce(root, target) AS root"), "roots"
        )
    component_ids = roots.groupBy("root").agg(F.min("node").alias("component_id"))
    return join_summary(roots, component_ids, ["root"]).drop("root")


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.selectExpr(
        "least(node, neighbour) AS node", "greatest(node, neighbour) AS neighbour"
    )
    return materialize(canonical_edges.filter("node < neighbour").distinct(), "links")


def _min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Return each node's ``target``: the node with the minimum hash among itself and its neighbours."""
    hashed = [
        F.struct(F.xxhash64(F.lit(seed), col).alias("draw"), F.col(col).alias("target"))
        for col in edges.columns
    ]
    candidates = edges.select(
        F.least(*hashed).alias("offer"),
        F.explode(F.array(*edges.columns)).alias("node"),
    )
    return candidates.groupBy("node").agg(F.min("offer").target.alias("target"))


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pairs = [np.column_stack(batch.columns) for batch in batches]
    if pairs:
        nodes, endpoint_indices = np.unique(np.concatenate(pairs), return_inverse=True)
        roots = np.arange(len(nodes))
        union_pairs(roots, *endpoint_indices.reshape(-1, 2).T)
        yield pa.record_batch({"node": nodes, "root": nodes[roots]})
