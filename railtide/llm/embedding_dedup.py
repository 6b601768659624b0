"""Near-duplicate embedding detection using a pigeonhole similarity join over subspaces.

Unit vectors with cosine similarity of at least ``c`` are within squared distance ``2 - 2c``. After
rotating them and splitting them into low-dimensional blocks, at least one block must be within its
share of that threshold. A range join per block therefore finds every match, and the exact cosine
similarity verifies it.

A k-d tree partitions each block into cells. A vector is assigned to one home cell per block and
replicated to the higher-numbered cells in range. A pair is counted only in the first block that
finds it. Tasks emit counts and a spanning forest rather than the pairs themselves.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtide.llm.arrays import to_binary_array, to_bytes_and_offsets, to_list_array
from railtide.llm.components import connected_components, union_pairs
from railtide.llm.vectors import (
    as_matrix,
    cogroup_tiles,
    is_finite,
    sample_vectors,
    squared_norms,
)
from railtide.operators.joins import join_summary
from railtide.sources.workspace import materialize

MIN_COSINE = 0.9
BLOCK_DIMENSIONS = 8
SAMPLE_ROWS = 20_000
TILE_ROWS = 8192

_MAX_DEPTH = 12
_ROTATION_SEED = 0
_ROUTE_BATCH_ROWS = 1024
_SWEEP_ROWS = 128
_VERIFY_BATCH_PAIRS = 2**14
_ROUTED_SCHEMA = "vec_id long, copies long, vector_hash long, vector binary, homes array<long>, visits array<long>"

PairBatches = Iterator[tuple[np.ndarray, np.ndarray]]


class Subspaces(NamedTuple):
    """A fixed random rotation, its blocks of dimensions, and each block's squared distance threshold."""

    rotation: np.ndarray
    blocks: list[np.ndarray]
    budgets: list[float]

    @classmethod
    def of(cls, n_dims: int, block_dimensions: int, min_cosine: float) -> "Subspaces":
        rotation = np.linalg.qr(
            np.random.default_rng(_ROTATION_SEED).normal(size=(n_dims, n_dims))
        )[0]
        blocks = np.array_split(np.arange(n_dims), math.ceil(n_dims / block_dimensions))
        return cls(
            rotation,
            blocks,
            [(2 - 2 * min_cosine) * len(block) / n_dims + 1e-9 for block in blocks],
        )

    def project(self, vectors: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the vectors, scaled by powers of two so squares cannot overflow, and their per-block projections."""
        matrix = vectors.astype(np.float64)
        if vectors.dtype == np.float64:
            matrix = np.ldexp(
                matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1]
            )
        rotated = matrix @ self.rotation
        rotated /= np.sqrt(squared_norms(matrix))[:, None]
        return matrix, [rotated.take(block, axis=1) for block in self.blocks]


def find_similar_embeddings(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    block_dimensions: int = BLOCK_DIMENSIONS,
    sample_rows: int = SAMPLE_ROWS,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and a ``kept`` flag for each row.

    Two rows match if the double-precision cosine similarity of their ``embedding`` is at least
    ``min_cosine``; each component keeps its smallest id. Vectors that are null or zero, or contain a
    null or non-finite element, match nothing. Shorter vectors are zero-padded. Duplicate rows match
    each other, and rows that share an id share a component. A row with a null id matches nothing,
    has no component and is kept. Other columns are not read.

    Cells are split at the medians of ``sample_rows`` vectors, and a task holds about twice
    ``tile_rows`` vectors at a time. Neither of these nor ``block_dimensions`` changes the result.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("min_cosine must lie between -1 and 1")
    df = embeddings.select(
        F.col("vec_id").cast("long"), F.col("embedding").alias("vector")
    )
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite("vector")
        & F.exists("vector", lambda x: x != 0)
    )
    counts = (
        df.filter(is_valid)
        .groupBy("vector")
        .agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    )
    distinct_df = materialize(
        counts.withColumn("vector_hash", F.xxhash64("vector")), "vectors"
    )
    keys = ["vec_id", "vector_hash"]

    matches = materialize(
        _range_joins(distinct_df, min_cosine, block_dimensions, sample_rows, tile_rows),
        "neighbours",
    )
    degrees = distinct_df.join(
        matches.groupBy(*keys).agg(F.sum("links").alias("links")), keys, "left"
    ).selectExpr(
        "vector", "vec_id AS first_id", "coalesce(links, 0) + copies - 1 AS n_links"
    )
    members = materialize(
        join_summary(df.filter(is_valid), degrees, ["vector"]).drop("vector"), "members"
    )
    edges = matches.selectExpr("vec_id AS node", "root AS neighbour").union(
        members.select("vec_id", "first_id")
    )

    all_rows = members.select("vec_id", "n_links").union(
        df.filter(~is_valid).select("vec_id", F.lit(0))
    )
    labelled = all_rows.join(
        connected_components(edges), F.col("vec_id") == F.col("node"), "left"
    )
    component_id = F.coalesce("component_id", "vec_id")
    is_representative = component_id.eqNullSafe(F.col("vec_id"))
    return labelled.select(
        "vec_id",
        "n_links",
        component_id.alias("component_id"),
        is_representative.alias("kept"),
    )


def _range_joins(
    distinct_df: DataFrame,
    min_cosine: float,
    block_dimensions: int,
    sample_rows: int,
    tile_rows: int,
) -> DataFrame:
    """Return a vector's matching row count and one reachable ``root`` for each tile in which it has matches."""
    schema = "vec_id long, vector_hash long, links long, root long"
    n_vectors, n_dims = distinct_df.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not n_vectors:
        return distinct_df.sparkSession.createDataFrame([], schema)
    spaces = Subspaces.of(n_dims, block_dimensions, min_cosine)
    depth = min(((n_vectors - 1) // tile_rows).bit_length(), _MAX_DEPTH)
    sample = as_matrix(sample_vectors(distinct_df, sample_rows), n_dims)
    trees = [_build_kd_tree(points, depth) for points in spaces.project(sample)[1]]
    dtype = np.dtype(
        np.float32
        if dict(distinct_df.dtypes)["vector"] == "array<float>"
        else np.float64
    )
    routed = materialize(
        distinct_df.mapInArrow(
            partial(_route_to_cells, spaces, trees, dtype), _ROUTED_SCHEMA
        ),
        "routes",
    )
    residents = routed.select(
        *distinct_df.columns, F.posexplode("homes").alias("block", "cell")
    )
    visitors = routed.withColumn("cell", F.explode("visits")).select(
        *distinct_df.columns,
        "cell",
        F.array_contains("homes", F.col("cell")).alias("at_home"),
    )
    tiles = cogroup_tiles(residents, visitors, tile_rows, tile_rows)
    return tiles.applyInArrow(partial(_join_tile, spaces, min_cosine, dtype), schema)


def _build_kd_tree(points: np.ndarray, depth: int) -> np.ndarray:
    """Build a k-d tree in heap layout (node ``n`` has children ``2n`` and ``2n + 1``), cycling axes by level."""
    splits = np.zeros(2**depth)
    nodes = np.ones(len(points), np.int64)
    for level in range(depth):
        values = points[:, level % points.shape[1]]
        for node in np.unique(nodes):
            splits[node] = np.median(values[nodes == node])
        nodes = 2 * nodes + (values > splits[nodes])
    return splits


def _find_leaves_in_range(
    points: np.ndarray, splits: np.ndarray, max_sq_dist: float
) -> tuple[np.ndarray, np.ndarray]:
    """Pair each point with the leaves whose bounding box is within ``max_sq_dist``, its own leaf first."""
    rows = np.arange(len(points))
    nodes = np.ones(len(points), np.int64)
    sq_dists = np.zeros_like(points)
    for level in range(len(splits).bit_length() - 1):
        axis = level % points.shape[1]
        signed_dist = points[rows, axis] - splits[nodes]
        far_sq_dists = sq_dists.copy()
        far_sq_dists[:, axis] = np.maximum(sq_dists[:, axis], signed_dist**2)
        in_range = far_sq_dists.sum(axis=1) <= max_sq_dist
        near_child = 2 * nodes + (signed_dist > 0)
        rows = np.concatenate([rows, rows[in_range]])
        nodes = np.concatenate([near_child, near_child[in_range] ^ 1])
        sq_dists = np.concatenate([sq_dists, far_sq_dists[in_range]])
    return rows, nodes - len(splits)


def _route_to_cells(
    spaces: Subspaces,
    trees: list[np.ndarray],
    dtype: np.dtype,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Add each vector's home cell per block (``homes``) and the cells it probes (``visits``), home cells included.

    The vector is packed as binary so that Spark can replicate it to those cells without per-element work.
    """
    for batch in batches:
        for offset in range(0, len(batch), _ROUTE_BATCH_ROWS):
            part = batch.slice(offset, _ROUTE_BATCH_ROWS)
            homes = []
            probes = []
            vectors = as_matrix(part["vector"], len(spaces.rotation), dtype)
            for block, points in enumerate(spaces.project(vectors)[1]):
                rows, leaves = _find_leaves_in_range(
                    points, trees[block], spaces.budgets[block]
                )
                cells = block * len(trees[block]) + leaves
                homes.append(cells[: len(part)])
                probes.append(np.stack([rows, cells])[:, cells >= cells[rows]])
            rows, cells = np.hstack(probes)
            packed = to_binary_array(
                vectors, np.arange(len(part) + 1) * vectors[0].nbytes
            )
            part = part.select(["vec_id", "copies", "vector_hash"]).append_column(
                "vector", packed
            )
            part = part.append_column(
                "homes",
                to_list_array(
                    np.column_stack(homes).ravel(), np.full(len(part), len(homes))
                ),
            )
            yield part.append_column(
                "visits",
                to_list_array(
                    cells[np.argsort(rows, kind="stable")], np.bincount(rows)
                ),
            )


def _sweep_candidate_pairs(
    left: np.ndarray, right: np.ndarray, max_sq_dist: float
) -> PairBatches:
    """Sweep the last axis, yielding bounded batches of candidates that include all pairs within ``max_sq_dist``."""
    left_order = np.argsort(left[:, -1])
    right_order = np.argsort(right[:, -1])
    left, right = left[left_order], right[right_order]
    # Append two columns so that one single-precision matrix product gives the squared distances.
    augmented_left = np.column_stack(
        [-2 * left, squared_norms(left), np.ones(len(left))]
    ).astype(np.float32)
    augmented_right = np.column_stack(
        [right, np.ones(len(right)), squared_norms(right)]
    ).astype(np.float32)
    starts = np.searchsorted(right[:, -1], left[:, -1] - math.sqrt(max_sq_dist))
    ends = np.searchsorted(right[:, -1], left[:, -1] + math.sqrt(max_sq_dist), "right")
    for band_start in range(0, len(left), _SWEEP_ROWS):
        band = slice(band_start, band_start + _SWEEP_ROWS)
        start, end = starts[band_start], ends[band][-1]
        candidates = _sparse_flatnonzero(
            augmented_left[band] @ augmented_right[start:end].T <= max_sq_dist + 1e-5
        )
        for offset in range(0, len(candidates), _VERIFY_BATCH_PAIRS):
            rows, columns = np.divmod(
                candidates[offset : offset + _VERIFY_BATCH_PAIRS], end - start
            )
            yield left_order[band_start + rows], right_order[start + columns]


def _sparse_flatnonzero(mask: np.ndarray) -> np.ndarray:
    """Compute ``np.flatnonzero`` for a sparse mask, skipping unset entries eight at a time."""
    packed = np.packbits(mask)
    byte_indices = np.flatnonzero(packed != 0)
    bit_indices = np.flatnonzero(np.unpackbits(packed[byte_indices]).view(bool))
    return byte_indices[bit_indices >> 3] << 3 | bit_indices & 7


def _prefilter_candidates(
    candidates: PairBatches, unit_vectors: np.ndarray, min_cosine: float
) -> PairBatches:
    """Yield pairs whose single-precision cosine similarity is at least ``min_cosine``, allowing for rounding error.

    Nearly all pairs that are close in one block are far apart in the others, and this prunes them cheaply.
    """
    unit_vectors = unit_vectors.astype(np.float32)
    threshold = min_cosine - (unit_vectors.shape[1] + 2) * float(
        np.finfo(np.float32).eps
    )
    for left, right in candidates:
        mask = (
            np.einsum(
                "ij,ij->i", unit_vectors.take(left, 0), unit_vectors.take(right, 0)
            )
            >= threshold
        )
        if mask.any():
            yield left[mask], right[mask]


def _join_tile(
    spaces: Subspaces,
    min_cosine: float,
    dtype: np.dtype,
    residents: pa.Table,
    visitors: pa.Table,
) -> pa.Table:
    """Verify the candidate pairs that are in range in this tile's block but not in any earlier block."""
    ids, hashes, copies = (
        np.concatenate([visitors[name], residents[name]])
        for name in ("vec_id", "vector_hash", "copies")
    )
    degrees = np.zeros(len(ids), np.int64)
    roots = np.arange(len(ids))
    if len(residents) and len(visitors):
        block = residents["block"][0].as_py()
        in_home_cell = visitors["at_home"].to_numpy()
        packed = np.concatenate(
            [
                to_bytes_and_offsets(table["vector"])[0]
                for table in (visitors, residents)
            ]
        )
        matrix, projections = spaces.project(packed.view(dtype).reshape(len(ids), -1))
        norms = np.sqrt(squared_norms(matrix))
        # In its home cell a vector is on both sides of the join. Its ``visitors`` copy ranks last to avoid self-matches.
        rank = np.argsort(np.lexsort((-np.arange(len(ids)), hashes, ids)))
        candidates = _sweep_candidate_pairs(
            *np.split(projections[block], [len(visitors)]), spaces.budgets[block]
        )
        candidates = ((left, right + len(visitors)) for left, right in candidates)
        for left, right in _prefilter_candidates(
            candidates, matrix / norms[:, None], min_cosine
        ):
            mask = ~in_home_cell[left] | (rank[left] < rank[right])
            left, right = left[mask], right[mask]
            for block_idx, points in enumerate(projections[: block + 1]):
                in_range = (
                    squared_norms(points.take(left, 0) - points.take(right, 0))
                    <= spaces.budgets[block_idx]
                )
                mask = in_range == (block_idx == block)
                left, right = left[mask], right[mask]
            dot_products = np.einsum(
                "ij,ij->i", matrix.take(left, 0), matrix.take(right, 0)
            )
            mask = dot_products / (norms[left] * norms[right]) >= min_cosine
            left, right = left[mask], right[mask]
            np.add.at(degrees, left, copies[right])
            np.add.at(degrees, right, copies[left])
            union_pairs(roots, left, right)
    return pa.table(
        {"vec_id": ids, "vector_hash": hashes, "links": degrees, "root": ids[roots]}
    ).filter(degrees > 0)
