"""Exact top-k maximum inner product search using a pivot-based index.

Each vector is keyed by its nearest pivot and its distance to that pivot. Sorting by distance groups a
pivot's vectors into annuli, and the triangle inequality gives an upper bound on each annulus's scores.

A query first searches its nearest pivot's cell to get a lower bound (``floor``) on its k-th score. It
then probes only the cells whose upper bound reaches that floor, pruning annuli that cannot reach its
current top-k scores. The choice of pivots affects how much is pruned, but never the result.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railtide.llm.arrays import to_list_array
from railtide.llm.vectors import (
    as_matrix,
    cogroup_tiles,
    is_finite,
    sample_vectors,
    squared_norms,
)
from railtide.sources.workspace import materialize

MAX_PIVOTS = 1024
SAMPLE_ROWS = 20_000
TILE_ROWS = 16_384

_TARGET_ROWS_PER_PIVOT = 512
_ANNULUS_ROWS = 128
_QUERY_ROWS = 2048
_KMEANS_ITERATIONS = 5
_NO_SCORE = np.iinfo(np.int64).min + 1


class Annuli(NamedTuple):
    """Groups of vectors, each summarized by its pivot, min and max distance to the pivot, and max squared norm."""

    pivots: np.ndarray
    inner: np.ndarray
    outer: np.ndarray
    longest: np.ndarray

    def best_scores(self, queries: np.ndarray) -> np.ndarray:
        """Return a score upper bound for each query (row) and annulus (column), padded for rounding error.

        The bound is the minimum of ``q.p + |q| |x - p|`` and ``(|q|^2 + |x|^2 - |q - x|^2) / 2``, where
        ``|q - x|`` is at least the gap between the query and the annulus.
        """
        query_sq_norms = squared_norms(queries)[:, None]
        pivot_sq_norms = squared_norms(self.pivots)
        dot_products = queries @ self.pivots.T
        distances = np.sqrt(
            np.maximum(query_sq_norms + pivot_sq_norms - 2 * dot_products, 0)
        )
        gaps = np.maximum(np.maximum(distances - self.outer, self.inner - distances), 0)
        upper_bounds = np.minimum(
            dot_products + np.sqrt(query_sq_norms) * self.outer,
            (query_sq_norms + self.longest - gaps**2) / 2,
        )
        return upper_bounds + 1e-6 * (query_sq_norms + pivot_sq_norms + self.longest)


def quantize(embeddings: DataFrame, scale: int) -> DataFrame:
    """Quantize each fully finite ``embedding`` as ``floor(scale * x)``, returning ``vec_id`` and an integer ``vector``."""
    vector = F.transform(
        "embedding", lambda component: F.floor(component.cast("double") * scale)
    )
    return embeddings.filter(is_finite("embedding")).select(
        "vec_id", vector.alias("vector")
    )


def top_inner_products(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    max_pivots: int = MAX_PIVOTS,
    sample_rows: int = SAMPLE_ROWS,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return up to ``k`` highest-scoring items per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both DataFrames need a ``vec_id`` and an integer ``vector``; other columns are ignored. Ties are
    broken by ascending id, and items with the query's own id are excluded. Shorter vectors are
    zero-padded. Rows are dropped if they contain a null or if their squared norm exceeds 63 bits, since
    a score could overflow. Duplicate rows are counted once, and queries with the same id share one ranking.

    Up to ``max_pivots`` pivots are fitted on ``sample_rows`` items, and a task compares about
    ``tile_rows`` items at a time. Every item is indexed, so these three parameters only affect performance.
    """
    if k < 1:
        raise ValueError("k must be positive")
    items = materialize(_filter_valid_vectors(items), "items")
    queries = materialize(_filter_valid_vectors(queries), "queries")
    n_items = items.count()
    dim = items.union(queries).agg(F.max(F.size("vector"))).first()[0]
    if not n_items:
        return items.sparkSession.createDataFrame(
            [], "query_id long, rank int, vec_id long, score long"
        )
    sample = as_matrix(sample_vectors(items, sample_rows), dim)
    pivots = _fit_pivots(sample, min(n_items // _TARGET_ROWS_PER_PIVOT + 1, max_pivots))
    schema = "vec_id long, vector array<long>, cell long, distance double, squared_norm double"
    index = materialize(
        items.mapInArrow(partial(_assign_pivots, pivots=pivots), schema), "pivot-index"
    )
    cell_stats = index.groupBy("cell").agg(
        F.min("distance"), F.max("distance"), F.max("squared_norm")
    )
    cells, *cell_bounds = (
        column.to_numpy() for column in cell_stats.toArrow().sort_by("cell").columns
    )
    route = partial(
        _route_queries, cells=cells, directory=Annuli(pivots[cells], *cell_bounds)
    )

    def search(queries_with_floor: DataFrame, nearest_only: bool) -> DataFrame:
        routed = queries_with_floor.select("vec_id", "vector", "floor").mapInArrow(
            partial(route, nearest_only=nearest_only),
            "vec_id long, vector array<long>, floor long, cell array<long>",
        )
        probes = materialize(routed, "routes").withColumn("cell", F.explode("cell"))
        candidates = cogroup_tiles(index, probes, tile_rows, _QUERY_ROWS).applyInArrow(
            partial(_search_tile, pivots, k), "query_id long, vec_id long, score long"
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        )
        return candidates.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).filter(F.col("rank") <= k)

    initial_top_k = search(
        queries.withColumn("floor", F.lit(_NO_SCORE)), nearest_only=True
    )
    score_floors = initial_top_k.filter(F.col("rank") == k).selectExpr(
        "query_id AS vec_id", "score AS floor"
    )
    queries_with_floor = queries.join(score_floors, "vec_id", "left").withColumn(
        "floor", F.coalesce("floor", F.lit(_NO_SCORE))
    )
    return search(queries_with_floor, nearest_only=False)


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    rows = rows.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(vector AS array<long>) AS vector"
    )
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return rows.filter(F.col("vec_id").isNotNull() & (squared_norm < 9.2e18)).distinct()


def _find_nearest_pivots(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    chunks = np.array_split(points, len(points) // _QUERY_ROWS + 1)
    return np.concatenate(
        [
            (squared_norms(pivots) - 2 * chunk @ pivots.T).argmin(axis=1)
            for chunk in chunks
        ]
    )


def _fit_pivots(sample: np.ndarray, max_pivots: int) -> np.ndarray:
    """Fit at most ``max_pivots`` centroids with a fixed number of k-means iterations."""
    pivots = sample[:max_pivots]
    for _ in range(_KMEANS_ITERATIONS):
        _, assignments, cluster_sizes = np.unique(
            _find_nearest_pivots(sample, pivots),
            return_inverse=True,
            return_counts=True,
        )
        sums = np.zeros((len(cluster_sizes), sample.shape[1]))
        np.add.at(sums, assignments, sample)
        pivots = sums / cluster_sizes[:, None]
    return pivots


def _assign_pivots(
    batches: Iterator[pa.RecordBatch], pivots: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        points = as_matrix(batch["vector"], pivots.shape[1])
        assignments = _find_nearest_pivots(points, pivots)
        index_columns = (
            assignments,
            np.sqrt(squared_norms(points - pivots[assignments])),
            squared_norms(points),
        )
        yield pa.record_batch(
            [*batch.columns, *index_columns],
            [*batch.column_names, "cell", "distance", "squared_norm"],
        )


def _route_queries(
    batches: Iterator[pa.RecordBatch],
    cells: np.ndarray,
    directory: Annuli,
    nearest_only: bool,
) -> Iterator[pa.RecordBatch]:
    """Append the cells to probe for each query: the nearest one, or all whose upper bound reaches its score floor."""
    for batch in batches:
        for offset in range(0, len(batch), _QUERY_ROWS):
            chunk = batch.slice(offset, _QUERY_ROWS)
            queries = as_matrix(chunk["vector"], directory.pivots.shape[1])
            if nearest_only:
                probe_mask = _find_nearest_pivots(queries, directory.pivots)[
                    :, None
                ] == np.arange(len(cells))
            else:
                probe_mask = (
                    directory.best_scores(queries) >= chunk["floor"].to_numpy()[:, None]
                )
            yield chunk.append_column(
                "cell",
                to_list_array(cells[np.nonzero(probe_mask)[1]], probe_mask.sum(axis=1)),
            )


def _search_tile(
    pivots: np.ndarray, k: int, residents: pa.Table, visitors: pa.Table
) -> pa.Table:
    """Return the top ``k`` items in ``residents`` that reach the score floor of each query in ``visitors``.

    Annuli are scanned outwards from the query's own distance to the pivot, then inwards.
    """
    query_ids = visitors["vec_id"].to_numpy()
    score_floors = visitors["floor"].to_numpy()
    top_scores, top_ids = np.full((2, len(visitors), k), _NO_SCORE)
    if len(residents) and len(visitors):
        residents = residents.sort_by("distance")
        pivot = pivots[residents["cell"][0].as_py()]
        item_ids = residents["vec_id"].to_numpy()
        distances = residents["distance"].to_numpy()
        annulus_starts = np.arange(0, len(item_ids), _ANNULUS_ROWS)
        max_sq_norms = np.maximum.reduceat(
            residents["squared_norm"].to_numpy(), annulus_starts
        )
        annuli = Annuli(
            pivot[None],
            distances[annulus_starts],
            np.maximum.reduceat(distances, annulus_starts),
            max_sq_norms,
        )
        points = as_matrix(visitors["vector"], len(pivot))
        upper_bounds = annuli.best_scores(points)
        query_annuli = np.searchsorted(
            annuli.outer, np.sqrt(squared_norms(points - pivot))
        )
        # Matrix multiplication is much faster in float64 than in int64, and is exact up to 53 bits.
        dtype = (
            np.float64
            if squared_norms(points).max() * max_sq_norms.max() < 2.0**104
            else np.int64
        )
        queries, items = (
            as_matrix(table["vector"], len(pivot), dtype)
            for table in (visitors, residents)
        )

        outward_scan = [
            (annulus, query_annuli <= annulus) for annulus in range(len(annulus_starts))
        ]
        inward_scan = [
            (annulus, query_annuli > annulus)
            for annulus in reversed(range(len(annulus_starts)))
        ]
        for annulus, is_active in outward_scan + inward_scan:
            thresholds = np.maximum(score_floors, top_scores[:, -1])
            query_idx = np.flatnonzero(
                is_active & (upper_bounds[:, annulus] >= thresholds)
            )
            item_slice = slice(
                annulus_starts[annulus], annulus_starts[annulus] + _ANNULUS_ROWS
            )
            scores = (queries[query_idx] @ items[item_slice].T).astype(np.int64)
            scores[query_ids[query_idx, None] == item_ids[item_slice]] = _NO_SCORE
            has_candidate = scores.max(axis=1) >= thresholds[query_idx]
            query_idx = query_idx[has_candidate]
            top_scores[query_idx], top_ids[query_idx] = _merge_top_k(
                top_scores[query_idx],
                top_ids[query_idx],
                scores[has_candidate],
                item_ids[item_slice],
            )
    is_valid = (top_scores > _NO_SCORE) & (top_scores >= score_floors[:, None])
    return pa.table(
        {
            "query_id": query_ids[np.nonzero(is_valid)[0]],
            "vec_id": top_ids[is_valid],
            "score": top_scores[is_valid],
        }
    )


def _merge_top_k(
    top_scores: np.ndarray, top_ids: np.ndarray, scores: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, ...]:
    scores, ids = np.hstack([top_scores, scores]), np.hstack(
        [top_ids, np.broadcast_to(ids, scores.shape)]
    )
    order = np.lexsort((ids, -scores))[:, : top_scores.shape[1]]
    return np.take_along_axis(scores, order, axis=1), np.take_along_axis(
        ids, order, axis=1
    )
