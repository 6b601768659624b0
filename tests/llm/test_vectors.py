from itertools import combinations

import numpy as np
import pytest

from railtide.llm.embedding_dedup import find_similar_embeddings
from railtide.llm.top_k import Annuli, quantize, top_inner_products
from tests.llm.corpus import (
    sort_rows,
    find_connected_components,
    with_conflicting_columns,
)

VECTORS_SCHEMA = "vec_id long, vector array<long>"
EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"
INVALID_EMBEDDINGS = [None, [1.0, None], [1.0, float("nan")], [float("-inf"), 1.0]]


def reference_top_k(queries: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    result = []
    for query_id, query in queries:
        scores = sorted(
            (-sum(a * b for a, b in zip(query, item)), vec_id)
            for vec_id, item in items
            if vec_id != query_id
        )
        result += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scores[:k], 1)
        ]
    return result


@pytest.mark.parametrize(
    ("scale", "options"), [(1, {}), (3_000_001, {"tile_rows": 300, "sample_rows": 50})]
)
def test_top_k_matches_brute_force(spark, scale, options):
    rng = np.random.default_rng(scale)
    vectors = (
        rng.integers(-90, 90, (6, 4))[rng.integers(0, 6, 2400)]
        + rng.integers(-9, 9, (2400, 4))
    ) * scale + 1
    vectors[::3] = vectors[0]
    items = list(
        zip(rng.permutation(2403).tolist(), [*vectors.tolist(), [0, 0, 0, 0], [7], []])
    )
    queries = items[::70] + items[-3:]
    ignored_rows = [
        items[70],
        items[0],
        (None, [99] * 4),
        (-1, None),
        (-2, [99, None]),
        (-3, [2**62] * 4),
    ]
    input_dfs = (
        with_conflicting_columns(
            spark.createDataFrame(rows + ignored_rows, VECTORS_SCHEMA), "cell", "floor"
        )
        for rows in (queries, items)
    )
    assert sort_rows(top_inner_products(*input_dfs, 5, **options)) == sort_rows(
        reference_top_k(queries, items, 5)
    )


def test_top_k_skips_invalid_embeddings_and_returns_all_items_when_fewer_than_k(spark):
    rows = list(
        enumerate([[0.5, -0.001], [1.0, 1.0], [-1.0, 0.0], *INVALID_EMBEDDINGS])
    )
    items_df = quantize(spark.createDataFrame(rows, EMBEDDINGS_SCHEMA), 256)
    assert sort_rows(
        top_inner_products(items_df.filter("vec_id = 0"), items_df, 5)
    ) == [(0, 1, 1, 127 * 256), (0, 2, 2, -128 * 256)]


def test_score_upper_bounds_hold_and_prune_distant_annuli():
    rng = np.random.default_rng(1)
    pivot = np.array([50.0, 0, 0])
    queries = rng.normal(size=(200, 3)) * 30
    members = pivot + rng.normal(size=(100, 3))
    distances = np.linalg.norm(members - pivot, axis=1)
    bounds = Annuli(
        pivot[None], distances.min(), distances.max(), (members**2).sum(axis=1).max()
    ).best_scores(queries)
    assert (bounds[:, 0] >= (queries @ members.T).max(axis=1)).all()
    assert (bounds < 0).mean() > 0.35


def reference_semantic_dedup(
    rows: list[tuple], min_cosine: float, width: int
) -> list[tuple]:
    unit_vectors = {}
    for index, (vec_id, vector) in enumerate(rows):
        values = np.array(vector or [], float)
        if vec_id is not None and np.isfinite(values).all() and values.any():
            values = np.pad(values / np.abs(values).max(), (0, width - len(values)))
            unit_vectors[index] = values / np.linalg.norm(values)
    edges = [
        (a, b)
        for a, b in combinations(unit_vectors, 2)
        if unit_vectors[a] @ unit_vectors[b] >= min_cosine
    ]
    component_by_id = find_connected_components(
        [(rows[a][0], rows[b][0]) for a, b in edges]
    )
    degrees = np.bincount(np.ravel(edges), minlength=len(rows)).tolist()
    return [
        (
            node_id,
            degree,
            component_by_id.get(node_id, node_id),
            component_by_id.get(node_id, node_id) == node_id,
        )
        for (node_id, _), degree in zip(rows, degrees)
    ]


@pytest.mark.parametrize(
    ("width", "min_cosine", "options"),
    [
        (64, 0.9, {}),
        (11, 0.9, {"block_dimensions": 3, "tile_rows": 40, "sample_rows": 100}),
        (2, 0.999, {"tile_rows": 60}),
    ],
)
def test_similar_embeddings_match_brute_force(spark, width, min_cosine, options):
    rng = np.random.default_rng(width)
    vectors = (
        rng.normal(size=(25, width))[rng.integers(0, 25, 450)]
        + rng.normal(size=(450, width)) / 3
    )
    vectors[::3] = (
        vectors[0] + rng.normal(size=(150, width)) * (rng.random((150, 1)) < 0.5) / 1000
    )
    vectors[1::3] *= 10.0 ** rng.integers(-200, 200, (150, 1))
    rows = list(
        zip(
            rng.permutation(460).tolist(),
            [
                *vectors.tolist(),
                [0.0] * width,
                [0.0],
                [],
                [3.0],
                [1.0, 0.01],
                *INVALID_EMBEDDINGS,
            ],
        )
    )
    rows += [rows[2], rows[2], (rows[5][0], rows[8][1]), (None, rows[0][1])]
    embeddings_df = with_conflicting_columns(
        spark.createDataFrame(rows, EMBEDDINGS_SCHEMA), "vector", "copies", "kept"
    )
    assert sort_rows(
        find_similar_embeddings(embeddings_df, min_cosine, **options)
    ) == sort_rows(reference_semantic_dedup(rows, min_cosine, width))


def test_cosine_near_threshold_is_compared_in_double_precision(spark):
    basis = np.linalg.qr(np.random.default_rng(3).normal(size=(64, 64)))[0]
    cosines = 0.9 + np.tile([1e-11, -1e-11], 16)[:, None]
    rotated_vectors = cosines * basis[:32] + np.sqrt(1 - cosines**2) * basis[32:]
    rows = list(enumerate([*basis[:32].tolist(), *rotated_vectors.tolist()]))
    result_df = find_similar_embeddings(
        spark.createDataFrame(rows, EMBEDDINGS_SCHEMA), 0.9
    )
    assert sort_rows(result_df.select("vec_id", "n_links")) == sort_rows(
        [(vec_id, 1 - vec_id % 2) for vec_id in range(64)]
    )
