import random
import tracemalloc
from itertools import combinations

import numpy as np
import pytest

from railtide.llm.arrays import GOLDEN_GAMMA, mix64
from railtide.llm.minhash import (
    MAX_FALSE_NEGATIVE_RATE,
    choose_rows_per_band,
    drop_near_duplicates,
    find_near_duplicates,
    super_min_hash,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sort_rows,
    make_documents_df,
    apply_random_edits,
    generate_text,
    find_connected_components,
    with_conflicting_columns,
)


def reference_signature(elements: np.ndarray, num_slots: int) -> list[int]:
    signature = [num_slots << 32] * num_slots
    for element in elements:
        permutation = list(range(num_slots))
        for rank, random_bits in enumerate(
            mix64(
                element + GOLDEN_GAMMA * np.arange(1, num_slots + 1, dtype=np.uint64)
            ).tolist()
        ):
            swap_index = rank + ((random_bits >> 32) * (num_slots - rank) >> 32)
            permutation[rank], permutation[swap_index] = (
                permutation[swap_index],
                permutation[rank],
            )
            signature[permutation[rank]] = min(
                signature[permutation[rank]], rank << 32 | random_bits % 2**32
            )
    return signature


def test_early_stopping_does_not_change_signature():
    sizes = np.array([1, 0, 2, 7, 400])
    elements = mix64(np.arange(sizes.sum(), dtype=np.uint64))
    expected = [
        reference_signature(doc_elements, 24)
        for doc_elements in np.split(elements, sizes.cumsum()[:-1])
    ]
    assert super_min_hash(elements, sizes, 24).tolist() == expected


def test_long_text_does_not_allocate_permutation_per_shingle():
    elements = mix64(np.arange(500_000, dtype=np.uint64))
    tracemalloc.start()
    super_min_hash(elements, np.array([len(elements)]), 256)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < 100 * len(elements)


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    unions = mix64(np.arange(1000 * 40, dtype=np.uint64)).reshape(1000, 40)
    left, right = (
        super_min_hash(subsets.ravel(), np.full(1000, 30), 64)
        for subsets in (unions[:, :30], unions[:, 10:])
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.01)
    assert estimates.var() < 0.7 * 0.5 * 0.5 / 64


def test_maximizes_rows_per_band_within_false_negative_limit():
    assert (
        (1 - 0.8 ** choose_rows_per_band(80, 32)) ** 32
        <= MAX_FALSE_NEGATIVE_RATE
        < (1 - 0.8 ** (choose_rows_per_band(80, 32) + 1)) ** 32
    )
    with pytest.raises(ValueError):
        choose_rows_per_band(10, 32)


def reference_near_duplicates(
    rows: list[tuple], shingle_size: int, threshold_pct: int
) -> list[tuple]:
    def extract_shingles(text: str | None) -> set[tuple]:
        words = (text or "").encode().lower().split()
        return {
            tuple(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size + 1, bool(words)))
        }

    shingle_sets = [(doc_id, extract_shingles(text)) for doc_id, text in rows]
    pairs = combinations(
        [
            (doc_id, shingles)
            for doc_id, shingles in shingle_sets
            if shingles and doc_id is not None
        ],
        2,
    )
    components = find_connected_components(
        [
            (a, b)
            for (a, x), (b, y) in pairs
            if 100 * len(x & y) >= threshold_pct * len(x | y)
        ]
    )
    return [
        (
            doc_id,
            len(shingles),
            components.get(doc_id, doc_id),
            components.get(doc_id, doc_id) == doc_id,
        )
        for doc_id, shingles in shingle_sets
    ]


@pytest.mark.parametrize(
    ("width", "percent", "options"), [(3, 85, {}), (5, 80, {"tile_shingles": 900})]
)
def test_components_match_brute_force(spark, width, percent, options):
    rng = random.Random(width)
    base_text = generate_text(rng, 120)
    long_text = generate_text(rng, 20_000)
    edit_chain = [generate_text(rng, 120)]
    for _ in range(20):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    # Variants are too dissimilar to match the base text, but each has a near-duplicate with the same bucket leader.
    variants = [apply_random_edits(rng, base_text, 5) for _ in range(15)]
    boundary_texts = [
        " ".join(map(str, range(size + width - 1)))
        for size in (100, percent, percent - 19)
    ]
    texts = [
        *(apply_random_edits(rng, base_text, rng.randrange(3)) for _ in range(40)),
        *variants,
        *(apply_random_edits(rng, variant, 2) for variant in variants),
    ]
    texts += [
        *edit_chain,
        *boundary_texts,
        base_text.upper(),
        long_text,
        apply_random_edits(rng, long_text, 200),
        "two words",
        "É é",
        "é É",
        *EDGE_CASE_TEXTS * 2,
    ]
    rows = [(-60, base_text), *zip(rng.sample(range(-50, 500), len(texts)), texts)]
    rows += [
        rows[5],
        rows[5],
        (600, edit_chain[3]),
        (600, "two words"),
        (None, base_text),
    ]

    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows), "kept", "buckets", "node", "tile"
    )
    assert sort_rows(
        find_near_duplicates(docs_df, width, percent, **options)
    ) == sort_rows(reference_near_duplicates(rows, width, percent))


def test_dedup_keeps_one_row_per_component_and_preserves_columns(spark):
    text = generate_text(random.Random(1), 200)
    rows = [
        (3, text),
        (2, f"{text} more"),
        (2, f"{text} more"),
        (4, None),
        (5, None),
        (None, text),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows), "kept")
    result_df = drop_near_duplicates(docs_df)
    assert result_df.columns == docs_df.columns
    assert sort_rows(result_df.select("doc_id", "kept")) == [
        (2, "extra"),
        (4, "extra"),
        (5, "extra"),
        (None, "extra"),
    ]
