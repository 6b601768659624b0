import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from railtide.llm.fm_index import FmIndex, WaveletTree
from railtide.llm.substrings import drop_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sort_rows,
    make_documents_df,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_physical_plan

PASSAGES = st.lists(
    st.tuples(st.integers(0, 5), st.text("abc", max_size=40)), max_size=8
)


def flatten_passages(passages: list[tuple[int, str]]) -> tuple[np.ndarray, ...]:
    symbols = ["abc".index(letter) + 1 for _, text in passages for letter in text]
    lengths = [len(text) for _, text in passages]
    doc_ids = [doc_id for doc_id, _ in passages]
    return tuple(np.array(values, np.int64) for values in (symbols, lengths, doc_ids))


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(PASSAGES, PASSAGES)
def test_matching_statistics_return_longest_match_with_lower_doc_id(indexed, unindexed):
    indexed = [*indexed, (3, "abc")]
    expected = [
        max(
            (
                end - start
                for end in range(start, len(text) + 1)
                for indexed_id, indexed_text in indexed
                if indexed_id < doc_id and text[start:end] in indexed_text
            ),
            default=0,
        )
        for doc_id, text in indexed + unindexed
        for start in range(len(text))
    ]
    assert (
        FmIndex(*flatten_passages(indexed))
        .matching_statistics(*flatten_passages(indexed + unindexed))
        .tolist()
        == expected
    )


def test_wavelet_tree_computes_range_counts_and_minima():
    rng = np.random.default_rng(1)
    values = rng.integers(0, 37, 640)
    targets = rng.integers(0, 37, 300)
    bounds = np.sort(rng.integers(0, 640, (2, 300)), axis=0) + [[0], [1]]
    tree = WaveletTree(values)
    subarrays = [values[start:end] for start, end in bounds.T]
    assert list(np.diff(tree.descend(targets, bounds), axis=0)[0]) == [
        sum(subarray == target) for subarray, target in zip(subarrays, targets)
    ]
    assert list(tree.minimum(bounds)) == [subarray.min() for subarray in subarrays]


def split_words(text: str | None) -> tuple[bytes, ...]:
    return tuple((text or "").encode().split())


def reference_substring_dedup(rows: list[tuple], window: int) -> list[tuple]:
    def get_ngrams(text: str | None) -> list[tuple]:
        words = split_words(text)
        return [
            words[start : start + window] for start in range(len(words) - window + 1)
        ]

    rows_with_id = sorted(
        (row for row in rows if row[0] is not None), key=lambda row: -row[0]
    )
    min_id_by_ngram = {
        ngram: doc_id for doc_id, text in rows_with_id for ngram in get_ngrams(text)
    }
    result = []
    for doc_id, text in rows:
        duplicate_starts = [
            start
            for start, ngram in enumerate(get_ngrams(text))
            if doc_id is not None and min_id_by_ngram[ngram] < doc_id
        ]
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        remaining_words = tuple(
            word
            for position, word in enumerate(split_words(text))
            if position not in removed_positions
        )
        result.append(
            (
                doc_id,
                len(split_words(text)),
                len(removed_positions),
                sorted(removed_positions),
                remaining_words,
                text is None,
            )
        )
    return result


@pytest.mark.parametrize(
    ("window", "options"),
    [
        (13, {}),
        (13, {"block_bytes": 20_000, "hot_anchor": 5}),
        (1, {}),
        (6, {"block_bytes": 30_000}),
        (50, {"hot_anchor": 5}),
    ],
)
def test_substring_dedup_matches_brute_force(spark, window, options):
    rng = random.Random(window)
    passage = generate_text(rng, 70)
    long_text = generate_text(rng, 15_000)
    texts = [
        f"{generate_text(rng, rng.randrange(30))}\n{apply_random_edits(rng, passage, rng.randrange(3))} {generate_text(rng, 5)}"
        for _ in range(40)
    ]
    texts += [
        " ".join(passage.split()[5 : 5 + size])
        for size in (window - 1, window, window + 1)
    ]
    texts += [generate_text(rng, 200, vocabulary=2) for _ in range(10)] + [
        "la " * 300,
        "la la\tla " * 40,
        *EDGE_CASE_TEXTS * 2,
    ]
    texts += [
        long_text,
        long_text[40_000:41_000],
        f"{generate_text(rng, 60)} " * 3,
        passage.upper(),
    ]
    rows = list(zip(rng.sample(range(-50, 500), len(texts)), texts))
    rows += [rows[0], rows[0], (rows[1][0], texts[2]), (None, passage), (None, None)]

    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows), "block", "copies", "column_0", "Removed"
    )
    result_df = drop_repeated_passages(docs_df, window, **options)
    assert result_df.columns == [
        name for name in docs_df.columns if name != "Removed"
    ] + ["n_words", "n_removed", "removed"]
    actual = [
        (
            row.doc_id,
            row.n_words,
            row.n_removed,
            [start + offset for start, size in row.removed for offset in range(size)],
        )
        + (split_words(row.text), row.text is None)
        for row in result_df.collect()
    ]
    assert sort_rows(actual) == sort_rows(reference_substring_dedup(rows, window))


def test_preserves_whitespace_around_removed_passages(spark):
    rows = [(1, " a  b\nc "), (2, "Start\n\na b c\tend é\n"), (3, "a b c")]
    result_df = drop_repeated_passages(make_documents_df(spark, rows), 3).select(
        "doc_id", "text"
    )
    assert sort_rows(result_df) == [rows[0], (2, "Start\n\n\tend é\n"), (3, "")]


def test_documents_are_shuffled_once(spark, small_dir):
    result_df = drop_repeated_passages(
        spark.read.parquet(f"{small_dir}/documents.parquet")
    )
    result_df.collect()
    assert (
        get_physical_plan(result_df)
        .partition("Initial Plan")[0]
        .count("ReusedExchange")
        == 2
    )
