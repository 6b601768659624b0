import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from railtide.llm.chunks import resolve_tokenizer_path
from railtide.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    pack_best_fit,
    plan_runs,
)
from railtide.llm.queries import BYTE_TOKENIZER, packed_pieces
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sort_rows,
    make_documents_df,
    generate_text,
    token_ids,
    with_conflicting_columns,
)

PIECES_SCHEMA = "doc_id long, piece int, length long"


def reference_best_fit_decreasing(lengths: list[int], capacity: int) -> list[int]:
    """Return the sorted sequence fill levels from standard best-fit decreasing bin packing."""
    fill_levels = []
    for length in sorted(lengths, reverse=True):
        best_fit = max(
            (used for used in fill_levels if used + length <= capacity), default=0
        )
        if best_fit:
            fill_levels.remove(best_fit)
        fill_levels.append(best_fit + length)
    return sorted(fill_levels)


def get_fill_levels(packed_rows: list) -> list[int]:
    """Return the sorted sequence fill levels, asserting that pieces and sequence IDs are contiguous."""
    fill_levels = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == fill_levels[row.sequence_id]
        fill_levels[row.sequence_id] += row.length
    assert sorted(fill_levels) == list(range(len(fill_levels)))
    return sorted(fill_levels.values())


def split_into_pieces(rows: list[tuple], capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_TOKENIZER))
    pieces = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for piece, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(end - capacity, 0)
            pieces.append((doc_id, piece, start, end - start, ids[start:end]))
    return pieces


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.integers(1, 33).flatmap(
        lambda size: st.tuples(
            st.lists(st.integers(1, size), max_size=90), st.just(size)
        )
    )
)
def test_planned_runs_match_reference_best_fit_decreasing(case):
    lengths, capacity = case
    fill_levels = defaultdict(int)
    for run in plan_runs(Counter(lengths), capacity):
        for piece in range(run.end_piece - run.first_piece):
            fill_levels[run.first_sequence + piece // run.per_sequence] += run.length
    assert sorted(fill_levels.values()) == reference_best_fit_decreasing(
        lengths, capacity
    )


def test_plan_size_is_bounded_for_a_trillion_pieces():
    rng = random.Random(1)
    assert (
        len(
            list(
                plan_runs(
                    {length: rng.randrange(2 * 10**9) for length in range(1, 1025)},
                    1024,
                )
            )
        )
        < 10_000
    )


def test_packing_is_independent_of_partitioning_with_skew_and_edge_case_keys(spark):
    rng = random.Random(1)
    rows = [(doc_id, 0, rng.choice([7, rng.randint(1, 50)])) for doc_id in range(600)]
    rows += [rows[0], rows[0], (None, None, 3)]
    pieces_df = with_conflicting_columns(
        spark.createDataFrame(rows, PIECES_SCHEMA),
        "row",
        "salt",
        "groups",
        "count",
        "OFFSET",
    )
    packed_rows = pack_best_fit(pieces_df, 50).collect()
    assert sort_rows(row[:3] for row in packed_rows) == sort_rows(rows)
    assert get_fill_levels(packed_rows) == reference_best_fit_decreasing(
        [length for *_, length in rows], 50
    )
    assert sort_rows(pack_best_fit(pieces_df.repartition(3), 50)) == sort_rows(
        packed_rows
    )


def test_rejects_invalid_piece_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        pack_best_fit(
            spark.createDataFrame(
                [(1, 0, 51), (2, 0, None), (3, 0, 0), (4, 0, 50)], PIECES_SCHEMA
            ),
            50,
        )


def test_sequences_preserve_all_tokens_of_edge_case_documents(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a<|endoftext|> b",
        *(" a" * size for size in (15, 16, 31)),
        generate_text(random.Random(1), 3000),
    ]
    rows = [*enumerate(texts), (3, "one"), (None, "no id")]
    pieces_df = tokenize_and_split(
        with_conflicting_columns(make_documents_df(spark, rows), "pieces", "ids"),
        resolve_tokenizer_path(BYTE_TOKENIZER),
        16,
    )
    packed_df = pack_best_fit(pieces_df, 16)
    sequences = {
        row.sequence_id: token_ids(row.ids)
        for row in assemble_sequences(packed_df).collect()
    }
    actual = [
        (*row[:4], sequences[row.sequence_id][row.offset : row.offset + row.length])
        for row in packed_df.collect()
    ]
    assert sort_rows(actual) == sort_rows(split_into_pieces(rows, 16))


def test_query_checksums_match_reference_tokenizer(spark, small_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in pq.read_table(f"{small_dir}/documents.parquet").to_pylist()
    ]
    expected = [
        (*piece, zlib.crc32(np.array(ids, "<u4")))
        for *piece, ids in split_into_pieces(rows, 1024)
    ]
    packed_rows = packed_pieces(spark, small_dir).collect()
    assert sort_rows(row[:5] for row in packed_rows) == sort_rows(expected)
    assert get_fill_levels(packed_rows) == reference_best_fit_decreasing(
        [row.length for row in packed_rows], 1024
    )
