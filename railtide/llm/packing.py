"""Pack documents into token sequences using best-fit decreasing bin packing.

Best-fit decreasing depends only on piece lengths, and the sequence capacity bounds the number of
distinct lengths. It therefore runs once over the corpus's length histogram, batching equal-length
pieces and equally filled sequences into runs. Spark numbers the pieces of each length and looks up
their positions. The result matches a single global pass, with no space wasted at partition boundaries.
"""

import math
from collections.abc import Callable, Iterator, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railtide.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    ranges,
)
from railtide.llm.batches import Columns, add_columns, columns_except
from railtide.llm.chunks import (
    CHUNK_SLICE_BYTES,
    ID_TYPE,
    ChunkCache,
    load_tokenizer,
    cache_per_worker,
    read_definition,
)
from railtide.sources.workspace import materialize

SEQUENCE_LENGTH = 1024
EOS_TOKEN_ID = 2


class PackingRun(NamedTuple):
    """Equal-length pieces in ``[first_piece, end_piece)``, packed identically into consecutive sequences."""

    length: int
    first_piece: int
    end_piece: int
    per_sequence: int
    first_sequence: int
    first_offset: int


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_LENGTH,
    end_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize each full ``text``, append ``end_id``, and split it into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids`` (little-endian 32-bit
    integers). Only a document's first piece can be shorter than the capacity. Null and empty texts
    produce only ``end_id``. Rows with null or duplicate IDs are processed too; other columns are not read.
    """
    splitter_factory = partial(_make_splitter, capacity=capacity, end_id=end_id)
    get_splitter = cache_per_worker(
        docs.sparkSession, read_definition(tokenizer_path), splitter_factory
    )
    schema = "pieces array<struct<piece: int, start: long, length: long, ids: binary>>"
    with_pieces = add_columns(
        docs.select("doc_id", "text"),
        get_splitter,
        schema,
        slice_bytes=CHUNK_SLICE_BYTES,
    )
    return with_pieces.select("doc_id", F.inline("pieces"))


def pack_best_fit(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence, both zero-based with no gaps.

    Requires ``doc_id``, ``piece`` and a ``length`` between 1 and ``capacity``. Equal-length pieces are
    ordered deterministically by their keys, regardless of partitioning. The ``n`` pieces of each length
    are numbered in ``sqrt(n)`` salted groups to reduce skew. Duplicate rows and rows with null keys each
    get their own position. Other columns are preserved unless an added column has the same name.
    """
    spark = pieces.sparkSession
    pieces = materialize(
        pieces.select(columns_except(pieces, "sequence_id", "offset")), "pieces"
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}"
        )

    def create_broadcast_table(rows: list[tuple], names: tuple[str, ...]) -> DataFrame:
        columns = np.array(rows, np.int64).reshape(-1, len(names)).T
        return F.broadcast(spark.createDataFrame(pa.table(list(columns), list(names))))

    # Safe to broadcast: the capacity alone bounds the size of both tables (see ``plan_runs``).
    groups = create_broadcast_table(
        [(length, math.isqrt(count)) for length, count in histogram.items()],
        ("length", "groups"),
    )
    runs = create_broadcast_table(
        list(plan_runs(histogram, capacity)), PackingRun._fields
    )

    rows = pieces.select("length", F.struct("*").alias("row")).join(groups, "length")
    salted = rows.withColumn(
        "salt", F.pmod(F.xxhash64("row.doc_id", "row.piece"), "groups")
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("salt")
    ) - F.col("count")
    group_offsets = (
        salted.groupBy("length", "salt")
        .count()
        .select("length", "salt", preceding_count.alias("ahead"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("length", "salt").orderBy("row.doc_id", "row.piece")
    )
    numbered = salted.join(group_offsets, ["length", "salt"]).withColumn(
        "number", F.col("ahead") + row_number - 1
    )
    return (
        numbered.join(runs, "length")
        .filter("number >= first_piece AND number < end_piece")
        .selectExpr(
            "row.*",
            "first_sequence + (number - first_piece) div per_sequence AS sequence_id",
            "first_offset + (number - first_piece) % per_sequence * length AS offset",
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids`` and its pieces' ``doc_ids`` and ``lengths`` in offset order."""
    pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.length AS lengths",
        )
    )


class OpenSequences:
    """Ranges of sequence IDs, indexed by remaining capacity in a max segment tree."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.most_free = [0] * (2 * self.leaves)
        self.ranges: dict[int, list[range]] = {}

    def add(self, free_space: int, sequences: range) -> None:
        if free_space and sequences:
            self.ranges.setdefault(free_space, []).append(sequences)
            self._refresh(free_space)

    def take_tightest(self, length: int) -> tuple[int, range] | None:
        """Pop a range with the least remaining capacity that fits ``length``, in O(log capacity)."""
        if self.most_free[1] < length:
            return None
        node = 1
        while node < self.leaves:
            node = 2 * node + (self.most_free[2 * node] < length)
        free_space = node - self.leaves
        sequences = self.ranges[free_space].pop()
        self._refresh(free_space)
        return free_space, sequences

    def _refresh(self, free_space: int) -> None:
        node = self.leaves + free_space
        self.most_free[node] = free_space if self.ranges[free_space] else 0
        while node := node // 2:
            self.most_free[node] = max(
                self.most_free[2 * node], self.most_free[2 * node + 1]
            )


def plan_runs(histogram: Mapping[int, int], capacity: int) -> Iterator[PackingRun]:
    """Yield the best-fit decreasing packing runs for ``histogram[length]`` pieces of each length.

    The best-fit sequence remains the best fit while it has room for the current length, so it takes as
    many pieces as fit. Each length creates at most two new sequence ranges, and a sequence holds fewer
    than ``sqrt(2 * capacity)`` distinct lengths, so the number of runs does not grow with the corpus.
    """
    open_sequences = OpenSequences(capacity)
    next_sequence_id = 0
    for length, count in sorted(histogram.items(), reverse=True):
        n_packed = 0
        while n_remaining := count - n_packed:
            best_fit = open_sequences.take_tightest(length)
            free_space, sequences = best_fit or (
                capacity,
                range(next_sequence_id, next_sequence_id + n_remaining),
            )
            per_sequence = min(free_space // length, n_remaining)
            used_sequences = sequences[: n_remaining // per_sequence]
            yield PackingRun(
                length,
                n_packed,
                n_packed + per_sequence * len(used_sequences),
                per_sequence,
                used_sequences.start,
                capacity - free_space,
            )
            n_packed += per_sequence * len(used_sequences)
            open_sequences.add(free_space - per_sequence * length, used_sequences)
            if best_fit:
                open_sequences.add(free_space, sequences[len(used_sequences) :])
            else:
                next_sequence_id = used_sequences.stop


def _make_splitter(
    definition: str, capacity: int, end_id: int
) -> Callable[[pa.Array], Columns]:
    tokenizer = load_tokenizer(definition)

    def encode_chunks(chunks: list[str]) -> pa.BinaryArray:
        encoding = tokenizer.encode(
            chunks, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(chunks) + 1))
        return to_binary_array(
            np.array(encoding.ids, ID_TYPE), offsets * ID_TYPE.itemsize
        )

    cache = ChunkCache(encode_chunks)

    def split_texts(texts: pa.Array) -> Columns:
        ids, offsets = cache.encode(texts)
        ids = np.insert(ids, offsets[1:], end_id)
        token_counts = np.diff(offsets) + 1
        piece_counts = -(-token_counts // capacity)
        piece_idx = ranges(0, piece_counts)
        ends = (
            np.repeat((token_counts - 1) % capacity + 1, piece_counts)
            + piece_idx * capacity
        )
        lengths = np.minimum(ends, capacity)
        serialized_ids = to_binary_array(
            ids, lengths_to_offsets(lengths) * ID_TYPE.itemsize
        )
        fields = piece_idx.astype(np.int32), ends - lengths, lengths, serialized_ids
        return {
            "pieces": to_list_array(
                pa.StructArray.from_arrays(fields, ["piece", "start", "length", "ids"]),
                piece_counts,
            )
        }

    return split_texts
