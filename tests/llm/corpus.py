"""Helpers for building small test corpora. All texts are synthetic."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Two  WORDS",
    "12 345 !?",
    "nul\0inside and\x1fseparators\x85here",
    "no-break space    \nand　 wide  \n\n spaces ",
    "ÀÉÎ İstanbul ΟΔΟΣ ß é ǅ",
    "列车 准点 🚄🚄 قطار",
    "x" * 3000,
]


def generate_text(rng: random.Random, num_words: int, vocabulary: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.random()}"
    return " ".join(words)


def make_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` tuples, coalesced to two partitions."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    ).coalesce(2)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with an operator's column names, plus one whose name needs quoting."""
    return df.withColumns({name: F.lit("extra") for name in (*names, "odd.name `x`")})


def sort_rows(rows) -> list[tuple]:
    """Return rows as tuples, sorted by ``repr`` for a null-safe ordering."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )


def token_ids(packed: bytes) -> list[int]:
    return np.frombuffer(packed, "<u4").tolist()


def find_connected_components(edges: list[tuple[int, int]]) -> dict[int, int]:
    """Map each node in ``edges`` to its component by propagating the minimum label until convergence."""
    labels = {node: node for edge in edges for node in edge}
    while unconverged_edges := [
        edge for edge in edges if labels[edge[0]] != labels[edge[1]]
    ]:
        for left, right in unconverged_edges:
            labels[left] = labels[right] = min(labels[left], labels[right])
    return labels
