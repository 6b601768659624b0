"""Helpers for applying NumPy functions to a column in slices of bounded size."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from railtide.llm.arrays import mark_run_starts, lengths_to_offsets

SLICE_BYTES = 2**20

Columns = dict[str, np.ndarray | pa.Array]


def iter_slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Split a string or binary column on row boundaries. A slice exceeds ``slice_bytes`` by at most one row."""
    offsets = lengths_to_offsets(pc.binary_length(column).fill_null(0).to_numpy())
    starts = np.flatnonzero(mark_run_starts(offsets[:-1] // slice_bytes))
    for start, end in zip(starts, [*starts[1:], len(column)]):
        yield column[start:end]


def release_memory() -> None:
    """Release unused Arrow memory to the OS. Workers are reused and would otherwise hold it across jobs."""
    pa.default_memory_pool().release_unused()


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, escaping any special characters."""
    return F.col("`" + name.replace("`", "``") + "`")


def columns_except(df: DataFrame, *excluded_names: str) -> list[Column]:
    """Return the columns whose lower-cased names are not in ``excluded_names``."""
    return [
        quoted_col(name) for name in df.columns if name.lower() not in excluded_names
    ]


def add_columns(
    df: DataFrame,
    make_transform: Callable[[], Callable[[pa.Array], Columns]],
    schema: str,
    input_column: str = "text",
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` using an Arrow UDF, replacing any with the same name.

    Each task calls ``make_transform`` once and applies the returned function to every slice of
    ``input_column``. No other column leaves the JVM.
    """
    output_schema = StructType.fromDDL(schema)
    arrow_schema = pa.schema(to_arrow_type(output_schema))

    @F.arrow_udf(output_schema)
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = make_transform()
        for batch in batches:
            for batch_slice in iter_slices(batch, slice_bytes):
                yield pa.record_batch(
                    transform(batch_slice), arrow_schema
                ).to_struct_array()
            release_memory()

    # Wrapping the UDF in a generator stops Spark from copying it into a downstream filter and running it twice.
    return df.select(
        *columns_except(df, *output_schema.names),
        F.inline(F.array(compute(input_column))),
    )


def apply_preserving_columns(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply an operator to ``doc_id`` and ``text``, returning exactly the original columns of ``docs``.

    Other columns are temporarily renamed so that columns added by the operator cannot overwrite them.
    """
    placeholder_names = make_placeholder_names(docs)
    return (
        operator(docs.toDF(*placeholder_names))
        .select(*placeholder_names)
        .toDF(*docs.columns)
    )


def make_placeholder_names(docs: DataFrame) -> list[str]:
    """Return positional column names that avoid collisions, leaving ``doc_id`` and ``text`` unchanged."""
    return [
        name if name in ("doc_id", "text") else f"column_{index}"
        for index, name in enumerate(docs.columns)
    ]
