"""Helpers for comparing results with DuckDB and with plain NumPy."""

import math
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from railtide.ingest.reports import REPORTS
from railtide.ingest.warehouse import Warehouse
from railtide.plans import sql
from railtide.sources.schemas import CORRIDOR, TABLES, TRAIN_DATE


def connect_duckdb(folder) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in the folder."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def _rows(result) -> tuple[list[str], list[tuple]]:
    table = result.toArrow() if isinstance(result, DataFrame) else pa.table(result)
    rows = list(zip(*(column.to_pylist() for column in table.columns)))
    indices_floats_last = sorted(
        range(table.num_columns),
        key=lambda i: pa.types.is_floating(table.field(i).type),
    )

    def sort_key(row: tuple) -> list:
        values = (row[i] for i in indices_floats_last)
        return [
            (value is not None, repr(value) if isinstance(value, list) else value)
            for value in values
        ]

    return table.column_names, sorted(rows, key=sort_key)


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=2e-9) or repr(
            left
        ) == repr(right)
    return left == right


def assert_same_rows(actual, expected) -> None:
    """Assert that Spark or DuckDB results are equal, ignoring row order and floating-point rounding."""
    (actual_columns, actual_rows), (expected_columns, expected_rows) = _rows(
        actual
    ), _rows(expected)
    assert actual_columns == expected_columns
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, not {len(expected_rows)}"
    for left, right in zip(actual_rows, expected_rows):
        mismatches = {
            name: (a, b)
            for name, a, b in zip(actual_columns, left, right)
            if not _values_equal(a, b)
        }
        assert not mismatches, f"{mismatches} in the row that starts {left[:5]}"


def group_by_corridor(
    result: DataFrame | pd.DataFrame, *sort_columns: str
) -> dict[str, pd.DataFrame]:
    """Group rows by corridor and sort each group by the given columns, or by date by default."""
    pdf = result.toArrow().to_pandas() if isinstance(result, DataFrame) else result
    return {
        corridor: series.sort_values(
            list(sort_columns or [TRAIN_DATE]), ignore_index=True
        )
        for corridor, series in pdf.groupby(CORRIDOR)
    }


def load_observed_series(folder, min_rows: int = 0) -> dict[str, pd.DataFrame]:
    """Load days with non-null passenger counts for each corridor with at least `min_rows` such days."""
    return _load_series(folder, "passengers IS NOT NULL", min_rows)


def load_complete_series(folder, min_rows: int = 0) -> dict[str, pd.DataFrame]:
    """Load days with positive demand, services and prices for each corridor with at least `min_rows` such days."""
    positive_condition = (
        "COLUMNS('^(passengers|number_of_services|revenue.*|price_mix_ratio)$') > 0"
    )
    return _load_series(
        folder, f"{positive_condition} AND isfinite(price_mix_ratio)", min_rows
    )


def _load_series(folder, condition: str, min_rows: int) -> dict[str, pd.DataFrame]:
    daily_demand = connect_duckdb(folder).sql(
        "SELECT * REPLACE (passengers::DOUBLE AS passengers),"
        " (revenue * 100)::DOUBLE / (revenue_without_promotion * 100)::DOUBLE AS price_ratio"
        f" FROM daily_demand WHERE {condition}"
    )
    return {
        corridor: series
        for corridor, series in group_by_corridor(daily_demand.df()).items()
        if len(series) >= min_rows
    }


def get_train_size(series: pd.DataFrame) -> int:
    return len(series) * 4 // 5


def assert_close(actual, expected, tolerance: float = 1e-8) -> None:
    """Assert equality within a tolerance scaled by the largest expected magnitude (at least 1); nulls must match."""
    actual = np.asarray(actual, float)
    expected = np.asarray(expected, float)
    scale = np.nanmax(np.abs(expected), initial=1.0)
    np.testing.assert_allclose(actual, expected, rtol=0, atol=tolerance * scale)


def r2(actual, predicted) -> float:
    return (
        1 - np.mean((actual - predicted) ** 2) / np.var(actual)
        if np.ptp(actual)
        else np.nan
    )


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def run_sql_step(
    folder, name: str, query: str | None = None, **table_overrides: pa.Table
) -> pa.Table:
    """Run a shared SQL step (CTE), or a query against it, in DuckDB and return the result."""
    connection = connect_duckdb(folder)
    for table_name, table in table_overrides.items():
        connection.register(table_name, table.select(list(TABLES[table_name])))
    return connection.sql(
        sql.prepend_ctes(f"-- uses: {name}\n{query or f'FROM {name}'}")
    ).to_arrow_table()


def assert_loaded(warehouse: Warehouse, folder, reports=REPORTS) -> None:
    """Assert that the warehouse tables match the reference SQL load of the folder's source files in all columns."""
    for report in reports:
        stored_df = warehouse.table(report).read()
        assert_same_rows(
            stored_df,
            run_sql_step(folder, f"loaded_{report.table}").select(stored_df.columns),
        )
