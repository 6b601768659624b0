"""Report type detection and cell validation for sheets.

The input has one row per spreadsheet row, so a sheet of any size is distributed across tasks: only
its header is aggregated and then joined back to the rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtide.functions.cells import has_value, has_value_of_type, is_filled
from railtide.ingest.reports import (
    ROW_LOCATION_COLUMNS,
    REPORTS,
    SHEET_KEY,
    Report,
    case_by_report,
)
from railtide.operators.aggregates import aggregate
from railtide.operators.joins import join_summary

MAX_HEADER_ROW = 50


def _fields(report: Report) -> str:
    """Return a report's field definitions as a SQL array literal."""
    structs = (
        f"struct('{f.name}' AS name, '{f.type}' AS type, {f.mandatory} AS mandatory)"
        for f in report.fields
    )
    return f"array({', '.join(structs)})"


def _has_mandatory_values(report: Report) -> str:
    return " AND ".join(
        has_value(f"get(cells, get(positions, {index}))", field.type)
        for index, field in enumerate(report.fields)
        if field.mandatory
    )


def find_headers(rows: DataFrame) -> DataFrame:
    """Return the report type, header row number and heading positions of each sheet with a header.

    The header is the first row up to ``MAX_HEADER_ROW`` whose non-empty cells equal a report's headings.
    """
    report_cases = (
        f"WHEN headings = array{tuple(field.heading for field in report.fields)} THEN '{report.name}'"
        for report in REPORTS
    )
    is_non_empty = is_filled("cell")
    return (
        rows.filter(F.col("row_no") <= MAX_HEADER_ROW)
        .withColumn("headings", F.expr(f"filter(cells, cell -> {is_non_empty})"))
        .withColumn("report", F.expr(f"CASE {' '.join(report_cases)} END"))
        .filter("report IS NOT NULL")
        .withColumn(
            "positions",
            F.expr(f"transform(cells, (cell, i) -> IF({is_non_empty}, i, NULL))"),
        )
        .groupBy(*SHEET_KEY)
        .agg(F.min(F.struct("row_no", "report", "positions")).alias("header"))
        .selectExpr(
            *SHEET_KEY,
            "header.report",
            "header.row_no AS header_row",
            "array_compact(header.positions) AS positions",
        )
    )


def read_sheets(rows: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Annotate each row with its sheet's ``report`` and ``header_row``, and an ``in_body`` flag.

    ``cells`` is aligned to the report's column order, dropping unnamed columns. A body row is
    ``accepted`` if all mandatory columns have a parseable value. ``headers`` are detected if omitted.
    """
    return join_summary(
        rows, find_headers(rows) if headers is None else headers, SHEET_KEY, "left"
    ).selectExpr(
        *ROW_LOCATION_COLUMNS,
        "report",
        "header_row",
        "row_no > header_row AS in_body",
        f"row_no > header_row AND {case_by_report(_has_mandatory_values)} AS accepted",
        "transform(positions, position -> get(cells, position)) AS cells",
    )


def build_report_table(rows: DataFrame, report: Report) -> DataFrame:
    """Return the accepted rows from all sheets of a report, with source location and typed columns."""
    accepted = read_sheets(rows).filter(
        F.col("accepted") & (F.col("report") == report.name)
    )
    return accepted.selectExpr(*ROW_LOCATION_COLUMNS, *report.values())


def summarise_sheets(rows: DataFrame) -> DataFrame:
    """Return each sheet's report type and header row, with row, cell and character counts for its body."""
    non_empty_cells = F.expr(
        f"IF(in_body, filter(cells, cell -> {is_filled('cell')}), array())"
    )
    return aggregate(
        read_sheets(rows).withColumn("filled", non_empty_cells),
        [*SHEET_KEY, "report", "header_row"],
        {
            "body_rows": "count_if(in_body)",
            "accepted_rows": "count_if(accepted)",
            "filled_cells": "sum(size(filled))",
            "characters": "sum(length(concat_ws('', filled)))",
        },
    )


def get_rejected_rows(rows: DataFrame) -> DataFrame:
    """Return the body rows with a missing or unparseable mandatory value."""
    return read_sheets(rows).filter("in_body AND NOT accepted")


def list_invalid_columns(rejected: DataFrame) -> DataFrame:
    """List each rejected row's empty and unparseable mandatory columns."""

    def list_mandatory_columns(condition: str) -> str:
        return f"array_join(filter({case_by_report(_fields)}, (field, i) -> field.mandatory AND {condition}).name, ',')"

    is_non_empty = is_filled("cells[i]")
    is_valid = has_value_of_type("cells[i]", "field.type")
    return rejected.selectExpr(
        *ROW_LOCATION_COLUMNS,
        "report",
        f"{list_mandatory_columns(f'NOT {is_non_empty}')} AS empty_columns",
        f"{list_mandatory_columns(f'{is_non_empty} AND NOT {is_valid}')} AS unreadable_columns",
    )


def count_column_errors(rows: DataFrame) -> DataFrame:
    """Count the empty, unparseable and valid body cells per drop, report and column."""
    field = f"({case_by_report(_fields)})[slot]"
    cells = (
        read_sheets(rows)
        .filter("in_body")
        .select(
            "drop_date", "report", F.posexplode_outer("cells").alias("slot", "cell")
        )
        .withColumn("type", F.expr(f"{field}.type"))
        .withColumns(
            {
                "filled": F.expr(is_filled("cell")),
                "good": F.expr(has_value_of_type("cell", "type")),
            }
        )
    )
    return aggregate(
        cells,
        ["drop_date", "report", "slot"],
        {
            "column_name": f"{field}.name",
            "mandatory": f"{field}.mandatory",
            "empty_cells": "count_if(NOT filled)",
            "unreadable_cells": "count_if(filled AND NOT good)",
            "good_cells": "count_if(good)",
        },
    ).drop("slot")
