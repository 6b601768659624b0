"""Staging step that assigns a load outcome to each input row, for all drops and reports in one pass."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtide.functions.trains import train_hour
from railtide.ingest.reports import (
    ROW_LOCATION_COLUMNS,
    REPORTS,
    SHEET_KEY,
    SOURCE_ORDER,
    TRAIN_LIST,
    Report,
    case_by_report,
)
from railtide.ingest.sheets import find_headers, read_sheets
from railtide.operators.aggregates import aggregate
from railtide.operators.duplicates import deduplicate_keep_last, with_dedup_winner
from railtide.operators.joins import join_summary
from railtide.sources.workspace import materialize, scratch_copy

HEADER = "header"
REJECTED = "rejected"
BLOCKED = "blocked"
DUPLICATE = "duplicate"
LOADED = "loaded"

_DUPLICATE_KEY = ["drop_date", "report", "row_key"]
_PRECEDENCE = [column for report in REPORTS for column in report.precedence]
_ROW_COUNTS = {"body_rows": f"count_if(outcome <> '{HEADER}')"} | {
    f"{outcome}_rows": f"count_if(outcome = '{outcome}')"
    for outcome in (REJECTED, BLOCKED, DUPLICATE, LOADED)
}
_ROW_TOTALS = {name: f"sum({name})" for name in _ROW_COUNTS}


def _to_string_array(values: Sequence[str]) -> str:
    return f"array({', '.join(f'string({value})' for value in values)})"


def _column_for_report(report: Report, column: str) -> str:
    return f"IF(report = '{report.name}', {report.value(column)}, NULL) AS {column}"


def validate_rows(
    rows: DataFrame,
    reports: Sequence[Report] = REPORTS,
    headers: DataFrame | None = None,
) -> DataFrame:
    """Validate the rows of report sheets and parse the columns needed to determine their outcome.

    Header rows are retained so that sheets without a body are still counted. Rows exempt from
    deduplication are keyed by their source location to avoid skew in shuffles.
    """
    location_key = _to_string_array(SOURCE_ORDER)
    dedup_key = case_by_report(
        lambda r: (
            _to_string_array([r.value(name) for name in r.key])
            if r.key
            else location_key
        )
    )
    return (
        read_sheets(rows, headers)
        .filter(F.col("report").isin([report.name for report in reports]))
        .filter("row_no >= header_row")
        .selectExpr(
            *ROW_LOCATION_COLUMNS,
            "report",
            "in_body",
            "accepted",
            "cells",
            f"{case_by_report(lambda r: f'date({r.value(r.day_column)})')} AS day",
            f"IF(accepted, {dedup_key}, {location_key}) AS row_key",
            _column_for_report(TRAIN_LIST, "train_number"),
            *(
                _column_for_report(report, column)
                for report in REPORTS
                for column in report.precedence
            ),
        )
    )


def _trains_per_sheet(validated: DataFrame, timetable: DataFrame) -> DataFrame:
    train_lookup = timetable.select(
        "train_number", F.lit(True).alias("listed"), train_hour().alias("hour")
    )
    return (
        validated.filter(F.col("accepted") & (F.col("report") == TRAIN_LIST.name))
        .groupBy(*SHEET_KEY, "train_number")
        .agg(F.count("*").alias("train_rows"))
        .join(train_lookup, "train_number", "left")
        .fillna({"listed": False})
    )


def find_unknown_trains(validated: DataFrame, timetable: DataFrame) -> DataFrame:
    """Find trains with no departure time in each Train List sheet. Any such train blocks the whole sheet."""
    trains = materialize(_trains_per_sheet(validated, timetable), "sheet-trains")
    sheet_totals = aggregate(trains, SHEET_KEY, {"sheet_rows": "sum(train_rows)"})
    return join_summary(trains.filter("hour IS NULL"), sheet_totals, SHEET_KEY).select(
        *SHEET_KEY, "train_number", "listed", "train_rows", "sheet_rows"
    )


def _assign_outcomes(validated: DataFrame, blocked_sheets: DataFrame) -> DataFrame:
    rows = join_summary(validated, blocked_sheets, SHEET_KEY, "left")
    dedup_candidates = rows.filter("accepted AND blocked IS NULL").filter(
        F.col("report").isin([report.name for report in REPORTS if report.key])
    )
    is_superseded = F.struct(*(f"winner.{name}" for name in SOURCE_ORDER)) != F.struct(
        *SOURCE_ORDER
    )
    outcome = (
        F.when(~F.col("in_body"), HEADER)
        .when(~F.col("accepted"), REJECTED)
        .when(F.col("blocked"), BLOCKED)
        .when(F.col("winner").isNotNull() & is_superseded, DUPLICATE)
        .otherwise(LOADED)
    )
    return (
        with_dedup_winner(
            rows, dedup_candidates, _DUPLICATE_KEY, _PRECEDENCE + SOURCE_ORDER
        )
        .withColumn("outcome", outcome)
        .drop("in_body", "accepted", "blocked")
    )


@contextmanager
def row_outcomes(checked_rows: DataFrame, timetable: DataFrame) -> Iterator[DataFrame]:
    """Yield the validated rows with their ``outcome`` and, for duplicate keys, the ``winner``.

    The rows are materialized while the context is open, because several scans each read a few columns.
    The blocked sheets are also materialized, so Spark knows they are small enough to broadcast.
    """
    with scratch_copy(checked_rows) as validated:
        unknown_trains = _trains_per_sheet(validated, timetable).filter("hour IS NULL")
        with scratch_copy(
            aggregate(unknown_trains, SHEET_KEY, {"blocked": "true"})
        ) as blocked_sheets:
            yield _assign_outcomes(validated, blocked_sheets)


@contextmanager
def staged_rows(
    rows: DataFrame, timetable: DataFrame, reports: Sequence[Report] = REPORTS
) -> Iterator[DataFrame]:
    """Yield the input rows with their outcomes, materialized while the context is open.

    Headers are materialized too, or Spark would shuffle all cells by sheet before choosing a broadcast join.
    """
    with (
        scratch_copy(find_headers(rows)) as headers,
        row_outcomes(validate_rows(rows, reports, headers), timetable) as outcomes,
        scratch_copy(outcomes) as staged,
    ):
        yield staged


def filter_by_outcome(staged: DataFrame, *outcomes: str) -> DataFrame:
    """Return the staged rows with any of the given outcomes."""
    return staged.filter(F.col("outcome").isin(*outcomes))


def drop_duplicates(loaded: DataFrame) -> DataFrame:
    """Deduplicate separately staged rows of a drop, keeping the highest-precedence row per key."""
    return deduplicate_keep_last(loaded, _DUPLICATE_KEY, _PRECEDENCE + SOURCE_ORDER)


def find_rows_sharing_key(lookup_rows: DataFrame, loaded: DataFrame) -> DataFrame:
    """Return the loaded rows that match ``lookup_rows`` on drop, report and key, including self-matches."""
    return join_summary(
        loaded, lookup_rows.select(*_DUPLICATE_KEY), _DUPLICATE_KEY, "left_semi"
    )


def map_duplicates_to_survivors(duplicates: DataFrame) -> DataFrame:
    """Return the source location of each duplicate and of the row retained in its place."""
    return duplicates.selectExpr(
        *ROW_LOCATION_COLUMNS,
        "report",
        *(f"winner.{name} AS kept_{name}" for name in SOURCE_ORDER),
    )


def count_loaded_rows_by_day(staged: DataFrame) -> DataFrame:
    """Count the loaded rows per drop, report and day."""
    loaded = filter_by_outcome(staged, LOADED)
    return aggregate(loaded, ["drop_date", "report", "day"], {"row_count": "count(*)"})


def summarise_sheet_outcomes(staged: DataFrame) -> DataFrame:
    """Count each sheet's rows by outcome and its loaded rows by day.

    A sheet is marked ``failed`` if it is blocked or has no accepted rows.
    """
    daily_counts = aggregate(staged, [*SHEET_KEY, "report", "day"], _ROW_COUNTS)
    loaded_days_expr = "sort_array(collect_list(struct(day, loaded_rows AS row_count)) FILTER (WHERE loaded_rows > 0))"
    sheet_totals = aggregate(
        daily_counts,
        [*SHEET_KEY, "report"],
        _ROW_TOTALS | {"loaded_days": loaded_days_expr},
    )
    return sheet_totals.withColumn("failed", F.expr("duplicate_rows + loaded_rows = 0"))


def summarise_load(sheets: DataFrame) -> DataFrame:
    """Aggregate the output of ``summarise_sheet_outcomes`` by drop and report."""
    group_keys = ["drop_date", "report"]
    sheets = sheets.filter("report IS NOT NULL")
    totals = aggregate(
        sheets,
        group_keys,
        {"sheets": "count(*)", "failed_sheets": "count_if(failed)"} | _ROW_TOTALS,
    )
    day_counts = aggregate(
        sheets.select(*group_keys, F.inline("loaded_days")),
        group_keys,
        {"loaded_days": "count(DISTINCT day)"},
    )
    return totals.join(day_counts, group_keys, "left").fillna({"loaded_days": 0})
