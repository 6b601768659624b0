"""Load job that ingests raw report rows into the warehouse tables."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtide.ingest import staging
from railtide.ingest.cleaning import clean_rows, with_first_purchase
from railtide.ingest.reports import (
    BOOKINGS,
    OCCUPANCY,
    ROW_LOCATION_COLUMNS,
    REPORTS,
    SHEET_KEY,
    TRAIN_LIST,
    Report,
)
from railtide.ingest.side_files import write_export, write_set_aside, write_side_file
from railtide.ingest.warehouse import Warehouse, compute_content_hashes
from railtide.operators.dates import filter_date_range, find_date_streaks
from railtide.operators.joins import join_summary
from railtide.session import map_concurrently, run_concurrently
from railtide.sources.workspace import materialize, scratch_copy

log = logging.getLogger(__name__)

MAX_LOGGED_SHEETS = 20


class LoadError(RuntimeError):
    """Raised when some reports fail to load. The others are stored, and the load is safe to retry."""


def load_reports(
    rows: DataFrame,
    timetable: DataFrame,
    warehouse: Warehouse,
    reports: Sequence[Report] = REPORTS,
) -> DataFrame:
    """Load complete drops into the warehouse and return the outcome of each report sheet.

    Drops are applied in date order and overwrite whole days. This is equivalent to taking each day's
    rows from the latest drop that covers it, so each table is written once for any number of drops.
    """
    spark = warehouse.spark
    with staging.staged_rows(rows, timetable, reports) as staged:
        success_flags, sheet_outcomes, *_ = run_concurrently(
            spark,
            lambda: map_concurrently(
                spark, partial(_try_store_report, staged, timetable, warehouse), reports
            ),
            lambda: materialize(
                staging.summarise_sheet_outcomes(staged), "sheet-outcomes"
            ),
            lambda: quarantine(staged, reports, warehouse.side_files),
            lambda: _warn_on_date_gaps(staged),
        )
        failed_reports = [
            report.name
            for report, succeeded in zip(reports, success_flags)
            if not succeeded
        ]
        warehouse.record_loads(
            staging.count_loaded_rows_by_day(staged).filter(
                ~F.col("report").isin(failed_reports)
            )
        )
    if failed_reports:
        raise LoadError(f"Not loaded: {', '.join(failed_reports)}")
    return sheet_outcomes


def load_new_files(rows: DataFrame, timetable: DataFrame, warehouse: Warehouse) -> None:
    """Incrementally load and archive the files in ``rows`` that are new or differ from the ledger.

    Each such file fully replaces the file of the same name in its drop. That drop and all later ones
    are reloaded in full, reading unchanged files from the archive; earlier drops are untouched. The
    ledger is written last, so an interrupted run can be retried. If nothing changed, nothing is written.
    """
    with scratch_copy(_find_changed_sheets(rows, warehouse)) as changed:
        start_date = changed.agg(F.min("drop_date")).first()[0]
        has_history = warehouse.ledger.versions.exist()
        if start_date is None and has_history:
            return
        changed_rows = join_summary(
            filter_date_range(rows, "drop_date", start_date), changed, SHEET_KEY
        )
        rows_to_load, sheets = (
            changed_rows.select(*ROW_LOCATION_COLUMNS, "cells"),
            changed,
        )
        if has_history:
            unchanged = filter_date_range(
                warehouse.ledger.read(), "drop_date", start_date
            ).join(changed, SHEET_KEY, "left_anti")
            rows_to_load = rows_to_load.union(
                filter_date_range(
                    warehouse.archived_rows(unchanged), "drop_date", start_date
                )
            )
            sheets = changed.union(unchanged.select(changed.columns))
        outcomes, _ = run_concurrently(
            warehouse.spark,
            lambda: load_reports(rows_to_load, timetable, warehouse),
            lambda: warehouse.archive.upsert(changed_rows),
        )
        warehouse.ledger.upsert(sheets.join(outcomes, SHEET_KEY, "left"))


def _find_changed_sheets(rows: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return new and changed sheets with their hash, and sheets removed from a file with a null hash."""
    incoming = compute_content_hashes(rows)
    if not warehouse.ledger.versions.exist():
        return incoming
    existing = warehouse.ledger.read().join(
        incoming.select("drop_date", "file_name"),
        ["drop_date", "file_name"],
        "left_semi",
    )
    joined = incoming.join(
        existing.selectExpr(*SHEET_KEY, "content_hash AS known_hash"), SHEET_KEY, "full"
    )
    return joined.filter("content_hash IS DISTINCT FROM known_hash").drop("known_hash")


def _try_store_report(
    staged: DataFrame, timetable: DataFrame, warehouse: Warehouse, report: Report
) -> bool:
    loaded = _filter_loaded_rows(staged, report)
    try:
        export_rows = clean_rows(loaded, report, timetable)
        if report is TRAIN_LIST:
            export_rows = with_first_purchase(
                export_rows, _known_operations(staged, warehouse)
            )
        run_concurrently(
            warehouse.spark,
            lambda: write_export(export_rows, report, warehouse.side_files),
            lambda: warehouse.replace_days(
                report, build_replacement_rows(loaded, report, timetable, warehouse)
            ),
        )
    except Exception:
        log.exception("Skipping %s, which could not be stored", report.name)
        return False
    return True


def _filter_loaded_rows(staged: DataFrame, report: Report) -> DataFrame:
    return staging.filter_by_outcome(staged, staging.LOADED).filter(
        F.col("report") == report.name
    )


def _known_operations(staged: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return the ticket number and timestamp of all stored and incoming booking operations."""
    columns = ["ticket_number", "operation_date_time"]
    bookings_table = warehouse.table(BOOKINGS)
    incoming = _filter_loaded_rows(staged, BOOKINGS).selectExpr(
        *(f"{BOOKINGS.value(name)} AS {name}" for name in columns)
    )
    return (
        incoming.union(bookings_table.read().select(*columns))
        if bookings_table.versions.exist()
        else incoming
    )


def build_replacement_rows(
    loaded: DataFrame, report: Report, timetable: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Build the new contents of the days covered by a report's loaded rows, from one or more drops."""
    if report is OCCUPANCY:
        # History table: each drop appends a snapshot, overwriting only a snapshot of the same date.
        snapshot_keys = loaded.selectExpr(
            "day AS od_date", "drop_date AS data_date"
        ).distinct()
        existing = warehouse.table(report).read(
            {row.od_date for row in snapshot_keys.collect()}
        )
        retained = existing.join(snapshot_keys, snapshot_keys.columns, "left_anti")
        return retained.unionByName(
            clean_rows(loaded, report, timetable).select(*retained.columns)
        )
    # One row per day, so this is always small enough to broadcast.
    latest_drops = loaded.groupBy("day").agg(F.max("drop_date").alias("drop_date"))
    return clean_rows(
        loaded.join(F.broadcast(latest_drops), latest_drops.columns, "left_semi"),
        report,
        timetable,
    )


def quarantine(staged: DataFrame, reports: Sequence[Report], folder: str) -> None:
    """Write rejected, blocked and duplicate rows to side files, and warn about fully failed sheets."""
    quarantined = staging.filter_by_outcome(
        staged, staging.REJECTED, staging.BLOCKED, staging.DUPLICATE
    )
    run_concurrently(
        staged.sparkSession,
        partial(_report_failed_sheets, staged, folder),
        *(partial(write_set_aside, quarantined, report, folder) for report in reports),
    )


def _report_failed_sheets(staged: DataFrame, folder: str) -> None:
    failed_sheets = (
        staging.summarise_sheet_outcomes(staged)
        .filter("failed")
        .drop("failed", "loaded_days")
    )
    sheets_to_log = failed_sheets.take(MAX_LOGGED_SHEETS)
    for sheet in sheets_to_log:
        reason = (
            "a train has no departure time"
            if sheet.blocked_rows
            else "no row is acceptable"
        )
        log.warning(
            "Skipping sheet %s of %s, dropped %s: %s",
            sheet.sheet_no,
            sheet.file_name,
            sheet.drop_date,
            reason,
        )
    if sheets_to_log:
        output_path = write_side_file(failed_sheets, f"{folder}/failed_sheets")
        log.warning("All skipped sheets are listed in %s", output_path)


def _warn_on_date_gaps(staged: DataFrame) -> None:
    # Trains run every day, but a day without booking operations does not imply a missing file.
    daily_counts = staging.count_loaded_rows_by_day(staged).filter(
        F.col("report") != BOOKINGS.name
    )
    ranges_expr = F.sort_array(
        F.collect_list(F.concat_ws(" to ", "date_from", "date_to"))
    )
    streaks_with_gaps = find_date_streaks(daily_counts, ["drop_date", "report"]).filter(
        "has_gaps"
    )
    for drop_date, report, date_ranges in (
        streaks_with_gaps.groupBy("drop_date", "report").agg(ranges_expr).collect()
    ):
        log.warning(
            "The days of %s dropped %s are not consecutive; a file may be missing: %s",
            report,
            drop_date,
            ", ".join(date_ranges),
        )
