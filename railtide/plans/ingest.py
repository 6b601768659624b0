"""Jobs that validate, clean and load the report drops in ``report_rows``."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railtide.functions.trains import train_key
from railtide.ingest import sheets, staging
from railtide.ingest.cleaning import clean_rows, with_first_purchase
from railtide.ingest.files import read_report_files
from railtide.ingest.inbox import Inbox
from railtide.ingest.loader import load_new_files, load_reports, quarantine
from railtide.ingest.reports import (
    BOOKINGS,
    OCCUPANCY,
    REPORTS,
    SHEET_KEY,
    TRAIN_LIST,
    Report,
)
from railtide.ingest.side_files import write_export, write_set_aside
from railtide.ingest.warehouse import Warehouse
from railtide.operators.dates import filter_date_range, find_date_streaks
from railtide.session import map_concurrently, run_concurrently
from railtide.sources.schemas import TRAIN_DATE
from railtide.sources.tables import read_table, read_tables
from railtide.sources.workspace import materialize, new_temp_path


def report_sheet_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the report type and header row of each incoming sheet."""
    summary_df = sheets.summarise_sheets(read_table(spark, data_dir, "report_rows"))
    return summary_df.select(*SHEET_KEY, "report", "header_row", "body_rows")


def report_column_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count empty and unparseable cells per report column to help diagnose bad exports."""
    return sheets.count_column_errors(read_table(spark, data_dir, "report_rows"))


def report_rejected_rows(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Quarantine rows that are missing a required value and list them with their invalid columns."""
    rejected_df = materialize(
        sheets.get_rejected_rows(read_table(spark, data_dir, "report_rows")), "rejected"
    )
    _quarantine_rows(
        rejected_df.withColumn("outcome", F.lit(staging.REJECTED)), REPORTS, work_dir
    )
    return sheets.list_invalid_columns(rejected_df)


def report_unknown_trains(spark: SparkSession, data_dir: str) -> DataFrame:
    """List trains that block a Train List sheet from loading because they have no departure time."""
    raw_df, timetable_df = _read_drops(spark, data_dir)
    return staging.find_unknown_trains(
        staging.validate_rows(raw_df, [TRAIN_LIST]), timetable_df
    )


def report_duplicate_rows(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Quarantine the rows removed by deduplication and map each to its surviving row."""
    raw_df, timetable_df = _read_drops(spark, data_dir)
    keyed_reports = [report for report in REPORTS if report.key]
    with staging.row_outcomes(
        staging.validate_rows(raw_df, keyed_reports), timetable_df
    ) as outcomes_df:
        duplicates_df = materialize(
            staging.filter_by_outcome(outcomes_df, staging.DUPLICATE), "duplicates"
        )
    _quarantine_rows(duplicates_df, keyed_reports, work_dir)
    return staging.map_duplicates_to_survivors(duplicates_df)


def report_date_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous date ranges per drop and report. A gap may indicate a missing file."""
    return find_date_streaks(
        _compute_loaded_days(spark, data_dir), ["drop_date", "report"]
    )


def load_audit_log(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Append the tables and days loaded by each drop to the audit log, and return the full log."""
    warehouse = _open_warehouse(spark, work_dir)
    warehouse.record_loads(_compute_loaded_days(spark, data_dir))
    return warehouse.audit_trail()


def train_list_clean(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Parse Train List sheets into typed, deduplicated tickets with schedule dates and purchase time."""
    raw_df, timetable_df = _read_drops(spark, data_dir)
    bookings_df = read_table(spark, data_dir, "booking_payment_detailed")
    side_files_dir = _open_warehouse(spark, work_dir).side_files
    with staging.staged_rows(raw_df, timetable_df, [TRAIN_LIST]) as staged_df:
        tickets_df = clean_rows(
            staging.filter_by_outcome(staged_df, staging.LOADED),
            TRAIN_LIST,
            timetable_df,
        )
        cleaned_df, _ = run_concurrently(
            spark,
            lambda: materialize(
                with_first_purchase(tickets_df, bookings_df), "clean-tickets"
            ),
            lambda: quarantine(staged_df, [TRAIN_LIST], side_files_dir),
        )
    write_export(cleaned_df, TRAIN_LIST, side_files_dir)
    return cleaned_df


def train_list_load(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Merge Train List reports into the ticket table, overwriting each loaded departure date in full."""
    return _load_report(spark, data_dir, TRAIN_LIST, work_dir).select(
        "drop_date",
        "ticket_number",
        "booking_code",
        "departure_date",
        TRAIN_DATE,
        "train_number",
        "od",
        "class",
        "seat_number",
        "tariff",
        "status",
        "base_price",
        "operation_amount",
        "penalty_tariff",
        "validating_time",
    )


def booking_payment_load(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Merge booking reports into the booking table, overwriting each loaded operation date in full."""
    return _load_report(spark, data_dir, BOOKINGS, work_dir)


def occupancy_snapshot_load(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Add Occupancy reports to the snapshot history, overwriting only snapshots with the same date."""
    history_df = _load_report(spark, data_dir, OCCUPANCY, work_dir)
    return history_df.drop("drop_date").withColumn("train_key", train_key("od_date"))


def report_folder_load(
    spark: SparkSession,
    data_dir: str,
    *,
    csv_dir: str | None = None,
    first_drop: date | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Load all three reports from every drop in date order, and summarise the sheet and row outcomes.

    Reads the CSV exports under ``csv_dir`` if given, otherwise ``report_rows``. Files already loaded
    into ``work_dir`` are hashed but not reloaded; drops before ``first_drop`` are skipped without hashing.
    """
    warehouse = _open_warehouse(spark, work_dir)
    warehouse.create_tables(
        read_tables(spark, data_dir, *(report.table for report in REPORTS))
    )
    raw_df = (
        read_report_files(spark, csv_dir)
        if csv_dir
        else read_table(spark, data_dir, "report_rows")
    )
    timetable_df = read_table(spark, data_dir, "train_departure_times")
    load_new_files(
        filter_date_range(raw_df, "drop_date", first_drop), timetable_df, warehouse
    )
    return staging.summarise_load(
        filter_date_range(warehouse.ledger.read(), "drop_date", first_drop)
    )


def inbox_load(
    spark: SparkSession,
    data_dir: str,
    *,
    inbox_dir: str | None = None,
    drop_date: date | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Load new files from a flat directory of plain CSV exports and return every file's load status.

    ``inbox_dir`` defaults to ``inbox`` under ``data_dir``, and ``drop_date`` defaults to today.
    """
    warehouse = _open_warehouse(spark, work_dir)
    warehouse.create_tables(
        read_tables(spark, data_dir, *(report.table for report in REPORTS))
    )
    inbox = Inbox(inbox_dir or f"{data_dir}/inbox", warehouse)
    inbox.load(
        drop_date or date.today(), read_table(spark, data_dir, "train_departure_times")
    )
    return inbox.ledger()


def _read_drops(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the raw report rows and the timetable used to validate them."""
    return read_table(spark, data_dir, "report_rows"), read_table(
        spark, data_dir, "train_departure_times"
    )


def _open_warehouse(spark: SparkSession, work_dir: str | None) -> Warehouse:
    return Warehouse(spark, work_dir or new_temp_path(spark, "warehouse"))


def _compute_loaded_days(spark: SparkSession, data_dir: str) -> DataFrame:
    raw_df, timetable_df = _read_drops(spark, data_dir)
    with staging.row_outcomes(
        staging.validate_rows(raw_df).drop("cells"), timetable_df
    ) as outcomes_df:
        return materialize(staging.count_loaded_rows_by_day(outcomes_df), "loaded-days")


def _quarantine_rows(
    rows: DataFrame, reports: Sequence[Report], work_dir: str | None
) -> None:
    side_files_dir = _open_warehouse(rows.sparkSession, work_dir).side_files
    map_concurrently(
        rows.sparkSession,
        partial(write_set_aside, rows, folder=side_files_dir),
        reports,
    )


def _load_report(
    spark: SparkSession, data_dir: str, report: Report, work_dir: str | None
) -> DataFrame:
    warehouse = _open_warehouse(spark, work_dir)
    warehouse.create_tables(read_tables(spark, data_dir, report.table))
    load_reports(*_read_drops(spark, data_dir), warehouse, [report])
    return warehouse.table(report).read()
