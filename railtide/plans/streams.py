"""Streaming jobs. Each processes all available source data and returns its result table.

When rerun with the same ``work_dir``, a job resumes from its checkpoint and reads only new files.
With a trigger interval such as ``every="5 minutes"``, it runs until stopped instead.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railtide.ingest.reports import OCCUPANCY, REPORTS, Report
from railtide.ingest.warehouse import Warehouse
from railtide.metrics.offer import QUOTA_KEY, get_latest_snapshots
from railtide.operators.aggregates import aggregate, union_with_label
from railtide.sources.schemas import TOTAL
from railtide.sources.tables import read_table, read_tables, read_table_stream
from railtide.sources.upsert_table import UpsertTable
from railtide.sources.workspace import new_temp_path
from railtide.streaming import running_totals
from railtide.streaming.anticipation import (
    AnticipationHistogram,
    build_trip_and_purchase_facts,
)
from railtide.streaming.report_loader import IncrementalReportLoader
from railtide.streaming.runner import start_stream


def stream_first_operations(
    spark: SparkSession,
    data_dir: str,
    *,
    every: str | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Incrementally update each ticket's first purchase time and refunded amount."""
    updates_df = running_totals.aggregate_ticket_operations(
        read_table_stream(spark, data_dir, "booking_payment_detailed")
    )
    return _upsert_stream(
        updates_df, ["ticket_number"], "first_operations", every, work_dir
    )


def stream_latest_tickets(
    spark: SparkSession,
    data_dir: str,
    *,
    every: str | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Upsert the latest record for each ticket as resent and rebooked rows arrive."""
    updates_df = running_totals.get_latest_tickets(
        read_table_stream(spark, data_dir, "train_list")
    )
    return _upsert_stream(
        updates_df, ["ticket_number"], "latest_tickets", every, work_dir
    )


def stream_latest_quota(
    spark: SparkSession,
    data_dir: str,
    *,
    every: str | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Upsert the latest seat quota snapshot per day, origin-destination pair, train and class."""
    updates_df = get_latest_snapshots(
        read_table_stream(spark, data_dir, "occupancy_list_hist")
    )
    return _upsert_stream(updates_df, QUOTA_KEY, "latest_quota", every, work_dir)


def stream_daily_takings(
    spark: SparkSession,
    data_dir: str,
    *,
    every: str | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Maintain revenue, fee, penalty and refund totals per operation day and sales channel."""
    updates_df = running_totals.aggregate_daily_revenue(
        read_table_stream(spark, data_dir, "booking_payment_detailed")
    )
    return _upsert_stream(
        updates_df, running_totals.REVENUE_KEY, "daily_takings", every, work_dir
    )


def stream_purchase_anticipation(
    spark: SparkSession,
    data_dir: str,
    *,
    every: str | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Match incoming tickets and bookings to maintain a daily histogram of purchase lead times."""
    job_dir = f"{work_dir or new_temp_path(spark, 'stream')}/purchase_anticipation"
    histogram = AnticipationHistogram(spark, job_dir)
    facts_df = build_trip_and_purchase_facts(
        read_table_stream(spark, data_dir, "train_list"),
        read_table_stream(spark, data_dir, "booking_payment_detailed"),
    )
    start_stream(
        facts_df, histogram.update, f"{job_dir}/checkpoint", every
    ).awaitTermination()
    return histogram.read()


def stream_report_load(
    spark: SparkSession,
    data_dir: str,
    *,
    every: str | None = None,
    work_dir: str | None = None,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Incrementally load report sheets and return control totals per warehouse table and day.

    A sheet may span several files, so by default each micro-batch reads all available files. If
    every file holds complete sheets, set ``batch_bytes`` to split a backlog into micro-batches of
    roughly that size.
    """
    warehouse = Warehouse(spark, work_dir or new_temp_path(spark, "warehouse"))
    warehouse.create_tables(
        read_tables(spark, data_dir, *(report.table for report in REPORTS))
    )
    loader = IncrementalReportLoader(
        warehouse, read_table(spark, data_dir, "train_departure_times")
    )
    report_rows_df = read_table_stream(spark, data_dir, "report_rows", batch_bytes)
    start_stream(
        report_rows_df, loader.load, f"{warehouse.path}/report_checkpoint", every
    ).awaitTermination()
    control_rows_df = union_with_label(
        {
            report.table: _read_control_total_rows(warehouse, report)
            for report in REPORTS
        },
        "table_name",
    )
    return aggregate(
        control_rows_df,
        ["table_name", "period"],
        {
            "row_count": "count(*)",
            "total": "sum(amount)",
            "last_drop_date": "max(drop_date)",
        },
    )


def _read_control_total_rows(warehouse: Warehouse, report: Report) -> DataFrame:
    amount_col = F.col("ticket_reserved" if report is OCCUPANCY else "operation_amount")
    table_df = warehouse.table(report).read()
    return table_df.select(
        F.to_date(report.day_column).alias("period"),
        amount_col.cast(TOTAL).alias("amount"),
        "drop_date",
    )


def _upsert_stream(
    updates_df: DataFrame,
    key_columns: Sequence[str],
    name: str,
    every: str | None,
    work_dir: str | None,
) -> DataFrame:
    job_dir = f"{work_dir or new_temp_path(updates_df.sparkSession, 'stream')}/{name}"
    table = UpsertTable(updates_df.sparkSession, f"{job_dir}/table", key_columns)
    start_stream(
        updates_df, table.upsert, f"{job_dir}/checkpoint", every
    ).awaitTermination()
    return table.read()
