"""Warehouse storage: the three report tables, ledger, audit trail, archive and side files."""

from collections.abc import Collection, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railtide.ingest.reports import (
    ROW_LOCATION_COLUMNS,
    REPORTS,
    SHEET_KEY,
    Report,
    case_by_report,
)
from railtide.operators.joins import join_summary
from railtide.session import map_concurrently
from railtide.sources.day_table import DayPartitionedTable
from railtide.sources.schemas import TABLES
from railtide.sources.upsert_table import UpsertTable

_AUDIT_KEY = ["drop_date", "table_name", "period"]


class Warehouse:
    """All data persisted by the load job, under one root path.

    The ``ledger`` has one row per processed sheet. Its ``content_hash`` distinguishes a resent sheet
    from a changed one, and identifies the sheet's current version in the ``archive``.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.side_files = f"{path}/side_files"
        self.audit = UpsertTable(spark, f"{path}/audit", _AUDIT_KEY)
        self.ledger = UpsertTable(spark, f"{path}/ledger", SHEET_KEY)
        self.archive = UpsertTable(
            spark, f"{path}/archive", [*ROW_LOCATION_COLUMNS, "content_hash"]
        )

    def table(self, report: Report) -> DayPartitionedTable:
        """Return a report's target table. Its ``drop_date`` column records each row's source drop."""
        return DayPartitionedTable(
            self.spark, f"{self.path}/{report.table}", report.day_column
        )

    def create_tables(self, source_tables: Mapping[str, DataFrame]) -> None:
        """Seed the report tables from ``source_tables``, skipping any that already exist."""

        def seed_table(report: Report) -> None:
            rows = source_tables[report.table].withColumn(
                "drop_date", F.lit(None).cast("date")
            )
            self.replace_days(report, rows)

        source_reports = (report for report in REPORTS if report.table in source_tables)
        map_concurrently(
            self.spark,
            seed_table,
            [r for r in source_reports if not self.table(r).versions.exist()],
        )

    def replace_days(
        self, report: Report, rows: DataFrame, days: Collection[date] = ()
    ) -> None:
        """Overwrite days in a report's table with ``rows``, projected to the table's columns."""
        self.table(report).replace_days(
            rows.selectExpr("drop_date", *TABLES[report.table]), days
        )

    def record_loads(self, daily_counts: DataFrame) -> None:
        """Append an audit row per drop, table and day, unless the same count is already recorded.

        The audit table is append-only. If a drop is extended or corrected, reads return its latest row.
        """
        entries = daily_counts.selectExpr(
            "drop_date",
            f"{case_by_report(lambda report: repr(report.table))} AS table_name",
            "day AS period",
            "'insert' AS operation",
            "row_count AS inserted_rows",
            "localtimestamp() AS loaded_at",
            "current_user() AS loaded_by",
        )
        if self.audit.versions.exist():
            entries = entries.join(
                self.audit.read(),
                [*_AUDIT_KEY, "operation", "inserted_rows"],
                "left_anti",
            )
        self.audit.upsert(entries)

    def audit_trail(self) -> DataFrame:
        """Return one audit row per drop, table and loaded day, regardless of the number of runs."""
        return self.audit.read().filter("inserted_rows > 0")

    def archived_rows(self, sheets: DataFrame) -> DataFrame:
        """Return the archived rows of the given sheets, at the version identified by ``content_hash``."""
        join_keys = [*SHEET_KEY, "content_hash"]
        return join_summary(
            self.archive.read(), sheets.select(*join_keys), join_keys, "left_semi"
        ).select(*ROW_LOCATION_COLUMNS, "cells")

    def archived_files(self) -> DataFrame:
        """Return the archived input rows from the latest drop of each file name."""
        sheets = self.ledger.read()
        latest_drops = sheets.groupBy("file_name").agg(
            F.max("drop_date").alias("drop_date")
        )
        return self.archived_rows(
            join_summary(sheets, latest_drops, latest_drops.columns, "left_semi")
        )


def compute_content_hashes(rows: DataFrame) -> DataFrame:
    """Compute a ``content_hash`` over all rows of each sheet."""
    return rows.groupBy(*SHEET_KEY).agg(
        F.bit_xor(F.xxhash64("row_no", F.to_json("cells"))).alias("content_hash")
    )
