"""Incremental nightly loading of plain CSV exports from a flat folder.

Source files are left in place. The warehouse records the name, size and modification time of each
processed file, so a run opens only new ones. A file redelivered under the same name counts as new.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtide.ingest.files import read_csv_files, parse_files
from railtide.ingest.loader import load_new_files
from railtide.ingest.reports import REPORTS, SHEET_KEY
from railtide.ingest.warehouse import Warehouse
from railtide.operators.aggregates import aggregate, union_with_label
from railtide.operators.duplicates import deduplicate_keep_last
from railtide.sources.upsert_table import UpsertTable
from railtide.sources.workspace import materialize

_DELIVERY_KEY = ["file_name", "modified_at", "file_bytes"]


class Inbox:
    """A landing folder whose exports are loaded incrementally into a warehouse."""

    def __init__(self, folder: str, warehouse: Warehouse):
        self.folder = folder
        self.warehouse = warehouse
        self.deliveries = UpsertTable(
            warehouse.spark, f"{warehouse.path}/deliveries", _DELIVERY_KEY
        )

    def load(self, drop_date: date, timetable: DataFrame) -> None:
        """Load new files under ``drop_date``, treating each as a single sheet identified by its file name."""
        files_df = read_csv_files(self.warehouse.spark, self.folder).select(
            "path",
            "length",
            "content",
            F.lit(drop_date).alias("drop_date"),
            F.substring_index("path", "/", -1).alias("file_name"),
            F.lit(1).alias("sheet_no"),
            F.col("modificationTime").alias("modified_at"),
            F.col("length").alias("file_bytes"),
            F.col("_metadata.file_path").alias("location"),
        )
        new_files_df = files_df.drop("length", "content")
        if is_initialised := self.deliveries.versions.exist():
            new_files_df = new_files_df.join(
                self.deliveries.read(), _DELIVERY_KEY, "left_anti"
            )
        new_files_df = materialize(new_files_df, "new-files")
        # Collect the paths: Spark keeps the listing on the driver anyway, and file pruning needs a literal filter.
        new_paths = [row.location for row in new_files_df.select("location").collect()]
        if new_paths or not is_initialised:
            rows_df, skipped_df = parse_files(
                files_df.filter(F.col("location").isin(new_paths)), numbered=False
            )
            load_new_files(rows_df, timetable, self.warehouse)
            processed_df = new_files_df.join(
                skipped_df.withColumn("damaged", F.lit(True)), "path", "left"
            )
            self.deliveries.upsert(processed_df.drop("path", "location"))

    def ledger(self) -> DataFrame:
        """Return each file's load outcome and the number of its rows currently stored in the warehouse."""
        sheets_df = self.warehouse.ledger.read()
        tables = {report: self.warehouse.table(report).read() for report in REPORTS}
        stored_days_by_report = {
            report.name: df.select(
                "drop_date", F.to_date(report.day_column).alias("day")
            )
            for report, df in tables.items()
        }
        retained_days_df = sheets_df.select(
            *SHEET_KEY, "report", F.inline("loaded_days")
        ).join(
            union_with_label(stored_days_by_report, "report").distinct(),
            ["report", "drop_date", "day"],
        )
        outcome = (
            F.when(F.col("damaged"), "damaged")
            .when(F.col("report").isNull(), "no_report")
            .when(F.col("body_rows") == F.col("rejected_rows"), "no_accepted_rows")
            .when(F.col("blocked_rows") > 0, "blocked")
            .otherwise("loaded")
        )
        accepted_count = F.expr("body_rows - rejected_rows AS accepted_rows")
        return (
            deduplicate_keep_last(self.deliveries.read(), SHEET_KEY, _DELIVERY_KEY)
            .join(sheets_df, SHEET_KEY, "left")
            .join(
                aggregate(
                    retained_days_df, SHEET_KEY, {"stored_rows": "sum(row_count)"}
                ),
                SHEET_KEY,
                "left",
            )
            .select(
                *SHEET_KEY,
                "report",
                outcome.alias("outcome"),
                accepted_count,
                "loaded_rows",
                "stored_rows",
            )
            .fillna(0)
        )
