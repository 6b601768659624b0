"""Compressed CSV exports of a load's quarantined and stored rows, for manual review."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtide.ingest.reports import ROW_LOCATION_COLUMNS, Report
from railtide.sources.versions import VersionStore

CSV_OPTIONS = {
    "compression": "gzip",
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}


def write_side_file(rows: DataFrame, path: str, *partition_columns: str) -> str:
    """Write a new version under ``path``, partitioned by the given columns and drop, and return its folder."""
    with VersionStore(rows.sparkSession, path).create() as version:
        rows.write.options(**CSV_OPTIONS).partitionBy(
            *partition_columns, "drop_date"
        ).csv(version.folder)
    return version.folder


def write_set_aside(rows: DataFrame, report: Report, folder: str) -> str:
    """Write a report's quarantined rows with their raw cell values, partitioned by ``outcome``."""
    cell_exprs = (
        f"cells[{index}] AS `{column}`" for index, column in enumerate(report.columns)
    )
    report_rows = rows.filter(F.col("report") == report.name).selectExpr(
        "outcome", *ROW_LOCATION_COLUMNS, *cell_exprs
    )
    return write_side_file(report_rows, f"{folder}/{report.table}/set_aside", "outcome")


def write_export(cleaned: DataFrame, report: Report, folder: str) -> str:
    """Write a report's cleaned rows."""
    return write_side_file(cleaned, f"{folder}/{report.table}/exported")
