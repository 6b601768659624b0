"""Readers for CSV report exports, with one UTF-8 file per sheet.

Spark's CSV reader cannot number records or reject malformed quoting, and it truncates records to a
fixed column count. Each file is therefore parsed in a single task by Python's CSV reader in strict
mode. Cells may contain line breaks, so the files are not splittable anyway. Each file is accepted or
skipped as a whole.
"""

import csv
import io
import logging
from collections import deque
from collections.abc import Iterator
from functools import partial
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railtide.ingest.reports import ROW_LOCATION_COLUMNS, REPORTS, SHEET_KEY, Report
from railtide.ingest.sheets import build_report_table, summarise_sheets
from railtide.session import map_concurrently
from railtide.sources.folders import resolve_hadoop_path
from railtide.sources.snapshots import write_snapshot
from railtide.sources.workspace import materialize

log = logging.getLogger(__name__)

MAX_LOGGED_FILES = 20
MANIFEST = "file_names.json"

_BYTES_PER_TASK = 32 * 2**20
_RECORDS_PER_BATCH = 5000
_CSV_FIELD_SIZE_LIMIT = 2**31 - 1
_PARSED_SCHEMA = "path string, drop_date date, file_name string, sheet_no int, row_no int, cells array<string>"


def import_report_files(spark: SparkSession, folder: str, work_dir: str) -> DataFrame:
    """Import a folder's files into one typed table per report and return a summary of each file."""
    rows_df = read_report_files(spark, folder)

    def write_report_table(report: Report) -> None:
        write_snapshot(
            build_report_table(rows_df, report), f"{work_dir}/imported/{report.table}"
        )

    map_concurrently(spark, write_report_table, REPORTS)
    return summarise_sheets(rows_df).drop("header_row")


def read_report_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``.csv`` files under ``drop_date=D/file_name=F/sheet_no=N/`` partitions as report rows.

    Each record contains a row number followed by the cells. F is the workbook's URL-encoded name or,
    if that is too long for a folder name, a ``file_id`` that ``file_names.json`` maps to a ``file_name``.
    """

    def extract_partition_value(column: str) -> Column:
        encoded = F.regexp_substr("path", F.lit(f"(?<=/{column}=)[^/]*"))
        return F.coalesce(
            F.try_url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B"))), encoded
        )

    files_df = read_csv_files(spark, folder, recursive=True).withColumns(
        {
            "drop_date": extract_partition_value("drop_date").try_cast("date"),
            "file_id": extract_partition_value("file_name"),
            "sheet_no": extract_partition_value("sheet_no").try_cast("int"),
        }
    )
    fs, manifest = resolve_hadoop_path(spark, f"{folder}/{MANIFEST}")
    names_df = spark.read.schema("file_id string, file_name string").json(
        [str(manifest)] * fs.exists(manifest)
    )
    file_name = F.coalesce("file_name", F.try_url_decode("file_id"), "file_id")
    return parse_files(
        files_df.join(names_df, "file_id", "left").withColumn("file_name", file_name),
        numbered=True,
    )[0]


def read_csv_files(
    spark: SparkSession, folder: str, recursive: bool = False
) -> DataFrame:
    """Read the ``path``, ``modificationTime``, ``length`` and binary ``content`` of a folder's CSV files."""
    options = {
        "pathGlobFilter": "*.[cC][sS][vV]",
        "recursiveFileLookup": recursive,
        "ignoreCorruptFiles": True,
    }
    return spark.read.format("binaryFile").options(**options).load(folder)


def parse_files(files_df: DataFrame, numbered: bool) -> tuple[DataFrame, DataFrame]:
    """Parse files that have a sheet key, returning their report rows and the ``path`` of each skipped file.

    Row numbers come from each record's first cell if ``numbered``, and otherwise count from 1. A file is
    logged and skipped if it is unreadable, is not UTF-8, has malformed quoting, or lacks a row number or
    sheet key.
    """
    keyed = _repartition_round_robin(files_df.dropna(subset=SHEET_KEY)).select(
        "path", *SHEET_KEY, "content"
    )
    parsed = materialize(
        keyed.mapInArrow(partial(_parse_batches, numbered=numbered), _PARSED_SCHEMA),
        "report-file-rows",
    )
    skipped = files_df.select("path").join(
        parsed.filter("row_no IS NULL").select("path"), "path", "left_anti"
    )
    if skipped_sample := skipped.take(MAX_LOGGED_FILES):
        paths = ", ".join(row.path for row in skipped_sample)
        log.warning(
            "Skipping %d files that cannot be read, among them %s",
            skipped.count(),
            paths,
        )
    return (
        parsed.filter("row_no IS NOT NULL").select(*ROW_LOCATION_COLUMNS, "cells"),
        skipped,
    )


def _repartition_round_robin(files_df: DataFrame) -> DataFrame:
    """Repartition files round-robin so that each task gets a mix of large and small files.

    Spark packs files into partitions in descending size order, which causes skew. The first task would
    parse most of the rows and write them to one file, creating a straggler in every later step of the load.
    """
    file_count, total_bytes = files_df.agg(F.count("*"), F.sum("length")).first()
    num_tasks = max(
        files_df.sparkSession.sparkContext.defaultParallelism,
        (total_bytes or 0) // _BYTES_PER_TASK,
    )
    return files_df.repartition(max(min(num_tasks, file_count), 1))


def _parse_batches(
    batches: Iterator[pa.RecordBatch], numbered: bool
) -> Iterator[pa.RecordBatch]:
    """For each valid file, yield a success marker row with a null ``row_no``, followed by its records."""
    csv.field_size_limit(_CSV_FIELD_SIZE_LIMIT)
    for batch in batches:
        metadata = batch.drop_columns("content")
        for file_idx, content in enumerate(value.as_py() for value in batch["content"]):
            try:
                deque(_parse_csv_records(content, numbered), maxlen=0)
            except (csv.Error, ValueError):
                continue
            records = _parse_csv_records(content, numbered)
            chunk = [(None, None)]
            while chunk:
                row_numbers, cells = zip(*chunk)
                rows = metadata.take([file_idx] * len(chunk)).append_column(
                    "row_no", pa.array(row_numbers, pa.int32())
                )
                yield rows.append_column(
                    "cells", pa.array(cells, pa.list_(pa.string()))
                )
                chunk = list(islice(records, _RECORDS_PER_BATCH))


def _parse_csv_records(
    content: bytes, numbered: bool
) -> Iterator[tuple[int, list[str]]]:
    lines = io.TextIOWrapper(io.BytesIO(content), encoding="utf-8-sig", newline="")
    for row_number, cells in enumerate(csv.reader(lines, strict=True), start=1):
        if cells:
            row_number = int(cells.pop(0)) if numbered else row_number
            if row_number.bit_length() > 31:
                raise ValueError(f"{row_number} is no row number")
            yield row_number, cells
