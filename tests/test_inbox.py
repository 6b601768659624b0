"""Tests for incremental ingestion. All exports, including the corrupt ones, are synthetic."""

import csv
from datetime import date, datetime
from pathlib import Path

from railtide.ingest.reports import BOOKINGS, TRAIN_LIST
from railtide.ingest.warehouse import Warehouse
from railtide.plans import ingest
from tests.awkward import cells, make_header, make_sheet_rows, write_tables
from tests.line import LINE_LOOKUP_TABLES

SPECIAL_CHARS_FILE_NAME = "تذاكر [1] 50%41 + more.CSV"


def make_train_list(*days: int) -> list[list]:
    """Build a Train List report with a header and one ticket row for each given day in January."""
    return [make_header(TRAIN_LIST)] + [
        cells(
            TRAIN_LIST,
            ticket_number=f"{day}-{index}",
            departure_date=f"2025-01-{day} 12:00:00",
            name='a,"b"\nج',
        )
        for index, day in enumerate(days)
    ]


def list_version_dirs(folder: Path) -> set[Path]:
    return set(folder.rglob("version=*"))


def test_nightly_load_ingests_only_new_valid_files(spark, tmp_path, caplog):
    folder = write_tables(tmp_path, LINE_LOOKUP_TABLES)
    work_dir = tmp_path / "work"
    warehouse = Warehouse(spark, str(work_dir))
    (tmp_path / "inbox").mkdir()

    def run_nightly_load(day: int, files: dict[str, list[list]]) -> dict[tuple, tuple]:
        for file_name, records in files.items():
            with (tmp_path / "inbox" / file_name).open(
                "w", encoding="utf-8", newline=""
            ) as file:
                csv.writer(file).writerows(records)
        ledger_df = ingest.inbox_load(
            spark, folder, drop_date=date(2025, 4, day), work_dir=str(work_dir)
        )
        return {
            (row.drop_date.day, row.file_name): tuple(row[4:])
            for row in ledger_df.collect()
        }

    sale = cells(
        BOOKINGS, ticket_number="10-0", operation_date_time="2025-01-02 08:30:00"
    )
    files = {
        SPECIAL_CHARS_FILE_NAME: [["Title"], [], *make_train_list(10, 10, 11)],
        "sales.csv": [make_header(BOOKINGS), sale],
        "notes.txt": make_train_list(12),
    }
    initial_load = run_nightly_load(
        1, files | {"low.csv": [[]] * 50 + make_train_list(12)}
    )
    assert initial_load == {
        (1, SPECIAL_CHARS_FILE_NAME): ("loaded", 3, 3, 3),
        (1, "sales.csv"): ("loaded", 1, 1, 1),
        (1, "low.csv"): ("no_report", 0, 0, 0),
    }
    exported_df = spark.read.csv(
        f"{work_dir}/side_files/train_list/exported",
        header=True,
        multiLine=True,
        escape='"',
    )
    assert exported_df.select(
        "ticket_number", "operation_date_time"
    ).dropna().collect() == [("10-0", "2025-01-02 08:30:00")]
    versions = list_version_dirs(work_dir)
    assert (
        run_nightly_load(2, {}) == initial_load
        and list_version_dirs(work_dir) == versions
    )

    csv_text = "\n".join(
        ",".join(record).replace('a,"b"\nج', "x")
        for record in make_train_list(10, 10, 10)
    )
    (tmp_path / "inbox" / "torn.csv").write_text(csv_text.replace("10-1", '"10-1'))
    assert run_nightly_load(
        2, {SPECIAL_CHARS_FILE_NAME: make_train_list(11, 12)}
    ) == initial_load | {
        (1, SPECIAL_CHARS_FILE_NAME): ("loaded", 3, 3, 2),
        (2, SPECIAL_CHARS_FILE_NAME): ("loaded", 2, 2, 2),
        (2, "torn.csv"): ("damaged", 0, 0, 0),
    }
    assert "torn.csv" in caplog.text
    table = warehouse.table(TRAIN_LIST)
    assert table.days_replaced(after=2) == {date(2025, 1, 11), date(2025, 1, 12)}
    assert sorted(table.read().select("ticket_number", "name").collect()) == [
        (ticket_number, 'a,"b"\nج')
        for ticket_number in ("10-0", "10-1", "11-0", "12-1")
    ]


def test_corrected_file_fully_replaces_original_without_overwriting_later_drops(
    spark, tmp_path
):
    first_drop = date(2025, 4, 1)
    second_drop = date(2025, 4, 2)
    warehouse = Warehouse(spark, str(tmp_path / "work"))

    def load_reports(dir_name: str, rows: list[dict]) -> list[tuple]:
        folder = write_tables(
            tmp_path / dir_name, LINE_LOOKUP_TABLES | {"report_rows": rows}
        )
        summary_df = ingest.report_folder_load(spark, folder, work_dir=warehouse.path)
        return sorted(summary_df.select("drop_date", "sheets", "loaded_rows").collect())

    original_rows = make_sheet_rows(
        first_drop, "a", *make_train_list(10, 10, 10, 11)
    ) + make_sheet_rows(first_drop, "a", *make_train_list(11), sheet_no=2)
    assert load_reports(
        "sent",
        original_rows + make_sheet_rows(second_drop, "b", *make_train_list(11, 11)),
    ) == [(first_drop, 2, 5), (second_drop, 1, 2)]
    assert load_reports(
        "corrected", make_sheet_rows(first_drop, "a", *make_train_list(10, 11))
    ) == [(first_drop, 1, 2), (second_drop, 1, 2)]
    assert dict(warehouse.archived_files().groupBy("file_name").count().collect()) == {
        "a": 3,
        "b": 3,
    }
    audit_df = warehouse.audit_trail().selectExpr(
        "drop_date", "day(period)", "inserted_rows"
    )
    assert sorted(audit_df.collect()) == [
        (first_drop, 10, 1),
        (first_drop, 11, 1),
        (second_drop, 11, 2),
    ]
    stored_df = warehouse.table(TRAIN_LIST).read().select("drop_date", "departure_date")
    assert sorted(stored_df.collect()) == [
        (first_drop, datetime(2025, 1, 10, 12)),
        *[(second_drop, datetime(2025, 1, 11, 12))] * 2,
    ]
