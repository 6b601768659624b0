"""Tests for reading CSV exports. All cell values and corrupt files are synthetic."""

import codecs
import csv
import json
from datetime import date
from pathlib import Path
from urllib.parse import quote_plus

from pyspark import SparkContext

from railtide.ingest.files import MANIFEST, import_report_files, read_report_files
from railtide.ingest.reports import OCCUPANCY, TRAIN_LIST
from railtide.ingest.sheets import read_sheets, summarise_sheets
from railtide.sources.snapshots import read_snapshot
from tests.awkward import cells, make_header

EDGE_CASE_TEXTS = [
    'a,"b"',
    '"',
    '""',
    "a\nb",
    "a\r\nb\r",
    " outer ",
    "\ttab",
    "back\\",
    '\\"',
    "#",
    "اسم 🚄",
    "\0",
]


def make_sheet_path(
    folder: Path, file_name: str, export_name: str = "export.csv"
) -> Path:
    path = (
        folder
        / "drop_date=2025-04-01"
        / f"file_name={quote_plus(quote_plus(file_name), safe='+')}"
        / "sheet_no=1"
    )
    path.mkdir(parents=True, exist_ok=True)
    return path / export_name


def write_csv(path: Path, *rows: list, line_end: str = "\n") -> None:
    with path.open("w", encoding="utf-8", newline="") as file:
        csv.writer(file, lineterminator=line_end).writerows(
            [row_no, *row] for row_no, row in enumerate(rows, 1)
        )


def read_body_rows(spark, folder: Path) -> list[list]:
    body_df = read_sheets(read_report_files(spark, str(folder))).filter("in_body")
    return [row.cells for row in body_df.orderBy("file_name", "row_no").collect()]


def test_preserves_special_characters_in_cells_and_file_names(spark, tmp_path):
    body = [
        cells(TRAIN_LIST, name=text, last_operation_equipment_code=text)
        for text in EDGE_CASE_TEXTS
    ]
    write_csv(
        make_sheet_path(tmp_path, "ü/1 + 2%41.xlsx"),
        ["A title"],
        make_header(TRAIN_LIST),
        *body,
    )
    assert read_body_rows(spark, tmp_path) == body
    summary = summarise_sheets(read_report_files(spark, str(tmp_path))).first()
    assert summary[:6] == (
        date(2025, 4, 1),
        "ü/1 + 2%41.xlsx",
        1,
        TRAIN_LIST.name,
        2,
        len(body),
    )


def test_reads_lf_and_crlf_line_endings(spark, tmp_path):
    body = [cells(OCCUPANCY, train_id=text) for text in EDGE_CASE_TEXTS]
    write_csv(
        make_sheet_path(tmp_path, "a"), make_header(OCCUPANCY), *body, line_end="\n"
    )
    write_csv(
        make_sheet_path(tmp_path, "b"), make_header(OCCUPANCY), *body, line_end="\r\n"
    )
    assert read_body_rows(spark, tmp_path) == body * 2


def test_largest_files_are_distributed_across_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(SparkContext, "defaultParallelism", 4)
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", "4")
    for i in range(32):
        write_csv(
            make_sheet_path(tmp_path, str(i)), *[["cell"]] * (100 if i < 8 else 1)
        )
    df = read_report_files(session, str(tmp_path))
    row_counts = [
        count
        for _, count in df.selectExpr("input_file_name() AS part")
        .groupBy("part")
        .count()
        .collect()
    ]
    assert sum(row_counts) == 824 and max(row_counts) < 412


def test_drops_any_number_of_unnamed_columns(spark, tmp_path):
    header = make_header(OCCUPANCY)
    row = cells(OCCUPANCY)
    wide_row = [row[0], *["unnamed"] * 300, *row[1:], *["beyond"] * 9]
    write_csv(
        make_sheet_path(tmp_path, "wide"),
        [header[0], *[""] * 300, *header[1:]],
        wide_row,
        row[:1],
    )
    assert read_body_rows(spark, tmp_path) == [row, [row[0], *[None] * 23]]


def test_non_csv_files_are_ignored_and_unreadable_files_logged_and_skipped(
    spark, tmp_path, caplog
):
    write_csv(
        make_sheet_path(tmp_path, "good"), make_header(OCCUPANCY), cells(OCCUPANCY)
    )
    write_csv(
        make_sheet_path(tmp_path, "notes", "export.txt"),
        make_header(OCCUPANCY),
        cells(OCCUPANCY),
    )
    valid_bytes = make_sheet_path(tmp_path, "good").read_bytes()
    make_sheet_path(tmp_path, "binary").write_bytes(bytes(range(256)))
    make_sheet_path(tmp_path, "torn").write_bytes(valid_bytes + b"no row number,x\n")
    make_sheet_path(tmp_path, "latin").write_bytes(
        valid_bytes + "3,é\n".encode("latin-1")
    )
    make_sheet_path(tmp_path, "marked").write_bytes(codecs.BOM_UTF8 + valid_bytes)
    assert read_body_rows(spark, tmp_path) == [cells(OCCUPANCY)] * 2
    assert "Skipping 3 files" in caplog.text and "file_name=torn" in caplog.text


def test_mid_file_read_error_skips_entire_file(spark, tmp_path, caplog):
    write_csv(
        tmp_path / "long.txt", make_header(OCCUPANCY), *[cells(OCCUPANCY)] * 40_000
    )
    folder = make_sheet_path(tmp_path / "drops", "damaged").parent
    spark.read.text(str(tmp_path / "long.txt")).coalesce(1).write.mode("append").csv(
        str(folder), sep="|"
    )
    (file,) = folder.glob("part-*.csv")
    assert read_report_files(spark, str(tmp_path / "drops")).count() == 40_001
    # Corrupt the last block so it no longer matches the sidecar checksum written by Spark.
    file.write_bytes(file.read_bytes()[:-2] + b"2\n")
    assert read_body_rows(spark, tmp_path / "drops") == []
    assert "file_name=damaged" in caplog.text


def test_unclosed_quote_skips_entire_file(spark, tmp_path, caplog):
    body = [cells(OCCUPANCY, train_id=f"train {i}") for i in range(100)]
    for name, extra_rows in (
        ("open to the end", []),
        ("closed by another cell", [cells(OCCUPANCY, train_id="a,b")]),
    ):
        file = make_sheet_path(tmp_path, name)
        write_csv(file, make_header(OCCUPANCY), *body, *extra_rows)
        file.write_bytes(file.read_bytes().replace(b"train 10,", b'"train 10,'))
    assert read_body_rows(spark, tmp_path) == []
    assert "Skipping 2 files" in caplog.text


def test_reads_full_records_and_resolves_long_file_names_from_manifest(spark, tmp_path):
    file_name = "ت" * 100 + ".xlsx"
    record = ["no header"] * 70
    write_csv(make_sheet_path(tmp_path, "7"), record)
    (tmp_path / MANIFEST).write_text(
        json.dumps({"file_id": "7", "file_name": file_name})
    )
    assert read_report_files(spark, str(tmp_path)).collect() == [
        (date(2025, 4, 1), file_name, 1, 1, record)
    ]


def test_import_combines_files_using_report_schema(spark, tmp_path):
    write_csv(
        make_sheet_path(tmp_path / "drops", "a"),
        make_header(OCCUPANCY),
        cells(OCCUPANCY, for_sale="7"),
        ["Total"],
    )
    write_csv(
        make_sheet_path(tmp_path / "drops", "b"),
        ["", *make_header(OCCUPANCY)],
        ["x", *cells(OCCUPANCY, for_sale="?")],
    )
    summary_df = import_report_files(spark, str(tmp_path / "drops"), str(tmp_path))
    assert sorted(
        summary_df.select("file_name", "body_rows", "accepted_rows").collect()
    ) == [("a", 2, 1), ("b", 1, 1)]
    combined_df, _ = read_snapshot(spark, f"{tmp_path}/imported/{OCCUPANCY.table}")
    assert combined_df.columns[4:] == OCCUPANCY.columns
    assert dict(combined_df.select("file_name", "for_sale").collect()) == {
        "a": 7,
        "b": None,
    }


def test_empty_folder_returns_no_rows(spark, tmp_path):
    assert read_body_rows(spark, tmp_path) == []
