"""Check that streaming results match batch results regardless of micro-batch boundaries and restarts."""

import random
from datetime import date, datetime
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from railtide.ingest.reports import SHEET_KEY, TRAIN_LIST
from railtide.ingest.warehouse import Warehouse
from railtide.plans import ingest, sql, streams
from railtide.sources.schemas import TABLES, TRAIN_DATE
from railtide.sources.tables import read_table_stream
from railtide.sources.upsert_table import UpsertTable
from railtide.streaming.runner import start_stream
from railtide.streaming.running_totals import get_latest_tickets
from tests.awkward import (
    to_arrow_table,
    generate_edge_case_tables,
    cells,
    make_header,
    make_sheet_rows,
)
from tests.support import assert_loaded, assert_same_rows, connect_duckdb


def append_table_file(folder: Path, table_name: str, rows: list[dict]) -> None:
    """Atomically append a Parquet file to a table."""
    table_dir = folder / f"{table_name}.parquet"
    staging_path = folder / "draft"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(to_arrow_table(table_name, rows), staging_path)
    staging_path.rename(table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")


def run_with_failure_after_write(
    job, spark, folder: Path, monkeypatch, after_writing: str = ""
) -> None:
    """Run a job and inject a failure just after a write, before Spark commits the micro-batch."""
    original_upsert = UpsertTable.upsert

    def upsert_then_fail(self, rows):
        result = original_upsert(self, rows)
        if self.versions.path.endswith(after_writing):
            raise OSError("stopped")
        return result

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(UpsertTable, "upsert", upsert_then_fail)
        job(spark, str(folder), work_dir=str(folder / "work"))


@pytest.mark.parametrize(
    "job",
    [
        streams.stream_first_operations,
        streams.stream_latest_tickets,
        streams.stream_latest_quota,
        streams.stream_daily_takings,
        streams.stream_purchase_anticipation,
    ],
)
def test_stream_resumes_without_data_loss_or_duplicates(
    spark, tmp_path, monkeypatch, job
):
    tables = generate_edge_case_tables()
    for batch_index in range(3):
        for name, rows in tables.items():
            append_table_file(tmp_path, name, rows[batch_index::3])
        if batch_index == 1:
            run_with_failure_after_write(job, spark, tmp_path, monkeypatch)
        else:
            result = job(spark, str(tmp_path), work_dir=str(tmp_path / "work"))
            assert_same_rows(
                result, connect_duckdb(tmp_path).sql(sql.build_statement(job.__name__))
            )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_running_stream_processes_backlog_in_batches_then_new_files(spark, tmp_path):
    rows = generate_edge_case_tables()["train_list"]
    append_table_file(tmp_path, "train_list", rows[0::3])
    append_table_file(tmp_path, "train_list", rows[1::3])
    changes = get_latest_tickets(
        read_table_stream(spark, str(tmp_path), "train_list", batch_bytes=1)
    )
    table = UpsertTable(spark, str(tmp_path / "table"), ["ticket_number"])
    query = start_stream(
        changes, table.upsert, str(tmp_path / "checkpoint"), every="1 second"
    )
    try:
        query.processAllAvailable()
        append_table_file(tmp_path, "train_list", rows[2::3])
        query.processAllAvailable()
    finally:
        query.stop()
    assert table.versions.current().number == 3
    assert_same_rows(
        table.read(),
        connect_duckdb(tmp_path).sql(sql.build_statement("stream_latest_tickets")),
    )


def test_out_of_order_sheets_match_single_batch_load(spark, tmp_path, monkeypatch):
    tables = generate_edge_case_tables()
    get_sheet_key = itemgetter(*SHEET_KEY)
    sheets = [
        list(rows)
        for _, rows in groupby(
            sorted(tables.pop("report_rows"), key=get_sheet_key), get_sheet_key
        )
    ]
    random.Random(2).shuffle(sheets)
    for name, rows in tables.items():
        append_table_file(tmp_path, name, rows)
    for batch_index in range(3):
        append_table_file(
            tmp_path,
            "report_rows",
            [row for rows in sheets[batch_index::3] for row in rows],
        )
        if batch_index == 1:
            run_with_failure_after_write(
                streams.stream_report_load,
                spark,
                tmp_path,
                monkeypatch,
                after_writing="audit",
            )
        else:
            result = streams.stream_report_load(
                spark, str(tmp_path), work_dir=str(tmp_path / "work")
            )
            assert_same_rows(
                result,
                connect_duckdb(tmp_path).sql(sql.build_statement("stream_report_load")),
            )
    warehouse = Warehouse(spark, str(tmp_path / "work"))
    assert_loaded(warehouse, tmp_path)
    assert_same_rows(
        warehouse.archived_rows(warehouse.ledger.read()),
        connect_duckdb(tmp_path).sql("FROM report_rows"),
    )
    batch_audit_df = ingest.load_audit_log(spark, str(tmp_path))
    assert_same_rows(
        warehouse.audit_trail().drop("loaded_at"), batch_audit_df.drop("loaded_at")
    )


def test_partition_emptied_by_later_sheet_reverts_to_previous_rows(spark, tmp_path):
    def ingest_sheet(
        drop_day: int, file_name: str, **departure_days: int
    ) -> list[tuple]:
        body = (
            cells(
                TRAIN_LIST,
                ticket_number=ticket,
                departure_date=f"2025-03-{day} 23:50:00",
            )
            for ticket, day in departure_days.items()
        )
        append_table_file(
            tmp_path,
            "report_rows",
            make_sheet_rows(
                date(2025, 4, drop_day), file_name, make_header(TRAIN_LIST), *body
            ),
        )
        streams.stream_report_load(
            spark, str(tmp_path), work_dir=str(tmp_path / "work")
        )
        loaded_df = Warehouse(spark, str(tmp_path / "work")).table(TRAIN_LIST).read()
        return sorted(
            (row.departure_date.day, row.ticket_number) for row in loaded_df.collect()
        )

    # The tickets are synthetic.
    existing_ticket = {
        "ticket_number": "stored",
        "departure_date": datetime(2025, 3, 11),
        TRAIN_DATE: date(2025, 3, 11),
    }
    tables = {
        "train_list": [existing_ticket],
        "train_departure_times": generate_edge_case_tables()["train_departure_times"],
    }
    for name in TABLES:
        append_table_file(tmp_path, name, tables.get(name, []))
    assert ingest_sheet(2, "first", a=11, b=12, c=13) == [
        (11, "a"),
        (12, "b"),
        (13, "c"),
    ]
    assert ingest_sheet(1, "late", older=12) == [(11, "a"), (12, "b"), (13, "c")]
    rows_after_update = ingest_sheet(2, "second", a=20, b=20, c=20)
    assert rows_after_update == [
        (11, "stored"),
        (12, "older"),
        (20, "a"),
        (20, "b"),
        (20, "c"),
    ]

    warehouse = Warehouse(spark, str(tmp_path / "work"))
    version = warehouse.table(TRAIN_LIST).versions.current().number
    assert ingest_sheet(2, "third", d=21) == [*rows_after_update, (21, "d")]
    assert warehouse.table(TRAIN_LIST).days_replaced(after=version) == {
        date(2025, 3, 21)
    }
    audit_df = warehouse.audit_trail().selectExpr(
        "day(drop_date)", "day(period)", "inserted_rows"
    )
    assert sorted(audit_df.collect()) == [(1, 12, 1), (2, 20, 3), (2, 21, 1)]


def test_sheet_backlog_is_loaded_in_bounded_batches(spark, tmp_path):
    timetable = generate_edge_case_tables()["train_departure_times"]
    for name in TABLES.keys() - {"report_rows"}:
        append_table_file(
            tmp_path, name, timetable if name == "train_departure_times" else []
        )
    # The tickets are synthetic.
    for ticket in ("a", "b"):
        row = cells(
            TRAIN_LIST, ticket_number=ticket, departure_date="2025-03-11 23:50:00"
        )
        append_table_file(
            tmp_path,
            "report_rows",
            make_sheet_rows(date(2025, 4, 1), ticket, make_header(TRAIN_LIST), row),
        )
    totals = streams.stream_report_load(
        spark, str(tmp_path), work_dir=str(tmp_path / "work"), batch_bytes=1
    )
    assert totals.select("period", "row_count").collect() == [(date(2025, 3, 11), 2)]
    assert (
        Warehouse(spark, str(tmp_path / "work")).ledger.versions.current().number == 2
    )
