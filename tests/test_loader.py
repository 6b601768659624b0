"""Tests for report loads, their side effects, and the downstream metrics refresh. All sheets are synthetic."""

from datetime import date, datetime
from pathlib import Path
from urllib.parse import urlparse

import pytest

from railtide.ingest.loader import LoadError, load_reports
from railtide.ingest.reports import BOOKINGS, OCCUPANCY, REPORTS, TRAIN_LIST
from railtide.ingest.warehouse import Warehouse
from railtide.metrics import refresh
from railtide.metrics.class_metrics import (
    FACT_TABLES,
    LOOKUP_TABLES,
    compute_class_metrics,
)
from railtide.plans import ingest, metrics
from railtide.sources.day_table import DayPartitionedTable
from railtide.sources.schemas import TRAIN_DATE
from railtide.sources.tables import read_table, read_tables
from railtide.sources.workspace import get_checkpoint_dir
from tests.awkward import (
    to_arrow_table,
    cells,
    make_header,
    make_sheet_rows,
    write_tables,
)
from tests.line import LINE_LOOKUP_TABLES, booking, make_ticket
from tests.support import assert_loaded, assert_same_rows, connect_duckdb, run_sql_step

AUDIT_SQL = """
    SELECT drop_date, table_name, day AS period, 'insert' AS operation, count(*) AS inserted_rows
    FROM row_outcomes WHERE outcome = 'loaded' GROUP BY ALL
"""


def read_side_file(spark, path):
    assert all(file.name.endswith(".csv.gz") for file in path.rglob("part-*"))
    return spark.read.csv(str(path), header=True, multiLine=True, escape='"')


def test_load_accounts_for_every_row_and_is_idempotent(
    spark, awkward_dir, tmp_path, caplog
):
    summary = ingest.report_folder_load(
        spark, awkward_dir, work_dir=str(tmp_path)
    ).collect()
    warehouse = Warehouse(spark, str(tmp_path))
    assert_loaded(warehouse, awkward_dir)
    for report in REPORTS:
        folder = tmp_path / "side_files" / report.table
        written_counts = dict(
            read_side_file(spark, folder / "set_aside")
            .groupBy("outcome")
            .count()
            .collect()
        )
        written_counts["loaded"] = read_side_file(spark, folder / "exported").count()
        for outcome in ("rejected", "blocked", "duplicate", "loaded"):
            summary_count = sum(
                row[f"{outcome}_rows"] for row in summary if row.report == report.name
            )
            assert written_counts.get(outcome, 0) == summary_count
    for warning in (
        "a train has no departure time",
        "no row is acceptable",
        "are not consecutive",
    ):
        assert warning in caplog.text
    latest_files_sql = "FROM report_rows QUALIFY drop_date = max(drop_date) OVER (PARTITION BY file_name)"
    assert_same_rows(
        warehouse.archived_files(), connect_duckdb(awkward_dir).sql(latest_files_sql)
    )

    audit_df = warehouse.audit.read()
    assert_same_rows(
        audit_df.drop("loaded_at", "loaded_by"),
        run_sql_step(awkward_dir, "row_outcomes", AUDIT_SQL),
    )
    versions = set(tmp_path.rglob("version=*"))
    assert sorted(
        ingest.report_folder_load(spark, awkward_dir, work_dir=str(tmp_path)).collect()
    ) == sorted(summary)
    assert set(tmp_path.rglob("version=*")) == versions
    assert_loaded(warehouse, awkward_dir)
    assert_same_rows(warehouse.audit.read(), audit_df)
    assert not list(Path(urlparse(get_checkpoint_dir(spark)).path).glob("scratch-*"))


def test_report_failure_is_isolated_and_rerun_completes_load(
    spark, awkward_dir, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, str(tmp_path))
    original_replace_days = Warehouse.replace_days
    warehouse.create_tables(read_tables(spark, awkward_dir, *FACT_TABLES))

    def fail_on_bookings(self, report, *args):
        if report is BOOKINGS:
            raise OSError("disk full")
        original_replace_days(self, report, *args)

    with monkeypatch.context() as patch, pytest.raises(LoadError, match=BOOKINGS.name):
        patch.setattr(Warehouse, "replace_days", fail_on_bookings)
        ingest.report_folder_load(spark, awkward_dir, work_dir=str(tmp_path))
    assert_loaded(warehouse, awkward_dir, [TRAIN_LIST, OCCUPANCY])
    assert {row.table_name for row in warehouse.audit.read().collect()} == {
        TRAIN_LIST.table,
        OCCUPANCY.table,
    }

    ingest.report_folder_load(spark, awkward_dir, work_dir=str(tmp_path))
    assert_loaded(warehouse, awkward_dir)
    audit_df = warehouse.audit.read().drop("loaded_at", "loaded_by")
    assert_same_rows(audit_df, run_sql_step(awkward_dir, "row_outcomes", AUDIT_SQL))


def test_audit_log_records_timestamp_and_user(spark, data_dir):
    audit_df = ingest.load_audit_log(spark, data_dir)
    assert audit_df.filter("loaded_at IS NULL OR loaded_by IS NULL").isEmpty()
    assert_same_rows(
        audit_df.drop("loaded_at", "loaded_by"),
        run_sql_step(data_dir, "row_outcomes", AUDIT_SQL),
    )


def test_refreshed_metrics_match_loaded_tables_after_failure_and_retry(
    spark, any_dir, tmp_path, monkeypatch
):
    original_replace_days = DayPartitionedTable.replace_days

    def fail_on_refresh(self, *args, **kwargs):
        if kwargs and self.versions.exist():
            raise OSError("stopped")
        original_replace_days(self, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(DayPartitionedTable, "replace_days", fail_on_refresh)
        metrics.class_metrics_refresh(spark, any_dir, work_dir=str(tmp_path))
    metrics.class_metrics_refresh(spark, any_dir, work_dir=str(tmp_path))

    loaded = {name: run_sql_step(any_dir, f"loaded_{name}") for name in FACT_TABLES}
    warehouse = Warehouse(spark, str(tmp_path))
    assert_same_rows(
        refresh.class_metrics_table(warehouse).read(),
        run_sql_step(any_dir, "class_figures", **loaded),
    )
    assert (
        refresh.refresh_class_metrics(
            warehouse, read_tables(spark, any_dir, *LOOKUP_TABLES)
        )
        == set()
    )


def test_refresh_overwrites_only_affected_train_dates(spark, awkward_dir, tmp_path):
    lookups = read_tables(spark, awkward_dir, *LOOKUP_TABLES)
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.create_tables(
        {name: read_table(spark, awkward_dir, name).limit(0) for name in FACT_TABLES}
    )

    def load_and_refresh(report, *rows) -> set[int]:
        sheet_rows = make_sheet_rows(
            date(2025, 4, 1),
            "a.xlsx",
            make_header(report),
            *(cells(report, **row) for row in rows),
        )
        sheet_rows = spark.createDataFrame(to_arrow_table("report_rows", sheet_rows))
        load_reports(sheet_rows, lookups["train_departure_times"], warehouse, [report])
        refreshed_dates = refresh.refresh_class_metrics(warehouse, lookups)
        fact_tables = {
            report.table: warehouse.table(report).read() for report in REPORTS
        }
        assert_same_rows(
            refresh.class_metrics_table(warehouse).read(),
            compute_class_metrics(lookups | fact_tables),
        )
        return {train_date.day for train_date in refreshed_dates}

    # The train departs at 23:35, so a 00:30 boarding belongs to the previous train date.
    journey = {"od": "AAA-BBB", "class": "Economy"}
    times = ("24 00:30", "26 00:30", "28 23:50")
    tickets = [
        journey | {"ticket_number": time, "departure_date": f"2025-03-{time}:00"}
        for time in times
    ]
    assert load_and_refresh(TRAIN_LIST, *tickets) == set(range(23, 29))

    sale = journey | {"operation_date_time": "2025-03-01 10:00:00"}
    sales = [
        sale | {"ticket_number": time, "departure_date_time": f"2025-03-{time}:00"}
        for time in times
    ]
    assert load_and_refresh(BOOKINGS, sales[1]) == {25}
    assert load_and_refresh(BOOKINGS, sales[2]) == {25, 28}
    assert load_and_refresh(
        OCCUPANCY, journey | {"od_date": "2025-03-26 00:00:00"}
    ) == {25}
    assert load_and_refresh(
        TRAIN_LIST, journey | {"departure_date": "2025-03-24 23:50:00"}
    ) == {23, 24}


def test_daily_frame_refresh_processes_only_affected_partitions(spark, tmp_path):
    def make_existing_ticket(day: int, train_day: int) -> dict:
        return make_ticket(
            str(day),
            departure_date=datetime(2025, 1, day, 12),
            **{TRAIN_DATE: date(2025, 1, train_day)},
        )

    tickets = [
        make_existing_ticket(5, 5),
        make_existing_ticket(10, 10),
        make_existing_ticket(15, 14),
    ]
    # The last ticket has a mistyped year.
    departures = enumerate(["2025-01-10", "2025-01-10", "2025-01-15", "2205-01-01"])
    body = [
        cells(
            TRAIN_LIST,
            ticket_number=str(n),
            departure_date=f"{day} 12:00:00",
            **{"class": "Economy"},
        )
        for n, day in departures
    ]
    tables = {
        "train_list": tickets,
        "booking_payment_detailed": list(map(booking, tickets)),
    }
    folder = write_tables(
        tmp_path,
        LINE_LOOKUP_TABLES
        | tables
        | {
            "report_rows": make_sheet_rows(
                date(2025, 4, 1), "a", make_header(TRAIN_LIST), *body
            )
        },
    )
    warehouse = Warehouse(spark, str(tmp_path / "work"))

    for _ in range(2):
        result = metrics.daily_frame_refresh(spark, folder, work_dir=warehouse.path)
        assert sorted(
            result.select(
                TRAIN_DATE, "previous_passengers", "passengers", "change_kind"
            ).collect()
        ) == [
            (date(2025, 1, 5), 1, 1, "unchanged"),
            (date(2025, 1, 10), 1, 2, "restated"),
            (date(2025, 1, 14), 1, None, "removed"),
            (date(2025, 1, 15), None, 1, "added"),
            (date(2205, 1, 1), None, 1, "added"),
        ]
    daily_table = refresh.daily_frame_table(warehouse)
    assert (
        daily_table.versions.current().number == 2
        and len(daily_table.days_replaced(after=1)) == 4
    )
    warehouse_df = metrics.daily_corridor_frame(
        spark, str(tmp_path / "no tables"), warehouse_dir=warehouse.path
    )
    assert_same_rows(
        warehouse_df, daily_table.read().filter(f"year({TRAIN_DATE}) = 2025")
    )

    basis = refresh.Basis.from_note(
        refresh.class_metrics_table(warehouse).versions.current().note
    )
    input_files = refresh.read_fact_tables(
        warehouse, basis, {date(2025, 1, 5), date(2025, 1, 15)}
    )[BOOKINGS.table].inputFiles()
    assert {Path(file).parent.name for file in input_files} == {
        "day=2025-01-05",
        "day=2025-01-15",
    }
    assert (
        len(
            refresh.refresh_class_metrics(
                warehouse, read_tables(spark, folder, *LOOKUP_TABLES), everything=True
            )
        )
        == 4
    )
