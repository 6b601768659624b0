"""Incremental loading of report sheets.

Sheets arrive complete but in any order, so a file drop can span many micro-batches and an older
drop can arrive after a newer one. All loadable rows are therefore retained. Each batch recomputes
only the days of its own rows and of rows that share their deduplication key. The resulting tables
and audit trail match those of a single full load.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtide.ingest import staging
from railtide.ingest.loader import build_replacement_rows, quarantine
from railtide.ingest.reports import ROW_LOCATION_COLUMNS, REPORTS, SHEET_KEY, Report
from railtide.ingest.warehouse import Warehouse, compute_content_hashes
from railtide.operators.aggregates import aggregate
from railtide.operators.dates import is_in_days
from railtide.operators.joins import join_summary
from railtide.session import map_concurrently, run_concurrently
from railtide.sources.upsert_table import UpsertTable
from railtide.sources.workspace import materialize, temporary_results

_LOADED_DAY_KEY = ["drop_date", "report", "day"]
_SHEET_CONTENT_KEY = [*SHEET_KEY, "content_hash"]


class IncrementalReportLoader:
    """Idempotently applies micro-batches of report rows to a warehouse."""

    def __init__(self, warehouse: Warehouse, timetable: DataFrame):
        self.spark = warehouse.spark
        self.warehouse = warehouse
        self.timetable = timetable
        # Report and day are determined by the rest of the key, but including them enables predicate pushdown.
        self.received = UpsertTable(
            self.spark,
            f"{warehouse.path}/received_rows",
            [*ROW_LOCATION_COLUMNS, "content_hash", "report", "day"],
        )

    def load(self, sheets: DataFrame) -> None:
        """Archive, quarantine, store and audit complete sheets. A resent sheet replaces its previous version."""
        with temporary_results(self.spark):
            hashes = materialize(compute_content_hashes(sheets), "sheet-hashes")
            archived_df = self.warehouse.archive.upsert(
                join_summary(sheets, hashes, SHEET_KEY)
            )
            hashes = self.warehouse.ledger.upsert(hashes)
            with staging.staged_rows(archived_df, self.timetable) as staged_df:
                loaded_df = join_summary(
                    staging.filter_by_outcome(staged_df, staging.LOADED),
                    hashes,
                    SHEET_KEY,
                )
                run_concurrently(
                    self.spark,
                    lambda: self.received.upsert(loaded_df),
                    lambda: quarantine(staged_df, REPORTS, self.warehouse.side_files),
                )
            affected_days = self._touched_days(hashes)
            reports = [report for report in REPORTS if report.name in affected_days]
            if counts := map_concurrently(
                self.spark, partial(self._store, affected_days), reports
            ):
                self.warehouse.record_loads(reduce(DataFrame.union, counts))

    def _touched_days(self, incoming_sheets: DataFrame) -> dict[str, list]:
        """Return, per report, the days of rows in any version of the incoming sheets and of rows sharing their key."""
        drop_dates = [
            drop_date
            for (drop_date,) in incoming_sheets.select("drop_date").distinct().collect()
        ]
        received_df = self.received.read().filter(is_in_days("drop_date", drop_dates))
        sheet_rows = join_summary(
            received_df, incoming_sheets.select(*SHEET_KEY), SHEET_KEY, "left_semi"
        )
        return dict(
            staging.find_rows_sharing_key(sheet_rows, received_df)
            .groupBy("report")
            .agg(F.collect_set("day"))
            .collect()
        )

    def _store(self, affected_days: dict[str, list], report: Report) -> DataFrame:
        """Rewrite a report's affected day partitions and return the loaded row count per drop and day."""
        days = set(affected_days[report.name])
        received_df = self.received.read().filter(F.col("report") == report.name)
        affected_df = received_df.filter(is_in_days("day", days))
        drop_dates = [
            drop_date
            for (drop_date,) in affected_df.select("drop_date").distinct().collect()
        ]
        latest_hashes = self.warehouse.ledger.read().filter(
            is_in_days("drop_date", drop_dates)
        )
        current_df = join_summary(
            received_df.filter(is_in_days("drop_date", drop_dates)),
            latest_hashes,
            _SHEET_CONTENT_KEY,
            "left_semi",
        )
        if report.key:
            current_df = staging.drop_duplicates(
                staging.find_rows_sharing_key(affected_df, current_df)
            )
        deduped_df = materialize(current_df.filter(is_in_days("day", days)), "winners")
        replacement_df = build_replacement_rows(
            deduped_df, report, self.timetable, self.warehouse
        )
        # A later sheet can move a drop's only ticket for a day to another day; restore the emptied day's original rows.
        if emptied_days := days - {
            day for (day,) in deduped_df.select("day").distinct().collect()
        }:
            restored_df = self.warehouse.table(report).read_original(emptied_days)
            replacement_df = replacement_df.unionByName(
                restored_df, allowMissingColumns=True
            )
        self.warehouse.replace_days(report, replacement_df, days)
        load_flags = affected_df.selectExpr(*_LOADED_DAY_KEY, "0 AS wins").union(
            deduped_df.selectExpr(*_LOADED_DAY_KEY, "1")
        )
        return aggregate(load_flags, _LOADED_DAY_KEY, {"row_count": "sum(wins)"})
