"""Incremental refresh of the materialized class metrics and daily frame.

Each version of the class metrics records its source table versions and the dates that each source
partition affects. A refresh compares this metadata with the warehouse to find stale partitions, so
it can resume after any interruption. Dependencies are tracked as sets of dates that have rows.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtide.ingest.reports import BOOKINGS, OCCUPANCY, REPORTS, TRAIN_LIST, Report
from railtide.ingest.warehouse import Warehouse
from railtide.metrics.class_metrics import (
    compute_class_metrics,
    filter_by_departure_date,
)
from railtide.metrics.daily import build_daily_frame
from railtide.operators.dates import is_in_days
from railtide.session import run_concurrently
from railtide.sources.day_table import DayPartitionedTable
from railtide.sources.schemas import TRAIN_DATE

DayMap = dict[date, set[date]]


@dataclass(frozen=True)
class Basis:
    """Lineage of the metrics: source table versions and the dates each source partition affects.

    ``train_dates`` maps each departure day to its tickets' train dates, and ``booked_days`` maps each
    operation day to its bookings' departure days.
    """

    versions: dict[str, int] = field(default_factory=dict)
    train_dates: DayMap = field(default_factory=dict)
    booked_days: DayMap = field(default_factory=dict)

    @classmethod
    def from_note(cls, note: dict) -> "Basis":
        def parse_day_map(name: str) -> DayMap:
            return {
                date.fromisoformat(day): set(map(date.fromisoformat, days))
                for day, days in note[name].items()
            }

        return (
            cls(
                note["versions"],
                parse_day_map("train_dates"),
                parse_day_map("booked_days"),
            )
            if "booked_days" in note
            else cls()
        )

    def to_note(self) -> dict:
        def serialize_day_map(day_map: DayMap) -> dict:
            return {
                day.isoformat(): sorted(map(date.isoformat, days))
                for day, days in sorted(day_map.items())
            }

        return {
            "versions": self.versions,
            "train_dates": serialize_day_map(self.train_dates),
            "booked_days": serialize_day_map(self.booked_days),
        }

    @property
    def sold_dates(self) -> set[date]:
        """The train dates with tickets."""
        return set().union(*self.train_dates.values())

    @property
    def bounds(self) -> tuple[date | None, date | None]:
        """The first and last train date with tickets."""
        return min(self.sold_dates, default=None), max(self.sold_dates, default=None)

    def in_bounds(self, days: set[date], slack_days: int = 0) -> set[date]:
        """Return the days within ``bounds`` (inclusive), extending the upper bound by ``slack_days``."""
        min_date, max_date = self.bounds
        return {
            day
            for day in days
            if min_date and min_date <= day and (day - max_date).days <= slack_days
        }


def class_metrics_table(warehouse: Warehouse) -> DayPartitionedTable:
    """Return the materialized class metrics table, partitioned by train date."""
    return DayPartitionedTable(
        warehouse.spark, f"{warehouse.path}/class_metrics", TRAIN_DATE
    )


def daily_frame_table(warehouse: Warehouse) -> DayPartitionedTable:
    """Return the materialized daily frame table for all corridors, partitioned by date."""
    return DayPartitionedTable(
        warehouse.spark, f"{warehouse.path}/daily_demand", TRAIN_DATE
    )


def refresh_class_metrics(
    warehouse: Warehouse, lookups: Mapping[str, DataFrame], everything: bool = False
) -> set[date]:
    """Overwrite the partitions affected by loads since the last refresh and return their train dates.

    The first call builds the whole table. Set ``everything`` for a full refresh after a lookup table changes.
    """
    table = class_metrics_table(warehouse)
    table_exists = table.versions.exist()
    previous = (
        Basis.from_note(table.versions.current().note)
        if table_exists and not everything
        else Basis()
    )
    current = _get_current_basis(warehouse, previous)
    stale_dates = _find_stale_train_dates(
        warehouse, previous, current, lookups["composition_full"]
    )
    if table_exists and not previous.versions:
        stale_dates |= table.days_replaced(after=None)
    if stale_dates or not table_exists:
        metrics = compute_class_metrics(
            {**lookups, **read_fact_tables(warehouse, current, stale_dates)},
            *current.bounds,
        )
        table.replace_days(
            metrics.filter(is_in_days(TRAIN_DATE, stale_dates)),
            stale_dates,
            **current.to_note(),
        )
    return stale_dates


def refresh_daily_frame(warehouse: Warehouse) -> set[date]:
    """Overwrite the daily frame partitions whose class metrics were replaced and return their dates."""
    metrics_table = class_metrics_table(warehouse)
    daily_table = daily_frame_table(warehouse)
    processed_version = (
        daily_table.versions.current().note["metrics_version"]
        if daily_table.versions.exist()
        else None
    )
    stale_dates = metrics_table.days_replaced(after=processed_version)
    if stale_dates or processed_version is None:
        daily_frame = build_daily_frame(metrics_table.read(stale_dates), last_day=None)
        daily_table.replace_days(
            daily_frame,
            stale_dates,
            metrics_version=metrics_table.versions.current().number,
        )
    return stale_dates


def read_fact_tables(
    warehouse: Warehouse, basis: Basis, train_dates: set[date]
) -> dict[str, DataFrame]:
    """Read the fact rows needed to compute metrics for ``train_dates``, pruning all other partitions."""
    departure_days = {
        day
        for day, mapped_dates in basis.train_dates.items()
        if mapped_dates & train_dates
    }
    operation_days = {
        day
        for day, booked_days in basis.booked_days.items()
        if booked_days & departure_days
    }
    facts = {
        report.table: warehouse.table(report).read(
            partition_days, basis.versions[report.table]
        )
        for report, partition_days in (
            (TRAIN_LIST, departure_days),
            (OCCUPANCY, departure_days),
            (BOOKINGS, operation_days),
        )
    }
    bookings = (
        filter_by_departure_date(
            facts[BOOKINGS.table], min(departure_days), max(departure_days)
        )
        if departure_days
        else facts[BOOKINGS.table]
    )
    return facts | {
        BOOKINGS.table: bookings.filter(
            is_in_days("date(departure_date_time)", departure_days)
        )
    }


def _get_current_basis(warehouse: Warehouse, previous: Basis) -> Basis:
    versions = {
        report.table: warehouse.table(report).versions.current().number
        for report in REPORTS
    }

    def refresh_day_map(
        day_map: DayMap, report: Report, mapped_day_column: str
    ) -> DayMap:
        table = warehouse.table(report)
        replaced_days = table.days_replaced(after=previous.versions.get(report.table))
        new_rows = table.read(replaced_days, as_of=versions[report.table])
        new_entries = (
            new_rows.groupBy(F.to_date(report.day_column))
            .agg(F.collect_set(F.to_date(mapped_day_column)))
            .collect()
        )
        unchanged_entries = {
            day: days for day, days in day_map.items() if day not in replaced_days
        }
        return unchanged_entries | {day: set(days) for day, days in new_entries}

    day_maps = run_concurrently(
        warehouse.spark,
        lambda: refresh_day_map(previous.train_dates, TRAIN_LIST, TRAIN_DATE),
        lambda: refresh_day_map(previous.booked_days, BOOKINGS, "departure_date_time"),
    )
    return Basis(versions, *day_maps)


def _find_stale_train_dates(
    warehouse: Warehouse, previous: Basis, current: Basis, composition_full: DataFrame
) -> set[date]:
    replaced_days = {
        r: warehouse.table(r).days_replaced(after=previous.versions.get(r.table))
        for r in REPORTS
    }
    changed_booked_days = _lookup_mapped_days(
        replaced_days[BOOKINGS], previous.booked_days, current.booked_days
    )
    changed_days = (
        replaced_days[TRAIN_LIST] | replaced_days[OCCUPANCY] | changed_booked_days
    )
    planned_dates = set()
    if previous.bounds != current.bounds:
        # New bounds change which plans, bookings and quotas are in range; quotas extend one day past the upper bound.
        planned_dates = {
            day for (day,) in composition_full.select("train_date").distinct().collect()
        }
        departure_days = set(current.train_dates)
        for slack_days in (0, 1):
            changed_days |= previous.in_bounds(
                departure_days, slack_days
            ) ^ current.in_bounds(departure_days, slack_days)
    affected_plan_dates = previous.in_bounds(planned_dates) ^ current.in_bounds(
        planned_dates
    )
    return affected_plan_dates | _lookup_mapped_days(
        changed_days, previous.train_dates, current.train_dates
    )


def _lookup_mapped_days(days: set[date], *day_maps: DayMap) -> set[date]:
    return {
        mapped_day
        for day_map in day_maps
        for day in days
        for mapped_day in day_map.get(day, ())
    }
