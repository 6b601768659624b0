"""Definitions and load rules for the three report types."""

from collections.abc import Callable
from dataclasses import dataclass

from railtide.functions.cells import truncate_to_minute, parse_cell
from railtide.sources.schemas import (
    BOOKING_FIELDS,
    OCCUPANCY_FIELDS,
    TRAIN_LIST_FIELDS,
    Field,
)

SHEET_KEY = ["drop_date", "file_name", "sheet_no"]
SOURCE_ORDER = ["file_name", "sheet_no", "row_no"]
ROW_LOCATION_COLUMNS = ["drop_date", *SOURCE_ORDER]


@dataclass(frozen=True)
class Report:
    """Schema and load rules for a report type.

    A load overwrites whole days by ``day_column``. Rows within a drop are deduplicated on ``key``,
    keeping the row with the highest ``precedence`` values, or the last in source order on a tie.
    """

    name: str
    table: str
    fields: tuple[Field, ...]
    day_column: str
    key: tuple[str, ...] = ()
    precedence: tuple[str, ...] = ()
    stored_in_minutes: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        """The report's column names in the target table."""
        return [field.name for field in self.fields]

    def value(self, column: str) -> str:
        """Return SQL that parses a typed column from a ``cells`` array in the report's column order."""
        index = self.columns.index(column)
        value = parse_cell(f"cells[{index}]", self.fields[index].type)
        return truncate_to_minute(value) if column in self.stored_in_minutes else value

    def values(self) -> list[str]:
        """Return an aliased SQL expression for each typed column."""
        return [f"{self.value(column)} AS `{column}`" for column in self.columns]


TRAIN_LIST = Report(
    name="Train List",
    table="train_list",
    fields=TRAIN_LIST_FIELDS,
    day_column="departure_date",
    key=("ticket_number",),
    precedence=("departure_date",),
    stored_in_minutes=("departure_date", "validating_time"),
)
BOOKINGS = Report(
    name="Booking Payment Detailed",
    table="booking_payment_detailed",
    fields=BOOKING_FIELDS,
    day_column="operation_date_time",
    stored_in_minutes=(
        "operation_date_time",
        "departure_date_time",
        "arrival_date_time",
    ),
)
OCCUPANCY = Report(
    name="Occupancy",
    table="occupancy_list_hist",
    fields=OCCUPANCY_FIELDS,
    day_column="od_date",
    key=("od_date", "od", "train_number", "class"),
    precedence=("ticket_reserved", "quota_configuration"),
)
REPORTS = (TRAIN_LIST, BOOKINGS, OCCUPANCY)


def case_by_report(build_expr: Callable[[Report], str]) -> str:
    """Build a SQL CASE expression on the ``report`` column, so one scan handles all three reports."""
    cases = (f"WHEN '{report.name}' THEN {build_expr(report)}" for report in REPORTS)
    return f"CASE report {' '.join(cases)} END"
