"""Booking lead time: how long before departure a ticket was bought."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class LeadTimeBand(NamedTuple):
    label: str
    column: str
    below_hours: int | None


# Booking lead time bands. Upper bounds are exclusive.
LEAD_TIME_BANDS = (
    LeadTimeBand("under_1h", "tickets_less_one_hour", 1),
    LeadTimeBand("1_6h", "tickets_between_1_and_6_hours", 6),
    LeadTimeBand("6_12h", "tickets_between_6_and_12_hours", 12),
    LeadTimeBand("12_24h", "tickets_between_12_and_24_hours", 24),
    LeadTimeBand("24_48h", "tickets_between_24_and_48_hours", 48),
    LeadTimeBand("48_72h", "tickets_between_48_and_72_hours", 72),
    LeadTimeBand("72_168h", "tickets_between_72_hours_and_1_week", 168),
    LeadTimeBand("168_336h", "tickets_between_1_and_2_weeks", 336),
    LeadTimeBand("from_336h", "tickets_more_than_2_weeks", None),
)
UNKNOWN_BAND = LeadTimeBand("unknown", "tickets_without_operation_date_time", None)


def lead_time_hours(departure_column: str, purchase_column: str) -> Column:
    """Return the wall-clock hours from purchase to departure, negative for a sale after departure."""
    seconds = (F.col(departure_column) - F.col(purchase_column)).cast("decimal(18,6)")
    return seconds.cast("double") / 3600


def band_index(hours: Column) -> Column:
    """Return the lead time's index in ``LEAD_TIME_BANDS``, or null if the purchase time is unknown."""
    index_expr = F.when(hours < LEAD_TIME_BANDS[0].below_hours, 0)
    for index, band in enumerate(LEAD_TIME_BANDS[1:-1], start=1):
        index_expr = index_expr.when(hours < band.below_hours, index)
    return index_expr.when(hours.isNotNull(), len(LEAD_TIME_BANDS) - 1)
