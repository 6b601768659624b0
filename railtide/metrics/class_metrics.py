"""The class metrics table: 79 columns covering demand, revenue and capacity per train and class."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtide.functions.trains import available_seats
from railtide.metrics import measures
from railtide.metrics.lookups import with_calendar
from railtide.metrics.offer import TRAIN_KEY, build_train_offer, with_quota
from railtide.metrics.tickets import (
    aggregate_booked_journeys,
    get_priced_tickets,
    with_bookings,
)
from railtide.operators.aggregates import aggregate
from railtide.operators.dates import filter_date_range, add_days_clamped
from railtide.sources.schemas import CORRIDOR, NATIONALITIES, TOTAL, TRAIN_DATE

FACT_TABLES = ("train_list", "booking_payment_detailed", "occupancy_list_hist")
LOOKUP_TABLES = (
    "composition_full",
    "train_departure_times",
    "corridor_od_direction",
    "code_lists",
    "fares_prices",
    "operating_weeks",
    "calendar_days",
)

# The columns of the class metrics table, in their published order.
COLUMNS = [
    TRAIN_DATE,
    "train_number",
    "train_time",
    "class",
    CORRIDOR,
    "direction",
    "route_km",
    "train_week_day",
    "train_week_num",
    "train_year",
    "total_occupancy",
    *measures.LEVEL_TICKETS,
    "no_shown",
    "residents",
    "non_residents",
    "individuals",
    "groups",
    "total_base_price",
    "total_fees",
    "total_penalties",
    "total_amount_wo_vat",
    "total_amount_compensated",
    "available_seats",
    "passengers_km",
    "composition",
    "comparable_day",
    "seats_km",
    *measures.LEVEL_REVENUE,
    *measures.PROFILES,
    *measures.SALES_CHANNELS,
    *measures.ANTICIPATION,
    *NATIONALITIES,
    "day_category",
    "quota_long_route",
    "quota_short_routes",
    "tickets_long_route",
    "tickets_short_routes",
]

CLASS_KEY = [*TRAIN_KEY, "planned_time", "class", CORRIDOR, "direction", "route_km"]

# Roll up from OD level to train level. Quotas are included only for ODs with sales in that class.
OD_ROLLUP_AGGREGATES = {name: f"sum(`{name}`)" for name in measures.ALL_MEASURES} | {
    "composition": "max(composition)",
    "passengers_km": f"CAST(sum(occupancy_without_infants * od_km) AS {TOTAL})",
    "quota_long_route": "max(IF(od_km = route_km AND total_occupancy > 0, quota, NULL))",
    "quota_short_routes": "max(IF(od_km < route_km AND total_occupancy > 0, quota, NULL))",
    "tickets_long_route": "max(IF(od_km = route_km, occupancy_without_infants, NULL))",
    "tickets_short_routes": "max(IF(od_km < route_km, occupancy_without_infants, NULL))",
}


def compute_class_metrics(
    tables: Mapping[str, DataFrame],
    date_from: date | None = None,
    date_to: date | None = None,
    booking_slack_days: int = 0,
) -> DataFrame:
    """Compute one row of metrics per train, planned time and class for an inclusive date range.

    ``tables`` must contain ``FACT_TABLES`` and ``LOOKUP_TABLES``. A missing bound is inferred from the
    tickets. Bookings are filtered to the same range, so a passenger who boards the last train
    after midnight has no matching booking unless ``booking_slack_days`` extends that range.

    A class without tickets has null measures. Tickets are counted only if their train number is in
    five-character form; use ``capacity.train_load_factors`` to count every ticket once.
    """
    if date_from is None or date_to is None:
        min_date, max_date = (
            tables["train_list"].agg(F.min(TRAIN_DATE), F.max(TRAIN_DATE)).first()
        )
        date_from = date_from or min_date
        date_to = date_to or max_date
    if date_from is None or date_to is None:
        return _roll_up({name: table.limit(0) for name, table in tables.items()})
    filtered_tables = {
        "train_list": filter_date_range(
            tables["train_list"], TRAIN_DATE, date_from, date_to
        ),
        "composition_full": filter_date_range(
            tables["composition_full"], "train_date", date_from, date_to
        ),
        "booking_payment_detailed": filter_by_departure_date(
            tables["booking_payment_detailed"],
            date_from,
            add_days_clamped(date_to, booking_slack_days),
        ),
        "occupancy_list_hist": filter_date_range(
            tables["occupancy_list_hist"],
            "od_date",
            date_from,
            add_days_clamped(date_to, 1),
        ),
    }
    return _roll_up({**tables, **filtered_tables})


def compute_class_metrics_up_to(
    tables: Mapping[str, DataFrame], last_day: date
) -> DataFrame:
    """Compute the unbounded class metrics for train dates up to ``last_day``, reading only the required input.

    Unlike setting ``date_to``, this keeps the bookings of passengers who board the last trains after midnight.
    """
    boarding_date = F.when(F.col(TRAIN_DATE) <= last_day, F.to_date("departure_date"))
    min_date, max_date, max_boarding_date = (
        tables["train_list"]
        .agg(F.min(TRAIN_DATE), F.max(TRAIN_DATE), F.max(boarding_date))
        .first()
    )
    max_boarding_date = max_boarding_date or last_day
    filtered_tables = {
        "train_list": filter_date_range(
            tables["train_list"], TRAIN_DATE, date_to=last_day
        ),
        "composition_full": filter_date_range(
            tables["composition_full"], "train_date", date_to=last_day
        ),
        "booking_payment_detailed": filter_by_departure_date(
            tables["booking_payment_detailed"], min_date or last_day, max_boarding_date
        ),
        "occupancy_list_hist": filter_date_range(
            tables["occupancy_list_hist"], "od_date", date_to=max_boarding_date
        ),
    }
    return compute_class_metrics({**tables, **filtered_tables}, min_date, max_date)


def filter_by_departure_date(
    bookings: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Filter bookings to an inclusive departure date range, allowing Parquet predicate pushdown."""
    return bookings.filter(
        f"departure_date_time >= TIMESTAMP_NTZ '{first_day}'"
        f" AND departure_date_time < TIMESTAMP_NTZ '{last_day}' + INTERVAL 1 DAY"
    )


def _roll_up(tables: Mapping[str, DataFrame]) -> DataFrame:
    tickets = get_priced_tickets(
        tables["train_list"], tables["code_lists"], tables["fares_prices"]
    )
    journeys = aggregate_booked_journeys(
        tables["booking_payment_detailed"], tables["code_lists"]
    )
    sales = measures.aggregate_by_od(
        with_bookings(tickets, journeys), measures.ALL_MEASURES
    )
    offer = build_train_offer(
        tables["train_list"],
        tables["composition_full"],
        tables["corridor_od_direction"],
    )
    # Join quotas to the narrow offer rows first to avoid reshuffling the wide sales rows.
    ods = with_quota(offer, tables["occupancy_list_hist"]).join(
        sales, measures.OD_KEY, "left"
    )
    return with_train_attributes(
        aggregate(ods, CLASS_KEY, OD_ROLLUP_AGGREGATES), tables
    ).selectExpr(*COLUMNS)


def with_train_attributes(
    rows: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Add calendar attributes, departure time, available seats and seat-kilometres per train and class."""
    timetable = tables["train_departure_times"].withColumnRenamed(
        "departure_time", "train_time"
    )
    return (
        with_calendar(rows, tables["operating_weeks"], tables["calendar_days"])
        .join(timetable, "train_number", "left")
        .withColumn("available_seats", available_seats())
        .withColumn(
            "seats_km", (F.col("available_seats") * F.col("route_km")).cast(TOTAL)
        )
    )
