"""Deduplicate tickets to one row per travelling passenger and join them to their bookings.

Duplicates are removed by aggregation before any join, so partial aggregation reduces a heavily
duplicated ticket to one row per task before the shuffle.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railtide.functions.anticipation import band_index, lead_time_hours
from railtide.metrics.lookups import with_code_values, with_standard_price
from railtide.operators.aggregates import aggregate
from railtide.sources.schemas import TOTAL, TRAIN_DATE

# Join key between tickets and bookings; od_date is the departure date.
JOURNEY_KEY = ["ticket_number", "od_date", "train_number", "od", "class"]

# Deduplication key for tickets.
TICKET_KEY = [
    "ticket_number",
    TRAIN_DATE,
    "departure_date",
    "train_number",
    "od",
    "class",
    "profile",
    "sales_channel",
    "nationality",
    "validating_time",
    "groupyn",
    "price_level",
    "promo_price",
]
AMOUNT_COLUMNS = ["base_price", "management_fee", "payment_fee", "penalty_tariff"]

TRAVELLED_CONDITION = "compensation_type IS DISTINCT FROM 'Canceled Train'"
REFUNDED_AMOUNT_EXPR = (
    "CAST(sum(IF(compensation_status = 'Refunded', base_price + management_fee + payment_fee, NULL))"
    f" AS {TOTAL})"
)


def get_travelled_tickets(train_list: DataFrame, code_lists: DataFrame) -> DataFrame:
    """Exclude cancelled trains and deduplicate tickets, keeping the maximum of each amount column."""
    tickets = with_code_values(
        train_list.filter(TRAVELLED_CONDITION),
        code_lists,
        "fares",
        "tariff",
        "price_level",
        "promo_price",
    ).fillna({"groupyn": "No", "promo_price": "N"})
    return aggregate(
        tickets, TICKET_KEY, {column: f"max({column})" for column in AMOUNT_COLUMNS}
    )


def get_priced_tickets(
    train_list: DataFrame, code_lists: DataFrame, fares_prices: DataFrame
) -> DataFrame:
    """Return travelled tickets with their standard price and the fraction of it that their profile pays."""
    tickets = with_standard_price(
        get_travelled_tickets(train_list, code_lists), fares_prices
    )
    return with_code_values(
        tickets,
        code_lists,
        "profiles",
        "profile",
        "economy_discount",
        "business_discount",
    ).selectExpr(
        *TICKET_KEY,
        "standard_price",
        "CASE class WHEN 'Economy' THEN economy_discount WHEN 'Business' THEN business_discount END"
        " AS discount",
        *AMOUNT_COLUMNS,
    )


def aggregate_booked_journeys(
    booking_payment_detailed: DataFrame, code_lists: DataFrame
) -> DataFrame:
    """Compute the first purchase time, operation count and refunds per journey and document residency."""
    operations = (
        with_code_values(
            booking_payment_detailed,
            code_lists,
            "residency",
            "document_type",
            "residency",
        )
        .withColumnRenamed("residency", "listed_residency")
        .withColumn("od_date", F.to_date("departure_date_time"))
    )
    return aggregate(
        operations,
        [*JOURNEY_KEY, "listed_residency"],
        {
            "residency": "coalesce(listed_residency, 'Not Resident')",
            "operation_date_time": "min(operation_date_time)",
            "operations": "count(*)",
            "amount_compensated": REFUNDED_AMOUNT_EXPR,
        },
    )


def flag_split_journeys(journeys: DataFrame) -> DataFrame:
    """Flag journeys booked under multiple residencies. Each window partition has one row per residency."""
    return journeys.withColumn(
        "split_journey", F.count("*").over(Window.partitionBy(*JOURNEY_KEY)) > 1
    )


def with_bookings(tickets: DataFrame, journeys: DataFrame) -> DataFrame:
    """Add residency, refunds and the lead time band. Split journeys fan out to one row per residency."""
    return (
        tickets.withColumn("od_date", F.to_date("departure_date"))
        .join(journeys, JOURNEY_KEY, "left")
        .withColumn(
            "hours_ahead", lead_time_hours("departure_date", "operation_date_time")
        )
        .withColumn("band_index", band_index(F.col("hours_ahead")))
    )
