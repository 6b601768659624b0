"""Ridership, distinct traveller and booking lead-time metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railtide.functions.anticipation import lead_time_hours
from railtide.functions.trains import pad_train_number, service_date, line_segment
from railtide.metrics.lookups import with_train_hour
from railtide.metrics.offer import TRAIN_KEY
from railtide.metrics.tickets import TRAVELLED_CONDITION, get_travelled_tickets
from railtide.operators.aggregates import aggregate
from railtide.sources.schemas import TRAIN_DATE

ANTICIPATION_PERCENTILES = (10, 50, 90, 99)
# Approximate percentiles have a relative rank error of at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000
# A theta sketch retains 2 ** 12 hashes: counts up to that are exact, larger ones have about 1.6% error.
SKETCH_LG_NOM_ENTRIES = 12


def service_day_ridership(
    train_list: DataFrame, train_departure_times: DataFrame, code_lists: DataFrame
) -> DataFrame:
    """Count passengers and trains per service date and line segment."""
    tickets = get_travelled_tickets(train_list, code_lists).withColumn(
        "train_number", pad_train_number()
    )
    trains = aggregate(
        tickets,
        TRAIN_KEY,
        {
            "tickets": "count(*)",
            "after_midnight": f"count_if(date(departure_date) > {TRAIN_DATE})",
        },
    )
    return aggregate(
        with_train_hour(trains, train_departure_times),
        [
            service_date(TRAIN_DATE).alias("service_date"),
            line_segment().alias("stretch"),
        ],
        {
            "tickets": "sum(tickets)",
            "trains": "count(DISTINCT train_number)",
            "boarded_after_midnight": "sum(after_midnight)",
            "untimed_tickets": "sum(IF(train_hour IS NULL, tickets, 0))",
        },
    )


def _estimate_distinct_count(column: str) -> Column:
    # Hash first because theta sketches ignore empty strings, which are valid values here.
    hashed = F.when(F.col(column).isNotNull(), F.xxhash64(column))
    return F.theta_sketch_estimate(F.theta_sketch_agg(hashed, SKETCH_LG_NOM_ENTRIES))


def estimate_distinct_travellers(train_list: DataFrame) -> DataFrame:
    """Estimate distinct document and booking code counts per OD and month using mergeable theta sketches."""
    return (
        train_list.filter(TRAVELLED_CONDITION)
        .groupBy("od", F.trunc(TRAIN_DATE, "month").alias("month_start"))
        .agg(
            F.count("*").alias("ticket_rows"),
            _estimate_distinct_count("document").alias("travellers"),
            _estimate_distinct_count("booking_code").alias("bookings"),
        )
    )


def estimate_anticipation_quantiles(booking_payment_detailed: DataFrame) -> DataFrame:
    """Estimate lead-time percentiles (hours from first purchase to departure) per OD and class."""
    journeys = booking_payment_detailed.groupBy(
        "ticket_number", "departure_date_time", "train_number", "od", "class"
    ).agg(F.min("operation_date_time").alias("purchase"))
    lead_time_percentiles = F.percentile_approx(
        lead_time_hours("departure_date_time", "purchase"),
        [percent / 100 for percent in ANTICIPATION_PERCENTILES],
        PERCENTILE_ACCURACY,
    )
    return (
        journeys.groupBy("od", "class")
        .agg(F.count("*").alias("journeys"), lead_time_percentiles.alias("hours"))
        .selectExpr(
            "od",
            "class",
            "journeys",
            *(
                f"hours[{i}] AS p{percent}_hours"
                for i, percent in enumerate(ANTICIPATION_PERCENTILES)
            ),
        )
    )
