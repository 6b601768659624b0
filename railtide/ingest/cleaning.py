"""Conversion of raw staged cells into typed table rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtide.functions.phones import clean_telephone
from railtide.functions.trains import (
    service_date,
    line_segment,
    train_departure,
    train_key,
)
from railtide.ingest.reports import OCCUPANCY, TRAIN_LIST, Report
from railtide.metrics.lookups import with_train_hour
from railtide.sources.schemas import TRAIN_DATE
from railtide.sources.workspace import materialize


def clean_rows(staged_df: DataFrame, report: Report, timetable: DataFrame) -> DataFrame:
    """Parse a report's staged rows into typed columns, keeping ``drop_date`` and adding derived columns."""
    typed_df = staged_df.selectExpr("drop_date", *report.values())
    if report is TRAIN_LIST:
        return _with_schedule(
            typed_df.withColumn("telephone", clean_telephone()), timetable
        )
    if report is OCCUPANCY:
        return typed_df.withColumns(
            {"data_date": F.col("drop_date"), "train_key": train_key("od_date")}
        )
    return typed_df


def _with_schedule(tickets: DataFrame, timetable: DataFrame) -> DataFrame:
    return (
        with_train_hour(tickets, timetable)
        .selectExpr(
            *tickets.columns,
            "train_hour",
            "date(departure_date) AS departure_date_short"
        )
        .withColumns(
            {
                "train_od_short": F.concat_ws(" - ", "train_number", "od"),
                "stretch": line_segment(),
                "week_day": F.dayname("departure_date_short"),
                "week_num": F.weekofyear("departure_date_short"),
                "train_key": train_key("departure_date_short"),
                "train_departure_date_time": train_departure("departure_date"),
            }
        )
        .withColumn(TRAIN_DATE, F.to_date("train_departure_date_time"))
        .withColumn("service_train_departure_date_short", service_date(TRAIN_DATE))
    )


def with_first_purchase(
    tickets: DataFrame, booking_payment_detailed: DataFrame
) -> DataFrame:
    """Add the timestamp and date of each ticket's earliest booking operation.

    A drop is much smaller than the booking history, so the history is filtered to the drop's tickets
    before aggregation. The ticket numbers are materialised first, which gives Spark the size estimate
    it needs to broadcast them instead of shuffling the whole history.
    """
    join_keys = ["ticket_number"]
    ticket_numbers_df = materialize(tickets.select(*join_keys), "ticket-numbers")
    first_purchases_df = (
        booking_payment_detailed.join(ticket_numbers_df, join_keys, "left_semi")
        .groupBy(*join_keys)
        .agg(F.min("operation_date_time").alias("operation_date_time"))
    )
    return tickets.join(first_purchases_df, join_keys, "left").selectExpr(
        *tickets.columns,
        "operation_date_time",
        "date(operation_date_time) AS operation_date"
    )
