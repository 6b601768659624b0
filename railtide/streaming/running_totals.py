"""Running aggregates per ticket and per day.

Each aggregation is independent of row order and batching, so it works on both streaming and batch
DataFrames. Partial aggregation before the shuffle mitigates skew from hot keys.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtide.metrics.measures import REVENUE
from railtide.metrics.tickets import REFUNDED_AMOUNT_EXPR
from railtide.operators.aggregates import aggregate

REVENUE_KEY = ["operation_date", "sales_channel"]

# Deduplication sort key, in priority order: the row that sorts highest is the ticket's latest record.
TICKET_PRECEDENCE = [
    "departure_date",
    "validating_time",
    "base_price",
    "train_number",
    "od",
    "class",
]


def aggregate_ticket_operations(booking_payment_detailed: DataFrame) -> DataFrame:
    """Return the first and last operation times, operation count and refunded amount for each ticket."""
    return aggregate(
        booking_payment_detailed,
        ["ticket_number"],
        {
            "operation_date_time": "min(operation_date_time)",
            "operation_date": "date(min(operation_date_time))",
            "last_operation_date_time": "max(operation_date_time)",
            "operations": "count(*)",
            "amount_compensated": REFUNDED_AMOUNT_EXPR,
        },
    )


def get_latest_tickets(train_list: DataFrame) -> DataFrame:
    """Return the latest record for each ticket, with the number of duplicates dropped."""
    return (
        train_list.groupBy("ticket_number")
        .agg(
            F.max(F.struct(*TICKET_PRECEDENCE)).alias("latest"),
            (F.count("*") - 1).alias("dropped_rows"),
        )
        .select("ticket_number", "latest.*", "dropped_rows")
    )


def aggregate_daily_revenue(booking_payment_detailed: DataFrame) -> DataFrame:
    """Aggregate revenue, fees, penalties and refunds by operation date and sales channel."""
    return aggregate(
        booking_payment_detailed.withColumn(
            "operation_date", F.to_date("operation_date_time")
        ),
        REVENUE_KEY,
        {
            "operations": "count(*)",
            **{
                name: REVENUE[name]
                for name in ("total_base_price", "total_fees", "total_penalties")
            },
            "total_amount_compensated": REFUNDED_AMOUNT_EXPR,
        },
    )
