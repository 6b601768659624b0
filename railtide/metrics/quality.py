"""Data quality checks for issues in the stored tables that would distort the metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtide.functions.phones import STORED_LENGTH, clean_telephone, national_number
from railtide.functions.trains import SEATS_PER_UNIT, pad_train_number
from railtide.metrics.offer import TRAIN_KEY
from railtide.metrics.tickets import JOURNEY_KEY, TRAVELLED_CONDITION
from railtide.operators.aggregates import aggregate
from railtide.operators.joins import join_summary
from railtide.sources.schemas import CORRIDOR, TOTAL, TRAIN_DATE

CODED_COLUMNS = [
    "class",
    "tariff",
    "profile",
    "sales_channel",
    "nationality",
    "groupyn",
    "compensation_type",
]


def count_code_values(train_list: DataFrame) -> DataFrame:
    """Return the row count, share and date range of each value in each coded ticket column."""
    value_counts = aggregate(
        train_list.unpivot(TRAIN_DATE, CODED_COLUMNS, "column_name", "code"),
        ["column_name", "code"],
        {
            "row_count": "count(*)",
            "first_date": f"min({TRAIN_DATE})",
            "last_date": f"max({TRAIN_DATE})",
        },
    )
    share = F.col("row_count") / train_list.select(F.count("*")).scalar()
    return value_counts.select(
        "column_name",
        "code",
        "row_count",
        share.alias("share"),
        "first_date",
        "last_date",
    )


def find_unmatched_journeys(
    train_list: DataFrame, booking_payment_detailed: DataFrame
) -> DataFrame:
    """Find journeys present in only one table and flag whether the ticket number exists in the other."""
    tickets = train_list.withColumn("od_date", F.to_date("departure_date"))
    bookings = booking_payment_detailed.withColumn(
        "od_date", F.to_date("departure_date_time")
    )
    journey_rows = tickets.selectExpr(*JOURNEY_KEY, "true AS is_ticket").union(
        bookings.selectExpr(*JOURNEY_KEY, "false")
    )
    unmatched_journeys = aggregate(
        journey_rows,
        JOURNEY_KEY,
        {"ticket_rows": "count_if(is_ticket)", "row_count": "count(*)"},
    ).filter("ticket_rows IN (0, row_count)")
    # Most tickets are in both tables, so joining against the unmatched ones keeps that side of the join small.
    unmatched_tickets = aggregate(
        journey_rows,
        ["ticket_number"],
        {"one_sided": "bool_and(is_ticket) = bool_or(is_ticket)"},
    ).filter("one_sided")
    return join_summary(
        unmatched_journeys, unmatched_tickets, ["ticket_number"], "left"
    ).selectExpr(
        *JOURNEY_KEY,
        "IF(ticket_rows > 0, 'train_list', 'booking_payment_detailed') AS found_in",
        "row_count",
        "one_sided IS NULL AS ticket_known",
    )


def find_plan_conflicts(
    train_list: DataFrame, composition_full: DataFrame
) -> DataFrame:
    """Find trains with missing, duplicate or conflicting plan data, and planned trains without sales."""
    padded_number = pad_train_number().alias("train_number")
    sold = aggregate(
        train_list, [TRAIN_DATE, padded_number], {"ticket_rows": "count(*)"}
    )
    planned = aggregate(
        composition_full.withColumn("entry", F.struct("train_number", "train_time")),
        [F.col("train_date").alias(TRAIN_DATE), padded_number],
        {
            "plan_entries": "count(DISTINCT entry)",
            "compositions": "count(DISTINCT composition)",
        },
    )
    problem = (
        F.when(F.col("plan_entries") == 0, "not_planned")
        .when(F.col("plan_entries") > 1, "planned_twice")
        .when(F.col("compositions") > 1, "composition_differs")
        .when(F.col("compositions") == 0, "no_composition")
        .when(F.col("ticket_rows") == 0, "not_sold")
    )
    return (
        sold.join(planned, TRAIN_KEY, "full")
        .fillna(0)
        .select(
            *TRAIN_KEY,
            problem.alias("problem"),
            "ticket_rows",
            "plan_entries",
            "compositions",
        )
        .filter("problem IS NOT NULL")
    )


def with_exclusion_reason(travelled_tickets: DataFrame) -> DataFrame:
    """Add the reason a ticket is excluded from the class metrics (``number`` or ``class``); null if included."""
    number_reason = F.when(F.col("train_number") != pad_train_number(), "number")
    return travelled_tickets.withColumn(
        "lost_by", number_reason.when(~F.col("class").isin(*SEATS_PER_UNIT), "class")
    )


def reconcile_passengers(
    train_list: DataFrame, flagged_tickets: DataFrame, class_metrics: DataFrame
) -> DataFrame:
    """Reconcile raw ticket rows, tickets from ``with_exclusion_reason`` and reported passengers per train."""
    group_columns = [TRAIN_DATE, pad_train_number().alias("train_number")]
    row_counts = aggregate(
        train_list,
        group_columns,
        {
            "ticket_rows": "count(*)",
            "cancelled_rows": f"count_if(NOT ({TRAVELLED_CONDITION}))",
        },
    )
    ticket_totals = aggregate(
        flagged_tickets,
        group_columns,
        {
            "tickets": "count(*)",
            "lost_by_number": "count_if(lost_by = 'number')",
            "lost_by_class": "count_if(lost_by = 'class')",
            "lost_revenue": f"CAST(sum(nvl2(lost_by, base_price + management_fee + payment_fee, 0)) AS {TOTAL})",
        },
    )
    reported_totals = aggregate(
        class_metrics,
        TRAIN_KEY,
        {
            "reported_passengers": "sum(total_occupancy)",
            "without_corridor": f"sum(nvl2({CORRIDOR}, 0, total_occupancy))",
        },
    )
    overcount_expr = "reported_passengers - tickets + lost_by_number + lost_by_class AS counted_again"
    source_totals = row_counts.join(ticket_totals, TRAIN_KEY, "left")
    reconciliation = source_totals.join(reported_totals, TRAIN_KEY, "left").fillna(0)
    return reconciliation.selectExpr(
        *source_totals.columns,
        overcount_expr,
        "reported_passengers",
        "without_corridor",
    )


def clean_phone_numbers(booking_payment_detailed: DataFrame) -> DataFrame:
    """Normalize each ticket's distinct phone numbers to the storage format and flag those that are truncated."""
    return (
        booking_payment_detailed.select("ticket_number", "prefix", "telephone")
        .distinct()
        .withColumns(
            {
                "clean_telephone": clean_telephone(),
                "truncated": F.coalesce(
                    F.length(national_number()) > STORED_LENGTH, F.lit(False)
                ),
            }
        )
    )
