"""Jobs that run data quality checks on the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from railtide.metrics import quality
from railtide.metrics.class_metrics import (
    FACT_TABLES,
    LOOKUP_TABLES,
    compute_class_metrics,
)
from railtide.metrics.tickets import get_travelled_tickets
from railtide.sources.snapshots import write_snapshot
from railtide.sources.tables import read_table, read_tables
from railtide.sources.workspace import new_temp_path


def ticket_code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the categorical ticket columns to detect misspelt and new codes early."""
    return quality.count_code_values(read_table(spark, data_dir, "train_list"))


def ticket_booking_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unmatched tickets and bookings. Tickets without a booking have no residency or purchase time."""
    return quality.find_unmatched_journeys(
        **read_tables(spark, data_dir, "train_list", "booking_payment_detailed")
    )


def train_plan_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List trains with no plan, no sales or duplicate plans, which cause missing or double-counted metrics."""
    return quality.find_plan_conflicts(
        **read_tables(spark, data_dir, "train_list", "composition_full")
    )


def class_metrics_reconciliation(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Reconcile tickets with the class metrics per train, accounting for excluded and overcounted tickets.

    Excluded tickets are written to ``lost_tickets`` in ``work_dir`` with their exclusion reason.
    """
    tables = read_tables(spark, data_dir, *FACT_TABLES, *LOOKUP_TABLES)
    tickets_df = quality.with_exclusion_reason(
        get_travelled_tickets(tables["train_list"], tables["code_lists"])
    )
    write_snapshot(
        tickets_df.filter("lost_by IS NOT NULL"),
        f"{work_dir or new_temp_path(spark, 'quality')}/lost_tickets",
    )
    return quality.reconcile_passengers(
        tables["train_list"], tickets_df, compute_class_metrics(tables)
    )


def booking_phone_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip prefixes and dashes from passenger phone numbers and flag those too long to store."""
    return quality.clean_phone_numbers(
        read_table(spark, data_dir, "booking_payment_detailed")
    )
