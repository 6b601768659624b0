"""Jobs that compute metrics from the stored tickets, bookings and occupancy snapshots."""

from datetime import date
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

from pyspark.sql import DataFrame, SparkSession

from railtide.functions.trains import pad_train_number
from railtide.ingest.loader import load_new_files
from railtide.ingest.warehouse import Warehouse
from railtide.metrics import (
    capacity,
    daily,
    measures,
    offer,
    refresh,
    ridership,
    tickets,
)
from railtide.metrics.class_metrics import (
    FACT_TABLES,
    LOOKUP_TABLES,
    compute_class_metrics,
    compute_class_metrics_up_to,
)
from railtide.metrics.lookups import with_calendar
from railtide.operators.aggregates import aggregate
from railtide.operators.dates import filter_date_range
from railtide.sources.schemas import CORRIDOR, TRAIN_DATE
from railtide.sources.snapshots import compute_with_snapshot_fallback
from railtide.sources.tables import read_table, read_tables
from railtide.sources.workspace import new_temp_path, get_checkpoint_dir


def class_metrics_by_dates(
    spark: SparkSession,
    data_dir: str,
    *,
    date_from: date | None = None,
    date_to: date | None = None,
    booking_slack_days: int = 0,
) -> DataFrame:
    """Compute 79 demand, revenue and capacity columns for each train and class in a date range.

    ``booking_slack_days`` extends the booking lookup to passengers who board after midnight at the
    end of the range.
    """
    tables = read_tables(spark, data_dir, *FACT_TABLES, *LOOKUP_TABLES)
    return compute_class_metrics(tables, date_from, date_to, booking_slack_days)


def daily_corridor_frame(
    spark: SparkSession,
    data_dir: str,
    *,
    last_day: date = daily.LAST_REFRESHED_DAY,
    corridor: str | None = None,
    warehouse_dir: str | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Aggregate tickets to one row per corridor and day for the models and dashboards.

    If ``warehouse_dir`` is given, the class metrics written there by a refresh are read instead.
    The result is saved as a snapshot. If the source cannot be read, the job falls back to the latest
    snapshot for the same corridors so that downstream consumers keep working. The default
    ``work_dir`` is derived from the source path so that later runs can find that snapshot.
    """

    def compute_daily_frame() -> DataFrame:
        if warehouse_dir:
            class_metrics_df = refresh.class_metrics_table(
                Warehouse(spark, warehouse_dir)
            ).read()
        else:
            class_metrics_df = compute_class_metrics_up_to(
                read_tables(spark, data_dir, *FACT_TABLES, *LOOKUP_TABLES), last_day
            )
        return daily.build_daily_frame(class_metrics_df, last_day, corridor)

    snapshot_dir = (
        work_dir
        or f"{get_checkpoint_dir(spark)}/snapshots-{uuid5(NAMESPACE_URL, str(warehouse_dir or data_dir)).hex}"
    )
    scope = (
        "all_corridors" if corridor is None else f"corridor_{quote(corridor, safe='')}"
    )
    daily_df = compute_with_snapshot_fallback(
        spark, f"{snapshot_dir}/daily_frame/{scope}", compute_daily_frame, last_day
    )
    return daily_df.filter(daily_df[TRAIN_DATE] <= last_day)


def daily_frame_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    last_day: date | None = None,
    corridor: str | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Load the report drops, refresh the daily frame table and report which days were restated.

    Days are compared with the table's original version, before any drop was loaded. The stored table
    always covers every day and corridor; ``last_day`` and ``corridor`` only filter the returned rows.
    """
    daily_table = refresh.daily_frame_table(
        _load_and_refresh(spark, data_dir, work_dir, with_frame=True)
    )
    before_df, after_df = (
        filter_date_range(df, TRAIN_DATE, date_to=last_day)
        for df in (daily_table.read_original(), daily_table.read())
    )
    diff_df = daily.diff_daily_frames(before_df, after_df)
    return (
        diff_df if corridor is None else diff_df.filter(diff_df[CORRIDOR] == corridor)
    )


def class_metrics_refresh(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Load the report drops and recompute the class metrics for the affected train dates.

    The stored table has all 79 columns; only the main ones are returned.
    """
    refreshed_df = refresh.class_metrics_table(
        _load_and_refresh(spark, data_dir, work_dir, with_frame=False)
    ).read()
    return refreshed_df.select(
        *offer.TRAIN_KEY,
        "class",
        CORRIDOR,
        "composition",
        "total_occupancy",
        "no_shown",
        "residents",
        "tickets_without_operation_date_time",
        "total_amount_wo_vat",
        "total_amount_compensated",
        "passengers_km",
        "quota_long_route",
    )


def priced_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate tickets and add each ticket's price level, list price and profile discount."""
    return tickets.get_priced_tickets(
        **read_tables(spark, data_dir, "train_list", "code_lists", "fares_prices")
    )


def booking_ticket_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate booking operations into first purchase, residency and refunds per ticket journey."""
    return tickets.flag_split_journeys(_read_booked_journeys(spark, data_dir))


def od_passenger_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count passengers, no-shows, groups and tickets per price level by train, class and OD pair."""
    return measures.aggregate_by_od(
        _read_travelled_tickets(spark, data_dir), measures.PASSENGER_COUNTS
    )


def od_passenger_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tickets per profile, sales channel and nationality by train, class and OD pair."""
    return measures.aggregate_by_od(
        _read_travelled_tickets(spark, data_dir), measures.PASSENGER_MIX
    )


def od_revenue_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum revenue per price level by train, class and OD pair, both as paid and without promotions."""
    return measures.aggregate_by_od(priced_tickets(spark, data_dir), measures.REVENUE)


def od_booking_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate booking lead time, residency and refunds by train, class and OD pair."""
    ticket_bookings_df = tickets.with_bookings(
        _read_travelled_tickets(spark, data_dir), _read_booked_journeys(spark, data_dir)
    )
    return measures.aggregate_by_od(ticket_bookings_df, measures.BOOKING_MEASURES)


def train_offer(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every train, class and OD pair that was sold or planned, with route and distances."""
    return offer.build_train_offer(
        **read_tables(
            spark, data_dir, "train_list", "composition_full", "corridor_od_direction"
        )
    )


def latest_quota(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest seat quota for each day, OD pair, train and class from the snapshot history."""
    latest_df = offer.get_latest_snapshots(
        read_table(spark, data_dir, "occupancy_list_hist")
    )
    return latest_df.select(*offer.QUOTA_KEY, "quota", "data_date")


def train_calendar_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the operating week, day category and comparable day to each train with ticket sales."""
    trains_df = aggregate(
        read_table(spark, data_dir, "train_list"),
        [TRAIN_DATE, pad_train_number().alias("train_number")],
        {"ticket_rows": "count(*)"},
    )
    return with_calendar(
        trains_df, **read_tables(spark, data_dir, "operating_weeks", "calendar_days")
    )


def train_load_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the load factor (passenger-kilometres over seat-kilometres) for each train and class."""
    table_names = (
        "train_list",
        "composition_full",
        "corridor_od_direction",
        "code_lists",
    )
    return capacity.train_load_factors(**read_tables(spark, data_dir, *table_names))


def od_quota_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ticket counts with the current quota on long and short OD pairs to find misallocated quotas."""
    table_names = (
        "train_list",
        "occupancy_list_hist",
        "corridor_od_direction",
        "code_lists",
    )
    return capacity.compute_quota_usage(**read_tables(spark, data_dir, *table_names))


def service_day_ridership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count passengers per service day, assigning trains up to 05:00 to the previous day."""
    return ridership.service_day_ridership(
        **read_tables(
            spark, data_dir, "train_list", "train_departure_times", "code_lists"
        )
    )


def approx_distinct_travellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of travellers and bookings per OD pair and month."""
    return ridership.estimate_distinct_travellers(
        read_table(spark, data_dir, "train_list")
    )


def approx_anticipation_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of booking lead time, in hours, per OD pair and class."""
    return ridership.estimate_anticipation_quantiles(
        read_table(spark, data_dir, "booking_payment_detailed")
    )


def _load_and_refresh(
    spark: SparkSession, data_dir: str, work_dir: str | None, with_frame: bool
) -> Warehouse:
    warehouse = Warehouse(spark, work_dir or new_temp_path(spark, "warehouse"))
    lookups = read_tables(spark, data_dir, *LOOKUP_TABLES)

    def refresh_derived_tables() -> None:
        refresh.refresh_class_metrics(warehouse, lookups)
        if with_frame:
            refresh.refresh_daily_frame(warehouse)

    warehouse.create_tables(read_tables(spark, data_dir, *FACT_TABLES))
    refresh_derived_tables()
    load_new_files(
        read_table(spark, data_dir, "report_rows"),
        lookups["train_departure_times"],
        warehouse,
    )
    refresh_derived_tables()
    return warehouse


def _read_travelled_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    return tickets.get_travelled_tickets(
        **read_tables(spark, data_dir, "train_list", "code_lists")
    )


def _read_booked_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    return tickets.aggregate_booked_journeys(
        **read_tables(spark, data_dir, "booking_payment_detailed", "code_lists")
    )
