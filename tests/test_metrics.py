import re
from datetime import date, timedelta
from math import ceil, floor

import pytest
from pyspark.errors import AnalysisException

from railtide.metrics import ridership
from railtide.metrics.class_metrics import (
    FACT_TABLES,
    LOOKUP_TABLES,
    compute_class_metrics,
    compute_class_metrics_up_to,
)
from railtide.metrics.daily import build_daily_frame
from railtide.metrics.sql_view import create_class_metrics_view
from railtide.plans import metrics
from railtide.sources.schemas import TRAIN_DATE
from railtide.sources.tables import cast_to_schema, read_demand, read_tables
from tests.awkward import write_tables
from tests.line import DAY, LINE_LOOKUP_TABLES, NOON, booking, make_ticket
from tests.support import assert_same_rows, connect_duckdb, get_physical_plan


@pytest.fixture
def metrics_of(spark, tmp_path):
    """Return a function that computes class metrics for the synthetic rail line."""

    def compute(tables, **options):
        folder = write_tables(tmp_path, LINE_LOOKUP_TABLES | tables)
        return compute_class_metrics(
            read_tables(spark, folder, *FACT_TABLES, *LOOKUP_TABLES), **options
        )

    return compute


def test_class_without_tickets_has_seats_but_null_measures(metrics_of):
    plan = {"train_date": DAY, "train_number": "1", "composition": 2}
    tickets = [make_ticket("1"), make_ticket("1"), make_ticket("2", profile="Infant")]
    result = metrics_of({"train_list": tickets, "composition_full": [plan]})
    business, economy = result.orderBy("class").collect()
    assert len(result.columns) == 79
    assert (
        business.available_seats,
        business.total_occupancy,
        business.total_fees,
    ) == (226, None, None)
    assert (economy.total_occupancy, economy.passengers_km, economy.seats_km) == (
        2,
        100,
        60_800,
    )
    assert (
        economy.individuals,
        economy.residents,
        economy.tickets_without_operation_date_time,
    ) == (2, 0, 2)
    daily = build_daily_frame(result).first()
    assert (
        daily.passengers,
        daily.number_of_services,
        daily.revenue,
        daily.price_mix_ratio,
    ) == (2, 2, 80, 1)


def test_two_residencies_double_count_ticket_and_two_planned_times_duplicate_train(
    metrics_of,
):
    ticket = make_ticket("1")
    tables = {
        "train_list": [ticket],
        "booking_payment_detailed": [
            booking(ticket, document_type="Card"),
            booking(ticket),
        ],
        "composition_full": [
            {"train_date": DAY, "train_number": "00001", "train_time": time}
            for time in ("08:00:00", None)
        ],
    }
    result = (
        metrics_of(tables)
        .filter("class = 'Economy'")
        .select("total_occupancy", "residents", "non_residents")
    )
    assert result.collect() == [(2, 1, 1)] * 2


@pytest.mark.parametrize(("slack", "unmatched"), [(0, 1), (1, 0)])
def test_bookings_after_last_train_date_match_only_with_slack(
    metrics_of, slack, unmatched
):
    late_ticket = make_ticket("1", departure_date=NOON + timedelta(hours=13))
    result = metrics_of(
        {
            "train_list": [late_ticket],
            "booking_payment_detailed": [booking(late_ticket)],
        },
        booking_slack_days=slack,
    )
    assert (
        result.filter("class = 'Economy'").first().tickets_without_operation_date_time
        == unmatched
    )


def test_date_range_matches_filtered_full_result(spark, small_dir):
    tables = read_tables(spark, small_dir, *FACT_TABLES, *LOOKUP_TABLES)
    start_date = date(2025, 1, 1)
    end_date = date(2025, 3, 31)
    full_df = compute_class_metrics(tables)
    bounded_df = compute_class_metrics(
        tables, start_date, end_date, booking_slack_days=1
    )
    assert not bounded_df.isEmpty()
    assert_same_rows(
        bounded_df, full_df.filter(full_df[TRAIN_DATE].between(start_date, end_date))
    )


def check_date_bound_pushdown(df) -> list[bool]:
    """Return, for each fact table scan, whether an upper date bound is pushed down."""
    scans = [
        line
        for line in get_physical_plan(df).splitlines()
        if re.search(rf"({'|'.join(FACT_TABLES)})\.parquet", line)
    ]
    return [
        bool(
            re.search(
                r"PushedFilters: .*LessThan(OrEqual)?\(\w+,2025-03-(29|30|31)", line
            )
        )
        for line in scans
    ]


@pytest.fixture
def awkward_inputs(spark, awkward_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "10000")
    tables = read_tables(session, awkward_dir, *FACT_TABLES, *LOOKUP_TABLES)
    return tables | {
        "train_list": tables["train_list"].filter(
            f"date(departure_date) <= {TRAIN_DATE} + 1"
        )
    }


def test_end_date_is_pushed_down_to_every_scan_without_changing_results(awkward_inputs):
    bounded_df = compute_class_metrics_up_to(awkward_inputs, date(2025, 3, 29))
    full_df = compute_class_metrics(awkward_inputs)
    assert check_date_bound_pushdown(bounded_df) == [True] * 4
    assert_same_rows(
        bounded_df, full_df.filter(full_df[TRAIN_DATE] <= date(2025, 3, 29))
    )


def test_sql_view_respects_session_variables(awkward_inputs):
    session = awkward_inputs["train_list"].sparkSession
    create_class_metrics_view(awkward_inputs)
    session.sql(
        "SET VARIABLE date_from = DATE '2025-03-28', date_to = DATE '2025-03-29'"
    )
    for slack in (0, 1):
        session.sql(f"SET VARIABLE booking_slack_days = {slack}")
        result = session.sql("SELECT * FROM class_metrics_by_dates")
        assert check_date_bound_pushdown(result) == [True] * 5
        assert_same_rows(
            result,
            compute_class_metrics(
                awkward_inputs, date(2025, 3, 28), date(2025, 3, 29), slack
            ),
        )


def test_daily_frame_falls_back_to_latest_snapshot(spark, small_dir, tmp_path, caplog):
    options = {"corridor": "QRV-WDH", "work_dir": str(tmp_path)}
    missing_dir = str(tmp_path / "missing")
    with pytest.raises(AnalysisException):
        metrics.daily_corridor_frame(spark, missing_dir, **options)
    fresh_df = metrics.daily_corridor_frame(spark, small_dir, **options)
    assert (
        metrics.daily_corridor_frame(
            spark, small_dir, last_day=date(2025, 1, 1), **options
        ).count()
        < fresh_df.count()
    )
    fallback_df = metrics.daily_corridor_frame(spark, missing_dir, **options)
    assert fresh_df.select("corridor_name").distinct().collect() == [("QRV-WDH",)]
    assert fallback_df.schema == fresh_df.schema
    assert_same_rows(fallback_df, fresh_df)
    assert "last snapshot" in caplog.text
    assert (
        cast_to_schema(fresh_df, "daily_demand").dtypes
        == read_demand(spark, small_dir).dtypes
    )


def test_small_distinct_counts_are_exact(spark, any_dir):
    expected = connect_duckdb(any_dir).sql(
        f"""SELECT od, date_trunc('month', {TRAIN_DATE})::DATE AS month_start, count(*) AS ticket_rows,
                   count(DISTINCT document) AS travellers, count(DISTINCT booking_code) AS bookings
            FROM train_list WHERE compensation_type IS DISTINCT FROM 'Canceled Train' GROUP BY ALL"""
    )
    assert_same_rows(metrics.approx_distinct_travellers(spark, any_dir), expected)


def test_large_distinct_counts_are_within_tolerance_and_ignore_duplicates_and_order(
    spark,
):
    tickets = spark.range(300_000, numPartitions=1).selectExpr(
        "string(id % 3) AS od",
        f"DATE '2025-01-01' AS {TRAIN_DATE}",
        "string(NULL) AS compensation_type",
        "CASE id % 3 WHEN 0 THEN string(id % 60000) WHEN 1 THEN '' END AS document",
        "string(id) AS booking_code",
    )
    estimates = ridership.estimate_distinct_travellers(tickets).drop("ticket_rows")
    rows = estimates.orderBy("od").collect()
    assert [row.travellers for row in rows] == pytest.approx([20_000, 1, 0], rel=0.05)
    assert [row.bookings for row in rows] == pytest.approx([100_000] * 3, rel=0.05)
    estimates_with_duplicates = ridership.estimate_distinct_travellers(
        tickets.union(tickets).repartition(5)
    )
    assert_same_rows(estimates_with_duplicates.drop("ticket_rows"), estimates)


def test_anticipation_quantile_rank_error_is_within_one_percent(spark, any_dir):
    journeys = connect_duckdb(any_dir).sql(
        """SELECT od, class, list(hours ORDER BY hours) FROM (
               SELECT od, class, epoch(departure_date_time - min(operation_date_time)) / 3600 AS hours
               FROM booking_payment_detailed
               GROUP BY ticket_number, departure_date_time, train_number, od, class)
           GROUP BY ALL"""
    )
    hours_by_group = {
        (od, travel_class): hours for od, travel_class, hours in journeys.fetchall()
    }
    rows = metrics.approx_anticipation_quantiles(spark, any_dir).collect()
    assert len(rows) == len(hours_by_group)
    for od, travel_class, count, *estimates in rows:
        hours = hours_by_group[od, travel_class]
        assert count == len(hours)
        for quantile, estimate in zip((0.1, 0.5, 0.9, 0.99), estimates):
            lower_bound = hours[max(floor((quantile - 0.01) * count), 1) - 1]
            upper_bound = hours[min(ceil((quantile + 0.01) * count) + 1, count) - 1]
            assert lower_bound <= estimate <= upper_bound
