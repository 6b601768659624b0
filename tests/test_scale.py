"""Tests for the physical plan properties that let jobs scale to large or skewed input."""

import re

import pytest
from pyspark.sql import functions as F

from railtide.catalogue import discover_jobs
from railtide.ingest.cleaning import with_first_purchase
from railtide.ingest.reports import OCCUPANCY
from railtide.ingest.sheets import summarise_sheets
from railtide.metrics import measures
from railtide.metrics.tickets import (
    aggregate_booked_journeys,
    get_travelled_tickets,
    with_bookings,
)
from railtide.operators.duplicates import deduplicate_keep_last, with_dedup_winner
from railtide.operators.series import repartition_by_corridor
from railtide.sources.tables import read_table
from railtide.sources.workspace import materialize
from tests.awkward import cells, make_header
from tests.support import get_physical_plan


@pytest.fixture(scope="module")
def no_broadcasts(spark):
    """Return a session with automatic broadcast joins disabled and a low AQE skew threshold."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    session.conf.set("spark.sql.shuffle.partitions", "64")
    session.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return session


def make_skewed_df(session):
    return session.range(90_000, numPartitions=8).withColumn(
        "key", F.expr("IF(id % 3 = 0, -1, id)")
    )


def test_dedup_winner_join_splits_skewed_key(no_broadcasts):
    df = make_skewed_df(no_broadcasts)
    result = with_dedup_winner(df, df, ["key"], ["id"]).selectExpr(
        "id", "winner.id AS winner"
    )
    assert {(row.id % 3, row.winner) for row in result.collect()} == {
        (0, 89_997),
        (1, None),
        (2, None),
    }
    assert "skew=true" in get_physical_plan(result)


def test_booking_join_splits_skewed_journey(no_broadcasts, small_dir):
    def make_skewed_table(name: str):
        template_row = (
            read_table(no_broadcasts, small_dir, name)
            .limit(1)
            .select(F.struct("*"))
            .scalar()
        )
        df = (
            make_skewed_df(no_broadcasts)
            .withColumn("row", template_row)
            .select("id", "key", "row.*")
        )
        departure = F.expr("TIMESTAMP_NTZ '2025-01-01 12:00:00'")
        return df.withColumns(
            dict.fromkeys(
                ["train_number", "od", "class", "compensation_type"], F.lit("x")
            )
            | dict.fromkeys(["departure_date", "departure_date_time"], departure)
            | {
                "ticket_number": F.expr("string(key)"),
                "nationality": F.expr("md5(string(id))"),
            }
        )

    codes = read_table(no_broadcasts, small_dir, "code_lists").hint("broadcast")
    tickets, bookings = (
        materialize(make_skewed_table(name), name)
        for name in ("train_list", "booking_payment_detailed")
    )
    joined_df = with_bookings(
        get_travelled_tickets(tickets, codes),
        aggregate_booked_journeys(bookings, codes),
    )
    result = measures.aggregate_by_od(
        joined_df, measures.BOOKING_MEASURES | measures.PASSENGER_MIX
    )
    assert [
        (row.total_occupancy, row.tickets_without_operation_date_time)
        for row in result.collect()
    ] == [(90_000, 0)]
    assert re.search(r"skew=true\) \[ticket_number", get_physical_plan(result))


def test_header_join_splits_skewed_sheet(no_broadcasts):
    df = make_skewed_df(no_broadcasts).select(
        F.current_date().alias("drop_date"),
        F.expr("string(key) AS file_name"),
        F.expr("1 AS sheet_no"),
        F.expr("int(id + 1) AS row_no"),
        F.when(F.col("id") == 0, F.lit(make_header(OCCUPANCY)))
        .otherwise(F.lit(cells(OCCUPANCY)))
        .alias("cells"),
    )
    accepted_total_df = summarise_sheets(materialize(df, "sheets")).agg(
        F.sum("accepted_rows")
    )
    assert accepted_total_df.collect() == [(29_999,)]
    assert "skew=true" in get_physical_plan(accepted_total_df)


def test_duplicates_are_dropped_before_shuffle(no_broadcasts):
    deduplicated_df = deduplicate_keep_last(
        make_skewed_df(no_broadcasts), ["key"], ["id"]
    )
    assert re.search(
        r"Exchange.*\n.*WindowGroupLimit.*Partial", get_physical_plan(deduplicated_df)
    )
    assert deduplicated_df.where("key = -1").collect() == [(89_997, -1)]


@pytest.mark.parametrize(
    "name",
    [
        "class_metrics_by_dates",
        "train_load_factors",
        "od_quota_usage",
        "service_day_ridership",
        "ticket_booking_reconciliation",
        "train_plan_conflicts",
        "report_column_faults",
        "comparable_day_growth",
        "linear_outlier_days",
    ],
)
def test_jobs_use_equi_joins_without_requiring_broadcast(
    no_broadcasts, small_dir, name
):
    plan = get_physical_plan(discover_jobs()[name](no_broadcasts, small_dir))
    assert not re.search(
        "Cartesian|NestedLoop|Broadcast|SinglePartition|BatchEvalPython", plan
    )


def test_class_metrics_push_down_date_filters_and_prune_pii_columns(
    no_broadcasts, small_dir
):
    plan = get_physical_plan(
        discover_jobs()["class_metrics_by_dates"](no_broadcasts, small_dir)
    )
    for column in (
        "train_departure_date_short",
        "departure_date_time",
        "od_date",
        "train_date",
    ):
        assert f"GreaterThanOrEqual({column}," in plan
    assert not re.search("surname|telephone|card_number", plan)


@pytest.mark.parametrize(
    "name",
    [
        "ar_exog_features",
        "tree_model_features",
        "sequence_model_features",
        "sequence_training_windows",
        "feature_correlations",
        "seasonal_decomposition",
        "demand_autocorrelation",
        "loess_seasonal_decomposition",
        "dashboard_weekday_boxplot",
    ],
)
def test_series_jobs_shuffle_once(spark, small_dir, name):
    assert (
        get_physical_plan(discover_jobs()[name](spark, small_dir)).count("Exchange")
        == 1
    )


def test_first_purchase_lookup_filters_history_with_broadcast_semi_join(spark):
    history = spark.range(2_000_000).selectExpr(
        "string(id DIV 2) AS ticket_number",
        "timestamp_seconds(id) AS operation_date_time",
    )
    tickets = (
        spark.range(2_000_000)
        .where("id % 400000 = 0")
        .selectExpr("string(id) AS ticket_number")
    )
    result = with_first_purchase(tickets, history).selectExpr(
        "int(ticket_number)", "unix_seconds(operation_date_time)"
    )
    assert re.search("BroadcastHashJoin.*LeftSemi", get_physical_plan(result))
    assert dict(result.collect()) == {
        0: 0,
        400_000: 800_000,
        800_000: 1_600_000,
        1_200_000: None,
        1_600_000: None,
    }


def test_comparisons_fit_all_candidates_in_one_pass(spark, small_dir):
    for name in ("arima_regressor_comparison", "tree_feature_set_comparison"):
        plan = get_physical_plan(discover_jobs()[name](spark, small_dir))
        assert plan.count("FileScan") == plan.count("InPandas") == 1


def test_repartition_by_corridor_uses_aqe_initial_partition_count(spark, small_dir):
    session = spark.newSession()
    session.conf.set(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", "5000"
    )
    plan = get_physical_plan(
        repartition_by_corridor(read_table(session, small_dir, "daily_demand"))
    )
    assert re.search(r"hashpartitioning\(corridor_name#\d+, 5000\)", plan)
