"""Edge case tests for column expressions. All cell values and phone numbers are synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from railtide.functions.anticipation import band_index, lead_time_hours
from railtide.functions.cells import truncate_to_minute, has_value, parse_cell
from railtide.functions.phones import clean_telephone
from railtide.functions.trains import (
    pad_train_number,
    route_of_train,
    service_date,
    train_departure,
)
from railtide.operators.dates import find_date_streaks
from railtide.sources.schemas import DAY, INTEGER, MONEY, TEXT, TIMESTAMP

PARSEABLE_VALUES = {
    TEXT: {"  ": "  ", " a": " a"},
    INTEGER: {"-0": 0, "007": 7, "999999999": 999_999_999},
    MONEY: {
        "5": 5,
        "-0.5": Decimal("-0.5"),
        "9" * 16 + ".99": 10**16 - Decimal("0.01"),
    },
    TIMESTAMP: {"2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59)},
    DAY: {"2025-03-30 02:30:00": date(2025, 3, 30)},
}
UNPARSEABLE_VALUES = {
    TEXT: [],
    INTEGER: ["+1", "1.0", "1000000000", "1\n", " 1", "١"],
    MONEY: ["12,50", "1e3", ".5", "5.", "1.234", "1" * 17, "NaN"],
    TIMESTAMP: [
        "2025-02-29 00:00:00",
        "2025-01-01 24:00:00",
        "2025-01-01 23:59:60",
        "0000-01-01 00:00:00",
    ],
    DAY: [
        "2025-01-01",
        "2025-01-01T00:00:00",
        "2025-01-01 00:00:00.0",
        "2025-01-01 00:61:00",
    ],
}


@pytest.mark.parametrize("kind", PARSEABLE_VALUES)
def test_cell_parsing_is_strict(spark, kind):
    expected = PARSEABLE_VALUES[kind] | dict.fromkeys(
        [*UNPARSEABLE_VALUES[kind], "", " ", None]
    )
    cells_df = spark.createDataFrame([(cell,) for cell in expected], "cell string")
    rows = cells_df.selectExpr(
        "cell", parse_cell("cell", kind), has_value("cell", kind)
    ).collect()
    assert rows == [
        (cell, value, value is not None) for cell, value in expected.items()
    ]


def test_clean_telephone_strips_one_prefix_and_all_dashes(spark):
    cases = [
        ("+1", "+1+1-2-3", "+123"),
        ("+1", " +1 23", " +1 23"),
        (".", "123", "123"),
        (None, "+1-2", "+12"),
        ("+1", "+1- ", None),
        ("", "1234567-890123456", "12345678901234"),
        ("+1", None, None),
    ]
    phones_df = spark.createDataFrame(
        cases, "prefix string, telephone string, expected string"
    )
    assert phones_df.select("prefix", "telephone", clean_telephone()).collect() == cases


def test_route_is_derived_from_train_number(spark):
    trains_df = spark.createDataFrame(
        [("7",), ("8008",), ("130051",), ("1A002",), ("1200x",)], "train_number string"
    )
    padded_df = trains_df.select(pad_train_number().alias("train_number"))
    routes = dict(padded_df.select("train_number", route_of_train()).collect())
    assert routes == {"00007": 1, "08008": 16, "13005": 7, "1A002": None, "1200x": None}


@pytest.mark.parametrize(
    ("hour", "boarding", "train_day", "service_day"),
    [
        ("23:35", "00:20", 29, 29),
        ("02:30", "02:30", 30, 29),
        ("05:00", "06:00", 30, 29),
        ("05:01", "06:00", 30, 30),
    ],
)
def test_night_trains_use_previous_service_date(
    spark, hour, boarding, train_day, service_day
):
    ticket_df = spark.sql(
        f"SELECT '{hour}' AS train_hour, TIMESTAMP_NTZ '2025-03-30 {boarding}:00' AS boarding"
    )
    departure_df = ticket_df.withColumn("left", train_departure("boarding")).withColumn(
        "day", F.to_date("left")
    )
    expected = datetime.fromisoformat(f"2025-03-{train_day} {hour}"), date(
        2025, 3, service_day
    )
    assert departure_df.select("left", service_date("day")).first() == expected


def test_local_times_ignore_daylight_saving(spark):
    timestamps_df = spark.sql(
        "SELECT TIMESTAMP_NTZ '2025-03-30 02:30:45' AS sold, sold + INTERVAL 1 HOUR AS leaves"
    )
    hours = lead_time_hours("leaves", "sold")
    result_df = timestamps_df.select(
        F.expr(truncate_to_minute("sold")), hours, band_index(hours), band_index(-hours)
    )
    assert result_df.first() == (datetime(2025, 3, 30, 2, 30), 1, 1, 0)


def test_date_streaks_split_at_gaps(spark):
    rows = [
        (key, date(2025, 1, day), 10)
        for key, days in (("a", [1, 2, 4]), ("b", [3]))
        for day in days
    ]
    streaks_df = find_date_streaks(
        spark.createDataFrame(rows, "key string, day date, row_count long"), ["key"]
    )
    assert sorted(
        (key, start.day, end.day, *rest)
        for key, start, end, *rest in streaks_df.collect()
    ) == [
        ("a", 1, 2, 2, 20, True),
        ("a", 4, 4, 1, 10, True),
        ("b", 3, 3, 1, 10, False),
    ]
