"""Jobs on a few made-up rows, against results that were worked out by hand."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from railtide.functions.anticipation import LEAD_TIME_BANDS, UNKNOWN_BAND
from railtide.ingest.reports import OCCUPANCY, TRAIN_LIST
from railtide.plans import diagnostics, features, ingest, metrics, quality, streams
from railtide.sources.schemas import TRAIN_DATE
from railtide.sources.snapshots import read_snapshot
from tests.awkward import (
    cells,
    make_demand_rows,
    make_header,
    make_sheet_rows,
    write_tables,
)
from tests.line import (
    DAY,
    LINE_LOOKUP_TABLES,
    NOON,
    booking,
    make_composition_plan,
    make_ticket,
)

DROP_DATE = date(2025, 4, 1)


@pytest.fixture
def run(spark, tmp_path):
    """Some columns of a job's result on the line and the given tables, ordered by those columns."""

    def result(job, columns: str, **tables) -> list[tuple]:
        rows = (
            job(
                spark,
                write_tables(tmp_path / job.__name__, LINE_LOOKUP_TABLES | tables),
            )
            .select(*columns.split())
            .collect()
        )
        return sorted(
            map(tuple, rows),
            key=lambda row: [(value is not None, value) for value in row],
        )

    return result


def make_fare(price: int, first: int, last: int, **values) -> dict:
    period = {
        "trip_date_from": DAY + timedelta(first),
        "trip_date_to": DAY + timedelta(last),
        "price": Decimal(price),
    }
    return (
        {"price_set": "A", "class": "Economy", "od": "A-B", "price_level": "Minimum"}
        | period
        | values
    )


def make_snapshot(od: str, quota: int, days_before: int | None) -> dict:
    seats = {
        "quota_configuration": quota,
        "data_date": days_before and DAY - timedelta(days_before),
    }
    return {
        "od_date": DAY,
        "od": od,
        "train_number": "00001",
        "class": "Economy",
    } | seats


def test_a_fare_holds_from_its_first_to_its_last_day_and_the_dearest_wins(run):
    tickets = [
        make_ticket(str(day), tariff="Low", **{TRAIN_DATE: DAY + timedelta(day)})
        for day in range(5)
    ]
    fares = [
        make_fare(50, 1, 3),
        make_fare(70, 2, 2),
        make_fare(90, 0, 4, price_set="B"),
    ]
    tables = {
        "train_list": [*tickets, tickets[0] | {"base_price": Decimal(12)}],
        "fares_prices": fares,
    }
    assert run(
        metrics.priced_tickets, "ticket_number standard_price base_price", **tables
    ) == [("0", None, 12), ("1", 50, 10), ("2", 70, 10), ("3", 50, 10), ("4", None, 10)]


def test_passengers_are_counted_by_level_and_as_groups_or_individuals(run):
    tickets = [
        make_ticket("alone", tariff="Low", validating_time=NOON),
        make_ticket(
            "infant", tariff="Low Promo", profile="Infant", sales_channel="WEB"
        ),
        make_ticket("group", tariff="Top", groupyn="Yes", sales_channel="WEB"),
        make_ticket("agency", groupyn="Yes", sales_channel="OTA"),
        make_ticket(
            "agency infant", groupyn="Yes", sales_channel="OTA", profile="Infant"
        ),
        make_ticket("cancelled", compensation_type="Canceled Train"),
    ]
    columns = "total_occupancy occupancy_without_infants no_shown individuals groups minimum_tickets minimum_tickets_promo"
    assert run(metrics.od_passenger_counts, columns, train_list=tickets * 2) == [
        (5, 3, 4, 3, 1, 1, 1)
    ]


def test_the_mix_counts_only_exact_codes(run):
    tickets = [
        make_ticket("1", nationality="SA", sales_channel="APP_A"),
        make_ticket("2", nationality="sa", sales_channel="APP_A", profile="Children"),
        make_ticket("3", nationality="GB", profile=None),
    ]
    columns = "total_occupancy tickets_adult tickets_children tickets_app_android tickets_saudi tickets_britain"
    assert run(metrics.od_passenger_mix, columns, train_list=tickets) == [
        (3, 1, 1, 2, 1, 1)
    ]


def test_revenue_without_promotions_is_never_below_what_was_paid(run):
    tickets = [
        make_ticket("promoted", tariff="Low Promo"),
        make_ticket(
            "dear child", tariff="Low", profile="Children", base_price=Decimal(40)
        ),
        make_ticket("no list price", tariff="Top"),
        make_ticket("no level"),
    ]
    columns = (
        "minimum_revenue minimum_standard_price maximum_revenue maximum_standard_price"
        " no_level_standard_price total_amount_wo_vat"
    )
    assert run(
        metrics.od_revenue_by_level,
        columns,
        train_list=tickets,
        fares_prices=[make_fare(50, 0, 0)],
    ) == [(30 + 60, 70 + 60, 30, None, 30, 70 + 80 + 40)]


def test_a_band_starts_at_its_limit_and_a_late_sale_is_in_the_first(run):
    limits = [timedelta(hours=hours) for hours in (1, 6, 12, 24, 48, 72, 168, 336)]
    leads = [
        *limits,
        *(limit - timedelta(seconds=1) for limit in limits[:3]),
        timedelta(hours=-5),
    ]
    tickets = [make_ticket(str(lead)) for lead in leads]
    sales = [
        booking(row, operation_date_time=NOON - lead, document_type="Card")
        for row, lead in zip(tickets, leads)
    ]
    refund = booking(tickets[0], document_type="Card", compensation_status="Refunded")
    columns = " ".join(
        [
            *(band.column for band in (*LEAD_TIME_BANDS, UNKNOWN_BAND)),
            "residents non_residents total_amount_compensated",
        ]
    )
    tables = {
        "train_list": [*tickets, make_ticket("unbooked")],
        "booking_payment_detailed": [*sales, refund],
    }
    assert run(metrics.od_booking_measures, columns, **tables) == [
        (2, 2, 2, 1, 1, 1, 1, 1, 1, 1, 12, 0, 30)
    ]


def test_an_undated_snapshot_is_the_latest_and_one_without_seats_is_none(run):
    history = [
        make_snapshot("A-B", 20, 1),
        make_snapshot("A-B", 4, None),
        make_snapshot("A-M", 0, 1),
        make_snapshot("A-M", 10, 5),
    ]
    tables = {
        "occupancy_list_hist": history,
        "train_list": [make_ticket("1"), make_ticket("2"), make_ticket("3", od="A-M")],
    }
    assert run(metrics.latest_quota, "od quota data_date", **tables) == [
        ("A-B", 4, None),
        ("A-M", 10, date(2025, 1, 5)),
    ]
    assert run(metrics.od_quota_usage, "route_kind quota_load", **tables) == [
        ("long", 0.5),
        ("short", 0.1),
    ]


def test_the_offer_joins_sales_and_plans_on_five_characters(run):
    tickets = [
        make_ticket("1", train_number="000019"),
        make_ticket("2", train_number="00003", od="A-M"),
    ]
    tables = {
        "train_list": tickets,
        "composition_full": [
            make_composition_plan("1", 2),
            make_composition_plan("5", 1),
        ],
    }
    trains = [
        ("00001", "A-B", 2, 100),
        ("00003", "A-M", None, 40),
        ("00005", None, 1, None),
    ]
    assert run(
        metrics.train_offer, "class train_number od composition od_km", **tables
    ) == [
        (travel_class, *train)
        for travel_class in ("Business", "Economy")
        for train in trains
    ]


def test_a_day_outside_the_weeks_and_the_calendar_gets_defaults(run):
    columns = "train_week_day train_week_num train_year comparable_day day_category"
    assert run(metrics.train_calendar_days, columns, train_list=[make_ticket("1")]) == [
        ("Fri", 0, 0, None, "No info")
    ]


def test_the_daily_frame_counts_each_unit_once_and_weighs_the_price_levels(run):
    tickets = [
        make_ticket("1", tariff="Top"),
        make_ticket("2", tariff="Low"),
        make_ticket("3", od="A-M"),
        make_ticket("4", **{"class": "First"}),
    ]
    tables = {
        "train_list": tickets,
        "composition_full": [
            make_composition_plan("1", 2),
            make_composition_plan("3", 1),
        ],
    }
    columns = (
        "passengers number_of_services revenue passengers_km seats_km price_mix_ratio"
    )
    assert run(metrics.daily_corridor_frame, columns, **tables) == [
        (3, 3, 120, 240, 3 * 417 * 100, pytest.approx(1.2))
    ]


def test_every_ticket_is_accounted_for_and_the_lost_ones_are_written(spark, tmp_path):
    lost = [
        make_ticket("short", train_number="1"),
        make_ticket("first", **{"class": "First"}),
    ]
    tables = {
        "train_list": [
            *[make_ticket("1")] * 2,
            make_ticket("2", compensation_type="Canceled Train"),
            *lost,
            make_ticket("3", train_number="09001"),
        ],
        "composition_full": [
            make_composition_plan("00001", 1, train_time="08:00:00"),
            make_composition_plan("00001", 1),
        ],
    }
    result = quality.class_metrics_reconciliation(
        spark,
        write_tables(tmp_path, LINE_LOOKUP_TABLES | tables),
        work_dir=str(tmp_path),
    )
    # Two planned times and two spellings of the number make ticket 1 count four times.
    assert sorted(result.collect()) == [
        (DAY, "00001", 5, 1, 3, 1, 1, 60, 3, 4, 0),
        (DAY, "09001", 1, 0, 1, 0, 0, 0, 0, 1, 1),
    ]
    written = read_snapshot(spark, f"{tmp_path}/lost_tickets")[0].select(
        "ticket_number", "lost_by"
    )
    assert sorted(written.collect()) == [("first", "class"), ("short", "number")]


def test_cleaning_finds_the_train_date_the_service_day_the_phone_and_the_purchase(run):
    def row(train: str, time: str, **values) -> list:
        return cells(
            TRAIN_LIST,
            ticket_number=train,
            train_number=train,
            departure_date=f"2025-01-10 {time}",
            **values,
        )

    body = [
        row("00003", "00:15:59", prefix="+1", telephone="+1-234-567-890-123-456"),
        row("00005", "05:00:00", prefix="", telephone="+1-23"),
        row("00007", "05:01:00", telephone=" "),
    ]
    sales = [
        booking(make_ticket("00005"), operation_date_time=NOON - timedelta(days))
        for days in (3, 9)
    ]
    tables = {
        "report_rows": make_sheet_rows(DROP_DATE, "a", make_header(TRAIN_LIST), *body),
        "booking_payment_detailed": sales,
    }
    columns = f"ticket_number {TRAIN_DATE} service_train_departure_date_short telephone operation_date"
    assert run(ingest.train_list_clean, columns, **tables) == [
        ("00003", date(2025, 1, 9), date(2025, 1, 9), "23456789012345", None),
        ("00005", DAY, date(2025, 1, 9), "+123", date(2025, 1, 1)),
        ("00007", DAY, DAY, None, None),
    ]


def test_blank_and_unreadable_cells_reject_a_row(run):
    body = [
        cells(TRAIN_LIST, departure_date="2025-02-30 10:00:00", od=""),
        cells(TRAIN_LIST, base_price="12,50", tariff=" "),
        cells(TRAIN_LIST, penalty_tariff="not mandatory"),
    ]
    rows = make_sheet_rows(DROP_DATE, "a", make_header(TRAIN_LIST), *body)
    assert run(
        ingest.report_rejected_rows,
        "row_no empty_columns unreadable_columns",
        report_rows=rows,
    ) == [(2, "od", "departure_date"), (3, "tariff", "base_price")]


def test_ten_reservations_beat_nine_and_a_missing_day_breaks_a_streak(run):
    counts = [(1, "10"), (1, "9"), (2, "1"), (4, "1")]
    body = [
        cells(OCCUPANCY, od_date=f"2025-01-0{day} 00:00:00", ticket_reserved=reserved)
        for day, reserved in counts
    ]
    rows = make_sheet_rows(DROP_DATE, "a", make_header(OCCUPANCY), *body)
    assert run(
        ingest.report_duplicate_rows, "row_no kept_row_no", report_rows=rows
    ) == [(3, 2)]
    assert run(
        ingest.report_date_streaks, "date_from day_count has_gaps", report_rows=rows
    ) == [(date(2025, 1, 1), 2, True), (date(2025, 1, 4), 1, True)]


def test_a_rebooked_ticket_keeps_its_latest_departure(run):
    copies = [
        make_ticket("1", validating_time=NOON),
        make_ticket("1", departure_date=NOON + timedelta(1)),
        make_ticket("1"),
    ]
    assert run(
        streams.stream_latest_tickets, "departure_date dropped_rows", train_list=copies
    ) == [(NOON + timedelta(1), 2)]


def test_lags_count_rows_and_a_null_voids_six_trailing_means(run):
    days = make_demand_rows(
        "x", 10, lambda position: None if position == 1 else 6 * position
    )
    del days[4]
    result = run(
        features.tree_model_features,
        f"{TRAIN_DATE} lag7 lag14 rolling6",
        daily_demand=days,
    )
    assert [row[1:] for row in result] == [(None, None, None)] * 7 + [
        (0, None, 31),
        (None, None, 38),
    ]


def test_the_lunar_peak_months_are_tagged_from_their_first_to_their_last_day(run):
    tags = {
        date(2024, 3, 10): "None",
        date(2024, 3, 11): "ramadan_1",
        date(2024, 4, 9): "ramadan_30",
        date(2024, 4, 10): "None",
        date(2024, 6, 7): "dul_hijja_1",
        date(2024, 7, 6): "dul_hijja_30",
    }
    days = [row for day in tags for row in make_demand_rows("x", 1, last_day=day)]
    assert (
        dict(
            run(
                diagnostics.hijri_day_demand,
                f"{TRAIN_DATE} hijri_day_tag",
                daily_demand=days,
            )
        )
        == tags
    )
