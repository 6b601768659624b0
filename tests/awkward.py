"""Generators for small edge-case test tables. All names, numbers and malformed values are synthetic."""

import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from railtide.ingest.reports import REPORTS, Report
from railtide.sources.schemas import (
    DAY,
    INTEGER,
    MONEY,
    NATIONALITIES,
    TABLES,
    TEXT,
    TIMESTAMP,
    TRAIN_DATE,
)

# Two days before the DST transition (02:00 to 03:00) in the test session's time zone.
FIRST_DAY = date(2025, 3, 28)
VALID_DEPARTURE_TIMES = {
    "00001": "23:35:59",
    "08008": "05:00:59",
    "11002": "05:01:00",
    "21004": "02:30:00",
}
INVALID_DEPARTURE_TIMES = {
    "A1B2C": "24:00:00",
    "0٣00٤": "5:00:00",
    "00000": None,
    "🚄1🚄🚄3": "05:00:00\n",
}
TRAINS = [
    *VALID_DEPARTURE_TIMES,
    *VALID_DEPARTURE_TIMES,
    *INVALID_DEPARTURE_TIMES,
    "1",
    "8008",
    "080081",
    "",
]
ODS = ["AAA-BBB", "AAA-CCC", "aaa-bbb"]
CLASSES = ["Economy", "Economy", "Business", "economy"]

_ARROW_TYPES = {
    TEXT: pa.string(),
    INTEGER: pa.int32(),
    DAY: pa.date32(),
    TIMESTAMP: pa.timestamp("us"),
    MONEY: pa.decimal128(18, 2),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "decimal(9,4)": pa.decimal128(9, 4),
    "decimal(10,3)": pa.decimal128(10, 3),
    "decimal(18,3)": pa.decimal128(18, 3),
    "array<string>": pa.list_(pa.string()),
}
_CATEGORICAL_VALUES = {
    "train_number": TRAINS,
    "od": ODS,
    "class": CLASSES,
    "tariff": ["Low", "Low Promo", "Mid", "Top", "Flat", "Bare", "Unlisted"],
    "profile": ["Adult", "Infant", "Children", "PRM Adult", "infant"],
    "sales_channel": ["OTA", "WEB", "APP_A", "ota"],
    "nationality": ["SA", "GB", "sa", ""],
    "groupyn": ["Yes", "No", "yes"],
    "compensation_type": ["Canceled Train", "Delay", "Delay", "canceled train"],
    "compensation_status": ["Refunded", "Pending"],
    "document_type": ["Card", "Passport", "Regional", "Blank", "Unlisted"],
    "prefix": ["+1", "", "(.)", "00"],
    "telephone": [
        "+1+1-23",
        "(.)45",
        "- -",
        "--",
        "+1",
        "00" + "7-" * 15,
        "📞" * 15,
        " +1 5",
    ],
    "name": ['a,"b"', "line\nbreak", " outer ", "اسم"],
}
_MALFORMED_VALUES = {
    TEXT: ["", " ", None, "  "],
    INTEGER: ["1.0", "+1", "1234567890", "٣", "7\n", " 7", ""],
    MONEY: ["12,50", "1e3", ".5", "5.", "1.234", "1" * 17, "5\n", " ", None],
    TIMESTAMP: [
        "2025-03-30",
        "2025-02-29 10:00:00",
        "2025-03-30 24:00:00",
        "2025-03-30 10:00:60",
    ],
    DAY: [
        "2025-03-30",
        "2025-3-30 10:00:00",
        "2025-03-30T10:00:00",
        "2025-03-30 25:00:00",
    ],
}


def to_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Convert rows to an Arrow table with the named table's schema. Missing columns are null."""
    schema = pa.schema(
        [
            (column, _ARROW_TYPES[data_type])
            for column, data_type in TABLES[name].items()
        ]
    )
    return pa.Table.from_pylist(rows, schema)


def write_tables(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write all input tables as Parquet and return the directory. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLES:
        pq.write_table(
            to_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def make_sheet_rows(
    drop_date: date, file_name: str, *rows: list, sheet_no: int = 1, first_row: int = 1
) -> list[dict]:
    """Build the ``report_rows`` records for one sheet."""
    sheet_key = {"drop_date": drop_date, "file_name": file_name, "sheet_no": sheet_no}
    return [
        sheet_key | {"row_no": row_no, "cells": cells}
        for row_no, cells in enumerate(rows, first_row)
    ]


def make_header(report: Report) -> list[str]:
    return [field.heading for field in report.fields]


def cells(report: Report, **values: str | None) -> list[str | None]:
    """Build a data row from valid defaults, overridden by ``values``."""
    defaults = {TEXT: "x", INTEGER: "1", MONEY: "1"}
    values = {"train_number": "00001"} | values
    return [
        values.get(field.name, defaults.get(field.type, "2025-03-28 23:50:00"))
        for field in report.fields
    ]


def _rows_to_dicts(name: str, *rows: tuple) -> list[dict]:
    return [dict(zip(TABLES[name], row)) for row in rows]


def _random_day(rng: random.Random, num_days: int = 5) -> date:
    return FIRST_DAY + timedelta(rng.randrange(num_days))


def _random_row(rng: random.Random, report: Report) -> dict:
    def random_value(field):
        if not field.mandatory and rng.random() < 0.25:
            return None
        if field.name == "ticket_number":
            return "hot" if rng.random() < 0.3 else f"T{rng.randrange(60)}"
        if field.type == TIMESTAMP:
            time_of_day = rng.choice(
                ["00:10:00", "02:30:00", "02:30:45", "05:00:00", "23:35:10"]
            )
            return datetime.fromisoformat(f"{_random_day(rng)} {time_of_day}")
        values_by_type = {
            DAY: [_random_day(rng, 7)],
            INTEGER: [0, 9, 10, 10, -1],
            MONEY: [
                Decimal(text)
                for text in ("0", "-4.5", "33.33", "80", "123456789012.34")
            ],
        }
        return rng.choice(
            values_by_type.get(field.type)
            or _CATEGORICAL_VALUES.get(field.name, ["a", "b", "c"])
        )

    return {field.name: random_value(field) for field in report.fields}


def _generate_fact_tables(rng: random.Random) -> dict[str, list[dict]]:
    ticket_report, booking_report, occupancy_report = REPORTS
    tickets = []
    bookings = [_random_row(rng, booking_report) for _ in range(40)]
    for _ in range(500):
        ticket = _random_row(rng, ticket_report)
        ticket[TRAIN_DATE] = ticket["departure_date"].date() - timedelta(
            rng.choice([0, 0, 1, 3])
        )
        ticket[TRAIN_DATE] = min(ticket[TRAIN_DATE], FIRST_DAY + timedelta(3))
        repriced = ticket | {"base_price": Decimal(50), "penalty_tariff": None}
        tickets += [ticket, *rng.choice([[], [], [ticket], [repriced]])]
        for _ in range(rng.randrange(4)):
            lead_time = timedelta(
                hours=rng.choice([-2, 1, 6, 12, 24, 48, 72, 168, 336]),
                seconds=-rng.randrange(2),
            )
            journey = {
                name: ticket[name]
                for name in ("ticket_number", "train_number", "od", "class")
            }
            departure = ticket["departure_date"]
            times = {
                "departure_date_time": departure.replace(minute=0),
                "operation_date_time": departure - lead_time,
            }
            bookings += [
                _random_row(rng, booking_report) | journey | times
            ] * rng.choice([1, 1, 2])
    tickets.append(tickets[0] | {"ticket_number": "never booked"})
    bookings.append(bookings[0] | {"ticket_number": "never listed"})
    snapshots = [
        _random_row(rng, occupancy_report)
        | {"data_date": rng.choice([None, _random_day(rng), _random_day(rng, 12)])}
        for _ in range(1500)
    ]
    return {
        "train_list": tickets,
        "booking_payment_detailed": bookings,
        "occupancy_list_hist": snapshots,
    }


def _generate_lookup_tables(rng: random.Random) -> dict[str, list[dict]]:
    def day(offset: int) -> date:
        return FIRST_DAY + timedelta(offset)

    def random_date() -> date | None:
        return rng.choice([None, date.max, *map(day, range(-3, 6))])

    plans = (
        (
            day(rng.randrange(-6, 9)),
            rng.choice(TRAINS),
            rng.choice(["08:00:00", None]),
            rng.choice([1, 2, None]),
        )
        for _ in range(150)
    )
    prices = (
        (
            rng.choice("AAAB"),
            rng.choice(CLASSES),
            rng.choice(ODS),
            level,
            random_date(),
            random_date(),
            price,
        )
        for level in ("Minimum", "Intermediate", "Maximum", "Flat", None)
        for price in [None, *map(Decimal, range(20, 140, 2))]
    )
    return {
        "composition_full": _rows_to_dicts("composition_full", *plans),
        "fares_prices": _rows_to_dicts("fares_prices", *prices),
        "train_departure_times": _rows_to_dicts(
            "train_departure_times",
            *(VALID_DEPARTURE_TIMES | INVALID_DEPARTURE_TIMES).items(),
        ),
        "corridor_od_direction": _rows_to_dicts(
            "corridor_od_direction",
            ("North", 0, "In", 1, "AAA-BBB", Decimal("100.125")),
            ("North B", 0, "In", -3, "AAA-BBB", Decimal("100.125")),
            ("North", 0, "In", 1, "AAA-CCC", Decimal(40)),
            ("North", 0, "In", 3, "AAA-CCC", Decimal(45)),
            ("East", 8, "Out", 2, "AAA-BBB", None),
            ("East", 8, "Out", 2, "AAA-CCC", Decimal(0)),
            (None, 1, "Out", 0, "AAA-BBB", None),
            ("West", 1, "In", 1, "AAA-CCC", Decimal(7)),
            ("Nowhere", 10, "Out", 2, "AAA-BBB", Decimal(1)),
        ),
        "code_lists": _rows_to_dicts(
            "code_lists",
            ("fares", "Low", "Minimum", "N"),
            ("fares", "Low Promo", "Minimum", "Y"),
            ("fares", "Mid", "Intermediate", "y"),
            ("fares", "Top", "Maximum", None),
            ("fares", "Flat", "Flat", "Y"),
            ("fares", "Bare", None, None),
            ("profiles", "Adult", None, None, Decimal(1), Decimal(1)),
            ("profiles", "Children", None, None, Decimal("0.3333"), None),
            ("profiles", "Low", "Maximum", "Y", Decimal(1), Decimal(1)),
            ("residency", "Card", None, None, None, None, "Resident"),
            ("residency", "Passport", None, None, None, None, "Not Resident"),
            ("residency", "Regional", None, None, None, None, "Regional"),
            ("residency", "Blank"),
        ),
        "operating_weeks": _rows_to_dicts(
            "operating_weeks",
            (day(-2), day(2), 13, 2025),
            (day(1), day(1), None, 2025),
            (day(2), day(0), 9, 9),
        ),
        "calendar_days": _rows_to_dicts(
            "calendar_days",
            (day(0), day(-364), "Spring"),
            (day(1), day(-364), None),
            (day(2), None, "Feast"),
        ),
    }


def _generate_report_rows(rng: random.Random) -> list[dict]:
    def make_data_row(
        report: Report, trains: list[str], shift: timedelta
    ) -> list[str | None]:
        values = _random_row(rng, report) | {"train_number": rng.choice(trains)}
        values[report.day_column] += shift
        raw_cells = []
        for field in report.fields:
            value = values[field.name]
            text = (
                None
                if value is None
                else f"{value} 07:00:00" if field.type == DAY else str(value)
            )
            raw_cells.append(
                rng.choice(_MALFORMED_VALUES[field.type])
                if rng.random() < 0.02
                else text
            )
        return raw_cells[: rng.choice([None, None, None, -2, 3])]

    rows = []
    for drop_offset, shift in ((4, -4), (7, 0), (10, 3)):
        drop_date, shift = FIRST_DAY + timedelta(drop_offset), timedelta(shift)
        for sheet_no, report in enumerate(REPORTS * 2):
            unscheduled_trains = (
                [*INVALID_DEPARTURE_TIMES, "1"]
                if (drop_offset, sheet_no) == (7, 0)
                else []
            )
            body = [
                make_data_row(
                    report, [*VALID_DEPARTURE_TIMES, *unscheduled_trains], shift
                )
                for _ in range(4 if drop_offset == 7 else 50)
            ]
            body += [
                make_data_row(report, [train], shift) for train in unscheduled_trains
            ]
            table = [
                make_header(report),
                *body,
                body[0],
                make_header(report),
                [],
                ["Total", "3"],
            ]
            insert_at = rng.randrange(4)
            table = [
                [*row[:insert_at], "unnamed" if i else " ", *row[insert_at:]]
                for i, row in enumerate(table)
            ]
            file_name = ["b/ü 1%+.xlsx", "B.xlsx"][sheet_no % 2]
            rows += make_sheet_rows(
                drop_date,
                file_name,
                ["Title"],
                *table,
                sheet_no=sheet_no,
                first_row=rng.choice([1, 49]),
            )
        ticket_report = REPORTS[0]
        rows += make_sheet_rows(
            drop_date,
            "low.xlsx",
            make_header(ticket_report),
            cells(ticket_report),
            first_row=51,
        )
        rows += make_sheet_rows(
            drop_date,
            "swapped.xlsx",
            make_header(ticket_report)[::-1],
            cells(ticket_report),
        )
        rows += make_sheet_rows(drop_date, "bare.xlsx", make_header(ticket_report))
        rows += make_sheet_rows(
            drop_date,
            "two.xlsx",
            make_header(REPORTS[2]),
            make_header(ticket_report),
            cells(ticket_report),
        )
    return rows


def make_demand_rows(
    corridor: str,
    num_days: int,
    passengers_fn=None,
    last_day: date = date(2025, 3, 31),
    **overrides,
) -> list[dict]:
    """Generate daily demand rows for a corridor. ``passengers_fn`` maps a day index to a passenger count."""
    rng, rows = random.Random(corridor), []
    for day_index in range(num_days):
        day = last_day - timedelta(num_days - 1 - day_index)
        seasonal_factor = (
            1 + 0.2 * math.sin(day_index / 58) + 0.3 * (day.weekday() == 3)
        )
        services = round(10 * seasonal_factor + rng.random())
        price_pct = rng.choice([60, 85, 100, 100])
        base_demand = round(
            200 * services * (price_pct / 100) ** -0.7 * rng.gauss(1, 0.04)
        )
        row = {
            "corridor_name": corridor,
            "train_year": day.year,
            "train_week_num": int(day.strftime("%U")) + 1,
            TRAIN_DATE: day,
            "passengers": passengers_fn(day_index) if passengers_fn else base_demand,
            "number_of_services": services,
            "revenue": Decimal(base_demand * price_pct) / 100,
            "revenue_without_promotion": Decimal(base_demand),
            "passengers_km": Decimal(rng.choice([125, 135, -125, 1, 1200])),
            "seats_km": Decimal(rng.choice([1000, 1000, 3, 0])),
            "day_category": (
                "Élan"
                if day.year == 2025
                else rng.choice(["Autumn", "O'Day", "National Day"])
            ),
            "price_mix_ratio": rng.uniform(1, 1.6),
            **dict.fromkeys(
                [*NATIONALITIES, "residents", "non_residents"], base_demand // 12
            ),
        }
        rows.append(row | overrides)
    return rows


def _generate_daily_demand(rng: random.Random) -> list[dict]:
    dirty_rows = [
        row for row in make_demand_rows("spoiled", 1250) if rng.random() > 0.02
    ]
    for row in rng.sample(dirty_rows, 150):
        column = rng.choice(
            [
                name
                for name in list(TABLES["daily_demand"])[4:]
                if name != "day_category"
            ]
        )
        edge_values = [math.nan, math.inf] if column == "price_mix_ratio" else [0, -7]
        row[column] = rng.choice([None, *map(type(row[column]), edge_values)])
    fixed_price_rows = make_demand_rows("fixed prices", 900, number_of_services=8)
    for row in fixed_price_rows:
        row["revenue"] = row["revenue_without_promotion"] * Decimal("0.7")
    return [
        *dirty_rows,
        *fixed_price_rows,
        *(
            row
            for row in make_demand_rows("no Mondays", 1100)
            if row[TRAIN_DATE].weekday()
        ),
        *make_demand_rows("nine years", 3300),
        *make_demand_rows("flat", 900, lambda day_index: 500),
        *make_demand_rows("ramp", 730, lambda day_index: 100 + 3 * day_index),
        *make_demand_rows("weekly", 499, lambda day_index: 100 + day_index % 7 * 5),
        *make_demand_rows("unknown", 3, lambda day_index: None),
        *make_demand_rows("one day", 1),
        *make_demand_rows("two days", 2),
        *make_demand_rows("too early", 12, last_day=date(1900, 3, 5)),
        *make_demand_rows("too late", 12, last_day=date(2100, 3, 5)),
    ]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate all input tables, with rows in random order."""
    rng = random.Random(seed)
    tables = _generate_fact_tables(rng) | _generate_lookup_tables(rng)
    tables |= {
        "report_rows": _generate_report_rows(rng),
        "daily_demand": _generate_daily_demand(rng),
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}
