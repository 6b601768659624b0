"""Synthetic lookup tables and ticket and booking factories for a 100 km railway line."""

from datetime import date, datetime
from decimal import Decimal

from railtide.sources.schemas import TRAIN_DATE

DAY = date(2025, 1, 10)
NOON = datetime(2025, 1, 10, 12)
DEFAULT_AMOUNTS = dict.fromkeys(
    ["base_price", "management_fee", "payment_fee", "penalty_tariff"], Decimal(10)
)

LINE_LOOKUP_TABLES = {
    "corridor_od_direction": [
        {
            "corridor_name": "A-B",
            "digit_corridor": 0,
            "parity_digit": 1,
            "od_name": od,
            "od_km": Decimal(km),
        }
        for od, km in (("A-B", 100), ("A-M", 40))
    ],
    "train_departure_times": [
        {"train_number": train_number, "departure_time": time}
        for train_number, time in (
            ("00001", "11:00:00"),
            ("00003", "23:30:00"),
            ("00005", "05:00:00"),
            ("00007", "05:01:00"),
        )
    ],
    "code_lists": [
        {"list_name": "residency", "code": "Card", "residency": "Resident"},
        {"list_name": "fares", "code": "Low", "price_level": "Minimum"},
        {
            "list_name": "fares",
            "code": "Low Promo",
            "price_level": "Minimum",
            "promo_price": "Y",
        },
        {
            "list_name": "fares",
            "code": "Top",
            "price_level": "Maximum",
            "promo_price": "N",
        },
        {"list_name": "profiles", "code": "Adult", "economy_discount": Decimal(1)},
        {
            "list_name": "profiles",
            "code": "Children",
            "economy_discount": Decimal("0.5"),
        },
    ],
}


def make_ticket(number: str, **values) -> dict:
    """Build a ticket row, defaulting to adult Economy for the full route with every amount set to 10."""
    journey = {
        "ticket_number": number,
        "train_number": "00001",
        "od": "A-B",
        "class": "Economy",
    }
    return (
        journey
        | DEFAULT_AMOUNTS
        | {"departure_date": NOON, TRAIN_DATE: DAY, "profile": "Adult"}
        | values
    )


def booking(ticket_row: dict, **values) -> dict:
    """Build a booking row for a ticket. The operation time defaults to the departure time."""
    departure = ticket_row["departure_date"]
    return (
        ticket_row
        | {"departure_date_time": departure, "operation_date_time": departure}
        | values
    )


def make_composition_plan(number: str, composition: int, **values) -> dict:
    return {
        "train_date": DAY,
        "train_number": number,
        "composition": composition,
    } | values
