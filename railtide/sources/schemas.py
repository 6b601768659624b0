"""Declared schemas of the input tables and their three source reports."""

from typing import NamedTuple

TEXT = "string"
INTEGER = "int"
MONEY = "decimal(18,2)"
TIMESTAMP = "timestamp_ntz"
DAY = "date"
TOTAL = "decimal(38,6)"

CORRIDOR = "corridor_name"
TRAIN_DATE = "train_departure_date_short"

# Maps each per-nationality ticket column to its country code.
NATIONALITIES = {
    "tickets_saudi": "SA",
    "tickets_egyptian": "EG",
    "tickets_pakistani": "PK",
    "tickets_indian": "IN",
    "tickets_yemeni": "YE",
    "tickets_indonesian": "ID",
    "tickets_jordanian": "JO",
    "tickets_usa": "US",
    "tickets_britain": "GB",
}


class Field(NamedTuple):
    """A report column: its header in the source sheet, and its name and type in the target table."""

    heading: str
    name: str
    type: str = TEXT
    mandatory: bool = False


# The columns of the three reports, in the ticketing system's export order.
TRAIN_LIST_FIELDS = (
    Field("Departure Date", "departure_date", TIMESTAMP, mandatory=True),
    Field("Train Number", "train_number", mandatory=True),
    Field("OD", "od", mandatory=True),
    Field("Origin Station", "origin_station", mandatory=True),
    Field("Destination Station", "destination_station", mandatory=True),
    Field("Coach Number", "coach_number"),
    Field("Seat Number", "seat_number"),
    Field("Class", "class", mandatory=True),
    Field("Booking Code", "booking_code", mandatory=True),
    Field("Ticket Number", "ticket_number", mandatory=True),
    Field("Tariff", "tariff", mandatory=True),
    Field("Status", "status", mandatory=True),
    Field("Payment Mode", "payment_mode"),
    Field("Media Type", "media_type"),
    Field("Sales Channel", "sales_channel"),
    Field("Base Price", "base_price", MONEY, mandatory=True),
    Field("VAT Base Price", "vat_base_price", MONEY, mandatory=True),
    Field("Management Fee", "management_fee", MONEY, mandatory=True),
    Field("VAT Management Fee", "vat_management_fee", MONEY, mandatory=True),
    Field("Payment Fee", "payment_fee", MONEY, mandatory=True),
    Field("VAT Payment Fee", "vat_payment_fee", MONEY, mandatory=True),
    Field("Operation Amount", "operation_amount", MONEY, mandatory=True),
    Field("Penalty Tariff", "penalty_tariff", MONEY),
    Field("Amount Not Refunded", "amount_not_refunded", MONEY),
    Field("Compensation Type", "compensation_type"),
    Field("Compensation Reason", "compensation_reason"),
    Field("Compensation Status", "compensation_status"),
    Field("Nationality", "nationality"),
    Field("Gender", "gender"),
    Field("Name", "name"),
    Field("Surname", "surname"),
    Field("Document", "document"),
    Field("Prefix", "prefix"),
    Field("Telephone", "telephone"),
    Field("Profile", "profile"),
    Field("Special Needs", "special_needs"),
    Field("Validation Time", "validating_time", TIMESTAMP),
    Field("Group", "groupyn"),
    Field("Checked On Board", "checked_on_board"),
    Field("Last Operation Channel", "last_operation_channel"),
    Field("Last Operation Equipment Code", "last_operation_equipment_code"),
)

BOOKING_FIELDS = (
    Field("Booking Code", "booking_code", mandatory=True),
    Field("Ticket Number", "ticket_number", mandatory=True),
    Field("Operation Date", "operation_date_time", TIMESTAMP, mandatory=True),
    Field("Base Price", "base_price", MONEY, mandatory=True),
    Field("VAT Base Price", "base_price_vat", MONEY, mandatory=True),
    Field("Management Fee", "management_fee", MONEY, mandatory=True),
    Field("VAT Management Fee", "management_fee_vat", MONEY, mandatory=True),
    Field("Payment Fee", "payment_fee", MONEY, mandatory=True),
    Field("VAT Payment Fee", "payment_fee_vat", MONEY, mandatory=True),
    Field("Operation Amount", "operation_amount", MONEY, mandatory=True),
    Field("Penalty Tariff", "penalty_tariff", MONEY, mandatory=True),
    Field("Compensation Type", "compensation_type"),
    Field("Compensation Reason", "compensation_reason"),
    Field("Compensation Status", "compensation_status"),
    Field("Card Number", "card_number"),
    Field("Authorization Code", "authorization_code"),
    Field("Order ID", "order_id"),
    Field("Transaction ID", "transaction_id"),
    Field("Status Payment Card", "status_payment_card"),
    Field("Card Brand", "card_brand"),
    Field("Bill Number", "bill_number"),
    Field("Bill Status", "bill_status"),
    Field("Train Number", "train_number", mandatory=True),
    Field("Departure Date", "departure_date_time", TIMESTAMP, mandatory=True),
    Field("Arrival Date", "arrival_date_time", TIMESTAMP, mandatory=True),
    Field("OD", "od", mandatory=True),
    Field("Origin Station", "origin_station", mandatory=True),
    Field("Destination Station", "destination_station", mandatory=True),
    Field("Class", "class", mandatory=True),
    Field("Tariff", "tariff", mandatory=True),
    Field("Reserved Number of Seats", "reserved_number_of_seats"),
    Field("Status", "status", mandatory=True),
    Field("Card Serial Number", "card_serial_number"),
    Field("Card User Name", "card_user_name"),
    Field("Sales Station", "sales_station"),
    Field("Sales Channel", "sales_channel", mandatory=True),
    Field("Sales Equipment Code", "equipment_code"),
    Field("Payment Mode", "payment_mode", mandatory=True),
    Field("Coach Number", "coach_number"),
    Field("Seat Number", "seat_number"),
    Field("Nationality", "country_code"),
    Field("Name", "name"),
    Field("Surname", "surname"),
    Field("Gender", "gender"),
    Field("Document Type", "document_type"),
    Field("Document", "document"),
    Field("Prefix", "prefix"),
    Field("Telephone", "telephone"),
    Field("Email", "email"),
    Field("Profile", "profile"),
    Field("Validation Time", "validating_time", TIMESTAMP),
    Field("Checked On Board", "checked_on_board"),
    Field("Detail Type", "detail_type"),
    Field("Tipology", "tipology"),
    Field("Last Operation Channel", "last_operation_channel"),
    Field("Last Operation Equipment Code", "last_operation_equipment_code"),
)

OCCUPANCY_FIELDS = (
    Field("Date", "od_date", DAY, mandatory=True),
    Field("OD", "od", mandatory=True),
    Field("Origin Station", "origin_station"),
    Field("Destination Station", "destination_station"),
    Field("Train ID", "train_id"),
    Field("Train Number", "train_number", mandatory=True),
    Field("Class", "class", mandatory=True),
    Field("Total Seats (Quota + Carer + PRM)", "total_seats", INTEGER),
    Field("Quota Configuration", "quota_configuration", INTEGER, mandatory=True),
    Field("Total Locks (Quota + Carer + PRM)", "total_locks", INTEGER),
    Field("For Sale", "for_sale", INTEGER),
    Field("Reserved Usual Seats", "reserved_usual_seats", INTEGER),
    Field("Reserved PRM Seats", "reserved_prm_seats", INTEGER),
    Field("Reserved Carer Seats", "reserved_carer_seats", INTEGER),
    Field(
        "Ticket Reserved (Usual + Carer + PRM)",
        "ticket_reserved",
        INTEGER,
        mandatory=True,
    ),
    Field("Reserved & Lock Usual Seats", "reserved_lock_usual_seats", INTEGER),
    Field("Reserved & Lock PRM Seats", "reserved_lock_prm_seats", INTEGER),
    Field("Reserved & Lock Carer Seats", "reserved_lock_carer_seats", INTEGER),
    Field("Total Available", "total_available", INTEGER),
    Field("Validating", "validating", INTEGER),
    Field("No Show", "no_show", INTEGER),
    Field("UnBooked", "unbooked", INTEGER),
    Field("Passengers Inc. Infants", "passengers_inc_infant", INTEGER),
    Field("Checked On Board", "checked_on_board", INTEGER),
)


def _get_column_types(fields: tuple[Field, ...]) -> dict[str, str]:
    return {field.name: field.type for field in fields}


# Column names and types of every input table.
TABLES: dict[str, dict[str, str]] = {
    "report_rows": {
        "drop_date": DAY,
        "file_name": TEXT,
        "sheet_no": INTEGER,
        "row_no": INTEGER,
        "cells": "array<string>",
    },
    "train_list": _get_column_types(TRAIN_LIST_FIELDS) | {TRAIN_DATE: DAY},
    "booking_payment_detailed": _get_column_types(BOOKING_FIELDS),
    "occupancy_list_hist": _get_column_types(OCCUPANCY_FIELDS) | {"data_date": DAY},
    "composition_full": {
        "train_date": DAY,
        "train_number": TEXT,
        "train_time": TEXT,
        "composition": INTEGER,
    },
    "train_departure_times": {"train_number": TEXT, "departure_time": TEXT},
    "corridor_od_direction": {
        CORRIDOR: TEXT,
        "digit_corridor": INTEGER,
        "direction": TEXT,
        "parity_digit": INTEGER,
        "od_name": TEXT,
        "od_km": "decimal(10,3)",
    },
    "code_lists": {
        "list_name": TEXT,
        "code": TEXT,
        "price_level": TEXT,
        "promo_price": TEXT,
        "economy_discount": "decimal(9,4)",
        "business_discount": "decimal(9,4)",
        "residency": TEXT,
    },
    "fares_prices": {
        "price_set": TEXT,
        "class": TEXT,
        "od": TEXT,
        "price_level": TEXT,
        "trip_date_from": DAY,
        "trip_date_to": DAY,
        "price": MONEY,
    },
    "operating_weeks": {
        "date_from": DAY,
        "date_to": DAY,
        "week_num": INTEGER,
        "week_year": INTEGER,
    },
    "calendar_days": {"calendar_day": DAY, "comparable_day": DAY, "category": TEXT},
    "daily_demand": {
        CORRIDOR: TEXT,
        "train_year": INTEGER,
        "train_week_num": INTEGER,
        TRAIN_DATE: DAY,
        "passengers": "bigint",
        "number_of_services": INTEGER,
        "revenue": MONEY,
        "revenue_without_promotion": MONEY,
        "passengers_km": "decimal(18,3)",
        "seats_km": "decimal(18,3)",
        "day_category": TEXT,
        "price_mix_ratio": "double",
        **dict.fromkeys(NATIONALITIES, "bigint"),
        "residents": "bigint",
        "non_residents": "bigint",
    },
}


def to_ddl(columns: dict[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())
