"""Ticket measures (counts and sums) per train, class and OD.

Each measure group maps output columns to SQL aggregates, so any combination is computed in one pass.
Comparisons follow SQL null semantics: a null code is neither equal nor unequal to any value.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from railtide.functions.anticipation import LEAD_TIME_BANDS, UNKNOWN_BAND
from railtide.operators.aggregates import aggregate
from railtide.sources.schemas import NATIONALITIES, TOTAL, TRAIN_DATE

OD_KEY = [TRAIN_DATE, "train_number", "class", "od"]

# Ticketing system codes for price levels, passenger profiles and sales channels.
PRICE_LEVELS = ("Minimum", "Intermediate", "Maximum")
PROFILES = {
    "tickets_adult": "Adult",
    "tickets_children": "Children",
    "tickets_infant": "Infant",
    "tickets_carer_adult": "Carer Adult",
    "tickets_carer_children": "Carer Children",
    "tickets_prm_adult": "PRM Adult",
    "tickets_prm_children": "PRM Children",
}
SALES_CHANNELS = {
    "tickets_app_android": "APP_A",
    "tickets_app_ios": "APP_I",
    "tickets_app_ccs": "CCS",
    "tickets_app_crm": "CRM",
    "tickets_app_ota": "OTA",
    "tickets_app_tom": "TOM",
    "tickets_app_tvm": "TVM",
    "tickets_app_web": "WEB",
}

OCCUPIES_SEAT_CONDITION = "profile <> 'Infant'"

_FEES_EXPR = "management_fee + payment_fee"
_REVENUE_EXPR = f"base_price + {_FEES_EXPR}"
# Avoid greatest(), which would ignore a null list price instead of propagating it.
_FULL_VALUE_EXPR = f"IF(standard_price * discount < base_price, base_price, standard_price * discount) + {_FEES_EXPR}"
_NO_LEVEL_CONDITION = f"coalesce(price_level NOT IN {PRICE_LEVELS}, true)"


def _sum_expr(amount: str, condition: str = "true") -> str:
    return f"CAST(sum(IF({condition}, {amount}, NULL)) AS {TOTAL})"


def _code_count_exprs(column: str, codes: Mapping[str, str]) -> dict[str, str]:
    return {name: f"count_if({column} = '{code}')" for name, code in codes.items()}


def _level_sum_exprs(suffix: str, amount: str) -> dict[str, str]:
    return {
        f"{level.lower()}_{suffix}": _sum_expr(amount, f"price_level = '{level}'")
        for level in PRICE_LEVELS
    }


OCCUPANCY = {"total_occupancy": "count(*)"}

LEVEL_TICKETS = {
    f"{level.lower()}_tickets{suffix}": f"count_if(price_level = '{level}' AND promo_price {comparison})"
    for level in PRICE_LEVELS
    for suffix, comparison in (("", "<> 'Y'"), ("_promo", "= 'Y'"))
}

# Online travel agencies (OTA) book in bulk, but their customers travel as individuals.
PASSENGER_COUNTS = {
    **OCCUPANCY,
    "occupancy_without_infants": f"count_if({OCCUPIES_SEAT_CONDITION})",
    "no_shown": "count_if(validating_time IS NULL)",
    **LEVEL_TICKETS,
    "groups": "count_if(groupyn = 'Yes' AND sales_channel <> 'OTA')",
    "individuals": f"count_if(groupyn <> 'Yes' OR (sales_channel = 'OTA' AND {OCCUPIES_SEAT_CONDITION}))",
}

LEVEL_REVENUE = {
    **_level_sum_exprs("revenue", _REVENUE_EXPR),
    "no_level_revenue": _sum_expr(_REVENUE_EXPR, _NO_LEVEL_CONDITION),
    **_level_sum_exprs("standard_price", _FULL_VALUE_EXPR),
    "no_level_standard_price": _sum_expr(
        f"coalesce({_FULL_VALUE_EXPR}, {_REVENUE_EXPR})", _NO_LEVEL_CONDITION
    ),
}

REVENUE = {
    "total_base_price": _sum_expr("base_price"),
    "total_fees": _sum_expr(_FEES_EXPR),
    "total_penalties": _sum_expr("penalty_tariff"),
    "total_amount_wo_vat": " + ".join(
        map(_sum_expr, ("base_price", _FEES_EXPR, "penalty_tariff"))
    ),
    **LEVEL_REVENUE,
}

PASSENGER_MIX = {
    **OCCUPANCY,
    **_code_count_exprs("profile", PROFILES),
    **_code_count_exprs("sales_channel", SALES_CHANNELS),
    **_code_count_exprs("nationality", NATIONALITIES),
}

_BAND_COUNTS = [
    (band.column, f"count_if(band_index = {i})")
    for i, band in enumerate(LEAD_TIME_BANDS)
]
# The published schema places the unknown band before the two longest lead-time bands.
ANTICIPATION = dict(
    [
        *_BAND_COUNTS[:-2],
        (UNKNOWN_BAND.column, "count_if(band_index IS NULL)"),
        *_BAND_COUNTS[-2:],
    ]
)

BOOKING_MEASURES = {
    **OCCUPANCY,
    "residents": "count_if(residency = 'Resident')",
    "non_residents": "count_if(residency <> 'Resident')",
    **ANTICIPATION,
    "total_amount_compensated": _sum_expr("amount_compensated"),
}

ALL_MEASURES = PASSENGER_COUNTS | REVENUE | PASSENGER_MIX | BOOKING_MEASURES


def aggregate_by_od(tickets: DataFrame, measures: Mapping[str, str]) -> DataFrame:
    """Compute measures per train date, raw train number, class and OD."""
    return aggregate(tickets, OD_KEY, measures)
