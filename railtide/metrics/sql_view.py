"""A parameterized SQL view of the class metrics.

Spark's SQL table functions cannot reference an argument below an outer join, so the view uses session
variables instead. They resolve to constants at planning time, so their filters are pushed down to the scans::

    SET VARIABLE date_from = DATE '2025-01-01';
    SET VARIABLE date_to = DATE '2025-01-31';
    SELECT corridor_name, sum(total_occupancy) FROM class_metrics_by_dates GROUP BY ALL
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from railtide.functions.anticipation import LEAD_TIME_BANDS
from railtide.metrics import offer
from railtide.metrics.class_metrics import (
    CLASS_KEY,
    COLUMNS,
    OD_ROLLUP_AGGREGATES,
    with_train_attributes,
)
from railtide.metrics.measures import ALL_MEASURES, OD_KEY
from railtide.metrics.tickets import (
    JOURNEY_KEY,
    aggregate_booked_journeys,
    get_priced_tickets,
)
from railtide.sources.schemas import TRAIN_DATE

VARIABLES = ("date_from DATE", "date_to DATE", "booking_slack_days INT DEFAULT 0")

_BAND_INDEX_EXPR = " + ".join(
    f"int(departure_date - operation_date_time >= INTERVAL {band.below_hours} HOURS)"
    for band in LEAD_TIME_BANDS[:-1]
)
_OD_MEASURES = ", ".join(
    f"{measure} AS `{column}`" for column, measure in ALL_MEASURES.items()
)
_CLASS_AGGREGATES = OD_ROLLUP_AGGREGATES | {
    column: f"max_by({column}, composition)"
    for column in ("available_seats", "seats_km")
}
_SELECT_LIST = ", ".join(
    f"{_CLASS_AGGREGATES.get(column, column)} AS `{column}`" for column in COLUMNS
)
_GROUP_BY_LIST = ", ".join(
    dict.fromkeys(
        [*CLASS_KEY, *(column for column in COLUMNS if column not in _CLASS_AGGREGATES)]
    )
)


def create_class_metrics_view(
    tables: Mapping[str, DataFrame], name: str = "class_metrics_by_dates"
) -> None:
    """Declare ``VARIABLES`` and create a temporary view equivalent to ``compute_class_metrics`` for their values.

    The view is empty until both dates are set.
    """
    spark = tables["train_list"].sparkSession
    for step, df in _build_date_independent_steps(tables).items():
        df.createOrReplaceTempView(f"{name}_{step}")
    for variable in VARIABLES:
        spark.sql(f"DECLARE OR REPLACE VARIABLE {variable}")
    spark.sql(f"""CREATE OR REPLACE TEMPORARY VIEW {name} AS
        WITH tickets AS (
            SELECT *, date(departure_date) AS od_date FROM {name}_tickets
            WHERE {TRAIN_DATE} BETWEEN date_from AND date_to
        ), journeys AS (
            SELECT * FROM {name}_journeys WHERE od_date BETWEEN date_from AND date_to + booking_slack_days
        ), offer AS (
            SELECT * FROM {name}_offer WHERE {TRAIN_DATE} BETWEEN date_from AND date_to
        ), quotas AS (
            SELECT * FROM {name}_quotas WHERE od_date BETWEEN date_from AND date_to + 1
        ), booked AS (
            SELECT *, {_BAND_INDEX_EXPR} AS band_index FROM tickets LEFT JOIN journeys USING ({", ".join(JOURNEY_KEY)})
        ), sales AS (
            SELECT {", ".join(OD_KEY)}, {_OD_MEASURES} FROM booked GROUP BY ALL
        )
        SELECT {_SELECT_LIST}
        FROM offer LEFT JOIN quotas USING ({", ".join(offer.QUOTA_KEY)}) LEFT JOIN sales USING ({", ".join(OD_KEY)})
        GROUP BY {_GROUP_BY_LIST}""")


def _build_date_independent_steps(
    tables: Mapping[str, DataFrame],
) -> dict[str, DataFrame]:
    """Build the date-independent intermediate DataFrames, structured to allow date predicate pushdown."""
    sold, planned = offer.get_sold_and_planned_trains(
        tables["train_list"], tables["composition_full"]
    )
    unsold = planned.join(sold, offer.TRAIN_KEY, "left_anti")
    trains = sold.join(planned, offer.TRAIN_KEY, "left").unionByName(
        unsold, allowMissingColumns=True
    )
    return {
        "tickets": get_priced_tickets(
            tables["train_list"], tables["code_lists"], tables["fares_prices"]
        ),
        "journeys": aggregate_booked_journeys(
            tables["booking_payment_detailed"], tables["code_lists"]
        ),
        "offer": with_train_attributes(
            offer.expand_classes_with_route(trains, tables["corridor_od_direction"]),
            tables,
        ),
        "quotas": offer.get_latest_snapshots(tables["occupancy_list_hist"]),
    }
