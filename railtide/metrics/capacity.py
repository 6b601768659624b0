"""Capacity utilization metrics that count every train and ticket exactly once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtide.functions.trains import (
    available_seats,
    explode_travel_classes,
    pad_train_number,
)
from railtide.metrics.lookups import with_od_km, with_route
from railtide.metrics.measures import OCCUPIES_SEAT_CONDITION
from railtide.metrics.offer import QUOTA_KEY, TRAIN_KEY, with_quota
from railtide.metrics.tickets import get_travelled_tickets
from railtide.operators.aggregates import aggregate
from railtide.sources.schemas import CORRIDOR, TOTAL


def train_load_factors(
    train_list: DataFrame,
    composition_full: DataFrame,
    corridor_od_direction: DataFrame,
    code_lists: DataFrame,
) -> DataFrame:
    """Compute the load factor (passenger-km / seat-km) for both classes of each sold or planned train."""
    trains = (
        train_list.select(*TRAIN_KEY, F.lit(None).cast("int").alias("composition"))
        .union(composition_full.select("train_date", "train_number", "composition"))
        .withColumn("train_number", pad_train_number())
        .groupBy(*TRAIN_KEY)
        .agg(F.max("composition").alias("composition"))
        .transform(with_route, corridor_od_direction)
    )
    passenger_totals = (
        get_travelled_tickets(train_list, code_lists)
        .filter(OCCUPIES_SEAT_CONDITION)
        .withColumn("train_number", pad_train_number())
        .transform(with_od_km, corridor_od_direction)
        .groupBy(*TRAIN_KEY, "class")
        .agg(F.count("*").alias("passengers"), F.sum("od_km").alias("passengers_km"))
    )
    return (
        trains.withColumn("class", explode_travel_classes())
        .withColumn("available_seats", available_seats())
        .join(passenger_totals, [*TRAIN_KEY, "class"], "left")
        .selectExpr(
            *TRAIN_KEY,
            "class",
            CORRIDOR,
            "route_km",
            "composition",
            "available_seats",
            f"CAST(available_seats * route_km AS {TOTAL}) AS seats_km",
            "coalesce(passengers, 0) AS passengers",
            f"CAST(coalesce(passengers_km, 0) AS {TOTAL}) AS passengers_km",
        )
        .withColumn(
            "load_factor", F.expr("try_divide(double(passengers_km), double(seats_km))")
        )
    )


def compute_quota_usage(
    train_list: DataFrame,
    occupancy_list_hist: DataFrame,
    corridor_od_direction: DataFrame,
    code_lists: DataFrame,
) -> DataFrame:
    """Compare seats sold with the current quota, classifying each OD as long (full route) or short."""
    tickets = get_travelled_tickets(train_list, code_lists).withColumns(
        {"train_number": pad_train_number(), "od_date": F.to_date("departure_date")}
    )
    return (
        aggregate(
            tickets, QUOTA_KEY, {"tickets": f"count_if({OCCUPIES_SEAT_CONDITION})"}
        )
        .transform(with_quota, occupancy_list_hist)
        .transform(with_route, corridor_od_direction)
        .transform(with_od_km, corridor_od_direction)
        .selectExpr(
            "od_date",
            "train_number",
            "class",
            "od",
            "CASE WHEN od_km = route_km THEN 'long' WHEN od_km < route_km THEN 'short' END"
            " AS route_kind",
            "tickets",
            "quota",
            "tickets / quota AS quota_load",
        )
    )
