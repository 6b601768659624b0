"""Lookup joins that enrich rows with code values, list prices, routes and calendar attributes.

Every lookup is first deduplicated to at most one match per row, so these joins never fan out.
No broadcast hints are used: Spark broadcasts a lookup automatically when its measured size allows.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railtide.functions.trains import route_id, route_of_train, train_hour
from railtide.sources.schemas import CORRIDOR, TRAIN_DATE

STANDARD_PRICE_SET = "A"
UNKNOWN_CATEGORY = "No info"


def with_code_values(
    rows: DataFrame,
    code_lists: DataFrame,
    list_name: str,
    column: str,
    *value_columns: str,
) -> DataFrame:
    """Add ``value_columns`` from a code list for the codes in ``column``; null for unmatched codes."""
    entries = code_lists.filter(F.col("list_name") == list_name)
    return rows.join(
        entries.select(F.col("code").alias(column), *value_columns), column, "left"
    )


def with_standard_price(tickets: DataFrame, fares_prices: DataFrame) -> DataFrame:
    """Add the highest list price that is valid on the train date."""
    fare_keys = ["class", "od", "price_level"]
    periods = (
        fares_prices.filter(F.col("price_set") == STANDARD_PRICE_SET)
        .filter("trip_date_from <= trip_date_to")
        .groupBy(*(F.col(name).alias(f"fare_{name}") for name in fare_keys))
        .agg(
            F.collect_set(
                F.expr(
                    "struct(trip_date_from AS since, trip_date_to + 1 AS until, price)"
                )
            ).alias("periods")
        )
    )
    # Validity periods overlap, so split them at every boundary into disjoint intervals with one price each.
    price_intervals = (
        periods.withColumn(
            "cuts", F.expr("sort_array(array_union(periods.since, periods.until))")
        )
        .select("*", F.posexplode("cuts").alias("position", "valid_from"))
        .selectExpr(
            *(f"fare_{name}" for name in fare_keys),
            "valid_from",
            "get(cuts, position + 1) AS valid_until",
            "array_max(filter(periods, p -> p.since <= valid_from AND valid_from < p.until).price)"
            " AS standard_price",
        )
    )
    join_conditions = [F.col(name) == F.col(f"fare_{name}") for name in fare_keys] + [
        F.col(TRAIN_DATE) >= F.col("valid_from"),
        F.col(TRAIN_DATE) < F.col("valid_until"),
    ]
    return tickets.join(price_intervals, join_conditions, "left").select(
        *tickets.columns, "standard_price"
    )


def _with_route_id(corridor_od_direction: DataFrame) -> DataFrame:
    route = route_id(F.col("digit_corridor"), F.col("parity_digit"))
    return corridor_od_direction.withColumn("route_id", route)


def with_route(trains: DataFrame, corridor_od_direction: DataFrame) -> DataFrame:
    """Add the corridor, direction and length of each train's route. Expects padded train numbers."""
    length_window = Window.partitionBy("route_id").orderBy(
        F.desc_nulls_last("od_km"), "od_name", "parity_digit"
    )
    routes = (
        _with_route_id(corridor_od_direction)
        .withColumn("length_rank", F.row_number().over(length_window))
        .filter("length_rank = 1")
        .selectExpr("route_id", CORRIDOR, "direction", "od_km AS route_km")
    )
    return trains.join(routes, route_of_train() == F.col("route_id"), "left").drop(
        "route_id"
    )


def with_od_km(ods: DataFrame, corridor_od_direction: DataFrame) -> DataFrame:
    """Add the distance of each OD on its train's route. Expects padded train numbers."""
    distances = (
        _with_route_id(corridor_od_direction)
        .groupBy("route_id", "od_name")
        .agg(F.max("od_km").alias("od_km"))
    )
    join_conditions = [
        route_of_train() == F.col("route_id"),
        F.col("od") == F.col("od_name"),
    ]
    return ods.join(distances, join_conditions, "left").drop("route_id", "od_name")


def with_train_hour(rows: DataFrame, train_departure_times: DataFrame) -> DataFrame:
    """Add the train's departure time from its first station as ``HH:mm``; null if unknown."""
    hours = train_departure_times.select(
        "train_number", train_hour().alias("train_hour")
    )
    return rows.join(hours, "train_number", "left")


def with_calendar(
    rows: DataFrame, operating_weeks: DataFrame, calendar_days: DataFrame
) -> DataFrame:
    """Add the weekday, operating week, comparable day and day category of the train date.

    Weeks are exploded to one row per day, which turns a range join into a hash join. Where weeks
    overlap, the one with the latest start date takes precedence.
    """
    weeks = (
        operating_weeks.filter("date_from <= date_to")
        .select("*", F.explode(F.sequence("date_from", "date_to")).alias(TRAIN_DATE))
        .groupBy(TRAIN_DATE)
        .agg(F.max_by(F.struct("week_num", "week_year"), "date_from").alias("week"))
    )
    days = calendar_days.selectExpr(
        f"calendar_day AS {TRAIN_DATE}", "comparable_day", "category"
    )
    return (
        rows.join(weeks, TRAIN_DATE, "left")
        .join(days, TRAIN_DATE, "left")
        .selectExpr(
            *rows.columns,
            f"dayname({TRAIN_DATE}) AS train_week_day",
            "coalesce(week.week_num, 0) AS train_week_num",
            "coalesce(week.week_year, 0) AS train_year",
            "comparable_day",
            f"coalesce(category, '{UNKNOWN_CATEGORY}') AS day_category",
        )
    )
