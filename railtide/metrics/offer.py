"""Supply-side data: the trains, classes and ODs on offer, and their seat quotas."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtide.functions.trains import explode_travel_classes, pad_train_number
from railtide.metrics.lookups import with_od_km, with_route
from railtide.sources.schemas import CORRIDOR, TRAIN_DATE

TRAIN_KEY = [TRAIN_DATE, "train_number"]
QUOTA_KEY = ["od_date", "od", "train_number", "class"]


def build_train_offer(
    train_list: DataFrame, composition_full: DataFrame, corridor_od_direction: DataFrame
) -> DataFrame:
    """Join each train's sold ODs to its plan entries and expand the result by class.

    The full outer join keeps trains that were only sold or only planned. A train with two planned
    times, or with its number in two formats, gets a row for each.
    """
    sold, planned = get_sold_and_planned_trains(train_list, composition_full)
    return expand_classes_with_route(
        sold.join(planned, TRAIN_KEY, "full"), corridor_od_direction
    )


def get_sold_and_planned_trains(
    train_list: DataFrame, composition_full: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the sold ODs and the plan entries per train, with train numbers padded to five characters."""
    sold = train_list.select(
        *TRAIN_KEY, "od", F.to_date("departure_date").alias("od_date")
    ).distinct()
    planned = composition_full.groupBy(
        F.col("train_date").alias(TRAIN_DATE),
        "train_number",
        F.col("train_time").alias("planned_time"),
    ).agg(F.max("composition").alias("composition"))
    return sold.withColumn("train_number", pad_train_number()), planned.withColumn(
        "train_number", pad_train_number()
    )


def expand_classes_with_route(
    trains: DataFrame, corridor_od_direction: DataFrame
) -> DataFrame:
    """Add the route and distances to each (sold OD, plan entry) pair and explode it to one row per class."""
    return (
        trains.transform(with_route, corridor_od_direction)
        .transform(with_od_km, corridor_od_direction)
        .select(
            *TRAIN_KEY,
            "planned_time",
            explode_travel_classes().alias("class"),
            "od",
            "od_date",
            "composition",
            CORRIDOR,
            "direction",
            "route_km",
            "od_km",
        )
    )


def get_latest_snapshots(occupancy_list_hist: DataFrame) -> DataFrame:
    """Return the latest snapshot with a positive quota per day, OD, train and class.

    A snapshot with a null date is treated as the latest. This is a plain aggregation, so it allows
    partial aggregation before the shuffle and also works on streaming DataFrames.
    """
    sort_key = F.struct(
        F.col("data_date").isNull().alias("undated"),
        "data_date",
        F.col("quota_configuration").alias("quota"),
        "ticket_reserved",
    )
    return (
        occupancy_list_hist.filter("quota_configuration > 0")
        .groupBy(*QUOTA_KEY)
        .agg(F.max(sort_key).alias("newest"), F.count("*").alias("snapshots"))
        .select(
            *QUOTA_KEY,
            "newest.quota",
            "newest.ticket_reserved",
            "newest.data_date",
            "snapshots",
        )
    )


def with_quota(ods: DataFrame, occupancy_list_hist: DataFrame) -> DataFrame:
    """Add the current seat quota; null if no seats were ever allocated."""
    quotas = get_latest_snapshots(occupancy_list_hist).select(*QUOTA_KEY, "quota")
    return ods.join(quotas, QUOTA_KEY, "left")
