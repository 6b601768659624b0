"""The daily frame: aggregates per corridor and day, used by the models and the dashboard."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtide.functions.trains import SEATS_PER_UNIT
from railtide.metrics.measures import LEVEL_REVENUE
from railtide.operators.aggregates import aggregate
from railtide.operators.dates import filter_date_range
from railtide.sources.schemas import CORRIDOR, NATIONALITIES, TABLES, TRAIN_DATE

LAST_REFRESHED_DAY = date(2025, 3, 31)

# Surcharge of each price level, as a fraction of the minimum level's price.
LEVEL_SURCHARGES = {"intermediate": 0.3, "maximum": 0.6}

_SURCHARGE_EXPR = " + ".join(
    f"{surcharge}D * sum({level}_tickets + {level}_tickets_promo)"
    for level, surcharge in LEVEL_SURCHARGES.items()
)
_FULL_VALUE_EXPR = " + ".join(
    f"coalesce({name}, 0)" for name in LEVEL_REVENUE if name.endswith("standard_price")
)
_SUM_COLUMNS = (
    "passengers_km",
    "seats_km",
    *NATIONALITIES,
    "residents",
    "non_residents",
)
_DAILY_AGGREGATES = {name: f"sum({name})" for name in _SUM_COLUMNS} | {
    "passengers": "sum(total_occupancy)",
    # Divide by the number of classes because a train's composition is repeated on each class row.
    "number_of_services": f"int(round(sum(composition) / {len(SEATS_PER_UNIT)}))",
    "revenue": "sum(total_amount_wo_vat)",
    "revenue_without_promotion": f"sum({_FULL_VALUE_EXPR})",
    "price_mix_ratio": f"1 + try_divide({_SURCHARGE_EXPR}, sum(total_occupancy))",
}


def build_daily_frame(
    class_metrics: DataFrame,
    last_day: date | None = LAST_REFRESHED_DAY,
    corridor: str | None = None,
) -> DataFrame:
    """Aggregate the class metrics by corridor and day, optionally for a single corridor."""
    corridor_filter = (
        F.col(CORRIDOR).isNotNull() if corridor is None else F.col(CORRIDOR) == corridor
    )
    filtered_metrics = filter_date_range(
        class_metrics, TRAIN_DATE, date_to=last_day
    ).filter(corridor_filter)
    group_columns = [
        CORRIDOR,
        "train_year",
        "train_week_num",
        TRAIN_DATE,
        "day_category",
    ]
    return aggregate(filtered_metrics, group_columns, _DAILY_AGGREGATES).select(
        *TABLES["daily_demand"]
    )


def diff_daily_frames(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Full-join two daily frames, returning current values, previous passengers and revenue, and the change type."""
    join_keys = [CORRIDOR, TRAIN_DATE]
    old, new = (
        df.select(*join_keys, F.struct("*").alias(name))
        for df, name in ((previous, "old"), (current, "new"))
    )
    return new.join(old, join_keys, "full").selectExpr(
        *(name if name in join_keys else f"new.{name}" for name in current.columns),
        "old.passengers AS previous_passengers",
        "old.revenue AS previous_revenue",
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed'"
        " WHEN old = new THEN 'unchanged' ELSE 'restated' END AS change_kind",
    )
