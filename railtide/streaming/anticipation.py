"""An incrementally updated histogram of purchase lead times, built from ticket and booking streams.

A stream-stream outer join requires a watermark and cannot retract an unmatched row, but a booking
may arrive arbitrarily long after its ticket. Instead, one stateful aggregation reduces both streams
to distinct facts, and each micro-batch recomputes only the departure days whose facts changed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railtide.functions.anticipation import (
    LEAD_TIME_BANDS,
    UNKNOWN_BAND,
    band_index,
    lead_time_hours,
)
from railtide.metrics.tickets import JOURNEY_KEY, TRAVELLED_CONDITION
from railtide.operators.aggregates import aggregate
from railtide.sources.schemas import TRAIN_DATE
from railtide.sources.upsert_table import UpsertTable

_FACT_KEY = [*JOURNEY_KEY, "is_trip", TRAIN_DATE, "departure_date"]
_HISTOGRAM_KEY = [TRAIN_DATE, "od_date"]
_TRIPS_PER_BAND = {
    band.label: f"count_if(band_index = {i})" for i, band in enumerate(LEAD_TIME_BANDS)
} | {UNKNOWN_BAND.label: "count_if(band_index IS NULL)"}


def build_trip_and_purchase_facts(
    train_list: DataFrame, booking_payment_detailed: DataFrame
) -> DataFrame:
    """Return one row per distinct trip, plus one per booked journey with its earliest ``purchase`` time."""
    trips = (
        train_list.filter(TRAVELLED_CONDITION)
        .withColumn("od_date", F.to_date("departure_date"))
        .selectExpr(*JOURNEY_KEY, "true AS is_trip", TRAIN_DATE, "departure_date")
    )
    operations = booking_payment_detailed.withColumn(
        "od_date", F.to_date("departure_date_time")
    ).selectExpr(*JOURNEY_KEY, "false AS is_trip", "operation_date_time")
    combined_df = trips.unionByName(operations, allowMissingColumns=True)
    return aggregate(combined_df, _FACT_KEY, {"purchase": "min(operation_date_time)"})


class AnticipationHistogram:
    """Stores the facts and the trip counts per lead time band for each train date and departure day."""

    def __init__(self, spark: SparkSession, path: str):
        self.facts = UpsertTable(spark, f"{path}/facts", _FACT_KEY)
        self.counts = UpsertTable(spark, f"{path}/histogram", _HISTOGRAM_KEY)

    def update(self, changed_facts: DataFrame) -> None:
        """Upsert changed rows from ``build_trip_and_purchase_facts`` and recompute counts for their departure days."""
        # Sorted files let the date filter below skip most row groups and pages.
        written_df = self.facts.upsert(changed_facts.sortWithinPartitions("od_date"))
        affected_days = [
            row.od_date for row in written_df.select("od_date").distinct().collect()
        ]
        facts = self.facts.read().filter(F.col("od_date").isin(affected_days))
        purchases = facts.filter("NOT is_trip").select(*JOURNEY_KEY, "purchase")
        trips = (
            facts.filter("is_trip")
            .drop("purchase")
            .join(purchases, JOURNEY_KEY, "left")
        )
        trips_with_band = trips.withColumn(
            "band_index", band_index(lead_time_hours("departure_date", "purchase"))
        )
        self.counts.upsert(aggregate(trips_with_band, _HISTOGRAM_KEY, _TRIPS_PER_BAND))

    def read(self) -> DataFrame:
        """Return trip counts per train date and band, omitting empty bands."""
        band_counts = self.counts.read().unpivot(
            TRAIN_DATE, list(_TRIPS_PER_BAND), "band", "trips"
        )
        return aggregate(
            band_counts.filter("trips > 0"),
            [TRAIN_DATE, "band"],
            {"trips": "sum(trips)"},
        )
