"""Bottom-up hierarchical forecasts: one boosted model per passenger segment, summed to the corridor total."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railtide.features.layout import FeatureLayout
from railtide.models.boosting import BoostedModels
from railtide.operators.scoring import score_columns
from railtide.operators.series import DAY_KEY, IS_TEST, NEAR_TEST_DAYS
from railtide.sources.schemas import CORRIDOR, NATIONALITIES

TOTAL_SEGMENT = "total"


def _build_segment_exprs(count_columns: list[str], rest: str) -> dict[str, str]:
    """Build a SQL expression per count column, plus a ``rest`` segment for the remaining passengers."""
    exprs = {column: f"coalesce({column}, 0)" for column in count_columns}
    return exprs | {rest: " - ".join(["passengers", *exprs.values()])}


NATIONALITY_SEGMENTS = _build_segment_exprs(
    list(NATIONALITIES), rest="tickets_other_nationalities"
)
RESIDENCY_SEGMENTS = _build_segment_exprs(["non_residents"], rest="residents")


def forecast_bottom_up(
    days: DataFrame, layout: FeatureLayout, segments: Mapping[str, str]
) -> DataFrame:
    """Return the ``actual`` and ``prediction`` per test day for each segment and for their total."""
    days = days.withColumns({name: F.expr(expr) for name, expr in segments.items()})
    return (
        BoostedModels.fit(days, layout, targets=list(segments))
        .predict(days.filter(IS_TEST))
        .withColumn("segment", F.explode(F.array("target", F.lit(TOTAL_SEGMENT))))
        .groupBy(*DAY_KEY, "segment", "horizon")
        .agg(F.sum("actual").alias("actual"), F.sum("prediction").alias("prediction"))
    )


def with_segment_scores(forecast: DataFrame) -> DataFrame:
    """Add MAE, MSE and R-squared per corridor and segment, plus R-squared over the first ``NEAR_TEST_DAYS``."""
    window = Window.partitionBy(CORRIDOR, "segment")
    actual = F.col("actual")
    predicted = F.col("prediction")
    scores = score_columns(actual, predicted, window)
    near_term_scores = score_columns(
        F.when(F.col("horizon") <= NEAR_TEST_DAYS, actual), predicted, window
    )
    return forecast.withColumns(
        {name: scores[name] for name in ("mae", "mse", "r2")}
        | {"near_r2": near_term_scores["r2"]}
    )
