"""Batch scoring of raw daily demand using saved models, with and without promotions."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtide.features.days import filter_complete_days
from railtide.models.boosting import BoostedModels
from railtide.models.linear import LinearModels
from railtide.operators.aggregates import union_with_label
from railtide.operators.series import DAY_KEY
from railtide.sources.schemas import CORRIDOR


def predict_price_scenarios(
    models: Mapping[str, LinearModels | BoostedModels], daily_demand: DataFrame
) -> DataFrame:
    """Return every input row with each model's prediction at actual and at standard prices.

    For rows without a prediction, ``status`` gives the reason: ``no_model`` for the corridor, or ``incomplete`` data.
    """
    complete_df = filter_complete_days(daily_demand)
    scenarios = {
        "prediction": complete_df,
        "at_standard_prices": complete_df.withColumn(
            "revenue", F.col("revenue_without_promotion")
        ),
    }
    predictions = {
        f"{name}_{scenario}": model.score(scenario_df)
        for scenario, scenario_df in scenarios.items()
        for name, model in models.items()
    }
    scored_df = (
        union_with_label(predictions, "kind")
        .groupBy(*DAY_KEY)
        .pivot("kind", list(predictions))
        .max("prediction")
    )
    modelled_df = union_with_label(
        {name: model.parameters.select(CORRIDOR) for name, model in models.items()},
        "model",
    )
    status = F.when(F.isnull("count"), "no_model").when(
        F.coalesce(*predictions).isNull(), "incomplete"
    )
    return (
        daily_demand.join(scored_df, DAY_KEY, "left")
        .join(modelled_df.groupBy(CORRIDOR).count(), CORRIDOR, "left")
        .select(
            *DAY_KEY,
            status.otherwise("scored").alias("status"),
            "passengers",
            *predictions,
        )
    )
