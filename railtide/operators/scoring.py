"""Prediction accuracy metrics, built from plain aggregates so they work per group or over a window."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

SCORES = ("mae", "mse", "rmse", "r2")


def score_columns(
    actual: Column, predicted: Column, window: WindowSpec | None = None
) -> dict[str, Column]:
    """Return the metrics as aggregate expressions, or as window expressions if ``window`` is given.

    Rows with a null actual are ignored. R-squared is null if the actuals are constant.
    """

    def apply_window(agg_expr: Column) -> Column:
        return agg_expr if window is None else agg_expr.over(window)

    error = predicted.cast("double") - actual
    mse = apply_window(F.avg(error * error))
    has_variance = apply_window(F.min(actual)) < apply_window(F.max(actual))
    return {
        "mae": apply_window(F.avg(F.abs(error))),
        "mse": mse,
        "rmse": F.sqrt(mse),
        "r2": F.when(
            has_variance, 1 - F.try_divide(mse, apply_window(F.var_pop(actual)))
        ),
    }


def compute_accuracy(
    predictions_df: DataFrame, keys: Sequence[str], actual_col: str = "passengers"
) -> DataFrame:
    """Return the row count and the accuracy metrics of ``prediction`` for each key."""
    scores = score_columns(F.col(actual_col), F.col("prediction"))
    return predictions_df.groupBy(*keys).agg(
        F.count("*").alias("scored_days"),
        *(score.alias(name) for name, score in scores.items()),
    )


def compute_adjusted_accuracy(
    predictions_df: DataFrame, keys: Sequence[str], adjusted_col: str
) -> DataFrame:
    """Evaluate predictions of price-adjusted demand, also reporting R-squared with the adjustment reversed."""
    adjusted_scores = score_columns(F.col(adjusted_col), F.col("prediction"))
    unadjusted_scores = score_columns(
        F.col("passengers"), F.expr(f"prediction * passengers / {adjusted_col}")
    )
    return predictions_df.groupBy(*keys).agg(
        F.count("*").alias("test_days"),
        adjusted_scores["mae"].alias("mae"),
        adjusted_scores["mse"].alias("mse"),
        adjusted_scores["r2"].alias("r2_adjusted"),
        unadjusted_scores["r2"].alias("r2_real"),
    )


def in_long_form(scores_df: DataFrame) -> DataFrame:
    """Unpivot the score columns into rows of ``metric`` and ``value``."""
    id_columns = [column for column in scores_df.columns if column not in SCORES]
    return scores_df.unpivot(id_columns, SCORES, "metric", "value").withColumn(
        "metric", F.upper("metric")
    )
