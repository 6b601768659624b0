"""Box-Cox transform for stabilising variance that grows with demand."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railtide.features.days import filter_observed_days
from railtide.operators.series import DAY_KEY, map_series
from railtide.sources.schemas import CORRIDOR

MIN_ROWS = 30
MAX_POWER = 2.0


def box_cox(value: Column, power: Column) -> Column:
    """Apply the Box-Cox transform to a positive value."""
    return F.when(power == 0, F.log(value)).otherwise(
        F.expm1(power * F.log(value)) / power
    )


def inverse_box_cox(value: Column, power: Column) -> Column:
    """Invert the Box-Cox transform, returning null for values outside its range."""
    return F.exp(F.when(power == 0, value).otherwise(F.log1p(power * value) / power))


def _fit_box_cox_power(values: pd.Series) -> pd.DataFrame:
    logs = np.log(values.to_numpy(float))
    if np.ptp(logs) == 0:
        return pd.DataFrame()
    # After scaling by the geometric mean, maximising the likelihood is equivalent to minimising variance.
    logs -= logs.mean()
    best_power = 0.0
    for step in (0.2, 0.02, 0.002):
        candidates = np.clip(
            best_power + step * np.arange(-10, 11), -MAX_POWER, MAX_POWER
        ).round(3)
        best_power = min(
            candidates,
            key=lambda power: np.var(np.expm1(power * logs) / power if power else logs),
        )
    return pd.DataFrame({"box_cox_power": [best_power]})


def fit_box_cox_powers(daily_df: DataFrame, column: str = "passengers") -> DataFrame:
    """Fit the maximum-likelihood ``box_cox_power`` of a positive column per corridor, skipping constant series."""
    return map_series(
        daily_df,
        [column],
        lambda pdf: _fit_box_cox_power(pdf[column]),
        "box_cox_power double",
    )


def transform_demand(daily_demand: DataFrame) -> DataFrame:
    """Box-Cox transform positive passenger counts with each corridor's fitted power, skipping constant series."""
    observed_df = filter_observed_days(daily_demand.where("passengers > 0"), MIN_ROWS)
    transformed = box_cox(F.col("passengers"), F.col("box_cox_power"))
    return observed_df.join(fit_box_cox_powers(observed_df), CORRIDOR).select(
        *DAY_KEY, "passengers", "box_cox_power", transformed.alias("transformed")
    )
