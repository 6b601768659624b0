"""Single-series reference implementations of the deterministic models."""

import numpy as np
import pandas as pd

from railtide.sources.schemas import TRAIN_DATE


def build_design_matrix(demand_df: pd.DataFrame, lunar_date) -> pd.DataFrame:
    services = demand_df["number_of_services"].astype(float)
    lunar_month_days = [lunar_date(day)[1:3] for day in demand_df[TRAIN_DATE]]
    features = {
        "train_year": demand_df["train_year"],
        "number_of_services_std": (services - services.mean())
        / (services.std(ddof=0) or 1),
        "price_ratio": demand_df["price_ratio"],
    }
    features |= {
        f"week_{week}": demand_df["train_week_num"] == week for week in range(2, 54)
    }
    features |= {
        f"weekday_{day}": demand_df[TRAIN_DATE].dt.dayofweek == day
        for day in range(1, 7)
    }
    for month, name in ((9, "ramadan"), (12, "dul_hijja")):
        features |= {
            f"{name}_{day}": [value == (month, day) for value in lunar_month_days]
            for day in range(1, 31)
        }
    return pd.DataFrame(features).astype(float)


def fit_linear_regression(
    design: pd.DataFrame, target: pd.Series, train_size: int
) -> tuple[pd.Series, pd.Series]:
    """Return the minimum-norm least-squares coefficients and the predictions for all rows."""
    centered = design - design[:train_size].mean()
    target_mean = target[:train_size].mean()
    coefficients = np.linalg.pinv(centered[:train_size], rcond=1e-10) @ (
        target[:train_size] - target_mean
    )
    return (
        pd.Series(coefficients, design.columns),
        target_mean + centered @ coefficients,
    )


def fit_holt_winters(
    values, horizon, alpha, beta, gamma, phi, multiplicative=False
) -> tuple[np.ndarray, np.ndarray]:
    """Return Holt-Winters fitted values and forecasts."""
    values = list(values)
    level = sum(values[:357]) / 357
    trend = (sum(values[357:714]) / 357 - level) / 357
    season = [
        value / level if multiplicative else value - level for value in values[:357]
    ]
    predictions = []
    for t in range(len(values) + horizon):
        base = level + phi * trend
        seasonal = season[t % 357]
        predictions.append(base * seasonal if multiplicative else base + seasonal)
        error = values[t] - predictions[t] if t < len(values) else 0
        level_error, season_error = (
            (error / seasonal, error / base) if multiplicative else (error, error)
        )
        level, trend = (
            base + alpha * level_error,
            phi * trend + alpha * beta * level_error,
        )
        season[t % 357] += gamma * season_error
    return np.array(predictions[: len(values)]), np.array(predictions[len(values) :])
