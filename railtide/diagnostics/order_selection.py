"""AR and MA order selection using the Bayesian information criterion (BIC).

All candidates for a corridor are fitted to the same first-differenced sample, so their scores are comparable.
"""

from collections.abc import Sequence
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railtide.features.days import filter_observed_days
from railtide.models.arima import ArimaOrder
from railtide.models.least_squares import build_lag_matrix, solve_least_squares
from railtide.operators.series import map_series
from railtide.sources.schemas import CORRIDOR

MIN_ROWS = 100
# An SSE below this threshold counts as a perfect fit, which has a null BIC and ranks first.
PERFECT_FIT_TOLERANCE = 1e-6

CANDIDATE_LAG_SETS = (
    (1, 2, 3, 4, 5, 6, 7),
    (1, 2, 3, 4, 6, 7),
    (1, 2, 3, 4, 6, 7, 22, 49),
    (1, 2, 3, 4, 6, 7, 49),
    (1, 2, 3, 4, 7, 49),
)


def _first_differences(series: pd.DataFrame) -> np.ndarray:
    return np.diff(series["passengers"].to_numpy(float))


def _sum_squared_errors(design_matrix: np.ndarray, target: np.ndarray) -> float:
    return float(
        np.sum(
            (target - design_matrix @ solve_least_squares(design_matrix, target)) ** 2
        )
    )


def _flag_best_by_bic(
    fits_df: DataFrame, bic_expr: str, *tie_breakers: str
) -> DataFrame:
    rank_window = Window.partitionBy(CORRIDOR).orderBy(
        F.asc_nulls_first("bic"), *tie_breakers
    )
    return (
        fits_df.withColumn("sse", F.expr(f"IF(sse < {PERFECT_FIT_TOLERANCE}, 0, sse)"))
        .withColumn("bic", F.expr(bic_expr))
        .withColumn("is_best", F.row_number().over(rank_window) == 1)
    )


def score_ar_orders(daily_demand: DataFrame, max_order: int = 8) -> DataFrame:
    """Score least-squares AR models with an intercept, for orders 0 to ``max_order``."""

    def fit_candidates(series: pd.DataFrame) -> pd.DataFrame:
        diffs = _first_differences(series)
        target = diffs[max_order:]
        lagged_diffs = build_lag_matrix(diffs, range(1, max_order + 1), max_order)
        design_matrix = np.column_stack([np.ones(len(target)), lagged_diffs])
        orders = range(max_order + 1)
        sse_by_order = [
            _sum_squared_errors(design_matrix[:, : order + 1], target)
            for order in orders
        ]
        return pd.DataFrame(
            {
                "ar_order": orders,
                "observations": len(target),
                "sse": np.minimum.accumulate(sse_by_order),
            }
        )

    daily_df = filter_observed_days(daily_demand, MIN_ROWS)
    fits_df = map_series(
        daily_df,
        ["passengers"],
        fit_candidates,
        "ar_order int, observations bigint, sse double",
    )
    bic_expr = (
        "observations * ln(sse / observations) + (ar_order + 1) * ln(observations)"
    )
    return _flag_best_by_bic(fits_df, bic_expr, "ar_order")


def score_lag_sets(
    daily_demand: DataFrame, candidates: Sequence[Sequence[int]] = CANDIDATE_LAG_SETS
) -> DataFrame:
    """Score AR models without an intercept on candidate lag sets, to check whether long lags improve BIC."""
    max_lag = max(map(max, candidates))

    def fit_candidates(series: pd.DataFrame) -> pd.DataFrame:
        diffs = _first_differences(series)
        return pd.DataFrame(
            {
                "lags": ",".join(map(str, lags)),
                "lag_count": len(lags),
                "observations": len(diffs) - max_lag,
                "sse": _sum_squared_errors(
                    build_lag_matrix(diffs, lags, max_lag), diffs[max_lag:]
                ),
            }
            for lags in candidates
        )

    schema = "lags string, lag_count int, observations bigint, sse double"
    fits_df = map_series(
        filter_observed_days(daily_demand, MIN_ROWS + max_lag),
        ["passengers"],
        fit_candidates,
        schema,
    )
    bic_expr = "observations * ln(sse / observations) + lag_count * ln(observations)"
    return _flag_best_by_bic(fits_df, bic_expr, "lag_count", "lags")


def score_arma_orders(
    daily_demand: DataFrame, max_ar: int = 8, max_ma: int = 3
) -> DataFrame:
    """Score ARMA models with a mean by Gaussian likelihood, conditional on the first ``max_ar`` differences."""

    def fit_candidates(series: pd.DataFrame) -> pd.DataFrame:
        diffs = _first_differences(series)
        fits_by_order = {}
        for p, q in product(range(max_ar + 1), range(max_ma + 1)):
            # Warm-start from the better of the two nested models so adding a term never worsens the fit.
            nested_fits = [(*fits_by_order[p - 1, q], p)] if p else []
            nested_fits += [(*fits_by_order[p, q - 1], p + q)] if q else []
            _, nested_coefficients, insert_index = min(
                nested_fits, key=lambda model: model[0], default=(0, [], 0)
            )
            values = diffs[max_ar - p :]
            order = ArimaOrder(ar_lags=range(1, p + 1), ma_lags=range(1, q + 1))
            initial_coefficients = np.insert(nested_coefficients, insert_index, 0.0)
            fits_by_order[p, q] = order.improve(
                initial_coefficients, values, np.ones((len(values), 1))
            )
        rows = [
            (p, q, len(diffs) - max_ar, sse)
            for (p, q), (sse, _) in fits_by_order.items()
        ]
        return pd.DataFrame(
            rows, columns=["ar_order", "ma_order", "observations", "sse"]
        )

    schema = "ar_order int, ma_order int, observations bigint, sse double"
    fits_df = map_series(
        filter_observed_days(daily_demand, MIN_ROWS),
        ["passengers"],
        fit_candidates,
        schema,
    )
    log_likelihood_expr = "-observations / 2 * (ln(2 * pi() * sse / observations) + 1)"
    bic_expr = (
        f"-2 * ({log_likelihood_expr}) + (ar_order + ma_order + 2) * ln(observations)"
    )
    return _flag_best_by_bic(fits_df, bic_expr, "ar_order", "ma_order").selectExpr(
        *fits_df.columns, f"{log_likelihood_expr} AS log_likelihood", "bic", "is_best"
    )
