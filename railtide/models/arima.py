"""Autoregressive models: sparse lags, weekly seasonal ARIMA, and regression with ARMA errors.

All are estimated by conditional least squares, which only requires linear filtering of the series. A
state-space likelihood would need a matrix as wide as the longest lag at every time step.
"""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import reduce
from typing import Self

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from railtide.features.days import filter_complete_days, filter_observed_days
from railtide.features.regressors import with_recent_demand, with_yearly_lags
from railtide.models.least_squares import (
    centre_columns,
    build_lag_matrix,
    solve_least_squares,
)
from railtide.models.saved import CorridorModels, log_corridor_warning
from railtide.operators.scoring import compute_accuracy
from railtide.operators.series import (
    IS_TRAIN,
    TRAIN_PERCENT,
    apply_models,
    filter_by_series_length,
    map_series,
    split_by_percent,
)
from railtide.sources.schemas import CORRIDOR, TRAIN_DATE

MAX_ITERATIONS = 100
CONVERGENCE_TOLERANCE = 1e-6
# Maximum root modulus of a fitted filter. Staying inside the unit circle keeps forecasts bounded.
MAX_ROOT = 0.999


def _build_lag_polynomial(lags: Sequence[int], weights) -> np.ndarray:
    """Return the coefficients of 1 + sum(weight * B ** lag), where B is the backshift operator."""
    polynomial = np.zeros(max(lags, default=0) + 1)
    polynomial[[0, *lags]] = [1, *weights]
    return polynomial


def _apply_inverse_filter(polynomial: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Apply the inverse of a stable filter along the first axis, without looping over rows.

    Multiplying p(B) by p(-B) leaves only even lags. Each repetition doubles the lags, until they
    exceed the series length or the weights become negligible.
    """
    stride = 1
    while stride < len(values) and np.abs(polynomial[1:]).sum() > 1e-15:
        reflected = polynomial * (-1) ** np.arange(len(polynomial))
        previous, values = values, values.copy()
        for lag in np.flatnonzero(reflected)[1:]:
            values[lag * stride :] += reflected[lag] * previous[: -lag * stride]
        polynomial = np.convolve(polynomial, reflected)[::2]
        stride = 2 * stride
    return values


def _stabilise_weights(lags: Sequence[int], weights: np.ndarray) -> np.ndarray:
    """Shrink a filter's weights just enough to bring all its roots within ``MAX_ROOT``."""
    if np.abs(weights).sum() < MAX_ROOT ** max(lags, default=0):
        return weights
    max_modulus = np.abs(np.roots(_build_lag_polynomial(lags, weights))).max()
    return weights * min(1.0, MAX_ROOT / max_modulus) ** np.array(lags)


@dataclass(frozen=True)
class ArimaOrder:
    """Lag specification of an ARIMA model. Coefficients are ordered: regressors, AR, seasonal AR, MA."""

    ar_lags: Sequence[int] = ()
    seasonal_ar_lags: Sequence[int] = ()
    ma_lags: Sequence[int] = ()
    differences: Sequence[int] = ()

    def estimate(self, values: np.ndarray, exog: np.ndarray) -> np.ndarray:
        """Estimate the coefficients that minimise the sum of squared one-step-ahead residuals."""
        if not (exog.size or self.seasonal_ar_lags or self.ma_lags):
            differenced = np.convolve(values, self._differencing(), "valid")
            max_lag = max(self.ar_lags, default=0)
            return solve_least_squares(
                build_lag_matrix(differenced, self.ar_lags, max_lag),
                differenced[max_lag:],
            )
        # AR and MA terms are not separately identifiable at zero, so fit without the MA terms first.
        initial = np.pad(
            solve_least_squares(exog, values),
            (0, len(self.ar_lags) + len(self.seasonal_ar_lags)),
        )
        _, initial = replace(self, ma_lags=()).improve(initial, values, exog)
        return self.improve(np.pad(initial, (0, len(self.ma_lags))), values, exog)[1]

    def improve(
        self, initial: np.ndarray, values: np.ndarray, exog: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Optimise with damped Gauss-Newton steps; return the residual sum of squares and the coefficients."""
        best = initial
        residuals = self.errors(initial, values, exog)
        jacobian = self.error_slopes(best, values, exog, residuals)
        damping = 1e-4
        for _ in range(MAX_ITERATIONS):
            hessian = jacobian.T @ jacobian
            hessian += np.diag(damping * hessian.diagonal() + (hessian.diagonal() == 0))
            candidate = self._stable(
                best - np.linalg.solve(hessian, jacobian.T @ residuals)
            )
            candidate_residuals = self.errors(candidate, values, exog)
            improvement = (
                residuals @ residuals - candidate_residuals @ candidate_residuals
            )
            if improvement > 0:
                best, residuals = candidate, candidate_residuals
            if abs(improvement) <= CONVERGENCE_TOLERANCE * (residuals @ residuals):
                break
            if improvement > 0:
                jacobian = self.error_slopes(best, values, exog, residuals)
                damping = max(damping / 5, 1e-9)
            else:
                damping *= 10
        return float(residuals @ residuals), best

    def predict(
        self, coefficients: np.ndarray, observed: np.ndarray, exog: np.ndarray
    ) -> np.ndarray:
        """Predict one step ahead over the ``observed`` values, then forecast to the end of ``exog``.

        Rows without a full lag history are predicted as NaN.
        """
        regression, ar, ma = self._filters(coefficients, exog)
        max_lag = len(ar) - 1
        horizon = len(exog) - len(observed)
        residuals = np.pad(
            self.errors(coefficients, observed, exog[: len(observed)]),
            (max_lag, horizon),
        )
        ma_component = np.convolve(residuals, ma)
        deviations = np.pad(observed - regression[: len(observed)], (0, horizon))
        for t in range(len(observed), len(exog)):
            deviations[t] = ma_component[t] - ar[:0:-1] @ deviations[t - max_lag : t]
        deviations[:max_lag] = np.nan
        return regression + deviations - residuals

    def _parts(self, coefficients: np.ndarray) -> list[np.ndarray]:
        ma_idx = len(coefficients) - len(self.ma_lags)
        sar_idx = ma_idx - len(self.seasonal_ar_lags)
        ar_idx = sar_idx - len(self.ar_lags)
        return [
            coefficients[:ar_idx],
            coefficients[ar_idx:sar_idx],
            coefficients[sar_idx:ma_idx],
            coefficients[ma_idx:],
        ]

    def _differencing(self) -> np.ndarray:
        return reduce(
            np.convolve,
            (_build_lag_polynomial([lag], [-1]) for lag in self.differences),
            np.ones(1),
        )

    def _filters(
        self, coefficients: np.ndarray, exog: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the regression component, the combined AR and differencing filter, and the MA filter."""
        beta, ar, sar, ma = self._parts(coefficients)
        full_ar = np.convolve(
            _build_lag_polynomial(self.ar_lags, -ar),
            _build_lag_polynomial(self.seasonal_ar_lags, -sar),
        )
        return (
            exog @ beta,
            np.convolve(full_ar, self._differencing()),
            _build_lag_polynomial(self.ma_lags, ma),
        )

    def _stable(self, coefficients: np.ndarray) -> np.ndarray:
        beta, ar, sar, ma = self._parts(coefficients)
        ar = -_stabilise_weights(self.ar_lags, -ar)
        sar = -_stabilise_weights(self.seasonal_ar_lags, -sar)
        return np.concatenate([beta, ar, sar, _stabilise_weights(self.ma_lags, ma)])

    def errors(
        self, coefficients: np.ndarray, values: np.ndarray, exog: np.ndarray
    ) -> np.ndarray:
        """Return one-step-ahead residuals for rows with a full lag history; earlier ones are assumed zero."""
        regression, ar, ma = self._filters(coefficients, exog)
        return _apply_inverse_filter(ma, np.convolve(values - regression, ar, "valid"))

    def error_slopes(
        self,
        coefficients: np.ndarray,
        values: np.ndarray,
        exog: np.ndarray,
        residuals: np.ndarray,
    ) -> np.ndarray:
        """Return the Jacobian of the residuals with respect to the coefficients."""
        _, ar_weights, sar_weights, _ = self._parts(coefficients)
        regression, ar, ma = self._filters(coefficients, exog)
        differenced = np.convolve(values - regression, self._differencing(), "valid")
        ar_input = np.convolve(
            differenced,
            _build_lag_polynomial(self.seasonal_ar_lags, -sar_weights),
            "valid",
        )
        sar_input = np.convolve(
            differenced, _build_lag_polynomial(self.ar_lags, -ar_weights), "valid"
        )
        ma_input = np.concatenate([np.zeros(len(ma)), residuals])
        columns = [np.convolve(column, ar, "valid") for column in exog.T] + [
            build_lag_matrix(filter_input, lags, len(filter_input) - len(residuals))
            for filter_input, lags in (
                (ar_input, self.ar_lags),
                (sar_input, self.seasonal_ar_lags),
                (ma_input, self.ma_lags),
            )
        ]
        return -_apply_inverse_filter(ma, np.column_stack(columns))


SPARSE_LAGS = (1, 2, 3, 4, 6, 7)
SPARSE_MIN_ROWS = 100

WEEKLY_ORDER = ArimaOrder(
    ar_lags=(1, 2, 3, 4, 6), seasonal_ar_lags=(7, 14), ma_lags=(7,), differences=(1, 7)
)
WEEKLY_MIN_ROWS = 300

# The production model. Yearly seasonality is captured by the regressors.
YEARLY_ORDER = ArimaOrder(ar_lags=tuple(range(1, 8)), ma_lags=(1,))
YEARLY_REGRESSORS = ("lag_364", "lag_354", "num_services", "ratio_prices")
YEARLY_MIN_ROWS = 714

# Incremental regressor sets leading up to the production set. Lags with an underscore are price-adjusted.
REGRESSOR_SETS = {
    "plain_lags": ("lag364", "lag354"),
    "adjusted_lags": ("lag_364", "lag_354"),
    "with_prices": ("lag_364", "lag_354", "ratio_prices"),
    "with_services": YEARLY_REGRESSORS,
}


def prepare_yearly_data(daily_demand: DataFrame) -> DataFrame:
    """Return complete days after each corridor's first year, with yearly lags and a train/test split."""
    days = with_recent_demand(
        with_yearly_lags(filter_complete_days(daily_demand, YEARLY_MIN_ROWS))
    )
    return split_by_percent(days.where("lag_364 IS NOT NULL"))


def _build_regression_inputs(
    order: ArimaOrder, values: np.ndarray, regressors: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Add an intercept column and zero-residual presample padding if the model has regressors.

    The padding gives every observed row a full lag history, and the first rows anchor the intercept
    to the level of the series even when the errors are close to a random walk.
    """
    if not regressors.size:
        return values, regressors
    num_presample = max(order.ar_lags, default=0) + max(
        order.seasonal_ar_lags, default=0
    )
    exog = np.column_stack([np.ones(len(regressors)), regressors])
    return np.pad(values, (num_presample, 0)), np.pad(
        exog, ((num_presample, 0), (0, 0))
    )


def _fit(
    order: ArimaOrder, train: pd.DataFrame, regressors: Sequence[str], target: str
) -> np.ndarray:
    values = train[target].to_numpy(float)
    exog = train[list(regressors)].to_numpy(float)
    coefficients = order.estimate(
        *_build_regression_inputs(order, values, centre_columns(exog))
    )
    if regressors:
        coefficients[0] -= exog.mean(axis=0) @ coefficients[1 : len(regressors) + 1]
    return coefficients


def _predict(
    order: ArimaOrder,
    coefficients: np.ndarray,
    series: pd.DataFrame,
    regressors: Sequence[str],
    target: str,
) -> np.ndarray:
    observed = series.loc[series["split_name"] == "train", target].to_numpy(float)
    observed, exog = _build_regression_inputs(
        order, observed, series[list(regressors)].to_numpy(float)
    )
    return order.predict(coefficients, observed, exog)[-len(series) :]


class ArimaModels(CorridorModels):
    """ARIMA models with one set of coefficients per corridor. Models with regressors include an intercept."""

    @property
    def order(self) -> ArimaOrder:
        """The lag specification shared by all corridors."""
        return ArimaOrder(**self.settings["order"])

    @classmethod
    def fit(
        cls,
        days: DataFrame,
        order: ArimaOrder = YEARLY_ORDER,
        regressors: Sequence[str] = YEARLY_REGRESSORS,
        target: str = "passengers",
    ) -> Self:
        """Fit a model of the given order for each corridor."""

        def fit_corridor(series: pd.DataFrame) -> pd.DataFrame:
            return pd.DataFrame(
                {"coefficients": [_fit(order, series, regressors, target)]}
            )

        parameters = map_series(
            days.where(IS_TRAIN),
            [target, *regressors],
            fit_corridor,
            "coefficients array<double>",
        )
        return cls(
            parameters,
            {"order": asdict(order), "regressors": list(regressors), "target": target},
        )

    def predict(self, days: DataFrame) -> DataFrame:
        """Predict training days one step ahead, and forecast test days from the end of the training period."""
        order = self.order
        regressors = self.settings["regressors"]
        target = self.settings["target"]
        passthrough_schema = days.select(
            TRAIN_DATE, "split_name", "horizon", target
        ).schema

        def predict_corridor(series: pd.DataFrame, model: dict) -> pd.DataFrame:
            predictions = _predict(
                order, model["coefficients"], series, regressors, target
            )
            return series[passthrough_schema.names].assign(prediction=predictions)

        columns = [*passthrough_schema.names[1:], *regressors]
        schema = f"{passthrough_schema.toDDL()}, prediction double"
        return apply_models(days, columns, self.parameters, predict_corridor, schema)


def predict_sparse_lag_ar(
    daily_demand: DataFrame, lags: Sequence[int] = SPARSE_LAGS
) -> DataFrame:
    """Fit and apply an AR model without an intercept on the given lags of the first-differenced series.

    Corridors with too few training days for the longest lag are skipped with a warning.
    """
    days = split_by_percent(filter_observed_days(daily_demand, SPARSE_MIN_ROWS))
    min_train_rows = max(lags) + 2
    if min_train_rows > SPARSE_MIN_ROWS * TRAIN_PERCENT // 100:
        skipped_corridors = (
            days.where(IS_TRAIN)
            .groupBy(CORRIDOR)
            .count()
            .where(f"count < {min_train_rows}")
        )
        log_corridor_warning(
            skipped_corridors, f"have too few training days for a lag of {max(lags)}"
        )
        days = filter_by_series_length(days, min_train_rows, IS_TRAIN)
    order = ArimaOrder(ar_lags=tuple(sorted(set(lags))), differences=(1,))
    return ArimaModels.fit(days, order, regressors=()).predict(days)


def compare_regressors(
    days: DataFrame, regressor_sets: Mapping[str, Sequence[str]] = REGRESSOR_SETS
) -> DataFrame:
    """Return test metrics of the yearly model per corridor and regressor set, fitting all sets in one pass."""

    def fit_and_predict(series: pd.DataFrame) -> pd.DataFrame:
        is_train = series["split_name"] == "train"
        forecasts = []
        for name, regressors in regressor_sets.items():
            coefficients = _fit(
                YEARLY_ORDER, series[is_train], regressors, "passengers"
            )
            predictions = _predict(
                YEARLY_ORDER, coefficients, series, regressors, "passengers"
            )
            forecasts.append(
                series[["passengers"]].assign(
                    regressor_set=name, prediction=predictions
                )[~is_train]
            )
        return pd.concat(forecasts)

    columns = sorted({"split_name", "passengers"}.union(*regressor_sets.values()))
    forecasts = map_series(
        days,
        columns,
        fit_and_predict,
        "passengers bigint, regressor_set string, prediction double",
    )
    return compute_accuracy(forecasts, [CORRIDOR, "regressor_set"])
