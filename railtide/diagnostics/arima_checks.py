"""Coefficient significance tests and residual diagnostics for fitted ARIMA models."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from railtide.models.arima import ArimaModels
from railtide.models.least_squares import RANK_TOLERANCE
from railtide.operators.series import IS_TRAIN, apply_models, map_series

# Standard normal quantile for a two-sided 95% confidence interval.
Z_95 = 1.959964
# Skip the first residuals, which are affected by filter initialization.
BURN_IN_ROWS = 30

_RESIDUAL_STATISTICS = (
    "skewness",
    "kurtosis",
    "jarque_bera",
    "jarque_bera_p",
    "ljung_box",
    "ljung_box_p",
    "variance_ratio",
    "variance_ratio_p",
)


def build_coefficient_table(models: ArimaModels, daily_df: DataFrame) -> DataFrame:
    """Return estimates, standard errors and significance for the terms and error variance of a model with regressors.

    Standard errors use the outer product of gradients (OPG) of the Gaussian log-likelihood on the training rows.
    They are null for regressors that are constant in training, and all null if the OPG matrix is singular.
    """
    order = models.order
    regressors = models.settings["regressors"]
    target = models.settings["target"]
    lags = {
        "ar": order.ar_lags,
        "seasonal_ar": order.seasonal_ar_lags,
        "ma": order.ma_lags,
    }
    terms = [
        "const",
        *regressors,
        *(f"{kind}_{lag}" for kind in lags for lag in lags[kind]),
        "sigma2",
    ]

    def compute_coefficient_stats(series: pd.DataFrame, model: dict) -> pd.DataFrame:
        values = series[target].to_numpy(float)
        design_matrix = series.assign(const=1)[["const", *regressors]].to_numpy(float)
        residuals = order.errors(model["coefficients"], values, design_matrix)
        variance = np.mean(residuals**2)
        std_errors = np.full(len(terms), np.nan)
        if math.sqrt(variance) > RANK_TOLERANCE * np.abs(values).max():
            jacobian = order.error_slopes(
                model["coefficients"], values, design_matrix, residuals
            )
            gradients = (
                np.column_stack(
                    [-residuals[:, None] * jacobian, (residuals**2 / variance - 1) / 2]
                )
                / variance
            )
            is_estimable = np.array(
                [term not in regressors or series[term].nunique() > 1 for term in terms]
            )
            std_errors[is_estimable] = _standard_errors(gradients[:, is_estimable])
        table = pd.DataFrame(
            {
                "term": terms,
                "estimate": [*model["coefficients"], variance],
                "std_error": std_errors,
            }
        )
        z_values = table["estimate"] / std_errors
        return table.assign(z_value=z_values, p_value=z_values.map(_normal_p_value))

    schema = (
        "term string, estimate double, std_error double, z_value double, p_value double"
    )
    return apply_models(
        daily_df.where(IS_TRAIN),
        [target, *regressors],
        models.parameters,
        compute_coefficient_stats,
        schema,
    ).selectExpr(
        "*",
        f"estimate - {Z_95}D * std_error AS ci_lower",
        f"estimate + {Z_95}D * std_error AS ci_upper",
    )


def run_residual_diagnostics(predictions_df: DataFrame) -> DataFrame:
    """Test each corridor's training residuals for normality, lag-1 autocorrelation and heteroskedasticity.

    A statistic with a zero denominator is null, as are any statistics derived from it.
    """
    schema = ", ".join(
        [
            "observations bigint, residuals array<double>",
            *(f"{name} double" for name in _RESIDUAL_STATISTICS),
        ]
    )
    return map_series(
        predictions_df.where(IS_TRAIN),
        ["passengers", "prediction"],
        _check_residuals,
        schema,
    )


def _check_residuals(series: pd.DataFrame) -> pd.DataFrame:
    residuals = (series["passengers"] - series["prediction"]).to_numpy()[BURN_IN_ROWS:]
    n = len(residuals)
    deviations = residuals - residuals.mean()
    stats = dict.fromkeys(_RESIDUAL_STATISTICS, np.nan)
    if variance := np.mean(deviations**2):
        standardized = deviations / math.sqrt(variance)
        skewness = np.mean(standardized**3)
        kurtosis = np.mean(standardized**4)
        jarque_bera = n / 6 * (skewness**2 + (kurtosis - 3) ** 2 / 4)
        ljung_box = (
            n * (n + 2) * (standardized[:-1] @ standardized[1:] / n) ** 2 / (n - 1)
        )
        stats.update(
            skewness=skewness,
            kurtosis=kurtosis,
            jarque_bera=jarque_bera,
            ljung_box=ljung_box,
        )
        stats.update(
            jarque_bera_p=math.exp(-jarque_bera / 2),
            ljung_box_p=_normal_p_value(math.sqrt(ljung_box)),
        )
    subsample_size = round(n / 3)
    if first_third_sse := np.sum(residuals[:subsample_size] ** 2):
        ratio = np.sum(residuals[-subsample_size:] ** 2) / first_third_sse
        stats.update(
            variance_ratio=ratio,
            variance_ratio_p=variance_ratio_p_value(ratio, subsample_size),
        )
    return pd.DataFrame([{"observations": n, "residuals": residuals} | stats])


def variance_ratio_p_value(ratio: float, dof: int) -> float:
    """Return the two-sided F-test p-value, with ``dof`` degrees of freedom in both numerator and denominator.

    With ``sin(a) = |F - 1| / (F + 1)``, this is the integral of ``cos ** (dof - 1)`` over ``[a, pi / 2]`` divided
    by its integral over ``[0, pi / 2]``. Integration by parts gives a recurrence that raises the power by two.
    """
    angles = np.array([math.asin(abs(ratio - 1) / (ratio + 1)), math.pi / 2])
    integrals = angles if dof % 2 else np.sin(angles)
    for power in range(3 - dof % 2, dof, 2):
        integrals = (
            np.cos(angles) ** (power - 1) * np.sin(angles) + (power - 1) * integrals
        ) / power
    return max(1 - integrals[0] / integrals[1], 0.0)


def _normal_p_value(z_value: float) -> float:
    return math.erfc(abs(z_value) / math.sqrt(2))


def _standard_errors(gradients: np.ndarray) -> np.ndarray | float:
    """Compute ``sqrt(diag(inv(G'G)))``, scaling columns to unit norm before the SVD."""
    scales = np.linalg.norm(gradients, axis=0)
    if not scales.all():
        return np.nan
    _, singular_values, right_vectors = np.linalg.svd(
        gradients / scales, full_matrices=False
    )
    if singular_values[-1] < RANK_TOLERANCE * singular_values[0]:
        return np.nan
    return np.linalg.norm(right_vectors / singular_values[:, None], axis=0) / scales
