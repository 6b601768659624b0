import math

import numpy as np
import pandas as pd
import pytest

from railtide.diagnostics.arima_checks import variance_ratio_p_value
from railtide.plans import forecasts
from railtide.sources.schemas import CORRIDOR
from tests.awkward import make_demand_rows, write_tables
from tests.support import (
    assert_close,
    group_by_corridor,
    load_complete_series,
    get_train_size,
)

TERMS = [
    "const",
    "lag_364",
    "lag_354",
    "num_services",
    "ratio_prices",
    *(f"ar_{lag}" for lag in range(1, 8)),
    "ma_1",
    "sigma2",
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    rows = make_demand_rows("varied", 900) + make_demand_rows(
        "fixed services", 900, number_of_services=8
    )
    rows += make_demand_rows("flat", 800, lambda position: 500)
    return write_tables(tmp_path_factory.mktemp("corridors"), {"daily_demand": rows})


def compute_one_step_errors(
    estimates: np.ndarray, daily_pdf: pd.DataFrame
) -> np.ndarray:
    adjusted_demand = daily_pdf["passengers"] * daily_pdf["price_ratio"] ** 0.7661
    daily_pdf = daily_pdf.assign(
        constant=1, solar=adjusted_demand.shift(364), lunar=adjusted_demand.shift(354)
    )[364:]
    train_pdf = daily_pdf[: get_train_size(daily_pdf)]
    exog = train_pdf[
        ["constant", "solar", "lunar", "number_of_services", "price_ratio"]
    ].to_numpy(float)
    residuals = train_pdf["passengers"].to_numpy() - exog @ estimates[:5]
    errors = [0.0]
    for t in range(7, len(residuals)):
        errors.append(
            residuals[t]
            - estimates[5:12] @ residuals[t - 7 : t][::-1]
            - estimates[12] * errors[-1]
        )
    return np.array(errors[1:])


def compute_log_likelihoods(
    estimates: np.ndarray, daily_pdf: pd.DataFrame
) -> np.ndarray:
    return (
        -(
            np.log(estimates[-1])
            + compute_one_step_errors(estimates, daily_pdf) ** 2 / estimates[-1]
        )
        / 2
    )


def test_standard_errors_match_numerical_gradient_estimates(spark, folder):
    tables = group_by_corridor(forecasts.arima_coefficient_table(spark, folder), "term")
    series = load_complete_series(folder)
    assert (
        tables.pop("flat")[["std_error", "z_value", "p_value", "ci_lower"]]
        .isna()
        .all(axis=None)
    )
    for corridor, table in tables.items():
        table = table.set_index("term").loc[TERMS]
        estimates, is_free = (
            table["estimate"].to_numpy(),
            table["estimate"].to_numpy() != 0,
        )
        assert list(table.index[~is_free]) == (
            ["num_services"] if corridor == "fixed services" else []
        )
        assert_close(
            estimates[-1],
            np.mean(compute_one_step_errors(estimates, series[corridor]) ** 2),
        )
        gradients = np.array(
            [
                (
                    compute_log_likelihoods(estimates + step, series[corridor])
                    - compute_log_likelihoods(estimates - step, series[corridor])
                )
                / 2e-5
                for step in np.diag(estimates * 1e-5)[is_free]
            ]
        )
        relative_errors = np.sqrt(np.linalg.inv(gradients @ gradients.T).diagonal())
        np.testing.assert_allclose(
            table["z_value"][is_free].abs(), 1 / relative_errors, rtol=1e-4
        )
        assert table["std_error"][~is_free].isna().all()
        assert_close(
            table["p_value"],
            [math.erfc(abs(z) / math.sqrt(2)) for z in estimates / table["std_error"]],
        )
        assert_close(
            table["ci_upper"] - table["ci_lower"], 2 * 1.959964 * table["std_error"]
        )


def test_residual_diagnostics_match_forecast_residuals(spark, folder):
    train_predictions = group_by_corridor(
        forecasts.arima_exog_forecast(spark, folder).where("split_name = 'train'")
    )
    diagnostics = {
        row[CORRIDOR]: row
        for row in forecasts.arima_residual_checks(spark, folder).collect()
    }
    assert diagnostics.keys() == train_predictions.keys()
    row = diagnostics["varied"]
    residuals = (
        train_predictions["varied"]["passengers"]
        - train_predictions["varied"]["prediction"]
    ).to_numpy()[30:]
    n = len(residuals)
    centered = residuals - residuals.mean()
    assert row.observations == n == 398
    assert_close(row.residuals, residuals)
    assert_close(
        [row.skewness, row.kurtosis],
        [
            np.mean(centered**3) / centered.std() ** 3,
            np.mean(centered**4) / centered.var() ** 2,
        ],
    )
    assert_close(
        row.jarque_bera_p,
        math.exp(-n / 12 * (row.skewness**2 + (row.kurtosis - 3) ** 2 / 4)),
    )
    assert_close(
        row.ljung_box,
        n
        * (n + 2)
        * (centered[1:] @ centered[:-1] / (centered @ centered)) ** 2
        / (n - 1),
    )
    assert_close(
        row.variance_ratio, np.sum(residuals[-133:] ** 2) / np.sum(residuals[:133] ** 2)
    )


# Upper 2.5% critical values of F(n, n), taken from statistical tables.
@pytest.mark.parametrize(
    ("freedom", "ratio"),
    [(1, 647.79), (2, 39.0), (5, 7.1464), (10, 3.7168), (120, 1.4327)],
)
def test_variance_ratio_p_values_match_f_distribution_tables(freedom, ratio):
    assert variance_ratio_p_value(ratio, freedom) == pytest.approx(0.05, abs=5e-5)
    assert variance_ratio_p_value(1 / ratio, freedom) == pytest.approx(0.05, abs=5e-5)
