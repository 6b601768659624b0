"""Validate time series diagnostics against naive reference implementations."""

import math

import numpy as np
import pytest

from railtide.plans import diagnostics
from railtide.sources.schemas import TRAIN_DATE
from tests.awkward import make_demand_rows, write_tables
from tests.support import assert_close, group_by_corridor, load_observed_series


def passengers(folder, min_rows=0) -> dict[str, np.ndarray]:
    return {
        corridor: pdf["passengers"].to_numpy()
        for corridor, pdf in load_observed_series(folder, min_rows).items()
    }


def reference_autocorrelations(values, lags) -> np.ndarray:
    x = values - values.mean()
    return np.array([x[: len(x) - lag] @ x[lag:] / (x @ x) for lag in lags])


def fit_ols(columns, target) -> tuple[np.ndarray, float]:
    design = np.column_stack(columns)
    coefficients = np.linalg.pinv(design, rcond=1e-12) @ target
    return coefficients, np.sum((target - design @ coefficients) ** 2)


def test_autocorrelation(spark, any_dir):
    result = group_by_corridor(
        diagnostics.demand_autocorrelation(spark, any_dir), "lag_rows"
    )
    diffs = {
        corridor: np.diff(values) for corridor, values in passengers(any_dir).items()
    }
    assert result.keys() == {
        corridor for corridor, values in diffs.items() if len(set(values)) > 1
    }
    for corridor, rows in result.items():
        n = len(diffs[corridor])
        lags = np.arange(1, min(361, n))
        expected = reference_autocorrelations(diffs[corridor], lags)
        assert list(rows["lag_rows"]) == list(lags) and set(rows["observations"]) == {n}
        assert_close(rows["autocorrelation"], expected)
        assert_close(
            rows["ljung_box"], n * (n + 2) * np.cumsum(expected**2 / (n - lags))
        )


def test_partial_autocorrelation_solves_yule_walker_equations(spark, any_dir):
    result = diagnostics.demand_partial_autocorrelation(spark, any_dir).collect()
    result = {tuple(row[:3]): row[3] for row in result}
    for corridor, levels in passengers(any_dir).items():
        for kind, values, max_lag in (
            ("level", levels, 365),
            ("difference", np.diff(levels), 60),
        ):
            lags = [
                k
                for k in range(1, max_lag + 1)
                if 2 * k < len(values) and np.ptp(values)
            ]
            pacf = [result.pop((corridor, kind, k)) for k in lags]
            for k in {*lags[:3], *lags[-1:]}:
                acf = reference_autocorrelations(values, range(k + 1))
                toeplitz = acf[np.abs(np.subtract.outer(range(k), range(k)))]
                assert_close(pacf[k - 1], np.linalg.solve(toeplitz, acf[1:])[-1])
    assert not result


def test_periodogram(spark, any_dir):
    result = group_by_corridor(
        diagnostics.demand_periodogram(spark, any_dir), "harmonic"
    )
    series = {
        corridor: values
        for corridor, values in passengers(any_dir).items()
        if np.ptp(values)
    }
    assert result.keys() == series.keys()
    for corridor, values in series.items():
        n, x = len(values), values - values.mean()
        harmonics = np.arange(1, n // 2 + 1)
        angles = 2 * np.pi * np.outer(harmonics, range(n)) / n
        power = (
            ((np.cos(angles) @ x) ** 2 + (np.sin(angles) @ x) ** 2)
            / n
            * (1 + (2 * harmonics != n))
        )
        assert_close(result[corridor]["spectral_power"], power)
        assert_close(result[corridor]["period_rows"], n / harmonics)
        assert_close(result[corridor]["spectral_power"].sum(), x @ x)


def reference_dickey_fuller(x: np.ndarray) -> tuple:
    diffs = np.diff(x)
    max_lag = math.ceil(12 * (len(x) / 100) ** 0.25)

    def build_regressors(n_lags: int, n_obs: int) -> list[np.ndarray]:
        return [
            np.ones(n_obs),
            x[-n_obs - 1 : -1],
            *(diffs[-n_obs - k : -k] for k in range(1, n_lags + 1)),
        ]

    m = len(diffs) - max_lag
    sse_by_lag = [
        fit_ols(build_regressors(p, m), diffs[-m:])[1] for p in range(max_lag + 1)
    ]
    if (
        min(sse_by_lag) < 1e-9
        or np.linalg.matrix_rank(np.column_stack(build_regressors(max_lag, m)))
        < max_lag + 2
    ):
        return (None,) * 5
    n_lags = min(
        range(max_lag + 1), key=lambda p: m * math.log(sse_by_lag[p] / m) + 2 * p
    )
    n_obs = len(diffs) - n_lags
    design = np.column_stack(build_regressors(n_lags, n_obs))
    coefficients, sse = fit_ols(design.T, diffs[-n_obs:])
    t_stat = coefficients[1] / math.sqrt(
        sse / (n_obs - n_lags - 2) * np.linalg.inv(design.T @ design)[1, 1]
    )
    return n_lags, n_obs, pytest.approx(t_stat), t_stat < -2.86, t_stat < -3.43


def test_stationarity(spark, any_dir):
    result = {
        row[:2]: row[2:]
        for row in diagnostics.stationarity_test(spark, any_dir).collect()
    }
    assert result == {
        (corridor, kind): reference_dickey_fuller(values)
        for corridor, levels in passengers(any_dir, 100).items()
        for kind, values in (("level", levels), ("difference", np.diff(levels)))
    }


def test_ar_order_selection(spark, any_dir):
    result = group_by_corridor(
        diagnostics.ar_order_selection(spark, any_dir), "ar_order"
    )
    series = passengers(any_dir, 100)
    assert result.keys() == series.keys()
    for corridor, rows in result.items():
        x = np.diff(series[corridor])
        m = len(x) - 8
        sse = [
            fit_ols([np.ones(m), *(x[8 - k : -k] for k in range(1, p + 1))], x[8:])[1]
            for p in range(9)
        ]
        bic = [
            m * math.log(e / m) + (p + 1) * math.log(m) if e >= 1e-6 else np.nan
            for p, e in enumerate(sse)
        ]
        assert_close(rows["sse"], sse)
        assert_close(rows["bic"], bic)
        assert list(rows["ar_order"][rows["is_best"]]) == [
            np.argmin(np.nan_to_num(bic, nan=-np.inf))
        ]


def test_arma_nests_ar_and_sse_does_not_increase_with_order(spark, any_dir):
    ar_result = group_by_corridor(
        diagnostics.ar_order_selection(spark, any_dir), "ar_order"
    )
    result = group_by_corridor(
        diagnostics.arma_order_selection(spark, any_dir), "ar_order", "ma_order"
    )
    assert result.keys() == ar_result.keys()
    for corridor, rows in result.items():
        sse = rows["sse"].to_numpy().reshape(9, 4)
        assert (np.diff(sse, axis=0) <= 1e-9 * sse[1:]).all()
        assert (np.diff(sse, axis=1) <= 1e-9 * sse[:, 1:]).all()
        assert rows["is_best"].sum() == 1
        if ar_result[corridor]["sse"].min() > 0:
            assert_close(sse[:, 0], ar_result[corridor]["sse"], 1e-5)


def test_order_selection_recovers_simulated_processes(spark, tmp_path):
    shocks = np.random.default_rng(5).normal(0, 300, 3000)
    arma, sparse_ar = shocks.copy(), shocks.copy()
    for t in range(49, len(shocks)):
        arma[t] += 0.5 * arma[t - 1] - 0.4 * arma[t - 2] + 0.7 * shocks[t - 1]
        sparse_ar[t] += 0.3 * sparse_ar[t - 7] + 0.3 * sparse_ar[t - 49]
    rows = []
    for corridor, diffs in (("mixed", arma), ("distant", sparse_ar)):
        rows += make_demand_rows(
            corridor, len(diffs), (1e6 + diffs.cumsum()).astype(int).item
        )
    folder = write_tables(tmp_path, {"daily_demand": rows})
    best_df = diagnostics.arma_order_selection(spark, folder).filter(
        "is_best AND corridor_name = 'mixed'"
    )
    assert best_df.select("ar_order", "ma_order").collect() == [(2, 1)]
    best_df = diagnostics.ar_lag_set_selection(spark, folder).filter(
        "is_best AND corridor_name = 'distant'"
    )
    assert best_df.select("lags").collect() == [("1,2,3,4,7,49",)]


def reference_loess(values: np.ndarray, span: int, positions) -> np.ndarray:
    fitted = []
    for position in positions:
        offsets = np.arange(len(values)) - position
        bandwidth = (
            np.sort(np.abs(offsets))[:span][-1] + max(span - len(values), 0) // 2
        )
        in_window = np.abs(offsets) < bandwidth
        x, y = offsets[in_window], values[in_window]
        w = (1 - (np.abs(x) / bandwidth) ** 3) ** 3
        fitted.append(
            np.linalg.solve(
                [[w.sum(), w @ x], [w @ x, w @ x**2]], [w @ y, w @ (x * y)]
            )[0]
        )
    return np.array(fitted)


def test_loess_decomposition(spark, any_dir):
    result = group_by_corridor(diagnostics.loess_seasonal_decomposition(spark, any_dir))
    series = passengers(any_dir, 730)
    assert result.keys() == series.keys()
    for corridor, values in series.items():
        n, trend = len(values), 0
        for _ in range(5):
            cycles = np.zeros(n + 730)
            for day in range(365):
                subseries = (values - trend)[day::365]
                cycles[day::365] = reference_loess(
                    subseries, 7, range(-1, len(subseries) + 1)
                )
            low_pass = cycles
            for width in (365, 365, 3):
                low_pass = np.convolve(low_pass, np.ones(width) / width, "valid")
            seasonal = cycles[365:-365] - reference_loess(low_pass, 367, range(n))
            trend = reference_loess(values - seasonal, 697, range(n))
        assert_close(result[corridor]["trend"], trend)
        assert_close(result[corridor]["seasonal"], seasonal)
        assert_close(result[corridor]["remainder"], values - trend - seasonal)


def test_harmonic_decomposition(spark, any_dir):
    result = group_by_corridor(
        diagnostics.trend_weekly_yearly_components(spark, any_dir)
    )
    series = load_observed_series(any_dir, 730)
    assert result.keys() == series.keys()
    for corridor, pdf in series.items():
        t = (pdf[TRAIN_DATE] - pdf[TRAIN_DATE].min()).dt.days.to_numpy()
        fourier_terms = [
            trig_fn(2 * np.pi * k * t / period)
            for period, harmonics in ((7, 3), (365.25, 10))
            for k in range(1, harmonics + 1)
            for trig_fn in (np.sin, np.cos)
        ]
        columns = np.array([np.ones(len(t)), t, *fourier_terms])
        terms = columns * fit_ols(columns, pdf["passengers"].to_numpy())[0][:, None]
        for component, component_terms in zip(
            ("trend", "weekly", "yearly"), np.split(terms, [2, 8])
        ):
            assert_close(result[corridor][component], component_terms.sum(axis=0), 1e-7)
        assert_close(result[corridor]["residual"].mean(), 0, 1e-6)
