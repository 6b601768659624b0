"""Validate per-corridor models against reference implementations and baseline forecasts."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from railtide.models.arima import ArimaOrder
from railtide.models.linear import LinearModels
from railtide.plans import forecasts
from railtide.sources.schemas import TRAIN_DATE
from railtide.sources.snapshots import read_snapshot
from railtide.sources.tables import read_demand
from tests.awkward import make_demand_rows, write_tables
from tests.baselines import build_design_matrix, fit_linear_regression, fit_holt_winters
from tests.support import (
    assert_close,
    assert_same_rows,
    group_by_corridor,
    load_complete_series,
    load_observed_series,
    r2,
    get_train_size,
)

PERCENTILES = {
    "p02": 0.02,
    "p10": 0.1,
    "p25": 0.25,
    "p50": 0.5,
    "p75": 0.75,
    "p90": 0.9,
    "p98": 0.98,
}


def test_linear_forecast_and_saved_scores(spark, any_dir, lunar_date, tmp_path):
    result = group_by_corridor(
        forecasts.linear_demand_forecast(spark, any_dir, work_dir=str(tmp_path))
    )
    scores = group_by_corridor(
        read_snapshot(spark, f"{tmp_path}/linear/scores")[0], "mae"
    )
    series = load_complete_series(any_dir, 500)
    assert result.keys() == series.keys()
    assert (
        len(LinearModels.load(spark, f"{tmp_path}/linear/model").layout.features) == 121
    )
    for corridor, pdf in series.items():
        n_train = get_train_size(pdf)
        actual = pdf["passengers"]
        _, predicted = fit_linear_regression(
            build_design_matrix(pdf, lunar_date), actual, n_train
        )
        assert list(result[corridor]["split_name"]) == ["train"] * n_train + [
            "test"
        ] * (len(pdf) - n_train)
        assert_close(result[corridor]["prediction"], predicted)
        assert_close(
            scores[corridor]["mae"], [(predicted - actual)[n_train:].abs().mean()]
        )
        assert_close(
            scores[corridor]["r2"], [r2(actual[n_train:], predicted[n_train:])]
        )


def test_linear_coefficients_and_outliers(spark, any_dir, lunar_date):
    ranking = group_by_corridor(
        forecasts.linear_coefficient_ranking(spark, any_dir), "coefficient_rank"
    )
    outliers = group_by_corridor(
        forecasts.linear_outlier_days(spark, any_dir), "outlier_rank"
    )
    for corridor, pdf in load_complete_series(any_dir, 500).items():
        n_train = get_train_size(pdf)
        design = build_design_matrix(pdf, lunar_date)
        rows = ranking[corridor]
        coefficients, predicted = fit_linear_regression(
            design, pdf["passengers"], n_train
        )
        contributions = (
            ((design[n_train:] - design[:n_train].mean()) * coefficients).abs().mean()
        )
        assert_close(rows["coefficient"], coefficients[rows["feature"]])
        assert_close(rows["mean_abs_contribution"], contributions[rows["feature"]])
        assert (
            rows["coefficient"][
                (design[:n_train].nunique() == 1)[rows["feature"]].to_numpy()
            ]
            == 0
        ).all()
        sort_keys = list(zip(-rows["coefficient"].abs(), rows["feature"]))
        assert sort_keys == sorted(sort_keys) and list(
            rows["coefficient_rank"]
        ) == list(range(1, 122))
        assert_close(
            outliers[corridor]["abs_residual"],
            (predicted - pdf["passengers"])[n_train:].abs().nlargest(30),
        )


def test_price_adjusted_scores(spark, any_dir, lunar_date):
    result = {
        row[0]: row
        for row in forecasts.linear_price_adjusted_scores(spark, any_dir).collect()
    }
    for corridor, pdf in load_complete_series(any_dir, 500).items():
        n_train = get_train_size(pdf)
        price_factor = pdf["price_ratio"] ** -0.6754
        target = pdf["passengers"] / price_factor
        _, predicted = fit_linear_regression(
            build_design_matrix(pdf, lunar_date).drop(columns="price_ratio"),
            target,
            n_train,
        )
        errors = (predicted - target)[n_train:]
        r2_scores = [
            r2(target[n_train:], predicted[n_train:]),
            r2(pdf["passengers"][n_train:], (predicted * price_factor)[n_train:]),
        ]
        assert_close(result[corridor][1:3], [len(errors), errors.abs().mean()])
        assert_close(result[corridor].mse, (errors**2).mean())
        assert_close(result.pop(corridor)[4:], r2_scores)
    assert not result


@pytest.mark.parametrize("multiplicative", [False, True])
def test_holt_winters_matches_reference_and_beats_coarse_grid_search(
    spark, any_dir, multiplicative
):
    job = (
        forecasts.holt_winters_multiplicative_forecast
        if multiplicative
        else forecasts.holt_winters_forecast
    )
    result = group_by_corridor(job(spark, any_dir))
    series = load_complete_series(any_dir, 893)
    assert result.keys() == series.keys()
    for corridor, pdf in series.items():
        rows = result[corridor]
        y_train = pdf["passengers"][: get_train_size(pdf)]
        alpha, beta, gamma, phi, sse = rows.loc[
            0, ["alpha", "beta", "gamma", "phi", "sse"]
        ]
        assert (
            0 <= alpha <= 1
            and 0 <= beta <= 1
            and 0 <= gamma <= 1 - alpha
            and 0.8 <= phi <= 0.995
        )
        fitted, forecast = fit_holt_winters(
            y_train, len(pdf) - len(y_train), alpha, beta, gamma, phi, multiplicative
        )
        assert_close(rows["prediction"], forecast)
        assert_close(sse, np.sum((y_train - fitted) ** 2))
        for grid_alpha in (0.1, 0.3, 0.5, 0.7, 0.9):
            fitted, _ = fit_holt_winters(
                y_train, 0, grid_alpha, 0, 0, 0.9, multiplicative
            )
            assert sse <= np.sum((y_train - fitted) ** 2) * (1 + 1e-12)


def test_holt_winters_price_correction(spark, any_dir):
    result = group_by_corridor(forecasts.holt_winters_price_correction(spark, any_dir))
    for corridor, pdf in load_complete_series(any_dir, 893).items():
        n_train = get_train_size(pdf)
        ratio = pdf["price_ratio"].to_numpy()
        actual = pdf["passengers"].to_numpy()
        fitted, forecast = fit_holt_winters(
            (actual * ratio**0.6754)[:n_train],
            len(pdf) - n_train,
            0.36,
            0.0001,
            0,
            0.99,
        )
        x = ratio[:n_train][fitted > 0]
        y = np.log((actual[:n_train] / fitted)[fitted > 0])
        coefficients = np.polyfit(x, y, 1) if np.ptp(x) else [0, y.mean()]
        assert_close(result[corridor]["base_prediction"], forecast)
        assert_close(
            result.pop(corridor)["prediction"],
            forecast * np.exp(np.polyval(coefficients, ratio[n_train:])),
        )
    assert not result


def test_holt_winters_box_cox_forecasts_periodic_series_exactly(spark, tmp_path):
    rows = make_demand_rows("repeating", 1000, lambda t: 100 + (t % 357) ** 2)
    forecast_df = forecasts.holt_winters_box_cox_forecast(
        spark, write_tables(tmp_path, {"daily_demand": rows})
    )
    (pdf,) = group_by_corridor(forecast_df).values()
    assert len(pdf) == 200 and 0 < pdf["box_cox_power"][0] < 1
    assert_close(pdf["prediction"], pdf["passengers"])


def test_holt_winters_price_adjusted_scores_match_reference(spark, small_dir):
    series = load_complete_series(small_dir, 893)
    rows = forecasts.holt_winters_price_adjusted_scores(spark, small_dir).collect()
    assert len(rows) == 2 * len(series) > 0
    for row in rows:
        pdf = series[row.corridor_name]
        power = row.box_cox_power
        y_train, y_test = np.split(
            (pdf["passengers"] * pdf["price_ratio"] ** 0.6754).to_numpy(),
            [get_train_size(pdf)],
        )
        assert (power is None) == (row.model == "multiplicative")
        y_train = y_train if power is None else (y_train**power - 1) / power
        fitted, forecast = fit_holt_winters(
            y_train, len(y_test), row.alpha, row.beta, row.gamma, row.phi, power is None
        )
        forecast = forecast if power is None else (1 + power * forecast) ** (1 / power)
        expected = [
            np.sum((y_train - fitted) ** 2),
            len(y_test),
            np.abs(forecast - y_test).mean(),
            r2(y_test, forecast),
        ]
        assert [row.sse, row.test_days, row.mae, row.r2] == pytest.approx(expected)


def build_lag_matrix(values: np.ndarray, lags) -> np.ndarray:
    return np.column_stack([values[max(lags) - lag : -lag] for lag in lags])


@pytest.mark.parametrize("lags", [(1, 2, 3, 4, 6, 7), (1, 7, 22, 49)])
def test_sparse_lag_forecast_and_residuals(spark, any_dir, lags):
    result = group_by_corridor(
        forecasts.sparse_lag_ar_forecast(spark, any_dir, lags=lags)
    )
    residual_acf = group_by_corridor(
        forecasts.sparse_lag_residual_autocorrelation(spark, any_dir, lags=lags),
        "lag_rows",
    )
    series = load_observed_series(any_dir, 100)
    assert result.keys() == series.keys()
    for corridor, pdf in series.items():
        y_train = pdf["passengers"][: get_train_size(pdf)].to_numpy()
        diffs = np.diff(y_train)
        coefficients = (
            np.linalg.pinv(build_lag_matrix(diffs, lags), rcond=1e-12)
            @ diffs[max(lags) :]
        )
        residuals = diffs[max(lags) :] - build_lag_matrix(diffs, lags) @ coefficients
        for _ in range(len(pdf) - len(y_train)):
            diffs = np.append(diffs, coefficients @ [diffs[-lag] for lag in lags])
        assert_close(
            result[corridor]["prediction"],
            y_train[-1] + diffs[len(y_train) - 1 :].cumsum(),
        )
        if residuals.std() > 1e-6:
            x = residuals - residuals.mean()
            assert_close(
                residual_acf[corridor]["autocorrelation"][6], x[7:] @ x[:-7] / (x @ x)
            )


def test_yearly_lag_skips_only_corridors_with_insufficient_history(
    spark, tmp_path, caplog
):
    folder = write_tables(
        tmp_path,
        {
            "daily_demand": make_demand_rows("long", 700)
            + make_demand_rows("short", 400)
        },
    )
    forecast_df = forecasts.sparse_lag_ar_forecast(spark, folder, lags=[1, 7, 364])
    assert forecast_df.dropna().groupBy("corridor_name").count().collect() == [
        ("long", 140)
    ]
    assert "too few training days for a lag of 364, among them short" in caplog.text


def test_arima_exog_beats_two_step_ols_and_mean_baselines(spark, any_dir):
    result = group_by_corridor(forecasts.arima_exog_forecast(spark, any_dir))
    series = load_complete_series(any_dir, 714)
    assert result.keys() == series.keys()
    test_error = baseline_error = 0
    for corridor, pdf in series.items():
        adjusted = pdf["passengers"] * pdf["price_ratio"] ** 0.7661
        pdf = pdf.assign(
            constant=1, solar=adjusted.shift(364), lunar=adjusted.shift(354)
        )[364:]
        n_train = get_train_size(pdf)
        actual = pdf["passengers"].to_numpy()
        exog = pdf[
            ["constant", "solar", "lunar", "number_of_services", "price_ratio"]
        ].to_numpy(float)[:n_train]
        ols_residuals = (
            actual[:n_train] - exog @ np.linalg.lstsq(exog, actual[:n_train])[0]
        )
        lagged = build_lag_matrix(ols_residuals, range(1, 8))
        two_step_residuals = (
            ols_residuals[7:] - lagged @ np.linalg.lstsq(lagged, ols_residuals[7:])[0]
        )
        errors = result[corridor]["prediction"].to_numpy() - actual
        assert np.isfinite(errors).all()
        assert (
            np.sum(errors[30:n_train] ** 2)
            <= 1.01 * np.sum(two_step_residuals[23:] ** 2) + 1e-6
        )
        test_error += np.abs(errors[n_train:]).sum()
        baseline_error += np.abs(actual[n_train:] - actual[:n_train].mean()).sum()
    assert test_error < baseline_error


def test_service_and_price_regressors_beat_yearly_lags_alone(spark, data_dir):
    scores = forecasts.arima_regressor_comparison(spark, data_dir).toPandas()
    mae = scores.pivot(index="corridor_name", columns="regressor_set", values="mae")
    assert mae.sum().idxmin() == "with_services"
    production_forecasts = group_by_corridor(
        forecasts.arima_exog_forecast(spark, data_dir).where("split_name = 'test'")
    )
    expected = [
        (pdf["prediction"] - pdf["passengers"]).abs().mean()
        for pdf in production_forecasts.values()
    ]
    assert_close(mae["with_services"], expected)


def test_seasonal_arima_beats_seasonal_random_walk(spark, any_dir):
    result = group_by_corridor(forecasts.seasonal_arima_forecast(spark, any_dir))
    series = load_observed_series(any_dir, 300)
    assert result.keys() == series.keys()
    for corridor, pdf in series.items():
        actual = pdf["passengers"]
        predicted = result[corridor]["prediction"]
        eval_slice = slice(56, get_train_size(pdf))
        naive = actual.shift(1) + actual.shift(7) - actual.shift(8)
        assert predicted[:28].isna().all() and np.isfinite(predicted[28:]).all()
        assert ((predicted - actual)[eval_slice] ** 2).sum() <= 0.8 * (
            (naive - actual)[eval_slice] ** 2
        ).sum()


def test_arima_recovers_and_forecasts_simulated_seasonal_process():
    rng = np.random.default_rng(3)
    shocks = np.append(rng.normal(size=6000), np.zeros(20))
    regressor = rng.normal(size=(6020, 1))
    noise = np.zeros(len(shocks))
    for t in range(8, len(shocks)):
        noise[t] = (
            0.5 * noise[t - 1]
            + 0.3 * noise[t - 7]
            - 0.15 * noise[t - 8]
            + shocks[t]
            + 0.6 * shocks[t - 2]
        )
    values = 2 * regressor[:, 0] + noise
    true_params = np.array([2, 0.5, 0.3, 0.6])
    order = ArimaOrder(ar_lags=[1], seasonal_ar_lags=[7], ma_lags=[2])
    assert order.estimate(values[:6000], regressor[:6000]) == pytest.approx(
        true_params, abs=0.04
    )
    assert_close(
        order.predict(true_params, values[:6000], regressor)[200:],
        (values - shocks)[200:],
    )


def test_prediction_intervals_have_positive_width_and_widen_beyond_one_year(
    spark, tmp_path, caplog
):
    rows = make_demand_rows(
        "growing", 1500, lambda t: round(1000 * 1.002**t) + t * 7 % 50
    )
    forecast_df = forecasts.quantile_demand_forecast(
        spark, write_tables(tmp_path, {"daily_demand": rows}), cut_off=date(2023, 1, 1)
    )
    quantiles = group_by_corridor(forecast_df)["growing"].set_index("horizon_days")
    widths = np.log(quantiles["p98"] / quantiles["p02"])
    assert widths.min() > 0 and widths[800] > widths[400] != pytest.approx(
        widths[200], rel=1e-3
    )
    assert "measured 448 days ahead" in caplog.text


def test_quantile_forecasts_are_monotonic_and_beat_training_quantiles(spark, any_dir):
    def pinball_loss(actual: pd.Series, quantiles: np.ndarray) -> float:
        errors = actual.to_numpy()[:, None] - quantiles
        levels = np.array(list(PERCENTILES.values()))
        return np.maximum(levels * errors, (levels - 1) * errors).sum()

    result = group_by_corridor(forecasts.quantile_demand_forecast(spark, any_dir))
    loss = baseline_loss = 0
    for corridor, pdf in load_complete_series(any_dir, 500).items():
        train_pdf = pdf[pdf[TRAIN_DATE] < "2024-08-01"]
        test_pdf = pdf[pdf[TRAIN_DATE] >= "2024-08-01"]
        if len(train_pdf) < 500:
            continue
        rows = result.pop(corridor)
        quantiles = rows[list(PERCENTILES)].to_numpy()
        assert list(rows["horizon_days"]) == list(
            (test_pdf[TRAIN_DATE] - pd.Timestamp("2024-07-31")).dt.days
        )
        assert np.isfinite(quantiles).all() and (np.diff(quantiles) >= 0).all()
        loss += pinball_loss(test_pdf["passengers"], quantiles)
        baseline_loss += pinball_loss(
            test_pdf["passengers"],
            train_pdf["passengers"].quantile(list(PERCENTILES.values())).to_numpy(),
        )
    assert not result
    assert loss <= 0.8 * baseline_loss


@pytest.mark.parametrize(
    "job",
    [
        forecasts.linear_demand_forecast,
        forecasts.holt_winters_forecast,
        forecasts.holt_winters_price_correction,
        forecasts.holt_winters_box_cox_forecast,
        forecasts.arima_exog_forecast,
        forecasts.seasonal_arima_forecast,
        forecasts.quantile_demand_forecast,
    ],
)
def test_no_target_leakage_from_test_split(spark, small_dir, tmp_path, job):
    # Every model's training period ends before November 2024.
    tripled_passengers = F.expr(
        f"passengers * IF({TRAIN_DATE} >= DATE '2024-11-01', 3, 1)"
    )
    perturbed_df = (
        read_demand(spark, small_dir)
        .withColumn("passengers", tripled_passengers)
        .repartition(3)
    )
    perturbed_df.write.parquet(f"{tmp_path}/daily_demand.parquet")
    assert_same_rows(
        job(spark, str(tmp_path)).drop("passengers"),
        job(spark, small_dir).drop("passengers"),
    )
