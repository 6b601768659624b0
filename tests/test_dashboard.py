from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from railtide.dashboard.forecasts import (
    ACTUALS,
    ARIMA,
    BOOSTING,
    HOLT_WINTERS,
    LINEAR,
    PageFilters,
    unpivot_scores,
)
from railtide.plans import dashboard
from railtide.sources.schemas import CORRIDOR, TRAIN_DATE
from tests.baselines import build_design_matrix, fit_linear_regression
from tests.support import assert_close, group_by_corridor, load_complete_series, r2


@pytest.fixture(scope="module")
def model_dir(tmp_path_factory):
    return tmp_path_factory.mktemp("dashboard")


def get_date_range(rows) -> tuple:
    return tuple(rows.agg(F.min(TRAIN_DATE), F.max(TRAIN_DATE)).first())


@pytest.mark.parametrize(
    ("bounds", "expected"),
    [
        ({}, (date(2022, 1, 1), date(2024, 8, 6))),
        ({"date_from": date(2024, 8, 1)}, (date(2024, 8, 1), date(2024, 8, 6))),
        ({"date_to": date(2025, 1, 1)}, (date(2022, 1, 1), date(2024, 8, 6))),
        (
            {"date_from": date(2023, 1, 1), "date_to": date(2023, 1, 2)},
            (date(2023, 1, 1), date(2023, 1, 2)),
        ),
        ({"date_from": date(2024, 8, 7)}, (None, None)),
        ({"last_day": date(2025, 1, 1)}, (date(2022, 1, 1), date(2025, 1, 1))),
    ],
)
def test_date_bounds_are_optional_and_inclusive(
    spark, data_dir, caplog, bounds, expected
):
    assert (
        get_date_range(dashboard.dashboard_daily_load_factor(spark, data_dir, **bounds))
        == expected
    )
    assert ("No finished day" in caplog.text) == (expected == (None, None))


def test_forecast_page_returns_actuals_and_model_forecasts(
    spark, data_dir, lunar_date, model_dir
):
    page_by_corridor = group_by_corridor(
        dashboard.forecast_page(spark, data_dir, work_dir=str(model_dir))
    )
    for corridor, daily_pdf in load_complete_series(data_dir, 714).items():
        page_start, train_end, page_end = daily_pdf[TRAIN_DATE].searchsorted(
            ["2024-08-06", "2024-08-07", "2024-08-21"]
        )
        actual = daily_pdf["passengers"]
        values_by_model = {
            model: rows["value"].to_numpy()
            for model, rows in page_by_corridor.pop(corridor).groupby("model")
        }
        assert_close(values_by_model[ACTUALS], actual[:train_end])
        assert_close(
            values_by_model[LINEAR],
            fit_linear_regression(
                build_design_matrix(daily_pdf, lunar_date), actual, train_end
            )[1][page_start:page_end],
        )
        assert (
            len(values_by_model[HOLT_WINTERS]) == page_end - train_end
            and np.isfinite(values_by_model[HOLT_WINTERS]).all()
        )
        for model, start in ((ARIMA, train_end), (BOOSTING, page_start)):
            assert (
                values_by_model[model] - actual[start:page_end]
            ).abs().sum() < 0.2 * actual[start:page_end].sum()
    assert not page_by_corridor


def test_evaluation_page_metrics_match_returned_predictions(spark, data_dir, model_dir):
    page_df = dashboard.evaluation_page(
        spark, data_dir, horizon_days=200, work_dir=str(model_dir)
    )
    assert get_date_range(page_df) == (date(2024, 8, 6), date(2025, 2, 22))
    groups = page_df.toPandas().groupby([CORRIDOR, "model"])
    unpivoted_scores = {
        tuple(row[:3]): row.value for row in unpivot_scores(page_df).collect()
    }
    assert len(unpivoted_scores) == 4 * len(groups) == 64
    for key, rows in groups:
        residuals = rows["prediction"] - rows["passengers"]
        assert_close(rows["residual"], residuals)
        assert_close(rows["mae"], round(residuals.abs().mean(), 2))
        assert_close(rows["rmse"], round(np.sqrt((residuals**2).mean()), 2))
        assert_close(
            unpivoted_scores[*key, "R2"],
            round(r2(rows["passengers"], rows["prediction"]), 3),
        )


def test_filters_reuse_saved_models_and_warn_when_model_has_no_rows(
    spark, data_dir, model_dir, caplog
):
    bounds = {"date_from": date(2024, 7, 1), "date_to": date(2024, 7, 31)}
    page_df = dashboard.forecast_page(
        spark,
        data_dir,
        models=[LINEAR, ARIMA],
        show_past=True,
        work_dir=str(model_dir),
        **bounds,
    )
    assert page_df.select("model").distinct().collect() == [(LINEAR,)]
    assert get_date_range(page_df) == tuple(bounds.values())
    assert f"no rows for {ARIMA}" in caplog.text
    assert [path.name for path in model_dir.glob("dashboard/*/arima/version=*")] == [
        "version=1"
    ]


def test_later_cutoff_date_trains_separate_models(spark, data_dir, model_dir):
    options = {"models": [HOLT_WINTERS], "horizon_days": 2, "work_dir": str(model_dir)}
    page_df = dashboard.forecast_page(
        spark, data_dir, last_day=date(2025, 1, 1), **options
    )
    assert get_date_range(page_df) == (date(2025, 1, 2), date(2025, 1, 3))
    assert [
        path.name for path in model_dir.glob("dashboard/trained_to=2025-01-01/*")
    ] == ["holt_winters"]


@pytest.mark.parametrize(
    "choice", [{"horizon_days": 0}, {"horizon_days": 201}, {"models": ["Tea leaves"]}]
)
def test_invalid_filters_raise_value_error(choice):
    with pytest.raises(ValueError):
        PageFilters(**choice)
