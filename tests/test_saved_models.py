"""Tests for models persisted between runs. All corridors are synthetic."""

from datetime import date, timedelta

import numpy as np
from pyspark.sql import functions as F

from railtide.dashboard.forecasts import ACTUALS, MODELS
from railtide.models.holt_winters import HoltWintersModels
from railtide.plans import dashboard, forecasts, trees
from railtide.sources.schemas import CORRIDOR, TRAIN_DATE
from tests.awkward import make_demand_rows, write_tables
from tests.baselines import fit_holt_winters
from tests.support import assert_close, group_by_corridor


def test_forecast_matches_reference_and_rerun_refits_only_changed_corridors(
    spark, tmp_path, caplog
):
    def run_forecast(run_name: str, corridors: dict[str, list[dict]]) -> dict:
        folder = write_tables(
            tmp_path / run_name, {"daily_demand": sum(corridors.values(), [])}
        )
        result = forecasts.future_demand_forecast(
            spark, folder, horizon_days=20, work_dir=str(tmp_path)
        )
        return group_by_corridor(result, "horizon")

    corridors = {
        name: make_demand_rows(name, 714, last_day=date(2024, 2, 20))
        for name in ("same", "corrected", "closed")
    }
    first_run = run_forecast(
        "first", corridors | {"young": make_demand_rows("young", 713)}
    )
    assert (
        first_run.keys() == corridors.keys()
        and "too short for a forecast, among them young" in caplog.text
    )
    assert list(first_run["same"]["forecast_date"]) == [
        date(2024, 2, 20) + timedelta(day) for day in range(1, 21)
    ]

    # Tag the saved models with a negative SSE as a sentinel to detect which ones are reused.
    models = HoltWintersModels.load(spark, f"{tmp_path}/future_demand/model")
    HoltWintersModels(
        models.parameters.withColumn("sse", F.lit(-1.0)), models.settings
    ).save(f"{tmp_path}/future_demand/model")
    corridors["corrected"][5]["passengers"] += 1
    corridors = {
        "same": corridors["same"],
        "corrected": corridors["corrected"],
        "young": make_demand_rows("young", 800),
    }
    second_run = run_forecast("second", corridors)
    assert second_run.keys() == corridors.keys() and set(
        second_run.pop("same")["sse"]
    ) == {-1}
    for name, rows in second_run.items():
        actuals = np.array([row["passengers"] for row in corridors[name]])
        fitted, expected_forecast = fit_holt_winters(
            actuals, 20, *rows.loc[0, ["alpha", "beta", "gamma", "phi"]]
        )
        assert_close(rows["prediction"], expected_forecast)
        assert_close(
            rows[["sse", "training_days"]],
            np.tile([np.sum((actuals - fitted) ** 2), len(actuals)], (20, 1)),
        )
    run_forecast("third", corridors)
    assert len(list(tmp_path.glob("future_demand/model/version=*"))) == 3


def test_corridor_added_after_training_gets_all_four_models(spark, tmp_path):
    for num_corridors in (1, 2):
        rows = [
            row
            for name in ("old", "new")[:num_corridors]
            for row in make_demand_rows(name, 1000)
        ]
        page_df = dashboard.forecast_page(
            spark,
            write_tables(tmp_path / str(num_corridors), {"daily_demand": rows}),
            work_dir=str(tmp_path),
        )
    series_keys = set(page_df.select(CORRIDOR, "model").distinct().collect())
    assert series_keys == {
        (name, model) for name in ("old", "new") for model in (ACTUALS, *MODELS)
    }


def test_saved_models_score_raw_rows_with_and_without_promotions(spark, tmp_path):
    demand_rows = make_demand_rows("known", 700)
    demand_rows[100]["passengers"] = None
    training_dir = write_tables(tmp_path / "trained", {"daily_demand": demand_rows})
    expected_by_model = {
        "linear": group_by_corridor(
            forecasts.linear_demand_forecast(
                spark, training_dir, work_dir=str(tmp_path)
            )
        )["known"],
        "boosted": group_by_corridor(
            trees.boosted_demand_forecast(spark, training_dir, work_dir=str(tmp_path))
        )["known"],
    }

    def score(run_name: str, rows: list[dict]) -> dict:
        folder = write_tables(tmp_path / run_name, {"daily_demand": rows})
        return group_by_corridor(
            forecasts.saved_model_scoring(spark, folder, model_dir=str(tmp_path))
        )

    scored = score(
        "raw",
        demand_rows + make_demand_rows("unknown", 600, day_category="A new category"),
    )
    standard_price_scores = score(
        "standard",
        [
            row | {"revenue": row["revenue_without_promotion"]}
            for row in demand_rows[-50:]
        ],
    )["known"]
    assert set(scored["unknown"]["status"]) == {"no_model"} and scored["unknown"].iloc[
        :, 4:
    ].isna().all(axis=None)
    assert (
        list(scored["known"]["status"])
        == ["scored"] * 100 + ["incomplete"] + ["scored"] * 599
    )
    for name, expected in expected_by_model.items():
        rows = scored["known"].merge(expected, on=TRAIN_DATE, how="left")
        assert_close(rows[f"{name}_prediction"], rows["prediction"])
        assert_close(
            rows[f"{name}_at_standard_prices"][-45:],
            standard_price_scores[f"{name}_prediction"][5:],
        )
        assert (
            rows[f"{name}_at_standard_prices"].sum() < rows[f"{name}_prediction"].sum()
        )
