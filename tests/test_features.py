from datetime import date, timedelta

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from railtide.features.layout import (
    FeatureLayout,
    Indicators,
    build_category_indicators,
)
from railtide.functions.hijri import with_hijri_date
from railtide.plans import diagnostics, features
from railtide.sources.schemas import TRAIN_DATE
from tests.awkward import make_demand_rows, write_tables
from tests.support import (
    assert_close,
    group_by_corridor,
    connect_duckdb,
    load_observed_series,
)


def load_all_days(folder) -> dict[str, pd.DataFrame]:
    daily_demand = connect_duckdb(folder).sql(
        "SELECT * REPLACE (passengers::DOUBLE AS passengers, number_of_services::DOUBLE AS number_of_services),"
        " revenue / nullif(revenue_without_promotion, 0) AS price_ratio,"
        " list_count([*COLUMNS(* EXCLUDE (corridor_name, day_category, train_departure_date_short))]) = 20"
        " AS no_nulls FROM daily_demand"
    )
    return group_by_corridor(daily_demand.df())


def peak_day_slot(lunar) -> int:
    _, month, day, _ = lunar
    return {9: day, 12: 30 + day}.get(month, 0) if month else 0


def test_hijri_dates_match_calendar_including_boundaries(spark, lunar_date):
    boundary_dates = [
        start + timedelta(offset)
        for start in (date(1924, 7, 25), date(2077, 11, 10))
        for offset in range(15)
    ]
    dates = boundary_dates + [
        date(1922, 1, 1) + timedelta(offset) for offset in range(0, 57_500, 23)
    ]
    rows = with_hijri_date(
        spark.createDataFrame([(day,) for day in dates], "day date"), "day"
    ).collect()
    assert [row[1:5] for row in rows] == [lunar_date(row.day) for row in rows]
    assert {(1343, 1, 1), (1500, 12, 30), (None, None, None)} <= {
        row[1:4] for row in rows
    }


def test_network_demand_is_tagged_with_peak_days(spark, data_dir):
    rows = {
        row[0]: row for row in diagnostics.hijri_day_demand(spark, data_dir).collect()
    }
    assert rows[date(2024, 3, 11)][1:6] == (1445, 9, 1, 237, "ramadan_1")
    assert rows[date(2024, 3, 10)].hijri_day_tag == "None"
    assert rows[date(2023, 6, 19)].hijri_day_tag == "dul_hijja_1"
    totals = connect_duckdb(data_dir).sql(
        f"SELECT {TRAIN_DATE}, count(*), sum(passengers) FROM daily_demand GROUP BY 1"
    )
    assert {(day, *row[-2:]) for day, row in rows.items()} == set(totals.fetchall())


def test_tree_features(spark, any_dir, lunar_date):
    expected = load_all_days(any_dir)
    result = group_by_corridor(features.tree_model_features(spark, any_dir))
    categories = {
        category for pdf in expected.values() for category in pdf["day_category"]
    }
    categories = sorted(
        categories - {"Weekend National Day", "National Day", "Post Ramadan"}
    )
    assert result.keys() == expected.keys()
    for corridor, pdf in expected.items():
        rows, dates = result[corridor], pdf[TRAIN_DATE]
        assert_close(rows["train_year"], pdf["train_year"] - pdf["train_year"].min())
        assert_close(rows["price_ratio"], pdf["price_ratio"])
        assert_close(rows["rolling6"], pdf["passengers"].rolling(6).mean())
        for lag in (7, 14, 354, 364):
            assert_close(rows[f"lag{lag}"], pdf["passengers"].shift(lag))
        has_service_count = pdf["number_of_services"].notna()
        for column, values, levels in (
            ("weekday_services", dates.dt.dayofweek, range(1, 7)),
            ("month_services", dates.dt.month, range(2, 13)),
            ("week_services", pdf["train_week_num"], range(2, 54)),
            ("hijri_services", dates.map(lunar_date).map(peak_day_slot), range(1, 61)),
            ("category_services", pdf["day_category"], categories),
        ):
            weighted = np.column_stack(
                [(values == level) * pdf["number_of_services"] for level in levels]
            )
            assert rows[column].notna().equals(has_service_count)
            assert_close(
                np.stack(rows[column][has_service_count]), weighted[has_service_count]
            )


def test_linear_features(spark, any_dir, lunar_date):
    def standardise(values: pd.Series) -> pd.Series:
        return (
            (values - values.mean()) / values.std(ddof=0)
            if values.nunique() > 1
            else values * 0
        )

    result = group_by_corridor(features.linear_model_features(spark, any_dir))
    for corridor, pdf in load_all_days(any_dir).items():
        rows = result[corridor]
        yield_per_km = pdf["revenue"] / pdf["passengers_km"].replace(0, np.nan)
        assert_close(rows["yield_std"], standardise(yield_per_km))
        assert_close(
            rows["number_of_services_std"], standardise(pdf["number_of_services"])
        )
        slots = np.stack(rows["hijri_indicators"]) @ np.arange(1, 61)
        assert_close(slots, pdf[TRAIN_DATE].map(lunar_date).map(peak_day_slot))


def test_saved_feature_layout_is_reused_for_new_data(spark, tmp_path):
    def encode_category(category: str) -> set[tuple]:
        folder = write_tables(
            tmp_path / category,
            {"daily_demand": make_demand_rows("a", 3, day_category=category)},
        )
        rows = features.tree_model_features(
            spark, folder, work_dir=str(tmp_path / "work")
        ).collect()
        return {tuple(value > 0 for value in row.category_services) for row in rows}

    assert encode_category("Summer") == {(True,)}
    assert encode_category("Winter") == {(False,)}


def test_layout_json_round_trip_with_empty_indicator_group(spark):
    layout = FeatureLayout(
        ["id"],
        [Indicators("none", "'x'", []), Indicators("n", "id", [1, 2])],
        weight="id * 10",
    )
    restored = FeatureLayout.from_json(layout.to_json())
    assert restored.features == ["id", "n_1", "n_2"]
    assert [row[0] for row in spark.range(3).select(restored.encode()).collect()] == [
        [0, 0, 0],
        [1, 10, 0],
        [2, 0, 20],
    ]


def test_every_day_category_gets_an_indicator(spark):
    assert (
        len(
            build_category_indicators(
                spark.range(10_500).selectExpr("string(id) AS day_category")
            ).values
        )
        == 10_500
    )


def test_sequence_features(spark, any_dir, lunar_date):
    result = group_by_corridor(features.sequence_model_features(spark, any_dir))
    for corridor, pdf in load_all_days(any_dir).items():
        dates = pdf[TRAIN_DATE]
        pdf = pdf.assign(
            time_idx=(dates - dates.min()).dt.days,
            train_year=pdf["train_year"] - pdf["train_year"].min(),
            week_day=dates.dt.day_name(),
            day_of_year=dates.dt.dayofyear.clip(upper=365),
            hijri_day=[lunar_date(day)[2] for day in dates],
            rolling6=pdf["passengers"].rolling(6).mean(),
            split_name=np.where(dates < "2024-08-01", "train", "test"),
        )
        pdf = pdf[pdf["no_nulls"]].dropna(
            subset=["hijri_day", "rolling6", "price_ratio"]
        )
        assert (corridor in result) == (len(pdf) > 0)
        if len(pdf):
            seen_in_train = pdf["day_category"].isin(
                pdf["day_category"][pdf["split_name"] == "train"]
            )
            pdf = pdf.assign(
                day_category=pdf["day_category"].where(seen_in_train, "Autumn")
            )
            for column in ("split_name", "week_day", "day_category"):
                assert list(result[corridor][column]) == list(pdf[column])
            for column in (
                "time_idx",
                "train_year",
                "day_of_year",
                "hijri_day",
                "rolling6",
                "price_ratio",
            ):
                assert_close(result[corridor][column], pdf[column])


def test_training_windows_respect_history_and_cut_off(spark, small_dir):
    cut_off = date(2025, 3, 1)
    windows_df = features.sequence_training_windows(
        spark, small_dir, history=365, cut_off=cut_off
    )
    shapes_df = windows_df.select(
        F.size("history_passengers"), F.size("target_services"), "horizon"
    ).distinct()
    assert shapes_df.collect() == [(365, 30, 30)]
    assert windows_df.agg(F.max("origin_date")).first()[0] < cut_off - timedelta(30)


def test_box_cox_power_maximises_log_likelihood(spark, any_dir):
    def apply_box_cox(values: np.ndarray, power: float) -> np.ndarray:
        return (values**power - 1) / power if power else np.log(values)

    result = group_by_corridor(features.box_cox_demand(spark, any_dir))
    for corridor, pdf in load_observed_series(any_dir).items():
        values = pdf["passengers"][pdf["passengers"] > 0].to_numpy(np.longdouble)
        assert (corridor in result) == (len(values) >= 30 and np.ptp(values) > 0)
        if corridor in result:
            best_power = max(
                np.linspace(-2, 2, 401).round(2),
                key=lambda p: (p - 1) * np.log(values).sum()
                - len(values) / 2 * np.log(apply_box_cox(values, p).var()),
            )
            (power,) = result[corridor]["box_cox_power"].unique()
            assert abs(power - best_power) <= 0.007
            assert_close(result[corridor]["transformed"], apply_box_cox(values, power))
