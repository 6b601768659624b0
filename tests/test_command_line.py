from datetime import date

from railtide.__main__ import build_parser, main
from railtide.catalogue import discover_jobs
from railtide.sources.schemas import TRAIN_DATE


def test_every_job_is_listed_in_help_and_has_docstring():
    help_text = build_parser().format_help()
    assert all(
        name in help_text and job.__doc__ for name, job in discover_jobs().items()
    )


def test_options_are_parsed_using_job_parameter_types():
    assert build_parser().parse_args(
        ["sparse_lag_ar_forecast", "in", "--lags", "1", "7"]
    ).lags == [1, 7]
    options = build_parser().parse_args(
        ["forecast_page", "in", "--models", "Holt Winters", "--show-past"]
    )
    assert (options.models, options.show_past, options.horizon_days) == (
        ["Holt Winters"],
        True,
        14,
    )


def test_job_writes_result_to_output_path(spark, small_dir, tmp_path):
    output_path = str(tmp_path / "result")
    main(
        [
            "dashboard_daily_load_factor",
            small_dir,
            "--date-from",
            "2024-08-06",
            "--output",
            output_path,
        ]
    )
    assert {row[TRAIN_DATE] for row in spark.read.parquet(output_path).collect()} == {
        date(2024, 8, 6)
    }
