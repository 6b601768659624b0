"""Summary statistics, correlations, elasticities and naive baselines, computed with SQL aggregates."""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtide.features.days import filter_complete_days, filter_observed_days
from railtide.features.regressors import (
    LUNAR_YEAR,
    SOLAR_YEAR,
    WEEK,
    with_recent_demand,
    with_yearly_lags,
)
from railtide.functions.hijri import with_hijri_date
from railtide.functions.prices import price_ratio
from railtide.operators.aggregates import aggregate
from railtide.operators.scoring import compute_accuracy, in_long_form
from railtide.operators.series import DAY_KEY, IS_TEST, split_by_percent
from railtide.sources.schemas import CORRIDOR, TRAIN_DATE

MODEL_INPUTS = (
    "passengers",
    "number_of_services",
    "revenue",
    "revenue_without_promotion",
    "passengers_km",
    "seats_km",
    "price_ratio",
)
CORRELATION_COLUMNS = (
    "passengers",
    "num_services",
    "ratio_prices",
    "adjusted_passengers",
    "lag_354",
    "lag_364",
)

# Treat an unexplained variance fraction below this threshold as rounding error in a perfect fit.
ROUNDING_TOLERANCE = 1e-13


def _is_non_constant(column: str) -> str:
    return f"min({column}) < max({column})"


def compute_summary_statistics(daily_demand: DataFrame) -> DataFrame:
    """Compute counts, mean, standard deviation and exact quartiles of each model input per corridor."""
    daily_df = daily_demand.withColumn("price_ratio", price_ratio()).selectExpr(
        CORRIDOR, *(f"double({column}) AS {column}" for column in MODEL_INPUTS)
    )
    # Exact quartiles do not benefit from partial aggregation, so shuffle the compact rows before unpivoting.
    unpivoted_df = daily_df.repartition(CORRIDOR).unpivot(
        CORRIDOR, MODEL_INPUTS, "measure", "value"
    )
    quartiles = "percentile(value, array(0.25, 0.5, 0.75))"
    return aggregate(
        unpivoted_df,
        [CORRIDOR, "measure"],
        {
            "value_count": "count(value)",
            "null_count": "count_if(value IS NULL)",
            "mean_value": "avg(value)",
            "std_value": f"stddev_samp(value) * int({_is_non_constant('value')})",
            "min_value": "min(value)",
            "q1": f"{quartiles}[0]",
            "median_value": f"{quartiles}[1]",
            "q3": f"{quartiles}[2]",
            "max_value": "max(value)",
        },
    )


def compute_regressor_correlations(daily_demand: DataFrame) -> DataFrame:
    """Compute pairwise Pearson correlations among demand and the autoregressive model's regressors."""
    daily_df = with_yearly_lags(filter_complete_days(daily_demand)).filter(
        "lag_364 IS NOT NULL"
    )

    def build_correlation_struct(a: str, b: str) -> str:
        corr_expr = (
            f"try_divide(covar_pop({a}, {b}), stddev_pop({a}) * stddev_pop({b}))"
        )
        clamped_expr = f"IF({_is_non_constant(a)} AND {_is_non_constant(b)}, greatest(-1, least(1, {corr_expr})), NULL)"
        return f"struct('{a}' AS feature_a, '{b}' AS feature_b, {clamped_expr} AS correlation)"

    pairs = ", ".join(
        build_correlation_struct(a, b) for a, b in combinations(CORRELATION_COLUMNS, 2)
    )
    return (
        aggregate(
            daily_df,
            [CORRIDOR],
            {"observations": "count(*)", "pairs": f"array({pairs})"},
        )
        .filter("observations >= 3")
        .select("*", F.inline("pairs"))
        .select(CORRIDOR, "feature_a", "feature_b", "observations", "correlation")
    )


def estimate_price_elasticity(daily_demand: DataFrame) -> DataFrame:
    """Regress log demand on log price per corridor; the slope is the elasticity.

    Estimates are null if there are fewer than three valid days, or if price or demand is constant.
    """
    is_valid = "passengers > 0 AND price_ratio > 0"
    log_values_df = daily_demand.withColumn("price_ratio", price_ratio()).selectExpr(
        CORRIDOR,
        f"IF({is_valid}, ln(passengers), NULL) AS y",
        f"IF({is_valid}, ln(price_ratio), NULL) AS x",
    )
    is_estimable = (
        f"count(y) >= 3 AND {_is_non_constant('x')} AND {_is_non_constant('y')}"
    )
    fits_df = aggregate(
        log_values_df,
        [CORRIDOR],
        {
            "observations": "count(y)",
            "elasticity": f"IF({is_estimable}, regr_slope(y, x), NULL)",
            "intercept": f"IF({is_estimable}, regr_intercept(y, x), NULL)",
            "r2": f"IF({is_estimable}, least(regr_r2(y, x), 1), NULL)",
            "variance_ratio": "try_divide(var_pop(y), var_pop(x))",
        },
    )
    unexplained_fraction = f"IF(1 - r2 < {ROUNDING_TOLERANCE}, 0, 1 - r2)"
    return fits_df.selectExpr(
        "* EXCEPT (variance_ratio)",
        f"sqrt(try_divide({unexplained_fraction} * variance_ratio, observations - 2)) AS std_error",
    ).withColumn("t_value", F.try_divide("elasticity", "std_error"))


def score_naive_forecasts(daily_demand: DataFrame) -> DataFrame:
    """Score seasonal naive forecasts (weekly, lunar-year and solar-year lags) on the test set."""
    test_df = split_by_percent(
        with_recent_demand(filter_observed_days(daily_demand))
    ).filter(IS_TEST)
    lag_columns = [f"lag{lag}" for lag in (WEEK, LUNAR_YEAR, SOLAR_YEAR)]
    predictions_df = test_df.unpivot(
        [CORRIDOR, "passengers"], lag_columns, "model", "prediction"
    )
    scores_df = compute_accuracy(
        predictions_df.filter("prediction IS NOT NULL"), [CORRIDOR, "model"]
    )
    return in_long_form(scores_df).select(
        CORRIDOR, "model", "metric", "scored_days", "value"
    )


def comparable_day_growth(
    daily_demand: DataFrame, calendar_days: DataFrame
) -> DataFrame:
    """Compute year-over-year passenger and revenue growth against the prior year's comparable day."""
    calendar_df = calendar_days.selectExpr(
        f"calendar_day AS {TRAIN_DATE}", "comparable_day"
    )
    prior_year_df = daily_demand.selectExpr(
        CORRIDOR,
        f"{TRAIN_DATE} AS comparable_day",
        "passengers AS comparable_passengers",
        "revenue AS comparable_revenue",
    )
    build_growth_expr = (
        "try_divide(double({0} - comparable_{0}), double(comparable_{0}))".format
    )
    return (
        daily_demand.join(calendar_df, TRAIN_DATE, "left")
        .join(prior_year_df, [CORRIDOR, "comparable_day"], "left")
        .selectExpr(
            *DAY_KEY,
            "comparable_day",
            "passengers",
            "comparable_passengers",
            "revenue",
            "comparable_revenue",
            f"{build_growth_expr('passengers')} AS passenger_growth",
            f"{build_growth_expr('revenue')} AS revenue_growth",
        )
    )


def aggregate_lunar_calendar_demand(daily_demand: DataFrame) -> DataFrame:
    """Sum daily passengers across all corridors and add the Hijri date."""
    agg_exprs = {"corridors": "count(*)", "passengers": "sum(passengers)"}
    daily_df = with_hijri_date(
        aggregate(daily_demand, [TRAIN_DATE], agg_exprs), TRAIN_DATE
    )
    return daily_df.select(*daily_df.drop(*agg_exprs).columns, *agg_exprs)
