"""Prices relative to the standard fare, and their effect on demand."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Price elasticities of demand used to calibrate the production models.
LINEAR_ELASTICITY = -0.6754
AUTOREGRESSIVE_ELASTICITY = -0.7661


def price_ratio() -> Column:
    """Return the ratio of actual revenue to revenue without promotions, or null if the divisor is zero.

    Whole cents are exactly representable as doubles, so equal ratios give identical values and
    floating-point error cannot make a fixed-price corridor appear to vary.
    """
    return F.expr(
        "try_divide(double(revenue * 100), double(revenue_without_promotion * 100))"
    )


def demand_at_standard_prices(elasticity: float) -> Column:
    """Estimate the passenger count without promotions. Returns null unless the price ratio is positive."""
    return F.when(
        price_ratio() > 0, F.col("passengers") * F.pow(price_ratio(), -elasticity)
    )
