"""Division helpers for decimal amounts."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, nullif, try_divide


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return `numerator / denominator` as a double, or null if `denominator` is zero.

    Dividing the high-precision decimals produced by sums would keep only six decimal places.
    """
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def rounded_ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """Divide non-negative amounts and round half up to `scale` decimal places; null if `denominator` is zero.

    Integer division avoids double rounding: `round(numerator / denominator)` would turn 0.0004996 into 0.001.
    """
    divisor = nullif(denominator, lit(0))
    unscaled_value = call_function(
        "div", numerator * (2 * 10**scale) + divisor, divisor * 2
    )
    return unscaled_value * lit(Decimal(1).scaleb(-scale))
