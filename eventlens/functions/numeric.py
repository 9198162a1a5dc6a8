"""Ratios and rounding as the reports present them."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Floating ratio that is NULL instead of failing when the denominator is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def round_half_even(value: Column, decimals: int) -> Column:
    """Round half to even on the scaled double, as numpy does: rint(x * 10^n) / 10^n."""
    scale = float(10**decimals)
    return F.rint(value * F.lit(scale)) / F.lit(scale)


def percent_text(value: Column) -> Column:
    """A fraction as percent text with two decimals, e.g. 0.397 -> '39.70%'."""
    return F.format_string("%.2f%%", round_half_even(value * F.lit(100.0), 2))
