"""Sum and percentage expressions used in reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TOTAL_TYPE = "decimal(22,5)"


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def sum_money(amount: Column | str) -> Column:
    """Sum monetary amounts as an exact decimal, returning 0 when there are none."""
    return total(amount).cast(MONEY_TOTAL_TYPE)


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator * 100``, or null if the denominator is 0.

    The division must come first, as the order of operations affects floating-point rounding.
    """
    return F.try_divide(numerator, denominator) * 100


def format_percent(value: Column | str, decimals: int) -> Column:
    """Format a percentage, e.g. ``3.12%``. ``format_number`` rounds half to even, unlike ``format_string``."""
    return F.concat(F.format_number(value, decimals), F.lit("%"))
