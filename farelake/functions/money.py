"""Exactly rounded sums, means and percentages of decimal amounts, using fast double arithmetic.

Amounts are stored as doubles, so 10.01 and 10.02 average to 10.014999..., and sums depend on row
order. Scaled to hundredths, amounts are integers, which doubles add exactly up to 2**53 (90 trillion
dollars per group) and without overflow beyond that. Ties in a mean are therefore detected exactly
and rounded away from zero, regardless of how the rows are partitioned.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from farelake.functions.columns import ColumnOrName, column


def to_hundredths(amount: ColumnOrName) -> Column:
    """Scale the amount by 100, rounding it to eight decimals to remove floating-point error."""
    return F.rint(column(amount) * 1e8) / 1e6


def round_to_integer(value: Column) -> Column:
    """Round half away from zero, like `round` but without its conversion to a decimal string."""
    # `rint` rounds half to even, so nudge ties away from zero. Adding 0 normalizes -0 to 0.
    return F.rint(value * math.nextafter(1, 2)) + 0.0


def exact_sum(amount: ColumnOrName) -> Column:
    """Return the group's unrounded sum, or null if there are no values."""
    return F.sum(to_hundredths(amount)) / 100


def exact_sum_or_zero(amount: ColumnOrName) -> Column:
    """Return the group's unrounded sum, or 0 if there are no values."""
    return F.coalesce(exact_sum(amount), F.lit(0.0))


def exact_mean(amount: ColumnOrName) -> Column:
    """Return the group's unrounded mean, or null if there are no values."""
    return F.avg(to_hundredths(amount)) / 100


def rounded_sum(amount: ColumnOrName) -> Column:
    """Return the group's sum rounded to two decimals, or null if there are no values."""
    return round_to_integer(F.sum(to_hundredths(amount))) / 100


def rounded_mean(amount: ColumnOrName) -> Column:
    """Return the group's mean rounded to two decimals, or null if there are no values."""
    return round_to_integer(F.avg(to_hundredths(amount))) / 100


def rounded_quotient(amount: ColumnOrName, count: ColumnOrName) -> Column:
    """Return `amount / count` rounded to two decimals, or null if `count` is 0."""
    return round_to_integer(F.try_divide(to_hundredths(amount), count)) / 100


def rounded_percent(
    part: ColumnOrName, total: ColumnOrName, decimals: int = 2
) -> Column:
    """Return a rounded percentage from counts or amounts in hundredths, or null if `total` is 0."""
    scale = 10.0**decimals
    return round_to_integer(F.try_divide(column(part) * (100 * scale), total)) / scale
