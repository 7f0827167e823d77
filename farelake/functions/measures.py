"""Shares, running totals, ranks and z-scores.

The window functions are intended for pre-aggregated rows, so that window partition size scales
with the number of zones or dates rather than the number of trips.
"""

from collections.abc import Sequence

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from farelake.functions.columns import ColumnOrName, column


def percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return `part` as an unrounded percentage of `total`, or null if `total` is 0."""
    return F.try_divide(column(part) * 100.0, total)


def sum_where(condition: Column, value: ColumnOrName) -> Column:
    """Sum `value` over the group's rows that match the condition; return 0 if none match."""
    return F.sum(F.when(condition, column(value)).otherwise(0))


def group_total(value: ColumnOrName, partition_by: Sequence[ColumnOrName]) -> Column:
    """Sum `value` over the entire window partition."""
    return F.sum(value).over(Window.partitionBy(*partition_by))


def share_pct(value: ColumnOrName, partition_by: Sequence[ColumnOrName]) -> Column:
    """Return `value` as an unrounded percentage of its window partition's total."""
    return percent(value, group_total(value, partition_by))


def running_total(
    value: ColumnOrName,
    partition_by: Sequence[ColumnOrName],
    order_by: Sequence[ColumnOrName],
) -> Column:
    """Sum `value` from the start of the window partition through the current row."""
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    return F.sum(value).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def row_number_in_group(
    partition_by: Sequence[ColumnOrName], order_by: Sequence[ColumnOrName]
) -> Column:
    """Return the 1-based row number within the window partition."""
    return F.row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by))


def population_stddev(value: ColumnOrName) -> Column:
    """Return the group's population standard deviation, exactly 0 if all values are equal."""
    return F.when(F.min(value) == F.max(value), 0.0).otherwise(F.stddev_pop(value))


def z_score(value: ColumnOrName, mean: ColumnOrName, stddev: ColumnOrName) -> Column:
    """Return the z-score of `value`, or null if `stddev` is 0."""
    return F.try_divide(column(value) - column(mean), stddev)
