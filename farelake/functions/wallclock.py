"""Time-zone-independent arithmetic on `timestamp_ntz` values.

`unix_timestamp`, `date_trunc`, `date_format` and `timestampdiff` interpret wall-clock times in the
session time zone, which shifts times in a daylight-saving gap. Interval arithmetic avoids this.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from farelake.functions.columns import ColumnOrName, column, array_literal

SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400
MICROS_PER_SECOND = 1_000_000

EPOCH = datetime(1970, 1, 1)

# An array lookup is several times faster than formatting the month for each row.
_MONTHS = [f"{month:02d}" for month in range(1, 13)]


def wall_time(moment: datetime) -> Column:
    """Convert a naive datetime to a `timestamp_ntz` literal with the same wall-clock time."""
    if moment.tzinfo is not None:
        raise ValueError(f"expected a wall-clock time without a zone, not {moment}")
    return F.lit(moment.isoformat()).cast("timestamp_ntz")


def epoch_seconds(timestamp: ColumnOrName) -> Column:
    """Return whole seconds since 1970-01-01 00:00, rounded down."""
    # The cast truncates toward zero, so measure from `datetime.min` to avoid negative intervals.
    seconds_since_year_one = (column(timestamp) - wall_time(datetime.min)).cast(
        "bigint"
    )
    return seconds_since_year_one - int((EPOCH - datetime.min).total_seconds())


def epoch_micros(timestamp: ColumnOrName) -> Column:
    """Return microseconds since 1970-01-01 00:00."""
    return (
        (column(timestamp) - wall_time(EPOCH)).cast("decimal(18,6)") * MICROS_PER_SECOND
    ).cast("bigint")


def from_epoch_seconds(seconds: ColumnOrName) -> Column:
    """Convert whole seconds since 1970-01-01 00:00 to a timestamp."""
    return wall_time(EPOCH) + F.expr("INTERVAL 1 SECOND") * column(seconds)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return `end` minus `start` in fractional seconds."""
    return (column(end) - column(start)).cast("decimal(18,6)").cast("double")


def window_number(timestamp: ColumnOrName, window_seconds: Column | int) -> Column:
    """Return the index of the timestamp's tumbling window. Window 0 starts at the epoch."""
    return F.floor(epoch_seconds(timestamp) / window_seconds)


def window_start(timestamp: ColumnOrName, window_seconds: int) -> Column:
    """Return the tumbling window start as a grouping key. Drops rows with a null timestamp."""
    return F.window(timestamp, f"{window_seconds} seconds")["start"]


def format_year(timestamp: ColumnOrName) -> Column:
    """Format the timestamp's year as YYYY."""
    return F.lpad(F.year(timestamp).cast("string"), 4, "0")


def format_month(timestamp: ColumnOrName) -> Column:
    """Format the timestamp's month as MM."""
    return F.element_at(array_literal(_MONTHS, "array<string>"), F.month(timestamp))


def format_period(timestamp: ColumnOrName) -> Column:
    """Format the timestamp's period as YYYY-MM."""
    return F.concat(format_year(timestamp), F.lit("-"), format_month(timestamp))


def format_day(timestamp: ColumnOrName) -> Column:
    """Format the timestamp's date as YYYY-MM-DD."""
    return F.to_date(timestamp).cast("string")


def format_partition_period() -> Column:
    """Format the row's `year` and `month` partition columns as YYYY-MM."""
    return F.concat_ws("-", "year", "month")


def in_partition_period(timestamp: ColumnOrName) -> Column:
    """Return true if the timestamp matches the row's `year` and `month` partition columns."""
    return (format_year(timestamp) == F.col("year")) & (
        format_month(timestamp) == F.col("month")
    )
