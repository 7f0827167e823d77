"""Derived trip columns: duration, time segment, tip rate and payment method."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from farelake.functions.columns import ColumnOrName
from farelake.functions.money import to_hundredths, rounded_percent
from farelake.functions.wallclock import SECONDS_PER_MINUTE, epoch_seconds

# Pickup hours that count as rush hour, on any day of the week.
RUSH_HOURS = (7, 8, 9, 17, 18, 19)

# Days of the week run from 1 (Sunday) to 7 (Saturday).
WEEKDAY_NAMES = ("sun", "mon", "tue", "wed", "thu", "fri", "sat")
WEEKEND_DAYS = (1, 7)

# Taximeter payment codes and their report labels.
CARD, CASH = 1, 2
PAYMENT_LABELS = {
    1: "credit_card",
    2: "cash",
    3: "no_charge",
    4: "dispute",
    5: "unknown",
    6: "voided_trip",
}
OTHER_PAYMENT = "other"


def duration_mins() -> Column:
    """Return trip minutes, truncating both timestamps to seconds, the precision of most meters."""
    return (
        epoch_seconds("dropoff_datetime") - epoch_seconds("pickup_datetime")
    ) / SECONDS_PER_MINUTE


def is_rush_hour(timestamp: ColumnOrName) -> Column:
    """Return true during the morning and evening rush hours."""
    return F.hour(timestamp).isin(*RUSH_HOURS)


def is_weekend(timestamp: ColumnOrName) -> Column:
    """Return true on Saturday and Sunday."""
    return F.dayofweek(timestamp).isin(*WEEKEND_DAYS)


def tip_pct() -> Column:
    """Return the tip as a percentage of the fare, to two decimals, or 0 without a positive fare."""
    rate = rounded_percent(to_hundredths("tip_amount"), to_hundredths("fare_amount"))
    return F.when(F.col("fare_amount") > 0, rate).otherwise(0.0)


def speed_mph(miles: Column, minutes: Column) -> Column:
    """Return the speed in miles per hour, or null if the duration is 0."""
    return F.try_divide(miles * 60, minutes)


def payment_label() -> Column:
    """Map `payment_type` to its label, using "other" for null and unmapped codes."""
    labels = F.map_from_arrays(
        F.lit(list(PAYMENT_LABELS)), F.lit(list(PAYMENT_LABELS.values()))
    )
    return F.coalesce(
        F.try_element_at(labels, F.col("payment_type")), F.lit(OTHER_PAYMENT)
    )


def paid_by_card_or_cash() -> Column:
    """Return true for card and cash, the two payment methods that generate revenue."""
    return F.col("payment_type").isin(CARD, CASH)
