"""A taxi trip data lake on Apache Spark: raw feeds to clean trips, marts, reports and alerts."""

from farelake.lake import Lake
from farelake.periods import Period

__all__ = ["Lake", "Period"]
