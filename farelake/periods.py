"""Calendar-month periods, the unit of feed delivery and partition overwrites."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions.columns import any_of

PERIOD_COLUMNS = ("year", "month")


class Period(NamedTuple):
    """A calendar month as zero-padded partition values, such as ("2026", "02")."""

    year: str
    month: str

    @classmethod
    def parse(cls, text: str) -> Period:
        """Parse a period in YYYY-MM format."""
        match = re.fullmatch(r"([0-9]{4})-(0[1-9]|1[0-2])", text)
        if match is None:
            raise ValueError(f"a period is written YYYY-MM, not {text!r}")
        return cls(*match.groups())

    @classmethod
    def containing(cls, day: date) -> Period:
        """Return the period that contains `day`."""
        return cls(f"{day.year:04d}", f"{day.month:02d}")

    def __str__(self) -> str:
        return f"{self.year}-{self.month}"

    def shifted(self, months: int) -> Period:
        """Return this period offset by `months`, which may be negative."""
        year, month = divmod(self._ordinal() + months, 12)
        return Period(f"{year:04d}", f"{month + 1:02d}")

    def through(self, end: Period) -> list[Period]:
        """Return all periods from this one to `end`, inclusive."""
        return [
            self.shifted(offset)
            for offset in range(end._ordinal() - self._ordinal() + 1)
        ]

    def matches(self) -> Column:
        """Return a filter for this period that supports partition pruning and predicate pushdown."""
        return (F.col("year") == self.year) & (F.col("month") == self.month)

    def stamp(self, df: DataFrame) -> DataFrame:
        """Set the `year` and `month` partition columns to this period."""
        return df.withColumns({"year": F.lit(self.year), "month": F.lit(self.month)})

    def _ordinal(self) -> int:
        return int(self.year) * 12 + int(self.month) - 1


def in_periods(periods: Iterable[Period]) -> Column:
    """Return a partition filter that matches any of the given periods."""
    months_by_year = defaultdict(list)
    for period in periods:
        months_by_year[period.year].append(period.month)
    year_filters = (
        (F.col("year") == year) & F.col("month").isin(months_by_year[year])
        for year in months_by_year
    )
    return any_of([F.lit(False), *year_filters])


def list_periods(df: DataFrame) -> list[Period]:
    """Return the distinct periods in `df`, in chronological order."""
    return sorted(
        Period(*row) for row in df.select(*PERIOD_COLUMNS).distinct().collect()
    )
