"""Date ranges and helpers for selecting the days a job processes."""

from __future__ import annotations

import calendar
from collections.abc import Collection
from dataclasses import dataclass
from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def today() -> date:
    """Return the current date in UTC."""
    return datetime.now(UTC).date()


def shift_date(day: date, offset_days: int) -> date:
    """Shift ``day`` by ``offset_days``, clamping to ``date.min`` and ``date.max``."""
    return date.fromordinal(
        min(max(day.toordinal() + offset_days, 1), date.max.toordinal())
    )


def day_literal(day: date) -> Column:
    """Return a date literal. Unlike ``lit``, it bypasses the JVM time zone and legacy calendar."""
    return F.expr(f"DATE '{day.isoformat()}'")


@dataclass(frozen=True)
class DayRange:
    """An inclusive date range from ``first`` to ``last``. Omit a bound to leave it open-ended."""

    first: date = date.min
    last: date = date.max

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(
                f"the range begins on {self.first}, after its end {self.last}"
            )

    @classmethod
    def of(cls, days: RunDays = None) -> DayRange:
        """Convert a job's ``days`` argument to a range.

        Accepts a range, a date, a string (``yyyy-MM-dd``, ``yyyy-MM-dd..yyyy-MM-dd`` or ``all``),
        or ``None`` for yesterday in UTC.
        """
        if isinstance(days, DayRange):
            return days
        if days == "all":
            return cls()
        if isinstance(days, str):
            first, separator, last = days.partition("..")
            return cls(
                date.fromisoformat(first),
                date.fromisoformat(last if separator else first),
            )
        day = days or shift_date(today(), -1)
        return cls(day, day)

    def __contains__(self, day: date | None) -> bool:
        return day is not None and self.first <= day <= self.last

    @property
    def is_bounded(self) -> bool:
        """Whether the range has both a lower and an upper bound."""
        return date.min < self.first and self.last < date.max

    def holds(self, column: str = "dt") -> Column:
        """Return a predicate that is true when the date in ``column`` is in this range."""
        return self._bounds(column, "date")

    def holds_time(self, column: str) -> Column:
        """Return a predicate that is true when the timestamp in ``column`` is in this range."""
        return self._bounds(column, "timestamp_ntz")

    def with_history(self, lookback_days: int | None = None) -> DayRange:
        """Return this range extended back by ``lookback_days``, or over all history by default."""
        return DayRange(
            (
                date.min
                if lookback_days is None
                else shift_date(self.first, -lookback_days)
            ),
            self.last,
        )

    def month_to_date(self) -> DayRange:
        """Return this range extended back to the start of its first month."""
        return DayRange(self.first.replace(day=1), self.last)

    def whole_weeks(self) -> DayRange:
        """Return this range expanded to full Monday-to-Sunday weeks."""
        return DayRange(
            shift_date(self.first, -self.first.weekday()),
            shift_date(self.last, 6 - self.last.weekday()),
        )

    def whole_months(self) -> DayRange:
        """Return this range expanded to full calendar months."""
        _, month_length = calendar.monthrange(self.last.year, self.last.month)
        return DayRange(self.first.replace(day=1), self.last.replace(day=month_length))

    def _bounds(self, column: str, data_type: str) -> Column:
        # Cast the bounds rather than the column to allow predicate pushdown to Parquet and JDBC.
        in_range = F.col(column).isNotNull()
        if self.first > date.min:
            in_range &= F.col(column) >= day_literal(self.first).cast(data_type)
        if self.last < date.max:
            in_range &= F.col(column) < day_literal(shift_date(self.last, 1)).cast(
                data_type
            )
        return in_range


# Accepted types for a job's run dates; see DayRange.of.
RunDays = DayRange | date | str | None
# A date range or an arbitrary collection of dates. A None element matches rows with a null date.
Days = DayRange | Collection[date | None]

ALL_DAYS = DayRange()


def is_in_days(days: Days, column: str = "dt") -> Column:
    """Return a predicate that is true when the date in ``column`` is one of ``days``."""
    if isinstance(days, DayRange):
        return days.holds(column)
    in_days = F.col(column).isin([day_literal(day) for day in days if day])
    return in_days | F.isnull(column) if None in days else in_days


def collect_distinct_days(df: DataFrame, column: str = "dt") -> list[date]:
    """Return the sorted, distinct non-null dates in ``column``.

    Dates have low cardinality, so they are safe to collect regardless of the row count.
    """
    return sorted(day for (day,) in df.select(column).dropna().distinct().collect())


def get_latest_day(df: DataFrame) -> date:
    """Return the maximum ``dt``, or the arbitrary placeholder 1970-01-01 if there is none."""
    return df.agg(F.max("dt")).first()[0] or date(1970, 1, 1)
