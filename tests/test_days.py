"""Tests for run date ranges and date filters."""

from datetime import UTC, date, datetime, timedelta

import pytest

from tests.support import at, day, create_df, collect_sorted_rows
from tillhouse.days import ALL_DAYS, DayRange, collect_distinct_days, is_in_days


def test_day_range_defaults_to_yesterday():
    today = datetime.now(UTC).date()
    default_range = DayRange.of(None)
    assert default_range.first == default_range.last
    assert today <= default_range.last + timedelta(days=1) <= datetime.now(UTC).date()


@pytest.mark.parametrize(
    ("given", "expected"),
    [
        (day(0), DayRange(day(0), day(0))),
        ("2025-01-06", DayRange(day(0), day(0))),
        ("2025-01-06..2025-01-08", DayRange(day(0), day(2))),
        ("all", ALL_DAYS),
    ],
)
def test_parses_supported_day_range_formats(given, expected):
    assert DayRange.of(given) == expected


@pytest.mark.parametrize(
    "text", ["", "2025-02-30", "2025-01-06..", "2025-01-08..2025-01-06"]
)
def test_rejects_invalid_day_ranges(text):
    with pytest.raises(ValueError):
        DayRange.of(text)


def test_periods_around_a_leap_day():
    days = DayRange.of("2024-02-28")
    assert days.whole_weeks() == DayRange.of("2024-02-26..2024-03-03")
    assert days.whole_months() == DayRange.of("2024-02-01..2024-02-29")
    assert days.month_to_date() == DayRange.of("2024-02-01..2024-02-28")
    assert days.with_history(6) == DayRange.of("2024-02-22..2024-02-28")


def test_expanding_unbounded_range_does_not_overflow():
    assert (
        ALL_DAYS.whole_weeks()
        == ALL_DAYS.whole_months()
        == ALL_DAYS.with_history(9)
        == ALL_DAYS
    )


def test_timestamp_filter_is_start_inclusive_and_end_exclusive(spark):
    in_range = [at(0), at(1, microseconds=-1)]
    timestamps = [at(0, microseconds=-1), *in_range, at(1), None]
    df = create_df(spark, "time timestamp_ntz", zip(timestamps))
    assert collect_sorted_rows(
        df.filter(DayRange.of(day(0)).holds_time("time"))
    ) == list(zip(in_range))


def test_extreme_dates_round_trip_between_python_and_spark(spark):
    days = [date.min, date(1582, 10, 10), date.max]
    df = create_df(spark, "dt date", zip([*days, None]))
    assert collect_distinct_days(df.filter(is_in_days(days))) == days
