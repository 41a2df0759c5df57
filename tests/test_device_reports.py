"""Tests for device reports, checked against brute-force counts for each report date."""

from collections import defaultdict
from datetime import date, timedelta
from random import Random

import pytest

from tests.support import day, create_df, collect_sorted_rows
from tillhouse.days import DayRange
from tillhouse.operators import device_reports as reports


def days_ago(today: date, days: int) -> date:
    return today - timedelta(days=days)


def is_active_in_week(seen: set[date], today: date, weeks_back: int) -> bool:
    week_start = days_ago(today, today.weekday() + 7 * weeks_back)
    return any(0 <= (active_day - week_start).days < 7 for active_day in seen)


def has_returned(device, seen, today) -> bool:
    is_existing_device = min(seen) < days_ago(today, today.weekday())
    was_inactive = is_existing_device and not is_active_in_week(seen, today, 1)
    return is_active_in_week(seen, today, 0) and (was_inactive or device is None)


def make_consecutive_days_predicate(streak_days: int, window_days: int):
    return lambda device, seen, today: any(
        all(days_ago(today, offset + n) in seen for n in range(streak_days))
        for offset in range(window_days - streak_days + 1)
    )


def make_consecutive_weeks_predicate(weeks: int):
    return lambda device, seen, today: all(
        is_active_in_week(seen, today, n) for n in range(weeks)
    )


# Each case is (report, report arguments, count column, predicate for counting a device).
CASES = [
    (reports.active_counts, (), "day_count", lambda _, seen, today: today in seen),
    (reports.active_counts, (), "wk_count", make_consecutive_weeks_predicate(1)),
    (
        reports.active_counts,
        (),
        "mn_count",
        lambda _, seen, d: max(seen) >= d.replace(day=1),
    ),
    (
        reports.rolling_counts,
        (),
        "devices_30d",
        lambda _, seen, d: max(seen) > days_ago(d, 30),
    ),
    (reports.newcomers, (), "new_count", lambda _, seen, today: min(seen) == today),
    (
        reports.silent,
        (),
        "silent_count",
        lambda _, s, d: len(s) == 1 and max(s) <= days_ago(d, 7),
    ),
    (
        reports.churned,
        (),
        "wastage_count",
        lambda _, seen, d: max(seen) <= days_ago(d, 7),
    ),
    (
        reports.churned,
        (2,),
        "wastage_count",
        lambda _, seen, d: max(seen) <= days_ago(d, 2),
    ),
    (reports.returning, (), "back_count", has_returned),
    (
        reports.consecutive_weeks,
        (),
        "continuity_count",
        make_consecutive_weeks_predicate(3),
    ),
    (
        reports.consecutive_weeks,
        (5,),
        "continuity_count",
        make_consecutive_weeks_predicate(5),
    ),
    (
        reports.consecutive_days,
        (),
        "continuity_count",
        make_consecutive_days_predicate(3, 7),
    ),
    (
        reports.consecutive_days,
        (2, 10),
        "continuity_count",
        make_consecutive_days_predicate(2, 10),
    ),
]


@pytest.fixture(scope="module")
def activity() -> list[tuple]:
    """Generate device activity at varying rates, with a null device ID and a nine-day gap."""
    rng = Random(3)
    rates = {f"m{n}": (n / 40) ** 2 for n in range(40)} | {None: 0.3, "": 0.1}
    days = [day(n) for n in range(-10, 60) if not 20 <= n < 29]
    rows = [
        (device, d)
        for device, rate in rates.items()
        for d in days
        if rng.random() < rate
    ]
    return rows + rows[::3]


@pytest.mark.parametrize(("report", "arguments", "column", "counts"), CASES)
def test_full_and_partial_ranges_match_brute_force(
    spark, activity, report, arguments, column, counts
):
    expected = []
    active_days = {active_day for _, active_day in activity}
    for today in map(day, range(-12, 70)):
        history = defaultdict(set)
        for device, active_day in activity:
            if active_day <= today:
                history[device].add(active_day)
        expected.append(
            (today, sum(counts(*entry, today) for entry in history.items()))
        )
    assert any(count for _, count in expected)

    activity_df = create_df(spark, "mid_id string, dt date", activity)
    day_range = DayRange(day(22), day(50))
    assert collect_sorted_rows(report(*arguments).run(activity_df), "dt", column) == [
        row for row in expected if row[0] in active_days
    ]
    assert collect_sorted_rows(
        report(*arguments).run(activity_df, day_range), "dt", column
    ) == [row for row in expected if row[0] in day_range]


def test_flags_mark_sundays_and_month_ends(spark):
    days = [date(2024, 2, 28), date(2024, 2, 29), date(2024, 3, 30), date(2024, 3, 31)]
    counts_df = reports.active_counts().run(
        create_df(spark, "dt date, mid_id string", zip(days))
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(counts_df, "dt", "is_weekend", "is_monthend")
    ] == [
        ("N", "N"),
        ("N", "Y"),
        ("N", "N"),
        ("Y", "Y"),
    ]
