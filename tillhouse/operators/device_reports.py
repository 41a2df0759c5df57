"""Daily counts of active, silent, churned, returning and loyal devices.

A device's history does not change between active days, so each active day yields one interval of
report dates on which the device is counted. A report is the running sum of interval starts minus
interval ends. This gives exact counts for any number of dates and measures in a single pass,
without leaking later activity into earlier dates.

The input is any table with ``mid_id`` and ``dt``. Duplicates have no effect, and null IDs are
treated as a single device.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillhouse.days import ALL_DAYS, DayRange, day_literal
from tillhouse.functions.periods import start_of_week, format_date_range, end_of_week
from tillhouse.operators.grouping import union_by_name

IDLE_DAYS = 7


@dataclass(frozen=True)
class Measure:
    """The report dates on which a device is counted while ``dt`` is its latest active day.

    The interval is ``[start, stop)``; a null ``start`` means the device is not counted.
    ``history_days`` is the lookback required for a report date, or ``None`` if it is unbounded.
    """

    start: Column
    stop: Column | None = None
    history_days: int | None = None


@dataclass(frozen=True)
class Report:
    """A report definition: named measures and the output columns that follow ``dt``."""

    measures: Mapping[str, Measure]
    columns: Sequence[Column | str]

    def from_counts(self, counts: DataFrame) -> DataFrame:
        """Build the report from the output of :func:`count_devices` for its measures."""
        return counts.select("dt", *self.columns)

    def run(self, activity: DataFrame, days: DayRange = ALL_DAYS) -> DataFrame:
        """Compute the report for ``days``. See :func:`count_devices` for the dates included."""
        return self.from_counts(count_devices(activity, self.measures, days))


def count_devices(
    activity: DataFrame, measures: Mapping[str, Measure], days: DayRange = ALL_DAYS
) -> DataFrame:
    """Return one row per date in ``days``, with a device count for each measure.

    A bounded range includes every date, since devices can churn on days with no activity. An
    open-ended range includes only dates with activity.
    """
    lookbacks = [measure.history_days for measure in measures.values()]
    scan_range = days.with_history(None if None in lookbacks else max(lookbacks))
    device_days = activity.filter(scan_range.holds()).select("mid_id", "dt").distinct()

    def build_interval(name: str, measure: Measure) -> Column:
        next_dt = F.lead("dt").over(_device_history_window())
        stop = next_dt if measure.stop is None else F.least(measure.stop, next_dt)
        return F.struct(
            F.lit(name).alias("name"), measure.start.alias("start"), stop.alias("stop")
        )

    all_measures = {**measures, "active_today": active_within(1)}
    intervals = (
        device_days.select(
            F.array(*map(build_interval, all_measures, all_measures.values())).alias(
                "spans"
            )
        )
        .select(F.inline("spans"))
        .filter("start IS NOT NULL AND (stop IS NULL OR start < stop)")
    )
    deltas = intervals.selectExpr(
        "name", "stack(2, start, 1, stop, -1) AS (dt, change)"
    )
    is_report_date = days.holds()
    if days.is_bounded:
        date_spine = F.explode(
            F.sequence(day_literal(days.first), day_literal(days.last))
        )
        deltas = union_by_name(
            deltas, activity.sparkSession.range(1).select(date_spine.alias("dt"))
        )
    else:
        is_report_date &= F.col("active_today") > 0
    daily_deltas = (
        deltas.filter(F.col("dt").isNotNull())
        .groupBy("dt")
        .agg(
            *(
                F.expr(f"sum(if(name = '{name}', change, 0))").alias(name)
                for name in all_measures
            )
        )
    )
    # An unpartitioned window is safe here because there is only one row per calendar day.
    date_window = Window.orderBy("dt")
    return (
        daily_deltas.withColumns(
            {name: F.sum(name).over(date_window) for name in all_measures}
        )
        .filter(is_report_date)
        .select("dt", *measures)
    )


def _device_history_window() -> WindowSpec:
    """Return a date-ordered window per device. Even a busy device has at most one row per day."""
    return Window.partitionBy("mid_id").orderBy("dt")


def _running_max(day: Column) -> Column:
    return F.max(day).over(
        _device_history_window().rowsBetween(Window.unboundedPreceding, 0)
    )


def _weekly_streak_start() -> Column:
    """Return the Monday on which the device's current streak of active weeks began."""
    last_week = F.date_sub(start_of_week("dt"), 7)
    continues_streak = F.lag("dt").over(_device_history_window()) >= last_week
    return _running_max(F.when(continues_streak, None).otherwise(start_of_week("dt")))


def _rest_of_week_measure(condition: Column, history_days: int | None) -> Measure:
    return Measure(
        F.when(condition, F.col("dt")), F.date_add(start_of_week("dt"), 7), history_days
    )


def _flag(condition: Column) -> Column:
    return F.when(condition, "Y").otherwise("N")


def active_within(days: int) -> Measure:
    """Build a measure of devices active on the report date or the preceding ``days - 1`` days."""
    return Measure(F.col("dt"), F.date_add("dt", days), days - 1)


def active_counts() -> Report:
    """Build a report of daily, week-to-date and month-to-date active devices."""
    day = F.col("dt")
    measures = {
        "day_count": active_within(1),
        "wk_count": Measure(day, F.date_add(end_of_week(day), 1), history_days=6),
        "mn_count": Measure(day, F.date_add(F.last_day(day), 1), history_days=30),
    }
    is_end_of_week = _flag(day == end_of_week(day)).alias("is_weekend")
    is_end_of_month = _flag(day == F.last_day(day)).alias("is_monthend")
    return Report(measures, [*measures, is_end_of_week, is_end_of_month])


def rolling_counts() -> Report:
    """Build a report of rolling 1-, 7- and 30-day active devices and stickiness (DAU/MAU)."""
    measures = {f"devices_{days}d": active_within(days) for days in (1, 7, 30)}
    stickiness = F.try_divide("devices_1d", "devices_30d").alias("stickiness")
    return Report(measures, [*measures, stickiness])


def newcomers() -> Report:
    """Build a report of new devices and their share of daily active devices."""
    is_first_day = F.lag("dt").over(_device_history_window()).isNull()
    measures = {
        "new_count": Measure(F.when(is_first_day, F.col("dt")), F.date_add("dt", 1)),
        "day_count": active_within(1),
    }
    return Report(
        measures, [*measures, F.try_divide("new_count", "day_count").alias("new_share")]
    )


def silent(idle_days: int = IDLE_DAYS) -> Report:
    """Build a report of devices whose only active day was at least ``idle_days`` days ago."""
    is_first_day = F.lag("dt").over(_device_history_window()).isNull()
    measure = Measure(F.when(is_first_day, F.date_add("dt", idle_days)))
    return Report({"silent_count": measure}, ["silent_count"])


def churned(idle_days: int = IDLE_DAYS) -> Report:
    """Build a report of devices inactive for at least ``idle_days`` days, including silent ones."""
    return Report(
        {"wastage_count": Measure(F.date_add("dt", idle_days))}, ["wastage_count"]
    )


def returning() -> Report:
    """Build a report of devices active this week that are not new and were inactive last week.

    A null device ID cannot be matched to any history, so it is counted whenever it is active.
    """
    this_week = start_of_week("dt")
    first_day = F.min("dt").over(
        _device_history_window().rowsBetween(Window.unboundedPreceding, 0)
    )
    is_returning = (_weekly_streak_start() == this_week) & (first_day < this_week)
    measure = _rest_of_week_measure(
        is_returning | F.col("mid_id").isNull(), history_days=None
    )
    label = format_date_range(this_week, end_of_week("dt")).alias("wk_dt")
    return Report({"back_count": measure}, [label, "back_count"])


def consecutive_weeks(weeks: int = 3) -> Report:
    """Build a report of devices active in each of the last ``weeks`` weeks, including this one."""
    first_week = F.date_sub(start_of_week("dt"), 7 * (weeks - 1))
    measure = _rest_of_week_measure(
        _weekly_streak_start() <= first_week, history_days=7 * weeks - 1
    )
    label = format_date_range(first_week, end_of_week("dt")).alias("wk_dt")
    count = F.col("week_streak_count").alias("continuity_count")
    return Report({"week_streak_count": measure}, [label, count])


def consecutive_days(run: int = 3, within: int = 7) -> Report:
    """Build a report of devices active on ``run`` consecutive days in the last ``within`` days."""
    streak_start = F.date_sub("dt", run - 1)
    completes_streak = (
        F.lag("dt", run - 1).over(_device_history_window()) == streak_start
    )
    stop = F.date_add(_running_max(F.when(completes_streak, streak_start)), within)
    measure = Measure(
        F.when(stop.isNotNull(), F.col("dt")), stop, history_days=within - 1
    )
    label = format_date_range(F.date_sub("dt", within - 1), F.col("dt")).alias("wk_dt")
    count = F.col("day_streak_count").alias("continuity_count")
    return Report({"day_streak_count": measure}, [label, count])


NIGHTLY_REPORTS: Mapping[str, Callable[[], Report]] = {
    "active_device_counts": active_counts,
    "silent_devices": silent,
    "churned_devices": churned,
    "returning_devices": returning,
    "consecutive_weeks": consecutive_weeks,
    "consecutive_days": consecutive_days,
}
