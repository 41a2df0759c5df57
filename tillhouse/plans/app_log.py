"""The nightly app-log job and its steps.

Every step takes ``days``: a date or a range, defaulting to yesterday. Steps are idempotent: each
overwrites only those days, or the periods containing them, so a failed job can be rerun. A step
reads from the upstream layer unless an input DataFrame is passed as a keyword argument.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.days import DayRange, RunDays
from tillhouse.functions.sums import total
from tillhouse.operators.collector import Classifier
from tillhouse.operators.device_reports import NIGHTLY_REPORTS, count_devices
from tillhouse.operators.device_rollups import (
    active_devices,
    extract_daily_values,
    find_new_period_values,
)
from tillhouse.operators.events import base_events, event_table
from tillhouse.operators.grouping import union_by_name
from tillhouse.operators.starts import build_start_details
from tillhouse.plans.devices import (
    read_condensed_activity,
    merge_new_devices,
    read_daily_activity,
)
from tillhouse.plans.raw_logs import ingest_collected, quarantine_rejects
from tillhouse.plans.warehouse import Warehouse
from tillhouse.session import map_concurrently, run_concurrently
from tillhouse.sources.folders import materialize
from tillhouse.sources.schemas import EVENT_TOPIC, START_TOPIC

# Reports need daily granularity only for the last three weeks, or back to the start of the month.
_EXACT_HISTORY_DAYS = 20


def run_app_log(
    warehouse: Warehouse,
    days: RunDays = None,
    collected: DataFrame | None = None,
    classify: Classifier = "keyword",
) -> None:
    """Ingest any ``collected`` lines, then run every step from raw logs to the device reports."""
    spark, days = warehouse.spark, DayRange.of(days)

    def run_start_steps() -> None:
        write_starts(warehouse, days)
        write_active_days(warehouse, days)
        downstream_steps = (
            write_active_periods,
            merge_new_devices,
            write_device_reports,
        )
        run_concurrently(
            spark, *(partial(step, warehouse, days) for step in downstream_steps)
        )

    def run_event_steps() -> None:
        write_base_events(warehouse, days)
        write_event_tables(warehouse, days)

    if collected is not None:
        run_concurrently(
            spark,
            partial(ingest_collected, warehouse, collected, days, classify),
            partial(quarantine_rejects, warehouse, collected, days, classify),
        )
    run_concurrently(spark, run_start_steps, run_event_steps)


def write_starts(
    warehouse: Warehouse, days: RunDays = None, *, lines: DataFrame | None = None
) -> None:
    """Flatten raw start log lines into the start table."""
    days = DayRange.of(days)
    lines = lines or warehouse.raw_logs[START_TOPIC].read_in_pieces(days)
    warehouse.starts.replace_days(build_start_details(lines), days)


def write_base_events(
    warehouse: Warehouse, days: RunDays = None, *, lines: DataFrame | None = None
) -> None:
    """Explode raw uploads into the base event table."""
    days = DayRange.of(days)
    lines = lines or warehouse.raw_logs[EVENT_TOPIC].read_in_pieces(days)
    event_name = F.col("event_name")
    kind = F.when(event_name.isin(*warehouse.events), event_name).otherwise("other")
    warehouse.base_events.replace_days(
        base_events(lines).withColumn("kind", kind), days
    )


def write_event_tables(warehouse: Warehouse, days: RunDays = None) -> None:
    """Write the eleven event tables, each from its own partition of the base event table."""
    days = DayRange.of(days)
    base_events_df = warehouse.base_events.read_in_pieces(days)

    def write_event_table(name: str) -> None:
        events_df = base_events_df.filter(F.col("kind") == name)
        warehouse.events[name].replace_days(event_table(events_df, name), days)

    # Spark schedules jobs FIFO, so submitting all eleven at once would delay the device reports.
    map_concurrently(warehouse.spark, write_event_table, warehouse.events, at_once=3)


def write_active_days(
    warehouse: Warehouse, days: RunDays = None, *, starts: DataFrame | None = None
) -> None:
    """Aggregate the start table into daily active devices and their attribute values."""
    days = DayRange.of(days)
    starts = (starts or warehouse.starts.read(days)).filter(days.holds())
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.active_devices["day"].replace_days(
            active_devices(starts, "day"), days
        ),
        lambda: warehouse.device_values["day"].replace_days(
            extract_daily_values(starts), days
        ),
    )


def write_active_periods(warehouse: Warehouse, days: RunDays = None) -> None:
    """Update the active-device rollups for the weeks and months containing the run days.

    Attribute values are written only for the day they first appear in a period. A nightly run thus
    adds just its own day, while rerunning an earlier day recomputes the period from that day on.
    """
    days = DayRange.of(days)
    periods = {"week": days.whole_weeks(), "month": days.whole_months()}

    def write_devices(grain: str) -> None:
        devices_df = active_devices(
            read_daily_activity(warehouse, periods[grain]), grain
        )
        warehouse.active_devices[grain].replace_days(devices_df, periods[grain])

    def write_values(grain: str) -> None:
        table = warehouse.device_values[grain]
        refresh_days = DayRange(days.first, periods[grain].last)
        existing_df = table.read(
            [day for day in table.stored_days(periods[grain]) if day < days.first]
        )
        daily_df = warehouse.device_values["day"].read(refresh_days)
        table.replace_days(
            find_new_period_values(daily_df, existing_df, grain), refresh_days
        )

    steps = (
        partial(step, grain)
        for step in (write_values, write_devices)
        for grain in periods
    )
    run_concurrently(warehouse.spark, *steps)


def write_device_reports(
    warehouse: Warehouse,
    days: RunDays = None,
    names: Sequence[str] = tuple(NIGHTLY_REPORTS),
    *,
    activity: DataFrame | None = None,
) -> None:
    """Write the device reports for the run days, using a single pass over the active devices."""
    days = DayRange.of(days)
    activity = activity or read_condensed_activity(
        warehouse, days.with_history(_EXACT_HISTORY_DAYS)
    )
    reports = {name: NIGHTLY_REPORTS[name]() for name in names}
    measures = {
        key: value
        for report in reports.values()
        for key, value in report.measures.items()
    }
    counts_df = count_devices(activity, measures, days)
    if len(reports) > 1:
        counts_df = materialize(counts_df, "device-counts")

    def write_report(name: str) -> None:
        warehouse.reports[name].replace_days(reports[name].from_counts(counts_df), days)

    map_concurrently(warehouse.spark, write_report, reports)


def device_report_overview(warehouse: Warehouse, days: RunDays = None) -> DataFrame:
    """Combine the stored metrics of the six device reports into one row per reported day."""
    days = DayRange.of(days)

    def read_report(name: str, *metrics: str) -> DataFrame:
        return warehouse.reports[name].read(days).selectExpr("dt", *metrics)

    metrics_df = union_by_name(
        read_report("active_device_counts", "day_count", "wk_count", "mn_count"),
        read_report("silent_devices", "silent_count"),
        read_report("churned_devices", "wastage_count"),
        read_report("returning_devices", "back_count"),
        read_report("consecutive_weeks", "continuity_count AS three_week_count"),
        read_report("consecutive_days", "continuity_count AS three_day_count"),
    )
    return metrics_df.groupBy("dt").agg(
        *(total(name).alias(name) for name in metrics_df.columns[1:])
    )


def app_log_overview(warehouse: Warehouse, days: RunDays = None) -> DataFrame:
    """Return the metrics of the six device reports together with the daily event count."""
    events_by_day = warehouse.base_events.read(DayRange.of(days)).groupBy("dt")
    counts_df = events_by_day.agg(F.count("*").alias("event_count"))
    return (
        device_report_overview(warehouse, days).join(counts_df, "dt", "left").fillna(0)
    )
