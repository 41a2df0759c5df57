"""Jobs that maintain the cumulative device tables.

A step reads from the warehouse unless an input DataFrame is passed as a keyword argument.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.days import DayRange, RunDays, day_literal, get_latest_day, shift_date
from tillhouse.operators.device_profiles import extend_profiles, profiles_as_of
from tillhouse.operators.grouping import union_by_name
from tillhouse.operators.sketches import device_sketches
from tillhouse.plans.warehouse import Warehouse


def read_daily_activity(warehouse: Warehouse, days: DayRange) -> DataFrame:
    """Read ``mid_id`` and ``dt`` from the daily active-device table."""
    return (
        warehouse.active_devices["day"]
        .read(days)
        .selectExpr("mid_id", "first_day AS dt")
    )


def read_condensed_activity(warehouse: Warehouse, days: DayRange) -> DataFrame:
    """Read activity up to the end of ``days``: daily for their months, summarised for earlier ones.

    Earlier months come from the monthly table and include only each device's first and last active
    day per month. That is enough to tell when a device was first and last seen and whether it ever
    returned, without scanning years of daily partitions.
    """
    daily_range = days.month_to_date()
    monthly_table = warehouse.active_devices["month"]
    prior_months_df = monthly_table.read(
        [month for month in monthly_table.stored_days() if month < daily_range.first]
    )
    summary_df = prior_months_df.selectExpr(
        "mid_id", "explode(array(first_active, last_active)) AS dt"
    )
    return read_daily_activity(warehouse, daily_range).unionByName(summary_df)


def merge_new_devices(
    warehouse: Warehouse, days: RunDays = None, *, activity: DataFrame | None = None
) -> None:
    """Upsert the devices active on the run days into the table of first-seen dates.

    Keeping the earliest date makes the merge idempotent and lets days be processed in any order.
    Only new devices, and those whose first-seen date moves earlier, are written.
    """
    days = DayRange.of(days)
    table = warehouse.new_devices
    activity = activity or read_daily_activity(warehouse, days)
    by_device = activity.filter(days.holds()).groupBy("mid_id")
    first_seen_df = by_device.agg(F.min("dt").alias("first_seen"))
    combined_by_device = union_by_name(
        first_seen_df, table.look_up(first_seen_df)
    ).groupBy("mid_id")
    dates_df = combined_by_device.agg(
        F.min("first_seen").alias("create_date"), F.min("create_date").alias("stored")
    )
    table.put(dates_df.filter("stored IS NULL OR create_date < stored"))


def update_device_profiles(
    warehouse: Warehouse, days: RunDays = None, *, starts: DataFrame | None = None
) -> None:
    """Write a snapshot of the device profiles as of the last run day.

    It is built from the latest snapshot before the run days plus all app starts since then. A rerun
    uses the same base snapshot, so nothing is double-counted, and skipped days are included.
    """
    days, table = DayRange.of(days), warehouse.device_profiles
    base_days = [day for day in table.stored_days() if day < days.first][-1:]
    pending_days = DayRange(
        shift_date(base_days[0], 1) if base_days else date.min, days.last
    )
    starts = (starts or warehouse.starts.read(pending_days)).filter(
        pending_days.holds()
    )
    as_of = days.last if days.last < date.max else get_latest_day(starts)
    profiles_df = extend_profiles(table.read(base_days).drop("as_of"), starts)
    table.replace_days(profiles_df.withColumn("as_of", day_literal(as_of)), [as_of])


def current_device_profiles(warehouse: Warehouse) -> DataFrame:
    """Return the latest profile snapshot, with each device's streak and state as of that date."""
    latest_day = max(warehouse.device_profiles.stored_days(), default=date.min)
    return profiles_as_of(warehouse.device_profiles.read([latest_day]), latest_day)


def write_device_sketches(
    warehouse: Warehouse, days: RunDays = None, *, starts: DataFrame | None = None
) -> None:
    """Write one compact sketch of the active devices for each run day."""
    days = DayRange.of(days)
    starts = starts or warehouse.starts.read(days)
    warehouse.device_sketches.replace_days(device_sketches(starts), days)
