"""Daily, weekly and monthly rollups of active devices and their distinct attribute values.

Each grain has two tables: one with exactly one row per period and device, and one with a row per
period, device, attribute and distinct value. The long format avoids skew even when a device, such
as an emulator farm, reports a new ``app_time`` on every line. Null IDs count as a single device.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.periods import (
    start_of_week,
    format_month,
    format_date_range,
    end_of_week,
)
from tillhouse.operators.grouping import aggregate_in_slices, union_by_name
from tillhouse.sources.schemas import DEVICE_ATTRIBUTES

GRAINS = ("day", "week", "month")
# Approximate number of values each task holds in memory.
VALUES_PER_TASK = 1_000_000

_DEVICE_KEYS = ("first_day", "mid_id")
_VALUE_KEYS = (*_DEVICE_KEYS, "attribute", "value")


def active_devices(activity: DataFrame, grain: str) -> DataFrame:
    """Return each device's first and last active day per period, using ``mid_id`` and ``dt``."""
    period_columns = _period_columns(grain, F.col("dt"))
    return (
        activity.withColumns(period_columns)
        .groupBy(*period_columns, "mid_id")
        .agg(F.min("dt").alias("first_active"), F.max("dt").alias("last_active"))
    )


def extract_daily_values(starts: DataFrame) -> DataFrame:
    """Unpivot attributes into distinct ``(attribute, value)`` rows per device and day.

    Null values are dropped.
    """
    pairs = ", ".join(f"'{name}', {name}" for name in DEVICE_ATTRIBUTES)
    unpivot_expr = f"stack({len(DEVICE_ATTRIBUTES)}, {pairs}) AS (attribute, value)"

    def get_distinct_values(lines: DataFrame) -> DataFrame:
        return (
            lines.selectExpr("dt", "mid_id", unpivot_expr)
            .dropna(subset="value")
            .distinct()
        )

    lines_per_task = VALUES_PER_TASK // len(DEVICE_ATTRIBUTES)
    values = aggregate_in_slices(
        starts, ["dt", "mid_id"], lines_per_task, get_distinct_values
    )
    return values.withColumn("first_day", F.col("dt"))


def find_new_period_values(
    daily_values: DataFrame, existing: DataFrame, grain: str
) -> DataFrame:
    """Return daily values not in ``existing`` for their period, each with its earliest ``dt``."""

    def get_new_values(values: DataFrame) -> DataFrame:
        first_seen = F.when(F.every(F.isnotnull("dt")), F.min("dt"))
        return (
            values.groupBy(*_VALUE_KEYS).agg(first_seen.alias("dt")).dropna(subset="dt")
        )

    period_values = daily_values.withColumn(
        "first_day", _period_columns(grain, F.col("dt"))["first_day"]
    )
    combined = union_by_name(period_values, existing.select(*_VALUE_KEYS))
    return aggregate_in_slices(combined, _DEVICE_KEYS, VALUES_PER_TASK, get_new_values)


def concat_attribute_values(
    devices: DataFrame, values: DataFrame, grain: str
) -> DataFrame:
    """Return one row per period and device, with each attribute's values sorted and pipe-delimited.

    Each string grows with the device's traffic and is built in a single task, so this is not used
    in nightly steps.
    """

    def concat_values(name: str) -> Column:
        attribute_values = F.collect_list(
            F.when(F.col("attribute") == name, F.col("value"))
        )
        return F.concat_ws("|", F.sort_array(attribute_values)).alias(name)

    def pivot_attributes(df: DataFrame) -> DataFrame:
        # Spark sorts these groups by a prefix of the first key, so put the more selective key first.
        return df.groupBy("mid_id", "first_day").agg(
            *map(concat_values, DEVICE_ATTRIBUTES)
        )

    period_columns = _period_columns(grain, F.col("first_day"))
    combined = union_by_name(values, devices.select(*_DEVICE_KEYS))
    return (
        aggregate_in_slices(combined, _DEVICE_KEYS, VALUES_PER_TASK, pivot_attributes)
        .withColumns(period_columns)
        .select(*period_columns, "mid_id", *DEVICE_ATTRIBUTES)
    )


def _period_columns(grain: str, day: Column) -> dict[str, Column]:
    """Return the label and bounds of the period containing ``day``."""
    label, first_day, last_day = {
        "day": (day.cast("string"), day, day),
        "week": (
            format_date_range(start_of_week(day), end_of_week(day)),
            start_of_week(day),
            end_of_week(day),
        ),
        "month": (format_month(day), F.trunc(day, "month"), F.last_day(day)),
    }[grain]
    return {"period": label, "first_day": first_day, "last_day": last_day}
