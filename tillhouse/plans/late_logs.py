"""Ingest late-arriving start log lines for days that are already loaded."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.days import Days, collect_distinct_days
from tillhouse.functions.sums import total
from tillhouse.operators.collector import route_lines
from tillhouse.operators.starts import parse_starts
from tillhouse.plans.raw_logs import COLLECTOR_ORIGIN, append_lines, is_late_arrival
from tillhouse.plans.warehouse import Warehouse
from tillhouse.sources.schemas import START_TOPIC


def ingest_late_starts(warehouse: Warehouse, collected: DataFrame) -> list[date]:
    """Append the valid start lines that belong to days already loaded, and return those days.

    Lines already ingested from the collector are skipped. The device-day table is rewritten for the
    returned days only, and backfilled for any loaded day it is missing. Rerun the nightly job from
    the first returned day onward to restate its reports too.
    """
    raw_table = warehouse.raw_logs[START_TOPIC]
    starts_df = route_lines(collected).filter(F.col("topic") == START_TOPIC)
    affected_days = raw_table.stored_days(collect_distinct_days(starts_df))
    append_lines(
        warehouse, START_TOPIC, starts_df, COLLECTOR_ORIGIN, affected_days, is_late=True
    )
    missing_days = set(raw_table.stored_days()).difference(
        warehouse.device_days.stored_days()
    )
    _count_device_days(warehouse, missing_days.union(affected_days))
    return affected_days


def restated_counts(warehouse: Warehouse) -> DataFrame:
    """Return daily active and new device counts, before and after including late arrivals."""
    on_time = F.col("line_count") > F.col("late_lines")

    def is_first_day(day: Column) -> Column:
        return day == F.min(day).over(Window.partitionBy("mid_id"))

    flags = {
        "was_new": is_first_day(F.when(on_time, F.col("dt"))),
        "is_new": is_first_day(F.col("dt")),
    }
    return (
        warehouse.device_days.read()
        .withColumns(flags)
        .groupBy("dt")
        .agg(
            total("late_lines").alias("late_lines"),
            F.count_if(on_time).alias("active_before"),
            F.count("*").alias("active_after"),
            F.count_if("was_new").alias("new_before"),
            F.count_if("is_new").alias("new_after"),
        )
    )


def _count_device_days(warehouse: Warehouse, days: Days) -> None:
    """Write the total and late-arriving raw start line counts per device for each of ``days``."""
    starts_df = parse_starts(warehouse.raw_logs[START_TOPIC].read(days), ["mid_id"])
    counts_df = starts_df.groupBy("dt", "mid_id").agg(
        F.count("*").alias("line_count"),
        F.count_if(is_late_arrival()).alias("late_lines"),
    )
    warehouse.device_days.replace_days(counts_df, days)
