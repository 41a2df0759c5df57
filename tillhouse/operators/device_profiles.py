"""Cumulative device profiles with one row per device, updated incrementally each day."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.days import day_literal
from tillhouse.operators.device_reports import IDLE_DAYS


def extend_profiles(profiles: DataFrame, starts: DataFrame) -> DataFrame:
    """Merge start rows from later days into ``profiles``, ignoring rows without a device ID.

    Each new device-day becomes a single-day profile, and each device's profiles are then merged in
    date order. ``last_streak`` is the number of consecutive active days ending on ``last_dt``.
    """
    has_version = F.col("version_name").isNotNull()
    one_day = F.lit(1).cast("bigint")
    daily_profiles = (
        starts.filter(F.col("mid_id").isNotNull())
        .groupBy("mid_id", F.col("dt").alias("last_dt"))
        .agg(
            F.count("*").alias("start_count"),
            F.max_by("version_name", F.when(has_version, F.col("log_id"))).alias(
                "version_name"
            ),
        )
        .withColumn("first_dt", F.col("last_dt"))
        .withColumns(
            dict.fromkeys(("active_days", "longest_streak", "last_streak"), one_day)
        )
    )
    device_window = Window.partitionBy("mid_id").orderBy("last_dt")
    epoch_day = F.unix_date("last_dt")
    is_consecutive = F.lag(epoch_day).over(device_window) == epoch_day - 1
    last_idle_day = F.max(
        F.when(is_consecutive, None).otherwise(epoch_day - F.col("last_streak"))
    )
    return (
        profiles.unionByName(daily_profiles)
        .withColumn("streak", epoch_day - last_idle_day.over(device_window))
        .groupBy("mid_id")
        .agg(
            F.min("first_dt").alias("first_dt"),
            F.max("last_dt").alias("last_dt"),
            F.sum("active_days").alias("active_days"),
            F.sum("start_count").alias("start_count"),
            F.max(F.greatest("longest_streak", "streak")).alias("longest_streak"),
            F.max_by("streak", "last_dt").alias("last_streak"),
            F.max_by("version_name", F.when(has_version, F.col("last_dt"))).alias(
                "version_name"
            ),
        )
    )


def profiles_as_of(profiles: DataFrame, day: date) -> DataFrame:
    """Derive each device's current streak and state from profiles updated through ``day``."""
    idle_days = F.datediff(day_literal(day), "last_dt")
    state = (
        F.when(idle_days < IDLE_DAYS, "active")
        .when(F.col("active_days") == 1, "silent")
        .otherwise("churned")
    )
    return profiles.select(
        "mid_id",
        "first_dt",
        "last_dt",
        "active_days",
        "start_count",
        "longest_streak",
        F.when(idle_days == 0, F.col("last_streak"))
        .otherwise(0)
        .alias("current_streak"),
        "version_name",
        state.alias("state"),
    )
