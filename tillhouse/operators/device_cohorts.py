"""Device retention cohorts and lifecycle metrics. Start rows without a device ID are ignored."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.periods import start_of_week


def retention_cohorts(starts: DataFrame) -> DataFrame:
    """Compute day-N retention for each daily cohort of new devices, per install channel.

    A device's channel is its minimum ``source`` on its first active day.
    """
    device_days = (
        starts.filter(F.col("mid_id").isNotNull())
        .groupBy("mid_id", "dt")
        .agg(F.min("source").alias("source"))
    )
    device_window = Window.partitionBy("mid_id").orderBy("dt")
    retained_counts = (
        device_days.select(
            "dt",
            F.first("dt").over(device_window).alias("first_dt"),
            F.first("source").over(device_window).alias("source"),
        )
        .groupBy("first_dt", "source", F.datediff("dt", "first_dt").alias("day_offset"))
        .agg(F.count("*").alias("retained"))
    )
    cohort_window = Window.partitionBy("first_dt", "source").orderBy("day_offset")
    cohort_size = F.first("retained").over(cohort_window)
    return retained_counts.select(
        "first_dt",
        "source",
        "day_offset",
        cohort_size.alias("cohort_size"),
        "retained",
        (F.col("retained") / cohort_size).alias("retention"),
    )


def weekly_lifecycle(starts: DataFrame) -> DataFrame:
    """Count each week's new, retained and returning devices, and those lapsed since last week."""
    device_weeks = (
        starts.filter(F.col("mid_id").isNotNull())
        .select("mid_id", start_of_week("dt").alias("monday"))
        .distinct()
    )
    previous_active_week = F.lag("monday").over(
        Window.partitionBy("mid_id").orderBy("monday")
    )
    days_since = F.col("days_since")
    weekly_counts = (
        device_weeks.withColumn(
            "days_since", F.datediff("monday", previous_active_week)
        )
        .groupBy("monday")
        .agg(
            F.count("*").alias("active_count"),
            F.count_if(days_since.isNull()).alias("new_count"),
            F.count_if(days_since == 7).alias("retained_count"),
            F.count_if(days_since > 7).alias("returned_count"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per week.
    prior_week_window = Window.orderBy(F.unix_date("monday")).rangeBetween(-7, -7)
    prior_week_count = F.coalesce(
        F.sum("active_count").over(prior_week_window), F.lit(0)
    )
    return weekly_counts.withColumn(
        "lapsed_count", prior_week_count - F.col("retained_count")
    )
