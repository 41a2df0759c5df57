"""Engagement metrics for app notifications."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import null_if_empty

# Action codes for notification events.
NOTIFICATION_CREATED = "1"
NOTIFICATION_SHOWN = "2"
NOTIFICATION_OPENED = "3"


def notification_funnel(notifications: DataFrame) -> DataFrame:
    """Count created, shown and opened notifications and devices with an open, per day and type."""
    action = F.col("action")
    counts = notifications.groupBy("dt", "noti_type").agg(
        F.count_if(action == NOTIFICATION_CREATED).alias("made"),
        F.count_if(action == NOTIFICATION_SHOWN).alias("shown"),
        F.count_if(action == NOTIFICATION_OPENED).alias("opened"),
        F.count_distinct(
            F.when(action == NOTIFICATION_OPENED, null_if_empty("mid_id"))
        ).alias("opening_devices"),
    )
    return counts.withColumn("open_rate", F.try_divide("opened", "shown"))
