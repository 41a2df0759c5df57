"""Sessionization of each device's uploads."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.periods import DAY_MS, MINUTE_MS, floor_to_multiple
from tillhouse.functions.text import as_integer
from tillhouse.operators.events import parse_uploads

SESSION_GAP_MS = 30 * MINUTE_MS


def build_partial_sessions(
    event_lines: DataFrame, gap_ms: int = SESSION_GAP_MS
) -> DataFrame:
    """Pre-aggregate each device's uploads into server-time buckets no longer than ``gap_ms``.

    Uploads in one bucket always share a session, so they can be merged before sorting. A device
    yields one partial session per bucket regardless of volume. No partial session spans midnight.
    """
    time_ms = F.col("time_ms")
    event_count = F.coalesce(F.array_size(F.array_compact("et.en")), F.lit(0))
    uploads = (
        parse_uploads(event_lines, ["mid_id"])
        .select(
            "mid_id",
            as_integer("server_time").alias("time_ms"),
            event_count.alias("events"),
        )
        .filter((F.col("mid_id") != "") & time_ms.isNotNull())
    )
    bucket_start = F.greatest(
        floor_to_multiple(time_ms, gap_ms), floor_to_multiple(time_ms, DAY_MS)
    )
    return (
        uploads.groupBy("mid_id", bucket_start.alias("slot"))
        .agg(
            F.min(time_ms).alias("first_ms"),
            F.max(time_ms).alias("last_ms"),
            F.count("*").alias("upload_count"),
            F.sum("events").alias("event_count"),
        )
        .drop("slot")
    )


def merge_partial_sessions(
    partial_sessions: DataFrame,
    gap_ms: int = SESSION_GAP_MS,
    keys: Sequence[str] = ("mid_id",),
) -> DataFrame:
    """Merge partial sessions that share ``keys`` and are less than ``gap_ms`` apart."""
    window = Window.partitionBy(*keys).orderBy("first_ms", "last_ms")
    previous_end = F.max("last_ms").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    session_start = F.when(F.col("first_ms") - previous_end < gap_ms, None).otherwise(
        F.col("first_ms")
    )
    return (
        partial_sessions.withColumn("first_ms", F.max(session_start).over(window))
        .groupBy(*keys, "first_ms")
        .agg(
            F.max("last_ms").alias("last_ms"),
            F.sum("upload_count").alias("upload_count"),
            F.sum("event_count").alias("event_count"),
        )
    )
