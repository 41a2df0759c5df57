"""Compute data quality metrics for raw logs and health metrics for app releases."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.periods import day_start_ms
from tillhouse.functions.sums import total
from tillhouse.functions.text import as_integer, sha256_digest, null_if_empty
from tillhouse.operators.events import parse_events, parse_uploads
from tillhouse.operators.grouping import union_by_name, top_per_group
from tillhouse.operators.starts import parse_starts
from tillhouse.sources.schemas import EVENT_TOPIC, START_TOPIC

# Action code for a failed app start.
START_FAILED = "2"

# Page type for each load event, and the action codes for a completed load.
PAGES = {"loading": "product_list", "newsdetail": "product_page"}
LOAD_SUCCEEDED = "2"
LOAD_FAILED = "3"


def log_quality(start_lines: DataFrame, event_lines: DataFrame) -> DataFrame:
    """Count total, malformed, missing-device, duplicate and late log lines per topic and day.

    A line is late if its device timestamp precedes the start of its arrival day.
    """
    fields = ("mid_id", "app_time")
    return union_by_name(
        _topic_quality(START_TOPIC, start_lines, partial(parse_starts, columns=fields)),
        _topic_quality(EVENT_TOPIC, event_lines, partial(parse_uploads, common=fields)),
    )


def _topic_quality(
    topic: str, lines: DataFrame, parse: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    has_text = F.col("line").isNotNull()
    is_readable = F.col("readable")
    parsed = parse(lines.withColumn("has_text", has_text))
    # Daily duplicates = non-null lines - distinct lines first seen that day.
    # Group by hash to avoid shuffling the full text.
    first_seen = (
        lines.filter(has_text)
        .groupBy(sha256_digest("line"))
        .agg(F.min("dt").alias("dt"))
    )
    combined = union_by_name(
        parsed.select("dt", "has_text", "readable", "mid_id", "app_time"),
        first_seen.select("dt", F.lit(True).alias("is_first")),
    )
    return combined.groupBy(F.lit(topic).alias("topic"), "dt").agg(
        F.count(is_readable).alias("line_count"),
        F.count_if(~is_readable).alias("unreadable_count"),
        F.count_if(is_readable & null_if_empty("mid_id").isNull()).alias(
            "no_device_count"
        ),
        (F.count_if("has_text") - F.count_if("is_first")).alias("repeat_count"),
        F.count_if(as_integer("app_time") < day_start_ms("dt")).alias("late_count"),
    )


def release_health(starts: DataFrame, errors: DataFrame) -> DataFrame:
    """Aggregate starts, failed starts, devices, mean startup time and errors per app version."""
    load_seconds = _parse_duration("loading_time")
    per_device = starts.groupBy(
        "version_name", null_if_empty("mid_id").alias("device")
    ).agg(
        F.count("*").alias("starts"),
        F.count_if(F.col("action") == START_FAILED).alias("failures"),
        F.sum(load_seconds).alias("seconds"),
        F.count(load_seconds).alias("timed_starts"),
    )

    def compute_rate_per_start(column: str) -> Column:
        return F.try_divide(total(column), total("starts"))

    return (
        union_by_name(
            per_device, errors.select("version_name", F.lit(1).alias("errors"))
        )
        .groupBy("version_name")
        .agg(
            total("starts").alias("start_count"),
            total("failures").alias("failed_count"),
            F.count("device").alias("device_count"),
            F.try_divide(F.sum("seconds"), F.sum("timed_starts")).alias(
                "mean_loading_time"
            ),
            total("errors").alias("error_count"),
            compute_rate_per_start("failures").alias("failure_rate"),
            compute_rate_per_start("errors").alias("errors_per_start"),
        )
        .filter(F.col("version_name") != "")
    )


def page_load_health(event_lines: DataFrame) -> DataFrame:
    """Aggregate completed loads, failures and mean successful load time by day, page and network."""
    action = F.col("kv.action")
    loads = (
        parse_events(event_lines, list(PAGES), ["network"], ["action", "loading_time"])
        .filter(action.isin(LOAD_SUCCEEDED, LOAD_FAILED))
        .withColumnRenamed("event_name", "page")
        .replace(PAGES, subset="page")
    )
    load_seconds = F.when(action == LOAD_SUCCEEDED, _parse_duration("kv.loading_time"))
    return loads.groupBy("dt", "page", "network").agg(
        F.count("*").alias("load_count"),
        F.count_if(action == LOAD_FAILED).alias("failed_count"),
        F.avg((action == LOAD_FAILED).cast("int")).alias("failure_rate"),
        F.avg(load_seconds).alias("mean_loading_time"),
    )


def top_errors(errors: DataFrame, size: int = 5) -> DataFrame:
    """Return each app version's top ``size`` errors by device count, with a sample stack trace."""
    per_device = (
        errors.filter(F.col("error_brief").isNotNull())
        .groupBy("version_name", "error_brief", null_if_empty("mid_id").alias("device"))
        .agg(
            F.count("*").alias("errors"),
            F.min("dt").alias("dt"),
            F.min("error_detail").alias("error_detail"),
        )
    )
    per_error = per_device.groupBy("version_name", "error_brief").agg(
        F.count("device").alias("device_count"),
        F.sum("errors").alias("error_count"),
        F.min("dt").alias("first_dt"),
        F.min("error_detail").alias("example_detail"),
    )
    order_by = [F.desc("device_count"), F.desc("error_count"), "error_brief"]
    return top_per_group(per_error, ["version_name"], order_by, size)


def _parse_duration(column: str) -> Column:
    """Parse ``column`` as seconds, returning null unless it is a non-negative integer."""
    seconds = as_integer(column)
    return F.when(seconds >= 0, seconds.cast("double"))
