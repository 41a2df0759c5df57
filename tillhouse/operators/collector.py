"""Validate and route the mixed start and event lines delivered by log collectors.

The rules check only a line's outer structure and never parse its JSON. They are stateless, so they
work on both batch and streaming input.
"""

from typing import Literal, get_args

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.sources.schemas import EVENT_TOPIC, START_TOPIC

# "keyword" treats any line containing "start" as a start line, so a valid event line containing
# "restart" is rejected. "shape" routes such a line to the event topic instead.
Classifier = Literal["keyword", "shape"]

# Spaces and control characters (0x00-0x20) are allowed around the braces.
_PADDING_PATTERN = r"[\x00-\x20]*+"
_SERVER_TIME_PATTERN = r"\A\p{Nd}{13}\|"
_SINGLE_PIPE_PATTERN = r"\A[^|]*\|[^|]+\|*+\z"
_START_LINE_PATTERN = rf"(?s)\A{_PADDING_PATTERN}\{{.*\}}{_PADDING_PATTERN}\z"
_EVENT_LINE_PATTERN = (
    rf"{_SERVER_TIME_PATTERN}{_PADDING_PATTERN}\{{[^|]*\}}{_PADDING_PATTERN}\|*+\z"
)


def route_lines(lines: DataFrame, classifier: Classifier = "keyword") -> DataFrame:
    """Return the valid lines unchanged, each with its destination ``topic``."""
    topic = F.when(_is_start(classifier), START_TOPIC).otherwise(EVENT_TOPIC)
    return lines.filter(_is_valid(classifier)).select(
        "log_id", topic.alias("topic"), "dt", "line"
    )


def rejected_lines(lines: DataFrame, classifier: Classifier = "keyword") -> DataFrame:
    """Return the lines dropped by routing, with the first failed validation rule as ``reason``."""
    line = F.col("line")
    is_start = _is_start(classifier)
    reason = (
        F.when(line.isNull(), "null_line")
        .when(is_start & line.rlike(_EVENT_LINE_PATTERN), "start_in_event")
        .when(is_start, "start_shape")
        .when(~line.rlike(_SINGLE_PIPE_PATTERN), "pipe_count")
        .when(~line.rlike(_SERVER_TIME_PATTERN), "server_time")
        .otherwise("body_shape")
    )
    invalid_lines = lines.filter(line.isNull() | ~_is_valid(classifier))
    return invalid_lines.select("log_id", "dt", reason.alias("reason"), "line")


def _is_start(classifier: Classifier) -> Column:
    if classifier not in get_args(Classifier):
        raise ValueError(
            f"classify is one of {get_args(Classifier)}, not {classifier!r}"
        )
    line = F.col("line")
    has_keyword = line.contains("start")
    return (
        has_keyword
        if classifier == "keyword"
        else has_keyword & ~line.rlike(_EVENT_LINE_PATTERN)
    )


def _is_valid(classifier: Classifier) -> Column:
    line = F.col("line")
    return F.when(_is_start(classifier), line.rlike(_START_LINE_PATTERN)).otherwise(
        line.rlike(_EVENT_LINE_PATTERN)
    )
