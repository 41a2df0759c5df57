"""Clicks per minute over a one-hour sliding window of arrival time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.periods import interval_seconds, tumbling_window_end
from tillhouse.operators.clicks import split_click_lines
from tillhouse.operators.grouping import union_by_name
from tillhouse.sources.day_table import balanced
from tillhouse.sources.folders import Folder
from tillhouse.sources.versioned_table import VersionedTable
from tillhouse.streaming.runner import start_foreach_batch

SLIDE_SECONDS = 10
WINDOW_SECONDS = 3600


class ClickTrend:
    """Publishes click counts by minute and ``key`` over a window that slides every ten seconds.

    State holds one count per slide interval, minute and key, so each click is counted once rather
    than once per overlapping window. Only arrival time advances the window: late or misdated clicks
    are reported under their event-time minute. The blacklist is not applied.
    """

    def __init__(self, folder: Folder, key: str = "ad_id") -> None:
        self.folder = folder
        self.key = key
        counts_schema = f"click_minute timestamp_ntz, {key} string, click_count bigint"
        self.trend = VersionedTable(folder / "trend", counts_schema)
        self._steps = VersionedTable(
            folder / "steps",
            f"step_end timestamp_ntz, {counts_schema}",
            arrange=balanced,
        )

    def start(self, lines: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the click log stream."""
        return start_foreach_batch(lines, self.process, self.folder, every)

    def process(self, lines: DataFrame, batch_id: int) -> None:
        """Advance the window to the latest arrival time in ``lines`` and publish its counts."""
        counts = split_click_lines(lines).withColumn("click_count", F.lit(1))
        self.advance(counts, lines.select("received_at"), batch_id)

    def advance(
        self, counts: DataFrame, arrival_times: DataFrame, batch_id: int
    ) -> None:
        """Add ``counts``, advance the window to the latest of ``arrival_times`` and publish it."""
        previous_state = self._steps.read(before=batch_id)
        step_end = tumbling_window_end("received_at", SLIDE_SECONDS).alias("step_end")
        latest_step = arrival_times.agg(
            F.max("received_at").alias("received_at")
        ).select(step_end)
        window_end = (
            union_by_name(previous_state, latest_step)
            .select(F.max("step_end"))
            .scalar()
        )
        window_start = window_end - interval_seconds(WINDOW_SECONDS)

        # Keep malformed lines, with a null minute, because their arrival also advances the window.
        is_valid = F.isnotnull("click_minute")
        click_sum = F.sum("click_count").alias("click_count")
        new_counts = (
            counts.filter(F.col("received_at") >= window_start)
            .groupBy(
                step_end,
                "click_minute",
                F.when(is_valid, F.col(self.key)).alias(self.key),
            )
            .agg(click_sum)
        )
        self._steps.write(
            union_by_name(
                previous_state.filter(F.col("step_end") > window_start), new_counts
            ),
            batch_id,
        )

        step_counts = self._steps.read(before=batch_id + 1).filter(is_valid)
        self.trend.write(
            step_counts.groupBy("click_minute", self.key).agg(click_sum), batch_id
        )
