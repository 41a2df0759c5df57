"""Incremental sessionization of a stream of device uploads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.periods import DAY_MS, floor_to_multiple
from tillhouse.operators.sessions import (
    SESSION_GAP_MS,
    merge_partial_sessions,
    build_partial_sessions,
)
from tillhouse.sources.folders import Folder, cached
from tillhouse.sources.keyed_table import KeyedTable
from tillhouse.streaming.runner import start_foreach_batch

_DEVICE_DAY_KEYS = ("mid_id", "day_ms")
_DAILY_SESSIONS_SCHEMA = """
    mid_id string, first_ms bigint, last_ms bigint, upload_count bigint, event_count bigint,
    day_ms bigint"""


class Sessionizer:
    """Maintains per-device sessions, which end after ``gap_ms`` without an upload.

    Sessions are keyed by device and day, and each batch rewrites only the keys it has uploads for.
    No watermark is needed, so late uploads can always extend or merge adjacent sessions.
    """

    def __init__(self, folder: Folder, gap_ms: int = SESSION_GAP_MS) -> None:
        self.folder = folder
        self.gap_ms = gap_ms
        self._by_day = KeyedTable(
            folder / "sessions", _DAILY_SESSIONS_SCHEMA, _DEVICE_DAY_KEYS
        )

    def start(self, event_lines: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the stream."""
        return start_foreach_batch(event_lines, self.process, self.folder, every)

    def process(self, event_lines: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch of uploads into the stored sessions."""
        day_ms = floor_to_multiple(F.col("first_ms"), DAY_MS)
        with cached(
            build_partial_sessions(event_lines, self.gap_ms).withColumn(
                "day_ms", day_ms
            )
        ) as new_sessions:
            partial_sessions = self._by_day.look_up(
                new_sessions, before=batch_id
            ).unionByName(new_sessions)
            self._by_day.put(
                merge_partial_sessions(partial_sessions, self.gap_ms, _DEVICE_DAY_KEYS),
                batch_id,
            )

    def sessions(self) -> DataFrame:
        """Return all sessions so far, including open ones, merged across day boundaries."""
        daily_sessions = self._by_day.read().drop("day_ms")
        near_day_start = F.pmod("first_ms", F.lit(DAY_MS)) < self.gap_ms
        near_day_end = F.pmod("last_ms", F.lit(DAY_MS)) > DAY_MS - self.gap_ms
        near_midnight = near_day_start | near_day_end
        merged_sessions = merge_partial_sessions(
            daily_sessions.filter(near_midnight), self.gap_ms
        )
        return daily_sessions.filter(~near_midnight).unionByName(merged_sessions)
