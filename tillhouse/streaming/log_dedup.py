"""Streaming deduplication of redelivered log uploads."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.days import collect_distinct_days, is_in_days, shift_date
from tillhouse.functions.text import sha256_digest
from tillhouse.operators.grouping import union_by_name
from tillhouse.session import run_concurrently
from tillhouse.sources.day_table import DatePartitionedTable
from tillhouse.sources.folders import Folder, cached
from tillhouse.sources.keyed_table import KeyedTable
from tillhouse.streaming.runner import start_foreach_batch

DEDUP_LOOKBACK_DAYS = 2

_SEEN_DIGESTS_SCHEMA = "digest binary, dt date"
_DEDUPLICATED_SCHEMA = "dt date, line string, log_id bigint, batch bigint"


class LogDeduplicator:
    """Drops lines already seen on the same day or in the preceding ``lookback_days`` days.

    Dropped duplicates also count as seen, so a recurring line stays suppressed. Input must arrive
    in ``dt`` order. Only digests are kept in state and compared, and each batch looks up and
    upserts only its own digests.
    """

    def __init__(
        self, folder: Folder, lookback_days: int = DEDUP_LOOKBACK_DAYS
    ) -> None:
        self.folder = folder
        self.memory_days = lookback_days
        self._seen = KeyedTable(
            folder / "seen", _SEEN_DIGESTS_SCHEMA, ["digest", "dt"], found_by=["digest"]
        )
        self._kept = DatePartitionedTable(
            folder / "kept", _DEDUPLICATED_SCHEMA, ("dt", "batch")
        )

    def start(self, lines: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the stream."""
        return start_foreach_batch(lines, self.process, self.folder, every)

    def process(self, lines: DataFrame, batch_id: int) -> None:
        """Write a micro-batch's digests and deduplicated lines, replacing any previous attempt."""
        days = collect_distinct_days(lines)
        lookback_dates = {
            shift_date(day, -offset)
            for day in days
            for offset in range(self.memory_days + 1)
        }
        grouped = lines.dropna(subset="line").groupBy(
            sha256_digest("line").alias("digest"), "dt"
        )
        with cached(grouped.agg(F.min("log_id").alias("log_id"))) as batch_digests:
            seen_digests = self._seen.look_up(batch_digests, before=batch_id).filter(
                is_in_days(lookback_dates)
            )
            new_digests = self._fresh(batch_digests, seen_digests)
            deduplicated = lines.join(new_digests, "log_id", "left_semi").withColumn(
                "batch", F.lit(batch_id)
            )
            run_concurrently(
                self.folder.spark,
                lambda: self._seen.put(batch_digests, batch_id),
                lambda: self._kept.replace_present(deduplicated),
            )

    def kept_lines(self) -> DataFrame:
        """Return all deduplicated lines written so far."""
        return self._kept.read().drop("batch")

    def _fresh(self, batch_digests: DataFrame, seen_digests: DataFrame) -> DataFrame:
        """Return the ``batch_digests`` with no earlier occurrence in the lookback window."""
        # Previously seen digests have a null log_id, so they sort first within their day.
        last_seen = F.lag("dt").over(
            Window.partitionBy("digest").orderBy("dt", "log_id")
        )
        return (
            union_by_name(seen_digests, batch_digests)
            .withColumn("gap", F.datediff("dt", last_seen))
            .filter(
                F.isnotnull("log_id")
                & (F.isnull("gap") | (F.col("gap") > self.memory_days))
            )
        )
