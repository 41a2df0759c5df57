"""Exact streaming counts of daily active devices and app starts per area."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.sums import total
from tillhouse.operators.grouping import union_by_name
from tillhouse.operators.starts import parse_starts
from tillhouse.sources.folders import Folder, cached
from tillhouse.sources.keyed_table import KeyedTable
from tillhouse.streaming.runner import start_foreach_batch, state_on_disk

_AREA_DAY_KEYS = ("dt", "area")
_DEVICE_KEYS = (*_AREA_DAY_KEYS, "mid_id")
_COUNTS_SCHEMA = "dt date, area string, device_count bigint, start_count bigint"


class ActiveDeviceCounter:
    """Publishes ``counts`` by day and area from app start logs, which may arrive out of order.

    Seen devices and running counts are kept in Spark's state store. There is no watermark, so late
    data is always counted. Each batch upserts only the days and areas it affects.
    """

    def __init__(self, folder: Folder) -> None:
        self.folder = folder
        self.counts = KeyedTable(folder / "counts", _COUNTS_SCHEMA, _AREA_DAY_KEYS)

    def start(self, lines: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the stream."""
        starts = parse_starts(lines, ["mid_id", "area"]).select(*_DEVICE_KEYS)
        distinct_devices = starts.dropDuplicates().withColumn("device_count", F.lit(1))
        counts = (
            union_by_name(distinct_devices, starts.withColumn("start_count", F.lit(1)))
            .groupBy(*_AREA_DAY_KEYS)
            .agg(*(total(name).alias(name) for name in ("device_count", "start_count")))
        )
        with state_on_disk(lines.sparkSession):
            return start_foreach_batch(counts, self._publish, self.folder, every)

    def _publish(self, updated_counts: DataFrame, batch_id: int) -> None:
        with cached(updated_counts) as counts:
            # Spark commits state only if the batch is evaluated, and put() skips replayed batches.
            counts.count()
            self.counts.put(counts, batch_id)
