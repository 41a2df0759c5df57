"""Ingest app log lines into the raw tables exactly once.

Raw tables are append-only. Within a date partition, each load writes to its own ``delivery``
subpartition, whose name is prefixed with the origin of the lines.
"""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.days import DayRange, Days, RunDays, is_in_days
from tillhouse.functions.text import sha256_digest
from tillhouse.operators.collector import Classifier, rejected_lines, route_lines
from tillhouse.operators.grouping import union_by_name
from tillhouse.plans.warehouse import Warehouse
from tillhouse.session import map_concurrently
from tillhouse.sources.day_table import DatePartitionedTable, balanced
from tillhouse.sources.folders import Folder
from tillhouse.sources.log_files import LogFiles
from tillhouse.sources.versioned_table import VersionedTable

COLLECTOR_ORIGIN = "collector"

_LATE_SUFFIX = "-late"
# IDs for lines loaded from files start here, far above the IDs that collectors assign.
_FIRST_FILE_ID = 1 << 62


def append_lines(
    warehouse: Warehouse,
    topic: str,
    lines_df: DataFrame,
    origin: str,
    days: Days,
    is_late: bool = False,
) -> None:
    """Append the lines for ``days`` that have not already been ingested from ``origin``.

    Lines are matched on ``log_id``, so a rerun adds no duplicates and completes any interrupted
    append. The first append to a day is a plain copy without a shuffle.
    """
    table = warehouse.raw_logs[topic]
    existing_df = table.read(days, within=f"delivery={origin}-")
    new_df = lines_df.filter(is_in_days(days)).join(
        existing_df, ["dt", "log_id"], "left_anti"
    )
    delivery = f"{origin}-{uuid.uuid4().hex}{_LATE_SUFFIX if is_late else ''}"
    table.replace_present(new_df.withColumn("delivery", F.lit(delivery)))


def is_late_arrival() -> Column:
    """Return whether a raw line was appended after its day had been loaded."""
    return F.col("delivery").endswith(_LATE_SUFFIX)


def ingest_collected(
    warehouse: Warehouse,
    collected: DataFrame,
    days: RunDays = None,
    classify: Classifier = "keyword",
) -> None:
    """Validate the collector's lines for ``days`` and append each to its topic's raw table."""
    routed_df = route_lines(collected, classify)

    def ingest_topic(topic: str) -> None:
        lines_df = routed_df.filter(F.col("topic") == topic)
        append_lines(warehouse, topic, lines_df, COLLECTOR_ORIGIN, DayRange.of(days))

    map_concurrently(warehouse.spark, ingest_topic, warehouse.raw_logs)


def quarantine_rejects(
    warehouse: Warehouse,
    collected: DataFrame,
    days: RunDays = None,
    classify: Classifier = "keyword",
) -> None:
    """Quarantine the collector's invalid lines for ``days``, each with its rejection reason."""
    warehouse.rejected_logs.replace_days(
        rejected_lines(collected, classify), DayRange.of(days)
    )


def load_log_files(warehouse: Warehouse, inbox: str, days: RunDays = None) -> None:
    """Incrementally load new text files from ``inbox/<topic>/<day>``.

    The files found by a run form one delivery, so a late file is appended to its day. Each line is
    given a ``log_id`` that is unique in the topic's table and above those of earlier deliveries.
    """
    folder = Folder(warehouse.spark, str(inbox))

    def load_topic(topic: str) -> None:
        loader = _FileLoader(warehouse, folder, topic)
        loader.finish_claim()
        loader.claim_new_files(DayRange.of(days))
        loader.finish_claim()

    map_concurrently(warehouse.spark, load_topic, warehouse.raw_logs)


class _FileLoader:
    """Loads files in two phases, so an interrupted delivery is retried with the same files.

    Delivery ``n`` is claimed by writing version ``n`` of the file manifest, and committed by
    writing version ``n`` of the next available ID. Loaded file names are tracked by day.
    """

    def __init__(self, warehouse: Warehouse, inbox: Folder, topic: str) -> None:
        self._inbox = inbox
        self._topic = topic
        self._table = warehouse.raw_logs[topic]
        state_folder = warehouse.root / "loads" / topic
        manifest_schema = "file string, dt date"
        self._claim = VersionedTable(
            state_folder / "claim", manifest_schema, arrange=balanced
        )
        self._loaded = DatePartitionedTable(
            state_folder / "loaded",
            f"{manifest_schema}, delivery string",
            ("dt", "delivery"),
        )
        self._free_id = VersionedTable(state_folder / "free_id", "log_id bigint")

    def claim_new_files(self, days: DayRange) -> None:
        files_df = LogFiles(self._inbox, self._topic, days).names()
        new_files_df = files_df.join(self._loaded.read(days), "file", "left_anti")
        if not new_files_df.isEmpty():
            self._claim.write(new_files_df)

    def finish_claim(self) -> None:
        version = self._free_id.next_version()
        if version == self._claim.next_version():
            return
        # Safe to collect: a subset of the files for one run's days, which Spark must list anyway.
        files, dates = zip(*self._claim.read().collect())
        days = DayRange(min(dates), max(dates))
        delivery = f"files-{version:09}"
        (first_id,) = self._free_id.read().first() or (_FIRST_FILE_ID,)
        lines_df = LogFiles(self._inbox, self._topic, days).lines(list(files))
        metadata_cols = {
            "log_id": F.monotonically_increasing_id() + first_id,
            "delivery": F.lit(delivery),
        }
        self._table.replace_present(lines_df.withColumns(metadata_cols))
        self._loaded.replace_present(
            self._claim.read().withColumn("delivery", F.lit(delivery))
        )
        next_id = F.coalesce(F.max("log_id") + 1, F.lit(first_id)).alias("log_id")
        self._free_id.write(
            self._table.read(days, within=f"delivery={delivery}").agg(next_id)
        )


def raw_log_volumes(warehouse: Warehouse, days: RunDays = None) -> DataFrame:
    """Return the raw line, distinct line and UTF-8 byte counts per topic and day."""
    topic_dfs = (
        table.read(DayRange.of(days)).withColumn("topic", F.lit(topic))
        for topic, table in warehouse.raw_logs.items()
    )
    return (
        union_by_name(*topic_dfs)
        .groupBy("topic", "dt", sha256_digest("line"))
        .agg(F.count("*").alias("lines"), F.sum(F.octet_length("line")).alias("bytes"))
        .groupBy("topic", "dt")
        .agg(
            F.sum("lines").alias("line_count"),
            F.count("*").alias("distinct_lines"),
            F.sum("bytes").alias("byte_count"),
        )
    )
