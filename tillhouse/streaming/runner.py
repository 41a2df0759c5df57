"""Helpers for starting streaming queries.

Each job stores its tables and checkpoint in one folder. If ``every`` is set to a trigger interval
such as ``"5 seconds"``, the query runs until stopped. Otherwise it processes all available data
and terminates.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillhouse.sources.folders import Folder

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use off-heap RocksDB state for queries started in this context, unless already configured."""
    unset_keys = [
        key for key in _ROCKSDB_STATE_SETTINGS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _ROCKSDB_STATE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def start_writer(
    writer: DataStreamWriter, folder: Folder, every: str | None
) -> StreamingQuery:
    """Start ``writer`` from the checkpoint in ``folder``."""
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.option("checkpointLocation", (folder / "checkpoint").path).start()


def start_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    folder: Folder,
    every: str | None = None,
) -> StreamingQuery:
    """Call ``process_batch`` with each batch and its ID. A restart may replay the last batch."""
    writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
    return start_writer(writer, folder, every)
