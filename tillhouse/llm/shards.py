"""Sharded corpus storage that lets multi-pass jobs avoid shuffling the documents.

Each task splits its input into shards of a few megabytes and writes them to a table bucketed by
shard. Intermediate results can then be cogrouped with their shard without moving the text.
"""

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    BATCH_BYTES,
    to_list_array,
    sizes_to_offsets,
    ranges_to_mask,
)
from tillhouse.llm.documents import select_id_and_text
from tillhouse.sources.folders import create_scratch_folder

SPANS_TYPE = "array<struct<start: long, length: long>>"

# Per-row overhead added to the text size, so that a shard of empty texts is also bounded.
_ROW_BYTES = 16


@dataclass(frozen=True)
class Shard:
    """A batch of complete documents sorted by id, with nulls last and ties in input order."""

    number: int
    doc_ids: pa.Array
    texts: pa.Array

    @classmethod
    def of(cls, rows: pa.Table) -> "Shard":
        """Build a shard from its stored rows."""
        rows = rows.sort_by([("doc_id", "ascending"), ("row", "ascending")])
        doc_ids, texts = (rows[name].combine_chunks() for name in ("doc_id", "text"))
        return cls(rows["shard"][0].as_py(), doc_ids, texts)

    @property
    def ranks(self) -> np.ndarray:
        """Document ids as a NumPy array, with nulls replaced by the maximum int64 value."""
        return self.doc_ids.fill_null(np.iinfo(np.int64).max).to_numpy()


class ShardedCorpus:
    """Stores ``docs`` in the shared scratch folder, with one bucket per shuffle partition."""

    def __init__(self, docs: DataFrame, shard_bytes: int = BATCH_BYTES) -> None:
        def assign_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            base_shard_id = TaskContext.get().partitionId() << 32
            total_bytes = 0
            for batch in batches:
                offsets = total_bytes + sizes_to_offsets(
                    batch["n_bytes"].to_numpy() + _ROW_BYTES
                )
                total_bytes = offsets[-1]
                yield batch.append_column(
                    "shard", pa.array(base_shard_id + offsets[:-1] // shard_bytes)
                )

        df = select_id_and_text(docs).withColumns(
            {
                "n_bytes": F.octet_length("text").cast("long"),
                "row": F.monotonically_increasing_id(),
            }
        )
        self._rows = _store_bucketed(
            df.mapInArrow(assign_shards, f"{df.schema.toDDL()}, shard long")
        )
        self.n_bytes: int = self._rows.agg(F.sum("n_bytes")).first()[0] or 0

    def map(self, func: Callable[[Shard], pa.Table], schema: str) -> DataFrame:
        """Apply ``func`` to each shard and return the combined results."""
        return self._rows.groupBy("shard").applyInArrow(
            lambda rows: func(Shard.of(rows)), schema
        )

    def map_with(
        self,
        side_input: DataFrame,
        func: Callable[[Shard, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Like :meth:`map`, but also pass ``func`` the ``side_input`` rows for its ``shard``."""
        cogrouped = self._rows.groupBy("shard").cogroup(side_input.groupBy("shard"))
        return cogrouped.applyInArrow(
            lambda rows, side_rows: func(Shard.of(rows), side_rows), schema
        )


def valid_window_mask(offsets: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of start positions where a window of ``length`` fits within its document."""
    return ranges_to_mask(
        offsets[-1], offsets[:-1], np.maximum(offsets[:-1], offsets[1:] - length + 1)
    )


def compute_window_coverage(
    start_mask: np.ndarray, length: int, offsets: np.ndarray
) -> tuple[np.ndarray, pa.Table]:
    """Return a mask of the positions covered by windows starting where ``start_mask`` is true.

    Also returns a table with each document's covered count (``n_removed``) and merged ``spans``.
    """
    starts = np.flatnonzero(start_mask)
    doc_indices = np.searchsorted(offsets, starts, "right") - 1
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (np.diff(starts) > length) | (np.diff(doc_indices) > 0)
    span_starts = starts[is_boundary[:-1]]
    span_ends = starts[is_boundary[1:]] + length
    doc_indices = doc_indices[is_boundary[:-1]]
    spans = pa.record_batch(
        {"start": span_starts - offsets[doc_indices], "length": span_ends - span_starts}
    )
    span_offsets = np.searchsorted(doc_indices, np.arange(len(offsets)))
    doc_coverage = {
        "n_removed": np.diff(sizes_to_offsets(span_ends - span_starts)[span_offsets]),
        "spans": to_list_array(spans.to_struct_array(), span_offsets),
    }
    return ranges_to_mask(offsets[-1], span_starts, span_ends), pa.table(doc_coverage)


def _store_bucketed(df: DataFrame) -> DataFrame:
    """Write ``df`` bucketed by shard and return a DataFrame over the stored data.

    Bucketing requires a catalog table. Its entry can be dropped once the table has been resolved.
    """
    spark = df.sparkSession
    table_name = f"tillhouse_shards_{uuid.uuid4().hex}"
    limit_keys = (
        "spark.sql.shuffle.partitions",
        "spark.sql.sources.bucketing.maxBuckets",
    )
    writer = df.write.bucketBy(
        min(int(spark.conf.get(key)) for key in limit_keys), "shard"
    )
    writer.saveAsTable(
        table_name,
        format="parquet",
        path=create_scratch_folder(spark, "shards").path,
        compression="zstd",
    )
    bucketed_df = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df
