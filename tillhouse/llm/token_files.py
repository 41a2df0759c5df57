"""Read and write a corpus as one token id stream in patched frame-of-reference (PFOR) blocks.

The stream is split into segments of whole documents, each encoded by :mod:`tillhouse.llm.pfor`.
Parquet is only the container, which lets Spark commit the files safely on any file system::

    segments/   one file per partition, in order; one row per segment with its ``part``, token
                offset in that partition (``before``), ``n_ids``, ``doc_ids``, ``lengths``, ``blocks``
    parts/      the ``start`` offset of each ``part`` in the stream; written last to mark completion
"""

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.llm import arrays, pfor
from tillhouse.llm.documents import select_id_and_text
from tillhouse.llm.runtime import prepare_session, short_lived_shuffles
from tillhouse.llm.tokenizing import TokenizerFile

_SEGMENT_SCHEMA = "part long, before long, n_ids long, doc_ids array<long>, lengths array<long>, blocks binary"
_IDS_PER_SEGMENT = 1 << 17


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str | os.PathLike,
    end_id: int,
    percentile: float = 90.0,
) -> None:
    """Tokenize documents, append ``end_id`` to each and write them in ascending ``doc_id`` order.

    ``percentile`` is the percentage of a block's token ids that must fit in its bit width. ``path``
    must not already contain token files. Null and empty texts are stored as just ``end_id``, and
    long texts are not truncated. Null document ids sort last. Rows with the same id are all
    written, ordered by text hash. Other columns are ignored, and empty input gives an empty stream.
    """
    if not 0 < percentile <= 100:
        raise ValueError("the percentile must be above 0 and at most 100")
    spark = docs.sparkSession
    tokenizer = TokenizerFile.at(tokenizer_path)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        batch_offset = 0
        for batch in arrays.split_batches_by_bytes(batches):
            token_ids, token_offsets = tokenizer.encode(batch["text"], end_id)
            row_offsets = arrays.find_run_offsets(
                token_offsets[:-1] // _IDS_PER_SEGMENT
            )
            segment_offsets = token_offsets[row_offsets]
            yield pa.record_batch(
                {
                    "part": np.full(len(segment_offsets) - 1, partition_id),
                    "before": batch_offset + segment_offsets[:-1],
                    "n_ids": np.diff(segment_offsets),
                    "doc_ids": arrays.to_list_array(batch["doc_id"], row_offsets),
                    "lengths": arrays.to_list_array(
                        pa.array(np.diff(token_offsets)), row_offsets
                    ),
                    "blocks": [
                        pfor.encode(segment, percentile)
                        for segment in np.split(token_ids, segment_offsets[1:-1])
                    ],
                }
            )
            batch_offset += len(token_ids)

    sort_keys = (F.asc_nulls_last("doc_id"), "tiebreak")
    texts = select_id_and_text(docs).withColumn("tiebreak", F.xxhash64("text"))
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    with short_lived_shuffles(spark):
        sorted_texts.mapInArrow(encode_partition, _SEGMENT_SCHEMA).write.parquet(
            f"{path}/segments", compression="none"
        )

    partition_sizes = (
        _read_segments(spark, path).groupBy("part").agg(F.sum("n_ids").alias("n_ids"))
    )
    # The unpartitioned window is safe because there is only one row per file.
    start_offset = F.sum("n_ids").over(Window.orderBy("part")) - F.col("n_ids")
    partition_sizes.select("part", start_offset.alias("start")).write.parquet(
        f"{path}/parts"
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return ``doc_id``, stream offset ``start``, ``n_tokens`` and ``ids`` for each document.

    ``ids`` is a binary column of little-endian unsigned 32-bit integers, including the end token.
    """

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment in (row for batch in batches for row in batch.to_struct_array()):
            lengths = segment["lengths"].values.to_numpy()
            offsets = arrays.sizes_to_offsets(lengths)
            yield pa.record_batch(
                {
                    "doc_id": segment["doc_ids"].values,
                    "start": segment["start"].as_py() + offsets[:-1],
                    "n_tokens": lengths,
                    "ids": arrays.to_binary_array(
                        pfor.decode(segment["blocks"].as_py()), offsets
                    ),
                }
            )

    segments = _read_segments_with_offsets(spark, path).select(
        "start", "doc_ids", "lengths", "blocks"
    )
    return segments.mapInArrow(
        decode_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Return the tokens in ``[start, stop)`` as chunks, each with its own ``start`` and ``ids``.

    Only the blocks that overlap the range are decoded.
    """

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment in (row for batch in batches for row in batch.to_pylist()):
            chunk_start = max(start, segment["start"])
            token_ids = pfor.decode(
                segment["blocks"],
                chunk_start - segment["start"],
                stop - segment["start"],
            )
            yield pa.record_batch(
                {"start": [chunk_start], "ids": [token_ids.tobytes()]}
            )

    overlaps_range = (F.col("start") < stop) & (F.col("start") + F.col("n_ids") > start)
    segments = (
        _read_segments_with_offsets(spark, path)
        .filter(overlaps_range)
        .select("start", "blocks")
    )
    return segments.mapInArrow(decode_partition, "start long, ids binary")


def _read_segments(spark: SparkSession, path: str) -> DataFrame:
    return (
        prepare_session(spark).read.schema(_SEGMENT_SCHEMA).parquet(f"{path}/segments")
    )


def _read_segments_with_offsets(spark: SparkSession, path: str) -> DataFrame:
    # The parts table has only one row per file, so it is small enough to broadcast.
    segments = _read_segments(spark, path).join(
        F.broadcast(spark.read.parquet(f"{path}/parts")), "part"
    )
    return segments.withColumn("start", F.col("start") + F.col("before"))
