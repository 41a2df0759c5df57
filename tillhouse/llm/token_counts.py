"""Token counting with a cache that avoids re-encoding a text with the same tokenizer.

The cache is a Parquet directory of counts, keyed by the tokenizer's version digest and the SHA-256
of the text. Each run writes its own subdirectory, so multiple jobs can share a cache. A count is
determined by its key, so concurrent or interrupted runs at worst leave duplicate rows.
"""

import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import split_batches_by_bytes
from tillhouse.llm.documents import (
    select_id_and_text,
    might_contain_key,
    deduplicate_selected_keys,
)
from tillhouse.llm.tokenizing import TokenizerFile
from tillhouse.operators.grouping import salted_left_join
from tillhouse.sources.folders import Folder, materialize

_CACHE_SCHEMA = "key binary, n_tokens long"


def count_tokens(
    docs: DataFrame, tokenizer_path: str | os.PathLike, cache_path: str
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each row.

    Cache misses are deduplicated and encoded, and their counts are appended to the cache before
    this function returns. The only normalization is treating null text as empty, since any other
    change could alter a count. Long texts are not truncated. Null and duplicate ids pass through
    unchanged. Other columns are ignored, and empty input produces empty output.
    """
    texts = select_id_and_text(docs)
    tokenizer = TokenizerFile.at(tokenizer_path)
    cache_dir = (
        Folder(docs.sparkSession, str(cache_path)) / f"tokenizer={tokenizer.version}"
    )
    n_bytes = F.octet_length("text").cast("long").alias("n_bytes")
    cache_key = _content_digest().alias("key")
    row_id = F.monotonically_increasing_id().alias("row")
    doc_digests = materialize(
        texts.select("doc_id", n_bytes, cache_key, row_id), "digests"
    )

    key_stats = (
        doc_digests.groupBy("key")
        .agg(F.count("*").alias("copies"))
        .join(_lookup_cached_counts(cache_dir, doc_digests), "key", "left")
        .withColumn("wanted", F.col("n_tokens").isNull())
    )
    key_stats = materialize(key_stats, "cache-census")
    token_counts = key_stats.filter("NOT wanted").select("key", "n_tokens")
    if not key_stats.filter("wanted").isEmpty():
        cache_misses = deduplicate_selected_keys(
            texts.select("text"), _content_digest(), key_stats
        )
        run_dir = cache_dir / f"run={uuid.uuid4()}"
        _encode(cache_misses, tokenizer).write.parquet(run_dir.path)
        token_counts = token_counts.union(_read_counts(run_dir))

    docs_with_counts = salted_left_join(
        doc_digests, token_counts, ["key"], spread_by="row"
    )
    return docs_with_counts.select("doc_id", "n_bytes", "n_tokens")


def _content_digest() -> Column:
    return F.unhex(F.sha2("text", 256))


def _lookup_cached_counts(cache_dir: Folder, lookup_keys: DataFrame) -> DataFrame:
    """Return one count per cached lookup key, filtering out most other keys before the shuffle."""
    cached_counts = _read_counts(cache_dir).filter(
        might_contain_key(F.col("key"), lookup_keys)
    )
    return cached_counts.groupBy("key").agg(F.max("n_tokens").alias("n_tokens"))


def _read_counts(folder: Folder) -> DataFrame:
    paths = [folder.path] if folder.exists() else []
    return folder.spark.read.schema(_CACHE_SCHEMA).parquet(
        *paths, recursiveFileLookup=True
    )


def _encode(texts: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            _, offsets = tokenizer.encode(batch["text"])
            yield pa.record_batch({"key": batch["key"], "n_tokens": np.diff(offsets)})

    return texts.withColumn("key", _content_digest()).mapInArrow(
        count_batch_tokens, _CACHE_SCHEMA
    )
