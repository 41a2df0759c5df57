"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002).

Fingerprints are deduplicated first, so exact copies add no comparisons.
:mod:`tillhouse.llm.hamming` builds edges between similar fingerprints, and each connected
component forms a duplicate group.
"""

from itertools import batched, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.documents import (
    select_id_and_text,
    deduplicate_selected_keys,
    text_or_empty,
)
from tillhouse.llm.hamming import build_hamming_edges
from tillhouse.operators.components import connected_components
from tillhouse.operators.grouping import with_group_totals, salted_left_join
from tillhouse.sources.folders import materialize

_SEED = 42
_SHINGLE_BATCH_SIZE = (1 << 16) - 1


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3, partitions: int = 3
) -> DataFrame:
    """Return ``doc_id``, 64-bit ``fingerprint``, ``component_id`` and ``group_size`` for each row.

    Documents are connected if the Hamming distance between their fingerprints is at most
    ``max_distance``. ``component_id`` is the smallest id in the connected component.
    ``partitions`` affects only search performance.

    Null and blank texts have fingerprint zero, which is matched like any other. Long texts are not
    truncated. Duplicate rows are each counted and returned. Rows that share an id are grouped
    independently by their text, and ``component_id`` is null only if all ids in the component are
    null. Other columns are ignored. Empty input produces empty output.
    """
    members = _assign_duplicate_groups(docs, shingle_words, max_distance, partitions)
    component_id = F.col("first.key.doc_id").alias("component_id")
    return members.select("key.doc_id", "fingerprint", component_id, "group_size")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3, partitions: int = 3
) -> DataFrame:
    """Keep exactly one row per component, choosing the smallest id. All columns are preserved."""
    key_counts = (
        _assign_duplicate_groups(docs, shingle_words, max_distance, partitions)
        .groupBy("key", (F.col("key") == F.col("first.key")).alias("wanted"))
        .agg(F.count("*").alias("copies"))
    )
    return deduplicate_selected_keys(
        docs, _document_key(), materialize(key_counts, "near-census")
    )


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Compute the SimHash of a UTF-8 text as a signed 64-bit integer.

    ASCII letters are lowercased, and words are split on ASCII whitespace. Shingles are weighted by
    frequency; a non-blank text shorter than ``shingle_words`` forms a single shingle. An output bit
    is set if it is set in more than half of the shingle hashes.
    """
    words = text.lower().split()
    shifted = (words[shift:] for shift in range(min(shingle_words, len(words))))
    hashes = map(xxhash.xxh64_digest, map(b" ".join, zip(*shifted)), repeat(_SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    for batch in batched(hashes, _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(np.frombuffer(b"".join(batch), np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        n_shingles += len(batch)
    return int.from_bytes(np.packbits(2 * bit_counts > n_shingles), signed=True)


def _document_key() -> Column:
    """Build a composite key from the id and text hash. Unlike the id, it is never null."""
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    return F.struct(doc_id, F.xxhash64(text_or_empty()).alias("text_hash"))


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, partitions: int
) -> DataFrame:
    """Return each row's ``key`` and ``fingerprint``, with its group's ``first`` key and size."""
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")

    @F.arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    df = select_id_and_text(docs).select(
        _document_key().alias("key"),
        compute_fingerprints(F.col("text").cast("binary")).alias("fingerprint"),
        F.monotonically_increasing_id().alias("row"),
    )
    df = materialize(df, "fingerprints")
    distinct_fingerprints = materialize(
        df.select("fingerprint").distinct(), "distinct-fingerprints"
    )
    components = connected_components(
        build_hamming_edges(distinct_fingerprints, max_distance, partitions)
    )
    joined_df = salted_left_join(
        df, components.toDF("fingerprint", "component"), ["fingerprint"], "row"
    )
    return with_group_totals(
        joined_df.withColumn("component", F.coalesce("component", "fingerprint")),
        ["component"],
        spread_by="row",
        first=(F.min, F.struct(F.isnull("key.doc_id").alias("unnamed"), "key")),
        group_size=(F.sum, F.lit(1)),
    )
