"""Exact deduplication by progressive refinement.

Documents are grouped by length, then by prefix hash. Only those that share both with another
document need a full-text hash. Each stage is a count with partial aggregation, so a text with
millions of duplicates does not cause task skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.documents import select_id_and_text, might_contain_key, text_or_empty
from tillhouse.operators.grouping import union_by_name, top_per_group, with_group_totals
from tillhouse.sources.folders import materialize

PREFIX_BYTES = 256


def find_exact_duplicates(
    docs: DataFrame,
    prefix_bytes: int = PREFIX_BYTES,
    carry: Sequence[Column | str] = (),
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the ``carry`` columns per row.

    Texts are compared by the SHA-256 hash of their bytes. Each duplicate group keeps the row with
    the largest id, with null ids ranked lowest. Null and empty texts form one group, and long texts
    are not truncated. Repeated rows are each counted and returned, and exactly one row per group is
    kept even if ids tie. Other columns are ignored. Empty input yields an empty result.
    """
    digest = F.when(_is_duplicate_candidate(docs, prefix_bytes), _full_hash())
    hashed_df = docs.select(
        F.struct("doc_id", F.monotonically_increasing_id().alias("tiebreak")).alias(
            "row"
        ),
        digest.alias("digest"),
        F.struct("doc_id", *carry).alias("carried"),
    )
    hashed_df = materialize(hashed_df, "full-hashes")
    grouped_df = with_group_totals(
        hashed_df.filter(F.col("digest").isNotNull()),
        ["digest"],
        spread_by="row",
        keeper=(F.max, F.col("row")),
        group_size=(F.sum, F.lit(1)),
    )
    canonical_row = F.coalesce("keeper", "row")
    return union_by_name(grouped_df, hashed_df.filter(F.col("digest").isNull())).select(
        "row.doc_id",
        canonical_row["doc_id"].alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (canonical_row == F.col("row")).alias("kept"),
        *(F.col("carried")[name].alias(name) for name in docs.select(*carry).columns),
    )


def drop_exact_duplicates(
    docs: DataFrame, prefix_bytes: int = PREFIX_BYTES
) -> DataFrame:
    """Return the rows that :func:`find_exact_duplicates` marks as kept, preserving all columns.

    Only duplicate candidates that pass the length and prefix filters are shuffled.
    """
    is_candidate = _is_duplicate_candidate(docs, prefix_bytes)
    candidates_df = docs.filter(is_candidate).select(
        _full_hash().alias("digest"), F.struct("*").alias("row")
    )
    deduplicated_df = top_per_group(
        candidates_df, ["digest"], [F.desc_nulls_last("row.doc_id")], 1
    )
    return docs.filter(~is_candidate).union(deduplicated_df.select("row.*"))


def _is_duplicate_candidate(docs: DataFrame, prefix_bytes: int) -> Column:
    """Flag all documents that share a length and prefix with another, plus some false positives."""
    signature = F.struct(
        F.octet_length(text_or_empty()).alias("length"),
        F.xxhash64(F.substring(text_or_empty().cast("binary"), 1, prefix_bytes)).alias(
            "prefix"
        ),
    )
    signatures_df = materialize(
        select_id_and_text(docs).select(signature.alias("outline")), "outlines"
    )
    length = F.col("outline.length")
    same_length_df = signatures_df.filter(
        might_contain_key(length, _find_duplicate_keys(signatures_df, length))
    )
    return might_contain_key(
        signature, _find_duplicate_keys(same_length_df, F.col("outline"))
    )


def _find_duplicate_keys(df: DataFrame, key: Column) -> DataFrame:
    counts_df = df.groupBy(key.alias("key")).count()
    return materialize(counts_df.filter(F.col("count") > 1), "shared-keys")


def _full_hash() -> Column:
    return F.unhex(F.sha2(text_or_empty(), 256))
