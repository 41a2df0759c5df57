"""Helpers for selecting, filtering and deduplicating documents with minimal shuffling of text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.runtime import prepare_session

# The Bloom filter uses 16 bits per key, capped at this many 64-bit words (16 MB).
_MAX_SIEVE_WORDS = 1 << 21


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Prepare the session for the operators and select ``doc_id`` and a non-null ``text``."""
    prepare_session(docs.sparkSession)
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def might_contain_key(key: Column, keys_df: DataFrame) -> Column:
    """Test ``key`` against a single-hash Bloom filter built from the ``key`` column of ``keys_df``.

    False positives are possible, but false negatives are not. The bitmap is capped at 16 MB, so it
    can be applied during a scan for any number of keys. Beyond eight million keys, the false
    positive rate increases.
    """
    n_words = min(keys_df.count() // 4 + 64, _MAX_SIEVE_WORDS)

    def get_word_and_mask(value: Column) -> tuple[Column, Column]:
        bit = F.pmod(F.xxhash64(value), F.lit(64 * n_words)).cast("int")
        return F.shiftright(bit, 6), F.call_function(
            "shiftleft", F.lit(1).cast("long"), bit % 64
        )

    zeros_df = keys_df.sparkSession.range(n_words).select("id", F.lit(0))
    words_df = (
        keys_df.select(*get_word_and_mask(F.col("key")))
        .union(zeros_df)
        .toDF("word", "bits")
    )
    merged_df = words_df.groupBy("word").agg(F.bit_or("bits").alias("bits"))
    bitmap_df = merged_df.select(
        F.sort_array(F.collect_list(F.struct("word", "bits")))["bits"]
    )
    word_idx, mask = get_word_and_mask(key)
    return F.get(bitmap_df.scalar(), word_idx).bitwiseAND(mask) != 0


def deduplicate_selected_keys(
    rows: DataFrame, key: Column, key_stats_df: DataFrame
) -> DataFrame:
    """Return one row for each selected value of ``key``, preserving all columns.

    ``key_stats_df`` has a row for every ``key`` in the input, with its row count (``copies``) and a
    selection flag (``wanted``). Two Bloom filters keep or drop most rows during the scan; only the
    remaining candidates are shuffled.
    """
    selected_keys_df = key_stats_df.filter("wanted").select("key")
    needs_check = might_contain_key(
        F.col("key"), key_stats_df.filter("NOT wanted OR copies > 1")
    )
    keyed_df = rows.select(key.alias("key"), F.struct("*").alias("row"))
    deduplicated_df = (
        keyed_df.filter(needs_check & might_contain_key(F.col("key"), selected_keys_df))
        .dropDuplicates(["key"])
        .join(selected_keys_df, "key")
    )
    return keyed_df.filter(~needs_check).unionByName(deduplicated_df).select("row.*")
