"""Duplicate key detection across a sharded corpus.

There is roughly one key per word, too many to shuffle as individual rows. Each shard instead packs
its distinct keys into one message row per bucket and receives packed replies. A shard emits each
key at most twice, which limits skew, and a bucket retains only each key's lowest-ranked entries in
memory.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillhouse.llm.arrays import to_binary_array, flatten_bytes, find_run_offsets

MESSAGE_SCHEMA = "bucket long, shard long, entries binary"

# 32-bit keys are enough for prefiltering: a collision only adds a harmless extra candidate.
_KEY_DTYPE = np.dtype([("key", "<u4")])
_RANKED_KEY_DTYPE = np.dtype([("key", "<u8"), ("rank", "<i8")])
_ENTRY_BATCH_SIZE = 1 << 20


def post_sightings(
    shard: int, buckets: np.ndarray, keys: np.ndarray, places: np.ndarray
) -> pa.Table:
    """Build a shard's messages for :func:`repeated_keys`.

    ``places`` holds each key's location and must be ascending. A key counts once per location.
    """
    codes, first_indices = _factorize_keys(keys)
    has_duplicate = np.zeros(len(first_indices), bool)
    has_duplicate[codes[places > places[first_indices][codes]]] = True
    emit_indices = np.concatenate([first_indices, first_indices[has_duplicate]])
    return _post(shard, buckets[emit_indices], _truncate_keys(keys[emit_indices]))


def repeated_keys(posts: DataFrame) -> DataFrame:
    """Return the keys of each ``shard`` that occur in at least two locations in the corpus."""
    return _resolve_duplicates(posts, _KEY_DTYPE)


def is_repeated(keys: np.ndarray, replies: pa.Table) -> np.ndarray:
    """Return a mask of ``keys`` reported by :func:`repeated_keys`, with rare false positives."""
    return _is_in_replies(_truncate_keys(keys), replies)


def post_claims(
    shard: int, buckets: np.ndarray, keys: np.ndarray, ranks: np.ndarray
) -> pa.Table:
    """Build a shard's messages for :func:`lost_keys`.

    Each distinct key is emitted with its minimum rank. ``ranks`` must be ascending.
    """
    _, first_indices = _factorize_keys(keys)
    ranked_keys = np.empty(len(first_indices), _RANKED_KEY_DTYPE)
    ranked_keys["key"], ranked_keys["rank"] = keys[first_indices], ranks[first_indices]
    return _post(shard, buckets[first_indices], ranked_keys)


def lost_keys(posts: DataFrame) -> DataFrame:
    """Return the keys of each ``shard`` that occur with a smaller rank in another shard."""
    return _resolve_duplicates(posts, _RANKED_KEY_DTYPE)


def has_earlier_occurrence(
    keys: np.ndarray, ranks: np.ndarray, replies: pa.Table
) -> np.ndarray:
    """Return a mask of ``keys`` that also occur with a smaller rank, in this shard or any other."""
    codes, first_indices = _factorize_keys(keys)
    return (ranks > ranks[first_indices][codes]) | _is_in_replies(keys, replies)


def _factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return integer codes for the keys in order of appearance, and each code's first index."""
    codes, _ = pd.factorize(keys)
    return codes, find_run_offsets(np.maximum.accumulate(codes))[:-1]


def _truncate_keys(keys: np.ndarray) -> np.ndarray:
    return (keys >> 32).astype("<u4")


def _is_in_replies(keys: np.ndarray, replies: pa.Table) -> np.ndarray:
    reply_keys = np.frombuffer(b"".join(replies["keys"].to_pylist()), keys.dtype)
    return pc.is_in(pa.array(keys), pa.array(reply_keys)).to_numpy(zero_copy_only=False)


def _pack_by_address(
    addresses: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Return the distinct addresses (bucket or shard ids) and their values packed as bytes."""
    order = np.argsort(addresses, stable=True)
    offsets = find_run_offsets(addresses[order])
    return addresses[order[offsets[:-1]]].astype(np.int64), to_binary_array(
        values.take(order), offsets
    )


def _post(shard: int, buckets: np.ndarray, entries: np.ndarray) -> pa.Table:
    # Downcast the bucket ids because NumPy sorts small integer types in linear time.
    buckets, packed = _pack_by_address(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), entries
    )
    return pa.table(
        {"bucket": buckets, "shard": np.full(len(buckets), shard), "entries": packed}
    )


def _resolve_duplicates(posts: DataFrame, dtype: np.dtype) -> DataFrame:
    """Find duplicate keys in each bucket and return them packed by source shard.

    Ranked entries are reported if the key also occurs with a smaller rank. Unranked entries are
    reported whenever the key occurs more than once, including its first occurrence.
    """
    is_ranked = "rank" in dtype.names

    def build_reply(shards: np.ndarray, keys: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(list(_pack_by_address(shards, keys)), ["shard", "keys"])

    def reduce_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = np.empty(0, dtype)
        shards = np.empty(0, np.int64)
        has_duplicate = np.empty(0, bool)
        for batch_entries, batch_shards in _unpack_entries(batches, dtype):
            entries = np.concatenate([entries, batch_entries])
            order = np.argsort(entries["key"])
            entries = entries.take(order)
            shards = np.concatenate([shards, batch_shards])[order]
            offsets = find_run_offsets(entries["key"])
            sizes = np.diff(offsets)
            ranks = entries["rank"] if is_ranked else shards
            has_duplicate = np.pad(has_duplicate, (0, len(batch_shards)))[
                order
            ] | np.repeat(sizes > 1, sizes)
            has_earlier = ranks > np.repeat(
                np.minimum.reduceat(ranks, offsets[:-1]), sizes
            )
            yield build_reply(shards[has_earlier], entries["key"][has_earlier])
            entries = entries.compress(~has_earlier)
            shards = shards[~has_earlier]
            has_duplicate = has_duplicate[~has_earlier]
        if not is_ranked:
            yield build_reply(shards[has_duplicate], entries["key"][has_duplicate])

    return posts.groupBy("bucket").applyInArrow(
        reduce_bucket, "shard long, keys binary"
    )


def _unpack_entries(
    batches: Iterator[pa.RecordBatch], dtype: np.dtype
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield unpacked entries and their shard ids in batches of about one million."""
    entries, shards = [], []
    for batch in batches:
        data, offsets = flatten_bytes(batch["entries"])
        entries.append(data.view(dtype))
        shards.append(
            np.repeat(batch["shard"].to_numpy(), np.diff(offsets) // dtype.itemsize)
        )
        if sum(map(len, entries)) >= _ENTRY_BATCH_SIZE:
            yield np.concatenate(entries), np.concatenate(shards)
            entries, shards = [], []
    if entries:
        yield np.concatenate(entries), np.concatenate(shards)
