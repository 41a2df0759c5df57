"""Substring deduplication by prefix doubling: remove passages found in an earlier document.

A window of words can only be a duplicate if both its halves are. Short windows are compared across
the corpus first, and only those found in at least two documents are doubled in length. This repeats
until no candidates remain or the full window is reached; the last two halves may overlap. Each
window's hash combines the hashes of its halves (Karp, Miller and Rosenberg, 1972). Only hashes are
shuffled, not text.
"""

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from tillhouse.llm import repeats
from tillhouse.llm.arrays import BATCH_BYTES, Words, to_list_array, sizes_to_offsets
from tillhouse.llm.runtime import short_lived_shuffles
from tillhouse.llm.shards import (
    SPANS_TYPE,
    Shard,
    ShardedCorpus,
    compute_window_coverage,
    valid_window_mask,
)
from tillhouse.sources.folders import IterationCheckpointer

_RESULT_SCHEMA = (
    f"doc_id long, text string, n_words long, n_removed long, spans {SPANS_TYPE}"
)

# Odd multipliers with good bit mixing, from the SplitMix64 generator.
_COMBINE = np.uint64(0x9E3779B97F4A7C15)
_SCRAMBLE = np.uint64(0xBF58476D1CE4E5B9)


def remove_repeated_windows(
    docs: DataFrame,
    window: int = 13,
    first_length: int = 4,
    shard_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Remove every run of ``window`` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization. Windows are matched
    against the original input, before any removal. For each row, returns ``doc_id``, ``text`` (the
    remaining words, joined by single spaces), ``n_words``, ``n_removed`` and the removed ``spans``
    in word offsets. ``first_length`` is the minimum window length compared, since nearly all
    shorter windows repeat; like ``shard_bytes``, it affects only performance. The probability of a
    false positive from a hash collision is below 1e-12 per window.

    Null and empty texts have no words, and long texts are not truncated. Rows that share an id,
    including duplicate rows, are not deduplicated against each other; null ids sort last. Other
    columns are ignored. Empty input produces empty output.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    corpus = ShardedCorpus(docs, shard_bytes)
    n_buckets = corpus.n_bytes // shard_bytes + 1
    lengths = [
        length
        for length in _doubling_lengths(window)
        if length >= min(first_length, window)
    ]
    checkpointer = IterationCheckpointer("repeated-windows")
    replies = None
    with short_lived_shuffles(docs.sparkSession):
        for length in lengths:
            emitter = _CandidateWindowEmitter(length, length == window, n_buckets)
            if replies is None:
                messages = corpus.map(emitter.post_all, repeats.MESSAGE_SCHEMA)
            else:
                messages = corpus.map_with(
                    replies, emitter.post_extended, repeats.MESSAGE_SCHEMA
                )
            find_duplicates = (
                repeats.lost_keys if emitter.is_last else repeats.repeated_keys
            )
            replies = checkpointer.store(find_duplicates(messages))
            if replies.isEmpty():
                break
    return corpus.map_with(
        replies, partial(_remove_duplicate_spans, window), _RESULT_SCHEMA
    )


@dataclass(frozen=True)
class _CandidateWindowEmitter:
    """Emits the hashes of a shard's candidate windows for one window length."""

    length: int
    is_last: bool
    n_buckets: int

    def post_all(self, shard: Shard) -> pa.Table:
        words = Words.of(shard.texts)
        starts = np.flatnonzero(valid_window_mask(words.bounds, self.length))
        return self._post(
            shard, words, starts, _hash_windows(words, self.length).take(starts, axis=1)
        )

    def post_extended(self, shard: Shard, replies: pa.Table) -> pa.Table:
        words = Words.of(shard.texts)
        prev_length = _doubling_lengths(self.length)[-2]
        hashes = _hash_windows(words, prev_length)
        shift = self.length - prev_length
        is_duplicate = repeats.is_repeated(hashes[1], replies)
        starts = np.flatnonzero(valid_window_mask(words.bounds, self.length))
        starts = starts[is_duplicate[starts] & is_duplicate[starts + shift]]
        return self._post(
            shard,
            words,
            starts,
            _combine_hashes(hashes[:, starts], hashes[:, starts + shift]),
        )

    def _post(
        self, shard: Shard, words: Words, starts: np.ndarray, hashes: np.ndarray
    ) -> pa.Table:
        build_messages = repeats.post_claims if self.is_last else repeats.post_sightings
        ranks = shard.ranks[words.owners[starts]]
        return build_messages(
            shard.number, hashes[0] % self.n_buckets, hashes[1], ranks
        )


def _remove_duplicate_spans(window: int, shard: Shard, replies: pa.Table) -> pa.Table:
    words = Words.of(shard.texts)
    is_duplicate = valid_window_mask(words.bounds, window)
    starts = np.flatnonzero(is_duplicate)
    keys = _hash_windows(words, window)[1, starts]
    ranks = shard.ranks[words.owners[starts]]
    is_duplicate[starts] = repeats.has_earlier_occurrence(keys, ranks, replies)
    is_removed, coverage = compute_window_coverage(is_duplicate, window, words.bounds)
    remaining_words = to_list_array(
        words.vocabulary.take(words.codes[~is_removed]),
        sizes_to_offsets(~is_removed)[words.bounds],
    )
    return pa.table(
        {
            "doc_id": shard.doc_ids,
            "text": pc.binary_join(remaining_words, " "),
            "n_words": np.diff(words.bounds),
            "n_removed": coverage["n_removed"],
            "spans": coverage["spans"],
        }
    )


def _doubling_lengths(length: int) -> list[int]:
    """Return the powers of two below ``length``, followed by ``length`` itself."""
    return [1 << power for power in range((length - 1).bit_length())] + [length]


def _hash_windows(words: Words, length: int) -> np.ndarray:
    """Compute two independent hashes (bucket and key) for each window of ``length`` words."""
    vocabulary = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    digests = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, vocabulary)), "<u8")
    hashes = digests.reshape(-1, 2).T.take(words.codes, axis=1)
    for prev_length, next_length in pairwise(_doubling_lengths(length)):
        hashes = _combine_hashes(
            hashes[:, : prev_length - next_length],
            hashes[:, next_length - prev_length :],
        )
    return hashes


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    hashes = left * _COMBINE
    hashes += right
    hashes ^= hashes >> 32
    hashes *= _SCRAMBLE
    hashes ^= hashes >> 29
    return hashes
