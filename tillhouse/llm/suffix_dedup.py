"""Exact substring deduplication using block-partitioned suffix arrays.

A suffix array over the whole corpus is too large for one task, so the windows (all substrings of
the minimum length) are partitioned into blocks such that equal windows are always co-located:

1. A window's *anchor* is its minimizer: the short substring with the smallest hash. Equal windows
   have the same anchor at the same offset, and adjacent windows usually share an anchor.
2. Adjacent windows that share an anchor form a *fragment*. If the anchor is unique in the corpus,
   they are all first occurrences. The remaining fragments are partitioned into blocks by anchor.
3. Each block sorts its suffixes, making equal windows adjacent, and keeps the first occurrence.

Hashes are used only for partitioning. Equality is always checked on the bytes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import arrays, repeats
from tillhouse.llm.documents import might_contain_key
from tillhouse.llm.runtime import short_lived_shuffles
from tillhouse.llm.shards import (
    SPANS_TYPE,
    Shard,
    ShardedCorpus,
    compute_window_coverage,
    valid_window_mask,
)
from tillhouse.llm.suffix_sorting import suffix_array
from tillhouse.operators.grouping import union_by_name
from tillhouse.sources.folders import materialize

# A run of windows that start at consecutive byte positions in a shard.
_RUN_SCHEMA = "shard long, position long, windows long"
# ``lead`` is the anchor's offset in the first window. A null key marks a run of first occurrences.
_FRAGMENT_SCHEMA = f"{_RUN_SCHEMA}, rank long, key long, lead long, content binary"
_RESULT_SCHEMA = (
    f"doc_id long, kept binary, n_bytes long, n_removed long, spans {SPANS_TYPE}"
)

_CACHE_CHUNK_BYTES = 1 << 15
_FRAGMENT_BATCH_SIZE = 1 << 14
# An odd multiplier with well-distributed bits: 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 100,
    block_fragments: int = 16_000,
    shard_bytes: int = arrays.BATCH_BYTES,
) -> DataFrame:
    """Remove every byte covered by a window of ``min_bytes`` UTF-8 bytes that also occurs earlier.

    Occurrences are ordered by document id, then by start offset. Matches may overlap, never cross
    document boundaries and are evaluated against the original input. For each row, returns
    ``doc_id``, the ``kept`` bytes (binary, since a removal may split a character), ``n_bytes``,
    ``n_removed`` and the maximal removed ``spans``. ``block_fragments`` and ``shard_bytes`` affect
    only performance.

    Null and empty texts have zero bytes, and long texts are not truncated. Rows with the same id
    are ranked in read order, so one copy of a duplicated row keeps its text. Null ids sort last.
    Other columns are ignored, and empty input produces empty output.
    """
    if min_bytes < 2:
        raise ValueError("a repeated string has at least two bytes")
    processor = _WindowProcessor(min_bytes)
    corpus = ShardedCorpus(docs, shard_bytes)
    n_buckets = (
        corpus.n_bytes // (shard_bytes * max(1, processor.anchor_bytes // 8)) + 1
    )
    with short_lived_shuffles(docs.sparkSession):
        anchor_messages = corpus.map(
            partial(processor.post_anchors, n_buckets), repeats.MESSAGE_SCHEMA
        )
        repeated_anchors = materialize(
            repeats.repeated_keys(anchor_messages), "repeated-anchors"
        )
        runs = materialize(
            corpus.map_with(repeated_anchors, processor.fragments, _FRAGMENT_SCHEMA),
            "fragments",
        )
        fragments = _split_crowded(
            runs.filter("key IS NOT NULL"), processor, block_fragments
        )
        block_id = F.pmod(
            F.xxhash64("key"), F.lit(fragments.count() // block_fragments + 1)
        )
        blocks = (
            fragments.withColumn("block", block_id)
            .drop("key", "windows")
            .groupBy("block")
        )
        first_runs = blocks.applyInArrow(
            lambda block: processor.first_in_block(block), _RUN_SCHEMA
        )
        first_runs = materialize(first_runs, "first-windows")
    unique_runs = runs.filter("key IS NULL").select(*first_runs.columns)
    return corpus.map_with(
        first_runs.union(unique_runs), processor.remove_others, _RESULT_SCHEMA
    )


class _AnchoredRuns(NamedTuple):
    """Runs of windows that share an anchor."""

    position: np.ndarray
    windows: np.ndarray
    lead: np.ndarray
    key: np.ndarray


@dataclass(frozen=True)
class _WindowProcessor:
    """Per-shard and per-block deduplication steps for windows of ``length`` bytes."""

    length: int

    @property
    def anchor_bytes(self) -> int:
        """Anchor size, about a third of a window: long enough to be rare, short enough to share."""
        return 1 << (max(1, self.length // 3).bit_length() - 1)

    def post_anchors(self, n_buckets: int, shard: Shard) -> pa.Table:
        runs = self._anchored(*arrays.flatten_bytes(shard.texts))
        return repeats.post_sightings(
            shard.number, runs.key % n_buckets, runs.key, runs.position
        )

    def fragments(self, shard: Shard, repeated_anchors: pa.Table) -> pa.Table:
        """Return merged runs for unique anchors, and fragments with content for repeated ones."""
        data, offsets = arrays.flatten_bytes(shard.texts)
        runs = self._anchored(data, offsets)
        is_repeated = repeats.is_repeated(runs.key, repeated_anchors)
        unique_ranges = (
            runs.position[~is_repeated],
            (runs.position + runs.windows)[~is_repeated],
        )
        starts, ends = arrays.find_true_runs(
            arrays.ranges_to_mask(len(data), *unique_ranges)
        )
        tables = [pa.table({"position": starts, "windows": ends - starts})]
        repeated_indices = np.flatnonzero(is_repeated)
        for batch_indices in np.array_split(
            repeated_indices, len(repeated_indices) // _FRAGMENT_BATCH_SIZE + 1
        ):
            position, n_windows, anchor_offset, key = (
                column[batch_indices] for column in runs
            )
            sizes = n_windows + self.length - 1
            content = data[arrays.concat_ranges(position, sizes)]
            fragments = {
                "position": position,
                "windows": n_windows,
                "rank": shard.ranks[np.searchsorted(offsets, position, "right") - 1],
                "key": key.view(np.int64),
                "lead": anchor_offset,
                "content": arrays.to_binary_array(
                    content, arrays.sizes_to_offsets(sizes)
                ),
            }
            tables.append(_deduplicate_fragments(pa.table(fragments)))
        table = pa.concat_tables(tables, promote_options="default")
        return table.add_column(0, "shard", pa.array(np.full(len(table), shard.number)))

    def first_in_block(self, fragments: pa.Table) -> pa.Table:
        """Return the runs of windows that are first occurrences within the block."""
        sort_keys = [(name, "ascending") for name in ("rank", "shard", "position")]
        fragments = _deduplicate_fragments(fragments.sort_by(sort_keys))
        data, offsets = arrays.flatten_bytes(fragments["content"].combine_chunks())
        # Concatenate fragments in corpus order, padded so that anchors align to cell boundaries.
        cell = min(16, self.anchor_bytes)
        sizes = np.diff(offsets)
        left_padding = -fragments["lead"].to_numpy() % cell
        padded_offsets = arrays.sizes_to_offsets(
            (left_padding + sizes + cell - 1) // cell * cell
        )
        fragment_starts = padded_offsets[:-1] + left_padding
        text = np.zeros(padded_offsets[-1], np.uint8)
        text[
            arrays.ranges_to_mask(len(text), fragment_starts, fragment_starts + sizes)
        ] = data
        is_window = arrays.ranges_to_mask(
            len(text), fragment_starts, fragment_starts + sizes - self.length + 1
        )
        starts, ends = arrays.find_true_runs(
            _mark_first_occurrences(text, is_window, self.length, cell)
        )
        row_indices = np.searchsorted(fragment_starts, starts, "right") - 1
        return pa.table(
            {
                "shard": fragments["shard"].take(row_indices),
                "position": fragments["position"].to_numpy()[row_indices]
                + starts
                - fragment_starts[row_indices],
                "windows": ends - starts,
            }
        )

    def remove_others(self, shard: Shard, first_runs: pa.Table) -> pa.Table:
        """Remove the bytes of every window that is not a first occurrence."""
        data, offsets = arrays.flatten_bytes(shard.texts)
        first_runs = first_runs.sort_by("position")
        starts = first_runs["position"].to_numpy()
        is_first = arrays.ranges_to_mask(
            len(data), starts, starts + first_runs["windows"].to_numpy()
        )
        is_removed, coverage = compute_window_coverage(
            valid_window_mask(offsets, self.length) & ~is_first, self.length, offsets
        )
        output_offsets = offsets - arrays.sizes_to_offsets(
            coverage["n_removed"].to_numpy()
        )
        return pa.table(
            {
                "doc_id": shard.doc_ids,
                "kept": arrays.to_binary_array(data[~is_removed], output_offsets),
                "n_bytes": np.diff(offsets),
                "n_removed": coverage["n_removed"],
                "spans": coverage["spans"],
            }
        )

    def _anchored(self, data: np.ndarray, offsets: np.ndarray) -> _AnchoredRuns:
        anchors = np.full(len(data), -1, np.int32)
        for start in range(0, len(data) - self.length + 1, _CACHE_CHUNK_BYTES):
            chunk_anchors = self._anchors(
                data[start : start + _CACHE_CHUNK_BYTES + self.length - 1]
            )
            anchors[start : start + len(chunk_anchors)] = start + chunk_anchors
        anchors[~valid_window_mask(offsets, self.length)] = -1
        run_offsets = arrays.find_run_offsets(anchors)
        is_valid = anchors[run_offsets[:-1]] >= 0
        position = run_offsets[:-1][is_valid]
        n_windows = np.diff(run_offsets)[is_valid]
        anchor_start = anchors[position].astype(np.int64)
        key = np.zeros(len(position), np.uint64)
        for i in range(self.anchor_bytes):
            key = (key ^ key >> 29 ^ data[anchor_start + i]) * _HASH_MULTIPLIER
        return _AnchoredRuns(position, n_windows, anchor_start - position, key)

    def _anchors(self, data: np.ndarray) -> np.ndarray:
        """Return the start position of each window's anchor, choosing the leftmost on hash ties."""
        hashes = data.astype(np.uint32)
        for step in _steps(self.anchor_bytes):
            hashes = (hashes[:-step] ^ hashes[:-step] >> 15) * (
                _HASH_MULTIPLIER >> 32
            ) + hashes[step:]
        hashes *= _HASH_MULTIPLIER >> 32
        minimizers = hashes.astype(np.uint64) << 32 | np.arange(
            len(hashes), dtype=np.uint64
        )
        for step in _steps(self.length - self.anchor_bytes + 1):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        return minimizers.astype(np.int32)


def _steps(width: int) -> Iterator[int]:
    """Yield the shifts that grow a sliding-window aggregate to ``width`` items by doubling."""
    current_width = 1
    while current_width < width:
        yield min(current_width, width - current_width)
        current_width *= 2


def _deduplicate_fragments(fragments: pa.Table) -> pa.Table:
    """Deduplicate fragments by content, since later copies cannot contain a first occurrence."""
    codes = pc.dictionary_encode(
        fragments["content"].combine_chunks()
    ).indices.to_numpy()
    return fragments.take(arrays.find_run_offsets(np.maximum.accumulate(codes))[:-1])


def _mark_first_occurrences(
    text: np.ndarray, is_window: np.ndarray, length: int, cell: int
) -> np.ndarray:
    """Mark each distinct window's first occurrence. Equal windows must share their cell alignment.

    Only cell-aligned suffixes are sorted, treating each ``cell`` bytes as one symbol. The order of
    the suffixes one byte earlier is derived by a stable sort on that byte, and so on.
    """
    suffixes = suffix_array(text.view(f"S{cell}")) * cell
    text = np.pad(text, (0, length))
    is_window = np.pad(is_window, (0, length))
    suffixes = suffixes[is_window[suffixes[:, None] - np.arange(cell)].any(axis=1)]
    prefixes = sliding_window_view(text, length)[suffixes]
    mismatches = prefixes[1:] != prefixes[:-1]
    lcp_lengths = np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), length)

    is_first = np.zeros(len(text) + 1, bool)
    order = np.arange(len(suffixes))
    prefix_group = np.zeros(len(suffixes), np.int64)
    for shift in range(cell):
        if shift:
            prev_bytes = text[suffixes[order] - shift]
            sort_indices = np.argsort(prev_bytes, stable=True)
            order = order[sort_indices]
            prefix_group = arrays.sizes_to_offsets(
                np.diff(prefix_group[sort_indices] << 8 | prev_bytes[sort_indices]) != 0
            )
        suffix_group = arrays.sizes_to_offsets(lcp_lengths < length - shift)[order]
        starts = suffixes[order] - shift
        group_offsets = arrays.find_run_offsets(prefix_group << 32 | suffix_group)[:-1]
        is_first[
            np.minimum.reduceat(
                np.where(is_window[starts], starts, len(text)), group_offsets
            )
        ] = True
    return is_first[:-1]


def _split_crowded(
    fragments: DataFrame, windows: _WindowProcessor, limit: int
) -> DataFrame:
    """Mitigate skew by re-keying fragments until no key has more than ``limit`` of them.

    A passage that appears in a third of all documents, each time in a different context, would
    overload its block. Fragments with such hot keys are split into shorter runs, keyed by all the
    bytes common to a run's windows. In the last possible round, the key covers the whole window
    and only its first occurrence is kept.
    """
    unskewed_dfs, span = [], windows.anchor_bytes * 2
    while span > 1:
        key_counts = fragments.groupBy("key").count()
        hot_keys = materialize(
            key_counts.filter(F.col("count") > limit), "crowded-anchors"
        )
        if hot_keys.isEmpty():
            break
        span = max(1, span // 4)
        # Apply a membership filter during the scan; a join would shuffle a hot key into one task.
        is_hot_key = might_contain_key(F.col("key"), hot_keys)
        unskewed_dfs.append(fragments.filter(~is_hot_key))
        fragments = materialize(
            _split_fragments(fragments.filter(is_hot_key), windows.length, span), "cut"
        )
    return union_by_name(*unskewed_dfs, fragments)


def _split_fragments(fragments: DataFrame, length: int, span: int) -> DataFrame:
    """Split fragments wherever the anchor's offset in a window crosses a multiple of ``span``."""
    anchor_offset, band = F.col("lead"), F.col("band")
    last_offset = anchor_offset - F.col("windows") + 1
    bands = F.sequence(last_offset - last_offset % span, anchor_offset, F.lit(span))
    new_offset = F.least(anchor_offset, band + span - 1)
    n_windows = new_offset - F.greatest(last_offset, band) + 1
    shared_bytes = F.substr(
        "content", anchor_offset - band + 1, F.lit(length - span + 1)
    )
    location = F.struct(
        "rank",
        "shard",
        (F.col("position") + anchor_offset - new_offset).alias("position"),
    )
    return (
        fragments.withColumn("band", F.explode(bands))
        .groupBy(
            F.xxhash64(shared_bytes).alias("key"),
            new_offset.alias("lead"),
            n_windows.alias("windows"),
            F.substr(
                "content", anchor_offset - new_offset + 1, n_windows + length - 1
            ).alias("content"),
        )
        .agg(F.min(location).alias("place"))
        .select("place.*", "windows", "key", "lead", "content")
    )
