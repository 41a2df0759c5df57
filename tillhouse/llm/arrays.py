"""Vectorized NumPy and Arrow helpers for processing text batches without per-word Python loops."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text a task processes at a time. Intermediate arrays use tens of times as much memory.
BATCH_BYTES = 4 << 20


class Words(NamedTuple):
    """Dictionary-encoded words: text ``i`` is ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts on runs of ASCII whitespace and dictionary-encode the words."""
        return cls.of_lists(pc.ascii_split_whitespace(texts))

    @classmethod
    def of_lists(cls, word_lists: pa.ListArray) -> "Words":
        """Dictionary-encode pre-split texts, dropping empty strings."""
        words = word_lists.flatten()
        is_non_empty = pc.binary_length(words).to_numpy() > 0
        encoded = words.filter(is_non_empty).dictionary_encode()
        offsets = sizes_to_offsets(is_non_empty)[
            sizes_to_offsets(word_lists.value_lengths().to_numpy())
        ]
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.cumulative_sum(sizes, dtype=np.int64, include_initial=True)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end offsets of the runs of true values in ``mask``."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def ranges_to_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Build a mask that is true within the given ranges, which must be sorted and disjoint."""
    boundaries = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [size]])
    return np.repeat(np.arange(len(boundaries) - 1) % 2 == 1, np.diff(boundaries))


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into slices whose total size, excluding the last item, is below ``limit``."""
    offsets = find_run_offsets(sizes_to_offsets(sizes)[:-1] // limit)
    return (slice(start, end) for start, end in pairwise(offsets.tolist()))


def slice_texts_by_bytes(texts: pa.Array) -> Iterator[slice]:
    """Group texts into slices of about ``BATCH_BYTES``. An oversized text is never split."""
    return slice_by_size(pc.binary_length(texts).to_numpy(), BATCH_BYTES)


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of ``text``, regardless of the session's Arrow batch size."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_texts_by_bytes(batch["text"])
    )


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array with no nulls."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``values`` at ``offsets`` into an Arrow binary array of each segment's raw bytes."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data_buffer = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )


def to_list_array(values: pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Split ``values`` at ``offsets`` into an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
