"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski et al., 2006).

Values are encoded in blocks of 128. Each block stores its minimum and the deltas from that minimum,
bit-packed at a width that fits most of them. The high bits of outliers go in an exception list.
All numbers are little-endian, and every section is padded to a multiple of 8 bytes (one word)::

    header   "PFR1", value count (4 bytes)
    index    word offset of each block (4 bytes each)
    block    minimum (4 bytes), bit width, exception count, high bytes per exception, unused
             128 deltas of that width, least significant bits first
             for each exception, its position in the block (1 byte) and its high bits
"""

import numpy as np

from tillhouse.llm.arrays import sizes_to_offsets, concat_ranges

BLOCK_SIZE = 128

_MAGIC = b"PFR1"
_BLOCK_HEADER_DTYPE = np.dtype(
    [
        ("minimum", "<u4"),
        ("width", "u1"),
        ("exceptions", "u1"),
        ("high_bytes", "u1"),
        ("_", "u1"),
    ]
)


def encode(values: np.ndarray, percentile: float = 90.0) -> bytes:
    """Encode ``values``, choosing each block's bit width to fit ``percentile`` percent of its deltas."""
    blocks = np.pad(
        values.astype(np.uint32), (0, -len(values) % BLOCK_SIZE), "edge"
    ).reshape(-1, BLOCK_SIZE)
    minimum = blocks.min(axis=1)
    blocks -= minimum[:, None]
    rank = max(0, int(np.ceil(BLOCK_SIZE * percentile / 100)) - 1)
    widths = _bit_lengths(np.partition(blocks, rank, axis=1)[:, rank])
    block_indices, positions = np.nonzero(
        blocks > ((1 << widths) - 1).astype(np.uint32)[:, None]
    )
    exception_counts = np.bincount(block_indices, minlength=len(blocks))
    high_bytes = (_bit_lengths(blocks.max(axis=1)) - widths + 7) // 8

    sizes = 1 + 2 * widths + (exception_counts * (1 + high_bytes) + 7) // 8
    offsets = 1 + (len(blocks) + 1) // 2 + sizes_to_offsets(sizes)
    starts = offsets[:-1]
    words = np.zeros(offsets[-1], "<u8")
    byte_view = words.view(np.uint8)
    headers = words.view(_BLOCK_HEADER_DTYPE)
    byte_view[:4] = list(_MAGIC)
    words.view("<u4")[1 : 2 + len(starts)] = np.concatenate([[len(values)], starts])
    for name, field in zip(
        _BLOCK_HEADER_DTYPE.names, (minimum, widths, exception_counts, high_bytes)
    ):
        headers[name][starts] = field
    for width in np.unique(widths[widths > 0]).tolist():
        width_mask = widths == width
        words[starts[width_mask, None] + 1 + np.arange(2 * width)] = _pack(
            blocks[width_mask], width
        )

    exception_offsets = _exception_offsets(starts, widths, exception_counts, high_bytes)
    byte_view[exception_offsets] = positions
    high_bits = blocks[block_indices, positions] >> widths[block_indices]
    for byte in range(high_bytes.max(initial=0)):
        has_byte = high_bytes[block_indices] > byte
        byte_view[exception_offsets[has_byte] + 1 + byte] = (
            high_bits[has_byte] >> 8 * byte & 0xFF
        )
    return words.tobytes()


def decode(encoded: bytes, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Decode the values in ``[start:stop]``, using the index to read only the blocks needed."""
    if encoded[:4] != _MAGIC:
        raise ValueError("these bytes are not patched frame-of-reference blocks")
    words = np.frombuffer(encoded, "<u8")
    byte_view = words.view(np.uint8)
    index = words.view("<u4")
    start, stop, _ = slice(start, stop).indices(int(index[1]))
    first_block = start // BLOCK_SIZE
    starts = index[2 + first_block : 2 + (stop + BLOCK_SIZE - 1) // BLOCK_SIZE].astype(
        np.int64
    )
    headers = words[starts].view(_BLOCK_HEADER_DTYPE)
    widths, exception_counts, high_bytes = (
        headers[name].astype(np.int64) for name in _BLOCK_HEADER_DTYPE.names[1:4]
    )

    blocks = np.zeros((len(starts), BLOCK_SIZE), np.uint32)
    for width in np.unique(widths[widths > 0]).tolist():
        width_mask = widths == width
        blocks[width_mask] = _unpack(
            words[starts[width_mask, None] + 1 + np.arange(2 * width)], width
        )

    exception_offsets = _exception_offsets(starts, widths, exception_counts, high_bytes)
    block_indices = np.repeat(np.arange(len(starts)), exception_counts)
    high_bits = np.zeros(len(exception_offsets), np.int64)
    for byte in range(high_bytes.max(initial=0)):
        has_byte = high_bytes[block_indices] > byte
        high_bits[has_byte] |= (
            byte_view[exception_offsets[has_byte] + 1 + byte].astype(np.int64)
            << 8 * byte
        )
    blocks[block_indices, byte_view[exception_offsets]] |= (
        high_bits << widths[block_indices]
    ).astype(np.uint32)
    blocks += headers["minimum"][:, None]
    return blocks.ravel()[
        start - first_block * BLOCK_SIZE : max(start, stop) - first_block * BLOCK_SIZE
    ]


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1].astype(np.int64)


def _exception_offsets(
    starts: np.ndarray,
    widths: np.ndarray,
    exception_counts: np.ndarray,
    high_bytes: np.ndarray,
) -> np.ndarray:
    """Return the byte offset of each exception in the given blocks."""
    exception_indices = concat_ranges(np.zeros_like(exception_counts), exception_counts)
    list_offsets = 8 * (starts + 1 + 2 * widths)
    return np.repeat(list_offsets, exception_counts) + exception_indices * np.repeat(
        1 + high_bytes, exception_counts
    )


def _bit_positions(width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each value's word index and bit shift, and the indices of values that span two words."""
    word_indices, shifts = np.divmod(np.arange(BLOCK_SIZE) * width, 64)
    return word_indices, shifts.astype(np.uint64), np.flatnonzero(shifts + width > 64)


def _pack(blocks: np.ndarray, width: int) -> np.ndarray:
    word_indices, shifts, spanning = _bit_positions(width)
    low_bits = blocks & np.uint64((1 << width) - 1)
    words = np.bitwise_or.reduceat(
        low_bits << shifts, np.searchsorted(word_indices, np.arange(2 * width)), 1
    )
    words[:, word_indices[spanning] + 1] |= (
        low_bits[:, spanning] >> 64 - shifts[spanning]
    )
    return words


def _unpack(words: np.ndarray, width: int) -> np.ndarray:
    word_indices, shifts, spanning = _bit_positions(width)
    low_bits = words.take(word_indices, axis=1) >> shifts
    low_bits[:, spanning] |= (
        words[:, word_indices[spanning] + 1] << 64 - shifts[spanning]
    )
    return low_bits & np.uint64((1 << width) - 1)
