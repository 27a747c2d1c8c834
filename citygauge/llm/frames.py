"""Patched frame-of-reference (PFOR) codec for uint32 values (Zukowski et al., ICDE 2006).

A block stores 128 values as deltas from its minimum. All numbers are little-endian::

    u32  minimum
    u8   width: the number of bits packed per delta
    u8   number of exceptions (deltas that need more bits)
    u8   bytes per exception
    16 * width bytes   the low bits of all 128 deltas
    u8 each            the positions of the exceptions
    the high bits of each exception

Blocks of equal width are processed together, so each width takes only a few vectorized operations.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from citygauge.llm.batches import sizes_to_offsets, concat_ranges

BLOCK_SIZE = 128

_HEADER_DTYPE = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("n_exceptions", "u1"), ("bytes", "u1")]
)


def encode_blocks(
    values: np.ndarray, percentile: float
) -> tuple[np.ndarray, np.ndarray]:
    """Encode `values` and return the encoded bytes and the byte size of each block.

    The last block is padded with the last value. Each block uses the smallest bit width that fits
    `percentile` percent of its deltas.
    """
    blocks = np.pad(values, (0, -len(values) % BLOCK_SIZE), "edge").reshape(
        -1, BLOCK_SIZE
    )
    sorted_blocks = np.sort(blocks, axis=1)
    minimum = sorted_blocks[:, 0]
    deltas = blocks - minimum[:, None]
    width = np.frexp(
        sorted_blocks[:, int(np.ceil(BLOCK_SIZE * percentile / 100)) - 1] - minimum
    )[1]
    high_bytes = (np.frexp(sorted_blocks[:, -1] - minimum)[1] - width + 7) // 8
    low_mask = ((1 << width.astype(np.int64)) - 1).astype(np.uint32)[:, None]
    block_idx, positions = np.divmod(np.flatnonzero(deltas > low_mask), BLOCK_SIZE)
    n_exceptions = np.bincount(block_idx, minlength=len(blocks))

    headers = np.rec.fromarrays(
        [minimum, width, n_exceptions, high_bytes], _HEADER_DTYPE
    )
    sizes = (
        _HEADER_DTYPE.itemsize
        + BLOCK_SIZE // 8 * width
        + n_exceptions * (1 + high_bytes)
    )
    starts = sizes_to_offsets(sizes)[:-1]
    data = np.zeros(sizes.sum(), np.uint8)
    _sliding_windows(data, _HEADER_DTYPE.itemsize)[starts] = headers.view(
        np.uint8
    ).reshape(len(blocks), -1)
    for bits in set(width.tolist()) - {0}:
        has_width = width == bits
        packed = _pack_bits(deltas[has_width] & low_mask[has_width], bits)
        _sliding_windows(data, BLOCK_SIZE // 8 * bits)[
            starts[has_width] + _HEADER_DTYPE.itemsize
        ] = packed

    position_offsets, high_offsets, n_bytes = _compute_exception_layout(headers, starts)
    data[position_offsets] = positions
    high_bits = deltas[block_idx, positions] >> width[block_idx]
    for byte in range(n_bytes.max(initial=0)):
        data[high_offsets[n_bytes > byte] + byte] = (
            high_bits[n_bytes > byte] >> 8 * byte
        ) & 0xFF
    return data, sizes


def decode_blocks(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Decode the blocks that begin at the byte offsets `starts` in `data`."""
    headers = (
        _sliding_windows(data, _HEADER_DTYPE.itemsize)[starts]
        .view(_HEADER_DTYPE)
        .ravel()
    )
    width = headers["width"]
    deltas = np.zeros((len(starts), BLOCK_SIZE), np.uint32)
    for bits in set(width.tolist()) - {0}:
        packed = _sliding_windows(data, BLOCK_SIZE // 8 * bits)[
            starts[width == bits] + _HEADER_DTYPE.itemsize
        ]
        deltas[width == bits] = _unpack_bits(packed, bits)

    position_offsets, high_offsets, n_bytes = _compute_exception_layout(headers, starts)
    high_bits = np.zeros(len(high_offsets), np.uint32)
    for byte in range(n_bytes.max(initial=0)):
        high_bits[n_bytes > byte] |= (
            data[high_offsets[n_bytes > byte] + byte].astype(np.uint32) << 8 * byte
        )
    block_idx = np.repeat(np.arange(len(starts)), headers["n_exceptions"])
    deltas[block_idx, data[position_offsets]] |= high_bits << width[block_idx]
    return (deltas + headers["minimum"][:, None]).ravel()


def _sliding_windows(data: np.ndarray, size: int) -> np.ndarray:
    """Return a view whose row i is ``data[i : i + size]``."""
    return sliding_window_view(data, size, writeable=data.flags.writeable)


def _compute_exception_layout(
    headers: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each exception's position offset, high-bits offset and high-bits size, in bytes."""
    counts = headers["n_exceptions"].astype(np.int64)
    section_starts = (
        starts
        + _HEADER_DTYPE.itemsize
        + BLOCK_SIZE // 8 * headers["width"].astype(np.int64)
    )
    exception_idx = concat_ranges(0, counts)
    n_bytes = np.repeat(headers["bytes"], counts)
    position_starts = np.repeat(section_starts, counts)
    high_starts = np.repeat(section_starts + counts, counts)
    return (
        position_starts + exception_idx,
        high_starts + exception_idx * n_bytes,
        n_bytes,
    )


def _pack_bits(blocks: np.ndarray, bits: int) -> np.ndarray:
    """Pack every 64 values into `bits` 64-bit words, with the first value in the lowest bits."""
    lanes = blocks.reshape(-1, 64).T.astype("<u8", order="C")
    words = np.zeros((bits, lanes.shape[1]), "<u8")
    for i, lane in enumerate(lanes):
        word, shift = divmod(i * bits, 64)
        words[word] |= lane << shift
        if shift + bits > 64:
            words[word + 1] |= lane >> (64 - shift)
    return np.ascontiguousarray(words.T).view(np.uint8).reshape(len(blocks), -1)


def _unpack_bits(packed: np.ndarray, bits: int) -> np.ndarray:
    words = np.ascontiguousarray(packed.view("<u8").reshape(-1, bits).T)
    lanes = np.empty((64, words.shape[1]), np.uint32)
    for i in range(64):
        word, shift = divmod(i * bits, 64)
        lane = words[word] >> shift
        if shift + bits > 64:
            lane |= words[word + 1] << (64 - shift)
        lanes[i] = lane & ((1 << bits) - 1)
    return lanes.T.reshape(len(packed), BLOCK_SIZE)
