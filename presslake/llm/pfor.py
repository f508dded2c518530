"""Patched frame-of-reference (PFOR) encoding for unsigned 32-bit integers (Zukowski et al., 2006).

Each block holds 128 values and can be decoded independently. Its little-endian layout is:

- the base: the minimum value, which is subtracted from each value to give its delta (4 bytes);
- the bit width, the exception count, and the size in bytes of one exception (1 byte each);
- the low ``width`` bits of each delta, least significant bit first (16 bytes per bit of width);
- for each exception (a wider delta): its position in the block (1 byte), then its high bits.

A partial final block is padded by repeating its last value.
"""

from __future__ import annotations

import math

import numpy as np

BLOCK_VALUES = 128
PERCENTILE = 90

_HEADER = np.dtype(
    [("base", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("entry_bytes", "u1")]
)
_BYTES_PER_BIT = BLOCK_VALUES // 8


def encode(
    values: np.ndarray, percentile: float = PERCENTILE
) -> tuple[bytes, np.ndarray]:
    """Encode a non-empty array, returning the encoded blocks and the byte offset of each.

    Each block uses the smallest bit width that fits ``percentile`` percent of its deltas.
    """
    padded = np.pad(values.astype("<u4"), (0, -len(values) % BLOCK_VALUES), mode="edge")
    blocks = padded.reshape(-1, BLOCK_VALUES)
    sorted_blocks = np.sort(blocks, axis=1)
    base, cutoff, max_value = sorted_blocks[
        :, [0, math.ceil(BLOCK_VALUES * percentile / 100) - 1, -1]
    ].T
    deltas = blocks - base[:, None]
    widths = _bit_length(cutoff - base)
    high_bits = deltas >> widths.astype(np.uint32)[:, None]
    block_idx, positions = np.divmod(np.flatnonzero(high_bits != 0), BLOCK_VALUES)

    headers = np.zeros(len(blocks), _HEADER)
    headers["base"], headers["width"] = base, widths
    headers["exceptions"] = exception_counts = np.bincount(
        block_idx, minlength=len(blocks)
    )
    headers["entry_bytes"] = entry_bytes = (
        1 + (_bit_length(max_value - base) - widths + 7) // 8
    )
    sizes = _HEADER.itemsize + _BYTES_PER_BIT * widths + exception_counts * entry_bytes
    offsets = np.cumsum(sizes) - sizes

    data = np.zeros(sizes.sum(), np.uint8)
    data[_span_indices(offsets, _HEADER.itemsize)] = headers.view(np.uint8)
    for width in np.unique(widths):
        has_width = widths == width
        bits = np.unpackbits(
            deltas[has_width].view(np.uint8), bitorder="little"
        ).reshape(-1, 32)
        packed = np.packbits(bits[:, :width].ravel(), bitorder="little")
        data[
            _span_indices(offsets[has_width] + _HEADER.itemsize, _BYTES_PER_BIT * width)
        ] = packed
    entries = (
        (high_bits[block_idx, positions].astype("<i8") << 8 | positions)
        .view(np.uint8)
        .reshape(-1, 8)
    )
    _, byte_mask, byte_idx = _exception_layout(headers, offsets)
    data[byte_idx] = entries[byte_mask]
    return data.tobytes(), offsets


def decode(blocks: bytes, offsets: np.ndarray) -> np.ndarray:
    """Decode the blocks at the given byte ``offsets``, which may select any subset of the blocks."""
    data = np.frombuffer(blocks, np.uint8)
    headers = data[_span_indices(offsets, _HEADER.itemsize)].view(_HEADER)
    deltas = np.zeros((len(offsets), BLOCK_VALUES), "<u4")
    for width in set(headers["width"].tolist()) - {0}:
        has_width = headers["width"] == width
        packed = data[
            _span_indices(offsets[has_width] + _HEADER.itemsize, _BYTES_PER_BIT * width)
        ]
        bits = np.zeros((has_width.sum() * BLOCK_VALUES, 32), np.uint8)
        bits[:, :width] = np.unpackbits(packed, bitorder="little").reshape(-1, width)
        words = np.packbits(bits.ravel(), bitorder="little").view("<u4")
        deltas[has_width] = words.reshape(-1, BLOCK_VALUES)
    block_idx, byte_mask, byte_idx = _exception_layout(headers, offsets)
    entries = np.zeros((len(block_idx), 8), np.uint8)
    entries[byte_mask] = data[byte_idx]
    high_bits = entries.view("<u8").ravel() >> 8 << headers["width"][block_idx]
    deltas[block_idx, entries[:, 0]] |= high_bits.astype(np.uint32)
    return (deltas + headers["base"][:, None]).ravel()


def _exception_layout(
    headers: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each exception's block index, a mask of its used bytes (of 8), and their buffer indices."""
    counts = headers["exceptions"].astype(np.int64)
    entry_bytes = headers["entry_bytes"]
    block_idx = np.repeat(np.arange(len(headers)), counts)
    sizes = counts * entry_bytes
    exception_offsets = (
        offsets + _HEADER.itemsize + _BYTES_PER_BIT * headers["width"].astype(np.int64)
    )
    byte_idx = np.repeat(
        exception_offsets - (np.cumsum(sizes) - sizes), sizes
    ) + np.arange(sizes.sum())
    return block_idx, np.arange(8) < entry_bytes[block_idx, None], byte_idx


def _span_indices(offsets: np.ndarray, length: int) -> np.ndarray:
    return (offsets[:, None] + np.arange(length)).ravel()


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1].astype(np.int64)
