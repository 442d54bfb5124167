"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski et al., ICDE 2006).

Each block holds 128 values; the last block is padded with its minimum. All numbers are little-endian.

    minimum       4 bytes   subtracted from every value
    width         1 byte    bit width of the offsets from the minimum at the chosen percentile
    exceptions    1 byte    number of offsets that exceed that width
    high bytes    1 byte    size in bytes of the largest overflow
    bit planes    16 bytes for each of the ``width`` low bits, lowest first, one bit per value
    exception     1 + high bytes each: the value's index in the block, then its bits above ``width``

Encoding is vectorized across blocks: each block is one row of a matrix, and a mask selects the bytes it uses.
"""

from __future__ import annotations

import math

import numpy as np

from oddsloom.llm.batches import lengths_to_offsets

BLOCK_SIZE = 128

_HEADER_DTYPE = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("high_bytes", "u1")]
)
_EXCEPTION_DTYPE = np.dtype([("place", "u1"), ("high", "<u4")])
_PLANE_BYTES = BLOCK_SIZE // 8


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1]


def _prefix_mask(counts: np.ndarray) -> np.ndarray:
    return np.arange(counts.max()) < counts[:, None]


def _used_bytes_mask(headers: np.ndarray) -> np.ndarray:
    exception_byte_mask = (
        np.arange(_EXCEPTION_DTYPE.itemsize) <= headers["high_bytes"][:, None, None]
    )
    return np.hstack(
        [
            np.ones((len(headers), _HEADER_DTYPE.itemsize), bool),
            np.repeat(_prefix_mask(headers["width"]), _PLANE_BYTES, axis=1),
            (
                _prefix_mask(headers["exceptions"])[:, :, None] & exception_byte_mask
            ).reshape(len(headers), -1),
        ]
    )


def encode_blocks(
    values: np.ndarray, percentile: float = 90
) -> tuple[bytes, np.ndarray]:
    """Encode a non-empty array, returning the encoded bytes and the byte offset of each block."""
    pad_length = -len(values) % BLOCK_SIZE
    padding = np.full(pad_length, values[len(values) + pad_length - BLOCK_SIZE :].min())
    blocks = np.concatenate([values, padding]).astype(np.uint32).reshape(-1, BLOCK_SIZE)

    headers = np.zeros(len(blocks), _HEADER_DTYPE)
    headers["minimum"] = blocks.min(axis=1)
    blocks -= headers["minimum"][:, None]
    rank = max(math.ceil(BLOCK_SIZE * percentile / 100) - 1, 0)
    headers["width"] = _bit_length(np.partition(blocks, rank, axis=1)[:, rank])
    high_bits = blocks >> headers["width"][:, None].astype(np.uint32)
    block_idx, value_idx = np.nonzero(high_bits)
    headers["exceptions"] = np.bincount(block_idx, minlength=len(blocks))
    headers["high_bytes"] = (_bit_length(high_bits.max(axis=1)) + 7) // 8

    exception_mask = _prefix_mask(headers["exceptions"])
    exceptions = np.zeros(exception_mask.shape, _EXCEPTION_DTYPE)
    exceptions["place"][exception_mask], exceptions["high"][exception_mask] = (
        value_idx,
        high_bits[block_idx, value_idx],
    )

    max_width = int(headers["width"].max())
    byte_lanes = [
        (blocks >> shift).astype(np.uint8) for shift in range(0, max_width, 8)
    ]
    planes = [
        np.packbits(byte_lanes[bit // 8] & (1 << bit % 8), axis=1, bitorder="little")
        for bit in range(max_width)
    ]
    matrix = np.hstack(
        [headers[:, None].view(np.uint8), *planes, exceptions.view(np.uint8)]
    )
    used_mask = _used_bytes_mask(headers)
    return (
        matrix[used_mask].tobytes(),
        lengths_to_offsets(np.count_nonzero(used_mask, axis=1))[:-1],
    )


def decode_blocks(
    encoded: np.ndarray, block_starts: np.ndarray, start: int, stop: int
) -> np.ndarray:
    """Decode the values in ``[start, stop)``, reading only the blocks that contain them."""
    first_block = start // BLOCK_SIZE
    last_block = (stop - 1) // BLOCK_SIZE
    offsets = np.append(block_starts, len(encoded))[first_block : last_block + 2]
    headers = encoded[offsets[:-1, None] + np.arange(_HEADER_DTYPE.itemsize)].view(
        _HEADER_DTYPE
    )[:, 0]
    used_mask = _used_bytes_mask(headers)
    matrix = np.zeros(used_mask.shape, np.uint8)
    matrix[used_mask] = encoded[offsets[0] : offsets[-1]]

    max_width = int(headers["width"].max())
    _, *planes, exception_bytes = np.hsplit(
        matrix, _HEADER_DTYPE.itemsize + _PLANE_BYTES * np.arange(max_width + 1)
    )
    blocks = np.zeros((len(headers), BLOCK_SIZE), np.uint32)
    for plane in reversed(planes):
        blocks <<= 1
        blocks |= np.unpackbits(plane, axis=1, bitorder="little")

    exception_mask = _prefix_mask(headers["exceptions"])
    block_idx = np.nonzero(exception_mask)[0]
    exceptions = exception_bytes.copy().view(_EXCEPTION_DTYPE)[exception_mask]
    blocks[block_idx, exceptions["place"]] |= (
        exceptions["high"] << headers["width"][block_idx]
    )
    blocks += headers["minimum"][:, None]
    return blocks.ravel()[
        start - first_block * BLOCK_SIZE : stop - first_block * BLOCK_SIZE
    ]
