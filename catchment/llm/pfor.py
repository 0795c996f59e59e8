"""Patched frame-of-reference (PFOR) block encoding for unsigned 32-bit integers.

Follows Zukowski et al., "Super-Scalar RAM-CPU Cache Compression" (2006). Each block of 128 values stores:

- a header: the minimum (4 bytes), then the bit width, exception count and bytes per exception (1 byte each);
- the low `width` bits of each value's offset from the minimum, as one 16-byte bit plane per bit;
- the exception positions (1 byte each), followed by the exceptions' remaining high bits.
"""

import numpy as np

from catchment.llm.texts import lengths_to_bounds

BLOCK_SIZE = 128
WIDTH_PERCENTILE = 90

_HEADER_DTYPE = np.dtype(
    [
        ("minimum", "<u4"),
        ("width", "u1"),
        ("exceptions", "u1"),
        ("exception_bytes", "u1"),
    ]
)
_PLANE_BYTES = BLOCK_SIZE // 8


def encode_blocks(
    values: np.ndarray, percentile: int = WIDTH_PERCENTILE
) -> tuple[np.ndarray, np.ndarray]:
    """Return the encoded bytes and each block's byte size. A block's bit width covers `percentile` percent of its values."""
    frames = np.pad(values, (0, -len(values) % BLOCK_SIZE), "edge").reshape(
        -1, BLOCK_SIZE
    )
    sorted_frames = np.sort(frames, axis=1)
    minimum = sorted_frames[:, 0]
    deltas = frames - minimum[:, None]
    width = _bit_length(
        sorted_frames[:, max(0, -(-BLOCK_SIZE * percentile // 100) - 1)] - minimum
    )
    high_bits = deltas >> width[:, None]
    block, position = np.divmod(np.flatnonzero(high_bits != 0), BLOCK_SIZE)
    exception_counts = np.bincount(block, minlength=len(frames))
    exception_bytes = (_bit_length((sorted_frames[:, -1] - minimum) >> width) + 7) // 8
    headers = np.rec.fromarrays(
        [minimum, width, exception_counts, exception_bytes], _HEADER_DTYPE
    )

    planes = np.empty((len(frames), width.max(), _PLANE_BYTES), np.uint8)
    for bit in range(width.max()):
        if bit % 8 == 0:
            byte = (deltas >> bit).astype(np.uint8).ravel()
        planes[:, bit] = np.packbits(byte & (1 << bit % 8)).reshape(-1, _PLANE_BYTES)
    slot = np.arange(len(block)) - lengths_to_bounds(exception_counts)[block]
    positions, patches = (
        np.zeros((len(frames), exception_counts.max()), dtype)
        for dtype in ("u1", "<u4")
    )
    positions[block, slot], patches[block, slot] = position, high_bits[block, position]
    parts = [
        np.frombuffer(part.tobytes(), np.uint8)
        for part in (headers, planes, positions, patches)
    ]
    used_mask = _used_bytes_mask(headers)
    return np.hstack([part.reshape(len(frames), -1) for part in parts])[
        used_mask
    ], used_mask.sum(axis=1)


def decode_blocks(data: np.ndarray, block_offsets: np.ndarray) -> np.ndarray:
    """Decode the contiguous blocks at `block_offsets`, which must span `data`. The result includes the last block's padding."""
    headers = (
        data[block_offsets[:, None] + np.arange(_HEADER_DTYPE.itemsize)]
        .view(_HEADER_DTYPE)
        .ravel()
    )
    used_mask = _used_bytes_mask(headers)
    max_width = int(headers["width"].max())
    max_exceptions = int(headers["exceptions"].max())
    padded_blocks = np.zeros(used_mask.shape, np.uint8)
    padded_blocks[used_mask] = data
    _, planes, positions, patches = np.hsplit(
        padded_blocks,
        np.cumsum([_HEADER_DTYPE.itemsize, max_width * _PLANE_BYTES, max_exceptions]),
    )
    deltas = np.zeros((len(headers), BLOCK_SIZE), np.uint32)
    for low_bit in range(0, max_width, 8):
        byte = np.zeros(deltas.size, np.uint8)
        for bit in reversed(range(low_bit, min(low_bit + 8, max_width))):
            byte += byte + np.unpackbits(
                planes[:, bit * _PLANE_BYTES : (bit + 1) * _PLANE_BYTES].ravel()
            )
        deltas |= byte.reshape(-1, BLOCK_SIZE).astype(np.uint32) << low_bit
    block, slot = np.nonzero(np.arange(max_exceptions) < headers["exceptions"][:, None])
    deltas[block, positions[block, slot]] |= (
        patches.copy().view("<u4")[block, slot] << headers["width"][block]
    )
    return (deltas + headers["minimum"][:, None]).ravel()


def _used_bytes_mask(headers: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes each block stores, with rows padded to the maximum bit width and exception count."""
    plane_mask = np.arange(headers["width"].max()) < headers["width"][:, None]
    position_mask = (
        np.arange(headers["exceptions"].max()) < headers["exceptions"][:, None]
    )
    patch_byte_mask = np.arange(4) < headers["exception_bytes"][:, None]
    patch_mask = position_mask.repeat(4, axis=1) & np.tile(
        patch_byte_mask, position_mask.shape[1]
    )
    header_mask = np.ones((len(headers), _HEADER_DTYPE.itemsize), bool)
    return np.hstack(
        [
            header_mask,
            plane_mask.repeat(_PLANE_BYTES, axis=1),
            position_mask,
            patch_mask,
        ]
    )


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values)[1].astype(np.uint32)
