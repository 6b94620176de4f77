"""Vectorised patched frame-of-reference (PFOR) encoding of ids (Zukowski et al., 2006).

Each block stores 256 ids as offsets from the block minimum, in three byte-aligned sections:

1. the low `width` bits of every id, as `width` bit planes of 32 bytes;
2. the positions of the exceptions (ids that need more bits), one byte each;
3. the remaining `high_width` bits of the exceptions, also as bit planes.

Planes and bits are ordered from least to most significant. The index has one `INDEX_ENTRY` per
block, so each block can be decoded independently.
"""

import math

import numpy as np

IDS_PER_BLOCK = 256

INDEX_ENTRY = np.dtype(
    [
        ("start", "<u4"),
        ("minimum", "<u4"),
        ("width", "u1"),
        ("n_exceptions", "u1"),
        ("high_width", "u1"),
    ]
)


def encode(ids: np.ndarray, percentile: float) -> tuple[np.ndarray, np.ndarray]:
    """Encode a non-empty id array as `(index, data)`, padding the final block with the last id.

    Each block uses the smallest bit width that fits `percentile` percent of its ids.
    """
    blocks = np.pad(ids, (0, -len(ids) % IDS_PER_BLOCK), "edge").reshape(
        -1, IDS_PER_BLOCK
    )
    sorted_blocks = np.sort(blocks, axis=1)
    rank = max(1, math.ceil(IDS_PER_BLOCK * percentile / 100)) - 1
    minimum = sorted_blocks[:, 0]
    width = _bit_length(sorted_blocks[:, rank] - minimum)
    values = blocks - minimum[:, None]
    high_bits = values >> width[:, None]
    block, position = np.divmod(np.flatnonzero(high_bits != 0), IDS_PER_BLOCK)

    index = np.zeros(len(blocks), INDEX_ENTRY)
    index["minimum"], index["width"] = minimum, width
    index["n_exceptions"] = np.bincount(block, minlength=len(blocks))
    index["high_width"] = _bit_length(sorted_blocks[:, -1] - minimum) - width

    _, exception_mask, _ = masks = _used_byte_masks(index)
    positions = np.zeros(exception_mask.shape, "u1")
    patches = np.zeros(exception_mask.shape, "u4")
    positions[exception_mask], patches[exception_mask] = (
        position,
        high_bits[block, position],
    )
    padded = [
        _to_bit_planes(values, width.max()),
        positions,
        _to_bit_planes(patches, index["high_width"].max()),
    ]
    byte_mask = np.hstack(masks)
    index["start"][1:] = np.cumsum(np.count_nonzero(byte_mask, axis=1))[:-1]
    return index, np.hstack(padded)[byte_mask]


def decode(index: np.ndarray, data: np.ndarray, start: int, end: int) -> np.ndarray:
    """Decode the ids at positions `[start, end)`, reading only the blocks that contain them."""
    if start == end:
        return np.empty(0, "<u4")
    index = index[start // IDS_PER_BLOCK : -(-end // IDS_PER_BLOCK)]
    low_mask, exception_mask, _ = masks = _used_byte_masks(index)
    byte_mask = np.hstack(masks)
    padded = np.zeros(byte_mask.shape, "u1")
    padded[byte_mask] = data[index["start"][0] :][: np.count_nonzero(byte_mask)]
    low_planes, positions, high_planes = np.hsplit(
        padded, np.cumsum([low_mask.shape[1], exception_mask.shape[1]])
    )

    values = _from_bit_planes(low_planes, IDS_PER_BLOCK)
    patches = (
        _from_bit_planes(high_planes, exception_mask.shape[1])
        << index["width"][:, None]
    )
    values[np.nonzero(exception_mask)[0], positions[exception_mask]] |= patches[
        exception_mask
    ]
    values += index["minimum"][:, None]
    return values.ravel()[start % IDS_PER_BLOCK :][: end - start]


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1].astype(np.uint32)


def _used_byte_masks(index: np.ndarray) -> list[np.ndarray]:
    """Return a mask per section of the bytes each block stores, padded to a common size."""
    width, n_exceptions, high_width = (
        index[name].astype(np.int16)[:, None]
        for name in ("width", "n_exceptions", "high_width")
    )
    plane_bytes = int(n_exceptions.max()) // 8 + 1
    plane, byte = np.divmod(np.arange(int(high_width.max()) * plane_bytes), plane_bytes)
    return [
        np.repeat(np.arange(width.max()) < width, IDS_PER_BLOCK // 8, axis=1),
        np.arange(8 * plane_bytes) < n_exceptions,
        (plane < high_width) & (8 * byte < n_exceptions),
    ]


def _to_bit_planes(values: np.ndarray, width: int) -> np.ndarray:
    planes = np.empty((len(values), width, values.shape[1] // 8), "u1")
    for start_bit in range(0, width, 8):
        byte = (values >> start_bit).astype("u1").ravel()
        for bit in range(start_bit, min(start_bit + 8, width)):
            packed = np.packbits(byte & (1 << bit - start_bit), bitorder="little")
            planes[:, bit] = packed.reshape(len(values), -1)
    return planes.reshape(len(values), -1)


def _from_bit_planes(packed: np.ndarray, n_values: int) -> np.ndarray:
    planes = packed.reshape(len(packed), -1, n_values // 8)
    values = np.zeros((len(packed), n_values), "<u4")
    for start_bit in range(0, planes.shape[1], 8):
        byte = np.zeros(values.size, "u1")
        for bit in range(start_bit, min(start_bit + 8, planes.shape[1])):
            byte |= (
                np.unpackbits(planes[:, bit].ravel(), bitorder="little")
                << bit - start_bit
            )
        values |= byte.reshape(values.shape).astype("<u4") << start_bit
    return values
