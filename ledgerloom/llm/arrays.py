"""NumPy helpers for ragged arrays, stored as variable-length runs in one flat array."""

import ctypes
import platform

import numpy as np
import pyarrow as pa

# BYTE_MASKS[n] selects the first n bytes of a little-endian 64-bit word.
BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit values with the bijective SplitMix64 finaliser."""
    mixed = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def generate_odd_multipliers(count: int, seed: int = 0) -> np.ndarray:
    """Generate deterministic pseudo-random odd multipliers."""
    return splitmix64(
        np.arange(1, count + 1, dtype=np.uint64) + np.uint64(seed << 32)
    ) | np.uint64(1)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each run, followed by the end offset of the last run."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_run_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the run index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each run."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in every column."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def run_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each run of integers or booleans. Empty runs sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def count_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    sorted_values = np.sort(values)
    offsets = run_offsets(sorted_values)
    return sorted_values[offsets[:-1]], np.diff(offsets)


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one element per run, without copying the values."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and run offsets of an Arrow binary or string column without nulls."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
    )
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def sliding_uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return little-endian uint64 windows over bytes i to i + 7, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def lookup_hashes(
    keys: np.ndarray, sorted_hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the matching `keys` and their positions in `sorted_hashes`.

    `sorted_hashes` must be in ascending order. A prefilter on the low bits rejects most
    non-matching keys before the binary search.
    """
    low_bits_mask = (1 << min(24, len(sorted_hashes).bit_length() + 6)) - 1
    occupied = np.zeros(low_bits_mask + 1, bool)
    occupied[sorted_hashes.view(np.int64) & low_bits_mask] = True
    candidates = np.flatnonzero(occupied[keys.view(np.int64) & low_bits_mask])
    positions = np.minimum(
        np.searchsorted(sorted_hashes, keys[candidates]), len(sorted_hashes) - 1
    )
    is_match = sorted_hashes[positions] == keys[candidates]
    return candidates[is_match], positions[is_match]


def union_sets(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the sets of each pair in `a` and `b` using union-find.

    Both `parent` and the returned array map each element to the smallest member of its set.
    """
    parent = parent.copy()
    while (needs_merge := parent[a] != parent[b]).any():
        a = parent[a[needs_merge]]
        b = parent[b[needs_merge]]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
    return parent


def release_memory() -> None:
    """Return freed array memory to the OS, since glibc would otherwise retain it."""
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)
