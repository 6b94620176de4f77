"""Word shingle sets and the fixed-size sketches that approximate them in similarity search."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from ledgerloom.llm import arrays, text
from ledgerloom.llm.corpus import Columns

N_MINWISE = 128
PARITY_BITS = 2048

# `digest` is a hash of the whole set. `minwise` is a MinHash signature with 16 bits for each of 128
# permutations, and `signs` keeps one bit from each of the first 64. `parity` has one bit per hash
# bucket, set if the bucket's shingle count is odd, so the Hamming distance between two parity
# bitmaps is a lower bound on the size of the sets' symmetric difference.
SKETCH_SCHEMA = (
    "n_shingles long, digest binary, minwise binary, signs long, parity binary"
)


def compute_shingle_sets(
    texts: pa.Array, n_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes and the offsets that delimit the sets.

    Only ASCII letters are lowercased. A text with fewer than `n_words` words is a single shingle.
    """
    words = text.words(pc.ascii_lower(texts))
    sizes = np.maximum(words.counts - n_words + 1, words.counts > 0)
    hashes = words.ngrams(n_words)[
        arrays.concat_ranges(words.offsets[1:] - sizes, sizes)
    ]
    offsets = arrays.lengths_to_offsets(sizes)
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        hashes[start:end].sort()
    unique_indices = arrays.run_offsets(hashes, arrays.lengths_to_run_ids(sizes))[:-1]
    return hashes[unique_indices], np.searchsorted(unique_indices, offsets)


def sketch(texts: pa.Array, n_words: int, seed: int) -> Columns:
    """Compute the `SKETCH_SCHEMA` columns for each text."""
    hashes, offsets = compute_shingle_sets(texts, n_words)
    sizes = np.diff(offsets)
    non_empty_rows = np.flatnonzero(sizes)

    odd_hashes = (hashes >> 32).astype(np.uint32) | 1
    starts = offsets[non_empty_rows]
    multipliers = arrays.generate_odd_multipliers(N_MINWISE, seed).astype(np.uint32)
    min_hashes = np.array(
        [np.minimum.reduceat(odd_hashes * factor, starts) for factor in multipliers]
    )
    signatures = np.zeros((len(texts), N_MINWISE), "<u2")
    signatures[non_empty_rows] = min_hashes.T >> 1

    buckets = arrays.lengths_to_run_ids(sizes) * PARITY_BITS + (
        hashes.view(np.int64) & PARITY_BITS - 1
    )
    parity = np.packbits(
        np.bincount(buckets, minlength=len(texts) * PARITY_BITS).astype("u1") & 1
    )
    row_offsets = np.arange(len(texts) + 1)
    return {
        "n_shingles": sizes,
        "digest": [
            xxhash.xxh3_128_digest(shingle_set)
            for shingle_set in np.split(hashes, offsets[1:-1])
        ],
        "minwise": arrays.to_binary(signatures, row_offsets * N_MINWISE),
        "signs": np.packbits(signatures[:, :64] & 1).view(np.int64),
        "parity": arrays.to_binary(parity, row_offsets * (PARITY_BITS // 8)),
    }


def sketches_to_matrix(column: pa.Array | pa.ChunkedArray, dtype: str) -> np.ndarray:
    """Decode a binary sketch column into a matrix with one row per sketch."""
    return arrays.from_binary(column, dtype)[0].reshape(len(column), -1)
