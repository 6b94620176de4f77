"""Column expressions for block header fields, proof of work and Merkle roots.

`bits` is the compact encoding of a target: its byte length (the exponent, in the top byte)
followed by its three most significant bytes (the mantissa).
"""

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    coalesce,
    concat,
    floor,
    get,
    lit,
    log,
    lpad,
    rpad,
    sequence,
    shiftleft,
    shiftright,
    size,
    substring,
    timestamp_seconds,
    transform,
    try_divide,
    when,
)
from pyspark.sql.types import DecimalType

from ledgerloom.functions.binary import (
    double_sha256,
    hex_text,
    little_endian,
    reverse_bytes,
)

HEADER_BYTES = 80
_MAX_TARGET_DIGITS = 2 * 255


def header_fields(header: Column) -> dict[str, Column]:
    """Parse an 80-byte header into its hash and six fields, keyed by column name."""

    def read_uint32(offset: int) -> Column:
        return little_endian(substring(header, offset + 1, 4))

    def to_display_hex(wire_hash: Column) -> Column:
        return hex_text(reverse_bytes(wire_hash))

    return {
        "block_hash": to_display_hex(double_sha256(header)),
        "prev_block_hash": to_display_hex(substring(header, 5, 32)),
        "merkle_root": to_display_hex(substring(header, 37, 32)),
        "block_version": shiftright(shiftleft(read_uint32(0), 32), 32).cast("int"),
        "block_time": timestamp_seconds(read_uint32(68)),
        "bits": read_uint32(72),
        "nonce": read_uint32(76),
    }


def difficulty(bits: Column) -> Column:
    """Return the difficulty relative to the genesis block, or null for a zero target."""
    mantissa_ratio = try_divide(lit(65535.0), bits.bitwiseAND(0xFFFFFF))
    return mantissa_ratio * F.pow(lit(256.0), 29 - shiftright(bits, 24))


def difficulty_to_bits(block_difficulty: Column) -> Column:
    """Invert `difficulty`, using the shortest encoding with the sign bit clear, as nodes do."""
    ratio = when(block_difficulty > 0, 65535.0 / block_difficulty)
    exponent = floor(log(256.0, 2 * ratio) + 1e-12) + 27
    mantissa = F.round(ratio * F.pow(lit(256.0), 29 - exponent)).try_cast("bigint")
    return when(exponent.between(1, 255), shiftleft(exponent, 24) + mantissa)


def meets_target(block_hash: Column, bits: Column) -> Column:
    """Check that the hash is at most the target, comparing hex as both overflow SQL numerics."""
    mantissa_hex = lpad(hex_text(bits.bitwiseAND(0xFFFFFF)), 6, "0")
    target = rpad(mantissa_hex, (2 * shiftright(bits, 24)).cast("int"), "0")
    width = _MAX_TARGET_DIGITS
    return lpad(block_hash, width, "0") <= lpad(target, width, "0")


def block_work(bits: Column | str) -> Column:
    """Compute the exact expected number of hashes to mine a block, `2^256 div (target + 1)`."""
    return arrow_udf(_compute_work, DecimalType(38, 0))(bits)


def merkle_root(wire_hashes: Column, min_height: Column | int = 0) -> Column:
    """Compute the Merkle root of an array of binary hashes, or null if the array is empty.

    A root below `min_height` is hashed with itself up to that height, as within a larger tree.
    """

    def reduce_level(level: Column, height: Column) -> Column:
        def hash_pair(left_index: Column) -> Column:
            right_hash = coalesce(get(level, left_index + 1), get(level, left_index))
            return double_sha256(concat(get(level, left_index), right_hash))

        left_indices = sequence(lit(0), size(level) - 1, lit(2))
        should_reduce = (size(level) > 1) | (height <= min_height)
        return when(should_reduce, transform(left_indices, hash_pair)).otherwise(level)

    # Arrays hold at most 2^31 elements, so 31 levels suffice. Iterations past the root are no-ops.
    heights = sequence(lit(1), lit(31))
    return get(aggregate(heights, wire_hashes.cast("array<binary>"), reduce_level), 0)


def _compute_work(bits: pa.Array) -> pa.Array:
    dict_encoded = bits.dictionary_encode()
    targets = (
        (b & 0xFFFFFF) << 8 * (b >> 24) >> 24
        for b in dict_encoded.dictionary.to_pylist()
    )
    work = pa.array(
        [2**256 // (target + 1) for target in targets], pa.decimal128(38, 0)
    )
    return work.take(dict_encoded.indices)
