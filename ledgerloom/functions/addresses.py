"""Derive output addresses and input signers from scripts.

Spark has no RIPEMD-160, Base58 or Bech32 functions, so these are implemented as Arrow UDFs.
Frequently used addresses repeat within a batch, so dictionary encoding avoids recomputing them.
"""

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, lit, substring, when
from pyspark.sql.types import BinaryType, StringType, StructType

from ledgerloom.functions.scripts import ADDRESS_TYPES, operations

# Protocol constants: the Base58 alphabet, the version bytes of key and script addresses, the valid
# public key prefixes by key length, and the maximum redeem script size.
BASE58_ALPHABET = b"123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
KEY_VERSION = b"\x00"
SCRIPT_VERSION = b"\x05"
KEY_PREFIXES = {33: (2, 3), 65: (4, 6, 7)}
MAX_REDEEM_SCRIPT_BYTES = 520

# Witness addresses (BIP 173 and BIP 350): the mainnet prefix, the alphabet, the checksum
# generator, and the checksum XOR masks for version 0 and for later versions.
WITNESS_PREFIX = b"bc"
BECH32_ALPHABET = b"qpzry9x8gf2tvdw0s3jn54khce6mua7l"
BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)
BECH32_MASK, BECH32M_MASK = 1, 0x2BC830A3

_P2PKH_BYTES = 25
_SIGNER_SCHEMA = (
    StructType().add("signed_by", "string").add("signed_by_address", "string")
)


def output_address(script: Column, script_type: Column) -> Column:
    """Return the address of a `p2pk` or `p2pkh` script (identical for the same key), else null."""
    addressable_script = when(script_type.isin(*ADDRESS_TYPES), script)
    return arrow_udf(_addresses, StringType())(addressable_script)


def public_key(script_hex: Column, script_type: Column) -> Column:
    """Return the hex-encoded public key of a `p2pk` script, or null for other script types."""
    key = substring(script_hex, lit(3), F.length(script_hex) - 4)
    return when(script_type == "p2pk", key)


def input_signer(script: Column | str) -> Column:
    """Infer the signer's hash and address from the unlocking script alone; both null if unknown."""
    return arrow_udf(_extract_signers, _SIGNER_SCHEMA)(script)


def hash160(data: Column | str) -> Column:
    """Compute the RIPEMD-160 of the SHA-256 of a non-null binary column."""

    def hash_batch(values: pa.Array) -> pa.Array:
        return pa.array(map(_hash160, values.to_pylist()), pa.binary())

    return arrow_udf(hash_batch, BinaryType())(data)


def script_hash_address(script_hash: Column) -> Column:
    """Encode a 20-byte script hash as a `p2sh` address, preserving nulls."""

    def encode_batch(hashes: pa.Array) -> pa.Array:
        dict_encoded = hashes.dictionary_encode()
        versioned_hashes = [
            SCRIPT_VERSION + value for value in dict_encoded.dictionary.to_pylist()
        ]
        return encode_base58_check(versioned_hashes).take(dict_encoded.indices)

    return arrow_udf(encode_batch, StringType())(script_hash)


def witness_address(version: Column, program: Column) -> Column:
    """Encode a witness version and program as a lowercase `bc1` address; null for null programs."""
    return arrow_udf(_encode_witness_addresses, StringType())(version, program)


def _encode_witness_addresses(versions: pa.Array, programs: pa.Array) -> pa.Array:
    lengths = pc.binary_length(programs)
    addresses = pa.nulls(len(programs), pa.string())
    for length in lengths.drop_null().unique():
        mask = pc.equal(lengths, length).fill_null(False)
        data = np.frombuffer(b"".join(programs.filter(mask).to_pylist()), np.uint8)
        encoded = _encode_bech32(
            versions.filter(mask).to_numpy(), data.reshape(-1, length.as_py())
        )
        addresses = pc.replace_with_mask(addresses, mask, encoded)
    return addresses


def _encode_bech32(versions: np.ndarray, programs: np.ndarray) -> pa.Array:
    """Encode equal-length witness programs as Bech32 or Bech32m, vectorised across the batch."""
    bits = np.unpackbits(programs, axis=1, count=-(-8 * programs.shape[1] // 5) * 5)
    digits = [versions, *(bits.reshape(len(programs), -1, 5) @ [16, 8, 4, 2, 1]).T]
    expanded_prefix = [
        *(c >> 5 for c in WITNESS_PREFIX),
        0,
        *(c & 31 for c in WITNESS_PREFIX),
    ]
    polymod_table = np.bitwise_xor.reduce(
        (np.arange(32)[:, None] >> range(5) & 1) * BECH32_GENERATOR, 1
    )
    checksum = np.ones(len(programs), np.int64)
    for digit in (*expanded_prefix, *digits, *[0] * 6):
        checksum = (checksum & 2**25 - 1) << 5 ^ digit ^ polymod_table[checksum >> 25]
    checksum ^= np.where(versions == 0, BECH32_MASK, BECH32M_MASK)
    digits += [checksum >> shift & 31 for shift in range(25, -1, -5)]
    chars = np.frombuffer(BECH32_ALPHABET, np.uint8)[np.column_stack(digits)]
    addresses = np.char.add(
        WITNESS_PREFIX + b"1", chars.view(f"S{len(digits)}").ravel()
    )
    return pa.array(addresses).cast(pa.string())


def _extract_signers(scripts: pa.Array) -> pa.Array:
    signers = pa.array(
        map(_extract_signer_hash, scripts.to_pylist()), pa.binary()
    ).dictionary_encode()
    unique_signers = signers.dictionary.to_pylist()
    fields = pa.array(
        [signer[1:].hex() for signer in unique_signers], pa.string()
    ), encode_base58_check(unique_signers)
    return pa.StructArray.from_arrays(
        [f.take(signers.indices) for f in fields], _SIGNER_SCHEMA.names
    )


def _addresses(scripts: pa.Array) -> pa.Array:
    dict_encoded = scripts.dictionary_encode()
    versioned_hashes = [
        KEY_VERSION
        + (script[3:23] if len(script) == _P2PKH_BYTES else _hash160(script[1:-1]))
        for script in dict_encoded.dictionary.to_pylist()
    ]
    return encode_base58_check(versioned_hashes).take(dict_encoded.indices)


def _extract_signer_hash(script: bytes) -> bytes | None:
    """Return the versioned hash of a push-only script's trailing key or redeem script, if any."""
    pushes = operations(script)
    if set(map(type, pushes)) != {bytes}:
        return None
    last_push = pushes[-1]
    if (
        len(pushes) == 2
        and last_push
        and last_push[0] in KEY_PREFIXES.get(len(last_push), ())
    ):
        return KEY_VERSION + _hash160(last_push)
    if len(last_push) <= MAX_REDEEM_SCRIPT_BYTES and None not in operations(last_push):
        return SCRIPT_VERSION + _hash160(last_push)
    return None


def _hash160(data: bytes) -> bytes:
    return hashlib.new("ripemd160", hashlib.sha256(data).digest()).digest()


def encode_base58_check(versioned_hashes: list[bytes]) -> pa.Array:
    """Encode 21-byte versioned hashes as Base58Check, using vectorised long division."""
    sha256 = hashlib.sha256
    padded = b"".join(
        b"\0\0\0" + value + sha256(sha256(value).digest()).digest()[:4]
        for value in versioned_hashes
    )
    limbs = np.frombuffer(padded, ">u4").reshape(-1, 7).T.astype(np.uint64, order="C")
    digits = np.empty((35, len(versioned_hashes)), np.uint8)
    for last_pos in range(34, 0, -5):
        remainder = np.zeros(len(versioned_hashes), np.uint64)
        for limb in limbs:
            limb[:], remainder = np.divmod(remainder << 32 | limb, 58**5)
        for pos in range(last_pos, last_pos - 5, -1):
            remainder, digits[pos] = np.divmod(remainder, 58)

    # Keep one leading zero digit for each leading zero byte.
    n_zero_bytes = (np.frombuffer(padded, np.uint8).reshape(-1, 28)[:, 3:] > 0).argmax(
        axis=1
    )
    first_pos = (digits > 0).argmax(axis=0) - n_zero_bytes
    digit_mask = np.arange(35) >= first_pos[:, None]
    chars = np.frombuffer(BASE58_ALPHABET, np.uint8)[digits.T[digit_mask]]
    offsets = np.concatenate([[0], np.cumsum(35 - first_pos)]).astype(np.int32)
    return pa.StringArray.from_buffers(
        len(digit_mask), pa.py_buffer(offsets), pa.py_buffer(chars)
    )
