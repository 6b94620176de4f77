"""Column expressions for byte manipulation, hex encoding and hashing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import conv, decode, encode, lower, reverse, sha2, unhex

# Maps bytes one-to-one to characters, which lets string functions operate on binary data.
ONE_BYTE_CHARSET = "ISO-8859-1"


def hex_text(value: Column | str) -> Column:
    """Encode bytes as a lowercase hex string."""
    return lower(F.hex(value))


def with_hex_text(df: DataFrame, *columns: str) -> DataFrame:
    """Convert the given binary columns to lowercase hex strings."""
    return df.withColumns({name: hex_text(name) for name in columns})


def reverse_bytes(value: Column) -> Column:
    """Reverse the byte order, e.g. to convert a hash between wire order and display order."""
    return encode(reverse(decode(value, ONE_BYTE_CHARSET)), ONE_BYTE_CHARSET)


def double_sha256(value: Column) -> Column:
    """Apply SHA-256 twice and return the binary digest."""
    return unhex(sha2(unhex(sha2(value, 256)), 256))


def little_endian(value: Column) -> Column:
    """Decode up to seven bytes as an unsigned little-endian integer."""
    return conv(F.hex(reverse_bytes(value)), 16, 10).cast("bigint")
