"""Deterministic graph element IDs, derived from the row itself so that edges need no lookup."""

from pyspark.sql import Column
from pyspark.sql.functions import base64, concat, concat_ws, lit, md5, substring, unhex


def dashed_id(*parts: Column | str) -> Column:
    """Build a dash-separated composite ID, such as `txid-position` for an output."""
    return concat_ws("-", *parts)


def spent_edge_id(output_id: Column | str) -> Column:
    """Return the ID of the edge that spends an output. Double spends share the same ID."""
    return concat(lit("SPENT : "), output_id)


def hashed_edge_id(label: str, src: Column | str, dst: Column | str) -> Column:
    """Hash an edge to a deterministic 22-character Base64 ID, so task retries write the same ID."""
    digest = unhex(md5(concat_ws(":", lit(label), src, dst)))
    return substring(base64(digest), 1, 22)
