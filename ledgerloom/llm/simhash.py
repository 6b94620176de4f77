"""Near-duplicate document clustering with SimHash fingerprints (Charikar, 2002).

Texts are read once and never shuffled. Fingerprints are deduplicated before the search, so a group
of duplicates adds only one row, regardless of its size. `vantage_points` finds every pair within
the search radius.
"""

from collections.abc import Sequence
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from ledgerloom.llm.corpus import Columns, annotate, select_clean_text
from ledgerloom.llm.vantage_points import HammingSearch, find_spanning_links
from ledgerloom.operators.components import connected_components
from ledgerloom.operators.joins import skew_join
from ledgerloom.storage.workspace import materialize

# This seed makes shingle hashes match Spark's `xxhash64`.
HASH_SEED = 42


def fingerprint_documents(
    docs: DataFrame, shingle_words: int = 3, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return each row's `keep` columns and its 64-bit SimHash `fingerprint` as a long.

    A bit is set if more than half of the shingle hashes have it set, counting duplicates; ties give
    0. Words are split on ASCII whitespace, and only ASCII letters are lowercased. A text with fewer
    than `shingle_words` words is a single shingle, and a null or blank text has fingerprint 0.
    """

    def fingerprint_batch(texts: pa.Array) -> Columns:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        packed = b"".join(_compute_simhash(text, shingle_words) for text in encoded)
        return {"fingerprint": np.frombuffer(packed, "<i8")}

    return annotate(docs, fingerprint_batch, "fingerprint long", keep)


def simhash_classes(
    docs: DataFrame, shingle_words: int = 3, search: HammingSearch = HammingSearch()
) -> DataFrame:
    """Cluster near-duplicates and return `doc_id, fingerprint, component_id, kept` for each row.

    Rows are linked if their fingerprints are within Hamming distance `search.radius`.
    `component_id` is the minimum id in the connected component, and rows with that id are kept.

    Texts are not truncated, and those without words share fingerprint 0. Duplicate rows and rows
    that share an id are each clustered by their own text. A row with a null id is linked like any
    other, but is kept only if every id in its cluster is null. Empty input returns no rows, and no
    other columns are read.
    """
    fingerprints = materialize(
        fingerprint_documents(select_clean_text(docs), shingle_words)
    )
    deduplicated = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    )

    components = connected_components(find_spanning_links(deduplicated, search))
    linked = materialize(
        deduplicated.join(components.toDF("fingerprint", "component"), "fingerprint")
    )
    component_min_ids = linked.groupBy("component").agg(F.min("first").alias("least"))
    canonical_ids = skew_join(linked, component_min_ids, "component").select(
        "fingerprint", "least"
    )
    clusters = deduplicated.join(canonical_ids, "fingerprint", "left").select(
        "fingerprint", coalesce("least", "first").alias("component_id")
    )
    return skew_join(fingerprints, clusters, "fingerprint").selectExpr(
        "doc_id", "fingerprint", "component_id", "doc_id <=> component_id as kept"
    )


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).tobytes()
