"""Find addresses with similar payee sets, which may indicate common ownership."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, desc, expr, lit, xxhash64

from ledgerloom.graph.payments import get_payers_and_payees
from ledgerloom.operators.joins import skew_join, tiled_join
from ledgerloom.operators.ordered import running_totals
from ledgerloom.sources.stored_graph import TXID, StoredGraph
from ledgerloom.storage.workspace import materialize

MIN_PAYEES = 8


def find_similar_payers(
    payers: DataFrame, payees: DataFrame, min_payees: int = MIN_PAYEES
) -> DataFrame:
    """Return all payer pairs whose payee sets have an exact Jaccard similarity of at least 0.5.

    `payers` and `payees` come from `get_payers_and_payees`. Addresses on the same side of a large
    transaction tend to have identical neighbours, so they are deduplicated first. Among payers in
    the same transactions, only one is joined to its payees. Among payers with the same payees, only
    one is compared. Payees with the same payers are collapsed into one weighted payee. The
    representatives are expanded into address pairs at the end.
    """
    payer_mapping = materialize(_assign_representative_payers(payers, payees))
    unique_payers = materialize(
        skew_join(payers, payer_mapping.where("address = src"), "src", "semi")
    )
    payments = tiled_join(unique_payers, payees, TXID).where("src != dst")
    address_edges = materialize(payments.select("src", "dst").distinct())
    payer_groups = materialize(
        _group_identical_sets(address_edges, "src", "dst").where(
            f"size >= {min_payees}"
        )
    )
    representatives = payer_groups.where("src = leader").select("src", "size")
    representative_edges = materialize(skew_join(address_edges, representatives, "src"))
    payee_groups = _group_identical_sets(representative_edges, "dst", "src").where(
        "dst = leader and size > 1"
    )
    weighted_payees = payee_groups.selectExpr(
        "dst", "size as n_payers", "n_twins as weight"
    )
    weighted_edges = materialize(
        skew_join(representative_edges, weighted_payees, "dst")
    )

    # Look up only the smaller set's payees, so high-degree addresses are cheap to rule out.
    small_side = weighted_edges.selectExpr("src as small", "dst", "weight")
    lookups = tiled_join(
        materialize(_generate_candidate_pairs(weighted_edges)), small_side, ["small"]
    )
    pairs = (
        skew_join(
            lookups, weighted_edges.selectExpr("src as large", "dst"), ["large", "dst"]
        )
        .groupBy("small", "large", "sizes")
        .agg(F.sum("weight").alias("shared"))
        .where("3 * shared >= sizes")
    )
    pairs = pairs.union(representatives.selectExpr("src", "src", "2 * size", "size"))
    group_members = materialize(
        skew_join(payer_mapping, payer_groups, "src").select("leader", "address")
    )
    for side, address_col in (("small", "a"), ("large", "b")):
        pairs = tiled_join(
            materialize(pairs), group_members.toDF(side, address_col), [side]
        )
    return pairs.where("small != large or a < b").selectExpr(
        "least(a, b) as address_a",
        "greatest(a, b) as address_b",
        "shared",
        "shared / (sizes - shared) as similarity",
    )


def similar_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find address pairs with at least eight payees each and Jaccard similarity of at least 0.5."""
    return find_similar_payers(*get_payers_and_payees(StoredGraph(spark, data_dir)))


def _assign_representative_payers(payers: DataFrame, payees: DataFrame) -> DataFrame:
    """Map each payer `address` to the minimum `src` that pays in exactly the same transactions.

    An address is excluded from its own payee set, so one that both pays and receives in the same
    transaction represents only itself.
    """
    self_payments = payers.join(
        payees.selectExpr("txid", "dst as src"), ["txid", "src"], "semi"
    )
    features = payers.selectExpr("src", "struct(txid, '' as own) as trait").union(
        self_payments.selectExpr("src", "struct(txid, src as own)")
    )
    return _group_identical_sets(features, "src", "trait").selectExpr(
        "src as address", "leader as src"
    )


def _group_identical_sets(
    pairs: DataFrame, key_col: str, element_col: str
) -> DataFrame:
    """Group keys with identical element sets, compared by a 128-bit digest.

    Returns each key with its set `size`, group representative (`leader`) and group size (`n_twins`).
    """
    digests = (
        bit_xor(xxhash64(lit(seed), element_col)).alias(f"digest_{seed}")
        for seed in (1, 2)
    )
    signatures = materialize(
        pairs.groupBy(key_col).agg(count("*").alias("size"), *digests)
    )
    signature_cols = signatures.columns[1:]
    groups = signatures.groupBy(signature_cols).agg(
        F.min(key_col).alias("leader"), count("*").alias("n_twins")
    )
    return skew_join(signatures, groups, signature_cols).select(
        key_col, "size", "leader", "n_twins"
    )


def _generate_candidate_pairs(weighted_edges: DataFrame) -> DataFrame:
    """Return `small, large, sizes` for a superset of the similar pairs, using prefix filtering.

    Similar sets overlap by at least a third of their summed sizes. With each set sorted rarest
    payee first, at least that many payees must remain in both, counting from the first shared one.
    This holds only in the first third of the smaller set and the first half of the larger, so
    frequent payees, which sort last, generate no candidates (Xiao et al., "Efficient similarity
    joins for near duplicate detection", 2008). There are no false negatives.
    """
    prefixes = running_totals(
        weighted_edges, ["src"], [desc("n_payers"), "dst"], n_left=col("weight")
    )
    prefixes = materialize(prefixes.where("2 * n_left >= size"))
    small_prefixes = prefixes.where("3 * n_left >= 2 * size").selectExpr(
        "dst", "src as small", "size as small_size", "n_left as small_left"
    )
    large_prefixes = prefixes.selectExpr(
        "dst", "src as large", "size as large_size", "n_left as large_left"
    )
    return (
        tiled_join(small_prefixes, large_prefixes, ["dst"])
        .where("(small_size, small) < (large_size, large)")
        .withColumn("sizes", expr("small_size + large_size"))
        .where("3 * least(small_left, large_left) >= sizes")
        .select("small", "large", "sizes")
        .distinct()
    )
