"""Backfill the script-hash and witness output addresses missing from the stored graph."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, split_part, unhex, when

from ledgerloom.functions.addresses import script_hash_address, witness_address
from ledgerloom.operators.joins import skew_join
from ledgerloom.sources.stored_graph import OUTPOINT, OUTPUT_KEY
from ledgerloom.sources.tables import read_table, table_path, write_table
from ledgerloom.storage.folders import check_no_overlap
from ledgerloom.storage.workspace import (
    materialize,
    new_folder,
    run_concurrently,
    scratch_scope,
)

# Script types to backfill, each with its length in bytes and a regex for its script text.
_SCRIPT_TEMPLATES = {
    "p2sh": (23, "OP_HASH160 [0-9a-f]{40} OP_EQUAL"),
    "p2wpkh": (22, "0 [0-9a-f]{40}"),
    "p2wsh": (34, "0 [0-9a-f]{64}"),
    "p2tr": (34, "1 [0-9a-f]{64}"),
}


def with_script_address(outputs: DataFrame) -> DataFrame:
    """Derive a missing `address` from the script where possible, adding the script type as `kind`.

    `kind` is `kept` if the output already had an address, and `none` if it still has none.
    """
    kind = when(col("address").isNotNull(), "kept")
    script_text = col("script_text")
    for name, (length, pattern) in _SCRIPT_TEMPLATES.items():
        kind = kind.when(
            (col("script_length") == length) & script_text.rlike(rf"\A{pattern}\z"),
            name,
        )

    def extract_push_data(*kinds: str) -> Column:
        return when(
            col("kind").isin(*kinds), unhex(split_part(script_text, lit(" "), lit(2)))
        )

    witness_version = (col("kind") == "p2tr").cast("int")
    segwit_address = witness_address(
        witness_version, extract_push_data("p2wpkh", "p2wsh", "p2tr")
    )
    address = coalesce(
        "address", script_hash_address(extract_push_data("p2sh")), segwit_address
    )
    return outputs.withColumn("kind", kind.otherwise("none")).withColumn(
        "address", address
    )


@scratch_scope()
def write_backfilled_graph(
    spark: SparkSession, graph_dir: str, output_dir: str
) -> DataFrame:
    """Write deduplicated copies of a stored graph's outputs and spends with addresses backfilled.

    A spend with no signer gets the backfilled address of the output it references. Nothing else
    changes, so the migration is idempotent. Also writes and returns `gained_addresses`, an audit
    table of the backfilled addresses. Existing copies in `output_dir` are overwritten.
    """
    for name in ("graph_txouts", "graph_spends"):
        check_no_overlap(
            spark, table_path(graph_dir, name), table_path(output_dir, name)
        )
    outputs = read_table(spark, graph_dir, "graph_txouts").distinct()
    outputs = materialize(with_script_address(outputs))
    backfilled = outputs.where(col("kind").isin(*_SCRIPT_TEMPLATES)).select(
        *OUTPUT_KEY, "address", "kind"
    )

    spends = read_table(spark, graph_dir, "graph_spends")
    lookup = backfilled.selectExpr(
        "txid as prev_txid", "bigint(output_index) as prev_index", "address"
    )
    missing_signer = skew_join(
        spends.where("signer_address is null"), lookup, OUTPOINT, "left"
    )
    filled = missing_signer.withColumn("signer_address", col("address")).select(
        spends.columns
    )
    spends = spends.where("signer_address is not null").union(filled).distinct()
    writes = [
        lambda: write_table(backfilled, output_dir, "gained_addresses"),
        lambda: write_table(outputs.drop("kind"), output_dir, "graph_txouts"),
        lambda: write_table(spends, output_dir, "graph_spends"),
    ]
    return run_concurrently(spark, writes)[0]


def backfill_script_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a copy of the stored graph; return each output's address and signed spend count."""
    output_dir = new_folder(spark, "migrated")
    backfilled = write_backfilled_graph(spark, data_dir, output_dir)
    signed_spends = read_table(spark, output_dir, "graph_spends").where(
        "signer_address is not null"
    )
    spend_counts = (
        signed_spends.groupBy(*OUTPOINT, "signer_address")
        .count()
        .toDF(*OUTPUT_KEY, "address", "n")
    )
    return (
        read_table(spark, output_dir, "graph_txouts")
        .withColumn("output_index", col("output_index").cast("bigint"))
        .join(backfilled, [*OUTPUT_KEY, "address"], "left")
        .join(spend_counts, [*OUTPUT_KEY, "address"], "left")
        .selectExpr(
            "txid",
            "int(output_index) as output_index",
            "address",
            "coalesce(kind, nvl2(address, 'kept', 'none')) as kind",
            "coalesce(n, 0) as signed_spends",
        )
    )
