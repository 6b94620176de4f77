"""Build typed vertex and edge tables from decoded blocks.

No cleaning or deduplication is applied: a block delivered twice produces every row twice.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, to_json, transform

from ledgerloom.functions.binary import hex_text
from ledgerloom.functions.headers import difficulty
from ledgerloom.functions.ids import dashed_id, hashed_edge_id, spent_edge_id
from ledgerloom.functions.times import format_iso
from ledgerloom.functions.transactions import lock_time_text
from ledgerloom.operators.documents import build_graph_documents, nullify_arbitrary_ids
from ledgerloom.operators.enrich import (
    with_address,
    with_script_text,
    with_signer,
    with_totals,
)
from ledgerloom.operators.flatten import (
    input_rows,
    output_rows,
    spend_rows,
    transaction_rows,
)
from ledgerloom.operators.joins import skew_join
from ledgerloom.operators.summary import all_nodes
from ledgerloom.sources.tables import read_table


def block_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the `block` vertices with their header properties."""
    return _blocks(spark, data_dir).select(
        col("block_hash").alias("id"),
        "prev_block_hash",
        "merkle_root",
        "nonce",
        "block_version",
        difficulty(col("bits")).alias("difficulty"),
        format_iso("block_time").alias("time_text"),
    )


def tx_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the `tx` vertices with their totals, flags, coinbase script and containing block."""
    return with_totals(_read_transactions(spark, data_dir)).select(
        col("txid").alias("id"),
        "block_hash",
        dashed_id("block_hash", "tx_index").alias("mined_in_id"),
        "tx_version",
        "has_witness",
        "n_inputs",
        "n_outputs",
        "total_out",
        lock_time_text(col("lock_time")).alias("lock_time_text"),
        "is_coinbase",
        col("coinbase_script_length").alias("script_length"),
        col("coinbase_script").alias("script_hex"),
    )


def txout_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the `txout` vertices with searchable script text and the producing transaction."""
    return with_script_text(_read_outputs(spark, data_dir)).selectExpr(
        "txout_id as id",
        "txid as produced_by",
        "satoshi",
        "script_length",
        "script_text",
    )


def address_vertices(
    spark: SparkSession, data_dir: str, distinct: bool = False
) -> DataFrame:
    """Return one `address` vertex per output with an address, deduplicated by ID if `distinct`."""
    outputs = resolve_output_addresses(spark, data_dir).where("script_type != 'other'")
    vertices = outputs.selectExpr("address as id", "public_key")
    if distinct:
        return vertices.groupBy("id").agg(F.max("public_key").alias("public_key"))
    return vertices


def resolve_output_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each output's script type, plus its address and public key if the script has them."""
    outputs = with_address(_read_outputs(spark, data_dir))
    return outputs.select("txout_id", "script_type", "address", "public_key")


def mined_in_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the `MINED_IN` edges from each transaction to its block."""
    endpoints = _read_transactions(spark, data_dir).withColumnsRenamed(
        {"txid": "src", "block_hash": "dst"}
    )
    return endpoints.select(dashed_id("dst", "tx_index").alias("id"), "src", "dst")


def spent_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the `SPENT` edges from output to spending transaction, with the likely signer."""
    output_id = dashed_id("prev_txid", "prev_index")
    return with_signer(spend_rows(_read_transactions(spark, data_dir))).select(
        spent_edge_id(output_id).alias("id"),
        output_id.alias("src"),
        col("txid").alias("dst"),
        "signed_by",
        "signed_by_address",
        "script_length",
        "script_hex",
    )


def produced_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the `PRODUCED` edges from each transaction to its outputs."""
    return _build_edges("PRODUCED", _read_outputs(spark, data_dir), "txid", "txout_id")


def locked_at_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the `LOCKED_AT` edges from each output to its address, if it has one."""
    outputs = resolve_output_addresses(spark, data_dir).where("script_type != 'other'")
    return _build_edges("LOCKED_AT", outputs, "txout_id", "address")


def previous_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the `PREVIOUS` edges from block to parent, flagging whether the parent is present."""
    blocks = _blocks(spark, data_dir)
    edges = _build_edges("PREVIOUS", blocks, "block_hash", "prev_block_hash")
    known_blocks = blocks.selectExpr(
        "block_hash as dst", "true as parent_known"
    ).distinct()
    flagged_edges = skew_join(edges, known_blocks, "dst", "left").fillna(
        {"parent_known": False}
    )
    return flagged_edges.select("id", "src", "dst", "parent_known")


def explode_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per input, including the sequence number and witness that the graph omits."""
    return input_rows(_read_transactions(spark, data_dir)).select(
        "block_hash",
        "tx_index",
        "txid",
        "input_index",
        "is_coinbase",
        "prev_txid",
        "prev_index",
        "sequence_no",
        hex_text("script").alias("script_hex"),
        transform("witness", hex_text).alias("witness_hex"),
    )


def explode_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per output, with its position in the chain and its raw script."""
    outputs = _read_outputs(spark, data_dir).withColumn(
        "script_hex", hex_text("script")
    )
    return outputs.select(
        "block_hash", "tx_index", "txid", "output_index", "satoshi", "script_hex"
    )


def elements_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every vertex and edge with its JSON document."""
    documents = build_graph_documents(
        _blocks(spark, data_dir), _read_transactions(spark, data_dir)
    )
    return nullify_arbitrary_ids(documents)


def elements_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the document count and output size in bytes, including newlines, for each label."""
    return (
        elements_to_json(spark, data_dir)
        .groupBy("label")
        .agg(
            expr("count(*) as n_elements"),
            expr("sum(octet_length(document) + 1) as n_bytes"),
        )
    )


def summary_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summary node of every block and transaction as JSON."""
    nodes = all_nodes(_blocks(spark, data_dir), _read_transactions(spark, data_dir))
    return nodes.select("label", "id", to_json(struct("*")).alias("document"))


def _blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "parsed_blocks")


def _read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return transaction_rows(_blocks(spark, data_dir))


def _read_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    outputs = output_rows(_read_transactions(spark, data_dir))
    return outputs.withColumn("txout_id", dashed_id("txid", "output_index"))


def _build_edges(label: str, df: DataFrame, src: str, dst: str) -> DataFrame:
    return df.select(hashed_edge_id(label, src, dst), src, dst).toDF("id", "src", "dst")
