"""Verify that each block was written completely, using only the graph files.

Files are stored at `<folder>/<shard>.txt`, and each shard is audited independently. Duplicate
elements count once, and if duplicates differ, a check passes when any of them satisfies it.

- An output is *complete* if it has its `txout` vertex, its `PRODUCED` edge and, if its script has
  an address, a `LOCKED_AT` edge to an `address` vertex.
- A transaction is complete if its vertex has an output count, all those outputs are complete, and,
  unless it is a coinbase, the number of distinct `SPENT` edge sources equals its input count.
- A block has all its transactions if those that are `MINED_IN` it hash to its Merkle root.
"""

import re
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    every,
    expr,
    lit,
    regexp_extract,
    size,
    some,
    struct,
    unhex,
    when,
)

from ledgerloom.functions.binary import hex_text, reverse_bytes
from ledgerloom.functions.headers import merkle_root
from ledgerloom.operators.joins import skew_join
from ledgerloom.operators.ordered import running_totals
from ledgerloom.sources.archive import RestoredFolder, restore_json_lines
from ledgerloom.sources.graph_lines import typed_properties, filter_valid_elements
from ledgerloom.sources.tables import read_table, write_table
from ledgerloom.sources.text_lines import scan_lines
from ledgerloom.storage.folders import check_no_overlap
from ledgerloom.storage.workspace import (
    materialize,
    new_folder,
    run_concurrently,
    scratch_scope,
)

# Path prefix of the label folders in an archived bucket.
GRAPH_PREFIX = "epgm/"

# Height of the Merkle subtree hashed by one task, regardless of the block's transaction count.
SUBTREE_LEVELS = 12

_TX_KEY = ["shard", "txid"]
_BLOCK_KEY = ["shard", "block_hash"]

# Patterns for the text of scripts that have an address, keyed by script length in bytes.
_ADDRESS_SCRIPT_PATTERNS = {
    25: "OP_DUP OP_HASH160 [0-9a-f]{40} OP_EQUALVERIFY OP_CHECKSIG",
    35: "0[23][0-9a-f]{64} OP_CHECKSIG",
    67: "0[467][0-9a-f]{128} OP_CHECKSIG",
}
_OUTPUT_ID_PATTERN = r"(?s)\A(.*)-(0|[1-9]\d{0,17})\z"

# Maps each element a transaction can be missing to the SQL condition that detects its absence.
_MISSING_ELEMENT_CONDITIONS = {
    "output_count": "n_outputs is null",
    "txout_vertex": "n_vertices < n_outputs",
    "produced_edge": "n_produced < n_outputs",
    "locked_at_edge": "n_unlocked > 0",
    "address_vertex": "n_unowned > 0",
    "spent_edges": "is_coinbase is not true and not n_inputs <=> coalesce(n_spent, 0)",
}


@scratch_scope()
def run_graph_audit(
    spark: SparkSession,
    graph_dir: str,
    report_dir: str,
    manifest_dir: str,
    prefix: str = "",
    archive: RestoredFolder | None = None,
) -> DataFrame:
    """Audit the `<prefix><folder>/<shard>.txt` files in `graph_dir` without modifying them.

    Writes two tables to `report_dir`: `incomplete_transactions`, with missing elements in `lacks`,
    and `blocks`, which is returned. Shards to rebuild are listed in `manifest_dir` for use by
    `run_manifest_build`. Files restored from an `archive` are identified by their archived names.
    """
    for output_dir in (report_dir, manifest_dir):
        check_no_overlap(spark, graph_dir, output_dir)
    lines = scan_lines(spark, graph_dir)
    elements = materialize(
        parse_shard_elements(archive.named(lines) if archive else lines, prefix)
    )
    write_report = partial(write_table, incomplete_transactions(elements), report_dir)
    incomplete_txs, roots = run_concurrently(
        spark,
        [
            lambda: write_report("incomplete_transactions"),
            lambda: compute_block_merkle_roots(elements),
        ],
    )

    blocks = materialize(_audit_blocks(elements, incomplete_txs, roots))
    failed_shards = (
        blocks.where("n_incomplete > 0 or not merkle_ok").select("shard").distinct()
    )
    entries = failed_shards.selectExpr(
        "shard as file_path", "bigint(null) as file_size"
    )
    shards_to_rebuild = write_table(entries, manifest_dir, "manifest").selectExpr(
        "file_path shard", "true redo"
    )
    return write_table(
        skew_join(blocks, shards_to_rebuild, "shard", "left").fillna(False),
        report_dir,
        "blocks",
    )


def audit_graph_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the archived graph files, reporting block completeness and which shards to rebuild."""
    restored = restore_json_lines(read_table(spark, data_dir, "graph_lines"))
    report_dir = new_folder(spark, "audit")
    manifest_dir = new_folder(spark, "redo")
    return run_graph_audit(
        spark, restored.path, report_dir, manifest_dir, GRAPH_PREFIX, restored
    )


def parse_shard_elements(lines: DataFrame, prefix: str = "") -> DataFrame:
    """Parse the `shard`, envelope and audited properties of valid lines with a matching path."""
    path_pattern = rf"(?s)\A{re.escape(prefix)}[^/]+/(.+)\.txt\z"
    shard_lines = lines.select(
        regexp_extract("file_path", path_pattern, 1).alias("shard"), "line_text"
    )
    label, tx = col("label"), typed_properties("tx")
    counts = struct(
        *(tx[name].alias(name) for name in ("n_inputs", "n_outputs", "is_coinbase"))
    )
    return filter_valid_elements(shard_lines.where("shard != ''")).select(
        "shard",
        "label",
        "id",
        "src",
        "dst",
        when(label == "tx", counts).alias("counts"),
        when(label == "txout", _has_address(**typed_properties("txout"))).alias(
            "has_address"
        ),
        when(label == "block", typed_properties("block")["merkle_root"]).alias("root"),
    )


def incomplete_transactions(elements: DataFrame) -> DataFrame:
    """Return `shard, txid, lacks` for each transaction referenced by a shard but incomplete in it."""
    tx_vertices = (
        elements.where("label = 'tx'")
        .selectExpr("shard", "id as txid", "counts.*")
        .distinct()
    )

    def count_outputs(condition: str, name: str) -> Column:
        return count_if(expr(f"position < n_outputs and {condition}")).alias(name)

    output_counts = skew_join(
        tx_vertices, _summarize_outputs(elements), _TX_KEY, "left"
    ).groupBy(*tx_vertices.columns)
    output_counts = output_counts.agg(
        count_outputs("has_address is not null", "n_vertices"),
        count_outputs("is_produced", "n_produced"),
        count_outputs("has_address and is_owned is null", "n_unlocked"),
        count_outputs("has_address and not is_owned", "n_unowned"),
    )
    spends = elements.where("label = 'SPENT'").groupBy(
        "shard", col("dst").alias("txid")
    )
    checks = ", ".join(
        f"if({condition}, '{name}', null)"
        for name, condition in _MISSING_ELEMENT_CONDITIONS.items()
    )
    results = output_counts.join(
        spends.agg(count_distinct("src").alias("n_spent")), _TX_KEY, "left"
    )
    results = results.selectExpr(
        *_TX_KEY, f"array_compact(array({checks})) as lacks", "0 as is_bare"
    )

    mined_txs = elements.where("label = 'MINED_IN'").selectExpr(
        "shard", "src", "array('tx_vertex')", "1"
    )
    fewest_missing = F.min(struct("is_bare", size("lacks"), "lacks"))["lacks"].alias(
        "lacks"
    )
    return (
        results.union(mined_txs)
        .groupBy(*_TX_KEY)
        .agg(fewest_missing)
        .where("size(lacks) > 0")
    )


def compute_block_merkle_roots(elements: DataFrame) -> DataFrame:
    """Return `shard, block_hash, root` for blocks whose transaction IDs and positions all parse."""
    txid = when(col("src").rlike(r"\A[0-9a-fA-F]{64}\z"), reverse_bytes(unhex("src")))
    position = regexp_extract("id", r"-(\d+)\z", 1).try_cast("decimal(38, 0)")
    leaves = elements.where("label = 'MINED_IN'").select("shard", "dst", position, txid)
    leaves = leaves.toDF(*_BLOCK_KEY, "position", "hash").distinct()
    ranked = running_totals(leaves, _BLOCK_KEY, ["position", "hash"], rank=lit(1))

    def collect_sorted(sort_key: str, hash_column: str) -> Column:
        return array_sort(collect_list(struct(sort_key, hash_column)))[hash_column]

    subtrees = ranked.groupBy(
        *_BLOCK_KEY, expr(f"(rank - 1) >> {SUBTREE_LEVELS} as subtree")
    ).agg(
        collect_sorted("rank", "hash").alias("hashes"),
        expr("every(position is not null and hash is not null) as is_readable"),
    )
    # Pad a partial last subtree to the height of the others, if any, by hashing it with itself.
    height = when(col("subtree") > 0, SUBTREE_LEVELS).otherwise(0)
    subtree_roots = subtrees.withColumn(
        "top", merkle_root(col("hashes"), height)
    ).groupBy(*_BLOCK_KEY)
    subtree_roots = subtree_roots.agg(
        collect_sorted("subtree", "top").alias("tops"),
        every("is_readable").alias("is_ok"),
    )
    root = hex_text(reverse_bytes(merkle_root(col("tops"))))
    return subtree_roots.where("is_ok").select(*_BLOCK_KEY, root.alias("root"))


def _has_address(script_length: Column, script_text: Column, **_: Column) -> Column:
    patterns = "|".join(
        f"{length} {pattern}" for length, pattern in _ADDRESS_SCRIPT_PATTERNS.items()
    )
    length_and_text = concat(script_length.cast("string"), lit(" "), script_text)
    return length_and_text.rlike(rf"\A(?:{patterns})\z").eqNullSafe(True)


def _summarize_outputs(elements: DataFrame) -> DataFrame:
    """Return completeness flags per output. A flag is null if its element is missing."""
    txid = regexp_extract("id", _OUTPUT_ID_PATTERN, 1)
    position = regexp_extract("id", _OUTPUT_ID_PATTERN, 2).try_cast("bigint")
    addresses = elements.where("label = 'address'").selectExpr(
        "shard", "id as dst", "true as is_owned"
    )
    locked_at = elements.where("label = 'LOCKED_AT'")
    locked_at = skew_join(locked_at, addresses.distinct(), ["shard", "dst"], "left")
    produced = elements.where("label = 'PRODUCED'").withColumn("id", col("dst"))
    output_refs = (
        elements.where("label = 'txout'")
        .selectExpr(
            "shard", "id", "has_address", "null as is_produced", "null as is_owned"
        )
        .union(produced.select("shard", "id", lit(None), col("src") == txid, lit(None)))
        .union(
            locked_at.selectExpr("shard", "src", "null", "null", "is_owned is not null")
        )
    )
    flags = output_refs.groupBy("shard", "id").agg(
        every("has_address").alias("has_address"),
        some("is_produced").alias("is_produced"),
        some("is_owned").alias("is_owned"),
    )
    return flags.withColumns({"txid": txid, "position": position}).drop("id")


def _audit_blocks(
    elements: DataFrame, incomplete_txs: DataFrame, computed_roots: DataFrame
) -> DataFrame:
    mined_txs = elements.where("label = 'MINED_IN'").selectExpr(
        "shard", "dst block_hash", "src txid"
    )
    block_txs = skew_join(mined_txs.distinct(), incomplete_txs, _TX_KEY, "left")
    header_roots = elements.where("label = 'block'").selectExpr(
        "shard", "id as block_hash", "root"
    )
    header_roots = header_roots.distinct().join(
        computed_roots.selectExpr("*", "true is_met"), [*_BLOCK_KEY, "root"], "left"
    )
    return (
        block_txs.unionByName(header_roots, allowMissingColumns=True)
        .groupBy(*_BLOCK_KEY)
        .agg(
            count("txid").alias("n_txs"),
            count("lacks").alias("n_incomplete"),
            expr("count(is_met) > 0 as merkle_ok"),
        )
    )
