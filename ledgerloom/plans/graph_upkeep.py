"""Graph maintenance jobs: merge new blocks into the stored graph and roll back stale forks.

Both jobs write to a new data directory and never modify their input. An interrupted run can simply
be rerun, and readers switch to the new directory once it is complete.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, struct, xxhash64

from ledgerloom.functions.binary import with_hex_text
from ledgerloom.functions.ids import dashed_id
from ledgerloom.graph.chains import resolve_best_chain
from ledgerloom.operators import joins
from ledgerloom.operators.enrich import (
    with_address,
    with_script_text,
    with_signer,
    with_totals,
)
from ledgerloom.operators.flatten import output_rows, spend_rows, transaction_rows
from ledgerloom.operators.joins import snapshot_lookup_join, skew_join
from ledgerloom.sources.stored_graph import StoredGraph
from ledgerloom.sources.tables import GRAPH_KEYS, empty_table, read_table, write_table
from ledgerloom.storage.folders import qualify_path
from ledgerloom.storage.workspace import (
    materialize,
    new_folder,
    run_concurrently,
    write_snapshot,
)

# Source columns for the merge report's `satoshi` and `address`, by table.
_REPORT_COLUMNS = {
    "graph_blocks": ("null", "null"),
    "graph_txs": ("total_out", "null"),
    "graph_txouts": ("satoshi", "address"),
    "graph_spends": ("null", "signer_address"),
}


def build_graph_rows(blocks: DataFrame) -> dict[str, DataFrame]:
    """Convert decoded blocks to one DataFrame per graph table, containing that table's columns."""
    transactions = transaction_rows(blocks)
    spends = with_signer(spend_rows(transactions))
    return {
        "graph_blocks": blocks,
        "graph_txs": with_totals(transactions),
        "graph_txouts": with_address(with_script_text(output_rows(transactions))),
        "graph_spends": spends.withColumnRenamed("signed_by_address", "signer_address"),
    }


def write_merged_graph(
    blocks: DataFrame, graph_dir: str | None, output_dir: str
) -> dict[str, DataFrame]:
    """Merge decoded `blocks` with the graph in `graph_dir`, if any, and write the result.

    Returns the tables by name. Rows are deduplicated by key, and stored rows take precedence. An
    added `origin` column records where this merge found the key: `stored`, `new` or `both`.
    """
    spark = blocks.sparkSession
    merge_tasks = []
    for name, incoming in build_graph_rows(blocks).items():
        stored = (
            read_table(spark, graph_dir, name)
            if graph_dir
            else empty_table(spark, name)
        )
        merge_tasks.append(partial(_merged, stored, incoming, GRAPH_KEYS[name]))
    merged = dict(zip(GRAPH_KEYS, run_concurrently(spark, merge_tasks)))
    return _write_graph_tables(spark, merged, graph_dir, output_dir)


def write_input_order(blocks: DataFrame, data_dir: str) -> DataFrame:
    """Overwrite `graph_inputs` with the blocks' inputs, including the positions spends lack."""
    columns = empty_table(blocks.sparkSession, "graph_inputs").columns
    inputs = spend_rows(transaction_rows(blocks)).select(columns).distinct()
    return write_table(inputs, data_dir, "graph_inputs")


def write_without_forks(
    spark: SparkSession, graph_dir: str, output_dir: str
) -> DataFrame:
    """Write a copy of the graph in `graph_dir` without stale blocks and return the deleted keys.

    A transaction's outputs and spends are retained if it also appears in a non-stale block.
    """
    chain_status = with_hex_text(
        resolve_best_chain(StoredGraph(spark, graph_dir)), "block_hash"
    )
    stale_blocks = materialize(chain_status.where("not on_best").select("block_hash"))

    tables = {name: read_table(spark, graph_dir, name) for name in GRAPH_KEYS}
    stale_txids, retained_txids = (
        skew_join(tables["graph_txs"], stale_blocks, "block_hash", how)
        .select("txid")
        .distinct()
        for how in ("semi", "anti")
    )
    orphaned_txids = materialize(stale_txids.join(retained_txids, "txid", "anti"))

    retained, deleted = {}, []
    for name, keys in GRAPH_KEYS.items():
        table = tables[name]
        to_delete = stale_blocks if "block_hash" in keys else orphaned_txids
        retained[name] = skew_join(table, to_delete, to_delete.columns, "anti").select(
            table.columns
        )
        deleted.append(
            skew_join(table, to_delete, to_delete.columns, "semi").select(
                lit(name).alias("table_name"), dashed_id(*keys).alias("row_key")
            )
        )
    _write_graph_tables(spark, retained, graph_dir, output_dir)
    deleted_keys = reduce(DataFrame.union, deleted)
    return deleted_keys.groupBy("table_name", "row_key").agg(count("*").alias("copies"))


def merge_graph_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the decoded blocks into a copy of the stored graph and list every row of the result."""
    blocks = read_table(spark, data_dir, "parsed_blocks")
    tables = write_merged_graph(blocks, data_dir, new_folder(spark, "merged"))
    reports = [
        tables[name].select(
            lit(name).alias("table_name"),
            dashed_id(*GRAPH_KEYS[name]).alias("row_key"),
            "origin",
            expr(f"bigint({satoshi}) as satoshi"),
            expr(f"string({address}) as address"),
        )
        for name, (satoshi, address) in _REPORT_COLUMNS.items()
    ]
    return reduce(DataFrame.union, reports)


def rollback_stale_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove stale forks from a copy of the stored graph; return deleted keys with row counts."""
    return write_without_forks(spark, data_dir, new_folder(spark, "cleaned"))


def _merged(stored: DataFrame, arriving: DataFrame, keys: list[str]) -> DataFrame:
    """Union stored and incoming rows and deduplicate by key.

    If few keys are duplicated, as after a previous merge, only their rows are shuffled.
    """
    combined = stored.selectExpr("*", "'stored' as origin")
    combined = combined.union(arriving.selectExpr(*stored.columns, "'new'"))

    def deduplicate(df: DataFrame) -> DataFrame:
        values = struct(expr("origin = 'new'"), *stored.drop(*keys).columns)
        origin = "if(every(origin = 'new'), 'new', if(some(origin = 'new'), 'both', 'stored'))"
        deduped = df.groupBy(*keys).agg(
            F.min(values).alias("won"), expr(f"{origin} as origin")
        )
        return deduped.select("*", "won.*").select(combined.columns)

    hashed = combined.withColumn("key_hash", xxhash64(*keys))
    duplicate_hashes = write_snapshot(
        hashed.groupBy("key_hash").count().where("count > 1"), n_rows="count(*)"
    )
    if duplicate_hashes.metrics["n_rows"] > joins.BROADCAST_ROWS:
        return deduplicate(combined)
    unique, duplicates = (
        snapshot_lookup_join(hashed, duplicate_hashes, "key_hash", how)
        for how in ("anti", "semi")
    )
    return unique.select(combined.columns).union(deduplicate(duplicates))


def _write_graph_tables(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    graph_dir: str | None,
    output_dir: str,
) -> dict[str, DataFrame]:
    if graph_dir and qualify_path(spark, graph_dir) == qualify_path(spark, output_dir):
        raise ValueError(
            "The output folder must not be the folder of the stored graph."
        )
    write_tasks = [
        partial(write_table, df, output_dir, name) for name, df in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, write_tasks)))
