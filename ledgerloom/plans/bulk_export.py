"""Export the stored graph as CSV files for bulk import into a graph database.

Importers require unique vertex IDs and reject dangling edges, so rows are deduplicated and every
missing endpoint is added as a stub vertex.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, min_by, struct

from ledgerloom.functions.ids import dashed_id
from ledgerloom.labels import EDGE_ENDPOINT_LABELS, VERTEX_LABELS
from ledgerloom.sources.tables import GRAPH_KEYS, read_table
from ledgerloom.storage.workspace import (
    materialize,
    new_folder,
    run_concurrently,
    scratch_scope,
    write_snapshot,
)

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    # Quoted values may contain line breaks. Multiline CSV is not splittable, so keep files small.
    "lineSep": "\n",
    "multiLine": True,
    "maxRecordsPerFile": 1_000_000,
}


def run_bulk_export(spark: SparkSession, graph_dir: str, output_dir: str) -> DataFrame:
    """Write and validate `vertices/<label>` and `edges/<type>`; return each vertex's degrees."""
    _write_files(spark, graph_dir, output_dir)
    return check_export(spark, output_dir)


def check_export(spark: SparkSession, export_dir: str) -> DataFrame:
    """Compute vertex degrees from the exported files. Raise on missing or duplicate vertices."""

    def read_leading_columns(folder: str, schema: str) -> DataFrame:
        reader = spark.read.schema(schema).options(
            **_CSV_OPTIONS, nullValue="\0"
        )  # An ID may be "".
        return reader.csv(f"{export_dir}/{folder}")

    vertex_refs = [
        read_leading_columns(f"vertices/{label}", "id string, stub boolean").selectExpr(
            f"'{label}' as label", "id", "if(stub, 'stub', 'stored') as role"
        )
        for label in VERTEX_LABELS
    ] + [
        read_leading_columns(f"edges/{label}", "src string, dst string").selectExpr(
            f"stack(2, '{src_label}', src, 'src', '{dst_label}', dst, 'dst')"
        )
        for label, (src_label, dst_label) in EDGE_ENDPOINT_LABELS.items()
    ]
    degrees = (
        reduce(DataFrame.union, vertex_refs)
        .groupBy("label", "id")
        .agg(
            expr("some(role = 'stub') as stub"),
            expr("count_if(role = 'dst') as in_edges"),
            expr("count_if(role = 'src') as out_edges"),
            expr("count_if(role in ('stub', 'stored')) as copies"),
        )
    )
    snapshot = write_snapshot(
        degrees, missing="count_if(copies = 0)", repeated="count_if(copies > 1)"
    )
    if any(snapshot.metrics.values()):
        raise ValueError(
            f"The export in {export_dir} has faulty vertices: {snapshot.metrics}"
        )
    return snapshot.rows.drop("copies")


def export_closed_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored graph and return every vertex with its stub flag and edge counts."""
    return run_bulk_export(spark, data_dir, new_folder(spark, "export"))


@scratch_scope()
def _write_files(spark: SparkSession, graph_dir: str, output_dir: str) -> None:
    blocks, txs, outputs, spends = (
        read_table(spark, graph_dir, name) for name in GRAPH_KEYS
    )
    outputs = materialize(outputs.dropDuplicates(GRAPH_KEYS["graph_txouts"]))
    outputs = outputs.withColumn("txout", dashed_id("txid", "output_index"))
    spends = spends.withColumn("txout", dashed_id("prev_txid", "prev_index"))
    tables_by_kind = {
        "vertices": _build_vertex_tables(blocks, txs, outputs, spends),
        "edges": _build_edge_tables(blocks, txs, outputs, spends),
    }
    writes = [
        partial(
            df.write.mode("overwrite").options(**_CSV_OPTIONS).csv,
            f"{output_dir}/{kind}/{label}",
        )
        for kind, tables in tables_by_kind.items()
        for label, df in tables.items()
    ]
    run_concurrently(spark, writes)


def _build_vertex_tables(
    blocks: DataFrame, txs: DataFrame, outputs: DataFrame, spends: DataFrame
) -> dict[str, DataFrame]:
    # Duplicates of a transaction may have different witness data; keep the first one.
    tx_fields = struct(*txs.drop("txid", "block_hash", "tx_index").columns)
    first_record = min_by(tx_fields, struct("block_hash", "tx_index")).alias("first")
    return {
        "block": _with_stubs(
            blocks.distinct(),
            txs.select("block_hash"),
            blocks.select("prev_block_hash"),
        ),
        "tx": _with_stubs(
            txs.groupBy("txid").agg(first_record).select("txid", "first.*"),
            outputs.select("txid"),
            spends.select("txid"),
        ),
        "txout": _with_stubs(
            outputs.select("txout", "satoshi", "script_length", "script_text"),
            spends.select("txout"),
        ),
        "address": outputs.selectExpr("address as id", "false as stub")
        .dropna()
        .distinct(),
    }


def _with_stubs(stored_df: DataFrame, *endpoint_dfs: DataFrame) -> DataFrame:
    """Return `id, stub` and properties, adding stubs for missing endpoints. IDs must come first."""
    id_col, *properties = stored_df.columns
    endpoints = reduce(DataFrame.union, endpoint_dfs).toDF("id").distinct()
    vertices = stored_df.selectExpr(f"{id_col} as id", "false as stub", *properties)
    stubs = endpoints.join(vertices, "id", "anti").withColumn("stub", lit(True))
    return vertices.unionByName(stubs, allowMissingColumns=True)


def _build_edge_tables(
    blocks: DataFrame, txs: DataFrame, outputs: DataFrame, spends: DataFrame
) -> dict[str, DataFrame]:
    mined_edges = txs.selectExpr("txid as src", "block_hash as dst", "tx_index")
    spent_edges = spends.selectExpr(
        "txout as src", "txid as dst", "signer_address", "script_length"
    )
    return {
        "MINED_IN": mined_edges.groupBy("src", "dst").agg(
            F.min("tx_index").alias("tx_index")
        ),
        "SPENT": spent_edges.distinct(),
        "PRODUCED": outputs.selectExpr("txid as src", "txout as dst"),
        "LOCKED_AT": outputs.selectExpr("txout as src", "address as dst").dropna(),
        "PREVIOUS": blocks.selectExpr(
            "block_hash as src", "prev_block_hash as dst"
        ).distinct(),
    }
