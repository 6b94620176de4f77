"""Load, compact and validate graph files written by a previous run."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    length,
    lit,
    map_from_arrays,
    struct,
    when,
)

from ledgerloom.labels import EDGE_ENDPOINT_LABELS, LABELS
from ledgerloom.operators.documents import nullify_arbitrary_ids
from ledgerloom.operators.joins import skew_join
from ledgerloom.sources.graph_lines import (
    trim_line_text,
    typed_properties,
    filter_valid_elements,
    validate_lines,
)
from ledgerloom.sources.tables import read_table, write_table
from ledgerloom.storage.text_files import write_graph
from ledgerloom.storage.workspace import materialize, new_folder, run_concurrently


def validate_and_stage_lines(lines: DataFrame) -> DataFrame:
    """Validate the non-empty lines once and stage them in a scratch table partitioned by label."""
    validated_lines = validate_lines(lines.where("line_text != ''"))
    pruned_lines = validated_lines.withColumn(
        "line_text", expr("if(status = 'ok', null, line_text)")
    )
    return write_table(
        pruned_lines, new_folder(lines.sparkSession, "lines"), "verdicts", "label"
    )


def label_table(verdicts: DataFrame, label: str) -> DataFrame:
    """Return the validated lines for one label, with its properties as typed columns."""
    typed = verdicts.where(col("label") == label).withColumns(typed_properties(label))
    typed = typed.drop("line_text", "status", "label", "data")
    return typed if label in EDGE_ENDPOINT_LABELS else typed.drop("src", "dst")


def write_label_tables(lines: DataFrame, output_dir: str) -> DataFrame:
    """Write a typed table per label and a `rejects` table; return each line's validation result.

    Columns of `lines` other than `line_text` are preserved in every table for lineage.
    """
    validated_lines = validate_and_stage_lines(lines)
    tables = {label: label_table(validated_lines, label) for label in LABELS}
    tables["rejects"] = validated_lines.where("label is null").select(
        *lines.columns, "status"
    )
    writes = [partial(write_table, df, output_dir, name) for name, df in tables.items()]
    run_concurrently(lines.sparkSession, writes)
    return validated_lines


def write_compacted(lines: DataFrame, output_dir: str) -> DataFrame:
    """Write deduplicated graph lines and return each element with its occurrence count, `copies`.

    Among duplicates, keep the one with the greatest public key, breaking ties by longest `data`.
    """
    public_key = when(
        col("label") == "address", typed_properties("address")["public_key"]
    )
    priority = struct(
        public_key.alias("public_key"),
        length("data"),
        trim_line_text().alias("document"),
    )
    elements = materialize(
        nullify_arbitrary_ids(filter_valid_elements(lines))
        .select("label", "id", "src", "dst", priority.alias("merit"))
        .groupBy("label", "id", "src", "dst")
        .agg(count("*").alias("copies"), F.max("merit").alias("best"))
        .select(
            "label", "id", "src", "dst", "copies", "best.public_key", "best.document"
        )
    )
    write_graph(elements, output_dir)
    return elements.drop("document")


def load_graph_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the graph lines into typed tables and return each line's status and main properties."""
    lines = read_table(spark, data_dir, "graph_lines")
    label = col("label")
    block, tx, txout = map(typed_properties, ("block", "tx", "txout"))
    satoshi = when(label == "txout", txout["satoshi"]).when(
        label == "tx", tx["total_out"]
    )
    return write_label_tables(lines, new_folder(spark, "labels")).select(
        "file_path",
        "line_no",
        "status",
        "label",
        "id",
        "src",
        "dst",
        satoshi.alias("satoshi"),
        txout["script_length"].alias("script_length"),
        when(label == "block", block["block_time"]).alias("block_time"),
    )


def compact_graph_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the graph lines; return elements with occurrence counts and address public keys."""
    return write_compacted(
        read_table(spark, data_dir, "graph_lines"), new_folder(spark, "compact")
    )


def dangling_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the edge lines with a missing source or target vertex, per edge label."""
    lines = read_table(spark, data_dir, "graph_lines")
    elements = materialize(
        filter_valid_elements(lines).selectExpr(
            "label", "if(src is null, id, null) as id", "src", "dst"
        )
    )
    vertices = (
        elements.where("src is null")
        .selectExpr("label", "id", "true as found")
        .distinct()
    )

    edges = elements.where("src is not null")
    for index, endpoint in enumerate(("src", "dst")):
        endpoint_labels = lit(
            [label_pair[index] for label_pair in EDGE_ENDPOINT_LABELS.values()]
        )
        endpoint_label = map_from_arrays(
            lit(list(EDGE_ENDPOINT_LABELS)), endpoint_labels
        )[col("label")]
        vertex_lookup = vertices.toDF("end_label", endpoint, f"{endpoint}_found")
        edges = edges.withColumn("end_label", endpoint_label)
        edges = skew_join(edges, vertex_lookup, ["end_label", endpoint], "left")

    counts = edges.groupBy("label").agg(
        expr("count(*) as n_edges"),
        expr("count_if(src_found is null) as missing_source"),
        expr("count_if(dst_found is null) as missing_target"),
        expr("count_if(src_found is null and dst_found is null) as missing_both"),
    )
    labels = spark.tvf.explode(lit(list(EDGE_ENDPOINT_LABELS))).toDF("label")
    return labels.join(counts, "label", "left").fillna(0)
