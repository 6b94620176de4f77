"""Read and write a data folder's Parquet tables, stored at `<data folder>/<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

_FILE_SCHEMA = (
    "file_path string, modified_at timestamp, file_size bigint, file_bytes binary"
)
_LINE_SCHEMA = "file_path string, line_no bigint, line_text string"
_HEADER_SCHEMA = """
    block_hash string, prev_block_hash string, merkle_root string, block_version int,
    block_time timestamp, bits bigint, nonce bigint"""

SCHEMAS = {
    "block_files": _FILE_SCHEMA,
    "shard_objects": _FILE_SCHEMA,
    "hex_lines": _LINE_SCHEMA,
    "graph_lines": _LINE_SCHEMA,
    "parsed_blocks": f"""{_HEADER_SCHEMA},
        txs array<struct<
            txid string, tx_version bigint, lock_time bigint,
            inputs array<struct<
                prev_txid string, prev_index bigint, script binary, sequence_no bigint,
                witness array<binary>>>,
            outputs array<struct<satoshi bigint, script binary>>>>""",
    "graph_blocks": _HEADER_SCHEMA,
    "graph_txs": """
        txid string, block_hash string, tx_index int, tx_version bigint, has_witness boolean,
        n_inputs int, n_outputs int, lock_time bigint, is_coinbase boolean, total_out bigint,
        coinbase_script string""",
    "graph_txouts": """
        txid string, output_index int, satoshi bigint, address string, script_length int,
        script_text string""",
    "graph_spends": """
        txid string, prev_txid string, prev_index bigint, signer_address string,
        script_length int""",
    "graph_inputs": "txid string, input_index int, prev_txid string, prev_index bigint",
    "address_tags": """
        tag_id bigint, address string, category string, tag_source string, tagged_at timestamp""",
    "watchlist": "watch_id bigint, address string, case_name string, added_at timestamp",
}

# Deduplication keys for each stored graph table.
GRAPH_KEYS = {
    "graph_blocks": ["block_hash"],
    "graph_txs": ["block_hash", "tx_index"],
    "graph_txouts": ["txid", "output_index"],
    "graph_spends": ["txid", "prev_txid", "prev_index"],
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in a data folder."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """Return an empty DataFrame with the table's schema."""
    return spark.read.schema(SCHEMAS[name]).parquet()


def write_table(
    rows: DataFrame, data_dir: str, name: str, *partition_by: str
) -> DataFrame:
    """Overwrite a table in a data folder and return a DataFrame that reads it back."""
    path = table_path(data_dir, name)
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
