"""Import graph files into stored graph tables so reports can run without the original blocks."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    isnull,
    lit,
    regexp_extract,
    regexp_substr,
    substring_index,
    when,
)

from ledgerloom.functions.headers import difficulty_to_bits
from ledgerloom.functions.ids import dashed_id
from ledgerloom.functions.transactions import parse_lock_time
from ledgerloom.operators.joins import skew_join
from ledgerloom.plans.graph_files import validate_and_stage_lines, label_table
from ledgerloom.sources.tables import GRAPH_KEYS, empty_table, read_table, write_table
from ledgerloom.storage.workspace import (
    materialize,
    new_folder,
    run_concurrently,
    scratch_scope,
)

REJECTS_TABLE = "import_rejects"

_NULLABLE_COLUMNS = {"coinbase_script", "address", "signer_address"}


def write_stored_graph(lines: DataFrame, output_dir: str) -> dict[str, DataFrame]:
    """Overwrite the four stored graph tables from `lines` and return the written tables by name.

    Rows are deduplicated by key, with nulls filled from duplicates. Rejects go to a fifth table,
    `import_rejects`, as `table_name, item, reason`, where `item` is the text of an invalid line or
    the ID of an element still missing a required value. Address vertices and PREVIOUS edges can be
    derived from other elements, so they are not stored.
    """
    validated_lines = validate_and_stage_lines(lines.select("line_text"))
    get_elements = partial(label_table, validated_lines)
    candidates = {
        "graph_blocks": _blocks(get_elements("block")),
        "graph_txs": _build_txs(get_elements("tx"), get_elements("MINED_IN")),
        "graph_txouts": _build_txouts(get_elements("txout"), get_elements("LOCKED_AT")),
        "graph_spends": _build_spends(get_elements("SPENT")),
    }
    with scratch_scope():
        writes = [
            partial(_write_complete_rows, *item, output_dir)
            for item in candidates.items()
        ]
        tables, table_rejects = zip(*run_concurrently(lines.sparkSession, writes))
        invalid_lines = validated_lines.where("label is null").selectExpr(
            "null", "line_text", "status"
        )
        rejects = write_table(
            reduce(DataFrame.union, [*table_rejects, invalid_lines]),
            output_dir,
            REJECTS_TABLE,
        )
    return {**dict(zip(candidates, tables)), REJECTS_TABLE: rejects}


def import_graph_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the graph lines into a stored graph; list each row's key and each reject's reason."""
    lines = read_table(spark, data_dir, "graph_lines")
    tables = write_stored_graph(lines, new_folder(spark, "imported"))
    reports = [
        tables[name].select(lit(name), dashed_id(*key_columns), lit(None))
        for name, key_columns in GRAPH_KEYS.items()
    ]
    reports.append(tables[REJECTS_TABLE].select(lit(REJECTS_TABLE), "item", "reason"))
    return reduce(DataFrame.union, reports).toDF("table_name", "row_key", "reason")


def _write_complete_rows(
    name: str, rows: DataFrame, output_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate rows and write the complete ones; return the written table and the rejects."""
    columns = empty_table(rows.sparkSession, name).columns
    key_columns = GRAPH_KEYS[name]

    def list_null_columns(column_names: list[str]) -> Column:
        return concat_ws(
            ", ", *(when(isnull(column), column) for column in column_names)
        )

    # Also group by ID when the key is unparseable, so distinct elements are not merged.
    keyed_rows = rows.select(
        *columns,
        "id",
        when(list_null_columns(key_columns) != "", col("id")).alias("unread"),
    )
    missing_required = list_null_columns(
        [column for column in columns if column not in _NULLABLE_COLUMNS]
    )
    merged = materialize(
        _deduplicate_by_key(keyed_rows, [*key_columns, "unread"]).withColumn(
            "gaps", missing_required
        )
    )
    rejects = merged.where("gaps != ''").selectExpr(
        f"'{name}' as table_name", "id as item", "'no ' || gaps as reason"
    )
    return (
        write_table(merged.where("gaps = ''").select(columns), output_dir, name),
        rejects,
    )


def _blocks(vertices: DataFrame) -> DataFrame:
    return vertices.withColumns(
        {
            "block_hash": _valid_hash_or_null("id"),
            "prev_block_hash": _valid_hash_or_null("prev_block_hash"),
            "bits": difficulty_to_bits(col("difficulty")),
        }
    )


def _build_txs(vertices: DataFrame, mined_in: DataFrame) -> DataFrame:
    tx_positions = mined_in.select(
        "src", _valid_hash_or_null("dst"), _parse_id_index("id", "int")
    )
    tx_positions = tx_positions.toDF("id", "block_hash", "tx_index")
    vertices = _deduplicate_by_key(vertices, ["id"])
    unmatched_txs = vertices.join(tx_positions.select("id").distinct(), "id", "anti")
    mined_txs = skew_join(tx_positions, vertices, "id", "left")
    return mined_txs.unionByName(unmatched_txs, allowMissingColumns=True).withColumns(
        {
            "txid": _valid_hash_or_null("id"),
            "lock_time": parse_lock_time(col("lock_time_text")),
            "coinbase_script": col("script_hex"),
        }
    )


def _build_txouts(vertices: DataFrame, locked_at: DataFrame) -> DataFrame:
    addresses = locked_at.selectExpr("src as id", "dst as address")
    return vertices.unionByName(addresses, allowMissingColumns=True).withColumns(
        {
            "txid": _valid_hash_or_null(substring_index("id", "-", 1)),
            "output_index": _parse_id_index("id", "int"),
        }
    )


def _build_spends(spent: DataFrame) -> DataFrame:
    return spent.withColumns(
        {
            "txid": _valid_hash_or_null("dst"),
            "prev_txid": _valid_hash_or_null(substring_index("src", "-", 1)),
            "prev_index": _parse_id_index("src", "bigint"),
            "signer_address": col("signed_by_address"),
        }
    )


def _deduplicate_by_key(rows: DataFrame, keys: list[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(
        *(F.max(name).alias(name) for name in rows.drop(*keys).columns)
    )


def _valid_hash_or_null(column: Column | str) -> Column:
    """Return the value if it is a 64-character lowercase hex hash, otherwise null."""
    return regexp_substr(column, lit(r"^[0-9a-f]{64}\z"))


def _parse_id_index(id_column: str, data_type: str) -> Column:
    return regexp_extract(id_column, r"^[^-]*-(\d+)\z", 1).try_cast(data_type)
