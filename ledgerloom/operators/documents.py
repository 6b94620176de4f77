"""Serialize the property graph as JSON documents.

Each document has an `Id`, a `Meta` with its label and graph, and its properties in `Data`. Edges
also have `Source` and `Target`. Endpoint ids are computed, so no joins or shuffles are needed.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from ledgerloom.functions.addresses import input_signer
from ledgerloom.functions.headers import difficulty
from ledgerloom.functions.ids import dashed_id, hashed_edge_id, spent_edge_id
from ledgerloom.functions.times import format_iso
from ledgerloom.functions.transactions import lock_time_text
from ledgerloom.labels import FREE_ID_LABELS, GRAPH_NAME
from ledgerloom.operators.enrich import with_address, with_script_text, with_totals
from ledgerloom.operators.flatten import output_rows, spend_rows, transaction_rows


@dataclass(frozen=True)
class GraphFormat:
    """Output options for the graph files.

    `previous_edges` adds an edge from each block to its parent. `origin` adds an `Origin` field
    with the source `file_path` to every document.
    """

    graph_name: str = GRAPH_NAME
    previous_edges: bool = False
    origin: bool = False


def build_graph_documents(
    headers: DataFrame, transactions: DataFrame, options: GraphFormat = GraphFormat()
) -> DataFrame:
    """Return one row per vertex and edge: `label, id, src, dst, data_keys, document`.

    A `file_path` column is included when `options.origin` is set. Elements derived from the same
    row are built together, so each script is parsed only once.
    """
    inputs = spend_rows(transactions)
    outputs = output_rows(transactions)
    sources = [
        (_with_block_fields(headers), _block_elements(options)),
        (_with_transaction_fields(transactions), _transaction_elements(options)),
        (
            _with_input_fields(inputs.withColumnRenamed("script", "unlock")),
            _input_elements(options),
        ),
        (_with_output_ids(_with_parsed_scripts(outputs)), _output_elements(options)),
    ]
    dfs = (
        _with_graph_name(df, options).selectExpr(f"inline({_array_sql(exprs)})")
        for df, exprs in sources
    )
    return reduce(DataFrame.unionByName, dfs).where("label is not null")


def explode_block_documents(
    blocks: DataFrame, keep: Sequence[str], options: GraphFormat = GraphFormat()
) -> DataFrame:
    """Explode nested blocks into document rows with the `keep` columns, `label` and `document`.

    Runs in a single pass and preserves block order and partitioning. A row without a block is
    retained as one row with a null label.
    """
    transactions = transaction_rows(blocks, keep_empty=True)
    transactions = _with_transaction_fields(_with_block_fields(transactions))
    is_first_in_block = "block_hash is not null and coalesce(tx_index, 0) = 0"
    block_tx_sql = _conditional_concat_sql(
        {
            is_first_in_block: _block_elements(options),
            "txid is not null": _transaction_elements(options),
        }
    )
    # Row n of a transaction holds input n and output n. Row 0 also holds the block and tx documents.
    passthrough_cols = sorted(
        {*keep, "txid", *(["file_path"] if options.origin else [])}
    )
    arrays_df = _with_graph_name(transactions, options).selectExpr(
        *passthrough_cols,
        f"array({block_tx_sql}) as own",
        "if(not is_coinbase, inputs, array()) as input",
        "coalesce(outputs, array()) as output",
    )
    df = arrays_df.selectExpr(
        *passthrough_cols, "posexplode(arrays_zip(own, input, output))"
    )
    input_cols = (
        "col.input.prev_txid",
        "col.input.prev_index",
        "coalesce(col.input.script, x'') unlock",
    )
    df = df.selectExpr(
        *passthrough_cols, "col.own", *input_cols, "pos as output_index", "col.output.*"
    )
    df = _with_output_ids(_with_input_fields(_with_parsed_scripts(df)))
    input_output_sql = _conditional_concat_sql(
        {
            "prev_txid is not null": _input_elements(options),
            "script is not null": _output_elements(options),
        }
    )
    explode_sql = (
        f"posexplode_outer(concat(coalesce(own, array()), {input_output_sql}))"
    )
    exploded = _with_graph_name(df, options).selectExpr(*keep, explode_sql)
    return exploded.where("pos is null or col is not null").select(
        *keep, "col.label", "col.document"
    )


def nullify_arbitrary_ids(elements: DataFrame) -> DataFrame:
    """Set arbitrary ids to null so that elements compare equal across writers."""
    return elements.withColumn(
        "id", when(~col("label").isin(*FREE_ID_LABELS), col("id"))
    )


# The helpers below build elements as SQL strings, because expressions this large are much faster
# to construct that way than through the Column API.


def _with_block_fields(headers: DataFrame) -> DataFrame:
    return headers.withColumns(
        {
            "difficulty": difficulty(col("bits")),
            "time_text": format_iso("block_time"),
            "previous_id": hashed_edge_id("PREVIOUS", "block_hash", "prev_block_hash"),
        }
    )


def _block_elements(options: GraphFormat) -> list[str]:
    properties = {
        "PreviousBlockHash": "prev_block_hash",
        "Nonce": "nonce",
        "Difficulty": _struct_sql({"Difficulty": "difficulty"}),
        "Version": "block_version",
        "Time": "time_text",
        "MerkleRoot": "merkle_root",
    }
    block = _element_sql(options, "block", "block_hash", properties)
    previous = _element_sql(
        options, "PREVIOUS", "previous_id", {}, "block_hash", "prev_block_hash"
    )
    return [block, previous] if options.previous_edges else [block]


def _with_transaction_fields(transactions: DataFrame) -> DataFrame:
    return with_totals(transactions).withColumns(
        {
            "lock_time_text": lock_time_text(col("lock_time")),
            "mined_id": dashed_id("block_hash", "tx_index"),
        }
    )


def _transaction_elements(options: GraphFormat) -> list[str]:
    properties = {
        "Version": "tx_version",
        "HasWitness": "has_witness",
        "NoOfInputs": "n_inputs",
        "NoOfOutputs": "n_outputs",
        "LockTime": "lock_time_text",
        "IsCoinBase": "is_coinbase",
        "TotalOut": "total_out",
    }
    script_properties = {
        "ScriptLength": "coinbase_script_length",
        "Script": "coinbase_script",
    }
    coinbase_tx = _element_sql(options, "tx", "txid", properties | script_properties)
    regular_tx = _element_sql(options, "tx", "txid", properties)
    mined_in = _element_sql(options, "MINED_IN", "mined_id", {}, "txid", "block_hash")
    return [f"if(is_coinbase, {coinbase_tx}, {regular_tx})", mined_in]


def _with_input_fields(inputs: DataFrame) -> DataFrame:
    prev_output_id = dashed_id("prev_txid", "prev_index")
    ids = {"named_id": prev_output_id, "spent_id": spent_edge_id(prev_output_id)}
    return inputs.withColumns({"signer": input_signer("unlock"), **ids})


def _input_elements(options: GraphFormat) -> list[str]:
    properties = {
        "SignedBy": "signer.signed_by",
        "SignedBy_Address": "signer.signed_by_address",
        "ScriptLength": "length(unlock)",
        "Script": "lower(hex(unlock))",
    }
    return [_element_sql(options, "SPENT", "spent_id", properties, "named_id", "txid")]


def _with_parsed_scripts(outputs: DataFrame) -> DataFrame:
    """Add address and script text columns, ordered to need only one JVM-Python round trip."""
    return with_script_text(with_address(outputs))


def _with_output_ids(outputs: DataFrame) -> DataFrame:
    output_id = dashed_id("txid", "output_index")
    return outputs.withColumns(
        {
            "output_id": output_id,
            "produced_id": hashed_edge_id("PRODUCED", "txid", output_id),
            "locked_id": hashed_edge_id("LOCKED_AT", output_id, "address"),
        }
    )


def _output_elements(options: GraphFormat) -> list[str]:
    properties = {
        "Value": "satoshi",
        "ScriptLength": "script_length",
        "Script": "script_text",
    }
    with_key = _element_sql(options, "address", "address", {"Public_Key": "public_key"})
    without_key = _element_sql(options, "address", "address", {})
    locked_at = _element_sql(
        options, "LOCKED_AT", "locked_id", {}, "output_id", "address"
    )
    return [
        _element_sql(options, "txout", "output_id", properties),
        _element_sql(options, "PRODUCED", "produced_id", {}, "txid", "output_id"),
        f"if(address is null, null, if(public_key is null, {without_key}, {with_key}))",
        f"if(address is null, null, {locked_at})",
    ]


def _with_graph_name(df: DataFrame, options: GraphFormat) -> DataFrame:
    return df.withColumn("graphs", lit([options.graph_name]))


def _array_sql(elements: list[str]) -> str:
    return f"array({', '.join(elements)})"


def _conditional_concat_sql(by_condition: dict[str, list[str]]) -> str:
    arrays = (
        f"if({condition}, {_array_sql(exprs)}, array())"
        for condition, exprs in by_condition.items()
    )
    return f"concat({', '.join(arrays)})"


def _element_sql(
    options: GraphFormat,
    label: str,
    element_id: str,
    properties: dict[str, str],
    src: str | None = None,
    dst: str | None = None,
) -> str:
    fields = {"Id": element_id}
    if src:
        fields |= {"Source": src, "Target": dst}
    fields["Meta"] = _struct_sql({"Label": f"'{label}'", "Graphs": "graphs"})
    fields["Data"] = _struct_sql(properties)
    origin_fields = {}
    if options.origin:
        fields["Origin"] = origin_fields["file_path"] = "file_path"
    return _struct_sql(
        {
            "label": f"'{label}'",
            "id": element_id,
            "src": src or "string(null)",
            "dst": dst or "string(null)",
            "data_keys": f"'{','.join(sorted(properties))}'",
            "document": f"to_json({_struct_sql(fields)}, map('ignoreNullFields', 'false'))",
            **origin_fields,
        }
    )


def _struct_sql(fields: dict[str, str]) -> str:
    pairs = ", ".join(f"'{name}', {value}" for name, value in fields.items())
    return f"named_struct({pairs})"
