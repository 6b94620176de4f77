"""Parse the graph's JSON lines into columns."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    btrim,
    col,
    concat,
    explode_outer,
    from_json,
    inline,
    json_tuple,
    left,
    length,
    lit,
    when,
    xxhash64,
)

from ledgerloom.labels import EDGE_ENDPOINT_LABELS, LABELS
from ledgerloom.storage.text_files import read_json_lines

# For each label that has properties: (field in `Data`, column name, data type).
PROPERTIES = {
    "block": [
        ("PreviousBlockHash", "prev_block_hash", "string"),
        ("Nonce", "nonce", "bigint"),
        ("Difficulty", "difficulty", "struct<Difficulty double>"),
        ("Version", "block_version", "int"),
        ("Time", "block_time", "string"),
        ("MerkleRoot", "merkle_root", "string"),
    ],
    "tx": [
        ("Version", "tx_version", "bigint"),
        ("HasWitness", "has_witness", "boolean"),
        ("NoOfInputs", "n_inputs", "int"),
        ("NoOfOutputs", "n_outputs", "int"),
        ("LockTime", "lock_time_text", "string"),
        ("IsCoinBase", "is_coinbase", "boolean"),
        ("TotalOut", "total_out", "bigint"),
        ("ScriptLength", "script_length", "int"),
        ("Script", "script_hex", "string"),
    ],
    "txout": [
        ("Value", "satoshi", "bigint"),
        ("ScriptLength", "script_length", "int"),
        ("Script", "script_text", "string"),
    ],
    "address": [("Public_Key", "public_key", "string")],
    "SPENT": [
        ("SignedBy", "signed_by", "string"),
        ("SignedBy_Address", "signed_by_address", "string"),
        ("ScriptLength", "script_length", "int"),
        ("Script", "script_hex", "string"),
    ],
}

_ELEMENT_SCHEMA = """
    Id string, Source string, Target string, Origin string, Meta struct<Label string>,
    Data struct<Value bigint, TotalOut bigint>"""
_ELEMENT_COLUMNS = (
    "Meta.Label as label",
    "Id as id",
    "Source as src",
    "Target as dst",
    "coalesce(Data.Value, Data.TotalOut) as satoshi",
    "Origin as origin",
)

# Parse every field as a string so that only a syntax error can mark a record as corrupt.
_ENVELOPE_SCHEMA = """
    Id string, Source string, Target string, Meta string, Data string,
    _end string, _corrupt string"""
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_corrupt",
}
_JSON_WHITESPACE = " \t\r\n"
_TIMESTAMP_TZ_PATTERN = r"^\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)$"


def validate_lines(lines: DataFrame) -> DataFrame:
    """Validate untrusted lines, adding a `status` and, for `ok` lines, the envelope columns.

    The status is `malformed` (not exactly one JSON object), `bad_label`, `no_id`, `no_end` (an
    edge missing an endpoint) or `ok`. The envelope is `label, id, src, dst`, plus `data` as JSON.
    """
    text = col("_text")
    parsed = col("_parsed")
    label = col("_label")
    is_edge = label.isin(*EDGE_ENDPOINT_LABELS)

    # from_json ignores content after the first value. To detect it, append a sentinel field with
    # the line's hash, which is only parsed if the first object extends to the end of the line.
    sentinel = xxhash64(text).cast("string")
    with_sentinel = concat(
        left(text, length(text) - 1), lit(',"_end":'), sentinel, lit("}")
    )
    spans_line = text.endswith("}") & parsed["_end"].eqNullSafe(sentinel)
    is_well_formed = spans_line & parsed["_corrupt"].isNull()
    is_empty_object = text.rlike(rf"^\{{[{_JSON_WHITESPACE}]*\}}\z")

    def get_object_field(field: str) -> Column:
        """Return the field, rejecting JSON-encoded strings. Only lines with escapes can hold one."""
        as_object = from_json(
            text, f"{field} map<string, string>", _STRICT_JSON_OPTIONS
        )[field]
        return when(~text.contains("\\") | as_object.isNotNull(), parsed[field])

    status = (
        when(~(is_well_formed | is_empty_object), "malformed")
        .when(label.isNull() | ~label.isin(*LABELS), "bad_label")
        .when(parsed["Id"].isNull(), "no_id")
        .when(
            is_edge & (parsed["Source"].isNull() | parsed["Target"].isNull()), "no_end"
        )
        .otherwise("ok")
    )
    df = lines.withColumn("_text", trim_line_text())
    df = _evaluate_once(
        df, "_parsed", from_json(with_sentinel, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS)
    )
    df = df.select("*", json_tuple(get_object_field("Meta"), "Label").alias("_label"))
    df = _evaluate_once(df, "status", status)

    is_ok = col("status") == "ok"
    return df.select(
        *lines.columns,
        "status",
        when(is_ok, label).alias("label"),
        when(is_ok, parsed["Id"]).alias("id"),
        when(is_ok & is_edge, parsed["Source"]).alias("src"),
        when(is_ok & is_edge, parsed["Target"]).alias("dst"),
        when(is_ok, get_object_field("Data")).alias("data"),
    )


def filter_valid_elements(lines: DataFrame) -> DataFrame:
    """Return the lines that are valid graph elements, with their envelope columns."""
    return validate_lines(lines).where("status = 'ok'").drop("status")


def trim_line_text() -> Column:
    """Trim leading and trailing JSON whitespace from `line_text`."""
    return btrim("line_text", lit(_JSON_WHITESPACE))


def typed_properties(label: str) -> dict[str, Column]:
    """Parse the label's properties from `data`. Missing or unparseable values are null."""
    properties = PROPERTIES.get(label, [])
    if not properties:
        return {}
    schema = ", ".join(f"{field} {data_type}" for field, _, data_type in properties)
    data = from_json("data", schema, _STRICT_JSON_OPTIONS)
    columns = {column: data[field] for field, column, _ in properties}
    if label == "block":
        time = columns["block_time"]
        columns["block_time"] = when(
            time.rlike(_TIMESTAMP_TZ_PATTERN), time.try_cast("timestamp")
        )
        columns["difficulty"] = columns["difficulty"]["Difficulty"]
    return columns


def read_elements(spark: SparkSession, *folders: str) -> DataFrame:
    """Read `label, id, src, dst, satoshi, origin` from this package's graph output, unvalidated."""
    return read_json_lines(spark, _ELEMENT_SCHEMA, *folders).selectExpr(
        *_ELEMENT_COLUMNS
    )


def parse_elements(lines: DataFrame) -> DataFrame:
    """Parse `file_path, line_text` rows into `file_path` and the `read_elements` columns."""
    parsed = lines.select(
        "file_path", inline(array(from_json("line_text", _ELEMENT_SCHEMA)))
    )
    return parsed.selectExpr("file_path", *_ELEMENT_COLUMNS)


def _evaluate_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column through a generator so that filter pushdown cannot duplicate its expression."""
    return df.withColumn(name, explode_outer(array(expr)))
