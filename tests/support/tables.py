"""Helpers for writing, reading and comparing tables without Spark."""

from datetime import datetime, timezone
from decimal import Decimal
from functools import cache

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ledgerloom.definitions import with_shared_ctes

TEXT = pa.string()
INT = pa.int32()
LONG = pa.int64()
BYTES = pa.binary()
FLAG = pa.bool_()
TIME = pa.timestamp("us", "UTC")


def _list_of(**fields):
    return pa.list_(pa.struct(fields))


_FILE_FIELDS = dict(file_path=TEXT, modified_at=TIME, file_size=LONG, file_bytes=BYTES)
_LINE_FIELDS = dict(file_path=TEXT, line_no=LONG, line_text=TEXT)
_HEADER_FIELDS = dict(
    block_hash=TEXT, prev_block_hash=TEXT, merkle_root=TEXT, block_version=INT
)
_HEADER_FIELDS |= dict(block_time=TIME, bits=LONG, nonce=LONG)
_INPUTS_TYPE = _list_of(
    prev_txid=TEXT,
    prev_index=LONG,
    script=BYTES,
    sequence_no=LONG,
    witness=pa.list_(BYTES),
)
_OUTPUTS_TYPE = _list_of(satoshi=LONG, script=BYTES)
_TXS_TYPE = _list_of(
    txid=TEXT,
    tx_version=LONG,
    lock_time=LONG,
    inputs=_INPUTS_TYPE,
    outputs=_OUTPUTS_TYPE,
)
COLUMNS = {
    "block_files": _FILE_FIELDS,
    "shard_objects": _FILE_FIELDS,
    "hex_lines": _LINE_FIELDS,
    "graph_lines": _LINE_FIELDS,
    "parsed_blocks": _HEADER_FIELDS | dict(txs=_TXS_TYPE),
    "graph_blocks": _HEADER_FIELDS,
    "graph_txs": dict(
        txid=TEXT, block_hash=TEXT, tx_index=INT, tx_version=LONG, has_witness=FLAG
    )
    | dict(
        n_inputs=INT, n_outputs=INT, lock_time=LONG, is_coinbase=FLAG, total_out=LONG
    )
    | dict(coinbase_script=TEXT),
    "graph_txouts": dict(txid=TEXT, output_index=INT, satoshi=LONG, address=TEXT)
    | dict(script_length=INT, script_text=TEXT),
    "graph_spends": dict(
        txid=TEXT, prev_txid=TEXT, prev_index=LONG, signer_address=TEXT
    )
    | dict(script_length=INT),
    "graph_inputs": dict(txid=TEXT, input_index=INT, prev_txid=TEXT, prev_index=LONG),
    "address_tags": dict(
        tag_id=LONG, address=TEXT, category=TEXT, tag_source=TEXT, tagged_at=TIME
    ),
    "watchlist": dict(watch_id=LONG, address=TEXT, case_name=TEXT, added_at=TIME),
}


def write_tables(folder, **rows_by_table):
    """Write every table to `folder` as Parquet from lists of dicts; omitted tables are empty."""
    for name in COLUMNS:
        write_rows(folder / f"{name}.parquet", name, rows_by_table.get(name, []))
    return str(folder)


def write_rows(path, name, rows):
    pq.write_table(pa.Table.from_pylist(rows, pa.schema(COLUMNS[name])), path)


@cache
def rows_of(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(data_dir, sql):
    with duckdb.connect() as conn:
        for name in COLUMNS:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return conn.sql(sql).to_arrow_table()


def terms(data_dir, sql):
    """Run a query against the SQL definitions' shared CTEs and return the rows as tuples."""
    return [
        tuple(row.values())
        for row in run_sql(data_dir, with_shared_ctes(sql)).to_pylist()
    ]


def collect(df):
    return df.toArrow().to_pylist()


def assert_same_rows(actual, expected):
    """Assert rows (DataFrame, dicts or tuples) match in any order; floats use 1e-9 relative tolerance."""
    if not isinstance(actual, list):
        actual = collect(actual)
    actual, expected = (
        sorted(map(_normalize_row, rows), key=_order) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        approx_row = (
            pytest.approx(v, rel=1e-9, abs=1e-15) if type(v) is float else v
            for v in expected_row
        )
        assert actual_row == tuple(approx_row), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _normalize_row(row):
    return tuple(map(_normalize_value, row.values() if isinstance(row, dict) else row))


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return int(value) if isinstance(value, Decimal) else value


def _order(row):
    return repr([v for v in row if type(v) is not float]), [
        v for v in row if type(v) is float
    ]
