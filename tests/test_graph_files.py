"""Test graph line loading, compaction and validation against Python's built-in JSON parser."""

import json
from collections import defaultdict
from datetime import datetime

from ledgerloom.labels import EDGE_ENDPOINT_LABELS, FREE_ID_LABELS
from ledgerloom.plans import graph_files, graph_import
from ledgerloom.plans.elements import elements_to_json
from ledgerloom.plans.graph_upkeep import write_merged_graph
from ledgerloom.sources.tables import read_table
from tests.support import model, wire
from tests.support.tables import assert_same_rows, collect, rows_of, write_tables


def valid_documents(data_dir):
    results = (
        model.validate_line(row["line_text"])
        for row in rows_of(data_dir, "graph_lines")
    )
    return [doc for status, doc in results if status == "ok"]


def get_typed_field(doc, name, expected_type):
    value = doc["Data"].get(name) if isinstance(doc.get("Data"), dict) else None
    return value if type(value) is expected_type else None


def properties(doc):
    label = doc["Meta"]["Label"]
    satoshi = get_typed_field(doc, {"txout": "Value", "tx": "TotalOut"}.get(label), int)
    length = get_typed_field(doc, "ScriptLength", int)
    try:
        time = datetime.fromisoformat(
            get_typed_field(doc, "Time", str) if label == "block" else None
        )
    except (TypeError, ValueError):
        time = None
    return satoshi, None if (length or 0) >= 2**31 else length, time


def make_lines_df(spark, documents):
    return spark.createDataFrame(
        [(json.dumps(doc),) for doc in documents], "line_text string"
    )


def test_load_graph_lines(spark, data_dir):
    expected = []
    for row in rows_of(data_dir, "graph_lines"):
        if row["line_text"]:
            status, doc = model.validate_line(row["line_text"])
            parsed_fields = (
                (*model.envelope(doc), *properties(doc)) if doc else (None,) * 7
            )
            expected.append((row["file_path"], row["line_no"], status, *parsed_fields))
    assert_same_rows(graph_files.load_graph_lines(spark, data_dir), expected)


def test_label_tables_preserve_all_properties(spark, tmp_path):
    spend = wire.tx_input(
        "ab" * 32, 1, wire.push(wire.SIGNATURE) + wire.push(wire.COMPRESSED_PUBKEY)
    )
    block = wire.block([*wire.genesis()["txs"], wire.transaction([spend], [])])
    documents = [doc | {"Id": doc["Id"] or "free"} for doc in model.documents(block)]
    graph_files.write_label_tables(
        make_lines_df(spark, [*documents, {}]), str(tmp_path)
    )

    assert rows_of(tmp_path, "rejects") == [{"line_text": "{}", "status": "bad_label"}]
    header = documents[0]["Data"]
    header |= {
        "Difficulty": header["Difficulty"]["Difficulty"],
        "Time": block["block_time"],
    }
    for label in model.VERTEX_LABELS + model.EDGE_LABELS:
        actual = [
            [v for v in row.values() if v is not None]
            for row in rows_of(tmp_path, label)
        ]
        expected = [
            [*filter(None, model.envelope(doc)[1:]), *doc["Data"].values()]
            for doc in documents
            if doc["Meta"]["Label"] == label
        ]
        assert_same_rows(actual, expected)


def test_compact_graph_lines(spark, data_dir):
    public_keys_by_element = defaultdict(list)
    for doc in valid_documents(data_dir):
        label, element_id, *endpoints = model.envelope(doc)
        key = get_typed_field(doc, "Public_Key", str) if label == "address" else None
        public_keys_by_element[
            (label, None if label in FREE_ID_LABELS else element_id, *endpoints)
        ].append(key)
    expected = [
        (*element, len(public_keys), max(filter(None, public_keys), default=None))
        for element, public_keys in public_keys_by_element.items()
    ]
    assert_same_rows(graph_files.compact_graph_lines(spark, data_dir), expected)


def test_compaction_preserves_address_public_key(spark, tmp_path):
    without_key = model.document(
        "address", "1A", {"Note": "longer than the copy that has the key"}
    )
    with_key = model.document("address", "1A", {"Public_Key": "02ab"})
    graph_files.write_compacted(
        make_lines_df(spark, [without_key, with_key, without_key]),
        str(tmp_path / "out"),
    )
    (part_file,) = (tmp_path / "out" / "label=address").glob("part-*")
    assert json.loads(part_file.read_text()) == with_key


def test_dangling_edges(spark, data_dir):
    envelopes = [model.envelope(doc) for doc in valid_documents(data_dir)]
    vertices = {(label, element_id) for label, element_id, *_ in envelopes}
    expected = []
    for label, (src_label, dst_label) in EDGE_ENDPOINT_LABELS.items():
        missing_flags = [
            ((src_label, src) not in vertices, (dst_label, dst) not in vertices)
            for edge_label, _, src, dst in envelopes
            if edge_label == label
        ]
        counts = (
            sum(a for a, _ in missing_flags),
            sum(b for _, b in missing_flags),
            sum(map(all, missing_flags)),
        )
        expected.append((label, len(missing_flags), *counts))
    assert_same_rows(graph_files.dangling_edges(spark, data_dir), expected)


def test_imported_graph_matches_tables_built_from_blocks(spark, data_dir, tmp_path):
    blocks = read_table(spark, data_dir, "parsed_blocks")
    lines = elements_to_json(spark, data_dir).selectExpr("document as line_text")
    imported = graph_import.write_stored_graph(lines, f"{tmp_path}/imported")
    for name, table in write_merged_graph(blocks, None, f"{tmp_path}/merged").items():
        assert imported[name].dtypes == table.drop("origin").dtypes
        assert_same_rows(imported[name], collect(table.drop("origin")))


def test_import_coalesces_duplicates_and_rejects_incomplete_records(spark, tmp_path):
    txid = "ab" * 32
    complete_data = {"Value": 1, "ScriptLength": 0, "Script": ""}
    documents = [
        model.document("txout", f"{txid}-0", {"Value": 1}),
        model.document("txout", f"{txid}-0", complete_data | {"Value": "unreadable"}),
        model.document("txout", f"{txid}-1", {"Value": 1}),
        model.document("txout", f"{txid}-99999999999", complete_data),
        model.document("txout", "no hash-0", complete_data),
        model.document("block", txid, {"Difficulty": {"Difficulty": 0}}),
        model.document("tx", txid, {}),
    ]
    lines = [{"line_text": text} for text in ["junk", *map(json.dumps, documents)]]
    imported = graph_import.import_graph_lines(
        spark, write_tables(tmp_path, graph_lines=lines)
    )
    rejects = [
        ("junk", "malformed"),
        (f"{txid}-1", "no script_length"),
        (f"{txid}-99999999999", "no output_index"),
        ("no hash-0", "no txid"),
        (txid, "no prev_block_hash"),
        (txid, "no block_hash"),
    ]
    expected = [
        ("graph_txouts", f"{txid}-0", None),
        *(("import_rejects", *r) for r in rejects),
    ]
    first_reason = "substring_index(reason, ',', 1)"
    assert_same_rows(
        imported.selectExpr("table_name", "row_key", first_reason), expected
    )


def test_json_encoded_string_is_not_parsed_as_object(spark, tmp_path):
    meta, data = {"Label": "txout"}, {"Value": 5}
    documents = [
        {"Id": "a", "Meta": json.dumps(meta), "Data": data},
        {"Id": "b", "Meta": meta, "Data": json.dumps(data)},
        {"Id": 'c"', "Meta": meta | {"Graphs": ["x"]}, "Data": data},
    ]
    lines = [
        {"line_no": n, "line_text": json.dumps(doc)} for n, doc in enumerate(documents)
    ]
    loaded = graph_files.load_graph_lines(
        spark, write_tables(tmp_path, graph_lines=lines)
    )
    expected = [(0, "bad_label", None), (1, "ok", None), (2, "ok", 5)]
    assert_same_rows(loaded.select("line_no", "status", "satoshi"), expected)
