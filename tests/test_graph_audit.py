"""Test the graph file audit against a reference implementation. All corruption is synthetic."""

import json
import random
import re
from collections import defaultdict

import pytest

from ledgerloom.plans import graph_audit
from ledgerloom.plans.graph_audit import audit_graph_shards, run_graph_audit
from tests.support import model, wire
from tests.support.tables import assert_same_rows, rows_of, write_tables

ADDRESS_SCRIPT_PATTERN = re.compile(
    "25 OP_DUP OP_HASH160 .{40} OP_EQUALVERIFY OP_CHECKSIG"
    "|(35 0[23].{64}|67 0[467].{128}) OP_CHECKSIG"
)


def expected_shard_audit(documents):
    """Yield `(block_hash, n_txs, n_incomplete, merkle_ok)` rows from a shard's valid documents."""
    properties = defaultdict(list)
    sources = defaultdict(set)
    targets = defaultdict(set)
    leaves_by_block = defaultdict(set)
    for doc in documents:
        label, element_id, src, dst = model.envelope(doc)
        properties[label, element_id].append(doc.get("Data") or {})
        sources[label, dst].add(src)
        targets[label, src].add(dst)
        if label == "MINED_IN":
            leaves_by_block[dst].add((element_id.rpartition("-")[2], src))
        elif label == "block":
            leaves_by_block.setdefault(element_id, set())

    def is_complete_output(txid, output_id):
        has_address = any(
            properties["address", address]
            for address in targets["LOCKED_AT", output_id]
        )
        scripts = (
            f"{d.get('ScriptLength')} {d.get('Script')}"
            for d in properties["txout", output_id]
        )
        has_vertex = any(
            has_address or not ADDRESS_SCRIPT_PATTERN.fullmatch(script)
            for script in scripts
        )
        return has_vertex and txid in sources["PRODUCED", output_id]

    def is_complete_tx(txid):
        return any(
            tx.get("NoOfOutputs") is not None
            and all(
                is_complete_output(txid, f"{txid}-{n}")
                for n in range(tx["NoOfOutputs"])
            )
            and (
                tx.get("IsCoinBase")
                or tx.get("NoOfInputs") == len(sources["SPENT", txid])
            )
            for tx in properties["tx", txid]
        )

    for block_hash, leaves in leaves_by_block.items():
        txids, root = sources["MINED_IN", block_hash], "unreadable"
        if leaves and all(n.isdigit() and len(txid) == 64 for n, txid in leaves):
            ordered = sorted(leaves, key=lambda leaf: int(leaf[0]))
            root = wire.merkle_root([bytes.fromhex(txid)[::-1] for _, txid in ordered])[
                ::-1
            ].hex()
        merkle_ok = any(
            header.get("MerkleRoot") == root
            for header in properties["block", block_hash]
        )
        yield block_hash, len(txids), sum(
            not is_complete_tx(txid) for txid in txids
        ), merkle_ok


def expected_audit_rows(data_dir):
    shards, rows = defaultdict(list), []
    for line in rows_of(data_dir, "graph_lines"):
        path_match = re.fullmatch(r"epgm/[^/]+/(.+)\.txt", line["file_path"], re.DOTALL)
        if path_match and (doc := model.validate_line(line["line_text"])[1]):
            shards[path_match[1]].append(doc)
    for shard, documents in shards.items():
        blocks = list(expected_shard_audit(documents))
        needs_rebuild = any(
            n_incomplete or not merkle_ok for *_, n_incomplete, merkle_ok in blocks
        )
        rows += [(shard, *block, needs_rebuild) for block in blocks]
    return rows


def make_documents(*blocks):
    return [
        doc | {"Id": doc["Id"] or "free"}
        for block in blocks
        for doc in model.documents(block)
    ]


def test_audit_matches_reference_on_sample_data(spark, sample_dir):
    expected = expected_audit_rows(sample_dir)
    assert {row[4] for row in expected} == {True, False}
    assert_same_rows(audit_graph_shards(spark, sample_dir), expected)


@pytest.mark.usefixtures("many_tasks", "hot_keys")
def test_audit_detects_corrupt_shards_with_small_subtrees(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(graph_audit, "SUBTREE_LEVELS", 2)
    coinbases = [
        wire.transaction([wire.tx_input(script=bytes([n]))], []) for n in range(13)
    ]
    valid_docs = make_documents(*(wire.block(coinbases[:n]) for n in range(1, 14)))
    edge_case_docs = make_documents(*rows_of(awkward_dir, "parsed_blocks")[:14])
    rng = random.Random(4)
    corruptions = [
        {"Data": None},
        {"Data": {"NoOfOutputs": 99}},
        {"Id": "no-place"},
        {"Source": "x"},
    ]
    shards = {
        "a/b.txt/ c\n.gz": valid_docs * 2
        + [doc | rng.choice(corruptions[:2]) for doc in valid_docs],
        "odd": edge_case_docs,
        "lossy": [doc for doc in edge_case_docs if rng.random() < 0.97],
        "spoilt": [
            doc | rng.choice(corruptions) if rng.random() < 0.05 else doc
            for doc in edge_case_docs
        ],
    }
    files = {f"epgm/any/{shard}.txt": documents for shard, documents in shards.items()}
    files |= dict.fromkeys(
        ["epgm/odd.txt", "other/tx/lossy.txt", "epgm/tx/lossy.txt.bak"], edge_case_docs
    )
    lines = [
        dict(file_path=path, line_no=n, line_text=json.dumps(doc, indent=n % 2 or None))
        for path, documents in files.items()
        for n, doc in enumerate(documents, start=1)
    ]
    data_dir = write_tables(tmp_path, graph_lines=lines)
    expected = expected_audit_rows(data_dir)
    assert {row[5] for row in expected} == {True, False}
    assert_same_rows(audit_graph_shards(spark, data_dir), expected)


def test_audit_reports_missing_elements_per_transaction(spark, tmp_path):
    payment = wire.transaction(
        [wire.tx_input("ab" * 32, 0)], [(1, wire.p2pkh(wire.COMPRESSED_PUBKEY))]
    )
    reason_by_label = {
        "tx": "tx_vertex",
        "txout": "txout_vertex",
        "PRODUCED": "produced_edge",
        "LOCKED_AT": "locked_at_edge",
        "address": "address_vertex",
        "SPENT": "spent_edges",
    }
    (tmp_path / "graph" / "all").mkdir(parents=True)
    for dropped_label in (*reason_by_label, "MINED_IN", "nothing"):
        docs = (
            doc
            for doc in make_documents(wire.block([payment]))
            if doc["Meta"]["Label"] != dropped_label
        )
        (tmp_path / "graph" / "all" / f"{dropped_label}.txt").write_text(
            "\n".join(map(json.dumps, docs))
        )
    run_graph_audit(
        spark, *(f"{tmp_path}/{name}" for name in ("graph", "report", "redo"))
    )

    expected = [
        (label, payment["txid"], [reason]) for label, reason in reason_by_label.items()
    ]
    assert_same_rows(rows_of(tmp_path / "report", "incomplete_transactions"), expected)
    expected_manifest = [(shard, None) for shard in (*reason_by_label, "MINED_IN")]
    assert_same_rows(rows_of(tmp_path / "redo", "manifest"), expected_manifest)
