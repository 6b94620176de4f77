"""Test vertices, edges and documents of decoded blocks against the Python reference model."""

import json
import re
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import takewhile

from ledgerloom.analytics import script_usage
from ledgerloom.plans import elements
from tests.support import model, wire
from tests.support.tables import assert_same_rows, collect, rows_of


def blocks(data_dir):
    return rows_of(data_dir, "parsed_blocks")


def documents(data_dir, label=None):
    all_docs = (doc for block in blocks(data_dir) for doc in model.documents(block))
    return [doc for doc in all_docs if label in (None, doc["Meta"]["Label"])]


def test_txout_vertices(spark, data_dir):
    expected = [
        (d["Id"], d["Id"][:64], *d["Data"].values())
        for d in documents(data_dir, "txout")
    ]
    assert_same_rows(elements.txout_vertices(spark, data_dir), expected)


def test_resolve_output_addresses(spark, data_dir):
    expected = [
        (
            f"{output['txid']}-{output['output_index']}",
            *model.parse_locking_script(output["script"]),
        )
        for output in model.flatten_outputs(blocks(data_dir))
    ]
    assert_same_rows(elements.resolve_output_addresses(spark, data_dir), expected)


def test_address_vertices(spark, data_dir):
    expected = [
        (d["Id"], d["Data"].get("Public_Key")) for d in documents(data_dir, "address")
    ]
    assert_same_rows(elements.address_vertices(spark, data_dir), expected)
    deduplicated = dict(sorted(expected, key=lambda row: row[1] or ""))
    assert_same_rows(
        elements.address_vertices(spark, data_dir, distinct=True), deduplicated.items()
    )


def test_locked_at_edges(spark, data_dir):
    expected = [(d["Source"], d["Target"]) for d in documents(data_dir, "LOCKED_AT")]
    assert_same_rows(elements.locked_at_edges(spark, data_dir).drop("id"), expected)


def test_spent_edges(spark, data_dir):
    expected = [
        (*model.envelope(d)[1:], *d["Data"].values())
        for d in documents(data_dir, "SPENT")
    ]
    assert_same_rows(elements.spent_edges(spark, data_dir), expected)


def test_elements_to_json(spark, data_dir):
    def to_canonical_json(doc):
        rounded = json.loads(
            json.dumps(doc), parse_float=lambda text: f"{float(text):.9e}"
        )
        return json.dumps(rounded, sort_keys=True)

    rows = collect(elements.elements_to_json(spark, data_dir))
    edges_by_generated_id = {}
    for row in rows:
        doc = json.loads(row["document"])
        if row["id"] is None:
            edge = row["label"], row["src"], row["dst"]
            assert re.fullmatch("[A-Za-z0-9+/]{22}", doc["Id"])
            assert edges_by_generated_id.setdefault(doc["Id"], edge) == edge
            doc["Id"] = None
        row["document"] = to_canonical_json(doc)
    expected = [
        (*model.envelope(doc), ",".join(sorted(doc["Data"])), to_canonical_json(doc))
        for doc in documents(data_dir)
    ]
    assert_same_rows(rows, expected)


def test_elements_by_label(spark, awkward_dir):
    expected = Counter(doc["Meta"]["Label"] for doc in documents(awkward_dir))
    n_bytes = Counter()
    for row in collect(elements.elements_to_json(spark, awkward_dir)):
        n_bytes[row["label"]] += len(f"{row['document']}\n".encode())
    counts = elements.elements_by_label(spark, awkward_dir)
    assert_same_rows(
        counts, [(label, n, n_bytes[label]) for label, n in expected.items()]
    )


def test_summary_nodes(spark, data_dir):
    def to_canonical_json(node):
        return json.dumps(node, sort_keys=True)

    rows = collect(elements.summary_nodes(spark, data_dir))
    nodes = [node for block in blocks(data_dir) for node in model.summary_nodes(block)]
    assert_same_rows(
        [
            row | {"document": to_canonical_json(json.loads(row["document"]))}
            for row in rows
        ],
        [(node["label"], node["id"], to_canonical_json(node)) for node in nodes],
    )


def get_script_type(script):
    patterns = {
        "p2sh": "a914.{40}87",
        "p2wpkh": "0014.{40}",
        "p2wsh": "0020.{64}",
        "data": "6a.*",
    }
    for name, pattern in patterns.items():
        if re.fullmatch(pattern, script.hex()):
            return name
    keys = [
        data
        for kind, data in model.tokens(script)
        if kind == "push" and model.is_public_key(data)
    ]
    for m in range(1, len(keys) + 1 if len(keys) <= 16 else 0):
        if script == bytes(
            [0x50 + m, *b"".join(map(wire.push, keys)), 0x50 + len(keys), 0xAE]
        ):
            return "multisig"
    return model.parse_locking_script(script)[0]


def test_script_type_adoption(spark, data_dir):
    amounts = defaultdict(list)
    weekly_counts = Counter()
    for output in model.flatten_outputs(model.distinct_blocks(blocks(data_dir))):
        day = output["block_time"].date()
        week = day - timedelta(days=day.weekday())
        amounts[week, get_script_type(output["script"])].append(output["satoshi"])
        weekly_counts[week] += 1
    expected = [
        (*key, len(v), sum(v), len(v) / weekly_counts[key[0]])
        for key, v in amounts.items()
    ]
    assert_same_rows(script_usage.script_type_adoption(spark, data_dir), expected)


def test_data_carrier_prefixes(spark, data_dir):
    latest_first = sorted(
        blocks(data_dir), key=lambda block: block["block_time"], reverse=True
    )
    outputs = {
        (o["txid"], o["output_index"]): o for o in model.flatten_outputs(latest_first)
    }
    rows_by_prefix = defaultdict(list)
    for output in outputs.values():
        if output["script"].startswith(b"\x6a"):
            pushes = takewhile(
                lambda token: token[0] == "push", model.tokens(output["script"])[1:]
            )
            payload = b"".join(data for _, data in pushes)
            rows_by_prefix[payload[:4].hex()].append(
                (len(payload), output["satoshi"], output["block_time"])
            )
    expected = []
    for prefix, rows in rows_by_prefix.items():
        sizes, amounts, times = zip(*rows)
        metrics = len(rows), sum(sizes), max(sizes), sum(amounts)
        expected.append((prefix, *metrics, min(times), max(times)))
    assert_same_rows(script_usage.data_carrier_prefixes(spark, data_dir), expected)
