"""Test the block file, shard and hex line stages against the pure Python reference model."""

import gzip
from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from ledgerloom.plans import (
    chain_tables,
    decoded,
    extraction,
    graph_build,
    hex_blocks,
    manifest_build,
    summary_export,
)
from ledgerloom.plans.linearization import linearize_block_files
from ledgerloom.sources import shards as shard_source
from ledgerloom.sources.tables import read_table
from ledgerloom.streaming.block_store import stream_block_files
from ledgerloom.streaming.shard_ingest import ingest_shards, repair_shards
from tests.support import model, wire
from tests.support.tables import assert_same_rows, collect, rows_of, write_tables


def parse_block_files(data_dir):
    """Return `(path, status, payloads by offset)` for each block file, sorted by path."""
    files = sorted(rows_of(data_dir, "block_files"), key=lambda row: row["file_path"])
    return [
        (row["file_path"], *model.parse_block_file(row["file_bytes"])) for row in files
    ]


def records(data_dir):
    return [
        (path, *record)
        for path, _, payloads in parse_block_files(data_dir)
        for record in payloads.items()
    ]


def shards(data_dir):
    return model.shard_lines(rows_of(data_dir, "shard_objects"))


def shard_lines(data_dir):
    shard_items = shards(data_dir).items()
    return [
        (path, *line) for path, lines in shard_items if lines for line in lines.items()
    ]


def hex_lines(data_dir):
    return sorted(
        tuple(row.values())
        for row in rows_of(data_dir, "hex_lines")
        if row["line_text"]
    )


def decode_valid_lines(lines):
    """Return `(path, line number, block)` for each line that decodes successfully."""
    decoded_rows = (
        (path, n, model.decode(model.decode_hex_line(text))) for path, n, text in lines
    )
    return [row for row in decoded_rows if row[2]]


def copies_by_hash(block_rows):
    copies = defaultdict(list)
    for row in block_rows:
        copies[row[2]["block_hash"]].append(row)
    return copies


def test_split_blocks(spark, data_dir):
    expected = [
        (path, offset, len(raw), raw) for path, offset, raw in records(data_dir)
    ]
    assert_same_rows(extraction.split_blocks(spark, data_dir), expected)


def test_audit_block_files(spark, data_dir):
    expected = []
    for row in rows_of(data_dir, "block_files"):
        status, payloads = model.parse_block_file(row["file_bytes"])
        size = sum(map(len, payloads.values()))
        trailing_bytes = row["file_bytes"][size + 8 * len(payloads) :]
        trailing_stats = (
            (len(trailing_bytes), any(trailing_bytes))
            if status == "ok"
            else (None, None)
        )
        expected.append(
            (row["file_path"], status, len(payloads), size, *trailing_stats)
        )
    assert_same_rows(extraction.audit_block_files(spark, data_dir), expected)


def test_extract_blocks(spark, data_dir):
    lines = [raw.hex().encode() for *_, raw in records(data_dir)]
    expected = [("block", sha256(line).hexdigest(), len(line)) for line in lines]
    expected += [
        ("error", path, None)
        for path, status, _ in parse_block_files(data_dir)
        if status != "ok"
    ]
    assert_same_rows(extraction.extract_blocks(spark, data_dir, shards=7), expected)


def test_hex_shard_sizes(spark, data_dir):
    sizes = collect(extraction.hex_shard_sizes(spark, data_dir, 7))
    blocks = records(data_dir)
    assert sorted(row["n_blocks"] for row in sizes) == sorted(
        len(blocks[n::7]) for n in range(7)
    )
    assert sum(row["n_digits"] for row in sizes) == sum(
        2 * len(raw) for *_, raw in blocks
    )


@pytest.mark.parametrize("shards, sizes", [(2, [2, 3]), (5, [1] * 5), (1800, [1] * 5)])
def test_shards_are_balanced_and_have_no_sidecar_files(spark, tmp_path, shards, sizes):
    # Synthetic payloads; extraction does not decode them.
    payloads = [b"", b"\x01", b"\x01", b"\xab\xcd", b"\xff"]
    node_dir = tmp_path / "node"
    output_dir = tmp_path / "output"
    node_dir.mkdir()
    (node_dir / "blk0.dat").write_bytes(b"".join(map(wire.record, payloads)))
    extraction.run_extraction(
        spark, str(node_dir), str(output_dir), str(tmp_path / "errors"), shards
    )

    files = [file for file in output_dir.iterdir() if file.name != "_SUCCESS"]
    lines = [gzip.decompress(file.read_bytes()).decode().splitlines() for file in files]
    assert sorted(map(len, lines)) == sizes
    assert sorted(sum(lines, [])) == [payload.hex() for payload in payloads]


def test_read_hex_blocks(spark, data_dir):
    assert_same_rows(extraction.read_hex_blocks(spark, data_dir), shard_lines(data_dir))


def test_reconcile_files_and_shards(spark, data_dir):
    file_counts = Counter(raw for *_, raw in records(data_dir))
    shard_counts = Counter(
        model.decode_hex_line(text) for *_, text in shard_lines(data_dir)
    )
    expected = []
    for raw in filter(None, file_counts | shard_counts):
        n_in_files = file_counts[raw]
        n_in_shards = shard_counts[raw]
        match_status = "matched" if n_in_files == n_in_shards else "count_differs"
        status = (
            match_status
            if n_in_files and n_in_shards
            else "files_only" if n_in_files else "shards_only"
        )
        expected.append(
            (sha256(raw).hexdigest(), len(raw), n_in_files, n_in_shards, status)
        )
    assert_same_rows(extraction.reconcile_files_and_shards(spark, data_dir), expected)


def test_decode_hex_lines(spark, data_dir):
    rows = collect(hex_blocks.decode_hex_lines(spark, data_dir))
    assert_same_rows(
        [(row["file_path"], row["line_no"], wire.block_bytes(row)) for row in rows],
        [
            (path, n, wire.block_bytes(block))
            for path, n, block in decode_valid_lines(hex_lines(data_dir))
        ],
    )


def test_quarantine_blocks(spark, data_dir):
    expected = []
    for path, line_no, text in hex_lines(data_dir):
        if not model.decode(raw := model.decode_hex_line(text)):
            is_hex = set(text) <= set("0123456789abcdefABCDEF")
            reason = "bad_block" if raw else "odd_length" if is_hex else "not_hex"
            expected.append((path, line_no, text, reason, True))
    rejected_df = hex_blocks.quarantine_blocks(spark, data_dir)
    assert_same_rows(
        rejected_df.withColumn("message", rejected_df.message != ""), expected
    )


def test_identify_blocks(spark, data_dir):
    headers = [(path, n, text[:160] + "00") for path, n, text in hex_lines(data_dir)]
    fields = "block_hash prev_block_hash merkle_root block_version block_time bits nonce".split()
    expected = [
        (
            path,
            n,
            *map(row.get, fields),
            int(row["block_hash"], 16) <= model.target(row["bits"]),
        )
        for path, n, row in decode_valid_lines(headers)
    ]
    assert_same_rows(hex_blocks.identify_blocks(spark, data_dir), expected)


def test_identify_transactions(spark, data_dir):
    expected = []
    for path, n, block in decode_valid_lines(hex_lines(data_dir)):
        for index, tx in enumerate(block["txs"]):
            wtxid = wire.double_sha(tx["raw"])[::-1].hex()
            size = len(tx["raw"])
            weight = size + 3 * len(tx["stripped"])
            expected.append(
                (path, n, index, block["block_hash"], tx["txid"], wtxid, size, weight)
            )
    assert_same_rows(hex_blocks.identify_transactions(spark, data_dir), expected)


def test_block_totals(spark, data_dir):
    expected = []
    for block_hash, copies in copies_by_hash(
        decode_valid_lines(hex_lines(data_dir))
    ).items():
        block = copies[0][2]
        txs = [model.tx_data(tx) for tx in block["txs"]]
        metrics = ("NoOfInputs", "NoOfOutputs", "HasWitness", "TotalOut")
        totals = (sum(tx[name] for tx in txs) for name in metrics)
        expected.append(
            (block_hash, block["block_time"], len(copies), len(txs), *totals)
        )
    assert_same_rows(hex_blocks.block_totals(spark, data_dir), expected)


def witness_ok(txs):
    scripts = [output["script"] for tx in txs[:1] for output in tx["outputs"]]
    commitments = [
        s[6:38] for s in scripts if s[:6].hex() == "6a24aa21a9ed" and len(s) >= 38
    ]
    if not commitments:
        return None
    root = wire.merkle_root(
        [bytes(32)] + [wire.double_sha(tx["raw"]) for tx in txs[1:]]
    )
    witness_items = [
        item for spend in txs[0]["inputs"][:1] for item in spend["witness"][:1]
    ]
    return any(
        wire.double_sha(root + item) == commitments[-1] for item in witness_items
    )


def merkle_ok(block):
    root = wire.merkle_root([wire.double_sha(tx["stripped"]) for tx in block["txs"]])
    return root == bytes.fromhex(block["merkle_root"])[::-1]


def test_verify_block_commitments(spark, data_dir):
    expected = [
        (path, n, block["block_hash"], merkle_ok(block), witness_ok(block["txs"]))
        for path, n, block in decode_valid_lines(hex_lines(data_dir))
    ]
    assert_same_rows(hex_blocks.verify_block_commitments(spark, data_dir), expected)


def test_linearize_block_files(spark, data_dir):
    valid_blocks = {}
    for *_, raw in records(data_dir):
        block = model.decode(raw)
        if block and int(block["block_hash"], 16) <= model.target(block["bits"]):
            if merkle_ok(block) and witness_ok(block["txs"]) is not False:
                valid_blocks.setdefault(block["block_hash"], block | {"payload": raw})

    def get_root_and_height(block_hash):
        height = 0
        while valid_blocks[block_hash]["prev_block_hash"] in valid_blocks:
            block_hash = valid_blocks[block_hash]["prev_block_hash"]
            height = height + 1
        return block_hash, height

    best_chain_hashes = [
        row[0] for row in model.best_chains(list(valid_blocks.values())) if row[3]
    ]
    expected = []
    total_bytes = 0
    file_offsets = Counter()
    for block_hash in sorted(best_chain_hashes, key=get_root_and_height):
        raw = valid_blocks[block_hash]["payload"]
        file_no = total_bytes // 5000
        position = *get_root_and_height(block_hash), file_no, file_offsets[file_no]
        expected.append((block_hash, *position, sha256(raw).hexdigest()))
        file_offsets[file_no] += 8 + len(raw)
        total_bytes += 8 + len(raw)
    assert_same_rows(linearize_block_files(spark, data_dir, file_bytes=5000), expected)


def test_load_chain_tables(spark, data_dir):
    counts, satoshi = Counter(), Counter()
    for (_, _, block), *_ in copies_by_hash(
        decode_valid_lines(hex_lines(data_dir))
    ).values():
        month = block["block_time"].date().replace(day=1)
        counts["blocks", month] += 1
        for tx in block["txs"]:
            counts["transactions", month] += 1
            counts["inputs", month] += len(tx["inputs"])
            counts["outputs", month] += len(tx["outputs"])
            satoshi["outputs", month] += sum(
                output["satoshi"] for output in tx["outputs"]
            )
    expected = [(*key, n, satoshi.get(key)) for key, n in counts.items() if n]
    assert_same_rows(chain_tables.load_chain_tables(spark, data_dir), expected)


def test_build_graph(spark, data_dir):
    expected = [
        (*model.envelope(doc), doc["Data"].get("Value", doc["Data"].get("TotalOut")))
        for *_, block in decode_valid_lines(shard_lines(data_dir))
        for doc in model.documents(block)
    ]
    assert_same_rows(graph_build.build_graph(spark, data_dir), expected)


def test_files_to_graph(spark, data_dir):
    null_fields = (None, None, None)
    failed_paths = [
        path for path, status, _ in parse_block_files(data_dir) if status != "ok"
    ]
    expected = [(path, "failed_file", *null_fields) for path in failed_paths]
    for path, _, raw in records(data_dir):
        if block := model.decode(raw):
            expected += [(path, *model.envelope(doc)) for doc in model.documents(block)]
        elif raw:
            expected.append((path, "rejected", *null_fields))
    assert_same_rows(graph_build.files_to_graph(spark, data_dir), expected)


def test_files_to_summary_nodes(spark, data_dir):
    expected = []
    for path, status, payloads in parse_block_files(data_dir):
        blocks = [model.decode(raw) for raw in payloads.values()]
        if status != "ok" or not all(blocks):
            expected.append(("error", path, None, None))
            continue
        nodes = [node for block in blocks for node in model.summary_nodes(block)]
        expected += [
            (n["label"], n["id"], *prop) for n in nodes for prop in n["props"].items()
        ]
    assert_same_rows(summary_export.files_to_summary_nodes(spark, data_dir), expected)


def expected_shard_counts(data_dir):
    expected = []
    for path, lines in shards(data_dir).items():
        blocks = [
            model.decode(model.decode_hex_line(text)) for text in (lines or {}).values()
        ]
        counts = Counter(
            d["Meta"]["Label"] for b in blocks if b for d in model.documents(b)
        )
        counts["rejected"] = blocks.count(None)
        labels = [*model.VERTEX_LABELS, *model.EDGE_LABELS, "rejected"]
        labels = ["broken"] if lines is None else labels
        expected += [(path, label, counts[label]) for label in labels]
    return expected


def test_ingest_shards(spark, data_dir):
    assert_same_rows(ingest_shards(spark, data_dir), expected_shard_counts(data_dir))


def parse_envelopes(lines):
    """Return the document envelopes decoded from `lines`, with None for each rejected line."""
    blocks = (model.decode(model.decode_hex_line(text)) for text in lines if text)
    return [
        e
        for b in blocks
        for e in (map(model.envelope, model.documents(b)) if b else [None])
    ]


def test_build_from_manifest(spark, data_dir):
    expected = []
    null_fields = (None, None, None)
    lines_by_shard = shards(data_dir)
    for row in rows_of(data_dir, "shard_objects"):
        if (path := row["file_path"]) in lines_by_shard:
            shard_key = 1 if str(row["modified_at"]) < "2024-03-01" else 2, path
            lines = lines_by_shard[path]
            envelopes = [
                e or ("rejected", *null_fields)
                for e in parse_envelopes((lines or {}).values())
            ]
            placeholder = [("broken" if lines is None else "empty", *null_fields)]
            expected += [
                (*shard_key, *envelope) for envelope in envelopes or placeholder
            ]
    assert_same_rows(manifest_build.build_from_manifest(spark, data_dir), expected)


def test_verify_graph_files(spark, sample_dir):
    expected = [(*row, True) for row in expected_shard_counts(sample_dir) if row[2]]
    result = manifest_build.verify_graph_files(spark, sample_dir)
    assert_same_rows(result.drop("name", "n_bytes"), expected)


def test_retire_graph_labels(spark, sample_dir):
    objects = rows_of(sample_dir, "shard_objects")
    older_paths = {
        row["file_path"] for row in objects if str(row["modified_at"]) < "2024-03-01"
    }
    expected = [
        (
            path,
            label,
            n,
            0 if path in older_paths and label in ("address", "LOCKED_AT") else n,
        )
        for path, label, n in expected_shard_counts(sample_dir)
    ]
    assert any(before != after for *_, before, after in expected)
    assert_same_rows(manifest_build.retire_graph_labels(spark, sample_dir), expected)


def test_repair_shards(spark, data_dir):
    expected, lines_by_shard = [], shards(data_dir)
    for row in rows_of(data_dir, "shard_objects"):
        if (path := row["file_path"]) not in lines_by_shard:
            continue
        content = row["file_bytes"]
        is_valid = lines_by_shard[path] is not None
        is_uncompressed = content is not None and not content.startswith(b"\x1f\x8b")
        text = (
            gzip.decompress(content)
            if is_valid
            else content if is_uncompressed else b""
        )
        lines = text.decode(errors="replace").split("\n")
        trimmed_lines = [line.strip(" \r") for line in lines]
        outcome = (
            "redone"
            if is_uncompressed or trimmed_lines != lines
            else "kept" if is_valid else "broken"
        )
        before_and_after = parse_envelopes(lines if is_valid else []), parse_envelopes(
            trimmed_lines
        )
        n_rejected = [envelopes.count(None) for envelopes in before_and_after]
        expected.append(
            (
                path,
                outcome,
                *(len(e) - n for e, n in zip(before_and_after, n_rejected)),
                *n_rejected,
            )
        )
    assert_same_rows(repair_shards(spark, data_dir), expected)


def test_shard_exceeding_buffer_limit_yields_same_lines(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(shard_source, "HELD_BYTES", 1000)
    assert_same_rows(
        extraction.read_hex_blocks(spark, awkward_dir), shard_lines(awkward_dir)
    )


def test_rebalancing_skewed_shards_preserves_lines(spark, data_dir, monkeypatch):
    monkeypatch.setattr(decoded, "_uneven", lambda _: True)
    shards_df = shard_source.filter_shards(read_table(spark, data_dir, "shard_objects"))
    assert_same_rows(
        decoded.rebalance_lines(shards_df),
        collect(shard_source.decompress_shards(shards_df)),
    )


def test_handles_object_keys_that_are_invalid_file_paths(spark, tmp_path):
    raw = wire.block_bytes(wire.genesis())
    timestamp = wire.utc(0)
    names = [
        "output",
        "output/a.gz",
        "output/a.gz/b._COPYING_",
        f"output/{'漢' * 300}\n.gz",
    ]

    def make_object_rows(content):
        contents = {**dict.fromkeys(names, content), "output/../_cut.gz": content[:-1]}
        return [
            dict(
                file_path=name,
                modified_at=timestamp,
                file_size=len(data),
                file_bytes=data,
            )
            for name, data in contents.items()
        ]

    block_files = make_object_rows(wire.record(raw))
    shard_objects = make_object_rows(wire.shard(raw.hex()))
    data_dir = write_tables(
        tmp_path, block_files=block_files, shard_objects=shard_objects
    )
    test_extract_blocks(spark, data_dir)
    test_build_graph(spark, data_dir)
    test_files_to_graph(spark, data_dir)
    test_files_to_summary_nodes(spark, data_dir)
    test_ingest_shards(spark, data_dir)
    test_stream_block_files(spark, data_dir)


def test_stream_block_files(spark, data_dir):
    blocks = decode_valid_lines(
        (path, offset, raw.hex()) for path, offset, raw in records(data_dir)
    )
    expected = [
        (
            block_hash,
            path,
            offset,
            block["block_time"],
            len(block["txs"]),
            1 + len(duplicates),
        )
        for block_hash, ((path, offset, block), *duplicates) in copies_by_hash(
            blocks
        ).items()
    ]
    assert_same_rows(stream_block_files(spark, data_dir), expected)
