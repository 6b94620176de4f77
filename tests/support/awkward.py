"""A small synthetic blockchain of edge cases: ties, duplicates, gaps, conflicts and corrupt data.

All names, keys and corrupted bytes are test data.
"""

import gzip
import json
import random

from tests.support import model, wire

START_TIMESTAMP = 1_675_100_000
KEYS = [wire.COMPRESSED_PUBKEY, wire.UNCOMPRESSED_PUBKEY] + [
    b"\x03" + bytes([n]) * 32 for n in range(22)
]
REDEEM_SCRIPT = b"\x51" + wire.push(wire.COMPRESSED_PUBKEY) + b"\x51\xae"

EDGE_CASE_LOCKING_SCRIPTS = [
    b"",
    REDEEM_SCRIPT,
    b"\x52" + wire.push(wire.COMPRESSED_PUBKEY) + b"\x51\xae",
    b"\x52"
    + wire.push(wire.COMPRESSED_PUBKEY)
    + wire.push(wire.UNCOMPRESSED_PUBKEY)
    + b"\x52\xae",
    b"\x60" + wire.push(wire.COMPRESSED_PUBKEY) * 16 + b"\x60\xae",
    wire.p2pk(b"\x05" + bytes(32)),
    wire.p2pkh(KEYS[0]) + b"\x61",
    b"\x6a" + wire.push(b"x" * 300),
    b"\x4e" + wire.number(66_000, 4) + b"\x0a" * 66_000,
    bytes(range(0x4F, 0x100)),
    b"\x76\xa9\x14" + bytes(20) + b"\x88\xac",
    b"\x76\xa9\x4c\x14" + bytes(20) + b"\x88\xac",
    b"\xa9\x14" + bytes(20) + b"\x87",
    b"\x00\x14" + bytes(20),
    b"\x00\x20" + bytes(32),
    *map(
        bytes.fromhex,
        "4c 4c00 4d01 0105 0100 0201 6a 6a0101510276 6a01ff7601ee 6a4f".split(),
    ),
]
EDGE_CASE_UNLOCKING_SCRIPTS = [
    b"",
    b"\x00",
    b"\x76",
    b"\x51",
    b"\x00" + wire.push(wire.SIGNATURE) + wire.push(REDEEM_SCRIPT),
    wire.push(wire.SIGNATURE),
    wire.push(wire.SIGNATURE) + wire.push(wire.COMPRESSED_PUBKEY)[:-1],
    wire.push(b"\x61" * 520),
    wire.push(b"\x61" * 521),
]
MINER_TAGS = [
    b"",
    b"\xff/Pool A/\xfe",
    b"/pool a/",
    b"/ab/Deep.Mine/",
    b"/\xe4bc/",
    b"/ x /\n",
]
EDGE_CASE_FILE_NAMES = [
    "_under",
    ".dot",
    "sp ace",
    "p%20+q",
    "a:b",
    "g[l]*b?{x}",
    "k=v/é",
    "new\nline",
]


def make_edge_case_tables(seed=1):
    rng = random.Random(seed)
    blocks = _make_chain(rng, 90)
    stored, incoming = blocks[:64], blocks[58:]
    addresses = sorted(
        {o["address"] for o in model.flatten_outputs(stored) if o["address"]}
    )
    reused_addresses = [model.parse_locking_script(wire.p2pk(key))[1] for key in KEYS]
    watchlist = [
        (reused_addresses[3], "007", None),
        (reused_addresses[3], "007", wire.utc(START_TIMESTAMP)),
        (reused_addresses[3], "a/b é", incoming[12]["block_time"]),
        (reused_addresses[9], "", None),
        ("1NeverSeen", "idle", None),
        (None, "007", None),
    ]
    categories = ["miner", " Miner ", "MIXER", "mixer", "", " ", None]
    return {
        **_make_graph_tables(rng, stored),
        **_make_raw_tables(rng, incoming),
        "parsed_blocks": incoming + rng.choices(incoming, k=6),
        "graph_lines": _make_line_rows(
            "epgm/folder-{}/part.txt", _make_graph_lines(rng, incoming[:8])
        ),
        "watchlist": [
            dict(watch_id=n, address=address, case_name=case, added_at=added_at)
            for n, (address, case, added_at) in enumerate(watchlist)
        ],
        "address_tags": [
            dict(
                tag_id=n,
                address=rng.choice([*addresses, None]),
                category=rng.choice(categories),
            )
            for n in range(150)
        ],
        "graph_inputs": [
            s for s in model.flatten_spends(stored + stored[:5]) if rng.random() < 0.97
        ],
    }


def _make_chain(rng, n_blocks):
    blocks, utxos, time = [], [], START_TIMESTAMP
    for height in range(n_blocks):
        time += rng.choice(
            [0, 0, 1, -700, 600, 21_600, 21_601, 86_400, 86_401, 604_800, 1_500_000]
        )
        if rng.random() < 0.1:
            time -= time % 86_400
        script = wire.number(height, 4) + rng.choice(MINER_TAGS)
        txs = [
            wire.transaction(
                [wire.tx_input(script=script)], [(10**12, _make_locking_script(rng))]
            )
        ]
        utxos.append((txs[0]["txid"], 0, 10**12))
        txs += [_make_payment(rng, utxos) for _ in range(rng.randrange(7))]
        txs += _make_peel_chain(rng, utxos) if height % 20 == 5 else []
        if blocks and rng.random() < 0.2:
            txs += rng.choice(blocks[-4:])["txs"][-1:] + txs[-1:]
        recent_hashes = [block["block_hash"] for block in blocks[-4:]] or [
            wire.ZERO_HASH
        ]
        parent = rng.choice(recent_hashes) if rng.random() < 0.3 else recent_hashes[-1]
        bits = rng.choice([0x207FFFFF] * 5 + [0x203FFFFF])
        version = rng.choice([1, -2, 2**29])
        txs = [] if height % 31 == 7 else txs
        blocks.append(wire.block(txs, parent, time, bits, height, version))
    return blocks


def _make_locking_script(rng):
    draw = rng.random()
    if draw < 0.15:
        return rng.choice(EDGE_CASE_LOCKING_SCRIPTS)
    key = (
        b"\x02" + rng.randbytes(32) if draw < 0.35 else rng.choice(KEYS + KEYS[:1] * 8)
    )
    return wire.p2pk(key) if rng.random() < 0.1 else wire.p2pkh(key)


def _make_tx_input(rng, utxo):
    standard_script = wire.push(wire.SIGNATURE) + wire.push(
        rng.choice(KEYS)
        if rng.random() < 0.15
        else b"\x02" + bytes([rng.randrange(256)]) * 32
    )
    script = (
        rng.choice(EDGE_CASE_UNLOCKING_SCRIPTS)
        if rng.random() < 0.2
        else standard_script
    )
    witness = rng.choice([[], [], [], [b""], [wire.SIGNATURE, b"", b"w" * 300]])
    return wire.tx_input(*utxo[:2], script, rng.choice([2**32 - 1, 0]), witness)


def _make_payment(rng, utxos):
    selected = rng.sample(utxos[-40:], min(len(utxos), rng.choice([1, 1, 1, 2, 3, 4])))
    for utxo in selected:
        if rng.random() < 0.9:
            utxos.remove(utxo)
    if rng.random() < 0.08 or not selected:
        selected.append((rng.randbytes(32).hex(), rng.choice([0, 2**32 - 1]), 5000))
    total = sum(utxo[2] for utxo in selected)
    output_splits = [
        [total],
        [total // 2, total // 2],
        [total // 3, total // 2, 0],
        [total // 20, total * 9 // 10],
        [total // 7] * 3 + [total // 9] * 3,
        [total + 1],
        [1, 1000, 1001, 546] * 6 + [total // 2],
        [],
    ]
    (values,) = rng.choices(output_splits, [3, 4, 3, 4, 3, 1, 1, 0.5])
    lock_time = rng.choice([0, 499_999_999, 500_000_000, 2**32 - 1])
    outputs = [(value, _make_locking_script(rng)) for value in values]
    inputs = [_make_tx_input(rng, utxo) for utxo in selected]
    tx = wire.transaction(inputs, outputs, rng.choice([1, 2, 2**32 - 1]), lock_time)
    utxos += [(tx["txid"], index, value) for index, value in enumerate(values)]
    return tx


def _make_peel_chain(rng, utxos):
    """Build a peel chain with a double spend at one step."""
    utxo, txs = max(utxos, key=lambda utxo: utxo[2]), []
    for step in range(9):
        change = utxo[2] * 19 // 20
        txs.append(
            wire.transaction(
                [_make_tx_input(rng, utxo)],
                [
                    (step, _make_locking_script(rng)),
                    (change, _make_locking_script(rng)),
                ],
            )
        )
        if step != 3:
            utxo = (txs[-1]["txid"], 1, change)
    return txs


def _make_graph_tables(rng, blocks):
    def sample_blocks():
        return [block for block in blocks if rng.random() < 0.95] + rng.choices(
            blocks, k=5
        )

    def make_tx_row(block, index, tx):
        data = model.tx_data(tx)
        return tx | {
            "block_hash": block["block_hash"],
            "tx_index": index,
            "has_witness": data["HasWitness"] != (block["nonce"] % 5 == 0),
            "n_inputs": data["NoOfInputs"],
            "n_outputs": data["NoOfOutputs"],
            "is_coinbase": data["IsCoinBase"],
            "total_out": data["TotalOut"],
            "coinbase_script": data.get("Script"),
        }

    def add_script_columns(row):
        script = row["script"]
        return row | {
            "script_length": len(script),
            "script_text": model.script_text(script),
        }

    def maybe_set_null(row, column):
        return row | {column: None} if row["txid"].endswith("0") else row

    return {
        "graph_blocks": sample_blocks(),
        "graph_txs": [
            make_tx_row(b, *indexed_tx)
            for b in sample_blocks()
            for indexed_tx in enumerate(b["txs"])
        ],
        "graph_txouts": [
            maybe_set_null(add_script_columns(o), "address")
            for o in model.flatten_outputs(sample_blocks())
        ],
        "graph_spends": [
            maybe_set_null(add_script_columns(spend), "signer_address")
            for spend in model.flatten_spends(sample_blocks())
        ],
    }


def _make_raw_tables(rng, blocks):
    intact_blocks = [
        wire.block_bytes(block) for block in blocks + _make_edge_case_blocks()
    ]
    first_block = intact_blocks[0]
    corrupt_blocks = [
        first_block[:79],
        first_block[:80],
        first_block[:-1],
        first_block + b"surplus",
        first_block[:80] + b"\xff" * 9,
        first_block[:80] + b"\x00",
        first_block[:85] + b"\x00\x02" + first_block[85:],
        first_block[:122] + b"\xff" * 9 + first_block[123:],
        first_block[:72] + bytes(4) + first_block[76:],
        first_block[:68] + b"\xff" * 8 + first_block[76:],
    ]
    valid_record = wire.record(first_block)
    files = [
        b"",
        b"not a block file",
        b"".join(map(wire.record, intact_blocks)),
        b"".join(map(wire.record, corrupt_blocks)),
        wire.record(b"") + valid_record + valid_record,
        valid_record + bytes(40),
        valid_record + b"\xff" + valid_record,
        valid_record + b"\xf9\x00",
        valid_record + wire.MAGIC[:3],
        valid_record + wire.MAGIC,
        valid_record + wire.MAGIC + b"\x00\x00\x00\x80",
        valid_record + valid_record[:-1],
    ]
    files = {f"blocks/blk{n}.dat": content for n, content in enumerate(files)}
    files |= {
        name: wire.record(raw) for name, raw in zip(EDGE_CASE_FILE_NAMES, intact_blocks)
    }
    files["odd),Failure(name"] = valid_record[:-1]

    text = first_block.hex()
    lines = [raw.hex() for raw in intact_blocks + corrupt_blocks]
    lines += [
        "",
        " ",
        "\r",
        text.upper(),
        text[:-1],
        text + "\r",
        "zz" + text,
        text + "é",
        "٠٠",
    ]
    rng.shuffle(lines)
    shards = [
        wire.shard(*lines),
        wire.shard(),
        wire.shard("", ""),
        wire.shard(text) + wire.shard(lines[0]),
        gzip.compress(b"\xff\xfe\n\n" + text.encode()),
        wire.shard(*lines)[:-5],
        wire.shard(text)[:-8] + bytes(8),
        b"plain text",
        b"",
        None,
    ]
    shards = {f"output/part-{n}.gz": content for n, content in enumerate(shards)}
    shards |= {
        f"output/{name}.gz": wire.shard(text) for name in ["", *EDGE_CASE_FILE_NAMES]
    }
    shards |= dict.fromkeys(
        ["output/a.GZ", "output/a.gz.crc", "output_old/a.gz"], wire.shard(text)
    )
    return {
        "block_files": _make_archive_rows(files),
        "shard_objects": _make_archive_rows(shards),
        "hex_lines": _make_line_rows("output/part-{}", lines + lines[:20]),
    }


def _make_edge_case_blocks():
    """Build blocks with multi-byte counts, invalid amounts, and valid/invalid witness commitments."""
    many_txs = [
        wire.transaction([wire.tx_input(script=wire.number(n, 2))], [])
        for n in range(253)
    ]
    invalid_amount_txs = [
        wire.transaction([], [(value, b"")]) for value in (-5, 2**63 - 1, 2**63 - 2)
    ]
    segwit_tx = wire.transaction(
        [wire.tx_input("ab" * 32, 1, witness=[b"item"])], [(1, b"")]
    )
    witness_root = wire.merkle_root(
        [bytes(32), wire.double_sha(wire.transaction_bytes(segwit_tx))]
    )
    valid_commitment = bytes.fromhex("6a24aa21a9ed") + wire.double_sha(
        witness_root + bytes(32)
    )
    invalid_commitment = valid_commitment[:6] + bytes(32)

    def make_segwit_block(witness, *scripts):
        coinbase = wire.transaction(
            [wire.tx_input(witness=witness)], [(0, s) for s in scripts]
        )
        return wire.block([coinbase, segwit_tx])

    return [
        wire.genesis(),
        wire.block(many_txs),
        wire.block(invalid_amount_txs),
        make_segwit_block(
            [bytes(32)],
            invalid_commitment,
            valid_commitment + b"more",
            valid_commitment[:-1],
        ),
        make_segwit_block([bytes(32)], valid_commitment, invalid_commitment),
        make_segwit_block([], valid_commitment),
    ]


def _make_graph_lines(rng, blocks):
    documents = [doc for block in blocks + blocks[:2] for doc in model.documents(block)]
    documents += [
        model.document("PREVIOUS", None, ends=(b["block_hash"], b["prev_block_hash"]))
        for b in blocks
    ]
    lines = [
        json.dumps(
            doc | {"Id": doc["Id"] or rng.randbytes(11).hex()},
            sort_keys=rng.random() < 0.5,
        )
        for doc in documents
        if rng.random() < 0.9
    ]
    prefix = '{"Id":"x","Meta":{"Label":"txout"}'
    suffixes = r"""
        } }} },{} }{} }junk ,} ,"Data":null} ,"Data":[1]} ,"Data":"text"} ,"Source":"s"}
        ,"Data":{"Value":"many","ScriptLength":7}} ,"Data":{"Value":1.5,"ScriptLength":3000000000}}
        ,"Data":{"Value":[1],"Script":{},"ScriptLength":2}} ,"Data":{"Value":NaN}} ,'Note':1}
        ,"Data":{"Value":1} ,"Note":tru} ,"Note":"\x"} ,"_end":1} ,"_end":1}} ,"Id":null}
        ,"Id":"é"} ,"Data":{"Value":01}} ,"Data":{"TotalOut":4,"Time":"2023"}}
    """.split()
    lines += [
        prefix,
        *(prefix + suffix for suffix in suffixes),
        f" \t{prefix}}} \r",
        f"[{prefix}}}]",
    ]
    lines += [
        "",
        " ",
        "null",
        "7",
        '"text"',
        "{}",
        "{ }",
        "{",
        "}",
        '{"Id":"x","Meta":"tx"}',
    ]
    lines += ['{"Id":"x","Meta":{"Label":"TX"}}', '{"id":"x","Meta":{"Label":"tx"}}']
    lines += ['{"Id":"x","Meta":{"Label":"SPENT"},"Source":"s","Target":null}']
    times = ["2023-07-01T10:05:09+02:00", "2023-13-01T00:00:00+00:00", "yesterday", 5]
    return lines + [
        json.dumps(model.document("block", "b", {"Time": time})) for time in times
    ]


def _make_archive_rows(contents_by_path):
    modified_at = wire.utc(START_TIMESTAMP)
    return [
        dict(
            file_path=path,
            modified_at=modified_at,
            file_size=len(data or b""),
            file_bytes=data,
        )
        for path, data in contents_by_path.items()
    ]


def _make_line_rows(path_template, lines):
    return [
        dict(file_path=path_template.format(n % 3), line_no=n // 3 + 1, line_text=text)
        for n, text in enumerate(lines)
    ]
