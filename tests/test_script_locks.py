"""Test address derivation and script recovery for script-hash and witness outputs."""

import re
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from pyspark.sql.functions import col, unhex

from ledgerloom.analytics.hidden_scripts import reveal_hidden_scripts
from ledgerloom.cli import main
from ledgerloom.functions.addresses import witness_address
from ledgerloom.plans.address_backfill import (
    backfill_script_addresses,
    write_backfilled_graph,
)
from tests.support import model, wire
from tests.support.tables import COLUMNS, assert_same_rows, rows_of, write_tables

# Test vectors from BIP 173 and BIP 350: (version, program, address).
WITNESS_EXAMPLES = [
    (
        0,
        "751e76e8199196d454941c45d1b3a323f1433bd6",
        "bc1qw508d6qejxtdg4y5r3zarvary0c5xw7kv8f3t4",
    ),
    (
        0,
        "1863143c14c5166804bd19203356da136c985678cd4d27a1b8c6329604903262",
        "bc1qrp33g0q5c5txsp9arysrx4k6zdkfs4nce4xj0gdcccefvpysxf3qccfmv3",
    ),
    (
        1,
        "79be667ef9dcbbac55a06295ce870b07029bfcdb2dce28d959f2815b16f81798",
        "bc1p0xlxvlhemja6c4dqv22uapctqupfhlxm9h8z3k2e72q4k9hcz7vqzk5jj0",
    ),
    (16, "751e", "bc1sw50qgdz25j"),
    (0, None, None),
]


def reference_bech32(version, program):
    bits = "".join(f"{byte:08b}" for byte in program)
    digits = [version] + [
        int(bits[n : n + 5].ljust(5, "0"), 2) for n in range(0, len(bits), 5)
    ]
    checksum = 0
    for digit in [1, 3, 3, 0, 2, 3, *digits, 0, 0, 0, 0, 0, 0]:
        checksum = checksum << 5 | digit
    generator_multiples = 0x7B6A57B2, 0xA6508E6D, 0x11EA119FA, 0x23D4233DD, 0x42A1462B3
    while (excess_bits := checksum.bit_length() - 31) >= 0:
        checksum ^= (
            generator_multiples[excess_bits % 5] << excess_bits - excess_bits % 5
        )
    checksum ^= 0x2BC830A3 if version else 1
    digits += [checksum >> shift & 31 for shift in range(25, -1, -5)]
    return "bc1" + "".join(
        "qpzry9x8gf2tvdw0s3jn54khce6mua7l"[digit] for digit in digits
    )


def script_type_and_address(output):
    length_and_script = f"{output['script_length']} {output['script_text']}"
    if output["address"] is not None:
        return "kept", output["address"]
    if match := re.fullmatch(
        "23 OP_HASH160 ([0-9a-f]{40}) OP_EQUAL", length_and_script
    ):
        return "p2sh", model.base58_check(b"\5" + bytes.fromhex(match[1]))
    for script_type, version, size in (
        ("p2wpkh", 0, 20),
        ("p2wsh", 0, 32),
        ("p2tr", 1, 32),
    ):
        if match := re.fullmatch(
            f"{size + 2} {version} ([0-9a-f]{{{2 * size}}})", length_and_script
        ):
            return script_type, reference_bech32(version, bytes.fromhex(match[1]))
    return "none", None


def expected_backfill_rows(data_dir):
    rows = rows_of(data_dir, "graph_txouts")
    outputs = {
        (row["txid"], row["output_index"]): script_type_and_address(row) for row in rows
    }
    n_signed = Counter()
    for _, *outpoint, signer, _ in {
        tuple(row.values()) for row in rows_of(data_dir, "graph_spends")
    }:
        kind, address = outputs.get(tuple(outpoint), ("none", None))
        is_backfilled = signer is None and kind != "kept"
        n_signed[tuple(outpoint)] += kind != "none" and (
            signer == address or is_backfilled
        )
    return [
        (*outpoint, address, kind, n_signed[outpoint])
        for outpoint, (kind, address) in outputs.items()
    ]


def p2sh(script):
    return b"\xa9\x14" + wire.hash160(script) + b"\x87"


def p2wsh(script):
    return b"\x00\x20" + sha256(script).digest()


def describe_script(script):
    """Return the script type and, for multisig, the required signature count and public keys."""
    pushes = [value for _, value in model.tokens(script)[1:-2]]
    if pushes and all(
        isinstance(key, bytes) and model.is_public_key(key) for key in pushes
    ):
        expected_suffix = b"".join(map(wire.push, pushes)) + bytes(
            [0x50 + len(pushes), 0xAE]
        )
        if script[1:] == expected_suffix and 1 <= script[0] - 0x50 <= len(pushes) <= 16:
            return "multisig", script[0] - 0x50, [key.hex() for key in pushes]
    patterns = {
        "p2sh": "a914.{40}87",
        "p2wpkh": "0014.{40}",
        "p2wsh": "0020.{64}",
        "data": "6a.*",
    }
    matching_types = (
        name
        for name, pattern in patterns.items()
        if re.fullmatch(pattern, script.hex())
    )
    return next(matching_types, model.parse_locking_script(script)[0]), None, None


def expected_revealed_scripts(data_dir):
    blocks = rows_of(data_dir, "parsed_blocks")
    preimages = {}
    amounts_by_script = defaultdict(dict)
    for spend in model.flatten_spends(blocks):
        tokens = model.tokens(spend["script"])
        pushes = (
            [value for _, value in tokens]
            if all(kind == "push" for kind, _ in tokens)
            else []
        )
        for candidate in spend["witness"][-1:] + pushes[-1:]:
            preimages |= {p2sh(candidate): candidate, p2wsh(candidate): candidate}
    for output in model.flatten_outputs(blocks):
        amounts_by_script[output["script"]][output["txid"], output["output_index"]] = (
            output["satoshi"]
        )
    for locking_script, amounts in amounts_by_script.items():
        script_type = describe_script(locking_script)[0]
        script = preimages.get(locking_script)
        if (
            script_type == "p2sh"
            and script is not None
            and describe_script(script)[0] == "p2wsh"
        ):
            script = preimages.get(script, script)
        revealed_fields = (
            (None,) * 4 if script is None else (script.hex(), *describe_script(script))
        )
        if script_type in ("p2sh", "p2wsh"):
            yield locking_script.hex(), len(amounts), sum(
                amounts.values()
            ), *revealed_fields


def test_witness_addresses_match_bip_test_vectors(spark):
    df = spark.createDataFrame(
        WITNESS_EXAMPLES, "version int, program string, address string"
    )
    encoded = witness_address(col("version"), unhex("program"))
    assert_same_rows(df.coalesce(1).withColumn("address", encoded), WITNESS_EXAMPLES)


def test_backfill_script_addresses(spark, data_dir):
    assert_same_rows(
        backfill_script_addresses(spark, data_dir), expected_backfill_rows(data_dir)
    )


def test_backfill_requires_exact_script_match_and_is_idempotent(spark, tmp_path):
    hash20, hash32 = "00" * 19 + "ab", "cd" * 32
    scripts = [
        (23, f"OP_HASH160 {hash20} OP_EQUAL"),
        (22, f"0 {hash20}"),
        (34, f"0 {hash32}"),
    ]
    scripts += [
        (34, f"1 {hash32}"),
        (35, f"1 {hash32}"),
        (34, f"2 {hash32}"),
        (22, f"1 {hash20}"),
    ]
    scripts += [(22, f"0 {hash20.upper()}"), (22, f"0 {hash20}\n"), (22, f"0 {hash32}")]
    outputs = [("aa", n, 5, None, *script) for n, script in enumerate(scripts)]
    outputs.append(("bb", 0, 5, "", *scripts[0]))
    spends = [("c1", "aa", 0, None), ("c2", "aa", 0, None), ("c3", "aa", 0, "guess")]
    spends += [("c1", "aa", 4, None), ("c1", "bb", 0, None), ("c1", "aa", 2**32, None)]
    data_dir = write_tables(
        tmp_path,
        graph_txouts=[dict(zip(COLUMNS["graph_txouts"], row)) for row in outputs * 2],
        graph_spends=[dict(zip(COLUMNS["graph_spends"], row)) for row in spends * 2],
    )
    expected = expected_backfill_rows(data_dir)
    kinds = ["p2sh", "p2wpkh", "p2wsh", "p2tr", *["none"] * 6, "kept"]
    assert [row[3] for row in expected] == kinds
    assert_same_rows(backfill_script_addresses(spark, data_dir), expected)

    for source, target in ((".", "once"), (".", "once"), ("once", "twice")):
        main(
            ["backfill-addresses", f"{tmp_path}/{source}", f"{tmp_path}/{target}"],
            spark,
        )
    for name in ("graph_txouts", "graph_spends"):
        first_pass_rows = rows_of(tmp_path / "once", name)
        assert list(first_pass_rows[0]) == list(COLUMNS[name])
        assert_same_rows(rows_of(tmp_path / "twice", name), first_pass_rows)
    signer_counts = Counter(row["signer_address"] for row in first_pass_rows)
    assert signer_counts == {expected[0][2]: 2, "guess": 1, None: 3}
    with pytest.raises(ValueError):
        write_backfilled_graph(spark, data_dir, data_dir)


def test_reveal_hidden_scripts(spark, data_dir):
    assert_same_rows(
        reveal_hidden_scripts(spark, data_dir),
        list(expected_revealed_scripts(data_dir)),
    )


@pytest.mark.usefixtures("many_tasks")
def test_handles_nested_empty_and_unrevealed_scripts(spark, tmp_path):
    keys = [
        wire.UNCOMPRESSED_PUBKEY,
        b"\x02" + b"\x21\x02" * 16,
        wire.COMPRESSED_PUBKEY,
    ]
    multisig = b"\x52" + b"".join(map(wire.push, keys)) + b"\x53\xae"
    unrevealed = b"\x61\x61"
    input_specs = [
        dict(script=wire.push(p2wsh(multisig)), witness=[unrevealed, multisig]),
        dict(script=wire.push(p2wsh(unrevealed))),
        dict(script=wire.push(p2sh(multisig))),
        dict(script=b"\x00"),
        dict(script=b"\x76" + wire.push(unrevealed)),
        dict(script=wire.push(unrevealed) + b"\x05"),
    ]
    expected_scripts = {
        p2sh(p2wsh(multisig)): multisig,
        p2wsh(p2wsh(multisig)): p2wsh(multisig),
        p2sh(p2wsh(unrevealed)): p2wsh(unrevealed),
        p2sh(p2sh(multisig)): p2sh(multisig),
        p2sh(multisig): multisig,
        p2wsh(b""): b"",
        p2sh(unrevealed): None,
    }
    coinbase_tx = wire.transaction(
        [wire.tx_input(witness=[unrevealed])], [(7, s) for s in [*expected_scripts] * 2]
    )
    spending_tx = wire.transaction(
        [wire.tx_input("ab" * 32, 0, **spec) for spec in input_specs], []
    )
    blocks = [wire.block([coinbase_tx, spending_tx]), wire.block([coinbase_tx])] * 2
    data_dir = write_tables(tmp_path, parsed_blocks=blocks)

    expected = list(expected_revealed_scripts(data_dir))
    assert [row[3] for row in expected] == [
        s if s is None else s.hex() for s in expected_scripts.values()
    ]
    assert expected[0][1:] == (
        2,
        14,
        multisig.hex(),
        "multisig",
        2,
        [key.hex() for key in keys],
    )
    assert_same_rows(reveal_hidden_scripts(spark, data_dir), expected)
