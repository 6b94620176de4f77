"""Known-answer and property-based tests for the byte-level helpers."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import timestamp_seconds

from ledgerloom.functions import headers, times
from ledgerloom.functions.addresses import encode_base58_check
from ledgerloom.operators.enrich import with_address, with_script_text, with_signer
from tests.support import model, wire
from tests.support.awkward import REDEEM_SCRIPT
from tests.support.tables import assert_same_rows, collect

GENESIS_HASH = "000000000019d6689c085ae165831e934ff763ae46a2a6c172b3f1b60a8ce26f"
GENESIS_TXID = "4a5e1e4baab89f3a32518a88c31bc87f618f76673e2cc77ab2127b7afdeda33b"

# Each example runs a Spark job, so use a few examples with many rows each.
few_examples = settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)

words = st.integers(0, 2**32 - 1)
data = st.binary(max_size=40)
hashes = st.binary(min_size=32, max_size=32).map(bytes.hex)
inputs = st.builds(
    wire.tx_input, hashes, words, data, words, st.lists(data, max_size=2)
)
outputs = st.tuples(st.integers(-(2**63), 2**63 - 1), data)
txs = st.builds(
    wire.transaction,
    st.lists(inputs, max_size=2),
    st.lists(outputs, max_size=2),
    words,
    words,
)
blocks = st.builds(wire.block, st.lists(txs, max_size=3), hashes, words, words, words)


def make_scripts_df(spark, scripts):
    return spark.createDataFrame([(script,) for script in scripts], "script binary")


def test_addresses_match_published_values(spark):
    address_by_script = {
        wire.p2pk(wire.UNCOMPRESSED_PUBKEY): "1A1zP1eP5QGefi2DMPTfTL5SLmv7DivfNa",
        wire.p2pk(wire.COMPRESSED_PUBKEY): "1BgGZ9tcN4rm9KBzDn7KprQz87SZ26SAMH",
        wire.p2pkh(wire.COMPRESSED_PUBKEY): "1BgGZ9tcN4rm9KBzDn7KprQz87SZ26SAMH",
        b"\x76\xa9\x14" + bytes(20) + b"\x88\xac": "1111111111111111111114oLvT2",
        REDEEM_SCRIPT: None,
    }
    addresses_df = with_address(make_scripts_df(spark, address_by_script))
    assert_same_rows(
        addresses_df.select("script", "address"), address_by_script.items()
    )

    unlocking_script = b"\0" + wire.push(wire.SIGNATURE) + wire.push(REDEEM_SCRIPT)
    signers_df = with_signer(make_scripts_df(spark, [unlocking_script]))
    assert_same_rows(
        signers_df.select("signed_by", "signed_by_address"),
        [
            (
                "83eebb7d79aa1d388e3b0ac65b98ac580c4da01a",
                "3DicS6C8JZm59RsrgXr56iVHzYdQngiehV",
            )
        ],
    )


@given(st.lists(st.binary(max_size=21).map(lambda suffix: suffix.rjust(21, b"\0"))))
def test_vectorized_base58_check_matches_reference_model(values):
    assert encode_base58_check(values).to_pylist() == [
        model.base58_check(value) for value in values
    ]


def test_script_text_renders_representative_opcodes(spark):
    text_by_hex = {
        "": "",
        "00 4f 51 60 0105 4c0110 4d0000": "0 81 1 10 5 10 0",
        "50 61 6a 6b 76 7d 7e": "OP_RESERVED OP_NOP OP_RETURN OP_TOALTSTACK OP_DUP OP_TUCK OP_CAT",
        "82 87 8b 93 9c a5": "OP_SIZE OP_EQUAL OP_1ADD OP_ADD OP_NUMEQUAL OP_WITHIN",
        "a9 ac af b1 b2": "OP_HASH160 OP_CHECKSIG OP_CHECKMULTISIGVERIFY OP_CLTV OP_CSV",
        "b9 ba ff": "OP_NOP10 OP_UNKNOWN(0xba) OP_UNKNOWN(0xff)",
        "76 0301": "OP_DUP [error]",
        "4e0000": "[error]",
    }
    rendered_df = with_script_text(
        make_scripts_df(spark, map(bytes.fromhex, text_by_hex))
    )
    assert [row["script_text"] for row in collect(rendered_df)] == list(
        text_by_hex.values()
    )


@few_examples
@given(
    st.lists(
        st.lists(data.map(wire.push) | data, max_size=3).map(b"".join), min_size=60
    )
)
def test_arbitrary_script_parsing_matches_reference_model(spark, scripts):
    parsed_df = with_signer(with_script_text(make_scripts_df(spark, scripts)))
    expected = [
        (model.script_text(script), *model.signer(script)) for script in scripts
    ]
    assert_same_rows(
        parsed_df.select("script_text", "signed_by", "signed_by_address"), expected
    )


@pytest.mark.parametrize(
    ("bits", "difficulty", "work"),
    [(0x1D00FFFF, 1.0, 4295032833), (0x1B0404CB, 16307.420938523983, 70040908352512)],
)
def test_difficulty_and_work(spark, bits, difficulty, work):
    bits_df = spark.range(bits, bits + 1)
    metrics_df = bits_df.select(
        headers.difficulty(bits_df.id), headers.block_work(bits_df.id)
    )
    assert_same_rows(metrics_df, [(difficulty, work)])


def test_meets_target_is_exact_at_boundary(spark):
    compact_targets = [
        0,
        0x01123456,
        0x02123456,
        0x03123456,
        0x1D00FFFF,
        0x20FFFFFF,
        0x2100FFFF,
        0xFF000000,
    ]
    rows = [
        (f"{model.target(bits) + excess:064x}", bits, not excess)
        for bits in compact_targets
        for excess in (0, 1)
    ]
    rows.append(("f" * 64, 0xFF000001, True))
    df = spark.createDataFrame(rows, "hash string, bits bigint, meets boolean")
    assert_same_rows(
        df.withColumn("meets", headers.meets_target(df.hash, df.bits)), rows
    )


def test_time_helpers_ignore_session_timezone_across_dst_transition(spark):
    epoch_seconds = range(1_678_579_199, 1_678_680_000, 1800)
    time_col = timestamp_seconds("id")
    rendered_df = spark.range(
        epoch_seconds.start, epoch_seconds.stop, epoch_seconds.step
    ).select(
        times.format_iso(time_col),
        times.format_month_first(time_col),
        times.utc_day(time_col),
    )
    expected = [
        (
            timestamp.isoformat(),
            timestamp.strftime("%m/%d/%Y %H:%M:%S +00:00"),
            timestamp.date(),
        )
        for timestamp in map(wire.utc, epoch_seconds)
    ]
    assert_same_rows(rendered_df, expected)
