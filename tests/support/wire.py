"""Build blocks and scripts in Bitcoin wire format. All keys and signatures are synthetic or public."""

import gzip
import hashlib
from datetime import datetime, timezone

ZERO_HASH = "0" * 64
MAGIC = bytes.fromhex("f9beb4d9")

# The secp256k1 generator point as a compressed key, and the genesis block's public key.
COMPRESSED_PUBKEY = bytes.fromhex(
    "0279be667ef9dcbbac55a06295ce870b07029bfcdb2dce28d959f2815b16f81798"
)
UNCOMPRESSED_PUBKEY = bytes.fromhex(
    "04678afdb0fe5548271967f1a67130b7105cd6a828e03909a67962e0ea1f61deb6"
    "49f6bc3f4cef38c4f35504e51ec112de5c384df7ba0b8d578a4c702b6bf11d5f"
)
SIGNATURE = bytes.fromhex("300602010102010101")


def double_sha(data):
    return hashlib.sha256(hashlib.sha256(data).digest()).digest()


def hash160(data):
    return hashlib.new("ripemd160", hashlib.sha256(data).digest()).digest()


def utc(seconds):
    return datetime.fromtimestamp(seconds, timezone.utc)


def push(data):
    if len(data) <= 0x4B:
        return bytes([len(data)]) + data
    return b"\x4d" + number(len(data), 2) + data


def p2pk(pubkey):
    return push(pubkey) + b"\xac"


def p2pkh(pubkey):
    return b"\x76\xa9" + push(hash160(pubkey)) + b"\x88\xac"


def number(value, size):
    return value.to_bytes(size, "little", signed=value < 0)


def count(value):
    if value < 0xFD:
        return bytes([value])
    return b"\xfd" + number(value, 2) if value < 2**16 else b"\xfe" + number(value, 4)


def sized(data):
    return count(len(data)) + data


def counted(items):
    return count(len(items)) + b"".join(items)


def tx_input(
    prev_txid=ZERO_HASH,
    prev_index=2**32 - 1,
    script=b"",
    sequence=2**32 - 1,
    witness=(),
):
    """Build a transaction input. The defaults produce a coinbase input."""
    return {
        "prev_txid": prev_txid,
        "prev_index": prev_index,
        "script": script,
        "sequence_no": sequence,
        "witness": list(witness),
    }


def transaction(inputs, outputs, version=1, lock_time=0):
    """Build a `txs` entry from inputs and `(satoshi, script)` output pairs."""
    outputs = [{"satoshi": satoshi, "script": script} for satoshi, script in outputs]
    tx = {
        "tx_version": version,
        "lock_time": lock_time,
        "inputs": inputs,
        "outputs": outputs,
    }
    return {"txid": double_sha(transaction_bytes(tx, witnesses=False))[::-1].hex()} | tx


def transaction_bytes(tx, witnesses=True):
    inputs = [
        bytes.fromhex(i["prev_txid"])[::-1]
        + number(i["prev_index"], 4)
        + sized(i["script"])
        + number(i["sequence_no"], 4)
        for i in tx["inputs"]
    ]
    outputs = [number(o["satoshi"], 8) + sized(o["script"]) for o in tx["outputs"]]
    body = counted(inputs) + counted(outputs)
    if witnesses and (not inputs or any(i["witness"] for i in tx["inputs"])):
        witness_stacks = (
            counted([sized(item) for item in i["witness"]]) for i in tx["inputs"]
        )
        body = b"\x00\x01" + body + b"".join(witness_stacks)
    return number(tx["tx_version"], 4) + body + number(tx["lock_time"], 4)


def merkle_root(hashes):
    while len(hashes) > 1:
        hashes = [
            double_sha(a + b) for a, b in zip(hashes[::2], hashes[1::2] + hashes[-1:])
        ]
    return hashes[0] if hashes else None


def block(
    txs, parent=ZERO_HASH, time=1_690_000_000, bits=0x207FFFFF, nonce=0, version=1
):
    """Build a `parsed_blocks` row."""
    root = merkle_root([bytes.fromhex(tx["txid"])[::-1] for tx in txs]) or bytes(32)
    fields = {
        "prev_block_hash": parent,
        "merkle_root": root[::-1].hex(),
        "block_version": version,
        "block_time": utc(time),
        "bits": bits,
        "nonce": nonce,
        "txs": txs,
    }
    return {"block_hash": double_sha(block_bytes(fields)[:80])[::-1].hex()} | fields


def block_bytes(row):
    hashes = (
        bytes.fromhex(row[name])[::-1] for name in ("prev_block_hash", "merkle_root")
    )
    int_fields = int(row["block_time"].timestamp()), row["bits"], row["nonce"]
    header = b"".join(
        [number(row["block_version"], 4), *hashes, *(number(n, 4) for n in int_fields)]
    )
    return header + counted([transaction_bytes(tx) for tx in row["txs"]])


def record(payload):
    return MAGIC + number(len(payload), 4) + payload


def shard(*lines):
    return gzip.compress("".join(f"{line}\n" for line in lines).encode())


def genesis():
    """Build the Bitcoin mainnet genesis block."""
    headline = b"The Times 03/Jan/2009 Chancellor on brink of second bailout for banks"
    coinbase = tx_input(script=bytes.fromhex("04ffff001d0104") + push(headline))
    tx = transaction([coinbase], [(5_000_000_000, p2pk(UNCOMPRESSED_PUBKEY))])
    return block([tx], time=1231006505, bits=486604799, nonce=2083236893)
