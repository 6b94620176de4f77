"""Pure-Python reference parsers that read one value at a time and share no logic with the library."""

import gzip
import json
import re
import zlib
from io import BytesIO

from ledgerloom.functions.scripts import OPCODE_NAMES
from tests.support import wire

VERTEX_LABELS = ("block", "tx", "txout", "address")
EDGE_LABELS = ("MINED_IN", "SPENT", "PRODUCED", "LOCKED_AT", "PREVIOUS")


class Reader(BytesIO):
    def take(self, size):
        if size > len(self.getbuffer()) - self.tell():
            raise ValueError("cut off")
        return self.read(size)

    def number(self, size, signed=False):
        return int.from_bytes(self.take(size), "little", signed=signed)

    def hash(self):
        return self.take(32)[::-1].hex()

    def count(self):
        prefix = self.number(1)
        return prefix if prefix < 0xFD else self.number(2 ** (prefix - 0xFC))

    def sized(self):
        return self.take(self.count())

    def counted(self, read_item):
        return [read_item() for _ in range(self.count())]


def parse_block_file(content):
    """Return a block file's parse status and its payloads keyed by byte offset."""
    payloads, offset = {}, 0
    while remaining := content[offset:]:
        if len(remaining) < 4 and wire.MAGIC.startswith(remaining):
            return "cut_magic", {}
        if not remaining.startswith(wire.MAGIC):
            break
        length = int.from_bytes(remaining[4:8], "little")
        if len(remaining) < 8:
            return "cut_length", {}
        if length >= 2**31:
            return "bad_length", {}
        if len(remaining) < 8 + length:
            return "cut_payload", {}
        payloads[offset] = remaining[8 : 8 + length]
        offset += 8 + length
    return "ok", payloads


def shard_lines(objects):
    """Map each shard path to its non-empty lines keyed by line number, or None if it is corrupt."""
    shards = {}
    for row in objects:
        if re.fullmatch(r"output/.*\.gz", row["file_path"], re.DOTALL):
            try:
                text = gzip.decompress(row["file_bytes"] or b"?").decode(
                    errors="replace"
                )
                lines = {n: line for n, line in enumerate(text.split("\n"), 1) if line}
            except (OSError, EOFError, zlib.error):
                lines = None
            shards[row["file_path"]] = lines
    return shards


def decode_hex_line(text):
    is_hex = re.fullmatch("[0-9a-fA-F]*", text) and len(text) % 2 == 0
    return bytes.fromhex(text) if is_hex else None


def decode(raw):
    """Parse a block into a `parsed_blocks` row (None if malformed), adding each tx's `raw` bytes."""
    reader = Reader(raw or b"")

    def read_transaction():
        start, version = reader.tell(), reader.number(4)
        has_segwit_marker = raw[reader.tell() :].startswith(b"\0")
        if has_segwit_marker and reader.take(2) != b"\0\1":
            raise ValueError("bad marker")
        inputs = reader.counted(
            lambda: wire.tx_input(
                reader.hash(), reader.number(4), reader.sized(), reader.number(4)
            )
        )
        outputs = reader.counted(
            lambda: (reader.number(8, signed=True), reader.sized())
        )
        body = raw[start + 4 + 2 * has_segwit_marker : reader.tell()]
        for tx_input in inputs if has_segwit_marker else []:
            tx_input["witness"] = reader.counted(reader.sized)
        tx = wire.transaction(inputs, outputs, version, reader.number(4))
        raw_tx = raw[start : reader.tell()]
        stripped = raw_tx[:4] + body + raw_tx[-4:]
        txid = wire.double_sha(stripped)[::-1].hex()
        return tx | {"txid": txid, "raw": raw_tx, "stripped": stripped}

    try:
        return {
            "block_hash": wire.double_sha(reader.getvalue()[:80])[::-1].hex(),
            "block_version": reader.number(4, signed=True),
            "prev_block_hash": reader.hash(),
            "merkle_root": reader.hash(),
            "block_time": wire.utc(reader.number(4)),
            "bits": reader.number(4),
            "nonce": reader.number(4),
            "txs": reader.counted(read_transaction),
        }
    except ValueError:
        return None


def tokens(script):
    """Tokenize a script as ("push", bytes) and ("op", opcode), ending in ("cut", None) if truncated."""
    reader, script_tokens = Reader(script), []
    while reader.tell() < len(script):
        opcode = reader.number(1)
        try:
            if opcode < 0x4C:
                script_tokens.append(("push", reader.take(opcode)))
            elif opcode < 0x4F:
                script_tokens.append(
                    (
                        "push",
                        reader.take(reader.number({0x4C: 1, 0x4D: 2, 0x4E: 4}[opcode])),
                    )
                )
            elif opcode < 0x61 and opcode != 0x50:
                script_tokens.append(
                    ("push", bytes([0x81 if opcode == 0x4F else opcode - 0x50]))
                )
            else:
                script_tokens.append(("op", opcode))
        except ValueError:
            return [*script_tokens, ("cut", None)]
    return script_tokens


def script_text(script):
    def format_token(kind, value):
        if kind == "push":
            return (
                value.hex()[1:]
                if re.fullmatch("0.", value.hex())
                else value.hex() or "0"
            )
        if kind == "op":
            return (
                f"OP_{OPCODE_NAMES[value]}"
                if value <= 0xB9
                else f"OP_UNKNOWN(0x{value:02x})"
            )
        return "[error]"

    return " ".join(format_token(*token) for token in tokens(script))


def is_public_key(data):
    return bool(re.fullmatch("0[23].{64}|0[467].{128}", data.hex()))


def base58_check(payload):
    data = payload + wire.double_sha(payload)[:4]
    value, encoded = int.from_bytes(data, "big"), ""
    while value:
        value, digit = divmod(value, 58)
        encoded = (
            "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"[digit]
            + encoded
        )
    return "1" * (len(data) - len(data.lstrip(b"\0"))) + encoded


def parse_locking_script(script):
    """Return an output's script type, address and public key."""
    if len(script) == 25 and script[:3] + script[23:] == bytes.fromhex("76a91488ac"):
        return "p2pkh", base58_check(b"\0" + script[3:23]), None
    if is_public_key(key := script[1:-1]) and script == wire.p2pk(key):
        return "p2pk", base58_check(b"\0" + wire.hash160(key)), key.hex()
    return "other", None, None


def signer(script):
    """Return the signer hash and address from an input's unlocking script."""
    script_tokens = tokens(script)
    if {kind for kind, _ in script_tokens} == {"push"}:
        last_push = script_tokens[-1][1]
        digest = wire.hash160(last_push)
        if len(script_tokens) == 2 and is_public_key(last_push):
            return digest.hex(), base58_check(b"\0" + digest)
        if len(last_push) <= 520 and ("cut", None) not in tokens(last_push):
            return digest.hex(), base58_check(b"\5" + digest)
    return None, None


def is_coinbase(tx):
    outpoints = [(i["prev_txid"], i["prev_index"]) for i in tx["inputs"]]
    return outpoints == [(wire.ZERO_HASH, 2**32 - 1)]


def flatten_outputs(blocks):
    """Return one row per output, with its block and transaction fields and its address."""
    return [
        block
        | tx
        | output
        | {"output_index": index, "address": parse_locking_script(output["script"])[1]}
        for block in blocks
        for tx in block["txs"]
        for index, output in enumerate(tx["outputs"])
    ]


def flatten_spends(blocks):
    """Return one row per non-coinbase input, with its block and transaction fields and signer."""
    return [
        block
        | tx
        | spend
        | {"input_index": index, "signer_address": signer(spend["script"])[1]}
        for block in blocks
        for tx in block["txs"]
        for index, spend in enumerate(tx["inputs"])
        if not is_coinbase(tx)
    ]


def distinct_blocks(blocks):
    return list({block["block_hash"]: block for block in blocks}.values())


def target(bits):
    return bits % 2**24 * 256 ** (bits // 2**24) // 256**3


def document(label, element_id, data=None, ends=()):
    envelope = {"Id": element_id, "Meta": {"Label": label, "Graphs": ["Bitcion"]}}
    return envelope | {"Data": data or {}} | dict(zip(("Source", "Target"), ends))


def documents(block):
    """Yield a block's graph documents, using None where the ID is arbitrary."""
    block_hash = block["block_hash"]
    bits = block["bits"]
    header = {
        "PreviousBlockHash": block["prev_block_hash"],
        "Nonce": block["nonce"],
        "Difficulty": {
            "Difficulty": 65535 * 256**26 / target(bits) if target(bits) else None
        },
        "Version": block["block_version"],
        "Time": block["block_time"].isoformat(),
        "MerkleRoot": block["merkle_root"],
    }
    yield document("block", block_hash, header)
    for tx_index, tx in enumerate(block["txs"]):
        yield document("tx", tx["txid"], tx_data(tx))
        yield document(
            "MINED_IN", f"{block_hash}-{tx_index}", ends=(tx["txid"], block_hash)
        )
    for spend in flatten_spends([block]):
        outpoint = f"{spend['prev_txid']}-{spend['prev_index']}"
        script = spend["script"]
        data = dict(zip(("SignedBy", "SignedBy_Address"), signer(script)))
        data |= {"ScriptLength": len(script), "Script": script.hex()}
        yield document("SPENT", f"SPENT : {outpoint}", data, (outpoint, spend["txid"]))
    for output in flatten_outputs([block]):
        output_id = f"{output['txid']}-{output['output_index']}"
        script = output["script"]
        data = {"Value": output["satoshi"], "ScriptLength": len(script)}
        yield document("txout", output_id, data | {"Script": script_text(script)})
        yield document("PRODUCED", None, ends=(output["txid"], output_id))
        _, address, key = parse_locking_script(script)
        if address:
            yield document("address", address, key and {"Public_Key": key})
            yield document("LOCKED_AT", None, ends=(output_id, address))


def tx_data(tx):
    lock_time = tx["lock_time"]
    script = tx["inputs"][0]["script"] if is_coinbase(tx) else None
    lock_date = wire.utc(lock_time).strftime("Date : %m/%d/%Y %H:%M:%S +00:00")
    return {
        "Version": tx["tx_version"],
        "HasWitness": any(i["witness"] for i in tx["inputs"]),
        "NoOfInputs": len(tx["inputs"]),
        "NoOfOutputs": len(tx["outputs"]),
        "LockTime": f"Height : {lock_time}" if lock_time < 500_000_000 else lock_date,
        "IsCoinBase": is_coinbase(tx),
        "TotalOut": sum(o["satoshi"] for o in tx["outputs"]),
    } | (
        {} if script is None else {"ScriptLength": len(script), "Script": script.hex()}
    )


def summary_nodes(block):
    header = {
        "PreviousBlockHash": block["prev_block_hash"],
        "MerkleRoot": block["merkle_root"],
        "Nonce": str(block["nonce"]),
        "Version": str(block["block_version"]),
        "Difficulty": str(block["bits"]),
        "Time": block["block_time"].strftime("%a %b %d %H:%M:%S UTC %Y"),
    }
    yield {"id": block["block_hash"], "label": "block", "graph": [], "props": header}
    for tx in block["txs"]:
        has_non_final_input = any(i["sequence_no"] != 2**32 - 1 for i in tx["inputs"])
        props = {
            "isCoinBase": json.dumps(is_coinbase(tx)),
            "isTimeLocked": json.dumps(tx["lock_time"] != 0 and has_non_final_input),
            "version": str(tx["tx_version"]),
            "memo": None,
        }
        yield {"id": tx["txid"], "label": "transaction", "graph": [], "props": props}


def envelope(doc):
    """Return a document's `(label, id, src, dst)`."""
    label = doc["Meta"]["Label"]
    endpoints = (doc["Source"], doc["Target"]) if label in EDGE_LABELS else (None, None)
    return label, doc["Id"], *endpoints


def validate_line(text):
    """Return a graph line's validation status and parsed document (None unless the status is `ok`)."""
    try:
        doc = json.loads(text, parse_constant=int)
    except ValueError:
        doc = None
    if not isinstance(doc, dict):
        return "malformed", None
    label = doc["Meta"].get("Label") if isinstance(doc.get("Meta"), dict) else None
    if label not in VERTEX_LABELS + EDGE_LABELS:
        return "bad_label", None
    if doc.get("Id") is None:
        return "no_id", None
    if label in EDGE_LABELS and None in (doc.get("Source"), doc.get("Target")):
        return "no_end", None
    return "ok", doc


def wallets(signer_rows):
    """Cluster each `signer_address` by shared `txid` and map it to its wallet's minimum address."""
    clusters, first_signer = {}, {}
    for row in signer_rows:
        if (address := row["signer_address"]) is not None:
            address_cluster = clusters.setdefault(address, {address})
            tx_cluster = clusters[first_signer.setdefault(row["txid"], address)]
            if address_cluster is not tx_cluster:
                smaller, larger = sorted((address_cluster, tx_cluster), key=len)
                larger |= smaller
                clusters.update(dict.fromkeys(smaller, larger))
    distinct_clusters = {id(cluster): cluster for cluster in clusters.values()}.values()
    return {
        address: wallet_id
        for cluster in distinct_clusters
        for wallet_id in [min(cluster)]
        for address in cluster
    }


def best_chains(blocks):
    """Yield the expected `best_chain` rows by traversing from each block to its root."""
    blocks = {block["block_hash"]: block for block in blocks}
    work = {
        block_hash: 2**256 // (target(block["bits"]) + 1)
        for block_hash, block in blocks.items()
    }
    paths = {}
    for block_hash in blocks:
        paths[block_hash] = path = [block_hash]
        while (parent := blocks[path[-1]]["prev_block_hash"]) in blocks:
            path.append(parent)
    chain_work = {
        block_hash: sum(map(work.get, path)) for block_hash, path in paths.items()
    }
    tips = {}
    for block_hash in sorted(
        blocks, key=lambda block_hash: (-chain_work[block_hash], block_hash)
    ):
        tips.setdefault(paths[block_hash][-1], block_hash)
    confirmations = {
        block_hash: n
        for tip in tips.values()
        for n, block_hash in enumerate(paths[tip], 1)
    }
    for block_hash, path in paths.items():
        depth, fork = next(
            (n, ancestor)
            for n, ancestor in enumerate(path)
            if ancestor in confirmations
        )
        chain_status = (
            (False, 0, fork, depth)
            if depth
            else (True, confirmations[block_hash], None, None)
        )
        yield block_hash, chain_work[block_hash], tips[path[-1]], *chain_status
