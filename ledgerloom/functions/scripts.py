"""Classify and disassemble Bitcoin scripts.

Standard scripts are matched by regular expressions in the JVM. Only the remaining scripts are
parsed opcode by opcode in Python.
"""

from collections.abc import Iterable
from itertools import takewhile

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    concat,
    conv,
    lit,
    regexp_extract_all,
    substr,
    substring,
    transform,
    when,
)
from pyspark.sql.types import BinaryType, StringType

# The protocol's names for the opcodes 0x61 to 0xb9, in order.
_NAMES_FROM_0X61 = """
    NOP VER IF NOTIF VERIF VERNOTIF ELSE ENDIF VERIFY RETURN
    TOALTSTACK FROMALTSTACK 2DROP 2DUP 3DUP 2OVER 2ROT 2SWAP IFDUP DEPTH DROP DUP NIP OVER PICK
    ROLL ROT SWAP TUCK
    CAT SUBSTR LEFT RIGHT SIZE
    INVERT AND OR XOR EQUAL EQUALVERIFY RESERVED1 RESERVED2
    1ADD 1SUB 2MUL 2DIV NEGATE ABS NOT 0NOTEQUAL ADD SUB MUL DIV MOD LSHIFT RSHIFT BOOLAND BOOLOR
    NUMEQUAL NUMEQUALVERIFY NUMNOTEQUAL LESSTHAN GREATERTHAN LESSTHANOREQUAL GREATERTHANOREQUAL
    MIN MAX WITHIN
    RIPEMD160 SHA1 SHA256 HASH160 HASH256 CODESEPARATOR CHECKSIG CHECKSIGVERIFY CHECKMULTISIG
    CHECKMULTISIGVERIFY
    NOP1 CLTV CSV NOP4 NOP5 NOP6 NOP7 NOP8 NOP9 NOP10
""".split()
OPCODE_NAMES = {0x50: "RESERVED", **dict(enumerate(_NAMES_FROM_0X61, start=0x61))}

# Regex patterns for the standard locking scripts in lowercase hex, most common first.
_PUSHED_KEY = "(?:210[23].{64}|410[467].{128})"
_MULTISIG = "|".join(
    f"(?:{'|'.join(f'{0x50 + m:x}' for m in range(1, n + 1))}){_PUSHED_KEY}{{{n}}}{0x50 + n:x}ae"
    for n in range(1, 17)
)
SCRIPT_PATTERNS = {
    "p2pkh": "76a914.{40}88ac",
    "p2wpkh": "0014.{40}",
    "p2sh": "a914.{40}87",
    "p2wsh": "0020.{64}",
    "data": "6a.*",
    "p2pk": f"{_PUSHED_KEY}ac",
    "multisig": _MULTISIG,
}
ADDRESS_TYPES = ("p2pkh", "p2pk")

# ASM templates for the standard scripts that push a single hash: (prefix, hash offset in bytes,
# hash length in bytes, suffix).
_ASM_TEMPLATES = {
    "p2pkh": ("OP_DUP OP_HASH160 ", 3, 20, " OP_EQUALVERIFY OP_CHECKSIG"),
    "p2wpkh": ("0 ", 2, 20, ""),
    "p2sh": ("OP_HASH160 ", 2, 20, " OP_EQUAL"),
    "p2wsh": ("0 ", 2, 32, ""),
}

Operation = bytes | int | None


def is_script_type(script_hex: Column, type_name: str) -> Column:
    """Return whether the entire script matches the pattern of the given standard type."""
    return script_hex.rlike(f"^(?:{SCRIPT_PATTERNS[type_name]})$")


def script_type(
    script_hex: Column, type_names: Iterable[str] = tuple(SCRIPT_PATTERNS)
) -> Column:
    """Return the script's type if it is one of `type_names`, otherwise `other`."""
    matches = (when(is_script_type(script_hex, name), name) for name in type_names)
    return coalesce(*matches, lit("other"))


def script_text(script: Column, script_hex: Column) -> Column:
    """Disassemble a script into searchable ASM text, with named opcodes and hex push data."""
    template_asm = coalesce(
        *(
            when(
                is_script_type(script_hex, name),
                concat(
                    lit(prefix),
                    substring(script_hex, 2 * offset + 1, 2 * size),
                    lit(suffix),
                ),
            )
            for name, (prefix, offset, size, suffix) in _ASM_TEMPLATES.items()
        )
    )
    fallback_asm = arrow_udf(_disassemble_scripts, StringType())(
        when(template_asm.isNull(), script)
    )
    return coalesce(template_asm, fallback_asm)


def extract_data_payload(script: Column | str) -> Column:
    """Concatenate the pushes after a data script's first opcode, up to the first non-push."""
    return arrow_udf(_extract_leading_pushes, BinaryType())(script)


def last_push(script: Column | str) -> Column:
    """Return the last pushed bytes if the script contains only complete pushes, otherwise null."""
    return arrow_udf(_extract_last_pushes, BinaryType())(script)


def parse_multisig(script_hex: Column) -> dict[str, Column]:
    """Extract `n_required` and the ordered `public_keys` from a `multisig` script."""
    pushes = regexp_extract_all(substr(script_hex, lit(3)), lit(rf"\G{_PUSHED_KEY}"), 0)
    return {
        "n_required": conv(substring(script_hex, 1, 2), 16, 10).cast("int") - 0x50,
        "public_keys": transform(pushes, lambda push: substr(push, lit(3))),
    }


def operations(script: bytes) -> list[Operation]:
    """Parse a script into pushes (bytes) and opcodes (int), ending in None on a truncated push."""
    ops: list[Operation] = []
    offset, end = 0, len(script)
    while offset < end:
        opcode = script[offset]
        offset += 1
        if opcode <= 0x4E:
            size = opcode
            if opcode >= 0x4C:
                prefix_size = 1 << (opcode - 0x4C)
                size = int.from_bytes(script[offset : offset + prefix_size], "little")
                offset += prefix_size
            ops.append(script[offset : offset + size] if offset + size <= end else None)
            offset += size
        elif opcode == 0x4F:
            ops.append(b"\x81")
        elif 0x51 <= opcode <= 0x60:
            ops.append(bytes([opcode - 0x50]))
        else:
            ops.append(opcode)
    return ops


def _format_operation(operation: Operation) -> str:
    if operation is None:
        return "[error]"
    if isinstance(operation, int):
        return "OP_" + OPCODE_NAMES.get(operation, f"UNKNOWN({operation:#x})")
    return (
        operation.hex()
        if len(operation) > 1
        else f"{int.from_bytes(operation, 'little'):x}"
    )


def _disassemble_scripts(scripts: pa.Array) -> pa.Array:
    encoded = scripts.dictionary_encode()
    asm_texts = [
        " ".join(map(_format_operation, operations(script)))
        for script in encoded.dictionary.to_pylist()
    ]
    return pa.array(asm_texts, pa.string()).take(encoded.indices)


def _extract_last_pushes(scripts: pa.Array) -> pa.Array:
    parsed_scripts = map(operations, scripts.to_pylist())
    last_pushes = [
        ops[-1] if set(map(type, ops)) == {bytes} else None for ops in parsed_scripts
    ]
    return pa.array(last_pushes, pa.binary())


def _extract_leading_pushes(scripts: pa.Array) -> pa.Array:
    def extract_payload(script: bytes) -> bytes:
        return b"".join(
            takewhile(lambda op: isinstance(op, bytes), operations(script[1:]))
        )

    return pa.array(
        [extract_payload(script) for script in scripts.to_pylist()], pa.binary()
    )
