"""Parse scripts into templates: opcode sequences with the data replaced by placeholders."""

import re
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, regexp_replace

# Names of the opcodes commonly used in output scripts.
_OPCODE_NAMES = {
    0x00: "0",
    0x61: "NOP",
    0x63: "IF",
    0x64: "NOTIF",
    0x67: "ELSE",
    0x68: "ENDIF",
    0x69: "VERIFY",
    0x6A: "RETURN",
    0x75: "DROP",
    0x76: "DUP",
    0x87: "EQUAL",
    0x88: "EQUALVERIFY",
    0xA8: "SHA256",
    0xA9: "HASH160",
    0xAA: "HASH256",
    0xAC: "CHECKSIG",
    0xAD: "CHECKSIGVERIFY",
    0xAE: "CHECKMULTISIG",
    0xB1: "CHECKLOCKTIMEVERIFY",
    0xB2: "CHECKSEQUENCEVERIFY",
}
_OP_RETURN = 0x6A
_SMALL_INT_OPCODES = range(0x51, 0x61)
_MAX_DIRECT_PUSH = 0x4B
# PUSHDATA opcodes are followed by a length prefix of 1, 2 or 4 bytes.
_PUSHDATA_LENGTH_BYTES = {0x4C: 1, 0x4D: 2, 0x4E: 4}
# Matches raw text embedded in a script, which would otherwise parse as a different opcode sequence per message.
_PRINTABLE_TEXT_PATTERN = re.compile(rb"[\x20-\x7e]{12,}")

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def script_form(script: Column) -> Column:
    """The whole script as words, such as `DUP HASH160 <20> EQUALVERIFY CHECKSIG`.

    `<n>` is a push of n bytes, `<cut>` a push that runs past the end and `<text>` a run of plain text. Where a word
    begins depends on all before it, so each script is read in one pass in Python, fed in Arrow batches.
    """
    return arrow_udf(_parse_script_templates, "string")(script)


def script_family(form: Column) -> Column:
    """Normalise a script template by dropping push lengths and collapsing consecutive duplicate tokens."""
    without_lengths = regexp_replace(form, r"<\d+>", "<data>")
    return regexp_replace(without_lengths, r"(?<!\S)(\S+)(?: \1(?!\S))++", "$1")


def _parse_script_templates(scripts: pa.Array) -> pa.Array:
    return pa.array(
        [
            None if script is None else _parse_script_template(script)
            for script in scripts.to_pylist()
        ],
        pa.string(),
    )


def _parse_script_template(script: bytes) -> str:
    tokens, offset = [], 0
    while offset < len(script):
        token, offset = _read_script_token(script, offset)
        tokens.append(token)
    return " ".join(tokens) or "<empty>"


def _read_script_token(script: bytes, offset: int) -> tuple[str, int]:
    """Read the token at `offset` and return it with the next offset."""
    opcode, end = script[offset], offset + 1
    # RETURN and push opcodes can be printable ASCII too, but text in a well-formed push counts as data.
    if 1 <= opcode <= _MAX_DIRECT_PUSH or opcode in _PUSHDATA_LENGTH_BYTES:
        prefix_width = _PUSHDATA_LENGTH_BYTES.get(opcode, 0)
        push_length = (
            int.from_bytes(script[end : end + prefix_width], "little")
            if prefix_width
            else opcode
        )
        end += prefix_width + push_length
        token = f"<{push_length}>" if end <= len(script) else "<cut>"
        skip_text_check = end == len(script)
    else:
        token = (
            "N"
            if opcode in _SMALL_INT_OPCODES
            else _OPCODE_NAMES.get(opcode) or f"OP_{opcode:02X}"
        )
        skip_text_check = offset == 0 and opcode == _OP_RETURN
    if not skip_text_check and (
        text_match := _PRINTABLE_TEXT_PATTERN.match(script, offset)
    ):
        return "<text>", text_match.end()
    return token, end
