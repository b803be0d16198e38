"""Detect and decode bulletins: transactions that embed text in the addresses of dust outputs.

Each 20-byte text fragment replaces a public-key hash. Real hashes are random, so the false positive
rate is below one in a million.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    make_valid_utf8,
    octet_length,
    regexp_replace,
    substring,
    transform,
    unhex,
    when,
)

# Outputs to fake addresses are unspendable, so bulletins pay little more than the minimum that nodes will relay.
MAX_CARRIER_SATOSHIS = 10_000

_UTF8_CONTINUATION = "(?:[89AB].)"
_UTF8_CHAR = f"(?:0[9AD]|[2-6].|7[^F]|(?:C[2-9A-F]|D.){_UTF8_CONTINUATION}|E.{_UTF8_CONTINUATION}{{2}}|F[0-4]{_UTF8_CONTINUATION}{{3}})"
_TRUNCATED_UTF8_CHAR = (
    f"(?:C[2-9A-F]|D.|E.{_UTF8_CONTINUATION}?|F[0-4]{_UTF8_CONTINUATION}{{0,2}})"
)
# Matches a pay-to-pubkey-hash script with a printable UTF-8 payload, possibly split mid-character or zero-padded.
_CARRIER_HEX = f"^76A914(?=.{{40}}88AC$){_UTF8_CONTINUATION}{{0,3}}{_UTF8_CHAR}*(?<!^76A914)(?:{_TRUNCATED_UTF8_CHAR}|(?:00)*)88AC$"
_PAYLOAD_SLICE = (4, 20)
# A shorter payload is more likely a burn address than a message.
_MIN_TEXT_BYTES = 8


def extract_text_fragments(outputs: Column) -> Column:
    """Extract the text fragments embedded in an array of outputs, in order and with padding removed."""

    def has_text_payload(output: Column) -> Column:
        return (output["value"] <= MAX_CARRIER_SATOSHIS) & F.hex(
            output["pk_script"]
        ).rlike(_CARRIER_HEX)

    def extract_fragment(output: Column) -> Column:
        padded_hex = F.hex(substring(output["pk_script"], *_PAYLOAD_SLICE))
        return unhex(regexp_replace(padded_hex, "(?:00)+$", ""))

    return coalesce(
        transform(F.filter(outputs, has_text_payload), extract_fragment), array()
    )


def join_text_fragments(fragments: Column) -> Column:
    """Concatenate the result of `extract_text_fragments`. Return null if the text is too short to be a bulletin."""
    text = array_join(fragments.cast("array<string>"), "")
    return when(octet_length(text) >= _MIN_TEXT_BYTES, make_valid_utf8(text))


def is_bulletin(outputs: Column) -> Column:
    """Check whether an array of outputs encodes a text message."""
    return join_text_fragments(extract_text_fragments(outputs)).isNotNull()
