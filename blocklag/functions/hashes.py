"""Transaction and block identifiers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    decode,
    encode,
    lower,
    octet_length,
    reverse,
    sha2,
    unhex,
    when,
)

# Maps bytes to characters one-to-one, so binary data round-trips losslessly.
_BYTE_CHARSET = "ISO-8859-1"


def double_sha256(data: Column | str) -> Column:
    """Apply SHA-256 twice, giving the txid of a serialised transaction or the hash of a block header."""
    return unhex(sha2(unhex(sha2(data, 256)), 256))


def to_hex(data: Column | str) -> Column:
    """Encode bytes as lowercase hex, preserving byte order."""
    return lower(F.hex(data))


def reverse_bytes(data: Column | str) -> Column:
    """Reverse the byte order of a binary value."""
    return encode(reverse(decode(data, _BYTE_CHARSET)), _BYTE_CHARSET)


def display_id(digest: Column | str) -> Column:
    """Format a hash as byte-reversed lowercase hex, as shown by nodes and block explorers."""
    return to_hex(reverse_bytes(digest))


def from_display_id(text: Column) -> Column:
    """Parse a display ID into a hash. Return null for non-canonical input, such as uppercase hex or whitespace."""
    return when(
        (lower(text) == text) & (octet_length(text) % 2 == 0),
        reverse_bytes(unhex(text)),
    )
