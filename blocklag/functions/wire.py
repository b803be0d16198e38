"""Decode the inputs and outputs of a serialised transaction.

The wire format, with little-endian integers, is: version (4 bytes); input count; per input the spent
txid (32), spent vout (4), length-prefixed script and sequence number (4); output count; per output the
value (8) and length-prefixed script; lock time (4).

Each field's offset depends on the preceding fields. Native Spark can express this only with interpreted
lambdas, which take nearly three times as long, so decoding uses Python Arrow UDFs.
"""

import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

SPENDS_TYPE = "array<struct<spent_txid:binary, spent_vout:bigint>>"
OUTPUTS_TYPE = "array<struct<value:bigint, pk_script:binary>>"

# A CompactSize integer is a single byte, or one of these prefixes followed by the given number of bytes.
_COMPACT_SIZE_WIDTHS = {0xFD: 2, 0xFE: 4, 0xFF: 8}

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def spent_outputs(raw: Column) -> Column:
    """Return the distinct outpoints a transaction spends, or null if it is truncated or has trailing bytes."""
    return arrow_udf(_decode_spends_batch, SPENDS_TYPE)(raw)


def parse_outputs(raw: Column) -> Column:
    """Return a transaction's outputs in order, or null if it is truncated or has trailing bytes."""
    return arrow_udf(_decode_outputs_batch, OUTPUTS_TYPE)(raw)


def _decode_spends_batch(raws: pa.Array) -> pa.Array:
    outpoint_type = pa.struct([("spent_txid", pa.binary()), ("spent_vout", pa.int64())])
    return pa.array(
        [
            _decode_transaction(raw or b"")[0]
            for raw in raws.to_numpy(zero_copy_only=False)
        ],
        pa.list_(outpoint_type),
    )


def _decode_outputs_batch(raws: pa.Array) -> pa.Array:
    output_type = pa.struct([("value", pa.int64()), ("pk_script", pa.binary())])
    return pa.array(
        [
            _decode_transaction(raw or b"")[1]
            for raw in raws.to_numpy(zero_copy_only=False)
        ],
        pa.list_(output_type),
    )


def _decode_transaction(
    raw: bytes,
) -> tuple[list[tuple[bytes, int]], list[tuple[int, bytes]]] | tuple[None, None]:
    outpoints, outputs = [], []
    try:
        input_count, offset = _read_compact_size(raw, 4)
        for _ in range(input_count):
            outpoints.append(
                (
                    raw[offset : offset + 32],
                    int.from_bytes(raw[offset + 32 : offset + 36], "little"),
                )
            )
            script_length, offset = _read_compact_size(raw, offset + 36)
            offset += script_length + 4
        output_count, offset = _read_compact_size(raw, offset)
        for _ in range(output_count):
            value = int.from_bytes(raw[offset : offset + 8], "little", signed=True)
            script_length, offset = _read_compact_size(raw, offset + 8)
            outputs.append((value, raw[offset : offset + script_length]))
            offset += script_length
    except IndexError:
        return None, None
    return (
        (list(dict.fromkeys(outpoints)), outputs)
        if offset + 4 == len(raw)
        else (None, None)
    )


def _read_compact_size(raw: bytes, offset: int) -> tuple[int, int]:
    """Read the CompactSize integer at `offset` and return it with the next offset."""
    width = _COMPACT_SIZE_WIDTHS.get(raw[offset])
    if width is None:
        return raw[offset], offset + 1
    return (
        int.from_bytes(raw[offset + 1 : offset + 1 + width], "little"),
        offset + 1 + width,
    )
