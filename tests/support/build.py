"""Builders for small test tables. All transactions, scripts and headers are synthetic."""

import hashlib
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from blocklag.queries.common import HISTORY_END
from blocklag.sources.schemas import LIVE_FEED, RAW_INPUT_TABLES, STORE_TABLES, Table

T = HISTORY_END
US = timedelta(microseconds=1)
MS = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

PUBKEYHASH = bytes.fromhex("76a914" + "11" * 20 + "88ac")
SCRIPTHASH = bytes.fromhex("a914" + "11" * 20 + "87")
PUBKEY = bytes.fromhex("2102" + "11" * 32 + "ac")
MULTISIG = bytes.fromhex("51" + "2102" + "11" * 32 + "2103" + "22" * 32 + "52ae")
NULLDATA = bytes.fromhex("6a04" + "11" * 4)
NONSTANDARD = bytes.fromhex("0014" + "11" * 20)


def digest(data: bytes) -> bytes:
    """Return the double SHA-256 hash of `data`."""
    return hashlib.sha256(hashlib.sha256(data).digest()).digest()


def compute_display_id(raw: bytes) -> str:
    """Return a transaction's display ID: its byte-reversed hash in hex."""
    return digest(raw)[::-1].hex()


def encode_compact_size(count: int, width: int | None = None) -> bytes:
    """Encode `count` as a CompactSize integer, in the shortest form or as a prefix plus `width` bytes."""
    if width is None and count < 0xFD:
        return bytes([count])
    width = width or (2 if count <= 0xFFFF else 4)
    return {2: b"\xfd", 4: b"\xfe", 8: b"\xff"}[width] + count.to_bytes(width, "little")


def serialise_tx(
    inputs: Sequence[tuple[bytes, int]],
    scripts: Sequence[bytes] = (PUBKEYHASH,),
    signature: bytes = b"",
    width: int | None = None,
) -> bytes:
    """Serialise a transaction that spends `inputs` and pays to `scripts`."""
    parts = [b"\x01\0\0\0", encode_compact_size(len(inputs), width)]
    for txid, vout in inputs:
        parts += [
            txid,
            vout.to_bytes(4, "little"),
            encode_compact_size(len(signature), width),
            signature,
            b"\xff" * 4,
        ]
    parts.append(encode_compact_size(len(scripts), width))
    for script in scripts:
        parts += [
            (1000).to_bytes(8, "little"),
            encode_compact_size(len(script), width),
            script,
        ]
    return b"".join(parts) + bytes(4)


def make_block_header(parent_hash: bytes, nonce: int = 0) -> bytes:
    """Build an 80-byte block header."""
    return b"\x02\0\0\0" + parent_hash + nonce.to_bytes(44, "little")


def make_outputs(*scripts: bytes | None, value: int | None = 1000) -> list[dict]:
    """Build one transaction output per script."""
    return [{"value": value, "pk_script": script} for script in scripts]


def make_sighting(
    seq: int, raw: bytes | None, seen_at: datetime = T, **overrides
) -> dict:
    """Build a `tx_observations` row, by default with no block hash, no label and one pubkeyhash output."""
    return {
        "seq": seq,
        "seen_at": seen_at,
        "raw": raw,
        "outputs": make_outputs(PUBKEYHASH),
        **overrides,
    }


def make_poll(
    polled_at: datetime, fees_by_raw_tx: Mapping[bytes, float], priority: float = 1.0
) -> dict:
    """Build a `mempool_snapshots` row. Fees are in coins, not satoshis."""
    entries = {
        compute_display_id(raw): {"fee": fee, "startingpriority": priority}
        for raw, fee in fees_by_raw_tx.items()
    }
    return {"polled_at": polled_at, "entries": entries}


def make_arrow_table(ddl: str, rows: Iterable[Mapping | Sequence]) -> pa.Table:
    """Build an Arrow table from dicts or tuples of the leading columns; missing values are null."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return pa.Table.from_pylist(
        [
            row if isinstance(row, Mapping) else dict(zip(schema.names, row))
            for row in rows
        ],
        schema,
    )


def make_dataframe(
    spark: SparkSession, schema: Table | str, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    """Build a DataFrame from rows in any format accepted by `make_arrow_table`."""
    return spark.createDataFrame(
        make_arrow_table(schema if isinstance(schema, str) else schema.ddl, rows)
    )


def write_tables(
    output_dir: Path, rows_by_table: Mapping[Table, Iterable[Mapping | Sequence]]
) -> str:
    """Write all nine tables to `output_dir` as Parquet; omitted tables are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for table in (*STORE_TABLES, *RAW_INPUT_TABLES, LIVE_FEED):
        pq.write_table(
            make_arrow_table(table.ddl, rows_by_table.get(table, ())),
            output_dir / f"{table.name}.parquet",
        )
    return str(output_dir)
