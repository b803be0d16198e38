"""Explicit schemas for the raw inputs and store tables. Schema inference is never used."""

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr


@dataclass(frozen=True, eq=False)
class Table:
    """A table's name, columns and constraints.

    `key` lists the non-nullable columns that identify a row. A table with a `dated_by` column is
    partitioned into periods of `period_days` days, so that time-range reads can prune partitions.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    dated_by: str | None = None
    period_days: int = 1

    @property
    def ddl(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(
            f"`{name}` {sql_type}" for name, sql_type in self.columns.items()
        )

    def lacks_key(self) -> Column:
        """Return a predicate that is true when any key column is null."""
        return expr(" OR ".join(f"`{name}` IS NULL" for name in self.key) or "false")

    def conform(self, df: DataFrame) -> DataFrame:
        """Select this table's columns from `df` in schema order and cast them to the declared types."""
        return df.selectExpr(
            *(
                f"CAST(`{name}` AS {sql_type}) AS `{name}`"
                for name, sql_type in self.columns.items()
            )
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with this schema that the optimizer recognizes as an empty relation."""
        null_columns = ", ".join(
            f"CAST(NULL AS {sql_type}) AS `{name}`"
            for name, sql_type in self.columns.items()
        )
        return spark.sql(f"SELECT {null_columns} LIMIT 0")


# Raw inputs. Rows with the same `seq` are duplicate deliveries of one record.

TX_OBSERVATIONS = Table(
    "tx_observations",
    {
        "seq": "bigint",
        "seen_at": "timestamp",
        "block_hash": "binary",
        "raw": "binary",
        "outputs": "array<struct<value:bigint, pk_script:binary>>",
        "kind": "string",
    },
    key=("seq", "seen_at"),
)
BLOCK_OBSERVATIONS = Table(
    "block_observations",
    {"seq": "bigint", "seen_at": "timestamp", "header": "binary"},
    key=("seq", "seen_at"),
)
MEMPOOL_SNAPSHOTS = Table(
    "mempool_snapshots",
    {
        "polled_at": "timestamp",
        "entries": "map<string, struct<fee:double, startingpriority:double>>",
    },
    key=("polled_at",),
)
LIVE_FEED = Table(
    "live_feed",
    {"seq": "bigint", "received_at": "timestamp", "message": "string"},
    key=("seq", "received_at"),
)
RAW_INPUT_TABLES = (TX_OBSERVATIONS, BLOCK_OBSERVATIONS, MEMPOOL_SNAPSHOTS)

# Store tables.

FEE_COLUMNS = ("extra", "fee", "priority")
TXS = Table(
    "txs",
    {
        "txid": "binary",
        "kind": "string",
        "firstseen": "timestamp",
        "size": "int",
        "extra": "boolean",
        "priority": "double",
        "fee": "bigint",
        "raw": "binary",
    },
    key=("txid",),
    dated_by="firstseen",
    period_days=7,
)
TX_FEATURES = Table(
    "tx_features",
    {
        "txid": "binary",
        "nonstandard": "int",
        "pubkey": "int",
        "pubkeyhash": "int",
        "scripthash": "int",
        "multisig": "int",
        "nulldata": "int",
    },
    key=("txid",),
)
TXOUTS = Table(
    "txouts",
    {"txid": "binary", "vout": "int", "val": "bigint", "kind": "string"},
    key=("txid", "vout"),
)
BLOCKS = Table(
    "blocks",
    {"hash": "binary", "firstseen": "timestamp", "prevhash": "binary"},
    key=("hash",),
)
RELATIONS = Table(
    "relations", {"txid": "binary", "block": "binary"}, period_days=TXS.period_days
)
STORE_TABLES = (TXS, TX_FEATURES, TXOUTS, BLOCKS, RELATIONS)

# Links have no date column. This write schema adds one to partition them by their transaction's week or any later one.
PARTITIONED_RELATIONS = replace(
    RELATIONS,
    columns={**RELATIONS.columns, "firstseen": "timestamp"},
    dated_by="firstseen",
)

# Late-arriving fees for stored transactions. They override the values in `txs` until compaction merges them in.
LATE_FEES = replace(
    TXS,
    name="late_fees",
    columns={name: TXS.columns[name] for name in ("txid", "firstseen", *FEE_COLUMNS)}
    | {"version": "bigint"},
    key=("txid", "firstseen"),
)

REPORTS = Table("reports", {"key": "string", "value": "string"}, key=("key",))
UNREADABLE_LINES = Table(
    "unreadable_lines", {"source": "string", "line": "string"}, key=("source", "line")
)


def make_quarantine_table(table: Table) -> Table:
    """Define the quarantine table for rows rejected from `table`, with all original columns plus a `reason`."""
    return Table(
        f"rejected_{table.name}", {**table.columns, "reason": "string"}, key=table.key
    )
