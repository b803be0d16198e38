"""Routes raw deliveries to clean and quarantine tables in a single pass, for consumers other than the store."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from blocklag.operators import feed, sightings
from blocklag.operators.keyed import union_by_name
from blocklag.sources.schemas import BLOCK_OBSERVATIONS, TX_OBSERVATIONS, Table
from blocklag.sources.tableset import TableSet, Write, overwrite_tables

_TX_COLUMNS = {**TX_OBSERVATIONS.columns, "copies": "bigint"}
_BLOCK_COLUMNS = {**BLOCK_OBSERVATIONS.columns, "copies": "bigint"}
LOOSE_SIGHTINGS = Table("loose_sightings", _TX_COLUMNS)
IN_BLOCK_SIGHTINGS = Table("in_block_sightings", _TX_COLUMNS)
TX_QUARANTINE = Table("tx_quarantine", {**_TX_COLUMNS, "reason": "string"})
BLOCK_SIGHTINGS = Table("block_sightings", _BLOCK_COLUMNS)
BLOCK_QUARANTINE = Table("block_quarantine", {**_BLOCK_COLUMNS, "reason": "string"})

_MESSAGE_COLUMNS = {"seq": "bigint", "received_at": "timestamp", "type": "string"}
ANNOUNCEMENTS = Table(
    "announcements",
    {
        **_MESSAGE_COLUMNS,
        "id": "string",
        "kind": "string",
        "size": "double",
        "sent_at": "timestamp",
    },
    dated_by="received_at",
)
OTHER_MESSAGES = Table("other_messages", _MESSAGE_COLUMNS)
MESSAGE_QUARANTINE = Table(
    "message_quarantine", {**_MESSAGE_COLUMNS, "message": "string"}
)


def route_sightings(
    tx_observations: DataFrame, block_observations: DataFrame, location: str
) -> TableSet:
    """Deduplicate sightings and write each full record to its target table, or quarantine it with a reason."""
    txs = sightings.deduplicate_sightings(tx_observations).withColumn(
        "reason", sightings.tx_rejection_reason()
    )
    blocks = sightings.deduplicate_sightings(block_observations).withColumn(
        "reason", sightings.block_rejection_reason()
    )
    is_rejected = col("reason").isNotNull()
    in_block = col("block_hash").isNotNull()
    return overwrite_tables(
        location,
        Write(
            LOOSE_SIGHTINGS,
            txs,
            diverts={TX_QUARANTINE: is_rejected, IN_BLOCK_SIGHTINGS: in_block},
        ),
        Write(BLOCK_SIGHTINGS, blocks, diverts={BLOCK_QUARANTINE: is_rejected}),
    )


def read_sighting_routes(routed_tables: TableSet) -> DataFrame:
    """Read the copy count and route or rejection reason per source and `seq` from the `route_sightings` output."""

    def read_routes(table: Table, source: Table, route: str | None = None) -> DataFrame:
        return routed_tables.read(table).select(
            lit(source.name).alias("source"),
            "seq",
            "copies",
            (lit(route) if route else col("reason")).alias("verdict"),
            lit(route is not None).alias("accepted"),
        )

    return union_by_name(
        read_routes(LOOSE_SIGHTINGS, TX_OBSERVATIONS, "loose"),
        read_routes(IN_BLOCK_SIGHTINGS, TX_OBSERVATIONS, "in_block"),
        read_routes(TX_QUARANTINE, TX_OBSERVATIONS),
        read_routes(BLOCK_SIGHTINGS, BLOCK_OBSERVATIONS, "block"),
        read_routes(BLOCK_QUARANTINE, BLOCK_OBSERVATIONS),
    )


def route_messages(deliveries: DataFrame, location: str) -> TableSet:
    """Parse, deduplicate and route feed messages by type. Malformed messages are quarantined with their raw text."""
    routing_rules = {
        MESSAGE_QUARANTINE: col("type") == "malformed",
        OTHER_MESSAGES: col("type") == "other",
    }
    return overwrite_tables(
        location,
        Write(
            ANNOUNCEMENTS,
            feed.parse_deliveries(deliveries).distinct(),
            diverts=routing_rules,
        ),
    )


def read_message_routes(routed_tables: TableSet) -> DataFrame:
    """Read the route and any announcement fields per `seq` from the `route_messages` output."""
    messages = union_by_name(
        *map(routed_tables.read, (ANNOUNCEMENTS, OTHER_MESSAGES, MESSAGE_QUARANTINE))
    )
    return messages.selectExpr("seq", "type AS route", "id", "kind", "size", "sent_at")
