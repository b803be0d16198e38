"""Emit the first sighting of each transaction that has not already been stored or emitted.

Streaming deduplication would keep an arbitrary row of a batch, not the one with the lowest `seq`, and would shuffle all
sightings of a transaction to one task. Instead, the first sighting is selected within each batch, and state is used
only to check whether the transaction is new.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from blocklag.operators import sightings
from blocklag.operators.keyed import union_by_name
from blocklag.sources.landing import Landing
from blocklag.sources.schemas import TX_OBSERVATIONS, Table
from blocklag.sources.tableset import TableSet, Write
from blocklag.streaming.batches import (
    TableSink,
    read_landing_stream,
    select_table_rows,
    start,
)
from blocklag.streaming.memory import (
    KeyStateStore,
    StateLookupResult,
    build_state_entries,
    state_entry,
)

FIRST_SIGHTINGS = Table(
    "first_sightings",
    {
        "txid": "binary",
        "seq": "bigint",
        "firstseen": "timestamp",
        "in_block": "boolean",
    },
    ("txid",),
)


def start_first_seen(
    spark: SparkSession,
    landing: Landing,
    location: str,
    checkpoint: str,
    every: timedelta | None = None,
    *,
    stored_txs: DataFrame,
) -> StreamingQuery:
    """Append to `FIRST_SIGHTINGS` as sightings arrive in `seq` order. `stored_txs` is read only on the first start."""

    def read_initial_state(tables: TableSet) -> DataFrame:
        return build_state_entries(
            union_by_name(stored_txs.select("txid"), tables.read(FIRST_SIGHTINGS)),
            state_entry(FIRST_SIGHTINGS),
        )

    state_store = KeyStateStore.open(
        spark, location, checkpoint, "first-seen memory", read_initial_state
    )
    observations = select_table_rows(
        read_landing_stream(spark, landing, TX_OBSERVATIONS), TX_OBSERVATIONS
    )
    deliveries = sightings.get_accepted_deliveries(observations).select(
        "txid", "seq", "seen_at", "block_hash"
    )
    stream = state_store.beside(
        deliveries, build_state_entries(deliveries, state_entry(FIRST_SIGHTINGS))
    )
    return start(
        stream,
        TableSink(location, state_store.recalling(_append_new), [FIRST_SIGHTINGS]),
        checkpoint,
        every,
    )


def _append_new(
    tables: TableSet, deliveries: DataFrame, recalled: StateLookupResult
) -> None:
    tables.commit(
        Write(
            FIRST_SIGHTINGS,
            recalled.new(sightings.first_sightings(deliveries), FIRST_SIGHTINGS),
        )
    )
