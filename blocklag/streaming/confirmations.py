"""Compute confirmation wait times by joining in-block sightings to their blocks, regardless of arrival order."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from blocklag.functions.clock import elapsed_us
from blocklag.functions.hashes import double_sha256
from blocklag.operators import lifecycle, sightings
from blocklag.operators.keyed import join_lookup_table, union_by_name
from blocklag.sources.landing import Landing
from blocklag.sources.schemas import BLOCK_OBSERVATIONS, TX_OBSERVATIONS, Table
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
    state_lookup,
)

_LINK_COLUMNS = {
    "seq": "bigint",
    "seen_at": "timestamp",
    "txid": "binary",
    "block": "binary",
}
_KEY = ("seq", "seen_at")
WAITS = Table(
    "waits",
    {**_LINK_COLUMNS, "conf_us": "bigint", "status": "string"},
    _KEY,
    dated_by="seen_at",
    period_days=7,
)
OPEN_LINKS = Table("open_links", {**_LINK_COLUMNS, "firstseen": "timestamp"}, _KEY)
TX_TIMES = Table("tx_times", {"txid": "binary", "firstseen": "timestamp"}, ("txid",))
BLOCK_TIMES = Table(
    "block_times", {"block": "binary", "block_seen": "timestamp"}, ("block",)
)

_MIN_SEQ = -(2**63)


def start_confirmation_waits(
    spark: SparkSession,
    landing: Landing,
    location: str,
    checkpoint: str,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Append to `WAITS` as both inputs arrive in `seq` order. `OPEN_LINKS` buffers links until their block arrives."""
    txs = sightings.get_accepted_deliveries(
        select_table_rows(
            read_landing_stream(spark, landing, TX_OBSERVATIONS), TX_OBSERVATIONS
        )
    )
    blocks = select_table_rows(
        read_landing_stream(spark, landing, BLOCK_OBSERVATIONS), BLOCK_OBSERVATIONS
    )
    seen_us = unix_micros("seen_at")
    seq = col("seq")
    block = col("block_hash")
    link_entries = (
        when(block.isNotNull(), entry)
        for entry in (state_entry(WAITS), state_lookup(BLOCK_TIMES, block=block))
    )
    block_entry = state_entry(BLOCK_TIMES, seen_us, seq, block=double_sha256("header"))
    state_store = KeyStateStore.open(
        spark, location, checkpoint, "waits memory", _read_stored_entries
    )
    stream = state_store.beside(
        union_by_name(txs.select("seq", "seen_at", "txid", "block_hash"), blocks),
        build_state_entries(txs, state_entry(TX_TIMES, seen_us, seq), *link_entries),
        build_state_entries(
            blocks.filter(sightings.block_rejection_reason().isNull()), block_entry
        ),
    )
    sink = TableSink(
        location,
        state_store.recalling(_match_batch),
        (WAITS, OPEN_LINKS, TX_TIMES, BLOCK_TIMES),
    )
    return start(stream, sink, checkpoint, every)


def _read_stored_entries(tables: TableSet) -> DataFrame:
    min_seq = lit(_MIN_SEQ)
    return union_by_name(
        build_state_entries(
            tables.read(TX_TIMES),
            state_entry(TX_TIMES, unix_micros("firstseen"), min_seq),
        ),
        build_state_entries(
            tables.read(BLOCK_TIMES),
            state_entry(BLOCK_TIMES, unix_micros("block_seen"), min_seq),
        ),
        build_state_entries(
            union_by_name(tables.read(WAITS), tables.read(OPEN_LINKS)),
            state_entry(WAITS),
        ),
    )


def _match_batch(
    tables: TableSet, batch: DataFrame, recalled: StateLookupResult
) -> None:
    deliveries = batch.filter("txid IS NOT NULL")
    sighted_blocks = sightings.get_first_block_sightings(batch).selectExpr(
        "hash AS block", "firstseen AS block_seen"
    )
    new_blocks = recalled.new(sighted_blocks, BLOCK_TIMES)

    links = recalled.new(sightings.extract_links(deliveries), WAITS)
    for table, column in ((TX_TIMES, "firstseen"), (BLOCK_TIMES, "block_seen")):
        links = recalled.with_value(links, table, column).withColumn(
            column, timestamp_micros(column)
        )
    # Reread open links only when the batch contains a new block that could match them.
    block_count = new_blocks.count()
    open_folders = tables.folders(OPEN_LINKS) if block_count else []
    buffered_links = join_lookup_table(
        tables.read_folders(OPEN_LINKS, open_folders),
        new_blocks,
        ["block"],
        block_count,
        "seq",
    )

    wait_us = elapsed_us("firstseen", "block_seen")
    waits = union_by_name(links, buffered_links).withColumns(
        {"conf_us": wait_us, "status": lifecycle.wait_status(wait_us)}
    )
    tables.commit(
        Write(
            OPEN_LINKS,
            waits,
            open_folders,
            diverts={WAITS: col("block_seen").isNotNull()},
        ),
        Write(TX_TIMES, recalled.new(sightings.first_sightings(deliveries), TX_TIMES)),
        Write(BLOCK_TIMES, new_blocks),
    )
