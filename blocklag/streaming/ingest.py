"""Ingest streams of transaction sightings, block sightings and mempool polls into the store.

A new transaction is stored in the batch in which it is first seen, so no later sighting can take precedence.
Its fee comes from the polls received so far. If the poll that should have set the fee arrives in a later batch,
the fee is written to the narrow `late_fees` table and merged on read. Readers therefore see the same result as a batch
ingest of the same input, regardless of lag between the streams, provided that sightings arrive in `seq` order.

The store's keys are kept in Spark's state store, so a batch neither reads nor rewrites any of the five tables.
"""

from contextlib import ExitStack
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bitwise_not,
    col,
    timestamp_micros,
    transform,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from blocklag.functions.hashes import double_sha256
from blocklag.operators import fees, sightings
from blocklag.operators.keyed import union_by_name
from blocklag.plans.ingest import (
    INGEST_TABLES,
    LINKED_SIGHTINGS,
    REJECTED_BLOCKS,
    REJECTED_TXS,
    TxBatchMerge,
    build_block_writes,
    build_unreadable_line_writes,
)
from blocklag.runtime import cached
from blocklag.sources.landing import Landing
from blocklag.sources.schemas import (
    BLOCK_OBSERVATIONS,
    BLOCKS,
    PARTITIONED_RELATIONS,
    LATE_FEES,
    MEMPOOL_SNAPSHOTS,
    RAW_INPUT_TABLES,
    TX_FEATURES,
    TX_OBSERVATIONS,
    TXOUTS,
    TXS,
    UNREADABLE_LINES,
    Table,
)
from blocklag.sources.store import INGEST_STATE, open_store
from blocklag.sources.tableset import TableSet, Write
from blocklag.streaming.batches import (
    TableSink,
    read_landing_stream,
    select_table_rows,
    start,
    with_version,
)
from blocklag.streaming.memory import (
    KeyStateStore,
    StateLookupResult,
    build_state_entries,
    state_entry,
)
from blocklag.streaming.polls import POLL_LISTINGS, get_poll_extent, look_up_fees

# Transactions that this stream stored from a loose sighting. Only these can have their fees updated later.
FEE_LOOKUPS = Table(
    "fee_lookups", {"txid": "binary", "seen_at": "timestamp"}, dated_by="seen_at"
)

_KEYED_TABLES = tuple(table for table in INGEST_TABLES if table.key)
_APPEND_TABLES = (
    *_KEYED_TABLES,
    PARTITIONED_RELATIONS,
    LATE_FEES,
    FEE_LOOKUPS,
    POLL_LISTINGS,
)


def start_ingest(
    spark: SparkSession,
    landing: Landing,
    store_location: str,
    checkpoint: str,
    every: timedelta | None = None,
    detect_bulletins: bool = False,
) -> StreamingQuery:
    """Start a query that merges landing zone data into the store, updating all tables in one commit per batch."""
    open_store(spark, store_location)
    sources = {
        table: read_landing_stream(spark, landing, table) for table in RAW_INPUT_TABLES
    }
    observations = union_by_name(*sources.values())
    entries = _build_sighting_entries(
        *(
            select_table_rows(sources[table], table)
            for table in (TX_OBSERVATIONS, BLOCK_OBSERVATIONS)
        )
    )
    if landing.has_lines:
        entries.append(
            build_state_entries(
                _select_unreadable_lines(observations), state_entry(UNREADABLE_LINES)
            )
        )

    state_store = KeyStateStore.open(
        spark, store_location, checkpoint, INGEST_STATE, _read_state_entries
    )
    step = state_store.recalling(
        partial(
            _merge_batch, has_lines=landing.has_lines, detect_bulletins=detect_bulletins
        )
    )
    return start(
        state_store.beside(observations, *entries),
        TableSink(store_location, step, _APPEND_TABLES),
        checkpoint,
        every,
    )


def _tx_entry(time_column: str) -> Column:
    """Build a state entry that tracks a transaction's latest timestamp.

    The timestamp is never earlier than the stored `firstseen`, so links can be partitioned by it.
    """
    return state_entry(
        TXS, unix_micros(time_column), rank=bitwise_not(unix_micros(time_column))
    )


def _read_state_entries(store: TableSet) -> DataFrame:
    return union_by_name(
        *(
            build_state_entries(
                store.read(table),
                _tx_entry("firstseen") if table is TXS else state_entry(table),
            )
            for table in _KEYED_TABLES
        )
    )


def _build_sighting_entries(txs: DataFrame, blocks: DataFrame) -> list[DataFrame]:
    link = when(col("block_hash").isNotNull(), state_entry(LINKED_SIGHTINGS))
    outputs = transform("outputs.value", lambda _, vout: state_entry(TXOUTS, vout=vout))
    block = when(
        sightings.block_rejection_reason().isNull(),
        state_entry(BLOCKS, hash=double_sha256("header")),
    )
    return [
        build_state_entries(
            sightings.get_accepted_deliveries(txs),
            _tx_entry("seen_at"),
            state_entry(TX_FEATURES),
            link,
            many=outputs,
        ),
        build_state_entries(
            txs.filter(sightings.tx_rejection_reason().isNotNull()),
            state_entry(REJECTED_TXS),
        ),
        build_state_entries(blocks, block.otherwise(state_entry(REJECTED_BLOCKS))),
    ]


def _select_unreadable_lines(observations: DataFrame) -> DataFrame:
    return observations.filter("unreadable IS NOT NULL").selectExpr(
        "source", "unreadable AS line"
    )


def _merge_batch(
    store: TableSet,
    batch: DataFrame,
    recalled: StateLookupResult,
    has_lines: bool,
    detect_bulletins: bool,
) -> None:
    snapshots = select_table_rows(batch, MEMPOOL_SNAPSHOTS)
    with cached(
        fees.extract_listings(snapshots)
    ) as listings, ExitStack() as cache_stack:
        merge = TxBatchMerge(
            store,
            select_table_rows(batch, TX_OBSERVATIONS),
            detect_bulletins,
            recalled.new,
        )

        def build_tx_and_fee_writes() -> list[Write]:
            poll_extent = get_poll_extent(snapshots)
            fee_results = look_up_fees(
                store,
                merge.loose_winners(),
                merge.extent,
                FEE_LOOKUPS,
                listings,
                poll_extent,
            )
            cache_stack.enter_context(cached(fee_results))
            versioned_fees = with_version(
                fee_results.withColumn("firstseen", col("seen_at")), store
            )
            return [
                *merge.txs(fee_results.filter("NOT is_correction")),
                Write(
                    FEE_LOOKUPS,
                    versioned_fees,
                    diverts={LATE_FEES: col("is_correction")},
                ),
                Write(POLL_LISTINGS, listings),
            ]

        def with_partition_time(links: DataFrame) -> DataFrame:
            return recalled.with_value(links, TXS, "latest").withColumn(
                "firstseen", timestamp_micros("latest")
            )

        with merge.sharing_work():
            store.commit(
                build_tx_and_fee_writes,
                *merge.all_but_txs(with_partition_time),
                *build_block_writes(
                    store, select_table_rows(batch, BLOCK_OBSERVATIONS), recalled.new
                ),
                *(
                    build_unreadable_line_writes(
                        store, _select_unreadable_lines(batch), recalled.new
                    )
                    if has_lines
                    else ()
                ),
            )
