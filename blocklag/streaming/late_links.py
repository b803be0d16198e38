"""Updates stored transactions from mempool or forgotten to linked when their blocks arrive, however late."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from blocklag.operators import lifecycle, sightings
from blocklag.operators.keyed import union_by_name
from blocklag.sources.landing import Landing
from blocklag.sources.schemas import TX_OBSERVATIONS, Table
from blocklag.sources.store import open_store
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

UNLINKED = Table(
    "unlinked", {"txid": "binary", "firstseen": "timestamp", "fee": "bigint"}, ("txid",)
)
LATE_LINKS = Table(
    "late_links",
    {"seq": "bigint", "seen_at": "timestamp", "txid": "binary"},
    ("seq", "seen_at"),
)


def snapshot_unlinked_txs(txs: DataFrame, relations: DataFrame, location: str) -> None:
    """Snapshot the transactions that have no block. Only the first call writes, so restarts keep the same snapshot."""
    tables = TableSet.open(txs.sparkSession, location)
    if not tables.folders(UNLINKED):
        tables.commit(Write(UNLINKED, lifecycle.unlinked(txs, relations)))


def start_late_links(
    spark: SparkSession,
    landing: Landing,
    location: str,
    checkpoint: str,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Record each in-block observation of the transactions that `snapshot_unlinked_txs` saved at `location`."""
    open_store(spark, location)
    in_block = select_table_rows(
        read_landing_stream(spark, landing, TX_OBSERVATIONS), TX_OBSERVATIONS
    ).filter("block_hash IS NOT NULL")
    links = sightings.get_accepted_deliveries(in_block).select(*LATE_LINKS.columns)
    state_store = KeyStateStore.open(
        spark, location, checkpoint, "late-links memory", _read_state_entries
    )
    stream = state_store.beside(
        links,
        build_state_entries(links, state_lookup(UNLINKED), state_entry(LATE_LINKS)),
    )
    return start(
        stream,
        TableSink(location, state_store.recalling(_record_late_links), [LATE_LINKS]),
        checkpoint,
        every,
    )


def read_statuses(spark: SparkSession, location: str, as_of: datetime) -> DataFrame:
    """Return each tracked transaction with its age-based status at `as_of`, updated to `linked` if a block arrived."""
    tables = TableSet.open(spark, location)
    links = (
        tables.read(LATE_LINKS)
        .groupBy("txid")
        .agg(count("*").alias("links"), F.min("seen_at").alias("linked_at"))
    )
    age_status = lifecycle.age_status(as_of)
    return (
        tables.read(UNLINKED)
        .join(links, "txid", "left")
        .select(
            *UNLINKED.columns,
            age_status.alias("status_before"),
            zeroifnull("links").alias("new_links"),
            "linked_at",
            when(col("links") > 0, "linked")
            .otherwise(age_status)
            .alias("status_after"),
        )
    )


def _read_state_entries(tables: TableSet) -> DataFrame:
    return union_by_name(
        *(
            build_state_entries(tables.read(table), state_entry(table))
            for table in (UNLINKED, LATE_LINKS)
        )
    )


def _record_late_links(
    tables: TableSet, links: DataFrame, recalled: StateLookupResult
) -> None:
    new_links = recalled.new(links.distinct(), LATE_LINKS)
    tables.commit(
        Write(
            LATE_LINKS,
            recalled.with_value(new_links, UNLINKED, "watched", how="left_semi"),
        )
    )
