"""Buffer each loose sighting until its fee lookup matches a poll or times out, then emit it once with its fee.

The poll clock acts as a watermark: a sighting leaves `waiting` once the clock passes its matching poll or its
timeout. A poll that arrives out of order after that appends a row to `fee_corrections`, which `read_enriched`
applies. A single poll cannot advance the clock, so one future-dated poll does not flush any sightings.
"""

from datetime import timedelta
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, desc, unix_micros
from pyspark.sql.streaming import StreamingQuery

from blocklag.functions.clock import to_micros
from blocklag.operators import fees, sightings
from blocklag.operators.keyed import (
    anti_join_stored,
    compute_batch_stats,
    get_latest_versions,
    union_by_name,
)
from blocklag.rules import FEE_LOOKUP_TIMEOUT
from blocklag.runtime import cached
from blocklag.sources.landing import Landing
from blocklag.sources.schemas import MEMPOOL_SNAPSHOTS, TX_OBSERVATIONS, Table
from blocklag.sources.tableset import TableSet, Write
from blocklag.streaming.batches import (
    TableSink,
    read_landing_stream,
    select_table_rows,
    start,
    with_version,
)
from blocklag.streaming.polls import POLL_LISTINGS, get_poll_extent, look_up_fees

_KEY = ("seq", "seen_at")
_COLUMNS = {
    "seq": "bigint",
    "seen_at": "timestamp",
    "txid": "binary",
    "extra": "boolean",
    "fee": "bigint",
    "priority": "double",
}
ENRICHED = Table("enriched", _COLUMNS, _KEY, dated_by="seen_at")
WAITING = Table("waiting", _COLUMNS, _KEY)
CORRECTIONS = Table("fee_corrections", {**_COLUMNS, "version": "bigint"}, _KEY)

_POLL_CLOCK = "poll clock"
_LATEST_POLL = "latest poll"
_NO_POLL = -(2**63)
# A poll's timestamp is trusted if another follows within this window. Only a batch's latest polls are searched.
_POLL_CORROBORATION_WINDOW = timedelta(minutes=10)
_MAX_POLLS_SEARCHED = 1000


def start_enrichment(
    spark: SparkSession,
    landing: Landing,
    location: str,
    checkpoint: str,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Start a query that enriches incoming loose sightings with fees."""
    sink = TableSink(location, _enrich_batch, (ENRICHED, CORRECTIONS, POLL_LISTINGS))
    return start(
        read_landing_stream(spark, landing, TX_OBSERVATIONS, MEMPOOL_SNAPSHOTS),
        sink,
        checkpoint,
        every,
    )


def finish_enrichment(
    spark: SparkSession, landing: Landing, location: str, checkpoint: str
) -> None:
    """Process all available data, then flush the buffered sightings. Use when no more input is expected."""
    start_enrichment(spark, landing, location, checkpoint).awaitTermination()
    flush_waiting_sightings(spark, location)


def flush_waiting_sightings(spark: SparkSession, location: str) -> None:
    """Emit all buffered sightings with the fees found so far. Use when the input ends or the node is down."""
    tables = TableSet.open(spark, location)
    tables.commit(
        Write(ENRICHED, tables.read(WAITING)),
        tables.replacing(WAITING, WAITING.empty(spark)),
    )


def read_enriched(spark: SparkSession, location: str) -> DataFrame:
    """Read all sightings emitted so far, with the latest fee corrections applied."""
    tables = TableSet.open(spark, location)
    return fees.replace_fees(
        tables.read(ENRICHED), get_latest_versions(tables.read(CORRECTIONS), _KEY), _KEY
    )


def _enrich_batch(tables: TableSet, batch: DataFrame) -> None:
    loose_sightings = sightings.get_loose_sightings(
        select_table_rows(batch, TX_OBSERVATIONS)
    )
    candidates = union_by_name(
        loose_sightings, tables.read(WAITING).select(loose_sightings.columns)
    ).distinct()
    snapshots = select_table_rows(batch, MEMPOOL_SNAPSHOTS)
    with cached(candidates), cached(fees.extract_listings(snapshots)) as listings:
        stats = compute_batch_stats(candidates, "seen_at")
        poll_extent = get_poll_extent(snapshots)
        tables = _advance_clock(tables, snapshots)
        resolved_us = coalesce(
            unix_micros("polled_at"),
            unix_micros("seen_at") + to_micros(FEE_LOOKUP_TIMEOUT),
        )

        pending = anti_join_stored(
            candidates, tables.read(ENRICHED, stats.first, stats.last), _KEY, stats.rows
        )
        fee_results = with_version(
            look_up_fees(tables, pending, stats, ENRICHED, listings, poll_extent),
            tables,
        )
        routes = {
            CORRECTIONS: col("is_correction"),
            ENRICHED: resolved_us < tables.marks.get(_POLL_CLOCK, _NO_POLL),
        }
        tables.commit(
            tables.replacing(WAITING, fee_results, diverts=routes),
            Write(POLL_LISTINGS, listings),
        )


def _advance_clock(tables: TableSet, snapshots: DataFrame) -> TableSet:
    """Set the poll clock from the latest two consecutive polls that fall within the corroboration window.

    The previous batch's latest poll is also considered. The later poll of the pair is used only if it is within the
    fee lookup timeout of the earlier one. The clock is not a running maximum, so even after a series of wrongly
    timestamped polls it recovers as soon as valid ones arrive.
    """
    polled_us = snapshots.select(unix_micros("polled_at").alias("at")).distinct()
    poll_times = [
        row.at for row in polled_us.orderBy(desc("at")).take(_MAX_POLLS_SEARCHED)
    ]
    if not poll_times:
        return tables
    for later, earlier in pairwise(
        sorted({*poll_times, tables.marks.get(_LATEST_POLL, _NO_POLL)}, reverse=True)
    ):
        if later - earlier <= to_micros(_POLL_CORROBORATION_WINDOW):
            tables = tables.marked(
                _POLL_CLOCK,
                (
                    later
                    if later - earlier <= to_micros(FEE_LOOKUP_TIMEOUT)
                    else earlier + 1
                ),
            )
            break
    return tables.marked(_LATEST_POLL, poll_times[0])
