"""Queries that replay archived tables through the streaming jobs.

The archive is landed in several slices. Each job stops after a slice and resumes from its checkpoint for the next.
"""

from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.streaming import StreamingQuery

from blocklag.functions.clock import timestamp_lit
from blocklag.operators import audits, documents
from blocklag.operators.keyed import union_by_name
from blocklag.plans.publish import read_published_documents
from blocklag.queries.common import (
    HISTORY_END,
    INPUT_END,
    hex_encode_binary_columns,
    create_working_store,
)
from blocklag.runtime import new_scratch_path
from blocklag.sources.landing import Landing, read_table, read_tables
from blocklag.sources.schemas import (
    BLOCK_OBSERVATIONS,
    BLOCKS,
    LIVE_FEED,
    MEMPOOL_SNAPSHOTS,
    RAW_INPUT_TABLES,
    RELATIONS,
    STORE_TABLES,
    TX_OBSERVATIONS,
    TXOUTS,
    TXS,
    Table,
)
from blocklag.sources.store import read_txs
from blocklag.sources.tableset import TableSet
from blocklag.streaming import (
    alerts,
    confirmations,
    enrichment,
    first_seen,
    ingest,
    late_links,
    refresh,
    relay,
    spells,
)
from blocklag.streaming.replay import replay
from blocklag.streaming.results import read_result

REFRESH_TIMES = tuple(HISTORY_END + timedelta(days=days) for days in (0, 1, 3))

# SQL expressions for the `item`, `at_time` and `reading` columns of each monitored job's result.
_RESULT_COLUMNS_BY_JOB = {
    "pane": ("seq", "received_at", "band"),
    "fees": ("seq", "seen_at", "if(extra, fee, NULL)"),
    "alerts": ("txid", "due_at", "if(resolved_at IS NULL, 'open', 'resolved')"),
    "spells": ("display_id", "first_at", "polls"),
    "activity": ("type", "window_start", "messages"),
    "late_links": ("txid", "linked_at", "status_after"),
}


def stream_ingest_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all raw inputs into the five tables and return each transaction with its output and link counts."""
    location = create_working_store(spark, data_dir, *STORE_TABLES).location
    _replay_through_job(
        spark, data_dir, RAW_INPUT_TABLES, ingest.start_ingest, location
    )
    store = TableSet.open(spark, location)
    return hex_encode_binary_columns(
        audits.build_tx_inventory(
            read_txs(store), store.read(TXOUTS), store.read(RELATIONS)
        )
    )


def stream_enrich_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each unconfirmed observation once, with its fee, when a poll lists it or poll time advances by 250 ms."""
    return enrichment.read_enriched(spark, _run_enrichment(spark, data_dir)).drop(
        "txid"
    )


def stream_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit the first observation of each transaction that is not already in the store."""
    start = partial(
        first_seen.start_first_seen, stored_txs=read_table(spark, data_dir, TXS)
    )
    location = _replay_through_job(spark, data_dir, [TX_OBSERVATIONS], start)
    return hex_encode_binary_columns(
        TableSet.open(spark, location).read(first_seen.FIRST_SIGHTINGS)
    )


def stream_confirmation_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit the wait time for each in-block observation as soon as both it and its block have arrived."""
    location = _replay_through_job(
        spark,
        data_dir,
        [TX_OBSERVATIONS, BLOCK_OBSERVATIONS],
        confirmations.start_confirmation_waits,
    )
    return hex_encode_binary_columns(
        TableSet.open(spark, location).read(confirmations.WAITS).drop("seen_at")
    )


def stream_late_confirmation(
    spark: SparkSession, data_dir: str, as_of: datetime = HISTORY_END
) -> DataFrame:
    """Track stored transactions with no block link and report which have since been included in a block."""
    return hex_encode_binary_columns(
        late_links.read_statuses(spark, _run_late_links(spark, data_dir), as_of)
    )


def stream_mempool_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize mempool polls into the continuous intervals during which each transaction was listed."""
    return spells.read_spells(
        spark,
        _replay_through_job(spark, data_dir, [MEMPOOL_SNAPSHOTS], spells.start_spells),
    )


def stream_live_window(
    spark: SparkSession, data_dir: str, as_of: datetime = INPUT_END
) -> DataFrame:
    """Return the live pane rows: transactions and blocks announced by the relay in the minute up to `as_of`."""
    return relay.read_live_pane(
        spark,
        _replay_through_job(spark, data_dir, [LIVE_FEED], relay.start_live_pane),
        as_of,
    )


def stream_feed_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate relay traffic over one-minute windows that slide every 15 seconds."""
    return relay.read_activity(
        spark, _replay_through_job(spark, data_dir, [LIVE_FEED], relay.start_activity)
    )


def stream_overdue_alerts(
    spark: SparkSession, data_dir: str, as_of: datetime = INPUT_END
) -> DataFrame:
    """Return alerts for transactions unconfirmed for 72 hours. The clock advances a day per slice, ending at `as_of`."""
    return hex_encode_binary_columns(
        alerts.read_alerts(spark, _run_alerts(spark, data_dir, as_of))
    )


def stream_refresh_reports(
    spark: SparkSession, data_dir: str, times: Sequence[datetime] = REFRESH_TIMES
) -> DataFrame:
    """Stream in all links, then return the published report overview at each of `times` with no further input."""
    landing, checkpoint = _create_landing_and_checkpoint(spark)
    location = create_working_store(spark, data_dir, TXS, BLOCKS).location

    def run_refresh(as_of: datetime) -> DataFrame:
        refresh.start_refresh(
            spark, landing, location, checkpoint, None, _make_fixed_clock(as_of)
        ).awaitTermination()
        return read_published_documents(spark, location)

    docs_per_slice = [
        run_refresh(times[0]) for _ in replay(spark, data_dir, [RELATIONS], landing)
    ]
    published = zip(times, [docs_per_slice[-1], *map(run_refresh, times[1:])])
    return union_by_name(
        *(
            documents.build_kind_overview(docs).select(
                timestamp_lit(ts).alias("as_of"), "*"
            )
            for ts, docs in published
        )
    )


def watch_stream_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the six monitored jobs and union their results as (`result_name`, `item`, `at_time`, `reading`) rows."""
    locations = {
        "pane": _replay_through_job(
            spark, data_dir, [LIVE_FEED], relay.start_live_pane
        ),
        "fees": _run_enrichment(spark, data_dir),
        "alerts": _run_alerts(spark, data_dir, INPUT_END),
        "spells": _replay_through_job(
            spark, data_dir, [MEMPOOL_SNAPSHOTS], spells.start_spells
        ),
        "activity": _replay_through_job(
            spark, data_dir, [LIVE_FEED], relay.start_activity
        ),
        "late_links": _run_late_links(spark, data_dir),
    }

    def read_normalized_result(name: str) -> DataFrame:
        df = hex_encode_binary_columns(
            read_result(
                spark,
                name,
                locations[name],
                HISTORY_END if name == "late_links" else INPUT_END,
            )
        )
        item, at_time, reading = map(expr, _RESULT_COLUMNS_BY_JOB[name])
        projected = df.select(
            lit(name), item.cast("string"), at_time, reading.cast("string")
        )
        return projected.toDF("result_name", "item", "at_time", "reading")

    return union_by_name(*map(read_normalized_result, locations))


def _run_enrichment(spark: SparkSession, data_dir: str) -> str:
    landing, checkpoint = _create_landing_and_checkpoint(spark)
    location = new_scratch_path(spark, "fees")
    for remaining_slices in replay(
        spark, data_dir, [TX_OBSERVATIONS, MEMPOOL_SNAPSHOTS], landing
    ):
        if remaining_slices:
            enrichment.start_enrichment(
                spark, landing, location, checkpoint
            ).awaitTermination()
    enrichment.finish_enrichment(spark, landing, location, checkpoint)
    return location


def _run_late_links(spark: SparkSession, data_dir: str) -> str:
    location = new_scratch_path(spark, "late-links")
    late_links.snapshot_unlinked_txs(
        *read_tables(spark, data_dir, TXS, RELATIONS), location
    )
    return _replay_through_job(
        spark, data_dir, [TX_OBSERVATIONS], late_links.start_late_links, location
    )


def _run_alerts(spark: SparkSession, data_dir: str, as_of: datetime) -> str:
    landing, checkpoint = _create_landing_and_checkpoint(spark)
    location = new_scratch_path(spark, "alerts")
    for remaining_slices in replay(spark, data_dir, [TX_OBSERVATIONS], landing):
        clock = _make_fixed_clock(as_of - timedelta(days=remaining_slices))
        alerts.start_overdue_alerts(
            spark, landing, location, checkpoint, clock=clock
        ).awaitTermination()
    return location


def _replay_through_job(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[Table],
    start: Callable[[SparkSession, Landing, str, str], StreamingQuery],
    location: str | None = None,
) -> str:
    """Replay `tables` through a streaming job and return its output location."""
    landing, checkpoint = _create_landing_and_checkpoint(spark)
    location = location or new_scratch_path(spark, "output")
    for _ in replay(spark, data_dir, tables, landing):
        start(spark, landing, location, checkpoint).awaitTermination()
    return location


def _create_landing_and_checkpoint(spark: SparkSession) -> tuple[Landing, str]:
    """Return an empty landing zone and a checkpoint path for the job that reads it."""
    return Landing(new_scratch_path(spark, "landing")), new_scratch_path(
        spark, "checkpoint"
    )


def _make_fixed_clock(timestamp: datetime) -> Callable[[], datetime]:
    return lambda: timestamp
