"""Sessionizes mempool polls into the sessions ("spells") during which the node listed each transaction.

Spark's session windows emit only behind a watermark, which drops late polls, or by rewriting every session in
every batch. Instead, each batch is aggregated into partial sessions and merged with only the sessions it affects.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    map_keys,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from blocklag.functions.clock import elapsed_us, to_micros, period_index, add_clamped
from blocklag.operators.keyed import (
    anti_join_stored,
    compute_batch_stats,
    get_latest_versions,
    prefilter_by_keys,
    union_by_name,
)
from blocklag.runtime import cached
from blocklag.sources.landing import Landing
from blocklag.sources.schemas import MEMPOOL_SNAPSHOTS, Table
from blocklag.sources.tableset import TableSet, Write
from blocklag.streaming.batches import (
    TableSink,
    read_landing_stream,
    select_table_rows,
    start,
    with_version,
)

# A gap at least this long between two listings ends a session.
SESSION_GAP = timedelta(minutes=1)

COUNTED_LISTINGS = Table(
    "counted_listings",
    {"polled_at": "timestamp", "display_id": "string"},
    ("polled_at", "display_id"),
    dated_by="polled_at",
)
# A session merged into an earlier-starting one is superseded by a tombstone row with null `polls`. A key's
# `last_at` never decreases between versions, so reading from a given time onward cannot resurrect an old version.
SESSIONS = Table(
    "spells",
    {
        "display_id": "string",
        "first_at": "timestamp",
        "last_at": "timestamp",
        "polls": "bigint",
        "version": "bigint",
    },
    ("display_id", "first_at"),
    dated_by="last_at",
)


def start_spells(
    spark: SparkSession,
    landing: Landing,
    location: str,
    checkpoint: str,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Incrementally update the sessions at `location` as polls arrive, in any order."""
    polls = select_table_rows(
        read_landing_stream(spark, landing, MEMPOOL_SNAPSHOTS), MEMPOOL_SNAPSHOTS
    )
    stream = polls.select("polled_at", explode(map_keys("entries")).alias("display_id"))
    return start(
        stream,
        TableSink(location, _update_sessions, (SESSIONS, COUNTED_LISTINGS)),
        checkpoint,
        every,
    )


def read_spells(spark: SparkSession, location: str) -> DataFrame:
    """Return all current sessions, including those that may still be extended."""
    return _get_current_sessions(TableSet.open(spark, location).read(SESSIONS))


def _get_current_sessions(changelog: DataFrame) -> DataFrame:
    return (
        get_latest_versions(changelog, SESSIONS.key)
        .filter("polls IS NOT NULL")
        .drop("version")
    )


def _update_sessions(tables: TableSet, batch: DataFrame) -> None:
    poll_stats = compute_batch_stats(batch, "polled_at")
    if not poll_stats.rows:
        return
    counted = tables.read(COUNTED_LISTINGS, poll_stats.first, poll_stats.last)
    with cached(
        anti_join_stored(
            batch.distinct(), counted, COUNTED_LISTINGS.key, poll_stats.rows
        )
    ) as listings:
        recent_sessions = tables.read(
            SESSIONS, since=add_clamped(poll_stats.first, -SESSION_GAP)
        )
        affected_sessions = _get_current_sessions(
            prefilter_by_keys(recent_sessions, listings, "display_id", poll_stats.rows)
        )
        changes = _get_changed_sessions(
            affected_sessions, _build_partial_sessions(listings)
        )
        tables.commit(
            Write(SESSIONS, with_version(changes, tables)),
            Write(COUNTED_LISTINGS, listings),
        )


def _build_partial_sessions(listings: DataFrame) -> DataFrame:
    """Aggregate to one row per transaction and `SESSION_GAP` period, since listings that close share a session."""
    return (
        listings.groupBy(
            "display_id",
            period_index("polled_at", to_micros(SESSION_GAP)).alias("period"),
        )
        .agg(
            F.min("polled_at").alias("first_at"),
            F.max("polled_at").alias("last_at"),
            count("*").alias("polls"),
        )
        .drop("period")
    )


def _get_changed_sessions(
    sessions: DataFrame, partial_sessions: DataFrame
) -> DataFrame:
    ordered_window = Window.partitionBy("display_id").orderBy("first_at")
    previous_max_end = F.max("last_at").over(
        ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_session_start = coalesce(
        elapsed_us(previous_max_end, "first_at") >= to_micros(SESSION_GAP), lit(True)
    )
    session_window = Window.partitionBy("display_id", "spell")
    return (
        union_by_name(
            sessions.withColumn("is_new", lit(False)),
            partial_sessions.withColumn("is_new", lit(True)),
        )
        .withColumn("starts_spell", is_session_start)
        .withColumn("spell", count_if("starts_spell").over(ordered_window))
        .withColumns(
            {
                "grew": bool_or("is_new").over(session_window),
                "last_at": F.max("last_at").over(session_window),
                "polls": when(col("starts_spell"), F.sum("polls").over(session_window)),
            }
        )
        .filter("grew AND (starts_spell OR NOT is_new)")
    )
