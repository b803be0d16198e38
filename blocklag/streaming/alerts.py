"""Raise an alert when a sighted transaction is still unconfirmed after the pending horizon.

A streaming aggregation tracks each transaction's earliest sighting and earliest block, and emits the rows that changed.
Minimums are unaffected by duplicates or arrival order. Each change is appended to `watched`, partitioned by due date,
so that as the clock advances only the newly elapsed time range is read.
An `alert_events` row is appended whenever an alert is `raised`, `resolved`, `moved` by a late sighting or `withdrawn`.
"""

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from blocklag.functions.clock import from_micros, to_micros, utc_now
from blocklag.operators import sightings
from blocklag.operators.keyed import (
    compute_batch_stats,
    get_latest_versions,
    prefilter_by_keys,
    union_by_name,
)
from blocklag.rules import PENDING_HORIZON
from blocklag.runtime import cached
from blocklag.sources.landing import Landing
from blocklag.sources.schemas import TX_OBSERVATIONS, Table
from blocklag.sources.tableset import TableSet, Write
from blocklag.streaming.batches import (
    TableSink,
    read_landing_stream,
    select_table_rows,
    start,
    with_version,
    with_heartbeat,
)

_ALERT_COLUMNS = {
    "txid": "binary",
    "first_at": "timestamp",
    "due_at": "timestamp",
    "resolved_at": "timestamp",
}
# When a late sighting changes a transaction's due time, a tombstone (null `first_at`) supersedes the old row.
WATCHED = Table(
    "watched",
    {**_ALERT_COLUMNS, "version": "bigint"},
    ("txid", "due_at"),
    dated_by="due_at",
)
ALERT_EVENTS = Table(
    "alert_events",
    {**_ALERT_COLUMNS, "event": "string", "version": "bigint"},
    ("txid",),
)

_CLOCK = "clock"
_NEVER_REVIEWED = -(2**63)


def start_overdue_alerts(
    spark: SparkSession,
    landing: Landing,
    location: str,
    checkpoint: str,
    every: timedelta | None = None,
    clock: Callable[[], datetime] = utc_now,
) -> StreamingQuery:
    """Start a query that updates the alerts at `location` as sightings arrive and `clock` advances."""
    stream = with_heartbeat(
        _compute_time_changes(
            select_table_rows(
                read_landing_stream(spark, landing, TX_OBSERVATIONS), TX_OBSERVATIONS
            )
        )
    )
    sink = TableSink(
        location,
        lambda tables, batch: _evaluate_alerts(tables, batch, clock()),
        [WATCHED, ALERT_EVENTS],
    )
    return start(stream, sink, checkpoint, every)


def read_alerts(spark: SparkSession, location: str) -> DataFrame:
    """Read all alerts that have not been withdrawn, including resolved ones."""
    events = get_latest_versions(
        TableSet.open(spark, location).read(ALERT_EVENTS), ALERT_EVENTS.key
    )
    return events.filter("event != 'withdrawn'").select(*_ALERT_COLUMNS)


def _compute_time_changes(observations: DataFrame) -> DataFrame:
    """Return transactions whose `times` changed in a batch, with previous values in `before` unless `need_lookup`.

    The state records the batch in which each value arrived. That is enough to derive the previous times in the common
    cases: a new transaction, and one that has just been seen in its first block.
    """
    batch_time = current_timestamp()
    in_block = col("block_hash").isNotNull()
    sighting = struct("seen_at", "batch")
    block_batch = when(in_block, col("batch"))
    state = (
        sightings.identify_deliveries(observations)
        .withColumn("batch", batch_time)
        .groupBy("txid")
        .agg(
            F.min(sighting).alias("first"),
            F.min(when(in_block, sighting)).alias("block"),
            (F.min("batch") == F.max("batch")).alias("is_new"),
            (F.min(block_batch) == F.max(block_batch)).alias("is_first_block"),
        )
    )
    first_seen_changed = col("first.batch") == batch_time
    newly_confirmed = ~first_seen_changed & col("is_first_block")
    return state.filter(first_seen_changed | (col("block.batch") == batch_time)).select(
        "txid",
        _alert_times_struct(col("first.seen_at"), col("block.seen_at")).alias("times"),
        when(
            newly_confirmed,
            _alert_times_struct(col("first.seen_at"), lit(None).cast("timestamp")),
        ).alias("before"),
        (~col("is_new") & ~newly_confirmed).alias("need_lookup"),
    )


def _alert_times_struct(first_at: Column, resolved_at: Column) -> Column:
    due_at = timestamp_micros(unix_micros(first_at) + to_micros(PENDING_HORIZON))
    return struct(
        first_at.alias("first_at"),
        due_at.alias("due_at"),
        resolved_at.alias("resolved_at"),
    )


def _is_overdue(times: Column, clock_us: int) -> Column:
    unconfirmed_by_deadline = times["resolved_at"].isNull() | (
        times["resolved_at"] > times["due_at"]
    )
    return (
        times.isNotNull()
        & unconfirmed_by_deadline
        & (unix_micros(times["due_at"]) < clock_us)
    )


def _get_current_times(watched: DataFrame) -> DataFrame:
    current = get_latest_versions(watched, WATCHED.key).filter("first_at IS NOT NULL")
    return current.select(
        "txid", struct("first_at", "due_at", "resolved_at").alias("before")
    )


def _with_previous_times(tables: TableSet, changes: DataFrame) -> DataFrame:
    """Look up `before` where needed. Due times only decrease, so the scan starts at the earliest new due time."""
    requests = changes.filter("need_lookup")
    stats = compute_batch_stats(requests, "times.due_at")
    if not stats.rows:
        return changes
    previous = _get_current_times(
        prefilter_by_keys(
            tables.read(WATCHED, since=stats.first), requests, "txid", stats.rows
        )
    )
    return union_by_name(
        changes.filter("NOT need_lookup"),
        requests.drop("before").join(previous, "txid", "left"),
    )


def _evaluate_alerts(tables: TableSet, batch: DataFrame, now: datetime) -> None:
    last_evaluated_us = tables.marks.get(_CLOCK, _NEVER_REVIEWED)
    # Keep time monotonic so that a backward clock jump does not withdraw alerts and then raise them again.
    now_us = max(to_micros(now), last_evaluated_us)
    times, before = col("times"), col("before")
    was_overdue = _is_overdue(before, last_evaluated_us)
    event = (
        when(~_is_overdue(times, now_us), when(was_overdue, "withdrawn"))
        .when(~was_overdue, "raised")
        .when(
            before["resolved_at"].isNull() & times["resolved_at"].isNotNull(),
            "resolved",
        )
        .when(before != times, "moved")
    )
    newly_due = _get_current_times(
        tables.read(WATCHED, from_micros(last_evaluated_us), from_micros(now_us))
    )
    newly_overdue = newly_due.filter(_is_overdue(before, now_us)).withColumn(
        "times", before
    )
    with cached(batch):
        if batch.count() == 0 and newly_overdue.isEmpty():
            return
        changes = _with_previous_times(tables, batch)
        candidates = union_by_name(
            changes, newly_overdue.join(batch, "txid", "left_anti")
        )
        events = candidates.select("txid", "times.*", event.alias("event")).filter(
            "event IS NOT NULL"
        )
        tombstones = changes.filter(before["due_at"] != times["due_at"]).select(
            "txid", "before.due_at"
        )
        watched = union_by_name(changes.select("txid", "times.*"), tombstones)
        tables.marked(_CLOCK, now_us).commit(
            Write(ALERT_EVENTS, with_version(events, tables)),
            Write(WATCHED, with_version(watched, tables)),
        )
