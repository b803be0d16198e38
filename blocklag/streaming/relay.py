"""Live views of the relay feed: a pane of the last minute's announcements, and sliding-window activity."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from blocklag.functions.clock import add_clamped
from blocklag.operators import feed
from blocklag.operators.keyed import (
    anti_join_stored,
    compute_batch_stats,
    get_latest_versions,
    union_by_name,
)
from blocklag.plans.routing import ANNOUNCEMENTS
from blocklag.rules import LIVE_WINDOW
from blocklag.runtime import cached
from blocklag.sources.landing import Landing
from blocklag.sources.schemas import LIVE_FEED, Table
from blocklag.sources.tableset import TableSet, Write
from blocklag.streaming.batches import (
    TableSink,
    read_landing_stream,
    select_table_rows,
    start,
    with_version,
)

ACTIVITY = Table(
    "activity",
    {
        "window_start": "timestamp",
        "type": "string",
        "messages": "bigint",
        "max_size": "double",
        "version": "bigint",
    },
    ("window_start", "type"),
    dated_by="window_start",
    period_days=7,
)
COUNTED_MESSAGES = Table(
    "counted_messages",
    {"seq": "bigint", "received_at": "timestamp"},
    ("seq", "received_at"),
    dated_by="received_at",
)


def start_live_pane(
    spark: SparkSession,
    landing: Landing,
    location: str,
    checkpoint: str,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Append announcements, partitioned by arrival day. Stateless: `read_live_pane` deduplicates its minute on read."""
    sink = TableSink(
        location,
        lambda tables, batch: tables.commit(Write(ANNOUNCEMENTS, batch)),
        [ANNOUNCEMENTS],
    )
    return start(_read_announcements(spark, landing), sink, checkpoint, every)


def read_live_pane(spark: SparkSession, location: str, at: datetime) -> DataFrame:
    """Return the announcements shown in the live pane as of `at`."""
    return feed.get_recent_announcements(
        TableSet.open(spark, location).read(ANNOUNCEMENTS, at - LIVE_WINDOW, at), at
    )


def start_activity(
    spark: SparkSession,
    landing: Landing,
    location: str,
    checkpoint: str,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Count each announcement once in each of its sliding windows, however late it arrives.

    Counts and processed message keys are stored in date-partitioned tables. A batch reads only the range it affects.
    """
    timestamped = (
        _read_announcements(spark, landing)
        .filter("sent_at IS NOT NULL")
        .drop("id", "kind")
    )
    return start(
        timestamped,
        TableSink(location, _count_new_messages, (ACTIVITY, COUNTED_MESSAGES)),
        checkpoint,
        every,
    )


def read_activity(spark: SparkSession, location: str) -> DataFrame:
    """Return the latest counts for every window."""
    return get_latest_versions(
        TableSet.open(spark, location).read(ACTIVITY), ACTIVITY.key
    ).drop("version")


def _count_new_messages(tables: TableSet, batch: DataFrame) -> None:
    with cached(batch.distinct()) as messages:
        received_stats = compute_batch_stats(messages, "received_at")
        sent_stats = compute_batch_stats(messages, "sent_at")
        counted = tables.read(
            COUNTED_MESSAGES, received_stats.first, received_stats.last
        )
        new_messages = anti_join_stored(
            messages, counted, COUNTED_MESSAGES.key, received_stats.rows
        )
        current_activity = get_latest_versions(
            tables.read(
                ACTIVITY, add_clamped(sent_stats.first, -LIVE_WINDOW), sent_stats.last
            ),
            ACTIVITY.key,
        )
        updated_activity = (
            union_by_name(
                feed.aggregate_activity(new_messages).withColumn("grew", lit(True)),
                current_activity,
            )
            .groupBy(*ACTIVITY.key)
            .agg(
                F.sum("messages").alias("messages"),
                F.max("max_size").alias("max_size"),
                F.max("grew").alias("grew"),
            )
            .filter("grew")
        )
        tables.commit(
            Write(ACTIVITY, with_version(updated_activity, tables)),
            Write(COUNTED_MESSAGES, new_messages),
        )


def _read_announcements(spark: SparkSession, landing: Landing) -> DataFrame:
    return feed.filter_announcements(
        feed.parse_deliveries(
            select_table_rows(read_landing_stream(spark, landing, LIVE_FEED), LIVE_FEED)
        )
    )
