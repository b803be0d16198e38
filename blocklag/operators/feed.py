"""The relay feed: JSON messages that announce transactions and blocks."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, lower, when, window

from blocklag.functions.clock import elapsed_us, timestamp_lit, format_interval
from blocklag.functions.display import clamped_size, size_band
from blocklag.functions.hashes import display_id
from blocklag.functions.messages import (
    is_json_string,
    iso_instant,
    parse_message_fields,
    parse_message_size,
)
from blocklag.operators import sightings
from blocklag.operators.keyed import union_by_name, with_column_computed_once
from blocklag.rules import LIVE_WINDOW

ANNOUNCEMENT_TYPES = ("tx", "block")


def parse_deliveries(deliveries: DataFrame) -> DataFrame:
    """Parse each delivery and classify its `type` as `tx`, `block`, `other` or `malformed`.

    `id`, `kind`, `size` and `sent_at` are populated only for announcements. A field that fails to parse is null
    and does not affect the others. The raw `message` is retained only for malformed deliveries.
    """
    fields = col("fields")
    is_announcement = fields["type"].isin(*ANNOUNCEMENT_TYPES)
    announcement_columns = {
        "id": when(fields["type"] == "tx", fields["txid"].cast("string")).otherwise(
            fields["hash"]
        ),
        "kind": fields["kind"],
        "size": parse_message_size(fields["size"]),
        "sent_at": iso_instant(fields["time"]),
    }
    return _with_message_fields(deliveries).select(
        "seq",
        "received_at",
        when(fields.isNull(), "malformed")
        .when(is_announcement, fields["type"])
        .otherwise("other")
        .alias("type"),
        *(
            when(is_announcement, expr).alias(name)
            for name, expr in announcement_columns.items()
        ),
        when(fields.isNull(), col("message")).alias("message"),
    )


def filter_announcements(messages: DataFrame) -> DataFrame:
    """Filter the output of `parse_deliveries` to transaction and block announcements."""
    return messages.filter(col("type").isin(*ANNOUNCEMENT_TYPES)).drop("message")


def with_size_band(announcements: DataFrame) -> DataFrame:
    """Add `size_clamped` and `band`, which place a message on the live pane's size axis."""
    return announcements.withColumns(
        {"size_clamped": clamped_size(col("size")), "band": size_band(col("size"))}
    )


def profile_message_sizes(announcements: DataFrame) -> DataFrame:
    """Return the message count, distinct id count and mean clamped size per type, kind and size band."""
    return (
        with_size_band(
            announcements.select("seq", "type", "id", "kind", "size").distinct()
        )
        .groupBy("type", "kind", "band")
        .agg(
            count("*").alias("messages"),
            count_distinct("id").alias("ids"),
            avg("size_clamped").alias("avg_size_clamped"),
        )
    )


def get_recent_announcements(
    announcements: DataFrame, as_of: datetime, window_duration: timedelta = LIVE_WINDOW
) -> DataFrame:
    """Return the deduplicated announcements received in the interval `(as_of - window_duration, as_of]`."""
    in_window = (col("received_at") > timestamp_lit(as_of - window_duration)) & (
        col("received_at") <= timestamp_lit(as_of)
    )
    return with_size_band(announcements.filter(in_window).drop("sent_at").distinct())


def aggregate_activity(
    announcements: DataFrame,
    window_duration: timedelta = LIVE_WINDOW,
    slide_duration: timedelta = timedelta(seconds=15),
) -> DataFrame:
    """Compute the message count and maximum size per type over sliding windows of event time (`sent_at`)."""
    return (
        announcements.groupBy(
            window(
                "sent_at",
                format_interval(window_duration),
                format_interval(slide_duration),
            ),
            "type",
        )
        .agg(count("*").alias("messages"), F.max("size").alias("max_size"))
        .selectExpr("window.start AS window_start", "type", "messages", "max_size")
    )


def reconcile_deliveries(
    deliveries: DataFrame, tx_observations: DataFrame
) -> DataFrame:
    """Return the relay message count, observer sighting count and relay lag for each transaction in either source."""
    txid = col("fields.txid")
    relayed_txs = (
        _with_message_fields(deliveries)
        .filter((col("fields.type") == "tx") & is_json_string(txid))
        .select("seq", lower(txid.cast("string")).alias("display_id"), "received_at")
        .distinct()
    )
    observed_txs = sightings.get_loose_sightings(tx_observations).select(
        "seq", display_id("txid").alias("display_id"), "seen_at"
    )
    return (
        union_by_name(relayed_txs, observed_txs)
        .groupBy("display_id")
        .agg(
            count("received_at").alias("messages"),
            count("seen_at").alias("sightings"),
            elapsed_us(F.min("seen_at"), F.min("received_at")).alias("lag_us"),
        )
    )


def _with_message_fields(deliveries: DataFrame) -> DataFrame:
    return with_column_computed_once(
        deliveries, "fields", parse_message_fields(col("message"))
    )
