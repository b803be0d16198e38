"""Joins sightings with mempool polls when either side may arrive arbitrarily late.

A watermarked stream-stream join would drop late rows, and would pair every sighting of a stuck transaction
with every poll in its state. Listings are stored in a table partitioned by day instead, and each batch reads only
the time range that it affects.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    lit,
    size,
    unix_micros,
    xxhash64,
)

from blocklag.functions.arithmetic import floor_div
from blocklag.functions.clock import to_micros, add_clamped
from blocklag.operators import fees
from blocklag.operators.keyed import (
    BatchStats,
    compute_batch_stats,
    prefilter_by_keys,
    union_by_name,
)
from blocklag.rules import FEE_LOOKUP_TIMEOUT
from blocklag.sources.schemas import Table
from blocklag.sources.tableset import TableSet

POLL_LISTINGS = Table(
    "poll_listings",
    {
        "txid": "binary",
        "polled_at": "timestamp",
        "coins": "double",
        "priority": "double",
    },
    dated_by="polled_at",
)
# Each bucket (the `slot` column) covers one transaction for this duration.
_TIME_BUCKET_US = 8 * to_micros(FEE_LOOKUP_TIMEOUT)


def get_poll_extent(snapshots: DataFrame) -> BatchStats:
    """Return the time range of a batch of polls, including empty polls, and an upper bound on its listing count."""
    return compute_batch_stats(
        snapshots, "polled_at", counts_as=greatest(size("entries"), lit(1))
    )


def look_up_fees(
    tables: TableSet,
    new_sightings: DataFrame,
    sighting_stats: BatchStats,
    enriched_table: Table,
    listings: DataFrame,
    poll_stats: BatchStats,
) -> DataFrame:
    """Look up fees for `new_sightings`, and for sightings in `enriched_table` whose fee the new `listings` change.

    `sighting_stats` and `poll_stats` describe `new_sightings` and `listings`. `is_correction` flags earlier sightings.
    """
    affected_since = add_clamped(poll_stats.first, -FEE_LOOKUP_TIMEOUT)
    poll_buckets = _get_nearby_buckets(listings, "polled_at")
    sighting_buckets = _get_nearby_buckets(new_sightings, "seen_at")
    affected_sightings = _filter_by_buckets(
        tables.read(enriched_table, affected_since, poll_stats.last),
        "seen_at",
        poll_buckets,
        poll_stats.rows,
    )
    sightings = union_by_name(
        new_sightings.withColumn("is_correction", lit(False)),
        affected_sightings.select(new_sightings.columns).withColumn(
            "is_correction", lit(True)
        ),
    )

    time_range = min(sighting_stats.first, affected_since), add_clamped(
        max(sighting_stats.last, poll_stats.last), FEE_LOOKUP_TIMEOUT
    )
    buckets = union_by_name(sighting_buckets, poll_buckets)
    stored_listings = _filter_by_buckets(
        tables.read(POLL_LISTINGS, *time_range),
        "polled_at",
        buckets,
        sighting_stats.rows + poll_stats.rows,
    )
    candidates = union_by_name(
        listings.withColumn("is_new", lit(True)),
        stored_listings.withColumn("is_new", lit(False)),
    )
    matched = fees.with_first_listing(
        sightings, candidates, before=~col("listing.is_new")
    )
    unchanged = col("is_correction") & fees.has_same_fee(col("listing"), col("before"))
    return fees.with_fee_columns(matched.filter(~unchanged).drop("before"))


def _time_bucket_key(timestamp_us: Column) -> Column:
    return xxhash64("txid", floor_div(timestamp_us, _TIME_BUCKET_US))


def _get_nearby_buckets(df: DataFrame, time_column: str) -> DataFrame:
    """Return the keys of the one or two time buckets within the fee lookup timeout of each row."""
    timestamp_us = unix_micros(time_column)
    timeout_us = to_micros(FEE_LOOKUP_TIMEOUT)
    return df.select(
        explode(
            array(
                _time_bucket_key(timestamp_us - timeout_us),
                _time_bucket_key(timestamp_us + timeout_us),
            )
        ).alias("slot")
    )


def _filter_by_buckets(
    stored: DataFrame, time_column: str, buckets: DataFrame, batch_row_count: int
) -> DataFrame:
    """Prefilter `stored` to `buckets` to limit the shuffle, since one late row can make a batch span hours."""
    bucketed = stored.withColumn("slot", _time_bucket_key(unix_micros(time_column)))
    return prefilter_by_keys(bucketed, buckets, "slot", 2 * batch_row_count).drop(
        "slot"
    )
