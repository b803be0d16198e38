"""Fee and priority enrichment from polled snapshots of the node's mempool.

A listing is one transaction's entry in one poll: `txid`, `polled_at`, `coins` and `priority`.
Listings are ranked by earliest poll, then lowest fee, then lowest priority. Null fees and priorities default to 0.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    inline,
    lit,
    sequence,
    struct,
    try_divide,
    unix_micros,
    when,
    zeroifnull,
)

from blocklag.functions.amounts import satoshis
from blocklag.functions.arithmetic import exact_mean, floor_div
from blocklag.functions.clock import SECOND_US, elapsed_us, to_micros
from blocklag.functions.hashes import from_display_id
from blocklag.operators.keyed import (
    null_safe_join,
    deterministic_salt,
    union_by_name,
    with_column_computed_once,
)
from blocklag.rules import FEE_LOOKUP_TIMEOUT
from blocklag.sources.schemas import FEE_COLUMNS

_LISTING_ORDER_COLUMNS = ("polled_at", "coins", "priority")


def flatten_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the top-ranked `fee` and `priority` and the number of `listings` per poll and raw entry key."""
    return _select_best_entry_per_poll(
        _explode_entries(snapshots), "display_id"
    ).select(
        "polled_at",
        "display_id",
        satoshis(col("coins")).alias("fee"),
        "priority",
        "listings",
    )


def extract_listings(snapshots: DataFrame) -> DataFrame:
    """Return the top-ranked listing per poll and transaction."""
    return _select_best_entry_per_poll(_entries_by_txid(snapshots), "txid").drop(
        "listings"
    )


def with_first_listing(
    sightings: DataFrame,
    listings: DataFrame,
    timeout: timedelta = FEE_LOOKUP_TIMEOUT,
    **listing_filters: Column,
) -> DataFrame:
    """Add `listing`: the top-ranked listing for the row's `txid` polled between `seen_at` and `seen_at + timeout`.

    Each of `listing_filters` adds another column with the top-ranked listing that also satisfies its condition.

    This is a forward as-of join. A range join would pair every sighting of a stuck transaction with every poll that
    lists it, so both sides are instead unioned and sorted by descending time, and a running minimum backward-fills
    the next listing. The window is partitioned by transaction and time bucket; a listing near the start of a bucket
    is also copied to the previous one. Sightings are salted to spread a hot bucket across all tasks, and the
    bucket's few listings are replicated to each salt.
    """
    timeout_us = to_micros(timeout)
    bucket_us = max(4 * timeout_us, SECOND_US)
    polled_us = unix_micros("polled_at")
    seen_us = unix_micros("seen_at")
    passthrough_columns = [
        name
        for name in listings.columns
        if name not in ("txid", *_LISTING_ORDER_COLUMNS)
    ]

    salt = deterministic_salt(sightings, *sightings.columns)
    salted_sightings = sightings.withColumns(
        {"cell": floor_div(seen_us, bucket_us), "salt": salt}
    )
    bucketed_listings = listings.select(
        "txid",
        explode(
            sequence(
                floor_div(polled_us - timeout_us, bucket_us),
                floor_div(polled_us, bucket_us),
            )
        ).alias("cell"),
        struct(*_LISTING_ORDER_COLUMNS, *passthrough_columns).alias("listing"),
    )
    # Catalyst would optimise `distinct` or a plain join into this branch of `salted_sightings`, forcing a separate scan.
    salted_keys = (
        salted_sightings.groupBy("txid", "cell", "salt")
        .count()
        .filter("count > 0")
        .drop("count")
    )
    salted_listings = null_safe_join(salted_keys, bucketed_listings, ["txid", "cell"])
    lookahead_window = Window.partitionBy("txid", "cell", "salt").orderBy(
        coalesce("seen_at", "listing.polled_at").desc()
    )
    first_listings = {
        name: F.min(when(condition, col("listing"))).over(lookahead_window)
        for name, condition in {"listing": lit(True), **listing_filters}.items()
    }
    listings_within_timeout = (
        when(elapsed_us("seen_at", f"{name}.polled_at") <= timeout_us, col(name)).alias(
            name
        )
        for name in first_listings
    )
    matched = union_by_name(salted_sightings, salted_listings).withColumns(
        first_listings
    )
    return matched.filter("seen_at IS NOT NULL").select(
        *sightings.columns, *listings_within_timeout
    )


def has_same_fee(left: Column, right: Column) -> Column:
    """Return whether two listings yield the same fee and priority, using null-safe comparison."""
    return satoshis(left["coins"]).eqNullSafe(satoshis(right["coins"])) & left[
        "priority"
    ].eqNullSafe(right["priority"])


def with_fee_columns(matched: DataFrame) -> DataFrame:
    """Flatten `listing` into `extra`, `polled_at`, `fee` and `priority`. A null listing yields false, null, 0 and 0."""
    return matched.withColumns(
        {
            "extra": col("listing").isNotNull(),
            "polled_at": col("listing.polled_at"),
            "fee": satoshis(zeroifnull("listing.coins")),
            "priority": zeroifnull("listing.priority"),
        }
    ).drop("listing")


def count_hits_by_timeout(
    sightings: DataFrame, listings: DataFrame, timeouts: Sequence[timedelta]
) -> DataFrame:
    """Compute the fee lookup hit count, hit rate and mean delay over `sightings` for each of `timeouts`.

    A single join with the longest timeout is enough, because the earliest listing is the same for every timeout.
    """
    delay_us = elapsed_us("seen_at", "listing.polled_at")

    def build_hit_stats(timeout: timedelta) -> Column:
        hit_delay_us = when(delay_us <= to_micros(timeout), delay_us)
        return struct(
            lit(to_micros(timeout) // 1000).cast("long").alias("timeout_ms"),
            count("*").alias("lookups"),
            count(hit_delay_us).alias("answered"),
            try_divide(count(hit_delay_us), count("*")).alias("hit_rate"),
            (exact_mean(hit_delay_us) / 1000).alias("avg_delay_ms"),
        )

    matched = with_first_listing(sightings, listings, max(timeouts))
    return matched.agg(array(*map(build_hit_stats, timeouts)).alias("outcomes")).select(
        inline("outcomes")
    )


def find_backfill_fees(txs: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return fee columns from the top-ranked listing of each stored transaction that lacks a fee and appears in a poll."""
    first_listings = (
        _entries_by_txid(snapshots)
        .groupBy("txid")
        .agg(F.min(struct(*_LISTING_ORDER_COLUMNS)).alias("listing"))
    )
    txids_without_fee = txs.filter("extra IS NOT TRUE").select("txid")
    return with_fee_columns(txids_without_fee.join(first_listings, "txid")).select(
        "txid", *FEE_COLUMNS
    )


def replace_fees(
    df: DataFrame, new_fees: DataFrame, keys: Sequence[str] = ("txid",)
) -> DataFrame:
    """Overwrite the fee columns of `df` with those of `new_fees` for rows that match on `keys`."""
    fee_update = col("new")
    return (
        df.join(
            new_fees.select(*keys, struct(*FEE_COLUMNS).alias("new")),
            list(keys),
            "left",
        )
        .withColumns(
            {
                name: when(fee_update.isNotNull(), fee_update[name]).otherwise(
                    col(name)
                )
                for name in FEE_COLUMNS
            }
        )
        .drop("new")
    )


def _explode_entries(snapshots: DataFrame) -> DataFrame:
    return snapshots.select(
        "polled_at", explode("entries").alias("display_id", "entry")
    ).selectExpr(
        "display_id",
        "polled_at",
        "coalesce(entry.fee, 0D) AS coins",
        "coalesce(entry.startingpriority, 0D) AS priority",
    )


def _entries_by_txid(snapshots: DataFrame) -> DataFrame:
    """Key entries by txid, which is half the size of a display id. Invalid display ids can never match and are dropped."""
    entries = with_column_computed_once(
        _explode_entries(snapshots), "txid", from_display_id(col("display_id"))
    )
    return entries.filter("txid IS NOT NULL").drop("display_id")


def _select_best_entry_per_poll(entries: DataFrame, key: str) -> DataFrame:
    return (
        entries.groupBy("polled_at", key)
        .agg(
            F.min(struct("coins", "priority")).alias("best"),
            count("*").alias("listings"),
        )
        .select("polled_at", key, "best.*", "listings")
    )
