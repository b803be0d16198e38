"""Queries over the raw inputs, before they are merged into the store."""

from collections.abc import Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from blocklag.operators import audits, feed, fees, outputs, sightings
from blocklag.plans import routing
from blocklag.plans.ingest import build_unreadable_line_writes
from blocklag.queries.common import hex_encode_binary_columns
from blocklag.runtime import run_concurrently, new_scratch_path
from blocklag.sources.landing import (
    Landing,
    read_table,
    read_tables,
    readable,
    get_unreadable_lines,
)
from blocklag.sources.schemas import (
    BLOCK_OBSERVATIONS,
    LIVE_FEED,
    MEMPOOL_SNAPSHOTS,
    RAW_INPUT_TABLES,
    TX_OBSERVATIONS,
)
from blocklag.sources.tableset import TableSet

TIMEOUTS = tuple(
    timedelta(milliseconds=millis) for millis in (100, 250, 500, 1000, 2000, 5000)
)


def read_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the three raw inputs through JSON Lines, and return row digests to verify that nothing changed."""
    landing = Landing(new_scratch_path(spark, "landing"), "json")
    run_concurrently(
        spark,
        [
            partial(landing.write, table, read_table(spark, data_dir, table))
            for table in RAW_INPUT_TABLES
        ],
    )
    loaded = landing.load(spark, RAW_INPUT_TABLES)
    quarantine = TableSet.open(spark, new_scratch_path(spark, "quarantine"))
    quarantine.commit(
        *build_unreadable_line_writes(quarantine, get_unreadable_lines(loaded))
    )
    return audits.compute_delivery_digests(*map(readable, loaded.values()))


def validate_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route valid sightings, quarantine invalid ones, and return the validation result for each."""
    txs, blocks = read_tables(spark, data_dir, TX_OBSERVATIONS, BLOCK_OBSERVATIONS)
    return routing.read_sighting_routes(
        routing.route_sightings(txs, blocks, new_scratch_path(spark, "routed"))
    )


def tx_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the id, display id, size and sighting summary of each observed transaction."""
    return hex_encode_binary_columns(
        sightings.summarize_tx_identities(read_table(spark, data_dir, TX_OBSERVATIONS))
    )


def classify_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every output of every sighting with its index and script class."""
    return sightings.classified_outputs(read_table(spark, data_dir, TX_OBSERVATIONS))


def assign_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the kind of each accepted sighting, and whether its upstream label matches its outputs."""
    return sightings.assign_kinds(read_table(spark, data_dir, TX_OBSERVATIONS))


def rebroadcast_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize rebroadcast transactions, with their bursts and longest gap between sightings."""
    return hex_encode_binary_columns(
        sightings.summarize_rebroadcasts(read_table(spark, data_dir, TX_OBSERVATIONS))
    )


def detect_bulletins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each accepted sighting embeds text in low-value outputs, and the kind ingestion would assign."""
    return sightings.classify_bulletins(read_table(spark, data_dir, TX_OBSERVATIONS))


def bulletin_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each observed transaction as a bulletin or not from its outputs alone, and extract its embedded text."""
    return hex_encode_binary_columns(
        outputs.extract_bulletins(read_table(spark, data_dir, TX_OBSERVATIONS))
    )


def cluster_nonstandard_scripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group nonstandard scripts with the same opcodes into families, as candidates for new kinds."""
    return hex_encode_binary_columns(
        outputs.summarize_script_families(
            outputs.count_nonstandard_forms(
                read_table(spark, data_dir, TX_OBSERVATIONS)
            )
        )
    )


def flatten_mempool_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per poll and pending transaction, with its fee in satoshis."""
    return fees.flatten_snapshots(read_table(spark, data_dir, MEMPOOL_SNAPSHOTS))


def enrich_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each loose sighting with the fee and priority from the first poll that lists it within 250 ms."""
    observations, snapshots = read_tables(
        spark, data_dir, TX_OBSERVATIONS, MEMPOOL_SNAPSHOTS
    )
    matched = fees.with_first_listing(
        sightings.get_loose_sightings(observations), fees.extract_listings(snapshots)
    )
    return fees.with_fee_columns(matched).select(
        "seq", "extra", "polled_at", "fee", "priority"
    )


def fee_lookup_timeouts(
    spark: SparkSession, data_dir: str, timeouts: Sequence[timedelta] = TIMEOUTS
) -> DataFrame:
    """Count fee lookup hits per timeout for each transaction's first loose sighting, to compare against 250 ms."""
    observations, snapshots = read_tables(
        spark, data_dir, TX_OBSERVATIONS, MEMPOOL_SNAPSHOTS
    )
    first_sightings = sightings.first_sightings(
        sightings.get_accepted_deliveries(observations.filter("block_hash IS NULL"))
    )
    return fees.count_hits_by_timeout(
        first_sightings.selectExpr("txid", "firstseen AS seen_at"),
        fees.extract_listings(snapshots),
        timeouts,
    )


def parse_live_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the archived feed into typed and quarantine tables, and return each message's route."""
    deliveries = read_table(spark, data_dir, LIVE_FEED)
    return routing.read_message_routes(
        routing.route_messages(deliveries, new_scratch_path(spark, "feed"))
    )


def feed_size_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate relay traffic by message type, kind and size bucket."""
    return feed.profile_message_sizes(
        feed.filter_announcements(
            feed.parse_deliveries(read_table(spark, data_dir, LIVE_FEED))
        )
    )


def feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report transactions missed by the relay or the observer, and the relay lag for those seen by both."""
    return feed.reconcile_deliveries(
        *read_tables(spark, data_dir, LIVE_FEED, TX_OBSERVATIONS)
    )
