"""Historical analyses of the factors behind confirmation wait times and of the mempool backlog."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from blocklag.operators import (
    chain,
    lifecycle,
    miners,
    outputs,
    pricing,
    timelines,
    waits,
)
from blocklag.plans import rollups
from blocklag.queries.common import HISTORY_END, hex_encode_binary_columns
from blocklag.runtime import new_scratch_path
from blocklag.sources.landing import read_table, read_tables
from blocklag.sources.schemas import RELATIONS, TX_FEATURES, TXOUTS, TXS
from blocklag.sources.store import History


def wait_percentiles(
    spark: SparkSession, data_dir: str, as_of: datetime = HISTORY_END
) -> DataFrame:
    """Return last week's exact median and tail wait percentiles per kind."""
    return waits.compute_wait_percentiles(
        lifecycle.compute_weekly_outcomes(History.of_folder(spark, data_dir), as_of)
    )


def slowest_confirmations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten slowest confirmations per kind and day, with their fees."""
    return hex_encode_binary_columns(
        waits.find_longest_waits(History.of_folder(spark, data_dir))
    )


def blocks_waited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each confirmed transaction's wait as both a block count and elapsed time."""
    return hex_encode_binary_columns(
        waits.count_blocks_waited(History.of_folder(spark, data_dir))
    )


def confirmation_curve(
    spark: SparkSession, data_dir: str, as_of: datetime = HISTORY_END
) -> DataFrame:
    """Estimate the survival curve per kind: the probability that a transaction is still pending after each minute."""
    return waits.estimate_survival_curve(History.of_folder(spark, data_dir), as_of)


def wait_by_size_and_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate wait times and fees by size and starting priority, with subtotals."""
    return waits.summarize_by_size_and_priority(History.of_folder(spark, data_dir))


def wait_by_output_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize wait times, sizes and fees for each combination of script classes within a kind."""
    return waits.summarize_by_output_mix(
        History.of_folder(spark, data_dir), read_table(spark, data_dir, TX_FEATURES)
    )


def wait_by_fee_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize wait times and unconfirmed counts by kind and fee per byte."""
    return pricing.summarize_waits_by_fee_rate(History.of_folder(spark, data_dir))


def fee_for_target(
    spark: SparkSession, data_dir: str, as_of: datetime = HISTORY_END
) -> DataFrame:
    """Return the lowest fee per byte at which 80% of each kind's transactions confirmed within each target."""
    return pricing.compute_target_fee_rates(History.of_folder(spark, data_dir), as_of)


def well_paid_forgotten(
    spark: SparkSession, data_dir: str, as_of: datetime = HISTORY_END
) -> DataFrame:
    """Find possible censorship: forgotten transactions that paid at least as much as typical included ones."""
    return hex_encode_binary_columns(
        pricing.well_paid_forgotten(
            *read_tables(spark, data_dir, TXS, RELATIONS), as_of
        )
    )


def fit_wait_on_fee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the elasticity of wait time with respect to fee per byte for each kind."""
    return pricing.fit_wait_elasticity(History.of_folder(spark, data_dir))


def conf_rates_history(
    spark: SparkSession, data_dir: str, as_of: datetime = HISTORY_END, days: int = 30
) -> DataFrame:
    """Write a snapshot of the confirmation rates as of midnight for each of the last `days` days."""
    date_range = (as_of.date() - timedelta(days=days - 1), as_of.date())
    return rollups.write_status_history(
        History.of_folder(spark, data_dir),
        new_scratch_path(spark, "history"),
        date_range,
    )


def rolling_weekly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seven-day rolling mean wait time and fee per kind and day."""
    return timelines.compute_rolling_summary(History.of_folder(spark, data_dir))


def fee_lookup_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly coverage of the fee lookup."""
    return timelines.compute_fee_lookup_coverage(read_table(spark, data_dir, TXS))


def mempool_backlog_hourly(
    spark: SparkSession, data_dir: str, as_of: datetime = HISTORY_END
) -> DataFrame:
    """Return hourly snapshots of the pending transaction count, bytes and fees per kind."""
    return timelines.compute_hourly_backlog(History.of_folder(spark, data_dir), as_of)


def backlog_at_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mempool backlog at each transaction's arrival, with that transaction's wait time."""
    return hex_encode_binary_columns(
        timelines.backlog_at_arrival(History.of_folder(spark, data_dir))
    )


def block_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each block's contents, its previously unseen transactions and the time since the previous block."""
    return hex_encode_binary_columns(
        chain.summarize_blocks(
            History.of_folder(spark, data_dir), read_table(spark, data_dir, TXOUTS)
        )
    )


def passed_over_by_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per block and kind, the transactions skipped despite a higher fee rate than most of those included."""
    return hex_encode_binary_columns(
        miners.count_skipped_txs(History.of_folder(spark, data_dir))
    )


def output_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate output value by kind, script class and order of magnitude."""
    return outputs.compute_value_profile(*read_tables(spark, data_dir, TXS, TXOUTS))
