"""Approximate queries that are cheap enough to refresh often."""

from pyspark.sql import DataFrame, SparkSession

from blocklag.operators import sketches
from blocklag.plans import rollups
from blocklag.queries.common import hex_encode_binary_columns
from blocklag.runtime import new_scratch_path
from blocklag.sources.landing import read_table
from blocklag.sources.schemas import TX_OBSERVATIONS, TXS
from blocklag.sources.store import History


def approx_wait_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of wait time per kind over the full history."""
    return sketches.wait_percentiles(History.of_folder(spark, data_dir))


def approx_weekly_fee_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily fee-rate summaries per kind, and estimate trailing-week quantiles from the summaries alone."""
    txs = read_table(spark, data_dir, TXS)
    return sketches.estimate_weekly_rate_quantiles(
        rollups.write_rate_summaries(txs, new_scratch_path(spark, "summaries"))
    )


def approx_distinct_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily traffic summaries, and estimate daily and cumulative distinct counts from the summaries alone."""
    observations = read_table(spark, data_dir, TX_OBSERVATIONS)
    return sketches.estimate_distinct_traffic(
        rollups.write_traffic_summaries(
            observations, new_scratch_path(spark, "summaries")
        )
    )


def approx_hot_scripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent output scripts (heavy hitters) in the node's traffic."""
    return hex_encode_binary_columns(
        sketches.find_frequent_scripts(read_table(spark, data_dir, TX_OBSERVATIONS))
    )
