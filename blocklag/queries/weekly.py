"""Queries for last week's transactions and the weekly reports."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from blocklag.operators import lifecycle, weekly
from blocklag.queries.common import HISTORY_END, hex_encode_binary_columns
from blocklag.runtime import materialize
from blocklag.sources.landing import read_table, read_tables
from blocklag.sources.schemas import RELATIONS, TXS
from blocklag.sources.store import History


def lastweek_txs(
    spark: SparkSession, data_dir: str, as_of: datetime = HISTORY_END
) -> DataFrame:
    """Return the transactions first seen in the last seven days, the input to all weekly statistics."""
    return hex_encode_binary_columns(
        lifecycle.lastweek(read_table(spark, data_dir, TXS), as_of).drop("raw")
    )


def mempool_txs(
    spark: SparkSession, data_dir: str, as_of: datetime = HISTORY_END
) -> DataFrame:
    """Return pending transactions: under 72 hours old and not in any block."""
    return hex_encode_binary_columns(
        lifecycle.mempool(*read_tables(spark, data_dir, TXS, RELATIONS), as_of).drop(
            "raw"
        )
    )


def forgotten_txs(
    spark: SparkSession, data_dir: str, as_of: datetime = HISTORY_END
) -> DataFrame:
    """Return transactions dropped by the network: between 72 hours and seven days old and not in any block."""
    return hex_encode_binary_columns(
        lifecycle.forgotten(*read_tables(spark, data_dir, TXS, RELATIONS), as_of).drop(
            "raw"
        )
    )


def included_waits(
    spark: SparkSession, data_dir: str, as_of: datetime = HISTORY_END
) -> DataFrame:
    """Return one row per block inclusion of last week's transactions, with its wait time and status."""
    links = lifecycle.included(History.of_folder(spark, data_dir), as_of)
    return hex_encode_binary_columns(
        links.select(
            "txid", "block", "kind", "firstseen", "extra", "fee", "conf_us", "status"
        )
    )


def avg_conf_time(
    spark: SparkSession, data_dir: str, as_of: datetime = HISTORY_END
) -> DataFrame:
    """Return last week's mean confirmation time per kind."""
    return weekly.avg_conf_time(_compute_totals(spark, data_dir, as_of))


def avg_fee(
    spark: SparkSession, data_dir: str, as_of: datetime = HISTORY_END
) -> DataFrame:
    """Return last week's mean fee per kind for transactions included in a block."""
    return weekly.compute_avg_fee(_compute_totals(spark, data_dir, as_of))


def kind_summary(
    spark: SparkSession, data_dir: str, as_of: datetime = HISTORY_END
) -> DataFrame:
    """Return last week's mean wait time and mean fee per kind."""
    return weekly.build_summary(_compute_totals(spark, data_dir, as_of))


def conf_rates(
    spark: SparkSession, data_dir: str, as_of: datetime = HISTORY_END
) -> DataFrame:
    """Return last week's forgotten, mempool, unseen and confirmed counts per kind, in the published layout."""
    return weekly.conf_rates(_compute_totals(spark, data_dir, as_of))


def status_table(
    spark: SparkSession, data_dir: str, as_of: datetime = HISTORY_END
) -> DataFrame:
    """Return last week's status counts as one labelled row per kind and status, with shares and a total."""
    return weekly.build_status_table(_compute_totals(spark, data_dir, as_of))


def conf_time_stats(
    spark: SparkSession, data_dir: str, as_of: datetime = HISTORY_END
) -> DataFrame:
    """Return last week's maximum wait and the counts excluded from the histogram, for every kind ever recorded."""
    kinds = weekly.get_recorded_kinds(read_table(spark, data_dir, TXS))
    return weekly.compute_histogram_stats(
        kinds, _compute_totals(spark, data_dir, as_of)
    )


def conf_time_histogram(
    spark: SparkSession, data_dir: str, as_of: datetime = HISTORY_END
) -> DataFrame:
    """Return a 50-bucket histogram of last week's confirmation times per kind, in report order."""
    outcomes = _materialize_outcomes(spark, data_dir, as_of)
    return weekly.sort_histogram_rows(
        weekly.build_histogram(outcomes, weekly.compute_kind_totals(outcomes))
    )


def every_histogram(
    spark: SparkSession, data_dir: str, as_of: datetime = HISTORY_END
) -> DataFrame:
    """Return one row per kind with its statistics and nested histogram."""
    outcomes = _materialize_outcomes(spark, data_dir, as_of)
    kinds = weekly.get_recorded_kinds(read_table(spark, data_dir, TXS))
    return weekly.every_histogram(kinds, outcomes, weekly.compute_kind_totals(outcomes))


def kind_detail(
    spark: SparkSession, data_dir: str, as_of: datetime = HISTORY_END
) -> DataFrame:
    """Return the status counts and histogram for each of the six kinds with a dashboard section."""
    outcomes = _materialize_outcomes(spark, data_dir, as_of)
    totals = weekly.compute_kind_totals(outcomes)
    kinds = weekly.get_recorded_kinds(read_table(spark, data_dir, TXS))
    counts = weekly.conf_rates(totals, merge_kinds=True)
    return weekly.kind_detail(counts, weekly.every_histogram(kinds, outcomes, totals))


def _compute_totals(spark: SparkSession, data_dir: str, as_of: datetime) -> DataFrame:
    return weekly.compute_kind_totals(
        lifecycle.compute_weekly_outcomes(History.of_folder(spark, data_dir), as_of)
    )


def _materialize_outcomes(
    spark: SparkSession, data_dir: str, as_of: datetime
) -> DataFrame:
    """Materialize the weekly outcomes so the join runs only once for both histogram passes (range and counts)."""
    return materialize(
        lifecycle.compute_weekly_outcomes(History.of_folder(spark, data_dir), as_of),
        "outcomes",
    )
