"""Registers the stored tables, ten views and four functions as session-scoped temporary objects for ad hoc SQL."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from blocklag.functions.scripts import kind_from_counts
from blocklag.operators import lifecycle, weekly
from blocklag.rules import DEFAULT_KIND, KINDS, REPORT_WINDOW
from blocklag.sources.schemas import STORE_TABLES, TX_FEATURES
from blocklag.sources.store import History, open_store, read_stored
from blocklag.sources.tableset import TableSet

VIEWS = (
    "lastweek",
    "mempool",
    "forgotten",
    "included",
    "unseen",
    "confirmed",
    "avg_conf_time",
    "avg_fee",
    "summary",
    "conf_rates",
)

_KIND_FUNCTION = f"""
    kind(target BINARY) RETURNS STRING
    COMMENT 'The kind that the class counts of a transaction imply'
    RETURN coalesce((SELECT max(k.kind) FROM kinds_by_txid k WHERE k.txid = target), '{DEFAULT_KIND}')
"""
_REPORT_FUNCTIONS = (
    """
    max_conftime(target STRING) RETURNS DOUBLE
    COMMENT 'The longest wait of a kind last week, in seconds'
    RETURN (SELECT max(s.max) FROM stats_by_kind s WHERE s.kind = target)
    """,
    """
    conf_time_stats(target STRING)
    RETURNS TABLE (kind STRING, max DOUBLE, leftout BIGINT, intail BIGINT, rightout BIGINT)
    COMMENT 'One row: where the histogram of a kind ends, and the counts outside it'
    RETURN SELECT target, longest, zeroifnull(unseen), zeroifnull(beyond), zeroifnull(unlinked)
        FROM (
            SELECT max(s.max) AS longest, sum(s.leftout) AS unseen, sum(s.intail) AS beyond, sum(s.rightout) AS unlinked
            FROM stats_by_kind s WHERE s.kind = target
        )
    """,
    """
    conf_time_histogram(target STRING) RETURNS TABLE (kind STRING, col INT, count BIGINT)
    COMMENT 'The occupied buckets of the confirmed waits of a kind last week'
    RETURN SELECT b.kind, b.col, b.count FROM buckets_by_kind b WHERE b.kind = target
    """,
)


def register_store(spark: SparkSession, location: str, as_of: datetime) -> None:
    """Register all tables, views and functions for the current store version. No data is read until queried."""
    store = open_store(spark, location)
    history = History.of_store(store, since=as_of - REPORT_WINDOW)
    outcomes = lifecycle.compute_weekly_outcomes(history, as_of)
    totals = weekly.compute_kind_totals(outcomes)
    register_tables(store)
    register_views(history, totals, as_of)
    register_kind_function(store.read(TX_FEATURES))
    register_report_functions(outcomes, totals)


def register_tables(store: TableSet) -> None:
    """Register the five stored tables as temporary views with the same names."""
    for table in STORE_TABLES:
        read_stored(store, table).createOrReplaceTempView(table.name)


def register_views(history: History, totals: DataFrame, as_of: datetime) -> None:
    """Register the `VIEWS`. `totals` must come from `weekly.compute_kind_totals` for the same `history` and `as_of`."""
    included = lifecycle.included(history, as_of)
    link_columns = (
        *history.txs.columns,
        "block",
        "conf_us * INTERVAL '0.000001' SECOND AS conf_time",
    )
    views = {
        "lastweek": lifecycle.lastweek(history.txs, as_of),
        "mempool": lifecycle.mempool(history.txs, history.relations, as_of),
        "forgotten": lifecycle.forgotten(history.txs, history.relations, as_of),
        "included": included.selectExpr(*link_columns),
        "unseen": included.filter("status = 'unseen'").selectExpr(*link_columns),
        "confirmed": included.filter("status = 'confirmed'").selectExpr(*link_columns),
        "avg_conf_time": weekly.avg_conf_time(totals),
        "avg_fee": weekly.compute_avg_fee(totals),
        "summary": weekly.build_summary(totals),
        "conf_rates": weekly.conf_rates(totals),
    }
    for name in VIEWS:
        views[name].createOrReplaceTempView(name)


def register_kind_function(tx_features: DataFrame) -> None:
    """Register `kind(txid)`. Spark rewrites per-row calls over a table into a single join."""
    tx_features.select(
        "txid", kind_from_counts().alias("kind")
    ).createOrReplaceTempView("kinds_by_txid")
    _create_function(tx_features.sparkSession, _KIND_FUNCTION)


def register_report_functions(outcomes: DataFrame, totals: DataFrame) -> None:
    """Register `max_conftime(kind)`, `conf_time_stats(kind)` and `conf_time_histogram(kind)`."""
    spark = outcomes.sparkSession
    weekly.compute_histogram_stats(
        weekly.create_kinds_df(spark, KINDS), totals
    ).createOrReplaceTempView("stats_by_kind")
    weekly.build_histogram(outcomes, totals).createOrReplaceTempView("buckets_by_kind")
    for definition in _REPORT_FUNCTIONS:
        _create_function(spark, definition)


def _create_function(spark: SparkSession, definition: str) -> None:
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {definition}")
