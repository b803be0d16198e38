"""Queries that expose the reports to consumers as documents, as dashboard tables and through SQL."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from blocklag.operators import dashboard, documents, lifecycle, weekly
from blocklag.plans import catalog, publish
from blocklag.queries.common import HISTORY_END, create_working_store
from blocklag.rules import KINDS
from blocklag.runtime import materialize, new_scratch_path
from blocklag.sources.landing import Landing, read_tables
from blocklag.sources.schemas import (
    BLOCKS,
    RELATIONS,
    REPORTS,
    STORE_TABLES,
    TX_FEATURES,
    TXS,
)
from blocklag.sources.store import History

_KIND_COMPARISON = """
    SELECT stored_kind, derived_kind, count(*) AS transactions
    FROM (SELECT t.kind AS stored_kind, kind(t.txid) AS derived_kind FROM {txs} t)
    GROUP BY stored_kind, derived_kind
"""
_FUNCTIONS_PER_KIND = """
    SELECT k.kind, h.col, h.count, max_conftime(k.kind) AS max, s.leftout, s.intail, s.rightout
    FROM {kinds} k
    JOIN LATERAL conf_time_stats(k.kind) s
    LEFT JOIN LATERAL conf_time_histogram(k.kind) h
"""


def publish_reports(
    spark: SparkSession, data_dir: str, as_of: datetime = HISTORY_END
) -> DataFrame:
    """Publish the weekly reports as JSON documents, and return their flattened metrics."""
    store = create_working_store(spark, data_dir, TXS, RELATIONS, BLOCKS)
    return documents.flatten_published_metrics(
        publish.publish_reports(spark, store.location, as_of).read(REPORTS)
    )


def report_lookup(
    spark: SparkSession, data_dir: str, as_of: datetime = HISTORY_END
) -> DataFrame:
    """Publish the reports and fetch each by key. Keys are case-sensitive, so the uppercase key is not found."""
    store = create_working_store(spark, data_dir, TXS, RELATIONS, BLOCKS)
    publish.publish_reports(spark, store.location, as_of)
    keys = [*documents.SCHEMAS, documents.LATEST, documents.LATEST.upper()]
    return publish.look_up_reports(spark, store.location, keys)


def build_dashboard(
    spark: SparkSession, data_dir: str, as_of: datetime = HISTORY_END
) -> DataFrame:
    """Publish the reports, write the dashboard tables from them, and return an overview per kind."""
    store = create_working_store(spark, data_dir, TXS, RELATIONS, BLOCKS)
    publish.publish_reports(spark, store.location, as_of)
    tables = publish.build_dashboard(
        spark, store.location, new_scratch_path(spark, "dashboard")
    )
    return dashboard.build_overview(
        tables.read(publish.LEADERBOARD), tables.read(publish.SECTIONS)
    )


def sql_views(
    spark: SparkSession, data_dir: str, as_of: datetime = HISTORY_END
) -> DataFrame:
    """Register the stored tables and the ten views for ad hoc SQL, and count the rows of each view."""
    store = create_working_store(
        spark,
        data_dir,
        *(table for table in STORE_TABLES if Landing(data_dir).has(spark, table)),
    )
    history = History.of_store(store)
    totals = materialize(
        weekly.compute_kind_totals(lifecycle.compute_weekly_outcomes(history, as_of)),
        "totals",
    )
    catalog.register_tables(store)
    catalog.register_views(history, totals, as_of)
    count_queries = (
        f"SELECT '{view}' AS view_name, count(*) AS row_count FROM {view}"
        for view in catalog.VIEWS
    )
    return spark.sql(" UNION ALL ".join(count_queries))


def sql_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the `kind(txid)` SQL function, and count transactions by stored and derived kind."""
    txs, tx_features = read_tables(spark, data_dir, TXS, TX_FEATURES)
    catalog.register_kind_function(tx_features)
    return spark.sql(_KIND_COMPARISON, txs=txs)


def sql_report_functions(
    spark: SparkSession, data_dir: str, as_of: datetime = HISTORY_END
) -> DataFrame:
    """Register the three per-kind SQL report functions, and call them for every kind."""
    outcomes = materialize(
        lifecycle.compute_weekly_outcomes(History.of_folder(spark, data_dir), as_of),
        "outcomes",
    )
    catalog.register_report_functions(
        outcomes, materialize(weekly.compute_kind_totals(outcomes), "totals")
    )
    return spark.sql(_FUNCTIONS_PER_KIND, kinds=weekly.create_kinds_df(spark, KINDS))
