"""Publishes the weekly reports as documents, and builds the dashboard tables from them."""

from collections.abc import Sequence
from contextlib import ExitStack, closing
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from blocklag.operators import dashboard, documents, lifecycle, weekly
from blocklag.plans.ingest import ingest_sightings
from blocklag.rules import KINDS, REPORT_WINDOW, STATUSES
from blocklag.runtime import cached
from blocklag.sources.landing import Landing
from blocklag.sources.schemas import REPORTS, TXS, Table
from blocklag.sources.store import History, open_store
from blocklag.sources.tableset import TableSet, Write, overwrite_tables

# Published alongside the documents for consumers that need tabular data or the mean fee, which the documents omit.
KIND_FIGURES = Table(
    "kind_figures",
    {
        "kind": "string",
        **dict.fromkeys(reversed(STATUSES), "bigint"),
        "conf_time": "double",
        "fee": "double",
    },
)
LEADERBOARD = Table(
    "leaderboard",
    {
        "kind": "string",
        "label": "string",
        "position": "int",
        "confirmed": "bigint",
        "avg": "double",
        "wait_text": "string",
        "max_confirmed": "bigint",
    },
)
SECTIONS = Table(
    "sections",
    {
        "kind": "string",
        "label": "string",
        "total": "bigint",
        "histogram_data": "array<struct<kind:string, col:int, count:bigint>>",
        "max_col": "int",
        "max_count": "bigint",
        "updated": "string",
    },
)
STATUS_SHARES = Table(
    "status_shares",
    {
        "kind": "string",
        "bucket": "string",
        "label": "string",
        "num": "bigint",
        "pct": "double",
        "pct_text": "string",
    },
)


def reports_location(store_location: str) -> str:
    """Return the path of a store's reports. They are committed separately, so a refresh never blocks ingestion."""
    return f"{store_location.rstrip('/')}/published"


class ReportPublisher:
    """Publishes a store's reports, reusing cached data across refreshes.

    The weekly join stays cached until the store changes, so advancing `as_of` alone only reruns the aggregations.
    """

    def __init__(self):
        self._caches = ExitStack()
        self._version = self._joined_as_of = self._week = self._all_kinds = None

    def publish(self, store: TableSet, as_of: datetime) -> TableSet:
        """Compute the three reports from this store version and atomically overwrite all four documents."""
        if store.version != self._version or as_of < self._joined_as_of:
            self.close()
            history = History.of_store(store, since=as_of - REPORT_WINDOW)
            self._week = self._caches.enter_context(
                cached(lifecycle.joined_week(history, as_of))
            )
            self._version, self._joined_as_of, self._all_kinds = (
                store.version,
                as_of,
                None,
            )

        outcomes = lifecycle.compute_outcomes_as_of(self._week, as_of)
        with cached(weekly.compute_kind_totals(outcomes)) as totals:
            histograms = weekly.every_histogram(
                self._kinds(store, totals), outcomes, totals
            )
            reports = (
                weekly.avg_conf_time(totals),
                weekly.conf_rates(totals),
                histograms,
            )
            reports_write = Write(REPORTS, documents.to_documents(*reports, as_of))
            return overwrite_tables(
                reports_location(store.location),
                reports_write,
                Write(KIND_FIGURES, totals),
            )

    def close(self) -> None:
        """Unpersist the cached DataFrames."""
        self._caches.close()
        self._version = None

    def _kinds(self, store: TableSet, totals: DataFrame) -> DataFrame:
        """Return all recorded kinds, scanning older transactions only if the report window is missing a kind."""
        kinds = totals.select("kind").dropna()
        if kinds.count() == len(KINDS):
            return kinds
        if self._all_kinds is None:
            self._all_kinds = self._caches.enter_context(
                cached(weekly.get_recorded_kinds(store.read(TXS)))
            )
        return self._all_kinds


def publish_reports(
    spark: SparkSession, store_location: str, as_of: datetime
) -> TableSet:
    """Publish the reports once from the current store version."""
    with closing(ReportPublisher()) as publisher:
        return publisher.publish(open_store(spark, store_location), as_of)


def read_published_documents(spark: SparkSession, store_location: str) -> DataFrame:
    """Read a snapshot of the four latest published documents. Later refreshes do not affect the result."""
    return open_store(spark, reports_location(store_location)).read(REPORTS)


def look_up_reports(
    spark: SparkSession, store_location: str, keys: Sequence[str]
) -> DataFrame:
    """Fetch the latest published documents by key, without reading the store."""
    return documents.look_up_documents(
        read_published_documents(spark, store_location), keys
    )


def build_dashboard(
    spark: SparkSession, store_location: str, dashboard_location: str
) -> TableSet:
    """Write the leaderboard, sections and status shares tables from the latest published documents."""
    published_docs = read_published_documents(spark, store_location)
    return overwrite_tables(
        dashboard_location,
        Write(LEADERBOARD, dashboard.build_leaderboard(published_docs)),
        Write(SECTIONS, dashboard.build_sections(published_docs)),
        Write(STATUS_SHARES, dashboard.compute_status_shares(published_docs)),
    )


def ingest_and_publish(
    spark: SparkSession,
    landing: Landing,
    store_location: str,
    as_of: datetime,
    detect_bulletins: bool = False,
) -> TableSet:
    """Merge raw inputs into the store, then publish its reports. Safe to rerun after a failure at any point."""
    ingest_sightings(spark, landing, store_location, detect_bulletins)
    return publish_reports(spark, store_location, as_of)
