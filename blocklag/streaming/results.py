"""Reads the current result of each streaming job by name.

A job's folders also contain superseded rows and uncommitted batches, so they must be read through these functions.
The readers see the latest commit, start no queries, write nothing, and are safe to use while the job is running.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from blocklag.sources.store import open_store
from blocklag.sources.tableset import TableSet
from blocklag.streaming import (
    alerts,
    confirmations,
    enrichment,
    first_seen,
    late_links,
    relay,
    spells,
)

_READERS: dict[str, Callable[[SparkSession, str, datetime], DataFrame]] = {
    "pane": relay.read_live_pane,
    "fees": lambda spark, location, _: enrichment.read_enriched(spark, location),
    "alerts": lambda spark, location, _: alerts.read_alerts(spark, location),
    "spells": lambda spark, location, _: spells.read_spells(spark, location),
    "activity": lambda spark, location, _: relay.read_activity(spark, location),
    "late_links": late_links.read_statuses,
    "first_seen": lambda spark, location, _: TableSet.open(spark, location).read(
        first_seen.FIRST_SIGHTINGS
    ),
    "waits": lambda spark, location, _: TableSet.open(spark, location).read(
        confirmations.WAITS
    ),
}
RESULT_NAMES = tuple(_READERS)


def read_result(
    spark: SparkSession, name: str, location: str, as_of: datetime
) -> DataFrame:
    """Read one of `RESULT_NAMES` from its job's output location. Only `pane` and `late_links` use `as_of`."""
    open_store(spark, location)
    return _READERS[name](spark, location, as_of)
