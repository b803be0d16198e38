"""Daily rollup tables. Rerunning a date range overwrites only the days in that range."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from blocklag.functions.clock import midnight, in_date_range
from blocklag.operators import sketches, timelines
from blocklag.sources.schemas import Table
from blocklag.sources.store import History
from blocklag.sources.tableset import TableSet, Write

STATUS_HISTORY = Table(
    "conf_rates_history",
    {
        "as_of": "timestamp",
        "kind": "string",
        "confirmed": "bigint",
        "unseen": "bigint",
        "mempool": "bigint",
        "forgotten": "bigint",
    },
    dated_by="as_of",
)
RATE_SUMMARIES = Table(
    "daily_fee_rates",
    {"kind": "string", "seen_on": "date", "bins": "array<struct<bin:int, num:bigint>>"},
)
TRAFFIC_SUMMARIES = Table(
    "daily_traffic", {"seen_on": "date", "transactions": "binary", "scripts": "binary"}
)

DateRange = tuple[date, date]


def write_status_history(
    history: History, location: str, date_range: DateRange
) -> DataFrame:
    """Write the status counts as of each midnight in `date_range` (inclusive), and return the full table."""
    tables = TableSet.open(history.txs.sparkSession, location)
    folders_to_replace = tables.folders(STATUS_HISTORY, *map(midnight, date_range))
    counts = timelines.compute_daily_status_counts(history, *date_range).hint(
        "rebalance", "as_of"
    )
    return tables.commit(Write(STATUS_HISTORY, counts, folders_to_replace)).read(
        STATUS_HISTORY
    )


def write_rate_summaries(
    txs: DataFrame, location: str, date_range: DateRange | None = None
) -> DataFrame:
    """Write daily fee-rate summaries per kind, optionally limited to `date_range`, and return the full table."""
    filtered_txs = (
        txs.filter(in_date_range("firstseen", *date_range)) if date_range else txs
    )
    return _store_summaries(
        RATE_SUMMARIES,
        sketches.build_daily_rate_summaries(filtered_txs),
        location,
        date_range,
    )


def write_traffic_summaries(
    tx_observations: DataFrame, location: str, date_range: DateRange | None = None
) -> DataFrame:
    """Write daily traffic summaries, optionally limited to `date_range`, and return the full table."""
    filtered_observations = (
        tx_observations.filter(in_date_range("seen_at", *date_range))
        if date_range
        else tx_observations
    )
    return _store_summaries(
        TRAFFIC_SUMMARIES,
        sketches.build_daily_traffic_summaries(filtered_observations),
        location,
        date_range,
    )


def _store_summaries(
    table: Table, summaries: DataFrame, location: str, date_range: DateRange | None
) -> DataFrame:
    """Overwrite `table` with `summaries`, keeping existing rows outside `date_range` if it is given.

    A daily summary is only a few kilobytes, so the table is rewritten in full rather than partitioned by day.
    """
    tables = TableSet.open(summaries.sparkSession, location)
    if date_range:
        summaries = summaries.unionByName(
            tables.read(table).filter(~col("seen_on").between(*date_range))
        )
    return tables.commit(tables.replacing(table, summaries)).read(table)
