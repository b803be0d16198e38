"""Refreshes the published reports as links arrive and as transactions age, even without new data."""

from collections.abc import Callable
from contextlib import suppress
from datetime import datetime, timedelta
from functools import partial
from threading import Thread

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from blocklag.functions.clock import utc_now
from blocklag.operators.keyed import (
    collapse_duplicates,
    prefilter_by_keys,
    expand_duplicates,
)
from blocklag.plans.maintain import build_link_partition_writes
from blocklag.plans.publish import ReportPublisher
from blocklag.rules import REFRESH_PERIOD, REPORT_WINDOW
from blocklag.sources.landing import Landing
from blocklag.sources.schemas import PARTITIONED_RELATIONS, RELATIONS, TXS
from blocklag.sources.store import open_store
from blocklag.sources.tableset import ConcurrentCommitError, TableSet, Write
from blocklag.streaming.batches import (
    TableSink,
    read_landing_stream,
    select_table_rows,
    start,
    with_heartbeat,
)

# Every refresh reads all links not yet partitioned by week. They are tolerated up to this fraction of the week's links.
_UNDATED_LINK_RATIO_THRESHOLD = 0.1


def start_refresh(
    spark: SparkSession,
    landing: Landing,
    store_location: str,
    checkpoint: str,
    every: timedelta | None = REFRESH_PERIOD,
    clock: Callable[[], datetime] = utc_now,
) -> StreamingQuery:
    """On every trigger, append newly landed links to the store and publish its reports as of `clock`.

    Each refresh reopens the store, so it also sees commits from an ingest job. A failed refresh
    stops the query and leaves the last published documents in place.
    """
    open_store(spark, store_location)
    publisher = ReportPublisher()
    partitioner = _LinkPartitioner()

    def refresh(batch: DataFrame, batch_id: int) -> None:
        as_of = clock()
        since = as_of - REPORT_WINDOW
        TableSink(
            store_location, partial(_add_links, since=since), [PARTITIONED_RELATIONS]
        )(batch, batch_id)
        publisher.publish(
            partitioner.tidied(open_store(spark, store_location), since), as_of
        )

    def close_publisher_on_termination() -> None:
        with suppress(StreamingQueryException):
            query.awaitTermination()
        publisher.close()

    query = start(
        select_table_rows(
            with_heartbeat(read_landing_stream(spark, landing, RELATIONS)), RELATIONS
        ),
        refresh,
        checkpoint,
        every,
    )
    Thread(target=close_publisher_on_termination, daemon=True).start()
    return query


def _add_links(store: TableSet, links: DataFrame, since: datetime) -> None:
    """Append links, partitioning only those of the week's transactions. Dating the rest would need a full scan."""
    if count := links.count():
        recent_txs = prefilter_by_keys(
            store.read(TXS, since).select("txid", "firstseen"), links, "txid", count
        )
        store.commit(
            Write(
                PARTITIONED_RELATIONS,
                expand_duplicates(
                    collapse_duplicates(links).join(recent_txs, "txid", "left")
                ),
            )
        )


class _LinkPartitioner:
    """Partitions undated links written by any job, once there are enough to justify a full history scan."""

    def __init__(self):
        self._checked_version = None
        self._unknown_links = 0

    def tidied(self, store: TableSet, since: datetime) -> TableSet:
        if store.version != self._checked_version:
            undated_count = (
                _count_links(store, since, filed=False) - self._unknown_links
            )
            if (
                undated_count > 0
                and undated_count
                > _UNDATED_LINK_RATIO_THRESHOLD * _count_links(store, since, filed=True)
            ):
                with suppress(ConcurrentCommitError):
                    store = store.commit(
                        *build_link_partition_writes(store), despite_appends=True
                    )
                    self._unknown_links = _count_links(store, since, filed=False)
        self._checked_version = store.version
        return store


def _count_links(store: TableSet, since: datetime, filed: bool) -> int:
    folders = [
        folder
        for folder in store.folders(RELATIONS, since)
        if bool(folder.period) == filed
    ]
    return store.read_folders(RELATIONS, folders).count()
