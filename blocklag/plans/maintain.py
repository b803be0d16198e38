"""Repair and maintenance jobs. Each job rewrites only the affected folders and commits them atomically."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from blocklag.operators import fees, lifecycle
from blocklag.operators.keyed import (
    BROADCAST_KEYS,
    broadcast_if_small,
    collapse_duplicates,
    compute_batch_stats,
    get_latest_versions,
    expand_duplicates,
)
from blocklag.plans.ingest import INGEST_TABLES
from blocklag.rules import REPORT_WINDOW
from blocklag.runtime import materialize
from blocklag.sources.schemas import (
    PARTITIONED_RELATIONS,
    LATE_FEES,
    RELATIONS,
    TX_FEATURES,
    TXOUTS,
    TXS,
    Table,
)
from blocklag.sources.store import History, open_store, open_to_change_keys, read_txs
from blocklag.sources.tableset import TableSet, Write, repartition_by_period


def purge_negative_waits(
    spark: SparkSession, location: str, as_of: datetime, cascade: bool = False
) -> TableSet:
    """Delete all block links of transactions in the report window that were first seen after a linked block.

    Those transactions then count as pending or forgotten. With `cascade`, also delete the transactions, their
    script class counts and their outputs.
    """
    store = (open_to_change_keys if cascade else open_store)(spark, location)
    since = as_of - REPORT_WINDOW
    invalid_txids = materialize(
        lifecycle.find_negative_waits(History.of_store(store, since), as_of).select(
            "txid"
        ),
        "purged",
    )
    invalid_count = invalid_txids.count()
    if invalid_count == 0:
        return store
    use_broadcast = invalid_count <= BROADCAST_KEYS
    invalid_txids = broadcast(invalid_txids) if use_broadcast else invalid_txids

    def build_rewrites(table: Table) -> list[Write]:
        def drop_invalid_rows(df: DataFrame) -> DataFrame:
            # Duplicate rows can cause skew only in a shuffle join on a table without a key.
            if use_broadcast or table.key:
                return df.join(invalid_txids, "txid", "left_anti")
            return expand_duplicates(
                collapse_duplicates(df).join(invalid_txids, "txid", "left_anti")
            )

        return store.rewriting(
            table,
            lambda df: df.join(invalid_txids, "txid", "left_semi"),
            drop_invalid_rows,
            since,
        )

    tables = (
        (RELATIONS, TXS, LATE_FEES, TX_FEATURES, TXOUTS) if cascade else (RELATIONS,)
    )
    # A cascade cannot allow concurrent appends: an ingest could link a transaction being deleted, orphaning the link.
    return store.commit(
        *(partial(build_rewrites, table) for table in tables),
        despite_appends=not cascade,
    )


def backfill_missed_fees(
    spark: SparkSession, location: str, snapshots: DataFrame
) -> DataFrame:
    """Backfill each missing transaction fee with the earliest one in `snapshots`, and return the backfilled fees."""
    store = open_store(spark, location)
    backfill_fees = materialize(
        fees.find_backfill_fees(read_txs(store), snapshots), "missed-fees"
    )
    if count := backfill_fees.count():
        new_fees = broadcast_if_small(backfill_fees, count)
        writes = store.rewriting(
            TXS,
            lambda txs: txs.join(new_fees, "txid", "left_semi"),
            lambda txs: fees.replace_fees(txs, new_fees),
        )
        store.commit(*writes, despite_appends=True)
    return backfill_fees


def compact_store(spark: SparkSession, location: str, fan_in: int = 8) -> TableSet:
    """Merge late fees into `txs`, compact small folders and partition new links by week. Read results are unchanged."""
    store = _merge_late_fees(open_store(spark, location))
    writes = [
        write
        for table in INGEST_TABLES
        if table is not RELATIONS
        for write in store.merging(table, fan_in)
    ]
    writes += [
        write
        for write in store.merging(PARTITIONED_RELATIONS, fan_in)
        if write.retires[0].period
    ]
    writes += build_link_partition_writes(store)
    return store.commit(*writes, despite_appends=True) if writes else store


def build_link_partition_writes(store: TableSet) -> list[Write]:
    """Build writes that partition links by their transaction's first-seen week, so reports can prune partitions.

    The link's own timestamp is unsuitable because its block can be seen any time before or after the transaction.
    Links to unknown transactions stay unpartitioned and are always scanned.
    """
    unpartitioned_folders = [
        folder for folder in store.folders(RELATIONS) if folder.period is None
    ]
    if not unpartitioned_folders:
        return []
    links_with_txs = collapse_duplicates(
        store.read_folders(RELATIONS, unpartitioned_folders)
    ).join(store.read(TXS), "txid", "left")
    return [
        Write(
            PARTITIONED_RELATIONS,
            repartition_by_period(
                expand_duplicates(links_with_txs), PARTITIONED_RELATIONS
            ),
            unpartitioned_folders,
        )
    ]


def _merge_late_fees(store: TableSet) -> TableSet:
    if not store.folders(LATE_FEES):
        return store
    join_keys = list(LATE_FEES.key)
    late_fee_stats = compute_batch_stats(store.read(LATE_FEES), "firstseen")
    new_fees = broadcast_if_small(
        get_latest_versions(store.read(LATE_FEES), join_keys), late_fee_stats.rows
    )
    writes = store.rewriting(
        TXS,
        lambda txs: txs.join(new_fees, join_keys, "left_semi"),
        lambda txs: fees.replace_fees(txs, new_fees, join_keys),
        since=late_fee_stats.first,
    )
    return store.commit(
        *writes,
        store.replacing(LATE_FEES, LATE_FEES.empty(store.spark)),
        despite_appends=True,
    )
