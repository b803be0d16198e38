"""Read and initialize the five-table store, including the three tables used to compute transaction wait times."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from blocklag.functions.clock import EARLIEST
from blocklag.operators.fees import replace_fees
from blocklag.operators.keyed import get_latest_versions
from blocklag.sources.landing import Landing, read_table
from blocklag.sources.schemas import (
    BLOCKS,
    LATE_FEES,
    RELATIONS,
    STORE_TABLES,
    TXS,
    Table,
)
from blocklag.sources.tableset import TableSet

# Commit marker that an ingest stream uses to check that its key state is in sync with the store.
INGEST_STATE = "ingest memory"


class History(NamedTuple):
    """Transactions, transaction-to-block links, and blocks."""

    txs: DataFrame
    relations: DataFrame
    blocks: DataFrame

    @classmethod
    def of_folder(cls, spark: SparkSession, folder: str) -> History:
        """Read the history tables from a folder of Parquet tables."""
        return cls(
            *(read_table(spark, folder, table) for table in (TXS, RELATIONS, BLOCKS))
        )

    @classmethod
    def of_store(cls, store: TableSet, since: datetime = EARLIEST) -> History:
        """Read history from a store, skipping transactions first seen before `since` and their partitioned links."""
        relations = store.read_folders(RELATIONS, store.folders(RELATIONS, since))
        return cls(read_txs(store, since), relations, store.read(BLOCKS))


def open_store(spark: SparkSession, location: str) -> TableSet:
    """Open an existing store. Raise if there is none, so a mistyped location is not treated as an empty store."""
    store = TableSet.open(spark, location)
    if store.version == 0:
        raise FileNotFoundError(f"nothing has been written at {location}")
    return store


def open_to_change_keys(spark: SparkSession, location: str) -> TableSet:
    """Open a store for a batch job that adds or removes keys. Committing makes an ingest stream reload its state."""
    return open_store(spark, location).marked(INGEST_STATE, 0)


def read_txs(store: TableSet, since: datetime = EARLIEST) -> DataFrame:
    """Read the transactions first seen at or after `since`, with late-arriving fees applied."""
    txs = store.read(TXS, since)
    if not store.folders(LATE_FEES, since):
        return txs
    late_fees = get_latest_versions(store.read(LATE_FEES, since), LATE_FEES.key)
    return replace_fees(txs, late_fees, LATE_FEES.key).select(txs.columns)


def read_stored(store: TableSet, table: Table) -> DataFrame:
    """Read one of the five store tables in full, applying late-arriving fees to transactions."""
    return read_txs(store) if table is TXS else store.read(table)


def adopt_store(
    spark: SparkSession,
    folder: str,
    location: str,
    tables: Iterable[Table] = STORE_TABLES,
) -> TableSet:
    """Create a store at `location` that references the Parquet tables in `folder`, without copying or validating them.

    The source files are never modified: changes are written under `location`.
    """
    store = TableSet.open(spark, location).emptied()
    for table in tables:
        store = store.adopting(table, Landing(folder).path(table))
    return store.commit()
