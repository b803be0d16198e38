"""Merges raw sightings into the store.

The merge is insert-only: existing rows are never updated. Links have no key, so the store also tracks which
sightings have been linked. This makes ingestion idempotent for repeated or overlapping input.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from blocklag.operators import fees, sightings
from blocklag.operators.keyed import (
    anti_join_stored,
    compute_batch_stats,
    prefilter_by_keys,
    union_by_name,
)
from blocklag.runtime import cached
from blocklag.sources.landing import Landing, readable, get_unreadable_lines
from blocklag.sources.schemas import (
    BLOCK_OBSERVATIONS,
    BLOCKS,
    FEE_COLUMNS,
    PARTITIONED_RELATIONS,
    MEMPOOL_SNAPSHOTS,
    RAW_INPUT_TABLES,
    STORE_TABLES,
    TX_FEATURES,
    TX_OBSERVATIONS,
    TXOUTS,
    TXS,
    UNREADABLE_LINES,
    Table,
    make_quarantine_table,
)
from blocklag.sources.store import open_to_change_keys
from blocklag.sources.tableset import Change, TableSet, Transform, Write

LINKED_SIGHTINGS = Table(
    "linked_sightings",
    {"seq": "bigint", "seen_at": "timestamp"},
    ("seq", "seen_at"),
    dated_by="seen_at",
    period_days=7,
)
REJECTED_TXS = make_quarantine_table(TX_OBSERVATIONS)
REJECTED_BLOCKS = make_quarantine_table(BLOCK_OBSERVATIONS)
INGEST_TABLES = (
    *STORE_TABLES,
    LINKED_SIGHTINGS,
    REJECTED_TXS,
    REJECTED_BLOCKS,
    UNREADABLE_LINES,
)

# Takes rows that are unique by key and returns those not already in the table.
NewRowsFilter = Callable[[DataFrame, Table], DataFrame]


class TxBatchMerge:
    """Builds the writes that merge a batch of transaction sightings into one version of the store.

    New rows are identified by `new_rows_filter` if provided, otherwise by scanning the store's key columns.
    """

    def __init__(
        self,
        store: TableSet,
        observations: DataFrame,
        detect_bulletins: bool = False,
        new_rows_filter: NewRowsFilter | None = None,
    ):
        self._store = store
        self._absent = new_rows_filter or self._absent_by_scan
        self._observations = observations
        self._deliveries = sightings.parse_deliveries(observations, detect_bulletins)
        self.extent = compute_batch_stats(observations, "seen_at")

    @contextmanager
    def sharing_work(self) -> Iterator[None]:
        """Cache hashing and classification results for all writes in this context. Raw bytes are not cached."""
        with cached(self._deliveries), cached(self._winners):
            self._deliveries.count()
            yield

    def loose_winners(self) -> DataFrame:
        """Return `txid` and `seen_at` for new transactions first seen outside a block, which need a fee lookup."""
        return self._winners.filter("NOT in_block").selectExpr(
            "txid", "firstseen AS seen_at"
        )

    def txs(self, fee_lookups: DataFrame) -> list[Write]:
        """Build the write for new transactions. `fee_lookups` holds fees for `loose_winners`; the rest get nulls."""
        new_txs = self._winners.join(
            fee_lookups.select("txid", *FEE_COLUMNS), "txid", "left"
        )
        candidate_observations = prefilter_by_keys(
            self._observations, self._winners, "seq", self.extent.rows
        )
        return [
            Write(
                TXS,
                new_txs.join(
                    sightings.get_distinct_raw_txs(candidate_observations), "txid"
                ),
            )
        ]

    def tx_features(self) -> list[Write]:
        """Build the write for script class counts of transactions that have none stored."""
        return [
            Write(
                TX_FEATURES,
                self._absent(
                    sightings.get_first_seen_features(self._deliveries), TX_FEATURES
                ),
            )
        ]

    def txouts(self) -> list[Write]:
        """Build the write for new outputs, including any missing from earlier sightings of a known transaction."""
        return [
            Write(
                TXOUTS,
                self._absent(
                    sightings.get_first_seen_outputs(self._deliveries), TXOUTS
                ),
            )
        ]

    def relations(self, add_firstseen: Transform | None = None) -> list[Write]:
        """Build the write that adds one link per in-block sighting not yet linked, even if its block is unknown.

        `add_firstseen` adds the `firstseen` column to partition by. If omitted, partitioning is deferred to compaction.
        """
        new_sightings = self._absent(
            sightings.extract_links(self._deliveries), LINKED_SIGHTINGS
        )
        links = (
            add_firstseen(new_sightings)
            if add_firstseen
            else new_sightings.withColumn("firstseen", lit(None))
        )
        links_and_sightings = union_by_name(
            PARTITIONED_RELATIONS.conform(links),
            LINKED_SIGHTINGS.conform(new_sightings),
        )
        return [
            Write(
                PARTITIONED_RELATIONS,
                links_and_sightings,
                diverts={LINKED_SIGHTINGS: col("seq").isNotNull()},
            )
        ]

    def quarantine(self) -> list[Write]:
        """Build the write that quarantines rejected sightings with all their columns and the rejection reason."""
        rejected = sightings.get_rejected_sightings(
            self._observations, sightings.tx_rejection_reason()
        )
        return [Write(REJECTED_TXS, self._absent(rejected, REJECTED_TXS))]

    def all_but_txs(self, add_firstseen: Transform | None = None) -> list[Change]:
        """Return the changes that do not depend on fees and can run before the fee lookup completes."""
        return [
            self.tx_features,
            self.txouts,
            partial(self.relations, add_firstseen),
            self.quarantine,
        ]

    @cached_property
    def _winners(self) -> DataFrame:
        return self._absent(
            sightings.first_sightings(self._deliveries, "size", "kind"), TXS
        )

    def _absent_by_scan(self, df: DataFrame, table: Table) -> DataFrame:
        time_range = (
            (self.extent.first, self.extent.last) if table is LINKED_SIGHTINGS else ()
        )
        return anti_join_stored(
            df, self._store.read(table, *time_range), table.key, self.extent.rows
        )


def build_block_writes(
    store: TableSet,
    observations: DataFrame,
    new_rows_filter: NewRowsFilter | None = None,
) -> list[Write]:
    """Build the writes that insert new blocks and quarantine invalid headers."""
    blocks = sightings.get_first_block_sightings(observations).withColumn(
        "prevhash", lit(None)
    )
    rejected = sightings.get_rejected_sightings(
        observations, sightings.block_rejection_reason()
    )
    return [
        _build_insert_if_absent(store, BLOCKS, blocks, new_rows_filter),
        _build_insert_if_absent(store, REJECTED_BLOCKS, rejected, new_rows_filter),
    ]


def build_unreadable_line_writes(
    store: TableSet, lines: DataFrame, new_rows_filter: NewRowsFilter | None = None
) -> list[Write]:
    """Build the write that deduplicates and quarantines unreadable lines."""
    return [
        _build_insert_if_absent(
            store, UNREADABLE_LINES, lines.distinct(), new_rows_filter
        )
    ]


def ingest_sightings(
    spark: SparkSession, landing: Landing, location: str, detect_bulletins: bool = False
) -> TableSet:
    """Merge the three raw inputs in `landing` into the store at `location`, writing all tables in one commit."""
    store = open_to_change_keys(spark, location)
    raw_inputs = landing.load(spark, RAW_INPUT_TABLES)
    merge = TxBatchMerge(store, readable(raw_inputs[TX_OBSERVATIONS]), detect_bulletins)

    def build_tx_writes_with_fees() -> list[Write]:
        listings = fees.extract_listings(readable(raw_inputs[MEMPOOL_SNAPSHOTS]))
        return merge.txs(
            fees.with_fee_columns(
                fees.with_first_listing(merge.loose_winners(), listings)
            )
        )

    with merge.sharing_work():
        return store.commit(
            build_tx_writes_with_fees,
            *merge.all_but_txs(),
            *build_block_writes(store, readable(raw_inputs[BLOCK_OBSERVATIONS])),
            *(
                build_unreadable_line_writes(store, get_unreadable_lines(raw_inputs))
                if landing.has_lines
                else ()
            ),
        )


def _build_insert_if_absent(
    store: TableSet, table: Table, df: DataFrame, new_rows_filter: NewRowsFilter | None
) -> Write:
    return Write(
        table,
        (
            new_rows_filter(df, table)
            if new_rows_filter
            else df.join(store.read(table), list(table.key), "left_anti")
        ),
    )
