"""Queries that create, load, repair and audit the store. Queries that modify it return the resulting state."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import zeroifnull

from blocklag.operators import audits, lifecycle
from blocklag.operators.keyed import collapse_duplicates, union_by_name
from blocklag.plans import catalog, create, ingest, maintain, publish, repair
from blocklag.queries.common import (
    HISTORY_END,
    INPUT_END,
    hex_encode_binary_columns,
    create_working_store,
)
from blocklag.runtime import new_scratch_path
from blocklag.sources.landing import Landing, read_table, read_tables
from blocklag.sources.schemas import (
    BLOCK_OBSERVATIONS,
    BLOCKS,
    MEMPOOL_SNAPSHOTS,
    RELATIONS,
    STORE_TABLES,
    TX_FEATURES,
    TX_OBSERVATIONS,
    TXOUTS,
    TXS,
)
from blocklag.sources.store import History, open_store


def create_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load historical data into a new store, register its tables for SQL, and profile every column."""
    location = create.create_store(
        spark, new_scratch_path(spark, "store"), data_dir
    ).location
    catalog.register_tables(open_store(spark, location))
    return union_by_name(
        *(
            audits.profile_columns(spark.table(table.name), table)
            for table in STORE_TABLES
        )
    )


def import_database_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the five tables as text dumps, import them into a new store, and return a digest per transaction."""
    dump_dir = new_scratch_path(spark, "dumps")
    create.export_dumps(
        spark, create_working_store(spark, data_dir, *STORE_TABLES).location, dump_dir
    )
    store = create.import_dumps(spark, dump_dir, new_scratch_path(spark, "store"))
    return hex_encode_binary_columns(
        audits.compute_tx_digests(
            History.of_store(store), store.read(TX_FEATURES), store.read(TXOUTS)
        )
    )


def ingest_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all raw inputs into the five tables and return each transaction with its output and link counts."""
    store = ingest.ingest_sightings(
        spark,
        Landing(data_dir),
        create_working_store(spark, data_dir, *STORE_TABLES).location,
    )
    return hex_encode_binary_columns(
        audits.build_tx_inventory(
            store.read(TXS), store.read(TXOUTS), store.read(RELATIONS)
        )
    )


def ingest_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert newly observed blocks into `blocks` and quarantine invalid headers."""
    store = create_working_store(spark, data_dir, BLOCKS)
    writes = ingest.build_block_writes(
        store, read_table(spark, data_dir, BLOCK_OBSERVATIONS)
    )
    return hex_encode_binary_columns(store.commit(*writes).read(BLOCKS))


def ingest_tx_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the script class counts of each newly observed transaction into `tx_features`."""
    store = create_working_store(spark, data_dir, TX_FEATURES)
    merge = ingest.TxBatchMerge(store, read_table(spark, data_dir, TX_OBSERVATIONS))
    with merge.sharing_work():
        return hex_encode_binary_columns(
            store.commit(*merge.tx_features()).read(TX_FEATURES)
        )


def ingest_txouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert observed outputs that are missing from `txouts`."""
    store = create_working_store(spark, data_dir, TXOUTS)
    merge = ingest.TxBatchMerge(store, read_table(spark, data_dir, TX_OBSERVATIONS))
    with merge.sharing_work():
        return hex_encode_binary_columns(store.commit(*merge.txouts()).read(TXOUTS))


def ingest_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a link to `relations` for every in-block observation and return the row count per link."""
    store = create_working_store(spark, data_dir, RELATIONS)
    merge = ingest.TxBatchMerge(store, read_table(spark, data_dir, TX_OBSERVATIONS))
    return hex_encode_binary_columns(
        collapse_duplicates(store.commit(*merge.relations()).read(RELATIONS))
    )


def sightings_to_reports(
    spark: SparkSession, data_dir: str, as_of: datetime = INPUT_END
) -> DataFrame:
    """Ingest the raw inputs, publish the reports, and return per-kind metrics over existing and new rows."""
    location = create_working_store(spark, data_dir, *STORE_TABLES).location
    return publish.ingest_and_publish(spark, Landing(data_dir), location, as_of).read(
        publish.KIND_FIGURES
    )


def backfill_missed_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing transaction fees from later mempool polls and flag the affected rows as `updated`."""
    location = create_working_store(spark, data_dir, TXS).location
    backfilled = maintain.backfill_missed_fees(
        spark, location, read_table(spark, data_dir, MEMPOOL_SNAPSHOTS)
    )
    txs = (
        open_store(spark, location)
        .read(TXS)
        .select("txid", "firstseen", "extra", "fee", "priority")
    )
    return hex_encode_binary_columns(
        txs.join(
            backfilled.selectExpr("txid", "true AS updated"), "txid", "left"
        ).fillna({"updated": False})
    )


def purge_candidates(
    spark: SparkSession, data_dir: str, as_of: datetime = HISTORY_END
) -> DataFrame:
    """Dry-run the purge, returning transactions with a negative wait and how each would be affected."""
    return hex_encode_binary_columns(
        lifecycle.find_negative_waits(History.of_folder(spark, data_dir), as_of)
    )


def purge_negative_links(
    spark: SparkSession, data_dir: str, as_of: datetime = HISTORY_END
) -> DataFrame:
    """Delete all links of transactions with a negative wait and return the row count per remaining link."""
    location = create_working_store(spark, data_dir, TXS, RELATIONS, BLOCKS).location
    return hex_encode_binary_columns(
        collapse_duplicates(
            maintain.purge_negative_waits(spark, location, as_of).read(RELATIONS)
        )
    )


def purge_negative_txs(
    spark: SparkSession, data_dir: str, as_of: datetime = HISTORY_END
) -> DataFrame:
    """Delete transactions with a negative wait from all four tables and return row counts per remaining txid."""
    store = maintain.purge_negative_waits(
        spark,
        create_working_store(spark, data_dir, *STORE_TABLES).location,
        as_of,
        cascade=True,
    )
    tables = {
        "txs_rows": TXS,
        "feature_rows": TX_FEATURES,
        "txout_rows": TXOUTS,
        "relation_rows": RELATIONS,
    }
    return hex_encode_binary_columns(
        audits.count_rows_per_txid(
            {name: store.read(table) for name, table in tables.items()}
        )
    )


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transaction and block keys that are referenced by stored rows but missing from the store."""
    return hex_encode_binary_columns(
        audits.find_orphan_keys(
            History.of_folder(spark, data_dir), read_table(spark, data_dir, TXOUTS)
        )
    )


def store_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return partially written or corrupt transactions with their inconsistencies."""
    return hex_encode_binary_columns(
        audits.find_inconsistencies(
            *read_tables(spark, data_dir, TXS, TX_FEATURES, TXOUTS)
        )
    )


def repair_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild corrupt transactions from their original bytes and return each repair outcome with the stored values."""
    location = create_working_store(spark, data_dir, TXS, TX_FEATURES, TXOUTS).location
    outcomes = repair.repair_store(
        spark, location, read_table(spark, data_dir, TX_OBSERVATIONS)
    )
    store = open_store(spark, location)
    return hex_encode_binary_columns(
        outcomes.join(store.read(TXS).select("txid", "size"), "txid")
        .join(store.read(TX_FEATURES), "txid", "left")
        .join(audits.aggregate_outputs(store.read(TXOUTS)), "txid", "left")
        .withColumns({name: zeroifnull(name) for name in ("outputs", "output_value")})
    )


def repeated_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transactions that the reports count more than once, with the reason."""
    return hex_encode_binary_columns(
        audits.repeated_links(*read_tables(spark, data_dir, RELATIONS, BLOCKS))
    )
