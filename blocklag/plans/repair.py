"""Repairs partially written and corrupt transactions from their verified raw bytes.

A transaction is recoverable if its stored bytes, or those of any sighting, decode completely and hash to its txid. Its
size, script class counts and outputs are then recomputed from those bytes alone.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, octet_length, when

from blocklag.functions.hashes import double_sha256
from blocklag.functions.scripts import class_count, classify_outputs
from blocklag.functions.wire import parse_outputs
from blocklag.operators import sightings
from blocklag.operators.keyed import (
    broadcast_if_small,
    prefilter_by_keys,
    union_by_name,
    with_column_computed_once,
)
from blocklag.rules import SCRIPT_CLASSES
from blocklag.runtime import materialize
from blocklag.sources.schemas import TX_FEATURES, TXOUTS, TXS, Table
from blocklag.sources.store import open_to_change_keys
from blocklag.sources.tableset import Transform, Write


def repair_store(
    spark: SparkSession, location: str, observations: DataFrame
) -> DataFrame:
    """Repair `txs`, `tx_features` and `txouts` in one commit, rewriting only the affected folders.

    Returns each stored `txid` with its `outcome`: `intact`, `repaired` or `unrecoverable`. Unrecoverable
    transactions and orphaned rows are left unchanged.
    """
    store = open_to_change_keys(spark, location)
    txs = store.read(TXS)
    verified_raw = when(double_sha256("raw") == col("txid"), col("raw"))
    parsed_txs = materialize(
        _parse_raw_txs(txs.withColumn("raw", verified_raw)).drop("raw"), "contents"
    )
    invalid_txids = parsed_txs.filter("amounts IS NULL").select("txid")
    candidates = prefilter_by_keys(
        sightings.identify_deliveries(observations).select("txid", "raw"),
        invalid_txids,
        "txid",
        invalid_txids.count(),
    )
    recovered_txs = _parse_raw_txs(
        candidates.dropDuplicates(["txid"]).join(invalid_txids, "txid", "left_semi")
    )
    recovered_txs = materialize(recovered_txs.filter("amounts IS NOT NULL"), "restored")

    verified_txs = union_by_name(
        parsed_txs.filter("amounts IS NOT NULL"), recovered_txs
    )
    mismatched_txids = union_by_name(
        recovered_txs.select("txid"),
        _find_mismatched_txids(verified_txs.select("txid", "size"), txs),
        _find_mismatched_txids(
            _compute_features(verified_txs), store.read(TX_FEATURES)
        ),
        _find_mismatched_txids(
            sightings.explode_outputs(verified_txs, "txid"), store.read(TXOUTS)
        ),
    )
    repairs = materialize(
        verified_txs.join(mismatched_txids.distinct(), "txid", "left_semi"), "repairs"
    )
    if count := repairs.count():
        corrupt_txids = broadcast_if_small(repairs.select("txid"), count)

        def build_rewrites(table: Table, transform: Transform) -> list[Write]:
            return store.rewriting(
                table, lambda df: df.join(corrupt_txids, "txid", "left_semi"), transform
            )

        def drop_corrupt_rows(df: DataFrame) -> DataFrame:
            return df.join(corrupt_txids, "txid", "left_anti")

        def apply_repairs(df: DataFrame) -> DataFrame:
            corrupt_txs = (
                df.join(corrupt_txids, "txid", "left_semi")
                .drop("size")
                .withColumnRenamed("raw", "own_raw")
            )
            return union_by_name(
                drop_corrupt_rows(df),
                corrupt_txs.join(repairs, "txid").withColumn(
                    "raw", coalesce("raw", "own_raw")
                ),
            )

        store.commit(
            partial(build_rewrites, TXS, apply_repairs),
            partial(build_rewrites, TX_FEATURES, drop_corrupt_rows),
            partial(build_rewrites, TXOUTS, drop_corrupt_rows),
            Write(TX_FEATURES, _compute_features(repairs)),
            Write(TXOUTS, sightings.explode_outputs(repairs, "txid")),
        )

    outcome = (
        when(col("repaired"), "repaired")
        .when(col("amounts").isNull(), "unrecoverable")
        .otherwise("intact")
    )
    flagged_txs = parsed_txs.join(
        repairs.selectExpr("txid", "true AS repaired"), "txid", "left"
    )
    return flagged_txs.select("txid", outcome.alias("outcome"))


def _parse_raw_txs(txs: DataFrame) -> DataFrame:
    """Return `txid`, `raw`, `size`, and the output `classes` and `amounts` (both null if `raw` is truncated)."""
    decoded = with_column_computed_once(
        txs.select("txid", "raw"), "outputs", parse_outputs(col("raw"))
    )
    return decoded.select(
        "txid",
        "raw",
        octet_length("raw").alias("size"),
        col("outputs.value").alias("amounts"),
        classify_outputs(col("outputs")).alias("classes"),
    )


def _compute_features(parsed_txs: DataFrame) -> DataFrame:
    return parsed_txs.select(
        "txid",
        *(class_count(col("classes"), name).alias(name) for name in SCRIPT_CLASSES),
    )


def _find_mismatched_txids(expected: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the txids of rows in the symmetric difference. Assumes neither input has duplicate rows."""
    combined = expected.unionByName(stored.select(expected.columns))
    return combined.groupBy(expected.columns).count().filter("count = 1").select("txid")
