"""Queries over the blockchain and the transaction spend graph.

Spend queries accept an optional `spends`, the location of a table that `write_spends` built from the same
transactions. When it is given, they do not read raw transaction bytes.
"""

from pyspark.sql import DataFrame, SparkSession

from blocklag.operators import chain, lifecycle, sightings, spending
from blocklag.operators.keyed import prefilter_by_keys
from blocklag.plans.spends import read_spenders, write_spends
from blocklag.queries.common import hex_encode_binary_columns
from blocklag.runtime import materialize, new_scratch_path
from blocklag.sources.landing import read_table, read_tables
from blocklag.sources.schemas import (
    BLOCK_OBSERVATIONS,
    RELATIONS,
    TX_OBSERVATIONS,
    TXOUTS,
    TXS,
)
from blocklag.sources.store import History


def block_chain_heights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each observed block's parent and height, and whether it is on the best chain or stale."""
    return hex_encode_binary_columns(
        chain.compute_block_heights(read_table(spark, data_dir, BLOCK_OBSERVATIONS))
    )


def stale_confirmations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find confirmations in stale blocks, and flag whether the best chain also confirmed the transaction."""
    txs, blocks = read_tables(spark, data_dir, TX_OBSERVATIONS, BLOCK_OBSERVATIONS)
    links = sightings.get_accepted_deliveries(
        txs.filter("block_hash IS NOT NULL")
    ).withColumnRenamed("block_hash", "block")
    return hex_encode_binary_columns(
        chain.stale_confirmations(
            links, materialize(chain.compute_block_heights(blocks), "heights")
        )
    )


def wait_behind_parents(
    spark: SparkSession, data_dir: str, spends: str | None = None
) -> DataFrame:
    """Summarize how much of each kind's wait time was spent blocked by an unconfirmed parent."""
    history = History.of_folder(spark, data_dir)
    return spending.summarize_parent_delays(
        history, _load_spenders(history.txs, spends)
    )


def double_spend_conflicts(
    spark: SparkSession, data_dir: str, spends: str | None = None
) -> DataFrame:
    """Find transactions that spend the same output, of which at most one can stay confirmed."""
    txs, relations = read_tables(spark, data_dir, TXS, RELATIONS)
    spenders = (
        read_spenders(spark, spends)
        if spends
        else write_spends(txs, new_scratch_path(spark, "spends"))
    )
    return hex_encode_binary_columns(spending.conflicts(spenders, relations))


def pending_ancestor_depth(
    spark: SparkSession, data_dir: str, spends: str | None = None
) -> DataFrame:
    """Compute the length of the longest chain of unconfirmed ancestors for each unconfirmed transaction."""
    txs, relations = read_tables(spark, data_dir, TXS, RELATIONS)
    if not spends:
        pending_txids = materialize(
            lifecycle.unlinked(txs.select("txid"), relations), "pending-ids"
        )
        txs = prefilter_by_keys(txs, pending_txids, "txid", pending_txids.count())
    return hex_encode_binary_columns(
        spending.compute_ancestor_depths(_load_spenders(txs, spends), relations)
    )


def doomed_descendants(
    spark: SparkSession, data_dir: str, spends: str | None = None
) -> DataFrame:
    """Find transactions that can never confirm because they, or an ancestor, lost a double-spend conflict."""
    txs, relations = read_tables(spark, data_dir, TXS, RELATIONS)
    return hex_encode_binary_columns(
        spending.doomed(_load_spenders(txs, spends), relations)
    )


def unspent_outputs(
    spark: SparkSession, data_dir: str, spends: str | None = None
) -> DataFrame:
    """Return recorded outputs that are confirmed and unspent (UTXOs), with the number of pending spends of each."""
    txs, txouts, relations = read_tables(spark, data_dir, TXS, TXOUTS, RELATIONS)
    return hex_encode_binary_columns(
        spending.unspent(txouts, _load_spenders(txs, spends), relations)
    )


def _load_spenders(txs: DataFrame, spends: str | None) -> DataFrame:
    return read_spenders(txs.sparkSession, spends) if spends else spending.decoded(txs)
