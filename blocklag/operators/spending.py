"""Spend graph analysis over decoded raw transactions, including its effect on confirmation delays."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    explode_outer,
    greatest,
    inline,
    least,
    lit,
    when,
    zeroifnull,
)

from blocklag.functions.arithmetic import exact_mean
from blocklag.functions.clock import elapsed_us, micros_to_seconds
from blocklag.functions.hashes import double_sha256
from blocklag.functions.wire import spent_outputs
from blocklag.operators import lifecycle, paths
from blocklag.operators.keyed import join_lookup_table
from blocklag.operators.nearest import find_nearest_sources
from blocklag.runtime import materialize
from blocklag.sources.store import History

_OUTPOINT = ["spent_txid", "spent_vout"]


def decoded(txs: DataFrame) -> DataFrame:
    """Decode raw transactions into the `spenders` DataFrame: each txid with the distinct outputs it `spends`.

    `spends` is null if decoding fails. `authentic` indicates whether the raw bytes hash to the txid.
    """
    hash_matches_txid = double_sha256("raw").eqNullSafe(col("txid"))
    return txs.select(
        "txid",
        spent_outputs(col("raw")).alias("spends"),
        hash_matches_txid.alias("authentic"),
    )


def conflicts(spenders: DataFrame, relations: DataFrame) -> DataFrame:
    """Find outputs spent by multiple stored transactions, returning one row per output and spender."""
    conflicting_inputs = _filter_inputs_by_outpoint(
        spenders.select("txid", inline("spends")), count("*") > 1
    )
    return lifecycle.with_linked_flag(conflicting_inputs, relations).select(
        *_OUTPOINT, "txid", "spenders", "linked"
    )


def compute_ancestor_depths(spenders: DataFrame, relations: DataFrame) -> DataFrame:
    """Compute each unlinked transaction's count of unlinked `parents` and maximum unlinked ancestor `depth`."""
    pending = materialize(
        _build_parent_lists(
            _validate_spenders(spenders, relations).filter("NOT linked")
        ),
        "pending",
    )
    parent_refs = pending.select(
        "node", explode("parents").alias("top"), lit(1).cast("long").alias("steps")
    )
    edges = join_lookup_table(
        parent_refs,
        pending.selectExpr("node AS top"),
        ["top"],
        pending.count(),
        "node",
        "left_semi",
    )
    return (
        pending.join(edges.groupBy("node").count(), "node", "left")
        .join(paths.find_longest_paths(edges), "node", "left")
        .selectExpr(
            "node AS txid",
            "int(coalesce(count, 0)) AS parents",
            "int(coalesce(steps, 0)) AS depth",
        )
    )


def doomed(spenders: DataFrame, relations: DataFrame) -> DataFrame:
    """Find unlinked transactions that lost a double spend to a linked one, plus their unlinked descendants.

    `distance` is the shortest path length from a losing transaction; `loser_txid` is the lowest at that distance.
    """
    validated_spenders = materialize(
        _validate_spenders(spenders, relations), "spenders"
    )
    inputs = validated_spenders.select("txid", "linked", inline("spends"))
    conflicting_inputs = _filter_inputs_by_outpoint(
        inputs, bool_or("linked") & ~bool_and("linked")
    )
    losing_txs = (
        conflicting_inputs.filter("NOT linked")
        .selectExpr("txid AS node", "true AS is_source")
        .distinct()
    )
    pending = (
        _build_parent_lists(validated_spenders.filter("NOT linked"))
        .join(losing_txs, "node", "left")
        .fillna({"is_source": False})
    )
    return find_nearest_sources(pending).selectExpr(
        "node AS txid", "int(steps) AS distance", "source AS loser_txid"
    )


def unspent(txouts: DataFrame, spenders: DataFrame, relations: DataFrame) -> DataFrame:
    """Return outputs of linked transactions that have no linked spender, with their `pending_spenders` count."""
    spend_stats = (
        _validate_spenders(spenders, relations)
        .select("linked", inline("spends"))
        .groupBy(col("spent_txid").alias("txid"), col("spent_vout").alias("vout"))
        .agg(bool_or("linked").alias("spent"), count("*").alias("claims"))
    )
    return (
        txouts.join(spend_stats, ["txid", "vout"], "left")
        .filter("spent IS NOT TRUE")
        .join(relations.select("txid").distinct(), "txid", "left_semi")
        .select(*txouts.columns, zeroifnull("claims").alias("pending_spenders"))
    )


def summarize_parent_delays(history: History, spenders: DataFrame) -> DataFrame:
    """Summarize, per kind, how many confirmed transactions were delayed by a parent and the share of wait it caused.

    A transaction counts as `held` from arrival until all its stored parents are mined, or it is mined itself.
    """
    mined = lifecycle.compute_first_block_waits(history).select(
        "txid", "kind", "firstseen", "block_seen", "wait_us"
    )
    mined = mined.filter("block_seen IS NOT NULL").join(
        spenders.select("txid", "spends.spent_txid"), "txid", "left"
    )
    mined = materialize(mined, "mined")

    wait_us = col("wait_us")
    held_us = col("held_us")
    parent_refs = mined.filter(lifecycle.is_confirmed(wait_us)).withColumn(
        "spent_txid", explode_outer("spent_txid")
    )
    parents = mined.selectExpr("txid AS spent_txid", "block_seen AS parent_mined")
    parent_delay_us = greatest(elapsed_us("firstseen", F.max("parent_mined")), lit(0))
    return (
        join_lookup_table(parent_refs, parents, ["spent_txid"], mined.count(), "txid")
        .groupBy("txid", "kind", "firstseen", "wait_us")
        .agg(least(parent_delay_us, wait_us).alias("held_us"))
        .groupBy("kind")
        .agg(
            count("*").alias("confirmed"),
            count_if(held_us > 0).alias("held"),
            micros_to_seconds(exact_mean(when(held_us > 0, wait_us))).alias(
                "avg_wait_held"
            ),
            micros_to_seconds(exact_mean(when(held_us == 0, wait_us))).alias(
                "avg_wait_free"
            ),
            (exact_mean(held_us) / exact_mean(wait_us)).alias("held_share"),
        )
    )


def _validate_spenders(spenders: DataFrame, relations: DataFrame) -> DataFrame:
    """Add `linked` and null out `spends` where the hash does not match the txid, keeping the spend graph acyclic."""
    return lifecycle.with_linked_flag(
        spenders.selectExpr("txid", "if(authentic, spends, NULL) AS spends"), relations
    )


def _build_parent_lists(spenders: DataFrame) -> DataFrame:
    parents = coalesce(array_distinct("spends.spent_txid"), array())
    return spenders.select(col("txid").alias("node"), parents.alias("parents"))


def _filter_inputs_by_outpoint(inputs: DataFrame, condition: Column) -> DataFrame:
    """Keep `inputs` whose outpoint satisfies the aggregate `condition`, adding the outpoint's `spenders` count."""
    outpoints = inputs.groupBy(*_OUTPOINT).agg(
        count("*").alias("spenders"), condition.alias("wanted")
    )
    outpoints = materialize(outpoints.filter("wanted").drop("wanted"), "outputs")
    return join_lookup_table(
        inputs, outpoints, _OUTPOINT, outpoints.count(), "txid", "inner"
    )
