"""Block summaries and chain reconstruction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    min_by,
    struct,
    substring,
    when,
    zeroifnull,
)

from blocklag.functions.amounts import known_fee
from blocklag.functions.arithmetic import exact_mean, widen_integer
from blocklag.functions.clock import elapsed_us, micros_to_seconds
from blocklag.operators import lifecycle, paths, sightings
from blocklag.operators.keyed import join_lookup_table
from blocklag.operators.ordered import with_preceding_aggregates
from blocklag.runtime import materialize
from blocklag.sources.store import History

# Location of the parent hash in a block header: 1-based start position and length.
_PARENT_HASH_SLICE = (5, 32)


def join_links_to_blocks(links: DataFrame, blocks: DataFrame) -> DataFrame:
    """Join distinct links to `blocks`, returning `txid` with the block's `hash` and other columns.

    Links are deduplicated first and the join is broadcast or salted, so neither a repeated link nor a very large block
    causes skew. This triggers a count of `blocks`, which should therefore be materialized.
    """
    distinct_links = links.selectExpr("txid", "block AS hash").distinct()
    return join_lookup_table(
        distinct_links, blocks, ["hash"], blocks.count(), "txid", "inner"
    )


def summarize_blocks(history: History, txouts: DataFrame) -> DataFrame:
    """Summarize each stored block: transaction counts, bytes, fees, value, mean wait and time since the previous block."""
    blocks = history.blocks.selectExpr("hash", "firstseen AS block_seen")
    output_values = txouts.groupBy("txid").agg(
        F.sum(widen_integer("val")).alias("output_value")
    )
    wait_us = elapsed_us("firstseen", "block_seen")
    agg_exprs = {
        "transactions": count("*"),
        "bytes": F.sum("size"),
        "fees": F.sum(known_fee()),
        "output_value": F.sum("output_value"),
        "unseen": count_if(lifecycle.wait_status(wait_us) == "unseen"),
    }
    block_stats = (
        history.txs.join(output_values, "txid", "left")
        .join(join_links_to_blocks(history.relations, blocks), "txid")
        .groupBy("hash")
        .agg(
            *(expr.alias(name) for name, expr in agg_exprs.items()),
            micros_to_seconds(exact_mean(wait_us)).alias("avg_wait")
        )
    )

    block_times = (
        blocks.dropna()
        .selectExpr("block_seen", "unix_micros(block_seen) AS at")
        .distinct()
    )
    gaps = with_preceding_aggregates(
        block_times, [], "at", {"block_seen": F.max}
    ).select(
        "block_seen", elapsed_us("block_seen_before", "block_seen").alias("gap_us")
    )
    return (
        blocks.join(gaps, "block_seen", "left")
        .join(block_stats, "hash", "left")
        .select(
            "hash",
            *(zeroifnull(name).alias(name) for name in agg_exprs),
            "avg_wait",
            "gap_us"
        )
    )


def compute_block_heights(block_observations: DataFrame) -> DataFrame:
    """Return each observed block with its `prevhash`, `root`, `height` above the root and `on_best_chain` flag.

    A root is a block whose parent was never observed. For each root, the best chain ends at the highest
    block, with ties broken by earliest arrival.
    """
    headers = sightings.get_first_block_sightings(block_observations).withColumn(
        "prevhash", substring("header", *_PARENT_HASH_SLICE)
    )
    blocks = materialize(headers.select("hash", "prevhash", "seq"), "blocks")
    parent_edges = blocks.join(
        blocks.selectExpr("hash AS prevhash"), "prevhash", "left_semi"
    )
    jump_tables = paths.run_pointer_jumping(
        parent_edges.selectExpr("hash AS node", "prevhash AS top", "1L AS steps")
    )

    block_heights = blocks.join(
        jump_tables[-1].withColumnRenamed("node", "hash"), "hash", "left"
    ).selectExpr(
        "hash",
        "prevhash",
        "coalesce(top, hash) AS root",
        "int(coalesce(steps, 0)) AS height",
        "seq",
    )
    tips = block_heights.groupBy("root").agg(
        min_by("hash", struct(-col("height"), "seq")).alias("node")
    )
    best_chain = paths.expand_to_ancestors(tips.select("node"), jump_tables)
    return block_heights.join(
        best_chain, col("hash") == col("node"), "left"
    ).selectExpr(
        "hash", "prevhash", "root", "height", "node IS NOT NULL AS on_best_chain"
    )


def stale_confirmations(links: DataFrame, block_heights: DataFrame) -> DataFrame:
    """Find transactions linked to a stale block, with the lowest best-chain block that includes them, if any.

    `block_heights` is the output of `compute_block_heights`. Links to blocks missing from it are ignored.
    """
    on_best_chain = col("on_best_chain")
    return (
        join_links_to_blocks(links, block_heights)
        .groupBy("txid")
        .agg(
            count_if(~on_best_chain).alias("stale_blocks"),
            F.min(when(on_best_chain, struct("height", "hash")))["hash"].alias(
                "confirmed_in"
            ),
        )
        .filter("stale_blocks > 0")
    )
