"""Transaction lifecycle status (pending, forgotten or included in a block) and confirmation wait times.

`as_of` only sets the cut-offs; rows later than it are still included. All bounds are exclusive: a
transaction exactly 72 hours old, or a wait of exactly 5 microseconds, has a null status.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from blocklag.functions.clock import elapsed_us, timestamp_lit
from blocklag.operators.keyed import collapse_duplicates, expand_duplicates
from blocklag.rules import PENDING_HORIZON, REPORT_WINDOW, UNSEEN_WAIT_US
from blocklag.sources.store import History


def is_confirmed(wait_us: Column) -> Column:
    """Return whether the wait time shows that the transaction was seen before its block."""
    return wait_us > UNSEEN_WAIT_US


def wait_status(wait_us: Column) -> Column:
    """Return `confirmed` if the transaction was seen before its block, or `unseen` if it arrived with or after it."""
    return when(is_confirmed(wait_us), "confirmed").when(
        wait_us < UNSEEN_WAIT_US, "unseen"
    )


def age_status(as_of: datetime) -> Column:
    """Classify an unlinked `txs` row as `mempool` or `forgotten` by age, or null if it is outside the report window."""
    firstseen = col("firstseen")
    pending_cutoff = timestamp_lit(as_of - PENDING_HORIZON)
    in_window = firstseen > timestamp_lit(as_of - REPORT_WINDOW)
    return when(firstseen > pending_cutoff, "mempool").when(
        in_window & (firstseen < pending_cutoff), "forgotten"
    )


def lastweek(txs: DataFrame, as_of: datetime) -> DataFrame:
    """Return the transactions first seen within the report window."""
    return txs.filter(col("firstseen") > timestamp_lit(as_of - REPORT_WINDOW))


def unlinked(txs: DataFrame, relations: DataFrame) -> DataFrame:
    """Return the transactions with no block link. A link to an unknown block still counts as a link."""
    return txs.join(relations.select("txid").distinct(), "txid", "left_anti")


def with_linked_flag(rows: DataFrame, relations: DataFrame) -> DataFrame:
    """Add a `linked` flag indicating whether the row's txid appears in `relations`."""
    linked_txids = relations.select("txid").distinct().withColumn("linked", lit(True))
    return rows.join(linked_txids, "txid", "left").fillna({"linked": False})


def mempool(txs: DataFrame, relations: DataFrame, as_of: datetime) -> DataFrame:
    """Return the transactions still waiting for a block."""
    return unlinked(
        txs.filter(col("firstseen") > timestamp_lit(as_of - PENDING_HORIZON)), relations
    )


def forgotten(txs: DataFrame, relations: DataFrame, as_of: datetime) -> DataFrame:
    """Return the week's unlinked transactions older than `PENDING_HORIZON`, considered dropped by the network."""
    return unlinked(
        lastweek(txs, as_of).filter(
            col("firstseen") < timestamp_lit(as_of - PENDING_HORIZON)
        ),
        relations,
    )


def join_inclusions(history: History) -> DataFrame:
    """Return one row per link between a known transaction and a known block, with its `block` and wait time `conf_us`."""
    block_times = history.blocks.select(
        col("hash").alias("block"), col("firstseen").alias("block_seen")
    )
    return expand_duplicates(
        collapse_duplicates(history.relations)
        .join(block_times, "block")
        .join(history.txs, "txid")
        .select(
            *history.txs.columns,
            "block",
            elapsed_us("firstseen", "block_seen").alias("conf_us"),
            "copies"
        )
    )


def included(history: History, as_of: datetime) -> DataFrame:
    """Apply `join_inclusions` to the week's transactions and add their `status`."""
    weekly_history = history._replace(txs=lastweek(history.txs, as_of))
    return join_inclusions(weekly_history).withColumn(
        "status", wait_status(col("conf_us"))
    )


def count_links(history: History) -> DataFrame:
    """Count links per txid and `block_seen` into `copies`; `known` is false where the block is missing.

    Aggregating before any join on txid collapses a heavily redelivered transaction to one row, which avoids skew.
    """
    return collapse_duplicates(_join_block_times(history))


def compute_weekly_outcomes(history: History, as_of: datetime) -> DataFrame:
    """Compute the outcomes of the week's transactions. All weekly reports aggregate this single join.

    Each row represents `num` identical links, or one unlinked transaction. `links` equals `num` if the
    block is known and 0 otherwise.
    """
    return compute_outcomes_as_of(joined_week(history, as_of), as_of)


def joined_week(history: History, as_of: datetime) -> DataFrame:
    """Left join the week's transactions to their link counts, for `compute_outcomes_as_of` at `as_of` or later."""
    joined = lastweek(history.txs, as_of).join(count_links(history), "txid", "left")
    return joined.select(
        "kind", "extra", "fee", "firstseen", "block_seen", "known", "copies"
    )


def compute_outcomes_as_of(joined: DataFrame, as_of: datetime) -> DataFrame:
    """Compute the weekly outcomes at `as_of` from the output of `joined_week`, without another join."""
    wait_us = elapsed_us("firstseen", "block_seen")
    row_weight = coalesce("copies", lit(1))
    return lastweek(joined, as_of).select(
        "kind",
        "extra",
        "fee",
        wait_us.alias("wait_us"),
        when(col("copies").isNull(), age_status(as_of))
        .otherwise(wait_status(wait_us))
        .alias("status"),
        row_weight.alias("num"),
        when(col("known"), row_weight).otherwise(0).alias("links"),
    )


def compute_first_block_waits(history: History) -> DataFrame:
    """Return one row per transaction with a `linked` flag and the `block_seen` and `wait_us` of its earliest block."""
    first_block_times = (
        _join_block_times(history)
        .groupBy("txid")
        .agg(F.min("block_seen").alias("block_seen"), lit(True).alias("linked"))
    )
    return history.txs.join(first_block_times, "txid", "left").withColumns(
        {
            "linked": col("linked").isNotNull(),
            "wait_us": elapsed_us("firstseen", "block_seen"),
        }
    )


def compute_confirmed_waits(history: History) -> DataFrame:
    """Filter the output of `compute_first_block_waits` to transactions seen before their earliest block."""
    return compute_first_block_waits(history).filter(is_confirmed(col("wait_us")))


def find_negative_waits(history: History, as_of: datetime) -> DataFrame:
    """Find the week's transactions first seen after a linked block, and report the effect of purging their links."""
    wait_us = elapsed_us("firstseen", "block_seen")
    return (
        lastweek(history.txs, as_of)
        .join(count_links(history), "txid")
        .groupBy("txid", "kind", "firstseen")
        .agg(
            F.sum(when(wait_us < 0, col("copies"))).alias("negative_links"),
            F.min(wait_us).alias("worst_wait_us"),
            F.sum("copies").alias("links_to_delete"),
        )
        .filter("worst_wait_us < 0")
        .withColumn("status_after", age_status(as_of))
        .drop("firstseen")
    )


def _join_block_times(history: History) -> DataFrame:
    """Replace each link's block hash with the block's timestamp, which takes a quarter of the bytes to shuffle."""
    links = history.relations.filter("txid IS NOT NULL").join(
        history.blocks, col("block") == col("hash"), "left"
    )
    return links.selectExpr(
        "txid", "hash IS NOT NULL AS known", "firstseen AS block_seen"
    )
