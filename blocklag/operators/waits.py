"""Wait time analysis beyond the weekly mean: percentiles, outliers, survival curves and breakdowns."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    least,
    product,
    row_number,
    when,
    zeroifnull,
)

from blocklag.functions.amounts import known_fee
from blocklag.functions.arithmetic import (
    ceil_div,
    exact_mean,
    mean_from_sum_count,
    widen_integer,
)
from blocklag.functions.clock import (
    MINUTE_US,
    elapsed_us,
    timestamp_lit,
    micros_to_seconds,
    utc_date,
)
from blocklag.functions.display import size_band
from blocklag.functions.scripts import class_combination
from blocklag.operators import lifecycle
from blocklag.operators.keyed import salt, union_by_name
from blocklag.operators.ordered import (
    percentile_rank,
    compute_values_at_ranks,
    with_preceding_aggregates,
)
from blocklag.runtime import materialize
from blocklag.sources.store import History

_LOW_PRIORITY, _HIGH_PRIORITY = 1e6, 1e8


def confirmed_wait_us() -> Column:
    """Return `wait_us` if it qualifies as a confirmed wait, otherwise null."""
    return when(lifecycle.is_confirmed(col("wait_us")), col("wait_us"))


def compute_wait_percentiles(
    outcomes: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute confirmed link counts and exact wait percentiles per kind from `lifecycle.compute_weekly_outcomes`."""
    counts = (
        outcomes.filter("status = 'confirmed'")
        .groupBy("kind", "wait_us")
        .agg(F.sum("num").alias("num"))
    )
    ranks = {
        f"p{percentile}_us": percentile_rank(percentile) for percentile in percentiles
    }
    return compute_values_at_ranks(
        counts, ["kind"], "wait_us", ranks
    ).withColumnRenamed("n", "links")


def find_longest_waits(history: History, top_n: int = 10) -> DataFrame:
    """Return the `top_n` longest waits per kind and day. Each task keeps only its local top N before the shuffle."""
    rank_window = Window.partitionBy("kind", "seen_on").orderBy(desc("wait_us"), "txid")
    return (
        lifecycle.compute_confirmed_waits(history)
        .withColumn("seen_on", utc_date("firstseen"))
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= top_n)
        .select(
            "kind", "seen_on", "position", "txid", "wait_us", "size", "extra", "fee"
        )
    )


def count_blocks_waited(history: History) -> DataFrame:
    """Compute `blocks_waited` per confirmed transaction: blocks seen after its arrival, up to and including its own.

    Subtracting the cumulative block count at arrival from the count at confirmation avoids a range join
    between transactions and blocks.
    """
    waits = lifecycle.compute_confirmed_waits(history).selectExpr(
        "txid", "kind", "wait_us", "unix_micros(firstseen) AS start"
    )
    waits = materialize(waits, "waits").withColumn("salt", salt())
    block_times = history.blocks.filter("firstseen IS NOT NULL").selectExpr(
        "unix_micros(firstseen) AS at", "hash"
    )
    block_counts = (
        union_by_name(block_times, waits.selectExpr("start AS at", "salt"))
        .groupBy("at", "salt")
        .agg(count("hash").alias("blocks"))
    )
    running_counts = with_preceding_aggregates(
        block_counts, [], "at", {"blocks": F.sum}, then_by=["salt"]
    )
    cumulative_blocks = zeroifnull("blocks_before") + col("blocks")
    return (
        waits.join(
            running_counts.select(
                col("at").alias("start"), "salt", cumulative_blocks.alias("at_start")
            ),
            ["start", "salt"],
        )
        .withColumn("at", col("start") + col("wait_us"))
        .join(
            running_counts.filter("blocks > 0").select(
                "at", cumulative_blocks.alias("at_end")
            ),
            "at",
        )
        .selectExpr("txid", "kind", "wait_us", "at_end - at_start AS blocks_waited")
    )


def estimate_survival_curve(history: History, as_of: datetime) -> DataFrame:
    """Compute the Kaplan-Meier estimate, per kind, of the probability of still waiting after each minute.

    Transactions without a block by `as_of` are right-censored at that time. The window functions process
    one row per kind and minute, regardless of transaction volume.
    """
    observed_txs = history.txs.filter(
        col("extra").isNotNull() & (col("firstseen") < timestamp_lit(as_of))
    )
    duration_us = elapsed_us("firstseen", least("block_seen", timestamp_lit(as_of)))
    kind_window = Window.partitionBy("kind")
    conditional_survival = 1 - col("confirmed") / col("at_risk")
    return (
        lifecycle.compute_first_block_waits(history._replace(txs=observed_txs))
        .filter(col("wait_us").isNull() | lifecycle.is_confirmed(col("wait_us")))
        .groupBy("kind", ceil_div(duration_us, MINUTE_US).alias("wait_minutes"))
        .agg(
            count("*").alias("leaving"),
            count_if(col("block_seen") <= timestamp_lit(as_of)).alias("confirmed"),
        )
        .withColumn(
            "at_risk", F.sum("leaving").over(kind_window.orderBy(desc("wait_minutes")))
        )
        .filter("confirmed > 0")
        .withColumn(
            "still_waiting",
            product(conditional_survival).over(kind_window.orderBy("wait_minutes")),
        )
        .select("kind", "wait_minutes", "at_risk", "confirmed", "still_waiting")
    )


def summarize_by_size_and_priority(history: History) -> DataFrame:
    """Summarize waits and fees by size band and priority band, with subtotals labelled `all`.

    The nine band combinations are pre-aggregated so the cube does not expand every transaction into four rows.
    """
    priority = col("priority")
    priority_band = (
        when(priority < _LOW_PRIORITY, "low")
        .when(priority < _HIGH_PRIORITY, "mid")
        .otherwise("high")
    )
    aggregates = {
        "transactions": count("*"),
        "free": count_if(col("fee") == 0),
        "confirmed": count(confirmed_wait_us()),
        "wait_sum": F.sum(widen_integer(confirmed_wait_us())),
        "with_fee": count("fee"),
        "fee_sum": F.sum(widen_integer("fee")),
    }
    txs_with_fees = history.txs.filter(
        "extra AND size IS NOT NULL AND priority IS NOT NULL"
    )
    return (
        lifecycle.compute_first_block_waits(history._replace(txs=txs_with_fees))
        .groupBy(
            size_band(col("size")).alias("size_band"),
            priority_band.alias("priority_band"),
        )
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
        .cube("size_band", "priority_band")
        .agg(*(F.sum(name).alias(name) for name in aggregates))
        .select(
            "size_band",
            "priority_band",
            "transactions",
            "free",
            "confirmed",
            micros_to_seconds(
                mean_from_sum_count(col("wait_sum"), col("confirmed"))
            ).alias("avg_wait"),
            mean_from_sum_count(col("fee_sum"), col("with_fee")).alias("avg_fee"),
        )
        .fillna("all")
    )


def summarize_by_output_mix(history: History, tx_features: DataFrame) -> DataFrame:
    """Summarize waits, sizes and fees per combination of script classes."""
    return (
        lifecycle.compute_first_block_waits(history)
        .join(tx_features.select("txid", class_combination().alias("mix")), "txid")
        .groupBy("mix")
        .agg(
            count("*").alias("transactions"),
            count(confirmed_wait_us()).alias("confirmed"),
            micros_to_seconds(exact_mean(confirmed_wait_us())).alias("avg_wait"),
            exact_mean(col("size")).alias("avg_size"),
            exact_mean(known_fee()).alias("avg_fee"),
        )
    )
