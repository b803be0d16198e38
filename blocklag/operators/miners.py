"""Counts of the transactions each block included and left pending, by kind and fee rate."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    concat,
    inline,
    lit,
    sequence,
    struct,
    transform,
    unix_micros,
)

from blocklag.functions.amounts import integer_fee_rate
from blocklag.functions.arithmetic import sum_where
from blocklag.operators.keyed import null_safe_join, union_by_name
from blocklag.operators.ordered import with_preceding_aggregates
from blocklag.operators.pricing import filter_txs_with_fee_rate
from blocklag.operators.timelines import compute_pending_intervals
from blocklag.runtime import materialize
from blocklag.sources.store import History

_RANGE_KEYS = ["bit", "prefix"]
_ALL_RATES = -1
_RATE_BITS = 63


def count_skipped_txs(history: History) -> DataFrame:
    """Count included (`taken`), pending (`waiting`) and skipped (`passed_over`) transactions per block and kind.

    A pending transaction counts as skipped if its integer fee rate exceeds the block's `median_rate`. Only considers
    transactions with a timestamp and a fee rate, and timestamped blocks that included at least one of them.
    """
    history = filter_txs_with_fee_rate(
        history._replace(txs=history.txs.filter("firstseen IS NOT NULL"))
    )
    block_txs = history.relations.distinct().join(
        history.txs.withColumn("rate", integer_fee_rate()), "txid"
    )
    included = materialize(
        block_txs.groupBy(col("block").alias("hash"), "kind", "rate").count(), "taken"
    )
    blocks = materialize(
        _compute_median_rates(included).join(
            history.blocks.filter("firstseen IS NOT NULL"), "hash"
        ),
        "medians",
    )
    is_all_rates = col("bit") == _ALL_RATES
    return (
        union_by_name(included, _count_pending_by_rate_range(history, blocks))
        .groupBy("hash", "kind")
        .agg(
            sum_where("count").alias("taken"),
            sum_where("pending", is_all_rates).alias("waiting"),
            sum_where("pending", ~is_all_rates).alias("passed_over"),
        )
        .filter("taken + waiting > 0")
        .join(blocks, "hash")
        .select("hash", "kind", "median_rate", "taken", "waiting", "passed_over")
    )


def _compute_median_rates(rate_counts: DataFrame) -> DataFrame:
    block_window = Window.partitionBy("hash")
    reached_half = 2 * F.sum("count").over(block_window.orderBy("rate")) >= F.sum(
        "count"
    ).over(block_window)
    upper_half = rate_counts.withColumn("reached_half", reached_half).filter(
        "reached_half"
    )
    return upper_half.groupBy("hash").agg(F.min("rate").alias("median_rate"))


def _count_pending_by_rate_range(history: History, blocks: DataFrame) -> DataFrame:
    """Count `pending` transactions per block and kind, overall and in each rate range above the block's median.

    Joining a transaction to every block it was pending for would duplicate it hundreds of times. Instead, use the fact
    that a rate exceeds a median if, at exactly one `bit`, it has a 1 where the median has a 0 and the higher bits
    (`prefix`) match. Each transaction is counted in one range per set bit, each range keeps a running total, and each
    block looks up only a few totals.
    """
    start, stop = col("start_us"), col("stop_us")
    deltas = array(
        *(
            struct(ts.alias("at"), lit(delta).alias("change"))
            for ts, delta in ((start, 1), (stop - 1, -1))
        )
    )
    events = (
        compute_pending_intervals(history)
        .filter(start < stop)
        .select("kind", integer_fee_rate().alias("rate"), inline(deltas))
        .select("kind", "at", "change", inline(_rate_prefix_ranges(col("rate"), 1)))
    )
    events = materialize(events, "changes")
    queries = blocks.select(
        "hash",
        unix_micros("firstseen").alias("at"),
        inline(_rate_prefix_ranges(col("median_rate"), 0)),
    )
    queries = queries.join(events.select("kind", *_RANGE_KEYS).distinct(), _RANGE_KEYS)

    group_cols = ["kind", *_RANGE_KEYS]
    timeline = (
        union_by_name(events, queries)
        .groupBy(*group_cols, "at")
        .agg(F.sum("change").alias("change"))
    )
    totals = with_preceding_aggregates(
        timeline, group_cols, "at", {"change": F.sum}
    ).withColumnRenamed("change_before", "pending")
    return null_safe_join(queries, totals, [*group_cols, "at"])


def _rate_prefix_ranges(rate: Column, bit_value: int) -> Column:
    """Return the range covering all rates, plus one range for each bit of `rate` that equals `bit_value`."""

    def shifted_rate(bit: Column) -> Column:
        return call_function("shiftright", rate, bit)

    bits = F.filter(
        sequence(lit(0), lit(_RATE_BITS - 1)),
        lambda bit: shifted_rate(bit) % 2 == bit_value,
    )
    all_rates = struct(
        lit(_ALL_RATES).alias("bit"), lit(0).cast("long").alias("prefix")
    )
    ranges = transform(
        bits,
        lambda bit: struct(bit.alias("bit"), shifted_rate(bit + 1).alias("prefix")),
    )
    return concat(array(all_rates), ranges)
