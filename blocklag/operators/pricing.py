"""How fee rates relate to confirmation times. Only considers transactions with a known fee and a positive size."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    count_if,
    covar_pop,
    inline,
    lit,
    log,
    log1p,
    min_by,
    struct,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from blocklag.functions.amounts import (
    fee_rate,
    has_fee_rate,
    power_of_two_floor,
    integer_fee_rate,
)
from blocklag.functions.arithmetic import exact_mean, trunc_div, sum_where
from blocklag.functions.clock import MINUTE_US, timestamp_lit, micros_to_seconds
from blocklag.operators import lifecycle
from blocklag.operators.keyed import null_safe_join, salt
from blocklag.operators.ordered import (
    log_position,
    percentile_rank,
    compute_values_at_ranks,
    with_preceding_aggregates,
)
from blocklag.operators.waits import confirmed_wait_us
from blocklag.rules import PENDING_HORIZON
from blocklag.runtime import materialize
from blocklag.sources.store import History


def filter_txs_with_fee_rate(history: History) -> History:
    """Return `history` with only the transactions that have a fee rate."""
    return history._replace(txs=history.txs.filter(has_fee_rate()))


def summarize_waits_by_fee_rate(history: History) -> DataFrame:
    """Compute counts, mean wait and exact median wait per kind and power-of-two fee rate bucket."""
    group_cols = ["kind", "rate_floor"]
    bucketed = lifecycle.compute_first_block_waits(
        filter_txs_with_fee_rate(history)
    ).select(
        "kind",
        power_of_two_floor(integer_fee_rate()).alias("rate_floor"),
        confirmed_wait_us().alias("wait_us"),
        "linked",
    )
    counts = bucketed.groupBy(*group_cols, "wait_us").agg(
        count("*").alias("num"), count_if(~col("linked")).alias("unlinked")
    )
    counts = materialize(counts, "wait-counts")

    is_confirmed = col("wait_us").isNotNull()
    bucket_stats = counts.groupBy(*group_cols).agg(
        F.sum("num").alias("transactions"),
        F.sum("unlinked").alias("unlinked"),
        sum_where("num", is_confirmed).alias("confirmed"),
        micros_to_seconds(exact_mean(col("wait_us"), col("num"))).alias("avg_wait"),
    )
    median_ranks = {
        "lower": percentile_rank(50),
        "upper": lambda n: trunc_div(n, 2) + 1,
    }
    medians = compute_values_at_ranks(
        counts.filter(is_confirmed), group_cols, "wait_us", median_ranks
    ).select(
        *group_cols,
        micros_to_seconds((col("lower") + col("upper")) / 2).alias("median_wait"),
    )
    return null_safe_join(bucket_stats, medians, group_cols, "left")


def compute_target_fee_rates(
    history: History,
    as_of: datetime,
    target_minutes: Sequence[int] = (30, 60, 360, 1440),
    percent: int = 80,
) -> DataFrame:
    """Find the lowest integer fee rate at or above which `percent` of transactions confirmed in time, per kind and target.

    Transactions too recent at `as_of` to have missed the longest target are excluded.
    """
    is_old_enough = col("firstseen") < timestamp_lit(
        as_of - timedelta(minutes=max(target_minutes))
    )
    count_exprs = {
        "transactions": count("*"),
        **{
            f"met_{minutes}": count_if(col("wait_us") <= minutes * MINUTE_US)
            for minutes in target_minutes
        },
    }
    rate_counts = (
        lifecycle.compute_first_block_waits(
            filter_txs_with_fee_rate(
                history._replace(txs=history.txs.filter(is_old_enough))
            )
        )
        .groupBy("kind", (-integer_fee_rate()).alias("minus_rate"))
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
    )
    cumulative = with_preceding_aggregates(
        rate_counts, ["kind"], "minus_rate", dict.fromkeys(count_exprs, F.sum)
    ).withColumns(
        {name: col(name) + zeroifnull(f"{name}_before") for name in count_exprs}
    )

    targets = array(
        *(
            struct(
                lit(minutes).alias("target_minutes"), col(f"met_{minutes}").alias("met")
            )
            for minutes in target_minutes
        )
    )
    qualifying_rate = when(
        100 * col("met") >= percent * col("transactions"), -col("minus_rate")
    )
    return (
        cumulative.select("kind", "minus_rate", "transactions", inline(targets))
        .groupBy("kind", "target_minutes")
        .agg(
            F.min(qualifying_rate).alias("min_rate"),
            min_by("transactions", qualifying_rate).alias("transactions"),
            min_by("met", qualifying_rate).alias("met"),
        )
    )


def well_paid_forgotten(
    txs: DataFrame, relations: DataFrame, as_of: datetime
) -> DataFrame:
    """Find forgotten transactions that paid at least the median rate of the week's linked transactions of their kind.

    `outbid` counts the linked transactions of that kind that paid a lower rate.
    """
    week_txs = lifecycle.lastweek(txs, as_of).filter(
        has_fee_rate() & col("kind").isNotNull()
    )
    eligible_txs = lifecycle.with_linked_flag(week_txs, relations).filter(
        col("linked") | (col("firstseen") < timestamp_lit(as_of - PENDING_HORIZON))
    )
    unlinked_only_cols = {
        "txid": col("txid"),
        "firstseen": col("firstseen"),
        "salt": salt(),
    }
    detail_cols = (
        when(~col("linked"), value).alias(name)
        for name, value in unlinked_only_cols.items()
    )
    eligible_txs = materialize(
        eligible_txs.select("kind", fee_rate().alias("rate"), "linked", *detail_cols),
        "offers",
    )

    rate_counts = (
        eligible_txs.filter("linked")
        .groupBy("kind", "rate")
        .agg(count("*").alias("num"))
    )
    medians = compute_values_at_ranks(
        rate_counts, ["kind"], "rate", {"median_rate": percentile_rank(50)}
    )
    # Unlinked transactions sort before linked ones at the same rate, so their running count covers only lower rates.
    salted_counts = eligible_txs.groupBy("kind", "rate", "linked", "salt").agg(
        count_if("linked").alias("num")
    )
    cumulative = with_preceding_aggregates(
        salted_counts,
        ["kind"],
        "rate",
        {"num": F.sum},
        log_position(col("rate")),
        ["linked", "salt"],
    )
    return (
        eligible_txs.filter("NOT linked")
        .join(broadcast(medians), "kind")
        .filter("rate >= median_rate")
        .join(cumulative, ["kind", "rate", "salt"])
        .select(
            "txid",
            "kind",
            "firstseen",
            "rate",
            "median_rate",
            zeroifnull("num_before").alias("outbid"),
        )
    )


def fit_wait_elasticity(history: History) -> DataFrame:
    """Fit a least-squares regression of ln(wait in seconds) on ln(1 + fee rate) per kind, and report its R-squared.

    The fit is null if there are fewer than three points or either variable is constant.
    """
    points = lifecycle.compute_confirmed_waits(
        filter_txs_with_fee_rate(history)
    ).select(
        "kind",
        log1p(fee_rate()).alias("x"),
        log(micros_to_seconds(col("wait_us"))).alias("y"),
    )
    can_fit = (count("*") >= 3) & (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    covariance = covar_pop("x", "y")
    slope = when(can_fit, try_divide(covariance, var_pop("x")))
    return points.groupBy("kind").agg(
        count("*").alias("transactions"),
        slope.alias("slope"),
        (avg("y") - slope * avg("x")).alias("intercept"),
        try_divide(slope * covariance, var_pop("y")).alias("r2"),
    )
