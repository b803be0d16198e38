"""Time series of network state, reconstructed from transaction and block arrival times."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    expr,
    greatest,
    inline,
    least,
    lit,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
    zeroifnull,
)

from blocklag.functions.amounts import known_fee
from blocklag.functions.arithmetic import (
    ceil_div,
    floor_div,
    mean_from_sum_count,
    sum_where,
    widen_integer,
)
from blocklag.functions.clock import (
    DAY_US,
    HOUR_US,
    timestamp_lit,
    to_micros,
    midnight,
    period_index,
    micros_to_seconds,
    utc_date,
)
from blocklag.operators import lifecycle
from blocklag.operators.keyed import salt, union_by_name
from blocklag.operators.ordered import (
    explode_trailing_windows,
    sum_spans_per_step,
    with_preceding_aggregates,
)
from blocklag.operators.weekly import status_count_aggregates
from blocklag.rules import PENDING_HORIZON, REPORT_WINDOW
from blocklag.runtime import materialize
from blocklag.sources.store import History


def compute_daily_status_counts(
    history: History, first_day: date, last_day: date
) -> DataFrame:
    """Compute point-in-time status counts per kind at each midnight `as_of`, using only data seen by then.

    A single join derives the date range of each status, avoiding one join per day.
    """
    first_midnight = midnight(first_day)
    last_midnight = midnight(last_day)
    txs = lifecycle.lastweek(history.txs, first_midnight).filter(
        col("firstseen") <= timestamp_lit(last_midnight)
    )
    links = txs.join(lifecycle.count_links(history), "txid", "left").withColumn(
        "is_earliest",
        expr(
            "row_number() OVER (PARTITION BY txid ORDER BY block_seen NULLS LAST) = 1"
        ),
    )

    seen_us = unix_micros("firstseen")
    horizon_us = seen_us + to_micros(PENDING_HORIZON)
    window_start = greatest(
        ceil_div(seen_us, DAY_US), lit(to_micros(first_midnight) // DAY_US)
    )
    window_stop = least(
        ceil_div(seen_us + to_micros(REPORT_WINDOW), DAY_US),
        lit(to_micros(last_midnight) // DAY_US + 1),
    )
    block_known_day = ceil_div(unix_micros("block_seen"), DAY_US)
    tx_count = when(col("is_earliest"), lit(1).cast("long"))

    def build_status_span(
        status: Column, num: Column, start: Column, stop: Column
    ) -> Column:
        start = greatest(start, window_start)
        stop = least(stop, window_stop)
        return struct(
            status.alias("status"),
            num.alias("num"),
            start.alias("start"),
            stop.alias("stop"),
        )

    status_spans = array(
        build_status_span(
            lit("mempool"),
            tx_count,
            window_start,
            least(ceil_div(horizon_us, DAY_US), block_known_day),
        ),
        build_status_span(
            lit("forgotten"),
            tx_count,
            floor_div(horizon_us, DAY_US) + 1,
            block_known_day,
        ),
        build_status_span(
            lifecycle.wait_status(unix_micros("block_seen") - seen_us),
            col("copies"),
            block_known_day,
            window_stop,
        ),
    )
    spans = links.select("kind", inline(status_spans)).dropna(subset=["status", "num"])
    return (
        sum_spans_per_step(spans, ["kind", "status"], ["num"])
        .groupBy(timestamp_micros(col("step") * DAY_US).alias("as_of"), "kind")
        .agg(*reversed(status_count_aggregates()))
    )


def compute_rolling_summary(history: History) -> DataFrame:
    """Compute daily and trailing-week link counts and mean waits, plus the week's mean fee, per kind and day with links."""
    wait_us = unix_micros("block_seen") - unix_micros("firstseen")
    copies = col("copies")
    daily = (
        history.txs.filter("firstseen IS NOT NULL")
        .join(lifecycle.count_links(history).filter("known"), "txid")
        .groupBy("kind", utc_date("firstseen").alias("seen_on"))
        .agg(
            F.sum(copies).alias("links"),
            F.sum(widen_integer(wait_us) * copies).alias("wait_sum"),
            sum_where(copies, wait_us.isNotNull()).alias("with_wait"),
            F.sum(widen_integer(known_fee()) * copies).alias("fee_sum"),
            sum_where(copies, known_fee().isNotNull()).alias("with_fee"),
        )
    )
    is_current_day = col("own")
    return (
        explode_trailing_windows(daily, "seen_on", REPORT_WINDOW.days)
        .groupBy("kind", "seen_on")
        .agg(
            sum_where("links", is_current_day).alias("day_links"),
            micros_to_seconds(
                mean_from_sum_count(
                    sum_where("wait_sum", is_current_day),
                    sum_where("with_wait", is_current_day),
                )
            ).alias("conf_time"),
            F.sum("links").alias("week_links"),
            micros_to_seconds(
                mean_from_sum_count(F.sum("wait_sum"), F.sum("with_wait"))
            ).alias("week_conf_time"),
            mean_from_sum_count(F.sum("fee_sum"), F.sum("with_fee")).alias("week_fee"),
        )
        .filter("day_links > 0")
        .withColumnRenamed("day_links", "links")
    )


def compute_fee_lookup_coverage(txs: DataFrame) -> DataFrame:
    """Count successful, timed-out and skipped fee lookups per hour with traffic, with hourly and trailing-day hit rates."""
    fee_found = col("extra")
    is_current_hour = col("own")
    outcome_conditions = {
        "found": fee_found,
        "timed_out": ~fee_found,
        "in_block": fee_found.isNull(),
    }
    hourly = (
        txs.filter("firstseen IS NOT NULL")
        .groupBy(period_index("firstseen", HOUR_US).alias("hour"))
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in outcome_conditions.items()
            )
        )
    )
    lookup_count = col("found") + col("timed_out")
    return (
        explode_trailing_windows(hourly, "hour", DAY_US // HOUR_US)
        .groupBy(timestamp_micros(col("hour") * HOUR_US).alias("hour_start"))
        .agg(
            *(
                sum_where(name, is_current_hour).alias(name)
                for name in outcome_conditions
            ),
            try_divide(
                sum_where("found", is_current_hour),
                sum_where(lookup_count, is_current_hour),
            ).alias("hit_rate"),
            try_divide(F.sum("found"), F.sum(lookup_count)).alias("day_hit_rate"),
        )
        .filter("found + timed_out + in_block > 0")
    )


def compute_hourly_backlog(history: History, until: datetime) -> DataFrame:
    """Compute the count, total bytes and total fees of pending transactions per kind, on each hour up to `until`."""
    spans = compute_pending_intervals(history).select(
        "kind",
        ceil_div(col("start_us"), HOUR_US).alias("start"),
        least(
            ceil_div(col("stop_us"), HOUR_US), lit(to_micros(until) // HOUR_US + 1)
        ).alias("stop"),
        lit(1).alias("pending"),
        zeroifnull("size").alias("bytes"),
        zeroifnull(known_fee()).alias("fees"),
    )
    return sum_spans_per_step(spans, ["kind"], ["pending", "bytes", "fees"]).select(
        timestamp_micros(col("step") * HOUR_US).alias("at_hour"),
        "kind",
        "pending",
        "bytes",
        "fees",
    )


def backlog_at_arrival(history: History) -> DataFrame:
    """Return each transaction's wait with the count and total bytes of earlier ones still pending at its arrival.

    The backlog is a running total of positive deltas for arrivals and negative deltas for departures. Each
    transaction is added one microsecond after it arrives, so simultaneous arrivals do not count each other.
    """
    spans = materialize(
        compute_pending_intervals(history).select(
            "txid", "start_us", "stop_us", "size", "wait_us"
        ),
        "spans",
    )
    start, stop = col("start_us"), col("stop_us")
    arrivals = spans.select("txid", "wait_us", start.alias("at"), salt())

    def build_delta(event_us: Column, sign: int) -> Column:
        return struct(
            event_us.alias("at"),
            lit(sign).alias("txs"),
            (sign * col("size").cast("long")).alias("bytes"),
        )

    deltas = spans.filter(start < stop).select(
        inline(array(build_delta(start + 1, 1), build_delta(stop, -1)))
    )
    measures = {"txs": F.sum, "bytes": F.sum}
    net_deltas = (
        union_by_name(deltas, arrivals)
        .groupBy("at", "salt")
        .agg(*(F.sum(name).alias(name) for name in measures))
    )
    return arrivals.join(
        with_preceding_aggregates(net_deltas, [], "at", measures, then_by=["salt"]),
        ["at", "salt"],
    ).select(
        "txid",
        zeroifnull("txs_before").alias("ahead"),
        zeroifnull("bytes_before").alias("ahead_bytes"),
        "wait_us",
    )


def compute_pending_intervals(history: History) -> DataFrame:
    """Compute each timestamped transaction's pending interval [`start_us`, `stop_us`), up to its block or the horizon."""
    start_us = unix_micros("firstseen")
    stop_us = least(unix_micros("block_seen"), start_us + to_micros(PENDING_HORIZON))
    timestamped_history = history._replace(
        txs=history.txs.filter("firstseen IS NOT NULL")
    )
    return lifecycle.compute_first_block_waits(timestamped_history).withColumns(
        {"start_us": start_us, "stop_us": stop_us}
    )
