"""Approximate aggregates over the full history, using sketches whose size does not grow with traffic."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    bool_or,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    log,
    map_from_arrays,
    percentile_approx,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from blocklag.functions.amounts import fee_rate, has_fee_rate
from blocklag.functions.clock import utc_date
from blocklag.operators import lifecycle
from blocklag.operators.ordered import explode_trailing_windows
from blocklag.rules import REPORT_WINDOW
from blocklag.sources.store import History

# The relative rank error of a wait percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2_000
# 2**14 HyperLogLog registers give a standard error of 0.8%.
_HLL_PRECISION = 14
# Each fee rate bin is 2% wider than the previous one, so its midpoint is within 1% of every value in it.
_RATE_BIN_GROWTH = 1.02
_SCRIPT_BUCKETS = 2**14


def wait_percentiles(
    history: History, percents: Sequence[int] = (10, 25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate the given wait percentiles per kind, along with the exact count of confirmed links."""
    estimates = percentile_approx(
        "conf_us", [percent / 100 for percent in percents], _PERCENTILE_ACCURACY
    )
    estimates_by_percent = map_from_arrays(lit(list(percents)), "estimates")
    return (
        lifecycle.join_inclusions(history)
        .filter(lifecycle.is_confirmed(col("conf_us")))
        .groupBy("kind")
        .agg(count("*").alias("links"), estimates.alias("estimates"))
        .select(
            "kind", "links", explode(estimates_by_percent).alias("percent", "wait_us")
        )
        .select("kind", "percent", "links", "wait_us")
    )


def build_daily_rate_summaries(txs: DataFrame) -> DataFrame:
    """Build a fee rate histogram with logarithmic `bins` per kind and day. Zero-fee transactions go in the null bin."""
    rate_bin = floor(log(fee_rate()) / math.log(_RATE_BIN_GROWTH)).cast("int")
    return (
        txs.filter(has_fee_rate() & col("firstseen").isNotNull())
        .groupBy("kind", utc_date("firstseen").alias("seen_on"), rate_bin.alias("bin"))
        .agg(count("*").alias("num"))
        .groupBy("kind", "seen_on")
        .agg(sort_array(collect_list(struct("bin", "num"))).alias("bins"))
    )


def estimate_weekly_rate_quantiles(
    summaries: DataFrame, percents: Sequence[int] = (10, 50, 90)
) -> DataFrame:
    """Estimate the given fee rate percentiles over the trailing week per kind and day, accurate to within 1%."""
    week_window = Window.partitionBy("kind", "seen_on")
    bin_midpoint = zeroifnull(F.pow(lit(_RATE_BIN_GROWTH), col("bin") + 0.5))
    return (
        explode_trailing_windows(summaries, "seen_on", REPORT_WINDOW.days)
        .select("kind", "seen_on", "own", inline("bins"))
        .withColumns(
            {
                "has_traffic": bool_or("own").over(week_window),
                "transactions": F.sum("num").over(week_window),
                "so_far": F.sum("num").over(
                    week_window.orderBy(asc_nulls_first("bin"))
                ),
            }
        )
        .withColumn("percent", explode(lit(list(percents))))
        .filter("has_traffic AND 100 * so_far >= percent * transactions")
        .groupBy("kind", "seen_on", "percent", "transactions")
        .agg(F.min(bin_midpoint).alias("rate"))
    )


def build_daily_traffic_summaries(tx_observations: DataFrame) -> DataFrame:
    """Build daily HyperLogLog sketches of the sighted transactions and output scripts."""

    def hash_if_not_null(value: Column) -> Column:
        # HLL sketches ignore empty values, so hash them first to have them counted.
        return when(value.isNotNull(), xxhash64(value))

    sightings = tx_observations.select(
        utc_date("seen_at").alias("seen_on"),
        hash_if_not_null(col("raw")).alias("tx"),
        "outputs.pk_script",
    )
    return (
        sightings.select("seen_on", "tx", explode_outer("pk_script").alias("script"))
        .groupBy("seen_on")
        .agg(
            hll_sketch_agg("tx", _HLL_PRECISION).alias("transactions"),
            hll_sketch_agg(hash_if_not_null(col("script")), _HLL_PRECISION).alias(
                "scripts"
            ),
        )
    )


def estimate_distinct_traffic(summaries: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct counts of transactions and scripts."""
    cumulative_window = Window.orderBy("seen_on")
    sketch_cols = ("transactions", "scripts")
    return summaries.select(
        "seen_on",
        *(hll_sketch_estimate(name).alias(name) for name in sketch_cols),
        *(
            hll_sketch_estimate(hll_union_agg(name).over(cumulative_window)).alias(
                f"{name}_to_date"
            )
            for name in sketch_cols
        ),
    )


def find_frequent_scripts(tx_observations: DataFrame, one_in_n: int = 200) -> DataFrame:
    """Find scripts that make up at least 1 / `one_in_n` of all sighted outputs, with their counts and the `total`.

    Counting every script would shuffle them all, so a first scan counts only hash buckets. A frequent script implies
    a frequent bucket, and there are at most `one_in_n` of those, so a second scan counts only the scripts in them.
    """
    scripts = (
        tx_observations.select(explode("outputs.pk_script").alias("script"))
        .dropna()
        .withColumn("bucket", pmod(xxhash64("script"), lit(_SCRIPT_BUCKETS)))
    )
    is_frequent = col("count") * one_in_n >= col("total")
    bucket_counts = (
        scripts.groupBy("bucket")
        .count()
        .withColumn("total", expr("sum(count) OVER ()"))
    )
    return (
        scripts.join(
            broadcast(bucket_counts.filter(is_frequent).drop("count")), "bucket"
        )
        .groupBy("script", "total")
        .count()
        .filter(is_frequent)
        .selectExpr("script", "count AS occurrences", "total")
    )
