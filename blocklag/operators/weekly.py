"""Weekly reports by transaction kind.

`compute_kind_totals` and `build_histogram` aggregate the output of `lifecycle.compute_weekly_outcomes`. The other
reports reshape their results, which have at most eight kinds (including null) and 51 buckets. All reports count
a transaction once per link.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    inline,
    lit,
    nullifzero,
    row_number,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from blocklag.functions.amounts import known_fee
from blocklag.functions.arithmetic import (
    exact_mean,
    trunc_div,
    sum_where,
    widen_integer,
)
from blocklag.functions.clock import micros_to_seconds
from blocklag.functions.display import (
    kind_label,
    kind_sort_key,
    format_percent,
    status_label,
)
from blocklag.rules import HISTOGRAM_BUCKETS, KIND_LABELS, STATUSES


def status_count_aggregates() -> list[Column]:
    """Return one aggregate expression per `status` that sums `num`, aliased to the status name."""
    return [
        sum_where("num", col("status") == status).alias(status) for status in STATUSES
    ]


def compute_kind_totals(outcomes: DataFrame) -> DataFrame:
    """Compute the link count, mean wait and fee, maximum wait and status counts per kind with a link or status."""
    links = col("links")
    return (
        outcomes.filter("links > 0 OR status IS NOT NULL")
        .groupBy("kind")
        .agg(
            F.sum(links).alias("links"),
            micros_to_seconds(exact_mean(col("wait_us"), links)).alias("conf_time"),
            F.max("wait_us").alias("max_us"),
            sum_where(links, col("extra")).alias("fee_links"),
            exact_mean(known_fee(), links).alias("fee"),
            *status_count_aggregates(),
        )
    )


def avg_conf_time(totals: DataFrame) -> DataFrame:
    """Return the mean wait in seconds over each kind's links. `confirmed` counts all links, regardless of wait."""
    return totals.filter("links > 0").selectExpr(
        "kind", "conf_time AS avg", "links AS confirmed"
    )


def compute_avg_fee(totals: DataFrame) -> DataFrame:
    """Return the mean fee per kind over the links of transactions with a successful fee lookup."""
    return totals.filter("fee_links > 0").selectExpr("kind", "fee AS avg")


def build_summary(totals: DataFrame) -> DataFrame:
    """Combine mean wait and mean fee per kind. Null kinds never match, so they get a separate row per metric."""
    metrics = ("conf_time", "fee")
    split_rows = array(
        _masked_struct("conf_time", metrics),
        when(col("fee_links") > 0, _masked_struct("fee", metrics)),
    )
    rows = when(col("kind").isNotNull(), array(struct(*metrics))).otherwise(
        array_compact(split_rows)
    )
    return totals.filter("links > 0").select("kind", inline(rows))


def conf_rates(totals: DataFrame, merge_kinds: bool = False) -> DataFrame:
    """Return the four status counts per kind, replacing 0 with null.

    The published layout merges a kind's counts into its confirmed row. Kinds with no confirmed row, and the
    null kind, get a separate row per status. Set `merge_kinds` to return a single row for every kind.
    """
    counts = totals.select(
        "kind", *(nullifzero(status).alias(status) for status in STATUSES)
    )
    if merge_kinds:
        return counts
    should_merge = col("kind").isNotNull() & col("confirmed").isNotNull()
    split_rows = array(
        *(
            when(col(status).isNotNull(), _masked_struct(status, STATUSES))
            for status in STATUSES
        )
    )
    rows = when(should_merge, array(struct(*STATUSES))).otherwise(
        array_compact(split_rows)
    )
    return counts.select("kind", inline(rows))


def build_status_table(counts: DataFrame) -> DataFrame:
    """Unpivot each kind's status counts into one row per status with its percentage, plus a total row."""
    buckets = array(
        *(
            struct(lit(name).alias("bucket"), col(name).alias("num"))
            for name in (*STATUSES, "total")
        )
    )
    num, total = col("num"), col("total")
    return (
        counts.withColumn("total", sum(map(zeroifnull, STATUSES)))
        .select("kind", "total", inline(buckets))
        .filter(num > 0)
        .select(
            "kind",
            "bucket",
            status_label(col("bucket")).alias("label"),
            num,
            (100 * num / total).alias("pct"),
            format_percent(num, total).alias("pct_text"),
        )
    )


def build_histogram(
    outcomes: DataFrame, totals: DataFrame, num_buckets: int = HISTOGRAM_BUCKETS
) -> DataFrame:
    """Return the non-empty histogram buckets of confirmed waits per kind.

    The buckets cover the range up to the kind's maximum wait. The maximum itself falls in bucket `num_buckets + 1`.
    """
    max_waits = broadcast(totals.select("kind", "max_us"))
    bucket = (
        trunc_div(widen_integer("wait_us") * num_buckets, col("max_us")) + 1
    ).cast("int")
    return (
        outcomes.filter("status = 'confirmed'")
        .join(max_waits, "kind")
        .groupBy("kind", bucket.alias("col"))
        .agg(F.sum("num").alias("count"))
    )


def sort_histogram_rows(buckets: DataFrame) -> DataFrame:
    """Sort and number histogram rows by the declared order of kinds, then by bucket."""
    sort_window = Window.orderBy(kind_sort_key("kind"), "col")
    return buckets.withColumn("position", row_number().over(sort_window))


def get_recorded_kinds(txs: DataFrame) -> DataFrame:
    """Return the distinct kinds across all transactions, regardless of age."""
    return txs.select("kind").distinct()


def create_kinds_df(spark: SparkSession, kinds: tuple[str, ...]) -> DataFrame:
    """Create a DataFrame with one row for each of `kinds`."""
    return spark.range(1, numPartitions=1).select(
        explode(lit(list(kinds))).alias("kind")
    )


def compute_histogram_stats(kinds: DataFrame, totals: DataFrame) -> DataFrame:
    """Return the maximum wait in seconds and the counts excluded from the histogram for each of `kinds`.

    `leftout` counts unseen links and `rightout` counts transactions without a block. `intail`, the overflow
    count, is 0 because the histogram ends at the maximum wait. The null kind never matches in the join.
    """
    return kinds.join(broadcast(totals), "kind", "left").select(
        "kind",
        micros_to_seconds(col("max_us")).alias("max"),
        zeroifnull("unseen").alias("leftout"),
        lit(0).cast("long").alias("intail"),
        zeroifnull(col("mempool") + col("forgotten")).alias("rightout"),
    )


def every_histogram(
    kinds: DataFrame, outcomes: DataFrame, totals: DataFrame
) -> DataFrame:
    """Return `compute_histogram_stats` for each non-null kind, with its sorted buckets nested in `histogram_data`."""
    sorted_buckets = sort_array(collect_list(struct("kind", "col", "count")))
    histograms = (
        build_histogram(outcomes, totals)
        .groupBy("kind")
        .agg(sorted_buckets.alias("histogram_data"))
    )
    return (
        compute_histogram_stats(kinds.dropna(), totals)
        .join(broadcast(histograms), "kind", "left")
        .withColumn("histogram_data", coalesce("histogram_data", array()))
    )


def kind_detail(counts: DataFrame, histograms: DataFrame) -> DataFrame:
    """Join each labelled kind to its single row of status counts and its nested histogram, with nulls if missing."""
    return (
        create_kinds_df(counts.sparkSession, tuple(KIND_LABELS))
        .join(broadcast(counts), "kind", "left")
        .join(broadcast(histograms), "kind", "left")
        .select(
            "kind", kind_label(col("kind")).alias("label"), *STATUSES, "histogram_data"
        )
    )


def _masked_struct(unmasked_column: str, columns: tuple[str, ...]) -> Column:
    """Build a struct of `columns` with every field except `unmasked_column` set to null."""
    return struct(
        *(when(lit(name == unmasked_column), col(name)).alias(name) for name in columns)
    )
