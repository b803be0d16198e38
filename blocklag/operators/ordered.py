"""Running totals, exact quantiles and trailing windows that never sort a whole group in one task.

The data is skewed: two thirds of all transactions are of one kind, so a window partitioned only by kind, or not
at all, would run on a single core. Every window here covers a bounded number of rows regardless of input size.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    col,
    explode,
    floor,
    lit,
    log1p,
    sequence,
    shiftright,
    when,
)

from blocklag.functions.arithmetic import ceil_div
from blocklag.operators.keyed import null_safe_join, union_by_name

Aggregate = Callable[[str], Column]
Rank = Callable[[Column], Column]

# Two levels of cells plus the top level cover a 64-bit position with at most 2**22 positions in any window.
_CELL_BITS = 21
_CELL_LEVELS = 2
_QUANTILE_BINS_PER_E_FOLD = 2**14


def with_preceding_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    measures: Mapping[str, Aggregate],
    position: Column | None = None,
    then_by: Sequence[str] = (),
) -> DataFrame:
    """Add `<measure>_before`: each measure's sum, minimum or maximum over the preceding rows in its group.

    `df` must have one row per combination of `group_cols`, `order_col` (non-null) and `then_by` (sorted nulls first).
    `position` is an order-preserving mapping of `order_col` to 64-bit integers and defaults to `order_col` itself.
    Positions are range-partitioned into cells. Each cell is scanned independently, seeded with an extra row that
    holds the aggregate of all earlier cells. The first row of each group gets null.
    """

    def prefix_scan(
        level_df: DataFrame, sort_col: str, level_position: Column, levels: int
    ) -> DataFrame:
        cell_col = f"cell_{levels}"
        keys = list(group_cols)
        if levels:
            keys.append(cell_col)
            level_df = level_df.withColumn(
                cell_col, shiftright(level_position, _CELL_BITS)
            )
            cells = level_df.groupBy(*keys).agg(
                *(agg_fn(name).alias(name) for name, agg_fn in measures.items())
            )
            seeds = prefix_scan(cells, cell_col, col(cell_col), levels - 1)
            level_df = union_by_name(
                level_df,
                seeds.select(
                    *keys, *(col(f"{name}_before").alias(name) for name in measures)
                ),
            )
        ordering = [sort_col, *then_by] if sort_col == order_col else [sort_col]
        window = (
            Window.partitionBy(*keys)
            .orderBy(*ordering)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        scanned = level_df.withColumns(
            {
                f"{name}_before": agg_fn(name).over(window)
                for name, agg_fn in measures.items()
            }
        )
        return scanned.filter(col(sort_col).isNotNull()).drop(cell_col)

    return prefix_scan(
        df, order_col, col(order_col) if position is None else position, _CELL_LEVELS
    )


def log_position(value: Column) -> Column:
    """Map a non-negative fractional value to a log-scaled `position` for `with_preceding_aggregates`."""
    return floor(log1p(value) * 2**40)


def percentile_rank(percent: int) -> Rank:
    """Return a function giving the nearest-rank percentile position among n values: ceiling(n * percent / 100)."""
    return lambda count: ceil_div(count * percent, 100)


def compute_values_at_ranks(
    counts: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    ranks: Mapping[str, Rank],
) -> DataFrame:
    """Return each group's size `n` and its exact values at the given 1-based ranks, in ascending order.

    `counts` holds the frequency `num` of each non-negative value in each group. A histogram locates the narrow
    bin that contains each rank, and only those bins are sorted. They are broadcast, at most one row per group and
    rank, so `group_cols` must have bounded cardinality, as `kind` does.
    """

    def contains_rank(rank: Rank) -> Column:
        return rank(col("n")).between(col("below") + 1, col("below") + col("num"))

    binned = counts.withColumn(
        "bin", floor(log1p(value_col) * _QUANTILE_BINS_PER_E_FOLD)
    )
    group_window = Window.partitionBy(*group_cols)
    target_bins = (
        binned.groupBy(*group_cols, "bin")
        .agg(F.sum("num").alias("num"))
        .withColumns(
            {
                "n": F.sum("num").over(group_window),
                "below": F.sum("num").over(group_window.orderBy("bin")) - col("num"),
            }
        )
        .filter(array_contains(array(*map(contains_rank, ranks.values())), True))
        .drop("num")
    )
    bin_window = Window.partitionBy(*group_cols, "bin").orderBy(value_col)
    return (
        null_safe_join(binned, broadcast(target_bins), [*group_cols, "bin"])
        .withColumn("below", col("below") + F.sum("num").over(bin_window) - col("num"))
        .groupBy(*group_cols, "n")
        .agg(
            *(
                F.max(when(contains_rank(rank), col(value_col))).alias(name)
                for name, rank in ranks.items()
            )
        )
    )


def explode_trailing_windows(
    df: DataFrame, step_col: str, window_size: int
) -> DataFrame:
    """Replicate each row to its own `step_col` value (a date or a number) and the next `window_size` - 1 steps.

    Grouping by `step_col` then aggregates over a trailing window. `own` is true for the unshifted copy.
    """
    exploded = df.withColumn("lag", explode(sequence(lit(0), lit(window_size - 1))))
    return exploded.withColumns(
        {step_col: col(step_col) + col("lag"), "own": col("lag") == 0}
    ).drop("lag")


def sum_spans_per_step(
    spans: DataFrame, group_cols: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Sum the measures of short half-open spans [`start`, `stop`) per group and integer `step`.

    Identical spans are pre-aggregated before exploding, so the exploded row count does not grow with the input.
    """
    sums = [F.sum(name).alias(name) for name in measures]
    return (
        spans.filter("start < stop")
        .groupBy(*group_cols, "start", "stop")
        .agg(*sums)
        .withColumn("step", explode(sequence("start", col("stop") - 1)))
        .groupBy(*group_cols, "step")
        .agg(*sums)
    )
