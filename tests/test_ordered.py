"""Test running totals and exact quantiles against Python reference implementations."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from blocklag.operators import keyed, ordered
from tests.support.build import make_dataframe
from tests.support.compare import sort_rows, collect_sorted_tuples


def test_running_totals_carry_across_bucket_boundaries_at_every_level(spark):
    rng = random.Random(1)
    boundaries = [
        sign * 2**bits + offset
        for sign in (1, -1)
        for bits in (21, 42, 62)
        for offset in (-1, 0, 1)
    ]
    positions = {
        *boundaries,
        2**63 - 1,
        -(2**63),
        *(rng.randrange(-(2**bits), 2**bits) for bits in range(3, 63)),
    }
    rows = [
        (group, pos, rng.choice((None, -2, 0, 5)), rng.randrange(99))
        for group in ("a", None)
        for pos in positions
    ]

    def aggregate_preceding(group, pos, col_index, agg_fn):
        preceding = [
            row[col_index]
            for row in rows
            if row[0] == group and row[1] < pos and row[col_index] is not None
        ]
        return agg_fn(preceding) if preceding else None

    df = make_dataframe(
        spark, "kind string, at bigint, added bigint, seen bigint", rows
    )
    assert collect_sorted_tuples(
        ordered.with_preceding_aggregates(
            df, ["kind"], "at", {"added": F.sum, "seen": F.max}
        )
    ) == sort_rows(
        (
            *row,
            aggregate_preceding(*row[:2], 2, sum),
            aggregate_preceding(*row[:2], 3, max),
        )
        for row in rows
    )


def test_fractional_values_with_same_log_position_preserve_order(spark):
    values = [0.0, 1e-300, 1 / 3, math.nextafter(1 / 3, 1), 40.0, 40.000001, 9e18]
    df = make_dataframe(
        spark, "rate double, num bigint", [(value, 1) for value in reversed(values)]
    )
    result_df = ordered.with_preceding_aggregates(
        df, [], "rate", {"num": F.sum}, ordered.log_position(col("rate"))
    )
    assert collect_sorted_tuples(result_df.select("num_before", "rate")) == [
        (n or None, value) for n, value in enumerate(values)
    ]


def test_ranks_are_exact_among_ties_and_near_ties(spark):
    rng = random.Random(2)
    values_by_group = {
        "single": [7],
        "tied": [5] * 50 + [0, 9],
        "one bin": [10**15 + rng.randrange(50) for _ in range(101)],
        None: [int(10 ** rng.uniform(0, 18)) for _ in range(200)],
    }
    counts = [
        (group, *pair)
        for group, values in values_by_group.items()
        for pair in Counter(values).items()
    ]
    percentiles = (1, 50, 99, 100)
    ranks = {
        f"p{percentile}": ordered.percentile_rank(percentile)
        for percentile in percentiles
    }
    df = make_dataframe(spark, "kind string, wait bigint, num bigint", counts)
    assert collect_sorted_tuples(
        ordered.compute_values_at_ranks(df, ["kind"], "wait", ranks)
    ) == sort_rows(
        (
            group,
            len(values),
            *(
                sorted(values)[-(-len(values) * percentile // 100) - 1]
                for percentile in percentiles
            ),
        )
        for group, values in values_by_group.items()
    )


@pytest.mark.parametrize("claimed_rows", [4, keyed.BROADCAST_KEYS + 1])
def test_anti_join_returns_same_rows_with_and_without_broadcast(spark, claimed_rows):
    batch_df = make_dataframe(
        spark, "txid int, vout int", [(1, 0), (1, 1), (2, 0), (3, 0)]
    )
    stored_df = make_dataframe(spark, "txid int, vout int", [(1, 0), (3, 0), (4, 0)])
    assert collect_sorted_tuples(
        keyed.anti_join_stored(batch_df, stored_df, ["txid", "vout"], claimed_rows)
    ) == [(1, 1), (2, 0)]
