"""Test approximate queries against exact results computed by brute force."""

import math
from collections import defaultdict

import pytest

from blocklag.queries import estimates
from tests.support.compare import (
    run_duckdb_query,
    read_table_records,
    collect_sorted_tuples,
)

SORTED_WAITS_SQL = """
    SELECT kind, list(wait_us ORDER BY wait_us) AS waits
    FROM (
        SELECT kind, epoch_us(b.firstseen) - epoch_us(t.firstseen) AS wait_us
        FROM txs t JOIN relations USING (txid) JOIN blocks b ON block = hash
    )
    WHERE wait_us > 5
    GROUP BY kind
"""


@pytest.fixture(params=["large_sample_dir", "awkward_dir"])
def folder(request):
    """Return a dataset directory. The large sample is needed because sketches are exact on small inputs."""
    return request.getfixturevalue(request.param)


def test_wait_percentile_rank_error_is_within_half_a_percent(spark, folder):
    waits_by_kind = dict(
        collect_sorted_tuples(run_duckdb_query(folder, SORTED_WAITS_SQL))
    )
    actual = collect_sorted_tuples(estimates.approx_wait_percentiles(spark, folder))
    assert len(actual) == 6 * len(waits_by_kind)
    for kind, percentile, link_count, wait_us in actual:
        waits = waits_by_kind[kind]
        min_rank = math.floor(link_count * (percentile - 0.5) / 100)
        max_rank = math.ceil(link_count * (percentile + 0.5) / 100) + 1
        assert link_count == len(waits)
        assert (
            waits[max(min_rank, 1) - 1]
            <= wait_us
            <= waits[min(max_rank, link_count) - 1]
        )


def test_weekly_fee_rates_are_within_one_percent(spark, folder):
    daily_rates = defaultdict(list)
    for tx in read_table_records(folder, "txs"):
        if (
            tx["firstseen"]
            and tx["extra"]
            and tx["fee"] is not None
            and tx["fee"] >= 0
            and (tx["size"] or 0) > 0
        ):
            daily_rates[tx["kind"], tx["firstseen"].date().toordinal()].append(
                tx["fee"] / tx["size"]
            )

    actual = collect_sorted_tuples(estimates.approx_weekly_fee_rates(spark, folder))
    assert len(actual) == 3 * len(daily_rates)
    for kind, day, percentile, tx_count, rate in actual:
        weekly_rates = sorted(
            rate
            for days_ago in range(7)
            for rate in daily_rates.get((kind, day.toordinal() - days_ago), ())
        )
        assert (kind, day.toordinal()) in daily_rates and tx_count == len(weekly_rates)
        assert rate == pytest.approx(
            weekly_rates[-(-len(weekly_rates) * percentile // 100) - 1], rel=0.01
        )


def test_distinct_traffic_is_within_five_percent(spark, folder):
    raw_txs_by_day = defaultdict(set)
    scripts_by_day = defaultdict(set)
    for row in read_table_records(folder, "tx_observations"):
        raw_txs_by_day[row["seen_at"].date()].add(row["raw"])
        scripts_by_day[row["seen_at"].date()].update(
            output["pk_script"] for output in row["outputs"] or () if output
        )

    def count_distinct(values_by_day, days):
        return len(set().union(*(values_by_day[day] for day in days)) - {None})

    actual = collect_sorted_tuples(estimates.approx_distinct_traffic(spark, folder))
    assert [row[0] for row in actual] == sorted(raw_txs_by_day)
    for day, *approx_counts in actual:
        cumulative_days = [seen_on for seen_on in raw_txs_by_day if seen_on <= day]
        exact_counts = [
            count_distinct(values_by_day, days)
            for days in ([day], cumulative_days)
            for values_by_day in (raw_txs_by_day, scripts_by_day)
        ]
        assert approx_counts == pytest.approx(exact_counts, rel=0.05)
