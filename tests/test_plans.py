"""Test the physical plan properties that jobs need in order to scale to very large tables."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    create_map,
    expr,
    lit,
    sha2,
    spark_partition_id,
    timestamp_micros,
)

from blocklag.functions.clock import timestamp_lit
from blocklag.functions.hashes import display_id
from blocklag.operators import chain, fees, keyed, lifecycle, paths, spending, weekly
from blocklag.queries.index import QUERIES
from blocklag.sources.store import History
from blocklag.streaming import confirmations, memory
from tests.support.build import HOUR, T, make_dataframe
from tests.support.compare import collect_sorted_tuples

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def configure(spark):
    """Yield a helper that overrides session settings for one test."""
    overridden_keys = []

    def apply_settings(settings):
        for key, value in settings.items():
            spark.conf.set(key, value)
            overridden_keys.append(key)

    yield apply_settings
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def final_plan(capsys, configure):
    """Return a helper that executes a DataFrame and returns its final adaptive (AQE) plan."""
    configure({"spark.sql.maxMetadataStringLength": "1000"})

    def get_final_plan(rows):
        rows.collect()
        rows.explain()
        return capsys.readouterr().out.split("\n+- == Initial Plan ==")[0]

    return get_final_plan


@pytest.fixture
def stuck_history(spark):
    """Build a skewed history in which one transaction accounts for a third of the block links."""
    txid = sha2(col("id").cast("string"), 256).cast("binary").alias("txid")
    txs = spark.range(20_000).select(txid, timestamp_lit(T - HOUR).alias("firstseen"))
    block = expr("binary(string(id % 2))").alias("block")
    return History(
        txs.selectExpr("*", "'pubkeyhash' AS kind", "true AS extra", "1L AS fee"),
        spark.range(600_003)
        .selectExpr("if(id % 3 = 0, 0, id % 20000) AS id")
        .select(txid, block),
        make_dataframe(
            spark, "hash binary, firstseen timestamp", [(b"0", T), (b"1", T)]
        ),
    )


def test_avg_conf_time_pushes_down_time_filter_and_prunes_columns(
    spark, sample_dir, final_plan
):
    plan = final_plan(QUERIES["avg_conf_time"](spark, sample_dir))
    assert "GreaterThan(firstseen," in plan
    assert "ReadSchema: struct<txid:binary,kind:string,firstseen:timestamp>" in plan


@pytest.mark.parametrize(
    ("name", "scans"),
    [
        ("conf_rates", 3),
        ("wait_percentiles", 3),
        ("fee_for_target", 3),
        ("mempool_backlog_hourly", 3),
        ("sql_kind", 2),
        ("enrich_fees", 2),
        ("rebroadcast_profile", 1),
        ("feed_reconciliation", 2),
    ],
)
def test_plan_scans_each_table_once_and_avoids_expensive_operators(
    spark, sample_dir, final_plan, name, scans
):
    plan = final_plan(QUERIES[name](spark, sample_dir))
    assert plan.count("FileScan") == scans
    assert not re.search("Cartesian|NestedLoop|Python|SinglePartition", plan)


def test_sql_functions_called_per_row_become_equi_joins(spark, sample_dir, final_plan):
    assert not re.search(
        "Cartesian|NestedLoop",
        final_plan(QUERIES["sql_report_functions"](spark, sample_dir)),
    )


@pytest.mark.parametrize(
    ("name", "costly", "times"),
    [("enrich_fees", "sha2(", 2), ("feed_size_bands", "from_json(", 1)],
)
def test_rows_are_hashed_and_parsed_once(
    spark, sample_dir, final_plan, name, costly, times
):
    assert final_plan(QUERIES[name](spark, sample_dir)).count(costly) == times


def test_slowest_confirmations_applies_group_limit_before_shuffle(
    spark, sample_dir, final_plan
):
    assert re.search(
        "WindowGroupLimit.*Partial",
        final_plan(QUERIES["slowest_confirmations"](spark, sample_dir)),
    )


def test_reports_have_no_broadcast_hints_on_unbounded_tables(
    stuck_history, configure, final_plan
):
    configure(NO_BROADCAST_CONF)
    totals = weekly.compute_kind_totals(
        lifecycle.compute_weekly_outcomes(stuck_history, T)
    )
    assert "Broadcast" not in final_plan(totals)
    assert collect_sorted_tuples(weekly.avg_conf_time(totals)) == [
        ("pubkeyhash", 3600.0, 600_003)
    ]


def test_join_inclusions_spreads_skewed_txid_across_partitions(
    stuck_history, configure
):
    configure({**NO_BROADCAST_CONF, "spark.sql.adaptive.enabled": "false"})
    partition_sizes = [
        count
        for _, count in collect_sorted_tuples(
            lifecycle.join_inclusions(stuck_history)
            .groupBy(spark_partition_id())
            .count()
        )
    ]
    assert sum(partition_sizes) == 600_003
    assert max(partition_sizes) < sum(partition_sizes) / 8


def fee_matching(rows):
    sightings = rows.selectExpr(
        "id AS seq", "shared AS txid", "timestamp_micros(id) AS seen_at"
    )
    listings = rows.selectExpr(
        "own AS txid",
        "timestamp_micros(100000) AS polled_at",
        "1D AS coins",
        "0D AS priority",
    )
    return fees.with_first_listing(sightings, listings).filter("listing IS NOT NULL")


def contested_inputs(rows):
    inputs = rows.selectExpr("own AS txid", "shared AS spent_txid", "0 AS spent_vout")
    return spending._filter_inputs_by_outpoint(inputs, F.count("*") > 0)


def pointers_to_parents(rows):
    pointers = rows.selectExpr("own AS node", "shared AS top", "1L AS steps")
    return paths._extend_pointers(pointers, pointers, 60_000).filter("steps = 2")


def first_seen_times(rows):
    state_df = memory.build_state_entries(
        rows.selectExpr("own AS txid", "id"),
        memory.state_entry(confirmations.TX_TIMES, col("id")),
    )
    links = rows.selectExpr("id AS seq", "shared AS txid")
    return memory.StateLookupResult(state_df, 60_000).with_value(
        links, confirmations.TX_TIMES, "firstseen", "inner"
    )


def block_members(rows):
    return chain.join_links_to_blocks(
        rows.selectExpr("own AS txid", "shared AS block"),
        rows.selectExpr("own AS hash"),
    )


@pytest.mark.parametrize(
    "match",
    [
        fee_matching,
        contested_inputs,
        pointers_to_parents,
        first_seen_times,
        block_members,
    ],
)
def test_skewed_join_key_is_spread_across_partitions(
    spark, configure, monkeypatch, match
):
    configure({**NO_BROADCAST_CONF, "spark.sql.adaptive.enabled": "false"})
    monkeypatch.setattr(keyed, "BROADCAST_KEYS", -1)
    key_exprs = (
        "binary(string(id)) AS own",
        "binary(string(if(id % 3 = 0, 0, id))) AS shared",
    )
    skewed_df = spark.range(60_000).selectExpr("id", *key_exprs)
    partition_sizes = [
        count
        for _, count in collect_sorted_tuples(
            match(skewed_df).groupBy(spark_partition_id()).count()
        )
    ]
    assert sum(partition_sizes) == 60_000
    assert max(partition_sizes) < sum(partition_sizes) / 5


def test_anti_join_broadcasts_only_small_batches(spark, configure, final_plan):
    configure(NO_BROADCAST_CONF)
    batch_df = spark.range(5, 15)
    stored_df = spark.range(10)
    assert re.search(
        "BroadcastHashJoin.*LeftSemi",
        final_plan(keyed.anti_join_stored(batch_df, stored_df, ["id"], 10)),
    )
    assert "Broadcast" not in final_plan(
        keyed.anti_join_stored(batch_df, stored_df, ["id"], keyed.BROADCAST_KEYS + 1)
    )


@pytest.mark.parametrize(
    ("key_count", "spares_the_rest"), [(1, True), (keyed.BROADCAST_KEYS + 1, False)]
)
def test_deduplicating_few_keys_does_not_shuffle_other_rows(
    spark, final_plan, key_count, spares_the_rest
):
    df = spark.range(300).selectExpr(
        "if(id % 3 = 0, 0, id) AS id", "'payload' AS payload"
    )
    deduplicated_df = keyed.deduplicate_repeated_keys(df, spark.range(1), key_count)
    assert collect_sorted_tuples(deduplicated_df) == sorted(
        set(collect_sorted_tuples(df))
    )
    plan_before_shuffle = final_plan(deduplicated_df).partition(
        "Exchange hashpartitioning"
    )[0]
    assert (
        bool(re.search("BroadcastHashJoin.*LeftAnti", plan_before_shuffle))
        == spares_the_rest
    )


def test_fee_matching_avoids_join_explosion_on_skewed_txid(spark):
    """A range join would produce over ten billion row pairs for this input."""
    txid, seen_us = lit(b"stuck"), col("id") * 2
    sightings = spark.range(200_000).select(
        txid.alias("txid"), timestamp_micros(seen_us).alias("seen_at")
    )
    entries = create_map(
        display_id(txid), expr("named_struct('fee', id / 1e8, 'startingpriority', 0D)")
    )
    polls = spark.range(200_000).select(
        timestamp_micros(seen_us + 1).alias("polled_at"), entries.alias("entries")
    )
    enriched_df = fees.with_fee_columns(
        fees.with_first_listing(sightings, fees.extract_listings(polls))
    )
    assert (
        enriched_df.filter("fee * 2 = unix_micros(seen_at) AND extra").count()
        == 200_000
    )
