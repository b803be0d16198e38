"""Test the weekly reports on the `edge_week` dataset against manually calculated results."""

import json
from datetime import timedelta

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from blocklag.operators import documents
from blocklag.plans import catalog, publish
from blocklag.plans.create import create_store
from blocklag.queries import weekly
from tests.support.build import DAY, MINUTE, US, T
from tests.support.compare import sort_rows, collect_dicts, collect_sorted_tuples


@pytest.fixture
def store(spark, edge_dir, location):
    return create_store(spark, location, edge_dir).location


def collect_tx_numbers(df):
    return sorted(int(row["txid"], 16) for row in collect_dicts(df))


def test_age_filters_use_exclusive_bounds_and_include_future_txs(spark, edge_dir):
    assert collect_tx_numbers(weekly.lastweek_txs(spark, edge_dir)) == [
        1,
        2,
        3,
        4,
        5,
        6,
        7,
        8,
        10,
        11,
        12,
        13,
        15,
    ]
    assert collect_tx_numbers(weekly.mempool_txs(spark, edge_dir)) == [6, 12, 15]
    assert collect_tx_numbers(weekly.forgotten_txs(spark, edge_dir)) == [8, 13]
    assert collect_tx_numbers(weekly.forgotten_txs(spark, edge_dir, as_of=T + US)) == [
        7,
        8,
        13,
    ]


def test_averages_are_weighted_by_link_count(spark, edge_dir):
    assert collect_sorted_tuples(weekly.avg_conf_time(spark, edge_dir)) == [
        ("multisig", 840.0, 2),
        ("nulldata", 0.0, 1),
        ("pubkeyhash", pytest.approx(5100.000005 / 6, rel=1e-12), 6),
    ]
    assert collect_sorted_tuples(weekly.avg_fee(spark, edge_dir)) == [
        ("multisig", 5000.0),
        ("pubkeyhash", 50_000 / 3),
    ]


def test_kind_without_confirmations_has_one_row_per_status(spark, edge_dir):
    assert collect_sorted_tuples(weekly.conf_rates(spark, edge_dir)) == sort_rows(
        [
            ("pubkeyhash", 1, 1, 1, 4),
            ("multisig", None, None, 1, 1),
            ("nulldata", None, None, 1, None),
            ("nulldata", None, 1, None, None),
            ("nulldata", 1, None, None, None),
            ("scripthash", None, 1, None, None),
        ]
    )


def test_max_conf_time_falls_in_overflow_bucket(spark, edge_dir):
    assert [
        tuple(row) for row in weekly.conf_time_histogram(spark, edge_dir).collect()
    ] == [
        ("pubkeyhash", 6, 1, 1),
        ("pubkeyhash", 11, 1, 2),
        ("pubkeyhash", 21, 1, 3),
        ("pubkeyhash", 51, 1, 4),
        ("multisig", 51, 1, 5),
    ]


def test_documents_preserve_nulls_and_kinds_seen_before_report_week(spark, store):
    publish.publish_reports(spark, store, T)
    published = dict(
        collect_sorted_tuples(publish.read_published_documents(spark, store))
    )

    assert published["latest"] == "2024-01-31 00:00:00.000000"
    assert json.loads(published["avg_conf_time"])[0] == {
        "kind": "multisig",
        "avg": 840.0,
        "confirmed": 2,
    }
    mempool_only_row = {
        "kind": "scripthash",
        "forgotten": None,
        "mempool": 1,
        "unseen": None,
        "confirmed": None,
    }
    assert mempool_only_row in json.loads(published["conf_rates"])
    histograms = json.loads(published["every_histogram"])
    assert set(histograms) == {
        "pubkeyhash",
        "multisig",
        "nulldata",
        "scripthash",
        "bulletin",
    }
    assert histograms["multisig"]["histogram_data"] == [
        {"kind": "multisig", "col": 51, "count": 1}
    ]
    assert histograms["bulletin"] == {
        "kind": "bulletin",
        "max": None,
        "leftout": 0,
        "intail": 0,
        "rightout": 0,
        "histogram_data": [],
    }

    assert collect_sorted_tuples(
        publish.look_up_reports(spark, store, [*published, "LATEST"])
    ) == [
        ("LATEST", False, None, None),
        ("avg_conf_time", True, published["avg_conf_time"], 3),
        ("conf_rates", True, published["conf_rates"], 6),
        ("every_histogram", True, published["every_histogram"], 5),
        ("latest", True, published["latest"], None),
    ]


def test_empty_store_publishes_empty_documents(spark, location):
    create_store(spark, location)
    publish.publish_reports(spark, location, T)
    assert collect_sorted_tuples(
        publish.look_up_reports(spark, location, list(documents.SCHEMAS))
    ) == [
        ("avg_conf_time", True, "[]", 0),
        ("conf_rates", True, "[]", 0),
        ("every_histogram", True, "{}", 0),
    ]


def test_failed_refresh_leaves_all_documents_unchanged(spark, store, monkeypatch):
    publish.publish_reports(spark, store, T)
    documents_before = collect_sorted_tuples(
        publish.read_published_documents(spark, store)
    )
    original_to_documents = documents.to_documents

    def failing_to_documents(*reports):
        value = when(col("key") == "conf_rates", raise_error("out of luck")).otherwise(
            col("value")
        )
        return original_to_documents(*reports).withColumn("value", value)

    monkeypatch.setattr(documents, "to_documents", failing_to_documents)
    with pytest.raises(PySparkException, match="out of luck"):
        publish.publish_reports(spark, store, T + DAY)
    assert (
        collect_sorted_tuples(publish.read_published_documents(spark, store))
        == documents_before
    )


def test_dashboard_tables(spark, store, tmp_path):
    publish.publish_reports(spark, store, T - MINUTE)
    tables = publish.build_dashboard(spark, store, str(tmp_path / "dashboard"))

    assert collect_sorted_tuples(
        tables.read(publish.LEADERBOARD).drop("kind", "avg")
    ) == [
        ("Multisignature", 2, 2, "14m 0s", 6),
        ("Standard", 1, 6, "14m 10s", 6),
    ]
    sections = {
        row["kind"]: row for row in collect_dicts(tables.read(publish.SECTIONS))
    }
    assert {row["updated"] for row in sections.values()} == {"23:59"}
    assert (sections["nulldata"]["total"], sections["nulldata"]["histogram_data"]) == (
        3,
        [],
    )
    assert (sections["pubkey"]["total"], sections["pubkey"]["histogram_data"]) == (
        0,
        None,
    )
    assert collect_sorted_tuples(
        tables.read(publish.STATUS_SHARES)
        .filter("kind = 'nulldata'")
        .select("label", "pct_text")
    ) == [
        ("Forgotten", "33.33%"),
        ("Total", "100.00%"),
        ("Unconfirmed", "33.33%"),
        ("Unseen", "33.33%"),
    ]


def test_register_store_exposes_tables_views_and_functions_to_sql(spark, store):
    catalog.register_store(spark, store, T)

    def run_query(sql):
        return collect_sorted_tuples(spark.sql(sql))

    assert spark.table("included").columns == [
        *spark.table("txs").columns,
        "block",
        "conf_time",
    ]
    assert run_query("SELECT conf_time FROM unseen") == [
        (timedelta(seconds=-60),),
        (timedelta(0),),
        (timedelta(0),),
    ]
    assert run_query("SELECT conf_time FROM included WHERE txid = X'05'") == [(5 * US,)]
    assert run_query("SELECT kind, fee FROM summary WHERE conf_time = 0") == [
        ("nulldata", None)
    ]
    assert run_query(
        "SELECT kind(X'0A'), kind(X'0B'), kind(X'FF'), kind(NULL) AS none"
    ) == [("multisig", "nulldata", "pubkeyhash", "pubkeyhash")]
    assert run_query("SELECT max_conftime('multisig'), max_conftime('pubkey')") == [
        (1740.0, None)
    ]
    assert run_query("SELECT * FROM conf_time_stats('pubkeyhash')") == [
        ("pubkeyhash", 3000.0, 1, 0, 2)
    ]
    assert run_query("SELECT * FROM conf_time_stats('no such kind')") == [
        ("no such kind", None, 0, 0, 0)
    ]
    assert run_query("SELECT col FROM conf_time_histogram('pubkeyhash')") == [
        (6,),
        (11,),
        (21,),
        (51,),
    ]
