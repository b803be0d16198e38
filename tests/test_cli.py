"""End-to-end tests for common CLI workflows."""

import json
from unittest.mock import Mock

import pytest

from blocklag import cli
from blocklag.plans import rollups
from blocklag.queries.index import QUERIES
from blocklag.sources.landing import Landing
from blocklag.sources.schemas import LIVE_FEED, MEMPOOL_SNAPSHOTS, TX_OBSERVATIONS, TXS
from blocklag.sources.store import adopt_store
from blocklag.sources.tableset import TableSet
from blocklag.streaming.first_seen import FIRST_SIGHTINGS
from blocklag.streaming.late_links import UNLINKED
from tests.support.build import (
    DAY,
    HOUR,
    T,
    digest,
    make_dataframe,
    make_outputs,
    make_poll,
    make_sighting,
    write_tables,
)
from tests.support.compare import collect_sorted_tuples

AS_OF_ARGS = ("--as-of", "2024-01-31T00:00:00")


@pytest.fixture
def run(spark, capsys):
    def run_command(*args):
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out.splitlines()

    return run_command


def test_end_to_end_from_history_import_to_dashboard(
    spark, run, edge_dir, tmp_path, location
):
    landing = Landing(str(tmp_path / "landing"))
    landing.write(
        TX_OBSERVATIONS,
        make_dataframe(spark, TX_OBSERVATIONS, [make_sighting(1, b"new")]),
    )
    landing.write(
        MEMPOOL_SNAPSHOTS,
        make_dataframe(
            spark, MEMPOOL_SNAPSHOTS, [make_poll(T + HOUR, {b"new": 0.0003})]
        ),
    )

    run("create", location, "--history", edge_dir)
    run(
        "stream",
        "ingest",
        landing.folder,
        location,
        tmp_path / "checkpoint",
        "--once",
        "--bytes-per-batch",
        10**6,
    )
    run("backfill", landing.folder, location)
    run("purge", location, "--cascade", *AS_OF_ARGS)
    run("compact", location)
    run("update", landing.folder, location, *AS_OF_ARGS)
    run("dashboard", location, tmp_path / "dashboard")

    assert run("report", location, "latest") == ["2024-01-31 00:00:00.000000"]
    assert [
        row["kind"] for row in json.loads(*run("report", location, "avg_conf_time"))
    ] == ["nulldata", "pubkeyhash"]
    mempool_lines = run(
        "sql", location, "SELECT txid, fee FROM mempool WHERE size = 3", *AS_OF_ARGS
    )
    assert [json.loads(line) for line in mempool_lines] == [
        {"txid": digest(b"new").hex(), "fee": 30_000}
    ]
    assert any(
        "/relations/" in folder
        for folder in json.loads(*run("retired", location))["retired"]
    )
    with pytest.raises(SystemExit, match="no report"):
        run("report", location, "LATEST")


def test_first_seen_and_late_links_streams_require_store(
    spark, run, edge_dir, tmp_path, location
):
    landing = Landing(str(tmp_path / "landing"))
    output_dir = str(tmp_path / "output")
    landing.write(
        TX_OBSERVATIONS,
        make_dataframe(spark, TX_OBSERVATIONS, [make_sighting(1, b"new")]),
    )
    adopt_store(spark, edge_dir, location)
    for job in ("first-seen", "late-links"):
        with pytest.raises(SystemExit, match="needs --store"):
            run("stream", job, landing.folder, output_dir, tmp_path / job, "--once")
        run(
            "stream",
            job,
            landing.folder,
            output_dir,
            tmp_path / job,
            "--once",
            "--store",
            location,
        )
    assert [
        TableSet.open(spark, output_dir).read(table).count()
        for table in (FIRST_SIGHTINGS, UNLINKED)
    ] == [1, 7]


def test_end_of_input_flushes_pending_sightings(spark, run, tmp_path, location):
    landing = Landing(str(tmp_path / "landing"))
    landing.write(
        TX_OBSERVATIONS,
        make_dataframe(spark, TX_OBSERVATIONS, [make_sighting(1, b"last")]),
    )
    landing.write(
        MEMPOOL_SNAPSHOTS,
        make_dataframe(spark, MEMPOOL_SNAPSHOTS, [make_poll(T, {b"last": 0.0003})]),
    )
    run(
        "stream",
        "fees",
        landing.folder,
        location,
        tmp_path / "checkpoint",
        "--end-of-input",
    )
    assert [json.loads(line)["fee"] for line in run("show", "fees", location)] == [
        30_000
    ]


def test_linked_status_persists_after_ingest_and_restart(
    spark, run, tmp_path, location
):
    sightings = [make_sighting(1, b"old", block_hash=b"block")]
    history_dir = write_tables(
        tmp_path / "history",
        {TXS: [(digest(b"old"), None, T - 4 * DAY)], TX_OBSERVATIONS: sightings},
    )
    adopt_store(spark, history_dir, location)
    landing = Landing(str(tmp_path / "landing"))
    output_dir = tmp_path / "output"
    landing.write(TX_OBSERVATIONS, make_dataframe(spark, TX_OBSERVATIONS, sightings))

    def run_stream_and_get_statuses():
        run(
            "stream",
            "late-links",
            landing.folder,
            output_dir,
            tmp_path / "checkpoint",
            "--once",
            "--store",
            location,
        )
        return [
            json.loads(line)["status_after"]
            for line in run("show", "late-links", output_dir, *AS_OF_ARGS)
        ]

    assert run_stream_and_get_statuses() == ["linked"]
    run("ingest", history_dir, location)
    assert run_stream_and_get_statuses() == ["linked"]


def test_show_follow_refreshes_pane_as_time_advances(
    spark, run, tmp_path, location, monkeypatch, capsys
):
    landing = Landing(str(tmp_path / "landing"))
    messages = [(seq, T + seq * HOUR, '{"type":"tx"}') for seq in range(2)]
    landing.write(LIVE_FEED, make_dataframe(spark, LIVE_FEED, messages))
    with pytest.raises(FileNotFoundError):
        run("show", "pane", location)
    run("stream", "pane", landing.folder, location, tmp_path / "checkpoint", "--once")

    args = cli.build_parser().parse_args(
        ["show", "pane", location, "--follow", "--every", "0"]
    )
    monkeypatch.setattr(
        cli, "utc_now", Mock(side_effect=[T, T + HOUR, KeyboardInterrupt])
    )
    with pytest.raises(KeyboardInterrupt):
        args.run(spark, args)
    assert [json.loads(line)["seq"] for line in capsys.readouterr().out.split()] == [
        0,
        1,
    ]


def test_reports_include_detected_bulletins(run, tmp_path, location):
    text_outputs = make_outputs(b"\x76\xa9\x14twenty bytes of text\x88\xac", value=600)
    landing_dir = write_tables(
        tmp_path / "landing",
        {TX_OBSERVATIONS: [make_sighting(1, b"a", outputs=text_outputs)]},
    )
    run("create", location)
    run("update", landing_dir, location, "--detect-bulletins", *AS_OF_ARGS)
    assert [
        row["kind"] for row in json.loads(*run("report", location, "conf_rates"))
    ] == ["bulletin"]


@pytest.mark.parametrize(
    ("model", "answer"),
    [("wait", "predicted_wait"), ("forgotten", "risk"), ("bulletin", "score")],
)
def test_score_uses_model_saved_by_train(
    spark, run, sample_dir, tmp_path, location, model, answer
):
    adopt_store(spark, sample_dir, location)
    with pytest.raises(ValueError, match="nothing from before"):
        run("train", model, location, tmp_path / "model", "--as-of", "2020-01-01")
    run("train", model, location, tmp_path / "model", *AS_OF_ARGS)
    predictions = [
        json.loads(line)
        for line in run("score", model, location, tmp_path / "model", *AS_OF_ARGS)
    ]
    assert predictions and all(
        row[answer] > 0 and row["firstseen"] >= "2024-01-28" for row in predictions
    )


def test_incremental_rollups_match_full_recompute(
    spark, run, sample_dir, tmp_path, location
):
    adopt_store(spark, sample_dir, location)
    for date_range in [("2024-01-29", "2024-02-01"), ("2024-02-01", "2024-02-04")]:
        run(
            "rollup",
            location,
            tmp_path / "rollups",
            *date_range,
            "--landing",
            sample_dir,
        )
    rollup_tables = TableSet.open(spark, str(tmp_path / "rollups"))
    expected_df = QUERIES["conf_rates_history"](spark, sample_dir, T + 4 * DAY, days=7)
    assert collect_sorted_tuples(
        rollup_tables.read(rollups.STATUS_HISTORY)
    ) == collect_sorted_tuples(expected_df)
    summary_dates = collect_sorted_tuples(
        rollup_tables.read(rollups.TRAFFIC_SUMMARIES).select("seen_on")
    )
    assert summary_dates == [((T + days * DAY).date(),) for days in range(5)]


def test_query_prints_or_writes_results(spark, run, edge_dir, tmp_path):
    assert len(run("query", "forgotten_txs", edge_dir)) == 2
    assert (
        run(
            "query",
            "forgotten_txs",
            edge_dir,
            "--as-of",
            "2024-01-31T02:00+01:00",
            "--out",
            tmp_path / "out",
        )
        == []
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 3
    with pytest.raises(SystemExit, match="does not take"):
        run("query", "orphan_rows", edge_dir, *AS_OF_ARGS)
