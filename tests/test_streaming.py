"""Test streaming jobs with late, duplicate and out-of-order input, restarts and replayed batches."""

import os
import random
import time
from collections import Counter
from datetime import timedelta
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException

from blocklag.functions.clock import EARLIEST, LATEST
from blocklag.operators import lifecycle
from blocklag.plans import ingest as batch_ingest
from blocklag.plans import maintain, publish
from blocklag.plans.create import create_store
from blocklag.queries import streams
from blocklag.queries.common import INPUT_END, hex_encode_binary_columns
from blocklag.queries.expected import load_expected_sql
from blocklag.sources import schemas
from blocklag.sources.landing import Landing
from blocklag.sources.schemas import (
    BLOCK_OBSERVATIONS,
    LIVE_FEED,
    MEMPOOL_SNAPSHOTS,
    RELATIONS,
    TX_OBSERVATIONS,
    TXS,
)
from blocklag.sources.store import History, adopt_store, read_stored
from blocklag.sources.tableset import TableSet
from blocklag.streaming import (
    alerts,
    batches,
    confirmations,
    enrichment,
    first_seen,
    ingest,
    late_links,
    refresh,
    relay,
    spells,
)
from tests.support import build
from tests.support.build import (
    DAY,
    HOUR,
    MINUTE,
    MS,
    SECOND,
    T,
    digest,
    make_dataframe,
    make_poll,
    make_sighting,
)
from tests.support.compare import (
    assert_same_rows,
    sort_rows,
    run_duckdb_query,
    read_table_records,
    collect_sorted_tuples,
)

HEADER = build.make_block_header(bytes(32))
BLOCK_HASH = digest(HEADER)


class StreamingJobHarness:
    """Run a streaming job with its own landing zone, checkpoint and output location."""

    def __init__(self, spark, base_dir, file_format="parquet"):
        self.spark = spark
        self.landing = Landing(str(base_dir / "landing"), file_format)
        self.location = str(base_dir / "tables")
        self.checkpoint = str(base_dir / "checkpoint")

    def land(self, table, rows):
        self.landing.write(table, make_dataframe(self.spark, table, rows).coalesce(1))

    def run(self, start, **options):
        start(
            self.spark, self.landing, self.location, self.checkpoint, None, **options
        ).awaitTermination()

    def read(self, table):
        return read_stored(self.tables(), table)

    def tables(self):
        return TableSet.open(self.spark, self.location)


@pytest.fixture
def rig(spark, tmp_path):
    return StreamingJobHarness(spark, tmp_path)


@pytest.fixture
def eager_merging(monkeypatch):
    monkeypatch.setattr(batches, "MERGE_FAN_IN", 2)


@pytest.fixture
def rows_opened(monkeypatch):
    """Return a list that records (table name, DataFrame) for every full or partial table read."""
    reads = []
    original_read_folders = TableSet.read_folders

    def read_folders_spy(tables, table, folders):
        df = original_read_folders(tables, table, folders)
        reads.append((table.name, df))
        return df

    monkeypatch.setattr(TableSet, "read_folders", read_folders_spy)
    return reads


def run_with_commit_failure(rig, start, after_commit):
    """Run a job and inject a failure just before or just after its first data commit."""
    original_commit = TableSet.commit

    def failing_commit(tables, *writes):
        if after_commit or not writes:
            tables = original_commit(tables, *writes)
        if writes:
            raise OSError("power cut")
        return tables

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(TableSet, "commit", failing_commit)
        rig.run(start)


def split_into_thirds(data_dir, table, order_by=None):
    """Split a table into three batches, sorted by `order_by` or else shuffled. Duplicates may span batches."""
    rows = read_table_records(data_dir, table.name)
    random.Random(4).shuffle(rows)
    if order_by:
        rows.sort(key=lambda row: row[order_by])
    return [rows[len(rows) * i // 3 : len(rows) * (i + 1) // 3] for i in range(3)]


def message(seq, sent_at):
    return (
        seq,
        T,
        f'{{"type":"tx","txid":"a","size":{seq},"time":"{sent_at.isoformat()}"}}',
    )


@pytest.mark.usefixtures("eager_merging")
def test_streaming_ingest_matches_batch_with_out_of_order_polls(
    spark, rig, awkward_dir, tmp_path
):
    adopt_store(spark, awkward_dir, rig.location)
    sightings = split_into_thirds(awkward_dir, TX_OBSERVATIONS, "seq")
    polls = split_into_thirds(awkward_dir, MEMPOOL_SNAPSHOTS)
    blocks = split_into_thirds(awkward_dir, BLOCK_OBSERVATIONS, "seq")
    for batch_inputs in zip(
        [*sightings, []], [[], *blocks], [polls[0], [], *polls[1:]]
    ):
        for table, rows in zip(schemas.RAW_INPUT_TABLES, batch_inputs):
            rig.land(table, rows)
        rig.run(ingest.start_ingest)

    batch_location = adopt_store(spark, awkward_dir, str(tmp_path / "at once")).location
    expected = batch_ingest.ingest_sightings(
        spark, Landing(awkward_dir), batch_location
    )
    for table in (
        *schemas.STORE_TABLES,
        batch_ingest.REJECTED_TXS,
        batch_ingest.REJECTED_BLOCKS,
    ):
        assert collect_sorted_tuples(rig.read(table)) == collect_sorted_tuples(
            expected.read(table)
        )

    assert rig.tables().folders(schemas.LATE_FEES)
    compacted = maintain.compact_store(spark, rig.location)
    assert collect_sorted_tuples(compacted.read(TXS)) == collect_sorted_tuples(
        expected.read(TXS)
    )
    assert not compacted.folders(schemas.LATE_FEES)


@pytest.mark.parametrize("file_format", ["parquet", "json"])
def test_file_with_year_old_mtime_is_processed_once(spark, tmp_path, file_format):
    rig = StreamingJobHarness(spark, tmp_path, file_format)
    rig.land(LIVE_FEED, [message(1, T)])
    rig.run(relay.start_live_pane)
    feed_dir = Path(rig.landing.path(LIVE_FEED))
    one_year_ago = time.time() - 365 * DAY.total_seconds()
    existing_files = set(feed_dir.iterdir())
    rig.land(LIVE_FEED, [message(2, T)])
    for backfill_file in set(feed_dir.iterdir()) - existing_files:
        os.utime(backfill_file, (one_year_ago, one_year_ago))
    for _ in range(2):
        rig.run(relay.start_live_pane)
        assert collect_sorted_tuples(rig.read(relay.ANNOUNCEMENTS).select("seq")) == [
            (1,),
            (2,),
        ]


@pytest.mark.parametrize("after_commit", [False, True])
def test_ingest_batch_replay_is_idempotent(spark, rig, after_commit):
    def get_row_counts():
        return [
            rig.read(table).count()
            for table in (*schemas.STORE_TABLES, batch_ingest.REJECTED_TXS)
        ]

    create_store(spark, rig.location)
    sightings = [
        make_sighting(1, b"a"),
        make_sighting(2, b"a", block_hash=BLOCK_HASH),
        make_sighting(3, None),
    ]
    rig.land(TX_OBSERVATIONS, sightings)
    rig.land(BLOCK_OBSERVATIONS, [(1, T, HEADER)])
    run_with_commit_failure(rig, ingest.start_ingest, after_commit)
    assert get_row_counts() == [int(after_commit)] * 6

    rig.land(TX_OBSERVATIONS, sightings)
    rig.land(BLOCK_OBSERVATIONS, [(2, T, HEADER)])
    rig.run(ingest.start_ingest)
    assert get_row_counts() == [1] * 6


def test_ingest_deduplicates_correctly_when_other_jobs_add_and_remove_keys(
    spark, rig, tmp_path
):
    def collect_stored_txs():
        return collect_sorted_tuples(rig.read(TXS).select("raw", "firstseen"))

    create_store(spark, rig.location)
    rig.land(TX_OBSERVATIONS, [make_sighting(1, b"purged", block_hash=BLOCK_HASH)])
    rig.land(BLOCK_OBSERVATIONS, [(1, T - HOUR, HEADER)])
    query = ingest.start_ingest(
        spark, rig.landing, rig.location, rig.checkpoint, 100 * MS
    )
    try:
        query.processAllAvailable()
        assert len(query.lastProgress["sources"]) == len(schemas.RAW_INPUT_TABLES) + 1
        batch_dir = build.write_tables(
            tmp_path / "batch", {TX_OBSERVATIONS: [make_sighting(2, b"loaded")]}
        )
        batch_ingest.ingest_sightings(spark, Landing(batch_dir), rig.location)
        rig.land(TX_OBSERVATIONS, [make_sighting(3, b"loaded", T + HOUR)])
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_stored_txs() == [(b"loaded", T), (b"purged", T)]

    maintain.purge_negative_waits(spark, rig.location, T, cascade=True)
    rig.land(
        TX_OBSERVATIONS,
        [make_sighting(4, b"purged", T + DAY), make_sighting(5, b"loaded", T + DAY)],
    )
    rig.run(ingest.start_ingest)
    assert collect_stored_txs() == [(b"loaded", T), (b"purged", T + DAY)]


@pytest.mark.parametrize(
    ("job", "rows_added"),
    [
        (
            "ingest",
            {
                "txs": 1,
                "tx_features": 1,
                "txouts": 1,
                "relations": 1,
                "linked_sightings": 1,
                "fee_lookups": 1,
            },
        ),
        ("first seen", {"first_sightings": 1}),
        ("waits", {"waits": 1, "tx_times": 1}),
        ("late links", {"late_links": 1}),
        ("alerts", {"watched": 2, "alert_events": 1}),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_micro_batch_appends_only_new_rows_without_scanning_history(
    spark, rig, rows_opened, job, rows_added
):
    now = T + 30 * DAY
    start, options = {
        "ingest": (ingest.start_ingest, {}),
        "first seen": (first_seen.start_first_seen, {"stored_txs": TXS.empty(spark)}),
        "waits": (confirmations.start_confirmation_waits, {}),
        "late links": (late_links.start_late_links, {}),
        "alerts": (alerts.start_overdue_alerts, {"clock": lambda: now}),
    }[job]
    late_links.snapshot_unlinked_txs(
        make_dataframe(spark, TXS, [(digest(b"7"),)]),
        RELATIONS.empty(spark),
        rig.location,
    )
    rig.land(TX_OBSERVATIONS, [make_sighting(seq, b"%d" % seq) for seq in range(2000)])
    rig.land(BLOCK_OBSERVATIONS, [(1, T, HEADER)])
    rig.run(start, **options)

    parts_before = set(rig.tables().parts)
    rows_opened.clear()
    next_batch = [
        make_sighting(3000, b"5", now),
        make_sighting(3001, b"7", now, block_hash=BLOCK_HASH),
        make_sighting(3002, b"new", now),
    ]
    rig.land(TX_OBSERVATIONS, next_batch)
    rig.run(start, **options)
    assert [name for name, df in rows_opened if df.inputFiles()] == []
    assert parts_before <= set(rig.tables().parts)
    added_counts = Counter()
    for part in set(rig.tables().parts) - parts_before:
        added_counts[part.table] += spark.read.parquet(
            f"{rig.location}/{part.path}"
        ).count()
    assert added_counts == Counter(rows_added)


def test_late_fee_does_not_rewrite_transactions(spark, rig):
    create_store(spark, rig.location)
    rig.land(TX_OBSERVATIONS, [make_sighting(1, b"a"), make_sighting(2, b"b")])
    rig.run(ingest.start_ingest)
    folders_before = rig.tables().folders(TXS)
    rig.land(MEMPOOL_SNAPSHOTS, [make_poll(T + 100 * MS, {b"a": 1e-8})])
    rig.run(ingest.start_ingest)
    assert rig.tables().folders(TXS) == folders_before
    assert collect_sorted_tuples(
        History.of_store(rig.tables(), T).txs.select("raw", "fee")
    ) == [(b"a", 1), (b"b", 0)]


def test_ingest_handles_min_and_max_timestamps(spark, rig):
    create_store(spark, rig.location)
    boundary_times = {b"early": EARLIEST, b"late": LATEST}
    links = [
        make_sighting(seq, raw, ts, block_hash=BLOCK_HASH)
        for seq, (raw, ts) in enumerate(boundary_times.items(), start=2)
    ]
    rig.land(
        TX_OBSERVATIONS,
        [
            make_sighting(seq, raw, ts)
            for seq, (raw, ts) in enumerate(boundary_times.items())
        ]
        + links,
    )
    rig.run(ingest.start_ingest)
    rig.land(TX_OBSERVATIONS, links)
    rig.land(
        MEMPOOL_SNAPSHOTS,
        [make_poll(ts, {raw: 1e-8}) for raw, ts in boundary_times.items()],
    )
    rig.run(ingest.start_ingest)
    assert collect_sorted_tuples(rig.read(TXS).select("raw", "firstseen", "fee")) == [
        (raw, ts, 1) for raw, ts in boundary_times.items()
    ]
    assert rig.read(RELATIONS).count() == 2


def test_ingest_reads_json_lines_and_quarantines_malformed_records(spark, tmp_path):
    rig = StreamingJobHarness(spark, tmp_path, "json")
    create_store(spark, rig.location)
    rig.land(TX_OBSERVATIONS, [make_sighting(1, b"a")])
    # Synthetic record, deliberately truncated.
    (tmp_path / "landing/tx_observations.json/broken.json").write_text('{"seq":2,"see')
    rig.run(ingest.start_ingest)
    assert collect_sorted_tuples(rig.read(TXS).select("raw", "firstseen")) == [
        (b"a", T)
    ]
    assert collect_sorted_tuples(rig.read(schemas.UNREADABLE_LINES)) == [
        ("tx_observations", '{"seq":2,"see')
    ]


@pytest.mark.parametrize("after_commit", [False, True])
def test_batch_is_counted_exactly_once_after_commit_failure(spark, rig, after_commit):
    rig.land(LIVE_FEED, [message(1, T), message(2, T)])
    run_with_commit_failure(rig, relay.start_activity, after_commit)
    rig.run(relay.start_activity)
    assert rig.read(relay.ACTIVITY).count() == 4

    rig.land(LIVE_FEED, [message(2, T), message(3, T)])
    rig.run(relay.start_activity)
    expected_windows = [
        (T - seconds * SECOND, "tx", 3, 3.0) for seconds in (45, 30, 15, 0)
    ]
    assert (
        collect_sorted_tuples(relay.read_activity(spark, rig.location))
        == expected_windows
    )


def test_batch_is_retried_on_commit_conflict(spark, rig, monkeypatch):
    original_commit = TableSet.commit

    def commit_with_conflict(tables, *writes):
        if tables.version == 0:
            original_commit(TableSet.open(spark, rig.location))
        return original_commit(tables, *writes)

    monkeypatch.setattr(TableSet, "commit", commit_with_conflict)
    rig.land(LIVE_FEED, [message(1, T)])
    rig.run(relay.start_live_pane)
    assert rig.read(relay.ANNOUNCEMENTS).count() == 1


def test_sighting_is_buffered_until_polls_advance_past_it(spark, rig):
    def collect_fees(df):
        return collect_sorted_tuples(df.select("seq", "extra", "fee"))

    rig.land(
        TX_OBSERVATIONS,
        [
            make_sighting(1, b"listed"),
            make_sighting(2, b"unlisted"),
            make_sighting(3, b"last", T + HOUR),
        ],
    )
    rig.run(enrichment.start_enrichment)
    assert collect_fees(rig.read(enrichment.ENRICHED)) == []

    rig.land(
        MEMPOOL_SNAPSHOTS,
        [
            make_poll(T + 10 * MS, {b"listed": 1e-8}),
            make_poll(T + 210 * MS, {b"other": 1e-8}),
        ],
    )
    rig.run(enrichment.start_enrichment)
    assert collect_fees(rig.read(enrichment.ENRICHED)) == [(1, True, 1)]

    rig.land(
        TX_OBSERVATIONS, [make_sighting(1, b"listed"), make_sighting(2, b"unlisted")]
    )
    rig.land(MEMPOOL_SNAPSHOTS, [make_poll(T + 410 * MS, {})])
    rig.run(enrichment.start_enrichment)
    assert collect_fees(rig.read(enrichment.ENRICHED)) == [(1, True, 1), (2, False, 0)]

    enrichment.flush_waiting_sightings(spark, rig.location)
    assert collect_fees(rig.read(enrichment.ENRICHED)) == [
        (1, True, 1),
        (2, False, 0),
        (3, False, 0),
    ]
    assert (
        collect_fees(rig.read(enrichment.WAITING))
        == collect_fees(rig.read(enrichment.CORRECTIONS))
        == []
    )


def test_future_dated_polls_do_not_emit_sightings_early(rig):
    future_polls = [
        make_poll(T + offset, {})
        for offset in (MINUTE, 365 * DAY, 365 * DAY, 400 * DAY)
    ]
    rig.land(TX_OBSERVATIONS, [make_sighting(1, b"a")])
    rig.land(MEMPOOL_SNAPSHOTS, [make_poll(T - 190 * MS, {}), *future_polls])
    rig.run(enrichment.start_enrichment)
    assert rig.read(enrichment.ENRICHED).count() == 0

    rig.land(
        MEMPOOL_SNAPSHOTS,
        [make_poll(T + 10 * MS, {b"a": 0.0001}), make_poll(T + 210 * MS, {})],
    )
    rig.run(enrichment.start_enrichment)
    assert collect_sorted_tuples(
        rig.read(enrichment.ENRICHED).select("seq", "extra", "fee")
    ) == [(1, True, 10_000)]
    assert rig.read(enrichment.CORRECTIONS).count() == 0


def test_late_poll_emits_corrections_only_for_changed_sightings(spark, rig):
    rig.land(
        TX_OBSERVATIONS,
        [
            make_sighting(1, b"same"),
            make_sighting(2, b"dearer"),
            make_sighting(3, b"free"),
        ],
    )
    rig.land(
        MEMPOOL_SNAPSHOTS,
        [
            make_poll(T + 210 * MS, {b"same": 1e-8, b"dearer": 1e-8}, 0.0),
            make_poll(T + 410 * MS, {}),
        ],
    )
    rig.run(enrichment.start_enrichment)
    rig.land(
        MEMPOOL_SNAPSHOTS,
        [make_poll(T + 10 * MS, {b"same": 1e-8, b"dearer": 2e-8, b"free": 0.0}, 0.0)],
    )
    rig.run(enrichment.start_enrichment)
    assert collect_sorted_tuples(
        rig.read(enrichment.CORRECTIONS).select("seq", "extra", "fee")
    ) == [(2, True, 2), (3, True, 0)]


@pytest.mark.usefixtures("eager_merging")
def test_enrichment_matches_reference_with_both_streams_out_of_order(
    spark, rig, awkward_dir
):
    for sightings, polls in zip(
        split_into_thirds(awkward_dir, TX_OBSERVATIONS),
        split_into_thirds(awkward_dir, MEMPOOL_SNAPSHOTS),
    ):
        rig.land(TX_OBSERVATIONS, sightings)
        rig.land(MEMPOOL_SNAPSHOTS, polls)
        rig.run(enrichment.start_enrichment)
    enrichment.flush_waiting_sightings(spark, rig.location)
    assert rig.read(enrichment.CORRECTIONS).count() > 0
    enriched_df = enrichment.read_enriched(spark, rig.location).drop("txid")
    assert_same_rows(
        enriched_df.toArrow(),
        run_duckdb_query(awkward_dir, load_expected_sql("stream_enrich_fees")),
    )


@pytest.mark.usefixtures("eager_merging")
@pytest.mark.parametrize(
    ("query", "table", "start", "options", "read"),
    [
        (
            "stream_mempool_spells",
            MEMPOOL_SNAPSHOTS,
            spells.start_spells,
            {},
            spells.read_spells,
        ),
        (
            "stream_feed_activity",
            LIVE_FEED,
            relay.start_activity,
            {},
            relay.read_activity,
        ),
        (
            "stream_overdue_alerts",
            TX_OBSERVATIONS,
            alerts.start_overdue_alerts,
            {"clock": lambda: INPUT_END},
            alerts.read_alerts,
        ),
    ],
)
def test_results_are_independent_of_row_order(
    spark, rig, awkward_dir, query, table, start, options, read
):
    for rows in split_into_thirds(awkward_dir, table):
        rig.land(table, rows)
        rig.run(start, **options)
    assert_same_rows(
        hex_encode_binary_columns(read(spark, rig.location)).toArrow(),
        run_duckdb_query(awkward_dir, load_expected_sql(query)),
    )


def test_late_poll_merges_two_spells_across_midnight(spark, rig):
    def run_and_collect_spells(*poll_times):
        rig.land(MEMPOOL_SNAPSHOTS, [make_poll(ts, {b"a": 0.0}) for ts in poll_times])
        rig.run(spells.start_spells)
        return collect_sorted_tuples(
            spells.read_spells(spark, rig.location).drop("display_id")
        )

    first_at = T - 30 * SECOND
    last_at = T + 30 * SECOND
    assert run_and_collect_spells(first_at, last_at) == [
        (first_at, first_at, 1),
        (last_at, last_at, 1),
    ]
    assert run_and_collect_spells(T, last_at) == [(first_at, last_at, 3)]
    assert run_and_collect_spells(T + MINUTE) == [(first_at, T + MINUTE, 4)]


def test_link_is_buffered_across_restarts_until_block_arrives(rig):
    link = make_sighting(2, b"a", T + HOUR, block_hash=BLOCK_HASH)
    rig.land(TX_OBSERVATIONS, [make_sighting(1, b"a", T), link])
    rig.run(confirmations.start_confirmation_waits)
    assert (
        rig.read(confirmations.WAITS).count(),
        rig.read(confirmations.OPEN_LINKS).count(),
    ) == (0, 1)

    for seq in (1, 2):
        rig.land(TX_OBSERVATIONS, [link])
        rig.land(BLOCK_OBSERVATIONS, [(seq, T + seq * SECOND, HEADER)])
        rig.run(confirmations.start_confirmation_waits)
    assert collect_sorted_tuples(
        rig.read(confirmations.WAITS).select("seq", "conf_us", "status")
    ) == [(2, 1_000_000, "confirmed")]
    assert rig.read(confirmations.OPEN_LINKS).count() == 0


def test_forgotten_transaction_is_linked_by_block_weeks_later(spark, rig):
    txs_df = make_dataframe(spark, TXS, [(digest(b"a"), None, T - 4 * DAY)])
    late_links.snapshot_unlinked_txs(txs_df, RELATIONS.empty(spark), rig.location)

    def collect_statuses():
        return collect_sorted_tuples(
            late_links.read_statuses(spark, rig.location, T).select(
                "new_links", "status_after"
            )
        )

    assert collect_statuses() == [(0, "forgotten")]
    for _ in range(2):
        rig.land(
            TX_OBSERVATIONS,
            [make_sighting(1, b"a", T + 30 * DAY, block_hash=BLOCK_HASH)],
        )
        rig.run(late_links.start_late_links)
        assert collect_statuses() == [(1, "linked")]


def test_alerts_update_on_clock_and_late_sightings_without_duplicates(spark, rig):
    def run_and_collect_events(now, *sightings):
        if sightings:
            rig.land(TX_OBSERVATIONS, sightings)
        rig.run(alerts.start_overdue_alerts, clock=lambda: now)
        version = TableSet.open(spark, rig.location).version
        return dict(
            collect_sorted_tuples(
                rig.read(alerts.ALERT_EVENTS)
                .filter(f"version = {version}")
                .select("txid", "event")
            )
        )

    raw_txs = (b"resolved", b"withdrawn", b"moved", b"unchanged")
    assert (
        run_and_collect_events(
            T + 72 * HOUR, *(make_sighting(seq, raw) for seq, raw in enumerate(raw_txs))
        )
        == {}
    )
    assert run_and_collect_events(T + 73 * HOUR) == {
        digest(raw): "raised" for raw in raw_txs
    }
    late_sightings = [
        make_sighting(4, b"resolved", T + 80 * HOUR, block_hash=BLOCK_HASH),
        make_sighting(5, b"withdrawn", T + 72 * HOUR, block_hash=BLOCK_HASH),
        make_sighting(6, b"moved", T - HOUR),
        make_sighting(7, b"unchanged", T + HOUR),
    ]
    assert run_and_collect_events(T, *late_sightings) == {
        digest(raw): raw.decode() for raw in raw_txs[:3]
    }
    assert alerts.read_alerts(spark, rig.location).count() == 3


def test_updated_due_time_alerts_once_and_idle_triggers_write_nothing(spark, rig):
    def run_at(now, *sightings):
        if sightings:
            rig.land(TX_OBSERVATIONS, sightings)
        rig.run(alerts.start_overdue_alerts, clock=lambda: now)
        return rig.tables().version, os.listdir(spark.conf.get("spark.checkpoint.dir"))

    run_at(T, make_sighting(1, b"mined"), make_sighting(2, b"stuck"))
    earlier_sightings = [
        make_sighting(3, b"mined", T - DAY, block_hash=BLOCK_HASH),
        make_sighting(4, b"stuck", T - DAY),
    ]
    state_after_alert = run_at(T + 60 * HOUR, *earlier_sightings)
    assert run_at(T + 9 * DAY) == state_after_alert
    assert collect_sorted_tuples(
        rig.read(alerts.ALERT_EVENTS).select("txid", "event")
    ) == [(digest(b"stuck"), "raised")]


def test_activity_counts_message_arriving_one_day_late(spark, rig):
    for seq, sent_at in enumerate([T + DAY, T + DAY, T]):
        rig.land(LIVE_FEED, [message(seq, sent_at)])
        rig.run(relay.start_activity)
    assert (
        collect_sorted_tuples(
            relay.read_activity(spark, rig.location).select("messages")
        )
        == [(1,)] * 4 + [(2,)] * 4
    )


def test_named_stream_results_match_reference_queries(spark, sample_dir):
    reference_queries = {
        "pane": ("stream_live_window", "seq, received_at, band"),
        "fees": ("stream_enrich_fees", "seq, seen_at, CASE WHEN extra THEN fee END"),
        "alerts": (
            "stream_overdue_alerts",
            "txid, due_at, if(resolved_at IS NULL, 'open', 'resolved')",
        ),
        "spells": ("stream_mempool_spells", "display_id, first_at, polls"),
        "activity": ("stream_feed_activity", "type, window_start, messages"),
        "late_links": ("stream_late_confirmation", "txid, linked_at, status_after"),
    }
    assert collect_sorted_tuples(
        streams.watch_stream_results(spark, sample_dir)
    ) == sort_rows(
        (name, str(key), ts, None if value is None else str(value))
        for name, (query, columns) in reference_queries.items()
        for key, ts, value in collect_sorted_tuples(
            run_duckdb_query(
                sample_dir, f"SELECT {columns} FROM ({load_expected_sql(query)})"
            )
        )
    )


def test_refresh_does_not_read_links_older_than_report_week(
    spark, rig, edge_dir, rows_opened
):
    old_txid, recent_txid = bytes([14]), bytes([6])
    adopt_store(spark, edge_dir, rig.location)
    rig.land(RELATIONS, [(recent_txid, b"second"), (old_txid, b"second")])
    rig.run(refresh.start_refresh, clock=lambda: T)
    rig.land(RELATIONS, [(recent_txid, b"first")])
    rows_opened.clear()
    rig.run(refresh.start_refresh, clock=lambda: T)
    scanned_txids = [
        txid
        for name, df in list(rows_opened)
        if name == RELATIONS.name
        for txid, _ in collect_sorted_tuples(df)
    ]
    assert (scanned_txids.count(recent_txid), scanned_txids.count(old_txid)) == (2, 0)
    assert [txid for txid, _ in collect_sorted_tuples(rig.read(RELATIONS))].count(
        old_txid
    ) == 2


def test_links_are_appended_once_when_refresh_fails(spark, rig, edge_dir, monkeypatch):
    def failing_publish(*_):
        raise OSError("power cut")

    adopt_store(spark, edge_dir, rig.location)
    rig.run(refresh.start_refresh, clock=lambda: T)
    documents_before = collect_sorted_tuples(
        publish.read_published_documents(spark, rig.location)
    )
    rig.land(RELATIONS, [(bytes([6]), b"second")] * 2)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(publish.ReportPublisher, "publish", failing_publish)
        rig.run(refresh.start_refresh, clock=lambda: T)
    assert (
        collect_sorted_tuples(publish.read_published_documents(spark, rig.location))
        == documents_before
    )

    rig.run(refresh.start_refresh, clock=lambda: T)
    assert (
        rig.read(RELATIONS).count()
        == History.of_folder(spark, edge_dir).relations.count() + 2
    )
    assert (
        collect_sorted_tuples(publish.read_published_documents(spark, rig.location))
        != documents_before
    )


def test_refresh_resumes_after_first_batch_failure(spark, rig, edge_dir):
    def failing_clock():
        raise OSError("no time")

    adopt_store(spark, edge_dir, rig.location)
    with pytest.raises(StreamingQueryException, match="no time"):
        rig.run(refresh.start_refresh, clock=failing_clock)
    rig.run(refresh.start_refresh, clock=lambda: T)
    rig.run(refresh.start_refresh, clock=lambda: T + DAY)
    assert dict(
        collect_sorted_tuples(publish.read_published_documents(spark, rig.location))
    )["latest"].startswith("2024-02-01")


def test_idle_refresh_updates_transaction_ages_without_recomputing_join(
    spark, rig, edge_dir, monkeypatch
):
    joined_week_spy = Mock(wraps=lifecycle.joined_week)
    monkeypatch.setattr(lifecycle, "joined_week", joined_week_spy)
    adopt_store(spark, edge_dir, rig.location)
    clock_times = (T + days * DAY for days in range(1000))
    query = refresh.start_refresh(
        spark,
        rig.landing,
        rig.location,
        rig.checkpoint,
        timedelta(seconds=1),
        lambda: next(clock_times),
    )
    reports_path = publish.reports_location(rig.location)
    deadline = time.monotonic() + 120
    try:
        while (
            TableSet.open(spark, reports_path).version < 2
            and time.monotonic() < deadline
        ):
            query.awaitTermination(0.2)
    finally:
        query.stop()
    v2_reports = dict(
        collect_sorted_tuples(
            TableSet.open(spark, reports_path, version=2).read(schemas.REPORTS)
        )
    )
    assert v2_reports["latest"] == "2024-02-01 00:00:00.000000"
    assert joined_week_spy.call_count == 1
    assert v2_reports == dict(
        collect_sorted_tuples(
            publish.publish_reports(spark, rig.location, T + DAY).read(schemas.REPORTS)
        )
    )
