"""Test the output and idempotency of the batch jobs. All malformed input is synthetic."""

from datetime import date
from pathlib import Path

import pytest

from blocklag.operators import lifecycle
from blocklag.plans import ingest, maintain, publish, rollups, routing, spends
from blocklag.plans.create import create_store
from blocklag.sources import schemas
from blocklag.sources.landing import Landing, read_table
from blocklag.sources.schemas import (
    BLOCK_OBSERVATIONS,
    BLOCKS,
    MEMPOOL_SNAPSHOTS,
    RELATIONS,
    TX_FEATURES,
    TX_OBSERVATIONS,
    TXOUTS,
    TXS,
    make_quarantine_table,
)
from blocklag.sources.store import History, open_store
from blocklag.sources.tableset import TableSet
from tests.support import build
from tests.support.build import (
    DAY,
    HOUR,
    MS,
    US,
    T,
    digest,
    make_dataframe,
    make_outputs,
    make_poll,
    make_sighting,
    write_tables,
)
from tests.support.compare import collect_dicts, collect_sorted_tuples

HEADER = build.make_block_header(bytes(32))
BLOCK_HASH = digest(HEADER)


def collect_store_tables(store):
    tables = (
        *schemas.STORE_TABLES,
        ingest.REJECTED_TXS,
        ingest.REJECTED_BLOCKS,
        schemas.UNREADABLE_LINES,
    )
    return {table.name: collect_sorted_tuples(store.read(table)) for table in tables}


@pytest.fixture
def load(spark, tmp_path_factory, location):
    """Create an empty store and return a function that ingests rows into it."""
    create_store(spark, location)

    def ingest_rows(sightings=(), blocks=(), polls=(), **options):
        rows_by_table = {
            TX_OBSERVATIONS: sightings,
            BLOCK_OBSERVATIONS: blocks,
            MEMPOOL_SNAPSHOTS: polls,
        }
        landing = Landing(
            write_tables(tmp_path_factory.mktemp("landing"), rows_by_table)
        )
        return ingest.ingest_sightings(spark, landing, location, **options)

    return ingest_rows


def test_create_store_quarantines_invalid_rows_and_overwrites_existing_store(
    spark, tmp_path, edge_dir, location
):
    rows_by_table = {
        TXS: [
            (b"a", "pubkey"),
            (b"b", None),
            (b"c", "Pubkey"),
            (None, "pubkey"),
            (b"d", "pubkey"),
            (b"d", "multisig"),
        ],
        TXOUTS: [
            (b"a", 0, 1, "pubkey"),
            (b"a", 1, 1, ""),
            (b"a", None, 1, None),
            (b"nobody", 0, 1, None),
        ],
        RELATIONS: [(b"a", b"x"), (b"a", b"x"), (None, None)],
    }
    create_store(spark, location, edge_dir)
    store = create_store(
        spark, location, write_tables(tmp_path / "history", rows_by_table)
    )

    assert collect_sorted_tuples(store.read(TXS).select("txid")) == [(b"a",), (b"b",)]
    assert collect_sorted_tuples(
        store.read(make_quarantine_table(TXS)).select("txid", "reason")
    ) == [
        (None, "null_key"),
        (b"c", "unknown_kind"),
        (b"d", "repeated_key"),
        (b"d", "repeated_key"),
    ]
    assert collect_sorted_tuples(store.read(TXOUTS).select("txid", "vout")) == [
        (b"a", 0),
        (b"nobody", 0),
    ]
    assert (store.read(RELATIONS).count(), store.read(BLOCKS).count()) == (3, 0)


def test_ingest_uses_fee_from_first_poll_within_timeout(load):
    raw_txs = [b"twice", b"on the limit", b"too late", b"too early", b"tied"]
    polls = [
        make_poll(T + 240 * MS, {b"twice": 0.0001}),
        make_poll(T + 40 * MS, {b"twice": 0.0003, b"tied": 0.0002}),
        make_poll(T + 40 * MS, {b"tied": 0.0001}, priority=7.0),
        make_poll(T + 250 * MS, {b"on the limit": 0.0001}),
        make_poll(T + 250 * MS + US, {b"too late": 0.0001}),
        make_poll(T - US, {b"too early": 0.0001}),
    ]
    store = load(
        [make_sighting(seq, raw) for seq, raw in enumerate(raw_txs)], polls=polls
    )
    assert collect_sorted_tuples(
        store.read(TXS).select("raw", "extra", "fee", "priority")
    ) == [
        (b"on the limit", True, 10_000, 1.0),
        (b"tied", True, 10_000, 7.0),
        (b"too early", False, 0, 0.0),
        (b"too late", False, 0, 0.0),
        (b"twice", True, 30_000, 1.0),
    ]


def test_ingest_keeps_lowest_seq_and_later_sightings_are_insert_only(load):
    load(
        [
            make_sighting(1, b"loose first", T + HOUR),
            make_sighting(2, b"loose first", T, block_hash=BLOCK_HASH),
            make_sighting(
                3,
                b"block first",
                T,
                block_hash=BLOCK_HASH,
                outputs=make_outputs(build.MULTISIG),
            ),
            make_sighting(4, b"block first", T + HOUR),
        ],
        blocks=[(1, T + HOUR, HEADER), (2, T, HEADER)],
        polls=[make_poll(T + HOUR, {b"loose first": 0.0001, b"block first": 0.0001})],
    )
    later_outputs = make_outputs(build.PUBKEY, build.NULLDATA)
    store = load(
        [
            make_sighting(
                5, b"block first", T - DAY, block_hash=BLOCK_HASH, outputs=later_outputs
            )
        ],
        [(3, T - DAY, HEADER)],
    )

    assert collect_sorted_tuples(
        store.read(TXS).select("raw", "kind", "firstseen", "extra", "fee")
    ) == [
        (b"block first", "multisig", T, None, None),
        (b"loose first", "pubkeyhash", T + HOUR, True, 10_000),
    ]
    assert collect_sorted_tuples(store.read(BLOCKS)) == [(BLOCK_HASH, T + HOUR, None)]
    assert collect_sorted_tuples(store.read(TXOUTS).select("vout", "kind")) == [
        (0, "multisig"),
        (0, "pubkeyhash"),
        (1, "nulldata"),
    ]
    assert (digest(b"block first"), 0, 0, 0, 0, 1, 0) in collect_sorted_tuples(
        store.read(TX_FEATURES)
    )
    assert (
        collect_sorted_tuples(store.read(RELATIONS)).count(
            (digest(b"block first"), BLOCK_HASH)
        )
        == 2
    )


def test_ingest_preserves_links_when_observer_resets_seq(load):
    load([make_sighting(1, b"a", T, block_hash=BLOCK_HASH)])
    store = load(
        [
            make_sighting(1, b"a", T, block_hash=BLOCK_HASH),
            make_sighting(1, b"b", T + HOUR, block_hash=BLOCK_HASH),
        ]
    )
    assert store.read(RELATIONS).count() == 2


def test_bulletin_detection_is_opt_in_and_does_not_override_labels(load):
    text_outputs = make_outputs(b"\x76\xa9\x14twenty bytes of text\x88\xac", value=600)
    load([make_sighting(1, b"a", outputs=text_outputs)])
    unlabelled = make_sighting(2, b"b", outputs=text_outputs)
    labelled = make_sighting(3, b"c", outputs=text_outputs, kind="pubkey")
    store = load([unlabelled, labelled], detect_bulletins=True)
    assert collect_sorted_tuples(store.read(TXS).select("raw", "kind")) == [
        (b"a", "pubkeyhash"),
        (b"b", "bulletin"),
        (b"c", "pubkey"),
    ]


def test_rerun_and_compaction_leave_store_and_reports_unchanged(
    spark, awkward_dir, location
):
    create_store(spark, location, awkward_dir)
    reports = collect_sorted_tuples(
        publish.ingest_and_publish(spark, Landing(awkward_dir), location, T).read(
            schemas.REPORTS
        )
    )
    initial_tables = collect_store_tables(open_store(spark, location))
    assert {row[-1] for row in initial_tables["rejected_tx_observations"]} == {
        "null_raw",
        "unknown_kind",
    }
    assert len(initial_tables["rejected_block_observations"]) == 4

    publish.ingest_and_publish(spark, Landing(awkward_dir), location, T)
    assert collect_store_tables(open_store(spark, location)) == initial_tables
    assert (
        collect_sorted_tuples(publish.read_published_documents(spark, location))
        == reports
    )
    compacted_store = maintain.compact_store(spark, location, fan_in=2)
    assert collect_store_tables(compacted_store) == initial_tables
    assert len(compacted_store.folders(TXOUTS)) == 1
    assert len({folder.period for folder in compacted_store.folders(RELATIONS)}) == len(
        compacted_store.folders(RELATIONS)
    )
    assert (
        collect_sorted_tuples(
            publish.publish_reports(spark, location, T).read(schemas.REPORTS)
        )
        == reports
    )


def test_weekly_read_prunes_older_links_after_compaction(spark, edge_dir, location):
    old_key = (bytes([14]),)
    negative_wait_key = (bytes([10]),)

    def read_linked_txids(store, since=T - 7 * DAY):
        return collect_sorted_tuples(
            History.of_store(store, since).relations.select("txid")
        )

    all_txids = read_linked_txids(create_store(spark, location, edge_dir))
    assert old_key in all_txids
    assert read_linked_txids(maintain.compact_store(spark, location)) == [
        txid for txid in all_txids if txid != old_key
    ]
    purged_store = maintain.purge_negative_waits(spark, location, T)
    assert read_linked_txids(purged_store, T - 99 * DAY) == [
        txid for txid in all_txids if txid != negative_wait_key
    ]


def test_json_lines_round_trip_preserves_values(spark, awkward_dir, tmp_path):
    landing = Landing(str(tmp_path), "json")
    for table in schemas.RAW_INPUT_TABLES:
        original_df = read_table(spark, awkward_dir, table)
        landing.write(table, original_df)
        assert sorted(map(repr, collect_dicts(landing.read(spark, table)))) == sorted(
            map(repr, collect_dicts(original_df))
        )


def test_malformed_lines_are_quarantined_once(spark, tmp_path, location):
    landing = Landing(str(tmp_path / "landing"), "json")
    for table in schemas.RAW_INPUT_TABLES:
        landing.write(
            table,
            make_dataframe(
                spark,
                table,
                [make_sighting(1, b"good")] if table is TX_OBSERVATIONS else [],
            ),
        )
    malformed_lines = [
        '{"seq":2,"seen_at":"2024-01-31T00:00:00Z","raw":"!"}',
        '{"seq":3,"seen_',
        '{"seq":4}',
    ]
    malformed_lines += ["[]", "null", "oops"]
    Path(landing.path(TX_OBSERVATIONS), "broken.json").write_text(
        "\n\n".join(malformed_lines)
    )

    create_store(spark, location)
    for _ in range(2):
        store = ingest.ingest_sightings(spark, landing, location)
    assert collect_sorted_tuples(store.read(TXS).select("raw")) == [(b"good",)]
    assert collect_sorted_tuples(store.read(schemas.UNREADABLE_LINES)) == [
        ("tx_observations", line) for line in sorted(malformed_lines)
    ]


def test_routing_deduplicates_sightings_and_preserves_all_columns(spark, location):
    invalid_sighting = make_sighting(3, b"c", kind="witness", block_hash=None)
    txs_df = make_dataframe(
        spark,
        TX_OBSERVATIONS,
        [
            make_sighting(1, b"a"),
            make_sighting(2, b"b", block_hash=BLOCK_HASH),
            invalid_sighting,
        ]
        * 2,
    )
    blocks_df = make_dataframe(
        spark, BLOCK_OBSERVATIONS, [(1, T, HEADER), (2, T, None)] * 2
    )
    tables = routing.route_sightings(txs_df, blocks_df, location)

    routes = (
        routing.LOOSE_SIGHTINGS,
        routing.IN_BLOCK_SIGHTINGS,
        routing.BLOCK_SIGHTINGS,
        routing.BLOCK_QUARANTINE,
    )
    assert [
        collect_sorted_tuples(tables.read(route).select("seq")) for route in routes
    ] == [[(1,)], [(2,)], [(1,)], [(2,)]]
    assert collect_dicts(tables.read(routing.TX_QUARANTINE)) == [
        {**invalid_sighting, "copies": 2, "reason": "unknown_kind"}
    ]


def test_feed_routing_quarantines_malformed_messages_with_raw_payload(spark, location):
    payloads = [
        '{"type":"block","hash":"b1","size":"23434"}',
        '{"type":"ping"}',
        '{"type":"t',
        None,
    ]
    messages_df = make_dataframe(
        spark,
        schemas.LIVE_FEED,
        [(seq, T, payload) for seq, payload in enumerate(payloads)] * 2,
    )
    tables = routing.route_messages(messages_df, location)
    assert collect_sorted_tuples(tables.read(routing.ANNOUNCEMENTS)) == [
        (0, T, "block", "b1", None, 23434.0, None)
    ]
    assert collect_sorted_tuples(
        tables.read(routing.MESSAGE_QUARANTINE).select("seq", "message")
    ) == [(2, payloads[2]), (3, None)]


@pytest.mark.parametrize(
    ("cascade", "broadcast_keys"), [(False, 1), (True, 1), (True, 0)]
)
def test_purge_deletes_all_links_of_negative_wait_tx(
    spark, edge_dir, location, monkeypatch, cascade, broadcast_keys
):
    monkeypatch.setattr(maintain, "BROADCAST_KEYS", broadcast_keys)
    negative_wait_txid = bytes([10])
    initial_tables = collect_store_tables(create_store(spark, location, edge_dir))
    store = maintain.purge_negative_waits(spark, location, T, cascade)

    purged_tables = (
        ("relations", "txs", "tx_features", "txouts") if cascade else ("relations",)
    )
    expected = {
        name: [
            row
            for row in rows
            if name not in purged_tables or row[0] != negative_wait_txid
        ]
        for name, rows in initial_tables.items()
    }
    assert collect_store_tables(store) == expected != initial_tables
    mempool_txids = collect_sorted_tuples(
        lifecycle.mempool(store.read(TXS), store.read(RELATIONS), T).select("txid")
    )
    assert ((negative_wait_txid,) in mempool_txids) != cascade
    assert (
        maintain.purge_negative_waits(spark, location, T, cascade).version
        == store.version
    )


def test_backfill_sets_missing_fees_once_and_keeps_other_columns(spark, load, location):
    sightings = [
        make_sighting(1, b"missed"),
        make_sighting(2, b"found"),
        make_sighting(3, b"mined", block_hash=BLOCK_HASH),
    ]
    load(sightings, polls=[make_poll(T, {b"found": 1e-8})])
    later_polls_df = make_dataframe(
        spark,
        MEMPOOL_SNAPSHOTS,
        [make_poll(T + DAY, {b"missed": 2e-8, b"found": 3e-8, b"mined": 4e-8})],
    )
    assert [
        maintain.backfill_missed_fees(spark, location, later_polls_df).count()
        for _ in range(2)
    ] == [2, 0]
    assert collect_sorted_tuples(
        open_store(spark, location).read(TXS).select("raw", "firstseen", "extra", "fee")
    ) == [
        (b"found", T, True, 1),
        (b"mined", T, True, 4),
        (b"missed", T, True, 2),
    ]


def test_undecodable_transactions_are_quarantined(spark, location):
    valid_tx = build.serialise_tx([(bytes(32), 0)])
    txs_df = make_dataframe(
        spark,
        "txid binary, raw binary",
        [(b"whole", valid_tx), (b"cut", valid_tx[:-1]), (b"none", None)],
    )
    assert collect_sorted_tuples(
        spends.write_spends(txs_df, location).select("txid")
    ) == [(b"whole",)]
    assert collect_sorted_tuples(
        TableSet.open(spark, location).read(spends.UNDECODABLE)
    ) == [(b"cut",), (b"none",)]


def test_status_history_overwrites_only_requested_day(spark, edge_dir, location):
    history = History.of_folder(spark, edge_dir)
    day = date(2024, 1, 30)
    initial_rows = collect_sorted_tuples(
        rollups.write_status_history(
            history, location, (date(2024, 1, 25), date(2024, 1, 31))
        )
    )
    assert (
        collect_sorted_tuples(
            rollups.write_status_history(history, location, (day, day))
        )
        == initial_rows
    )

    overwritten_df = rollups.write_status_history(
        history._replace(txs=TXS.empty(spark)), location, (day, day)
    )
    assert (
        collect_sorted_tuples(overwritten_df)
        == [row for row in initial_rows if row[0].date() != day]
        != initial_rows
    )


def test_incremental_rate_summaries_match_full_recompute(spark, sample_dir, tmp_path):
    txs_df = read_table(spark, sample_dir, TXS)
    for start_day, end_day in [(1, 20), (21, 31), (20, 21)]:
        incremental_df = rollups.write_rate_summaries(
            txs_df,
            str(tmp_path / "a"),
            (date(2024, 1, start_day), date(2024, 1, end_day)),
        )
    assert collect_sorted_tuples(incremental_df) == collect_sorted_tuples(
        rollups.write_rate_summaries(txs_df, str(tmp_path / "b"))
    )
