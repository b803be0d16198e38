"""Test analysis and audit queries on small synthetic datasets, using hand-computed results for each boundary condition."""

import json
import math
from collections import defaultdict

import pytest

from blocklag.queries.common import INPUT_END
from blocklag.queries.index import QUERIES
from blocklag.sources.schemas import (
    BLOCK_OBSERVATIONS,
    BLOCKS,
    LIVE_FEED,
    MEMPOOL_SNAPSHOTS,
    RELATIONS,
    TX_FEATURES,
    TX_OBSERVATIONS,
    TXOUTS,
    TXS,
)
from tests.support import build
from tests.support.build import (
    DAY,
    HOUR,
    MINUTE,
    MS,
    SECOND,
    US,
    T,
    digest,
    make_block_header,
    make_outputs,
    make_poll,
    make_sighting,
)
from tests.support.compare import sort_rows, collect_sorted_tuples

KIND = "pubkey"


class ScenarioBuilder:
    """Build the input tables for a test. Transactions get sequential single-byte txids, starting at 1."""

    def __init__(self, spark, data_dir):
        self.spark = spark
        self.folder = data_dir
        self.rows = defaultdict(list)

    def tx(
        self,
        wait=None,
        seen=T - HOUR,
        kind=KIND,
        size=100,
        extra=True,
        priority=0.0,
        fee=100,
        links=1,
    ):
        """Add a transaction and return its txid. If `wait` is given, confirm it in a new block at `seen + wait`."""
        txid = bytes([len(self.rows[TXS]) + 1])
        self.rows[TXS].append((txid, kind, seen, size, extra, priority, fee))
        if wait is not None:
            self.rows[BLOCKS].append((txid, seen + wait))
            self.rows[RELATIONS] += [(txid, txid)] * links
        return txid

    def message(self, seq, received_at=T, **fields):
        self.rows[LIVE_FEED].append(
            (seq, received_at, json.dumps({"type": "tx", **fields}))
        )

    def expect(self, query_name, *expected_rows, columns="*"):
        result_df = QUERIES[query_name](
            self.spark, build.write_tables(self.folder, self.rows)
        ).selectExpr(columns.split())
        expected = [
            tuple(pytest.approx(v) if isinstance(v, float) else v for v in row)
            for row in sort_rows(expected_rows)
        ]
        assert collect_sorted_tuples(result_df) == expected


@pytest.fixture
def case(spark, tmp_path):
    return ScenarioBuilder(spark, tmp_path)


def test_wait_percentiles_count_every_link_with_wait_over_five_microseconds(case):
    for wait_us, links in ((5, 1), (6, 1), (10, 2), (30, 1)):
        case.tx(wait_us * US, links=links)
    case.tx(7 * US, kind=None)
    case.tx(HOUR, seen=T - 7 * DAY)
    case.expect("wait_percentiles", (KIND, 4, 10, 30, 30), (None, 1, 7, 7, 7))


def test_slowest_confirmations_keep_daily_top_ten_and_break_ties_by_txid(case):
    for wait in [SECOND] * 11 + [2 * SECOND]:
        case.tx(wait, seen=T - US)
    case.tx(5 * US, seen=T)
    case.tx(6 * US, seen=T, kind=None)
    previous_day_rows = [
        (KIND, (T - DAY).date(), position, f"{txid:02x}")
        for position, txid in enumerate([12, *range(1, 10)], 1)
    ]
    case.expect(
        "slowest_confirmations",
        *previous_day_rows,
        (None, T.date(), 1, "0e"),
        columns="kind seen_on position txid",
    )


def test_blocks_waited_includes_competing_blocks_and_excludes_block_at_arrival(case):
    case.tx(2 * MINUTE, seen=T, links=2)
    case.tx(5 * US)
    case.rows[BLOCKS] += [
        (b"b%d" % minutes, T + minutes * MINUTE) for minutes in range(4)
    ] + [(b"undated", None)]
    case.expect("blocks_waited", ("01", KIND, 120_000_000, 3))


def test_confirmation_curve_rounds_waits_up_and_censors_unconfirmed_txs(case):
    for wait in (MINUTE, MINUTE + US, 5 * US, HOUR):
        case.tx(wait, seen=T - 10 * MINUTE)
    case.tx(seen=T - MINUTE)
    case.tx(MINUTE, extra=None)
    case.tx(HOUR, kind=None)
    case.expect(
        "confirmation_curve",
        (KIND, 1, 4, 1, 0.75),
        (KIND, 2, 2, 1, 0.375),
        (None, 60, 1, 1, 0.0),
    )


def test_size_and_priority_bands_include_their_lower_bounds(case):
    case.tx(2 * SECOND, size=349, priority=999_999.0, fee=0)
    case.tx(5 * US, size=350, priority=1e6, fee=None)
    case.tx(size=10_000, priority=1e8, fee=30)
    case.tx(extra=False)
    metrics_by_band = {
        ("small", "low"): (1, 1, 1, 2.0, 0.0),
        ("avg", "mid"): (1, 0, 0, None, None),
        ("large", "high"): (1, 0, 0, None, 30.0),
    }
    expected_rows = [
        (*key, *metrics)
        for (s, p), metrics in metrics_by_band.items()
        for key in ((s, p), (s, "all"), ("all", p))
    ]
    case.expect(
        "wait_by_size_and_priority", *expected_rows, ("all", "all", 3, 1, 1, 2.0, 15.0)
    )


def test_output_mix_lists_classes_with_positive_counts(case):
    case.rows[TX_FEATURES] = [
        (case.tx(2 * SECOND), 0, 1, 0, 0, 0, 2),
        (case.tx(5 * US, size=300, extra=False, fee=0), None, 5, None, None, None, 1),
        (case.tx(size=None, extra=None), 0, 0, 0, 0, 0, None),
    ]
    case.tx(SECOND)
    case.expect(
        "wait_by_output_mix",
        ("pubkey+nulldata", 2, 1, 2.0, 200.0, 100.0),
        ("none", 1, 0, None, None, None),
    )


def test_fee_rates_are_bucketed_by_powers_of_two(case):
    for seconds, fee in ((1, 400), (2, 500), (4, 600), (13, 799)):
        case.tx(seconds * SECOND, fee=fee, links=seconds)
    case.tx(5 * US, fee=800)
    case.tx(fee=99, kind=None)
    case.tx(SECOND, size=0)
    expected_rows = (
        (KIND, 4, 4, 0, 4, 5.0, 3.0),
        (KIND, 8, 1, 0, 0, None, None),
        (None, 0, 1, 1, 0, None, None),
    )
    case.expect("wait_by_fee_rate", *expected_rows)


def test_fee_for_target_accepts_exactly_eighty_percent_confirmed_at_deadline(case):
    half_hour = 30 * MINUTE
    for wait, fee in [
        (None, 100),
        (None, 199),
        (half_hour + US, 200),
        *[(half_hour, 300)] * 3,
        (-SECOND, 400),
    ]:
        case.tx(wait, seen=T - 2 * DAY, fee=fee)
    case.tx(seen=T - 2 * DAY, kind=None)
    case.tx(seen=T - DAY, fee=900)
    confirmed_by_target = {30: 4, 60: 5, 360: 5, 1440: 5}
    unmet_rows = [(None, target, None, None, None) for target in confirmed_by_target]
    case.expect(
        "fee_for_target",
        *((KIND, target, 2, 5, count) for target, count in confirmed_by_target.items()),
        *unmet_rows,
    )


def test_high_fee_forgotten_txs_require_at_least_median_rate_and_age_over_72_hours(
    case,
):
    before_cutoff = T - 72 * HOUR - US
    case.tx(seen=before_cutoff, fee=200)
    case.tx(seen=before_cutoff, fee=199)
    case.tx(seen=before_cutoff + US, fee=5000)
    case.tx(seen=before_cutoff, fee=5000, kind=None)
    for fee in (100, 200, 200, 900):
        case.tx(SECOND, fee=fee, links=fee // 100)
    case.expect("well_paid_forgotten", ("01", KIND, before_cutoff, 2.0, 2.0, 1))


def test_wait_on_fee_regression_fits_inverse_relationship_exactly(case):
    for seconds, fee in ((8, 0), (4, 100), (2, 300)):
        case.tx(seconds * SECOND, fee=fee)
    for wait, fee in ((SECOND, 0), (MINUTE, 100), (5 * US, 200)):
        case.tx(wait, fee=fee, kind=None)
    case.expect(
        "fit_wait_on_fee",
        (KIND, 3, -1.0, math.log(8), 1.0),
        (None, 2, None, None, None),
    )


def test_conf_rates_history_uses_only_blocks_known_as_of_each_midnight(case):
    case.tx(seen=T - 72 * HOUR)
    case.tx(seen=T - 72 * HOUR - US)
    case.tx(2 * HOUR, seen=T - DAY - HOUR, kind=None, links=2)
    case.tx(5 * US, kind="multisig")
    case.tx(4 * US)
    pending_rows = [(T - days * DAY, KIND, 0, 0, 2, 0) for days in (1, 2, 3)]
    mined_later_rows = (T - DAY, None, 0, 0, 1, 0), (T, None, 2, 0, 0, 0)
    case.expect(
        "conf_rates_history", *pending_rows, (T, KIND, 0, 1, 0, 1), *mined_later_rows
    )


def test_rolling_weekly_window_covers_current_and_six_preceding_days(case):
    case.tx(10 * SECOND, seen=T - 7 * DAY, kind=None, fee=10)
    case.tx(20 * SECOND, seen=T - 6 * DAY, kind=None, fee=40, links=2)
    case.tx(-4 * SECOND, seen=T, kind=None, extra=False)
    metrics_by_days_ago = {
        7: (1, 10.0, 1, 10.0, 10.0),
        6: (2, 20.0, 3, 50 / 3, 30.0),
        0: (1, -4.0, 3, 12.0, 40.0),
    }
    case.expect(
        "rolling_weekly_summary",
        *(
            (None, (T - days * DAY).date(), *row)
            for days, row in metrics_by_days_ago.items()
        ),
    )


def test_fee_lookup_daily_hit_rate_spans_24_clock_hours(case):
    for seen, extra in (
        (T - DAY, True),
        (T - HOUR, False),
        (T - US, None),
        (T, None),
        (None, True),
    ):
        case.tx(seen=seen, extra=extra)
    expected_rows = (
        (T - DAY, 1, 0, 0, 1.0, 1.0),
        (T - HOUR, 0, 1, 1, 0.0, 0.5),
        (T, 0, 0, 1, None, 0.0),
    )
    case.expect("fee_lookup_coverage", *expected_rows)


def test_hourly_backlog_counts_txs_from_arrival_until_confirmation_or_72_hour_expiry(
    case,
):
    case.tx(HOUR, seen=T - 2 * HOUR)
    case.tx(seen=T - HOUR + US, kind=None, size=None, extra=False)
    case.tx(seen=T - 73 * HOUR, kind="multisig")
    case.tx(0 * US)
    rows_until_expiry = [
        (T - hours * HOUR, "multisig", 1, 100, 100) for hours in range(2, 74)
    ]
    case.expect(
        "mempool_backlog_hourly",
        (T - 2 * HOUR, KIND, 1, 100, 100),
        (T, None, 1, 0, 0),
        *rows_until_expiry,
    )


def test_backlog_at_arrival_counts_only_strictly_earlier_pending_txs(case):
    case.tx(SECOND, seen=T)
    case.tx(seen=T, size=None)
    case.tx(-US, seen=T + SECOND - US)
    case.tx(0 * US, seen=T + SECOND)
    case.tx(seen=T + 72 * HOUR)
    expected_rows = (
        ("01", 0, 0, 1_000_000),
        ("02", 0, 0, None),
        ("03", 2, 100, -1),
        ("04", 1, 0, 0),
        ("05", 0, 0, None),
    )
    case.expect("backlog_at_arrival", *expected_rows)


def test_block_summary_deduplicates_links_and_ignores_unknown_txs(case):
    block_txids = [case.tx(seen=T - 5 * US)] * 2 + [
        case.tx(seen=T - US, size=None, extra=False),
        b"unknown",
    ]
    case.rows[BLOCKS] = [
        (b"\x0a", T - SECOND),
        (b"\x0b", T),
        (b"\x0c", T),
        (b"\x0d", None),
    ]
    case.rows[RELATIONS] = [(txid, b"\x0b") for txid in block_txids]
    case.rows[TXOUTS] = [
        (block_txids[0], vout, val) for vout, val in enumerate((2**62, 2**62, None))
    ]
    empty_block_rows = [
        (block_hash, 0, 0, 0, 0, 0, None, gap_us)
        for block_hash, gap_us in (("0a", None), ("0c", 1_000_000), ("0d", None))
    ]
    case.expect(
        "block_summary",
        ("0b", 2, 100, 100, 2**63, 1, 3e-6, 1_000_000),
        *empty_block_rows,
    )


def test_passed_over_by_blocks_counts_pending_txs_above_block_median_fee_rate(case):
    block_txids = [case.tx(fee=fee) for fee in (100, 500, 600, 900)]
    case.rows[BLOCKS], case.rows[RELATIONS] = [(b"\x0b", T)], [
        (txid, b"\x0b") for txid in block_txids + block_txids[2:]
    ]
    case.tx(fee=599)
    case.tx(fee=600)
    for seen in (T - US, T - 72 * HOUR + US, T, T - 72 * HOUR):
        case.tx(seen=seen, fee=2**62, size=1, kind=None)
    case.expect(
        "passed_over_by_blocks", ("0b", KIND, 5, 4, 2, 1), ("0b", None, 5, 0, 2, 2)
    )


def test_output_values_are_grouped_by_digit_count(case):
    first_txid = case.tx(kind=None)
    second_txid = case.tx(kind=None)
    outputs = [
        (first_txid, 10),
        (first_txid, 99),
        (second_txid, 50),
        (first_txid, 100),
        (first_txid, 0),
        (first_txid, -12),
        (second_txid, None),
    ]
    outputs.append((b"orphan", 10))
    case.rows[TXOUTS] = [
        (txid, vout, val, KIND) for vout, (txid, val) in enumerate(outputs)
    ]
    expected_rows = (
        (2, 3, 2, 159, 99),
        (3, 1, 1, 100, 100),
        (0, 2, 1, -12, 0),
        (None, 1, 1, None, None),
    )
    case.expect("output_value_profile", *((None, KIND, *row) for row in expected_rows))


def test_orphan_rows_ignore_null_foreign_keys(case):
    txid = case.tx(SECOND)
    case.rows[RELATIONS] += [(b"\xaa", b"\xbb")] * 2 + [(None, b"\xbb"), (txid, None)]
    case.rows[TXOUTS] = [(txid, 0), (b"\xaa", 0)]
    case.expect(
        "orphan_rows",
        ("txouts_txs", "aa", 1),
        ("relations_txs", "aa", 2),
        ("relations_blocks", "bb", 3),
    )


def test_consistency_audit_reports_every_violation_per_tx(case):
    valid_txid = digest(b"abc")
    case.rows[TXS] = [
        {"txid": valid_txid, "raw": b"abc"},
        {"txid": b"\x01"},
        {"txid": b"\x02", "raw": b"abc", "size": 4},
    ]
    case.rows[TX_FEATURES] = [
        (valid_txid, 0, 1, 0, 0, 0, 0),
        (b"\x02", 0, 1, 0, 0, 0, None),
        (b"orphan",),
    ]
    case.rows[TXOUTS] = [(valid_txid, 0, 1, KIND), (b"\x02", 1, 1, KIND)]
    violations_by_txid = {
        "01": "no_raw no_features no_outputs",
        "02": "hash_mismatch size_mismatch vout_gap count_mismatch",
    }
    expected_rows = [
        (txid, name)
        for txid, names in violations_by_txid.items()
        for name in names.split()
    ]
    case.expect("store_consistency_audit", *expected_rows)


def test_multi_link_txs_are_classified_as_fork_redelivery_or_both(case):
    case.rows[BLOCKS] = [(b"a", T), (b"b", T + 7 * US)]
    links = {1: [b"a", b"a"], 2: [b"a", b"b"], 3: [b"x", b"x", b"y"], 4: [b"a", None]}
    case.rows[RELATIONS] = [
        (bytes([tx_number]), block_hash)
        for tx_number, block_hashes in links.items()
        for block_hash in block_hashes
    ]
    case.expect(
        "repeated_links",
        ("01", 2, 1, "redelivery", 0),
        ("02", 2, 2, "fork", 7),
        ("03", 3, 2, "both", None),
    )


def test_purge_candidates_require_negative_wait(case):
    for seen in (T - 72 * HOUR + US, T - 72 * HOUR, T - 72 * HOUR - US, T - 7 * DAY):
        case.tx(-US, seen=seen, kind=None, links=2)
    case.tx(0 * US)
    case.rows[RELATIONS] += [(b"\x01", None), (b"\x01", b"\x05")]
    expected_rows = (
        ("01", None, 2, -1, 4, "mempool"),
        ("02", None, 2, -1, 2, None),
        ("03", None, 2, -1, 2, "forgotten"),
    )
    case.expect("purge_candidates", *expected_rows)


def test_rebroadcast_bursts_split_only_on_gaps_over_one_minute(case):
    last_seen = T + 2 * MINUTE + US
    rebroadcast_rows = [
        make_sighting(seq, b"a", seen_at)
        for seq, seen_at in enumerate((last_seen, T, T, T + MINUTE))
    ]
    single_broadcast_rows = [
        make_sighting(8, b"b"),
        make_sighting(8, b"b"),
        make_sighting(9, b"b", block_hash=b"block"),
    ]
    case.rows[TX_OBSERVATIONS] = (
        rebroadcast_rows + rebroadcast_rows[:1] + single_broadcast_rows
    )
    case.expect(
        "rebroadcast_profile", (digest(b"a").hex(), 4, T, last_seen, 60_000_001, 2)
    )


def test_feed_reconciliation_matches_txids_case_insensitively(case):
    matched_txid = build.compute_display_id(b"a")
    case.rows[TX_OBSERVATIONS] = [
        make_sighting(1, b"a"),
        make_sighting(2, b"b"),
        make_sighting(3, b"c", block_hash=b"block"),
    ]
    for seq, received_at, txid in (
        (1, T - 3 * US, matched_txid.upper()),
        (2, T, matched_txid),
        (2, T, matched_txid),
        (3, T, " X"),
        (4, T, 5),
    ):
        case.message(seq, received_at, txid=txid)
    case.expect(
        "feed_reconciliation",
        (matched_txid, 2, 1, -3),
        (build.compute_display_id(b"b"), 0, 1, None),
        (" x", 1, 0, None),
    )


def test_feed_sizes_are_bucketed_before_clamping(case):
    for seq, size in enumerate((1, "349", 350, 10_000, 50_000, "big")):
        case.message(seq, txid="a", size=size)
    case.message(9, type="ping", size=1)
    expected_bands = (
        ("small", 2, 1, 224.5),
        ("avg", 1, 1, 350.0),
        ("large", 2, 1, 10_000.0),
        (None, 1, 1, None),
    )
    case.expect("feed_size_bands", *(("tx", None, *band) for band in expected_bands))


def test_one_minute_live_window_excludes_start_and_includes_end(case):
    for seq, age in enumerate((MINUTE, MINUTE - US, 0 * US, -US)):
        case.message(seq, INPUT_END - age, txid="a")
    case.message(2, INPUT_END, txid="a")
    case.expect("stream_live_window", (1,), (2,), columns="seq")


def test_conflicting_snapshot_pages_resolve_to_lowest_fee_then_priority(case):
    pages = [
        {"a": (0.0003, 2.0)},
        {"a": (0.0003, 1.0), "A": None},
        {"a": (0.0004, 0.0)},
        {},
        None,
    ]
    case.rows[MEMPOOL_SNAPSHOTS] = [(T, page) for page in pages + pages[:1]]
    case.expect(
        "flatten_mempool_snapshots", (T, "a", 30_000, 1.0, 4), (T, "A", 0, 0.0, 1)
    )


def test_hot_scripts_require_at_least_half_a_percent_of_outputs(case):
    scripts = (
        [b"\x01"] * 5
        + [b"\x02"] * 2
        + [b""] * 493
        + [b"rare%d" % i for i in range(500)]
        + [None]
    )
    case.rows[TX_OBSERVATIONS] = [
        make_sighting(1, b"a", outputs=make_outputs(*scripts))
    ]
    case.expect("approx_hot_scripts", ("01", 5, 1000), ("", 493, 1000))


def test_fee_lookup_timeout_includes_poll_at_deadline(case):
    case.rows[TX_OBSERVATIONS] = [
        make_sighting(1, b"a"),
        make_sighting(2, b"b"),
        make_sighting(3, b"b", T + 250 * MS),
    ]
    polls = {-US: b"b", 100 * MS: b"a", 250 * MS + US: b"b"}
    case.rows[MEMPOOL_SNAPSHOTS] = [
        make_poll(T + delay, {raw: 0.1}) for delay, raw in polls.items()
    ]
    short_timeout_rows = [(timeout, 2, 1, 0.5, 100.0) for timeout in (100, 250)]
    case.expect(
        "fee_lookup_timeouts",
        *short_timeout_rows,
        *((timeout, 2, 2, 1.0, 175.0005) for timeout in (500, 1000, 2000, 5000)),
    )


def test_confirmations_in_later_fork_block_are_stale(case):
    root_header = make_block_header(bytes(32))
    canonical_header, stale_header = (
        make_block_header(digest(root_header), nonce) for nonce in range(2)
    )
    case.rows[BLOCK_OBSERVATIONS] = [
        (seq, T, header)
        for seq, header in enumerate((root_header, canonical_header, stale_header))
    ]
    links = [
        (b"both", canonical_header),
        (b"both", stale_header),
        (b"stale", stale_header),
        (b"stale", stale_header),
        (b"safe", canonical_header),
    ]
    for seq, (raw, header) in enumerate(links):
        case.rows[TX_OBSERVATIONS].append(
            make_sighting(seq, raw, block_hash=digest(header))
        )
    expected_rows = (digest(b"both").hex(), 1, digest(canonical_header).hex()), (
        digest(b"stale").hex(),
        1,
        None,
    )
    case.expect("stale_confirmations", *expected_rows)
