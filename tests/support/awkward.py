"""Generate random tables consisting mostly of boundary values, ties, duplicates and nulls.

All data is synthetic, including the deliberately malformed bytes and messages.
"""

import json
import random

from blocklag.queries.common import INPUT_END
from blocklag.rules import KINDS, SCRIPT_CLASSES
from blocklag.sources import schemas
from tests.support import build
from tests.support.build import DAY, HOUR, MINUTE, MS, SECOND, US, T, digest

SCRIPTS = (
    build.PUBKEYHASH,
    build.SCRIPTHASH,
    build.PUBKEY,
    build.MULTISIG,
    build.NULLDATA,
    build.NONSTANDARD,
    build.PUBKEYHASH + b"\x61",
    b"\x61" + build.MULTISIG,
    b"\x6a",
    b"\x6a\x00",
    b"\x6a\x28" + bytes(40),
    b"\x6a\x29" + bytes(41),
    b"",
    None,
)
SIZES = (
    99,
    100,
    349.5,
    350,
    10_000,
    1e21,
    -3,
    "640",
    "-1.5",
    "1e3",
    " 5",
    "5\n",
    "",
    True,
    [1],
)
TIMESTAMP_OFFSETS = tuple(count * US for count in (-1, 0, 0, 0, 1, 4, 5, 6))
HISTORY_TIMESTAMPS = tuple(
    T - hours * HOUR for hours in (720, 240, 168, 100, 96, 72, 48, 24, 23.5, 1, 0, -1)
)
INPUT_TIMESTAMPS = tuple(
    INPUT_END - hours * HOUR for hours in (120, 96, 72, 48, 24, 0, -1)
)


def generate_edge_case_tables(seed: int) -> dict:
    """Generate edge-case rows for all nine tables, keyed by table."""
    rng = random.Random(seed)
    headers = _generate_headers(rng)
    txs = _generate_txs(rng)
    txids = [tx["txid"] for tx in txs]
    block_hashes = [digest(header) for header in headers[:3]] + [
        rng.randbytes(32) for _ in range(30)
    ]
    raw_txs = (
        [b"", b"\x00"]
        + [rng.randbytes(60) for _ in range(50)]
        + [tx["raw"] for tx in txs[:40] if tx["raw"]]
    )
    sightings = _generate_tx_sightings(
        rng,
        raw_txs,
        [digest(header) for header in headers] + block_hashes[-3:] + [b"", b"unknown"],
    )
    links = [
        (
            rng.choice(txids[60:] + [None, b"unknown"] * 3),
            rng.choice(block_hashes + [None, b"unknown"]),
        )
        for _ in range(260)
    ]
    return {
        schemas.TXS: txs,
        schemas.BLOCKS: [
            (block_hash, _random_timestamp(rng) if rng.random() > 0.1 else None)
            for block_hash in block_hashes
        ],
        schemas.RELATIONS: _add_skewed_duplicates(rng, links),
        schemas.TX_FEATURES: [
            (
                txid,
                *(
                    rng.choice((0, 0, 0, 0, 0, 1, 1, 2, -1, None))
                    for _ in SCRIPT_CLASSES
                ),
            )
            for txid in txids[10:] + [b"unknown"]
        ],
        schemas.TXOUTS: [
            (
                txid,
                vout,
                rng.choice((None, -7, 0, 9, 10, 600, 2**63 - 1)),
                rng.choice((*SCRIPT_CLASSES, None)),
            )
            for txid in txids + [b"unknown"]
            for vout in rng.choice(((), (0,), (0,), (0, 1, 2), (1,), (0, 2), (-1, 1)))
        ],
        schemas.TX_OBSERVATIONS: _add_skewed_duplicates(rng, sightings),
        schemas.BLOCK_OBSERVATIONS: _add_skewed_duplicates(
            rng, _generate_block_sightings(rng, headers)
        ),
        schemas.MEMPOOL_SNAPSHOTS: _add_skewed_duplicates(
            rng, _generate_polls(rng, sightings, txids)
        ),
        schemas.LIVE_FEED: _add_skewed_duplicates(
            rng, _generate_messages(rng, raw_txs)
        ),
    }


def _random_timestamp(rng, base_timestamps=HISTORY_TIMESTAMPS):
    return rng.choice(base_timestamps) + rng.choice(TIMESTAMP_OFFSETS)


def _add_skewed_duplicates(rng, rows):
    """Duplicate 10% of the rows, add skew by repeating one row to about a third of the table, and shuffle."""
    skewed_rows = (
        rows + rng.sample(rows, len(rows) // 10) + [rng.choice(rows)] * (len(rows) // 2)
    )
    return rng.sample(skewed_rows, len(skewed_rows))


def _generate_headers(rng):
    headers = []
    for nonce in range(45):
        parent_hash = (
            digest(rng.choice(headers[-3:])) if nonce % 20 else rng.randbytes(32)
        )
        headers.append(build.make_block_header(parent_hash, nonce))
    return headers


def _generate_block_sightings(rng, headers):
    observed_headers = (
        headers
        + rng.sample(headers, 10)
        + [None, b"", headers[0][:79], headers[0] + b"\x00"]
    )
    return [
        (seq * 3, _random_timestamp(rng, INPUT_TIMESTAMPS), header)
        for seq, header in enumerate(rng.sample(observed_headers, 57))
    ]


def _generate_txs(rng):
    txs = []
    for index in range(220):
        parent_txids = [tx["txid"] for tx in txs[-6:] if len(tx["txid"]) == 32] + [
            rng.randbytes(32)
        ]
        inputs = [
            (rng.choice(parent_txids), rng.randrange(12))
            for _ in range(rng.choice((0, 1, 1, 2, 2, 3)))
        ]
        inputs += rng.choice([[]] * 20 + [inputs[:1], [(bytes(32), 2**32 - 1)]])
        raw = build.serialise_tx(
            inputs,
            [rng.randbytes(8)],
            bytes(rng.choice((0, 300))),
            rng.choice((None, 2, 4, 8)),
        )
        txs.append(
            {
                "txid": (
                    digest(raw) if index % 25 else rng.randbytes(rng.choice((5, 32)))
                ),
                "kind": (
                    rng.choice((*KINDS[:5], "pubkeyhash", "pubkeyhash", None))
                    if index > 2
                    else "bulletin"
                ),
                "firstseen": _random_timestamp(rng) if rng.random() > 0.05 else None,
                "size": rng.choice(
                    (len(raw), len(raw), 1, 250, 349, 350, 9_999, 10_000, 0, -1, None)
                ),
                "extra": rng.choice((True, True, True, True, False, None)),
                "priority": rng.choice((0.0, -1.0, 999_999.9, 1e6, 1e8, 1e300, None)),
                "fee": rng.choice(
                    (0, 249, 250, 1_000, 10_000, 10_000, 2**50 - 1, -5, None)
                ),
                "raw": rng.choice(
                    [raw] * 25
                    + [None, b"", raw[:-1], raw + b"\x00", raw[:4] + b"\xff" * 9]
                ),
            }
        )
    return rng.sample(txs, len(txs))


def _generate_tx_sightings(rng, raw_txs, block_hashes):
    def generate_output():
        value = rng.choice((None, 0, 600, 2**63 - 1))
        script = rng.choice(SCRIPTS)
        return rng.choice([{"value": value, "pk_script": script}] * 9 + [None])

    return [
        {
            "seq": seq * 7 - 50,
            "seen_at": _random_timestamp(rng, INPUT_TIMESTAMPS)
            + rng.choice((0 * MS, 0 * MS, 750 * MS, 900 * MS, MINUTE)),
            "block_hash": rng.choice(block_hashes) if rng.random() < 0.35 else None,
            "raw": rng.choice(
                (raw_txs[2], rng.choice(raw_txs + [None] * 3), rng.choice(raw_txs))
            ),
            "outputs": rng.choice(
                [[generate_output() for _ in range(rng.randrange(4))]] * 9 + [None]
            ),
            "kind": rng.choice((None,) * 12 + KINDS + ("", "Pubkey", "pubkey ")),
        }
        for seq in range(330)
    ]


def _generate_polls(rng, sightings, txids):
    def generate_entry():
        fee = rng.choice((None, 0.0003, 0.0001, 2.5e-8, -2.5e-8, 30.0))
        priority = rng.choice((None, 1.0, 2.0))
        return rng.choice([{"fee": fee, "startingpriority": priority}] * 9 + [None])

    polls = [(T, None), (T, {})]
    delays = (
        -US,
        0 * US,
        100 * MS,
        100 * MS,
        250 * MS,
        250 * MS + US,
        MINUTE - US,
        MINUTE,
        100 * SECOND,
    )
    for sighting in rng.choices(
        [row for row in sightings if row["raw"] is not None], k=600
    ):
        key = build.compute_display_id(sighting["raw"])
        keys = [
            rng.choice([key] * 9 + [key.upper(), " " + key]),
            rng.choice(txids[:90])[::-1].hex(),
        ]
        polls.append(
            (
                sighting["seen_at"] + rng.choice(delays),
                {key: generate_entry() for key in keys},
            )
        )
    return polls


def _generate_messages(rng, raw_txs):
    def generate_message():
        display_id = build.compute_display_id(rng.choice(raw_txs))
        fields = {
            "type": rng.choice(
                ("tx",) * 6 + ("block", "block", "ping", "TX", "tx ", 1, None)
            ),
            "txid": rng.choice(
                (display_id, display_id, display_id.upper(), "", " a", 12, None)
            ),
            "hash": rng.choice(("b1", "B1", None)),
            "kind": rng.choice(("pubkey", "Pubkey", "nulldatá", "", None)),
            "size": rng.choice(SIZES),
            "time": rng.choice(
                (
                    "2024-02-04T23:59:45Z",
                    "2024-02-04T23:59:44.999999Z",
                    "2024-02-05T05:29:59.5+05:30",
                    "2024-02-04T15:59:00-08:00",
                    "2031-01-01T00:00:07Z",
                    "1969-12-31T23:59:59Z",
                    "2024-02-30T00:00:00Z",
                    "2024-02-04T23:59:45",
                    "2024-02-04",
                    "soon",
                    1707091185,
                )
            ),
            "peer": {"type": "block", "size": 1},
        }
        text = json.dumps(
            {name: value for name, value in fields.items() if rng.random() > 0.1},
            ensure_ascii=False,
        )
        malformed = (
            None,
            "",
            "null",
            "7",
            text[:-1],
            text + " x",
            text + text,
            f"[{text}]",
            text.replace('"', "'"),
        )
        return rng.choice((text, text, text, f" {text}\n", rng.choice(malformed)))

    arrival_times = (
        INPUT_END,
        INPUT_END - MINUTE,
        INPUT_END - 30 * SECOND,
        INPUT_END - DAY,
    )
    return [
        (seq, _random_timestamp(rng, arrival_times), generate_message())
        for seq in range(400)
    ]
