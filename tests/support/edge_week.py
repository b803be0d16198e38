"""Fifteen transactions, one per boundary case of the weekly reports, few enough to verify by hand."""

from blocklag.sources.schemas import BLOCKS, RELATIONS, TX_FEATURES, TXOUTS, TXS
from tests.support.build import HOUR, MINUTE, SECOND, US, T

FIRST, SECOND_BLOCK = b"first", b"second"
_FIRST_BLOCK_SEEN_AT = T - 60 * MINUTE

# number, kind, firstseen, extra, fee, blocks
_TXS = [
    (1, "pubkeyhash", _FIRST_BLOCK_SEEN_AT - 600 * SECOND, True, 10_000, [FIRST]),
    (
        2,
        "pubkeyhash",
        _FIRST_BLOCK_SEEN_AT - 1200 * SECOND,
        True,
        20_000,
        [FIRST, SECOND_BLOCK],
    ),
    (3, "pubkeyhash", _FIRST_BLOCK_SEEN_AT - 300 * SECOND, False, 0, [FIRST]),
    (4, "pubkeyhash", _FIRST_BLOCK_SEEN_AT, None, None, [FIRST]),
    (5, "pubkeyhash", _FIRST_BLOCK_SEEN_AT - 5 * US, None, None, [FIRST]),
    (6, "pubkeyhash", T - 2 * HOUR, True, 1000, []),
    (7, "pubkeyhash", T - 72 * HOUR, True, 1000, []),
    (8, "pubkeyhash", T - 96 * HOUR, True, 1000, []),
    (9, "pubkeyhash", T - 168 * HOUR, True, 1000, []),
    (
        10,
        "multisig",
        _FIRST_BLOCK_SEEN_AT + 60 * SECOND,
        True,
        5000,
        [FIRST, SECOND_BLOCK],
    ),
    (11, "nulldata", _FIRST_BLOCK_SEEN_AT, None, None, [FIRST]),
    (12, "nulldata", T - 3 * HOUR, True, 1000, []),
    (13, "nulldata", T - 100 * HOUR, True, 1000, []),
    (14, "bulletin", T - 480 * HOUR, True, 1000, [FIRST]),
    (15, "scripthash", T + HOUR, True, 1000, []),
]

EDGE_CASE_WEEK = {
    BLOCKS: [(FIRST, _FIRST_BLOCK_SEEN_AT), (SECOND_BLOCK, T - 30 * MINUTE)],
    TXS: [
        (bytes([number]), kind, firstseen, 250, extra, 0.0, fee)
        for number, kind, firstseen, extra, fee, _ in _TXS
    ],
    RELATIONS: [(bytes([tx[0]]), block) for tx in _TXS for block in tx[-1]],
    TX_FEATURES: [(bytes([10]), 0, 1, 1, 0, 1, None), (bytes([11]), 0, 0, 1, 0, 0, 1)],
    TXOUTS: [(bytes([10]), 0, 5, "multisig"), (bytes([11]), 0, 0, "nulldata")],
}
