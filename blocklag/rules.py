"""Domain constants and thresholds shared by all jobs."""

from datetime import timedelta

# Transaction kinds, in report order.
KINDS = (
    "pubkeyhash",
    "multisig",
    "nulldata",
    "scripthash",
    "pubkey",
    "bulletin",
    "nonstandard",
)

# Output script classes, in the column order of `tx_features`.
SCRIPT_CLASSES = (
    "nonstandard",
    "pubkey",
    "pubkeyhash",
    "scripthash",
    "multisig",
    "nulldata",
)

# A transaction's kind is the first of these classes present in its outputs, falling back to the default.
KIND_PRECEDENCE = ("nonstandard", "nulldata", "multisig", "scripthash", "pubkey")
DEFAULT_KIND = "pubkeyhash"

# Titles for the kinds that have a dashboard section.
KIND_LABELS = {
    "pubkeyhash": "Standard",
    "nulldata": "Null Data",
    "scripthash": "Script Hash",
    "pubkey": "Public Key",
    "multisig": "Multisignature",
    "nonstandard": "Nonstandard",
}

# Transaction statuses, in the column order of the confirmation-rate report.
STATUSES = ("forgotten", "mempool", "unseen", "confirmed")

# Reports cover the transactions first seen within this lookback window.
REPORT_WINDOW = timedelta(days=7)

# A transaction without a block has status `mempool` up to this age and `forgotten` after it.
PENDING_HORIZON = timedelta(hours=72)

# Waits below this threshold mean the transaction was first observed in its block; longer ones are actual waits.
UNSEEN_WAIT_US = 5

HISTOGRAM_BUCKETS = 50

# Maximum delay between an observation and the mempool poll that supplies its fee.
FEE_LOOKUP_TIMEOUT = timedelta(milliseconds=250)

REFRESH_PERIOD = timedelta(seconds=10)

# The live pane's time window and the three ticks on its size axis, in bytes.
LIVE_WINDOW = timedelta(minutes=1)
SIZE_FLOOR = 100
SIZE_AVERAGE = 350
SIZE_LARGE = 10_000

HEADER_BYTES = 80
SATOSHIS_PER_COIN = 100_000_000
