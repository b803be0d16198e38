"""Feature engineering for the transaction models. Every feature is finite, even when inputs are null."""

import math

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    cos,
    count_if,
    greatest,
    least,
    lit,
    log,
    log1p,
    log2,
    pmod,
    sin,
    unix_micros,
    when,
    zeroifnull,
)

from blocklag.functions.amounts import fee_rate
from blocklag.functions.bulletins import MAX_CARRIER_SATOSHIS
from blocklag.functions.clock import DAY_US
from blocklag.rules import KINDS

# The fee effect is piecewise linear in the log rate, with a knot at each doubling, and is flat after the last knot.
_RATE_DOUBLINGS = 9
# Minimum priority at which miners accepted zero-fee transactions: one coin, one day old, in 250 bytes.
_FREE_RELAY_PRIORITY = 57_600_000


def with_arrival_features(txs: DataFrame) -> DataFrame:
    """Add the `features` known on arrival: fee rate, priority, size, kind and time of day. Expects a fee rate."""
    log_rate = log2(1 + fee_rate())
    rate_segments = [
        least(greatest(log_rate - knot, lit(0)), lit(1))
        for knot in range(_RATE_DOUBLINGS)
    ]
    priority = greatest("priority", lit(0))
    is_high_priority = (priority >= _FREE_RELAY_PRIORITY).cast("double")
    low_fee_weight = 1 / (1 + log_rate)
    day_angle = pmod(unix_micros("firstseen"), lit(DAY_US)) * (2 * math.pi / DAY_US)
    features = [
        *rate_segments,
        log1p(priority),
        log1p(priority) * low_fee_weight,
        is_high_priority * low_fee_weight,
        log("size"),
        sin(day_angle),
        cos(day_angle),
        *(col("kind") == kind for kind in KINDS),
    ]
    return txs.withColumn("features", _assemble_vector(features))


def with_output_features(txs: DataFrame, txouts: DataFrame) -> DataFrame:
    """Add `features` derived only from the positions, values and kinds of a transaction's outputs.

    A bulletin appears as consecutive equal-value dust payments to addresses, optionally followed by a change output.
    """
    is_dust = (col("kind") == "pubkeyhash") & (col("val") <= MAX_CARRIER_SATOSHIS)
    dust_value = when(is_dust, col("val"))
    output_stats = txouts.groupBy("txid").agg(
        count_if(is_dust).alias("dust"),
        count_if(~is_dust).alias("others"),
        count_if(col("kind") != "pubkeyhash").alias("unusual"),
        (F.min(dust_value) == F.max(dust_value)).alias("dust_is_equal"),
        F.min(dust_value).alias("least_dust"),
        (F.max(when(is_dust, col("vout"))) > F.min(when(~is_dust, col("vout")))).alias(
            "dust_follows_others"
        ),
    )
    dust_count = col("dust")
    non_dust_count = col("others")
    features = [
        dust_count >= 1,
        dust_count >= 2,
        dust_count >= 3,
        log1p(dust_count),
        (dust_count >= 2) & col("dust_is_equal"),
        log1p(greatest("least_dust", lit(0))),
        col("dust_follows_others"),
        non_dust_count >= 1,
        non_dust_count >= 2,
        col("unusual") >= 1,
    ]
    return txs.join(output_stats, "txid", "left").select(
        *txs.columns, _assemble_vector(features).alias("features")
    )


def _assemble_vector(features: list[Column]) -> Column:
    return array_to_vector(
        array(*(zeroifnull(feature.cast("double")) for feature in features))
    )
