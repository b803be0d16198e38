"""Fee and fee rate expressions. Functions without arguments reference columns of the `txs` table."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, length, lit, try_divide, when

from blocklag.functions.arithmetic import trunc_div
from blocklag.rules import SATOSHIS_PER_COIN


def satoshis(coins: Column) -> Column:
    """Convert coins to integer satoshis, rounding half away from zero. Return null on 64-bit overflow.

    Casting without rounding would truncate 0.0003 coins to 29,999 satoshis.
    """
    return F.round(coins * SATOSHIS_PER_COIN).try_cast("long")


def known_fee() -> Column:
    """Return the fee if the lookup succeeded, otherwise null. A timed-out lookup stores a placeholder 0."""
    return when(col("extra"), col("fee"))


def has_fee_rate() -> Column:
    """Check whether a transaction has a valid fee and size for computing a fee rate."""
    return col("extra") & (col("fee") >= 0) & (col("size") > 0)


def fee_rate() -> Column:
    """Return the fee rate in satoshis per byte."""
    return try_divide("fee", "size")


def integer_fee_rate() -> Column:
    """Return the fee rate in satoshis per byte, truncated to an integer."""
    return trunc_div(col("fee"), col("size"))


def power_of_two_floor(value: Column) -> Column:
    """Round an integer down to the nearest power of two. Return 0 for values below 1."""
    highest_bit = length(F.bin(value)) - 1
    return when(
        value >= 1, call_function("shiftleft", lit(1).cast("long"), highest_bit)
    ).otherwise(0)
