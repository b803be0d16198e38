"""Exact integer arithmetic that avoids floating-point precision loss and 64-bit overflow."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    lit,
    pmod,
    try_divide,
    when,
)


def widen_integer(value: Column | str) -> Column:
    """Cast an integer to decimal(38,0) so that realistic sums and products do not overflow."""
    return (col(value) if isinstance(value, str) else value).cast("decimal(38,0)")


def trunc_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, truncating towards zero."""
    return call_function("div", dividend, lit(divisor))


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity."""
    return trunc_div(dividend - pmod(dividend, lit(divisor)), divisor)


def ceil_div(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding towards positive infinity."""
    return floor_div(dividend + (divisor - 1), divisor)


def sum_where(value: Column | str, where: Column | None = None) -> Column:
    """Sum `value` over the rows matching `where`, returning 0 if none match."""
    value = col(value) if isinstance(value, str) else value
    return coalesce(F.sum(value if where is None else when(where, value)), lit(0))


def exact_mean(value: Column, weight: Column | None = None) -> Column:
    """Average the non-null integers in `value`, optionally weighted. The result is independent of row order."""
    if weight is None:
        return mean_from_sum_count(F.sum(widen_integer(value)), count(value))
    return mean_from_sum_count(
        F.sum(widen_integer(value) * weight), F.sum(when(value.isNotNull(), weight))
    )


def mean_from_sum_count(value_sum: Column, value_count: Column) -> Column:
    """Compute a mean from a sum and a count. Return null if the count is zero."""
    return try_divide(value_sum.cast("double"), value_count)
