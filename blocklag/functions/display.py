"""Display labels, size bands and formatting helpers."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    floor,
    format_string,
    initcap,
    lit,
    map_from_arrays,
    try_element_at,
    when,
)

from blocklag.functions.arithmetic import trunc_div
from blocklag.rules import KIND_LABELS, KINDS, SIZE_AVERAGE, SIZE_FLOOR, SIZE_LARGE


def kind_sort_key(kind: Column | str) -> Column:
    """Return a sort key that orders transaction kinds as declared in `KINDS`."""
    return array_position(
        lit(list(KINDS)), col(kind) if isinstance(kind, str) else kind
    )


def kind_label(kind: Column) -> Column:
    """Return the display label for a transaction kind, falling back to the kind itself."""
    label_map = map_from_arrays(lit(list(KIND_LABELS)), lit(list(KIND_LABELS.values())))
    return coalesce(try_element_at(label_map, kind), kind)


def status_label(status: Column) -> Column:
    """Return the display label for a status or the total row."""
    return when(status == "mempool", "Unconfirmed").otherwise(initcap(status))


def duration_text(seconds: Column) -> Column:
    """Format a duration as whole minutes and seconds, such as `74m 5s`."""
    whole_seconds = floor(seconds)
    return format_string("%dm %ds", trunc_div(whole_seconds, 60), whole_seconds % 60)


def format_percent(numerator: Column, denominator: Column) -> Column:
    """Format a ratio as a percentage such as `14.29%`, using integer arithmetic for exact half-up rounding."""
    basis_points = trunc_div(numerator * 20_000 + denominator, denominator * 2)
    return format_string("%d.%02d%%", trunc_div(basis_points, 100), basis_points % 100)


def clamped_size(size: Column) -> Column:
    """Clamp a size to the live pane's axis range, preserving nulls."""
    return (
        when(size < SIZE_FLOOR, SIZE_FLOOR)
        .when(size > SIZE_LARGE, SIZE_LARGE)
        .otherwise(size)
    )


def size_band(size: Column) -> Column:
    """Bucket a size as `small`, `avg` or `large`, preserving nulls."""
    return (
        when(size < SIZE_AVERAGE, "small")
        .when(size < SIZE_LARGE, "avg")
        .when(size.isNotNull(), "large")
    )
