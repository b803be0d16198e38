"""Replays archived tables unchanged into a streaming job, to rebuild its output or test a change to it."""

from collections.abc import Iterator, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    percentile_approx,
    timestamp_micros,
    unix_micros,
    xxhash64,
)

from blocklag.runtime import run_concurrently
from blocklag.sources.landing import Landing, read_table
from blocklag.sources.schemas import Table

DEFAULT_NUM_SLICES = 3


def replay(
    spark: SparkSession,
    archive_folder: str,
    tables: Sequence[Table],
    landing: Landing,
    slices: int = DEFAULT_NUM_SLICES,
) -> Iterator[int]:
    """Write `tables` to `landing` one slice at a time in arrival order, yielding the number remaining after each."""
    table_slices = run_concurrently(
        spark,
        [
            partial(
                _split_into_slices,
                read_table(spark, archive_folder, table),
                table,
                slices,
            )
            for table in tables
        ],
    )
    for slice_index in range(slices):
        run_concurrently(
            spark,
            [
                partial(landing.write, table, parts[slice_index])
                for table, parts in zip(tables, table_slices)
            ],
        )
        yield slices - slice_index - 1


def _split_into_slices(rows: DataFrame, table: Table, slices: int) -> list[DataFrame]:
    """Split `rows` at quantiles of the first key column. A table without a key is unordered and is split by hash."""
    split_key = col(table.key[0]) if table.key else xxhash64(*rows.columns)
    is_timestamp = bool(table.key) and table.columns[table.key[0]] == "timestamp"
    quantiles = percentile_approx(
        unix_micros(split_key) if is_timestamp else split_key,
        [n / slices for n in range(slices)],
    )
    boundaries = rows.agg(quantiles).first()[0] or [0] * slices
    parts = []
    for boundary in boundaries[1:]:
        upper_bound = timestamp_micros(lit(boundary)) if is_timestamp else lit(boundary)
        parts.append(rows.filter(split_key < upper_bound))
        rows = rows.filter(split_key >= upper_bound)
    return [*parts, rows]
