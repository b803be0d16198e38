"""Skew-resistant helpers for joining and deduplicating rows by key."""

import uuid
from collections.abc import Sequence
from datetime import datetime
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    broadcast,
    col,
    explode,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    unix_micros,
    xxhash64,
)

from blocklag.functions.clock import EARLIEST, LATEST, from_micros

# Maximum number of keys to broadcast. As 8-byte hashes or txids with a few numeric columns, this is at most about 100 MB.
BROADCAST_KEYS = 1_000_000
_COPIES_PER_CHUNK = 10_000
_SALTS = 1024
_SALTS_PER_TASK = 4


class BatchStats(NamedTuple):
    """Row count and earliest and latest timestamps of a batch. An empty batch has an empty time range."""

    rows: int = 0
    first: datetime = LATEST
    last: datetime = EARLIEST


def compute_batch_stats(
    rows: DataFrame, time_column: str, counts_as: Column | None = None
) -> BatchStats:
    """Compute a batch's row count and time range, used to choose a join strategy and prune history by date."""
    timestamp_us = unix_micros(time_column)
    count, min_us, max_us = rows.agg(
        F.sum(lit(1) if counts_as is None else counts_as),
        F.min(timestamp_us),
        F.max(timestamp_us),
    ).first()
    return (
        BatchStats(count, from_micros(min_us), from_micros(max_us))
        if count
        else BatchStats()
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union `dfs` by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_column_computed_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is computed once per row.

    Catalyst inlines a regular column's expression into every pushed-down filter, which would hash or
    parse each row several times. Generator output is not inlined.
    """
    return rows.select("*", explode(array(value)).alias(name))


def salt() -> Column:
    """Return a salt derived from `txid`, to distribute transactions that share a key across tasks.

    Aggregating by key and salt gives a lookup table with only the salts that occur, so joining it back on both
    requires no replication.
    """
    return pmod(xxhash64("txid"), lit(_SALTS)).cast("int").alias("salt")


def deterministic_salt(rows: DataFrame, *salt_by: Column | str) -> Column:
    """Return a salt derived from `salt_by`, with just enough distinct values to cover every shuffle partition."""
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return pmod(xxhash64(*salt_by), lit(_SALTS_PER_TASK * num_partitions)).cast("int")


def join_lookup_table(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    lookup_count: int,
    salt_by: Column | str,
    how: str = "left",
) -> DataFrame:
    """Left, inner or semi join `rows` to `lookup`, which has one narrow row per key and at most `lookup_count` rows.

    A small lookup table is broadcast. Otherwise `rows` is salted by `salt_by` and each lookup row is replicated to
    only the salts that occur with its key, so a hot key is distributed across all tasks. The salted join scans `rows`
    twice, so it should be cheap to read.
    """
    if lookup_count <= BROADCAST_KEYS:
        return rows.join(broadcast(lookup), list(keys), how)
    salt_column = f"salt_{uuid.uuid4().hex}"
    salted_rows = rows.withColumn(salt_column, deterministic_salt(rows, salt_by))
    salted_lookup = (
        salted_rows.select(*keys, salt_column).distinct().join(lookup, list(keys))
    )
    return salted_rows.join(salted_lookup, [*keys, salt_column], how).drop(salt_column)


def deduplicate_by_lowest_seq(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the row with the lowest `seq` for each key. With partial aggregation, each task shuffles one row per key."""
    value_columns = [name for name in rows.columns if name not in keys]
    return rows.groupBy(*keys).agg(
        *(min_by(name, "seq").alias(name) for name in value_columns)
    )


def collapse_duplicates(rows: DataFrame) -> DataFrame:
    """Collapse identical rows into one, with their count in `copies`.

    Use this before a join whose input may have an unbounded number of duplicates. Adaptive query execution measures
    skew in compressed bytes, so it does not detect a partition full of identical rows.
    """
    return rows.groupBy(*rows.columns).agg(F.count("*").alias("copies"))


def expand_duplicates(rows: DataFrame) -> DataFrame:
    """Invert `collapse_duplicates`. Rows with many copies are first split into chunks and repartitioned across all tasks."""
    copies = col("copies")
    chunk_starts = sequence(lit(0).cast("long"), copies - 1, lit(_COPIES_PER_CHUNK))
    chunks = (
        rows.filter(copies > _COPIES_PER_CHUNK)
        .withColumn("start", explode(chunk_starts))
        .repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
        .withColumn("copies", least(copies - col("start"), lit(_COPIES_PER_CHUNK)))
    )
    exploded_copies = explode(array_repeat(lit(True), copies.cast("int")))
    all_chunks = union_by_name(
        rows.filter(copies <= _COPIES_PER_CHUNK), chunks.drop("start")
    )
    return all_chunks.withColumn("copies", exploded_copies).drop("copies")


def get_latest_versions(changelog: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the row with the highest `version` for each key of an append-only changelog."""
    value_columns = [name for name in changelog.columns if name not in keys]
    return changelog.groupBy(*keys).agg(
        *(max_by(name, "version").alias(name) for name in value_columns)
    )


def broadcast_if_small(rows: DataFrame, count: int) -> DataFrame:
    """Add a broadcast hint if `count` is within the threshold, to avoid shuffling the other side. Assumes narrow rows."""
    return broadcast(rows) if count <= BROADCAST_KEYS else rows


def deduplicate_repeated_keys(
    rows: DataFrame, duplicate_keys: DataFrame, key_count: int
) -> DataFrame:
    """Keep one arbitrary row per key, given the `key_count` non-null keys that occur more than once.

    If `duplicate_keys` is small enough to broadcast, only matching rows are shuffled. Each task shuffles one row per key.
    """
    keys = duplicate_keys.columns
    if not key_count:
        return rows
    if key_count > BROADCAST_KEYS:
        return rows.dropDuplicates(keys)
    unique_rows, duplicate_rows = (
        rows.join(broadcast(duplicate_keys), keys, how)
        for how in ("left_anti", "left_semi")
    )
    return unique_rows.union(duplicate_rows.dropDuplicates(keys))


def prefilter_by_keys(
    stored: DataFrame, batch: DataFrame, key: str, key_count: int
) -> DataFrame:
    """Prefilter `stored` before a join, keeping all rows whose `key` is in `batch`, which has at most `key_count` keys.

    Within the broadcast threshold, the key hashes are broadcast so that the large table is scanned but never shuffled.
    Above it, `stored` is returned unchanged and the downstream join does the filtering.
    """
    if key_count > BROADCAST_KEYS:
        return stored
    key_hashes = batch.select(xxhash64(key).alias("wanted_hash")).distinct()
    return stored.join(
        broadcast(key_hashes), xxhash64(key) == col("wanted_hash"), "left_semi"
    )


def anti_join_stored(
    rows: DataFrame, stored: DataFrame, keys: Sequence[str], key_count: int
) -> DataFrame:
    """Return the `rows` whose `keys` are not in `stored`. Assumes keys are unique.

    `key_count` is an upper bound on the number of distinct values of the first key in `rows`.
    """
    return rows.join(
        prefilter_by_keys(stored.select(*keys), rows, keys[0], key_count),
        list(keys),
        "left_anti",
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left equi-join using null-safe equality on `keys`."""
    right_key_names = {key: f"right_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(right_key))
        for key, right_key in right_key_names.items()
    ]
    return left.join(
        right.withColumnsRenamed(right_key_names), join_conditions, how
    ).drop(*right_key_names.values())
