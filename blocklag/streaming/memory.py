"""Tracks the keys a job has seen in Spark state, so that batch cost scales with batch size rather than table size.

A streaming aggregation with one row per key is unioned with the job's data stream. For each key in a batch, it reports
whether the key is new and the numeric value stored with it. The *initial state* is a snapshot of the keys in the job's
tables, written once under its checkpoint and read as an additional stream.

Any other job that changes those tables' keys clears a marker on them. The stream then falls back to scanning the tables
in every batch, which is slower but exact, until its next start initializes a new *generation* of state.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    current_timestamp,
    inline,
    lit,
    min_by,
    startswith,
    struct,
    substr,
    unix_micros,
    when,
    zeroifnull,
)

from blocklag.operators.keyed import join_lookup_table, prefilter_by_keys, union_by_name
from blocklag.runtime import cached
from blocklag.sources.files import SharedPath
from blocklag.sources.landing import Landing, readable
from blocklag.sources.schemas import Table
from blocklag.sources.tableset import TableSet

_INITIAL_STATE = Table(
    "seed",
    {
        "memory_key": "binary",
        "value": "bigint",
        "rank": "bigint",
        "generation": "bigint",
    },
)
# Every initial state includes this sentinel key. The batch that contains it has loaded the whole initial state.
_INITIAL_STATE_END_MARKER = b""
_INITIAL_BATCH_ID = -1


def state_entry(
    table: Table, value: Column | None = None, rank: Column | None = None, **key: Column
) -> Column:
    """Build a state entry recording that a row's key is in `table`. Each key keeps the value with the lowest `rank`.

    `key` supplies expressions for any key columns that the row does not have under the same name.
    """
    numeric_fields = {"value": value, "rank": zeroifnull(lit(rank))}
    fields = (
        lit(expr).cast("long").alias(name) for name, expr in numeric_fields.items()
    )
    return struct(_build_state_key(table, **key).alias("memory_key"), *fields)


def state_lookup(table: Table, **key: Column) -> Column:
    """Build a read-only `state_entry`, which looks up the key without marking it as seen."""
    return state_entry(table, **key).withField("rank", lit(None).cast("long"))


def build_state_entries(
    df: DataFrame, *entries: Column, many: Column | None = None
) -> DataFrame:
    """Explode `entries` and the array column `many` over `df` into one row per non-null state entry or lookup."""
    entry_array = (
        array(*entries)
        if many is None
        else concat(array(*entries), coalesce(many, array()))
    )
    return df.select(inline(entry_array)).filter("memory_key IS NOT NULL")


@dataclass(frozen=True)
class StateLookupResult:
    """State for the keys that a batch adds or looks up (at most `count`), including the batch's own updates."""

    known: DataFrame
    count: int

    def new(self, df: DataFrame, table: Table) -> DataFrame:
        """Return the rows whose key was in no earlier batch. `df` must be unique on the key of `table`."""
        new_keys = self._of(table).filter("is_new").select("memory_key")
        return df.join(
            new_keys, _build_state_key(table) == col("memory_key"), "left_semi"
        )

    def with_value(
        self, df: DataFrame, table: Table, output_column: str, how: str = "left"
    ) -> DataFrame:
        """Add the state value for each row's key. Rows may share a key and are distinguished by `seq`."""
        values = self._of(table).select("memory_key", col("value").alias(output_column))
        keyed = df.withColumn("memory_key", _build_state_key(table))
        return join_lookup_table(
            keyed, values, ["memory_key"], self.count, "seq", how
        ).drop("memory_key")

    def _of(self, table: Table) -> DataFrame:
        return self.known.filter(
            startswith("memory_key", lit(f"{table.name}/".encode()))
        )


@dataclass(frozen=True)
class KeyStateStore:
    """One generation of a job's key state. `stored` returns the state entries for all rows in the job's tables."""

    seeds: Landing
    mark: str
    generation: int
    stored: Callable[[TableSet], DataFrame]

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        location: str,
        checkpoint: str,
        mark: str,
        read_entries: Callable[[TableSet], DataFrame],
    ) -> KeyStateStore:
        """Resume the generation recorded under `mark` in the tables at `location`, or initialize a new one."""
        tables = TableSet.open(spark, location)
        state_landing = Landing(f"{checkpoint.rstrip('/')}/memory")
        generation = tables.marks.get(mark, 0)
        if not SharedPath(spark, f"{state_landing.folder}/{generation}").exists():
            generation = secrets.randbits(62) + 1
            # Commit the marker first, so that a change made while the initial state is being written clears it.
            tables = tables.marked(mark, generation).commit()
            end_marker = spark.range(1, numPartitions=1).select(
                lit(_INITIAL_STATE_END_MARKER).alias("memory_key")
            )
            state_landing.write(
                _INITIAL_STATE,
                union_by_name(read_entries(tables), end_marker).withColumn(
                    "generation", lit(generation)
                ),
            )
            SharedPath(spark, f"{state_landing.folder}/{generation}").write_text(
                "seeded"
            )
        return cls(state_landing, mark, generation, read_entries)

    def beside(self, stream: DataFrame, *entry_streams: DataFrame) -> DataFrame:
        """Union `stream` with the state lookup results for `entry_streams`, which must derive from the same sources."""
        # This timestamp is constant within a batch and stays the same when the batch is replayed.
        batch_time_us = unix_micros(current_timestamp())
        initial_state = readable(
            self.seeds.stream(stream.sparkSession, _INITIAL_STATE)
        ).filter(col("generation") == self.generation)
        entries = union_by_name(
            initial_state.withColumn("batch", lit(_INITIAL_BATCH_ID)),
            union_by_name(*entry_streams).withColumn(
                "batch", when(col("rank").isNotNull(), batch_time_us)
            ),
        )
        prefix = self.generation.to_bytes(8)
        state = entries.groupBy(
            concat(lit(prefix), "memory_key").alias("state_key")
        ).agg(
            min_by("value", "rank").alias("value"),
            F.min("batch").alias("since"),
            F.max("batch").alias("until"),
        )
        # Null for a key that has been looked up but never added.
        is_new = (col("since") == batch_time_us) & (col("until") == batch_time_us)
        key = substr("state_key", lit(len(prefix) + 1))
        return union_by_name(
            stream,
            state.select(key.alias("memory_key"), "value", is_new.alias("is_new")),
        )

    def recalling(
        self, handler: Callable[[TableSet, DataFrame, StateLookupResult], object]
    ) -> Callable[[TableSet, DataFrame], None]:
        """Wrap `handler` to receive each batch from `beside` as data rows and lookup results. `handler` must commit."""

        def process_batch(tables: TableSet, batch: DataFrame) -> None:
            with cached(batch):
                state = batch.filter("memory_key IS NOT NULL").select(
                    "memory_key", "value", "is_new"
                )
                key_count, has_end_marker = state.agg(
                    F.count("*"),
                    count_if(col("memory_key") == _INITIAL_STATE_END_MARKER),
                ).first()
                if has_end_marker:
                    tables = tables.marked(f"{self.mark} loaded", self.generation)
                if tables.marks.get(self.mark) != self.generation:
                    tables = tables.marked(self.mark, 0)
                if tables.marks[self.mark] != tables.marks.get(f"{self.mark} loaded"):
                    state = self._checked_against(tables, state, key_count)
                lookup_result = StateLookupResult(
                    state.filter("is_new IS NOT NULL"), key_count
                )
                handler(
                    tables,
                    batch.filter("memory_key IS NULL").drop(*state.columns),
                    lookup_result,
                )

        return process_batch

    def _checked_against(
        self, tables: TableSet, state: DataFrame, key_count: int
    ) -> DataFrame:
        stored = prefilter_by_keys(
            self.stored(tables), state, "memory_key", key_count
        ).withColumnRenamed("value", "stored_value")
        is_new = when(col("rank").isNotNull(), False).when(
            col("is_new").isNotNull(), True
        )
        joined = state.join(stored, "memory_key", "left")
        return joined.select(
            "memory_key",
            coalesce("stored_value", "value").alias("value"),
            is_new.alias("is_new"),
        )


def _build_state_key(table: Table, **key: Column) -> Column:
    def cast_to_string(name: str) -> Column:
        column = key.get(name, col(name))
        return (
            unix_micros(column) if table.columns[name] == "timestamp" else column
        ).cast("string")

    return concat_ws("/", lit(table.name), *map(cast_to_string, table.key)).cast(
        "binary"
    )
