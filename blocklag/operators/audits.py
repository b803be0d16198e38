"""Data quality checks for stored and raw data, including the constraints a database would enforce."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_repeat,
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    lit,
    map_keys,
    octet_length,
    sha2,
    struct,
    unhex,
    when,
    zeroifnull,
)

from blocklag.functions.arithmetic import widen_integer
from blocklag.functions.clock import elapsed_us
from blocklag.functions.hashes import double_sha256
from blocklag.operators.keyed import union_by_name
from blocklag.operators.lifecycle import count_links
from blocklag.operators.sightings import has_unknown_kind
from blocklag.rules import SCRIPT_CLASSES
from blocklag.runtime import materialize
from blocklag.sources.schemas import (
    BLOCK_OBSERVATIONS,
    MEMPOOL_SNAPSHOTS,
    TX_OBSERVATIONS,
    Table,
)
from blocklag.sources.store import History


def satisfies_constraints(df: DataFrame, table: Table) -> bool:
    """Return whether all rows satisfy the key and `kind` constraints of `table`. Reads only those columns."""
    key_counts = df.groupBy(*table.key).agg(
        count("*").alias("copies"), count(_row_violation_reason(table)).alias("faults")
    )
    return key_counts.filter("copies > 1 OR faults > 0").count() == 0


def with_violation_reason(df: DataFrame, table: Table) -> DataFrame:
    """Add a `reason` column naming the constraint of `table` that a row violates, or null for valid rows.

    All rows with a duplicate key are flagged, because there is no way to tell which one is correct.
    """
    duplicate_keys = materialize(
        df.groupBy(*table.key).count().filter("count > 1"), "repeated-keys"
    )
    reason = coalesce(
        _row_violation_reason(table), when(col("count") > 1, "repeated_key")
    )
    return df.join(duplicate_keys, list(table.key), "left").select(
        *table.columns, reason.alias("reason")
    )


def _row_violation_reason(table: Table) -> Column:
    reason = when(table.lacks_key(), "null_key")
    return (
        reason.when(has_unknown_kind(), "unknown_kind")
        if "kind" in table.columns
        else reason
    )


def profile_columns(df: DataFrame, table: Table) -> DataFrame:
    """Return row, null and distinct counts for each column. Raw transaction bytes are compared by SHA-256."""

    def build_column_profile(name: str) -> Column:
        return struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(col(name).isNull()).alias("null_count"),
            count_distinct(name).alias("distinct_count"),
        )

    if "raw" in table.columns:
        df = df.withColumn("raw", unhex(sha2("raw", 256)))
    profiles = df.agg(
        array(*map(build_column_profile, table.columns)).alias("profiles")
    )
    return profiles.select(lit(table.name).alias("table_name"), inline("profiles"))


def count_rows_per_txid(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows per txid in each of `tables`, using the mapping keys as the count column names."""
    tagged_dfs = (
        df.select("txid", lit(index).alias("origin"))
        for index, df in enumerate(tables.values())
    )
    counts = (
        count_if(col("origin") == index).alias(name)
        for index, name in enumerate(tables)
    )
    return union_by_name(*tagged_dfs).groupBy("txid").agg(*counts)


def build_tx_inventory(
    txs: DataFrame, txouts: DataFrame, relations: DataFrame
) -> DataFrame:
    """Return each transaction with counts of its stored `outputs` and `links`, dropping the raw bytes."""
    counts = count_rows_per_txid({"outputs": txouts, "links": relations})
    return (
        txs.drop("raw").join(counts, "txid", "left").fillna({"outputs": 0, "links": 0})
    )


def aggregate_outputs(txouts: DataFrame) -> DataFrame:
    """Return the number of stored `outputs` and their total `output_value` per txid."""
    return txouts.groupBy("txid").agg(
        count("*").alias("outputs"), F.sum(widen_integer("val")).alias("output_value")
    )


def compute_tx_digests(
    history: History, tx_features: DataFrame, txouts: DataFrame
) -> DataFrame:
    """Compute one digest row per transaction from all five tables, for comparing two copies of a store."""
    class_count_sum = sum(zeroifnull(name).cast("long") for name in SCRIPT_CLASSES)
    expected_counts = tx_features.select("txid", class_count_sum.alias("claims"))
    link_stats = (
        count_links(history)
        .groupBy("txid")
        .agg(F.sum("copies").alias("links"), F.min("block_seen").alias("at"))
    )
    return (
        history.txs.withColumn("raw_sha256", sha2("raw", 256))
        .join(expected_counts, "txid", "left")
        .join(aggregate_outputs(txouts), "txid", "left")
        .join(link_stats, "txid", "left")
        .select(
            *history.txs.drop("raw").columns,
            "raw_sha256",
            zeroifnull("claims").alias("counted_outputs"),
            *(zeroifnull(name).alias(name) for name in ("output_value", "links")),
            col("at").alias("block_time"),
        )
    )


def find_orphan_keys(history: History, txouts: DataFrame) -> DataFrame:
    """Return each foreign key value that has no parent row, with the number of rows referencing it."""

    def check_foreign_key(
        constraint_name: str, child_keys: DataFrame, parent_keys: DataFrame
    ) -> DataFrame:
        key_counts = (
            child_keys.toDF("missing_key")
            .dropna()
            .groupBy("missing_key")
            .agg(count("*").alias("row_count"))
        )
        orphan_keys = key_counts.join(
            parent_keys.toDF("missing_key"), "missing_key", "left_anti"
        )
        return orphan_keys.select(
            lit(constraint_name).alias("constraint_name"), "missing_key", "row_count"
        )

    txids = history.txs.select("txid")
    return union_by_name(
        check_foreign_key("txouts_txs", txouts.select("txid"), txids),
        check_foreign_key("relations_txs", history.relations.select("txid"), txids),
        check_foreign_key(
            "relations_blocks",
            history.relations.select("block"),
            history.blocks.select("hash"),
        ),
    )


def find_inconsistencies(
    txs: DataFrame, tx_features: DataFrame, txouts: DataFrame
) -> DataFrame:
    """Cross-check raw bytes, feature counts and outputs, returning one row per transaction and `problem`.

    The raw bytes are validated during the scan, so only three flags per transaction reach the joins.
    """
    raw_checks = {
        "no_raw": col("raw").isNull(),
        "hash_mismatch": double_sha256("raw") != col("txid"),
        "size_mismatch": octet_length("raw") != col("size"),
    }
    output_stats = txouts.groupBy("txid").agg(
        ((F.min("vout") != 0) | (F.max("vout") != count("*") - 1)).alias("has_gap"),
        array(*(count_if(col("kind") == name) for name in SCRIPT_CLASSES)).alias(
            "found"
        ),
    )
    expected_counts = tx_features.select(
        "txid", array(*SCRIPT_CLASSES).cast("array<bigint>").alias("claimed")
    )
    actual_counts = coalesce(
        "found", array_repeat(lit(0).cast("long"), len(SCRIPT_CLASSES))
    )
    checks = {
        **{name: col(name) for name in raw_checks},
        "no_features": col("claimed").isNull(),
        "no_outputs": col("found").isNull(),
        "vout_gap": col("has_gap"),
        "count_mismatch": col("claimed") != actual_counts,
    }
    failed_checks = array_compact(
        array(*(when(condition, name) for name, condition in checks.items()))
    )
    return (
        txs.select(
            "txid", *(condition.alias(name) for name, condition in raw_checks.items())
        )
        .join(expected_counts, "txid", "left")
        .join(output_stats, "txid", "left")
        .select("txid", explode(failed_checks).alias("problem"))
    )


def repeated_links(relations: DataFrame, blocks: DataFrame) -> DataFrame:
    """Find transactions with multiple block links and classify the cause as a fork, redelivery or both."""
    link_count = col("links")
    distinct_blocks = col("distinct_blocks")
    cause = (
        when(distinct_blocks == 1, "redelivery")
        .when(distinct_blocks == link_count, "fork")
        .otherwise("both")
    )
    return (
        relations.dropna()
        .groupBy("txid", "block")
        .count()
        .join(blocks.selectExpr("hash AS block", "firstseen"), "block", "left")
        .groupBy("txid")
        .agg(
            F.sum("count").alias("links"),
            count("*").alias("distinct_blocks"),
            elapsed_us(F.min("firstseen"), F.max("firstseen")).alias("spread_us"),
        )
        .filter(link_count > 1)
        .select("txid", link_count, distinct_blocks, cause.alias("cause"), "spread_us")
    )


def compute_delivery_digests(
    tx_observations: DataFrame, block_observations: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Compute a digest of each raw row. Digests match between two copies of the inputs if no data was lost in transit."""
    output_values = array_compact("outputs.value")
    value_sum = aggregate(
        output_values, widen_integer(lit(0)), lambda acc, value: acc + value
    )
    digests = {
        TX_OBSERVATIONS: tx_observations.select(
            "seq",
            col("seen_at").alias("observed_at"),
            sha2("raw", 256).alias("payload_sha256"),
            array_size("outputs").alias("elements"),
            when(array_size(output_values) > 0, value_sum).alias("total_value"),
        ),
        BLOCK_OBSERVATIONS: block_observations.select(
            "seq",
            col("seen_at").alias("observed_at"),
            sha2("header", 256).alias("payload_sha256"),
        ),
        MEMPOOL_SNAPSHOTS: snapshots.select(
            col("polled_at").alias("observed_at"),
            array_size(map_keys("entries")).alias("elements"),
        ),
    }
    return union_by_name(
        *(
            df.select(lit(table.name).alias("source"), "*")
            for table, df in digests.items()
        )
    )
