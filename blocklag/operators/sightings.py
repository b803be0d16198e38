"""Validate, deduplicate and transform raw sightings into rows for the store.

A transaction is sighted many times, and one sighting may be delivered several times under the same `seq`.
Conflicts are resolved by keeping the lowest `seq`, which arrived first regardless of its timestamp. Raw bytes
and scripts are reduced to hashes and class codes before any shuffle.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count,
    count_if,
    first,
    greatest,
    lag,
    octet_length,
    posexplode,
    when,
)

from blocklag.functions.bulletins import is_bulletin
from blocklag.functions.clock import SECOND_US, elapsed_us, to_micros, period_index
from blocklag.functions.hashes import display_id, double_sha256
from blocklag.functions.scripts import (
    class_count,
    class_name,
    kind_from_classes,
    classify_outputs,
)
from blocklag.operators.keyed import (
    deduplicate_by_lowest_seq,
    with_column_computed_once,
)
from blocklag.rules import HEADER_BYTES, KINDS, SCRIPT_CLASSES

# Gaps are first computed within time buckets of this length, to spread a skewed txid across tasks.
_GAP_CELL_US = 5 * SECOND_US


def has_unknown_kind() -> Column:
    """Check whether `kind` is non-null and does not exactly match one of `KINDS`."""
    return col("kind").isNotNull() & ~col("kind").isin(*KINDS)


def tx_rejection_reason() -> Column:
    """Return the rejection reason for a transaction sighting, or null if it is valid."""
    return when(col("raw").isNull(), "null_raw").when(
        has_unknown_kind(), "unknown_kind"
    )


def block_rejection_reason() -> Column:
    """Return the rejection reason for a block sighting, or null if it is valid."""
    return when(~octet_length("header").eqNullSafe(HEADER_BYTES), "bad_header")


def deduplicate_sightings(observations: DataFrame) -> DataFrame:
    """Deduplicate by `seq`, keeping all columns and adding the number of `copies` delivered."""
    other_cols = (
        first(name).alias(name) for name in observations.columns if name != "seq"
    )
    return observations.groupBy("seq").agg(*other_cols, count("*").alias("copies"))


def get_rejected_sightings(
    observations: DataFrame, rejection_reason: Column
) -> DataFrame:
    """Return rejected sightings, deduplicated by `seq`, with all their columns and a `reason`."""
    return (
        observations.withColumn("reason", rejection_reason)
        .filter("reason IS NOT NULL")
        .dropDuplicates(["seq"])
    )


def identify_deliveries(observations: DataFrame) -> DataFrame:
    """Return the deliveries with non-null `raw` bytes, adding their `txid`."""
    return with_column_computed_once(
        observations.filter("raw IS NOT NULL"), "txid", double_sha256("raw")
    )


def get_accepted_deliveries(observations: DataFrame) -> DataFrame:
    """Return the deliveries that pass validation, adding their `txid`."""
    return identify_deliveries(observations.filter(~has_unknown_kind()))


def get_loose_sightings(observations: DataFrame) -> DataFrame:
    """Return `seq`, `seen_at` and `txid` for each distinct sighting outside a block, regardless of its label."""
    return (
        identify_deliveries(observations.filter("block_hash IS NULL"))
        .select("seq", "seen_at", "txid")
        .distinct()
    )


def parse_deliveries(
    observations: DataFrame, detect_bulletins: bool = False
) -> DataFrame:
    """Parse accepted deliveries into the columns the store needs, excluding the raw bytes.

    The kind is the upstream label if present, and is otherwise derived from the outputs. With
    `detect_bulletins`, an unlabelled transaction with text embedded in its outputs is classified as a bulletin.
    """
    classified = with_column_computed_once(
        get_accepted_deliveries(observations),
        "classes",
        classify_outputs(col("outputs")),
    )
    bulletin_exprs = (
        [when(is_bulletin(col("outputs")), "bulletin")] if detect_bulletins else []
    )
    return classified.select(
        "seq",
        "seen_at",
        "block_hash",
        "txid",
        octet_length("raw").alias("size"),
        coalesce("kind", *bulletin_exprs, kind_from_classes(col("classes"))).alias(
            "kind"
        ),
        col("outputs.value").alias("amounts"),
        "classes",
    )


def first_sightings(deliveries: DataFrame, *keep_cols: str) -> DataFrame:
    """Return `seq`, `firstseen`, `in_block` and any `keep_cols` from the first sighting of each txid."""
    columns = (
        "txid",
        "seq",
        "seen_at AS firstseen",
        "block_hash IS NOT NULL AS in_block",
        *keep_cols,
    )
    return deduplicate_by_lowest_seq(deliveries.selectExpr(*columns), ["txid"])


def get_first_seen_features(deliveries: DataFrame) -> DataFrame:
    """Count outputs by script class in the first sighting of each txid, given the result of `parse_deliveries`."""
    counts = [class_count(col("classes"), name).alias(name) for name in SCRIPT_CLASSES]
    return deduplicate_by_lowest_seq(
        deliveries.select("txid", "seq", *counts), ["txid"]
    ).drop("seq")


def get_first_seen_outputs(deliveries: DataFrame) -> DataFrame:
    """Return each (txid, vout) output from the first sighting that has it, given the result of `parse_deliveries`."""
    return _with_class_names(
        deduplicate_by_lowest_seq(
            _explode_output_arrays(deliveries, "txid", "seq"), ["txid", "vout"]
        )
    ).drop("seq")


def get_distinct_raw_txs(observations: DataFrame) -> DataFrame:
    """Return the raw bytes of accepted transactions, deduplicated by txid. Any copy works, as the txid is their hash."""
    return (
        get_accepted_deliveries(observations)
        .select("txid", "raw")
        .dropDuplicates(["txid"])
    )


def extract_links(deliveries: DataFrame) -> DataFrame:
    """Return one link per distinct in-block sighting. A block redelivered under a new `seq` produces new links."""
    in_block = deliveries.filter("block_hash IS NOT NULL")
    return in_block.selectExpr(
        "seq", "seen_at", "txid", "block_hash AS block"
    ).distinct()


def get_first_block_sightings(observations: DataFrame) -> DataFrame:
    """Return each well-formed header with its `hash` and the `seq` and `firstseen` of its first sighting."""
    valid_sightings = observations.filter(block_rejection_reason().isNull()).selectExpr(
        "header", "seq", "seen_at AS firstseen"
    )
    return deduplicate_by_lowest_seq(valid_sightings, ["header"]).withColumn(
        "hash", double_sha256("header")
    )


def summarize_tx_identities(observations: DataFrame) -> DataFrame:
    """Return each transaction's ids, size, and counts of loose and in-block sightings."""
    return (
        identify_deliveries(observations)
        .selectExpr(
            "seq", "txid", "octet_length(raw) AS size", "block_hash IS NULL AS is_loose"
        )
        .distinct()
        .groupBy("txid", "size")
        .agg(
            count_if("is_loose").alias("loose"),
            count_if(~col("is_loose")).alias("in_block"),
        )
        .select(
            "txid", display_id("txid").alias("display_id"), "size", "loose", "in_block"
        )
    )


def classified_outputs(observations: DataFrame) -> DataFrame:
    """Return the position, value and script class of every output of every sighting, including rejected ones."""
    outputs = col("outputs")
    output_arrays = observations.select(
        "seq",
        outputs["value"].alias("amounts"),
        classify_outputs(outputs).alias("classes"),
    )
    return explode_outputs(output_arrays.distinct(), "seq")


def explode_outputs(df: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode the `amounts` and `classes` arrays into one row per output, with `keep_cols`, `vout`, `val` and `kind`."""
    return _with_class_names(_explode_output_arrays(df, *keep_cols))


def assign_kinds(observations: DataFrame) -> DataFrame:
    """Return each accepted sighting's assigned kind, its output-derived kind, and whether its label matches the latter."""
    classified = with_column_computed_once(
        observations.filter(tx_rejection_reason().isNull()),
        "classes",
        classify_outputs(col("outputs")),
    )
    return (
        classified.select(
            "seq", kind_from_classes(col("classes")).alias("derived_kind"), "kind"
        )
        .distinct()
        .withColumns(
            {
                "kind": coalesce("kind", "derived_kind"),
                "agrees": col("kind") == col("derived_kind"),
            }
        )
    )


def classify_bulletins(observations: DataFrame) -> DataFrame:
    """Return each accepted sighting's `label`, `is_bulletin` (from outputs alone) and kind with detection enabled."""
    outputs = col("outputs")
    flagged = observations.filter(tx_rejection_reason().isNull()).withColumn(
        "is_bulletin", is_bulletin(outputs)
    )
    classified = with_column_computed_once(
        flagged, "classes", classify_outputs(outputs)
    )
    kind = coalesce(
        "kind", when(col("is_bulletin"), "bulletin"), kind_from_classes(col("classes"))
    )
    return classified.select(
        "seq", col("kind").alias("label"), "is_bulletin", kind.alias("kind")
    ).distinct()


def summarize_rebroadcasts(
    observations: DataFrame, gap_threshold: timedelta = timedelta(minutes=1)
) -> DataFrame:
    """Compute the longest gap and burst count for each transaction with more than one loose sighting.

    A gap longer than `gap_threshold` starts a new burst.
    """

    def merge_intervals(intervals: DataFrame, *keys: str) -> DataFrame:
        previous_end = lag("last_at").over(
            Window.partitionBy(*keys).orderBy("first_at")
        )
        return (
            intervals.withColumn("gap_us", elapsed_us(previous_end, "first_at"))
            .groupBy(*keys)
            .agg(
                F.sum("sightings").alias("sightings"),
                F.min("first_at").alias("first_at"),
                F.max("last_at").alias("last_at"),
                F.max(greatest("longest_gap_us", "gap_us")).alias("longest_gap_us"),
                (
                    F.sum("silences")
                    + count_if(col("gap_us") > to_micros(gap_threshold))
                ).alias("silences"),
            )
        )

    point_intervals = (
        get_loose_sightings(observations)
        .groupBy("txid", "seen_at")
        .agg(count("*").alias("sightings"))
        .withColumn("cell", period_index("seen_at", _GAP_CELL_US))
        .selectExpr(
            "*",
            "seen_at AS first_at",
            "seen_at AS last_at",
            "0L AS longest_gap_us",
            "0L AS silences",
        )
    )
    return (
        merge_intervals(merge_intervals(point_intervals, "txid", "cell"), "txid")
        .filter("sightings > 1")
        .withColumn("bursts", col("silences") + 1)
        .drop("silences")
    )


def _explode_output_arrays(df: DataFrame, *keep_cols: str) -> DataFrame:
    exploded = df.select(
        *keep_cols, posexplode(arrays_zip("amounts", "classes")).alias("vout", "output")
    )
    return exploded.selectExpr(
        *keep_cols, "vout", "output.amounts AS val", "output.classes AS kind"
    )


def _with_class_names(outputs: DataFrame) -> DataFrame:
    return outputs.withColumn("kind", class_name(col("kind")))
