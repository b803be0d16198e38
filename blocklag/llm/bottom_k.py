"""Document fingerprints as bottom-k sketches: the k smallest distinct hashes of a text's word shingles.

A sketch is an ascending array of longs. Sketches with fewer than k values contain the full hash set and give exact
results. Otherwise the standard error is about 1 / sqrt(k). Only sketches built with the same k can be combined.

The column expressions use Spark built-ins and do not affect other rows or columns, so duplicate rows get identical
sketches and empty input produces empty output.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    coalesce,
    col,
    collect_list,
    concat,
    conv,
    explode_outer,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from blocklag.llm.words import evaluate_once, hash_shingles, sanitize_text

SKETCH_SIZE = 128
SHINGLE_WORDS = 5


def build_sketch(
    text: Column | str, k: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Build a bottom-k sketch from the full text, regardless of length.

    Text shorter than a shingle counts as one shingle. Null text or text without words produces an empty sketch.
    Shingles are deduplicated, and texts that differ only in whitespace have identical sketches.
    """
    return _bottom_k_distinct(hash_shingles(sanitize_text(text), shingle_words), k)


def merge_sketches(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Merge two sketches into a sketch of the union of their shingles.

    Merging the sketches of a text's chunks gives the full text's sketch if chunks overlap by `shingle_words - 1` words.
    """
    return _bottom_k_distinct(concat(left, right), k)


def merge_sketches_by_key(
    df: DataFrame, keys: Sequence[str], column: str = "sketch", k: int = SKETCH_SIZE
) -> DataFrame:
    """Group by `keys`, including null keys, and merge the sketches in `column`. Null sketches are treated as empty.

    Spark also applies the rank limit within each task, so a task emits at most k hashes per group, however large.
    """
    hashes_df = df.select(*keys, explode_outer(column).alias(column)).distinct()
    rank = row_number().over(
        Window.partitionBy(*keys).orderBy(col(column).asc_nulls_last())
    )
    bottom_k_df = (
        hashes_df.select(struct("*").alias("row"), rank.alias("rank"))
        .filter(col("rank") <= k)
        .select("row.*")
    )
    return bottom_k_df.groupBy(*keys).agg(
        sort_array(collect_list(column)).alias(column)
    )


def estimate_distinct_shingles(sketch: Column, k: int = SKETCH_SIZE) -> Column:
    """Return an unbiased estimate of the distinct shingle count, based on the k-th smallest hash."""
    hash_space_fraction = array_max(sketch) / 2.0**64 + 0.5
    return when(size(sketch) < k, size(sketch)).otherwise(
        try_divide(lit(k - 1), hash_space_fraction)
    )


def estimate_jaccard(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the Jaccard similarity of two shingle sets from their sketches. Return 1 if both are empty."""
    intersection_size = size(array_intersect(left, right))
    union_size = (
        _count_within_threshold(left, right, k)
        + _count_within_threshold(right, left, k)
        - intersection_size
    )
    return coalesce(try_divide(intersection_size, union_size), lit(1.0))


def estimate_containment(
    query: Column, reference: Column, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the fraction of `query` shingles contained in `reference`. Return 1 if `query` is empty.

    Return null if the reference set is so much larger that its sketch's maximum is below every hash in `query`.
    """
    intersection_size = size(array_intersect(query, reference))
    return when(size(query) == 0, 1.0).otherwise(
        try_divide(intersection_size, _count_within_threshold(query, reference, k))
    )


def to_fingerprint(sketch: Column) -> Column:
    """Encode a sketch as a string with 16 lowercase hex digits per hash."""
    return lower(
        array_join(transform(sketch, lambda value: lpad(F.hex(value), 16, "0")), "")
    )


def from_fingerprint(fingerprint: Column) -> Column:
    """Decode a string produced by `to_fingerprint` into a sketch."""
    hex_hashes = regexp_extract_all(fingerprint, lit(".{16}"), 0)
    return transform(hex_hashes, lambda hex_hash: conv(hex_hash, 16, -10).cast("long"))


def _bottom_k_distinct(hashes: Column, k: int) -> Column:
    return F.slice(sort_array(array_distinct(hashes)), 1, k)


def _count_within_threshold(sketch: Column, other: Column, k: int) -> Column:
    """Count the hashes in `sketch` at or below the maximum of `other`, or all of them if `other` has fewer than k."""
    count = evaluate_once(
        array_max(other),
        lambda threshold: size(F.filter(sketch, lambda value: value <= threshold)),
    )
    return when(size(other) < k, size(sketch)).otherwise(count)
