"""SimHash near-duplicate detection using an inverted index of positional bytes with count filtering.

Fingerprints that differ in at most d bits share at least 8 - d of their 8 bytes. The search builds a posting list for
each (position, byte), counts the lists in which each pair co-occurs, keeps the pairs that reach that minimum as
candidates, and verifies their Hamming distance.

A single global index would have only 2,048 posting lists, so it is sharded. A shard holds the fingerprints that match on
a few *key* positions, which count as shared bytes, and the keys are chosen so that every candidate pair co-occurs in at
least one shard. An oversized shard is hash-partitioned into blocks, and each pair of blocks forms a *tile* of bounded
size. Tasks emit only spanning edges rather than every matching pair.
"""

from array import array
from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    every,
    explode,
    greatest,
    least,
    lit,
    lower,
    lpad,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from blocklag.llm.arrays import offsets_from_sizes, row_sums, sliced_udf, chunk_ranges
from blocklag.llm.components import connected_components, reduce_to_star_edges
from blocklag.llm.frames import limit_arrow_batch_size, temp_column_name
from blocklag.llm.words import sanitize_text
from blocklag.operators.keyed import (
    broadcast_if_small,
    join_lookup_table,
    deduplicate_repeated_keys,
)
from blocklag.runtime import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_HASH_SEED = 42
_BYTES = 8
_BLOCK_ROWS = 1024
_COUNTERS_PER_BATCH = 2**22
_PAIRS_PER_BATCH = 2**19
_LOW_BIT_OF_EACH_BYTE = 0x0101010101010101
# A two-block tile compares only cross-block pairs. Pairs within a block are handled by its single-block tile.
_ALONE, _FIRST, _SECOND = 0, 1, 2


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit fingerprint as a long. A bit is set if over half of the lowercased shingles' hashes set it."""
    return sliced_udf(
        lambda texts: _majority_bits(*_hash_shingles(texts, shingle_words)), "long"
    )(sanitize_text(text))


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` (16 hex digits) and `component_id` (the smallest id in its component).

    Null or blank text has a zero fingerprint and is matched like any other, and a tied vote leaves a bit unset. Text is
    never truncated. Duplicate rows are preserved, and `component_id` is null only if every id in the group is null.
    Other columns are ignored, and empty input produces no rows.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    representatives = _find_group_representatives(fingerprints, max_distance)
    return join_lookup_table(
        fingerprints, representatives, ["fingerprint"], representatives.count(), "row"
    ).select(
        col("row.doc_id"),
        lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        coalesce("first_row", "row")["doc_id"].alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the row with the smallest id in each group from `find_near_duplicate_groups`, with all its columns.

    Null ids sort last. Ties on id are broken by text hash, and arbitrarily if the text also matches. The corpus is
    shuffled only if there are too many rows to remove to broadcast them.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    representatives = _find_group_representatives(fingerprints, max_distance)
    # Only rows to drop, and retained rows with exact duplicates, need to be joined back to the corpus.
    affected_rows = materialize(
        join_lookup_table(
            fingerprints,
            representatives,
            ["fingerprint"],
            representatives.count(),
            "row",
        )
        .filter(col("first_row").isNotNull())
        .groupBy("row")
        .agg(
            every(col("row") == col("first_row")).alias("stays"),
            F.count("*").alias("copies"),
        )
        .filter("NOT stays OR copies > 1"),
        "contested-rows",
    )
    key_col = temp_column_name()
    duplicate_keys, keys_to_drop = (
        affected_rows.filter(condition).select("row").toDF(key_col)
        for condition in ("copies > 1", "NOT stays")
    )
    deduplicated = deduplicate_repeated_keys(
        docs.withColumn(key_col, _row_key()), duplicate_keys, duplicate_keys.count()
    )
    return deduplicated.join(
        broadcast_if_small(keys_to_drop, keys_to_drop.count()), key_col, "left_anti"
    ).drop(key_col)


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    block_rows: int = _BLOCK_ROWS,
) -> DataFrame:
    """Return edges from a `node` to a smaller `peer` that span each near-duplicate group of distinct `fingerprint`s.

    A tile holds at most about twice `block_rows` fingerprints, regardless of skew.
    """
    if not 0 <= max_distance < _BYTES:
        raise ValueError(
            f"max_distance must be from 0 to {_BYTES - 1}, so that near pairs share a byte"
        )
    min_shared_bytes = _BYTES - max_distance
    count = fingerprints.count()
    # Longer keys replicate each fingerprint more, so use the shortest key that keeps typical shards small.
    key_bytes = next(
        (
            size
            for size in range(2, min_shared_bytes)
            if count <= 256**size * block_rows / 2
        ),
        min_shared_bytes,
    )
    masks = [
        lit(_to_signed_int64(mask)).cast("long")
        for mask in build_covering_masks(min_shared_bytes, key_bytes)
    ]
    postings = fingerprints.select(
        "fingerprint", explode(F.array(*masks)).alias("key")
    ).select(
        "fingerprint",
        struct("key", col("fingerprint").bitwiseAND(col("key")).alias("value")).alias(
            "shard"
        ),
    )
    block_counts = postings.groupBy("shard").agg(
        ceil(F.count("*") / block_rows).alias("blocks")
    )
    oversized_shards = materialize(block_counts.filter("blocks > 1"), "crowded-shards")

    block = pmod(xxhash64("fingerprint"), "blocks")
    other_block = col("other")
    tiles = (
        join_lookup_table(
            postings,
            oversized_shards,
            ["shard"],
            oversized_shards.count(),
            "fingerprint",
        )
        .fillna({"blocks": 1})
        .withColumn("other", explode(sequence(lit(0), col("blocks") - 1)))
        .select(
            "shard.key",
            "shard.value",
            (
                least(block, other_block) * col("blocks") + greatest(block, other_block)
            ).alias("tile"),
            when(block == other_block, _ALONE)
            .when(block < other_block, _FIRST)
            .otherwise(_SECOND)
            .alias("side"),
            "fingerprint",
        )
    )

    def find_partition_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, offsets in _iter_complete_tiles(batches):
            tile_sizes = np.diff(offsets)
            for start, stop in chunk_ranges(
                tile_sizes * tile_sizes // 2, _COUNTERS_PER_BATCH
            ):
                chunk = batch.slice(offsets[start], offsets[stop] - offsets[start])
                yield pa.record_batch(
                    list(_find_tile_edges(chunk, tile_sizes[start:stop], max_distance)),
                    ["node", "peer"],
                )

    sorted_tiles = tiles.repartition("key", "value", "tile").sortWithinPartitions(
        "key", "value", "tile", "side"
    )
    return sorted_tiles.mapInArrow(find_partition_edges, "node long, peer long")


def build_covering_masks(min_shared_bytes: int, key_bytes: int) -> list[int]:
    """Greedily select masks of `key_bytes` byte positions so that any `min_shared_bytes` positions contain a full mask."""

    def enumerate_masks(size: int) -> list[int]:
        return [
            sum(0xFF << 8 * position for position in positions)
            for positions in combinations(range(_BYTES), size)
        ]

    key_masks, uncovered = [], enumerate_masks(min_shared_bytes)
    while uncovered:
        best_mask = max(
            enumerate_masks(key_bytes),
            key=lambda mask: sum(mask & shared == mask for shared in uncovered),
        )
        key_masks.append(best_mask)
        uncovered = [shared for shared in uncovered if best_mask & shared != best_mask]
    return key_masks


def _row_key() -> Column:
    doc_id = col("doc_id").cast("long")
    return struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    )


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    fingerprints = docs.select(
        _row_key().alias("row"), simhash("text", shingle_words).alias("fingerprint")
    )
    with limit_arrow_batch_size(docs.sparkSession):
        return materialize(fingerprints, "fingerprints")


def _find_group_representatives(
    fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """Map each `fingerprint` in a group with more than one row to the group's representative, `first_row`."""
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min("row").alias("row"), F.count("*").alias("rows")
        ),
        "distinct-prints",
    )
    roots = connected_components(
        find_near_duplicate_edges(distinct, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    with_roots = distinct.join(
        broadcast_if_small(roots, roots.count()), "fingerprint", "left"
    )
    with_roots = with_roots.withColumn("root", coalesce("root", "fingerprint"))
    representatives = materialize(
        with_roots.groupBy("root")
        .agg(F.min("row").alias("first_row"), F.sum("rows").alias("rows"))
        .filter("rows > 1")
        .drop("rows"),
        "first-rows",
    )
    joined = join_lookup_table(
        with_roots, representatives, ["root"], representatives.count(), "fingerprint"
    )
    return materialize(
        joined.filter(col("first_row").isNotNull()).select("fingerprint", "first_row"),
        "groups",
    )


def _hash_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return XXH64 hashes of space-joined word shingles and per-text offsets. Text under `shingle_words` is one shingle."""
    hashes, offsets = array("Q"), [0]
    for text in texts.cast(pa.large_binary()).to_pylist():
        words = text.lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
        )
        hashes.extend(map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)))
        offsets.append(len(hashes))
    return np.array(hashes, np.uint64), np.array(offsets)


def _majority_bits(hashes: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Compute each text's bitwise majority by summing runs of up to 255 hashes, packing eight byte counters per sum."""
    hash_counts = np.diff(offsets)
    run_offsets = np.union1d(offsets, np.arange(0, len(hashes), 255))
    fingerprints = np.zeros((len(hash_counts), _BYTES), np.uint8)
    for bit in range(8):
        run_counts = (
            row_sums((hashes >> bit) & _LOW_BIT_OF_EACH_BYTE, run_offsets)
            .view(np.uint8)
            .reshape(-1, _BYTES)
        )
        votes = row_sums(run_counts, np.searchsorted(run_offsets, offsets), np.int64)
        fingerprints |= (2 * votes > hash_counts[:, None]).astype(np.uint8) << bit
    return pa.array(fingerprints.view(np.int64).ravel())


def _iter_complete_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield sorted rows with their tile offsets, buffering the last tile of each batch until it is complete."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        is_boundary = np.any(
            [np.diff(rows[name].to_numpy()) for name in ("key", "value", "tile")],
            axis=0,
        )
        offsets = np.append(0, np.flatnonzero(is_boundary) + 1)
        yield rows, offsets
        pending = [rows.slice(offsets[-1])]
    for rows in pending:
        yield rows, np.array([0, len(rows)])


def _find_tile_edges(
    batch: pa.RecordBatch, tile_sizes: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Filter each tile's pairs by shared byte count, verify their Hamming distance, and return spanning edges."""
    fingerprints, key_masks, sides = (
        batch[name].to_numpy() for name in ("fingerprint", "key", "side")
    )
    tile_ids = np.repeat(np.arange(len(tile_sizes)), tile_sizes)
    # Row i has a counter for each later row j in its tile, at index pair_offsets[i] + j - i - 1.
    pair_offsets = offsets_from_sizes(
        offsets_from_sizes(tile_sizes)[1:][tile_ids] - np.arange(len(tile_ids)) - 1
    )
    match_counts = np.zeros(pair_offsets[-1], np.uint8)
    for position in range(_BYTES):
        row_idx = np.flatnonzero(key_masks >> 8 * position & 0xFF == 0)
        posting_keys = (
            tile_ids[row_idx] << 8 | fingerprints[row_idx] >> 8 * position & 0xFF
        )
        for left_idx, right_idx in _iter_posting_pairs(posting_keys, sides[row_idx]):
            match_counts[
                pair_offsets[row_idx[left_idx]]
                + row_idx[right_idx]
                - row_idx[left_idx]
                - 1
            ] += 1

    key_bytes = int(np.bitwise_count(key_masks[:1].view(np.uint64)).sum()) // 8
    candidates = np.flatnonzero(match_counts >= _BYTES - max_distance - key_bytes)
    edges = (fingerprints[:0], fingerprints[:0])
    for start in range(0, len(candidates), _PAIRS_PER_BATCH):
        pairs = candidates[start : start + _PAIRS_PER_BATCH]
        left_idx = np.searchsorted(pair_offsets, pairs, side="right") - 1
        left = fingerprints[left_idx]
        right = fingerprints[left_idx + 1 + pairs - pair_offsets[left_idx]]
        is_match = np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
        edges = reduce_to_star_edges(
            np.append(edges[0], left[is_match]), np.append(edges[1], right[is_match])
        )
    return edges


def _iter_posting_pairs(
    posting_keys: np.ndarray, sides: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs from all posting lists at once, pairing each entry with its next candidate on each iteration."""
    order = np.argsort(posting_keys, kind="stable")
    sorted_keys = posting_keys[order] * 4 + sides[order]
    second_side_start = np.searchsorted(sorted_keys, posting_keys[order] * 4 + _SECOND)
    cursor = np.where(
        sides[order] == _ALONE, np.arange(len(order)) + 1, second_side_start
    )
    end = np.where(
        sides[order] == _SECOND,
        0,
        np.searchsorted(sorted_keys, (posting_keys[order] + 1) * 4),
    )
    left_idx = order
    while (is_active := cursor < end).any():
        left_idx = left_idx[is_active]
        cursor = cursor[is_active]
        end = end[is_active]
        yield left_idx, order[cursor]
        cursor += 1


def _to_signed_int64(mask: int) -> int:
    return mask - 2**64 if mask >= 2**63 else mask
