"""Quality selection by importance resampling (Xie et al., 2023).

Two bag-of-n-grams models are fitted over hashed features, one on target text and one on the raw corpus. A document's
importance weight is the ratio of its likelihoods under them. Adding Gumbel noise to the log weights and taking the top
k samples k documents without replacement in proportion to their weights.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    lit,
    log,
    percentile_approx,
    when,
)

from blocklag.llm.arrays import (
    build_byte_table,
    flatten_bytes,
    positions_within_rows,
    row_sums,
    slice_batches,
    sliced_udf,
    translate_bytes,
)
from blocklag.llm.frames import limit_arrow_batch_size, uniform, temp_column_name
from blocklag.llm.words import sanitize_text
from blocklag.operators.keyed import broadcast_if_small, union_by_name
from blocklag.runtime import materialize

BUCKET_BITS = 16
PASSAGE_TOKENS = 64
PRIOR_COUNT = 10.0
MAX_TARGET_IDS = 1_000_000

_BLANK, _WORD, _MARK = 0, 1, 2
_BYTE_CLASS_TABLE = build_byte_table(
    lambda byte: (
        _WORD
        if byte >= 0x80 or chr(byte).isalnum()
        else _BLANK if chr(byte).isspace() else _MARK
    )
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_POSITION_WEIGHTS = np.cumprod(np.full(64, _HASH_MULTIPLIER))
_REPEAT_MARKER = np.uint64(1)
_SELECTION_BINS = 4096
_FEATURES_PER_TOKEN = 2
_LABEL_NOISE = 0.05
_CORPUS_FLAG_COLUMNS = ("in_target", "in_raw")


def importance_resample(
    docs: DataFrame,
    labels: DataFrame,
    columns: Sequence[Column | str] = ("*",),
    max_target_ids: int = MAX_TARGET_IDS,
) -> DataFrame:
    """Return `columns` (which must include `doc_id`) for all rows, plus `log_weight`, `sampling_key` and `kept`.

    The raw corpus is all of `docs`. The target corpus is the documents with a `quality` of 1 in any row of `labels`,
    randomly sampled down to `max_target_ids` if there are more. With the default limit those ids can be broadcast, so
    both models are fitted in one scan without shuffling text. See `log_weight` and `gumbel_top_k` for the added columns.
    """
    target_ids = broadcast_if_small(
        _sample_positive_ids(labels, max_target_ids).withColumn("in_target", lit(True)),
        max_target_ids,
    )
    flagged_docs = docs.select("doc_id", "text", lit(True).alias("in_raw")).join(
        target_ids, "doc_id", "left"
    )
    weight = log_weight(
        docs.sparkSession, _compute_log_ratios(flagged_docs, PRIOR_COUNT)
    )
    temp_col = temp_column_name()
    weighted = (
        docs.select(*columns, weight.alias(temp_col))
        .drop("log_weight")
        .withColumnRenamed(temp_col, "log_weight")
    )
    with limit_arrow_batch_size(docs.sparkSession):
        weighted = materialize(weighted, "weighted")
    return gumbel_top_k(weighted, estimate_sample_size(weighted, labels))


def fit_log_ratios(
    target: DataFrame, raw: DataFrame, prior_count: float = PRIOR_COUNT
) -> np.ndarray:
    """Return each feature bucket's log probability ratio of `target` to `raw`, fitted on their `text` columns.

    Features are case-sensitive unigrams and bigrams of tokens (runs of alphanumerics or of punctuation). A token equal
    to its predecessor is replaced with a repeat marker, so repetition yields the same feature for any word. Both
    corpora are counted in full, and each task emits at most 2**`BUCKET_BITS` counts per corpus.

    The target model is smoothed towards the raw model with `prior_count` pseudocounts per bucket, which limits the
    influence of rare features. If either corpus has no tokens, all ratios are 1 (log ratio 0).
    """
    flagged_dfs = (
        docs.select("text", lit(True).alias(flag_col))
        for docs, flag_col in zip((target, raw), _CORPUS_FLAG_COLUMNS)
    )
    return _compute_log_ratios(union_by_name(*flagged_dfs), prior_count)


def log_weight(
    spark: SparkSession, log_ratios: np.ndarray, passage_tokens: int = PASSAGE_TOKENS
) -> Column:
    """Return the log importance weight of the full `text`, or null if the text is null or blank.

    For text longer than `passage_tokens`, the weight is normalized to that length. Otherwise length alone would push
    every long text to one end of the ranking.
    """
    broadcast_ratios = spark.sparkContext.broadcast(log_ratios)

    def compute_log_weights(texts: pa.Array) -> pa.Array:
        buckets, offsets = _hash_features(texts)
        n_passages = np.diff(offsets) / (_FEATURES_PER_TOKEN * passage_tokens)
        return pa.array(
            row_sums(broadcast_ratios.value[buckets], offsets)
            / np.maximum(n_passages, 1),
            mask=n_passages == 0,
        )

    return sliced_udf(compute_log_weights, "double")(sanitize_text("text"))


def estimate_sample_size(weighted: DataFrame, labels: DataFrame) -> int:
    """Count rows with a log weight at or above the midpoint between the highest negative and lowest positive example.

    Each class is trimmed by 5% to allow for label noise. If either class is missing, all rows with a weight count.
    """
    labelled = (
        weighted.select("doc_id", "log_weight")
        .distinct()
        .join(labels.select("doc_id", "quality"), "doc_id")
    )
    class_bounds = (
        percentile_approx(when(col("quality") == quality, col("log_weight")), quantile)
        for quality, quantile in ((0, 1 - _LABEL_NOISE), (1, _LABEL_NOISE))
    )
    threshold = labelled.agg(coalesce(sum(class_bounds) / 2, lit(-np.inf))).first()[0]
    return weighted.filter(col("log_weight") >= threshold).count()


def gumbel_top_k(weighted: DataFrame, k: int, seed: int = 0) -> DataFrame:
    """Add `sampling_key` (`log_weight` plus Gumbel noise) and `kept`, which flags the `k` rows with the highest keys.

    The noise is determined by `seed` and `doc_id`, so the sample is reproducible. `weighted` is scanned several times
    and should be materialized.

    Rows with a null weight are never kept. Duplicate rows share a key and are selected together, so more than `k` rows
    are kept if they tie at the cutoff. Existing columns with the added names are replaced, and empty input stays empty.
    """
    keyed = weighted.withColumn(
        "sampling_key", col("log_weight") - log(-log(uniform(seed, "doc_id")))
    )
    return keyed.withColumn(
        "kept", coalesce(_is_in_top_k(keyed, "sampling_key", k), lit(False))
    )


def _sample_positive_ids(labels: DataFrame, max_ids: int, seed: int = 1) -> DataFrame:
    """Sample at most `max_ids` distinct positively labelled ids. The sample is deterministic given the ids and seed."""
    positive_ids = (
        labels.filter("quality = 1 AND doc_id IS NOT NULL").select("doc_id").distinct()
    )
    count = positive_ids.count()
    if count <= max_ids:
        return positive_ids
    sampling_key = uniform(seed, "doc_id")
    return (
        positive_ids.filter(sampling_key <= 2 * max_ids / count)
        .orderBy(sampling_key, "doc_id")
        .limit(max_ids)
    )


def _compute_log_ratios(flagged_docs: DataFrame, prior_count: float) -> np.ndarray:
    """Compute the ratios described in `fit_log_ratios` from texts flagged as `in_target`, `in_raw` or both."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(_CORPUS_FLAG_COLUMNS), 2**BUCKET_BITS), np.int64)
        for batch in slice_batches(batches, "text"):
            buckets, offsets = _hash_features(batch["text"])
            for corpus_counts, flag_col in zip(counts, _CORPUS_FLAG_COLUMNS):
                in_corpus = np.repeat(
                    batch[flag_col].fill_null(False).to_numpy(zero_copy_only=False),
                    np.diff(offsets),
                )
                corpus_counts += np.bincount(
                    buckets[in_corpus], minlength=len(corpus_counts)
                )
        corpus, bucket = np.nonzero(counts)
        yield pa.record_batch(
            {"corpus": corpus, "bucket": bucket, "count": counts[corpus, bucket]}
        )

    texts = flagged_docs.select(
        sanitize_text("text").alias("text"), *_CORPUS_FLAG_COLUMNS
    )
    with limit_arrow_batch_size(flagged_docs.sparkSession):
        partial_counts = texts.mapInArrow(
            count_features, "corpus long, bucket long, count long"
        )
        totals = partial_counts.groupBy("corpus", "bucket").sum("count").toArrow()
    corpus, bucket, total = (column.to_numpy() for column in totals.columns)
    counts = np.zeros((len(_CORPUS_FLAG_COLUMNS), 2**BUCKET_BITS))
    counts[corpus, bucket] = total
    target_counts, raw_counts = counts
    if not raw_counts.any():
        return raw_counts
    expected_counts = raw_counts * target_counts.sum() / raw_counts.sum()
    return np.log((target_counts + prior_count) / (expected_counts + prior_count))


def _is_in_top_k(df: DataFrame, column_name: str, k: int) -> Column:
    """Return whether a value is at least the k-th largest, found by iterative histogram refinement to avoid a sort."""
    value = col(column_name)
    count, low, high = df.agg(F.count(value), F.min(value), F.max(value)).first()
    if k <= 0 or k >= count:
        return value.isNotNull() & lit(k > 0)
    while low < high:
        bins = df.filter(value.between(low, high)).groupBy(
            floor((value - low) / (high - low) * _SELECTION_BINS)
        )
        for _, count, low, high in sorted(
            bins.agg(F.count(value), F.min(value), F.max(value)).collect(), reverse=True
        ):
            if k <= count:
                break
            k -= count
    return value >= low


def _hash_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of each token and of the bigram ending at it, plus each text's offsets into them."""
    data, offsets = flatten_bytes(texts)
    byte_classes = translate_bytes(data, _BYTE_CLASS_TABLE)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = byte_classes[:-1] != byte_classes[1:]
    is_boundary[offsets] = True
    run_offsets = np.flatnonzero(is_boundary)
    is_token = byte_classes[run_offsets[:-1]] != _BLANK
    token_hashes = row_sums(
        _POSITION_WEIGHTS[positions_within_rows(np.diff(run_offsets)) & 63] * data,
        run_offsets,
    )[is_token]
    offsets = np.searchsorted(run_offsets[:-1][is_token], offsets)

    def lag(values: np.ndarray) -> np.ndarray:
        shifted = np.append(np.uint64(0), values)
        shifted[offsets] = 0
        return shifted[:-1]

    token_hashes = _mix_hashes(
        np.where(token_hashes == lag(token_hashes), _REPEAT_MARKER, token_hashes)
    )
    feature_hashes = np.stack(
        [
            token_hashes,
            _mix_hashes(lag(token_hashes) * _HASH_MULTIPLIER + token_hashes),
        ],
        axis=1,
    )
    return (feature_hashes.ravel() >> np.uint64(64 - BUCKET_BITS)).view(
        np.int64
    ), _FEATURES_PER_TOKEN * offsets


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    return (values ^ values >> np.uint64(29)) * _HASH_MULTIPLIER
