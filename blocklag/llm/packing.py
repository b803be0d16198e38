"""Pack documents into training sequences by concatenating all token ids and splitting them into fixed-length windows.

The first pass tokenizes each partition and records each document's offset within it. Prefix sums over the partition
totals convert these to global offsets, which the second pass uses to split documents. No text or token ids are shuffled.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    struct,
    transform,
    when,
)

from blocklag.llm.arrays import (
    to_binary_array,
    offsets_from_sizes,
    flatten_bytes,
    positions_within_rows,
    slice_batches,
)
from blocklag.llm.frames import limit_arrow_batch_size, exclusive_running_sum
from blocklag.llm.tokens import (
    ENCODE_BYTES,
    ID_TYPE,
    WorkerLocal,
    tokenizer_encoder,
    append_end_id,
)
from blocklag.llm.words import sanitize_text
from blocklag.operators.keyed import broadcast_if_small
from blocklag.runtime import materialize

SEQUENCE_LENGTH = 1024
_ENCODED_SCHEMA = (
    "doc_id long, block int, local_start long, doc_tokens long, ids binary"
)
_SEGMENT_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def pack_into_segments(
    docs: DataFrame,
    tokenizer_path: str,
    sequence_length: int = SEQUENCE_LENGTH,
    end_id: int = 0,
) -> DataFrame:
    """Return one row per *segment*, the part of a document that falls within a single sequence.

    Columns: `doc_id`; the segment's `start` and `length` within the document's `doc_tokens` tokens, the last of which is
    `end_id`; the zero-based `sequence_id` and the `offset` within that sequence; `ids` as little-endian uint32 values.
    Every sequence except the last is full. The partition and row order of `docs` is preserved.

    Null or empty text encodes to just `end_id`, and long text spans as many sequences as needed. Duplicate rows and rows
    with a null `doc_id` are packed too. Other columns are ignored, and empty input produces no segments.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be positive")
    # Materialize so that the totals and the second pass see the same partitions even if executors are lost.
    with limit_arrow_batch_size(docs.sparkSession):
        encoded = materialize(_encode_blocks(docs, tokenizer_path, end_id), "encoded")
    block_totals = encoded.groupBy("block").agg(F.sum("doc_tokens").alias("tokens"))
    block_offsets = materialize(
        block_totals.select(
            "block", exclusive_running_sum("tokens", "block").alias("block_start")
        ),
        "block-starts",
    )
    positioned = encoded.join(
        broadcast_if_small(block_offsets, block_offsets.count()), "block"
    ).select(
        "doc_id",
        (col("block_start") + col("local_start")).alias("position"),
        "doc_tokens",
        "ids",
    )
    return positioned.mapInArrow(
        lambda batches: (
            _split_into_segments(batch, sequence_length)
            for batch in slice_batches(batches, "ids")
        ),
        _SEGMENT_SCHEMA,
    )


def assemble_sequences(
    segments: DataFrame, sequence_length: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Assemble segments into rows of `sequence_id`, `n_tokens` (before padding), `ids` and segment `boundaries`.

    A short sequence is padded to `sequence_length`, unless its length is a power of two.
    """
    sorted_segments = sort_array(
        collect_list(struct("offset", "doc_id", "start", "length", "ids"))
    )
    grouped = segments.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_segments.alias("pieces")
    )
    length = col("n_tokens")
    padded_length = (
        when(bit_count(length) == 1, length).otherwise(sequence_length).cast("int")
    )
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return grouped.select(
        "sequence_id",
        "n_tokens",
        rpad(
            concatenated_ids,
            padded_length * ID_TYPE.itemsize,
            lit(np.array(pad_id, ID_TYPE).tobytes()),
        ).alias("ids"),
        transform("pieces", lambda segment: segment.dropFields("ids")).alias(
            "boundaries"
        ),
    )


def _encode_blocks(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    encoder = WorkerLocal(docs.sparkSession, tokenizer_path, tokenizer_encoder)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        batch_start = 0
        for batch in slice_batches(batches, "text", ENCODE_BYTES):
            ids, offsets = append_end_id(*encoder.get().encode(batch["text"]), end_id)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "block": np.full(len(batch), partition_id, np.int32),
                    "local_start": batch_start + offsets[:-1],
                    "doc_tokens": np.diff(offsets),
                    "ids": to_binary_array(ids, offsets),
                }
            )
            batch_start += len(ids)

    return docs.select(
        col("doc_id").cast("long"), sanitize_text("text").alias("text")
    ).mapInArrow(encode_partition, _ENCODED_SCHEMA)


def _split_into_segments(batch: pa.RecordBatch, sequence_length: int) -> pa.RecordBatch:
    doc_starts = batch["position"].to_numpy()
    doc_tokens = batch["doc_tokens"].to_numpy()
    first_sequence_ids = doc_starts // sequence_length
    segment_counts = (
        (doc_starts + doc_tokens - 1) // sequence_length - first_sequence_ids + 1
    )
    doc_idx = np.repeat(np.arange(len(batch)), segment_counts)
    sequence_ids = first_sequence_ids[doc_idx] + positions_within_rows(segment_counts)
    segment_starts = np.maximum(doc_starts[doc_idx], sequence_ids * sequence_length)
    lengths = (
        np.minimum(
            (doc_starts + doc_tokens)[doc_idx], (sequence_ids + 1) * sequence_length
        )
        - segment_starts
    )

    data, _ = flatten_bytes(batch["ids"])
    ids = data.view(f"<u{len(data) // doc_tokens.sum()}").astype(ID_TYPE)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(doc_idx),
            "start": segment_starts - doc_starts[doc_idx],
            "length": lengths,
            "doc_tokens": doc_tokens[doc_idx],
            "sequence_id": sequence_ids,
            "offset": segment_starts - sequence_ids * sequence_length,
            "ids": to_binary_array(ids, offsets_from_sizes(lengths)),
        }
    )
