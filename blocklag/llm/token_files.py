"""Read and write binary token ID files for a training data loader, with Elias-Fano encoded document boundaries.

An output folder contains shards in ascending `doc_id` order, plus a manifest:

- `<shard>.ids`: the documents' concatenated token IDs, little-endian, 16-bit if the vocabulary fits, otherwise 32-bit.
- `<shard>.idx`: magic bytes, then two Elias-Fano sequences: the n + 1 boundaries of the n documents, and their non-null
  document IDs relative to the first in the shard. This takes about two bytes per document instead of sixteen.
- `manifest`: a Parquet table with one row per shard. It is committed last, and readers only see the shards it lists.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from io import BytesIO
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from blocklag.llm.arrays import (
    SLICE_BYTES,
    to_binary_array,
    offsets_from_sizes,
    slice_batches,
    chunk_ranges,
)
from blocklag.llm.elias_fano import EliasFano
from blocklag.llm.frames import exclusive_running_sum
from blocklag.llm.task_files import create_output_folder, open_file, published
from blocklag.llm.tokens import (
    ENCODE_BYTES,
    ID_TYPE,
    WorkerLocal,
    tokenizer_encoder,
    append_end_id,
)
from blocklag.llm.words import sanitize_text
from blocklag.runtime import materialize
from blocklag.sources.files import SharedPath

EncodedDocs = tuple[pa.Array, np.ndarray, np.ndarray]

_INDEX_MAGIC = b"EFIDX\x00\x00\x01"
_SHARD_STAT_FIELDS = ("id_bytes", "n_docs", "n_tokens", "first_doc_id", "last_doc_id")
_SHARD_SCHEMA = pa.schema(
    [("shard", pa.string()), *((name, pa.int64()) for name in _SHARD_STAT_FIELDS)]
)
_DOCS_PER_SELECT = 2**14


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = 2**27,
) -> None:
    """Tokenize each text, append `end_id` and write the token IDs to a new `folder` in ascending `doc_id` order.

    Each task writes one `doc_id` range and rolls over to a new shard once the current one reaches `shard_tokens`.

    Null or empty text produces only `end_id`. Documents are never split across shards, regardless of length. Rows with
    a null `doc_id` sort first, and rows with a duplicate `doc_id` are all written, ordered by text hash. Other columns
    are ignored, and empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    output_dir = create_output_folder(spark, folder)
    encoder = WorkerLocal(spark, tokenizer_path, tokenizer_encoder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded_batches = (
            (
                batch["doc_id"],
                *append_end_id(*encoder.get().encode(batch["text"]), end_id),
            )
            for batch in slice_batches(batches, "text", min(ENCODE_BYTES, shard_tokens))
        )
        for shard_index, first_batch in enumerate(encoded_batches):
            shard_name = (
                f"shard-{TaskContext.get().partitionId():07d}-{shard_index:07d}"
            )
            stats = _write_shard(
                f"{output_dir}/{shard_name}",
                chain([first_batch], encoded_batches),
                shard_tokens,
            )
            yield pa.RecordBatch.from_pylist(
                [{"shard": shard_name, **stats}], _SHARD_SCHEMA
            )

    # Only identical rows tie on these sort keys, so a retried task writes the same bytes.
    sort_keys = ["doc_id", xxhash64("text")]
    shards = (
        docs.select(col("doc_id").cast("long"), "text")
        .orderBy(*sort_keys)
        .withColumn("text", sanitize_text("text"))
        .mapInArrow(write_partition, from_arrow_schema(_SHARD_SCHEMA))
    )
    manifest = materialize(shards, "shards").withColumn(
        "start", exclusive_running_sum("n_tokens", "shard")
    )
    manifest.write.parquet(f"{output_dir}/manifest")


def read_token_files(
    spark: SparkSession, folder: str, between: tuple[int, int] | None = None
) -> DataFrame:
    """Return one row per document with `doc_id`, `start` (global token offset), `n_tokens` and 32-bit token `ids`.

    `between` filters to an inclusive `doc_id` range, so only the matching documents' bytes are read.
    """
    input_dir = SharedPath(spark, folder).absolute()
    manifest = spark.read.parquet(f"{input_dir}/manifest")
    if between:
        manifest = manifest.where(
            (col("last_doc_id") >= between[0]) & (col("first_doc_id") <= between[1])
        )

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                yield from _read_shard(f"{input_dir}/{shard['shard']}", shard, between)

    partitioned_manifest = manifest.repartition(max(manifest.count(), 1))
    return partitioned_manifest.mapInArrow(
        read_shards, "doc_id long, start long, n_tokens long, ids binary"
    )


def _write_shard(
    shard_path: str, encoded_batches: Iterator[EncodedDocs], shard_tokens: int
) -> dict[str, int | None]:
    """Write batches from `encoded_batches` until the shard is full, and return its statistics for the manifest."""
    doc_ids, doc_lengths, n_tokens = [], [], 0
    with published(f"{shard_path}.ids") as file:
        for batch_doc_ids, token_ids, batch_offsets in encoded_batches:
            file.write(token_ids)
            doc_ids.append(batch_doc_ids.drop_null().to_numpy())
            doc_lengths.append(np.diff(batch_offsets))
            n_tokens += len(token_ids)
            if n_tokens >= shard_tokens:
                break
    non_null_ids = np.concatenate(doc_ids)
    offsets = offsets_from_sizes(np.concatenate(doc_lengths))
    with published(f"{shard_path}.idx") as file:
        file.write(
            _INDEX_MAGIC
            + EliasFano.of(offsets).to_bytes()
            + EliasFano.of(non_null_ids - non_null_ids[:1]).to_bytes()
        )
    first_id, last_id = (
        non_null_ids[[0, -1]].tolist() if len(non_null_ids) else (None, None)
    )
    return dict(
        zip(
            _SHARD_STAT_FIELDS,
            (token_ids.itemsize, len(offsets) - 1, n_tokens, first_id, last_id),
        )
    )


def _read_shard(
    shard_path: str, shard: dict, between: tuple[int, int] | None
) -> Iterator[pa.RecordBatch]:
    with open_file(f"{shard_path}.idx") as file:
        index = BytesIO(file.read())
    if index.read(len(_INDEX_MAGIC)) != _INDEX_MAGIC:
        raise ValueError(f"{shard_path}.idx is not a token index")
    boundaries = EliasFano.read(index)
    relative_ids = EliasFano.read(index)
    n_nulls = shard["n_docs"] - len(relative_ids)
    first_id = shard["first_doc_id"] or 0
    id_bytes = shard["id_bytes"]
    start_row, end_row = 0, shard["n_docs"]
    if between:
        start_row = n_nulls + bisect_left(relative_ids, between[0] - first_id)
        end_row = n_nulls + bisect_right(relative_ids, between[1] - first_id)

    with open_file(f"{shard_path}.ids") as file:
        if file.size() != shard["n_tokens"] * id_bytes:
            raise ValueError(
                f"{shard_path}.ids does not have the size that the manifest gives"
            )
        for batch_start in range(start_row, end_row, _DOCS_PER_SELECT):
            rows = np.arange(batch_start, min(batch_start + _DOCS_PER_SELECT, end_row))
            offsets = boundaries.select(np.append(rows, rows[-1] + 1)).astype(np.int64)
            doc_ids = np.zeros(len(rows), np.int64)
            doc_ids[rows >= n_nulls] = (
                relative_ids.select(rows[rows >= n_nulls] - n_nulls).astype(np.int64)
                + first_id
            )
            for start, stop in chunk_ranges(np.diff(offsets) * id_bytes, SLICE_BYTES):
                bounds = offsets[start : stop + 1]
                data = file.read_at(
                    int(bounds[-1] - bounds[0]) * id_bytes, int(bounds[0]) * id_bytes
                )
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(
                            doc_ids[start:stop], mask=rows[start:stop] < n_nulls
                        ),
                        "start": shard["start"] + bounds[:-1],
                        "n_tokens": np.diff(bounds),
                        "ids": to_binary_array(
                            np.frombuffer(data, f"<u{id_bytes}").astype(ID_TYPE),
                            bounds - bounds[0],
                        ),
                    }
                )
