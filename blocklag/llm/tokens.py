"""Tokenize text with a per-worker cache that avoids re-encoding repeated words.

A tokenizer never merges across certain boundaries, such as the start of a word. Texts are split into *chunks* at these
boundaries, and nearly all chunks in a corpus are repeats. The token IDs are identical to encoding each text whole.
"""

import json
import os
import string
from collections.abc import Callable
from pathlib import Path
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from blocklag.llm.arrays import (
    to_binary_array,
    chunk_ranges_by_bytes,
    build_byte_table,
    flatten_bytes,
    translate_bytes,
)

T = TypeVar("T")

# DataFrames always store token IDs as packed little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")
ENCODE_BYTES = 4 * 2**20
_CACHE_BYTES = 40 * 2**20
_NEW_CHUNK_BYTES = 2**15

# Normalizers and pre-tokenizers, in tokenizer file format, known to be compatible with `_find_word_boundaries`.
_CHARACTER_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}

# Punctuation that ends a run of letters, and the UTF-8 lead bytes of non-ASCII whitespace.
_PUNCTUATION = "\n!#$%&*,.:;?"
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_IS_LETTER = build_byte_table(lambda byte: chr(byte) in string.ascii_letters)
_IS_PUNCTUATION = build_byte_table(lambda byte: chr(byte) in _PUNCTUATION)
_IS_NON_SPACE_START = build_byte_table(
    lambda byte: byte > 0x20 and byte not in _UNICODE_SPACE_LEAD_BYTES
)


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of vocabulary file `name` in `folder` (default: the `TOKENIZER_DIR` environment variable)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WorkerLocal(Generic[T]):
    """Broadcasts a vocabulary file and lazily builds one object from it per Python worker, reused across tasks."""

    def __init__(self, spark: SparkSession, path: str, factory: Callable[[bytes], T]):
        self._shared = spark.sparkContext.broadcast({"file": Path(path).read_bytes()})
        self._build = factory

    def get(self) -> T:
        """Return this worker's instance, building it on first use. Spark frees it along with the broadcast."""
        state = self._shared.value
        if "built" not in state:
            state["built"] = self._build(state["file"])
        return state["built"]


class ChunkEncoder:
    """Encodes texts using an LRU cache of encoded chunks.

    `find_boundaries` returns a mask indicating, for each pair of adjacent bytes, whether a chunk may end between them.
    """

    def __init__(
        self,
        find_boundaries: Callable[[np.ndarray], np.ndarray],
        encode_chunks: Callable[[list[str]], list[list[int]]],
        vocabulary_size: int,
        cache_bytes: int = _CACHE_BYTES,
    ):
        self._cuts = find_boundaries
        self._encode_chunks = encode_chunks
        self._cache_bytes = cache_bytes
        self._chunks = pa.array([], pa.binary())
        self._ids = pa.array(
            [], pa.list_(pa.uint16() if vocabulary_size <= 2**16 else pa.uint32())
        )
        self._last_met = np.zeros(0, np.int32)
        self._calls = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null `texts` into flat token IDs (16-bit if the vocabulary fits, else 32-bit) and row offsets."""
        data, text_offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._cuts(data)
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = to_binary_array(data, chunk_offsets).dictionary_encode()
        ids = self._ids_of(chunks.dictionary).take(chunks.indices)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[
            np.searchsorted(chunk_offsets, text_offsets)
        ].astype(np.int64)

    def _ids_of(self, distinct_chunks: pa.Array) -> pa.ListArray:
        self._calls += 1
        while self._chunks.nbytes + self._ids.nbytes > self._cache_bytes:
            most_recent = np.argsort(-self._last_met, kind="stable")[
                : len(self._chunks) * 3 // 4
            ]
            self._chunks, self._ids = self._chunks.take(most_recent), self._ids.take(
                most_recent
            )
            self._last_met = self._last_met[most_recent]

        # Arrow rehashes the second argument on every call, so look up cached chunks in the batch, not the reverse.
        batch_indices = (
            pc.index_in(self._chunks, distinct_chunks).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(batch_indices >= 0)
        self._last_met[hits] = self._calls
        cache_indices = np.full(len(distinct_chunks), -1)
        cache_indices[batch_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._chunks) + np.arange(len(misses))
        self._learn(distinct_chunks.take(misses))
        return self._ids.take(cache_indices)

    def _learn(self, chunks: pa.Array) -> None:
        encoded = [
            pa.array(
                self._encode_chunks(chunks[start:stop].cast(pa.string()).to_pylist()),
                self._ids.type,
            )
            for start, stop in chunk_ranges_by_bytes(chunks, _NEW_CHUNK_BYTES)
        ]
        self._chunks = pa.concat_arrays([self._chunks, chunks])
        self._ids = pa.concat_arrays([self._ids, *encoded])
        self._last_met = np.concatenate(
            [self._last_met, np.full(len(chunks), self._calls, np.int32)]
        )


def tokenizer_encoder(tokenizer_file: bytes) -> ChunkEncoder:
    """Build an encoder from a `tokenizers` file. It adds no special tokens and does not pad or truncate.

    If the tokenizer is not known to split at word boundaries, each text is encoded as a single chunk.
    """
    tokenizer = Tokenizer.from_buffer(tokenizer_file)
    tokenizer.no_padding()
    tokenizer.no_truncation()

    def encode_chunks(chunks: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(
                chunks, add_special_tokens=False
            )
        ]

    # Disable tokenizer parallelism by default, since Spark already runs one worker per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    find_boundaries = (
        _find_word_boundaries
        if _splits_at_words(json.loads(tokenizer_file))
        else lambda data: np.zeros_like(data[1:])
    )
    return ChunkEncoder(
        find_boundaries, encode_chunks, max(tokenizer.get_vocab().values()) + 1
    )


def append_end_id(
    ids: np.ndarray, offsets: np.ndarray, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Append `end_id` to each row."""
    promoted_ids = ids.astype(
        np.promote_types(ids.dtype, np.min_scalar_type(end_id)), copy=False
    )
    return np.insert(promoted_ids, offsets[1:], end_id), offsets + np.arange(
        len(offsets)
    )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Mark boundaries between a letter and following punctuation, and before the last space preceding a word."""
    is_boundary = translate_bytes(data[:-1], _IS_LETTER) & translate_bytes(
        data[1:], _IS_PUNCTUATION
    )
    is_boundary[:-1] |= (data[1:-1] == 0x20) & translate_bytes(
        data[2:], _IS_NON_SPACE_START
    )
    return is_boundary


def _splits_at_words(config: dict) -> bool:
    def get_steps(stage: dict | None, sequence_key: str) -> list[dict]:
        return stage.get(sequence_key, [stage]) if stage else []

    normalizers = get_steps(config["normalizer"], "normalizers")
    pre_tokenizers = get_steps(config["pre_tokenizer"], "pretokenizers")
    return (
        all(step in _CHARACTER_NORMALIZERS for step in normalizers)
        and any(
            step == _WORD_SPLIT or step.get("use_regex") for step in pre_tokenizers[:1]
        )
        and all(
            step == _WORD_SPLIT or step["type"] == "ByteLevel"
            for step in pre_tokenizers
        )
        and not any(step.get("add_prefix_space") for step in pre_tokenizers)
        # `Replace` collapses whitespace across chunk boundaries, which is only safe if whitespace is then dropped.
        and (
            pre_tokenizers[0] == _WORD_SPLIT
            or all(step["type"] != "Replace" for step in normalizers)
        )
        and not config["model"].get("dropout")
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or set(token["content"]) & set(f" {_PUNCTUATION}")
            for token in config["added_tokens"]
        )
    )
