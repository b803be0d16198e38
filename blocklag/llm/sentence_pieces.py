"""Exact SentencePiece encoding for BPE models, using backtracking instead of iterative merging.

A sequence of pieces matches the BPE output if and only if every adjacent pair is *compatible*: running BPE on their
concatenation yields the same two pieces. The encoder therefore takes the longest matching piece, tries shorter ones if
the pair is incompatible, and backtracks if none fits. Only one compatible sequence reaches any position, so failed
positions are recorded in a bitfield and never retried, which keeps the runtime linear in the text length.
"""

from functools import lru_cache
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit
from sentencepiece import SentencePieceProcessor

from blocklag.llm.arrays import to_binary_array, flatten_bytes, sliced_udf
from blocklag.llm.frames import with_struct_fields
from blocklag.llm.tokens import (
    ENCODE_BYTES,
    ID_TYPE,
    ChunkEncoder,
    WorkerLocal,
    append_end_id,
)
from blocklag.llm.words import sanitize_text

# SentencePiece's whitespace marker. This module replaces it with a plain space in both pieces and texts.
_SPACE_MARKER = "▁"
_PAIR_CACHE_SIZE = 2**17
_NO_MERGE_SCORE = float("-inf")


def encode(docs: DataFrame, model_path: str, with_decoded: bool = False) -> DataFrame:
    """Add `ids`: the BOS id, the token ids of `text` and the EOS id, as little-endian uint32 values.

    `with_decoded` also adds `decoded`, as `decode` would, in the same pass. The model must be a BPE model with byte
    fallback and no user-defined symbols; other models are rejected.

    Null or empty text encodes to just BOS and EOS, and long text is not truncated. Rows are encoded independently, so
    duplicates are preserved and empty input stays empty. Existing columns with the added names are replaced.
    """
    codec = WorkerLocal(docs.sparkSession, model_path, PieceCodec)

    def encode_batch(texts: pa.Array) -> pa.Array:
        fields = {"ids": codec.get().encode(texts)}
        if with_decoded:
            fields["decoded"] = codec.get().decode(fields["ids"])
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    return_type = (
        "struct<ids binary, decoded string>" if with_decoded else "struct<ids binary>"
    )
    return with_struct_fields(
        docs, sliced_udf(encode_batch, return_type, ENCODE_BYTES)(sanitize_text("text"))
    )


def decode(df: DataFrame, model_path: str) -> DataFrame:
    """Add or replace `decoded` with the text decoded from `ids`. Null ids decode to an empty string."""
    processor = WorkerLocal(
        df.sparkSession,
        model_path,
        lambda proto: SentencePieceProcessor(model_proto=proto),
    )
    decode_udf = sliced_udf(lambda ids: _decode_batch(processor.get(), ids), "string")
    return df.withColumn("decoded", decode_udf(coalesce("ids", lit(b""))))


class BacktrackingSplitter:
    """Splits text into the pieces that BPE would produce with `scores`. Out-of-vocabulary characters stay separate."""

    def __init__(self, scores: dict[str, float]):
        self._scores = scores
        reachable = {
            piece
            for piece in scores
            if len(piece) > 1 and self.merged(piece) == [piece]
        }
        self.unreachable = [
            piece for piece in scores if len(piece) > 1 and piece not in reachable
        ]
        self._shorter = {
            piece: next(
                (
                    piece[:n]
                    for n in range(len(piece) - 1, 1, -1)
                    if piece[:n] in reachable
                ),
                piece[0],
            )
            for piece in reachable
        }
        self._matcher = ahocorasick.Automaton()
        for piece in reachable:
            self._matcher.add_word(piece, (len(piece) - 1, piece))
        self._matcher.make_automaton()
        self._compatible = lru_cache(_PAIR_CACHE_SIZE)(
            lambda left, right: self.merged(left + right) == [left, right]
        )

    def merged(self, text: str) -> list[str]:
        """Merge the highest-scoring adjacent pair, leftmost on ties, until no merge applies. For short texts only."""
        parts, get_score = list(text), self._scores.get
        pair_scores = [
            get_score(left + right, _NO_MERGE_SCORE) for left, right in pairwise(parts)
        ]
        while pair_scores and (best_score := max(pair_scores)) > _NO_MERGE_SCORE:
            idx = pair_scores.index(best_score)
            parts[idx] += parts.pop(idx + 1)
            del pair_scores[idx]
            if idx:
                pair_scores[idx - 1] = get_score(
                    parts[idx - 1] + parts[idx], _NO_MERGE_SCORE
                )
            if idx < len(pair_scores):
                pair_scores[idx] = get_score(
                    parts[idx] + parts[idx + 1], _NO_MERGE_SCORE
                )
        return parts

    def split(self, text: str) -> list[str]:
        """Return the same pieces as `merged`, in linear time."""
        longest_matches = list(text)
        for match_end, (end_offset, piece) in self._matcher.iter(text):
            longest_matches[match_end - end_offset] = piece
        longest_matches.append(None)

        is_compatible = self._compatible
        get_shorter_prefix = self._shorter.get
        failed_bits = bytearray(len(text) // 8 + 1)
        pieces = []
        position = 0
        candidate = longest_matches[0]
        while candidate:
            end = position + len(candidate)
            if not failed_bits[end >> 3] >> (end & 7) & 1 and (
                not pieces or is_compatible(pieces[-1], candidate)
            ):
                pieces.append(candidate)
                position, candidate = end, longest_matches[end]
                continue
            while not (candidate := get_shorter_prefix(candidate)):
                failed_bits[position >> 3] |= 1 << (position & 7)
                candidate = pieces.pop()
                position -= len(candidate)
        return pieces


class PieceCodec:
    """Encodes and decodes batches of text using the vocabulary and normalizer of a SentencePiece model."""

    def __init__(self, model_file: bytes):
        model = self._model = SentencePieceProcessor(model_proto=model_file)
        special_token_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        self._ids = {
            model.id_to_piece(piece_id).replace(_SPACE_MARKER, " "): piece_id
            for piece_id in range(len(model))
            if not any(is_special(piece_id) for is_special in special_token_checks)
        }
        self._byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        self._splitter = BacktrackingSplitter(
            {piece: model.get_score(piece_id) for piece, piece_id in self._ids.items()}
        )

        # A chunk may end between two characters if the bytes on either side are never adjacent in any piece.
        self._may_cut = np.ones((256, 256), bool)
        self._may_cut[:, 0x80:0xC0] = False
        for left, right in {
            pair for piece in self._ids for pair in pairwise(piece.encode())
        }:
            self._may_cut[left, right] = False
        self._encoder = ChunkEncoder(
            lambda data: self._may_cut[data[:-1], data[1:]],
            lambda chunks: [*map(self._ids_of, chunks)],
            len(model),
        )

        sample_text = "".join([*list(self._ids)[::97], *self._splitter.unreachable])
        if not all(map(model.is_byte, self._byte_ids)) or self._ids_of(
            self._normalized(sample_text)
        ) != model.encode(sample_text):
            raise ValueError(
                "the model must be of the merge type, with byte fallback and without user-defined symbols"
            )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode non-null texts as binary token ids, adding BOS and EOS to each."""
        ids, offsets = self._encoder.encode(
            pa.array(map(self._normalized, texts.to_pylist()), pa.string())
        )
        ids = np.insert(ids, offsets[:-1], self._model.bos_id())
        offsets = offsets + np.arange(len(offsets))
        ids, offsets = append_end_id(ids, offsets, self._model.eos_id())
        return to_binary_array(ids.astype(ID_TYPE), offsets)

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode the output of `encode` back to text."""
        return _decode_batch(self._model, ids)

    def _normalized(self, text: str) -> str:
        return self._model.normalize(text).replace(_SPACE_MARKER, " ")

    def _ids_of(self, chunk: str) -> list[int]:
        ids = []
        for piece in self._splitter.split(chunk):
            if (piece_id := self._ids.get(piece)) is not None:
                ids.append(piece_id)
            else:
                ids.extend(
                    self._byte_ids[byte]
                    for byte in piece.replace(" ", _SPACE_MARKER).encode()
                )
        return ids


def _decode_batch(model: SentencePieceProcessor, ids: pa.Array) -> pa.Array:
    data, offsets = flatten_bytes(ids)
    rows = (
        data[start:stop].view(ID_TYPE).tolist()
        for start, stop in pairwise(offsets.tolist())
    )
    return pa.array([model.decode(row) if row else "" for row in rows], pa.string())
