"""Tests that backtracking tokenization produces the same pieces as BPE merging."""

import hashlib
from collections import Counter
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from blocklag.llm import queries, sentence_pieces
from blocklag.llm.sentence_pieces import BacktrackingSplitter, PieceCodec
from blocklag.llm.tokens import vocabulary_path
from tests.llm.support import (
    ids_of,
    make_edge_case_documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support.compare import (
    collect_dicts,
    read_table_records,
    collect_sorted_tuples,
)


@cache
def codecs() -> tuple[PieceCodec, SentencePieceProcessor]:
    path = vocabulary_path(queries.SENTENCEPIECE_MODEL)
    return PieceCodec(Path(path).read_bytes()), SentencePieceProcessor(model_file=path)


def assert_encoding_matches_sentencepiece(texts: list[str]) -> None:
    codec, reference_tokenizer = codecs()
    actual = map(ids_of, codec.encode(pa.array(texts, pa.string())).to_pylist())
    assert list(actual) == [
        reference_tokenizer.encode(text, add_bos=True, add_eos=True) for text in texts
    ]


def test_backtracks_from_longest_match_when_adjacent_merge_has_priority():
    assert BacktrackingSplitter({"cd": -1, "ab": -2, "abc": -3}).split("abcdabc") == [
        "ab",
        "cd",
        "abc",
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.dictionaries(
        st.text("ab", min_size=2, max_size=5), st.integers(-4, 0), max_size=25
    ),
    st.text("abc", max_size=40),
)
def test_backtracking_matches_merging_with_tied_and_unreachable_pieces(scores, text):
    splitter = BacktrackingSplitter({"ab": -2, **scores})
    assert splitter.split(text) == splitter.merged(text)


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.text() | st.text(" ▁\r\n\tthe=-.);*é“漢🦜", max_size=60),
        min_size=1,
        max_size=5,
    )
)
def test_encoding_matches_sentencepiece_on_arbitrary_text(texts):
    assert_encoding_matches_sentencepiece(texts)


def test_encoding_matches_sentencepiece_on_space_runs_and_long_unbroken_text():
    space_runs = [
        f"{prefix}{' ' * length}{suffix}"
        for length in range(70)
        for prefix, suffix in (("", ""), ("a", "the"))
    ]
    assert_encoding_matches_sentencepiece(
        [
            *space_runs,
            "a" * 30_001,
            " " * 5000,
            "".join(filter(str.isalpha, generate_text(0, 8000))),
        ]
    )


def test_rejects_non_bpe_model():
    # Appending this handcrafted protobuf field overrides the model type with "unigram".
    unigram_override = b"\x12\x02\x18\x01"
    with pytest.raises(ValueError, match="merge type"):
        PieceCodec(
            Path(vocabulary_path(queries.SENTENCEPIECE_MODEL)).read_bytes()
            + unigram_override
        )


def test_encode_and_decode_match_sentencepiece_on_edge_case_rows(spark):
    path = vocabulary_path(queries.SENTENCEPIECE_MODEL)
    reference_tokenizer = codecs()[1]
    rows = make_edge_case_documents()
    encoded_df = sentence_pieces.encode(
        with_conflicting_columns(table(spark, rows), "ids decoded").coalesce(1), path
    )
    actual = collect_dicts(sentence_pieces.decode(encoded_df, path))
    expected = [
        (doc_id, reference_tokenizer.encode(text or "", add_bos=True, add_eos=True))
        for doc_id, text in rows
    ]
    assert Counter(
        (row["doc_id"], *ids_of(row["ids"]), row["decoded"]) for row in actual
    ) == Counter(
        (doc_id, *ids, reference_tokenizer.decode(ids)) for doc_id, ids in expected
    )
    assert {row["dotted.name"] for row in actual} == {"mine"}
    assert collect_dicts(sentence_pieces.encode(table(spark, []), path)) == []
    assert collect_sorted_tuples(
        sentence_pieces.decode(table(spark, [(None,)], "ids binary"), path)
    ) == [(None, "")]


def test_query_matches_sentencepiece(spark, sample_dir):
    reference_tokenizer, expected = codecs()[1], []
    for doc in read_table_records(sample_dir, "documents"):
        ids = reference_tokenizer.encode(doc["text"], add_bos=True, add_eos=True)
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (np.array(ids, "<u4"), reference_tokenizer.decode(ids).encode())
        )
        expected.append((doc["doc_id"], len(ids), *digests))
    assert collect_sorted_tuples(
        queries.encode_and_decode_pieces(spark, sample_dir)
    ) == sorted(expected)
