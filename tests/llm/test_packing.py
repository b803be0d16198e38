"""Tests that packed segments cover their documents and sequences without gaps or overlaps."""

import zlib
from collections import Counter

import pytest
from tokenizers import Tokenizer

from blocklag.llm import packing, queries
from blocklag.llm.tokens import vocabulary_path
from tests.llm.support import (
    ids_of,
    make_edge_case_documents,
    table,
    with_conflicting_columns,
)
from tests.support.compare import collect_dicts, read_table_records


@pytest.fixture(scope="module")
def vocabulary():
    return vocabulary_path(queries.BYTE_VOCABULARY)


def sort_and_validate_pieces(segments: list[dict], sequence_length: int) -> list[dict]:
    """Sort segments by position and assert that they have no gaps or overlaps and cross no sequence boundary."""
    sorted_segments = sorted(
        segments, key=lambda segment: (segment["sequence_id"], segment["offset"])
    )
    position = 0
    for segment in sorted_segments:
        assert (segment["sequence_id"], segment["offset"]) == divmod(
            position, sequence_length
        )
        assert 0 < segment["length"] <= sequence_length - segment["offset"]
        position += segment["length"]
    return sorted_segments


def test_edge_case_documents_can_be_reconstructed_from_segments(
    spark, vocabulary, either_join
):
    rows = make_edge_case_documents()
    docs_df = with_conflicting_columns(
        table(spark, rows), "ids start block position length"
    )
    reconstructed = []
    for segment in sort_and_validate_pieces(
        collect_dicts(packing.pack_into_segments(docs_df, vocabulary, 100, end_id=7)),
        100,
    ):
        if segment["start"] == 0:
            reconstructed.append((segment["doc_id"], segment["doc_tokens"], []))
        doc_id, _, ids = reconstructed[-1]
        assert (segment["doc_id"], segment["start"], segment["length"] * 4) == (
            doc_id,
            len(ids),
            len(segment["ids"]),
        )
        ids += ids_of(segment["ids"])

    reference_tokenizer = Tokenizer.from_file(vocabulary)
    expected = [
        (doc_id, (*reference_tokenizer.encode(text or "").ids, 7))
        for doc_id, text in rows
    ]
    assert Counter((doc_id, tuple(ids)) for doc_id, _, ids in reconstructed) == Counter(
        expected
    )
    assert all(doc_tokens == len(ids) for _, doc_tokens, ids in reconstructed)


@pytest.mark.parametrize(
    ("empty_documents", "last_length"), [(11, 8), (12, 4), (16, 8)]
)
def test_last_sequence_is_padded_unless_length_is_power_of_two(
    spark, vocabulary, empty_documents, last_length
):
    docs_df = table(
        spark, [(doc_id, "") for doc_id in range(empty_documents)]
    ).coalesce(1)
    segments_df = packing.pack_into_segments(docs_df, vocabulary, 8, end_id=70_000)
    first, last = collect_dicts(
        packing.assemble_sequences(segments_df, 8, pad_id=1).orderBy("sequence_id")
    )
    n_remaining_tokens = empty_documents - 8
    assert ids_of(first["ids"]) == [70_000] * 8
    assert ids_of(last["ids"]) == [70_000] * n_remaining_tokens + [1] * (
        last_length - n_remaining_tokens
    )
    assert [boundary["offset"] for boundary in last["boundaries"]] == list(
        range(last["n_tokens"])
    )


def test_empty_input_produces_no_sequences(spark, vocabulary):
    assert (
        packing.assemble_sequences(
            packing.pack_into_segments(table(spark, []), vocabulary)
        ).count()
        == 0
    )


def test_query_covers_every_document_with_correct_checksums(
    spark, sample_dir, vocabulary
):
    docs = read_table_records(sample_dir, "documents")
    encodings = Tokenizer.from_file(vocabulary).encode_batch(
        [doc["text"] for doc in docs]
    )
    ids_by_doc = {
        doc["doc_id"]: [*encoding.ids, 0] for doc, encoding in zip(docs, encodings)
    }
    segments = sort_and_validate_pieces(
        collect_dicts(queries.pack_documents(spark, sample_dir)), 1024
    )
    assert sum(segment["length"] for segment in segments) == sum(
        map(len, ids_by_doc.values())
    )
    for segment in segments:
        expected_ids = ids_by_doc[segment["doc_id"]][segment["start"] :][
            : segment["length"]
        ]
        assert segment["ids_crc32"] == zlib.crc32(
            b"".join(token.to_bytes(4, "little") for token in expected_ids)
        )
