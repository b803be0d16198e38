"""Round-trip tests for Elias-Fano sequences and token files."""

import math
import zlib
from collections import Counter
from io import BytesIO
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from blocklag.llm import queries
from blocklag.llm.elias_fano import EliasFano
from blocklag.llm.token_files import read_token_files, write_token_files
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


@pytest.fixture(scope="module")
def vocabulary():
    return vocabulary_path(queries.WORD_VOCABULARY)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2**64 - 1)) | st.lists(st.integers(0, 50), max_size=700))
def test_elias_fano_round_trips_sorted_values(numbers):
    values = np.array(sorted(numbers), np.uint64)
    sequence = EliasFano.read(BytesIO(EliasFano.of(values).to_bytes()))
    assert (
        sequence.select(np.arange(len(values))[::-1]).tolist() == values[::-1].tolist()
    )


def test_elias_fano_size_is_within_one_bit_per_value_of_optimal_with_large_gap():
    lengths = np.random.default_rng(0).integers(1, 2000, 50_000)
    lengths[20_000] = 10**7
    offsets = np.cumsum(lengths)
    sequence = EliasFano.of(offsets)
    assert (
        8 * len(sequence.to_bytes()) / len(offsets)
        < math.log2(math.e * lengths.mean()) + 1
    )
    assert np.array_equal(sequence.select(np.arange(len(offsets))), offsets)


def test_elias_fano_rejects_unsorted_values_and_out_of_range_index():
    with pytest.raises(ValueError, match="decrease"):
        EliasFano.of(np.array([2, 1]))
    with pytest.raises(IndexError):
        EliasFano.of(np.array([1, 2]))[2]


def test_edge_case_documents_round_trip_in_order_across_shards(
    spark, vocabulary, tmp_path
):
    rows = make_edge_case_documents() + [
        (100 + 3 * i, generate_text(i, 30)) for i in range(60)
    ]
    output_dir = str(tmp_path / "a folder+with%20signs")
    write_token_files(
        with_conflicting_columns(table(spark, rows), "ids start shard"),
        output_dir,
        vocabulary,
        2,
        shard_tokens=500,
    )
    stored_docs = collect_dicts(read_token_files(spark, output_dir).orderBy("start"))

    reference_tokenizer = Tokenizer.from_file(vocabulary)
    expected = Counter(
        (doc_id, (*reference_tokenizer.encode(text or "").ids, 2))
        for doc_id, text in rows
    )
    assert (
        Counter((doc["doc_id"], tuple(ids_of(doc["ids"]))) for doc in stored_docs)
        == expected
    )
    assert [doc["doc_id"] for doc in stored_docs] == [
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert [doc["start"] for doc in stored_docs] == [
        0,
        *accumulate(doc["n_tokens"] for doc in stored_docs[:-1]),
    ]
    assert len(list(tmp_path.glob("*/*.ids"))) > 5

    docs_in_range = collect_dicts(
        read_token_files(spark, output_dir, between=(21, 152)).orderBy("start")
    )
    assert docs_in_range == [
        doc for doc in stored_docs[1:] if 21 <= doc["doc_id"] <= 152
    ]


def test_empty_input_writes_empty_output_that_cannot_be_overwritten(
    spark, vocabulary, location
):
    write_token_files(table(spark, []), location, vocabulary, 2)
    assert read_token_files(spark, location).count() == 0
    with pytest.raises(FileExistsError):
        write_token_files(table(spark, []), location, vocabulary, 2)


def test_query_matches_per_document_encoding(spark, sample_dir, vocabulary):
    docs = sorted(
        read_table_records(sample_dir, "documents"), key=lambda doc: doc["doc_id"]
    )
    expected, start = [], 0
    for doc, encoding in zip(
        docs,
        Tokenizer.from_file(vocabulary).encode_batch([doc["text"] for doc in docs]),
    ):
        ids = np.array([*encoding.ids, 2], "<u4")
        expected.append((doc["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert collect_sorted_tuples(queries.store_token_ids(spark, sample_dir)) == expected
