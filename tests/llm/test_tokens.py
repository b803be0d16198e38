"""Tests that encoding with the chunk cache produces the same token IDs as the tokenizers library."""

import json
from functools import cache
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from blocklag.llm.queries import BYTE_VOCABULARY, WORD_VOCABULARY
from blocklag.llm.tokens import (
    ChunkEncoder,
    _splits_at_words,
    tokenizer_encoder,
    vocabulary_path,
)
from tests.llm.support import EDGE_CASE_TEXTS, generate_text

FRAGMENTS = [*"ab Z9.,!'s\n\t\r#é́ \u0085   　\x1c“Σ", "'ll", "  ", "<|endoftext|>"]
VOCABULARIES = [BYTE_VOCABULARY, WORD_VOCABULARY]


@cache
def encoders(name: str) -> tuple[ChunkEncoder, Tokenizer]:
    return tokenizer_encoder(
        Path(vocabulary_path(name)).read_bytes()
    ), Tokenizer.from_file(vocabulary_path(name))


def encode_texts(encoder: ChunkEncoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:stop].tolist() for start, stop in pairwise(offsets)]


@pytest.mark.parametrize("name", VOCABULARIES)
def test_encoding_matches_reference_tokenizer_on_edge_case_and_long_texts(name):
    encoder, reference_tokenizer = encoders(name)
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [generate_text(0, 20_000, "cc")]
    assert encode_texts(encoder, texts) == [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert _splits_at_words(json.loads(Path(vocabulary_path(name)).read_text()))


@pytest.mark.parametrize("name", VOCABULARIES)
@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join) | st.text(),
        min_size=1,
        max_size=8,
    )
)
def test_chunking_preserves_token_ids(name, texts):
    encoder, reference_tokenizer = encoders(name)
    assert encode_texts(encoder, texts) == [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_skips_chunking_for_incompatible_tokenizer():
    config = json.loads(Path(vocabulary_path(BYTE_VOCABULARY)).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    config_json = json.dumps(config)
    text = "One, two.\nThree!"
    assert encode_texts(tokenizer_encoder(config_json.encode()), [text]) == [
        Tokenizer.from_str(config_json).encode(text).ids
    ]


def test_cache_eviction_keeps_recent_chunks_and_preserves_token_ids():
    cache_misses = []

    def encode_as_bytes(chunks):
        cache_misses.extend(chunks)
        return [list(chunk.encode()) for chunk in chunks]

    encoder = ChunkEncoder(
        lambda data: data[1:] == 0x20, encode_as_bytes, 256, cache_bytes=2000
    )
    for i in [*range(300), 0]:
        text = f"always rare{i}"
        assert encode_texts(encoder, [text]) == [list(text.encode())]
    assert (cache_misses.count("always"), cache_misses.count(" rare0")) == (1, 2)
