"""Tests for SimHash fingerprints, near-duplicate edges and groups against brute-force implementations."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from blocklag.llm import queries, simhash
from blocklag.llm.components import connected_components
from tests.llm.support import (
    make_edge_case_documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support.compare import sort_rows, read_table_records, collect_sorted_tuples


def compute_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def find_near_duplicate_pairs(
    fingerprints: list[int], max_distance: int
) -> list[tuple[int, int]]:
    return [
        pair
        for pair in combinations(fingerprints, 2)
        if ((pair[0] ^ pair[1]) % 2**64).bit_count() <= max_distance
    ]


def find_component_roots(edges: list[tuple[int, int]]) -> dict[int, int]:
    components: dict[int, set[int]] = {}
    for src, dst in edges:
        if components.setdefault(src, {src}) is not components.setdefault(dst, {dst}):
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_groups(rows: list[tuple]) -> list[tuple]:
    doc_fingerprints = [(doc_id, compute_fingerprint(text)) for doc_id, text in rows]
    roots = find_component_roots(
        find_near_duplicate_pairs(
            list({fingerprint for _, fingerprint in doc_fingerprints}), 4
        )
    )
    min_id_by_root = {}
    for doc_id, fingerprint in sorted(
        pair for pair in doc_fingerprints if pair[0] is not None
    ):
        min_id_by_root.setdefault(roots.get(fingerprint, fingerprint), doc_id)
    return sort_rows(
        (
            doc_id,
            f"{fingerprint:016x}",
            min_id_by_root.get(roots.get(fingerprint, fingerprint)),
        )
        for doc_id, fingerprint in doc_fingerprints
    )


def make_documents_with_duplicates() -> list[tuple]:
    article = generate_text(7, 2000)
    near_duplicates = [
        (100 + i, f"{article} {generate_text(i, 3 * i + 1)}") for i in range(12)
    ]
    return [
        *make_edge_case_documents(),
        *near_duplicates,
        (50, article.upper()),
        (51, "ONE"),
        (None, "one"),
    ]


@pytest.mark.parametrize(
    ("must_share", "key_bytes"), [(4, 2), (4, 3), (4, 4), (1, 1), (8, 2)]
)
def test_masks_cover_every_combination_of_shared_bytes(must_share, key_bytes):
    masks = simhash.build_covering_masks(must_share, key_bytes)
    for positions in combinations(range(8), must_share):
        shared_mask = sum(0xFF << 8 * position for position in positions)
        assert any(
            mask & shared_mask == mask and mask.bit_count() == 8 * key_bytes
            for mask in masks
        )


@pytest.mark.parametrize(
    ("max_distance", "block_rows"), [(4, 1024), (4, 16), (2, 16), (7, 64)]
)
def test_edges_produce_same_components_as_brute_force_pairs(
    spark, max_distance, block_rows
):
    rng, fingerprints = random.Random(0), set()
    for positions in combinations(range(8), 4):
        base = rng.getrandbits(64)
        four_bit_variant = base ^ sum(1 << 8 * position for position in positions)
        fingerprints |= {base, four_bit_variant, base ^ 0b11111000 << 8 * positions[0]}
    cluster_base = rng.getrandbits(64)
    fingerprints |= {
        cluster_base ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(3, 5)))
        for _ in range(400)
    }
    signed_fingerprints = [fingerprint - 2**63 for fingerprint in fingerprints]

    fingerprints_df = table(
        spark,
        [(fingerprint,) for fingerprint in signed_fingerprints],
        "fingerprint long",
    )
    edges = collect_sorted_tuples(
        simhash.find_near_duplicate_edges(fingerprints_df, max_distance, block_rows)
    )
    expected_pairs = find_near_duplicate_pairs(signed_fingerprints, max_distance)
    assert find_component_roots(edges) == find_component_roots(expected_pairs)


def test_edge_count_is_linear_in_clique_size(spark):
    clique = [(sum(1 << bit for bit in bits),) for bits in combinations(range(40), 2)]
    assert (
        len(clique) - 1
        <= simhash.find_near_duplicate_edges(
            table(spark, clique, "fingerprint long")
        ).count()
        <= 7 * len(clique)
    )


def test_connected_components_on_shuffled_path_and_star_graphs(spark, either_join):
    path = random.Random(1).sample(range(1000, 1060), 60)
    edges = [(max(pair), min(pair)) for pair in zip(path, path[1:])] + [
        (999, leaf) for leaf in range(300)
    ]
    expected = sorted(
        pair for pair in find_component_roots(edges).items() if pair[0] != pair[1]
    )
    assert (
        collect_sorted_tuples(
            connected_components(table(spark, edges, "node long, peer long"))
        )
        == expected
    )


def test_groups_match_brute_force_on_edge_cases_and_duplicates(spark, either_join):
    rows = make_documents_with_duplicates()
    docs_df = with_conflicting_columns(
        table(spark, rows), "fingerprint row component_id"
    )
    assert collect_sorted_tuples(
        simhash.find_near_duplicate_groups(docs_df)
    ) == brute_force_groups(rows)


@pytest.mark.parametrize("repeats", [0, 200])
def test_deduplication_keeps_one_row_per_group_and_preserves_columns(
    spark, repeats, either_join
):
    rows = (
        list(dict.fromkeys(make_documents_with_duplicates()))
        + [(60, generate_text(60, 20))] * repeats
    )
    docs_df = with_conflicting_columns(
        table(spark, rows), "fingerprint row stays copies"
    )
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns

    fingerprints = [compute_fingerprint(text) for _, text in rows]
    roots = find_component_roots(find_near_duplicate_pairs(list(set(fingerprints)), 4))
    expected = {
        roots.get(int(fingerprint_hex, 16), int(fingerprint_hex, 16)): min_id
        for _, fingerprint_hex, min_id in brute_force_groups(rows)
    }
    actual = [
        (compute_fingerprint(text), doc_id)
        for doc_id, text in collect_sorted_tuples(
            deduplicated_df.select("doc_id", "text")
        )
    ]
    assert sort_rows(
        (roots.get(fingerprint, fingerprint), doc_id) for fingerprint, doc_id in actual
    ) == sort_rows(expected.items())


def test_empty_input_produces_no_groups(spark):
    assert (
        collect_sorted_tuples(simhash.find_near_duplicate_groups(table(spark, [])))
        == []
    )


def test_query_matches_brute_force(spark, sample_dir):
    rows = [
        (doc["doc_id"], doc["text"])
        for doc in read_table_records(sample_dir, "documents")
    ]
    assert collect_sorted_tuples(
        queries.group_near_duplicates(spark, sample_dir)
    ) == brute_force_groups(rows)
