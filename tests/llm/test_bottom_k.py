"""Tests bottom-k sketch estimates against exact shingle sets."""

import pytest
from pyspark.sql.functions import col, lit

from blocklag.llm import bottom_k
from tests.llm.support import make_edge_case_documents, table, with_conflicting_columns
from tests.support.compare import collect_dicts, collect_sorted_tuples


def make_numbered_words(start: int, stop: int) -> str:
    return " ".join(f"w{number}" for number in range(start, stop))


def compute_sketch_estimates(spark, pairs: list[tuple], k: int) -> list[tuple]:
    df = table(
        spark,
        [(index, *pair) for index, pair in enumerate(pairs)],
        "number int, one string, other string",
    )
    sketches = df.select(
        "number",
        *(bottom_k.build_sketch(name, k).alias(name) for name in ("one", "other")),
    )
    left, right = col("one"), col("other")
    similarities = bottom_k.estimate_jaccard(
        left, right, k
    ), bottom_k.estimate_containment(left, right, k)
    return [
        row[1:]
        for row in collect_sorted_tuples(
            sketches.select(
                "number", bottom_k.estimate_distinct_shingles(left, k), *similarities
            )
        )
    ]


def test_small_sets_are_exact(spark):
    cases = {
        (make_numbered_words(0, 14), make_numbered_words(5, 34)): (10, 5 / 30, 5 / 10),
        ("a b c d e " * 50, "a\tb  c\nd e"): (5, 1 / 5, 1 / 5),
        ("two words", " two words "): (1, 1, 1),
        ("ab c", "a bc"): (1, 0, 0),
        (None, " \n"): (0, 1, 1),
        ("", "word"): (0, 0, 1),
        ("word", None): (1, 0, 0),
    }
    assert compute_sketch_estimates(spark, list(cases), 64) == [
        pytest.approx(expected) for expected in cases.values()
    ]


def test_large_sets_are_estimated_within_the_expected_error(spark):
    starts = range(0, 200_000, 10_000)
    actual = compute_sketch_estimates(
        spark,
        [
            (
                make_numbered_words(start, start + 3004),
                make_numbered_words(start + 1000, start + 7004),
            )
            for start in starts
        ],
        256,
    )
    for estimates, exact in zip(zip(*actual), (3000, 2 / 7, 2 / 3)):
        assert all(estimate == pytest.approx(exact, rel=0.3) for estimate in estimates)
        assert sum(estimates) / len(estimates) == pytest.approx(exact, rel=0.05)


def test_merged_sketches_of_overlapping_chunks_match_full_text_sketch(spark):
    chunks = [
        ("long", make_numbered_words(start, start + 104))
        for start in range(0, 30_000, 100)
    ]
    chunks += [(None, make_numbered_words(0, 9)), ("blank", None)]
    sketches = table(spark, chunks, "rank string, text string").withColumn(
        "sketch", bottom_k.build_sketch("text")
    )
    full_texts = table(
        spark,
        [("long", make_numbered_words(0, 30_004)), *chunks[-2:]],
        "rank string, text string",
    )
    merged = bottom_k.merge_sketches_by_key(
        with_conflicting_columns(sketches, "row"), ["rank"]
    )
    assert collect_sorted_tuples(merged) == collect_sorted_tuples(
        full_texts.select("rank", bottom_k.build_sketch("text"))
    )
    assert "WindowGroupLimit" in merged._jdf.queryExecution().executedPlan().toString()
    assert (
        collect_dicts(bottom_k.merge_sketches_by_key(sketches.limit(0), ["rank"])) == []
    )

    first, second, expected = (
        bottom_k.build_sketch(lit(make_numbered_words(*span)))
        for span in ((0, 504), (500, 900), (0, 900))
    )
    assert (
        spark.range(1)
        .select(bottom_k.merge_sketches(first, second) == expected)
        .first()[0]
    )


def test_edge_case_fingerprints_round_trip_and_are_unique_per_word_sequence(spark):
    sketches = table(spark, make_edge_case_documents()).withColumn(
        "sketch", bottom_k.build_sketch("text")
    )
    fingerprint = bottom_k.to_fingerprint(col("sketch"))
    rows = collect_dicts(
        sketches.withColumns(
            {
                "fingerprint": fingerprint,
                "again": bottom_k.from_fingerprint(fingerprint),
            }
        )
    )
    assert all(
        row["again"]
        == row["sketch"]
        == sorted(set(row["sketch"]))[: bottom_k.SKETCH_SIZE]
        for row in rows
    )
    assert len({row["fingerprint"] for row in rows}) == len(
        {(*(row["text"] or "").encode().split(),) for row in rows}
    )
