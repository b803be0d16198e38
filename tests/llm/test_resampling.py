"""Tests that importance weights separate target from low-quality text and that top-k sampling is exact and unbiased."""

import math
import re

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, desc

from blocklag.llm import queries, resampling
from tests.llm.support import (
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

WEIGHTS_SCHEMA = "doc_id long, log_weight double"
LABELS_SCHEMA = "doc_id long, quality int"


def test_log_weight_is_log_likelihood_ratio(spark):
    target_df = table(spark, [(1, "a b")])
    raw_df = table(spark, [(1, "a b"), (2, "a c"), (3, None)])
    log_ratios = resampling.fit_log_ratios(target_df, raw_df, prior_count=1)
    weights = collect_sorted_tuples(
        raw_df.select("doc_id", resampling.log_weight(spark, log_ratios))
    )
    # "a" and the bigram ending in it are equally frequent in both corpora; every other feature has an expected count of 0.5.
    assert weights == [
        (1, pytest.approx(2 * math.log(2 / 1.5))),
        (2, pytest.approx(2 * math.log(1 / 1.5))),
        (3, None),
    ]
    per_token_weight = target_df.select(
        resampling.log_weight(spark, log_ratios, passage_tokens=1)
    ).first()[0]
    assert per_token_weight == pytest.approx(math.log(2 / 1.5))


def test_single_scan_weights_match_separate_scans(spark, either_join):
    raw_df = with_conflicting_columns(
        table(spark, [(seed, generate_text(seed, 60)) for seed in range(40)]),
        "in_target in_raw",
    )
    labels_df = table(
        spark,
        [(doc_id, int(doc_id < 15)) for doc_id in range(20)] + [(3, 1)] * 5,
        LABELS_SCHEMA,
    )
    separate_scan_weight = resampling.log_weight(
        spark, resampling.fit_log_ratios(raw_df.filter("doc_id < 15"), raw_df)
    )
    single_scan_df = resampling.importance_resample(raw_df, labels_df).select(
        "doc_id", "log_weight"
    )
    assert collect_sorted_tuples(single_scan_df) == collect_sorted_tuples(
        raw_df.select("doc_id", separate_scan_weight)
    )


def test_target_sample_is_bounded_and_ignores_order_and_duplicates(spark):
    labels = [(doc_id, doc_id % 2) for doc_id in range(1000)]
    sampled_ids = collect_sorted_tuples(
        resampling._sample_positive_ids(table(spark, labels, LABELS_SCHEMA), 50)
    )
    assert len(set(sampled_ids)) == 50 and all(doc_id % 2 for (doc_id,) in sampled_ids)
    assert (
        collect_sorted_tuples(
            resampling._sample_positive_ids(
                table(spark, labels[::-1] + [(1, 1), (None, 1)] * 500, LABELS_SCHEMA),
                50,
            )
        )
        == sampled_ids
    )


def test_rejects_low_quality_text_and_keeps_unseen_prose_with_edge_case_rows(spark):
    high_quality_rows = [(1000 + seed, generate_text(seed, 200)) for seed in range(300)]
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", "### "),
        lambda text: re.sub(r"(\w+ )", r"\1" * 8, text),
    ]
    low_quality_rows = [
        (2000 + seed, corruptions[seed % 3](generate_text(500 + seed, 200)))
        for seed in range(90)
    ]
    raw_df = with_conflicting_columns(
        table(spark, high_quality_rows + low_quality_rows + make_edge_case_documents()),
        "log_weight sampling_key kept bucket count",
    )
    labels = [
        (doc_id, int(doc_id < 2000))
        for doc_id, _ in high_quality_rows[:150] + low_quality_rows[:30]
    ] + [(None, 1), (1200, None)]
    rows = collect_sorted_tuples(
        resampling.importance_resample(
            raw_df, table(spark, labels, LABELS_SCHEMA)
        ).select("doc_id", "kept")
    )
    kept_by_id = dict(rows)
    assert len(rows) == raw_df.count()
    assert all(kept_by_id[doc_id] for doc_id, _ in high_quality_rows) and not any(
        kept_by_id[doc_id] for doc_id, _ in low_quality_rows
    )
    assert [kept_by_id[doc_id] for doc_id in (0, 1, 2, 3, 20, None)] == [False] * 4 + [
        True
    ] * 2


@pytest.mark.parametrize("k", [0, 1, 777, 5000])
def test_top_k_keeps_exactly_k_highest_keys(spark, k):
    weights = [
        (doc_id, -1e12 if doc_id == 5 else doc_id % 3 / 1000) for doc_id in range(2000)
    ]
    sampled_df = resampling.gumbel_top_k(
        table(spark, [*weights, (-1, None)], WEIGHTS_SCHEMA), k
    )
    kept_flags = [
        row["kept"] for row in collect_dicts(sampled_df.orderBy(desc("sampling_key")))
    ]
    assert kept_flags == [rank < min(k, 2000) for rank in range(2001)]


def test_top_k_keeps_all_duplicate_rows_tied_at_cutoff(spark):
    sampled_df = resampling.gumbel_top_k(
        table(spark, [(1, 99.0), (2, 50.0), (2, 50.0), (3, 0.0)], WEIGHTS_SCHEMA), 2
    )
    assert collect_sorted_tuples(sampled_df.filter("kept").select("doc_id")) == [
        (1,),
        (2,),
        (2,),
    ]


def test_rows_are_sampled_in_proportion_to_weight(spark):
    weighted_df = spark.range(100_000).selectExpr(
        "id AS doc_id", "ln(if(id % 2 = 1, 3, 1)) AS log_weight"
    )
    high_weight_fraction = (
        resampling.gumbel_top_k(weighted_df, 2000)
        .filter("kept")
        .agg(avg(col("doc_id") % 2))
        .first()[0]
    )
    assert high_weight_fraction == pytest.approx(0.75, abs=0.03)


def test_keeps_non_blank_texts_without_labels_and_handles_empty_input(spark):
    for rows, expected in (
        ([], []),
        ([(1, "some text"), (2, " ")], [(1, True), (2, False)]),
    ):
        sampled_df = resampling.importance_resample(
            table(spark, rows), table(spark, [], LABELS_SCHEMA)
        )
        assert collect_sorted_tuples(sampled_df.select("doc_id", "kept")) == expected


def test_resampling_agrees_with_held_out_labels(spark, sample_dir):
    docs_df, labels_df = (
        queries.read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    sampled_df = resampling.importance_resample(
        docs_df, labels_df.filter("doc_id % 2 = 0")
    )
    held_out = collect_sorted_tuples(
        sampled_df.join(labels_df.filter("doc_id % 2 = 1"), "doc_id").select(
            "quality", "kept"
        )
    )
    assert np.mean([kept for quality, kept in held_out if quality]) > 0.95
    assert np.mean([kept for quality, kept in held_out if not quality]) < 0.1


def test_query_returns_one_kept_flag_per_document(spark, sample_dir):
    rows = collect_sorted_tuples(
        queries.resample_by_quality(spark, sample_dir).select("doc_id", "kept")
    )
    assert [doc_id for doc_id, _ in rows] == sorted(
        doc["doc_id"] for doc in read_table_records(sample_dir, "documents")
    )
    assert {kept for _, kept in rows} == {True, False}
