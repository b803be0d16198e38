"""Tests for line filtering rules on handwritten cases and for document quality signals against reference SQL."""

import random

import duckdb
import pyarrow as pa
from pyspark.sql.functions import col

from blocklag.llm import queries
from blocklag.llm.line_rules import BASE_SIGNALS_SQL, clean_lines, line_rejection_reason
from tests.llm.support import make_edge_case_documents, table, with_conflicting_columns
from tests.support.compare import (
    assert_same_rows,
    collect_dicts,
    run_duckdb_query,
    collect_sorted_tuples,
)

SENTENCE = "The quick brown fox jumps over one very lazy old dog."
BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def test_rejection_reason_is_first_failed_rule(spark):
    expected_reasons = {
        SENTENCE: None,
        "": None,
        " \r": None,
        'They asked, "Is it so?"\r': None,
        "It rained. See page four too": None,
        "It rained. See page four and five": "punctuation",
        "A heading without an end": "punctuation",
        "Buy$$$ now*** or never.": "punctuation",
        "WOW!! SO!! GOOD!!": "punctuation",
        "Fish & chips cost $5 at the harbour this year.": None,
        "Home | About us | Contact.": "navigation",
        "Shop » Garden » Tools": "navigation",
        "Read more...": "navigation",
        "If it holds that a > b and it also holds that b > c then we know the order.": None,
        "© 2020 Somebody. All Rights Reserved.": "boilerplate",
        f"{SENTENCE * 4} Its privacy policy was much discussed.": None,
        "今日は晴れです。": None,
    }
    lines_df = table(spark, [(line,) for line in expected_reasons], "line string")
    assert (
        dict(
            collect_sorted_tuples(
                lines_df.select("line", line_rejection_reason(col("line")))
            )
        )
        == expected_reasons
    )


def test_document_is_rejected_when_more_than_half_is_removed(spark):
    n_chars = len(SENTENCE.replace(" ", ""))
    rows = [
        (1, f"{'x' * n_chars}\n\n{SENTENCE}"),
        (2, f"{SENTENCE}\n{'x' * n_chars}\ny"),
        (3, "Too short."),
        (4, None),
    ]
    cleaned_df = clean_lines(table(spark, rows)).select(
        "doc_id", "clean_text", "n_removed_lines", "lost_chars", "kept"
    )
    assert collect_sorted_tuples(cleaned_df) == [
        (1, f"\n{SENTENCE}", 1, n_chars, True),
        (2, SENTENCE, 2, n_chars + 1, False),
        (3, "Too short.", 0, 0, False),
        (4, "", 0, 0, False),
    ]


def test_repeated_ngrams_count_each_word_once_and_fail_above_20_percent(spark):
    def make_text_with_repeated_ngram(n_filler_words: int) -> str:
        return " ".join(
            ["a b c d e", *(f"w{i}" for i in range(n_filler_words)), "a\tb\nc d  e"]
        )

    rows = [
        (1, make_text_with_repeated_ngram(40)),
        (2, make_text_with_repeated_ngram(39)),
        (3, "x x x x x"),
        (4, "x x x x x x y"),
    ]
    result_df = clean_lines(table(spark, rows)).select(
        "doc_id", "n_words", "n_repeat_words", "base_failed"
    )
    assert collect_sorted_tuples(result_df) == [
        (1, 50, 10, False),
        (2, 49, 10, True),
        (3, 5, 0, True),
        (4, 7, 6, True),
    ]


def test_edge_case_signals_match_reference_sql(spark):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(["a ", "b ", "#\n", "\n", "é\r\n"], k=n_fragments))
        for n_fragments in range(80)
    ]
    texts = [text for _, text in make_edge_case_documents()] + random_texts
    cleaned_df = clean_lines(
        with_conflicting_columns(
            table(spark, list(enumerate(texts))), "n_words kept clean_text words line"
        )
    )
    with duckdb.connect() as connection:
        connection.register(
            "documents", pa.table({"doc_id": range(len(texts)), "text": texts})
        )
        assert_same_rows(
            cleaned_df.select(BASE_COLUMNS).toArrow(),
            connection.sql(BASE_SIGNALS_SQL).to_arrow_table(),
        )


def test_preserves_duplicate_rows_and_handles_empty_input(spark):
    assert (
        collect_sorted_tuples(
            clean_lines(table(spark, [(None, SENTENCE)] * 2)).select("doc_id", "kept")
        )
        == [(None, True)] * 2
    )
    assert collect_dicts(clean_lines(table(spark, []))) == []


def test_query_matches_reference_sql_without_python_udfs_or_shuffle(spark, sample_dir):
    result_df = queries.clean_document_lines(spark, sample_dir)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("Python", "Arrow", "Pandas", "Exchange"))
    actual = result_df.toArrow()
    assert_same_rows(
        actual.select(BASE_COLUMNS), run_duckdb_query(sample_dir, BASE_SIGNALS_SQL)
    )

    labelled = actual.join(
        queries.read_table(spark, sample_dir, "labels").toArrow(),
        "doc_id",
        join_type="inner",
    )
    assert sum(
        row["kept"] == row["quality"] for row in labelled.to_pylist()
    ) > 0.95 * len(labelled)
