"""Tests for language identification: accuracy on unseen text, score calibration and rejection."""

import random
import zlib
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from blocklag.llm import queries
from blocklag.llm.language import (
    _sample_passages,
    fit_language_model,
    identify_language,
)
from tests.llm.support import SYLLABLES, generate_text, table, with_conflicting_columns
from tests.support.compare import (
    collect_dicts,
    read_table_records,
    collect_sorted_tuples,
)

LABELLED_TEXTS = [
    (generate_text(seed, 80, lang), lang) for lang in SYLLABLES for seed in range(40)
]


@pytest.fixture(scope="module")
def model(spark):
    edge_case_rows = [
        (None, "aa"),
        ("", "aa"),
        ("12 34", "digits"),
        (generate_text(0, 50), None),
    ]
    return fit_language_model(
        table(spark, LABELLED_TEXTS + edge_case_rows, "text string, lang string"),
        steps_per_language=100,
    )


def predict_languages(docs_df, model) -> list[tuple]:
    return collect_sorted_tuples(
        identify_language(docs_df, model).select("doc_id", "lang_pred", "rejected")
    )


def test_edge_case_rows_are_classified_from_text_only(spark, model):
    duplicate_row = (4, generate_text(99, 30, "bb").upper())
    rows = [
        (0, None),
        (1, ""),
        (2, "12 + 3 → 🙂"),
        duplicate_row,
        duplicate_row,
        (None, generate_text(98, 30, "cc")),
    ]
    docs_df = with_conflicting_columns(
        table(spark, rows), "lang lang_pred score rejected"
    )
    undetermined = [(doc_id, "und", True) for doc_id in range(3)]
    assert predict_languages(docs_df, model) == [
        (None, "cc", False),
        *undetermined,
        (4, "bb", False),
        (4, "bb", False),
    ]
    assert predict_languages(table(spark, []), model) == []


def test_long_document_is_classified_from_full_text(spark, model):
    text = generate_text(1, 5000, "aa") + " " + generate_text(2, 100_000, "bb")
    assert predict_languages(table(spark, [(1, text)]), model) == [(1, "bb", False)]


def test_unknown_scripts_are_rejected_but_assigned_a_known_language(spark, model):
    rows = [
        (1, "Съешь же ещё этих мягких булок да выпей чаю"),
        (2, "今日は天気がいいので散歩に行きました"),
    ]
    assert all(
        lang in SYLLABLES and rejected
        for _, lang, rejected in predict_languages(table(spark, rows), model)
    )


def test_even_mixture_of_known_languages_is_accepted_despite_low_score(spark, model):
    mixed_language_rows = [
        (seed, " ".join(generate_text(seed, 160, lang) for lang in SYLLABLES))
        for seed in range(100, 110)
    ]
    unknown_script_row = (1, "Съешь же ещё этих мягких булок да выпей чаю " * 50)
    docs_df = table(spark, [(0, None), unknown_script_row, *mixed_language_rows])
    low_confidence_model = replace(model, sharpness=1.0, half_evidence=1.0)
    rows = collect_sorted_tuples(
        identify_language(docs_df, low_confidence_model, min_score=0.8).select(
            "doc_id", "score", "rejected"
        )
    )
    assert all(score < 0.8 for _, score, _ in rows)
    assert [doc_id for doc_id, _, rejected in rows if rejected] == [0, 1]


def test_passage_score_is_independent_of_other_texts_in_batch(model):
    texts = [
        generate_text(1, 21, "aa"),
        "",
        generate_text(2, 16, "bb"),
        "чаю",
        generate_text(3, 70, "cc"),
        "",
    ]
    individual_scores = [model.passage_scores(pa.array([text]))[0] for text in texts]
    assert model.passage_scores(pa.array(texts)) == pytest.approx(individual_scores)


def test_scores_are_calibrated(spark):
    def generate_dialect_text(seed: int, n_words: int, lang: str) -> str:
        weights = [3, 3, 2, 2] if lang == "north" else [2, 2, 3, 3]
        return " ".join(
            random.Random(seed).choices(
                ["kala", "meri", "tuli", "vesi"], weights, k=n_words
            )
        )

    langs = ["north", "south"] * 1000
    labelled = [
        (generate_dialect_text(seed, 100, lang), lang)
        for seed, lang in enumerate(langs)
    ]
    fitted_model = fit_language_model(
        table(spark, labelled, "text string, lang string")
    )
    for n_words in (3, 40):
        texts = pa.array(
            [
                generate_dialect_text(5000 + seed, n_words, lang)
                for seed, lang in enumerate(langs)
            ]
        )
        probabilities = fitted_model.probabilities(*fitted_model.averages(texts))
        accuracy = np.mean(probabilities.argmax(axis=1) == np.arange(len(langs)) % 2)
        assert abs(probabilities.max(axis=1).mean() - accuracy) < 0.06


@pytest.mark.parametrize(("labelled", "only"), [([], "und"), ([("word", "aa")], "aa")])
def test_single_class_model_rejects_only_texts_without_letters(spark, labelled, only):
    fitted_model = fit_language_model(
        table(spark, labelled, "text string, lang string")
    )
    assert predict_languages(table(spark, [(1, "text"), (2, "42")]), fitted_model) == [
        (1, only, False),
        (2, "und", True),
    ]


def test_passage_sample_is_bounded_balanced_and_ignores_order_and_duplicates(spark):
    rows = LABELLED_TEXTS + [
        (generate_text(seed, 80), "aa") for seed in range(100, 700)
    ]
    sample = _sample_passages(
        table(spark, rows, "text string, lang string"), 60, 100, 0
    )
    assert len(sample) == 60 and max(len(text) for _, text in sample) == 100
    assert sum(lang == "aa" for lang, _ in sample) < 35
    assert (
        _sample_passages(
            table(spark, rows[::-1] + rows[:1] * 500, "text string, lang string"),
            60,
            100,
            0,
        )
        == sample
    )


def test_query_is_accurate_on_held_out_split(spark, sample_dir):
    expected_langs = {
        doc["doc_id"]: doc["lang"]
        for doc in read_table_records(sample_dir, "documents")
    }
    rows = collect_dicts(queries.identify_languages(spark, sample_dir))
    assert sorted(row["doc_id"] for row in rows) == sorted(expected_langs)
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1)
        for row in rows
    )
    held_out = [row for row in rows if row["held_out"]]
    assert (
        np.mean(
            [
                row["lang_pred"] == expected_langs[row["doc_id"]]
                and not row["rejected"]
                for row in held_out
            ]
        )
        > 0.98
    )
    assert all(0 <= row["score"] <= 1 for row in rows)
