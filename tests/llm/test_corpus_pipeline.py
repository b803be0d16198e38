"""Tests that each pipeline stage filters the expected documents and handles edge-case input."""

import corpus_pipeline
from blocklag.runtime import materialize
from tests.llm.support import SYLLABLES, generate_text, table, with_conflicting_columns
from tests.support.compare import sort_rows, collect_sorted_tuples

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string"
LABELS_SCHEMA = "doc_id long, quality int"


def test_each_stage_drops_only_its_target_documents(spark, tmp_path):
    langs = list(SYLLABLES)
    clean = [
        (seed, generate_text(seed, 400, langs[seed % 3]), langs[seed % 3])
        for seed in range(150)
    ]
    clean += [
        (200, generate_text(200, 10_000), None),
        (None, generate_text(201, 400), "aa"),
    ]
    unknown_language = [
        (300, None, "aa"),
        (301, "", None),
        (302, "1 2 3", "aa"),
        (303, "Съешь же ещё этих булок", None),
    ]
    low_quality = [
        (
            400 + seed,
            generate_text(400 + seed, 400, langs[seed % 3]).replace(" ", "$$$ "),
            None,
        )
        for seed in range(30)
    ]
    duplicates = [
        clean[0],
        clean[0],
        (500, clean[3][1] + " ing", "aa"),
        (501, clean[4][1].replace("\n", " "), "bb"),
    ]
    labels = [(seed, 1) for seed in range(90)] + [
        (200, 1),
        (0, 1),
        (400, 0),
        (None, 1),
        (401, None),
    ]
    table(spark, labels, LABELS_SCHEMA).write.parquet(str(tmp_path / "labels.parquet"))

    docs = with_conflicting_columns(
        table(
            spark, clean + unknown_language + low_quality + duplicates, DOCUMENTS_SCHEMA
        ),
        "doc rejected kept log_weight ids",
    )
    columns = docs.columns
    for (name, stage), expected_rows in zip(
        corpus_pipeline.STAGES,
        (clean + low_quality + duplicates, clean + duplicates, clean),
    ):
        docs = materialize(stage(spark, docs, str(tmp_path)), name)
        assert docs.columns == columns
        assert collect_sorted_tuples(docs) == sort_rows(
            (*row, *["mine"] * 6) for row in expected_rows
        ), name
    segments = corpus_pipeline.pack_sequences(spark, docs, str(tmp_path))
    assert collect_sorted_tuples(
        segments.filter("start = 0").select("doc_id")
    ) == sort_rows(row[:1] for row in clean)


def test_empty_tables_produce_no_segments(spark, tmp_path):
    for name, schema in (("documents", DOCUMENTS_SCHEMA), ("labels", LABELS_SCHEMA)):
        table(spark, [], schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
