"""Builds training sequences from raw documents: language ID, quality filtering, near-deduplication and packing.

Each stage takes a Spark session, the previous stage's output and the input table directory. All but the last
filter rows and preserve the schema. The first stage drops documents with null or empty text, the third keeps
one copy of duplicate rows, and every stage accepts an empty table.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, struct

from blocklag.llm import language, packing, resampling, simhash
from blocklag.llm.queries import BYTE_VOCABULARY, is_held_out, read_table
from blocklag.llm.tokens import vocabulary_path
from blocklag.runtime import build_session, materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or that the model cannot classify as one of the labelled languages."""
    model = language.fit_language_model(docs.filter(~is_held_out()))
    return (
        language.identify_language(_wrap_row_in_struct(docs), model)
        .filter("NOT rejected")
        .select("doc.*")
    )


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample towards documents labelled as good. Without both good and bad labels, drop only blank documents."""
    labels = read_table(spark, sf_dir, "labels")
    return (
        resampling.importance_resample(
            _wrap_row_in_struct(docs), labels, ["doc_id", "doc"]
        )
        .filter("kept")
        .select("doc.*")
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (SimHash of four-word shingles, Hamming distance <= 4)."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences, returning segments with token ids for `packing.assemble_sequences`."""
    return packing.pack_into_segments(
        docs, vocabulary_path(BYTE_VOCABULARY)
    ).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline from the command line and write its padded sequences."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "tables", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("out", help="a new folder for the sequences")
    args = parser.parse_args()
    packing.assemble_sequences(run(build_session(), args.tables)).write.parquet(
        args.out
    )


def _wrap_row_in_struct(docs: DataFrame) -> DataFrame:
    """Select the operator inputs plus the full row as a `doc` struct, so added columns cannot overwrite the caller's."""
    return docs.select("doc_id", "text", struct("*").alias("doc"))


if __name__ == "__main__":
    main()
