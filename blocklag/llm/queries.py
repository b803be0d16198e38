"""Predefined queries that run each operator on full tables in a data directory: `documents`, `labels` or `pages`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, octet_length, sha2

from blocklag.llm import (
    html_content,
    language,
    line_rules,
    packing,
    resampling,
    sentence_pieces,
    simhash,
    token_files,
    warc,
)
from blocklag.llm.tokens import vocabulary_path
from blocklag.runtime import new_scratch_path

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether a document is held out from language model training (one third of documents, by id hash)."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, normalise them, and return the capture metadata read back via the index."""
    scratch_dir = new_scratch_path(spark, "archives")
    warc.write_pages(read_table(spark, data_dir, "pages"), f"{scratch_dir}/whole")
    warc.normalise_archives(spark, f"{scratch_dir}/whole", f"{scratch_dir}/indexed")
    return warc.extract_page_captures(
        warc.read_records(warc.read_index(spark, f"{scratch_dir}/indexed"))
    ).drop("url", "payload")


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the two thirds that are not `held_out`."""
    docs = read_table(spark, data_dir, "documents")
    predictions = language.identify_language(
        docs, language.fit_language_model(docs.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "rejected"
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its component (Hamming distance <= 4 per edge)."""
    return simhash.find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


def resample_by_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight relative to the positively labelled ones, and whether it is sampled."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    return resampling.importance_resample(docs, labels, ["doc_id"])


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each segment's position and token id checksum."""
    segments = packing.pack_into_segments(
        read_table(spark, data_dir, "documents"), vocabulary_path(BYTE_VOCABULARY)
    )
    checksum = crc32("ids").alias("ids_crc32")
    return segments.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def encode_and_decode_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count, with SHA-256 digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return sentence_pieces.encode(
        docs, vocabulary_path(SENTENCEPIECE_MODEL), with_decoded=True
    ).select(
        "doc_id",
        (octet_length("ids") / 4).cast("long").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def clean_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word and repetition counts, line removal statistics, and whether it is kept."""
    cleaned = line_rules.clean_lines(read_table(spark, data_dir, "documents"))
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return cleaned.select(
        "doc_id", *count_columns, "base_failed", "kept", "n_removed_lines", "lost_chars"
    )


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using weights fitted on the pages that explicitly mark up their main content."""
    pages = read_table(spark, data_dir, "pages")
    extracted = html_content.extract_content(
        pages, html_content.fit_content_weights(pages)
    )
    return extracted.select("page_id", "url", "text", "n_chars")


def store_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, read them back, and return each document's position and checksum."""
    scratch_dir = new_scratch_path(spark, "token-files")
    docs = read_table(spark, data_dir, "documents")
    token_files.write_token_files(
        docs, scratch_dir, vocabulary_path(WORD_VOCABULARY), end_id=2
    )
    stored = token_files.read_token_files(spark, scratch_dir)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))
