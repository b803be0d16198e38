"""Write pages to WARC archives, normalise whole-file gzip to one member per record, and read records by index.

An archive compressed as a single stream is not splittable: one task must read it from the start. `normalise_archives`
decompresses it once and writes each record as a separate gzip member, along with an offset index. Any record can then
be fetched with a single range read, and multiple tasks can read the same file in parallel.
"""

import gzip
import hashlib
import json
import re
import zlib
from collections.abc import Iterator
from contextlib import ExitStack
from datetime import datetime, timezone
from io import BufferedReader, BytesIO
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    count,
    format_string,
    left,
    length,
    lit,
    md5,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    sha1,
    split,
    struct,
    substring_index,
    transform,
    try_element_at,
    url_decode,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from blocklag.llm.arrays import SLICE_BYTES
from blocklag.llm.task_files import create_output_folder, open_file, published
from blocklag.llm.words import sanitize_text
from blocklag.operators.keyed import join_lookup_table
from blocklag.runtime import materialize

MIN_REVISIT_BYTES = 1000
INDEX_SUFFIX = ".idx"

_RECORD_TERMINATOR = "\r\n\r\n"
_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n")
_MAX_HEAD_BYTES = 2**26
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisits/identical-payload-digest"
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_INDEX_SCHEMA = (
    "offset long, length long, record_type string, record_id string, url string"
)
_SUMMARY_SCHEMA = pa.schema(
    {
        "source": pa.string(),
        "archive": pa.string(),
        "records": pa.int64(),
        "damage": pa.string(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "headers": pa.map_(pa.string(), pa.string()),
        "http_headers": pa.string(),
        "payload": pa.binary(),
    }
)

PAGE_CAPTURES_SQL = f"""
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN payload_bytes >= {MIN_REVISIT_BYTES} AND page_id < original THEN 'revisit' ELSE 'response' END
           AS record_type,
       CASE WHEN record_type = 'revisit' THEN original END AS refers_to
FROM payloads
"""


def write_pages(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> None:
    """Write one WARC record per (`page_id`, `url`, `html`) row to a new `folder`, using whole-file gzip.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest ID becomes a response
    record and the rest become revisit records that refer to it. Duplicates are found by grouping on the digest rather
    than the full payload. `captured_at` defaults to the current time.

    Null HTML becomes an empty payload, HTML is never truncated, and a missing URL becomes `about:blank`. Spaces and
    control characters in URLs are percent-encoded. A null ID ranks lowest, and rows tied for the largest ID are all
    written as responses. Other columns are ignored, and empty input produces archives with no records.
    """
    captures = pages.select(
        col("page_id").cast("long"), "url", sanitize_text("html").alias("payload")
    ).withColumns({"size": octet_length("payload"), "digest": sha1("payload")})
    duplicates = materialize(
        captures.where(col("size") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("original"), count("*").alias("copies"))
        .where("copies > 1 AND original IS NOT NULL")
        .drop("copies"),
        "repeated-payloads",
    )
    joined = join_lookup_table(
        captures, duplicates, ["digest"], duplicates.count(), struct("page_id", "url")
    )
    records = joined.select(_format_record(captured_at or datetime.now(timezone.utc)))
    records.write.option("zlib.compress.level", "BEST_SPEED").text(
        folder, compression="gzip", lineSep=_RECORD_TERMINATOR
    )


def normalise_archives(
    spark: SparkSession, source: str, target: str, level: int = 1, salvage: bool = False
) -> DataFrame:
    """Rewrite the archives in `source` to a new `target` folder, with one gzip member per record.

    Input files may be single-member gzip, multi-member gzip or uncompressed. Headers and content blocks are preserved
    byte for byte. Each archive gets a sidecar `<archive>.idx` with one JSON line per record: `offset`, `length`, type,
    ID and URL. A task keeps one compressed record in memory at a time, regardless of file size.

    Returns one row per file: `source`, `archive`, `records` and `damage`. A corrupt file fails the job unless `salvage`
    is set, in which case the complete records before the corruption are kept and `damage` describes the error. Headers
    over 64 MiB are treated as corrupt. Duplicate records are kept, and a source with no archives returns no rows.
    """
    output_dir = create_output_folder(spark, target)

    def normalise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            summaries = [
                _normalise_file(path, output_dir, level, salvage)
                for path in batch["path"].to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(summaries, _SUMMARY_SCHEMA)

    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(source)
        .select("path")
    )
    archives = files.where(~col("path").endswith(INDEX_SUFFIX))
    return materialize(
        archives.mapInArrow(normalise_partition, from_arrow_schema(_SUMMARY_SCHEMA)),
        "normalised-archives",
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read a normalised folder's index entries with their `archive` paths. Filter the result to select records."""
    entries = spark.read.schema(_INDEX_SCHEMA).json(
        folder, pathGlobFilter=f"*{INDEX_SUFFIX}", mode="FAILFAST"
    )
    index_file = url_decode(replace(col("_metadata.file_path"), lit("+"), lit("%2B")))
    return entries.withColumn(
        "archive", left(index_file, length(index_file) - len(INDEX_SUFFIX))
    )


def read_records(index: DataFrame) -> DataFrame:
    """Read the records listed in `index` as WARC `headers` (lowercase keys), `http_headers` (if any) and `payload`."""

    def fetch_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, buffered_bytes = [], 0
        entries = (entry for batch in batches for entry in batch.to_pylist())
        for archive, archive_entries in groupby(entries, itemgetter("archive")):
            with BufferedReader(open_file(archive), SLICE_BYTES) as file:
                for entry in archive_entries:
                    file.seek(entry["offset"])
                    record = zlib.decompress(file.read(entry["length"]), _GZIP_WBITS)
                    records.append(_parse_record(record))
                    buffered_bytes += len(record)
                    if buffered_bytes >= SLICE_BYTES:
                        yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
                        records, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)

    return index.select("archive", "offset", "length").mapInArrow(
        fetch_records, from_arrow_schema(_RECORD_SCHEMA)
    )


def extract_page_captures(records: DataFrame) -> DataFrame:
    """Extract each page's capture metadata and payload from records written by `write_pages`.

    `payload_bytes` and `payload_digest` describe the full payload. They are computed for responses and read from the
    headers for revisits. A revisit has an empty `payload`, and its `refers_to` is the ID of the page that stores it.
    """

    def get_header(name: str) -> Column:
        return try_element_at("headers", lit(name))

    is_revisit = get_header("warc-type") == "revisit"
    declared_bytes = regexp_extract(
        "http_headers", r"(?im)^content-length: *(\d+)", 1
    ).try_cast("long")
    declared_digest = substring_index(get_header("warc-payload-digest"), ":", -1)
    return records.select(
        get_header("page-id").cast("long").alias("page_id"),
        when(is_revisit, declared_bytes)
        .otherwise(octet_length("payload"))
        .alias("payload_bytes"),
        when(is_revisit, declared_digest)
        .otherwise(sha1("payload"))
        .alias("payload_digest"),
        get_header("warc-type").alias("record_type"),
        get_header("refers-to-page-id").cast("long").alias("refers_to"),
        get_header("warc-target-uri").alias("url"),
        "payload",
    )


def _format_record(captured_at: datetime) -> Column:
    def build_record_id(id_column: str) -> Column:
        hex_digest = md5(concat_ws(" ", id_column, "digest"))
        return regexp_replace(
            hex_digest,
            "(.{8})(.{4}).(.{3}).(.{3})(.{12})",
            "<urn:uuid:$1-$2-3$3-a$4-$5>",
        )

    is_revisit = col("original").isNotNull() & ~col("page_id").eqNullSafe(
        col("original")
    )
    http_headers = concat(
        lit(
            "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
        ),
        col("size").cast("string"),
        lit(_RECORD_TERMINATOR),
    )
    headers = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": build_record_id("page_id"),
        "WARC-Date": lit(
            captured_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        ),
        "WARC-Target-URI": _escape_url(
            when(col("url") != "", col("url")).otherwise("about:blank")
        ),
        "WARC-Payload-Digest": concat(lit("sha1:"), "digest"),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, build_record_id("original")),
        "Page-ID": col("page_id"),
        "Refers-To-Page-ID": when(is_revisit, col("original")),
        "Content-Type": lit("application/http;msgtype=response"),
        "Content-Length": octet_length(http_headers)
        + when(is_revisit, 0).otherwise(col("size")),
    }
    lines = (
        concat(lit(f"{name}: "), value.cast("string"))
        for name, value in headers.items()
    )
    payload = when(is_revisit, "").otherwise(col("payload"))
    return concat(
        concat_ws("\r\n", lit("WARC/1.1"), *lines),
        lit(_RECORD_TERMINATOR),
        http_headers,
        payload,
    )


def _escape_url(url: Column) -> Column:
    unsafe_pattern = r"[\x00-\x20\x7F]"
    parts = transform(
        split(url, f"(?={unsafe_pattern})|(?<={unsafe_pattern})"),
        lambda part: when(
            part.rlike(unsafe_pattern), format_string("%%%02X", F.ascii(part))
        ).otherwise(part),
    )
    return when(url.rlike(unsafe_pattern), array_join(parts, "")).otherwise(url)


def _normalise_file(source: str, folder: str, level: int, salvage: bool) -> dict:
    # Files in different source folders may share a name, so the output name includes a hash of the source path.
    stem = (
        source.rpartition("/")[2]
        .removesuffix(".gz")
        .removesuffix(".warc")
        .removesuffix(".txt")
    )
    archive = (
        f"{folder}/{stem}-{hashlib.sha1(source.encode()).hexdigest()[:16]}.warc.gz"
    )
    n_records, offset, error_message = 0, 0, None
    with ExitStack() as stack:
        stream = stack.enter_context(BufferedReader(open_file(source), SLICE_BYTES))
        archive_file, index_file = (
            stack.enter_context(published(path))
            for path in (archive, archive + INDEX_SUFFIX)
        )
        if stream.peek().startswith(_GZIP_MAGIC):
            stream = gzip.GzipFile(fileobj=stream)
        try:
            while raw_header := _read_record_header(stream):
                headers = _parse_header_fields(raw_header)
                member = _compress_record(
                    raw_header, stream, headers.get("content-length", ""), level
                )
                entry = {
                    "offset": offset,
                    "length": len(member),
                    "record_type": headers.get("warc-type"),
                    "record_id": headers.get("warc-record-id"),
                    "url": headers.get("warc-target-uri"),
                }
                archive_file.write(member)
                index_file.write(f"{json.dumps(entry)}\n".encode())
                n_records, offset = n_records + 1, offset + len(member)
        except (ValueError, EOFError, zlib.error, gzip.BadGzipFile) as error:
            error_message = f"after {n_records} records: {error}"
            if not salvage:
                raise ValueError(f"{source} is damaged {error_message}") from error
    return {
        "source": source,
        "archive": archive,
        "records": n_records,
        "damage": error_message,
    }


def _read_record_header(stream: BinaryIO) -> bytes:
    """Read a record's version line, header fields and terminating blank line. Return empty bytes at EOF."""
    while (line := stream.readline(SLICE_BYTES)) in (b"\r\n", b"\n"):
        pass
    if line and not line.startswith(b"WARC/"):
        raise ValueError("no record begins where one should")
    raw_header = bytearray(line)
    while line not in (b"", b"\r\n", b"\n"):
        if not (line := stream.readline(_MAX_HEAD_BYTES)):
            raise EOFError("the headers are cut short")
        raw_header += line
        if len(raw_header) > _MAX_HEAD_BYTES:
            raise ValueError("the headers do not end")
    return bytes(raw_header)


def _parse_header_fields(raw_header: bytes) -> dict[str, str]:
    unfolded = (
        raw_header.decode(errors="replace")
        .replace("\r\n", "\n")
        .replace("\n ", " ")
        .replace("\n\t", " ")
    )
    fields = (line.partition(":") for line in unfolded.split("\n")[1:] if line)
    return {name.lower(): value.strip(" \t") for name, _, value in fields}


def _compress_record(
    raw_header: bytes, stream: BinaryIO, content_length: str, level: int
) -> bytes:
    """Compress `raw_header` and the content block at the current `stream` position into a single gzip member."""
    if not content_length.isdecimal():
        raise ValueError("a record has no valid Content-Length")
    compressor = zlib.compressobj(level, zlib.DEFLATED, _GZIP_WBITS)
    parts = [compressor.compress(raw_header)]
    remaining = int(content_length)
    while remaining:
        if not (data := stream.read(min(remaining, SLICE_BYTES))):
            raise EOFError("a block is cut short")
        parts.append(compressor.compress(data))
        remaining -= len(data)
    return b"".join(
        [*parts, compressor.compress(_RECORD_TERMINATOR.encode()), compressor.flush()]
    )


def _parse_record(record: bytes) -> dict:
    stream = BytesIO(record)
    headers = _parse_header_fields(_read_record_header(stream))
    block = stream.read(int(headers["content-length"]))
    if not headers.get("content-type", "").lower().startswith("application/http"):
        return {"headers": headers, "http_headers": None, "payload": block}
    # Crawlers store responses verbatim, and some servers end lines with LF instead of CRLF.
    http_headers, *payload = _HEADER_END_PATTERN.split(block, maxsplit=1)
    return {
        "headers": headers,
        "http_headers": http_headers.decode(errors="replace"),
        "payload": b"".join(payload),
    }
