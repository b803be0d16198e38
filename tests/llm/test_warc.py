"""Tests that archives round-trip through writing, normalising and reading, and remain standard WARC files."""

import gzip
import hashlib
import json
from io import BytesIO
from pathlib import Path

import pytest

from blocklag.llm import queries, warc
from blocklag.llm.task_files import published
from tests.llm.support import generate_text, table, with_conflicting_columns
from tests.support.compare import (
    assert_same_rows,
    sort_rows,
    collect_dicts,
    run_duckdb_query,
    collect_sorted_tuples,
)

PAGES_SCHEMA = "page_id long, url string, html string"


def make_warc_record(record_id: int, block: bytes) -> bytes:
    header = f"WARC/1.0\r\nWARC-Type: resource\r\nwarc-record-id:\r\n <urn:x:{record_id}>\r\nContent-Length: {len(block)}"
    return header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def read_indexed_gzip_members(archive_uri: str) -> list[bytes]:
    path = Path(archive_uri.removeprefix("file:"))
    data = path.read_bytes()
    entries = [
        json.loads(line) for line in Path(f"{path}.idx").read_text().splitlines()
    ]
    assert sum(entry["length"] for entry in entries) == len(data)
    return [
        gzip.decompress(data[entry["offset"] :][: entry["length"]]) for entry in entries
    ]


def round_trip(pages_df, output_dir):
    warc.write_pages(pages_df, f"{output_dir}/whole")
    warc.normalise_archives(
        pages_df.sparkSession, f"{output_dir}/whole", f"{output_dir}/indexed"
    )
    return warc.extract_page_captures(
        warc.read_records(
            warc.read_index(pages_df.sparkSession, f"{output_dir}/indexed")
        )
    )


def test_normalise_writes_each_record_unchanged_as_separate_gzip_member(
    spark, tmp_path
):
    blocks = [
        b"",
        bytes(range(256)) * 9000,
        b"\r\n\r\n" + make_warc_record(9, b"inner"),
        b"last",
    ]
    records = [
        make_warc_record(record_id, block) for record_id, block in enumerate(blocks)
    ]
    stream = b"".join(records)
    input_files = {
        "one/crawl.warc.gz": gzip.compress(stream),
        "two/crawl.warc.gz": gzip.compress(stream[:100]) + gzip.compress(stream[100:]),
        "two/plain name+%41.warc": stream,
    }
    for name, data in input_files.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_bytes(data)

    summaries = collect_dicts(
        warc.normalise_archives(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    )
    assert [(summary["records"], summary["damage"]) for summary in summaries] == [
        (4, None)
    ] * 3
    assert all(
        read_indexed_gzip_members(summary["archive"]) == records
        for summary in summaries
    )
    filtered_index_df = warc.read_index(spark, str(tmp_path / "out")).filter(
        "record_id = '<urn:x:2>'"
    )
    assert (
        collect_sorted_tuples(warc.read_records(filtered_index_df).select("payload"))
        == [(blocks[2],)] * 3
    )


def test_corrupt_archive_raises_unless_salvaging_preceding_records(tmp_path):
    # These archives are corrupted on purpose.
    valid_record = make_warc_record(0, b"whole")
    corrupt_archives = [
        gzip.compress(
            valid_record + make_warc_record(1, generate_text(0, 5000).encode())
        )[:-400],
        valid_record + make_warc_record(1, b"0123456789")[:-9],
        valid_record + b"WARC/1.0\r\nContent-Length: -1\r\n\r\n",
        valid_record + b"<html>",
    ]
    for i, data in enumerate(corrupt_archives):
        source = tmp_path / f"{i}.warc"
        source.write_bytes(data)
        with pytest.raises(ValueError, match="damaged after 1 records"):
            warc._normalise_file(source.as_uri(), tmp_path.as_uri(), 1, salvage=False)
        assert not list(tmp_path.glob(f"{i}-*"))
        summary = warc._normalise_file(
            source.as_uri(), tmp_path.as_uri(), 1, salvage=True
        )
        assert summary["damage"] and read_indexed_gzip_members(summary["archive"]) == [
            valid_record
        ]


@pytest.mark.parametrize("filler", [b"x", b"Field: value\r\n"])
def test_unterminated_header_raises_without_reading_entire_file(monkeypatch, filler):
    # This record is corrupted on purpose.
    stream = BytesIO(b"WARC/1.1\r\n" + filler * 100_000)
    monkeypatch.setattr(warc, "_MAX_HEAD_BYTES", 1000)
    with pytest.raises(ValueError, match="do not end"):
        warc._read_record_header(stream)
    assert stream.tell() <= 2000


def test_http_payload_starts_after_first_blank_line_with_crlf_or_lf(spark, tmp_path):
    body = b"one\r\n\r\ntwo\n\nthree"
    blocks = [
        line_ending.join([b"HTTP/1.0 200 OK", b"Server: old", b"", body])
        for line_ending in (b"\r\n", b"\n")
    ]
    responses = (
        make_warc_record(record_id, block).replace(
            b"resource", b"response\r\nContent-Type: Application/HTTP"
        )
        for record_id, block in enumerate([*blocks, b"HTTP/1.0 204 No Content"])
    )
    (tmp_path / "crawl.warc").write_bytes(b"".join(responses))
    warc.normalise_archives(spark, str(tmp_path / "crawl.warc"), str(tmp_path / "out"))
    records_df = warc.read_records(warc.read_index(spark, str(tmp_path / "out")))
    assert collect_sorted_tuples(records_df.select("payload")) == [
        (b"",),
        (body,),
        (body,),
    ]


def test_task_retry_overwrites_output_of_previous_attempt(tmp_path):
    target = tmp_path / "shard"
    with pytest.raises(ConnectionError), published(target.as_uri()) as file:
        file.write(b"ha")
        raise ConnectionError
    assert not target.exists()
    for _ in range(2):
        with published(target.as_uri()) as file:
            file.write(b"half and half")
    assert target.read_bytes() == b"half and half"


def test_edge_case_pages_round_trip_with_large_duplicates_as_revisits(
    spark, tmp_path, either_join
):
    large_html = "é" * 500
    small_html = "x" * 999
    very_long_html = generate_text(0, 300_000) + "\r\n\r\nWARC/1.1\r\n"
    rows = [
        (1, "http://a/", large_html, 7),
        (7, "http://a/b c\r\nWARC-Type: fake", large_html, None),
        (7, "http://again/", large_html, None),
        (None, "http://no-id/", large_html, 7),
        (3, None, small_html, None),
        (4, "", small_html, None),
        (5, "http://ü/", None, None),
        (6, "http://empty/", "", None),
        (8, "http://long/", very_long_html, None),
    ]
    pages_df = with_conflicting_columns(
        table(spark, [row[:3] for row in rows], PAGES_SCHEMA),
        "digest payload size original",
    )
    normalised_urls = {
        None: "about:blank",
        "": "about:blank",
        rows[1][1]: "http://a/b%20c%0D%0AWARC-Type:%20fake",
    }
    expected = []
    for page_id, url, html, original_page_id in rows:
        payload = (html or "").encode()
        record_type, stored_payload = (
            ("revisit", b"") if original_page_id else ("response", payload)
        )
        digest = hashlib.sha1(payload).hexdigest()
        expected.append(
            (
                page_id,
                len(payload),
                digest,
                record_type,
                original_page_id,
                normalised_urls.get(url, url),
                stored_payload,
            )
        )
    assert collect_sorted_tuples(round_trip(pages_df, tmp_path)) == sort_rows(expected)


def test_empty_input_produces_archives_without_records(spark, tmp_path):
    assert collect_dicts(round_trip(table(spark, [], PAGES_SCHEMA), tmp_path)) == []


def test_query_matches_reference_sql(spark, large_sample_dir):
    actual = queries.archive_pages(spark, large_sample_dir).toArrow()
    assert_same_rows(actual, run_duckdb_query(large_sample_dir, warc.PAGE_CAPTURES_SQL))
