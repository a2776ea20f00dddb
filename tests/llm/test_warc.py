"""Tests for WARC round trips, third-party and corrupt files, and reader memory usage."""

from __future__ import annotations

import gzip
import hashlib
import random
import re
import tracemalloc

import pytest

from martloom.llm.warc import read_warc, summarise_warc_records, write_warc
from martloom.llm.warc_format import read_chunks, write_record
from tests.compare import sorted_rows
from tests.llm.corpora import table, add_conflicting_columns

PAGES_SCHEMA = "page_id bigint, url string, html string"


def make_warc_record(
    record_type: str, record_id: int, block: bytes, extra_headers: str = ""
) -> bytes:
    header = f"WARC/1.0\r\nwarc-type: {record_type}\r\nWARC-Record-ID: <{record_id}>\r\n{extra_headers}"
    return (
        f"{header}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


def test_round_trips_edge_case_pages_and_resolves_revisits(spark, tmp_path):
    large = "é" * 500
    small = "x" * 999
    header_like = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"
    rows = [
        (None, "a", large),
        (1, None, None),
        (2, "b\r\nWARC-Type: é", ""),
        (3, "c", small),
        (4, "d", small),
    ]
    rows += [
        (5, "e", header_like),
        (6, "f", large),
        (6, "f", large),
        (9, "g", large),
        (10, "h", large),
        (10, "h", large),
    ]
    folder = str(tmp_path / "with space")
    manifest = write_warc(
        add_conflicting_columns(table(spark, rows, PAGES_SCHEMA), "payload", "revisit"),
        folder,
    )
    assert sum(row.records for row in manifest.collect()) == len(rows)

    def make_expected_row(page_id: int | None, html: str | None) -> tuple:
        payload = (html or "").encode()
        is_revisit = page_id in (6, 9)
        type_and_reference = ("revisit", "10") if is_revisit else ("response", None)
        return (
            page_id,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            *type_and_reference,
            None,
        )

    records = summarise_warc_records(read_warc(spark, folder))
    summary = records.selectExpr(
        "bigint(page_id)",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "fault",
    )
    assert sorted_rows(summary) == [
        make_expected_row(page_id, html) for page_id, _, html in rows
    ]


def test_reads_large_payload_in_chunks_with_running_digests(spark, tmp_path):
    payload = random.Random(1).randbytes(2_500_000)
    write_warc(
        table(spark, [(1, "a", payload)], "page_id bigint, url string, html binary"),
        str(tmp_path / "out"),
    )
    chunks = read_warc(spark, str(tmp_path / "out"), chunk_bytes=1_000_000)
    assert chunks.select("record_id").distinct().count() == 1
    assert sorted_rows(
        chunks.select("chunk_no", "data", "bytes_so_far", "digest_so_far", "last")
    ) == [
        (
            chunk_no,
            payload[chunk_no * 1_000_000 : end],
            end,
            hashlib.sha1(payload[:end]).hexdigest(),
            chunk_no == 2,
        )
        for chunk_no, end in enumerate([1_000_000, 2_000_000, 2_500_000])
    ]


def test_output_conforms_to_warc_spec(spark, tmp_path):
    write_warc(
        table(spark, [(7, "http://example.com/a b", "hi")], PAGES_SCHEMA),
        str(tmp_path / "out"),
    )
    (archive,) = (tmp_path / "out").glob("*.warc.gz")
    assert re.fullmatch(
        rb"WARC/1\.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:[0-9a-f-]{36}>\r\nWARC-Date: [0-9T:-]{19}Z\r\n"
        rb"WARC-Target-URI: http://example\.com/a%20b\r\nWARC-Payload-Digest: sha1:[A-Z2-7]{32}\r\nPage-ID: 7\r\n"
        rb"Content-Type: application/http; msgtype=response\r\nContent-Length: 80\r\n\r\n"
        rb"HTTP/1\.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n",
        gzip.decompress(archive.read_bytes()),
    )


def test_reads_third_party_files_and_reports_corruption(spark, tmp_path):
    valid_record = make_warc_record(
        "resource", 1, b"whole", "WARC-Target-URI: folded\r\n  line\r\n"
    )
    # The corrupt files are synthetic.
    archives = {
        "a.warc": valid_record
        + make_warc_record("resource", 2, b"x", "WARC-Payload-Digest: sha1:AAAA\r\n")
        + make_warc_record("revisit", 3, b""),
        "b.warc": valid_record + make_warc_record("resource", 4, b"long enough")[:-8],
        "c.warc.gz": gzip.compress(valid_record) + gzip.compress(valid_record)[:20],
        "d.warc": b"something else",
        "e.warc": b"WARC/1.1\r\nContent-Length: many\r\n\r\n",
        "f.warc": b"",
    }
    for name, content in archives.items():
        (tmp_path / name).write_bytes(content)
    records = summarise_warc_records(read_warc(spark, str(tmp_path)))
    assert sorted_rows(
        records.selectExpr(
            "substring_index(archive, '/', -1)",
            "record_no",
            "url",
            "payload_bytes",
            "fault",
        )
    ) == [
        ("a.warc", 0, "folded line", 5, None),
        ("a.warc", 1, None, 1, "wrong_digest"),
        ("a.warc", 2, None, None, None),
        ("b.warc", 0, "folded line", 5, None),
        ("b.warc", 1, None, None, "cut_off"),
        ("c.warc.gz", 0, "folded line", 5, None),
        ("c.warc.gz", 1, None, None, "damaged_gzip"),
        ("d.warc", 0, None, None, "not_a_record"),
        ("e.warc", 0, None, None, "broken_header"),
    ]


def test_peak_memory_does_not_grow_with_record_size(tmp_path):
    payload = memoryview(bytes(64 * 2**20))
    tracemalloc.start()
    with (tmp_path / "large.warc.gz").open("wb") as file:
        write_record(file, {"WARC-Type": "resource"}, b"", payload, level=1)
    with (tmp_path / "large.warc.gz").open("rb") as file:
        bytes_read = sum(len(chunk["data"]) for chunk in read_chunks(file, 2**18))
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert bytes_read == len(payload) and peak_bytes < 4 * 2**20


def test_empty_input_writes_no_records_and_existing_output_is_not_overwritten(
    spark, tmp_path
):
    folder = str(tmp_path / "out")
    assert write_warc(table(spark, [], PAGES_SCHEMA), folder).count() == 0
    assert summarise_warc_records(read_warc(spark, folder)).count() == 0
    with pytest.raises(FileExistsError):
        write_warc(table(spark, [], PAGES_SCHEMA), folder)
