"""Test the archive jobs against a pure Python reference implementation. The corrupt archives are synthetic."""

from __future__ import annotations

import io
import itertools
import logging
import math
import tracemalloc
import zipfile
from collections import Counter

import pyarrow.parquet as pq
import pytest

from martloom.sources.archives import PASSAGE_CHARACTERS, extract_passages
from martloom.sources.inputs import read_table
from martloom.sources.unzip import UnreadableArchive, passage_rows, read_text_members
from martloom.streaming.counts import stream_archive_word_count, total_count_table
from martloom.text.archives import (
    archive_bigram_count,
    archive_keywords,
    archive_text_extract,
    archive_word_count,
    count_passages,
)
from martloom.text.counting import BIGRAMS, WORDS
from tests.compare import python_cleaned, sorted_rows, read_csv_output
from tests.tables import write_tables, zip_bytes


def compute_reference_tokens(folder):
    """Map each archive ID to its tokens, or to None if the archive is unreadable."""
    tokens_by_archive = {}
    for row in pq.read_table(f"{folder}/text_archives.parquet").to_pylist():
        data = row["zip_bytes"] or b""
        try:
            archive = zipfile.ZipFile(io.BytesIO(data))
            if not data[-22 - len(archive.comment) :].startswith(b"PK\x05\x06"):
                raise zipfile.BadZipFile("does not end in its own directory")
            members = [
                archive.read(entry).decode()
                for entry in archive.infolist()
                if entry.filename[-4:] == ".txt"
            ]
            tokens_by_archive[row["archive_id"]] = "".join(
                map(python_cleaned, members)
            ).split(" ")
        except (zipfile.BadZipFile, UnicodeDecodeError):
            tokens_by_archive[row["archive_id"]] = None
    return tokens_by_archive


def compute_reference_counts(folder, unit):
    """Return word or bigram counts across readable archives, and the IDs of unreadable archives."""
    counts = Counter()
    tokens_by_archive = compute_reference_tokens(folder)
    for tokens in filter(None, tokens_by_archive.values()):
        counts.update(
            tokens if unit == WORDS else map(" ".join, itertools.pairwise(tokens))
        )
    return counts, sorted(
        archive_id for archive_id, tokens in tokens_by_archive.items() if tokens is None
    )


@pytest.mark.parametrize("tables", ["medium", "awkward", "empty"])
@pytest.mark.parametrize(
    ("job", "unit"), [(archive_word_count, WORDS), (archive_bigram_count, BIGRAMS)]
)
def test_writes_sorted_counts_and_total(
    spark, request, tmp_path, caplog, tables, job, unit
):
    folder = request.getfixturevalue(tables)
    counts, skipped_ids = compute_reference_counts(folder, unit)
    with caplog.at_level(logging.INFO, "martloom"):
        assert sorted_rows(job(spark, folder, str(tmp_path))) == sorted(counts.items())

    ranked_counts = [
        [term, str(count)]
        for term, count in sorted(counts.items(), key=lambda item: (-item[1], item[0]))
    ]
    assert read_csv_output(tmp_path / "counts") == (
        [unit.column, "count"],
        ranked_counts,
    )
    assert read_csv_output(tmp_path / unit.total_folder) == (
        [unit.total_column],
        [[str(counts.total())]],
    )
    assert (
        sorted(int(row[0]) for row in read_csv_output(tmp_path / "skipped_archives")[1])
        == skipped_ids
    )
    assert read_csv_output(tmp_path / "most_frequent")[1] == ranked_counts[:20]
    assert caplog.text.count("'count':") == min(len(counts), 20)


@pytest.mark.parametrize("unit", [WORDS, BIGRAMS])
def test_splitting_archives_into_passages_preserves_counts(spark, awkward, unit):
    passages = extract_passages(read_table(spark, awkward, "text_archives"), length=3)
    counts, _ = count_passages(passages, unit)
    assert passages.count() > 100
    assert sorted_rows(counts) == sorted(
        compute_reference_counts(awkward, unit)[0].items()
    )


def test_large_and_small_archives_are_each_counted_once(spark, tmp_path):
    large_zip = zip_bytes([("a.txt", "one two " * 400_000)])
    inputs = write_tables(
        tmp_path,
        text_archives=[
            (1, large_zip),
            (1, large_zip),
            (2, zip_bytes([("b.txt", "two")])),
        ],
    )
    assert sorted_rows(archive_word_count(spark, inputs)) == [
        ("", 2),
        ("one", 800_000),
        ("two", 800_001),
    ]


def test_peak_memory_does_not_grow_with_uncompressed_size():
    def measure_peak_memory(megabytes):
        archive = zip_bytes([("a.txt", ("😀 " + "word " * 200_000) * megabytes)])
        tracemalloc.start()
        emoji_count = sum(
            row["text"].count("😀")
            for row in passage_rows(read_text_members(archive), PASSAGE_CHARACTERS)
        )
        peak_bytes = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert emoji_count == megabytes
        return peak_bytes

    assert measure_peak_memory(60) < 1.1 * measure_peak_memory(6)


def test_invalid_utf8_at_end_of_large_archive_rejects_entire_archive():
    with pytest.raises(UnreadableArchive, match="not_utf8"):
        read_text_members(
            zip_bytes([("a.txt", "é " * 2**20), ("b.txt", b"fine " * 2**20 + b"\xc3")])
        )


@pytest.mark.parametrize("tables", ["small", "awkward", "empty"])
def test_keywords_match_python_tfidf_reference(spark, request, tmp_path, tables):
    folder = request.getfixturevalue(tables)
    counts_by_archive = {
        archive_id: Counter(tokens)
        for archive_id, tokens in compute_reference_tokens(folder).items()
        if tokens is not None
    }
    doc_freq = Counter(
        word for term_freq in counts_by_archive.values() for word in term_freq
    )

    def rank_top_words(archive_id, counts, scores):
        top_words = sorted(
            scores or counts,
            key=lambda word: (-round((scores or counts)[word], 6), word),
        )[:20]
        return [
            (archive_id, rank, word, counts[word], doc_freq[word], scores.get(word))
            for rank, word in enumerate(top_words, start=1)
        ]

    most_frequent = rank_top_words(None, sum(counts_by_archive.values(), Counter()), {})
    expected = list(most_frequent)
    for archive_id, term_freq in sorted(counts_by_archive.items()):
        scores = {
            word: count * math.log(len(counts_by_archive) / doc_freq[word])
            for word, count in term_freq.items()
            if word
        }
        expected += rank_top_words(archive_id, term_freq, scores) if scores else []
    actual = sorted_rows(
        archive_keywords(spark, folder, most_frequent_path=str(tmp_path / "leaders"))
    )
    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    assert [row[5] for row in actual] == pytest.approx([row[5] for row in expected])
    assert read_csv_output(tmp_path / "leaders")[1] == [
        list(map(str, row[1:5])) for row in most_frequent
    ]


def test_final_streaming_counts_match_reference(spark, awkward, tmp_path):
    counts, skipped_ids = compute_reference_counts(awkward, WORDS)
    assert sorted_rows(
        stream_archive_word_count(spark, awkward, str(tmp_path))
    ) == sorted(counts.items())
    assert sorted_rows(total_count_table(spark, str(tmp_path), WORDS).read()) == [
        (counts.total(),)
    ]
    assert (
        sorted(
            row.archive_id
            for row in spark.read.parquet(str(tmp_path / "quarantine")).collect()
        )
        == skipped_ids
    )


def test_extract_numbers_members_and_reports_quarantine_reasons(spark, tmp_path):
    members = [
        ("z.txt", "\ufeffA\n\xa0 İ ΟΣ "),
        ("skip.TXT", "x"),
        ("é/a.txt", ""),
        ("z.txt", "again"),
    ]
    nested_zip = zip_bytes(
        [("a.txt", "plain"), ("in.zip", zip_bytes([("b.txt", "hidden")]))],
        zipfile.ZIP_STORED,
    )
    corrupt_zips = [
        None,
        nested_zip[:-30],
        nested_zip.replace(b"plain", b"plane"),
        zip_bytes([("a.txt", b"\xe9")]),
    ]
    inputs = write_tables(
        tmp_path,
        text_archives=enumerate([zip_bytes(members), zip_bytes([]), *corrupt_zips]),
    )

    assert sorted_rows(archive_text_extract(spark, inputs, str(tmp_path / "out"))) == [
        (0, 1, "ok", "z.txt", "\ufeffa i\u0307 ος "),
        (0, 2, "ok", "é/a.txt", ""),
        (0, 3, "ok", "z.txt", "again"),
        *[(archive_id, 0, "unreadable", None, None) for archive_id in range(2, 6)],
    ]
    reasons = [
        row[1] for row in sorted(read_csv_output(tmp_path / "out" / "quarantine")[1])
    ]
    assert reasons == ["no_content", "incomplete_zip", "damaged_member", "not_utf8"]


@pytest.mark.parametrize("path", ["", "books.zip"])
def test_reads_zip_files_directly_from_storage(spark, tmp_path, path):
    (tmp_path / "books.zip").write_bytes(
        zip_bytes([("1.txt", "to be or no"), ("2.txt", "t to be")])
    )
    counts = archive_word_count(spark, {"text_archives": tmp_path / path})
    assert sorted_rows(counts) == [("be", 2), ("not", 1), ("or", 1), ("to", 2)]
