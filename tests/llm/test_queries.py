"""Tests for corpus queries on the sample tables, checked against SQL, Python references or held-out labels."""

from __future__ import annotations

import hashlib
import runpy
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from martloom.llm import queries, sql
from tests.compare import assert_results_equal, sorted_rows, run_sql
from tests.llm import test_quality, test_secret_scan, test_sharding
from tests.llm.corpora import collect_by_id, create_input_tables

SQL_BY_QUERY = {
    queries.near_duplicate_components: sql.NEAR_DUPLICATE_COMPONENTS,
    queries.common_line_removal: sql.COMMON_LINE_REMOVAL,
    queries.warc_round_trip: sql.WARC_ROUND_TRIP,
}


@pytest.fixture(scope="module")
def documents(medium):
    """Return the sample documents left-joined to their labels, keyed by doc_id."""
    labelled = pq.read_table(f"{medium}/documents.parquet").join(
        pq.read_table(f"{medium}/labels.parquet"), "doc_id"
    )
    return {row["doc_id"]: row for row in labelled.to_pylist()}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, medium, query):
    assert_results_equal(query(spark, medium), run_sql(medium, SQL_BY_QUERY[query]))


@pytest.mark.parametrize("size", [0, 2])
@pytest.mark.parametrize("query", queries.JOBS, ids=lambda query: query.__name__)
def test_returns_one_row_per_id_when_other_columns_are_null(spark, query, size):
    null_column_counts = {"documents": 4, "labels": 2, "benchmark": 1, "pages": 2}
    id_only_rows = {
        name: [(row_id, *[None] * count) for row_id in range(size)]
        for name, count in null_column_counts.items()
    }
    assert [
        row[0]
        for row in sorted_rows(query(spark, create_input_tables(spark, **id_only_rows)))
    ] == list(range(size))


def test_language_accuracy_on_held_out_documents(spark, medium, documents):
    result = collect_by_id(queries.document_languages(spark, medium))
    held_out = {
        doc_id for doc_id in documents if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    assert {
        doc_id for doc_id, row in result.items() if row["held_out"]
    } == held_out and len(result) == len(documents)
    assert (
        np.mean(
            [
                result[doc_id]["lang_pred"] == documents[doc_id]["lang"]
                for doc_id in held_out
            ]
        )
        >= 0.99
    )
    assert np.mean([result[doc_id]["accepted"] for doc_id in held_out]) >= 0.95


def test_detects_held_out_toxic_documents(spark, medium, documents):
    result = collect_by_id(queries.document_toxicity(spark, medium))
    confusion = Counter(
        (documents[doc_id]["toxic"], row["predicted"])
        for doc_id, row in result.items()
        if row["held_out"]
    )
    assert len(result) == len(documents)
    assert (
        confusion[1, 1] >= 4 * confusion[1, 0]
        and confusion[0, 0] >= 50 * confusion[0, 1]
        and confusion[1, 1] > 0
    )


def test_secret_spans_and_digests_match_reference(spark, medium, documents):
    result = collect_by_id(queries.document_secrets(spark, medium))
    for doc_id, document in documents.items():
        spans, row = (
            test_secret_scan.find_reference_spans(document["text"], whole_matches=True),
            result[doc_id],
        )
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row["spans"].split(","))
        assert Counter(
            {kind: row[f"n_{kind}"] for kind in ("assign", "access", "hex")}
        ) == Counter(s[0] for s in spans)


def test_assignment_span_starts_at_key_name(spark):
    # These credentials are fake test data.
    expected_spans = {
        f"é😀 Token = '{'ab' * 12}'": "assign:3:36,hex:12:36",
        f"AKIA{'0' * 16}SECRET:abcdef": "access:0:26,assign:20:33",
        "\ufeff\x00passwd=short apikey=longer": "assign:15:28",
        "to\u212aen=abcdef": "",
        None: "",
    }
    inputs = create_input_tables(
        spark,
        documents=[
            (doc_id, text, None, None, None)
            for doc_id, text in enumerate(expected_spans)
        ],
    )
    result = collect_by_id(queries.document_secrets(spark, inputs))
    for doc_id, spans in enumerate(expected_spans.values()):
        assert (
            ",".join(
                span
                for span in result[doc_id]["spans"].split(",")
                if not span.startswith("random")
            )
            == spans
        )
        assert (
            result[doc_id]["base_sha256"] == hashlib.sha256(spans.encode()).hexdigest()
        )


def test_quality_signals_and_filter_decisions(spark, medium, documents):
    result = collect_by_id(queries.document_quality(spark, medium))
    for doc_id, document in documents.items():
        signals, row = (
            test_quality.compute_reference_signals(document["text"]),
            result[doc_id],
        )
        assert all(row[name] == signals[name] for name in signals.keys() & row.keys())
        assert row["base_failed"] == (
            signals["n_words"] < 10
            or 5 * signals["n_repeat_words"] > signals["n_words"]
        )
    confusion = Counter(
        (documents[doc_id]["quality"], row["kept"])
        for doc_id, row in result.items()
        if not row["base_failed"]
    )
    assert (
        confusion[1, False] <= 0.05 * confusion[1, True]
        and confusion[0, False] > confusion[0, True]
    )


def test_balanced_shards_match_brute_force(spark, medium, documents):
    encoded = {
        doc_id: document["text"].encode() for doc_id, document in documents.items()
    }
    sort_keys = sorted(
        (zlib.crc32(text), len(text) + 1, doc_id) for doc_id, text in encoded.items()
    )
    assignments = test_sharding.brute_force_sharding(
        [size for _, size, _ in sort_keys], 16
    )
    expected = [
        (doc_id, size, checksum, "bytes", shard, slot, None)
        for (checksum, _, doc_id), (size, shard, slot) in zip(sort_keys, assignments)
    ]
    assert sorted_rows(queries.balanced_shards(spark, medium)) == sorted(expected)


def test_detects_verbatim_benchmark_items(spark, medium, documents):
    items = pq.read_table(f"{medium}/benchmark.parquet").to_pylist()
    exact_matches = {
        (doc_id, item["item_id"])
        for doc_id, document in documents.items()
        for item in items
        if item["text"] in document["text"]
    }
    result = collect_by_id(queries.benchmark_contamination(spark, medium))
    detected = {
        (doc_id, leak["item_id"])
        for doc_id, row in result.items()
        for leak in row["leaks"]
    }
    assert (
        len(result) == len(documents)
        and exact_matches <= detected
        and 0 < len(detected) <= 1.2 * len(exact_matches)
    )


def test_expected_domain_tokens_match_tempered_targets(spark, medium, documents):
    result = collect_by_id(queries.domain_mixture(spark, medium)).values()
    doc_counts = Counter(
        document["lang"]
        for document in documents.values()
        if document["quality"] is not None
    )
    scale = sum(row["n_tokens"] for row in result) / sum(
        count**0.5 for count in doc_counts.values()
    )
    for language, count in doc_counts.items():
        expected_tokens = sum(
            row["rate"] * row["n_tokens"] * dict(row["domains"])[language]
            for row in result
        )
        assert expected_tokens == pytest.approx(scale * count**0.5, rel=1e-3)


def test_cli_runs_query(spark, small, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "sys.argv",
        [
            "martloom.llm",
            "common_line_removal",
            "--inputs",
            small,
            "--output",
            str(tmp_path),
        ],
    )
    runpy.run_module("martloom.llm", run_name="__main__")
    assert_results_equal(
        spark.read.parquet(str(tmp_path / "common_line_removal")),
        run_sql(small, sql.COMMON_LINE_REMOVAL),
    )
