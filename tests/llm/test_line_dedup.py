"""Tests for line-level deduplication against a pure-Python reference."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from martloom.llm.line_dedup import drop_common_lines
from tests.compare import get_physical_plan, sorted_rows
from tests.llm.corpora import table, add_conflicting_columns


def brute_force_line_dedup(rows: list[tuple], min_documents: int) -> list[tuple]:
    doc_lines = {doc_id: text.split("\n") for doc_id, text in rows}
    doc_freq = Counter(
        key
        for lines in doc_lines.values()
        for key in {line.encode().strip().lower() for line in lines}
        if key
    )
    retained = {
        doc_id: [
            line
            for line in lines
            if doc_freq[line.encode().strip().lower()] < min_documents
        ]
        for doc_id, lines in doc_lines.items()
    }
    return [
        (
            doc_id,
            "\n".join(retained[doc_id]),
            len(lines),
            len(lines) - len(retained[doc_id]),
        )
        for doc_id, lines in doc_lines.items()
    ]


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_line_dedup_matches_brute_force(spark, configure, broadcast_limit):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    rng = random.Random(1)
    stems = ["menu", "MENU", "É a", "É A", "é a", "\xa0menu", "", "İ", "i"]
    padding = ["", "", " ", "\t\r", "\x0b\x0c"]

    def generate_line() -> str:
        return (
            rng.choice(padding)
            + rng.choice(stems)
            + rng.choice(["", str(rng.randrange(9))])
            + rng.choice(padding)
        )

    rows = [
        (doc_id, "\n".join(generate_line() for _ in range(rng.randint(1, 12))))
        for doc_id in range(150)
    ]
    cleaned = drop_common_lines(table(spark, rows), min_documents=10)
    assert sorted_rows(cleaned) == brute_force_line_dedup(rows, 10)
    assert "Python" not in get_physical_plan(cleaned)


def test_line_frequency_counts_distinct_documents(spark):
    rows = [
        (1, "echo\necho\necho\ntwice"),
        (2, "copied"),
        (2, "copied"),
        (2, "copied"),
        (3, "twice\nthrice"),
    ]
    rows += [
        (None, "thrice\na"),
        (None, "b\nthrice"),
        (4, None),
        (5, ""),
        (6, "\n"),
        (7, " "),
    ]
    cleaned = drop_common_lines(
        add_conflicting_columns(table(spark, rows), "n_lines"), min_documents=3
    )
    assert sorted_rows(
        cleaned.filter("line = 'mine'").select("doc_id", "text", "n_lines", "n_dropped")
    ) == [
        (None, "a", 2, 1),
        (None, "b", 2, 1),
        (1, "echo\necho\necho\ntwice", 4, 0),
        *[(2, "copied", 1, 0)] * 3,
        (3, "twice", 2, 1),
        (4, "", 1, 0),
        (5, "", 1, 0),
        (6, "\n", 2, 0),
        (7, " ", 1, 0),
    ]


def test_handles_document_with_many_lines(spark):
    rows = [(1, "\n".join(f"own {i}\nfooter" for i in range(100_000))), (2, "Footer")]
    assert sorted_rows(
        drop_common_lines(table(spark, rows), min_documents=2)
    ) == brute_force_line_dedup(rows, 2)


def test_handles_empty_input(spark):
    assert drop_common_lines(table(spark, [])).count() == 0
