"""Tests for secret detection and redaction. All credentials in this file are fake and grant no access."""

from __future__ import annotations

import random
import re
import string

import numpy as np
import pyarrow as pa
import pytest

from martloom.llm.secret_scan import (
    MIN_LOG_RATIO,
    bootstrap_samples,
    find_secrets,
    fit_secret_model,
    redact_secrets,
)
from martloom.llm.tables import read_corpus_table
from tests.compare import sorted_rows
from tests.llm.corpora import (
    collect_by_id,
    generate_text,
    table,
    add_conflicting_columns,
    words,
)

HEX_TOKEN = "0123456789abcdef" * 2
FAKE_AWS_ACCESS_KEY = "AKIA" + "MADEUP0123456789"
HIGH_ENTROPY_TOKEN = "q7Zx9LmK2vB8nT4wYc6RdH1p"


def find_reference_spans(
    text: str | None, *, whole_matches: bool = False
) -> list[tuple]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match.group(group)) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_spans_by_id(scanned) -> dict:
    return {
        doc_id: [(s["kind"], s["start"], s["end"]) for s in row["secrets"]]
        for doc_id, row in collect_by_id(scanned).items()
    }


def compute_flagged_fraction(model, tokens: list[str]) -> float:
    return np.mean(
        model.score(pa.array(tokens)) / [len(token) for token in tokens]
        >= MIN_LOG_RATIO
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    return fit_secret_model(
        bootstrap_samples(
            table(
                spark,
                [(doc_id, generate_text(rng, 200)) for doc_id in range(40)]
                + [(None, None)],
            )
        )
    )


def test_pattern_spans_match_reference_regexes(spark, model):
    rng = random.Random(2)
    fragments = [
        "token",
        "API_KEY",
        "Passwd",
        "toKen",
        "=",
        ":",
        " ",
        "'",
        '"',
        "ab",
        "é😀",
        "\n",
        HEX_TOKEN,
        HEX_TOKEN[:23],
        FAKE_AWS_ACCESS_KEY,
        FAKE_AWS_ACCESS_KEY[:19],
    ]
    rows = [(doc_id, "".join(rng.choices(fragments, k=30))) for doc_id in range(500)]
    actual = collect_spans_by_id(find_secrets(table(spark, rows), model))
    assert {
        doc_id: [span for span in spans if span[0] != "random"]
        for doc_id, spans in actual.items()
    } == {doc_id: find_reference_spans(text) for doc_id, text in rows}


def test_markov_model_distinguishes_unseen_keys_from_identifiers(model):
    rng = random.Random(3)
    alphabets = [
        string.ascii_letters + string.digits,
        string.digits + "ABCDEF",
        string.ascii_lowercase + string.digits,
    ]
    keys = ["".join(rng.choices(alphabet, k=24)) for alphabet in alphabets * 200]
    styles = [
        "_".join,
        "-".join,
        "/".join,
        "".join,
        lambda parts: "".join(map(str.title, parts)),
    ]
    identifiers = [style(words(rng, 4)) for style in styles * 100] + [
        str(rng.randrange(10**18)) for _ in range(100)
    ]
    assert compute_flagged_fraction(model, keys) >= 0.98
    assert compute_flagged_fraction(model, identifiers) <= 0.01


def test_model_ignores_other_language_identifiers_dates_and_placeholders(spark, small):
    trained_model = fit_secret_model(
        bootstrap_samples(read_corpus_table(spark, small, "documents"))
    )
    non_secrets = [
        "getUserAccountSettings",
        "x86_64-unknown-linux-gnu",
        "2024-01-15T103000Z",
        "-" * 30,
        "X" * 24,
        "0" * 16,
    ]
    assert compute_flagged_fraction(trained_model, non_secrets) == 0


def test_model_only_adds_spans_not_matched_by_patterns(spark, model):
    rows = [
        (1, f"é😀 {HIGH_ENTROPY_TOKEN} skol_fjord_torvik_halsen"),
        (2, f"token = '{HIGH_ENTROPY_TOKEN}'"),
        (3, f"secret:{HEX_TOKEN}"),
    ]
    assert collect_spans_by_id(find_secrets(table(spark, rows), model)) == {
        1: [("random", 3, 27)],
        2: [("assign", 9, 33)],
        3: [("assign", 7, 39), ("hex", 7, 39)],
    }


def test_redaction_handles_edge_case_rows(spark, model):
    filler = "skol " * 400_000
    rows = [
        (1, None),
        (2, ""),
        (3, f"{filler}{FAKE_AWS_ACCESS_KEY}"),
        (None, f"😀 token={HEX_TOKEN}, {HIGH_ENTROPY_TOKEN}."),
        (5, HEX_TOKEN),
        (5, HEX_TOKEN),
    ]
    redacted = redact_secrets(
        find_secrets(add_conflicting_columns(table(spark, rows), "secrets"), model),
        mask="#",
    )
    expected = [
        (None, "😀 token=#, #."),
        (1, None),
        (2, ""),
        (3, f"{filler}#"),
        (5, "#"),
        (5, "#"),
    ]
    assert sorted_rows(redacted.select("doc_id", "text")) == expected
    assert find_secrets(table(spark, []), model).count() == 0


def test_only_patterns_match_without_training_samples(spark):
    untrained_model = fit_secret_model(bootstrap_samples(table(spark, [])))
    assert collect_spans_by_id(
        find_secrets(
            table(spark, [(1, f"{HEX_TOKEN} {HIGH_ENTROPY_TOKEN}")]), untrained_model
        )
    ) == {1: [("hex", 0, 32)]}


def test_fit_handles_nulls_in_labelled_samples(spark):
    rows = [("abab", 1), ("cdcd", 0), ("", 0), (None, 1), ("cdcd", None), ("é", 0)]
    trained_model = fit_secret_model(table(spark, rows, "token string, secret int"))
    assert np.sign(trained_model.score(pa.array(["ababab", "cdcdcd"]))).tolist() == [
        1,
        -1,
    ]
