"""Tests for text signals against a pure-Python reference, and for the quality cutoffs' false rejection bound."""

from __future__ import annotations

import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from martloom.llm.binomial import binomial_cdf, clopper_pearson_upper_bound
from martloom.llm.quality import apply_quality_rules, calibrate_cutoffs
from martloom.llm.text_signals import SIGNALS, with_text_signals
from tests.compare import sorted_rows
from tests.llm.corpora import (
    collect_by_id,
    generate_text,
    table,
    add_conflicting_columns,
    words,
)

LABELLED_DOCS_SCHEMA = "doc_id bigint, text string, lang string, quality int"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def compute_reference_signals(text: str | None) -> dict[str, int]:
    tokens = re.findall(WORD_PATTERN, text or "")
    characters = "".join(tokens)
    lines = [line for line in (text or "").split("\n") if re.search(WORD_PATTERN, line)]
    ngrams = [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    return {
        "n_words": len(tokens),
        "word_chars": len(characters),
        "n_symbols": sum(character in "#*$%&|<>" for character in characters),
        "n_letters": sum(map(str.isalpha, characters)),
        "n_capitals": sum(map(str.isupper, characters)),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                start + offset
                for start, ngram in enumerate(ngrams)
                if ngram_counts[ngram] > 1
                for offset in range(5)
            }
        ),
        "n_echo_words": sum(
            left == right for left, right in itertools.pairwise(tokens)
        ),
    }


def generate_text_with_uppercase(rng: random.Random, uppercase_rate: float) -> str:
    return " ".join(
        word.upper() if rng.random() < uppercase_rate else word
        for word in words(rng, rng.randint(30, 90))
    )


def generate_labelled_rows(
    rng: random.Random, stratum_sizes: dict[str | None, int]
) -> list[tuple]:
    """Generate labelled rows where low-quality texts have more uppercase words on average.

    The two classes overlap, and high-quality texts in the "loud" stratum also have many uppercase words.
    """
    labels = [
        (stratum, i % 2) for stratum, size in stratum_sizes.items() for i in range(size)
    ]
    uppercase_rates = [
        rng.uniform(0, 0.3) + 0.2 * (1 - quality) + 0.4 * (stratum == "loud")
        for stratum, quality in labels
    ]
    return [
        (doc_id, generate_text_with_uppercase(rng, rate), *label)
        for doc_id, (rate, label) in enumerate(zip(uppercase_rates, labels))
    ]


@pytest.fixture(scope="module")
def cutoffs(spark):
    rows = generate_labelled_rows(
        random.Random(1), {"calm": 2000, "loud": 2000, None: 2000, "rare": 40}
    )
    duplicates = [rows[-1]] * 500
    return calibrate_cutoffs(
        with_text_signals(
            table(
                spark,
                [*rows, *duplicates, (None, None, None, None)],
                LABELLED_DOCS_SCHEMA,
            )
        )
    )


def test_signals_match_python_reference(spark):
    rng = random.Random(2)
    fragments = [
        "a ",
        "a ",
        "b ",
        "a b ",
        "É#",
        "\n",
        "\n",
        " ",
        "\t\r",
        "\x0b",
        "\x1c",
        "\xa0",
        "😀|",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 80))) for _ in range(300)]
    texts += [
        None,
        "",
        " \n ",
        "a a a a a a",
        generate_text(rng, 200_000) + "\nx y z v w" * 2,
    ]
    actual = collect_by_id(
        with_text_signals(table(spark, list(enumerate(texts)))).select(
            "doc_id", *SIGNALS
        )
    )
    assert actual == {
        doc_id: {"doc_id": doc_id, **compute_reference_signals(text)}
        for doc_id, text in enumerate(texts)
    }


@pytest.mark.parametrize(
    ("successes", "trials", "chance"),
    [(0, 10, 0.3), (3, 10, 0.3), (9, 10, 0.99), (40, 900, 0.05)],
)
def test_binomial_cdf_matches_direct_summation(successes, trials, chance):
    terms = [
        math.comb(trials, k) * chance**k * (1 - chance) ** (trials - k)
        for k in range(successes + 1)
    ]
    assert binomial_cdf(successes, trials, chance) == pytest.approx(
        sum(terms), rel=1e-9
    )


def test_clopper_pearson_upper_bound():
    assert clopper_pearson_upper_bound(0, 59, 0.05) == pytest.approx(
        1 - 0.05 ** (1 / 59)
    )
    assert (
        clopper_pearson_upper_bound(0, 0, 0.05)
        == clopper_pearson_upper_bound(5, 5, 0.05)
        == 1
    )
    assert clopper_pearson_upper_bound(10**6, 10**8, 0.05) == pytest.approx(
        0.01 + 1.645 * math.sqrt(0.01 * 0.99 / 10**8), rel=1e-5
    )


def test_false_rejection_bound_holds_per_stratum_on_held_out_documents(spark, cutoffs):
    rows = generate_labelled_rows(
        random.Random(3), {"calm": 2000, "loud": 2000, None: 2000}
    )
    result = collect_by_id(
        apply_quality_rules(
            with_text_signals(table(spark, rows, LABELLED_DOCS_SCHEMA)), cutoffs
        )
    ).values()

    def compute_rejection_rate(stratum: str | None, quality: int) -> float:
        return np.mean(
            [
                not row["kept"]
                for row in result
                if (row["lang"], row["quality"]) == (stratum, quality)
            ]
        )

    for stratum in ("calm", "loud", None):
        assert compute_rejection_rate(stratum, 1) <= 0.05
        assert compute_rejection_rate(stratum, 0) >= 0.25


def test_risk_bounds_use_bonferroni_correction_and_ignore_duplicates(cutoffs):
    strata = collect_by_id(cutoffs, "stratum")
    assert set(strata) == {"calm", "loud", None}
    for row in strata.values():
        assert row["risk_bound"] == pytest.approx(
            clopper_pearson_upper_bound(row["good_rejected"], row["good"], 0.05 / 4)
        )
        assert row["risk_bound"] <= 0.05


def test_quality_rules_handle_edge_case_rows(spark, cutoffs):
    clean_text = generate_text(random.Random(4), 60)
    rows = [
        (1, None, "calm"),
        (2, "", None),
        (3, "nine words are just one short of the least", "rare"),
    ]
    rows += [
        (4, clean_text.upper(), "calm"),
        (5, clean_text.upper(), "unseen"),
        (None, clean_text, "calm"),
        (7, f"{clean_text} {clean_text}", "rare"),
    ]
    documents = add_conflicting_columns(
        table(spark, rows + rows[4:5], "doc_id bigint, text string, lang string"),
        "kept",
        "n_words",
    )
    result = apply_quality_rules(with_text_signals(documents), cutoffs)
    assert sorted_rows(
        result.select("doc_id", "base_failed", "broken_rules", "kept")
    ) == [
        (None, False, [], True),
        (1, True, [], False),
        (2, True, [], False),
        (3, True, [], False),
        (4, False, ["capitals"], False),
        (5, False, [], True),
        (5, False, [], True),
        (7, True, [], False),
    ]


def test_only_base_rules_apply_without_labels(spark):
    empty_docs = with_text_signals(table(spark, [], LABELLED_DOCS_SCHEMA))
    empty_cutoffs = calibrate_cutoffs(empty_docs)
    uppercase_docs = with_text_signals(
        table(
            spark,
            [(1, generate_text(random.Random(5), 60).upper(), "calm", None)],
            LABELLED_DOCS_SCHEMA,
        )
    )
    assert apply_quality_rules(uppercase_docs, empty_cutoffs).first().kept
    assert apply_quality_rules(empty_docs, empty_cutoffs).count() == 0
