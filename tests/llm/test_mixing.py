"""Tests for domain mixing: sampling rates against closed-form solutions, and the resampled corpus."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from martloom.llm.classifier import fit_classifier
from martloom.llm.mixing import (
    fit_mixture,
    mix_documents,
    tempered_weights,
    with_copies,
)
from tests.compare import sorted_rows
from tests.llm.corpora import generate_text, table, add_conflicting_columns

DOMAINS = ("a", "b", "c")
LANGUAGE_DOCS_SCHEMA = "doc_id bigint, text string, lang string"


@pytest.fixture(scope="module")
def soft(spark):
    """Return random token counts, domain posteriors, and a DataFrame containing both."""
    rng = np.random.default_rng(1)
    token_counts = rng.integers(1, 200, 3000)
    posteriors = rng.dirichlet([1.2, 0.4, 0.2], 3000)
    memberships = pa.table(
        {
            "doc_id": np.arange(3000),
            "n_tokens": token_counts,
            "posteriors": posteriors.tolist(),
        }
    )
    return token_counts, posteriors, spark.createDataFrame(memberships)


def test_unclipped_rates_match_minimum_norm_solution(soft):
    token_counts, posteriors, memberships = soft
    mixture = fit_mixture(memberships, DOMAINS, {"a": 6, "b": 2.5, "c": 1.5})
    sqrt_counts = np.sqrt(token_counts)
    rate_deltas = (
        np.linalg.lstsq(
            posteriors.T * sqrt_counts, mixture.wanted - token_counts @ posteriors
        )[0]
        / sqrt_counts
    )
    assert mixture.rates(posteriors) == pytest.approx(1 + rate_deltas, abs=1e-6)


def test_meets_targets_with_rates_clipped_at_both_bounds(soft):
    token_counts, posteriors, memberships = soft
    mixture = fit_mixture(
        memberships, DOMAINS, {"a": 0.35, "b": 0.35, "c": 0.3}, size=0.8, max_rate=3
    )
    _, rates, copies = np.array(
        sorted_rows(
            with_copies(memberships, mixture).select("doc_id", "rate", "copies")
        )
    ).T
    target_tokens = 0.8 * token_counts.sum() * np.array([0.35, 0.35, 0.3])
    assert (rates.min(), rates.max()) == (0, 3) and np.abs(copies - rates).max() < 1
    assert rates * token_counts @ posteriors == pytest.approx(target_tokens, rel=1e-3)
    assert copies * token_counts @ posteriors == pytest.approx(target_tokens, rel=0.05)


def test_infeasible_targets_warn_and_return_closest_mixture(spark, caplog):
    rows = [
        (1, 90, [1.0, 0.0]),
        (2, 10, [0.0, 1.0]),
        (3, None, [0.0, 1.0]),
        (4, 50, None),
    ]
    memberships = spark.createDataFrame(
        rows, "doc_id bigint, n_tokens bigint, posteriors array<double>"
    )
    mixture = fit_mixture(memberships, ["a", "b"], {"a": 1, "b": 1}, max_rate=2)
    assert mixture.expected == pytest.approx([50, 20])
    assert "misses its targets" in caplog.text


def test_mixed_corpus_matches_target_proportions(spark):
    rng = random.Random(2)
    languages = rng.choices(["north", "south", "east"], [7, 2, 1], k=1500)
    rows = [
        (doc_id, generate_text(rng, 20, language), language)
        for doc_id, language in enumerate(languages)
    ]
    edge_cases = [(-1, None, None), (-2, "", None), (None, "skol", None), rows[0]]
    documents = add_conflicting_columns(
        table(spark, rows + edge_cases, LANGUAGE_DOCS_SCHEMA),
        "copies",
        "rate",
        "posteriors",
    )
    classifier = fit_classifier(
        documents, documents.filter("doc_id < 300"), F.col("lang")
    )
    mixed = mix_documents(documents, classifier, {"north": 1, "south": 1})
    assert mixed.columns == documents.columns
    counts = Counter(
        language
        for (language,) in sorted_rows(mixed.filter("copies = 'mine'").select("lang"))
    )
    assert counts["north"] == pytest.approx(750, rel=0.06) and counts[
        "south"
    ] == pytest.approx(750, rel=0.06)
    assert counts["east"] <= 2


def test_mixing_is_noop_without_domains_or_documents(spark):
    documents = table(
        spark,
        [(1, None, None), (2, "skol " * 400_000, None), (3, "a", None), (3, "a", None)],
        LANGUAGE_DOCS_SCHEMA,
    )
    classifier = fit_classifier(documents, documents, F.col("lang"))
    assert sorted_rows(mix_documents(documents, classifier, {})) == sorted_rows(
        documents
    )
    assert mix_documents(documents.limit(0), classifier, {}).count() == 0


@pytest.mark.parametrize("weights", [{"z": 1}, {"a": -1, "b": 2}, {"a": 0}])
def test_rejects_invalid_weights(soft, weights):
    with pytest.raises(ValueError):
        fit_mixture(soft[2], DOMAINS, weights)


def test_tempered_weights():
    assert tempered_weights({"a": 900, "b": 100}, 0.5) == {"a": 0.75, "b": 0.25}
