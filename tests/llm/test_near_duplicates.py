"""Tests for near-duplicate grouping against a brute-force all-pairs comparison."""

from __future__ import annotations

import itertools
import random
import re
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from martloom.llm import near_duplicates
from martloom.llm.components import connected_components
from martloom.llm.minhash import (
    HASHES_PER_BATCH,
    Shingles,
    SimilarityConfig,
    prune_candidate_pairs,
)
from martloom.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.compare import sorted_rows
from tests.llm.corpora import generate_text, table, add_conflicting_columns, words


def get_shingles(text: str | None) -> set:
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return (
        {tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))}
        if tokens
        else set()
    )


def brute_force_near_duplicates(rows: list[tuple], threshold: str) -> list[tuple]:
    shingles = {doc_id: get_shingles(text) for doc_id, text in rows}
    components = {doc_id: doc_id for doc_id in shingles}
    for a, b in itertools.combinations(shingles, 2):
        if shingles[a] and Fraction(
            len(shingles[a] & shingles[b]), len(shingles[a] | shingles[b])
        ) >= Fraction(threshold):
            low, high = sorted((components[a], components[b]))
            components = {
                doc_id: low if root == high else root
                for doc_id, root in components.items()
            }
    return sorted(
        (doc_id, len(shingles[doc_id]), root, root == doc_id, 1)
        for doc_id, root in components.items()
    )


def apply_random_edits(
    rng: random.Random, original: list[str], num_edits: int
) -> list[str]:
    edited = list(original)
    for pos in rng.sample(range(len(edited)), num_edits):
        edited[pos] = f"new{rng.randrange(10**9)}"
    return edited


def assign_random_ids(rng: random.Random, texts: list[list[str]]) -> list[tuple]:
    return list(zip(rng.sample(range(-1000, 10**6), len(texts)), map(" ".join, texts)))


@pytest.mark.parametrize("tile_shingles", [near_duplicates.TILE_SHINGLES, 3000])
def test_groups_match_brute_force(spark, configure, monkeypatch, tile_shingles):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(near_duplicates, "TILE_SHINGLES", tile_shingles)
    rng = random.Random(1)
    base = words(rng, 150)
    shared_prefix = words(rng, 80)
    long_text = words(rng, 400)
    variants = [apply_random_edits(rng, base, rng.randint(1, 3)) for _ in range(70)]
    sliding_windows = [long_text[start : start + 100] for start in range(0, 300, 7)]
    prefixed = [shared_prefix + words(rng, rng.randint(2, 30)) for _ in range(50)]
    prefixed_variants = [apply_random_edits(rng, text, 1) for text in prefixed[:15]]
    rows = assign_random_ids(
        rng,
        variants
        + sliding_windows
        + prefixed
        + prefixed_variants
        + [variants[0]] * 40
        + [words(rng, 60) for _ in range(20)],
    )
    assert sorted_rows(
        find_near_duplicate_groups(table(spark, rows), similarity=0.85)
    ) == brute_force_near_duplicates(rows, "0.85")


def test_large_clusters_and_shared_passages_avoid_cross_tile_comparison(
    spark, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "TILE_SHINGLES", 10_000)
    monkeypatch.setattr(near_duplicates, "_tiles_across", None)
    rng = random.Random(2)
    base = words(rng, 200)
    shared_prefix = words(rng, 60)
    variants = [base] + [
        apply_random_edits(rng, base, rng.randint(1, 7)) for _ in range(300)
    ]
    rows = assign_random_ids(
        rng, variants + [shared_prefix + words(rng, 30) for _ in range(300)]
    )
    assert sorted_rows(
        find_near_duplicate_groups(table(spark, rows))
    ) == brute_force_near_duplicates(rows, "0.8")


def test_handles_edge_case_rows_and_pair_at_threshold(spark):
    long_text = generate_text(random.Random(3), 200_000)
    eight_words = "a b c d e f g h"
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Two Words"),
        (5, "two\twords "),
        (6, "É"),
        (7, "é"),
        (8, eight_words),
    ]
    rows += [
        (9, f"{eight_words} i"),
        (10, "x y a b c d e f g h"),
        (11, long_text),
        (12, f"{long_text} end"),
        (13, long_text[: len(long_text) // 2]),
    ]
    documents = add_conflicting_columns(
        table(spark, [*rows, rows[3], rows[4], (None, eight_words)]),
        "kept",
        "component_id",
    )
    row_counts = {4: 2, 5: 2}
    assert sorted_rows(find_near_duplicate_groups(documents)) == [
        (*row[:4], row_counts.get(row[0], 1))
        for row in brute_force_near_duplicates(rows, "0.8")
    ]
    deduplicated = drop_near_duplicates(documents)
    assert deduplicated.columns == documents.columns
    assert sorted_rows(deduplicated.select("doc_id", "kept")) == [
        (doc_id, "mine") for doc_id in (None, 1, 2, 3, 4, 6, 7, 8, 10, 11, 13)
    ]


def test_rows_with_same_id_count_as_one_document(spark):
    assert (
        len(
            sorted_rows(
                drop_near_duplicates(table(spark, [(1, "first"), (1, "second")]))
            )
        )
        == 1
    )


def test_handles_empty_input(spark):
    assert drop_near_duplicates(table(spark, [])).count() == 0


def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs_early():
    config = SimilarityConfig.at_least(0.8, 5, miss_probability=0.02)
    rng = np.random.default_rng(0)
    pairs = np.arange(40_000).reshape(-1, 2)

    def simulate_pruning(similarity: float) -> tuple[int, int]:
        batches = []

        def generate_signatures(batch: int) -> np.ndarray:
            batches.append(batch)
            hashes = np.zeros((2 * len(pairs), HASHES_PER_BATCH), bool)
            hashes[::2] = rng.random((len(pairs), HASHES_PER_BATCH)) > similarity
            return hashes

        return len(prune_candidate_pairs(pairs, generate_signatures, config)), len(
            batches
        )

    assert simulate_pruning(0.8)[0] >= 0.99 * len(pairs)
    assert simulate_pruning(0.5)[0] == 0
    assert simulate_pruning(0.1) == (0, 1)


def test_minhash_estimates_jaccard_similarity():
    tokens = words(random.Random(4), 400)
    left = " ".join(tokens[:300])
    right = " ".join(tokens[100:])
    signatures = Shingles.of(pa.array([left, right]), 5).minima(0, 4000)
    jaccard = len(get_shingles(left) & get_shingles(right)) / len(
        get_shingles(left) | get_shingles(right)
    )
    assert (signatures[0] == signatures[1]).mean() == pytest.approx(jaccard, abs=0.03)


def test_connected_components_on_shuffled_path_and_large_star_graphs(spark):
    path_nodes = random.Random(5).sample(range(60), 60)
    edges = (
        list(itertools.pairwise(path_nodes))
        + [(500, leaf) for leaf in range(100, 400)]
        + [(7000, 7000)]
    )
    expected = [(node, 0) for node in range(1, 60)] + [
        (node, 100) for node in [*range(101, 400), 500]
    ]
    assert (
        sorted_rows(connected_components(table(spark, edges, "a bigint, b bigint")))
        == expected
    )


@pytest.mark.parametrize(
    "settings", [{"similarity": 0}, {"miss_probability": 0}, {"shingle_words": 0}]
)
def test_rejects_invalid_settings(spark, settings):
    with pytest.raises(ValueError):
        find_near_duplicate_groups(table(spark, []), **settings)
