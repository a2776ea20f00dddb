"""Tests for benchmark decontamination against a reference Levenshtein distance."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from martloom.llm.cgk import CGKEmbeddings
from martloom.llm.decontamination import (
    INDEX_BYTES,
    drop_contaminated,
    flag_contamination,
)
from martloom.llm.leak_search import ItemIndex, Tolerance, find_closest_passage
from martloom.llm.texts import split_normalized_words
from tests.compare import sorted_rows
from tests.llm.corpora import (
    collect_by_id,
    generate_text,
    table,
    add_conflicting_columns,
    words,
)

ITEMS_SCHEMA = "item_id bigint, text string"
QUESTION = "Which of the seven rivers is the longest, and why?"


def edit_distance(item: list, text: list, *, anywhere: bool) -> int:
    costs = [0 if anywhere else j for j in range(len(text) + 1)]
    for i, item_word in enumerate(item, start=1):
        prev_costs, costs = costs, [i]
        for j, text_word in enumerate(text):
            costs.append(
                min(
                    prev_costs[j] + (item_word != text_word),
                    prev_costs[j + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return min(costs) if anywhere else costs[-1]


def apply_random_edits(
    rng: random.Random, item: list[str], num_edits: int
) -> list[str]:
    edited = list(item)
    for _ in range(num_edits):
        pos = rng.randrange(len(edited))
        edited[pos : pos + 1] = rng.choice(
            [[], words(rng, 1), [edited[pos], *words(rng, 1)]]
        )
    return edited


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=8),
    st.lists(st.integers(0, 3), max_size=20),
)
def test_closest_passage_minimizes_edit_distance(item, text):
    edits, start, end = find_closest_passage(item, text, len(item))
    assert (
        edits
        == edit_distance(item, text, anywhere=True)
        == edit_distance(item, text[start:end], anywhere=False)
    )


def test_word_normalization_ignores_case_punctuation_and_unicode_form():
    tokens = split_normalized_words(
        pa.array(["STRASSE, straße; é-É", "", "?!", "漢字ab 4x"])
    )
    decoded = [
        word.decode("utf-32-le")
        for word in tokens.vocabulary.take(tokens.ids).to_pylist()
    ]
    assert decoded == ["strasse", "strasse", "é", "é", "漢", "字", "ab", "4x"]
    assert tokens.row.tolist() == [0, 0, 0, 0, 3, 3, 3, 3]


def test_cgk_embedding_maps_shift_to_small_hamming_distance():
    window = np.arange(1, 201)
    shifted = np.append(999, window[:-1])
    unrelated = window + 1000
    embeddings = CGKEmbeddings.draw(200, np.random.default_rng(0)).embed(
        np.stack([window, shifted, unrelated])
    )
    assert np.median((embeddings[..., 0] != embeddings[..., 1]).mean(axis=0)) < 0.1
    assert (embeddings[..., 0] != embeddings[..., 2]).mean() > 0.9


def test_recall_meets_target_at_max_allowed_edits():
    rng = random.Random(1)
    tolerance = Tolerance(excerpt_words=None)
    items = [words(rng, length) for length in (5, 9, 15, 16, 25, 40, 60, 200)]
    leaked_ids = [rng.randrange(len(items)) for _ in range(800)]
    variants = [
        apply_random_edits(rng, items[item_id], tolerance.edits(len(items[item_id])))
        for item_id in leaked_ids
    ]
    texts = [
        words(rng, rng.randint(0, 9)) + variant + words(rng, rng.randint(0, 9))
        for variant in variants
    ]
    index = ItemIndex.build(pa.array(map(" ".join, items)), tolerance)
    matches = {
        (row, item) for row, item, *_ in index.search(pa.array(map(" ".join, texts)))
    }
    assert index.recall >= tolerance.recall
    assert matches <= set(enumerate(leaked_ids)) and len(
        matches
    ) >= tolerance.recall * len(leaked_ids)


@pytest.mark.parametrize("index_bytes", [INDEX_BYTES, 500])
def test_leaks_match_brute_force(spark, index_bytes):
    rng = random.Random(2)
    tolerance = Tolerance(excerpt_words=None)
    items = [words(rng, length) for length in (10, 20, 21, 30, 45, 46)]
    texts = [
        words(rng, 20) + apply_random_edits(rng, item, edits) + words(rng, 5)
        for item in items
        for edits in (0, 1, 2, 9)
    ]
    texts += [items[0] + items[3], items[4][:20], words(rng, 100)]
    distances = {
        (i, j): edit_distance(item, text, anywhere=True)
        for i, text in enumerate(texts)
        for j, item in enumerate(items)
    }
    documents = table(spark, list(enumerate(map(" ".join, texts))))
    benchmark = table(spark, list(enumerate(map(" ".join, items))), ITEMS_SCHEMA)
    flagged = collect_by_id(
        flag_contamination(
            documents, benchmark, tolerance=tolerance, index_bytes=index_bytes
        )
    )
    actual = {
        (doc_id, leak["item_id"]): leak["edits"]
        for doc_id, row in flagged.items()
        for leak in row["leaks"]
    }
    assert actual == {
        pair: edits
        for pair, edits in distances.items()
        if edits <= tolerance.edits(len(items[pair[1]]))
    }


def test_excerpt_of_long_item_is_flagged_at_13_words_but_not_12():
    rng = random.Random(4)
    item = [f"word{i}" for i in range(60)]
    quotes = [
        item[start : start + length] for length in (13, 12) for start in range(48)
    ] + [item[:30] + item]
    texts = [words(rng, 7) + quote + words(rng, 7) for quote in quotes]
    matches = ItemIndex.build(pa.array([" ".join(item)]), Tolerance()).search(
        pa.array(map(" ".join, texts))
    )
    assert matches == [
        *[(row, 0, True, 3, 7, 20) for row in range(48)],
        (96, 0, False, 0, 37, 97),
    ]


def test_handles_edge_case_documents_and_items(spark):
    long_text = (
        f"{generate_text(random.Random(3), 1000)} " * 300
        + QUESTION.upper().replace(" ", "!! ")
    )
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, QUESTION * 2),
        (4, QUESTION * 2),
        (None, QUESTION),
        (None, "yes"),
    ]
    documents = add_conflicting_columns(table(spark, rows), "leaks", "item_id")
    benchmark = table(
        spark,
        [
            (1, QUESTION),
            (1, QUESTION),
            (None, QUESTION),
            (2, None),
            (3, ""),
            (4, "yes"),
        ],
        ITEMS_SCHEMA,
    )
    flagged = flag_contamination(documents, benchmark)
    assert sorted_rows(
        flagged.selectExpr("doc_id", "contaminated", "string(leaks)")
    ) == [
        (None, False, "[]"),
        (None, True, "[{null, false, 0, 0, 10}, {1, false, 0, 0, 10}]"),
        (1, False, "[]"),
        (2, False, "[]"),
        (3, True, "[{null, false, 0, 300000, 300010}, {1, false, 0, 300000, 300010}]"),
        *[(4, True, "[{null, false, 0, 0, 10}, {1, false, 0, 0, 10}]")] * 2,
    ]
    cleaned = drop_contaminated(documents, benchmark)
    assert cleaned.columns == documents.columns
    assert sorted_rows(cleaned.select("doc_id", "text", "leaks")) == [
        (None, "yes", "mine"),
        (1, None, "mine"),
        (2, "", "mine"),
    ]


def test_handles_empty_tables(spark):
    assert (
        drop_contaminated(
            table(spark, [(1, QUESTION)]), table(spark, [], ITEMS_SCHEMA)
        ).count()
        == 1
    )
    assert (
        flag_contamination(
            table(spark, []), table(spark, [(1, QUESTION)], ITEMS_SCHEMA)
        ).count()
        == 0
    )


@pytest.mark.parametrize("limit", [64, 333, 2000])
def test_search_finds_matches_across_chunk_boundaries(limit):
    rng = random.Random(20)
    item = words(rng, 40)
    quote = [*item[:20], "inserted", *item[20:]]
    texts = pa.array(
        [
            "\n".join(words(rng, offset) + quote + words(rng, 60))
            for offset in range(0, 300, 7)
        ]
    )
    index = ItemIndex.build(pa.array([" ".join(item)]), Tolerance())
    assert index.search(texts, limit) == [
        (row, 0, False, 1, 7 * row, 7 * row + 41) for row in range(len(texts))
    ]


def test_peak_memory_does_not_grow_with_text_length():
    rng = random.Random(21)
    item = generate_text(rng, 30)
    filler = f"{generate_text(rng, 10_000)} "
    index = ItemIndex.build(pa.array([item]), Tolerance())

    def measure_peak_memory(repeats):
        texts = pa.array([filler * repeats + item])
        tracemalloc.start()
        try:
            assert index.search(texts) == [
                (0, 0, False, 0, 10_000 * repeats, 10_000 * repeats + 30)
            ]
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert measure_peak_memory(400) < 1.2 * measure_peak_memory(50)
