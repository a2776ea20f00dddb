"""Tests for language identification, toxicity scoring and their shared subword classifier."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from martloom.llm.classifier import TextClassifier, TrainingSample, fit_classifier
from martloom.llm.language import fit_language_model, identify_language
from martloom.llm.subwords import BUCKETS, SubwordBags
from martloom.llm.texts import iter_passages
from martloom.llm.toxicity import drop_toxic, fit_toxicity_model, score_toxicity
from tests.compare import get_physical_plan, sorted_rows
from tests.llm.corpora import (
    SYLLABLES,
    collect_by_id,
    generate_text,
    table,
    add_conflicting_columns,
    words,
)

LANGUAGE_DOCS_SCHEMA = "doc_id bigint, text string, lang string"
# Insults made up for the test.
INSULTS = ["blargnitwit", "snorkface", "grubwomble"]


@pytest.fixture(scope="module")
def language_model(spark):
    rng = random.Random(1)
    languages = rng.choices(list(SYLLABLES), [6, 3, 1], k=900)
    rows = [
        (doc_id, generate_text(rng, rng.randint(3, 40), lang), lang)
        for doc_id, lang in enumerate(languages)
    ]
    edge_cases = [
        (900, None, "north"),
        (901, "12 34", "south"),
        (902, "skol", None),
        (None, "skol", "north"),
        rows[0],
    ]
    return fit_language_model(table(spark, rows + edge_cases, LANGUAGE_DOCS_SCHEMA))


@pytest.fixture(scope="module")
def toxicity_model(spark):
    rng = random.Random(2)
    labels = [(doc_id, int(doc_id % 8 == 0)) for doc_id in range(600)]
    texts = [
        (doc_id, " ".join(words(rng, 40) + rng.choices(INSULTS, k=2 * toxic)))
        for doc_id, toxic in labels
    ]
    return fit_toxicity_model(
        table(spark, [*texts, (600, None), texts[0]]),
        table(
            spark,
            [*labels, (600, 0), (601, None), (None, 1), labels[0]],
            "doc_id bigint, toxic int",
        ),
    )


def test_subwords_are_3_to_6_character_ngrams_with_boundary_markers():
    bags = SubwordBags.of(pa.array(["a Héllo", "", "hÉLLO"]))
    assert bags.subwords_per_text.tolist() == [1 + 14, 0, 14]
    assert bags.buckets[1:15].tolist() == bags.buckets[15:].tolist()


def test_gradient_scatter_is_transpose_of_embedding_sum():
    rng = np.random.default_rng(0)
    bags = SubwordBags.of(pa.array(["one two two", "", "three one"]))
    embeddings = rng.normal(size=(2, BUCKETS))
    gradient = rng.normal(size=(2, 3))
    assert (bags.sums(embeddings) * gradient).sum() == pytest.approx(
        (bags.spread(gradient, BUCKETS) * embeddings).sum()
    )


def test_splits_long_texts_into_bounded_passages_without_loss():
    texts = ["short", "word " * 50, "x" * 95, "", "end", "é語😀" * 20, "line-of\n" * 9]
    passages = [
        pair
        for row_indices, block in iter_passages(pa.array(texts), 20)
        for pair in zip(row_indices, block.to_pylist())
    ]
    assert [
        "".join(passage for row_index, passage in passages if row_index == i)
        for i in range(7)
    ] == texts
    assert max(len(passage.encode()) for _, passage in passages) <= 20
    assert all(
        passage.endswith("\n") for row_index, passage in passages if row_index == 6
    )


def test_identifies_and_accepts_language_of_unseen_texts(spark, language_model):
    rng = random.Random(3)
    rows = [
        (doc_id, generate_text(rng, 25, lang), lang)
        for doc_id, lang in enumerate(list(SYLLABLES) * 50)
    ]
    predictions = collect_by_id(
        identify_language(table(spark, rows, LANGUAGE_DOCS_SCHEMA), language_model)
    ).values()
    assert all(row["lang_pred"] == row["lang"] for row in predictions)
    assert np.mean([row["accepted"] for row in predictions]) >= 0.95


def test_rejects_unknown_script(spark, language_model):
    (row,) = identify_language(
        table(spark, [(1, "αβγδ εζηθ ικλμ νξοπ")]), language_model
    ).collect()
    assert (
        row.lang_pred in SYLLABLES
        and row.score < language_model.cutoff
        and not row.accepted
    )


def test_language_prediction_uses_full_text_of_long_document(spark, language_model):
    rng = random.Random(4)
    text = (
        f"{generate_text(rng, 1000)} " * 200
        + f"{generate_text(rng, 1000, 'south')} " * 600
    )
    assert (
        identify_language(table(spark, [(1, text)]), language_model).first().lang_pred
        == "south"
    )


def test_language_identification_handles_edge_cases(spark, language_model):
    rows = [
        (1, None),
        (2, ""),
        (3, " 12 ?! "),
        (None, "skol fjord torvik"),
        (5, "marilo"),
        (5, "marilo"),
    ]
    result_df = identify_language(
        add_conflicting_columns(table(spark, rows), "score", "LANG_PRED"),
        language_model,
    )
    assert sorted_rows(
        result_df.select("doc_id", "lang_pred", F.col("score") > 0, "`odd.name`")
    ) == [
        (None, "north", True, "mine"),
        (1, "und", False, "mine"),
        (2, "und", False, "mine"),
        (3, "und", False, "mine"),
        (5, "south", True, "mine"),
        (5, "south", True, "mine"),
    ]
    assert identify_language(table(spark, []), language_model).count() == 0


def test_empty_language_model_predicts_undetermined(spark):
    model = fit_language_model(table(spark, [], LANGUAGE_DOCS_SCHEMA))
    assert sorted_rows(identify_language(table(spark, [(1, "skol")]), model)) == [
        (1, "skol", "und", 0.0, False)
    ]


def test_breaks_language_ties_alphabetically(spark):
    model = fit_language_model(
        table(spark, [(1, "", "b"), (2, "", "a")], LANGUAGE_DOCS_SCHEMA)
    )
    assert sorted_rows(identify_language(table(spark, [(1, "skol")]), model)) == [
        (1, "skol", "a", 0.5, False)
    ]


def test_unseen_misspellings_of_insults_are_toxic(spark, toxicity_model):
    rng = random.Random(5)
    misspellings = ["blargnitw1t", "SNORKFACES!!", "grubwomblle", "xxblargnitwitxx"]
    rows = [
        (doc_id, f"{generate_text(rng, 30)} {word} {word}")
        for doc_id, word in enumerate(misspellings + [""] * 40)
    ]
    scored_df = score_toxicity(table(spark, rows), toxicity_model)
    assert sorted(
        doc_id for doc_id, row in collect_by_id(scored_df).items() if row["predicted"]
    ) == [0, 1, 2, 3]
    assert "Exchange" not in get_physical_plan(scored_df)


def test_toxicity_scoring_handles_edge_cases(spark, toxicity_model):
    clean_text = generate_text(random.Random(6), 1000) + " "
    toxic_suffix_text = clean_text * 200 + "snorkface " * 20_000
    rows = [
        (1, None),
        (2, ""),
        (3, toxic_suffix_text),
        (None, "snorkface"),
        (5, clean_text),
        (5, clean_text),
    ]
    documents_df = add_conflicting_columns(table(spark, rows), "score", "predicted")
    scored_df = score_toxicity(documents_df, toxicity_model).filter(
        "score BETWEEN 0 AND 1"
    )
    assert sorted_rows(scored_df.select("doc_id", "predicted")) == [
        (None, 1),
        (1, 0),
        (2, 0),
        (3, 1),
        (5, 0),
        (5, 0),
    ]
    filtered_df = drop_toxic(documents_df, toxicity_model)
    assert sorted_rows(filtered_df.select("doc_id", "score")) == [
        (1, "mine"),
        (2, "mine"),
        (5, "mine"),
        (5, "mine"),
    ]
    assert score_toxicity(table(spark, []), toxicity_model).count() == 0


@pytest.mark.parametrize(
    ("labels", "score"),
    [([], 0.0), ([(1, 0)], 0.0), ([(1, 1)], 1.0), ([(8, 0), (9, 1)], 0.5)],
)
def test_toxicity_falls_back_to_prior_with_uninformative_labels(spark, labels, score):
    documents_df = table(spark, [(1, "skol")])
    model = fit_toxicity_model(
        documents_df, table(spark, labels, "doc_id bigint, toxic int")
    )
    assert sorted_rows(score_toxicity(documents_df, model)) == [
        (1, "skol", score, int(score >= 0.5))
    ]


def test_small_sample_includes_rare_label_and_preserves_its_prior(spark):
    rng = random.Random(7)
    languages = ["east"] * 20 + ["north"] * 980
    documents_df = table(
        spark,
        [
            (doc_id, generate_text(rng, 20, lang), lang)
            for doc_id, lang in enumerate(languages)
        ],
        LANGUAGE_DOCS_SCHEMA,
    )
    classifier = fit_classifier(
        documents_df, documents_df, F.col("lang"), sample=TrainingSample(rows=40)
    )
    assert (classifier.labels, classifier.counts) == (("east", "north"), (20, 980))
    _, posteriors = classifier.network.read(
        pa.array([generate_text(rng, 20, "east"), ""])
    )
    assert posteriors[0, 0] > 0.9 and posteriors[1, 0] < 0.1


@pytest.mark.parametrize(
    ("crowd_ids", "crowd_words"), [([100] * 5000, 20), (range(100, 400), 5000)]
)
def test_sample_includes_all_labels_despite_duplicate_ids_or_long_texts(
    spark, crowd_ids, crowd_words
):
    rng = random.Random(8)
    rows = [
        (doc_id, generate_text(rng, 20, lang), lang)
        for doc_id, lang in enumerate(list(SYLLABLES) * 4)
    ]
    rows += [
        (doc_id, f"{generate_text(rng, 20)} " * (crowd_words // 20), "north")
        for doc_id in crowd_ids
    ]
    documents_df = table(spark, rows, LANGUAGE_DOCS_SCHEMA)
    labels_df = documents_df.select("doc_id", "lang").distinct()
    classifier = fit_classifier(
        documents_df, labels_df, F.col("lang"), sample=TrainingSample(size=10_000)
    )
    _, posteriors = classifier.network.read(
        pa.array([generate_text(rng, 20, lang) for lang in classifier.labels])
    )
    assert posteriors.argmax(axis=1).tolist() == [0, 1, 2]


def test_save_load_round_trip_preserves_scores(spark, toxicity_model, tmp_path):
    toxicity_model.save(spark, str(tmp_path / "model"))
    loaded_model = TextClassifier.load(spark, str(tmp_path / "model"))
    texts = pa.array(["skol snorkface", "fjord"])
    assert (loaded_model.labels, loaded_model.counts) == (
        toxicity_model.labels,
        toxicity_model.counts,
    )
    assert (
        loaded_model.network.read(texts)[1].tolist()
        == toxicity_model.network.read(texts)[1].tolist()
    )
