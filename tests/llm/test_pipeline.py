"""Tests for each corpus pipeline stage, using a synthetic corpus with known bad documents."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline
from martloom.llm.tables import CORPUS_COLUMNS
from tests.compare import sorted_rows
from tests.llm.corpora import (
    create_input_tables,
    generate_text,
    add_conflicting_columns,
)


@pytest.fixture(scope="module")
def planted(spark):
    """Build input tables where documents 0 to 299 are clean. Toxic documents contain a made-up insult."""
    rng = random.Random(1)
    item = generate_text(rng, 30)
    languages = ["north"] * 240 + ["south"] * 60
    texts = {
        doc_id: (generate_text(rng, 100, language), language)
        for doc_id, language in enumerate(languages)
    }
    texts |= {
        doc_id: (generate_text(rng, 60) + " snorkface" * 3, "north")
        for doc_id in range(300, 340)
    }
    texts |= {
        400: texts[1],
        401: (texts[2][0] + " more", "north"),
        500: (f"{generate_text(rng, 50)} {item}", "north"),
    }
    return create_input_tables(
        spark,
        documents=[
            (doc_id, text, language, "web", len(text))
            for doc_id, (text, language) in texts.items()
        ],
        labels=[(doc_id, 1, int(doc_id >= 300)) for doc_id in range(0, 340, 2)],
        benchmark=[(1, item)],
    )


def test_each_stage_drops_only_expected_documents(spark, planted, tmp_path):
    result = corpus_pipeline.run(spark, planted, str(tmp_path))
    stage_outputs = {
        name: spark.read.parquet(str(tmp_path / name))
        for name, _ in corpus_pipeline.STAGES
    }
    ids = {
        name: [doc_id for (doc_id,) in sorted_rows(df.select("doc_id"))]
        for name, df in stage_outputs.items()
    }
    assert ids["toxicity"] == [*range(300), 400, 401, 500]
    assert ids["near_duplicates"] == [*range(300), 500]
    assert ids["decontamination"] == [*range(300)]
    assert Counter(doc_id >= 240 for doc_id in ids["mixing"]) == pytest.approx(
        {False: 200, True: 100}, abs=15
    )
    assert ids["sharding"] == ids["mixing"]
    assert all(
        df.columns == list(CORPUS_COLUMNS["documents"])
        for df in list(stage_outputs.values())[:-1]
    )
    assert sorted_rows(result.select("shard").distinct()) == [
        (shard,) for shard in range(16)
    ]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_handle_edge_case_rows(spark, planted, name, stage):
    long_text = generate_text(random.Random(2), 200_000)
    rows = [
        (None,) * 5,
        (1, None, None, None, None),
        (3, "", "", "", 0),
        (5, long_text, None, "web", 1),
    ]
    rows += [(2, "skol fjord", "north", "web", 10)] * 2
    docs = add_conflicting_columns(
        create_input_tables(spark, documents=rows)["documents"],
        "score",
        "kept",
        "leaks",
        "copies",
        "toxic",
    )
    result = stage(
        spark,
        docs,
        planted
        | {
            "labels": create_input_tables(
                spark, labels=[(2, None, 0), (None, 1, None)]
            )["labels"]
        },
    )
    assert result.columns[: len(docs.columns)] == docs.columns
    expected_copies = 1 if name == "near_duplicates" else 2
    assert sorted_rows(result.select("doc_id", "kept")) == [
        (doc_id, "mine") for doc_id in (None, 1, *[2] * expected_copies, 3, 5)
    ]


def test_empty_tables_produce_empty_corpus(spark):
    assert corpus_pipeline.run(spark, create_input_tables(spark)).count() == 0
