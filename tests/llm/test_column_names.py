"""Tests for chaining operators on a table with string ids and custom column names."""

from __future__ import annotations

import random

from martloom.llm.decontamination import drop_contaminated
from martloom.llm.line_dedup import drop_common_lines
from martloom.llm.near_duplicates import drop_near_duplicates
from martloom.llm.sharding import assign_shards, text_size
from tests.compare import sorted_rows
from tests.llm.corpora import generate_text, table

CUSTOM_COLUMN_NAMES = {"id_column": "page.url", "text_column": "main body"}


def test_custom_column_names_override_defaults(spark):
    rng = random.Random(1)
    first_text, second_text, benchmark_text = (generate_text(rng, 80) for _ in range(3))
    bodies = {
        "b": f"Menu\n{first_text} more",
        "a": f"menu\n{first_text}",
        "é": f"{second_text}\nMENU",
        "c": benchmark_text,
    }
    rows = [(url, body, 0, "unrelated") for url, body in bodies.items()]
    pages_df = table(
        spark, rows, "a string, b string, doc_id bigint, text string"
    ).toDF(*CUSTOM_COLUMN_NAMES.values(), "doc_id", "text")

    pages_df = drop_common_lines(pages_df, min_documents=3, **CUSTOM_COLUMN_NAMES).drop(
        "n_lines", "n_dropped"
    )
    pages_df = drop_near_duplicates(pages_df, **CUSTOM_COLUMN_NAMES)
    pages_df = drop_contaminated(
        pages_df,
        table(spark, [("q1", benchmark_text)], "item_id string, text string"),
        **CUSTOM_COLUMN_NAMES,
    )
    sharded_df = assign_shards(
        pages_df, 2, order_by=["page.url"], size=text_size("main body")
    )
    assert sharded_df.columns == [
        *CUSTOM_COLUMN_NAMES.values(),
        "doc_id",
        "text",
        "size",
        "shard",
        "slot",
    ]
    assert sorted_rows(sharded_df.drop("size")) == [
        ("a", first_text, 0, "unrelated", 0, 0),
        ("é", second_text, 0, "unrelated", 1, 0),
    ]
