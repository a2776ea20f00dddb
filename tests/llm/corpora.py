"""Small synthetic test corpora generated from random syllables."""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from martloom.llm.tables import CORPUS_COLUMNS
from martloom.sources.schemas import to_ddl_schema

SYLLABLES = {
    "north": "sk ol fj ord ey rin tor ulf by sen gar vik hal dra".split(),
    "south": "ma ri lo sa ñe ci ón pe lla qu ez ta do mí".split(),
    "east": "ко ва ли зна про сть ми ра ду же ны сло бе го".split(),
}


def words(rng: random.Random, num_words: int, language: str = "north") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def generate_text(rng: random.Random, num_words: int, language: str = "north") -> str:
    return " ".join(words(rng, num_words, language))


def table(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id bigint, text string"
) -> DataFrame:
    """Create a DataFrame with rows in multiple partitions, like a real table."""
    arrow_types = {
        "bigint": pa.int64(),
        "int": pa.int32(),
        "string": pa.string(),
        "binary": pa.binary(),
    }
    arrow_schema = pa.schema(
        [
            (name, arrow_types[type_name])
            for name, type_name in map(str.split, schema.split(","))
        ]
    )
    columns = [
        pa.array([row[index] for row in rows], field.type)
        for index, field in enumerate(arrow_schema)
    ]
    return spark.createDataFrame(pa.table(columns, schema=arrow_schema))


def create_input_tables(
    spark: SparkSession, **rows: list[tuple]
) -> dict[str, DataFrame]:
    """Create all standard input tables, leaving unspecified ones empty."""
    return {
        name: table(spark, rows.get(name, []), to_ddl_schema(columns))
        for name, columns in CORPUS_COLUMNS.items()
    }


def add_conflicting_columns(rows: DataFrame, *names: str) -> DataFrame:
    """Add the named columns, plus others likely to collide with an operator's temporary columns."""
    common_names = (
        "id",
        "node",
        "line",
        "place",
        "row",
        "part",
        "rank",
        "_salt",
        "version",
        "stratum",
        "odd.name",
    )
    return rows.selectExpr(
        "*", *[f"'mine' AS `{name}`" for name in (*common_names, *names)]
    )


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    rows = df.toArrow().to_pylist()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}
