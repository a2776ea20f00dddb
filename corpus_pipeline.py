"""Build training shards from raw documents: ``spark-submit corpus_pipeline.py <inputs> <output>``.

Each stage writes its output to Parquet and the next stage reads it back. This limits recomputation after an executor
failure to a single stage and keeps intermediate results available for inspection.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martloom.llm.decontamination import drop_contaminated
from martloom.llm.mixing import mix_documents
from martloom.llm.near_duplicates import drop_near_duplicates
from martloom.llm.queries import DEFAULT_NUM_SHARDS, fit_domain_targets
from martloom.llm.sharding import assign_shards
from martloom.llm.tables import read_corpus_table
from martloom.llm.toxicity import drop_toxic, fit_toxicity_model
from martloom.session import build_session
from martloom.sources.inputs import Inputs
from martloom.sources.workspace import resolve_output_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: Inputs) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labels. No-op if there are no toxic labels."""
    return drop_toxic(
        docs, fit_toxicity_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: Inputs
) -> DataFrame:
    """Deduplicate texts at 80% similarity, keeping the lowest id per cluster. Texts with no words are always kept."""
    return drop_near_duplicates(docs, similarity=0.8)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: Inputs
) -> DataFrame:
    """Drop documents that contain text from a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: Inputs) -> DataFrame:
    """Downsample large domains and upsample small ones, preserving the total token count. No-op without labels."""
    return mix_documents(
        docs, *fit_domain_targets(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def cut_shards(spark: SparkSession, docs: DataFrame, sf_dir: Inputs) -> DataFrame:
    """Order rows pseudo-randomly by a hash of their id, and add each row's size, shard and slot."""
    return assign_shards(
        docs, DEFAULT_NUM_SHARDS, order_by=[F.xxhash64("doc_id"), "doc_id"]
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_domains),
    ("sharding", cut_shards),
]


def run(spark: SparkSession, sf_dir: Inputs, output: str | None = None) -> DataFrame:
    """Run all stages, writing each result to a new subfolder of ``output``, and return the final result."""
    output_dir = resolve_output_folder(spark, output, "corpus_pipeline")
    docs = read_corpus_table(spark, sf_dir, "documents", spread=True)
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{output_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{output_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate, mix and shard a corpus."
    )
    parser.add_argument(
        "inputs", help="folder that holds the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder for the result of each stage")
    options = parser.parse_args()
    run(build_session("corpus_pipeline"), options.inputs, options.output)
