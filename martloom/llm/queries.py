"""Jobs that run each operator with its production settings on the full standard tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martloom.llm.classifier import TextClassifier, TrainingSample, fit_classifier
from martloom.llm.decontamination import flag_contamination
from martloom.llm.language import fit_language_model, identify_language
from martloom.llm.line_dedup import drop_common_lines
from martloom.llm.mixing import fit_mixture, tempered_weights, with_copies, with_domains
from martloom.llm.near_duplicates import find_near_duplicate_groups
from martloom.llm.quality import apply_quality_rules, calibrate_cutoffs
from martloom.llm.secret_scan import (
    PATTERNS,
    RANDOM_KIND,
    bootstrap_samples,
    find_secrets,
    fit_secret_model,
)
from martloom.llm.sharding import assign_shards, text_size
from martloom.llm.tables import read_corpus_table
from martloom.llm.text_signals import with_text_signals
from martloom.llm.toxicity import fit_toxicity_model, score_toxicity
from martloom.llm.warc import read_warc, summarise_warc_records, write_warc
from martloom.sources.inputs import Inputs
from martloom.sources.workspace import materialize_lookup, resolve_output_folder

DEFAULT_NUM_SHARDS = 16
NEAR_DUPLICATE_SIMILARITY = 0.85
# A domain's target weight is proportional to its size raised to this power.
MIXING_EXPONENT = 0.5
# Languages differ in nearly every word, so language identification needs far less training data than toxicity.
LANGUAGE_SAMPLE = TrainingSample(rows=2000)


def document_languages(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Predict every document's language with a model trained on a 75% split. The rest are marked ``held_out``."""
    documents = read_corpus_table(spark, inputs, "documents", spread=True).withColumn(
        "held_out", _fold_id(4) == 2
    )
    model = fit_language_model(documents.filter("NOT held_out"), sample=LANGUAGE_SAMPLE)
    return identify_language(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score", "accepted"
    )


def document_toxicity(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Score every document's toxicity with a model trained on 80% of the labels. The rest are marked ``held_out``."""
    held_out = _fold_id(5) == 0
    documents = read_corpus_table(spark, inputs, "documents", spread=True)
    model = fit_toxicity_model(
        documents, read_corpus_table(spark, inputs, "labels").filter(~held_out)
    )
    return score_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def common_line_removal(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Remove lines that appear in ten or more documents, and return a digest of each cleaned text."""
    cleaned = drop_common_lines(
        read_corpus_table(spark, inputs, "documents", spread=True), min_documents=10
    )
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def balanced_shards(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Split the documents into 16 shards balanced by byte size.

    Documents are ordered by text checksum, which interleaves the sources and keeps identical texts adjacent.
    """
    checksum = F.crc32(F.coalesce("text", F.lit("")))
    documents = read_corpus_table(spark, inputs, "documents")
    sizes = materialize_lookup(
        documents.select(
            "doc_id", text_size().alias("size"), checksum.alias("text_crc32")
        )
    )
    return assign_shards(
        sizes,
        DEFAULT_NUM_SHARDS,
        order_by=["text_crc32", "size", "doc_id"],
        size=F.col("size"),
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS INT) AS grown_shard",
    )


def document_secrets(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count and list each document's secrets as ``kind:start:end``, with a digest of the pattern-matched spans.

    A span covers the whole match, so an assignment's span starts at the key name.
    """
    documents = read_corpus_table(spark, inputs, "documents", spread=True)
    scanned = find_secrets(documents, fit_secret_model(bootstrap_samples(documents)))

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def to_sortable_span(span: Column) -> Column:
        rank = F.array_position(F.lit([*PATTERNS, RANDOM_KIND]), span["kind"])
        formatted = F.concat_ws(":", span["kind"], span["match_start"], span["end"])
        return F.struct(
            span["match_start"].alias("start"),
            rank.alias("rank"),
            formatted.alias("written"),
        )

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.sort_array(F.transform(spans, to_sortable_span))["written"], ","
        )

    return scanned.select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PATTERNS
        ],
        F.sha2(format_spans(filter_by_kind(*PATTERNS)), 256).alias("base_sha256"),
        format_spans(filter_by_kind(*PATTERNS, RANDOM_KIND)).alias("spans"),
    )


def document_quality(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Check every document against the base rules and cutoffs with at most 5% false rejections per language."""
    documents = read_corpus_table(spark, inputs, "documents", spread=True)
    signals = materialize_lookup(
        with_text_signals(documents.select("doc_id", "lang", "text")).drop("text")
    )
    cutoffs = calibrate_cutoffs(
        signals.join(read_corpus_table(spark, inputs, "labels"), "doc_id")
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return apply_quality_rules(signals, cutoffs).select(
        "doc_id", *count_cols, "base_failed", "kept", "broken_rules"
    )


def near_duplicate_components(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Group documents with Jaccard similarity of at least 0.85 on five-word shingles, keeping each group's lowest id."""
    documents = read_corpus_table(spark, inputs, "documents", spread=True)
    return find_near_duplicate_groups(
        documents, similarity=NEAR_DUPLICATE_SIMILARITY
    ).drop("n_rows")


def benchmark_contamination(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Flag documents that contain benchmark items, reporting which items match, where and how closely."""
    documents = read_corpus_table(spark, inputs, "documents", spread=True)
    flagged = flag_contamination(
        documents, read_corpus_table(spark, inputs, "benchmark")
    )
    return flagged.select("doc_id", "contaminated", "leaks")


def fit_domain_targets(
    documents: DataFrame, labels: DataFrame
) -> tuple[TextClassifier, dict[str, float]]:
    """Fit a language classifier on the labelled documents, and compute target weights that upweight rare languages."""
    domains = documents.select("doc_id", "lang").join(labels, "doc_id", "left_semi")
    classifier = fit_classifier(
        documents, domains, F.col("lang"), sample=LANGUAGE_SAMPLE
    )
    return classifier, tempered_weights(
        dict(zip(classifier.labels, classifier.counts)), MIXING_EXPONENT
    )


def domain_mixture(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute each document's sampling rate and copy count for the target domain mix, preserving total tokens."""
    documents = read_corpus_table(spark, inputs, "documents", spread=True)
    classifier, weights = fit_domain_targets(
        documents, read_corpus_table(spark, inputs, "labels")
    )
    classified = materialize_lookup(
        with_domains(documents.select("doc_id", "source", "text"), classifier).drop(
            "text"
        )
    )
    sampled = with_copies(
        classified, fit_mixture(classified, classifier.labels, weights)
    )
    domains = F.map_from_arrays(
        F.lit(list(classifier.labels)).cast("array<string>"), "posteriors"
    )
    return sampled.select(
        "doc_id", "source", "n_tokens", domains.alias("domains"), "rate", "copies"
    )


def warc_round_trip(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Write all pages as WARC to a new folder, with revisits for duplicate payloads, then read back and summarise."""
    folder = resolve_output_folder(spark, output, "warc")
    write_warc(read_corpus_table(spark, inputs, "pages", spread=True), folder)
    return summarise_warc_records(read_warc(spark, folder)).selectExpr(
        "bigint(page_id) AS page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "bigint(refers_to) AS refers_to",
    )


def _fold_id(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


JOBS = (
    document_languages,
    document_toxicity,
    document_quality,
    document_secrets,
    common_line_removal,
    near_duplicate_components,
    benchmark_contamination,
    domain_mixture,
    balanced_shards,
    warc_round_trip,
)
