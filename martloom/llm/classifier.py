"""Train a subword classifier on a labelled table and score whole corpora in a single pass without a shuffle."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martloom.llm.frames import make_arrow_udf, quoted_col, sanitized_text_col, uniform
from martloom.llm.subwords import BUCKETS, TrainingBatch, Network, train
from martloom.llm.texts import iter_passages

MAX_LABELS = 1000

_TEXTS_PER_STEP = 32
_OVERSIZED_FRACTION = 1 / 20
_WEIGHTS_SCHEMA = "embeddings array<float>, head array<double>, bias array<double>"


@dataclass(frozen=True)
class TrainingSample:
    """Limits on the training sample: at most ``rows`` documents and about ``size`` bytes of text.

    Sampling is stratified, with an equal share of rows per label where available, and is deterministic given ``seed``
    and the data. Texts larger than 5% of ``size`` only use the byte budget left over by the others.
    """

    rows: int = 6000
    size: int = 24 * 2**20
    seed: int = 0


@dataclass(frozen=True)
class TextClassifier:
    """A trained network with its output ``labels`` and their ``counts`` in the labelled table."""

    labels: tuple[str, ...]
    counts: tuple[int, ...]
    network: Network

    def read(self, text: Column) -> Column:
        """Score non-null text, returning a struct of ``n_words`` and ``posteriors`` (in ``labels`` order)."""
        return make_arrow_udf(
            partial(_predict_batch, self.network),
            "n_words bigint, posteriors array<double>",
        )(text)

    def tempered(self, temperature: float) -> TextClassifier:
        """Return a copy of the classifier with its logits divided by ``temperature``."""
        network = replace(
            self.network,
            head=self.network.head / temperature,
            bias=self.network.bias / temperature,
        )
        return replace(self, network=network)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the classifier to a new single-row Parquet table."""
        table = pa.table(_serialize_network(self.network))
        table = table.append_column(
            "labels", pa.array([self.labels], pa.list_(pa.string()))
        )
        table = table.append_column(
            "counts", pa.array([self.counts], pa.list_(pa.int64()))
        )
        spark.createDataFrame(table).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TextClassifier:
        """Load a classifier written by ``save``."""
        table = spark.read.parquet(path).toArrow()
        return cls(
            tuple(table["labels"][0].as_py()),
            tuple(table["counts"][0].as_py()),
            _deserialize_network(table),
        )


def fit_classifier(
    documents: DataFrame,
    labels: DataFrame,
    label: Column,
    *,
    sample: TrainingSample = TrainingSample(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> TextClassifier:
    """Train a classifier to predict ``label``, an expression over ``labels``, from document text joined by ID.

    Rows with a null ID or label are ignored, and identical examples are deduplicated. If different texts share an ID,
    one is chosen at random. With no labels, the classifier has no outputs. The sample is drawn from the label table,
    so only sampled texts are shuffled. Training runs on an executor.
    """
    labelled = labels.select(
        quoted_col(id_column).alias("id"), label.cast("string").alias("label")
    ).dropna()
    counts = dict(sorted(labelled.groupBy("label").count().take(MAX_LABELS + 1)))
    if len(counts) > MAX_LABELS:
        raise ValueError(f"a classifier can have at most {MAX_LABELS} labels")
    population = np.array(list(counts.values()))
    if not counts:
        return TextClassifier((), (), train([], population, sample.seed))

    label_index = (F.array_position(F.lit(list(counts)), F.col("label")) - 1).cast(
        "int"
    )
    # Approximate rank of each row in a random ordering within its label.
    rank = uniform(f"sample {sample.seed}", F.col("id")) * F.get(
        F.lit(population.astype(float).tolist()), label_index
    )
    sampled = labelled.select("id", label_index.alias("label"), rank.alias("place"))
    sampled = (
        sampled.filter(F.col("place") < sample.rows / len(counts))
        .distinct()
        .orderBy("place")
        .limit(sample.rows)
    )
    texts = documents.select(
        quoted_col(id_column).alias("id"), sanitized_text_col(text_column).alias("text")
    )
    sort_key = F.xxhash64("text", "label", F.lit(sample.seed))
    examples = (
        texts.join(F.broadcast(sampled), "id")
        .groupBy("id", "label")
        .agg(F.min_by("text", sort_key).alias("text"))
    )
    is_oversized = F.octet_length("text") > _OVERSIZED_FRACTION * sample.size
    shuffled = (
        examples.select("text", "label")
        .distinct()
        .repartition(1)
        .sortWithinPartitions(is_oversized, sort_key)
    )
    weights = shuffled.mapInArrow(
        partial(_fit, population=population, sample=sample), _WEIGHTS_SCHEMA
    ).toArrow()
    network = (
        _deserialize_network(weights)
        if weights.num_rows
        else train([], population, sample.seed)
    )
    return TextClassifier(tuple(counts), tuple(counts.values()), network)


def _fit(
    examples: Iterable[pa.RecordBatch], population: np.ndarray, sample: TrainingSample
) -> Iterator[pa.RecordBatch]:
    batches, remaining_bytes = [], sample.size
    for record_batch in examples:
        for start in range(0, record_batch.num_rows, _TEXTS_PER_STEP):
            minibatch = record_batch.slice(start, _TEXTS_PER_STEP)
            for row_indices, texts in iter_passages(minibatch["text"]):
                if remaining_bytes > 0:
                    batches.append(
                        TrainingBatch.of(
                            texts, minibatch["label"].to_numpy()[row_indices]
                        )
                    )
                    remaining_bytes -= texts.nbytes
    yield _serialize_network(train(batches, population, sample.seed))


def _predict_batch(network: Network, texts: pa.Array) -> pa.Array:
    word_counts, posteriors = network.read(texts)
    offsets = np.arange(len(texts) + 1, dtype=np.int32) * posteriors.shape[1]
    posterior_lists = pa.ListArray.from_arrays(offsets, posteriors.ravel())
    return pa.StructArray.from_arrays(
        [pa.array(word_counts), posterior_lists], ["n_words", "posteriors"]
    )


def _serialize_network(network: Network) -> pa.RecordBatch:
    return pa.record_batch(
        {name: pa.array([weights.ravel()]) for name, weights in vars(network).items()}
    )


def _deserialize_network(table: pa.Table) -> Network:
    embeddings, head, bias = (
        table[name][0].values.to_numpy() for name in ("embeddings", "head", "bias")
    )
    embeddings = embeddings.reshape(-1, BUCKETS)
    return Network(embeddings, head.reshape(len(bias), len(embeddings)), bias)
