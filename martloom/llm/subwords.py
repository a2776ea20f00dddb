"""A linear softmax classifier over mean-pooled hashed subword embeddings, trained with stochastic gradient descent.

Each word is lowercased and padded with boundary markers. Its subwords are its character n-grams of length 3 to 6, so
an out-of-vocabulary word still shares most of its embeddings with similarly spelled words (Joulin et al., "Bag of
Tricks for Efficient Text Classification", 2017).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from martloom.llm.texts import (
    to_code_points,
    distinct,
    iter_passages,
    positions_within_runs,
    split_words,
    start_offsets,
)

SUBWORD_SIZES = np.arange(3, 7)
BUCKET_BITS = 19
BUCKETS = 2**BUCKET_BITS
# Upper bound on the embedding size: a linear softmax gains nothing from more dimensions than labels.
DIMENSIONS = 16

_MULTIPLIER = np.uint32(0x9E3779B1)
_EPOCHS, _LEAST_STEPS = 3, 150
_EMBEDDING_RATE = 400.0
_HEAD_RATE = 1.0
_BIAS_RATE = 0.5
_PRIOR_SIGHTINGS, _EVIDENCE_POWER = 3.0, 4


@dataclass(frozen=True)
class SubwordBags:
    """Bag-of-subwords features for a batch of texts. Subwords are extracted only once per distinct word."""

    row: np.ndarray
    word: np.ndarray
    buckets: np.ndarray
    subwords_per_word: np.ndarray
    subwords_per_text: np.ndarray
    words_per_text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> SubwordBags:
        """Tokenize texts on whitespace and hash each word's subwords into buckets."""
        words = split_words(texts)
        boundary, separator = (
            pa.scalar(text, words.vocabulary.type) for text in (" ", "")
        )
        code_points, lengths = to_code_points(
            pc.binary_join_element_wise(
                boundary, pc.utf8_lower(words.vocabulary), boundary, separator
            )
        )
        padded = np.concatenate([code_points, np.zeros(SUBWORD_SIZES[-1], np.uint32)])
        hashes = np.zeros(len(code_points), np.uint32)
        buckets_by_size = []
        for offset in range(SUBWORD_SIZES[-1]):
            hashes = (
                hashes
                ^ (hashes >> np.uint32(15))
                ^ padded[offset : offset + len(code_points)]
            ) * _MULTIPLIER
            if offset + 1 in SUBWORD_SIZES:
                buckets_by_size.append(hashes >> np.uint32(32 - BUCKET_BITS))
        remaining_chars = np.repeat(lengths, lengths) - positions_within_runs(lengths)
        inside_word = np.stack(
            [remaining_chars >= size for size in SUBWORD_SIZES], axis=1
        )
        subword_counts = sum(
            np.maximum(lengths - size + 1, 0) for size in SUBWORD_SIZES
        )
        return cls(
            row=words.row,
            word=words.ids,
            buckets=np.stack(buckets_by_size, axis=1)[inside_word].view(np.int32),
            subwords_per_word=subword_counts,
            subwords_per_text=words.per_text(len(texts), subword_counts),
            words_per_text=words.per_text(len(texts)),
        )

    def sums(self, table: np.ndarray) -> np.ndarray:
        """Sum each row of ``table``, which has one column per bucket, over the subwords of each text."""
        offsets = start_offsets(self.subwords_per_word)
        num_texts = len(self.words_per_text)
        by_word = (
            np.add.reduceat(values.take(self.buckets), offsets) for values in table
        )
        return np.stack(
            [
                np.bincount(self.row, values.take(self.word), num_texts)
                for values in by_word
            ]
        )

    def spread(self, by_text: np.ndarray, num_buckets: int) -> np.ndarray:
        """Scatter-add each text's values into the buckets of its subwords. This is the transpose of ``sums``."""
        by_word = (
            np.bincount(self.word, values.take(self.row), len(self.subwords_per_word))
            for values in by_text
        )
        by_subword = (values.repeat(self.subwords_per_word) for values in by_word)
        return np.stack(
            [np.bincount(self.buckets, values, num_buckets) for values in by_subword]
        )

    def without_repeats(self) -> SubwordBags:
        """Return a copy with words deduplicated within each text."""
        row_word_pairs = distinct(self.row.astype(np.int64) << 32 | self.word)
        return replace(self, row=row_word_pairs >> 32, word=row_word_pairs & 0xFFFFFFFF)


@dataclass(frozen=True)
class TrainingBatch:
    """A mini-batch of labelled texts. Bucket ids in ``bags`` are indices into ``touched``, the buckets it uses."""

    bags: SubwordBags
    touched: np.ndarray
    labels: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, labels: np.ndarray) -> TrainingBatch:
        """Build a batch from texts and label indices. Arrays are downcast because all batches stay in memory."""
        bags = SubwordBags.of(texts)
        buckets = pa.array(bags.buckets).dictionary_encode()
        row, word, indices, active_buckets = map(
            _downcast, (bags.row, bags.word, buckets.indices, buckets.dictionary)
        )
        return cls(
            replace(bags, row=row, word=word, buckets=indices), active_buckets, labels
        )


@dataclass(frozen=True)
class Network:
    """Model weights. ``embeddings`` has one column per bucket; ``head`` and ``bias`` map their mean to label logits."""

    embeddings: np.ndarray
    head: np.ndarray
    bias: np.ndarray

    def read(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the word count and a row of posterior probabilities for each text, without truncating it."""
        sums = np.zeros((len(self.embeddings), len(texts)))
        word_counts, subword_counts = np.zeros((2, len(texts)), np.int64)
        for rows, passages in iter_passages(texts):
            bags = SubwordBags.of(passages)
            sums[:, rows] += bags.sums(self.embeddings)
            word_counts[rows] += bags.words_per_text
            subword_counts[rows] += bags.subwords_per_text
        return word_counts, self.softmax(sums / np.maximum(subword_counts, 1)).T

    def softmax(self, mean_embeddings: np.ndarray) -> np.ndarray:
        """Return a column of posterior probabilities for each column of ``mean_embeddings``."""
        logits = self.head @ mean_embeddings + self.bias[:, None]
        exp_logits = np.exp(logits - logits.max(axis=0, initial=-np.inf))
        return exp_logits / exp_logits.sum(axis=0)


def train(
    batches: Sequence[TrainingBatch], population: np.ndarray, seed: int
) -> Network:
    """Jointly fit the embeddings and softmax layer using mini-batch Adagrad with linear learning rate decay.

    The batches may oversample rare labels. ``population`` holds the true label counts, which are used to apply a
    prior correction to the bias after training.
    """
    rng = np.random.default_rng(seed)
    num_labels = len(population)
    embedding_dim = max(min(DIMENSIONS, num_labels), 1)
    sample_counts = sum(
        (np.bincount(batch.labels, minlength=num_labels) for batch in batches),
        np.full(num_labels, 0.5),
    )
    head = np.linalg.qr(rng.normal(size=(max(num_labels, 1), embedding_dim)))[0][
        :num_labels
    ]
    embeddings = np.zeros((embedding_dim, BUCKETS), np.float32)
    bias = np.log(sample_counts)
    network = Network(embeddings, head, bias)

    learning_rates = _EMBEDDING_RATE * _bucket_step_scales(batches, num_labels)
    embedding_sum_sq = np.full(BUCKETS, 1e-12)
    head_sum_sq = 1e-12
    bias_sum_sq = 1e-2
    epochs = max(_EPOCHS, math.ceil(_LEAST_STEPS / max(len(batches), 1)))
    batch_order = np.concatenate([rng.permutation(len(batches)) for _ in range(epochs)])
    for step, batch_index in enumerate(batch_order):
        batch, decay = batches[batch_index], 1 - step / len(batch_order)
        active_buckets = batch.touched.astype(np.intp)
        subword_counts = np.maximum(batch.bags.subwords_per_text, 1)
        vectors = embeddings.take(active_buckets, axis=1)
        mean_embeddings = batch.bags.sums(vectors) / subword_counts
        errors = (
            network.softmax(mean_embeddings) - np.eye(num_labels)[:, batch.labels]
        ) / len(batch.labels)
        embedding_gradient = batch.bags.spread(
            head.T @ errors / subword_counts, len(active_buckets)
        )
        head_gradient = errors @ mean_embeddings.T
        bias_gradient = errors.sum(axis=1)

        sum_sq = embedding_sum_sq[active_buckets] = embedding_sum_sq[
            active_buckets
        ] + np.square(embedding_gradient).sum(axis=0)
        head_sum_sq += np.square(head_gradient).sum()
        bias_sum_sq += np.square(bias_gradient).sum()
        embeddings[:, active_buckets] = (
            vectors
            - decay
            * learning_rates[active_buckets]
            / np.sqrt(sum_sq)
            * embedding_gradient
        )
        head -= decay * _HEAD_RATE / math.sqrt(head_sum_sq) * head_gradient
        bias -= decay * _BIAS_RATE / math.sqrt(bias_sum_sq) * bias_gradient
    return replace(network, bias=bias + np.log(population / sample_counts))


def _downcast(numbers: np.ndarray | pa.Array) -> np.ndarray:
    numbers = np.asarray(numbers)
    return numbers.astype(np.min_scalar_type(numbers.max(initial=0)))


def _bucket_step_scales(
    batches: Sequence[TrainingBatch], num_labels: int
) -> np.ndarray:
    """Return a learning rate multiplier in [0, 1] per bucket, based on how much its frequency varies by label.

    A few discriminative words contribute very little to a text's mean embedding. With a uniform learning rate,
    thousands of noisy subwords would overfit the training texts before those few were learned.
    """
    deduplicated_bags = [batch.bags.without_repeats() for batch in batches]

    def count_occurrences(label_mask: np.ndarray) -> np.ndarray:
        counts = np.zeros(BUCKETS)
        for batch, bags in zip(batches, deduplicated_bags):
            counts[batch.touched] += bags.spread(
                label_mask[None, batch.labels], len(batch.touched)
            )[0]
        return counts

    total_counts = count_occurrences(np.ones(num_labels))
    max_log_ratio, min_log_ratio = np.zeros((2, BUCKETS))
    for observed in map(count_occurrences, np.eye(num_labels)):
        expected = total_counts * observed.sum() / max(total_counts.sum(), 1)
        log_ratio = np.log(
            (observed + _PRIOR_SIGHTINGS) / (expected + _PRIOR_SIGHTINGS)
        )
        max_log_ratio = np.maximum(max_log_ratio, log_ratio)
        min_log_ratio = np.minimum(min_log_ratio, log_ratio)
    return (
        (max_log_ratio - min_log_ratio)
        / max((max_log_ratio - min_log_ratio).max(), 1e-9)
    ) ** _EVIDENCE_POWER
