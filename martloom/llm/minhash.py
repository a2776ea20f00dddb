"""Task-local similarity search on word shingles: MinHash LSH, sequential Bayesian pruning and exact verification.

Pruning follows BayesLSH-Lite (Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast
Similarity Search", 2012).
"""

from __future__ import annotations

import bisect
import math
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import cache
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from martloom.llm.binomial import binomial_cdf
from martloom.llm.texts import (
    distinct,
    positions_within_runs,
    splitmix64,
    split_words,
    start_offsets,
    encode_ngrams,
    hash_words,
)

HASHES_PER_BATCH, BATCHES = 32, 8

# Use the longest band in which two texts exactly at the threshold still collide with at least this probability.
_BAND_AGREEMENT = 1 / 3
_MAX_BAND_SIZE = 32
_CELLS_PER_BATCH = 2**18
_PAIRS_PER_BATCH = 2**16

Counts = TypeVar("Counts", np.ndarray, Column)


@dataclass(frozen=True)
class SimilarityConfig:
    """The Jaccard similarity threshold for near-duplicates and the LSH and pruning parameters needed to detect them."""

    threshold: Fraction
    shingle_words: int
    bands: int
    band_length: int
    least_agreements: tuple[int, ...]

    @classmethod
    def at_least(
        cls, threshold: float, shingle_words: int, miss_probability: float
    ) -> SimilarityConfig:
        """Build a config whose false negative rate for pairs at the threshold is at most ``miss_probability``.

        The error budget is split evenly between banding and pruning. After m matches in n hashes, a uniform prior gives
        the similarity a Beta(m + 1, n - m + 1) posterior, whose mass above the threshold t is
        P(Binomial(n + 1, t) <= m). This is at least 1 - t times the probability that a pair at t has at most m matches,
        so the pruning significance level is scaled by that factor.
        """
        if not (0 < threshold <= 1 and 0 < miss_probability < 1 and shingle_words >= 1):
            raise ValueError(
                "need a similarity in (0, 1], a miss probability in (0, 1) and shingles of a word or more"
            )
        band_length = max(
            sum(
                threshold**length >= _BAND_AGREEMENT
                for length in range(1, _MAX_BAND_SIZE + 1)
            ),
            1,
        )
        num_bands = math.ceil(
            math.log(miss_probability / 2)
            / math.log(max(1 - threshold**band_length, 1e-300))
        )
        significance = miss_probability / 2 * (1 - threshold) / BATCHES

        def find_min_matches(num_hashes: int) -> int:
            return bisect.bisect_left(
                range(num_hashes),
                significance,
                key=lambda matches: binomial_cdf(matches, num_hashes + 1, threshold),
            )

        min_matches = tuple(
            find_min_matches(batch * HASHES_PER_BATCH)
            for batch in range(1, BATCHES + 1)
        )
        return cls(
            Fraction(threshold).limit_denominator(10**6),
            shingle_words,
            num_bands,
            band_length,
            min_matches,
        )

    def is_reached(self, intersection_size: Counts, union_size: Counts) -> Counts:
        """Check whether the Jaccard similarity meets the threshold, using integer arithmetic."""
        return (
            intersection_size * self.threshold.denominator
            >= union_size * self.threshold.numerator
        )


@dataclass(frozen=True)
class Shingles:
    """The shingles of a batch of texts in document order, with per-text counts in ``lengths``.

    ``ids`` uniquely identify shingles within this batch only. ``hashes`` are stable across tasks.
    """

    ids: np.ndarray
    hashes: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> Shingles:
        """Extract all ``width``-word shingles, lowercasing A-Z. A shorter text yields one, unless it has no words."""
        words = split_words(pc.ascii_lower(texts))
        word_counts = words.per_text(len(texts))
        # Zero-pad each text so that a short one still fills a complete shingle.
        padded_ids = np.zeros(len(words.ids) + len(texts) * (width - 1), np.int64)
        padded_ids[np.arange(len(words.ids)) + words.row * (width - 1)] = words.ids + 1
        lengths = np.where(word_counts > 0, np.maximum(word_counts - width + 1, 1), 0)
        starts = np.repeat(
            start_offsets(word_counts + width - 1), lengths
        ) + positions_within_runs(lengths)

        hashed_words = np.append(np.uint64(0), hash_words(words.vocabulary))[padded_ids]
        hashes = np.zeros(max(len(padded_ids) - width + 1, 0), np.uint64)
        for shift, multiplier in enumerate(_hash_multipliers(0, width)):
            hashes += hashed_words[shift : shift + len(hashes)] * multiplier
        return cls(
            encode_ngrams(padded_ids, width)[starts],
            splitmix64(hashes[starts]),
            lengths,
        )

    def members(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (row, shingle id) pairs as two parallel arrays."""
        pairs = distinct(
            np.repeat(np.arange(len(self.lengths)) << 32, self.lengths) | self.ids
        )
        return pairs >> 32, pairs & 0xFFFFFFFF

    def set_sizes(self) -> np.ndarray:
        """Return the number of distinct shingles in each text."""
        return np.bincount(self.members()[0], minlength=len(self.lengths))

    def minima(self, offset: int, num_hashes: int) -> np.ndarray:
        """Compute one MinHash signature per text, starting at hash ``offset``. Texts without shingles get zeros."""
        values = self.hashes.astype(np.uint32) | np.uint32(1)
        has_shingles = self.lengths > 0
        multipliers = _hash_multipliers(offset, num_hashes).astype(np.uint32)[:, None]
        starts = start_offsets(self.lengths)[has_shingles]
        batch_size = max(_CELLS_PER_BATCH // max(len(values), 1), 1)
        batch_minima = [
            np.minimum.reduceat(
                multipliers[i : i + batch_size] * values, starts, axis=1
            )
            for i in range(0, num_hashes, batch_size)
        ]
        signatures = np.zeros((len(self.lengths), num_hashes), np.uint32)
        signatures[has_shingles] = np.concatenate(batch_minima).T
        return signatures

    def buckets(self, config: SimilarityConfig) -> np.ndarray:
        """Return the LSH bucket of each text in each band."""
        num_hashes = config.bands * config.band_length
        weighted_signatures = self.minima(0, num_hashes) * _hash_multipliers(
            0, num_hashes
        )
        return (
            weighted_signatures.reshape(-1, config.bands, config.band_length)
            .sum(axis=2)
            .view(np.int64)
        )


def merge_similar(
    shingles: Shingles,
    group_ids: np.ndarray,
    sides: np.ndarray,
    config: SimilarityConfig,
) -> np.ndarray:
    """Merge groups that contain similar texts, mapping each 0-based group id to the lowest in its connected component.

    If both ``sides`` are present, only pairs from opposite sides are compared. Pairs that are already connected are
    skipped, so a cluster of mutually similar texts costs about one comparison per text.
    """
    is_candidate = np.zeros((len(group_ids), len(group_ids)), bool)
    for band in shingles.buckets(config).T.copy():
        is_candidate |= band[:, None] == band
    if sides.any() and not sides.all():
        is_candidate &= sides[:, None] != sides
    pairs = np.argwhere(np.triu(is_candidate, 1))

    # Prune with different hashes than the bands use, so that candidate selection does not bias the posterior.
    offset = config.bands * config.band_length
    get_signatures = cache(
        lambda batch: shingles.minima(
            offset + batch * HASHES_PER_BATCH, HASHES_PER_BATCH
        )
    )
    get_bitsets = cache(lambda: _BitSets(shingles))
    roots = np.arange(group_ids.max() + 1)
    batch_size = len(group_ids)
    while len(pairs):
        pair_batch = pairs[:batch_size]
        pairs = pairs[batch_size:]
        is_disconnected = (
            roots[group_ids[pair_batch[:, 0]]] != roots[group_ids[pair_batch[:, 1]]]
        )
        pairs_to_verify = prune_candidate_pairs(
            pair_batch[is_disconnected], get_signatures, config
        )
        if len(pairs_to_verify):
            roots = _union_components(
                roots,
                group_ids[
                    pairs_to_verify[
                        config.is_reached(*get_bitsets().overlaps(pairs_to_verify))
                    ]
                ],
            )
        batch_size = min(4 * batch_size, _PAIRS_PER_BATCH)
    return roots


def prune_candidate_pairs(
    pairs: np.ndarray,
    get_signatures: Callable[[int], np.ndarray],
    config: SimilarityConfig,
) -> np.ndarray:
    """Compare signatures in batches, dropping a pair as soon as its posterior rules out reaching the threshold."""
    match_counts = np.zeros(len(pairs), np.int64)
    for batch, min_matches in enumerate(config.least_agreements):
        if not len(pairs):
            break
        signatures = get_signatures(batch)
        match_counts += np.count_nonzero(
            signatures[pairs[:, 0]] == signatures[pairs[:, 1]], axis=1
        )
        pairs = pairs[match_counts >= min_matches]
        match_counts = match_counts[match_counts >= min_matches]
    return pairs


class _BitSets:
    """Exact shingle sets stored as bitsets, with one bit for each shingle that occurs in more than one text."""

    def __init__(self, shingles: Shingles) -> None:
        rows, ids = shingles.members()
        is_shared = np.bincount(ids) > 1
        row_indices = rows[is_shared[ids]]
        bit_positions = (np.cumsum(is_shared) - 1)[ids[is_shared[ids]]]
        self.sizes = np.bincount(rows, minlength=len(shingles.lengths))
        self.bits = np.zeros((len(self.sizes), is_shared.sum() // 64 + 1), np.uint64)
        flat_indices = row_indices * self.bits.shape[1] + bit_positions // 64
        np.add.at(
            self.bits.ravel(),
            flat_indices,
            np.uint64(1) << (bit_positions % 64).view(np.uint64),
        )

    def overlaps(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the exact intersection and union sizes for each pair."""
        batches = np.array_split(
            pairs, len(pairs) * self.bits.shape[1] // _CELLS_PER_BATCH + 1
        )
        intersections = (
            self.bits[batch[:, 0]] & self.bits[batch[:, 1]] for batch in batches
        )
        intersection_sizes = np.concatenate(
            [
                np.bitwise_count(bits).sum(axis=1, dtype=np.int64)
                for bits in intersections
            ]
        )
        return intersection_sizes, self.sizes[pairs].sum(axis=1) - intersection_sizes


def _union_components(roots: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Run union-find, attaching each edge's larger root to the smaller until both of its endpoints share a root."""
    while len(edges := edges[roots[edges[:, 0]] != roots[edges[:, 1]]]):
        endpoint_roots = roots[edges]
        np.minimum.at(roots, endpoint_roots.max(axis=1), endpoint_roots.min(axis=1))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _hash_multipliers(offset: int, count: int) -> np.ndarray:
    return splitmix64(np.arange(offset, offset + count, dtype=np.uint64)) | np.uint64(1)
