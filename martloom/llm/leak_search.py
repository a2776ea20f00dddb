"""Search the texts of an Arrow batch for benchmark items within a word-level edit distance."""

from __future__ import annotations

import itertools
import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from martloom.llm.cgk import FOREIGN, WindowIndex
from martloom.llm.texts import (
    BLOCK_BYTES,
    iter_passages,
    split_normalized_words,
    splitmix64,
)

# Patterns are bucketed by length in powers of this factor. Each bucket's shortest pattern sets its window width.
_LENGTH_FACTOR = 1.3
_PAIR_BITS = 22


@dataclass(frozen=True)
class Tolerance:
    """Fuzzy matching settings: the allowed word-level Levenshtein distance and the target recall.

    An item's edit budget is ``edit_share`` of its word count, capped at ``max_edits``. Exact matches are always found;
    matches that use the full budget at random positions are found with probability ``recall``. Items shorter than
    ``min_words`` are ignored because they are not evidence of a leak.

    Items longer than ``excerpt_words`` are also searched as overlapping excerpts of that length; None disables this.
    With the defaults, any 13 consecutive words of such an item are within the edit budget of some excerpt.
    """

    edit_share: float = 0.2
    max_edits: int = 20
    recall: float = 0.99
    min_words: int = 5
    excerpt_words: int | None = 16
    seed: int = 0

    def __post_init__(self) -> None:
        has_valid_sizes = (
            1 <= self.min_words <= (self.excerpt_words or self.min_words)
            and self.max_edits >= 0
        )
        if not (has_valid_sizes and 0 <= self.edit_share < 0.5 and 0 < self.recall < 1):
            raise ValueError(f"{self} is out of range")

    def edits(self, num_words: int) -> int:
        """Return the edit budget for a pattern of ``num_words`` words."""
        return min(int(num_words * self.edit_share), self.max_edits)

    def excerpts(self, num_words: int) -> list[slice]:
        """Return the excerpt slices to search for in addition to the full item of ``num_words`` words."""
        if not self.excerpt_words or num_words <= self.excerpt_words:
            return []
        last_start = num_words - self.excerpt_words
        starts = [*range(0, last_start, self.edits(self.excerpt_words) + 1), last_start]
        return [slice(start, start + self.excerpt_words) for start in starts]


class Pattern(NamedTuple):
    """A benchmark item or excerpt encoded as word ids, with its edit budget."""

    item: int
    is_excerpt: bool
    words: np.ndarray
    edits: int


class WordChunk(NamedTuple):
    """Word ids (``numbers``) and per-text word ``counts`` for consecutive texts, or one text from ``first_word`` on."""

    first_row: int
    first_word: int
    numbers: np.ndarray
    counts: np.ndarray

    def continued(self, word_ids: np.ndarray, overlap: int) -> WordChunk:
        """Return the next chunk of the same text: this chunk's last ``overlap`` words followed by ``word_ids``."""
        overlap_start = max(len(self.numbers) - overlap, 0)
        combined_ids = np.concatenate([self.numbers[overlap_start:], word_ids])
        return WordChunk(
            self.first_row,
            self.first_word + overlap_start,
            combined_ids,
            np.array([len(combined_ids)]),
        )


@dataclass(frozen=True)
class ItemIndex:
    """A benchmark's search patterns, with one window index per length bucket, ordered longest first."""

    vocabulary: pa.Array
    patterns: list[Pattern]
    word_pairs: np.ndarray
    indexes: list[WindowIndex]

    @classmethod
    def build(cls, texts: pa.Array, tolerance: Tolerance) -> ItemIndex:
        """Build an index over non-null texts, identifying each item by its position in the array."""
        words = split_normalized_words(texts)
        encoded_vocab = words.vocabulary.dictionary_encode()
        word_ids = encoded_vocab.indices.to_numpy().astype(np.int64)[words.ids] + 1
        patterns, length_buckets = [], defaultdict(dict)
        for idx, item in enumerate(
            np.split(word_ids, np.cumsum(words.per_text(len(texts))))
        ):
            if len(item) >= tolerance.min_words:
                segments = [
                    item,
                    *(item[excerpt] for excerpt in tolerance.excerpts(len(item))),
                ]
                patterns += [
                    Pattern(
                        idx, segment is not item, segment, tolerance.edits(len(segment))
                    )
                    for segment in segments
                ]
        for idx, pattern in enumerate(patterns):
            length_buckets[int(math.log(len(pattern.words), _LENGTH_FACTOR))][idx] = (
                pattern.words,
                pattern.edits,
            )

        rng = np.random.default_rng(tolerance.seed)
        bigram_filter = np.zeros(2**_PAIR_BITS, np.uint8)
        indexes = []
        for bucket_idx, (_, bucket) in enumerate(
            sorted(length_buckets.items(), reverse=True)
        ):
            bigram_filter[
                _pair_hash_slots(
                    np.concatenate([segment for segment, _ in bucket.values()])
                )
            ] |= _class_bit(bucket_idx)
            indexes.append(WindowIndex.build(bucket, tolerance.recall, rng))
        return cls(encoded_vocab.dictionary, patterns, bigram_filter, indexes)

    @property
    def recall(self) -> float:
        """The minimum measured recall across all length buckets."""
        return min((index.recall for index in self.indexes), default=1.0)

    def search(
        self, texts: pa.Array, chunk_bytes: int = BLOCK_BYTES
    ) -> list[tuple[int, ...]]:
        """Return ``(row, item, is_excerpt, edits, first_word, end_word)`` for each item matched in each row.

        Only the closest passage is reported, and full-item matches take precedence over excerpts. Text is processed in
        chunks of roughly ``chunk_bytes``, regardless of document length.
        """
        best_matches = {}
        for first_row, first_word, word_ids, counts in self._stretches(
            texts, chunk_bytes
        ):
            row_offsets = np.append(0, np.cumsum(counts))
            for row, pattern, start, end in self._regions(
                word_ids, np.repeat(np.arange(len(counts)), counts), row_offsets
            ):
                match_key = first_row + row, pattern.item
                current_best = best_matches.get(match_key, (True, math.inf))
                if current_best[:2] < (pattern.is_excerpt, 0):
                    continue
                if passage := find_closest_passage(
                    pattern.words.tolist(), word_ids[start:end].tolist(), pattern.edits
                ):
                    (edits, match_start, match_end), offset = (
                        passage,
                        first_word + start - int(row_offsets[row]),
                    )
                    best_matches[match_key] = min(
                        current_best,
                        (
                            pattern.is_excerpt,
                            edits,
                            offset + match_start,
                            offset + match_end,
                        ),
                    )
        return [
            (*match_key, *match) for match_key, match in sorted(best_matches.items())
        ]

    def _stretches(self, texts: pa.Array, chunk_bytes: int) -> Iterator[WordChunk]:
        """Yield the texts as chunks of word ids. Chunks of a long text overlap by the longest possible match."""
        prev_chunk = None
        for rows, passages in iter_passages(texts, chunk_bytes) if len(texts) else ():
            words = split_normalized_words(passages)
            vocab_indices = pc.index_in(words.vocabulary, self.vocabulary).fill_null(
                FOREIGN - 1
            )
            word_ids = (vocab_indices.to_numpy().astype(np.int64) + 1)[words.ids]
            chunk = WordChunk(int(rows[0]), 0, word_ids, words.per_text(len(passages)))
            if prev_chunk and prev_chunk.first_row == chunk.first_row:
                chunk = prev_chunk.continued(word_ids, self._longest_passage)
            yield (prev_chunk := chunk)

    @cached_property
    def _longest_passage(self) -> int:
        return max(
            (len(pattern.words) + pattern.edits for pattern in self.patterns), default=0
        )

    def _regions(
        self, word_ids: np.ndarray, rows: np.ndarray, row_offsets: np.ndarray
    ) -> Iterator[tuple[int, Pattern, int, int]]:
        """Yield candidate regions around window hash collisions as ``(row, pattern, start, end)``, merging overlaps.

        A window starts at every word. Each edit changes at most two bigrams, so a window cannot match if more than two
        bigrams per allowed edit are missing from the bucket's patterns. Such windows are skipped.
        """
        bucket_masks = self.word_pairs.take(_pair_hash_slots(word_ids))
        for bucket_idx, index in enumerate(self.indexes):
            cum_misses = np.append(
                np.int32(0),
                np.cumsum(bucket_masks & _class_bit(bucket_idx) == 0, dtype=np.int32),
            )
            cum_misses_at_end = np.append(
                cum_misses, cum_misses[-1] + np.arange(1, index.width, dtype=np.int32)
            )[index.width - 1 :]
            starts = np.flatnonzero(
                (cum_misses_at_end - cum_misses)[: len(word_ids)] <= 2 * index.edits
            )
            pattern_ids, starts = index.candidates(
                word_ids, starts, row_offsets[rows[starts] + 1]
            )
            hits = zip(rows[starts].tolist(), pattern_ids.tolist(), starts.tolist())
            for (row, pattern_id), group in itertools.groupby(
                hits, key=lambda hit: hit[:2]
            ):
                pattern = self.patterns[pattern_id]
                lookbehind, lookahead = 2 * pattern.edits, 2 * pattern.edits + len(
                    pattern.words
                )
                for start, end in _merge_spans(
                    (pos - lookbehind, pos + lookahead) for *_, pos in group
                ):
                    yield row, pattern, max(start, int(row_offsets[row])), min(
                        end, int(row_offsets[row + 1])
                    )


def find_closest_passage(
    pattern: Sequence[int], text: Sequence[int], max_edits: int
) -> tuple[int, int, int] | None:
    """Return ``(edits, start, end)`` for the passage closest to ``pattern``, or None if it exceeds ``max_edits``."""
    if sum(map(set(text).__contains__, pattern)) < len(pattern) - max_edits:
        return None
    edits, end = _min_edit_distance(pattern, text)
    if edits > max_edits:
        return None
    return (
        edits,
        end
        - _min_edit_distance(
            pattern[::-1], text[max(end - len(pattern) - edits, 0) : end][::-1]
        )[1],
        end,
    )


def _min_edit_distance(pattern: Sequence[int], text: Sequence[int]) -> tuple[int, int]:
    """Return the minimum edit distance to any passage and its earliest end (Myers's bit-vector algorithm, 1999)."""
    position_masks = defaultdict(int)
    for pos, word in enumerate(pattern):
        position_masks[word] |= 1 << pos
    full_mask = (1 << len(pattern)) - 1
    high_bit = len(pattern) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best = (len(pattern), 0)
    for end, word in enumerate(text, start=1):
        eq_mask = position_masks.get(word, 0) | vert_neg
        diag_zero = (((eq_mask & vert_pos) + vert_pos) ^ vert_pos) | eq_mask
        horiz_pos = (vert_neg | ~(diag_zero | vert_pos)) & full_mask
        horiz_neg = vert_pos & diag_zero
        distance += (horiz_pos >> high_bit) - (horiz_neg >> high_bit)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
        if distance < best[0]:
            best = distance, end
            if not distance:
                break
    return best


def _merge_spans(spans: Iterator[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    start, end = next(spans)
    for next_start, next_end in spans:
        if next_start > end:
            yield start, end
            start = next_start
        end = next_end
    yield start, end


def _class_bit(bucket_idx: int) -> np.uint8:
    """Return a length bucket's bit in the bigram filter. Buckets sharing a bit only cause extra false positives."""
    return np.uint8(1 << bucket_idx % 8)


def _pair_hash_slots(word_ids: np.ndarray) -> np.ndarray:
    bigrams = (word_ids[:-1] << 32 | word_ids[1:]).view(np.uint64)
    return (splitmix64(bigrams) >> np.uint64(64 - _PAIR_BITS)).view(np.int64)
