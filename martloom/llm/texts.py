"""Cutting the texts of one Arrow batch into words, inside a task and without a Python loop over them."""

from __future__ import annotations

import itertools
import string
import unicodedata
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Working arrays are many times the size of their text, so a batch is taken in blocks of about this size.
BLOCK_BYTES = 2**20

# How the Unicode names start in the scripts that put no spaces between words.
_UNSEGMENTED_SCRIPTS = (
    "CJK",
    "HIRAGANA",
    "KATAKANA",
    "THAI",
    "LAO",
    "KHMER",
    "MYANMAR",
)


class Words(NamedTuple):
    """The words of some texts in reading order: the ``row`` of each, and its place in the ``vocabulary``."""

    row: np.ndarray
    ids: np.ndarray
    vocabulary: pa.Array

    def per_text(self, texts: int, weights: np.ndarray | None = None) -> np.ndarray:
        """The number of words in each text, or the sum of their whole-number ``weights`` by vocabulary entry."""
        return np.bincount(
            self.row, None if weights is None else weights[self.ids], texts
        ).astype(np.int64)


def iter_blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[pa.Array]:
    """Consecutive slices of whole texts, of about ``limit`` bytes. A longer text is a slice of its own."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    long = sizes > limit
    cuts = np.flatnonzero((np.diff(np.cumsum(sizes) // limit) > 0) | long[:-1]) + 1
    for start, end in itertools.pairwise([0, *cuts.tolist(), len(texts)]):
        yield texts[start:end]


def iter_passages(
    texts: pa.Array, limit: int = BLOCK_BYTES
) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Like ``blocks``, but a long text is cut too, at white space if it has any. Each piece comes with its row."""
    first = 0
    for block in iter_blocks(texts, limit):
        if len(block) != 1:
            yield np.arange(first, first + len(block)), block
        else:
            for piece in _chunk_utf8(block[0].as_buffer(), limit):
                yield np.array([first]), pa.array([piece], pa.string())
        first += len(block)


def _chunk_utf8(text: pa.Buffer, limit: int) -> Iterator[bytes]:
    """Cut UTF-8 after the last white space within ``limit`` bytes, or failing that after the last whole character."""
    while len(text) > limit:
        head = text[:limit].to_pybytes()
        end = max(map(head.rfind, string.whitespace.encode())) + 1 or len(
            head.decode(errors="ignore").encode()
        )
        yield head[:end]
        text = text[end:]
    yield text.to_pybytes()


def split_words(texts: pa.Array) -> Words:
    """The runs of characters between ASCII white space."""
    pieces = pc.ascii_split_whitespace(texts)
    words = pieces.flatten()
    row = pc.list_parent_indices(pieces)
    filled = pc.not_equal(pc.binary_length(words), 0)
    if filled.false_count:
        words = words.filter(filled)
        row = row.filter(filled)
    return _dictionary_encode(words, row.to_numpy())


def split_lines(texts: pa.Array) -> Words:
    """The lines that hold more than ASCII white space, as if each were a word."""
    pieces = pc.split_pattern(texts, "\n")
    lines = pieces.flatten()
    filled = pc.and_not(
        pc.not_equal(pc.binary_length(lines), 0), pc.ascii_is_space(lines)
    )
    return _dictionary_encode(
        lines.filter(filled), pc.list_parent_indices(pieces).filter(filled).to_numpy()
    )


def split_normalized_words(texts: pa.Array) -> Words:
    """The runs of letters and digits, whatever their case or Unicode form. The vocabulary is UTF-32, with repeats.

    In scripts that are written without spaces, each character is a word.
    """
    spaced = split_words(texts)
    folded = unicodedata.normalize(
        "NFKC", _join_texts(spaced.vocabulary, "\n")
    ).casefold()
    points = np.frombuffer(f"\n{folded}".encode("utf-32-le"), np.uint32)
    inside = evaluate_char_predicate(
        points, lambda character: unicodedata.category(character)[0] in "LMN"
    )
    alone = evaluate_char_predicate(
        points,
        lambda character: unicodedata.name(character, "").startswith(
            _UNSEGMENTED_SCRIPTS
        ),
    )
    joins = inside & ~alone
    opens = inside & ~(joins & np.roll(joins, 1))
    offsets = 4 * np.append(np.flatnonzero(opens[inside]), inside.sum())
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(points[inside])]
    vocabulary = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
    pieces = np.add.reduceat(opens, np.flatnonzero(points == ord("\n")), dtype=np.int64)
    counts = pieces[spaced.ids]
    ids = np.repeat(start_offsets(pieces)[spaced.ids], counts) + positions_within_runs(
        counts
    )
    return Words(np.repeat(spaced.row, counts), ids, vocabulary)


def _dictionary_encode(words: pa.Array, row: np.ndarray) -> Words:
    encoded = words.dictionary_encode()
    return Words(row, encoded.indices.to_numpy().astype(np.int64), encoded.dictionary)


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all texts in one array, and how many each text has."""
    points = np.frombuffer(_join_texts(texts, "").encode("utf-32-le"), np.uint32)
    return points, pc.utf8_length(texts).to_numpy().astype(np.int64)


def _join_texts(texts: pa.Array, separator: str) -> str:
    as_one = pa.LargeListArray.from_arrays([0, len(texts)], texts)
    return pc.binary_join(as_one, pa.scalar(separator, texts.type))[0].as_py()


def evaluate_char_predicate(
    points: np.ndarray, test: Callable[[str], bool]
) -> np.ndarray:
    """A test applied to every code point. Python sees each distinct character once."""
    seen = np.bincount(points)
    passed = np.zeros(len(seen), bool)
    passed[seen > 0] = [test(chr(point)) for point in np.flatnonzero(seen)]
    return passed.take(points)


def hash_words(vocabulary: pa.Array) -> np.ndarray:
    """A 64-bit hash of each non-empty word, the same in every process."""
    points, lengths = to_code_points(vocabulary)
    placed = positions_within_runs(lengths).view(np.uint64) << np.uint64(21) | points
    return splitmix64(np.add.reduceat(splitmix64(placed), start_offsets(lengths)))


def encode_ngrams(ids: np.ndarray, width: int) -> np.ndarray:
    """A number for every run of ``width`` non-negative ids. Exactly the equal runs get equal numbers."""
    count = max(len(ids) - width + 1, 0)
    base = int(ids.max(initial=0)) + 1
    keys, bound = ids[:count], base
    for shift in range(1, width):
        if bound * base >= 2**63:
            keys, bound = factorize(keys), count
        keys = keys * base + ids[shift : shift + count]
        bound = bound * base
    return factorize(keys)


def factorize(keys: np.ndarray) -> np.ndarray:
    """Number the distinct keys from 0, in order of appearance."""
    return pa.array(keys).dictionary_encode().indices.to_numpy().astype(np.int64)


def distinct(keys: np.ndarray) -> np.ndarray:
    """The distinct keys in rising order. Sorting is much faster for this than the hashing of ``np.unique``."""
    ordered = np.sort(keys)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def start_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of some consecutive runs starts."""
    return np.cumsum(lengths) - lengths


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """For every element of some consecutive runs, its place in its own run."""
    return np.arange(lengths.sum()) - np.repeat(start_offsets(lengths), lengths)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit numbers one to one, with the SplitMix64 function."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values
