"""Text statistics used by the quality rules, computed over each full text in a single pass."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from martloom.llm.frames import make_arrow_udf, sanitized_text_col, with_derived_columns
from martloom.llm.texts import (
    Words,
    iter_blocks,
    evaluate_char_predicate,
    to_code_points,
    factorize,
    distinct,
    split_lines,
    split_words,
    start_offsets,
    encode_ngrams,
)

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5
SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_letters",
    "n_capitals",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_echo_words",
)


def with_text_signals(documents: DataFrame, *, text_column: str = "text") -> DataFrame:
    """Add the ``SIGNALS`` columns. Words are split on ASCII whitespace and compared case-sensitively.

    * ``word_chars``, ``n_letters``, ``n_capitals``, ``n_symbols``: code points in words, in total and by class.
    * ``n_lines``: non-blank lines. ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    * ``n_repeat_words``: words covered by a repeated 5-gram, including its first occurrence.
    * ``n_echo_words``: words identical to the preceding word.

    All signals are 0 for a null or empty text. Rows are processed independently, so duplicate rows are preserved.
    Existing columns with the same names are overwritten.
    """
    signals_udf = make_arrow_udf(
        _measure_batch, ", ".join(f"{name} bigint" for name in SIGNALS)
    )
    return with_derived_columns(
        documents,
        signals_udf(sanitized_text_col(text_column)),
        lambda counts: {name: counts[name] for name in SIGNALS},
    )


def _measure_batch(texts: pa.Array) -> pa.Array:
    block_signals = [_measure(block) for block in iter_blocks(texts)]
    return pa.StructArray.from_arrays(
        [
            np.concatenate([signals[name] for signals in block_signals])
            for name in SIGNALS
        ],
        SIGNALS,
    )


def _measure(texts: pa.Array) -> dict[str, np.ndarray]:
    num_texts = len(texts)
    words = split_words(texts)
    lines = split_lines(texts)
    code_points, lengths = to_code_points(words.vocabulary)

    def count_chars(predicate: Callable[[str], bool]) -> np.ndarray:
        return words.per_text(
            num_texts,
            np.add.reduceat(
                evaluate_char_predicate(code_points, predicate),
                start_offsets(lengths),
                dtype=np.int64,
            ),
        )

    distinct_line_counts = np.bincount(
        distinct(lines.row << 32 | lines.ids) >> 32, minlength=num_texts
    )
    repeats_previous = (words.ids[1:] == words.ids[:-1]) & (
        words.row[1:] == words.row[:-1]
    )
    return {
        "n_words": words.per_text(num_texts),
        "word_chars": words.per_text(num_texts, lengths),
        "n_symbols": count_chars(lambda char: char in SYMBOLS),
        "n_letters": count_chars(str.isalpha),
        "n_capitals": count_chars(str.isupper),
        "n_lines": lines.per_text(num_texts),
        "n_dup_lines": lines.per_text(num_texts) - distinct_line_counts,
        "n_repeat_words": np.bincount(
            words.row[_in_repeated_window(words)], minlength=num_texts
        ),
        "n_echo_words": np.bincount(
            words.row[1:][repeats_previous], minlength=num_texts
        ),
    }


def _in_repeated_window(words: Words) -> np.ndarray:
    ngram_ids = encode_ngrams(words.ids, REPEAT_WINDOW)
    starts = np.flatnonzero(
        words.row[: len(ngram_ids)] == words.row[REPEAT_WINDOW - 1 :]
    )
    row_ngram_ids = factorize(words.row[starts] << 32 | ngram_ids[starts])
    repeated_starts = starts[np.bincount(row_ngram_ids)[row_ngram_ids] > 1]
    is_covered = np.zeros(len(words.ids), bool)
    for offset in range(REPEAT_WINDOW):
        is_covered[repeated_starts + offset] = True
    return is_covered
