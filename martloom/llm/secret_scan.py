"""Detect credentials in text using known patterns and a likelihood ratio of random strings versus identifiers."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martloom.llm.frames import (
    make_arrow_udf,
    quoted_col,
    sum_over_batches,
    sanitized_text_col,
    uniform,
)
from martloom.llm.texts import to_code_points, iter_passages
from martloom.sources.workspace import materialize_lookup

# Known secret formats; the last capture group is the secret. Spans with the same start are listed in this order.
PATTERNS = {
    "assign": r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"(AKIA[A-Z0-9]{16,})",
    "hex": r"([0-9a-f]{24,})",
}
MIN_SECRET_LENGTH = 6
RANDOM_KIND = "random"
# Per-character threshold. Random keys score about 1.8, and identifiers below 0.5 even in a language unseen in training.
MIN_LOG_RATIO = 0.6

_ALPHABET = string.ascii_letters + string.digits + "+/_=-."
_CANDIDATE_PATTERN = r"([A-Za-z0-9+/_-]{16,}={0,2})"
_EDGE = 0
_FOREIGN = 1
_SYMBOLS = len(_ALPHABET) + 2
_ASCII_TO_SYMBOL = np.array(
    [_ALPHABET.find(chr(code_point)) + 2 for code_point in range(128)]
)
_MIN_BACKOFF_WEIGHT = 0.25
_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "log_ratio": pa.float64(),
        "match_start": pa.int64(),
    }
)

# SQL expressions that generate samples from each word's spelling and from its hash in hex, base64 and base62.
# Digits are kept as rare in the non-secret samples as they are in real text.
_ORDINARY_FORMS = (
    "word",
    "title",
    "upper(word)",
    "word || title",
    "word || '_' || word",
    "upper(word || '_' || word)",
    "word || '-' || word || '-' || number % 3000",
    "'/' || word || '/' || title",
    "IF(number % 5 = 0, word || number % 97, word)",
    "IF(number % 5 = 1, lpad(string(number * 997), 16, '0'), word)",
    "IF(number % 5 = 2, date_format(timestamp_seconds(number), 'yyyy-MM-dd_HHmmss'), word)",
    "repeat(substr('-_+/0xX' || word, number % 9 + 1, 1), 8)",
)
_RANDOM_FORMS = (
    "hex",
    "upper(hex)",
    "mixed",
    "translate(mixed, '+/=', '-_')",
    "plain",
    "upper(plain)",
    "lower(plain)",
)
# Enough hashes for every base64 trigram to appear a few times.
_MIN_HASHES = 20_000


@dataclass(frozen=True)
class SecretModel:
    """Trigram model holding the random-versus-ordinary log-likelihood ratio of a character given the previous two."""

    log_ratios: np.ndarray

    def score(self, tokens: pa.Array) -> np.ndarray:
        """Return each token's log-likelihood ratio. A positive score means the token is more likely random."""
        scores = np.zeros(len(tokens))
        for token_indices, chunks in iter_passages(tokens):
            rows, transitions = _transitions(chunks)
            scores[token_indices] += np.bincount(
                rows, self.log_ratios.take(transitions), len(chunks)
            )
        return scores


def fit_secret_model(
    samples: DataFrame, *, token_column: str = "token", label_column: str = "secret"
) -> SecretModel:
    """Fit a second-order character Markov chain to the tokens labelled true, and one to those labelled false.

    All samples are counted, including duplicates, except those with a null token or label. A class without samples
    gets uniform transition probabilities.
    """
    labelled = samples.filter(quoted_col(token_column).isNotNull()).select(
        sanitized_text_col(token_column).alias("token"),
        quoted_col(label_column).try_cast("boolean").cast("int").alias("label"),
    )
    counts = sum_over_batches(
        labelled.dropna(), _count_transitions, (2, _SYMBOLS, _SYMBOLS, _SYMBOLS)
    )
    ordinary_probs, random_probs = map(_smooth_counts, counts)
    return SecretModel(np.log(random_probs / ordinary_probs).astype(np.float32))


def bootstrap_samples(
    documents: DataFrame,
    *,
    max_documents: int = 500,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Generate ``token, secret`` training samples from up to ``max_documents`` randomly sampled unlabelled documents.

    Negative samples are the corpus's words, identifiers and URL paths built from them, numbers, dates and separator
    lines. Positive samples are hashes in the encodings commonly used for keys.
    """
    sample_key = uniform("secret samples", quoted_col(id_column))
    sampled = (
        documents.filter(sample_key * documents.count() < max_documents)
        .orderBy(sample_key)
        .limit(max_documents)
    )
    word = F.explode(
        F.regexp_extract_all(sanitized_text_col(text_column), F.lit("[A-Za-z]{2,}"), 0)
    )
    words = materialize_lookup(
        sampled.select(word.alias("word"))
        .select(F.lower("word").alias("word"))
        .distinct()
    )
    name_parts = words.selectExpr(
        "word", "initcap(word) AS title", "crc32(word) AS number"
    )
    salts = F.explode(F.sequence(F.lit(0), F.lit(_MIN_HASHES // max(words.count(), 1))))
    hashes = words.withColumn("salt", salts).selectExpr(
        "sha2(word || salt, 256) AS hex"
    )
    keys = hashes.selectExpr(
        "hex", "base64(unhex(hex)) AS mixed", "translate(mixed, '+/=', '') AS plain"
    )
    return _generate_token_variants(name_parts, _ORDINARY_FORMS, secret=False).union(
        _generate_token_variants(keys, _RANDOM_FORMS, secret=True)
    )


def find_secrets(
    documents: DataFrame,
    model: SecretModel,
    *,
    min_log_ratio: float = MIN_LOG_RATIO,
    text_column: str = "text",
) -> DataFrame:
    """Add a ``secrets`` array with each secret's ``kind``, ``start``, ``end`` and ``log_ratio``, sorted by start.

    Offsets are zero-based code point positions, and ``end`` is exclusive. Each of ``PATTERNS`` yields its leftmost
    non-overlapping matches of at least six characters, regardless of model score. The model adds, as ``random``, every
    run of 16 or more base64 characters scoring at least ``min_log_ratio`` per character, unless a match covers it.

    ``start`` is the offset of the secret value, which is what gets redacted. ``match_start`` is the offset of the whole
    match, which for an assignment begins at the key name.

    A null or empty text has no secrets. Each row is scanned in full and independently, so duplicate rows are preserved.
    An existing ``secrets`` column is replaced.
    """
    return_type = "array<struct<kind: string, start: bigint, end: bigint, log_ratio: double, match_start: bigint>>"
    scan_udf = make_arrow_udf(partial(_scan, model, min_log_ratio), return_type)
    return documents.withColumn("secrets", scan_udf(sanitized_text_col(text_column)))


def redact_secrets(
    scanned: DataFrame, *, mask: str = "[SECRET]", text_column: str = "text"
) -> DataFrame:
    """Replace the spans from ``find_secrets`` with ``mask``, merging overlapping spans. A null text stays null."""
    redacted = make_arrow_udf(partial(_redact, mask), "string")(
        sanitized_text_col(text_column), "secrets"
    )
    return scanned.withColumn(
        text_column, F.when(quoted_col(text_column).isNotNull(), redacted)
    )


def _generate_token_variants(
    df: DataFrame, expressions: Sequence[str], *, secret: bool
) -> DataFrame:
    return df.select(
        F.explode(F.array(*map(F.expr, expressions))).alias("token"),
        F.lit(secret).alias("secret"),
    )


def _redact(mask: str, texts: pa.Array, secrets: pa.Array) -> pa.Array:
    def mask_spans(text: str, spans: list[dict]) -> str:
        segments, cursor = [], 0
        for span in spans:
            if span["start"] >= cursor:
                segments.append(text[cursor : span["start"]])
            cursor = max(cursor, span["end"])
        return mask.join([*segments, text[cursor:]])

    has_secrets = pc.greater(pc.list_value_length(secrets).fill_null(0), 0)
    redacted = map(
        mask_spans,
        texts.filter(has_secrets).to_pylist(),
        secrets.filter(has_secrets).to_pylist(),
    )
    return pc.replace_with_mask(texts, has_secrets, pa.array(redacted, texts.type))


def _scan(model: SecretModel, min_log_ratio: float, texts: pa.Array) -> pa.Array:
    spans_by_row = [[] for _ in range(len(texts))]
    pattern_spans = [
        (row, kind, *span)
        for kind, pattern in PATTERNS.items()
        for row, *span in _find_matches(texts, pattern, model)
    ]
    random_spans = [
        (row, RANDOM_KIND, start, end, log_ratio, match_start)
        for row, start, end, log_ratio, match_start in _find_matches(
            texts, _CANDIDATE_PATTERN, model
        )
        if log_ratio >= min_log_ratio * (end - start)
    ]
    max_end_by_row = {}
    for row, kind, start, end, log_ratio, match_start in sorted(
        pattern_spans + random_spans, key=lambda span: span[2]
    ):
        if kind != RANDOM_KIND or end > max_end_by_row.get(row, 0):
            spans_by_row[row].append((kind, start, end, log_ratio, match_start))
            max_end_by_row[row] = max(end, max_end_by_row.get(row, 0))
    return pa.array(spans_by_row, pa.list_(_SPAN_TYPE))


def _find_matches(
    texts: pa.Array, pattern: str, model: SecretModel
) -> Iterator[tuple[int, int, int, float, int]]:
    """Yield ``(row, start, end, score, match_start)`` per match. Arrow's regex engine prefilters the texts."""
    regex = re.compile(pattern, re.ASCII)
    positions = []
    tokens = []
    for row in pc.indices_nonzero(pc.match_substring_regex(texts, pattern)).to_pylist():
        for match in regex.finditer(texts[row].as_py()):
            if len(token := match.group(regex.groups)) >= MIN_SECRET_LENGTH:
                positions.append((row, *match.span(regex.groups), match.start()))
                tokens.append(token)
    scores = model.score(pa.array(tokens, pa.string())).tolist()
    return (
        (row, start, end, score, match_start)
        for (row, start, end, match_start), score in zip(positions, scores)
    )


def _transitions(tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For each character and end-of-token marker, return the token's row and the index of the trigram ending there."""
    code_points, lengths = to_code_points(tokens)
    rows = np.repeat(np.arange(len(tokens)), lengths + 1)
    symbols = np.full(len(code_points) + 2 * len(tokens) + 1, _EDGE)
    positions = np.arange(len(code_points)) + 2 * np.repeat(
        np.arange(1, len(tokens) + 1), lengths
    )
    symbols[positions] = np.where(
        code_points < 128, _ASCII_TO_SYMBOL[code_points % 128], _FOREIGN
    )
    last = np.arange(len(rows)) + rows + 2
    return (
        rows,
        (symbols[last - 2] * _SYMBOLS + symbols[last - 1]) * _SYMBOLS + symbols[last],
    )


def _count_transitions(samples: pa.RecordBatch) -> np.ndarray:
    rows, transitions = _transitions(samples["token"])
    flat_indices = samples["label"].to_numpy()[rows] * _SYMBOLS**3 + transitions
    return np.bincount(flat_indices, minlength=2 * _SYMBOLS**3).reshape(
        2, _SYMBOLS, _SYMBOLS, _SYMBOLS
    )


def _smooth_counts(counts: np.ndarray) -> np.ndarray:
    """Estimate P(last symbol | context) with Witten-Bell interpolation, backing off to the uniform distribution.

    The lower-order model always keeps some weight. Otherwise one rare bigram would make any identifier score as random.
    """
    backoff_probs = (
        _smooth_counts(counts.sum(axis=0)) if counts.ndim > 1 else 1 / _SYMBOLS
    )
    num_distinct = np.maximum(np.count_nonzero(counts, axis=-1, keepdims=True), 1)
    context_totals = counts.sum(axis=-1, keepdims=True)
    backoff_weight = np.maximum(num_distinct, _MIN_BACKOFF_WEIGHT * context_totals)
    return (counts + backoff_weight * backoff_probs) / (context_totals + backoff_weight)
