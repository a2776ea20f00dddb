"""Resampling a corpus to target domain weights, when a document belongs to its domains only by degrees.

A classifier gives document i the posteriors p_i. Drawn r_i times on average, with t_i tokens, it adds r_i t_i p_i to
the expected domain totals. The rates are fitted by projected gradient descent on the squared distance of those totals
from the targets, starting from equal rates and kept between 0 and a ceiling.

A step moves each rate by the dot product of its posteriors with one short vector, and clips it. So the list of those
vectors is the whole solution: tasks replay it, and nothing per document is ever stored, shuffled or collected.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martloom.llm.classifier import TextClassifier
from martloom.llm.frames import (
    quoted_col,
    sum_over_batches,
    sanitized_text_col,
    uniform,
    with_derived_columns,
)
from martloom.sources.workspace import materialize_lookup

log = logging.getLogger(__name__)

# The step lengths that each pass tries at once. Length 1 is exact while no rate is at a bound.
_STEP_LENGTHS = 2 ** np.arange(0, 10, 0.5)
_RIDGE = 1e-9


@dataclass(frozen=True)
class Mixture:
    """Rates as a function of posteriors, with the ``wanted`` and the ``expected`` tokens of each domain."""

    start: float
    max_rate: float
    steps: tuple[np.ndarray, ...]
    wanted: np.ndarray
    expected: np.ndarray

    def rates(self, posteriors: np.ndarray) -> np.ndarray:
        """The rate for each row of posteriors."""
        rates = np.full(len(posteriors), self.start)
        for step in self.steps:
            rates = np.clip(rates + posteriors @ step, 0, self.max_rate)
        return rates

    def rate_column(self, posteriors: Column) -> Column:
        """``rates`` as an expression, so that a task which classifies and draws needs only one Python worker."""

        def stepped(rate: Column, step: Column) -> Column:
            moved = sum(
                (
                    posteriors[domain] * step[domain]
                    for domain in range(len(self.wanted))
                ),
                rate,
            )
            return F.least(F.greatest(moved, F.lit(0.0)), F.lit(float(self.max_rate)))

        steps = F.lit([step.tolist() for step in self.steps]).cast(
            "array<array<double>>"
        )
        return F.aggregate(steps, F.lit(self.start), stepped)


def with_domains(
    documents: DataFrame, classifier: TextClassifier, *, text_column: str = "text"
) -> DataFrame:
    """Add the ``posteriors`` of each whole text over the classifier's labels, and its words as ``n_tokens``.

    To mix by the tokens of a real tokenizer, overwrite ``n_tokens``. A null or empty text has no tokens. Input columns
    with the added names are replaced.
    """
    reading = classifier.read(sanitized_text_col(text_column))
    return with_derived_columns(
        documents,
        reading,
        lambda read: {"n_tokens": read["n_words"], "posteriors": read["posteriors"]},
    )


def tempered_weights(sizes: Mapping[str, float], exponent: float) -> dict[str, float]:
    """Weights that sum to 1, in proportion to a power of the sizes. An exponent below 1 favours the small domains."""
    total = sum(size**exponent for size in sizes.values())
    return {domain: size**exponent / total for domain, size in sizes.items()}


def fit_mixture(
    members: DataFrame,
    domains: Sequence[str],
    weights: Mapping[str, float],
    *,
    size: float = 1.0,
    max_rate: float = 4.0,
    tolerance: float = 1e-4,
    max_steps: int = 50,
) -> Mixture:
    """Fit rates to the result of ``with_domains``, for ``size`` times its tokens in the proportions of ``weights``.

    ``domains`` are the classifier's labels. One without a weight is wanted not at all, and a weight for an unknown
    domain is refused. Descent ends when no total is off by more than ``tolerance`` of all tokens wanted. Targets that
    rates up to ``max_rate`` cannot meet give the nearest mixture and a warning. Without tokens or domains, all rates
    are equal. Rows with null tokens or posteriors count for nothing; repeated rows count again.
    """
    if (
        set(weights) - set(domains)
        or min(weights.values(), default=0) < 0
        or (domains and not any(weights.values()))
    ):
        raise ValueError(
            f"need weights that are not negative and not all zero, for domains among {list(domains)}"
        )
    count = len(domains)
    members = materialize_lookup(
        members.select(
            _token_count().alias("n_tokens"), _posteriors(count).alias("posteriors")
        )
    )
    gram = sum_over_batches(members, partial(_gram_matrix, count), (count, count))
    # Posteriors sum to 1, so the rows of their Gram matrix sum to the tokens of each domain.
    available = gram.sum(axis=1)
    shares = np.array([weights.get(domain, 0.0) for domain in domains])
    start = float(min(size, max_rate))
    mixture = Mixture(
        start,
        max_rate,
        (),
        size * available.sum() * shares / shares.sum(),
        start * available,
    )
    if not available.sum():
        return mixture

    # Measuring the distance in this metric undoes the overlap between the domains, which would slow the descent.
    metric = np.linalg.inv(gram + _RIDGE * available.sum() * np.eye(count))
    enough = tolerance * mixture.wanted.sum()
    while (
        np.abs(missing := mixture.wanted - mixture.expected).max() > enough
        and len(mixture.steps) < max_steps
    ):
        steps = np.outer(_STEP_LENGTHS, metric @ missing)
        totals = sum_over_batches(
            members, partial(_expected_totals_per_step, mixture, steps), steps.shape
        )
        losses = [left @ metric @ left for left in mixture.wanted - totals]
        best = np.argmin(losses)
        if losses[best] > (1 - tolerance) * missing @ metric @ missing:
            break
        mixture = replace(
            mixture, steps=(*mixture.steps, steps[best]), expected=totals[best]
        )
    if np.abs(missing).max() > enough:
        log.warning(
            "the mixture misses its targets by these tokens: %s",
            dict(zip(domains, missing.round().tolist())),
        )
    return mixture


def with_copies(
    members: DataFrame, mixture: Mixture, *, seed: int = 0, id_column: str = "doc_id"
) -> DataFrame:
    """Add each row's ``rate`` and its ``copies``: the rate rounded down or up at random, so as to be right on average.

    The draw depends on the id and the token count, so repeated rows get the same, and rows without an id still differ.
    Input columns with the added names are replaced.
    """
    draw = uniform(f"mixture {seed}", quoted_col(id_column), _token_count())

    def rounded(value: Column) -> dict[str, Column]:
        return {"rate": value, "copies": F.floor(value + draw).cast("int")}

    return with_derived_columns(
        members, mixture.rate_column(_posteriors(len(mixture.wanted))), rounded
    )


def mix_documents(
    documents: DataFrame,
    classifier: TextClassifier,
    weights: Mapping[str, float],
    *,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    **settings: float,
) -> DataFrame:
    """The mixed corpus: every row unchanged, as many times as it is drawn. ``settings`` go to ``fit_mixture``.

    The texts are classified twice, for the fit and for the draw, so that they are neither stored nor shuffled.
    """
    rows = documents.select(
        quoted_col(id_column).alias("doc_id"),
        quoted_col(text_column).alias("text"),
        F.struct("*").alias("row"),
    )
    members = with_domains(rows, classifier)
    drawn = with_copies(
        members, fit_mixture(members, classifier.labels, weights, **settings), seed=seed
    )
    return drawn.select("row", F.explode(F.array_repeat(F.lit(0), "copies"))).select(
        "row.*"
    )


def _token_count() -> Column:
    return F.greatest(F.col("n_tokens"), F.lit(0)).cast("double")


def _posteriors(domains: int) -> Column:
    return F.coalesce("posteriors", F.array_repeat(F.lit(0.0), domains))


def _posterior_matrix(posteriors: pa.Array, domains: int) -> np.ndarray:
    return posteriors.flatten().to_numpy().reshape(len(posteriors), domains)


def _gram_matrix(domains: int, members: pa.RecordBatch) -> np.ndarray:
    posteriors = _posterior_matrix(members["posteriors"], domains)
    return posteriors.T * members["n_tokens"].to_numpy() @ posteriors


def _expected_totals_per_step(
    mixture: Mixture, steps: np.ndarray, members: pa.RecordBatch
) -> np.ndarray:
    """The expected domain totals after each of the possible next steps."""
    posteriors = _posterior_matrix(members["posteriors"], len(mixture.wanted))
    rates = np.clip(
        mixture.rates(posteriors) + steps @ posteriors.T, 0, mixture.max_rate
    )
    return rates * members["n_tokens"].to_numpy() @ posteriors
