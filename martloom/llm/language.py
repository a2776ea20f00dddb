"""Language identification using averaged subword embeddings, with calibrated scores and a calibrated score cutoff."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martloom.llm.classifier import TextClassifier, TrainingSample, fit_classifier
from martloom.llm.frames import (
    quoted_col,
    sanitized_text_col,
    uniform,
    with_derived_columns,
)
from martloom.sources.workspace import materialize_lookup

UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"
_TEMPERATURES = [2 ** (step / 4) for step in range(-8, 25)]
_SCORE_BINS = 1000


@dataclass(frozen=True)
class LanguageModel:
    """A classifier with calibrated posteriors and the minimum score required to accept a prediction."""

    classifier: TextClassifier
    cutoff: float


def fit_language_model(
    documents: DataFrame,
    *,
    max_error: float = 0.01,
    novelty: float = 0.005,
    calibration_share: float = 0.1,
    sample: TrainingSample = TrainingSample(),
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
) -> LanguageModel:
    """Train and calibrate a language classifier on the documents that have a language label.

    The classifier is trained on a bounded ``sample``. A ``calibration_share`` fraction of the texts is held out, along
    with their duplicates, to fit the softmax temperature and the score cutoff. On this holdout set, accepted
    predictions have an error rate of at most ``max_error``. The cutoff also rejects scores below both ``1 - max_error``
    and the ``novelty`` quantile of the holdout scores, since texts in unknown languages tend to score that low.

    If the holdout set is empty, the temperature defaults to 1 and the cutoff to ``1 - max_error``.
    """
    labeled_df = documents.select(
        quoted_col(id_column).alias("doc_id"),
        sanitized_text_col(text_column).alias("text"),
        quoted_col(language_column).cast("string").alias("lang"),
    ).filter("lang IS NOT NULL")
    with_letters_df = labeled_df.filter(F.col("text").rlike(_LETTER_PATTERN))
    is_holdout = uniform("calibration", F.col("text")) < calibration_share
    classifier = fit_classifier(
        with_letters_df.filter(~is_holdout), labeled_df, F.col("lang"), sample=sample
    )
    if not classifier.labels:
        return LanguageModel(classifier, 1 - max_error)

    label_index = (
        F.array_position(F.lit(list(classifier.labels)), F.col("lang")).cast("int") - 1
    )
    logits = F.transform(
        classifier.read(F.col("text"))["posteriors"], lambda prob: F.log(prob + 1e-300)
    )
    holdout_df = materialize_lookup(
        with_letters_df.filter(is_holdout).select(
            logits.alias("logits"), label_index.alias("truth")
        )
    )
    holdout_count = holdout_df.count()
    if not holdout_count:
        return LanguageModel(classifier, 1 - max_error)
    temperature = _fit_temperature(holdout_df, holdout_count)
    return LanguageModel(
        classifier.tempered(temperature),
        _fit_score_cutoff(holdout_df, temperature, max_error, novelty),
    )


def identify_language(
    documents: DataFrame, model: LanguageModel, *, text_column: str = "text"
) -> DataFrame:
    """Predict the language of each document's full text and add ``lang_pred``, ``score`` and ``accepted`` columns.

    Texts that are null or contain no letters are labeled ``und`` with score 0 and rejected, as are all texts if the
    model has no labels. Ties go to the language that sorts first. Each row is scored on its text alone, so duplicate
    rows are preserved. Existing columns with the output names are overwritten.
    """
    text = sanitized_text_col(text_column)
    languages = list(model.classifier.labels)
    is_classifiable = text.rlike(_LETTER_PATTERN) & F.lit(bool(languages))

    def build_prediction_columns(posteriors: Column) -> dict[str, Column]:
        score = F.array_max(posteriors)
        language = F.get(
            F.lit([UNDETERMINED, *languages]),
            F.array_position(posteriors, score).cast("int"),
        )
        return {
            "lang_pred": F.when(is_classifiable, language).otherwise(UNDETERMINED),
            "score": F.when(is_classifiable, score).otherwise(0.0),
            "accepted": is_classifiable & (score >= model.cutoff),
        }

    return with_derived_columns(
        documents, model.classifier.read(text)["posteriors"], build_prediction_columns
    )


def _log_normalizer(temperature: Column | float) -> Column:
    return F.log(
        F.aggregate(
            "logits", F.lit(0.0), lambda acc, logit: acc + F.exp(logit / temperature)
        )
    )


def _fit_temperature(holdout_df: DataFrame, holdout_count: int) -> float:
    """Return the temperature that minimizes log loss.

    Labels are smoothed as in Platt scaling; otherwise an error-free holdout set would drive the temperature to 0.
    """
    temperature = F.col("temperature")
    smoothing = 1 / (holdout_count + 2)
    mean_logit = F.aggregate(
        "logits", F.lit(0.0), lambda acc, logit: acc + logit
    ) / F.size("logits")
    target_logit = (1 - smoothing) * F.get("logits", "truth") + smoothing * mean_logit
    grid_df = holdout_df.withColumn("temperature", F.explode(F.lit(_TEMPERATURES)))
    losses_df = grid_df.groupBy("temperature").agg(
        F.sum(_log_normalizer(temperature) - target_logit / temperature)
    )
    return min(losses_df.collect(), key=lambda row: (row[1], row[0]))[0]


def _fit_score_cutoff(
    holdout_df: DataFrame, temperature: float, max_error: float, novelty: float
) -> float:
    score = F.exp(F.array_max("logits") / temperature - _log_normalizer(temperature))
    is_misclassified = F.array_position("logits", F.array_max("logits")) - 1 != F.col(
        "truth"
    )
    histogram_df = holdout_df.groupBy(F.floor(score * _SCORE_BINS)).agg(
        F.count("*"), F.count_if(is_misclassified)
    )
    bins, text_counts, error_counts = np.array(
        sorted(histogram_df.collect(), reverse=True)
    ).T
    cutoffs = bins / _SCORE_BINS
    accepted_counts = np.cumsum(text_counts)
    precision_cutoff = cutoffs[
        np.cumsum(error_counts) <= max_error * accepted_counts
    ].min(initial=np.inf)
    novelty_cutoff = cutoffs[
        accepted_counts >= (1 - novelty) * accepted_counts[-1]
    ].max()
    return float(max(precision_cutoff, min(novelty_cutoff, 1 - max_error)))
