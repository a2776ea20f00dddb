"""Toxicity scoring with a bag-of-subwords classifier, which generalizes to spellings not seen in training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martloom.llm.classifier import TextClassifier, TrainingSample, fit_classifier
from martloom.llm.frames import quoted_col, sanitized_text_col, with_derived_columns

THRESHOLD = 0.5

_TOXIC_LABEL = "1"


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    sample: TrainingSample = TrainingSample(),
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> TextClassifier:
    """Train a classifier on a bounded ``sample`` of the documents labelled toxic (1 or true) or non-toxic.

    Rows with a null label or id are skipped. If no document is labelled toxic, the model scores every text 0.
    """
    label = quoted_col(label_column).try_cast("boolean").cast("int")
    return fit_classifier(
        documents,
        labels,
        label,
        sample=sample,
        id_column=id_column,
        text_column=text_column,
    )


def score_toxicity(
    documents: DataFrame,
    model: TextClassifier,
    *,
    threshold: float = THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Add ``score``, the probability the full text is toxic, and ``predicted``: 1 if ``score >= threshold``, else 0.

    A null or empty text gets the baseline score of a text with no informative words. Each row is scored on its text
    alone, so duplicate rows are preserved. Existing columns with the same names are overwritten.
    """

    def build_prediction_columns(score: Column) -> dict[str, Column]:
        return {"score": score, "predicted": (score >= threshold).cast("int")}

    return with_derived_columns(
        documents, _toxicity_score(model, text_column), build_prediction_columns
    )


def drop_toxic(
    documents: DataFrame,
    model: TextClassifier,
    *,
    threshold: float = THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that ``score_toxicity`` classifies as non-toxic, unchanged."""
    return documents.filter(_toxicity_score(model, text_column) < threshold)


def _toxicity_score(model: TextClassifier, text_column: str) -> Column:
    if _TOXIC_LABEL not in model.labels:
        return F.lit(0.0)
    return model.read(sanitized_text_col(text_column))["posteriors"][
        model.labels.index(_TOXIC_LABEL)
    ]
