"""Quality rules with cutoffs that bound the false rejection rate in every stratum.

The cutoffs are chosen by Learn-then-Test (Angelopoulos et al., 2021). A training split of the labelled documents
defines a grid of increasingly lenient cutoffs. The rest, the holdout, certifies each grid point with an exact binomial
bound. Rejections never increase along the grid, so its points form a fixed-sequence test that needs no correction; a
Bonferroni correction is applied across strata.
"""

from __future__ import annotations

from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martloom.llm.binomial import clopper_pearson_upper_bound
from martloom.llm.frames import (
    make_arrow_udf,
    quoted_col,
    uniform,
    temp_column_name,
    with_derived_columns,
)
from martloom.llm.text_signals import SIGNALS
from martloom.sources.workspace import materialize_lookup

# SQL expression for each rule's metric; higher is worse.
RULES = {
    "symbols": "n_symbols / greatest(word_chars, 1)",
    "non_letters": "(word_chars - n_letters) / greatest(word_chars, 1)",
    "capitals": "n_capitals / greatest(n_letters, 1)",
    "duplicate_lines": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_passages": "n_repeat_words / greatest(n_words, 1)",
    "echoed_words": "n_echo_words / greatest(n_words, 1)",
    "word_length": "word_chars / greatest(n_words, 1)",
}
BASE_FAILURE = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"
MAX_STRATA = 100_000

# Each grid value sets every rule's cutoff that many standard deviations above the mean of a stratum's good documents.
_GRID_STEPS_PER_DOUBLING = 8
_CUTOFF_GRID = [2 ** (step / _GRID_STEPS_PER_DOUBLING) for step in range(57)]
_MIN_DEVIATION = 0.005
_TELLING_DEVIATIONS, _IDLE_STRETCH = 1.5, 4
_TRAIN_FRACTION = 0.2


def calibrate_cutoffs(
    labelled: DataFrame,
    *,
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
    stratum_column: str = "lang",
    label_column: str = "quality",
) -> DataFrame:
    """Calibrate ``cutoffs`` per ``stratum`` from documents with text signals and a label (1 for good).

    At the given ``confidence``, the cutoffs reject at most ``max_false_rejection`` of the good documents that pass the
    base rules, in all strata simultaneously. Each stratum gets the certified grid point with the fewest errors, with
    ties going to the most lenient. Its row also has the holdout counts ``good``, ``good_rejected`` and ``bad_kept``,
    and the certified ``risk_bound``. A stratum whose holdout is too small to certify any grid point is omitted.

    All labelled rows are used. Null labels are ignored, and null is treated as its own stratum. Rows with identical
    signals are deduplicated, since duplicates add no evidence. More than ``MAX_STRATA`` strata raise ``ValueError``.
    """
    stratum = quoted_col(stratum_column).cast("string")
    is_good = quoted_col(label_column).try_cast("boolean")
    examples = labelled.select(
        stratum.alias("stratum"), is_good.alias("is_good"), *SIGNALS
    )
    examples = materialize_lookup(
        examples.filter(f"is_good IS NOT NULL AND NOT ({BASE_FAILURE})").distinct()
    )
    is_train = uniform("quality ladder", *map(F.col, SIGNALS)) < _TRAIN_FRACTION
    scales = materialize_lookup(_fit_rule_scales(examples.filter(is_train)))
    num_strata = scales.count()
    if num_strata > MAX_STRATA:
        raise ValueError(
            f"found {num_strata} strata; at most {MAX_STRATA} can be calibrated"
        )

    bound_udf = make_arrow_udf(
        partial(_upper_bounds, error=(1 - confidence) / max(num_strata, 1)), "double"
    )
    grid = _count_holdout_errors(examples.filter(~is_train), scales).withColumn(
        "risk_bound", bound_udf("good_rejected", "good")
    )
    best = F.min_by(
        F.struct(*grid.columns), F.expr("struct(good_rejected + bad_kept, -leniency)")
    ).alias("best")
    selected = (
        grid.filter(F.col("risk_bound") <= max_false_rejection)
        .groupBy("stratum")
        .agg(best)
        .select("best.*")
    )
    cutoffs = F.struct(
        *[
            F.expr(f"scale.{name}.mean + leniency * scale.{name}.deviation AS {name}")
            for name in RULES
        ]
    )
    selected = _with_stratum_row(
        selected, F.col("stratum"), scales, "scale"
    ).withColumn("cutoffs", cutoffs)
    return materialize_lookup(selected.drop("scale", "leniency"))


def apply_quality_rules(
    documents: DataFrame, cutoffs: DataFrame, *, stratum_column: str = "lang"
) -> DataFrame:
    """Add ``base_failed``, ``broken_rules`` and ``kept`` to documents that already have text signals.

    The base rules are fixed: a text fails if it has fewer than 10 words (including null or empty text), or if over a
    fifth of its words are in repeated passages. A document is kept if it passes those and exceeds none of its stratum's
    ``cutoffs`` from ``calibrate_cutoffs``, if there are any. Duplicate rows are preserved. Input columns with the same
    names as the added ones are replaced.
    """
    lookup_col = temp_column_name()
    joined = _with_stratum_row(
        documents, quoted_col(stratum_column).cast("string"), cutoffs, lookup_col
    )
    violations = [
        F.when(F.expr(rule) > F.col(lookup_col)["cutoffs"][name], name)
        for name, rule in RULES.items()
    ]
    base_failed = F.expr(BASE_FAILURE)

    def build_result_columns(violated: Column) -> dict[str, Column]:
        return {
            "base_failed": base_failed,
            "broken_rules": violated,
            "kept": ~base_failed & (F.size(violated) == 0),
        }

    return with_derived_columns(
        joined, F.array_compact(F.array(*violations)), build_result_columns
    ).drop(lookup_col)


def _fit_rule_scales(train_df: DataFrame) -> DataFrame:
    """Fit each rule's mean and standard deviation on the good documents of each stratum.

    A rule that does not separate bad documents from good ones gets a larger step, to save the false rejection budget.
    """

    def fit_scale(metric: Column) -> Column:
        good = F.when(F.col("is_good"), metric)
        bad = F.when(~F.col("is_good"), metric)
        stddev = F.greatest(F.stddev_pop(good), F.lit(_MIN_DEVIATION))
        is_uninformative = (
            F.hypot(F.avg(bad) - F.avg(good), F.stddev_pop(bad))
            < _TELLING_DEVIATIONS * stddev
        )
        step = F.when(is_uninformative, _IDLE_STRETCH).otherwise(1) * stddev
        return F.struct(F.avg(good).alias("mean"), step.alias("deviation"))

    return train_df.groupBy("stratum").agg(
        *[fit_scale(F.expr(rule)).alias(name) for name, rule in RULES.items()]
    )


def _count_holdout_errors(holdout: DataFrame, scales: DataFrame) -> DataFrame:
    """Count false rejections and false acceptances for each stratum and grid point."""
    severity = F.greatest(
        *[
            F.expr(f"({rule} - of.{name}.mean) / of.{name}.deviation")
            for name, rule in RULES.items()
        ]
    )
    steps_failed = F.ceil(
        F.log2(F.greatest(severity, F.lit(1))) * _GRID_STEPS_PER_DOUBLING
    )
    with_scales = _with_stratum_row(holdout, F.col("stratum"), scales, "of")
    histogram = with_scales.groupBy(
        "stratum", "is_good", steps_failed.alias("rungs_failed")
    ).count()
    grid = histogram.select(
        "*", F.posexplode(F.lit(_CUTOFF_GRID)).alias("rung", "leniency")
    )
    return grid.groupBy("stratum", "leniency").agg(
        F.expr("sum(IF(is_good, count, 0)) AS good"),
        F.expr("sum(IF(is_good AND rung < rungs_failed, count, 0)) AS good_rejected"),
        F.expr("sum(IF(NOT is_good AND rung >= rungs_failed, count, 0)) AS bad_kept"),
    )


def _with_stratum_row(
    df: DataFrame, stratum: Column, strata: DataFrame, name: str
) -> DataFrame:
    """Broadcast ``strata`` (at most ``MAX_STRATA`` rows) and left join the matching row as the struct ``name``."""
    lookup = F.broadcast(strata.select(F.struct("*").alias(name)))
    return df.join(lookup, stratum.eqNullSafe(F.col(name)["stratum"]), "left")


def _upper_bounds(rejected: pa.Array, good: pa.Array, error: float) -> pa.Array:
    counts = zip(rejected.to_pylist(), good.to_pylist())
    return pa.array(
        [
            clopper_pearson_upper_bound(successes, trials, error)
            for successes, trials in counts
        ],
        pa.float64(),
    )
