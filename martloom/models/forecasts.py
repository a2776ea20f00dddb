"""Forecast each customer's purchase probability and spend for the next month.

A *snapshot* holds a customer's month-end features, built from their purchases to date and their customer
attributes. The models train on all earlier snapshots, whose labels are already known, and score the snapshot
for the requested month. Rows after that month are used only for evaluation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Predictor
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martloom.analytics.buying import aggregate_customer_months
from martloom.feeds.purchases import read_purchases
from martloom.feeds.register import with_customer_attributes
from martloom.functions.attributes import is_active_member, is_offer_eligible
from martloom.functions.dates import month_end
from martloom.functions.numerals import zero_if_null
from martloom.functions.rates import DEFAULT_CURRENCY
from martloom.operators.shuffles import estimate_task_count
from martloom.periods import month_name, month_number
from martloom.sources.inputs import Inputs, read_table
from martloom.sources.sinks import report, write_table
from martloom.sources.workspace import (
    materialize,
    materialize_lookup,
    resolve_output_folder,
)

# Target number of (active month, snapshot) pairs per task, since a task holds all its snapshots in memory.
PAIRS_PER_TASK = 500_000
# Target customer rows per task. These are also held in memory, and may be numerous even if few have purchases.
ENTRIES_PER_TASK = 100_000

# Activity measures, and the lookback windows (in months up to the snapshot) they are summed over.
_ACTIVITY_MEASURES = ("months", "days", "pieces")
_LOOKBACK_MONTHS = (1, 2, 3, 6, 12)
_REG_PARAM = 1e-3
_SCORE_BINS = 10_000


def build_feature_snapshots(
    activity: DataFrame,
    customers: DataFrame,
    month: int,
    measures: Sequence[str],
    outcome_aggs: Sequence[Column],
) -> DataFrame:
    """Build each customer's ``features`` ``as_of`` every month end from their first purchase through ``month``.

    ``activity`` has one row per active customer-month with its ``last_day`` and ``measures``. ``outcome_aggs``
    aggregate the same rows and can filter on ``ago``: 0 for the snapshot month, -1 for the month to predict.
    """
    observed_activity = materialize_lookup(activity.filter(F.col("month") <= month + 1))
    num_partitions = max(
        estimate_task_count(
            observed_activity, month + 2 - F.col("month"), PAIRS_PER_TASK
        ),
        estimate_task_count(customers, F.lit(1), ENTRIES_PER_TASK),
    )
    snapshots = (
        observed_activity.repartition(num_partitions, "customer_id")
        .selectExpr("*", f"explode(sequence(month - 1, {month})) AS as_of")
        .withColumn("ago", F.expr("as_of - month"))
        .groupBy("customer_id", "as_of")
        .agg(
            _activity_features(measures).alias("features"),
            F.expr("max(last_day) FILTER (WHERE ago >= 0) AS last_day"),
            *outcome_aggs,
        )
        .filter("last_day IS NOT NULL")
    )
    features = array_to_vector(F.concat("features", _profile_features()))
    # Use a shuffle hash join: a sort-merge join would buffer all the snapshots a second time to sort them.
    enriched = with_customer_attributes(snapshots, customers.hint("shuffle_hash"))
    return enriched.withColumn("features", features).select(*snapshots.columns)


def evaluate_ranking(scored: DataFrame) -> DataFrame:
    """Compute the ROC AUC of ``score`` against ``bought`` from a fine-grained histogram, plus calibration metrics."""
    bins = scored.groupBy(F.floor(F.col("score") * _SCORE_BINS).alias("bin")).agg(
        F.sum("bought").alias("buyers"),
        F.expr("sum(1 - bought) AS others"),
        F.sum("score").alias("expected"),
    )
    negatives_below = F.sum("others").over(Window.orderBy("bin")) - F.col("others") / 2
    return bins.withColumn("beaten", negatives_below).selectExpr(
        "sum(buyers + others) AS customers",
        "try_divide(sum(buyers * beaten), double(sum(buyers)) * sum(others)) AS area_under_roc",
        "sum(expected) / sum(buyers + others) AS mean_score",
        "sum(buyers) / sum(buyers + others) AS share_bought",
    )


def compute_spend_rmse(scored: DataFrame) -> DataFrame:
    """Compute the RMSE against ``label`` for ``score`` and for two naive baselines."""

    def rmse(prediction: Column) -> Column:
        return F.sqrt(F.avg((prediction - F.col("label")) ** 2))

    return scored.agg(
        F.count("*").alias("customers"),
        rmse(F.col("score")).alias("model_error"),
        rmse(_log_spend("amount")).alias("same_as_last_month_error"),
        F.stddev_pop("label").alias("best_constant_error"),
    )


def predict_repeat_purchases(
    spark: SparkSession, inputs: Inputs, output: str | None = None, *, part_date: str
) -> DataFrame:
    """Predict next-month purchase probability for every customer seen by the end of the month of ``part_date``."""
    month = month_number(part_date)
    output = resolve_output_folder(spark, output, "repeat_purchase_model")
    activity = _monthly_activity(read_purchases(spark, inputs))
    bought_next_month = F.expr("int(bool_or(ago = -1)) AS bought")
    snapshots = build_feature_snapshots(
        activity,
        read_table(spark, inputs, "customers"),
        month,
        _ACTIVITY_MEASURES,
        [bought_next_month],
    )
    estimator = LogisticRegression(
        family="binomial", regParam=_REG_PARAM, maxIter=25, tol=1e-4
    )
    purchase_probability = vector_to_array(F.col("probability"))[1]
    scored = _fit_and_score(
        snapshots, month, F.col("bought"), estimator, purchase_probability, output
    )
    report(
        evaluate_ranking(scored),
        f"repeat purchases in {month_name(month + 1)}",
        f"{output}/quality",
    )
    return scored.select("customer_id", "score", "bought")


def predict_spend(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    *,
    part_date: str,
    dm_currency: str = DEFAULT_CURRENCY,
) -> DataFrame:
    """Predict next-month spend for every customer seen by the end of the month of ``part_date``.

    The model is trained and evaluated on ln(1 + amount) so that a few very large accounts do not dominate the fit.
    """
    month = month_number(part_date)
    output = resolve_output_folder(spark, output, "next_month_spend_model")
    activity = _monthly_activity(
        read_purchases(spark, inputs, dm_currency), F.sum("price").alias("amount")
    )
    activity = activity.withColumn("spend", F.expr("greatest(double(amount), 0)"))
    amount_aggs = [
        _lagged_amount(0).alias("amount"),
        _lagged_amount(-1).alias("next_amount"),
    ]
    snapshots = build_feature_snapshots(
        activity,
        read_table(spark, inputs, "customers"),
        month,
        [*_ACTIVITY_MEASURES, "spend"],
        amount_aggs,
    )
    estimator = LinearRegression(regParam=_REG_PARAM, solver="normal")
    clipped_prediction = F.expr("greatest(prediction, 0)")
    scored = _fit_and_score(
        snapshots,
        month,
        _log_spend("next_amount"),
        estimator,
        clipped_prediction,
        output,
    )
    report(
        compute_spend_rmse(scored),
        f"error in log spend in {month_name(month + 1)}",
        f"{output}/quality",
    )
    return scored.select(
        "customer_id",
        "amount",
        "next_amount",
        F.expm1("score").alias("predicted_amount"),
    )


def _monthly_activity(purchases: DataFrame, *extra_aggs: Column) -> DataFrame:
    active_days = F.expr("bit_count(bit_or(shiftleft(1L, day(t_dat)))) AS days")
    return aggregate_customer_months(
        purchases, active_days, F.max("t_dat").alias("last_day"), *extra_aggs
    ).withColumn("months", F.lit(1))


def _activity_features(measures: Sequence[str]) -> Column:
    """Build features for each measure and lookback window, customer tenure, and the share of active months."""
    lookback_exprs = [
        f"log1p(sum(IF(ago >= 0 AND ago < {lookback}, {measure}, 0)))"
        for measure in measures
        for lookback in _LOOKBACK_MONTHS
    ]
    lifetime_exprs = [
        "log1p(max(ago))",
        "count_if(ago >= 0) / (greatest(max(ago), 0) + 1)",
    ]
    return F.array(*map(F.expr, lookback_exprs + lifetime_exprs))


def _profile_features() -> Column:
    """Build features for recency (log days since the last purchase) and customer attribute flags."""
    recency = F.log1p(F.datediff(month_end("as_of"), "last_day"))
    flags = [
        is_active_member(),
        is_offer_eligible(),
        *[F.col("customer_group_by_age") == band for band in ("S", "R")],
    ]
    return F.array(recency, *[flag.cast("double") for flag in flags])


def _lagged_amount(months_ago: int) -> Column:
    return zero_if_null(F.expr(f"sum(amount) FILTER (WHERE ago = {months_ago})"))


def _log_spend(amount_column: str) -> Column:
    return F.expr(f"log1p(greatest(double({amount_column}), 0))")


def _fit_and_score(
    snapshots: DataFrame,
    month: int,
    label: Column,
    estimator: Predictor,
    score: Column,
    output: str,
) -> DataFrame:
    """Fit on the snapshots before ``month``, save the model, and return the snapshots for ``month`` with a ``score``."""
    snapshots = materialize(snapshots.withColumn("label", label.cast("double")))
    training = snapshots.filter(F.col("as_of") < month)
    current = snapshots.filter(F.col("as_of") == month)
    min_label, max_label = training.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        # Fall back to a constant prediction if the training set is empty or has only one label value.
        constant_score = F.lit(min_label or 0.0).alias("score")
        write_table(
            snapshots.sparkSession.range(1).select(constant_score), f"{output}/model"
        )
        return current.select("*", constant_score)
    model = estimator.fit(training)
    model.write().overwrite().save(f"{output}/model")
    return model.transform(current).withColumn("score", score)
