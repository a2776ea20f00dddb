"""Tests for model quality on held-out data and for the absence of data leakage."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.clustering import KMeansModel
from pyspark.sql import functions as F
from martloom.analytics.sql import CUSTOMER_PROFILES
from martloom.feeds.sql import priced_purchases
from martloom.models.age_bands import age_band_model
from martloom.models.forecasts import predict_repeat_purchases, build_feature_snapshots
from martloom.models.recommendations import PRIOR_ARTICLES, recommend_articles
from martloom.models.segments import MEASURES, customer_segments
from martloom.models.words import similar_words
from martloom.periods import month_number
from martloom.sources.inputs import read_table
from tests.compare import assert_results_equal, sorted_rows, run_sql, read_csv_output
from tests.tables import write_tables

OUTCOMES_SQL = f"""
SELECT customer_id, count(*) FILTER (month = '2024-04-01') AS april_rows, bool_or(month = '2024-05-01') AS bought,
       coalesce(sum(price) FILTER (month = '2024-04-01'), 0) AS april_amount,
       coalesce(sum(price) FILTER (month = '2024-05-01'), 0) AS may_amount
FROM {priced_purchases("USD")} WHERE customer_id IS NOT NULL GROUP BY ALL HAVING min(day) <= '2024-04-30'"""

FIRST_PURCHASES_SQL = f"""
SELECT customer_id, article_id, product_group_name, min(day) <= '2024-04-30' AS is_history
FROM {priced_purchases("USD")} SEMI JOIN articles USING (article_id) WHERE customer_id IS NOT NULL GROUP BY ALL"""


def load_with_modified_table(spark, folder, table_name, transform):
    tables = {
        name: read_table(spark, folder, name)
        for name in ("transactions_currency", "articles", "customers")
    }
    return tables | {table_name: transform(tables[table_name])}


def compute_roc_auc(scores, labels):
    scores = np.array(scores)
    labels = np.array(labels, bool)
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


def test_repeat_purchase_model_beats_previous_month_baseline(spark, medium, tmp_path):
    ids, april_rows, expected_labels, *_ = zip(
        *sorted_rows(run_sql(medium, OUTCOMES_SQL))
    )
    predictions_df = predict_repeat_purchases(
        spark, medium, str(tmp_path), part_date="2024-04-30"
    )
    scored_ids, scores, labels = zip(*sorted_rows(predictions_df))

    assert (scored_ids, labels) == (ids, expected_labels)
    assert compute_roc_auc(scores, labels) > compute_roc_auc(april_rows, labels) + 0.02
    assert np.mean(scores) == pytest.approx(np.mean(labels), abs=0.05)
    assert float(read_csv_output(tmp_path / "quality")[1][0][1]) == pytest.approx(
        compute_roc_auc(scores, labels), abs=1e-3
    )
    assert LogisticRegressionModel.load(str(tmp_path / "model")).numClasses == 2


def test_feature_snapshots_cover_every_month_since_first_purchase(spark, small):
    first_month = month_number("2023-02-01")
    last_month = month_number("2024-04-01")
    values_sql = f"('c', {first_month}, DATE '2023-02-05', 1), ('c', {first_month + 1}, DATE '2023-03-05', 1)"
    activity_df = spark.sql(
        f"SELECT * FROM VALUES {values_sql} AS t(customer_id, month, last_day, pieces)"
    )
    label_expr = F.expr("bool_or(ago = -1) AS bought")
    snapshots_df = build_feature_snapshots(
        activity_df,
        read_table(spark, small, "customers"),
        last_month,
        ["pieces"],
        [label_expr],
    )
    assert sorted_rows(snapshots_df.select("as_of", "bought")) == [
        (month, month == first_month) for month in range(first_month, last_month + 1)
    ]


def test_snapshot_partition_size_stays_bounded_as_customer_count_grows(
    spark, small, monkeypatch
):
    monkeypatch.setattr("martloom.models.forecasts.PAIRS_PER_TASK", 1000, raising=False)
    last_month = month_number("2024-04-01")
    customers_df = read_table(spark, small, "customers")
    activity_exprs = [
        "string(id) AS customer_id",
        f"{last_month - 8} AS month",
        "DATE '2023-08-05' AS last_day",
        "1 AS pieces",
    ]
    for num_customers in (400, 1600):
        snapshots_df = build_feature_snapshots(
            spark.range(num_customers).selectExpr(*activity_exprs),
            customers_df,
            last_month,
            ["pieces"],
            [],
        )
        partition_sizes = Counter(
            sorted_rows(snapshots_df.select(F.spark_partition_id()))
        )
        assert (
            partition_sizes.total() == 9 * num_customers
            and max(partition_sizes.values()) < 1500
        )


@pytest.mark.parametrize("tables", ["medium", "awkward"])
def test_recommendations_match_brute_force_scoring(spark, request, tmp_path, tables):
    folder = request.getfixturevalue(tables)
    history = defaultdict(set)
    groups = {}
    holdout = set()
    for customer, article, group, is_history in sorted_rows(
        run_sql(folder, FIRST_PURCHASES_SQL)
    ):
        if is_history:
            history[customer].add(article)
            groups[article] = group
        else:
            holdout.add((customer, article))
    buyer_counts = Counter(
        article for articles in history.values() for article in articles
    )
    global_group_counts = Counter(
        groups[article] for article in buyer_counts.elements()
    )

    expected, best_seller_hits = [], 0
    for customer, articles in sorted(history.items()):
        group_counts, candidates = Counter(
            groups[article] for article in articles
        ), sorted(buyer_counts.keys() - articles)
        favourite = min(
            group_counts,
            key=lambda group: (-group_counts[group], group is not None, group),
        )
        weights = dict.fromkeys(global_group_counts, PRIOR_ARTICLES)
        weights[favourite] += group_counts[favourite] / (
            global_group_counts[favourite] / global_group_counts.total()
        )
        top_articles = sorted(
            candidates,
            key=lambda article: -buyer_counts[article] * weights[groups[article]],
        )[:10]
        expected += [
            (customer, rank, article)
            for rank, article in enumerate(top_articles, start=1)
        ]
        best_sellers = sorted(candidates, key=lambda article: -buyer_counts[article])[
            :10
        ]
        best_seller_hits += sum(
            (customer, article) in holdout for article in best_sellers
        )
    hits = sum((customer, article) in holdout for customer, _, article in expected)

    assert (
        sorted_rows(
            recommend_articles(spark, folder, str(tmp_path), part_date="2024-04-30")
        )
        == expected
    )
    assert read_csv_output(tmp_path / "quality")[1] == [
        [str(hits), str(best_seller_hits)]
    ]
    assert hits >= best_seller_hits


def test_segment_inertia_is_close_to_best_of_ten_kmeans_fits(spark, medium, tmp_path):
    segments_df = customer_segments(spark, medium, str(tmp_path))
    assert_results_equal(
        segments_df.drop("segment"), run_sql(medium, CUSTOMER_PROFILES)
    )
    matrix = np.array(sorted_rows(segments_df.select(*MEASURES, "segment")), float)
    points, labels = np.log1p(matrix[:, :-1].clip(0)), matrix[:, -1]
    points = (points - points.mean(axis=0)) / points.std(axis=0)

    def compute_inertia(assignments):
        return sum(
            points[assignments == label].var(axis=0).sum()
            * np.sum(assignments == label)
            for label in set(assignments)
        )

    def fit_kmeans(seed):
        centroids = np.random.default_rng(seed).choice(points, 5, replace=False)
        for _ in range(100):
            assignments = (
                ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            )
            centroids = np.array(
                [
                    points[assignments == label].mean(axis=0)
                    for label in set(assignments)
                ]
            )
        return assignments

    assert set(labels) == set(range(5))
    assert compute_inertia(labels) < 1.1 * min(
        compute_inertia(fit_kmeans(seed)) for seed in range(10)
    )
    assert len(KMeansModel.load(str(tmp_path / "centres")).clusterCenters()) == 5
    assert [line[0] for line in read_csv_output(tmp_path / "scaling")[1]] == list(
        MEASURES
    )


def test_age_band_model_learns_without_holdout_leakage(spark, medium):
    predictions = sorted_rows(age_band_model(spark, medium))
    recalls = [
        np.mean(
            [
                predicted == band
                for _, actual, predicted in predictions
                if actual == band
            ]
        )
        for band in "SAR"
    ]
    assert np.mean(recalls) > 0.55
    assert all(
        actual is None or customer[-1] in "012" for customer, actual, _ in predictions
    )

    masked_age = F.expr("IF(right(customer_id, 1) IN ('0', '1', '2'), '99', age)")
    masked_inputs = load_with_modified_table(
        spark, medium, "customers", lambda df: df.withColumn("age", masked_age)
    )
    assert [row[::2] for row in sorted_rows(age_band_model(spark, masked_inputs))] == [
        row[::2] for row in predictions
    ]


def test_words_with_similar_contexts_are_nearest_neighbours(spark, tmp_path):
    # Synthetic corpus: a word's first letter is its class, and the classes repeat in a fixed order.
    rng = random.Random(8)
    texts = [
        " ".join(word_class + rng.choice("aeiouy") for word_class in "bdkmp" * 20)
        for _ in range(20)
    ]
    inputs = write_tables(
        tmp_path,
        corpus_files=[(file_id, "f", text) for file_id, text in enumerate(texts)],
    )
    actual = sorted_rows(similar_words(spark, inputs))
    assert [row[1] for row in actual] == [1, 2, 3, 4, 5] * 30
    assert all(
        word != neighbour and word[0] == neighbour[0] and similarity > 0.8
        for word, _, neighbour, similarity in actual
    )


def test_single_occurrence_words_have_nearest_neighbours(spark, tmp_path):
    inputs = write_tables(
        tmp_path,
        corpus_files=[
            (1, "f", "the cat sat"),
            (2, "f", "the dog sat"),
            (3, "f", "alone"),
        ],
    )
    nearest = {
        word: neighbour
        for word, _, neighbour, _ in sorted_rows(similar_words(spark, inputs, places=1))
    }
    assert set(nearest) == {"the", "cat", "dog", "sat"} and (
        nearest["cat"],
        nearest["dog"],
    ) == ("dog", "cat")
