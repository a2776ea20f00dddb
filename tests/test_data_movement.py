"""Tests for shuffle volume and partition sizes in the large jobs. All rows are synthetic."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from martloom.marts import sql as marts_sql
from martloom.marts.currency import all_currency_marts
from martloom.marts.features import build_currency_features
from martloom.marts.plain import monthly_mart_history
from martloom.marts.queue import queued_loyalty_marts
from martloom.models import recommendations
from martloom.models.forecasts import build_feature_snapshots
from martloom.periods import month_number
from martloom.sources import sinks
from martloom.sources.inputs import read_table
from martloom.text import sql as text_sql
from martloom.text.documents import count_ngrams, document_ngram_count
from tests.compare import assert_results_equal, get_physical_plan, sorted_rows, run_sql


def get_shuffles(df):
    """Return the input columns and partitioning of each shuffle in the physical plan."""
    return re.findall(
        r"^\(\d+\) Exchange\nInput \[\d+\]: (.*)\nArguments: (.*)",
        get_physical_plan(df),
        re.MULTILINE,
    )


def spy_on(monkeypatch, target, name):
    """Patch ``target.name`` with a spy and return the list that records each call's arguments."""
    calls, original = [], getattr(target, name)

    def record_call(*args, **kwargs):
        calls.append((*args, *kwargs.values()))
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, record_call)
    return calls


def features_of(spark, folder):
    transactions, articles = (
        read_table(spark, folder, name)
        for name in ("transactions_currency", "articles")
    )
    return build_currency_features(transactions, articles, ["USD", "EUR"])


def test_broadcasts_small_articles_table_despite_low_auto_broadcast_threshold(
    spark, awkward, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": 1})
    ((_, partitioning),) = get_shuffles(features_of(spark, awkward))
    assert partitioning.startswith("hashpartitioning(customer_id, month,")


def test_duplicate_articles_give_same_result_with_and_without_broadcast(
    spark, awkward, configure
):
    transactions, articles = (
        read_table(spark, awkward, name)
        for name in ("transactions_currency", "articles")
    )
    broadcast_result = build_currency_features(
        transactions, articles.union(articles), ["USD"]
    ).toArrow()
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    assert_results_equal(
        build_currency_features(transactions, articles.union(articles), ["USD"]),
        broadcast_result,
    )


def test_join_with_large_articles_table_does_not_shuffle_prices(
    spark, awkward, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": 1})
    monkeypatch.setattr("martloom.operators.joins.BROADCAST_BYTES", 0)
    shuffled_columns = [
        columns
        for columns, partitioning in get_shuffles(features_of(spark, awkward))
        if "(article_id" in partitioning
    ]
    assert sorted(shuffled_columns) == [
        "[article_id, product_group_name]",
        "[customer_id, month, article_id]",
    ]


def test_prunes_low_ranked_articles_before_candidate_search(spark, monkeypatch):
    purchases = [(buyer, f"hit{n}") for buyer in "ab" for n in range(8)] + [
        ("c", "hit0"),
        ("c", "hit2"),
        ("c", "rare"),
    ]
    history = spark.createDataFrame(
        purchases, "customer_id string, article_id string"
    ).withColumn("shelf", F.lit("g"))
    search_calls = spy_on(monkeypatch, recommendations, "first_free_positions")
    customer_filter = "customer_id = 'c' AND shelf = 'g'"
    candidates = recommendations.generate_candidates(history, 2).filter(customer_filter)
    assert sorted_rows(candidates.select("place", "article_id")) == [
        (1, "hit1"),
        (2, "hit3"),
    ]
    assert sorted_rows(
        search_calls[0][1].filter(customer_filter).select("position")
    ) == [(1,), (2,)]


def test_queued_marts_shuffle_once_by_customer_and_once_by_month(
    spark, awkward, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": 1})
    write_calls = spy_on(monkeypatch, sinks, "write_csv_partitions")
    assert_results_equal(
        queued_loyalty_marts(spark, awkward),
        run_sql(awkward, marts_sql.QUEUED_LOYALTY_MARTS),
    )
    marts, *_, shuffle_key = write_calls[0]
    assert (
        sum("transaction_amount" in columns for columns, _ in get_shuffles(marts)) == 1
    )
    folders = spark.createDataFrame(
        [("2024-02-15_USD_loyal_nr_1",), ("2024-02-29_EUR_loyal_nr_3",)],
        "folder string",
    )
    assert sorted_rows(folders.select(shuffle_key).distinct()) == [("2024-02",)]


def test_ngram_partition_size_stays_bounded_as_input_grows(spark, monkeypatch):
    monkeypatch.setattr(
        "martloom.text.documents.TEXT_BYTES_PER_TASK", 2000, raising=False
    )
    text_expr = (
        "'so ' || translate(string(id), '0123456789', 'abcdefghij') || ' on' AS text"
    )
    for doc_count in (400, 1600):
        counts = count_ngrams(spark.range(doc_count).selectExpr(text_expr), [2, 3])
        partition_sizes = Counter(sorted_rows(counts.select(F.spark_partition_id())))
        assert (
            partition_sizes.total() == 3 * doc_count
            and max(partition_sizes.values()) < 500
        )


def test_merges_ngram_counts_across_blocks_and_tasks(
    spark, awkward, configure, monkeypatch
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 7})
    monkeypatch.setattr("martloom.text.tallies.BLOCK_BYTES", 1000)
    assert_results_equal(
        document_ngram_count(spark, awkward),
        run_sql(awkward, text_sql.DOCUMENT_NGRAM_COUNT),
    )


def test_currency_marts_shuffle_by_month_and_write_one_file_per_month_and_currency(
    spark, awkward, tmp_path, monkeypatch
):
    write_calls = spy_on(monkeypatch, sinks, "_write_parquet")
    partitions = (
        all_currency_marts(spark, awkward, str(tmp_path))
        .select("part_date", "dm_currency")
        .distinct()
    )
    assert re.match(
        r"hashpartitioning\(part_date, \d+\)", get_shuffles(write_calls[0][0])[-1][1]
    )
    assert (
        len(list(tmp_path.glob("part_date=*/dm_currency=*/part-*")))
        == partitions.count()
        > 4
    )


def build_snapshots(spark, buyers, registered):
    """Build three feature snapshots per buyer. IDs start at 0 for both buyers and registered customers."""
    last_month = month_number("2024-04-01")
    purchase_exprs = [
        "string(id) AS customer_id",
        f"{last_month - 2} AS month",
        "DATE '2024-02-05' AS last_day",
        "1 AS pieces",
    ]
    customer_exprs = [
        "'20' AS age",
        "'ACTIVE' AS club_member_status",
        "'Regularly' AS fashion_news_frequency",
    ]
    customers = spark.range(registered).selectExpr(
        "string(id) AS customer_id", *customer_exprs
    )
    return build_feature_snapshots(
        spark.range(buyers).selectExpr(*purchase_exprs),
        customers,
        last_month,
        ["pieces"],
        [],
    )


def test_snapshots_join_large_customers_table_without_sorting(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    snapshots = build_snapshots(spark, buyers=2, registered=1)
    assert not re.search(r"^\(\d+\) Sort", get_physical_plan(snapshots), re.MULTILINE)
    assert not any("features" in columns for columns, _ in get_shuffles(snapshots))
    customer_features = Counter(
        (row.customer_id, *row.features[-4:]) for row in snapshots.collect()
    )
    assert customer_features == {("0", 1, 1, 1, 0): 3, ("1", 0, 0, 0, 0): 3}


def test_snapshot_partition_count_scales_with_customers_despite_few_buyers(
    spark, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    monkeypatch.setattr(
        "martloom.models.forecasts.ENTRIES_PER_TASK", 100, raising=False
    )
    assert [
        build_snapshots(spark, 2, registered).rdd.getNumPartitions()
        for registered in (500, 2000)
    ] == [5, 20]
