"""Tests comparing the reports with hand-computed results for twelve synthetic transactions.

Ann buys in four consecutive months, but her December row arrives late. Bob skips January. Cy is not in `customers`.
March has no purchases. One row has a null customer, one an invalid price and one an invalid date.
"""

from __future__ import annotations

from datetime import date

import pytest

from martloom.analytics import baskets, customers, offers, retention, sales
from martloom.feeds import arrival, exchange_rates, quality
from martloom.models.words import next_word_model
from martloom.plans.rebuilds import stale_stored_marts
from martloom.plans.requests import backfill_plan
from tests.compare import sorted_rows
from tests.tables import write_tables

NOV = "2023-11"
DEC = "2023-12"
JAN = "2024-01"
FEB = "2024-02"
MAR = "2024-03"
APR = "2024-04"
PURCHASES = [
    ("2023-11-10", None, "1", "4"),
    ("2023-11-20", "ann", "1", "10"),
    ("2023-11-20", "bob", "2", "10"),
    ("2023-12-05", "bob", "2", "6"),
    ("2024-01-10", "ann", "2", "5"),
    ("2024-01-10", "ann", "1", "5"),
    ("2024-01-15", "cy", "9", "3"),
    ("2024-02-09", "ann", "1", "2"),
    ("2023-12-30", "ann", "0000000001", "8"),
    ("2024-02-20", "bob", "3", "n/a"),
    ("2024-04-01", "cy", "2", "7"),
    ("n/a", "dee", None, "100"),
]


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("shop"),
        transactions_currency=[
            (row_num, *row, "USD", "{'eur': 0.5}")
            for row_num, row in enumerate(PURCHASES, start=1)
        ],
        transactions_plain=PURCHASES,
        articles=[("0000000001", "a"), ("0000000002", "b"), ("0000000003", "a")],
        customers=[
            ("ann", "20", "ACTIVE", "Regularly"),
            ("bob", "65", "ACTIVE", "Never"),
        ],
        mart_requests=[
            (1, "2023-12-15", "eur", None, True),
            (2, "2024-02-29", None, 1, True),
            (3, "x", "", 1, True),
        ],
        mart_files=[
            ("2023-12-31_USD", "part-0.csv", 1048),
            ("2023-12-31_USD", ".hidden", 5000),
            ("2024-01-31_USD", "part-0.csv", 1049),
            ("2023-12-31_EUR", "part-0.csv", 5000),
            ("2024-01-31_EUR_loyal_nr_2", "part-0.csv", 5000),
            ("2024-02-29_EUR_loyal_nr_3", "part-0.csv", 5000),
        ],
    )


def test_missed_offers(spark, shop):
    assert sorted_rows(offers.missed_offers(spark, shop)) == [
        (DEC, "ann", 1, 9),
        (JAN, "ann", 1, 9),
    ]


def test_stale_stored_marts(spark, shop):
    assert sorted_rows(stale_stored_marts(spark, shop)) == [
        ("2023-12-31_EUR", 1, 0),
        ("2024-01-31_EUR_loyal_nr_2", 0, 1),
    ]


def test_article_id_repair_audit(spark, shop):
    outcomes = [
        ("intact", 1, 1),
        ("needs_padding", 3, 9),
        ("no_id", 0, 1),
        ("unknown", 1, 1),
    ]
    expected = [
        (feed, *outcome) for feed in ("currency", "plain") for outcome in outcomes
    ]
    assert sorted_rows(quality.article_id_repair_audit(spark, shop)) == expected


def test_longest_streak_ties_favour_most_recent(spark, shop):
    assert sorted_rows(retention.loyalty_streaks(spark, shop)) == [
        ("ann", NOV, FEB, 4, 5, True),
        ("bob", NOV, DEC, 2, 2, True),
        ("bob", FEB, FEB, 1, 1, False),
        ("cy", JAN, JAN, 1, 1, False),
        ("cy", APR, APR, 1, 1, True),
    ]


def test_cohort_retention(spark, shop):
    november = [(2, 2, 1), (2, 2, 1), (1, 1, 0.5), (2, 1, 1), (0, 0, 0), (0, 0, 0)]
    january = [(1, 1, 1), (0, 0, 0), (0, 0, 0), (1, 0, 1)]
    assert sorted_rows(retention.cohort_retention(spark, shop)) == [
        *[
            (NOV, month_offset, 2, *metrics)
            for month_offset, metrics in enumerate(november)
        ],
        *[
            (JAN, month_offset, 1, *metrics)
            for month_offset, metrics in enumerate(january)
        ],
    ]


def test_buyer_flows(spark, shop):
    assert sorted_rows(retention.monthly_buyer_flows(spark, shop)) == [
        (NOV, 2, 0, 0, 0),
        (DEC, 0, 2, 0, 0),
        (JAN, 1, 1, 0, 1),
        (FEB, 0, 1, 1, 1),
        (MAR, 0, 0, 0, 2),
        (APR, 0, 0, 1, 0),
    ]


def test_loyalty_level_sweep(spark, shop):
    assert sorted_rows(
        offers.loyalty_level_sweep(spark, shop).filter("loyalty_level = 12")
    ) == [
        (NOV, 12, 1, 2, 2, 1),
        (DEC, 12, 2, 2, 2, 1),
        (JAN, 12, 3, 2, 1, 1),
        (FEB, 12, 4, 2, 1, 1),
        (APR, 12, 6, 1, 0, 0),
    ]


def test_offer_funnel(spark, shop):
    assert sorted_rows(
        offers.offer_funnel(spark, shop).filter(
            "part_month BETWEEN '2023-12' AND '2024-02'"
        )
    ) == [
        (DEC, "R", 1, 1, 1, 0),
        (DEC, "S", 1, 1, 1, 1),
        (JAN, "A", 1, 0, 0, 0),
        (JAN, "S", 1, 1, 1, 1),
        (FEB, "R", 1, 0, 0, 0),
        (FEB, "S", 1, 1, 1, 1),
    ]


def test_offer_audience(spark, shop):
    assert sorted_rows(
        offers.export_offer_audience(spark, shop, part_date="2024-02-15")
    ) == [("ann", "a", "0000000003", 1)]


def test_offer_next_month_return(spark, shop):
    assert sorted_rows(offers.offer_next_month_return(spark, shop)) == [
        (NOV, 0, 1, 1, 1, 6),
        (NOV, 1, 1, 1, 1, 8),
        (DEC, 0, 1, 0, 0, 0),
        (DEC, 1, 1, 1, 1, 10),
        (JAN, 0, 1, 0, 0, 0),
        (JAN, 1, 1, 1, 1, 2),
        (FEB, 0, 1, 0, 0, 0),
        (FEB, 1, 1, 0, 0, 0),
    ]


def test_spend_trend_treats_missing_month_as_zero(spark, shop):
    assert sorted_rows(
        customers.customer_spend_trend(spark, shop).filter("part_month >= '2024-01'")
    ) == [
        ("ann", JAN, 10, 8, 28, 28),
        ("ann", FEB, 2, 10, 20, 30),
        ("bob", FEB, 0, 0, 6, 16),
        ("cy", JAN, 3, 0, 3, 3),
        ("cy", APR, 7, 0, 7, 10),
    ]


def test_rfm_scores(spark, shop):
    assert sorted_rows(customers.customer_rfm_scores(spark, shop)) == [
        ("ann", 52, 4, 30, 1, 4, 4),
        ("bob", 41, 3, 16, 2, 2, 2),
        ("cy", 0, 2, 10, 4, 1, 1),
    ]


def test_purchase_gaps(spark, shop):
    assert sorted_rows(customers.purchase_gaps(spark, shop)) == [
        ("ann", 3, 27, 30, 40, date(2024, 2, 9)),
        ("bob", 2, 46, 15, 77, date(2024, 2, 20)),
        ("cy", 1, 77, 77, 77, date(2024, 4, 1)),
    ]


def test_tied_groups_rank_by_name(spark, shop):
    assert sorted_rows(
        customers.customer_group_counts(spark, shop).filter("part_month = '2024-01'")
    ) == [
        (JAN, "ann", "a", 1, 1, 0.5),
        (JAN, "ann", "b", 1, 2, 0.5),
        (JAN, "cy", None, 1, 1, 1),
    ]
    assert sorted_rows(customers.favourite_group_moves(spark, shop)) == [
        ("a", "a", 3, 1),
        ("b", "b", 1, 1),
    ]


def test_sales_subtotals(spark, shop):
    assert sorted_rows(
        sales.band_group_sales_summary(spark, shop).filter("total_level >= 5")
    ) == [
        (5, None, "A", None, 3, 1, 14),
        (5, None, "R", None, 3, 1, 16),
        (5, None, "S", None, 5, 1, 30),
        (6, None, None, None, 1, 1, 3),
        (6, None, None, "a", 6, 2, 29),
        (6, None, None, "b", 4, 3, 28),
        (7, None, None, None, 11, 3, 60),
    ]


def test_monthly_top_spenders_and_articles(spark, shop):
    assert sorted_rows(
        sales.top_spenders_by_band(spark, shop).filter(
            "part_month IN ('2024-01', '2024-02')"
        )
    ) == [
        (JAN, "A", 1, "cy", 3, "0000000009"),
        (JAN, "S", 1, "ann", 10, "0000000002"),
        (FEB, "S", 1, "ann", 2, "0000000001"),
    ]
    assert sorted_rows(
        sales.top_articles_by_group(spark, shop).filter(
            "part_month IN ('2023-11', '2024-02')"
        )
    ) == [
        (NOV, "a", 1, "0000000001", 2, 1, 7),
        (NOV, "b", 1, "0000000002", 1, 1, 5),
        (FEB, "a", 1, "0000000001", 1, 1, 1),
        (FEB, "a", 2, "0000000003", 1, 1, None),
    ]


def test_spend_concentration(spark, shop):
    deciles_df = sales.spend_concentration(spark, shop).filter(
        "part_month IN ('2023-11', '2024-02')"
    )
    assert sorted_rows(deciles_df) == [
        (NOV, 1, 1, 10, 0.5),
        (NOV, 6, 1, 10, 1),
        (FEB, 1, 1, 2, 1),
    ]


def test_frequent_group_sets(spark, shop):
    assert sorted_rows(baskets.frequent_group_sets(spark, shop)) == [
        (["a"], 1, 5, 0.625),
        (["b"], 1, 4, 0.5),
    ]


def test_late_arriving_rows(spark, shop):
    assert sorted_rows(
        arrival.month_coverage(spark, shop).filter(
            "part_month IN ('2023-11', '2023-12', '2024-03')"
        )
    ) == [
        (NOV, 3, 2, 2, date(2023, 11, 10), date(2023, 11, 20), 0),
        (DEC, 2, 2, 2, date(2023, 12, 5), date(2023, 12, 30), 1),
        (MAR, 0, 0, 0, None, None, 0),
    ]
    assert sorted_rows(arrival.stale_mart_diff(spark, shop)) == [
        (DEC, "ann", "added", 1, None, 8)
    ]


def test_orphan_keys(spark, shop):
    assert sorted_rows(
        quality.orphan_keys(spark, shop).filter("feed = 'currency' OR orphan_id = '3'")
    ) == [
        ("currency", "article", "0000000009", 1, date(2024, 1, 15), date(2024, 1, 15)),
        ("currency", "customer", "cy", 2, date(2024, 1, 15), date(2024, 4, 1)),
        ("currency", "customer", "dee", 1, None, None),
        ("plain", "article", "3", 1, date(2024, 2, 20), date(2024, 2, 20)),
    ]


def test_backfill_plan(spark, shop):
    assert sorted_rows(
        backfill_plan(spark, shop).select(
            "request_id", "months_back", "folder", "must_build"
        )
    ) == [
        (1, 0, "2023-12-15_EUR", True),
        (1, 1, "2023-11-30_EUR", True),
        (2, 0, "2024-02-29_USD", True),
        (2, 1, "2024-01-31_USD", False),
        (2, 2, "2023-12-31_USD", True),
    ]


def test_exchange_rate_reports(spark, tmp_path):
    quote_date = date(2024, 2, 1)
    quotes = [
        ("2024-02-01", "EUR", "{'usd': 1.0}"),
        ("2024-02-01", "eur", "{'usd': 9, 'USD': 1.25}"),
        ("2024-02-01", "EUR", "{'usd': 125}"),
        ("2024-02-03", "EUR", "{}"),
        ("2024-01-31", "EUR", "down"),
        ("2024-02-01", None, "{}"),
    ]
    transactions = [
        (row_num, day, "c", "1", "8", *rest)
        for row_num, (day, *rest) in enumerate(quotes, start=1)
    ]
    inputs = write_tables(tmp_path, transactions_currency=transactions)
    assert sorted_rows(exchange_rates.daily_exchange_rates(spark, inputs)) == [
        (quote_date, "EUR", "USD", 3, 1, 1.25, 125)
    ]
    assert sorted_rows(exchange_rates.rate_repair(spark, inputs)) == [
        (3, "wild", quote_date, 1.25, 10),
        (4, "missing", quote_date, 1.25, 10),
        (5, "missing", None, None, None),
    ]
    assert sorted_rows(
        exchange_rates.rate_fallback_audit(spark, inputs).filter("dm_currency = 'USD'")
    ) == [
        (JAN, "EUR", "USD", 1, 1, 0, 0),
        (FEB, None, "USD", 1, 0, 1, 8),
        (FEB, "EUR", "USD", 4, 0, 1, 8),
    ]


def test_next_word_model(spark, tmp_path):
    inputs = write_tables(
        tmp_path,
        corpus_files=[(1, "f", "a c a b"), (2, "f", None), (10, "f", "a b z a")],
    )
    assert sorted_rows(next_word_model(spark, inputs)) == [
        ("a", "b", 2, 1, 1),
        ("b", "a", 0, 1, 0),
        ("c", "a", 1, 0, 0),
        ("z", "a", 0, 1, 1),
    ]
