"""Test the approximate aggregation jobs against exact results."""

from __future__ import annotations

import math

import pytest

from martloom.analytics.sales import (
    SPEND_QUANTILES,
    approx_distinct_buyers,
    approx_spend_quantiles,
)
from martloom.analytics.sql import CUSTOMER_SPENDS, EXACT_DISTINCT_BUYERS
from martloom.text.estimates import approx_frequent_bigrams, approx_vocabulary_size
from martloom.text.sql import EXACT_VOCABULARY_SIZE, EXACT_WORD_PAIR_COUNTS
from tests.compare import sorted_rows, run_sql


@pytest.fixture(params=["medium", "awkward", "empty"])
def tables(request):
    return request.getfixturevalue(request.param)


def assert_last_two_columns_are_close(estimated, exact):
    assert [row[:-2] for row in estimated] == [row[:-2] for row in exact]
    for estimated_row, exact_row in zip(estimated, exact):
        assert estimated_row[-2:] == pytest.approx(exact_row[-2:], rel=0.03)


def test_distinct_buyers(spark, tables):
    exact = sorted_rows(run_sql(tables, EXACT_DISTINCT_BUYERS))
    assert_last_two_columns_are_close(
        sorted_rows(approx_distinct_buyers(spark, tables)), exact
    )


def test_vocabulary_size(spark, tables):
    exact = sorted_rows(run_sql(tables, EXACT_VOCABULARY_SIZE))
    assert_last_two_columns_are_close(
        sorted_rows(approx_vocabulary_size(spark, tables)), exact
    )


def test_spend_quantiles(spark, tables):
    amounts_by_group = {}
    for month, band, _, amount, _ in sorted_rows(run_sql(tables, CUSTOMER_SPENDS)):
        amounts_by_group.setdefault((month, band), []).append(float(amount))
    estimated = sorted_rows(approx_spend_quantiles(spark, tables))
    assert [row[:3] for row in estimated] == [
        (*key, len(amounts)) for key, amounts in amounts_by_group.items()
    ]
    for month, band, buyer_count, *quantiles in estimated:
        sorted_amounts = sorted(amounts_by_group[month, band])
        for quantile, estimate in zip(SPEND_QUANTILES.values(), quantiles):
            lower_bound = sorted_amounts[
                max(math.floor((quantile - 0.005) * buyer_count), 1) - 1
            ]
            upper_bound = sorted_amounts[
                min(math.ceil((quantile + 0.005) * buyer_count), buyer_count - 1)
            ]
            assert lower_bound - 1e-9 <= estimate <= upper_bound + 1e-9


def test_frequent_bigrams(spark, tables):
    exact = dict(sorted_rows(run_sql(tables, EXACT_WORD_PAIR_COUNTS)))
    total = sum(exact.values())
    estimated = sorted_rows(approx_frequent_bigrams(spark, tables))
    assert {bigram for bigram, count in exact.items() if count >= total / 1000} <= {
        row[0] for row in estimated
    }
    for bigram, estimate, reported_total in estimated:
        assert reported_total == total
        assert exact[bigram] >= total / 2000
        assert 0 <= exact[bigram] - estimate <= total / 10_000
