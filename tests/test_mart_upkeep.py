"""Tests for strict mode, revisions and erasure, and their effects on the mart store. All rows are synthetic."""

from __future__ import annotations

import logging

import pytest
from martloom.marts.currency import build_currency_mart, launch_currency_mart
from martloom.marts.erasure import erase_closed_accounts
from martloom.marts.queue import queued_loyalty_marts
from martloom.marts.sql import QUEUED_LOYALTY_MARTS
from martloom.marts.strict import InvalidRow
from tests.compare import (
    assert_results_equal,
    sorted_rows,
    run_sql,
    read_csv_output,
    get_file_mtimes,
)
from tests.tables import write_tables

LOYALTY_CHAIN_PARAMS = {"part_date": "2024-03-31", "loyalty_level": 3}


def make_purchase(row_num, month, customer="c", article="1", price="10", rates="{}"):
    return (row_num, f"2024-{month:02d}-10", customer, article, price, "USD", rates)


def test_lenient_mode_logs_excluded_amounts_and_strict_mode_raises(
    spark, tmp_path, caplog
):
    transactions = [
        make_purchase(1, 2, "whale", price="9e17"),
        make_purchase(2, 2, "whale", price="9e17"),
        make_purchase(3, 2),
    ]
    inputs = write_tables(
        tmp_path,
        transactions_currency=[*transactions, make_purchase(4, 2, rates="down")],
    )
    with caplog.at_level(logging.INFO, "martloom"):
        mart = build_currency_mart(spark, inputs, part_date="2024-02-29")
    assert sorted_rows(mart.select("customer_id", "transaction_amount")) == [
        ("c", 10),
        ("whale", None),
    ]
    assert (
        "rows left unpriced: 1" in caplog.text
        and "1, first of customer 'whale'" in caplog.text
    )
    with pytest.raises(InvalidRow, match="row_num 4: bad_rates"):
        launch_currency_mart(spark, inputs, part_date="2024-02-29", strict=True)


def test_processes_long_queue_in_multiple_passes(spark, awkward, monkeypatch):
    monkeypatch.setattr("martloom.marts.queue.MARTS_PER_PASS", 5)
    assert_results_equal(
        queued_loyalty_marts(spark, awkward), run_sql(awkward, QUEUED_LOYALTY_MARTS)
    )


def test_erasure_preserves_totals_and_removes_closed_account_ids(spark, tmp_path):
    transactions = [
        make_purchase(1, 1),
        make_purchase(2, 2),
        make_purchase(3, 2, "gone"),
        make_purchase(4, 2, "gone too", price="?"),
    ]
    customers = [
        ("c", "30", "CLOSED ", None),
        ("gone", "70", "CLOSED", None),
        ("gone too", "", "CLOSED", None),
    ]
    inputs = write_tables(
        tmp_path / "in", transactions_currency=transactions, customers=customers
    )
    store = tmp_path / "store"
    launch_currency_mart(
        spark, inputs, str(store), part_date="2024-02-29", check_prev_dates=True
    )
    january_mtimes = get_file_mtimes(store / "2024-01-31_USD")

    customer_inputs = {"customers": f"{inputs}/customers.parquet"}
    rows_after_erasure = sorted_rows(
        erase_closed_accounts(spark, customer_inputs, str(store))
    )
    assert rows_after_erasure == [
        ("2024-01", "c", "A", 10, "0000000001", 1, 0, "USD"),
        ("2024-02", None, "A", 10, None, 1, None, "USD"),
        ("2024-02", "c", "A", 10, "0000000001", 1, 0, "USD"),
    ]
    assert read_csv_output(store / "reports" / "erased_rows")[1] == [
        ["2024-02-29_USD", "2024-02", "2"]
    ]
    assert not any(
        b"gone" in file.read_bytes() for file in store.rglob("*") if file.is_file()
    )

    february_mtimes = get_file_mtimes(store / "2024-02-29_USD")
    assert (
        sorted_rows(erase_closed_accounts(spark, customer_inputs, str(store)))
        == rows_after_erasure
    )
    assert (
        get_file_mtimes(store / "2024-01-31_USD"),
        get_file_mtimes(store / "2024-02-29_USD"),
    ) == (january_mtimes, february_mtimes)
