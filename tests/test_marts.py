"""Test marts against hand-computed results and check what the launchers write to the store. All rows are synthetic."""

from __future__ import annotations

import logging
from datetime import date

import pyarrow.csv
import pyarrow.parquet as pq
import pytest

from martloom.feeds.purchases import find_earliest_month
from martloom.functions.rates import resolve_mart_currency
from martloom.marts.currency import build_currency_mart, launch_currency_mart
from martloom.marts.plain import build_plain_mart
from martloom.marts.queue import queued_loyalty_marts
from martloom.marts.schemas import CURRENCY_MART_SCHEMA, PLAIN_MART_SCHEMA
from martloom.marts.upkeep import (
    mart_reconciliation,
    reconcile,
    refresh_marts,
    compute_source_totals,
)
from martloom.plans.launch import plan_loyalty_chain
from martloom.plans.requests import loyalty_chain_plan
from martloom.sources.files import list_completed_subfolders
from martloom.sources.inputs import read_table
from martloom.sources.mart_store import MartStore
from tests.compare import sorted_rows, read_csv_output, get_file_mtimes
from tests.tables import generate_edge_case_tables, write_tables

ARTICLES = [("0000000001", "a"), ("0000000002", "b")]
LOYALTY_CHAIN_FOLDERS = [
    "2023-12-31_USD_loyal_nr_1",
    "2024-01-31_USD_loyal_nr_2",
    "2024-02-15_USD_loyal_nr_3",
]
PURCHASE_MONTHS_BY_CUSTOMER = {
    "always": ["2023-12", "2024-01", "2024-02"],
    "gap": ["2023-12", "2024-02"],
    "joined": ["2024-01", "2024-02"],
    "left": ["2023-12", "2024-01"],
    None: ["2023-12", "2024-01", "2024-02"],
}
EXPECTED_LOYALTY = [
    (None, 1, 0, 0),
    ("always", 3, 1, 1),
    ("gap", 1, 0, 0),
    ("joined", 2, 0, 0),
]


def write_purchase_tables(folder, late=(), **tables):
    """Write input tables with one purchase per customer per active month, followed by any late-arriving purchases."""
    purchases = [
        (customer, month)
        for customer, months in PURCHASE_MONTHS_BY_CUSTOMER.items()
        for month in months
    ] + list(late)
    transactions = [
        (row_num, f"{month}-10", buyer, "1", "10", "USD", "{'eur': 0.5}")
        for row_num, (buyer, month) in enumerate(purchases)
    ]
    customers = [
        (customer, "30", "ACTIVE", "Regularly")
        for customer in PURCHASE_MONTHS_BY_CUSTOMER
        if customer
    ]
    return write_tables(
        folder,
        transactions_currency=transactions,
        articles=ARTICLES,
        customers=customers,
        **tables,
    )


def collect_loyalty_rows(mart):
    return sorted_rows(
        mart.select("customer_id", "loyal_months_nr", "customer_loyalty", "offer")
    )


def list_folders(store):
    return sorted(path.name for path in store.iterdir())


def test_plain_mart_matches_hand_computed_rows(spark, tmp_path):
    transactions = [
        ("2024-02-02", "young", "0000000001", "5"),
        ("2024-02-01", "young", None, "5"),
        ("2024-02-01", "young", "0000000002", "5"),
        ("2024-02-01", "young", "0000000002", "5"),
        ("2024-02-29", "stranger", "1", "n/a"),
        ("2024-02-03", None, "0000000001", "7"),
        ("2023-02-03", "young", "0000000001", "100"),
        ("2024-02-30", "young", "0000000001", "100"),
    ]
    customers = [("young", "22.9", "", "")]
    inputs = write_tables(
        tmp_path / "in",
        transactions_plain=transactions,
        articles=ARTICLES,
        customers=customers,
    )
    build_plain_mart(spark, inputs, str(tmp_path / "out"), part_date="2023-02-01")
    mart = build_plain_mart(
        spark, inputs, str(tmp_path / "out"), part_date="2024-02-15"
    )
    assert sorted_rows(mart) == [
        ("2024-02", None, "A", 7, None, 1, None),
        ("2024-02", "stranger", "A", None, "1", 0, 0),
        ("2024-02", "young", "S", 20, "0000000002", 4, 2),
    ]
    header, rows = read_csv_output(tmp_path / "out")
    assert (header, len(rows)) == (PLAIN_MART_SCHEMA.names, 3)


@pytest.mark.parametrize(
    ("as_text", "winner"), [(False, "0000000009"), (True, "0000000010")]
)
@pytest.mark.parametrize("job", [build_currency_mart, launch_currency_mart])
def test_breaks_price_ties_by_row_num(spark, tmp_path, job, as_text, winner):
    transactions = [
        (row_num, "2024-02-01", "c", str(row_num), "5", None, "{}")
        for row_num in (10, 9)
    ]
    inputs = write_tables(tmp_path, transactions_currency=transactions)
    mart = job(spark, inputs, part_date="2024-02-01", row_num_as_text=as_text)
    assert mart.first().most_exp_article_id == winner


@pytest.mark.parametrize(
    "job", [build_plain_mart, build_currency_mart, launch_currency_mart]
)
def test_rejects_invalid_date_before_writing(spark, empty, tmp_path, job):
    with pytest.raises(ValueError, match="2024-02-30"):
        job(spark, empty, str(tmp_path), part_date="2024-02-30")
    assert list_folders(tmp_path) == []


def test_backfill_builds_only_missing_months(spark, tmp_path, caplog):
    inputs = write_purchase_tables(tmp_path / "in")
    store = tmp_path / "store"
    options = {"dm_currency": "eur", "check_prev_dates": True}
    launch_currency_mart(spark, inputs, str(store), part_date="2023-12-31", **options)
    assert list_folders(store) == ["2023-12-31_EUR"]
    december_mtimes = get_file_mtimes(store / "2023-12-31_EUR")

    with caplog.at_level(logging.INFO, "martloom"):
        new_marts = launch_currency_mart(
            spark, inputs, str(store), part_date="2024-02-15", **options
        )
    assert "missing marts: 2024-01-31_EUR" in caplog.text
    assert sorted_rows(new_marts.groupBy("part_date").sum("transaction_amount")) == [
        ("2024-01", 20),
        ("2024-02", 20),
    ]
    assert list_folders(store) == ["2023-12-31_EUR", "2024-01-31_EUR", "2024-02-15_EUR"]
    assert get_file_mtimes(store / "2023-12-31_EUR") == december_mtimes
    assert read_csv_output(store / "2024-01-31_EUR")[0] == CURRENCY_MART_SCHEMA.names


def test_queue_plans_match_launcher_plans(spark, awkward):
    first_month = find_earliest_month(
        read_table(spark, awkward, "transactions_currency")
    )
    expected = [
        (request_id, planned_mart.folder)
        for request_id, part_date, currency, level, _ in generate_edge_case_tables()[
            "mart_requests"
        ]
        if part_date not in (None, "x") and (level is None or level >= 1)
        for planned_mart in plan_loyalty_chain(
            date.fromisoformat(part_date),
            resolve_mart_currency(currency),
            level or 1,
            first_month,
        )
    ]
    assert (
        sorted_rows(loyalty_chain_plan(spark, awkward).select("request_id", "folder"))
        == expected
    )


def test_refresh_overwrites_only_affected_months_and_is_idempotent(spark, tmp_path):
    table_path = tmp_path / "table"
    refresh_marts(
        spark, write_purchase_tables(tmp_path / "in"), str(table_path), from_row_num=0
    )
    mtimes_before = get_file_mtimes(table_path)

    updated_inputs = write_purchase_tables(
        tmp_path / "later", late=[("gap", "2024-01")]
    )
    first_run, second_run = (
        sorted_rows(
            refresh_marts(spark, updated_inputs, str(table_path), from_row_num=12)
        )
        for _ in range(2)
    )
    assert first_run == second_run and len(first_run) == 13
    assert {
        name.split("/")[1]
        for name in mtimes_before.keys() ^ get_file_mtimes(table_path).keys()
    } == {"part_date=2024-01"}


def test_reconciliation_detects_missing_mart(spark, tmp_path):
    inputs = write_purchase_tables(tmp_path / "in")
    store = MartStore(spark, str(tmp_path / "store"), CURRENCY_MART_SCHEMA)
    assert all(
        row.balanced for row in mart_reconciliation(spark, inputs, store.root).collect()
    )

    source_totals = compute_source_totals(
        read_table(spark, inputs, "transactions_currency"), "USD"
    )
    report = reconcile(source_totals, store.read(["2023-12-31_USD", "2024-02-29_USD"]))
    assert sorted_rows(report.select("part_month", "balanced")) == [
        ("2023-12", True),
        ("2024-01", False),
        ("2024-02", True),
    ]
