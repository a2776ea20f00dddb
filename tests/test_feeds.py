"""Tests for ingestion job outputs and reruns. All rows are synthetic."""

from __future__ import annotations

import pytest
from martloom.feeds.loads import load_enriched_months
from martloom.feeds.quality import master_key_audit, transaction_rejects
from tests.compare import sorted_rows, read_csv_output, get_file_mtimes
from tests.tables import write_tables

CSV_HEADER = ",t_dat,customer_id,article_id,price,currency,current_exchange_rate"


def test_enrichment_overwrites_only_requested_month_partition(spark, awkward, tmp_path):
    load_enriched_months(spark, awkward, str(tmp_path), months=["2023-12", "2024-01"])
    mtimes_before = get_file_mtimes(tmp_path)
    load_enriched_months(spark, awkward, str(tmp_path), months=["2024-01"])
    assert {
        name.split("/")[0]
        for name in mtimes_before.keys() ^ get_file_mtimes(tmp_path).keys()
    } == {"part_month=2024-01"}


def test_rejected_rows_keep_raw_fields_and_are_counted_by_reason(spark, tmp_path):
    invalid_row = (1, "15/02/2024", "c", "7", "12,50", "eur", "{}")
    inputs = write_tables(
        tmp_path,
        transactions_currency=[
            invalid_row,
            (2, "2024-02-15", "c", "7", "-1", None, "{}"),
        ],
    )
    transaction_rejects(spark, inputs, str(tmp_path / "out"))
    quarantine = spark.read.parquet(str(tmp_path / "out" / "quarantine"))
    assert sorted_rows(quarantine) == [
        (*invalid_row, "bad_date"),
        (*invalid_row, "bad_price"),
    ]
    assert sorted(read_csv_output(tmp_path / "out" / "reasons")[1]) == [
        ["bad_date", "1"],
        ["bad_price", "1"],
    ]


def test_counts_duplicate_and_null_master_keys(spark, tmp_path):
    inputs = write_tables(
        tmp_path,
        articles=[("1", "a"), ("1", "b"), ("2", "a"), (None, "a"), (None, "b")],
    )
    assert sorted_rows(master_key_audit(spark, inputs)) == [("articles", 5, 2, 2, 1)]
