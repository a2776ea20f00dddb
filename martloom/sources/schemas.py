"""Declared schemas of the input tables.

Raw fields from users or upstream systems are declared as strings; the jobs parse and validate them.
"""

from __future__ import annotations

from collections.abc import Mapping

INPUT_COLUMNS: dict[str, dict[str, str]] = {
    "transactions_plain": {
        "t_dat": "string",
        "customer_id": "string",
        "article_id": "string",
        "price": "string",
    },
    "transactions_currency": {
        "row_num": "bigint",
        "t_dat": "string",
        "customer_id": "string",
        "article_id": "string",
        "price": "string",
        "currency": "string",
        "current_exchange_rate": "string",
    },
    "transaction_csv_lines": {
        "line_id": "bigint",
        "file_name": "string",
        "line_no": "bigint",
        "line": "string",
    },
    "articles": {"article_id": "string", "product_group_name": "string"},
    "customers": {
        "customer_id": "string",
        "age": "string",
        "club_member_status": "string",
        "fashion_news_frequency": "string",
    },
    "text_archives": {"archive_id": "bigint", "zip_bytes": "binary"},
    "corpus_files": {"file_id": "bigint", "folder": "string", "text": "string"},
    "documents": {"doc_id": "bigint", "text": "string"},
    "mart_requests": {
        "request_id": "bigint",
        "part_date": "string",
        "dm_currency": "string",
        "loyalty_level": "int",
        "check_prev_dates": "boolean",
    },
    "mart_files": {"folder": "string", "file_name": "string", "size_bytes": "bigint"},
    "mart_builds": {"build_id": "bigint", "folder": "string", "last_row_num": "bigint"},
}
# A feed written by a loader stores these fields in their parsed types and is partitioned by month.
TYPED_FIELDS = ("t_dat", "price")
MONTH_PARTITION = "part_month"


def to_ddl_schema(columns: Mapping[str, str]) -> str:
    """Format a mapping of column names to types as a DDL schema string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())
