"""Helpers for comparing results with DuckDB and pure Python references, and for inspecting job output."""

from __future__ import annotations

import contextlib
import csv
import io
import math
import re
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(folder: str, query: str) -> pa.Table:
    """Run a DuckDB query over the Parquet tables in ``folder``."""
    with duckdb.connect() as connection:
        for table_path in Path(folder).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{table_path}'"
            )
        return connection.sql(query).to_arrow_table()


def sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples in a deterministic order, nulls first."""
    table = result.toArrow() if isinstance(result, DataFrame) else result

    def sort_key(row: tuple) -> list:
        return [
            (
                value is not None,
                float(f"{value:.9g}") if isinstance(value, float) else value,
            )
            for value in row
        ]

    return sorted(zip(*[column.to_pylist() for column in table.columns]), key=sort_key)


def assert_results_equal(result_df: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and rows match. Doubles are compared with a tolerance, decimals exactly."""
    actual = result_df.toArrow()
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(sorted_rows(actual), sorted_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _column_types(table: pa.Table) -> list[tuple]:
    """Return (name, type) pairs, normalizing list types because Spark and DuckDB name the element field differently."""
    return [
        (
            field.name,
            (
                pa.list_(field.type.value_type)
                if pa.types.is_list(field.type)
                else field.type
            ),
        )
        for field in table.schema
    ]


def _values_match(one, other) -> bool:
    both_doubles = isinstance(one, float) and isinstance(other, float)
    return math.isclose(one, other, rel_tol=1e-9) if both_doubles else one == other


def python_cleaned(text: str) -> str:
    """Clean text character by character, as a pure Python reference implementation."""
    cleaned_chars, in_whitespace = [], False
    for character in text:
        if not character.isspace():
            cleaned_chars += [
                letter
                for letter in character.lower()
                if "a" <= letter <= "z" or letter == "'"
            ]
        elif not in_whitespace:
            cleaned_chars.append(" ")
        in_whitespace = character.isspace()
    return "".join(cleaned_chars)


def read_csv_output(folder: Path) -> tuple[list[str], list[list[str]]]:
    """Read the header and rows of a folder of CSV part files in file order, as an external tool would."""
    headers, rows = set(), []
    for part_path in sorted(folder.glob("part-*.csv")):
        with part_path.open(newline="", encoding="utf-8") as file:
            header, *part_rows = csv.reader(file)
        headers.add(tuple(header))
        rows += part_rows
    (header,) = headers
    return list(header), rows


def get_file_mtimes(folder: Path) -> dict[str, int]:
    """Return the modification time of each data file under ``folder``, for detecting rewrites."""
    return {
        str(file.relative_to(folder)): file.stat().st_mtime_ns
        for file in folder.rglob("part-*")
    }


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan with expression ids stripped from column names."""
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return re.sub(r"#\d+L?", "", stdout.getvalue())
