"""Small input tables for the tests. All IDs, text and corrupt archives are synthetic."""

from __future__ import annotations

import io
import random
import warnings
import zipfile
from collections.abc import Iterable, Sequence
from itertools import cycle
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from martloom.sources.schemas import INPUT_COLUMNS

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
}

INVALID_DATES = [
    None,
    "",
    "2024-2-3",
    "2024-02-30",
    "2024-02-15 ",
    "2024-02-15\n",
    "2024-02-15T10",
    "2024-02",
    "0000-01-01",
]
INVALID_NUMBERS = [
    None,
    "",
    "NaN",
    "Infinity",
    "12,50",
    "1d",
    "0x1p3",
    "1e18",
    "\t5",
    "٣",
    ".",
    "1e",
]
INVALID_RATES = [
    None,
    "",
    "down",
    "{'usd': null}",
    "{'usd': '2'}",
    "{'usd': 2} x",
    "{'usd': 2,}",
    "{'eur': 1e999}",
    "[]",
]

_PRICES = [
    "10",
    "10.0",
    "10",
    "25.5",
    "25.5",
    " 7.25 ",
    "0",
    "-3.5",
    "2.5E+2",
    ".5",
    "0.123456789012345678905",
]
_RATES = [
    "{'usd': 1.1, 'eur': 0.9, 'pln': 4.3, 'byn': 3.0}",
    "{'usd': 1.2, 'eur': 0.8}",
    '{"USD":1.15,"PLN":4.25}',
    "{'usd': 115.0}",
    "{'usd': 1, 'USD': 1.25, 'pln': 4e0}",
    " { 'Eur' : -2 , 'usd':0, 'a\\'usd': 9 } ",
    "{}",
]
_CUSTOMERS = [f"c{index}" for index in range(20)] + [
    "",
    " c1",
    "C1",
    'a,"b"',
    "two\nlines",
    "é",
    "back\\slash",
]
_PRODUCT_GROUPS = [
    "Tops",
    "Tops",
    "tops",
    "Bags, belts",
    'Kids "mini"',
    "Bébé",
    "",
    None,
]
_WORDS = [
    "the",
    "the",
    "The",
    "cat",
    "cat",
    "sat",
    "on",
    "mat",
    "it's",
    "it’s",
    "x-y",
    "-",
    "12",
    "café",
    "İK",
]
_WORD_SEPARATORS = [" "] * 8 + [
    "  ",
    "\n",
    "\r\n",
    "\x1c",
    "\x85",
    "\xa0",
    " ",
    "\u3000 ",
    "\u200b",
]


def make_arrow_table(name: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from ``rows`` using the schema of input table ``name``."""
    schema = pa.schema(
        {
            column: ARROW_TYPES[data_type]
            for column, data_type in INPUT_COLUMNS[name].items()
        }
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write all input tables to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in INPUT_COLUMNS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def zip_bytes(
    members: Iterable[tuple[str, str | bytes]], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    """Build a zip archive with the given members, in order. Duplicate names are allowed."""
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        buffer, "w", compression
    ) as archive:
        for name, content in members:
            archive.writestr(name, content)
    return buffer.getvalue()


def generate_edge_case_text(rng: random.Random) -> str:
    """Generate random text that may be empty or have leading or trailing whitespace."""
    word_count = rng.choice([0, 1, 1, 2, 3, 40])
    parts = [
        part
        for _ in range(word_count)
        for part in (rng.choice(_WORD_SEPARATORS), rng.choice(_WORDS))
    ]
    return "".join(parts[rng.randrange(2) :]) + rng.choice(["", "", " "])


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate all input tables with many ties, nulls, gaps and malformed fields. One hot customer key has a third of the purchases."""
    rng = random.Random(seed)
    transactions = _generate_purchases(rng, 1500)
    return {
        # The earliest transaction has a null customer, and row numbers run from negative to positive.
        "transactions_currency": [
            (7 * index - 300, *row) for index, row in enumerate(transactions)
        ]
        + [(10**12, "2023-02-27", None, "1", "5", "EUR", None)],
        "transactions_plain": [row[:4] for row in transactions + transactions[:100]],
        "transaction_csv_lines": _generate_export_lines(rng),
        "articles": [
            (f"{index:010d}", _PRODUCT_GROUPS[index % len(_PRODUCT_GROUPS)])
            for index in range(14)
        ]
        + [("123456789012", "Tops")],
        "customers": _generate_customers(rng),
        "text_archives": list(enumerate(_generate_archives(rng))),
        "corpus_files": [
            (
                file_id,
                rng.choice(["a", "a", "b", "", "B"]),
                rng.choice([None] + [generate_edge_case_text(rng)] * 9),
            )
            for file_id in rng.sample(range(-50, 400), 200)
        ]
        + [
            (500, "no text", None),
            (501, "no words", "12"),
            (510, "a", "unseen the unseen cat"),
        ],
        "documents": [
            (doc_id, generate_edge_case_text(rng) if doc_id else None)
            for doc_id in range(60)
        ],
        "mart_requests": _generate_requests(),
        "mart_files": [
            ("2024-01-31_EUR", "part-0.csv", 1000),
            ("2024-01-31_EUR", "part-1.csv", 49),
            ("2023-12-31_EUR", "part-0.csv", 1048),
            ("2023-12-31_EUR", ".part-0.csv.crc", 5000),
            ("2023-12-31_EUR_loyal_nr_1", "part-0.csv", 5000),
            ("2024-02-15_EUR", "part-0.csv", 5000),
            ("2024-01-31_USD_loyal_nr_3", "part-0.csv", 5000),
            ("2023-05-31_USD_loyal_nr_2", "part-0.csv", 5000),
            ("notes", "readme.txt", 5000),
            ("2024-01-31_EUR_loyal_nr_2", "part-0.csv", 5000),
            ("2024-02-15_EUR_loyal_nr_3", "part-0.csv", 5000),
            ("2023-03-31_PLN_loyal_nr_2147483647", "part-0.csv", 5000),
        ],
        "mart_builds": [
            (1, "2023-12-31_EUR_loyal_nr_1", 100),
            (2, "2024-01-31_EUR_loyal_nr_2", 10**13),
            (3, "2024-01-31_EUR_loyal_nr_2", None),
            (4, "2024-02-15_EUR_loyal_nr_3", 10**13),
            (5, "2024-01-31_USD_loyal_nr_3", 10**13),
        ],
    }


def _sample_with_edge_cases(
    rng: random.Random, common_values: Sequence, edge_cases: Sequence
):
    return rng.choice(edge_cases if rng.random() < 0.1 else common_values)


def _generate_purchases(rng: random.Random, count: int) -> list[tuple]:
    months = ["2023-03", "2023-04", "2023-06", "2023-11", "2023-12"] + [
        f"2024-0{month}" for month in range(1, 6)
    ]
    articles = (
        [str(number) for number in range(16)]
        + [f"{number:010d}" for number in range(16)]
        + ["123456789012"]
    )
    rows = []
    for index in range(count):
        month = months[
            max(
                index * len(months) // count
                - _sample_with_edge_cases(rng, [0], [1, 2]),
                0,
            )
        ]
        customer = (
            "till"
            if rng.random() < 1 / 3
            else _sample_with_edge_cases(
                rng, _CUSTOMERS, [None, "stranger", f"once{index}"]
            )
        )
        rows.append(
            (
                _sample_with_edge_cases(
                    rng,
                    [f"{month}-{day}" for day in ("01", "02", "15", "28")],
                    INVALID_DATES,
                ),
                customer,
                _sample_with_edge_cases(rng, articles, [None, "", "GIFT"]),
                _sample_with_edge_cases(rng, _PRICES, INVALID_NUMBERS),
                _sample_with_edge_cases(
                    rng, ["USD", "EUR", "eur", "PLN"], [None, " EUR", "GBP", ""]
                ),
                _sample_with_edge_cases(rng, _RATES, INVALID_RATES),
            )
        )
    return rows


def _generate_customers(rng: random.Random) -> list[tuple]:
    ages = [
        "22",
        "22.9",
        "23",
        "59",
        "59.5",
        "60",
        " 41.0 ",
        "-1",
        "6e1",
        "",
        "unknown",
        None,
    ]
    return [
        (
            customer,
            ages[index % len(ages)],
            _sample_with_edge_cases(rng, ["ACTIVE"], ["active", "ACTIVE ", None]),
            _sample_with_edge_cases(rng, ["Regularly"], ["regularly", None]),
        )
        for index, customer in enumerate([*_CUSTOMERS, "till", "never buys"])
    ] + [(f"once{index}", "30", "CLOSED", "Never") for index in range(0, 1500, 2)]


def _generate_export_lines(rng: random.Random) -> list[tuple]:
    def format_csv_field(text: str | None) -> str:
        text = text or ""
        return (
            '"' + text.replace('"', '""') + '"'
            if set(text) & set(',"') or rng.random() < 0.2
            else text
        )

    lines = [
        ",".join(map(format_csv_field, (str(rng.randrange(80)), *row)))
        for row in _generate_purchases(rng, 150)
    ]
    lines += [
        None,
        "",
        "1,,,,,",
        "1,,,,,,,",
        "1,,,,,,",
        ",,,,,,",
        "x,,,,,,",
        "-1,,,,,,",
        " 1,,,,,,",
    ]
    lines += ["9" * digits + ",,,,,," for digits in (18, 19)]
    lines += ['2,,a"b,,,,', '2,,"a"b,,,,', '2,, "a",,,,', '2,,,,,,"cut', '3,,"""",,,,']
    rng.shuffle(lines)
    return [
        (index, f"export_{index // 20}.csv", index % 20 + 1, line)
        for index, line in enumerate(lines)
    ]


def _generate_archives(rng: random.Random) -> list[bytes | None]:
    names = [
        "a.txt",
        "a.txt",
        "dir/b.txt",
        "é.txt",
        "c.TXT",
        "d.txt.bak",
        "folder.txt/",
    ]
    valid_zips = [
        zip_bytes(
            (rng.choice(names), generate_edge_case_text(rng))
            for _ in range(rng.randrange(8))
        )
        for _ in range(30)
    ]
    inner_zip = zip_bytes([("b.txt", "hidden")])
    uncompressed_zip = zip_bytes(
        [("a.txt", "\ufeffplain words"), ("inner.zip", inner_zip)], zipfile.ZIP_STORED
    )
    non_utf8_zip = zip_bytes([("good.txt", "lost too"), ("bad.txt", b"caf\xe9")])
    return [
        *valid_zips,
        valid_zips[1],
        uncompressed_zip,
        None,
        b"",
        b"no zip",
        uncompressed_zip[:-30],
        uncompressed_zip.replace(b"plain", b"plane"),
        non_utf8_zip,
    ]


def _generate_requests() -> list[tuple]:
    dates = [
        "2024-02-15",
        "2024-02-15",
        "2023-03-31",
        "2023-02-01",
        "2022-01-01",
        "2023-07-31",
        "2030-01-31",
        None,
        "x",
    ]
    currencies = ["eur", "eur", "PLN", " EUR", None]
    loyalty_levels = [3, 3, None, 0, 2**31 - 1, -1, 2]
    return list(
        zip(
            range(27),
            cycle(dates),
            cycle(currencies),
            cycle(loyalty_levels),
            cycle([True, True, True, False]),
        )
    )
