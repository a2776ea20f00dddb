"""Tests for the command-line interface."""

from __future__ import annotations

import pytest

from martloom import cli
from martloom.jobs import JOBS
from martloom.marts.schemas import LOYALTY_MART_SCHEMA
from tests.compare import sorted_rows, read_csv_output


@pytest.mark.parametrize("job", JOBS)
def test_every_job_prints_help(capsys, job):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([job, "--help"])
    assert exc_info.value.code == 0 and "--output" in capsys.readouterr().out


def test_launcher_reads_paths_from_config_file(spark, small, tmp_path):
    table_entries = [
        f"{name} = {small}/{name}.parquet"
        for name in ("transactions_currency", "articles", "customers")
    ]
    config = tmp_path / "paths.ini"
    config.write_text(
        "\n".join(["[PATHS]", *table_entries, f"output = {tmp_path}/store"])
    )
    cli.main(
        [
            "launch_loyalty_mart",
            "--config",
            str(config),
            "-pd",
            "2024-02-15",
            "-dc",
            "pln",
            "-ll",
            "2",
        ]
    )
    header, rows = read_csv_output(tmp_path / "store" / "2024-02-15_PLN_loyal_nr_2")
    assert header == LOYALTY_MART_SCHEMA.names and rows


def test_writes_report_as_parquet(spark, awkward, tmp_path):
    cli.main(
        [
            "document_ngram_count",
            "--inputs",
            awkward,
            "--output",
            str(tmp_path),
            "--sizes",
            "1",
            "4",
        ]
    )
    assert sorted_rows(
        spark.read.parquet(str(tmp_path / "document_ngram_count"))
        .select("n")
        .distinct()
    ) == [(1,), (4,)]


@pytest.mark.parametrize(
    "options",
    [
        ["--output", "out"],
        ["--inputs", "in"],
        ["--table", "nothing=x", "--output", "out"],
        ["--config", "absent"],
    ],
)
def test_rejects_incomplete_path_options(options):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(["top_words", *options])
    assert exc_info.value.code == 2


def test_invalid_date_is_a_usage_error(capsys):
    with pytest.raises(SystemExit):
        cli.main(
            [
                "build_plain_mart",
                "--inputs",
                "in",
                "--output",
                "out",
                "-pd",
                "15.02.2024",
            ]
        )
    assert "'15.02.2024' is not a calendar day" in capsys.readouterr().err
