"""Tests for readers, writers, stores and the shared folder."""

from __future__ import annotations

import gzip
from decimal import Decimal
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from martloom.sources import files, sinks
from martloom.sources.inputs import read_table
from martloom.sources.schemas import INPUT_COLUMNS
from martloom.sources.workspace import resolve_output_folder, get_shared_folder
from tests.compare import (
    get_physical_plan,
    sorted_rows,
    read_csv_output,
    get_file_mtimes,
)
from tests.tables import make_arrow_table


def values(spark, columns, rows):
    return spark.sql(f"SELECT * FROM VALUES {rows} AS t({columns})")


def test_csv_columns_are_resolved_by_header(spark, tmp_path):
    (tmp_path / "articles.csv").write_text(
        'product_group_name,colour,article_id\n"Kids ""mini"", new",red,007\n'
    )
    (tmp_path / "transactions_currency").mkdir()
    csv_text = (
        ",t_dat,customer_id,article_id,price,channel,currency,current_exchange_rate\n"
    )
    csv_text += "10,d,c,a,1,2,EUR,\"{'a': 1, 'b': 2}\"\n"
    (tmp_path / "transactions_currency" / "day.csv.gz").write_bytes(
        gzip.compress(csv_text.encode())
    )

    assert sorted_rows(read_table(spark, tmp_path, "articles")) == [
        ("007", 'Kids "mini", new')
    ]
    transactions_df = read_table(spark, tmp_path, "transactions_currency")
    assert sorted_rows(transactions_df) == [
        (10, "d", "c", "a", "1", "EUR", "{'a': 1, 'b': 2}")
    ]


@pytest.mark.parametrize(
    "name", ["transactions_plain", "transactions_currency", "articles", "customers"]
)
def test_csv_files_with_inconsistent_column_order_are_rejected(spark, tmp_path, name):
    *leading, second_last, last = [
        "" if column == "row_num" else column for column in INPUT_COLUMNS[name]
    ]
    for filename, header in {
        "a.csv": [*leading, second_last, last],
        "b.csv": [*leading, last, second_last],
    }.items():
        (tmp_path / filename).write_text(
            f"{','.join(header)}\n{','.join('1' * len(header))}\n"
        )
    with pytest.raises(Exception, match="CSV header does not conform"):
        read_table(spark, {name: tmp_path}, name).collect()


def test_extensionless_file_format_is_detected_from_content(spark, tmp_path):
    for folder in ("binary", "text", "none"):
        (tmp_path / folder).mkdir()
    pq.write_table(
        make_arrow_table("articles", [("1", "a")]), tmp_path / "binary" / "000000_0"
    )
    (tmp_path / "text" / "export 100%").write_text(
        "article_id,product_group_name\n2,b\n"
    )
    actual = {
        folder.name: sorted_rows(read_table(spark, {"articles": folder}, "articles"))
        for folder in tmp_path.iterdir()
    }
    assert actual == {"binary": [("1", "a")], "text": [("2", "b")], "none": []}


def test_archive_is_found_among_many_unrelated_files(spark, tmp_path):
    for file_index in range(300):
        (tmp_path / f"note-{file_index}.md").write_text("note")
    (tmp_path / "texts.zip").write_bytes(b"PK")
    assert read_table(spark, {"text_archives": tmp_path}, "text_archives").count() == 1


def test_catalog_tables_and_dataframes_are_cast_to_declared_schema(spark):
    typed_df = values(
        spark,
        "extra, price, article_id, customer_id, t_dat",
        "(0, 1.50, 7, 'c', DATE '2024-02-01')",
    )
    typed_df.createOrReplaceTempView("typed_feed")
    for source in (typed_df, "table:typed_feed"):
        transactions_df = read_table(
            spark, {"transactions_plain": source}, "transactions_plain"
        )
        assert sorted_rows(transactions_df) == [("2024-02-01", "c", "7", "1.50")]


def test_error_messages_name_missing_tables_and_columns(spark, tmp_path):
    (tmp_path / "customers.csv").write_text("customer_id,age\nc,1\n")
    with pytest.raises(ValueError, match="club_member_status"):
        read_table(spark, tmp_path, "customers")
    with pytest.raises(FileNotFoundError, match="articles"):
        read_table(spark, tmp_path, "articles")
    with pytest.raises(ValueError, match="articles"):
        read_table(spark, {}, "articles")


def test_only_tables_with_few_splits_are_repartitioned(spark, tmp_path):
    (tmp_path / "documents").mkdir()
    cores = spark.sparkContext.defaultParallelism
    shuffled = []
    for doc_id in range(cores):
        pq.write_table(
            make_arrow_table("documents", [(doc_id, "text")]),
            tmp_path / "documents" / f"{doc_id}.parquet",
        )
        shuffled.append(
            "Exchange"
            in get_physical_plan(read_table(spark, tmp_path, "documents", spread=True))
        )
    assert shuffled == [splits < cores / 2 for splits in range(1, cores + 1)]


def test_csv_round_trip_is_lossless(spark, tmp_path):
    texts = [
        None,
        "",
        " a ",
        'x"y',
        '""',
        "a,b",
        "a\nb",
        "a\r\nb",
        "a\\",
        "#x",
        "é",
        "\uffff",
    ]
    amounts = [
        Decimal("123456789012345678.12345678901234567891"),
        Decimal("1e-20"),
        Decimal(0),
        None,
    ]
    df = spark.createDataFrame(
        [(t, a) for t in texts for a in amounts], "text string, amount decimal(38,20)"
    )
    assert sorted_rows(sinks.write_csv(df, str(tmp_path))) == sorted_rows(df)
    header, lines = read_csv_output(tmp_path)
    assert header == ["text", "amount"]
    assert {line[0] for line in lines} == {text or "" for text in texts}


def test_folder_with_subfolders_is_not_overwritten(spark, tmp_path):
    sinks.write_csv(spark.range(1), str(tmp_path / "mart"))
    with pytest.raises(FileExistsError):
        sinks.write_csv(spark.range(1), str(tmp_path))
    assert read_csv_output(tmp_path / "mart") == (["id"], [["0"]])


def test_replace_months_clears_partitions_without_new_rows_and_preserves_unlisted_ones(
    spark, tmp_path
):
    months = ["2024-01", "2024-02", "2024-03"]
    initial_df = values(
        spark, "n, part_month", "(1, '2024-01'), (2, '2024-02'), (3, '2024-03')"
    )
    sinks.replace_months(initial_df, str(tmp_path), months)
    january_mtimes = get_file_mtimes(tmp_path / "part_month=2024-01")

    replaced_df = sinks.replace_months(
        values(spark, "n, part_month", "(20, '2024-02')"), str(tmp_path), months[1:]
    )
    assert sorted_rows(replaced_df) == [(20, "2024-02")]
    assert (
        january_mtimes
        and get_file_mtimes(tmp_path / "part_month=2024-01") == january_mtimes
    )


def test_move_rejects_existing_destination(spark, tmp_path):
    for name in ("new", "old"):
        (tmp_path / name).mkdir()
    with pytest.raises(FileExistsError):
        files.move(spark, str(tmp_path / "new"), str(tmp_path / "old"))


def make_stub_session(master, checkpoint_folder):
    """Return a mock SparkSession that simulates running on a cluster."""
    session = Mock(conf={"spark.checkpoint.dir": checkpoint_folder})
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_default_output_is_under_configured_checkpoint_folder():
    session = make_stub_session("yarn", "hdfs:///shared/")
    first_path = resolve_output_folder(session, None, "job")
    second_path = resolve_output_folder(session, None, "job")
    assert (
        first_path.startswith("hdfs:///shared/martloom/job-")
        and first_path != second_path
    )
    session.sparkContext.setCheckpointDir.assert_not_called()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_shared_folder_is_rejected(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_stub_session(master, None))
