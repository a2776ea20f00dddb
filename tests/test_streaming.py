"""Tests for streaming jobs across restarts, batch replays and late-arriving rows. All input is synthetic."""

from __future__ import annotations

from datetime import date
from functools import partial

import pyarrow.parquet as pq
import pytest

from martloom.sources.inputs import read_stream, read_table
from martloom.streaming import counts, intake, marts, streaks
from martloom.streaming.sql import WEEKLY_GROUP_SALES
from martloom.text.counting import BIGRAMS
from tests.compare import assert_results_equal, sorted_rows, run_sql
from tests.tables import make_arrow_table


class StreamingJobHarness:
    """Test harness that writes files to an input folder and restarts a streaming job for each one."""

    def __init__(self, spark, folder, table, start):
        self.spark = spark
        self.table = table
        self.start = start
        self.inbox = folder / "inbox"
        self.output = folder / "output"
        self.inbox.mkdir()

    def deliver(self, *rows):
        pq.write_table(
            make_arrow_table(self.table, rows),
            self.inbox / f"{len(list(self.inbox.iterdir()))}.parquet",
        )
        self.run()

    def run(self):
        query = self.start(
            read_stream(self.spark, str(self.inbox), self.table),
            output=str(self.output),
        )
        query.awaitTermination()
        return query

    def repeat_last_batch(self):
        """Replay the last batch by simulating a crash between the sink write and the checkpoint commit."""
        commit = max((self.output / "checkpoint" / "commits").glob("[0-9]*"))
        commit.unlink()
        commit.with_name(f".{commit.name}.crc").unlink(missing_ok=True)
        assert self.run().recentProgress[0]["batchId"] == int(commit.name)


def make_purchase(
    row_num, day, customer="c", article="1", price="10", rates="{'usd': 2}"
):
    return (row_num, day, customer, article, price, "EUR", rates)


@pytest.fixture
def articles(spark):
    return spark.createDataFrame(
        make_arrow_table("articles", [("0000000001", "a"), ("0000000002", "b")])
    )


@pytest.fixture
def customers(spark):
    return spark.createDataFrame(
        make_arrow_table("customers", [("c", "70", "ACTIVE", "Regularly")])
    )


def test_intake_writes_each_row_exactly_once(spark, tmp_path, articles):
    job = StreamingJobHarness(
        spark,
        tmp_path,
        "transactions_currency",
        partial(intake.start_intake, articles=articles),
    )
    day = "2024-02-01"
    job.deliver(
        make_purchase(1, day, customer=None),
        make_purchase(2, "n/a"),
        make_purchase(3, day, article=None),
    )
    job.deliver(
        make_purchase(4, day),
        make_purchase(5, day, rates="?"),
        make_purchase(6, day, price="9e17"),
    )
    job.repeat_last_batch()

    clean_df = intake.read_clean_transactions(spark, str(job.output))
    assert sorted_rows(clean_df.select("row_num", "price")) == [(1, 20), (4, 20)]
    quarantine_df = spark.read.parquet(str(job.output / "quarantine")).select(
        "row_num", "price", "reason"
    )
    assert sorted_rows(quarantine_df) == [
        (2, "10", "bad_date"),
        (3, "10", "no_article"),
        (5, "10", "bad_rates"),
        (6, "9e17", "price_too_large"),
    ]


def test_mart_upserts_only_changed_rows_and_ignores_arrival_order(
    spark, tmp_path, articles, customers
):
    start = partial(marts.start_currency_mart, articles=articles, customers=customers)
    job = StreamingJobHarness(spark, tmp_path, "transactions_currency", start)
    job.deliver(
        make_purchase(9, "2024-02-01"), make_purchase(1, "2024-01-01", customer=None)
    )
    job.deliver(make_purchase(5, "2024-02-20", article="2"))
    job.repeat_last_batch()

    assert sorted_rows(marts.currency_mart_table(spark, str(job.output)).read()) == [
        ("2024-01", None, "A", 20, None, 1, None, "USD"),
        ("2024-02", "c", "R", 40, "0000000002", 2, 2, "USD"),
    ]
    assert (
        spark.read.parquet(str(job.output / "mart" / "changes" / "0000000001")).count()
        == 1
    )


def test_late_rows_update_subsequent_months_and_history_start(
    spark, tmp_path, customers
):
    start = partial(streaks.start_loyalty_offers, customers=customers)

    def read_offers():
        return [
            row[1:]
            for row in sorted_rows(streaks.read_loyalty_offers(spark, str(job.output)))
        ]

    job = StreamingJobHarness(spark, tmp_path, "transactions_currency", start)
    job.deliver(make_purchase(1, "2023-12-01"), make_purchase(2, "2024-02-01"))
    assert read_offers() == [("2023-12", 1, 1, 1), ("2024-02", 1, 0, 0)]

    job.deliver(make_purchase(3, "2024-01-01"))
    assert read_offers() == [
        ("2023-12", 1, 1, 1),
        ("2024-01", 2, 1, 1),
        ("2024-02", 3, 1, 1),
    ]

    job.deliver(make_purchase(4, "2023-11-01", customer=None))
    job.repeat_last_batch()
    assert read_offers() == [
        ("2023-12", 1, 0, 0),
        ("2024-01", 2, 0, 0),
        ("2024-02", 3, 1, 1),
    ]


def test_single_late_row_merges_multi_year_streaks(spark, tmp_path, customers):
    start = partial(
        streaks.start_loyalty_offers, customers=customers, loyalty_level=130
    )
    rows = [
        make_purchase(month, f"{2010 + month // 12}-{month % 12 + 1:02}-01")
        for month in range(140)
    ]

    def read_streak_lengths():
        return [
            row[2]
            for row in sorted_rows(streaks.read_loyalty_offers(spark, str(job.output)))
        ]

    job = StreamingJobHarness(spark, tmp_path, "transactions_currency", start)
    job.deliver(*rows[:62], *rows[63:])
    assert read_streak_lengths() == [*range(1, 63), *range(1, 78)]

    job.deliver(rows[62])
    assert read_streak_lengths() == [*range(1, 131), *[130] * 10]


def test_batch_replay_is_idempotent(spark, tmp_path):
    job = StreamingJobHarness(
        spark, tmp_path, "corpus_files", counts.start_file_bigram_count
    )
    job.deliver((1, "f", "a b a b"))
    job.deliver((2, "f", "a b"), (3, "f", None))
    job.repeat_last_batch()
    assert sorted_rows(counts.bigram_counts_table(spark, str(job.output)).read()) == [
        ("a b", 3, 2),
        ("b a", 1, 1),
    ]
    assert sorted_rows(
        counts.total_count_table(spark, str(job.output), BIGRAMS).read()
    ) == [(4,)]
    assert sorted_rows(
        spark.read.parquet(str(job.output / "counts" / "changes" / "0000000001"))
    ) == [("a b", 1, 1, 1)]


def count_committed_batches(output):
    return len(list((output / "checkpoint" / "commits").glob("[0-9]*")))


def test_multi_file_table_is_streamed_in_place(spark, awkward, tmp_path):
    table_path = str(tmp_path / "feed")
    output = tmp_path / "output"
    read_table(spark, awkward, "transactions_plain").repartition(30).write.parquet(
        table_path
    )
    inputs = {
        "transactions_plain": table_path,
        "articles": f"{awkward}/articles.parquet",
    }

    assert_results_equal(
        marts.stream_weekly_group_sales(spark, inputs, str(output)),
        run_sql(awkward, WEEKLY_GROUP_SALES),
    )
    assert count_committed_batches(output) >= 3
    assert (
        spark.read.parquet(str(output / "opening")).count()
        < 0.05 * spark.read.parquet(table_path).count()
    )
    with pytest.raises(FileExistsError, match="another source"):
        marts.stream_weekly_group_sales(spark, awkward, str(output))


def test_files_appended_between_runs_are_counted_once(
    spark, tmp_path, monkeypatch, configure
):
    table_path = tmp_path / "corpus"
    output = tmp_path / "output"
    table_path.mkdir()
    for num_files, cores in [(1, 3), (2, 3), (4, 1), (12, 2), (12, 5)]:
        for file_index in range(len(list(table_path.iterdir())), num_files):
            rows = [
                (10 * file_index + row_index, "f", "a b") for row_index in range(10)
            ]
            pq.write_table(
                make_arrow_table("corpus_files", rows),
                table_path / f"{-file_index}.parquet",
            )
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
        configure({"spark.sql.shuffle.partitions": cores})
        counts_df = counts.stream_file_bigram_count(
            spark, {"corpus_files": table_path}, str(output)
        )
        assert sorted_rows(counts_df) == [("a b", 10 * num_files, 10 * num_files)]
        assert count_committed_batches(output) >= 3

    pq.write_table(
        make_arrow_table("corpus_files", [(0, "f", "rewritten")]),
        table_path / "-3.parquet",
    )
    with pytest.raises(FileExistsError, match="-3.parquet"):
        counts.stream_file_bigram_count(
            spark, {"corpus_files": table_path}, str(output)
        )
    with pytest.raises(FileExistsError, match="another source"):
        counts.stream_file_bigram_count(spark, {}, str(output), inbox=str(table_path))


def test_in_memory_source_is_replayed_once_and_rejected_if_changed(spark, tmp_path):
    def run_stream(num_rows):
        corpus_df = spark.createDataFrame(
            make_arrow_table(
                "corpus_files", [(file_id, "f", "a b") for file_id in range(num_rows)]
            )
        )
        return sorted_rows(
            counts.stream_file_bigram_count(
                spark, {"corpus_files": corpus_df}, str(tmp_path)
            )
        )

    assert run_stream(4) == run_stream(4) == [("a b", 4, 4)]
    with pytest.raises(FileExistsError, match="another source"):
        run_stream(5)


def test_amount_overflow_is_logged_without_failing_stream(
    spark, tmp_path, articles, customers, caplog
):
    start = partial(marts.start_currency_mart, articles=articles, customers=customers)
    job = StreamingJobHarness(spark, tmp_path, "transactions_currency", start)
    job.deliver(
        *[
            make_purchase(
                row_num, "2024-02-01", customer="whale", price="9e17", rates="{}"
            )
            for row_num in (1, 2)
        ]
    )
    job.deliver(
        make_purchase(3, "2024-02-01"), make_purchase(4, "2024-02-01", customer="whale")
    )
    mart_df = marts.currency_mart_table(spark, str(job.output)).read()
    assert sorted_rows(
        mart_df.select("customer_id", "transaction_amount", "number_of_articles")
    ) == [("c", 20, 1), ("whale", None, 3)]
    assert "'whale'" in caplog.text


def test_state_store_uses_session_shuffle_partitions(
    spark, tmp_path, articles, configure
):
    configure({"spark.sql.shuffle.partitions": 5})
    job = StreamingJobHarness(
        spark,
        tmp_path,
        "transactions_plain",
        partial(marts.start_weekly_sales, articles=articles),
    )
    job.deliver(("2024-02-12", "c", "1", "5"))
    assert len(list((job.output / "checkpoint" / "state" / "0").glob("[0-9]*"))) == 5


def test_catalogue_too_large_to_broadcast_uses_salted_join(spark, awkward, monkeypatch):
    monkeypatch.setattr("martloom.operators.joins.BROADCAST_BYTES", 0)
    assert_results_equal(
        marts.stream_weekly_group_sales(spark, awkward),
        run_sql(awkward, WEEKLY_GROUP_SALES),
    )


def test_stream_with_trigger_interval_keeps_running(spark, tmp_path, articles):
    inbox = tmp_path / "inbox"
    output = str(tmp_path / "output")
    inbox.mkdir()
    stream_df = read_stream(spark, str(inbox), "transactions_plain")
    query = marts.start_weekly_sales(
        stream_df, articles, output, interval="100 milliseconds"
    )
    try:
        for units_sold, day in enumerate(["2024-02-12", "2024-02-18"], start=1):
            pq.write_table(
                make_arrow_table("transactions_plain", [(day, "c", "0000000001", "5")]),
                tmp_path / "new",
            )
            (tmp_path / "new").rename(inbox / f"{day}.parquet")
            # The first call may return after a directory listing that started before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
            actual = sorted_rows(marts.weekly_sales_table(spark, output).read())
            assert actual == [(date(2024, 2, 12), "a", units_sold, 5 * units_sold, 5)]
    finally:
        query.stop()


def test_each_inbox_run_processes_only_new_files(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    for file_id in range(2):
        pq.write_table(
            make_arrow_table("corpus_files", [(file_id, "f", "a b")]),
            tmp_path / "inbox" / f"{file_id}.parquet",
        )
        counts_df = counts.stream_file_bigram_count(
            spark, {}, str(tmp_path / "output"), inbox=str(tmp_path / "inbox")
        )
    assert sorted_rows(counts_df) == [("a b", 2, 2)]
