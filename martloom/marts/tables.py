"""The three input tables that every mart is built from."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from martloom.sources.inputs import Inputs, read_feed, read_table


@dataclass(frozen=True)
class MartTables:
    """A raw purchase feed, the article catalogue and the customer table."""

    feed: DataFrame
    articles: DataFrame
    customers: DataFrame

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        inputs: Inputs,
        feed_name: str = "transactions_currency",
        *,
        spread: bool = True,
        row_num_as_text: bool = False,
    ) -> MartTables:
        """Read the named feed and the master data.

        ``row_num_as_text`` breaks ties between equally priced articles lexicographically (row 10 before row 9),
        matching marts that were built from untyped CSV.
        """
        feed = read_feed(spark, inputs, feed_name, spread=spread)
        if row_num_as_text:
            feed = feed.withColumn("row_num", feed["row_num"].cast("string"))
        return cls(
            feed,
            read_table(spark, inputs, "articles"),
            read_table(spark, inputs, "customers"),
        )

    def with_feed(self, feed: DataFrame) -> MartTables:
        """Return a copy with the given feed and the same master data."""
        return replace(self, feed=feed)
