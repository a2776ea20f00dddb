"""Customer master data parsing and enrichment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martloom.functions.attributes import age_band, is_offer_eligible
from martloom.functions.numerals import try_parse_integer
from martloom.sources.inputs import Inputs, read_table
from martloom.sources.sinks import write_table
from martloom.sources.workspace import resolve_output_folder


def parse_customers(customers: DataFrame) -> DataFrame:
    """Parse ``age`` as an integer, or null if it is malformed. Implausible ages are kept."""
    return customers.withColumn("age", try_parse_integer("age"))


def with_customer_attributes(df: DataFrame, customers: DataFrame) -> DataFrame:
    """Left-join customer attributes and add ``customer_group_by_age``. Unmatched customers default to band A.

    Aggregate by customer before calling this to avoid hot keys in the join.
    """
    return df.join(parse_customers(customers), "customer_id", "left").withColumn(
        "customer_group_by_age", age_band()
    )


def customer_age_bands(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Write the customer table with parsed ages, age bands and offer eligibility."""
    output = resolve_output_folder(spark, output, "customer_age_bands")
    customers = parse_customers(read_table(spark, inputs, "customers")).select(
        "customer_id",
        "age",
        age_band().alias("customer_group_by_age"),
        is_offer_eligible().alias("offer_ready"),
    )
    return write_table(customers, f"{output}/register")
