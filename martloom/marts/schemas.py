"""Schemas of the plain, currency and loyalty marts, with columns in storage order."""

from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

_BASE_FIELDS = [
    StructField("part_date", StringType()),
    StructField("customer_id", StringType()),
    StructField("customer_group_by_age", StringType()),
    StructField("transaction_amount", DecimalType(38, 20)),
]
_CURRENCY_FIELDS = [StructField("dm_currency", StringType())]
_ARTICLE_FIELDS = [
    StructField("most_exp_article_id", StringType()),
    StructField("number_of_articles", LongType()),
    StructField("number_of_product_groups", LongType()),
]
_LOYALTY_FIELDS = [
    StructField("most_freq_product_group_name", StringType()),
    StructField("loyal_months_nr", IntegerType()),
    StructField("customer_loyalty", IntegerType()),
    StructField("offer", IntegerType()),
]

PLAIN_MART_SCHEMA = StructType(_BASE_FIELDS + _ARTICLE_FIELDS)
CURRENCY_MART_SCHEMA = StructType(_BASE_FIELDS + _ARTICLE_FIELDS + _CURRENCY_FIELDS)
LOYALTY_MART_SCHEMA = StructType(
    _BASE_FIELDS + _CURRENCY_FIELDS + _ARTICLE_FIELDS + _LOYALTY_FIELDS
)
