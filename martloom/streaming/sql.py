"""DuckDB reference queries that the tests compare with each stream's output once all input is processed."""

from martloom.analytics.sql import BUYERS
from martloom.feeds.sql import PLAIN_PURCHASES, priced_purchases
from martloom.functions.sql import MONTH_LABEL
from martloom.marts.sql import currency_marts_sql
from martloom.text.sql import FILE_TOKENS, ngrams_sql

CLEAN_TRANSACTIONS = f"""
SELECT row_num, day AS t_dat, customer_id, article_id, price, product_group_name
FROM {priced_purchases("USD")} WHERE article_id IS NOT NULL AND price IS NOT NULL"""

CURRENT_CURRENCY_MART = currency_marts_sql("EUR")

CURRENT_LOYALTY_OFFERS = f"""
SELECT customer_id, {MONTH_LABEL} AS part_month, least(streak, 3)::INTEGER AS loyal_months_nr,
       loyal::INTEGER AS customer_loyalty, (loyal AND ready)::INTEGER AS offer
FROM {BUYERS}"""

WEEKLY_GROUP_SALES = f"""
SELECT date_trunc('week', day)::DATE AS week_start, product_group_name, count(*) AS pieces, sum(price) AS amount,
       max(price) AS top_price
FROM {PLAIN_PURCHASES} GROUP BY ALL"""

FILE_BIGRAM_COUNT = f"""
SELECT unit AS bigram, count(*) AS count, count(DISTINCT id) AS files FROM {ngrams_sql(FILE_TOKENS, 2)} GROUP BY ALL"""
