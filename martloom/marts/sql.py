"""The marts restated in DuckDB SQL over the input tables, feature by feature. The tests compare the two."""

from martloom.feeds.sql import (
    CUSTOMER_AGE_BANDS,
    FIRST_MONTH,
    PLAIN_PURCHASES,
    PURCHASES,
    TRANSACTION_CSV_MERGE,
    TYPED_CURRENCY_FEED,
    priced_purchases,
)
from martloom.functions.sql import MONTH_LABEL, converted_price, day
from martloom.plans.sql import LISTED_MARTS, REQUESTS

_CURRENCIES = ("USD", "EUR", "PLN", "BYN")
_PLAIN_COLUMNS = f"""{MONTH_LABEL} AS part_date, customer_id, customer_group_by_age, transaction_amount,
    most_exp_article_id, number_of_articles, number_of_product_groups"""

# Every customer month, the null customer's too, with the length of the unbroken run that ends in it.
STREAKS = f"""(
    SELECT customer_id, month,
           CASE WHEN customer_id IS NULL THEN 1
                ELSE row_number() OVER (PARTITION BY customer_id, run ORDER BY month) END AS streak,
           date_diff('month', {FIRST_MONTH}, month) + 1 AS history
    FROM (SELECT *, month - to_months(row_number() OVER (PARTITION BY customer_id ORDER BY month)::INTEGER) AS run
          FROM (SELECT DISTINCT customer_id, month FROM {PURCHASES})))"""


def features(purchases: str, tie_break: str = "row_num") -> str:
    """Each feature on its own, joined by customer. A null customer matches nothing, and so has only totals."""
    return f"""(
    WITH bought AS {purchases},
    spend AS (
        SELECT month, customer_id, sum(price) AS transaction_amount, count(price) AS number_of_articles
        FROM bought GROUP BY ALL),
    dearest AS (
        SELECT month, customer_id, article_id AS most_exp_article_id FROM bought
        QUALIFY row_number() OVER (PARTITION BY month, customer_id ORDER BY price DESC NULLS LAST, {tie_break}) = 1),
    breadth AS (
        SELECT month, customer_id, count(DISTINCT product_group_name) AS number_of_product_groups
        FROM bought GROUP BY ALL),
    favourite AS (
        SELECT month, customer_id, product_group_name AS most_freq_product_group_name
        FROM bought GROUP BY month, customer_id, product_group_name
        QUALIFY row_number() OVER (PARTITION BY month, customer_id
                                   ORDER BY count(*) DESC, product_group_name NULLS LAST) = 1)
    SELECT * REPLACE (coalesce(customer_group_by_age, 'A') AS customer_group_by_age,
                      coalesce(offer_ready, false) AS offer_ready)
    FROM spend LEFT JOIN dearest USING (month, customer_id) LEFT JOIN breadth USING (month, customer_id)
    LEFT JOIN favourite USING (month, customer_id) LEFT JOIN ({CUSTOMER_AGE_BANDS}) USING (customer_id))"""


def currency_marts_sql(currency: str) -> str:
    """The currency mart of every month."""
    return f"SELECT {_PLAIN_COLUMNS}, '{currency}' AS dm_currency FROM {features(priced_purchases(currency))}"


def loyalty_marts_sql(currency: str, level: int) -> str:
    """The loyalty mart of every month end, with its effective level."""
    return f"""
    SELECT last_day(month)::VARCHAR AS part_date, f.customer_id, customer_group_by_age, transaction_amount,
           '{currency}' AS dm_currency, most_exp_article_id, number_of_articles, number_of_product_groups,
           most_freq_product_group_name, least(streak, {level})::INTEGER AS loyal_months_nr,
           (streak >= least(history, {level}))::INTEGER AS customer_loyalty,
           (customer_loyalty = 1 AND offer_ready)::INTEGER AS offer, least(history, {level})::INTEGER AS loyalty_level
    FROM {features(priced_purchases(currency))} f
    JOIN (SELECT * RENAME (month AS streak_month) FROM {STREAKS}) s
      ON month = streak_month AND f.customer_id IS NOT DISTINCT FROM s.customer_id"""


MONTHLY_MART_HISTORY = f"SELECT {_PLAIN_COLUMNS} FROM {features(PLAIN_PURCHASES, 'day, article_id NULLS LAST')}"

MONTHLY_CUSTOMER_MART = (
    f"SELECT * FROM ({MONTHLY_MART_HISTORY}) WHERE part_date = '2024-02'"
)

CURRENCY_CUSTOMER_MART = (
    f"SELECT * FROM ({currency_marts_sql('PLN')}) WHERE part_date = '2024-02'"
)

CURRENCY_MART_BACKFILL = f"""
SELECT * FROM ({currency_marts_sql("EUR")})
WHERE part_date = '2024-02' OR part_date IN ('2023-12', '2024-01') AND part_date || '-31_EUR' NOT IN {LISTED_MARTS}"""

ALL_CURRENCY_MARTS = " UNION ALL ".join(
    currency_marts_sql(currency) for currency in _CURRENCIES
)

LOYALTY_BASE_MART = f"SELECT * EXCLUDE (loyalty_level) FROM ({loyalty_marts_sql('USD', 1)}) WHERE part_date = '2023-12-31'"

LOYALTY_OFFER_MART = f"""
SELECT * EXCLUDE (loyalty_level) REPLACE ('2024-02-15' AS part_date)
FROM ({loyalty_marts_sql("USD", 3)}) WHERE part_date = '2024-02-29'"""

LOYALTY_MART_HISTORY = loyalty_marts_sql("EUR", 3)

QUEUED_LOYALTY_MARTS = f"""
WITH requests AS (
    SELECT *, least(level, earlier_months + 1)::INTEGER AS effective_level FROM {REQUESTS} WHERE level >= 1),
buyers AS (
    SELECT request_id, count(streak) AS mart_rows, count(*) FILTER (streak >= effective_level) AS loyal_customers,
           count(*) FILTER (streak >= effective_level AND offer_ready) AS offers
    FROM requests LEFT JOIN {STREAKS} USING (month) LEFT JOIN ({CUSTOMER_AGE_BANDS}) USING (customer_id) GROUP BY ALL),
amounts AS (
    SELECT request_id, sum(price) AS total_amount
    FROM (SELECT request_id, {converted_price("dm_currency")} AS price FROM requests JOIN {PURCHASES} USING (month))
    GROUP BY ALL)
SELECT request_id, dm_currency, effective_level, mart_rows, loyal_customers, offers, total_amount
FROM requests JOIN buyers USING (request_id) LEFT JOIN amounts USING (request_id)"""

LATE_ROWS_MART_REFRESH = f"""
WITH feed AS {PURCHASES},
delivery AS (
    SELECT * FROM feed WHERE row_num >= (SELECT min(row_num) FROM feed WHERE month = (SELECT max(month) FROM feed)))
SELECT *, part_date IN (SELECT {MONTH_LABEL} FROM delivery) AS refreshed FROM ({currency_marts_sql("USD")})"""

MART_RECONCILIATION = f"""
WITH source AS (
    SELECT coalesce({MONTH_LABEL}, 'undated') AS part_month, count(*) AS source_rows,
           count(*) FILTER (price IS NULL) AS unpriced_rows, coalesce(sum(price), 0) AS source_amount
    FROM (SELECT month, {converted_price("'USD'")} AS price FROM {TYPED_CURRENCY_FEED}) GROUP BY ALL)
SELECT source.*, count(part_date) AS mart_rows, coalesce(sum(number_of_articles), 0)::BIGINT AS mart_articles,
       coalesce(sum(transaction_amount), 0) AS mart_amount,
       mart_amount = source_amount AND mart_articles + unpriced_rows = source_rows AS balanced
FROM source LEFT JOIN ({currency_marts_sql("USD")}) ON part_date = part_month
GROUP BY part_month, source_rows, unpriced_rows, source_amount"""

_IS_INVALID = "(article_id IS NULL OR paid IS NULL OR quotes IS NULL)"
_IN_STRICT_CHAIN = "month BETWEEN '2023-01-01' AND '2023-04-01'"
_VALID_PURCHASES = f"(SELECT * FROM {priced_purchases('PLN')} WHERE {_IN_STRICT_CHAIN} AND NOT {_IS_INVALID})"

STRICT_LOYALTY_CHAIN = f"""
SELECT last_day(month)::VARCHAR AS part_date, customer_id, customer_group_by_age, transaction_amount,
       'PLN' AS dm_currency, most_exp_article_id, number_of_articles, number_of_product_groups,
       most_freq_product_group_name, streak AS loyal_months_nr, (streak = level)::INTEGER AS customer_loyalty,
       (streak = level AND offer_ready)::INTEGER AS offer, level AS loyalty_level,
       (SELECT first(row_num ORDER BY month, row_num) FROM {PURCHASES} WHERE {_IN_STRICT_CHAIN} AND {_IS_INVALID})
           AS stopped_at
FROM (SELECT *, least(month(month), date_diff('month', {FIRST_MONTH}, month) + 1)::INTEGER AS level,
             if(customer_id IS NULL, 1, row_number() OVER (PARTITION BY customer_id, run ORDER BY month))::INTEGER
                 AS streak
      FROM (SELECT *, month(month) - row_number() OVER (PARTITION BY customer_id ORDER BY month) AS run
            FROM {features(_VALID_PURCHASES, "row_num::VARCHAR")}))"""

CSV_DELIVERY_MARTS = f"""
WITH transactions_currency AS (
    SELECT * REPLACE (t_dat::VARCHAR AS t_dat, price::VARCHAR AS price) FROM ({TRANSACTION_CSV_MERGE}))
{LOYALTY_MART_HISTORY}"""

_FEATURES_IN_ALL_CURRENCIES = " UNION ALL ".join(
    f"SELECT *, '{currency}' AS dm_currency FROM {features(priced_purchases(currency))}"
    for currency in _CURRENCIES
)

STALE_CHAIN_REBUILD = f"""
WITH RECURSIVE stored AS (
    SELECT folder, {day("left(folder, 10)")} AS mart_day, date_trunc('month', mart_day)::DATE AS month,
           folder[12:14] AS dm_currency, try_cast(folder[25:] AS INTEGER) AS level,
           (SELECT max(last_row_num) FROM mart_builds WHERE mart_builds.folder = listed.folder) AS seen
    FROM {LISTED_MARTS} listed
    WHERE regexp_full_match(folder, '.{{10}}_(USD|EUR|PLN|BYN)_loyal_nr_[1-9][0-9]*')),
late AS (
    SELECT stored.* FROM stored SEMI JOIN {PURCHASES} p
      ON date_diff('month', p.month, stored.month) BETWEEN 0 AND level - 1 AND coalesce(row_num > seen, true)),
stale AS (
    SELECT * FROM late
    UNION SELECT stored.* FROM stored JOIN stale
       ON stale.mart_day = stored.month - 1 AND stale.dm_currency = stored.dm_currency
      AND stale.level = stored.level - 1)
SELECT folder, if(folder IN (SELECT folder FROM late), 'late_rows', 'carried') AS reason,
       mart_day::VARCHAR AS part_date, f.customer_id, customer_group_by_age, transaction_amount, dm_currency,
       most_exp_article_id, number_of_articles, number_of_product_groups, most_freq_product_group_name,
       least(streak, level)::INTEGER AS loyal_months_nr, (streak >= least(history, level))::INTEGER AS customer_loyalty,
       (customer_loyalty = 1 AND offer_ready)::INTEGER AS offer
FROM stale JOIN ({_FEATURES_IN_ALL_CURRENCIES}) f USING (month, dm_currency)
JOIN (SELECT * RENAME (month AS streak_month) FROM {STREAKS}) s
  ON month = streak_month AND f.customer_id IS NOT DISTINCT FROM s.customer_id"""
