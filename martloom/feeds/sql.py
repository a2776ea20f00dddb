"""The results of the feed jobs restated in DuckDB SQL over the input tables. The tests compare the two."""

from martloom.functions.sql import (
    CURRENCIES,
    MONTH_LABEL,
    OFFER_ELIGIBLE,
    PADDED_ARTICLE_ID,
    QUOTES,
    converted_price,
    day,
    try_parse_double,
    try_parse_decimal,
    quoted_rate,
)

TYPED_CURRENCY_FEED = f"""(
    SELECT feed.*, date_trunc('month', day)::DATE AS month, product_group_name
    FROM (SELECT row_num, {day("t_dat")} AS day, customer_id, {PADDED_ARTICLE_ID} AS article_id,
                 {try_parse_double("price")} AS paid, {try_parse_decimal("price")} AS paid_exactly,
                 upper(currency) AS from_currency, {QUOTES} AS quotes
          FROM transactions_currency) feed
    LEFT JOIN articles USING (article_id))"""

TYPED_PLAIN_FEED = f"""(
    SELECT feed.*, date_trunc('month', day)::DATE AS month, product_group_name
    FROM (SELECT {day("t_dat")} AS day, customer_id, article_id, {try_parse_decimal("price")} AS price
          FROM transactions_plain) feed
    LEFT JOIN articles USING (article_id))"""

PURCHASES = f"(SELECT * FROM {TYPED_CURRENCY_FEED} WHERE day IS NOT NULL)"
PLAIN_PURCHASES = f"(SELECT * FROM {TYPED_PLAIN_FEED} WHERE day IS NOT NULL)"
FIRST_MONTH = f"(SELECT date_trunc('month', min({day('t_dat')}))::DATE FROM transactions_currency)"


def priced_purchases(currency: str) -> str:
    """The dated rows of the currency feed with their ``price`` in a currency."""
    return f"(SELECT *, {converted_price(repr(currency))} AS price FROM {PURCHASES})"


CUSTOMER_AGE_BANDS = f"""
SELECT customer_id, age, CASE WHEN age < 23 THEN 'S' WHEN age > 59 THEN 'R' ELSE 'A' END AS customer_group_by_age,
       offer_ready
FROM (SELECT customer_id, trunc({try_parse_decimal("age")})::BIGINT AS age, {OFFER_ELIGIBLE} AS offer_ready FROM customers)"""

PRICE_CONVERSION = f"""
SELECT row_num, {converted_price("'USD'")} AS price_usd, {converted_price("'EUR'")} AS price_eur,
       {converted_price("'PLN'")} AS price_pln, {converted_price("'BYN'")} AS price_byn
FROM {TYPED_CURRENCY_FEED}"""

ENRICHED_TRANSACTIONS = f"""
SELECT row_num, day AS t_dat, customer_id, article_id, price, product_group_name
FROM {priced_purchases("USD")} WHERE {MONTH_LABEL} IN ('2023-12', '2024-02', '2024-03')"""

PURCHASE_QUANTITIES = f"""
SELECT day AS t_dat, customer_id, article_id, price, count(*) AS quantity FROM {TYPED_PLAIN_FEED} GROUP BY ALL"""

_CSV_FIELD_PATTERN = '([^,"]*|"(?:[^"]|"")*")'
_CSV_LINE_PATTERN = "^" + ",".join([_CSV_FIELD_PATTERN] * 7) + "$"
_EXPORT_ROWS = f"""(
    SELECT f[1]::BIGINT AS row_num, {day("f[2]")} AS t_dat, f[3] AS customer_id, f[4] AS article_id,
           {try_parse_decimal("f[5]")} AS price, f[6] AS currency, f[7] AS current_exchange_rate, line_id
    FROM (SELECT line_id, list_transform([m.a, m.b, m.c, m.d, m.e, m.f, m.g], lambda x:
                     nullif(CASE WHEN x LIKE '"%' THEN replace(x[2:-2], '""', '"') ELSE x END, '')) AS f
          FROM (SELECT line_id, regexp_extract(line, '{_CSV_LINE_PATTERN}', ['a', 'b', 'c', 'd', 'e', 'f', 'g']) AS m
                FROM transaction_csv_lines WHERE line_no <> 1))
    WHERE regexp_full_match(f[1], '[0-9]{{1,18}}'))"""

TRANSACTION_CSV_INGEST = f"""
SELECT line_id, CASE WHEN row_num IS NULL THEN 'malformed' ELSE 'loaded' END AS status, parsed.* EXCLUDE (line_id)
FROM transaction_csv_lines LEFT JOIN {_EXPORT_ROWS} parsed USING (line_id) WHERE line_no <> 1"""

TRANSACTION_CSV_MERGE = f"""
SELECT * FROM {_EXPORT_ROWS} QUALIFY line_id = max(line_id) OVER (PARTITION BY row_num)"""

TRANSACTION_REJECTS = f"""
WITH feed AS {TYPED_CURRENCY_FEED}
SELECT row_num, 'bad_date' AS reason FROM feed WHERE day IS NULL
UNION ALL SELECT row_num, 'no_customer' FROM feed WHERE customer_id IS NULL
UNION ALL SELECT row_num, 'no_article' FROM feed WHERE article_id IS NULL
UNION ALL SELECT row_num, 'bad_price' FROM feed WHERE paid IS NULL
UNION ALL SELECT row_num, 'bad_rates' FROM feed WHERE quotes IS NULL"""

ORPHAN_KEYS = f"""
WITH feeds AS (
    SELECT 'plain' AS feed, day, customer_id, article_id FROM {TYPED_PLAIN_FEED}
    UNION ALL SELECT 'currency', day, customer_id, article_id FROM {TYPED_CURRENCY_FEED})
SELECT feed, kind, orphan_id, count(*) AS row_count, min(day) AS first_day, max(day) AS last_day
FROM (SELECT feed, 'customer' AS kind, customer_id AS orphan_id, day FROM feeds ANTI JOIN customers USING (customer_id)
      UNION ALL SELECT feed, 'article', article_id, day FROM feeds ANTI JOIN articles USING (article_id))
WHERE orphan_id IS NOT NULL GROUP BY ALL"""

MASTER_KEY_AUDIT = """
SELECT master_table, count(*) AS row_count, count(DISTINCT key) AS distinct_keys, count(*) - count(key) AS keyless_rows,
       count(DISTINCT key) FILTER (copies > 1) AS repeated_keys
FROM (SELECT 'articles' AS master_table, article_id AS key, count(*) OVER (PARTITION BY article_id) AS copies
      FROM articles
      UNION ALL SELECT 'customers', customer_id, count(*) OVER (PARTITION BY customer_id) FROM customers)
GROUP BY ALL"""

ARTICLE_ID_REPAIR_AUDIT = f"""
SELECT feed, CASE WHEN raw_id IS NULL THEN 'no_id' WHEN article_id IS NULL THEN 'unknown'
                  WHEN raw_id = padded_id THEN 'intact' ELSE 'needs_padding' END AS outcome,
       count(DISTINCT raw_id) AS article_ids, count(*) AS row_count
FROM (SELECT 'plain' AS feed, article_id AS raw_id, {PADDED_ARTICLE_ID} AS padded_id FROM transactions_plain
      UNION ALL SELECT 'currency', article_id, {PADDED_ARTICLE_ID} FROM transactions_currency)
LEFT JOIN articles ON article_id = padded_id GROUP BY ALL"""

_IS_LATE = "max(month) OVER (ORDER BY row_num) > month"

MONTH_COVERAGE = f"""
WITH feed AS (SELECT *, {_IS_LATE} AS late FROM {PURCHASES}),
calendar AS (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month FROM feed)
SELECT {MONTH_LABEL} AS part_month, count(row_num) AS row_count, count(DISTINCT customer_id) AS buyers,
       count(DISTINCT day) AS sale_days, min(day) AS first_day, max(day) AS last_day,
       count(*) FILTER (late) AS late_rows
FROM calendar LEFT JOIN feed USING (month) GROUP BY month"""

STALE_MART_DIFF = f"""
SELECT {MONTH_LABEL} AS part_month, customer_id,
       CASE WHEN bool_and(late) THEN 'added' ELSE 'changed' END AS change_kind,
       count(*) FILTER (late) AS late_rows, sum(price) FILTER (NOT late) AS closed_amount, sum(price) AS final_amount
FROM (SELECT *, {_IS_LATE} AS late FROM {priced_purchases("USD")})
GROUP BY month, customer_id HAVING bool_or(late)"""

_LOWER_MEDIAN = "list_sort(list(rate))[(count(*) + 1) // 2]"

DAILY_EXCHANGE_RATES = f"""
SELECT day AS rate_day, from_currency, key AS to_currency, count(*) AS quotes,
       min(rate) AS min_rate, {_LOWER_MEDIAN} AS median_rate, max(rate) AS max_rate
FROM (SELECT * FROM (SELECT row_num, day, from_currency, unnest(quotes, recursive := true),
                            generate_subscripts(quotes, 1) AS place
                     FROM {PURCHASES} WHERE from_currency IS NOT NULL)
      QUALIFY place = max(place) OVER (PARTITION BY row_num, key))
GROUP BY ALL"""

_USES_FALLBACK_RATE = f"quotes IS NOT NULL AND {quoted_rate('dm_currency')} IS NULL"

RATE_FALLBACK_AUDIT = f"""
SELECT {MONTH_LABEL} AS part_month, from_currency, dm_currency, count(*) AS row_count,
       count(*) FILTER (quotes IS NULL) AS unreadable_rows, count(*) FILTER (falls_back) AS fallback_rows,
       coalesce(sum(paid_exactly) FILTER (falls_back), 0) AS fallback_amount
FROM (SELECT *, {_USES_FALLBACK_RATE} AS falls_back FROM {PURCHASES}, {CURRENCIES})
WHERE from_currency IS DISTINCT FROM dm_currency GROUP BY ALL"""

RATE_REPAIR = f"""
WITH payments AS (
    SELECT *, CASE WHEN {quoted_rate("'USD'")} > 0 THEN {quoted_rate("'USD'")} END AS rate
    FROM {PURCHASES} WHERE from_currency <> 'USD'),
usual AS (
    SELECT from_currency, day AS rate_day, {_LOWER_MEDIAN} AS usual_rate
    FROM payments WHERE rate IS NOT NULL GROUP BY ALL)
SELECT row_num, CASE WHEN rate IS NULL THEN 'missing' ELSE 'wild' END AS fault, rate_day, usual_rate,
       paid * usual_rate AS repaired_price
FROM payments ASOF LEFT JOIN usual ON payments.from_currency = usual.from_currency AND day >= rate_day
WHERE rate IS NULL OR rate > 2 * usual_rate OR rate < usual_rate / 2"""
