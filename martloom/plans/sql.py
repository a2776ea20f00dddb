"""The plans restated in DuckDB SQL over the input tables. The tests compare the two."""

from martloom.feeds.sql import FIRST_MONTH, PURCHASES
from martloom.functions.sql import day

REQUESTS = f"""(
    SELECT *, date_trunc('month', day)::DATE AS month,
           greatest(coalesce(date_diff('month', {FIRST_MONTH}, date_trunc('month', day)), 0), 0) AS earlier_months
    FROM (SELECT request_id, {day("part_date")} AS day, coalesce(loyalty_level, 1) AS level, check_prev_dates,
                 CASE WHEN upper(dm_currency) IN ('EUR', 'PLN', 'BYN') THEN upper(dm_currency) ELSE 'USD' END
                     AS dm_currency
          FROM mart_requests)
    WHERE day IS NOT NULL)"""

LISTED_MARTS = """(
    SELECT folder FROM mart_files WHERE file_name NOT LIKE '.%' GROUP BY folder HAVING sum(size_bytes) >= 1049)"""

_MART_DATE = (
    "CASE WHEN back = 0 THEN day ELSE last_day(month - to_months(back::INTEGER)) END"
)

BACKFILL_PLAN = f"""
SELECT *, months_back = 0 OR folder NOT IN {LISTED_MARTS} AS must_build
FROM (SELECT request_id, back::INTEGER AS months_back, {_MART_DATE} AS mart_date, dm_currency,
             mart_date || '_' || dm_currency AS folder
      FROM {REQUESTS}, range(3) steps(back)
      WHERE back = 0 OR check_prev_dates AND back <= earlier_months)"""

LOYALTY_CHAIN_PLAN = f"""
SELECT * EXCLUDE (back), back = 0 OR folder NOT IN {LISTED_MARTS} AS must_build
FROM (SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY back DESC)::INTEGER AS chain_level,
             {_MART_DATE} AS mart_date, dm_currency,
             mart_date || '_' || dm_currency || '_loyal_nr_' || chain_level AS folder, back
      FROM (SELECT *, unnest(range(least(level, earlier_months + 1))) AS back FROM {REQUESTS} WHERE level >= 1))"""

STALE_STORED_MARTS = f"""
WITH marts AS (
    SELECT folder, date_trunc('month', {day("left(folder, 10)")})::DATE AS mart_month,
           coalesce(try_cast(regexp_extract(folder, '_loyal_nr_([0-9]+)$', 1) AS INTEGER), 1) AS level
    FROM {LISTED_MARTS}),
arrivals AS (SELECT month, max(month) OVER (ORDER BY row_num) AS open_month FROM {PURCHASES})
SELECT folder, count(*) FILTER (month = mart_month) AS unseen_rows,
       count(*) FILTER (month < mart_month) AS unseen_chain_rows
FROM marts JOIN arrivals ON month <= mart_month AND open_month > mart_month
WHERE date_diff('month', month, mart_month) < level GROUP BY folder"""
