"""The reports restated in DuckDB SQL over the input tables, by brute force. The tests compare the two."""

from martloom.feeds.sql import (
    CUSTOMER_AGE_BANDS,
    PLAIN_PURCHASES,
    PURCHASES,
    priced_purchases,
)
from martloom.functions.sql import MONTH_LABEL, OFFER_ELIGIBLE
from martloom.marts.sql import LOYALTY_OFFER_MART, STREAKS

_AGE_BAND = "coalesce(customer_group_by_age, 'A')"
_AGE_BAND_JOIN = f"LEFT JOIN ({CUSTOMER_AGE_BANDS}) USING (customer_id)"
_IDENTIFIED_PURCHASES = (
    f"(SELECT * FROM {priced_purchases('USD')} WHERE customer_id IS NOT NULL)"
)
_IDENTIFIED_PLAIN_PURCHASES = (
    f"(SELECT * FROM {PLAIN_PURCHASES} WHERE customer_id IS NOT NULL)"
)
_MONTHLY_SPEND = f"(SELECT customer_id, month, coalesce(sum(price), 0) AS amount FROM {_IDENTIFIED_PURCHASES} GROUP BY ALL)"
_ARTICLE_TRANSITIONS = f"""(
    SELECT customer_id, article_id,
           lead(article_id) OVER (PARTITION BY customer_id ORDER BY day, row_num) AS next_article_id
    FROM {_IDENTIFIED_PURCHASES} WHERE article_id IS NOT NULL QUALIFY article_id <> next_article_id)"""

BUYERS = f"""(
    SELECT *, streak >= least(history, 3) AS loyal, {OFFER_ELIGIBLE} AS ready
    FROM {STREAKS} LEFT JOIN customers USING (customer_id) WHERE customer_id IS NOT NULL)"""

LOYALTY_STREAKS = f"""
SELECT customer_id, min({MONTH_LABEL}) AS first_month, max({MONTH_LABEL}) AS last_month,
       max(streak)::INTEGER AS month_count, count(*) AS pieces,
       row_number() OVER (PARTITION BY customer_id ORDER BY max(streak) DESC, min(month) DESC) = 1 AS is_longest
FROM {PURCHASES} JOIN {STREAKS} USING (customer_id, month) GROUP BY customer_id, month - to_months(streak::INTEGER)"""

COHORT_RETENTION = f"""
WITH months AS (
    SELECT *, min(month) OVER (PARTITION BY customer_id) AS cohort,
           count(*) OVER (PARTITION BY customer_id ORDER BY month) AS nth
    FROM (SELECT DISTINCT customer_id, month FROM {_IDENTIFIED_PLAIN_PURCHASES})),
grid AS (
    SELECT *, unnest(generate_series(cohort, (SELECT max(month) FROM months), INTERVAL 1 MONTH))::DATE AS month
    FROM (SELECT cohort, count(DISTINCT customer_id) AS cohort_size FROM months GROUP BY ALL))
SELECT left(cohort::VARCHAR, 7) AS cohort_month, date_diff('month', cohort, month)::INTEGER AS months_since,
       cohort_size,
       count(customer_id) AS buyers, count(*) FILTER (nth = date_diff('month', cohort, month) + 1) AS unbroken,
       buyers / cohort_size AS retention
FROM grid LEFT JOIN months USING (cohort, month) GROUP BY cohort, month, cohort_size"""

MONTHLY_BUYER_FLOWS = f"""
WITH histories AS (
    SELECT customer_id, list(DISTINCT month) AS months, min(month) AS first FROM {_IDENTIFIED_PLAIN_PURCHASES} GROUP BY ALL),
calendar AS (
    SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month FROM {_IDENTIFIED_PLAIN_PURCHASES})
SELECT {MONTH_LABEL} AS part_month, count(*) FILTER (first = month) AS new_buyers,
       count(*) FILTER (buys AND bought) AS retained,
              count(*) FILTER (buys AND NOT bought AND first < month) AS won_back,
       count(*) FILTER (bought AND NOT buys) AS lapsed
FROM (SELECT *, list_contains(months, month) AS buys, list_contains(months, (month - INTERVAL 1 MONTH)::DATE) AS bought
      FROM calendar, histories)
GROUP BY month"""

LOYALTY_LEVEL_SWEEP = f"""
SELECT {MONTH_LABEL} AS part_month, level::INTEGER AS loyalty_level, least(level, history)::INTEGER AS effective_level,
       count(*) AS buyers, count(*) FILTER (streak >= least(level, history)) AS loyal_customers,
       count(*) FILTER (streak >= least(level, history) AND ready) AS offers
FROM {BUYERS}, range(1, 13) levels(level) GROUP BY ALL"""

OFFER_FUNNEL = f"""
SELECT {MONTH_LABEL} AS part_month, {_AGE_BAND} AS customer_group_by_age, count(*) AS buyers,
       count(*) FILTER (loyal) AS loyal, count(*) FILTER (loyal AND club_member_status = 'ACTIVE') AS loyal_active,
       count(*) FILTER (loyal AND ready) AS offers
FROM {BUYERS} {_AGE_BAND_JOIN} GROUP BY 1, 2"""

OFFER_NEXT_MONTH_RETURN = f"""
SELECT {MONTH_LABEL} AS part_month, (loyal AND ready)::INTEGER AS offer, count(*) AS buyers, count(amount) AS returned,
       count(amount) / count(*) AS return_rate, coalesce(sum(amount), 0) AS next_amount
FROM {BUYERS}
LEFT JOIN (SELECT * REPLACE ((month - INTERVAL 1 MONTH)::DATE AS month) FROM {_MONTHLY_SPEND})
    USING (customer_id, month)
WHERE month < (SELECT max(month) FROM {_IDENTIFIED_PURCHASES}) GROUP BY 1, 2"""

MISSED_OFFERS = f"""
WITH arrivals AS (
    SELECT customer_id, month AS link, min(row_num) AS row_num, min(open_month) AS open_month
    FROM (SELECT *, max(month) OVER (ORDER BY row_num) AS open_month FROM {PURCHASES}) GROUP BY ALL)
SELECT {MONTH_LABEL} AS part_month, customer_id, count(*)::INTEGER AS unseen_months, max(row_num) AS earned_at
FROM {BUYERS} JOIN arrivals USING (customer_id)
WHERE loyal AND ready AND date_diff('month', link, month) BETWEEN 0 AND 2 AND open_month > month GROUP BY ALL"""

OFFER_AUDIENCE = f"""
WITH feed AS {PURCHASES},
audience AS (SELECT customer_id, most_freq_product_group_name FROM ({LOYALTY_OFFER_MART}) WHERE offer = 1),
sales AS (SELECT product_group_name, article_id, count(*) AS pieces FROM feed WHERE month = '2024-02-01' GROUP BY ALL),
best AS (
    SELECT customer_id, article_id, pieces
    FROM audience JOIN sales ON product_group_name = most_freq_product_group_name
    ANTI JOIN (SELECT * FROM feed WHERE day <= '2024-02-29') USING (customer_id, article_id)
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY pieces DESC, article_id) = 1)
SELECT audience.*, article_id AS suggested_article_id, pieces AS article_pieces
FROM audience LEFT JOIN best USING (customer_id)"""

CUSTOMER_SPEND_TREND = f"""
WITH spend AS {_MONTHLY_SPEND}
SELECT customer_id, {MONTH_LABEL} AS part_month, amount, coalesce(sum(other) FILTER (ago = 1), 0) AS previous_amount,
       sum(other) FILTER (ago <= 2) AS trailing_amount, sum(other) AS lifetime_amount
FROM (SELECT spend.*, earlier.amount AS other, date_diff('month', earlier.month, spend.month) AS ago
      FROM spend JOIN spend earlier USING (customer_id))
WHERE ago >= 0 GROUP BY ALL"""

CUSTOMER_PROFILES = f"""
SELECT customer_id, (max(max(day)) OVER () - max(day))::INTEGER AS recency_days, count(DISTINCT day) AS purchase_days,
       coalesce(sum(price), 0) AS amount, count(DISTINCT product_group_name) AS product_groups
FROM {_IDENTIFIED_PURCHASES} GROUP BY customer_id"""


def _quintile_score(worst_first: str) -> str:
    return f"(1 + 5 * (rank() OVER (ORDER BY {worst_first}) - 1) // count(*) OVER ())::INTEGER"


CUSTOMER_RFM_SCORES = f"""
SELECT * EXCLUDE (product_groups), {_quintile_score("recency_days DESC")} AS recency_score,
       {_quintile_score("purchase_days")} AS frequency_score, {_quintile_score("amount")} AS amount_score
FROM ({CUSTOMER_PROFILES})"""

PURCHASE_GAPS = f"""
SELECT customer_id, count(*) AS gaps, avg(gap) AS mean_gap, list_sort(list(gap))[(count(*) + 1) // 2] AS median_gap,
       max(gap) AS longest_gap, max(day) AS last_day
FROM (SELECT *, (day - lag(day) OVER (PARTITION BY customer_id ORDER BY day))::INTEGER AS gap
      FROM (SELECT DISTINCT customer_id, day FROM {_IDENTIFIED_PLAIN_PURCHASES}))
WHERE gap IS NOT NULL GROUP BY customer_id"""

_GROUP_COUNTS = f"""(
    SELECT month, customer_id, product_group_name, count(*) AS product_count,
           row_number() OVER (PARTITION BY month, customer_id
                              ORDER BY count(*) DESC, product_group_name NULLS LAST)::INTEGER AS group_rank,
           count(*) / sum(count(*)) OVER (PARTITION BY month, customer_id) AS share
    FROM {_IDENTIFIED_PURCHASES} GROUP BY month, customer_id, product_group_name)"""

CUSTOMER_GROUP_COUNTS = (
    f"SELECT {MONTH_LABEL} AS part_month, * EXCLUDE (month) FROM {_GROUP_COUNTS}"
)

FAVOURITE_GROUP_MOVES = f"""
WITH favourites AS (SELECT * FROM {_GROUP_COUNTS} WHERE group_rank = 1)
SELECT a.product_group_name AS from_group, b.product_group_name AS to_group, count(*) AS moves,
       count(*) / sum(count(*)) OVER (PARTITION BY a.product_group_name) AS share
FROM favourites a JOIN favourites b ON a.customer_id = b.customer_id AND b.month = a.month + INTERVAL 1 MONTH
GROUP BY a.product_group_name, b.product_group_name"""

BAND_GROUP_SALES_SUMMARY = f"""
SELECT grouping(part_month, band, product_group_name)::INTEGER AS total_level,
       part_month, band AS customer_group_by_age,
       product_group_name, count(*) AS pieces, count(DISTINCT customer_id) AS buyers, sum(price) AS amount
FROM (SELECT *, {MONTH_LABEL} AS part_month, {_AGE_BAND} AS band FROM {priced_purchases("USD")} {_AGE_BAND_JOIN})
GROUP BY CUBE (part_month, band, product_group_name) HAVING count(*) > 0"""

CUSTOMER_SPENDS = f"""
SELECT {MONTH_LABEL} AS part_month, {_AGE_BAND} AS customer_group_by_age, customer_id, sum(price) AS amount,
       first(article_id ORDER BY price DESC, row_num) AS most_exp_article_id
FROM {_IDENTIFIED_PURCHASES} {_AGE_BAND_JOIN} WHERE price IS NOT NULL GROUP BY 1, 2, 3"""

TOP_SPENDERS_BY_BAND = f"""
SELECT part_month, customer_group_by_age,
       row_number() OVER (PARTITION BY part_month, customer_group_by_age
                          ORDER BY amount DESC, customer_id)::INTEGER AS place,
       customer_id, amount, most_exp_article_id
FROM ({CUSTOMER_SPENDS}) QUALIFY place <= 10"""

TOP_ARTICLES_BY_GROUP = f"""
SELECT {MONTH_LABEL} AS part_month, product_group_name,
       row_number() OVER (PARTITION BY month, product_group_name ORDER BY count(*) DESC, article_id)::INTEGER AS place,
       article_id, count(*) AS pieces, count(DISTINCT customer_id) AS buyers, sum(price) AS amount
FROM {priced_purchases("EUR")} WHERE product_group_name IS NOT NULL
GROUP BY month, product_group_name, article_id QUALIFY place <= 5"""

SPEND_CONCENTRATION = f"""
SELECT {MONTH_LABEL} AS part_month, decile::INTEGER AS decile, count(*) AS buyers, sum(spend) AS amount,
       (sum(sum(spend)) OVER (PARTITION BY month ORDER BY decile))::DOUBLE
           / (sum(sum(spend)) OVER (PARTITION BY month))::DOUBLE AS running_share
FROM (SELECT *, 1 + 10 * (row_number() OVER (PARTITION BY month ORDER BY spend DESC, customer_id) - 1)
                    // count(*) OVER (PARTITION BY month) AS decile
      FROM (SELECT month, customer_id, sum(price) AS spend FROM {_IDENTIFIED_PLAIN_PURCHASES} GROUP BY ALL) WHERE spend > 0)
GROUP BY month, decile"""

EXACT_DISTINCT_BUYERS = f"""
WITH bought AS {_IDENTIFIED_PURCHASES}
SELECT left(cell.month::VARCHAR, 7) AS part_month, cell.product_group_name,
       count(*) FILTER (bought.month = cell.month) AS pieces,
       count(DISTINCT customer_id) FILTER (bought.month = cell.month) AS buyers,
       count(DISTINCT customer_id) AS trailing_buyers
FROM (SELECT DISTINCT month, product_group_name FROM bought) cell
JOIN bought ON bought.product_group_name IS NOT DISTINCT FROM cell.product_group_name
           AND date_diff('month', bought.month, cell.month) BETWEEN 0 AND 2
GROUP BY 1, 2"""

ARTICLES_BOUGHT_TOGETHER = f"""
WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY article_id) AS own
    FROM (SELECT DISTINCT customer_id, day, article_id FROM {_IDENTIFIED_PURCHASES} WHERE article_id IS NOT NULL)),
overall AS (SELECT count(DISTINCT (customer_id, day)) AS total FROM items)
SELECT a.article_id AS article_a, b.article_id AS article_b, count(*) AS baskets,
       count(*) * total / (a.own * b.own) AS lift
FROM items a JOIN items b USING (customer_id, day), overall WHERE a.article_id < b.article_id
GROUP BY a.article_id, b.article_id, a.own, b.own, total HAVING count(*) >= 3 AND 5000 * count(*) >= total"""

FREQUENT_GROUP_SETS = f"""
WITH RECURSIVE items AS (
    SELECT DISTINCT customer_id, month, product_group_name AS name FROM {_IDENTIFIED_PURCHASES} WHERE product_group_name IS NOT NULL),
overall AS (SELECT count(DISTINCT (customer_id, month)) AS total FROM items),
sets AS (
    SELECT DISTINCT customer_id, month, []::VARCHAR[] AS names FROM items
    UNION ALL
    SELECT customer_id, month, list_append(names, name) FROM sets JOIN items USING (customer_id, month), overall
    WHERE len(names) = 0 OR name > names[-1]
    QUALIFY 50 * count(*) OVER (PARTITION BY names, name) >= greatest(100, total))
SELECT names AS product_groups, len(names)::INTEGER AS set_size, count(*) AS baskets, count(*) / total AS support
FROM sets, overall WHERE len(names) > 0 GROUP BY names, total"""

NEXT_ARTICLE_PAIRS = f"""
SELECT article_id, next_article_id, count(*) AS step_count, count(DISTINCT customer_id) AS buyers,
       count(*) / sum(count(*)) OVER (PARTITION BY article_id) AS share
FROM {_ARTICLE_TRANSITIONS} GROUP BY article_id, next_article_id"""

ARTICLE_FAMILIES = f"""
WITH RECURSIVE steps AS {_ARTICLE_TRANSITIONS},
partners AS (
    SELECT a AS article_id, b AS partner_id
    FROM (SELECT article_id AS a, next_article_id AS b FROM steps
          UNION ALL SELECT next_article_id, article_id FROM steps)
    GROUP BY a, b QUALIFY row_number() OVER (PARTITION BY a ORDER BY count(*) DESC, b) = 1),
links AS (SELECT article_id AS a, partner_id AS b FROM partners UNION SELECT partner_id, article_id FROM partners),
reached AS (
    SELECT article_id, article_id AS origin FROM partners
    UNION SELECT b, origin FROM reached JOIN links ON a = article_id WHERE origin < b)
SELECT article_id, partner_id, min(origin) AS family_id, count(*) OVER (PARTITION BY min(origin)) AS family_size
FROM partners JOIN reached USING (article_id) GROUP BY article_id, partner_id"""

ARTICLE_RANK = f"""
WITH RECURSIVE edges AS MATERIALIZED ({NEXT_ARTICLE_PAIRS}),
nodes AS (SELECT article_id FROM edges UNION SELECT next_article_id FROM edges),
ranks AS (
    SELECT 0 AS iteration, article_id, 1 / count(*) OVER () AS score,
           article_id NOT IN (SELECT article_id FROM edges) AS is_dead_end
    FROM nodes
    UNION ALL
    SELECT iteration + 1, article_id,
           0.85 * coalesce(received, 0) + (0.15 + 0.85 * sum(score * is_dead_end::INTEGER) OVER ()) / count(*) OVER (),
           is_dead_end
    FROM ranks LEFT JOIN (SELECT next_article_id AS article_id, sum(score * share) AS received
                          FROM ranks JOIN edges USING (article_id) GROUP BY 1) USING (article_id)
    WHERE iteration < 20)
SELECT article_id, score FROM ranks WHERE iteration = 20"""
