"""The next-word model restated in DuckDB SQL over the input tables. The tests compare the two."""

from martloom.text.sql import WORD_PAIRS

NEXT_WORD_MODEL = f"""
WITH pairs AS (SELECT *, id % 10 = 0 AS held_out FROM {WORD_PAIRS}),
learned AS (
    SELECT first_word, second_word AS successor FROM pairs WHERE NOT held_out GROUP BY first_word, second_word
    QUALIFY row_number() OVER (PARTITION BY first_word ORDER BY count(*) DESC, second_word) = 1),
usual AS (SELECT second_word FROM pairs WHERE NOT held_out GROUP BY ALL ORDER BY count(*) DESC, second_word LIMIT 1)
SELECT first_word AS word, predicted_word, count(*) FILTER (NOT held_out) AS train_pairs,
       count(*) FILTER (held_out) AS test_pairs, count(*) FILTER (held_out AND second_word = predicted_word) AS hits
FROM (SELECT *, coalesce(successor, (SELECT * FROM usual)) AS predicted_word
      FROM pairs LEFT JOIN learned USING (first_word))
GROUP BY ALL"""
