"""DuckDB reference queries over the input tables, used by the tests to verify the results of the text jobs."""

from martloom.functions.sql import CLEAN_TEXT

_TOKENS = f"string_split({CLEAN_TEXT}, ' ')"

FILE_TOKENS = f"(SELECT file_id AS id, folder, {_TOKENS} AS tokens FROM corpus_files)"
FILE_WORDS = f"(SELECT id, folder, list_filter(tokens, lambda token: token <> '') AS tokens FROM {FILE_TOKENS})"
_DOCUMENT_TOKENS = f"(SELECT doc_id AS id, {_TOKENS} AS tokens FROM documents)"
_CORPUS_TOKENS = f"""(
    SELECT string_split(coalesce(string_agg({CLEAN_TEXT}, '' ORDER BY file_id), ''), ' ') AS tokens
    FROM corpus_files)"""


def ngrams_sql(tokens_table: str, size: int) -> str:
    """Build a subquery that expands each ``tokens`` list into space-separated n-grams of ``size``, as ``unit``."""
    ngram_expr = " || ' ' || ".join(
        f"unnest(tokens[{offset + 1}:])" for offset in range(size)
    )
    return f"(SELECT * FROM (SELECT {ngram_expr} AS unit, * EXCLUDE (tokens) FROM {tokens_table}) WHERE unit IS NOT NULL)"


WORD_PAIRS = f"""(
    SELECT id, split_part(unit, ' ', 1) AS first_word, split_part(unit, ' ', 2) AS second_word
    FROM {ngrams_sql(FILE_WORDS, 2)})"""


def _top_ngrams_sql(size: int, output_column: str) -> str:
    return f"""
    SELECT row_number() OVER (ORDER BY count(*) DESC, unit)::INTEGER AS place, unit AS {output_column}, count(*) AS count,
           count(*) / sum(count(*)) OVER () AS share
    FROM {ngrams_sql(FILE_TOKENS, size)} GROUP BY unit QUALIFY place <= 20"""


CORPUS_WORD_COUNT = f"SELECT unit AS word, count(*) AS count FROM {ngrams_sql(_CORPUS_TOKENS, 1)} GROUP BY ALL"

CORPUS_BIGRAM_COUNT = f"SELECT unit AS bigram, count(*) AS count FROM {ngrams_sql(_CORPUS_TOKENS, 2)} GROUP BY ALL"

DOCUMENT_WORD_COUNT = f"""
SELECT unit AS word, count(*) AS count, count(DISTINCT id) AS document_count
FROM {ngrams_sql(_DOCUMENT_TOKENS, 1)} GROUP BY ALL"""

DOCUMENT_NGRAM_COUNT = f"""
SELECT 2 AS n, unit AS ngram, count(*) AS count FROM {ngrams_sql(_DOCUMENT_TOKENS, 2)} GROUP BY unit
UNION ALL SELECT 3, unit, count(*) FROM {ngrams_sql(_DOCUMENT_TOKENS, 3)} GROUP BY unit"""

TOP_WORDS = _top_ngrams_sql(1, "word")

TOP_BIGRAMS = _top_ngrams_sql(2, "bigram")

TOP_BIGRAMS_BY_FOLDER = f"""
SELECT folder, row_number() OVER (PARTITION BY folder ORDER BY count(*) DESC, unit)::INTEGER AS place,
       unit AS bigram, count(*) AS count
FROM {ngrams_sql(FILE_TOKENS, 2)} GROUP BY folder, unit QUALIFY place <= 20"""

FOLDER_TEXT_TOTALS = f"""
SELECT folder, count(DISTINCT file_id) AS files, count(unit) AS total_words, count(*) FILTER (unit = '') AS empty_words,
       count(DISTINCT nullif(unit, '')) AS distinct_words, count(unit) - count(DISTINCT id) AS total_bigrams
FROM corpus_files LEFT JOIN (SELECT id, unit FROM {ngrams_sql(FILE_TOKENS, 1)}) ON id = file_id GROUP BY ROLLUP (folder)"""

BIGRAM_COLLOCATIONS = f"""
SELECT first_word, second_word, count, count / sum(count) OVER (PARTITION BY first_word) AS next_probability,
       count * sum(count) OVER ()
           / (sum(count) OVER (PARTITION BY first_word) * sum(count) OVER (PARTITION BY second_word)) AS lift
FROM (SELECT first_word, second_word, count(*) AS count FROM {WORD_PAIRS} GROUP BY ALL) QUALIFY count >= 5"""

VOCABULARY_COVERAGE = f"""
SELECT word, count, row_number() OVER ranked AS word_rank, (sum(count) OVER ranked)::BIGINT AS running_count,
       running_count / sum(count) OVER () AS coverage
FROM (SELECT unit AS word, count(*) AS count FROM {ngrams_sql(FILE_WORDS, 1)} GROUP BY ALL)
WINDOW ranked AS (ORDER BY count DESC, word)"""

EXACT_WORD_PAIR_COUNTS = f"SELECT unit AS bigram, count(*) AS count FROM {ngrams_sql(FILE_WORDS, 2)} GROUP BY ALL"

EXACT_VOCABULARY_SIZE = f"""
SELECT folder, count(word) AS word_count, count(DISTINCT word) AS distinct_words, count(DISTINCT pair) AS distinct_pairs
FROM (SELECT folder, unit AS word, NULL AS pair FROM {ngrams_sql(FILE_WORDS, 1)}
      UNION ALL SELECT folder, NULL, unit FROM {ngrams_sql(FILE_WORDS, 2)}
      UNION ALL SELECT folder, NULL, NULL FROM corpus_files)
GROUP BY ROLLUP (folder)"""
