"""Tests for word and bigram counts over concatenated and separate synthetic texts, with hand-computed results."""

from __future__ import annotations

from martloom.text.corpus import corpus_bigram_count, corpus_word_count
from martloom.text.reports import top_bigrams, top_words
from tests.compare import sorted_rows, read_csv_output
from tests.tables import write_tables


def test_words_span_file_boundaries_and_bigram_count_is_word_count_minus_one(
    spark, tmp_path
):
    texts = {9: "ar end", 2: "one ca", 5: None, 4: "terpi", 7: "12", 8: "ll"}
    inputs = write_tables(
        tmp_path, corpus_files=[(file_id, "f", text) for file_id, text in texts.items()]
    )

    words_df = corpus_word_count(spark, inputs, str(tmp_path / "words"))
    assert sorted_rows(words_df) == [("caterpillar", 1), ("end", 1), ("one", 1)]
    assert read_csv_output(tmp_path / "words" / "total_words") == (
        ["total_words"],
        [["3"]],
    )

    bigrams_df = corpus_bigram_count(spark, inputs, str(tmp_path / "bigrams"))
    assert sorted_rows(bigrams_df) == [("caterpillar end", 1), ("one caterpillar", 1)]
    assert read_csv_output(tmp_path / "bigrams" / "total_bigrams") == (
        ["total"],
        [["2"]],
    )


def test_empty_tokens_are_ranked_unless_dropped(spark, tmp_path):
    inputs = write_tables(tmp_path, corpus_files=[(1, "f", "b - - a")])
    assert sorted_rows(top_words(spark, inputs, places=2)) == [
        (1, "", 2, 0.5),
        (2, "a", 1, 0.25),
    ]
    assert sorted_rows(top_bigrams(spark, inputs, drop_empty=True)) == [
        (1, "b a", 1, 1.0)
    ]
