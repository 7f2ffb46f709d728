"""Tests for tokenization."""

import pytest
from pyspark.sql import functions as F

from tests.comparison import table
from topicmill import Tokenizer
from topicmill.sources.tables import Tables, read_stop_words

NO_STOP_WORDS_TOKENIZER = Tokenizer(frozenset())
NO_STOP_WORDS_UNICODE_TOKENIZER = Tokenizer(frozenset(), unicode=True)


def words(spark, tokenize, text):
    return " ".join(
        table(spark, "text string", [(text,)]).select(tokenize("text")).first()[0]
    )


@pytest.mark.parametrize(
    ("text", "in_comment", "in_message", "in_unicode"),
    [
        (
            "Naïve café_2 isn't",
            "na ve caf _2 isn t",
            "caf_2 isn nave t",
            "naïve café_2 isn t",
        ),
        ("a b\tc", "a b c", "ab c", "a b c"),
        (
            "see https://x.example/Ab1",
            "see https x example ab1",
            "ab1 example https see x",
            None,
        ),
        ("b A b", "b a b", "a b", None),
        ("日本語 😀", "", "", "日本語"),
        ("éa\x00b", "e a b", "eab", None),
        ("İz Km", "i z km", "m z", None),
        ("ΟΔΟΣ", "", "", "οδος"),
        ("", "", "", None),
        (None, "", "", None),
    ],
)
def test_tokenization_rules(spark, text, in_comment, in_message, in_unicode):
    assert words(spark, NO_STOP_WORDS_TOKENIZER.tokens, text) == in_comment
    assert words(spark, NO_STOP_WORDS_TOKENIZER.message_words, text) == in_message
    assert words(spark, NO_STOP_WORDS_UNICODE_TOKENIZER.tokens, text) == (
        in_unicode or in_comment
    )


def test_stop_word_removal_preserves_duplicates_and_order(spark):
    assert (
        words(spark, Tokenizer().tokens, "The moon isn't a Moon cake")
        == "moon moon cake"
    )


def test_stop_words_with_quotes_do_not_break_sql(spark):
    tokenizer = Tokenizer(
        frozenset({"it's", "') OR ('", "back\\", "für"}), unicode=True
    )
    assert words(spark, tokenizer.tokens, "it's für back") == "it s back"


def test_long_text_is_not_truncated(spark):
    assert (
        words(spark, Tokenizer().message_words, "filler " * 200_000 + "end")
        == "end filler"
    )


def test_default_stop_words_match_sample_tables(spark, sample_folder):
    assert Tables(spark, sample_folder).tokenizer == Tokenizer()


def test_supports_large_stop_word_list(spark):
    stop_words_df = spark.range(20_000).select(F.col("id").cast("string").alias("word"))
    tokenizer = Tokenizer(read_stop_words(stop_words_df))
    assert words(spark, tokenizer.message_words, "0 19999 20000 the") == "20000 the"
