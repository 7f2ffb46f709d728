"""Tokenization of comments and messages."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token patterns for lowercased text, and the characters removed from messages before tokenization.
ASCII_WORD_PATTERN = r"[a-z0-9_]+"
UNICODE_WORD_PATTERN = r"[\p{L}\p{N}_]+"
NOT_PRINTABLE_ASCII_PATTERN = r"[^\x09-\x0D\x20-\x7E]+"

# English function words, plus the fragments produced by splitting contractions at the apostrophe.
ENGLISH_STOP_WORDS = frozenset("""
    a about above after again against ain all am an and any are aren as at be because been before
    being below between both but by can couldn d did didn do does doesn doing don down during each
    few for from further had hadn has hasn have haven having he her here hers herself him himself
    his how i if in into is isn it its itself just ll m ma me mightn more most mustn my myself needn
    no nor not now o of off on once only or other our ours ourselves out over own re s same shan she
    should shouldn so some such t than that the their theirs them themselves then there these they
    this those through to too under until up ve very was wasn we were weren what when where which
    while who whom why will with won wouldn y you your yours yourself yourselves
    """.split())


@dataclass(frozen=True)
class Tokenizer:
    """Tokenization rules used for model training and inference.

    By default tokens are ASCII-only. Non-ASCII characters act as delimiters in comments
    ("naïve" becomes "na" and "ve") but are removed from messages ("nave").
    With ``unicode`` enabled, both keep letters and numbers from every script.
    """

    stop_words: frozenset[str] = ENGLISH_STOP_WORDS
    unicode: bool = False

    def runs(self, text: Column | str) -> Column:
        """Extract lowercase tokens, including stop words. Null text yields an empty array."""
        pattern = UNICODE_WORD_PATTERN if self.unicode else ASCII_WORD_PATTERN
        return F.regexp_extract_all(
            F.lower(F.coalesce(text, F.lit(""))), F.lit(pattern), 0
        )

    def keeps(self, col_name: str) -> Column:
        """Return whether the token in ``col_name`` is not a stop word."""
        return F.expr(self._not_stop_word(col_name))

    def tokens(self, text: Column | str) -> Column:
        """Tokenize a comment and remove stop words, preserving order and duplicates."""
        is_not_stop_word = F.expr(f"run -> {self._not_stop_word('run')}")
        return F.call_function("filter", self.runs(text), is_not_stop_word)

    def message_words(self, text: Column | str) -> Column:
        """Return a message's distinct tokens, sorted so that equal sets produce equal arrays."""
        if not self.unicode:
            text = F.regexp_replace(text, NOT_PRINTABLE_ASCII_PATTERN, "")
        return F.sort_array(F.array_distinct(self.tokens(text)))

    def _not_stop_word(self, col_name: str) -> str:
        # A SQL string sends the list to the JVM in one call; Column.isin makes several per word.
        # Stop words with non-word characters never match a token; dropping them avoids escaping.
        words = sorted(word for word in self.stop_words if re.fullmatch(r"\w+", word))
        return "`{}` NOT IN ('{}')".format(col_name, "', '".join(words))
