"""Tests for vectorized tokenization and word hashing."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from topicmill.llm.chunks import iter_text_chunks
from topicmill.llm.gram_counts import dense_ranks
from topicmill.llm.words import PUNCTUATION_SPLIT_TABLE, WordSpans, ngram_hashes

TEXT_FRAGMENTS = st.sampled_from(
    [" ", "\n", "\x0b", "\x00", "\x1c", "\xa0", "a", "B", "é", "12345678"]
)
TEXTS = st.lists(st.none() | st.lists(TEXT_FRAGMENTS).map("".join), min_size=1)


def decode_words(words: WordSpans) -> list[str]:
    return [
        words.data[start:end].decode() for start, end in zip(words.starts, words.ends)
    ]


@settings(deadline=None)
@given(TEXTS, st.integers(1, 6))
def test_ngram_hashes_match_iff_words_match(texts, ngram_size):
    words = WordSpans.of(pa.array(["skipped", *texts])[1:])
    expected = [brute_force.words(text) for text in texts]
    assert decode_words(words) == sum(expected, [])
    assert words.per_text.tolist() == [len(text_words) for text_words in expected]
    ngrams = brute_force.sliding_windows(decode_words(words), ngram_size)
    hashes = ngram_hashes(words.hashes(), ngram_size)
    assert (
        len(set(ngrams))
        == len(set(hashes))
        == len(set(zip(ngrams, hashes, strict=True)))
    )


def test_splits_punctuation_into_separate_tokens():
    words = WordSpans.of(
        pa.array(["Wait, WHAT?! é|"]), PUNCTUATION_SPLIT_TABLE, lower=True
    )
    assert decode_words(words) == ["wait", ",", "what", "?!", "é", "|"]


@settings(deadline=None)
@given(st.lists(st.integers(0, 9) | st.integers(0, 2**63 - 1)))
def test_dense_ranks_match_sort_based_reference(ids):
    ranks = dense_ranks(np.array(ids, np.int64))
    assert ranks.tolist() == [sorted(set(ids)).index(value) for value in ids]


def test_chunking_does_not_split_or_drop_rows():
    batch = pa.record_batch({"text": ["aaa", None, "b" * 20, "", "cc"]})
    chunks = [
        chunk["text"].to_pylist()
        for chunk in iter_text_chunks([batch, batch[:0]], size=8)
    ]
    assert chunks == [["aaa", None, "b" * 20], ["", "cc"]]
