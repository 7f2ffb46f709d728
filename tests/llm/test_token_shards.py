"""Test the wavelet matrix against a plain array, and token shards against direct tokenizer output."""

import random
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.comparison import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from topicmill.llm.token_shards import EncodingConfig, TokenShards
from topicmill.llm.wavelet import WaveletMatrix

# Fragments that could tokenize differently if the text is split into words first.
EDGE_CASE_FRAGMENTS = [*" \n\x0b\x1c\x85\xa0.,'!aAsJΣİ5\u0301\u030c", "'ll"]
EDGE_CASE_FRAGMENTS += [
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    " Été",
    " ßÞ",
    "×",
    "?; ",
    ". ",
]


@settings(deadline=None, max_examples=25)
@given(
    st.integers(1, 1500),
    st.sampled_from([1, 2, 3, 256, 257, 70_000]),
    st.integers(0, 99),
)
def test_wavelet_access_rank_and_select_match_plain_array(length, vocab_size, seed):
    tokens = np.random.default_rng(seed).integers(0, vocab_size, length)
    matrix = WaveletMatrix.of(tokens)
    assert (
        matrix.tokens().tolist()
        == matrix.access(np.arange(length)).tolist()
        == tokens.tolist()
    )
    for token in (tokens[0], tokens[-1], vocab_size):
        assert (
            matrix.occurrences(token).tolist()
            == np.flatnonzero(tokens == token).tolist()
        )
        ranks = matrix.rank(token, np.arange(length + 1))
        assert ranks.tolist() == [0, *np.cumsum(tokens == token)]


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k", True), ("byte_bpe_50k", False)]
)
def test_shards_match_tokenizer_output_in_order(
    spark, tmp_path, tokenizer_folder, name, by_word
):
    rng = random.Random(7)
    path = f"{tokenizer_folder}/{name}.json"
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(EDGE_CASE_FRAGMENTS, k=200)) for _ in range(100)),
    ]
    rows = [(None, "first"), (-1, "a"), (-1, "b"), (-1, "b"), *enumerate(texts)]
    docs = with_conflicting_columns(
        documents(spark, rng.sample(rows, len(rows))), "part", "start"
    )
    shards = TokenShards.write(docs, str(tmp_path), EncodingConfig(path, 1, by_word))

    encode = Tokenizer.from_file(path).encode
    encoded_docs = [
        encode(text or "", add_special_tokens=False).ids + [1] for _, text in rows
    ]
    offsets = accumulate(map(len, encoded_docs), initial=0)
    expected = [
        (doc_id, offset, len(tokens), np.array(tokens, "<u4").tobytes())
        for (doc_id, _), offset, tokens in zip(rows, offsets, encoded_docs)
    ]
    assert_rows_equal(shards.documents(), expected)


def test_lookups_span_multiple_shard_files(spark, tmp_path, tokenizer_folder):
    rng = random.Random(8)
    path = f"{tokenizer_folder}/word_bpe_49k.json"
    texts = [generate_text(rng, 50) for _ in range(40)]
    padded_docs = documents(
        spark, [(n, text + " " * 100_000) for n, text in enumerate(texts)]
    )
    shards = TokenShards.write(
        padded_docs, str(tmp_path), EncodingConfig(path, 1, by_word=True)
    )
    assert len(list(tmp_path.glob("shards/*.parquet"))) > 1

    encode = Tokenizer.from_file(path).encode
    encoded_docs = [encode(text, add_special_tokens=False).ids + [1] for text in texts]
    stream = [
        (n, pos, token)
        for n, tokens in enumerate(encoded_docs)
        for pos, token in enumerate(tokens)
    ]
    query_token = encoded_docs[0][0]
    end = len(stream) - 3
    assert_rows_equal(
        shards.tokens_between(5, end),
        [(offset, stream[offset][2]) for offset in range(5, end)],
    )
    expected_counts = [
        (n, tokens.count(query_token))
        for n, tokens in enumerate(encoded_docs)
        if query_token in tokens
    ]
    assert_rows_equal(shards.counts(query_token), expected_counts)
    expected_occurrences = [
        (offset, n, pos)
        for offset, (n, pos, token) in enumerate(stream)
        if token == query_token
    ]
    assert_rows_equal(shards.occurrences(query_token), expected_occurrences)


def test_empty_input_returns_empty_result(spark, tmp_path, tokenizer_folder):
    encoding = EncodingConfig(f"{tokenizer_folder}/word_bpe_49k.json", 1)
    assert (
        TokenShards.write(documents(spark, []), str(tmp_path), encoding)
        .documents()
        .isEmpty()
    )
