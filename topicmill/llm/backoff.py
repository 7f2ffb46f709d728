"""Score documents with a stupid-backoff n-gram model.

The model (Brants et al., "Large Language Models in Machine Translation", 2007) is a single count
table, hash-partitioned by n-gram. Scoring explodes each document into its n-grams, joins them to
that table and aggregates per document. The table is never broadcast or collected.

A word's score is ``count(n-gram) / count(context)`` for the longest known n-gram ending at that
word, multiplied by ``penalty`` for each backoff from a longer n-gram missing from the table. The
unigram score is smoothed to ``(count + 1) / (total words + 1)``, so out-of-vocabulary words score
above zero. Text is split on ASCII whitespace, only A to Z are lowercased, and n-grams do not cross
document boundaries.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicmill.llm.chunks import Columns
from topicmill.llm.gram_counts import DocumentBlock, CorpusNGrams, to_ngram_ids
from topicmill.llm.words import (
    segment_ids,
    segment_sums,
    full_window_mask,
    ngram_hashes,
)

_SCORE_SCHEMA = "doc_id bigint, n_words bigint, n_unknown bigint, n_backed_off bigint, log10_score double"


@dataclass(frozen=True)
class BackoffModel:
    """N-gram ``counts`` (``gram``, ``n``) up to ``order``, from a corpus of ``n_words`` words."""

    counts: DataFrame
    n_words: int
    order: int

    @classmethod
    def train(
        cls, corpus: DataFrame, order: int = 3, min_count: int = 1
    ) -> BackoffModel:
        """Count the n-grams in ``corpus``, keeping those seen at least ``min_count`` times."""
        ngrams = _build_ngrams(corpus, order)
        return cls(ngrams.count(min_count), ngrams.n_words, order)

    def score(self, docs: DataFrame, penalty: float = 0.4) -> DataFrame:
        """Score held-out documents. See ``score_corpus`` for the output format."""
        return _score_documents(
            _build_ngrams(docs, self.order), self, penalty, leave_out=False
        )


def score_corpus(docs: DataFrame, order: int = 3, penalty: float = 0.4) -> DataFrame:
    """Score each document with leave-one-out counts, so its own n-grams cannot inflate its score.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_unknown`` (out-of-vocabulary words),
    ``n_backed_off`` (words scored with less than their full context), the summed ``log10_score``
    and the per-word ``perplexity``. Null or blank text has sums of 0 and a null perplexity. Ids
    may be null or duplicated, duplicate rows count as separate documents, and extra columns are
    ignored. Empty input produces an empty result.
    """
    ngrams = _build_ngrams(docs, order)
    # An n-gram seen once has a leave-one-out count of zero, so it can be pruned from the table.
    model = BackoffModel(ngrams.count(min_count=2), ngrams.n_words, order)
    return _score_documents(ngrams, model, penalty, leave_out=True)


def _build_ngrams(docs: DataFrame, order: int) -> CorpusNGrams:
    if order < 1:
        raise ValueError("the order must be at least 1")
    return CorpusNGrams.of(
        docs, partial(_explode_ngrams, order), per_word=order, passes=order
    )


def _score_documents(
    ngrams: CorpusNGrams, model: BackoffModel, penalty: float, leave_out: bool
) -> DataFrame:
    score_block = partial(_sum_scores, model.order, model.n_words, penalty, leave_out)
    perplexity = F.pow(10.0, -F.try_divide("log10_score", "n_words"))
    return ngrams.join(model.counts, score_block, _SCORE_SCHEMA).withColumn(
        "perplexity", perplexity
    )


def _get_ngrams_of_size(
    block: DocumentBlock, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offsets and ids of the n-grams of length ``size``."""
    starts = np.flatnonzero(full_window_mask(block.lengths, size))
    return starts, to_ngram_ids(ngram_hashes(block.words, size)[starts])


def _explode_ngrams(order: int, block: DocumentBlock) -> np.ndarray:
    return np.concatenate(
        [_get_ngrams_of_size(block, size)[1] for size in range(1, order + 1)]
    )


def _sum_scores(
    order: int,
    n_words: int,
    penalty: float,
    leave_out: bool,
    block: DocumentBlock,
    counts: np.ndarray,
) -> Columns:
    doc_indices = segment_ids(block.lengths)
    backed_off = np.zeros(len(doc_indices), bool)
    context_counts = np.zeros(len(doc_indices), np.int64)
    for size in range(1, order + 1):
        starts, ngram_ids = _get_ngrams_of_size(block, size)
        ngram_counts = counts[: len(starts)]
        counts = counts[len(starts) :]
        if leave_out:
            ngram_counts = np.maximum(
                ngram_counts - _count_within_document(ngram_ids, doc_indices[starts]), 0
            )
        if size == 1:
            total_words = n_words - block.lengths[doc_indices] if leave_out else n_words
            scores = (ngram_counts + 1) / (total_words + 1)
            is_unknown = ngram_counts == 0
        else:
            ends = starts + size - 1
            # A context is at least as frequent as its n-gram, unless two hashes collide.
            relative_freq = ngram_counts / np.maximum(
                context_counts[starts], np.maximum(ngram_counts, 1)
            )
            scores[ends] = np.where(
                ngram_counts > 0, relative_freq, penalty * scores[ends]
            )
            backed_off[ends] = ngram_counts == 0
        context_counts[starts] = ngram_counts
    return {
        "doc_id": block.keys.field("doc_id"),
        "n_words": block.lengths,
        "n_unknown": segment_sums(is_unknown, block.lengths),
        "n_backed_off": segment_sums(backed_off, block.lengths),
        "log10_score": segment_sums(np.log10(scores), block.lengths),
    }


def _count_within_document(
    ngram_ids: np.ndarray, doc_indices: np.ndarray
) -> np.ndarray:
    """Return, for each n-gram occurrence, the count of that n-gram in the same document."""
    _, inverse, counts = np.unique(
        ngram_ids ^ doc_indices, return_inverse=True, return_counts=True
    )
    return counts[inverse]
