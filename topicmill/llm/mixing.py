"""Resample a corpus to match target token proportions per domain.

Domain assignment is soft. A naive Bayes classifier, trained on a table of labels, gives each
document a posterior over all domains, and its tokens count towards each in that proportion. Every
document gets its own sampling *rate*, fitted by projected gradient descent on the squared error
between the expected and target token counts per domain.

A document's gradient is its posterior times a short vector shared by all documents. Each step is
therefore one aggregation over the posteriors, collecting only one value per domain to the driver.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicmill.cluster.scratch import scratch_scope
from topicmill.llm.chunks import Columns, map_text_chunks, with_computed_columns
from topicmill.llm.frames import (
    to_keyed_documents,
    sample_labels,
    materialize,
    from_keyed_documents,
)
from topicmill.llm.words import WordSpans, to_list_array, segment_sums

_N_HASH_BUCKETS = 1 << 16
_MAX_DOMAINS = 100
_TOLERANCE = 1e-4
_MIN_IMPROVEMENT = 0.01
_POSTERIOR_SCHEMA = "n_tokens bigint, posteriors array<double>"


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates and the ``expected`` token count for each of the ``domains``.

    A document's rate is computed by replaying the gradient descent ``steps`` from ``start_rate``.
    """

    domains: list[str]
    word_log_shares: np.ndarray
    start_rate: float
    steps: list[list[float]]
    wanted: dict[str, float]
    expected: dict[str, float]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        target_weights: Mapping[str, float],
        total_tokens: int | None = None,
        max_labelled: int = 20_000,
    ) -> Mixture:
        """Fit sampling rates that split ``total_tokens`` across domains by ``target_weights``.

        Tokens are whitespace-separated words, and the total defaults to that of ``docs``. At most
        ``max_labelled`` of the ``labels`` (``doc_id``, ``domain``) train the classifier; all
        documents are used to fit the rates. Null labels and non-target domains are ignored, and an
        id with multiple labels takes the first in sort order. A domain with no labelled words
        cannot be predicted, so its weight is redistributed; if no domains remain, all rates are
        equal. Infeasible targets are approximated, and ``expected`` shows how closely.
        """
        if (
            len(target_weights) > _MAX_DOMAINS
            or min(target_weights.values(), default=0) < 0
        ):
            raise ValueError(
                f"give at most {_MAX_DOMAINS} weights, none of them negative"
            )
        with scratch_scope(docs.sparkSession):
            domains, log_probs = _fit_domain_classifier(
                docs, labels, sorted(target_weights), max_labelled
            )
            posteriors_df = map_text_chunks(
                docs.select("text"),
                lambda chunk: _compute_posteriors(chunk, log_probs),
                _POSTERIOR_SCHEMA,
            )
            posteriors_df = materialize(posteriors_df, "posteriors")
            corpus_tokens = posteriors_df.agg(F.sum("n_tokens")).first()[0] or 0
            token_budget = corpus_tokens if total_tokens is None else total_tokens
            start_rate = token_budget / max(corpus_tokens, 1)
            weights = np.array([target_weights[domain] for domain in domains], float)
            target_tokens = token_budget * weights / (weights.sum() or 1)
            steps, expected_tokens = (
                _descend(posteriors_df, start_rate, target_tokens)
                if domains
                else ([], target_tokens)
            )
        totals = (
            dict(zip(domains, tokens.tolist()))
            for tokens in (target_tokens, expected_tokens)
        )
        return cls(domains, log_probs, start_rate, steps, *totals)

    def rates(self, docs: DataFrame, seed: int = 0) -> DataFrame:
        """Add ``n_tokens``, ``posteriors`` (in ``domains`` order), ``rate`` and sampled ``copies``.

        Existing columns with these names are replaced. ``copies`` is the rate stochastically
        rounded using a hash of the id, text and ``seed``, so ids may be null or non-unique and
        duplicate rows get the same result. Null or blank texts have uniform posteriors and a rate
        of 0. Empty input gives empty output.
        """
        return from_keyed_documents(
            self._drawn(docs, seed), docs, "n_tokens", "posteriors", "rate", "copies"
        )

    def sample(self, docs: DataFrame, seed: int = 0) -> DataFrame:
        """Return the resampled corpus, with one unchanged row for each sampled copy."""
        sampled_df = self._drawn(docs, seed).filter("copies > 0")
        return from_keyed_documents(
            sampled_df.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))),
            docs,
        )

    def _drawn(self, docs: DataFrame, seed: int) -> DataFrame:
        log_probs = self.word_log_shares
        posteriors_df = with_computed_columns(
            to_keyed_documents(docs),
            lambda chunk: _compute_posteriors(chunk, log_probs),
            _POSTERIOR_SCHEMA,
        )
        rate = F.when(
            F.col("n_tokens") > 0, _compute_sampling_rate(self.start_rate, self.steps)
        ).otherwise(0.0)
        uniform_draw = F.pmod(F.xxhash64("key", F.lit(seed)), F.lit(1 << 40)) / (
            1 << 40
        )
        return posteriors_df.withColumn("rate", rate).withColumn(
            "copies", F.floor(F.col("rate") + uniform_draw)
        )


def _fit_domain_classifier(
    docs: DataFrame, labels: DataFrame, domains: list[str], max_labelled: int
) -> tuple[list[str], np.ndarray]:
    """Return the domains that have labelled words, and their log probabilities per hash bucket."""
    valid_labels = labels.filter(F.col("domain").isin(domains))
    valid_labels = valid_labels.groupBy("doc_id").agg(F.min("domain").alias("domain"))
    sampled_labels = sample_labels(docs, valid_labels, max_labelled)
    examples = (
        docs.select("doc_id", "text")
        .join(sampled_labels, "doc_id")
        .select("domain", "text")
    )

    def count_words(chunk: pa.RecordBatch) -> Columns:
        buckets, lengths = _hash_words_to_buckets(chunk)
        domain_indices = np.array(
            [domains.index(domain) for domain in chunk["domain"].to_pylist()]
        )
        buckets, n = np.unique(
            np.repeat(domain_indices, lengths) * _N_HASH_BUCKETS + buckets,
            return_counts=True,
        )
        return {"cell": buckets, "n": n}

    count_table = (
        map_text_chunks(examples, count_words, "cell int, n bigint")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    counts = np.zeros((len(domains), _N_HASH_BUCKETS))
    counts.ravel()[count_table[0].to_numpy()] = count_table[1].to_numpy()
    observed_indices = np.flatnonzero(counts.any(axis=1))
    probs = counts[observed_indices] / counts[observed_indices].sum(
        axis=1, keepdims=True
    )
    # Smooth all domains equally so unseen words do not favour the domain with the fewest labels.
    return [domains[i] for i in observed_indices], np.log(
        probs + 0.1 / _N_HASH_BUCKETS
    ).astype(np.float32)


def _hash_words_to_buckets(chunk: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    words = WordSpans.of(chunk["text"], lower=True)
    return (words.hashes() & (_N_HASH_BUCKETS - 1)).view(np.int64), words.per_text


def _compute_posteriors(chunk: pa.RecordBatch, log_probs: np.ndarray) -> Columns:
    buckets, lengths = _hash_words_to_buckets(chunk)
    log_likelihoods = np.zeros((len(chunk), len(log_probs)))
    for domain_index, domain_log_probs in enumerate(log_probs):
        log_likelihoods[:, domain_index] = segment_sums(
            domain_log_probs[buckets].astype(float), lengths
        )
    # Words are not independent, so treat n words as sqrt(n) effective observations.
    log_likelihoods /= np.sqrt(np.maximum(lengths, 1))[:, None]
    posteriors = np.exp(
        log_likelihoods - np.logaddexp.reduce(log_likelihoods, axis=1, keepdims=True)
    )
    list_sizes = np.full(len(chunk), len(log_probs))
    return {
        "n_tokens": lengths,
        "posteriors": to_list_array(posteriors.ravel(), list_sizes),
    }


def _descend(
    posteriors_df: DataFrame, start_rate: float, target_tokens: np.ndarray
) -> tuple[list[list[float]], np.ndarray]:
    """Run projected gradient descent until the targets are met or the loss plateaus.

    Rates are weighted by token count, and residuals by the inverse domain overlap matrix. The loss
    then has curvature 1, so a step size of 1 is safe, and is exact unless a rate is clipped at zero.
    """
    n_domains = len(target_tokens)
    outer_product = F.transform(
        "posteriors", lambda p: F.transform("posteriors", lambda q: p * q)
    )
    overlap = _sum_weighted_tokens(
        posteriors_df, F.flatten(outer_product), F.lit(1.0), n_domains * n_domains
    ).reshape(n_domains, n_domains)
    preconditioner = np.linalg.pinv(overlap, rcond=1e-10, hermitian=True)
    steps, prev_loss = [], np.inf
    while True:
        expected_tokens = _sum_weighted_tokens(
            posteriors_df,
            F.col("posteriors"),
            _compute_sampling_rate(start_rate, steps),
            n_domains,
        )
        residual = expected_tokens - target_tokens
        loss = residual @ preconditioner @ residual
        converged = np.abs(residual).max() <= _TOLERANCE * target_tokens.sum()
        if converged or loss >= prev_loss * (1 - _MIN_IMPROVEMENT):
            return steps, expected_tokens
        steps = [*steps, (preconditioner @ residual).tolist()]
        prev_loss = loss


def _compute_sampling_rate(start_rate: float, steps: list[list[float]]) -> Column:
    """Compute a document's sampling rate by applying ``steps``, clipping at zero after each."""

    def apply_step(rate: Column, step: Column) -> Column:
        gradient_terms = F.zip_with(
            "posteriors", step, lambda posterior, gradient: posterior * gradient
        )
        return F.greatest(
            F.aggregate(gradient_terms, rate, lambda acc, term: acc - term), F.lit(0.0)
        )

    steps_col = F.from_json(F.lit(json.dumps(steps)), "array<array<double>>")
    return F.aggregate(steps_col, F.lit(float(start_rate)), apply_step)


def _sum_weighted_tokens(
    posteriors_df: DataFrame, weights: Column, rate: Column, size: int
) -> np.ndarray:
    """Return the element-wise sum of ``n_tokens * rate * weights`` over all documents."""
    tokens_df = posteriors_df.select(
        (F.col("n_tokens") * rate).alias("tokens"), "posteriors"
    )
    exploded_df = tokens_df.select(
        "tokens", F.posexplode(weights).alias("cell", "share")
    )
    sums = (
        exploded_df.groupBy("cell")
        .agg(F.sum(F.col("tokens") * F.col("share")))
        .toArrow()
    )
    return np.bincount(sums[0].to_numpy(), sums[1].to_numpy(), size)
