"""Vocabulary statistics for corpora and models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicmill.functions.text import Tokenizer
from topicmill.operators.model import Model
from topicmill.operators.ranking import with_group_rank, top_n_per_group
from topicmill.operators.scoring import SCORE_DECIMALS


def count_document_terms(corpus: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Count the occurrences of each word per document, keyed by ``id`` and ``retrieved_on``.

    Words are counted within each row, so a task holds the counts of only one document at a time.
    The sorted words are run-length encoded: a count is the difference between adjacent end offsets.
    """
    document_key = ["id", "retrieved_on"]
    words, end_offsets = F.col("words"), F.col("ends")

    def end_offset_if_last(word: Column, index: Column) -> Column:
        return F.when(~word.eqNullSafe(F.get(words, index + 1)), index + 1)

    def to_term_count(end_offset: Column, index: Column) -> Column:
        n = end_offset - F.coalesce(F.get(end_offsets, index - 1), F.lit(0))
        return F.struct(
            F.get(words, end_offset - 1).alias("word"), n.cast("bigint").alias("n")
        )

    return (
        corpus.select(*document_key, "topic", "text")
        .dropDuplicates(document_key)
        .withColumn("words", F.sort_array(tokenizer.runs("text")))
        .withColumn("ends", F.array_compact(F.transform(words, end_offset_if_last)))
        .select(
            *document_key, "topic", F.inline(F.transform(end_offsets, to_term_count))
        )
        .filter(tokenizer.keeps("word"))
        .select(*document_key, "word", "topic", "n")
    )


def topics_by_count(model: Model) -> DataFrame:
    """Rank each word's topics by raw count, adding a ``rank`` column."""
    return with_group_rank(
        model.counts().select("word", "topic", "n"), ["word"], [F.desc("n"), "topic"]
    )


def extract_keywords(model: Model, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` words by TF-IDF weight for each topic."""
    order = [F.round("weight", SCORE_DECIMALS).desc(), "word"]
    top_words = top_n_per_group(model.weights(), ["topic"], order, top_n)
    return top_words.select("topic", "rank", "word", "n", "weight")


def compute_topic_drift(old: Model, new: Model) -> DataFrame:
    """Compute the Jensen-Shannon ``divergence`` in bits per topic with tokens in both models."""
    before = old.frequencies().selectExpr("topic", "word", "n AS old_n", "tf AS p")
    after = new.frequencies().selectExpr("topic", "word", "n AS new_n", "tf AS q")
    p, q = F.col("p"), F.col("q")

    def kl_term(prob: Column) -> Column:
        return F.when(prob > 0, prob * F.log2(2 * prob / (p + q))).otherwise(0.0)

    return (
        before.join(after, ["topic", "word"], "full")
        .fillna(0)
        .groupBy("topic")
        .agg(
            F.sum("old_n").alias("old_word_count"),
            F.sum("new_n").alias("new_word_count"),
            F.count_if(p == 0).alias("n_new_words"),
            (F.sum(kl_term(p) + kl_term(q)) / 2).alias("divergence"),
        )
        .filter("old_word_count > 0 AND new_word_count > 0")
    )


def count_changes(old: Model, new: Model) -> DataFrame:
    """Return ``n_before``, ``n_after`` and the updated ``tf`` for each word and topic."""
    before = _read_term_frequencies(old).selectExpr("word", "topic", "n AS n_before")
    after = _read_term_frequencies(new).selectExpr(
        "word", "topic", "n AS n_after", "tf"
    )
    return before.join(after, ["word", "topic"], "full").fillna(0)


def find_changed_words(old: Model, new: Model) -> DataFrame:
    """Return each ``word`` whose scores or candidate topic sizes differ between two models."""
    scoring_inputs = F.struct("n", "word_count", "idf")
    before, after = (
        model.weights().select("word", "topic", scoring_inputs.alias(name))
        for model, name in ((old, "before"), (new, "after"))
    )
    changed = before.join(after, ["word", "topic"], "full").filter(
        "NOT before <=> after"
    )
    return changed.select("word").distinct()


def _read_term_frequencies(model: Model) -> DataFrame:
    """Read term frequencies, preferring a stored model's posting lists, which hold each word once."""
    if model.lists is None:
        return model.frequencies()
    postings = model.lists.selectExpr(
        "word", "inline(arrays_zip(ids, weights)) AS (topic_id, n)"
    )
    topics = (
        F.broadcast(model.topics) if model.size.topics_fit_broadcast else model.topics
    )
    topic_postings = postings.join(topics, "topic_id")
    return topic_postings.selectExpr(
        "word", "topic", "bigint(n) AS n", "n / word_count AS tf"
    )
