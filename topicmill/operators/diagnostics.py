"""Diagnostics for explaining predicted labels and finding gaps in the model."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicmill.cluster.layout import lookup
from topicmill.functions.clock import to_utc_date
from topicmill.operators.classify import (
    BELOW_THRESHOLD,
    CLASSIFIED,
    UNCLASSIFIED_LABELS,
    Classifier,
    Rule,
    count_messages_per_word,
    filter_eligible,
    with_words,
)
from topicmill.operators.model import Model
from topicmill.operators.ranking import with_group_rank
from topicmill.sources.messages import ENGLISH, in_language


def split_by_vocabulary(messages: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Filter each message's ``words`` to those in ``vocabulary`` (columns ``word`` and ``df``).

    Adds the out-of-vocabulary words as ``unknown``, and the total df of the known words as
    ``n_postings``. The remaining columns must uniquely identify a message.
    """
    key_cols = messages.drop("words").columns
    words = messages.select(*key_cols, F.explode_outer("words").alias("word"))
    word = F.col("word")
    is_known = F.col("df").isNotNull()
    return (
        lookup(words, vocabulary.select("word", "df"), "word", "left")
        .groupBy(*key_cols)
        .agg(
            F.sort_array(F.collect_list(F.when(is_known, word))).alias("words"),
            F.collect_list(F.when(~is_known, word)).alias("unknown"),
            F.coalesce(F.sum("df"), F.lit(0)).alias("n_postings"),
        )
    )


def index_coverage(messages: DataFrame, model: Model) -> DataFrame:
    """Count total words and matching words, postings and topics for each ``delivery_id``."""
    classifier = Classifier.of(model, Rule(top_k=1, scoring="tf"))
    ranked = classifier.rank(messages, n_known=F.lit(1), n_postings=F.col("df"))
    count_cols = ("n_words", "n_known", "n_postings", "n_candidates")
    return ranked.select(
        "delivery_id", *(F.col(name).cast("bigint") for name in count_cols)
    )


def missing_vocabulary(messages: DataFrame, model: Model) -> DataFrame:
    """Return out-of-vocabulary words with their usage counts and first-seen time."""
    tokenized = with_words(messages, model.tokenizer)
    tokenized = tokenized.select("delivery_id", "user_id", "received_at", "words")
    oov_words = split_by_vocabulary(tokenized, model.vocabulary()).withColumn(
        "word", F.explode("unknown")
    )
    return oov_words.groupBy("word").agg(
        F.count("*").alias("n_deliveries"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_if(F.col("n_postings") == 0).alias("n_unmatched"),
        F.min("received_at").alias("first_seen"),
    )


def widespread_words(
    messages: DataFrame, model: Model, min_share: float = 0.25
) -> DataFrame:
    """Return the message words that appear in at least ``min_share`` of the topics.

    These words carry little signal but account for much of the scoring cost: each delivery that
    contains one reads ``df`` postings, for a total of ``n_postings``.
    """
    vocabulary = model.vocabulary().filter(F.col("df") >= min_share * model.size.topics)
    return (
        count_messages_per_word(messages, model.tokenizer)
        .join(vocabulary, "word")
        .selectExpr(
            "word", "df", "idf", "n_deliveries", "df * n_deliveries AS n_postings"
        )
    )


def explode_candidates(
    ranked_messages: DataFrame, *passthrough_cols: Column | str
) -> DataFrame:
    """Explode ``candidates`` into rows of ``rank``, ``topic``, ``score`` and ``word_count``."""
    exploded = ranked_messages.select(
        *passthrough_cols, F.posexplode("candidates").alias("place", "candidate")
    )
    rank = (F.col("place") + 1).cast("bigint").alias("rank")
    return exploded.select("*", rank, "candidate.*").drop("place", "candidate")


def blocking_topics(
    messages: DataFrame, model: Model, rule: Rule = Rule()
) -> DataFrame:
    """Find the small topics that leave messages unclassified by filling all candidate slots.

    ``n_blocked`` counts those messages, ``n_first`` the ones where the topic ranks first, and
    ``n_recoverable`` the ones that a lower-ranked large topic would have matched.
    """
    labels = _labels_with_terms(messages, model, rule)
    blocked = labels.filter(F.col("status") == BELOW_THRESHOLD)
    large_topic_freqs = model.frequencies().filter(F.col("word_count") > rule.threshold)
    large_topic_words = (
        large_topic_freqs.select("word")
        .distinct()
        .withColumn("in_large_topic", F.lit(True))
    )

    # Keep candidates only on each message's first word to avoid duplicating them in the join.
    terms = blocked.select(
        "row_id", "candidates", F.posexplode("terms").alias("place", "word")
    )
    terms = terms.withColumn(
        "candidates", F.when(F.col("place") == 0, F.col("candidates"))
    )
    flagged_messages = (
        lookup(terms, large_topic_words, "word", "left")
        .groupBy("row_id")
        .agg(
            F.first("candidates", ignorenulls=True).alias("candidates"),
            F.bool_or("in_large_topic").alias("recoverable"),
        )
    )
    return (
        explode_candidates(flagged_messages, "recoverable")
        .groupBy("topic", "word_count")
        .agg(
            F.count("*").alias("n_blocked"),
            F.count_if(F.col("rank") == 1).alias("n_first"),
            F.count_if("recoverable").alias("n_recoverable"),
        )
    )


def word_contributions(
    messages: DataFrame, model: Model, rule: Rule = Rule()
) -> DataFrame:
    """Rank the words of each classified ``delivery_id`` by score contribution, largest first."""
    classified = _labels_with_terms(messages, model, rule).dropna(subset="topic")
    terms = classified.select("delivery_id", "topic", F.explode("terms").alias("word"))
    weights = model.weights().select(
        "word", "topic", F.col("weight").alias("contribution")
    )
    order = [F.round("contribution", rule.decimals).desc(), "word"]
    contributions = with_group_rank(
        lookup(terms, weights, ["word", "topic"]), ["delivery_id"], order
    )
    return contributions.select("delivery_id", "word", "topic", "contribution", "rank")


def fractional_topic_counts(messages: DataFrame, classifier: Classifier) -> DataFrame:
    """Count messages per topic, splitting each among eligible candidates in proportion to score."""
    eligible = filter_eligible("candidates", classifier.rule.threshold)
    total_score = F.aggregate(
        "candidates.score", F.lit(0.0), lambda acc, score: acc + score
    )
    candidates = explode_candidates(
        classifier.rank(messages)
        .withColumn("candidates", eligible)
        .withColumn("total", total_score),
        "total",
        F.size("candidates").alias("n_sharers"),
    )
    weight = F.coalesce(F.try_divide("score", "total"), 1 / F.col("n_sharers"))
    return candidates.groupBy("topic").agg(
        F.count("*").alias("n_candidate"),
        F.count_if(F.col("rank") == 1).alias("n_won"),
        F.sum(weight).alias("soft_count"),
    )


def count_label_transitions(
    messages: DataFrame, old: Classifier, new: Classifier
) -> DataFrame:
    """Count messages by their status and label under the ``old`` and ``new`` classifiers."""
    if old.index.tokenizer != new.index.tokenizer:
        raise ValueError(
            "labels can only be compared between models with the same tokenizer"
        )
    blocks = old.blocks(messages)
    old_labels = old.label(blocks).selectExpr(
        "row_id", "status AS old_status", "label AS old_label"
    )
    new_labels = new.label(blocks).selectExpr(
        "row_id", "status AS new_status", "label AS new_label"
    )
    transitions = old_labels.join(new_labels, "row_id").drop("row_id")
    return transitions.groupBy(*transitions.columns).agg(
        F.count("*").alias("n_messages")
    )


def daily_health(messages: DataFrame, model: Model, rule: Rule = Rule()) -> DataFrame:
    """Compute health metrics for each UTC day of ``received_at``.

    Reports delivery counts and, for English messages, counts by status and the unknown word rate.
    """
    dated = messages.select(to_utc_date("received_at").alias("day"), "lang", "text")
    volume = dated.groupBy("day").agg(
        F.count("*").alias("n_deliveries"),
        F.count_if(F.col("lang") == ENGLISH).alias("n_english"),
    )

    classifier = Classifier.of(model, rule)
    blocks = classifier.blocks(in_language(dated).drop("lang"))
    statuses = {f"n_{status}": status for status in (CLASSIFIED, *UNCLASSIFIED_LABELS)}
    status_aggs = (
        F.count_if(F.col("status") == status).alias(name)
        for name, status in statuses.items()
    )
    status_counts = classifier.label(blocks).groupBy("day").agg(*status_aggs)

    daily_words = blocks.rows.select("carried.day", F.explode("words").alias("word"))
    daily_words = (
        daily_words.groupBy("day", "word")
        .count()
        .join(model.vocabulary(), "word", "left")
    )
    n_unknown = F.sum(F.when(F.col("df").isNull(), F.col("count")).otherwise(0))
    oov_rates = daily_words.groupBy("day").agg(
        (n_unknown / F.sum("count")).alias("unknown_word_rate")
    )
    return (
        volume.join(status_counts, "day", "left")
        .fillna(0)
        .join(oov_rates, "day", "left")
    )


def _labels_with_terms(messages: DataFrame, model: Model, rule: Rule) -> DataFrame:
    tokenized = with_words(messages, model.tokenizer).drop("text")
    return Classifier.of(model, rule).label(
        tokenized.withColumn("terms", F.col("words"))
    )
