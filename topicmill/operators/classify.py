"""Topic classification for messages."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicmill.functions.text import Tokenizer
from topicmill.operators.model import Model
from topicmill.operators.scoring import (
    SCORE_DECIMALS,
    MessageBlocks,
    TilingConfig,
    WeightIndex,
    rank_topics,
)

Messages = DataFrame | MessageBlocks

SCORINGS = ("tfidf", "tf")

CLASSIFIED = "classified"
NO_TOKENS = "no_tokens"
NO_KNOWN_WORDS = "no_known_words"
BELOW_THRESHOLD = "below_threshold"

# Labels for unclassified messages. Consumers match on these exact strings, so keep the spelling.
UNCLASSIFIED_LABELS = {
    NO_TOKENS: "No matched reddit",
    NO_KNOWN_WORDS: "No matched subreddit",
    BELOW_THRESHOLD: "No subreddit match the threshould constraints",
}


@dataclass(frozen=True)
class Rule:
    """Decision rule: pick the best of the ``top_k`` topics that has over ``threshold`` tokens.

    Small topics are never assigned but still count toward ``top_k``, so a message that mostly
    matches small topics stays unclassified. ``scoring`` is "tfidf", or "tf" to omit the inverse
    topic frequency. Scores are compared to ``decimals`` places, with ties broken by ascending
    topic name.
    """

    top_k: int = 10
    threshold: int = 100
    scoring: str = "tfidf"
    decimals: int = SCORE_DECIMALS

    def __post_init__(self) -> None:
        if self.top_k < 1:
            raise ValueError(f"top_k must be at least 1, not {self.top_k}")
        if self.scoring not in SCORINGS:
            raise ValueError(f"scoring must be one of {SCORINGS}, not {self.scoring!r}")

    def for_winners(self) -> Rule:
        """Return a rule that gives the same labels, for callers that do not need the candidates.

        Every candidate has at least one token. With a threshold below 1 the top candidate is
        always selected, so the others need not be collected from the shards.
        """
        return replace(self, top_k=1) if self.threshold < 1 else self


BEST_SCORE_RULE = Rule(top_k=1, threshold=0)


@dataclass(frozen=True)
class Classifier:
    """Topic classifier for batch and streaming input, combining model weights and a decision rule.

    Messages need a ``text`` column, or ``words`` if they are already tokenized. That column is
    dropped; all others pass through, unless overwritten by a result column of the same name.
    Messages therefore need no join key.
    """

    index: WeightIndex
    rule: Rule = Rule()
    tiling: TilingConfig = TilingConfig()

    @classmethod
    def of(
        cls, model: Model, rule: Rule = Rule(), tiling: TilingConfig = TilingConfig()
    ) -> Classifier:
        return cls(
            WeightIndex.of_frequencies(model, rule.scoring == "tfidf"), rule, tiling
        )

    def prepared(self) -> Classifier:
        """Return a copy with its weights materialized, for reuse across inputs."""
        return replace(self, index=self.index.stored())

    def blocks(self, messages: Messages) -> MessageBlocks:
        """Tokenize messages into blocks that classifiers with the same tokenizer can share."""
        if isinstance(messages, MessageBlocks):
            return messages
        if "words" not in messages.columns:
            messages = with_words(messages, self.index.tokenizer).drop("text")
        return MessageBlocks.of(messages, self.tiling)

    def rank(self, messages: Messages, **word_sums: Column) -> DataFrame:
        """Rank each message's top topics, ignoring the size threshold; see ``rank_topics``."""
        top_k = self.rule.top_k
        decimals = self.rule.decimals
        return rank_topics(
            self.blocks(messages), self.index, top_k, decimals, **word_sums
        )

    def label(self, messages: Messages) -> DataFrame:
        """Rank topics for each message and add ``status``, ``topic``, ``score`` and ``label``."""
        return self.decide(self.rank(messages))

    def decide(self, ranked: DataFrame) -> DataFrame:
        """Label messages whose candidates are already ranked."""
        best_eligible = F.get(filter_eligible("candidates", self.rule.threshold), 0)
        winner_col = F.col("_winner")
        status = (
            F.when(F.col("n_words") == 0, NO_TOKENS)
            .when(F.col("n_candidates") == 0, NO_KNOWN_WORDS)
            .when(winner_col.isNull(), BELOW_THRESHOLD)
            .otherwise(CLASSIFIED)
        )
        status_labels = F.create_map(
            *(F.lit(s) for pair in UNCLASSIFIED_LABELS.items() for s in pair)
        )
        return (
            ranked.withColumn("_winner", best_eligible)
            .withColumns(
                {
                    "status": status,
                    "topic": winner_col["topic"],
                    "score": winner_col["score"],
                }
            )
            .withColumn("label", F.coalesce("topic", status_labels[F.col("status")]))
            .drop("_winner")
        )

    def wins(self, messages: Messages) -> DataFrame:
        """Label messages and return only those that were assigned a topic."""
        return self.label(messages).filter(F.col("topic").isNotNull())


def filter_eligible(candidates: Column | str, threshold: Column | int) -> Column:
    """Keep the candidates whose ``word_count`` exceeds ``threshold``, preserving order."""
    return F.filter(candidates, lambda candidate: candidate["word_count"] > threshold)


def with_words(messages: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Tokenize ``text`` into the ``words`` column that the classifier looks up."""
    return messages.withColumn("words", tokenizer.message_words("text"))


def count_messages_per_word(messages: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Count the messages that contain each ``word``, as ``n_deliveries``."""
    words = messages.select(F.explode(tokenizer.message_words("text")).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("n_deliveries"))
