"""Approximate classification with champion lists, which keep each word's top-weighted topics.

Neither the index size nor the cost per message grows with the number of topics. Large and small
topics are ranked separately, because large topics can be assigned while small ones can block an
assignment. Every word stays in the index, along with the maximum weight pruned from each of its
lists. These maxima bound the score error, so the few messages with an uncertain label can be
identified and rescored exactly.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicmill.cluster.scratch import materialize
from topicmill.operators.classify import Classifier, Rule, with_words
from topicmill.operators.model import Model
from topicmill.operators.ranking import top_n_per_group
from topicmill.operators.scoring import WeightIndex


@dataclass(frozen=True)
class ChampionListClassifier:
    """Approximate classifier over champion lists, built once per model, with an exact fallback.

    A label is uncertain if a competing topic could change it by gaining ``caution`` times its score
    error bound. At 1 the labels are exact except for ties, and at 0 nothing is rescored.
    """

    quick: Classifier
    exact: Classifier
    caution: float

    @classmethod
    def of(
        cls, model: Model, rule: Rule = Rule(), depth: int = 32, caution: float = 0.1
    ) -> ChampionListClassifier:
        """Build a classifier from each word's top ``depth`` large and ``depth`` small topics."""
        scale = (F.col("idf") if rule.scoring == "tfidf" else F.lit(1.0)).alias("scale")
        weight = (F.col("tf") * scale).alias("weight")
        is_large = (F.col("word_count") > rule.threshold).alias("is_large")
        weights = model.weights().select(
            "word", "topic", "topic_id", "n", scale, weight, is_large
        )
        order = [F.desc("weight"), "topic"]
        top_weights = top_n_per_group(weights, ["word", "is_large"], order, depth + 1)
        # Store counts, which a task can pack far more compactly than the weights derived from them.
        champion_lists = top_weights.groupBy("word").agg(
            F.expr(
                f"collect_list((topic_id, n)) FILTER (WHERE rank <= {depth}) AS list"
            ),
            F.max("scale").alias("scale"),
            F.expr(
                f"max(if(rank > {depth} AND is_large, weight, 0)) AS large_left_out"
            ),
            F.expr(
                f"max(if(rank > {depth} AND NOT is_large, weight, 0)) AS small_left_out"
            ),
        )
        counts_expr = "CAST(list.n AS array<double>) AS weights"
        packed = champion_lists.selectExpr(
            "*", "size(list) AS df", "list.topic_id AS ids", counts_expr
        )
        champion_lists = materialize(packed.drop("list"), "champions")
        index_size = replace(
            model.size, postings=champion_lists.agg(F.sum("df")).first()[0] or 0
        )
        exact = Classifier.of(model, rule)
        index = WeightIndex(
            champion_lists,
            exact.index.topics,
            index_size,
            model.tokenizer,
            is_stored=True,
        )
        # Over-fetch candidates, since competing topics just past the top-k cutoff also matter.
        expanded_rule = replace(rule, top_k=3 * rule.top_k)
        return cls(Classifier(index, expanded_rule), exact, caution)

    def label(self, messages: DataFrame) -> DataFrame:
        """Label messages, replacing ``text`` with ``status``, ``topic`` and a ``rescored`` flag.

        The result for a message depends only on its words.
        """
        passthrough_cols = [f"`{name}`" for name in messages.drop("text").columns]
        tokenized = with_words(messages, self.quick.index.tokenizer)
        tokenized = tokenized.select(
            *passthrough_cols, "words", F.col("words").alias("_words")
        )
        ranked = self.quick.rank(
            tokenized,
            large_slack=F.col("large_left_out"),
            small_slack=F.col("small_left_out"),
        )
        words_to_rescore = F.when(self._in_doubt(), F.col("_words"))
        top_candidates = F.slice("candidates", 1, self.exact.rule.top_k)
        approx = self.exact.decide(
            ranked.withColumns(
                {"words": words_to_rescore, "candidates": top_candidates}
            )
        )
        approx = materialize(
            approx.select(*passthrough_cols, "status", "topic", "words"), "quick-labels"
        )
        rescored = self.exact.label(approx.dropna(subset="words"))
        confident = approx.filter("words IS NULL").selectExpr(
            *passthrough_cols, "status", "topic", "false rescored"
        )
        return confident.union(
            rescored.selectExpr(*passthrough_cols, "status", "topic", "true")
        )

    def _in_doubt(self) -> Column:
        """Flag messages whose best large topic could change or cross the top-k cutoff."""
        rule = self.exact.rule
        fallback_score = F.coalesce(
            F.get("candidates.score", self.quick.rule.top_k - 1), F.lit(0.0)
        )

        def score_at_rank(is_large: bool, rank: int) -> Column:
            topics = F.filter(
                "candidates", lambda c: (c.word_count > rule.threshold) == is_large
            )
            return F.coalesce(F.get(topics["score"], rank - 1), fallback_score)

        best = score_at_rank(True, 1)
        runner_up = score_at_rank(True, 2)
        cutoff = score_at_rank(False, rule.top_k)
        large_margin, small_margin = (
            self.caution * F.col(f"{group}_slack") for group in ("large", "small")
        )
        may_be_outranked = best < F.greatest(
            runner_up + large_margin, cutoff + small_margin
        )
        return F.when(best >= cutoff, may_be_outranked).otherwise(
            best + large_margin > cutoff
        )
