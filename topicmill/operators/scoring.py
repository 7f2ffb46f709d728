"""Exact top-k scoring of messages against every topic.

Scores are the product of two sparse matrices, messages by words and words by topics. A plain join
would emit a row per message, word and topic, and a common word occurs in tens of thousands of
topics. The product is therefore tiled:

* Messages are partitioned into *blocks* of bounded size, regardless of their content.
* Each block's distinct words are joined to the index. A posting list is shuffled once per block,
  not once per message, and replicating a list that all blocks need is itself spread across tasks.
* If a block matches more postings than a task should hold, the topics are split into *shards*.
  A large index is stored pre-sharded to avoid resharding it for every batch. Shards also add
  parallelism, which allows fewer blocks and so fewer shuffled copies of each posting list.
* A task scores one block against one shard (a *tile*) and returns only each message's top topics.
* Each tile is streamed to Python in small *pieces*. The weights arrive first and are cached in a
  compact form. The messages follow, and each distinct set of words in a piece is scored once.

The index is never broadcast or collected, so it may be of any size.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from topicmill.cluster.layout import (
    repartition_by_index,
    fan_out,
    lookup,
    replicate,
    compute_task_count,
)
from topicmill.cluster.scratch import materialize
from topicmill.functions.text import Tokenizer
from topicmill.operators.model import Model, ModelSize
from topicmill.operators.tile_math import tile_scorer

SCORE_DECIMALS = 12
POSTINGS_SCHEMA = "word string, df bigint, ids array<int>, weights array<double>"

_BYTES_PER_WORD = 32
_MIN_BLOCK_WORDS = 12_000
_RUNS_PER_BLOCK = 16
_FIRST_PIECE_ID = -(2**31)
_RESULT_SCHEMA = """
    candidates array<struct<topic: string, score: double, word_count: bigint>>, n_candidates bigint
"""


@dataclass(frozen=True)
class TilingConfig:
    """Memory limits for a scoring task. These do not affect the ranking.

    Larger tiles reduce shuffle volume. A Python worker holds one tile's postings, plus about
    ``piece_entries`` postings, words and candidates in its input and output buffers.
    """

    block_words: int = 4_000_000
    tile_postings: int = 12_000_000
    shard_topics: int = 65_536
    piece_entries: int = 200_000

    def shards_for(self, n_postings: int, n_topics: int) -> int:
        """Return the required shard count, rounded up to a power of two so that shards nest."""
        min_shards = max(
            1, n_postings / self.tile_postings, n_topics / self.shard_topics
        )
        return 1 << math.ceil(math.log2(min_shards))

    def piece_of(self, key_col: str, n_entries: float) -> Column:
        """Hash ``key_col`` to a zero-based piece id within a tile of ``n_entries`` entries."""
        n_pieces = max(1, math.ceil(n_entries / self.piece_entries))
        return F.pmod(F.xxhash64(key_col), F.lit(n_pieces)).cast("int")


def build_posting_lists(
    weights: DataFrame, weight_col: str, *extra_cols: str
) -> DataFrame:
    """Aggregate rows of ``word``, ``topic_id`` and ``weight_col`` into one posting list per word.

    The ``ids``, ``weights`` and ``extra_cols`` arrays have ``df`` entries, at most one per topic.
    """
    values = F.col(weight_col).cast("double").alias("weights")
    posting = F.struct(F.col("topic_id").alias("ids"), values, *extra_cols)
    # Partial aggregation does not shrink collect_list data, so shuffle first and aggregate once.
    return (
        weights.repartition("word")
        .groupBy("word")
        .agg(F.collect_list(posting).alias("list"), F.count("*").alias("df"))
        .select(
            "word", "df", *(f"list.{name}" for name in ("ids", "weights", *extra_cols))
        )
    )


def shard_posting_lists(postings: DataFrame, n_shards: int) -> DataFrame:
    """Split posting lists by ``shard``. Every word gets a row for shard 0, even if it is empty."""
    word_cols = postings.drop("shard", "ids", "weights").columns
    sentinel = F.expr("named_struct('ids', 0, 'weights', double(NULL))")
    exploded = F.inline(F.array_append(F.arrays_zip("ids", "weights"), sentinel))
    posting = F.when(F.col("weights").isNotNull(), F.struct("ids", "weights"))
    return (
        postings.select(*word_cols, exploded)
        .groupBy(*word_cols, (F.col("ids") % n_shards).alias("shard"))
        .agg(F.collect_list(posting).alias("list"))
        .select(*word_cols, "shard", "list.ids", "list.weights")
    )


@dataclass(frozen=True)
class WeightIndex:
    """Inverted index of per-topic word weights, used for scoring.

    ``lists`` holds the posting lists, and ``topics`` maps each ``topic_id`` to its ``topic`` and
    ``word_count``. A raw weight is divided by its topic's ``divisor`` and multiplied by its word's
    ``scale``. This lets TF-IDF be shuffled as plain counts, which compress much better. If
    ``n_shards`` is above 1, the lists have been sharded by ``shard_posting_lists``.
    """

    lists: DataFrame
    topics: DataFrame
    size: ModelSize
    tokenizer: Tokenizer
    is_stored: bool = False
    n_shards: int = 1

    @classmethod
    def of(
        cls, model: Model, weights: DataFrame, weight_col: str = "weight"
    ) -> WeightIndex:
        """Index rows of ``word``, ``topic_id`` and ``weight_col`` derived from ``model``."""
        postings = build_posting_lists(weights, weight_col).withColumn(
            "scale", F.lit(1.0)
        )
        topics = model.topics.withColumn("divisor", F.lit(1.0))
        return cls(postings, topics, model.size, model.tokenizer)

    @classmethod
    def of_frequencies(cls, model: Model, with_idf: bool) -> WeightIndex:
        """Index the model's TF or TF-IDF weights, reusing its stored posting lists if available."""
        is_stored = model.lists is not None
        postings = (
            model.lists if is_stored else build_posting_lists(model.frequencies(), "n")
        )
        postings = postings.withColumn(
            "scale", model.idf(F.col("df")) if with_idf else F.lit(1.0)
        )
        topics = model.topics.withColumn("divisor", F.col("word_count").cast("double"))
        return cls(
            postings, topics, model.size, model.tokenizer, is_stored, model.list_shards
        )

    def stored(self) -> WeightIndex:
        """Materialize the index for reuse across inputs, unless it is already stored."""
        if self.is_stored:
            return self
        index = self.in_shards(
            TilingConfig().shards_for(self.size.postings, self.size.topics)
        )
        return replace(index, lists=materialize(index.lists, "lists"), is_stored=True)

    def in_shards(self, n_shards: int) -> WeightIndex:
        """Return the index with at least ``n_shards`` shards, resharding if needed."""
        if n_shards <= self.n_shards:
            return self
        postings = shard_posting_lists(self.lists, n_shards)
        return replace(self, lists=postings, is_stored=False, n_shards=n_shards)

    def vocabulary(self) -> DataFrame:
        """Return each ``word`` with its document frequency, ``df``."""
        unique_words = (
            self.lists.where("shard = 0") if self.n_shards > 1 else self.lists
        )
        return unique_words.select("word", "df")


@dataclass(frozen=True)
class MessageBlocks:
    """Tokenized messages partitioned into blocks, reusable for scoring against multiple indexes."""

    rows: DataFrame
    n_messages: int
    load: int
    n_blocks: int
    tiling: TilingConfig

    @classmethod
    def of(
        cls, messages: DataFrame, tiling: TilingConfig = TilingConfig()
    ) -> MessageBlocks:
        """Build blocks from messages with a ``words`` array. Other columns are passed through."""
        messages = messages.withColumn("words", F.coalesce("words", F.array()))
        extra_cols = messages.drop(
            "words", "row_id", "n_words", "candidates", "n_candidates"
        ).columns
        n_words = F.size("words").alias("n_words")
        passthrough = F.struct(*(f"`{name}`" for name in extra_cols), n_words).alias(
            "carried"
        )
        row_id = F.monotonically_increasing_id().alias("row_id")
        long_word_overhead = F.floor(
            F.octet_length(F.concat_ws("", "words")) / _BYTES_PER_WORD
        )
        load = (1 + F.size("words") + long_word_overhead).alias("load")
        # Materialize so that row ids stay stable across task retries.
        rows = materialize(
            messages.select(row_id, load, passthrough, "words"), "messages"
        )
        n_messages, load = rows.agg(F.count("*"), F.sum("load")).first()
        n_blocks = compute_task_count(
            rows.sparkSession, load or 0, _MIN_BLOCK_WORDS, tiling.block_words
        )
        return cls(
            _assign_blocks(rows, n_messages, n_blocks),
            n_messages,
            load or 0,
            n_blocks,
            tiling,
        )

    def split(self, part_col: str, n_parts: int) -> list[MessageBlocks]:
        """Split the messages into separate blocks for each zero-based part id in ``part_col``.

        If the input was sorted by that column within partitions, reading one part skips the
        Parquet pages of the others.
        """
        spark = self.rows.sparkSession
        part_id = F.col("carried")[part_col]
        in_range = self.rows.where(part_id.between(0, n_parts - 1))
        part_stats = (
            in_range.groupBy(part_id).agg(F.count("*"), F.sum("load")).collect()
        )
        sizes = {part: (n_messages, load) for part, n_messages, load in part_stats}

        def build_part_blocks(part: int) -> MessageBlocks:
            n_messages, load = sizes.get(part, (0, 0))
            n_blocks = compute_task_count(
                spark, load, _MIN_BLOCK_WORDS, self.tiling.block_words
            )
            rows = _assign_blocks(
                self.rows.where(part_id == part), n_messages, n_blocks
            )
            return MessageBlocks(rows, n_messages, load, n_blocks, self.tiling)

        return [build_part_blocks(part) for part in range(n_parts)]

    def for_shards(self, n_shards: int) -> MessageBlocks:
        """Reassign messages to the fewest blocks that preserve parallelism given ``n_shards``."""
        n_blocks = math.ceil(
            max(self.n_blocks / n_shards, self.load / self.tiling.block_words)
        )
        return replace(
            self,
            rows=_assign_blocks(self.rows, self.n_messages, n_blocks),
            n_blocks=n_blocks,
        )

    def words(self) -> DataFrame:
        """Return the distinct words of each block."""
        return self.rows.select("block", F.explode("words").alias("word")).distinct()


def rank_topics(
    messages: MessageBlocks,
    index: WeightIndex,
    top_k: int,
    decimals: int = SCORE_DECIMALS,
    **word_sums: Column,
) -> DataFrame:
    """Rank the candidate topics for each message.

    Returns ``row_id``, the passthrough columns, ``n_words``, ``candidates`` and ``n_candidates``.

    A topic is a candidate if it contains any of the message's words, and its score is the sum of
    their weights. ``candidates`` lists the ``top_k`` by score rounded to ``decimals``, then by
    name, each with its ``topic``, ``score`` and ``word_count``; ``n_candidates`` is the count
    before truncation. Each of ``word_sums`` is a per-word expression on the index, summed over the
    message's in-vocabulary words.
    """
    messages, n_shards = _plan_blocks_and_shards(messages, index)
    n_tiles = messages.n_blocks * n_shards
    tile = (F.col("block") * n_shards + F.col("shard") % n_shards).alias("tile")

    n_results = messages.n_messages * min(top_k, index.size.topics)
    piece = messages.tiling.piece_of(
        "row_id", (messages.load + n_results) / messages.n_blocks
    )
    passthrough = F.when(F.col("shard") == 0, F.col("carried")).alias("carried")
    message_side = messages.rows.withColumn("shard", _explode_range(n_shards))
    message_side = message_side.select(
        tile, piece.alias("piece"), "row_id", passthrough, "words"
    )

    n_postings = min(index.size.postings / n_shards, messages.tiling.tile_postings)
    piece = -1 - messages.tiling.piece_of("word", n_postings)
    values = (value.cast("double").alias(name) for name, value in word_sums.items())
    postings = _postings_per_block(index, messages, n_shards)
    postings = postings.select(
        tile, piece.alias("piece"), "word", "scale", "ids", "weights", *values
    )
    shard_topics = _shard_topics_per_block(index.topics, messages.n_blocks, n_shards)
    shard_topics = shard_topics.select(
        tile, F.lit(_FIRST_PIECE_ID).alias("piece"), "roster"
    )
    index_side = postings.unionByName(shard_topics, allowMissingColumns=True)

    passthrough_schema = message_side.select("row_id", "carried").schema
    result_ddl = ", ".join([_RESULT_SCHEMA, *(f"{name} double" for name in word_sums)])
    schema = StructType([*passthrough_schema, *StructType.fromDDL(result_ddl)])
    scorer = tile_scorer(top_k, decimals, list(word_sums), to_arrow_schema(schema))
    cogrouped = _group_by_tile_and_piece(message_side, n_tiles).cogroup(
        _group_by_tile_and_piece(index_side, n_tiles)
    )
    scored = cogrouped.applyInArrow(scorer, schema)
    if n_shards > 1:
        scored = _merge_shards(scored, top_k, decimals)
    return scored.select(
        "row_id", "carried.*", "candidates", "n_candidates", *word_sums
    )


def _assign_blocks(df: DataFrame, n_rows: int, n_blocks: int) -> DataFrame:
    """Assign a ``block`` to each run of consecutive rows.

    Each task then sees only a few blocks, so it can aggregate their words map-side.
    """
    run_length = max(1, n_rows // (n_blocks * _RUNS_PER_BLOCK))
    block = F.expr(
        f"int(pmod(hash(row_id >> 33) + row_id DIV {run_length}, {n_blocks}))"
    )
    return df.withColumn("block", block)


def _group_by_tile_and_piece(df: DataFrame, n_tiles: int) -> GroupedData:
    """Group rows so that each ``tile`` is processed by a single task, in ``piece`` order.

    Uses at least two partitions, as Spark may reshuffle a single partition and split a tile.
    """
    return repartition_by_index(df, "tile", max(2, n_tiles)).groupBy("tile", "piece")


def _plan_blocks_and_shards(
    messages: MessageBlocks, index: WeightIndex
) -> tuple[MessageBlocks, int]:
    """Choose the message blocks and shard count.

    Sharding allows fewer blocks. Each then matches more postings, so the shard count is recomputed.
    """
    n_shards = _required_shard_count(messages, index)
    coalesced = messages.for_shards(n_shards)
    if coalesced.n_blocks == messages.n_blocks:
        return messages, n_shards
    return coalesced, _required_shard_count(coalesced, index)


def _required_shard_count(messages: MessageBlocks, index: WeightIndex) -> int:
    """Return the shard count needed by the block that matches the most postings.

    Postings are only counted per block if the whole index does not fit in one tile.
    """
    max_postings = index.size.postings
    if max_postings > messages.tiling.tile_postings:
        matched_words = lookup(messages.words(), index.vocabulary(), "word")
        block_totals = matched_words.groupBy("block").agg(F.sum("df").alias("n"))
        max_postings = block_totals.agg(F.max("n")).first()[0] or 0
    return messages.tiling.shards_for(max_postings, index.size.topics)


def _postings_per_block(
    index: WeightIndex, messages: MessageBlocks, n_shards: int
) -> DataFrame:
    """Return the posting lists for each block's words, in at least ``n_shards`` shards.

    Posting lists for other words are only scanned.
    """
    if index.n_shards < n_shards:
        matched_postings = index.lists.join(messages.words(), "word", "left_semi")
        index = replace(index, lists=matched_postings).in_shards(n_shards)
    postings = (
        index.lists if index.n_shards > 1 else index.lists.withColumn("shard", F.lit(0))
    )
    # Newly built posting lists are already sorted by word, so a sort-merge join beats a broadcast.
    postings = postings if index.is_stored else postings.hint("merge")
    return fan_out(postings, messages.words(), "word", "block", messages.n_blocks)


def _shard_topics_per_block(
    topics: DataFrame, n_blocks: int, n_shards: int
) -> DataFrame:
    """Replicate each shard's topic list, sorted by name, to every block. Includes empty shards."""
    entry = F.struct("topic", "topic_id", "word_count", "divisor").alias("entry")
    entries = topics.select((F.col("topic_id") % n_shards).alias("shard"), entry)
    shards = topics.sparkSession.range(n_shards, numPartitions=1).selectExpr(
        "int(id) AS shard"
    )
    shard_topics = entries.unionByName(shards, allowMissingColumns=True).groupBy(
        "shard"
    )
    shard_topics = shard_topics.agg(
        F.sort_array(F.collect_list("entry")).alias("roster")
    )
    return replicate(shard_topics, "block", n_blocks)


def _merge_shards(scored: DataFrame, top_k: int, decimals: int) -> DataFrame:
    def add_sort_key(candidate: Column) -> Column:
        rounded = F.floor(candidate["score"] * 10.0**decimals + 0.5)
        return F.struct((-rounded).alias("order"), candidate.alias("candidate"))

    ranked = F.sort_array(
        F.transform(F.flatten(F.collect_list("candidates")), add_sort_key)
    )
    is_first_shard = F.col("carried").isNotNull()
    message_cols = scored.drop("row_id", "candidates", "n_candidates").columns
    return scored.groupBy("row_id").agg(
        *(
            F.first(F.when(is_first_shard, F.col(name)), True).alias(name)
            for name in message_cols
        ),
        F.slice(ranked["candidate"], 1, top_k).alias("candidates"),
        F.sum("n_candidates").alias("n_candidates"),
    )


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
