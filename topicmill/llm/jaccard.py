"""An exact Jaccard self-join on word shingles, with prefix filtering under multiple orderings.

Two sets that meet the threshold share a token in their *prefixes* (all but the last
``ceil(threshold * size) - 1`` tokens) under any global ordering. Following Rong et al., "Efficient
and scalable processing of string similarity join" (2013), a pair must pass this filter under
several orderings before verification. The first ordering puts rare shingles first and generates
the candidate pairs. The others are pseudo-random, so they prune different pairs.

Identical sets are deduplicated before the join. Sets with the same most frequent prefix token are
grouped into *blocks* of bounded size. A *tile* pairs two blocks and contains only those of their
sets that share a prefix token. Each tile emits a spanning forest and a link count per set rather
than the matching pairs themselves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicmill.cluster.layout import lookup
from topicmill.llm.chunks import Columns, make_batch_builder
from topicmill.llm.frames import (
    to_keyed_documents,
    materialize,
    materialize_with_cleanup,
    from_keyed_documents,
)
from topicmill.llm.gram_counts import DocumentBlock, CorpusNGrams, to_ngram_ids
from topicmill.llm.words import (
    mix64,
    segment_offsets,
    segment_ids,
    segment_positions,
    segment_sums,
    full_window_mask,
    ngram_hashes,
)
from topicmill.operators.graphs import connected_components

_MIN_SET_WEIGHT = 1000
_WORDS_PER_BATCH = 1 << 20

_SHINGLE_SET_SCHEMA = """
    key struct<doc_id: bigint, text_hash: int>, n_shingles bigint,
    digest binary, prefix array<bigint>, shingles binary
"""
_FOREST_SCHEMA = "node bigint, root bigint, n_links bigint"


class SimilarityConfig(NamedTuple):
    """Similarity join settings. Only ``shingle_words`` and ``threshold`` affect results.

    Each block holds about ``block_shingles`` shingles, with every set counted as at least 1,000.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    n_orders: int = 3
    block_shingles: int = 400_000

    def reached(
        self, intersection_sizes: np.ndarray, union_sizes: np.ndarray
    ) -> np.ndarray:
        threshold = Fraction(str(self.threshold))
        return (
            intersection_sizes * threshold.denominator
            >= union_sizes * threshold.numerator
        )

    def prefix_lengths(self, sizes: np.ndarray) -> np.ndarray:
        max_distance = 1 - Fraction(str(self.threshold))
        return np.minimum(
            sizes * max_distance.numerator // max_distance.denominator + 1, sizes
        )


def find_near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group documents by linking every pair whose shingle sets meet the Jaccard threshold.

    Text is split on ASCII whitespace and ASCII-lowercased, and shingles are compared by 63-bit
    hash. A text shorter than the shingle size forms one shingle. Null or blank texts never match.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in
    the document's connected component) and ``n_links``. Ids may be null or non-unique, duplicate
    rows count as ordinary copies, and extra columns are ignored. Empty input gives empty output.
    """
    groups = _compute_groups(docs, config)
    return groups.select("key.doc_id", "n_shingles", "component_id", "n_links")


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the minimum id in each near-duplicate group, preserving all columns."""
    representatives = _compute_groups(docs, config).filter("is_first")
    return from_keyed_documents(
        to_keyed_documents(docs)
        .join(representatives, "key", "left_semi")
        .dropDuplicates(["key"]),
        docs,
    )


def _compute_groups(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    if not 0 < config.threshold <= 1 or config.shingle_words < 1:
        raise ValueError("the threshold must be in (0, 1], and a shingle needs a word")

    def build_groups() -> DataFrame:
        sets = _build_sets_with_prefixes(docs, config)
        nodes = _deduplicate_sets(sets)
        forest = materialize(
            _build_spanning_forest(_build_tiles(nodes, config.block_shingles), config),
            "forest",
        )
        candidates = sets.filter("digest IS NOT NULL").select(
            "key", "n_shingles", "digest"
        )
        grouped = lookup(
            candidates, _assign_components(nodes, forest), "digest"
        ).selectExpr(
            "key",
            "n_shingles",
            "component_id",
            "n_links",
            "key = first_key AS is_first",
        )
        singletons = sets.filter("digest IS NULL").selectExpr(
            "key", "n_shingles", "key.doc_id", "0L", "true"
        )
        return grouped.union(singletons)

    return materialize_with_cleanup(docs.sparkSession, build_groups, "groups")


def _build_sets_with_prefixes(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Build each document's shingle set and its rarest-first prefix.

    Shingles unique to a document are dropped from its prefix. If that empties the prefix, the
    document cannot match any other and its set is null.
    """

    def extract_shingles(block: DocumentBlock) -> np.ndarray:
        return _build_shingle_sets(block, config.shingle_words)[0]

    def build_set_columns(block: DocumentBlock, frequencies: np.ndarray) -> Columns:
        shingles, sizes = _build_shingle_sets(block, config.shingle_words)
        n_unshared = segment_sums(frequencies == 0, sizes)
        prefix_lengths = config.prefix_lengths(sizes)
        offsets = segment_offsets(sizes)
        digests, prefixes, sets = ([None] * len(sizes) for _ in range(3))
        for doc_index in np.flatnonzero(n_unshared < prefix_lengths):
            span = slice(offsets[doc_index], offsets[doc_index + 1])
            by_frequency = shingles[span][np.argsort(frequencies[span], kind="stable")]
            prefixes[doc_index] = by_frequency[
                n_unshared[doc_index] : prefix_lengths[doc_index]
            ]
            sets[doc_index] = shingles[span].tobytes()
            digests[doc_index] = hashlib.blake2b(
                sets[doc_index], digest_size=16
            ).digest()
        set_columns = {"digest": digests, "prefix": prefixes, "shingles": sets}
        return {"key": block.keys, "n_shingles": sizes, **set_columns}

    def build_sets() -> DataFrame:
        ngrams = CorpusNGrams.of(docs, extract_shingles, per_word=1, passes=2)
        return ngrams.join(
            ngrams.count(min_count=2, by_block=True),
            build_set_columns,
            _SHINGLE_SET_SCHEMA,
        )

    return materialize_with_cleanup(docs.sparkSession, build_sets, "sets")


def _build_shingle_sets(
    block: DocumentBlock, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's sorted distinct shingles, concatenated, and the size of each set."""
    counts = np.maximum(block.lengths - shingle_words + 1, block.lengths > 0)
    hashes = np.empty(counts.sum(), np.uint64)
    offsets = segment_offsets(counts)
    starts = np.flatnonzero(full_window_mask(block.lengths, shingle_words))
    hashes[np.repeat(block.lengths >= shingle_words, counts)] = ngram_hashes(
        block.words, shingle_words
    )[starts]
    for length in range(1, shingle_words):
        is_short = block.lengths == length
        words = block.words[np.repeat(is_short, block.lengths)]
        hashes[offsets[:-1][is_short]] = ngram_hashes(words, length)[::length]
    shingles = to_ngram_ids(hashes)
    for segment in np.split(shingles, offsets[1:-1]):
        segment.sort()
    is_first_occurrence = (shingles != np.roll(shingles, 1)) | (
        segment_positions(counts) == 0
    )
    return shingles[is_first_occurrence], segment_sums(is_first_occurrence, counts)


def _deduplicate_sets(sets: DataFrame) -> DataFrame:
    """Deduplicate candidate sets by digest and assign each a ``node`` id."""
    by_digest = sets.filter("digest IS NOT NULL").groupBy("digest")
    nodes = by_digest.agg(
        *(F.first(name).alias(name) for name in ("n_shingles", "prefix", "shingles")),
        F.count("*").alias("copies"),
        F.min("key").alias("first_key"),
        F.min("key.doc_id").alias("least_id"),
    )
    return materialize(
        nodes.withColumn("node", F.monotonically_increasing_id()), "nodes"
    )


def _build_tiles(nodes: DataFrame, block_shingles: int) -> DataFrame:
    """Return one row of ``members`` for each pair of blocks that share a prefix token."""
    prefix_index = _build_prefix_index(nodes, block_shingles)
    partner_blocks = prefix_index.select("token", F.col("block").alias("partner"))
    tile_assignments = (
        prefix_index.join(partner_blocks, "token")
        .filter("block != partner OR size(nodes) > 1")
        .groupBy("block", "partner")
        .agg(F.array_distinct(F.flatten(F.collect_set("nodes"))).alias("nodes"))
        .select("block", "partner", F.explode("nodes").alias("node"))
    )
    # Nodes are materialized, so a skewed join can be split without rebalancing their shingles first.
    members = tile_assignments.join(nodes, "node").select(
        F.sort_array(F.array("block", "partner")).alias("tile"),
        F.struct("node", "block", "copies", "prefix", "shingles").alias("member"),
    )
    return (
        members.groupBy("tile")
        .agg(F.collect_list("member").alias("members"))
        .drop("tile")
    )


def _build_prefix_index(nodes: DataFrame, block_shingles: int) -> DataFrame:
    """Build an inverted index from each shared prefix ``token`` to its ``nodes`` per ``block``."""
    load = F.greatest("n_shingles", F.lit(_MIN_SET_WEIGHT)).alias("load")
    postings = nodes.select("node", load, F.explode("prefix").alias("token"))
    token_counts = (
        postings.groupBy("token").agg(F.count("*").alias("crowd")).filter("crowd > 1")
    )
    postings_by_node = lookup(postings, token_counts, "token").groupBy("node", "load")
    blocking_key = F.max(F.struct("crowd", "token"))["token"].alias("home")
    keyed_nodes = materialize(
        postings_by_node.agg(blocking_key, F.collect_list("token").alias("tokens")),
        "homes",
    )

    block_counts = keyed_nodes.groupBy("home").agg(
        F.ceil(F.sum("load") / block_shingles).alias("n_blocks")
    )
    block_id = F.xxhash64("home", F.pmod(F.xxhash64("node"), F.col("n_blocks"))).alias(
        "block"
    )
    block_postings = lookup(keyed_nodes, block_counts, "home").select(
        "node", block_id, F.explode("tokens").alias("token")
    )
    posting_list = F.sort_array(F.collect_list("node")).alias("nodes")
    return materialize(
        block_postings.groupBy("token", "block").agg(posting_list), "holders"
    )


def _build_spanning_forest(tiles: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each tile's linked nodes with the ``root`` of their tree and their ``n_links``."""
    build_batch = make_batch_builder(_FOREST_SCHEMA)

    def build_tile_forest(members: pa.StructArray) -> np.ndarray:
        left, right = _find_similar_pairs(members, config)
        src = np.concatenate([left, right])
        dst = np.concatenate([right, left])
        nodes = members.field("node").to_numpy()
        copies = members.field("copies").to_numpy()
        n_links = np.zeros_like(copies)
        roots = nodes.copy()
        np.add.at(n_links, src, copies[dst])
        while (roots[left] != roots[right]).any():
            np.minimum.at(roots, src, roots[dst])
        return np.stack([nodes, roots, n_links])[:, n_links > 0]

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            node, root, n_links = np.hstack(
                [build_tile_forest(tile.values) for tile in batch["members"]]
            )
            yield build_batch({"node": node, "root": root, "n_links": n_links})

    return tiles.mapInArrow(process_batches, _FOREST_SCHEMA)


def _find_similar_pairs(
    members: pa.StructArray, config: SimilarityConfig
) -> np.ndarray:
    """Return a tile's pairs that pass the length filter, all prefix filters and verification."""
    sets = [
        np.frombuffer(shingles, np.uint64)
        for shingles in members.field("shingles").tolist()
    ]
    sizes = np.array([len(token_set) for token_set in sets])
    blocks = members.field("block").to_numpy()
    join_sides = np.arange(len(sets)) if (blocks == blocks[0]).all() else blocks
    passes_length_filter = config.reached(
        np.minimum.outer(sizes, sizes), np.maximum.outer(sizes, sizes)
    )
    pairs = np.stack(
        np.nonzero(np.less.outer(join_sides, join_sides) & passes_length_filter)
    )

    frequency_prefixes = [
        prefix.values.to_numpy() for prefix in members.field("prefix")
    ]
    pairs = pairs[:, _compute_intersection_sizes(frequency_prefixes, pairs) > 0]
    prefix_lengths = config.prefix_lengths(sizes)
    for order in range(1, config.n_orders):
        prefixes = [
            np.sort(mix64(token_set + order))[:length]
            for token_set, length in zip(sets, prefix_lengths)
        ]
        pairs = pairs[:, _compute_intersection_sizes(prefixes, pairs) > 0]

    intersection_sizes = _compute_intersection_sizes(sets, pairs)
    return pairs[
        :, config.reached(intersection_sizes, sizes[pairs].sum(0) - intersection_sizes)
    ]


def _compute_intersection_sizes(
    sets: Sequence[np.ndarray], pairs: np.ndarray
) -> np.ndarray:
    """Compute each pair's intersection size using bitmaps of the tokens found in multiple sets."""
    if not pairs.size:
        return np.zeros(0, np.int64)
    _, token_ids, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = (counts > 1)[token_ids]
    bit_indices = (np.cumsum(counts > 1) - 1)[token_ids[is_shared]]
    set_indices = segment_ids(np.array([len(token_set) for token_set in sets]))[
        is_shared
    ]
    bitmaps = np.zeros((len(sets), np.count_nonzero(counts > 1) // 64 + 1), np.uint64)
    np.add.at(
        bitmaps.ravel(),
        set_indices * bitmaps.shape[1] + bit_indices // 64,
        1 << bit_indices.view("u8") % 64,
    )
    pair_batches = np.array_split(
        pairs, pairs.shape[1] * bitmaps.shape[1] // _WORDS_PER_BATCH + 1, axis=1
    )
    popcounts = (
        np.bitwise_count(bitmaps[left] & bitmaps[right]) for left, right in pair_batches
    )
    return np.concatenate([batch.sum(1, dtype=np.int64) for batch in popcounts])


def _assign_components(nodes: DataFrame, forest: DataFrame) -> DataFrame:
    """Map each set's ``digest`` to its ``n_links``, ``component_id`` and group's ``first_key``."""
    roots = connected_components(forest.filter("node != root").select("node", "root"))
    link_counts = forest.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    assignments = nodes.join(roots, "node", "left").join(link_counts, "node", "left")
    n_links_expr = "copies - 1 + coalesce(n_links, 0) AS n_links"
    columns = [
        "digest",
        "first_key",
        "least_id",
        "coalesce(root, node) AS root",
        n_links_expr,
    ]
    assignments = materialize(assignments.selectExpr(*columns), "placed")
    groups = assignments.groupBy("root").agg(
        F.min("first_key").alias("first_key"), F.min("least_id").alias("component_id")
    )
    return lookup(assignments.select("digest", "root", "n_links"), groups, "root")
