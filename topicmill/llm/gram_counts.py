"""Corpus-wide n-gram counts, and a join that maps them back to every occurrence.

Each n-gram is identified by a 63-bit hash. Documents are stored in *blocks* of hashed words.
N-grams are exploded and pre-aggregated within each block, so frequent n-grams do not skew the
shuffle, and then partitioned into *buckets*, which are equal-width hash ranges. The n-grams for
each (block, bucket) pair are packed into a single array to avoid per-row overhead.

N-grams take several times the space of the source text, so buckets are processed in ``passes``.
Each pass frees its shuffle files before the next begins. The pass count does not affect results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from topicmill.cluster.layout import repartition_by_index, compute_task_count
from topicmill.llm.chunks import Columns, make_batch_builder, map_text_chunks
from topicmill.llm.frames import to_keyed_documents, materialize
from topicmill.llm.words import (
    WordSpans,
    to_binary_array,
    to_list_array,
    from_binary_array,
    segment_sums,
)

_BLOCK_BYTES = 3 << 20
_LEAST_BUCKET_GRAMS = 200_000
_MOST_BUCKET_GRAMS = 2_500_000
_HASH_SPACE_SIZE = 1 << 63
_COUNT_CAP = 255

_BLOCK_SCHEMA = """
    keys array<struct<doc_id: bigint, text_hash: int>>, lengths array<bigint>, n_words bigint,
    vocabulary binary, codes binary
"""
_EXPLODED_SCHEMA = "block bigint, bucket int, grams binary, counts binary"
# Nearly all counts fit in one byte. Those that reach the cap are also stored in full in large_counts.
_LOOKUP_RESULT_SCHEMA = (
    "block bigint, bucket int, capped_counts binary, large_counts binary"
)


class DocumentBlock(NamedTuple):
    """A batch of documents: their keys, word counts and concatenated word hashes."""

    keys: pa.StructArray
    lengths: np.ndarray
    words: np.ndarray


def to_ngram_ids(hashes: np.ndarray) -> np.ndarray:
    """Convert unsigned 64-bit hashes to the non-negative n-gram ids used in count tables."""
    return (hashes >> 1).view(np.int64)


def dense_ranks(ids: np.ndarray) -> np.ndarray:
    """Return each id's zero-based dense rank, which matches its position in the packed arrays."""
    return np.unique(ids, return_inverse=True)[1]


@dataclass(frozen=True)
class CorpusNGrams:
    """The n-grams of a corpus. ``explode`` returns the id of every occurrence in a block."""

    blocks: DataFrame
    explode: Callable[[DocumentBlock], np.ndarray]
    n_words: int
    passes: int
    buckets_per_pass: int

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        explode: Callable[[DocumentBlock], np.ndarray],
        per_word: int,
        passes: int,
    ) -> CorpusNGrams:
        """Materialize the ASCII-lowercased words of ``docs``. Each starts ``per_word`` n-grams."""
        blocks = map_text_chunks(
            to_keyed_documents(docs).select("key", "text"),
            _serialize_block,
            _BLOCK_SCHEMA,
            _BLOCK_BYTES,
        )
        blocks = materialize(
            blocks.withColumn("block", F.monotonically_increasing_id()), "blocks"
        )
        n_words = blocks.agg(F.sum("n_words")).first()[0] or 0
        ngrams_per_pass = n_words * per_word // passes
        n_buckets = compute_task_count(
            docs.sparkSession, ngrams_per_pass, _LEAST_BUCKET_GRAMS, _MOST_BUCKET_GRAMS
        )
        return cls(blocks, explode, n_words, passes, n_buckets)

    def count(self, min_count: int = 1, by_block: bool = False) -> DataFrame:
        """Return each ``gram`` that occurs at least ``min_count`` times, with its count ``n``.

        With ``by_block``, the same counts are keyed by the blocks that contain the n-grams. Only
        this corpus can ``join`` such a table, but doing so avoids reshuffling the n-grams.
        """

        def aggregate_counts(exploded: pa.Table) -> pa.Table:
            dtypes = {"grams": np.int64, "counts": np.int32}
            unpacked = pa.table(
                {
                    name: from_binary_array(exploded[name], dtypes[name])
                    for name in dtypes
                }
            )
            sums = unpacked.group_by("grams", use_threads=False).aggregate(
                [("counts", "sum")]
            )
            count_table = pa.table({"gram": sums["grams"], "n": sums["counts_sum"]})
            return count_table.filter(
                pc.greater_equal(count_table["n"], min_count)
            ).sort_by("gram")

        def aggregate_and_lookup(exploded: pa.Table) -> pa.Table:
            return _lookup_counts(exploded, aggregate_counts(exploded))

        def count_pass(pass_index: int) -> DataFrame:
            exploded = self._exploded(pass_index)
            if by_block:
                buckets = self._by_bucket(exploded)
                return materialize(
                    buckets.applyInArrow(aggregate_and_lookup, _LOOKUP_RESULT_SCHEMA),
                    "found",
                )
            buckets = self._by_bucket(exploded.drop("block"))
            return materialize(
                buckets.applyInArrow(aggregate_counts, "gram bigint, n bigint"),
                "counts",
            )

        return reduce(DataFrame.union, map(count_pass, range(self.passes)))

    def join(
        self,
        counts_df: DataFrame,
        transform_block: Callable[[DocumentBlock, np.ndarray], Columns],
        schema: str,
    ) -> DataFrame:
        """Apply ``transform_block`` to each block and its n-gram counts from ``counts_df``.

        Counts follow the order of the block's exploded n-grams and default to 0 when missing.
        """
        explode = self.explode
        build_batch = make_batch_builder(schema)

        def process_block(
            serialized_block: pa.Table, block_counts: pa.Table
        ) -> pa.Table:
            block = _deserialize_block(serialized_block, 0)
            ranks = dense_ranks(explode(block))
            block_counts = block_counts.sort_by("bucket")
            counts = from_binary_array(block_counts["capped_counts"], np.uint8).astype(
                np.int64
            )
            counts[counts == _COUNT_CAP] = from_binary_array(
                block_counts["large_counts"], np.int64
            )
            return pa.Table.from_batches(
                [build_batch(transform_block(block, counts[ranks]))]
            )

        if "gram" in counts_df.columns:
            counts_df = reduce(
                DataFrame.union,
                (self._look_up(counts_df, i) for i in range(self.passes)),
            )
        blocks = self.blocks.groupBy("block")
        return blocks.cogroup(counts_df.groupBy("block")).applyInArrow(
            process_block, schema
        )

    def _look_up(self, counts_df: DataFrame, pass_index: int) -> DataFrame:
        """Left-join one pass's exploded n-grams to the count table, bucket by bucket."""
        pass_width = self._bucket_width * self.buckets_per_pass
        in_pass = F.col("gram").between(
            pass_index * pass_width,
            min((pass_index + 1) * pass_width, _HASH_SPACE_SIZE) - 1,
        )
        bucket = F.expr(f"int(gram div {self._bucket_width})")
        counts_by_bucket = self._by_bucket(
            counts_df.filter(in_pass).withColumn("bucket", bucket)
        )
        buckets = self._by_bucket(self._exploded(pass_index).drop("counts")).cogroup(
            counts_by_bucket
        )
        return materialize(
            buckets.applyInArrow(_lookup_counts, _LOOKUP_RESULT_SCHEMA), "found"
        )

    def _exploded(self, pass_index: int) -> DataFrame:
        """Return the sorted distinct n-grams and their counts per (block, bucket) for one pass."""
        explode = self.explode
        bucket_width = self._bucket_width
        buckets_per_pass = self.buckets_per_pass
        low = pass_index * buckets_per_pass * bucket_width
        high = (pass_index + 1) * buckets_per_pass * bucket_width
        build_batch = make_batch_builder(_EXPLODED_SCHEMA)

        def bucketize_ngrams(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_index, block_id in enumerate(batch["block"].to_pylist()):
                    ngrams = explode(_deserialize_block(batch, row_index))
                    pass_ngrams = ngrams.compress((ngrams >= low) & (ngrams < high))
                    ngrams, counts = np.unique(pass_ngrams, return_counts=True)
                    buckets, sizes = np.unique(
                        ngrams.view(np.uint64) // bucket_width, return_counts=True
                    )
                    counts = counts.astype(np.int32)
                    packed = {
                        "grams": to_binary_array(ngrams, sizes),
                        "counts": to_binary_array(counts, sizes),
                    }
                    yield build_batch(
                        {
                            "block": np.full(len(buckets), block_id),
                            "bucket": buckets,
                            **packed,
                        }
                    )

        return self.blocks.mapInArrow(bucketize_ngrams, _EXPLODED_SCHEMA)

    def _by_bucket(self, df: DataFrame) -> GroupedData:
        return repartition_by_index(df, "bucket", self.buckets_per_pass).groupBy(
            "bucket"
        )

    @property
    def _bucket_width(self) -> int:
        return -(-_HASH_SPACE_SIZE // (self.passes * self.buckets_per_pass))


def _lookup_counts(exploded: pa.Table, listed: pa.Table) -> pa.Table:
    """Look up one bucket's counts in ``listed``, preserving each block's n-gram order."""
    ngrams = from_binary_array(exploded["grams"], np.int64)
    sizes = pc.binary_length(exploded["grams"]).to_numpy() // ngrams.itemsize
    row_indices = pc.index_in(ngrams, listed["gram"].combine_chunks())
    counts = listed["n"].take(row_indices).fill_null(0).to_numpy()
    is_large = counts >= _COUNT_CAP
    capped_counts = to_binary_array(
        np.minimum(counts, _COUNT_CAP).astype(np.uint8), sizes
    )
    large_counts = to_binary_array(counts[is_large], segment_sums(is_large, sizes))
    result = exploded.select(["block", "bucket"])
    return result.append_column("capped_counts", capped_counts).append_column(
        "large_counts", large_counts
    )


def _serialize_block(chunk: pa.RecordBatch) -> Columns:
    """Serialize a block to one row, with words dictionary-encoded and compressed as byte planes."""
    words = WordSpans.of(chunk["text"], lower=True)
    encoded = pc.dictionary_encode(pa.array(words.hashes()))
    byte_planes = encoded.indices.to_numpy().view(np.uint8).reshape(-1, 4).T.tobytes()
    return {
        "keys": to_list_array(chunk["key"], [len(chunk)]),
        "lengths": [words.per_text],
        "n_words": [len(encoded)],
        "vocabulary": [encoded.dictionary.to_numpy().tobytes()],
        "codes": [pa.compress(byte_planes, "zstd", asbytes=True)],
    }


def _deserialize_block(
    blocks: pa.RecordBatch | pa.Table, row_index: int
) -> DocumentBlock:
    uncompressed_size = 4 * blocks["n_words"][row_index].as_py()
    byte_planes = pa.decompress(
        blocks["codes"][row_index].as_buffer(), uncompressed_size, "zstd", asbytes=True
    )
    codes = np.stack(np.frombuffer(byte_planes, np.uint8).reshape(4, -1), axis=1)
    vocabulary = np.frombuffer(blocks["vocabulary"][row_index].as_py(), np.uint64)
    lengths = blocks["lengths"][row_index].values.to_numpy()
    return DocumentBlock(
        blocks["keys"][row_index].values,
        lengths,
        vocabulary[codes.ravel().view(np.int32)],
    )
