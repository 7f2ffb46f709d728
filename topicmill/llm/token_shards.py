"""Store token ids in compressed shards that support reads, counts and searches.

A corpus is a single stream of token ids in ascending ``doc_id`` order. Each shard is a compressed,
single-row Parquet file containing document ids, document lengths, and the tokens as the bit-planes
of a wavelet matrix. Files are committed by Spark's own writer, so task retries leave no orphaned
files. A small side table records the stream offset of each write partition (``part``).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import batched
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from topicmill.cluster.layout import compute_task_count
from topicmill.llm.chunks import Columns, make_batch_builder, iter_text_chunks
from topicmill.llm.frames import write_and_clean_shuffle, text_or_empty
from topicmill.llm.wavelet import WaveletMatrix
from topicmill.llm.words import (
    to_list_array,
    list_lengths,
    segment_offsets,
    segment_sums,
)

_LEAST_PART_BYTES = 1 << 20
_MOST_PART_BYTES = 64 << 20
_MAX_PARTITIONS = 1 << 20
_CHUNK_BYTES = 3 << 20
_MAX_CACHE_BYTES = 48 << 20
_WORDS_PER_CALL = 256
_PLAIN_WORD_PATTERN = r"^(?P<letters>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<marks>[.,;:!?]*)$"

_SHARD_SCHEMA = """
    offset bigint, n_tokens bigint, doc_ids array<bigint>, lengths array<bigint>,
    alphabet array<int>, planes array<binary>
"""
_PARTITION_OFFSET_SCHEMA = "part int, part_start bigint"


class EncodingConfig(NamedTuple):
    """Tokenization settings: the path to a ``tokenizers`` file and the end-of-text token id.

    Set ``by_word`` if the tokenizer lowercases text, drops whitespace, and encodes letters and
    punctuation separately. Each task then encodes a distinct word only once, regardless of case
    and trailing punctuation, which produces the same ids many times faster.
    """

    tokenizer_path: str
    end_id: int
    by_word: bool = False


class _EncodedChunk(NamedTuple):
    doc_ids: pa.Array
    lengths: np.ndarray
    tokens: np.ndarray


class _Shard(NamedTuple):
    start: int
    doc_ids: pa.Array
    offsets: np.ndarray
    matrix: WaveletMatrix


@dataclass(frozen=True)
class TokenShards:
    """Token shards stored under ``path``. Each method is a Spark job over all relevant files."""

    spark: SparkSession
    path: str

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        path: str,
        encoding: EncodingConfig,
        shard_tokens: int = 2_000_000,
    ) -> TokenShards:
        """Tokenize texts without truncation or special tokens and write shards to an unused path.

        A shard is closed after the first chunk of whole documents that brings it to ``shard_tokens``.
        Null text is treated as empty and yields only the end id. Null ids sort first, ties are
        broken by text, and duplicate rows are all written. Other columns are ignored. Empty input
        produces an empty stream.
        """
        spark = docs.sparkSession
        tokenizer_json = Path(encoding.tokenizer_path).read_text(encoding="utf-8")
        build_batch = make_batch_builder(_SHARD_SCHEMA)

        def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            chunks = iter_text_chunks(batches, _CHUNK_BYTES)
            encoded = _encode_chunks(
                chunks, Tokenizer.from_str(tokenizer_json), encoding
            )
            return (
                build_batch(_serialize_shard(shard))
                for shard in _group_into_shards(encoded, shard_tokens)
            )

        texts = docs.select(F.col("doc_id").cast("bigint"), text_or_empty())
        n_bytes = texts.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
        n_partitions = min(
            _MAX_PARTITIONS,
            compute_task_count(spark, n_bytes, _LEAST_PART_BYTES, _MOST_PART_BYTES),
        )
        sorted_texts = texts.repartitionByRange(
            n_partitions, "doc_id"
        ).sortWithinPartitions("doc_id", "text")
        shards = sorted_texts.mapInArrow(build_shards, _SHARD_SCHEMA).withColumn(
            "part", F.spark_partition_id()
        )
        shards = write_and_clean_shuffle(
            shards, f"{path}/shards", maxRecordsPerFile="1"
        )

        partition_sizes = shards.groupBy("part").agg(F.sum("n_tokens").alias("n"))
        partition_offset = F.sum("n").over(Window.orderBy("part")) - F.col("n")
        write_and_clean_shuffle(
            partition_sizes.select("part", partition_offset.alias("part_start")),
            f"{path}/parts",
        )
        return cls(spark, path)

    def documents(self) -> DataFrame:
        """Return each ``doc_id`` with its ``start``, ``n_tokens`` and ``ids`` (little-endian uint32)."""

        def decode(shard: _Shard) -> Columns:
            tokens_by_doc = np.split(shard.matrix.tokens(), shard.offsets[1:-1])
            return {
                "doc_id": shard.doc_ids,
                "start": shard.start + shard.offsets[:-1],
                "n_tokens": np.diff(shard.offsets),
                "ids": [doc_tokens.tobytes() for doc_tokens in tokens_by_doc],
            }

        return self._map(
            decode, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
        )

    def tokens_between(self, start: int, end: int) -> DataFrame:
        """Return the ``token`` at each stream ``position`` in the range ``[start, end)``."""

        def read_range(shard: _Shard) -> Columns:
            stop = min(end, shard.start + shard.matrix.length)
            positions = np.arange(max(start, shard.start), stop)
            return {
                "position": positions,
                "token": shard.matrix.access(positions - shard.start),
            }

        overlaps = (F.col("start") < end) & (F.col("start") + F.col("n_tokens") > start)
        return self._map(read_range, "position bigint, token int", overlaps)

    def counts(self, token: int) -> DataFrame:
        """Return each ``doc_id`` that contains ``token``, with its occurrence count ``n``."""

        def count(shard: _Shard) -> Columns:
            n = np.diff(shard.matrix.rank(token, shard.offsets))
            return {"doc_id": shard.doc_ids.filter(n > 0), "n": n[n > 0]}

        return self._map(count, "doc_id bigint, n bigint")

    def occurrences(self, token: int) -> DataFrame:
        """Return each stream ``position`` of ``token``, its ``doc_id`` and in-document offset ``place``."""

        def locate(shard: _Shard) -> Columns:
            positions = shard.matrix.occurrences(token)
            doc_indices = np.searchsorted(shard.offsets, positions, "right") - 1
            return {
                "position": shard.start + positions,
                "doc_id": shard.doc_ids.take(doc_indices),
                "place": positions - shard.offsets[doc_indices],
            }

        return self._map(locate, "position bigint, doc_id bigint, place bigint")

    def _map(
        self,
        read_shard: Callable[[_Shard], Columns],
        schema: str,
        predicate: Column | str = "true",
    ) -> DataFrame:
        build_batch = make_batch_builder(schema)

        def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (
                build_batch(read_shard(_deserialize_shard(row)))
                for batch in batches
                for row in batch.to_struct_array()
            )

        shards = self.spark.read.schema(f"{_SHARD_SCHEMA}, part int").parquet(
            f"{self.path}/shards"
        )
        partition_offsets = self.spark.read.schema(_PARTITION_OFFSET_SCHEMA).parquet(
            f"{self.path}/parts"
        )
        # Safe to broadcast: the offset table has at most _MAX_PARTITIONS rows.
        shards_with_offsets = shards.join(F.broadcast(partition_offsets), "part")
        shards_with_offsets = shards_with_offsets.withColumn(
            "start", F.col("part_start") + F.col("offset")
        )
        return shards_with_offsets.filter(predicate).mapInArrow(read_batches, schema)


class _WordEncoder:
    """Encodes texts word by word, keeping each word's token ids in a size-bounded cache."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._forget()

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        word_lists = pc.ascii_split_whitespace(texts)
        words = pc.dictionary_encode(pc.list_flatten(word_lists))
        distinct_words = words.dictionary.cast(pa.string())
        letters, punctuation = pc.extract_regex(
            distinct_words, _PLAIN_WORD_PATTERN
        ).flatten()
        ids = self._look_up(
            pc.coalesce(pc.utf8_lower(letters), distinct_words),
            punctuation.fill_null(""),
        )
        ids = pc.binary_join_element_wise(
            ids[: len(distinct_words)], ids[len(distinct_words) :], b""
        )
        ids = ids.take(words.indices)
        lengths = segment_sums(
            pc.binary_length(ids).to_numpy() // 4, list_lengths(word_lists)
        )
        return np.frombuffer(ids.buffers()[2], np.uint32, lengths.sum()), lengths

    def _look_up(self, *words: pa.Array) -> pa.Array:
        """Return each word's token ids as bytes, tokenizing any cache misses."""
        if self._words.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        n_cached = len(self._words)
        dict_encoded = pc.dictionary_encode(pa.concat_arrays([self._words, *words]))
        self._words = dict_encoded.dictionary
        uncached_batches = batched(
            self._words[n_cached:].to_numpy(zero_copy_only=False), _WORDS_PER_CALL
        )
        self._ids = pa.concat_arrays(
            [self._ids, *map(self._tokenized, uncached_batches)]
        )
        return self._ids.take(dict_encoded.indices[n_cached:])

    def _tokenized(self, words: tuple[str, ...]) -> pa.Array:
        encoded = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        byte_offsets = 4 * np.searchsorted(
            encoded.word_ids, np.arange(len(words) + 1)
        ).astype(np.int32)
        buffers = [
            None,
            pa.py_buffer(byte_offsets),
            pa.py_buffer(np.array(encoded.ids, np.uint32)),
        ]
        return pa.Array.from_buffers(pa.binary(), len(words), buffers)

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), pa.array([], pa.binary())


def _encode_chunks(
    chunks: Iterable[pa.RecordBatch], tokenizer: Tokenizer, encoding: EncodingConfig
) -> Iterator[_EncodedChunk]:
    def encode_full_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded_texts = (
            tokenizer.encode(text, add_special_tokens=False)
            for text in texts.to_pylist()
        )
        tokens_by_doc = [np.array(encoded.ids, np.uint32) for encoded in encoded_texts]
        return np.concatenate(tokens_by_doc), np.array(
            [len(doc_tokens) for doc_tokens in tokens_by_doc]
        )

    tokenizer.no_truncation()
    tokenizer.no_padding()
    encode = _WordEncoder(tokenizer) if encoding.by_word else encode_full_texts
    for chunk in chunks:
        tokens, lengths = encode(chunk["text"])
        terminated_tokens = np.insert(tokens, np.cumsum(lengths), encoding.end_id)
        yield _EncodedChunk(chunk["doc_id"], lengths + 1, terminated_tokens)


def _group_into_shards(
    chunks: Iterable[_EncodedChunk], shard_tokens: int
) -> Iterator[tuple[int, list[_EncodedChunk]]]:
    """Yield groups of chunks with about ``shard_tokens`` tokens, each with its starting token offset."""
    offset, n_tokens, shard_chunks = 0, 0, []
    for chunk in chunks:
        shard_chunks.append(chunk)
        n_tokens += len(chunk.tokens)
        if n_tokens >= shard_tokens:
            yield offset, shard_chunks
            offset = offset + n_tokens
            n_tokens = 0
            shard_chunks = []
    if shard_chunks:
        yield offset, shard_chunks


def _serialize_shard(shard: tuple[int, list[_EncodedChunk]]) -> Columns:
    offset, chunks = shard
    doc_ids, lengths, tokens = zip(*chunks)
    doc_ids = pa.concat_arrays(doc_ids)
    matrix = WaveletMatrix.of(np.concatenate(tokens))
    return {
        "offset": [offset],
        "n_tokens": [matrix.length],
        "doc_ids": to_list_array(doc_ids, [len(doc_ids)]),
        "lengths": [np.concatenate(lengths)],
        "alphabet": [matrix.alphabet.astype(np.int32)],
        "planes": [[plane.packed for plane in matrix.planes]],
    }


def _deserialize_shard(row: pa.StructScalar) -> _Shard:
    alphabet = row["alphabet"].values.to_numpy()
    lengths = row["lengths"].values.to_numpy()
    matrix = WaveletMatrix(alphabet, row["planes"].as_py(), row["n_tokens"].as_py())
    return _Shard(
        row["start"].as_py(), row["doc_ids"].values, segment_offsets(lengths), matrix
    )
