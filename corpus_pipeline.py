"""Pipeline that turns raw documents into token shards for language-model training.

Each stage processes the full output of the previous one. Results are checkpointed as Parquet in the
shared checkpoint directory and read back, so losing an executor only recomputes part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topicmill.cluster.layout import ensure_min_partitions
from topicmill.llm.cotraining import QualityClassifier
from topicmill.llm.decontamination import decontaminate
from topicmill.llm.frames import materialize
from topicmill.llm.jaccard import SimilarityConfig, drop_near_duplicates
from topicmill.llm.queries import (
    language_mixture,
    read_table,
    write_and_checksum_shards,
)


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the co-trained classifier flags as low quality or toxic."""
    docs = ensure_min_partitions(docs)
    return QualityClassifier.fit(docs, read_table(spark, sf_dir, "labels")).filter(docs)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate group (Jaccard >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, threshold=0.8))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match the target language proportions."""
    return language_mixture(docs, read_table(spark, sf_dir, "labels")).sample(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token shards and return each document's offset, token count and checksum."""
    return write_and_checksum_shards(docs)


STAGES = [
    ("quality", keep_quality),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_languages),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in the directory ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage_fn in STAGES:
        docs = materialize(stage_fn(spark, docs, sf_dir), name)
    return docs
