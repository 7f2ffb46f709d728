"""Predefined queries that run the operators on a directory of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmill.cluster.layout import ensure_min_partitions
from topicmill.cluster.scratch import new_scratch_path
from topicmill.llm.backoff import score_corpus
from topicmill.llm.cotraining import QualityClassifier
from topicmill.llm.decontamination import find_benchmark_items
from topicmill.llm.divergence import evaluate_documents
from topicmill.llm.jaccard import SimilarityConfig, find_near_duplicate_groups
from topicmill.llm.mixing import Mixture
from topicmill.llm.repeated_spans import remove_repeated_spans
from topicmill.llm.similar_lines import remove_similar_lines
from topicmill.llm.token_shards import EncodingConfig, TokenShards

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
LANGUAGE_WEIGHTS = {"en": 0.55, "de": 0.15, "es": 0.15, "fr": 0.15}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(read_table(spark, data_dir, "documents"))


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram backoff model built from all other documents."""
    return score_corpus(read_documents(spark, data_dir), order=3)


def repeated_span_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 35-word spans and return a digest of each document's remaining text."""
    deduplicated_df = remove_repeated_spans(read_documents(spark, data_dir), window=35)
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"\s\s+|[\t-\r]", " ")
    )
    digest = F.sha2(normalized_text, 256).alias("kept_sha256")
    return deduplicated_df.select("doc_id", "n_words", "n_removed", digest)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token shards, then read back and checksum each document."""
    return write_and_checksum_shards(read_table(spark, data_dir, "documents"))


def write_and_checksum_shards(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token shards and return each document's ``start``, ``n_tokens`` and ``ids_crc32``."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    config = EncodingConfig(tokenizer_path, END_OF_DOCUMENT_ID, by_word=True)
    shards = TokenShards.write(
        docs, new_scratch_path(docs.sparkSession, "tokens"), config
    )
    digest = F.crc32("ids").alias("ids_crc32")
    return shards.documents().select("doc_id", "start", "n_tokens", digest)


def divergence_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that are too short, too repetitive or too divergent from their language."""
    return evaluate_documents(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the labels and predict each document's low-quality and toxicity probabilities."""
    docs = read_documents(spark, data_dir)
    classifier = QualityClassifier.fit(docs, read_table(spark, data_dir, "labels"))
    return classifier.score(docs).select("doc_id", "p_low_quality", "p_toxic", "kept")


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-document sampling rates to match the target language proportions."""
    docs = read_documents(spark, data_dir)
    mixture = language_mixture(docs, read_table(spark, data_dir, "labels"))
    argmax_position = F.array_position("posteriors", F.array_max("posteriors")).cast(
        "int"
    )
    domain = F.get(
        F.lit(mixture.domains).cast("array<string>"), argmax_position - 1
    ).alias("domain")
    posterior = F.array_max("posteriors").alias("posterior")
    return mixture.rates(docs).select(
        "doc_id", "source", "n_tokens", domain, posterior, "rate", "copies"
    )


def language_mixture(docs: DataFrame, labels: DataFrame) -> Mixture:
    """Fit a language mixture, trusting ``lang`` only for documents that have a label."""
    language_labels = docs.select("doc_id", F.col("lang").alias("domain")).join(
        labels, "doc_id", "semi"
    )
    return Mixture.fit(docs, language_labels, LANGUAGE_WEIGHTS)


def similar_line_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines and return a digest of each remaining text."""
    deduplicated_df = remove_similar_lines(
        read_table(spark, data_dir, "documents"), threshold=0.8
    )
    digest = F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    return deduplicated_df.select("doc_id", "n_lines", "n_removed", digest)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark contamination flag, match count and closest item."""
    items = read_table(spark, data_dir, "benchmark")
    matches_df = find_benchmark_items(
        read_documents(spark, data_dir).select("doc_id", "text"), items
    )
    closest_match = F.array_min(
        F.transform("matches", lambda m: F.struct(m.distance, m.item_id))
    )
    return matches_df.select(
        "doc_id",
        (F.size("matches") > 0).alias("contaminated"),
        F.size("matches").cast("bigint").alias("n_items"),
        closest_match["item_id"].alias("item_id"),
        closest_match["distance"].alias("distance"),
    )


def shingle_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using three-word shingles and a Jaccard threshold of 0.9."""
    config = SimilarityConfig(shingle_words=3, threshold=0.9)
    return find_near_duplicate_groups(read_documents(spark, data_dir), config)
