"""Queries that train, update, export and import the model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmill import jobs
from topicmill.cluster.scratch import new_scratch_path
from topicmill.operators.model import Model
from topicmill.operators.serving import ServingTables
from topicmill.operators.vocabulary import count_changes
from topicmill.plans.common import forum_model, stored_forum_model
from topicmill.sources.comments import parse_dump_corpus
from topicmill.sources.endpoints import Endpoint
from topicmill.sources.tables import Tables
from topicmill.storage.corpus import CorpusStore
from topicmill.storage.models import ModelStore


def served_frequencies(spark: SparkSession, model_path: str) -> DataFrame:
    """Read a store's serving tables as one row per word and topic, with the total topic count."""
    serving = ModelStore(spark, model_path).serving_tables()
    n_topics = F.lit(serving.totals.count()).cast("bigint").alias("n_topics")
    return serving.frequencies().select("word", "topic", "tf", "word_count", n_topics)


def train_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train on the forum comments, store the model and read its term frequencies back."""
    return served_frequencies(spark, stored_forum_model(Tables(spark, folder)))


def topic_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Count comments, tokens and distinct words per topic, to help choose the size threshold."""
    topics = forum_model(Tables(spark, folder)).topics
    return topics.select("topic", "n_comments", "word_count", "n_words")


def model_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite the stored forum model with one trained on the new dump and summarize each topic."""
    tables = Tables(spark, folder)
    path = stored_forum_model(tables)
    jobs.train_from_dump(
        spark, tables.endpoint("comment_lines"), path, tables.tokenizer
    )
    return ModelStore(spark, path).serving_tables().audit().drop("finding")


def topic_totals_append(spark: SparkSession, folder: str) -> DataFrame:
    """Store the forum token counts per topic, add the new dump's counts and return the totals."""
    tables = Tables(spark, folder)
    path = new_scratch_path(spark, "totals")
    jobs.add_to_totals(tables.corpus(), path, 1, tables.tokenizer)
    return jobs.add_to_totals(
        parse_dump_corpus(tables.dump()), path, 2, tables.tokenizer
    )


def model_incremental_update(spark: SparkSession, folder: str) -> DataFrame:
    """Update the stored forum model with the new dump without rereading the forum comments."""
    tables = Tables(spark, folder)
    dump = tables.endpoint("comment_lines")
    model = jobs.add_dump_to_model(
        spark, dump, stored_forum_model(tables), name="comment_lines"
    )
    return model.weights().select("word", "topic", "n", "tf", "idf")


def corpus_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the new dump into the stored corpus, keeping each comment's last retrieved version."""
    corpus = CorpusStore(spark, _build_merged_corpus(Tables(spark, folder)))
    return corpus.read().select(
        "id", "subreddit", "body", "score", "retrieved_on", "action"
    )


def model_apply_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the dump's inserts and updates to the model and return the counts before and after."""
    tables = Tables(spark, folder)
    path = new_scratch_path(spark, "model")
    updated_model = jobs.sync_model(
        spark, _build_merged_corpus(tables), path, tables.tokenizer
    )
    return count_changes(ModelStore(spark, path).load(version=1), updated_model)


def index_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the serving index and return each word's JSON term frequencies and topic count."""
    index = _export_and_reload_model(Tables(spark, folder)).index
    return index.withColumn("df", F.size(F.json_object_keys("counts")).cast("bigint"))


def index_import(spark: SparkSession, folder: str) -> DataFrame:
    """Reconstruct raw counts and TF-IDF weights using only the two serving tables."""
    tables = Tables(spark, folder)
    model = Model.from_tally(_export_and_reload_model(tables).tally(), tables.tokenizer)
    return model.weights().select("word", "topic", "n", "weight")


def _export_and_reload_model(tables: Tables) -> ServingTables:
    spark = tables.spark
    totals = Endpoint(new_scratch_path(spark, "totals"))
    index = Endpoint(new_scratch_path(spark, "index"))
    jobs.export_model(forum_model(tables), totals, index)
    return jobs.read_exported_model(spark, totals, index)


def _build_merged_corpus(tables: Tables) -> str:
    spark = tables.spark
    path = new_scratch_path(spark, "corpus")
    quarantine = Endpoint(new_scratch_path(spark, "quarantine"))
    CorpusStore(spark, path).replace(tables.read("forum_comments"))
    jobs.merge_dump(spark, tables.endpoint("comment_lines"), path, quarantine)
    return path
