"""Setup steps shared by the queries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicmill import jobs
from topicmill.cluster.scratch import new_scratch_path
from topicmill.operators.classify import Classifier, Rule
from topicmill.operators.model import Model, count_corpus_terms
from topicmill.operators.ranking import top_n_per_group
from topicmill.sources.comments import parse_dump_corpus
from topicmill.sources.messages import ENGLISH
from topicmill.sources.tables import Tables

# Comments created at or after these times (epoch seconds) are held out for calibration and testing.
CALIBRATION_START = 1708300800
TEST_START = 1708905600


def forum_model(tables: Tables) -> Model:
    """Train a model on all forum comments."""
    return Model.train(tables.corpus(), tables.tokenizer)


def stored_forum_model(tables: Tables) -> str:
    """Train a model on all forum comments, save it to a new store and return the store's path."""
    path = new_scratch_path(tables.spark, "model")
    jobs.train(tables.spark, tables.endpoint("forum_comments"), path, tables.tokenizer)
    return path


def dump_tally(tables: Tables) -> DataFrame:
    """Compute word counts for the comments in the new dump."""
    return count_corpus_terms(parse_dump_corpus(tables.dump()), tables.tokenizer)


def forum_classifier(tables: Tables, rule: Rule = Rule()) -> Classifier:
    """Build a classifier trained on all forum comments."""
    return Classifier.of(forum_model(tables), rule)


def classified_english_messages(tables: Tables, *columns: str) -> DataFrame:
    """Return the English deliveries that are assigned a topic, with the given columns."""
    return forum_classifier(tables).wins(tables.english(*columns))


def labelled_threads(tables: Tables, *columns: str) -> DataFrame:
    """Label each message's first delivery, keeping its parent ID. Non-English ones get no topic."""
    first_deliveries = top_n_per_group(
        tables.read("messages"), ["msg_id"], ["delivery_id"], 1
    )
    english_text = F.when(F.col("lang") == ENGLISH, F.col("text")).alias("text")
    messages = first_deliveries.select("msg_id", "reply_to_id", *columns, english_text)
    return forum_classifier(tables).label(messages)
