"""Job entry points that read from sources and write to sinks."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from topicmill.functions.text import Tokenizer
from topicmill.operators.classify import Classifier, Rule
from topicmill.operators.leaderboards import LEADERBOARD_SIZE
from topicmill.operators.model import (
    Model,
    occurrences,
    count_corpus_terms,
    term_count_deltas,
)
from topicmill.operators.serving import ServingTables
from topicmill.settings import Settings
from topicmill.sources import comments, messages
from topicmill.sources.endpoints import Endpoint, read_lines
from topicmill.storage.corpus import CorpusStore
from topicmill.storage.models import ModelStore, totals_table
from topicmill.storage.published import PublishedModel
from topicmill.storage.snapshots import SnapshotStore
from topicmill.streaming.ingest import start_archive_stream
from topicmill.streaming.labels import CountStream


def train(
    spark: SparkSession,
    corpus: Endpoint,
    model_path: str,
    tokenizer: Tokenizer = Tokenizer(),
) -> Model:
    """Train on a table of comments and replace the model at ``model_path``."""
    term_counts = count_corpus_terms(comments.read_corpus(spark, corpus), tokenizer)
    return ModelStore(spark, model_path).replace(term_counts, tokenizer)


def train_from_dump(
    spark: SparkSession,
    dump: Endpoint,
    model_path: str,
    tokenizer: Tokenizer = Tokenizer(),
    quarantine: Endpoint | None = None,
) -> Model:
    """Train on raw JSON lines and replace the model.

    Lines that are not valid comments are skipped and, if ``quarantine`` is set, written there.
    """
    term_counts = count_corpus_terms(
        _read_corpus_from_dump(spark, dump, quarantine), tokenizer
    )
    return ModelStore(spark, model_path).replace(term_counts, tokenizer)


def add_dump_to_model(
    spark: SparkSession,
    dump: Endpoint,
    model_path: str,
    name: str,
    quarantine: Endpoint | None = None,
) -> Model:
    """Add a dump's comments to the stored model. Idempotent for a given ``name``."""
    store = ModelStore(spark, model_path)
    if name in store.updates():
        return store.load()
    term_counts = count_corpus_terms(
        _read_corpus_from_dump(spark, dump, quarantine), store.load().tokenizer
    )
    return store.update(term_counts, name)


def add_to_totals(
    corpus: DataFrame,
    totals_path: str,
    load_id: int,
    tokenizer: Tokenizer = Tokenizer(),
) -> DataFrame:
    """Add a corpus's per-topic token counts to the stored totals and return the updated totals.

    Load ids must be increasing. Rerunning with the same ``load_id`` is a no-op.
    """
    totals = totals_table(corpus.sparkSession, totals_path)
    if load_id in totals and load_id not in totals.commits:
        raise ValueError(
            f"load {load_id} comes too late: a higher number has been added"
        )
    per_topic = occurrences(corpus, tokenizer).groupBy("topic")
    totals.add(per_topic.agg(F.count("word").alias("word_count")), load_id)
    return totals.read()


def export_model(model: Model, totals: Endpoint, index: Endpoint) -> None:
    """Publish a model in the serving layout, overwriting both tables."""
    PublishedModel(model.topics.sparkSession, totals, index).replace(
        ServingTables.of(model)
    )


def read_exported_model(
    spark: SparkSession, totals: Endpoint, index: Endpoint
) -> ServingTables:
    """Read an exported model from its serving tables."""
    return PublishedModel(spark, totals, index).read()


def import_model(
    spark: SparkSession,
    totals: Endpoint,
    index: Endpoint,
    model_path: str,
    tokenizer: Tokenizer = Tokenizer(),
) -> Model:
    """Rebuild a model from its serving tables and replace the model at ``model_path``."""
    term_counts = read_exported_model(spark, totals, index).tally()
    return ModelStore(spark, model_path).replace(term_counts, tokenizer)


def load_dump(
    spark: SparkSession,
    dump: Endpoint,
    table: Endpoint,
    quarantine: Endpoint | None = None,
) -> None:
    """Write a raw dump as a typed table of comments.

    Lines that are not JSON objects are skipped and, if ``quarantine`` is set, written there.
    """
    parsed = comments.parse_comments(read_lines(spark, dump))
    table.write(
        _quarantine_invalid_lines(parsed, quarantine).select(*comments.COMMENT_FIELDS)
    )


def merge_dump(
    spark: SparkSession,
    dump: Endpoint,
    corpus_path: str,
    quarantine: Endpoint | None = None,
) -> None:
    """Upsert a raw dump into the stored corpus.

    Lines without a valid id are skipped and, if ``quarantine`` is set, written there.
    """
    parsed = comments.parse_comments(read_lines(spark, dump), required="id")
    CorpusStore(spark, corpus_path).merge(_quarantine_invalid_lines(parsed, quarantine))


def sync_model(
    spark: SparkSession,
    corpus_path: str,
    model_path: str,
    tokenizer: Tokenizer = Tokenizer(),
) -> Model:
    """Incrementally sync the model with the stored corpus.

    The model is fully retrained only if it was not built from the corpus's current base. After
    that, only comments changed by merges are read: their old term counts are subtracted and the
    new ones added.
    """
    corpus_store = CorpusStore(spark, corpus_path)
    model_store = ModelStore(spark, model_path)
    merges = corpus_store.merges()
    base_update_name = merges.commits.root
    if base_update_name not in model_store.updates():
        term_counts = count_corpus_terms(
            comments.as_corpus(corpus_store.base()), tokenizer
        )
        model_store.replace(term_counts, tokenizer, [base_update_name])
    model = model_store.load()
    for batch_id in merges.commits.numbers():
        changes = merges.batch(batch_id)
        old_comments = changes.selectExpr("old_subreddit AS topic", "old_body AS text")
        deltas = term_count_deltas(
            old_comments, comments.as_corpus(changes), model.tokenizer
        )
        model = model_store.update(deltas, merges.commits.path(batch_id))
    return model


def ingest(
    spark: SparkSession,
    archive: Endpoint,
    destination: Endpoint,
    language: str = messages.ENGLISH,
) -> None:
    """Append the archive's messages that have text and are in ``language`` to ``destination``."""
    validated = messages.validate_lines(read_lines(spark, archive), language)
    destination.write(messages.prepare_for_publish(validated, destination), append=True)


def audit_archive(
    spark: SparkSession,
    archive: Endpoint,
    rejects: Endpoint,
    language: str = messages.ENGLISH,
) -> DataFrame:
    """Write the lines that ingestion rejects, and return ``n_lines`` per file and outcome."""
    outcomes = messages.materialize_line_outcomes(
        messages.validate_lines(read_lines(spark, archive), language)
    )
    rejects.write(outcomes.filter(~messages.is_accepted()))
    return outcomes.groupBy("file_name", "outcome").agg(F.count("*").alias("n_lines"))


def classify(
    spark: SparkSession,
    source: Endpoint,
    model_path: str,
    labels: Endpoint,
    rule: Rule = Rule(),
    language: str = messages.ENGLISH,
) -> None:
    """Label every stored delivery in ``language`` with the stored model."""
    deliveries = messages.in_language(
        source.read(spark, messages.MESSAGE_SCHEMA), language
    )
    classifier = Classifier.of(ModelStore(spark, model_path).load(), rule)
    labelled = classifier.label(deliveries.select("delivery_id", "text"))
    labels.write(labelled.select("delivery_id", "status", "topic", "score", "label"))


def classify_stream(
    spark: SparkSession,
    message_log: Endpoint,
    model_path: str,
    output_path: str,
    batch_interval: float | None = None,
    rule: Rule = Rule(),
    leaderboard_size: int = LEADERBOARD_SIZE,
    preview_rows: int = 0,
    snapshot_mirror: Endpoint | None = None,
) -> StreamingQuery:
    """Start or resume labelling the log with the latest model, publishing after every batch."""
    model = ModelStore(spark, model_path).load()
    job = CountStream(
        spark, output_path, model, rule, preview_rows, leaderboard_size, snapshot_mirror
    )
    return job.start(messages.read_log(spark, message_log), batch_interval)


def read_feed(spark: SparkSession, output_path: str, skip: int = 1) -> DataFrame:
    """Return the dashboard's chart rows from the latest stream snapshot at ``output_path``."""
    return SnapshotStore(spark, output_path).feed(skip)


def run_training(spark: SparkSession, settings: Settings) -> Model:
    """Train on the configured corpus, either a raw dump or a table."""
    corpus = settings.corpus
    model_path = settings.model_path
    tokenizer = settings.tokenizer
    if corpus.format == "text":
        return train_from_dump(
            spark, corpus, model_path, tokenizer, settings.quarantine
        )
    return train(spark, corpus, model_path, tokenizer)


def publish_model(spark: SparkSession, settings: Settings) -> Model:
    """Publish the latest stored model to the configured serving tables."""
    model = ModelStore(spark, settings.model_path).load()
    export_model(model, *settings.serving_tables())
    return model


def import_published_model(spark: SparkSession, settings: Settings) -> Model:
    """Import the configured serving tables as the model that streams load at startup."""
    return import_model(
        spark, *settings.serving_tables(), settings.model_path, settings.tokenizer
    )


def start_ingest(spark: SparkSession, settings: Settings) -> StreamingQuery:
    """Start or resume streaming the configured archive to the message log."""
    return start_archive_stream(
        spark,
        settings.archive,
        settings.message_log,
        f"{settings.output_path}/ingest_checkpoint",
        settings.language,
        settings.batch_interval,
    )


def start_classifier(spark: SparkSession, settings: Settings) -> StreamingQuery:
    """Start or resume the classification stream as configured."""
    return classify_stream(
        spark,
        settings.message_log,
        settings.model_path,
        settings.output_path,
        settings.batch_interval,
        settings.rule,
        settings.leaderboard_size,
        settings.preview_rows,
        settings.snapshot_mirror,
    )


def relabel_log(spark: SparkSession, settings: Settings) -> None:
    """Backfill the stream's labels and counts with the latest model. The stream must be stopped."""
    store = ModelStore(spark, settings.model_path)
    job = CountStream(
        spark,
        settings.output_path,
        store.load(),
        settings.rule,
        leaderboard_size=settings.leaderboard_size,
        mirror=settings.snapshot_mirror,
    )
    job.relabel(messages.read_log(spark, settings.message_log, streaming=False), store)


def run_application(spark: SparkSession, settings: Settings) -> DataFrame:
    """Train, then ingest, classify and count the whole archive, and return the dashboard's rows.

    A rerun processes only new archive files.
    """
    run_once_settings = replace(settings, batch_interval=None)
    run_training(spark, run_once_settings)
    start_ingest(spark, run_once_settings).awaitTermination()
    start_classifier(spark, run_once_settings).awaitTermination()
    return read_feed(spark, run_once_settings.output_path, run_once_settings.feed_skip)


def _read_corpus_from_dump(
    spark: SparkSession, dump: Endpoint, quarantine: Endpoint | None
) -> DataFrame:
    lines = read_lines(spark, dump)
    parsed = comments.parse_comments(lines, "subreddit", "body", required="subreddit")
    return comments.as_corpus(_quarantine_invalid_lines(parsed, quarantine))


def _quarantine_invalid_lines(
    parsed: DataFrame, quarantine: Endpoint | None
) -> DataFrame:
    if quarantine:
        parsed = comments.materialize_parsed(parsed)
        quarantine.write(comments.filter_invalid_lines(parsed), append=True)
    return comments.filter_valid_rows(parsed)
