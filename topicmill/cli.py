"""Command-line interface: ``python -m topicmill SETTINGS COMMAND``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from topicmill import jobs
from topicmill.session import get_session
from topicmill.settings import MissingSetting, Settings
from topicmill.sources.endpoints import Endpoint
from topicmill.storage.models import ModelStore

_MAX_FINDINGS_SHOWN = 50


def train(spark: SparkSession, settings: Settings) -> None:
    """Train on the corpus and replace the model."""
    model = jobs.run_training(spark, settings)
    print(f"model version {model.version}: {model.size.topics} topics")


def update(spark: SparkSession, settings: Settings, dump: str) -> None:
    """Add the JSON lines at DUMP to the model, unless that path has been added before."""
    source = Endpoint(dump, "text")
    model = jobs.add_dump_to_model(
        spark, source, settings.model_path, dump, settings.quarantine
    )
    print(f"model version {model.version}: {model.size.topics} topics")


def publish(spark: SparkSession, settings: Settings) -> None:
    """Overwrite the serving tables with the current model."""
    model = jobs.publish_model(spark, settings)
    print(f"published model version {model.version}: {model.size.topics} topics")


def adopt(spark: SparkSession, settings: Settings) -> None:
    """Replace the model with the one in the serving tables."""
    model = jobs.import_published_model(spark, settings)
    print(f"model version {model.version}: {model.size.topics} topics")


def audit(spark: SparkSession, settings: Settings) -> None:
    """Validate the model's totals against its index and fail if they are inconsistent."""
    findings_df = ModelStore(spark, settings.model_path).serving_tables().audit()
    violations_df = findings_df.filter("finding != 'ok'")
    if not violations_df.isEmpty():
        violations_df.show(_MAX_FINDINGS_SHOWN, truncate=False)
        raise SystemExit("the model is inconsistent")
    print("the model is consistent")


def classify(
    spark: SparkSession, settings: Settings, messages: str, labels: str
) -> None:
    """Classify the Parquet table MESSAGES and write the results to the new table LABELS."""
    source = Endpoint(messages)
    target = Endpoint(labels)
    jobs.classify(
        spark, source, settings.model_path, target, settings.rule, settings.language
    )


def ingest(spark: SparkSession, settings: Settings) -> None:
    """Publish the archive's messages to the message log."""
    jobs.start_ingest(spark, settings).awaitTermination()


def stream(spark: SparkSession, settings: Settings) -> None:
    """Classify the message log and publish the counts after every batch."""
    jobs.start_classifier(spark, settings).awaitTermination()


def relabel(spark: SparkSession, settings: Settings) -> None:
    """Correct the stopped stream's labels and counts after the model has changed."""
    jobs.relabel_log(spark, settings)


def feed(spark: SparkSession, settings: Settings) -> None:
    """Print the dashboard's chart rows."""
    _print_feed(
        jobs.read_feed(spark, settings.output_path, settings.feed_skip), settings
    )


def run(spark: SparkSession, settings: Settings) -> None:
    """Run the full pipeline: train, ingest, classify and print the chart rows."""
    _print_feed(jobs.run_application(spark, settings), settings)


COMMANDS: dict[Callable[..., None], Sequence[str]] = {
    train: (),
    update: ("dump",),
    publish: (),
    adopt: (),
    audit: (),
    classify: ("messages", "labels"),
    ingest: (),
    stream: (),
    relabel: (),
    feed: (),
    run: (),
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        "topicmill", description="Topic classification on Spark."
    )
    parser.add_argument("settings", help="JSON file with locations and parameters")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, parameters in COMMANDS.items():
        subparser = subparsers.add_parser(command.__name__, help=command.__doc__)
        subparser.set_defaults(command=command)
        for name in parameters:
            subparser.add_argument(name, metavar=name.upper())

    args = vars(parser.parse_args(argv))
    try:
        settings = Settings.from_file(args.pop("settings"))
    except (OSError, TypeError, ValueError) as error:
        parser.error(f"cannot use the settings: {error}")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("topicmill").setLevel(logging.INFO)
    try:
        args.pop("command")(get_session(), settings, **args)
    except (FileNotFoundError, MissingSetting) as error:
        raise SystemExit(f"topicmill: {error}") from error


def _print_feed(feed_df: DataFrame, settings: Settings) -> None:
    feed_df.orderBy("position").show(settings.leaderboard_size, truncate=False)
