"""Tests that each streaming job matches the batch result after recovering from a micro-batch failure."""

import datetime as dt
import random
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.comparison import (
    assert_matches_sql,
    assert_rows_equal,
    rows_of,
    run_ahead,
    run_duckdb_query,
    table,
)
from topicmill import Classifier, Endpoint, Model, ModelStore, Rule, Tokenizer
from topicmill.plans import streams, streams_sql
from topicmill.sources.comments import as_corpus
from topicmill.sources.messages import RECORD_SCHEMA, in_language, read_log
from topicmill.sources.tables import SCHEMAS, Tables
from topicmill.storage.counters import CounterTable
from topicmill.storage.snapshots import ALL_COUNTS_CATEGORY
from topicmill.streaming.corrections import DeletionStream, DistinctCountStream
from topicmill.streaming.ingest import DecodeStream
from topicmill.streaming.labels import CountStream, LabelStream
from topicmill.streaming.sessions import SessionStream
from topicmill.streaming.windows import HourlyCountStream, SlidingBoardStream
from topicmill.streaming.words import FrequentWordStream, TrainingStream

N_BATCHES = 3


@dataclass(frozen=True)
class RecoveryCase:
    """A recovery scenario: the job, its source, the table whose second commit fails and expected results."""

    job: type
    source: str
    failing_table: str
    results: dict[str, Callable]


RECOVERY_CASES = [
    RecoveryCase(
        LabelStream,
        "stream_records",
        "reports",
        {
            streams_sql.RECORD_LABELS: lambda job: (
                job.labels.read().drop("msg_id", "model_version", "batch_id")
            ),
            streams_sql.SHARD_PROGRESS: LabelStream.progress,
        },
    ),
    RecoveryCase(
        CountStream,
        "stream_records",
        "reports",
        {streams_sql.FINAL_SNAPSHOTS: lambda job: job.snapshots.read()},
    ),
    RecoveryCase(
        CountStream,
        "stream_records",
        "counts",
        {streams_sql.CHART_ROWS: lambda job: job.snapshots.feed()},
    ),
    RecoveryCase(
        DecodeStream,
        "stream_records",
        "quarantine",
        {
            streams_sql.DECODED_MESSAGES: lambda job: job.messages.read().drop(
                "batch_id"
            )
        },
    ),
    RecoveryCase(
        DistinctCountStream,
        "stream_records",
        "counts",
        {streams_sql.DISTINCT_PAYLOAD_COUNTS: DistinctCountStream.totals},
    ),
    RecoveryCase(
        DeletionStream,
        "archive_lines",
        "counts",
        {streams_sql.COUNTS_AFTER_DELETIONS: DeletionStream.totals},
    ),
    RecoveryCase(
        HourlyCountStream,
        "messages",
        "set_aside",
        {streams_sql.ON_TIME_HOURLY_COUNTS: lambda job: job.counts.read()},
    ),
    RecoveryCase(
        SlidingBoardStream,
        "messages",
        "published",
        {streams_sql.SLIDING_LEADERBOARDS: SlidingBoardStream.boards},
    ),
    RecoveryCase(
        SessionStream,
        "messages",
        "spans",
        {streams_sql.USER_SESSIONS: SessionStream.sessions},
    ),
    RecoveryCase(
        TrainingStream,
        "forum_comments",
        "totals",
        {
            streams_sql.TRAINED_WEIGHTS: lambda job: (
                job.model().weights().select("word", "topic", "n", "tf", "idf")
            )
        },
    ),
]


def create_batched_stream(spark, folder: str, table_name: str, input_dir: Path):
    """Stream a table's rows in random order across several micro-batches."""
    arrow_table = pq.read_table(f"{folder}/{table_name}.parquet")
    indices = random.Random(4).sample(range(len(arrow_table)), len(arrow_table))
    input_dir.mkdir()
    for batch_id in range(N_BATCHES):
        pq.write_table(
            arrow_table.take(indices[batch_id::N_BATCHES]),
            input_dir / f"{batch_id}.parquet",
        )
    source = Endpoint(str(input_dir), options={"maxFilesPerTrigger": "1"})
    stream_df = source.read(spark, SCHEMAS[table_name], streaming=True)
    return {"messages": in_language, "forum_comments": as_corpus}.get(
        table_name, lambda df: df
    )(stream_df)


def enable_eager_compaction(job):
    """Make the job's counter tables compact in the failing batch, with no cleanup grace period."""
    for attribute in vars(job).values():
        if isinstance(attribute, CounterTable):
            attribute.fan_in, attribute.commits.grace_seconds = 2, 0
    return job


def crash_in_second_batch(job, stream_df, failing_table: str):
    commits = getattr(job, failing_table).commits
    original_commit = commits.commit

    def failing_commit(batch_id):
        if batch_id == 1:
            raise OSError("storage is unreachable")
        return original_commit(batch_id)

    commits.commit = failing_commit
    with pytest.raises(StreamingQueryException, match="storage is unreachable"):
        job.catch_up(stream_df)


@pytest.fixture(scope="module")
def outcomes(request, spark, odd_folder, tmp_path_factory):
    model = Model.train(Tables(spark, odd_folder).corpus(), Tokenizer())
    dependencies = {
        LabelStream: model,
        CountStream: model,
        TrainingStream: model.tokenizer,
    }

    def check_recovery(case):
        work_dir = tmp_path_factory.mktemp("stream")
        stream_df = create_batched_stream(
            spark, odd_folder, case.source, work_dir / "inbox"
        )
        job_args = (
            []
            if case.job is DecodeStream
            else [dependencies.get(case.job, Classifier.of(model))]
        )
        failing_job, restarted_job = (
            enable_eager_compaction(
                case.job(spark, str(work_dir / "output"), *job_args)
            )
            for _ in range(2)
        )
        crash_in_second_batch(failing_job, stream_df, case.failing_table)
        restarted_job.catch_up(stream_df)
        assert getattr(restarted_job, case.failing_table).commits.numbers() == list(
            range(N_BATCHES)
        )
        for sql, get_result in case.results.items():
            assert_matches_sql(get_result(restarted_job), sql, odd_folder)

    with run_ahead(request, check_recovery) as futures:
        yield futures


@pytest.mark.parametrize(
    "case", RECOVERY_CASES, ids=lambda c: f"{c.job.__name__}-{c.failing_table}"
)
def test_output_is_exactly_once_after_crash_between_writes(request, outcomes, case):
    outcomes[request.node.name].result()


def test_frequent_word_error_bounds_hold_after_recovery(spark, sample_folder, tmp_path):
    stream_df = create_batched_stream(
        spark, sample_folder, "messages", tmp_path / "inbox"
    )
    failing_job, restarted_job = (
        FrequentWordStream(spark, str(tmp_path), Tokenizer(), 0.002) for _ in range(2)
    )
    crash_in_second_batch(failing_job, stream_df, "summaries")
    restarted_job.catch_up(stream_df)

    exact_counts = dict(
        rows_of(run_duckdb_query(streams_sql.EXACT_WORD_COUNTS, sample_folder))
    )
    total = sum(exact_counts.values())
    estimates = dict(rows_of(restarted_job.frequent(min_share=0.004)))
    assert (
        restarted_job.summaries.latest().count()
        <= restarted_job.capacity + 1
        < len(exact_counts)
    )
    assert (
        set()
        < {word for word, n in exact_counts.items() if n >= 0.004 * total}
        <= set(estimates)
    )
    assert all(
        0 <= exact_counts[word] - n <= 0.002 * total for word, n in estimates.items()
    )


def test_counts_persist_across_model_versions(spark, small_model, tmp_path):
    store = ModelStore(spark, str(tmp_path / "model"))
    log = Endpoint(str(tmp_path / "log"))
    store.replace(small_model.tally, Tokenizer())
    store.update(
        table(spark, "topic string, word string, n bigint", [("night", "moon", 3)]),
        "new",
    )
    for version in (1, 2):
        record_df = table(
            spark, RECORD_SCHEMA, [(0, version, None, b'{"text":"moon"}')]
        )
        log.write(record_df, append=True)
        job = CountStream(
            spark, str(tmp_path / "output"), store.load(version), Rule(2, 2)
        )
        query = job.start(read_log(spark, log), interval=0.2)
        query.processAllAvailable()
        query.stop()
    assert_rows_equal(
        job.labels.read().select("model_version", "topic"), [(1, "food"), (2, "night")]
    )
    reports_df = job.reports.read().select("batch_id", "n_input_rows", "n_topics")
    assert_rows_equal(reports_df, [(0, 1, 5), (1, 1, 6)])
    counts_df = job.snapshots.lookup(ALL_COUNTS_CATEGORY)
    assert_rows_equal(counts_df.filter("n_messages > 0"), [("food", 1), ("night", 1)])


def test_relabel_updates_only_affected_records_and_is_idempotent(
    spark, small_model, tmp_path
):
    store = ModelStore(spark, str(tmp_path / "model"))
    log = Endpoint(str(tmp_path / "log"))
    payloads = [b'{"text":"moon"}', b'{"text":"sauce"}', b'{"text":"zebra"}', b"cut"]
    log.write(
        table(
            spark,
            RECORD_SCHEMA,
            [(0, n, None, payload) for n, payload in enumerate(payloads)],
        )
    )
    output_path = str(tmp_path / "output")
    counts_schema = "topic string, word string, n bigint"
    first_model = store.replace(small_model.tally, Tokenizer())
    CountStream(spark, output_path, first_model, Rule(2, 2)).catch_up(
        read_log(spark, log)
    )
    for topic, word in (("tiny", "moon"), ("tiny", "moon"), ("mini", "zebra")):
        model = store.update(table(spark, counts_schema, [(topic, word, 9)]), word)
        job = CountStream(spark, output_path, model, Rule(2, 2))
        job.relabel(read_log(spark, log, streaming=False), store)
    assert_rows_equal(
        job.current_labels().select("log_offset", "topic", "model_version"),
        [(0, "tiny", 2), (1, "food", 1), (2, "mini", 3), (3, None, 1)],
    )
    counts_df = job.snapshots.lookup(ALL_COUNTS_CATEGORY).filter("n_messages != 0")
    assert_rows_equal(counts_df, [("tiny", 1), ("food", 1), ("mini", 1)])


def test_deletion_stream_updates_state_only_for_ids_in_batch(
    spark, small_model, tmp_path
):
    archive = Endpoint(str(tmp_path / "archive"), options={"maxFilesPerTrigger": "1"})
    for batch_id in range(5):
        lines = [
            f'{{"id":{10 * batch_id + n},"text":"orbit","lang":"en"}}'
            for n in range(10)
        ]
        lines.append(f'{{"delete":{{"id":{(10 * batch_id + 20) % 50}}}}}')
        archive.write(table(spark, "line string", zip(lines)).coalesce(1), append=True)
    job = DeletionStream(
        spark, str(tmp_path / "output"), Classifier.of(small_model, Rule(2, 2))
    )
    job.catch_up(archive.read(spark, SCHEMAS["archive_lines"], streaming=True))
    state_metrics = [
        progress.stateOperators[0]
        for progress in job.ledger.recentProgress
        if progress.numInputRows
    ]
    assert [metrics.numRowsUpdated for metrics in state_metrics] == [11] * 5
    assert not job.ledger.isActive
    assert_rows_equal(job.totals().filter("topic = 'space'"), [("space", 45, 5)])
    assert_rows_equal(
        job.labels.read().select("msg_id"), [(n,) for n in range(50) if n % 10]
    )


def test_late_and_undated_messages_go_to_side_output(spark, small_model, tmp_path):
    noon = dt.datetime(2024, 3, 18, 12, tzinfo=dt.timezone.utc)
    hour = dt.timedelta(hours=1)
    event_times = [noon - hour, noon - hour - dt.timedelta(seconds=1), None]
    schema = (
        "delivery_id bigint, created_at timestamp, received_at timestamp, text string"
    )
    job = HourlyCountStream(
        spark, str(tmp_path), Classifier.of(small_model, Rule(2, 2))
    )
    job.process(
        table(
            spark, schema, [(n, ts, noon, "orbit") for n, ts in enumerate(event_times)]
        ),
        0,
    )
    assert_rows_equal(job.counts.read(), [(noon - hour, "space", 1)])
    assert_rows_equal(
        job.set_aside.read().select("delivery_id", "topic"),
        [(1, "space"), (2, "space")],
    )


def test_undecodable_records_are_quarantined_with_their_payload(spark, tmp_path):
    records = [
        (0, n, None, payload)
        for n, payload in enumerate([b'{"text":"a"}', b'{"te', None])
    ]
    job = DecodeStream(spark, str(tmp_path))
    job.process(job.prepare(table(spark, RECORD_SCHEMA, records)), 0)
    assert_rows_equal(job.messages.read().select("log_offset", "text"), [(0, "a")])
    assert_rows_equal(
        job.quarantine.read().select("log_offset", "payload"), [(1, b'{"te'), (2, None)]
    )


def test_training_stream_publishes_model(spark, small_corpus, small_model, tmp_path):
    job = TrainingStream(spark, str(tmp_path / "output"), Tokenizer())
    job.process(small_corpus, 0)
    job.publish(ModelStore(spark, str(tmp_path / "model")))
    assert_rows_equal(
        ModelStore(spark, str(tmp_path / "model")).load().tally,
        rows_of(small_model.tally),
    )


def test_stream_reports_topic_count_and_throughput(
    spark, small_model, tmp_path, caplog
):
    with caplog.at_level("INFO", "topicmill"):
        job = LabelStream(spark, str(tmp_path), small_model)
    assert "classifying into 5 topics" in caplog.text
    records = [(0, offset, None, b'{"text":"moon"}') for offset in range(500)]
    job.process(job.prepare(table(spark, RECORD_SCHEMA, records)), 0)
    rate = job.reports.read().first().records_per_second
    assert job.throughput() == (pytest.approx(rate, rel=0.01, abs=1), 5, 1000)


def test_idle_stream_publishes_zero_counts(spark, small_model, tmp_path):
    (tmp_path / "log").mkdir()
    job = CountStream(spark, str(tmp_path / "output"), small_model, leaderboard_size=3)
    job.start(read_log(spark, Endpoint(str(tmp_path / "log"))), interval=60).stop()
    assert_rows_equal(job.snapshots.feed(), [(1, "food", 0), (2, "mini", 0)])


def test_labels_include_source_message_id_and_offset(spark, small_model, tmp_path):
    log = Endpoint(str(tmp_path / "log"))
    for ids in ((11, 12), (13,)):
        lines = [(f'{{"id":{msg_id},"text":"moon"}}',) for msg_id in ids]
        log.write(table(spark, "value string", lines).coalesce(1), append=True)
    job = LabelStream(spark, str(tmp_path / "output"), small_model)
    job.catch_up(read_log(spark, log))
    assert_rows_equal(
        job.labels.read().select("msg_id", "log_offset"), [(11, 0), (12, 1), (13, 0)]
    )
    assert_rows_equal(job.progress().select("n_records", "n_missing"), [(2, 0), (1, 0)])


def test_preview_prints_returned_labels(spark, odd_folder, capsys):
    preview_rows = rows_of(
        streams.stream_preview(spark, odd_folder).drop("batch_id", "position")
    )
    expected_labels = run_duckdb_query(streams_sql.RECORD_LABELS, odd_folder).drop(
        ["topic", "score"]
    )
    assert sorted(preview_rows) == sorted(rows_of(expected_labels))[:10]
    stdout = capsys.readouterr().out
    assert all(f"|{offset}|{status}" in stdout for _, offset, status, _ in preview_rows)
