"""Tests for commits, counter tables, scratch tables and stores."""

import os
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.comparison import assert_rows_equal, rows_of, table
from topicmill import Endpoint, ModelStore, Tokenizer
from topicmill.cluster import scratch
from topicmill.cluster.files import FileSystem
from topicmill.sources.comments import COMMENT_SCHEMA
from topicmill.storage.commits import BatchTable
from topicmill.storage.corpus import CorpusStore
from topicmill.storage.counters import CounterTable
from topicmill.storage.snapshots import ALL_COUNTS_CATEGORY, SnapshotStore


def test_batch_append_is_idempotent_and_atomic(spark, tmp_path):
    batch_table = BatchTable(spark, str(tmp_path / "table"), "id bigint")
    assert batch_table.read().isEmpty() and batch_table.latest().isEmpty()
    batch_table.append(spark.range(2), 0)
    batch_table.append(spark.range(9), 0)
    with pytest.raises(PySparkException):
        batch_table.append(
            spark.range(2).filter(F.assert_true(F.col("id") == 0).isNull()), 1
        )
    assert_rows_equal(batch_table.read(), [(0, 0), (1, 0)])
    assert os.listdir(tmp_path / "table") == ["batch_id=0"]


def test_read_ignores_orphaned_staging_files(spark, tmp_path):
    spark.range(5).write.parquet(str(tmp_path / "_staging-left-behind"))
    assert BatchTable(spark, str(tmp_path), "id bigint").read().isEmpty()


def test_concurrent_commit_of_same_batch_id_fails(spark, tmp_path):
    first_writer, second_writer = (
        BatchTable(spark, str(tmp_path), "id bigint") for _ in range(2)
    )
    with pytest.raises(FileExistsError), second_writer.commits.commit(0) as path:
        spark.range(3).write.parquet(path, mode="append")
        first_writer.append(spark.range(1), 0)
    assert_rows_equal(second_writer.read(), [(0, 0)])


def test_counter_table_sums_deltas_and_compacts_in_tiers(spark, tmp_path):
    def open_counters():
        return CounterTable(spark, str(tmp_path), "key string", ["n"], fan_in=2)

    def create_deltas(*rows):
        return table(spark, "key string, n bigint", rows)

    open_counters().add(create_deltas(("gone", 4), (None, 1)), 0)
    counters = open_counters()
    counters.commits.grace_seconds = 0
    for batch_id in (1, 2, 2, 3, 4, 5, 1):
        counters.add(create_deltas(("kept", 1), ("kept", 1)), batch_id)
    counters.add(counters.negated(create_deltas(("gone", 4))), 6)

    assert_rows_equal(counters.read(), [("kept", 10), (None, 1)])
    assert_rows_equal(counters.read(before=6), [("kept", 10), (None, 1), ("gone", 4)])
    assert_rows_equal(
        counters.matching(create_deltas(("kept", 0)), "key"), [("kept", 10)]
    )
    # Compaction deletes its input parts, except for the one written by another run.
    assert sorted(path.name for path in tmp_path.glob("*/tier-*")) == [
        "tier-0-since-0",
        "tier-0-since-6",
        "tier-1-since-4",
        "tier-2-since-0",
    ]


def test_scratch_tables_use_checkpoint_folder_and_are_deleted_on_scope_exit(spark):
    unscoped_df = scratch.materialize(spark.range(3), "outside")
    with scratch.scratch_scope(spark):
        scoped_path = scratch.new_scratch_path(spark, "inside")
        scratch.write_table(unscoped_df, scoped_path)
    assert scoped_path.startswith(scratch.get_checkpoint_folder(spark))
    assert not FileSystem(spark, scoped_path).exists(scoped_path)
    assert unscoped_df.count() == 3


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host.example:7077", "local-cluster[2,1,1024]"]
)
def test_non_local_master_requires_checkpoint_folder(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context)
        )


def test_loaded_model_remains_readable_after_replace(spark, tmp_path, small_model):
    store = ModelStore(spark, str(tmp_path))
    tokenizer = Tokenizer(frozenset({"für"}), unicode=True)
    with pytest.raises(FileNotFoundError):
        store.load()
    first_model = store.replace(small_model.tally, Tokenizer())
    store.replace(small_model.tally.filter("topic = 'tiny'"), tokenizer)

    latest_model = store.load()
    assert (latest_model.version, latest_model.size.topics, latest_model.tokenizer) == (
        2,
        1,
        tokenizer,
    )
    assert_rows_equal(store.serving_tables().totals, [("tiny", 2)])
    assert_rows_equal(
        store.serving_tables().index, [(w, '{"tiny":0.5}') for w in ("rocket", "today")]
    )
    assert_rows_equal(first_model.weights(), rows_of(small_model.weights()))


def test_failed_replace_preserves_previous_model(
    spark, tmp_path, small_model, monkeypatch
):
    def raise_disk_full(*_):
        raise OSError("disk full")

    store = ModelStore(spark, str(tmp_path))
    store.replace(small_model.tally, Tokenizer())
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(FileSystem, "write_text", raise_disk_full)
        store.replace(small_model.tally.filter("topic = 'tiny'"), Tokenizer())
    assert store.load().size == small_model.size


def test_model_update_is_idempotent(spark, tmp_path, small_model):
    store = ModelStore(spark, str(tmp_path))
    store.replace(small_model.tally, Tokenizer())
    for _ in range(2):
        model = store.update(small_model.tally, "week 1")
    assert_rows_equal(
        model.tally, rows_of(small_model.tally.withColumn("n", 2 * F.col("n")))
    )


def test_corpus_merge_keeps_latest_record_per_id(spark, tmp_path):
    def create_comments(*rows):
        records = [
            {"id": id_, "retrieved_on": retrieved_on, "body": body, "line_id": line_id}
            for line_id, (id_, retrieved_on, body) in enumerate(rows)
        ]
        return table(spark, f"{COMMENT_SCHEMA}, line_id bigint", records)

    store = CorpusStore(spark, str(tmp_path))
    store.replace(
        create_comments(
            ("a", 1, "stale"), ("a", 5, "a5"), ("b", 5, "b5"), ("c", 5, "c5")
        )
    )
    dump_df = create_comments(
        ("a", 5, "tie"), ("b", 6, "first"), ("b", 6, None), ("d", None, "undated")
    )
    store.merge(dump_df)
    assert store.merges().batch(store.merge(dump_df)).isEmpty()
    store.merge(
        create_comments(("c", None, "older"), ("d", 1, "d1"), (None, 9, "no id"))
    )
    assert_rows_equal(
        store.read().select("id", "body", "action"),
        [
            ("a", "a5", "kept"),
            ("b", None, "updated"),
            ("c", "c5", "kept"),
            ("d", "d1", "updated"),
        ],
    )


def test_snapshots_are_replaced_and_mirrored(spark, tmp_path):
    mirror = Endpoint(str(tmp_path / "mirror"))
    snapshots = SnapshotStore(spark, str(tmp_path), leaderboard_size=2, mirror=mirror)
    assert snapshots.feed().isEmpty()
    for rows in ([("z", 9)], [("c", 0), ("b", 3), ("B", 3)]):
        snapshots.publish(table(spark, "topic string, n_messages bigint", rows))
    assert_rows_equal(
        snapshots.lookup(ALL_COUNTS_CATEGORY), [("B", 3), ("b", 3), ("c", 0)]
    )
    assert_rows_equal(snapshots.feed(), [(1, "b", 3)])
    assert_rows_equal(snapshots.feed(skip=0), [(1, "B", 3), (2, "b", 3)])
    assert ("tweet_count_web", '{"B":3,"b":3}') in rows_of(mirror.read(spark))
