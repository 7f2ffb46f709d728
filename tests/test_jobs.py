"""End-to-end tests for the jobs and CLI using file sources and sinks. All input lines are synthetic."""

import gzip
import json

import pytest
from py4j.protocol import Py4JJavaError

from tests.comparison import assert_rows_equal, rows_of, table
from tests.conftest import SMALL_CORPUS
from topicmill import Endpoint, Model, Tokenizer, cli, jobs
from topicmill.sources.comments import as_corpus
from topicmill.sources.messages import MESSAGE_SCHEMA
from topicmill.storage.corpus import CorpusStore
from topicmill.streaming.ingest import start_archive_stream

DUMP = [
    json.dumps({"id": f"c{i}", "subreddit": topic, "body": text, "retrieved_on": 1})
    for i, (topic, text) in enumerate(SMALL_CORPUS)
] + ['{"id":"cut', '{"body":"no forum and no id"}']


def write_text_source(directory, lines, file_name="part.json"):
    directory.mkdir(exist_ok=True)
    content = "".join(f"{line}\n" for line in lines).encode()
    (directory / file_name).write_bytes(
        gzip.compress(content) if file_name.endswith(".gz") else content
    )
    return Endpoint(str(directory), "text")


def english(*texts):
    return [
        json.dumps({"text": text, "lang": "en"}, ensure_ascii=False) for text in texts
    ]


def test_training_from_compressed_dump_quarantines_invalid_lines(
    spark, tmp_path, small_model
):
    dump = write_text_source(tmp_path / "dump", DUMP, "a.json.gz")
    quarantine = Endpoint(f"{tmp_path}/bad")
    model = jobs.train_from_dump(
        spark, dump, f"{tmp_path}/model", quarantine=quarantine
    )
    assert_rows_equal(model.tally, rows_of(small_model.tally))
    assert_rows_equal(
        quarantine.read(spark).select("file_name", "line", "problem"),
        [("a.json.gz", DUMP[-2], "malformed"), ("a.json.gz", DUMP[-1], "no_subreddit")],
    )


def test_model_export_import_round_trip(spark, tmp_path, small_model):
    totals = Endpoint(f"{tmp_path}/totals", "csv")
    index = Endpoint(f"{tmp_path}/index", "json")
    jobs.export_model(small_model, totals, index)
    imported = jobs.import_model(spark, totals, index, f"{tmp_path}/copy")
    assert_rows_equal(imported.weights(), rows_of(small_model.weights()))


def test_export_replaces_previous_export_atomically(spark, tmp_path, small_model):
    totals = Endpoint(f"{tmp_path}/totals")
    index = Endpoint(f"{tmp_path}/index")
    new_model = Model.train(
        table(spark, "topic string, text string", [("food", "soup")]), Tokenizer()
    )
    jobs.export_model(small_model, totals, index)
    with pytest.raises(Py4JJavaError, match="unreachable"):
        jobs.export_model(new_model, totals, Endpoint(index.path, "unreachable"))
    assert jobs.read_exported_model(spark, totals, index).totals.count() == 5
    for _ in range(2):
        jobs.export_model(new_model, totals, index)
        exported = jobs.read_exported_model(spark, totals, index)
        assert_rows_equal(exported.totals, [("food", 1)])
        assert_rows_equal(exported.index, [("soup", '{"food":1.0}')])


def test_reads_externally_written_serving_tables(spark, tmp_path):
    totals = Endpoint(f"{tmp_path}/totals")
    index = Endpoint(f"{tmp_path}/index")
    totals.write(table(spark, "subreddit string, word_count bigint", [("food", 4)]))
    index.write(table(spark, "word string, counts string", [("soup", '{"food":0.5}')]))
    exported = jobs.read_exported_model(spark, totals, index)
    assert_rows_equal(exported.tally().dropna(), [("food", "soup", 2)])


def test_load_and_merge_quarantine_invalid_lines(spark, tmp_path):
    dump = write_text_source(tmp_path / "dump", DUMP)
    parsed_comments = Endpoint(f"{tmp_path}/typed")
    load_quarantine = Endpoint(f"{tmp_path}/bad_load")
    merge_quarantine = Endpoint(f"{tmp_path}/bad_merge")
    jobs.load_dump(spark, dump, parsed_comments, load_quarantine)
    CorpusStore(spark, f"{tmp_path}/corpus").replace(
        parsed_comments.read(spark).dropna(subset="id")
    )
    jobs.merge_dump(spark, dump, f"{tmp_path}/corpus", merge_quarantine)
    malformed = (DUMP[-2], "malformed")
    no_id = (DUMP[-1], "no_id")
    assert_rows_equal(
        load_quarantine.read(spark).select("line", "problem"), [malformed]
    )
    assert_rows_equal(
        merge_quarantine.read(spark).select("line", "problem"), [malformed, no_id]
    )


def test_sync_model_matches_full_retrain_after_merges(spark, tmp_path):
    parsed_comments = Endpoint(f"{tmp_path}/typed")
    corpus_path = f"{tmp_path}/corpus"
    jobs.load_dump(spark, write_text_source(tmp_path / "dump", DUMP), parsed_comments)
    corpus = CorpusStore(spark, corpus_path)
    corpus.replace(parsed_comments.read(spark))
    edits = [
        '{"id":"c4","subreddit":"food","body":"moved","retrieved_on":2}',
        '{"id":"c4","subreddit":"food","body":"[deleted]","retrieved_on":3}',
    ]
    for week, edit in enumerate(edits):
        jobs.merge_dump(
            spark, write_text_source(tmp_path / f"week{week}", [edit]), corpus_path
        )
        model = jobs.sync_model(spark, corpus_path, f"{tmp_path}/model")
    assert_rows_equal(
        model.tally, rows_of(Model.train(as_corpus(corpus.read()), Tokenizer()).tally)
    )
    assert (
        jobs.sync_model(spark, corpus_path, f"{tmp_path}/model").version
        == model.version
        == 3
    )


def test_add_to_totals_is_idempotent_per_load_id(small_corpus, tmp_path):
    for load_id in (1, 2, 2):
        totals = jobs.add_to_totals(small_corpus, str(tmp_path), load_id)
    assert_rows_equal(
        totals, [("space", 16), ("food", 12), ("mini", 4), ("tiny", 4), ("empty", 0)]
    )
    with pytest.raises(ValueError, match="too late"):
        jobs.add_to_totals(small_corpus, str(tmp_path), 0)


def test_ingest_publishes_accepted_lines_unchanged(spark, tmp_path):
    valid_line = '{ "lang":"en",\r"text" : "caf\\u00e9 é" }'
    archive = write_text_source(
        tmp_path / "archive", [f"\t{valid_line} \r", valid_line, "", '{"text":"a"}']
    )
    published = Endpoint(f"{tmp_path}/out", "text")
    rejects = Endpoint(f"{tmp_path}/rejects")
    jobs.ingest(spark, archive, published)
    assert_rows_equal(published.read(spark), [(valid_line,), (valid_line,)])

    report = jobs.audit_archive(spark, archive, rejects).drop("file_name")
    assert_rows_equal(report, [("accepted", 2), ("blank", 1), ("no_lang", 1)])
    assert_rows_equal(rejects.read(spark).select("line"), [("",), ('{"text":"a"}',)])


def test_archive_stream_publishes_each_line_exactly_once(spark, tmp_path):
    published = Endpoint(f"{tmp_path}/out", "text")
    for file_name, texts in [("a.json", "aab"), ("b.json", "a"), ("b.json", "a")]:
        archive = write_text_source(tmp_path / "archive", english(*texts), file_name)
        start_archive_stream(
            spark, archive, published, f"{tmp_path}/checkpoint"
        ).awaitTermination()
    assert_rows_equal(published.read(spark), zip(english(*"aaab")))


def test_cli_runs_and_resumes_pipeline(spark, tmp_path, capsys):
    def run_cli(*args):
        cli.main([str(tmp_path / "settings.json"), *args])
        return capsys.readouterr().out.replace(" ", "")

    write_text_source(tmp_path / "corpus", DUMP)
    write_text_source(
        tmp_path / "archive", english("Moon!", "pasta", "orbit", "rocket") + ["junk"]
    )
    endpoint_names = ("corpus", "archive", "message_log")
    settings = {
        name: {"path": str(tmp_path / name), "format": "text"}
        for name in endpoint_names
    } | {
        "model_path": str(tmp_path / "model"),
        "output_path": str(tmp_path / "output"),
        "serving_totals": {"path": str(tmp_path / "totals")},
        "serving_index": {"path": str(tmp_path / "index")},
        "rule": {"top_k": 2, "threshold": 2},
        "leaderboard_size": 3,
    }
    (tmp_path / "settings.json").write_text(json.dumps(settings))

    assert "|1|space|1|\n|2|empty|0|\n+" in run_cli("run")
    write_text_source(
        tmp_path / "new", ['{"subreddit":"zoo","body":"zebra zebra zebra"}']
    )
    assert "version2:6topics" in run_cli("update", str(tmp_path / "new"))
    write_text_source(tmp_path / "archive", english(*["zebra"] * 3), "later.json")
    run_cli("ingest")
    run_cli("stream")
    assert "|1|food|2|\n|2|space|1|\n+" in run_cli("feed")
    assert "isconsistent" in run_cli("audit")

    messages = table(
        spark, MESSAGE_SCHEMA, [{"delivery_id": 1, "lang": "en", "text": "zebra"}]
    )
    messages.write.parquet(str(tmp_path / "messages"))
    run_cli("classify", str(tmp_path / "messages"), str(tmp_path / "labels"))
    assert spark.read.parquet(str(tmp_path / "labels")).first().label == "zoo"

    assert "publishedmodelversion2" in run_cli("publish")
    assert "version3:5topics" in run_cli("train")
    assert "version4:6topics" in run_cli("adopt")


def test_cli_reports_unknown_config_key(tmp_path, capsys):
    (tmp_path / "settings.json").write_text('{"rule": {"topk": 3}}')
    with pytest.raises(SystemExit):
        cli.main([str(tmp_path / "settings.json"), "train"])
    assert "topk" in capsys.readouterr().err
